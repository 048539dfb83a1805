"""Reusable grouped operators behind the sales reports.

All of them aggregate first and only then apply windows, joins or pivots, so
the expensive step is always a hash aggregate with a map-side partial
aggregate: a hot key (one product may carry a large share of all rows)
collapses to one partial row per input partition before the shuffle.  Any
window, pivot or ranking that follows runs over the small aggregated result.

Text is compared exactly, NULL grouping values form their own group, and sums
ignore NULLs (an all-NULL group sums to NULL), as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.percent import change_label

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment(df: DataFrame, **equals: object) -> DataFrame:
    """Rows whose columns equal the given values exactly, conditions AND-ed; NULL never matches."""
    out = df
    for name, value in equals.items():
        out = out.where(F.col(name) == F.lit(value))
    return out


def sums(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, ColumnLike],
    where: Column | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per group of ``by`` with ``sum(source)`` for each output name in ``measures``."""
    rows = df if where is None else df.where(where)
    out = rows.groupBy(*by).agg(*[F.sum(_col(src)).alias(name) for name, src in measures.items()])
    return out.orderBy(*order_by) if order_by else out


def side_by_side(
    df: DataFrame,
    by: Sequence[str],
    split: str,
    values: Mapping[str, str],
    measures: Mapping[str, ColumnLike],
) -> DataFrame:
    """Measures of each ``split`` value side by side, one row per group of ``by``.

    ``values`` maps a split value to the suffix of its columns and ``measures``
    maps a name template such as ``'Units_{}'`` to the summed column.  Only rows
    whose split value is listed are kept; a group without rows for one value
    gets NULL there.  This is one aggregation, where a join of per-value
    aggregates would need one per value plus a full outer join.
    """
    kept = df.where(F.col(split).isin(list(values)))
    aggs = [
        F.sum(F.when(F.col(split) == F.lit(value), _col(src))).alias(template.format(suffix))
        for value, suffix in values.items()
        for template, src in measures.items()
    ]
    return kept.groupBy(*by).agg(*aggs)


def top_n(
    df: DataFrame,
    order_by: Sequence[Column],
    per: Sequence[str] = (),
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each ``per`` group under ``order_by``; ties are broken by ``order_by`` only.

    Ranks are gapless row numbers.  Per group, Spark pushes a group limit to
    both sides of the shuffle, so each task keeps at most ``n`` rows per group.
    Without groups it is a global top-``n`` (``TakeOrderedAndProject``).
    """
    if not per:
        out = df.orderBy(*order_by).limit(n)
        if rank_col:
            # At most n rows remain, so numbering them in one partition is cheap.
            out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
        return out
    w = Window.partitionBy(*per).orderBy(*order_by)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col)
    return ranked.drop("__rank")


def with_change_labels(
    df: DataFrame, keys: Sequence[str], period: str, labels: Mapping[str, str]
) -> DataFrame:
    """Add a change label per measure against the same ``keys``' latest earlier ``period`` present.

    ``labels`` maps a measure column to the name of its label column.  The
    input holds one row per ``keys`` and ``period`` (an aggregate), so the lag
    window runs over aggregated rows only.
    """
    w = Window.partitionBy(*keys).orderBy(period) if keys else Window.orderBy(period)
    previous = {f"__prev_{value}": F.lag(value).over(w) for value in labels}
    return (
        df.withColumns(previous)
        .withColumns({label: change_label(F.col(value), F.col(f"__prev_{value}")) for value, label in labels.items()})
        .drop(*previous)
    )


def with_running_total(df: DataFrame, keys: Sequence[str], period: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all periods up to and including this one."""
    base = Window.partitionBy(*keys) if keys else Window
    w = base.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w).cast(df.schema[value].dataType))


def with_group_total(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows sharing ``keys``."""
    return df.withColumn(out, F.sum(value).over(Window.partitionBy(*keys)).cast(df.schema[value].dataType))


def spread(
    df: DataFrame,
    by: Sequence[str],
    key: str,
    columns: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Long to wide: one row per ``by`` group, one column per ``(key value, source, output)``.

    The input holds at most one row per ``by`` group and key value, so each
    output cell takes that row's value, NULL when the row is absent.
    """
    aggs = [F.max(F.when(F.col(key) == F.lit(value), F.col(src))).alias(out) for value, src, out in columns]
    return df.groupBy(*by).agg(*aggs)
