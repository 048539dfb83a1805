"""Canonical spelling of category labels.

Two labels are spelling variants when they differ only in letter case,
surrounding white space or Unicode normal form.  Spark has no built-in Unicode
normalisation, so the canonical form is an Arrow-batched pandas UDF.  Callers
apply it to distinct values after a partial aggregation, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_text(value: str | None) -> str | None:
    """NFC form, trimmed of surrounding white space, lower-cased."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


def _canonical_batch_udf():
    # Built in a closure so the function is shipped to Python workers by value
    # and they need nothing beyond the standard library and pandas.
    def canonical_batch(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: ud.normalize("NFC", v).strip().lower(), na_action="ignore")

    return F.pandas_udf(canonical_batch, T.StringType())


def canonical_label(col: Column | str) -> Column:
    """Column of canonical spellings (see :func:`canonical_text`)."""
    return _canonical_batch_udf()(F.col(col) if isinstance(col, str) else col)
