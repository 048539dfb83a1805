"""Rearrange texts for training a model to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle is
moved to the end. A digest of the document's id decides where and in which
form, so that every run gives the same result. Texts are handled column by
column: units in list arrays, flattened with the text each belongs to,
numbered, filtered by part, and joined again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class Marks:
    """The strings that open prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        for (i, mark), (j, next_mark) in product(enumerate(astuple(self)), repeat=2):
            overlap = any(mark.endswith(next_mark[:n]) for n in range(1, len(next_mark)))
            if not mark or overlap or i != j and next_mark in mark:
                raise ValueError(f"{mark!r} and {next_mark!r} could be confused where a text ends in a part of one")

    @property
    def pattern(self) -> str:
        return "|".join(r"\Q" + mark + r"\E" for mark in astuple(self))


def _words(data: np.ndarray) -> np.ndarray:
    blank = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    return ~blank & np.append(True, blank[:-1])


#: Where a unit begins, given the UTF-8 bytes: at a character, or at a word, which keeps the white space behind it.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {"character": lambda data: (data & 0xC0) != 0x80, "word": _words}


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Each text as a list of its units, which joined give the text again."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    begins = UNITS[unit](data) if len(data) else np.zeros(0, bool)
    begins[ends[:-1][np.diff(ends) > 0]] = True
    places = np.append(np.flatnonzero(begins), len(data)).astype(np.int32)
    units = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, ends).astype(np.int32)), units)


def _parts(texts: pa.Array, unit: str, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Each text's number of units n, and its prefix, middle and suffix, cut after ``first`` and ``second`` modulo n + 1 units."""
    units = split_units(texts, unit)
    n = pc.list_value_length(units).to_numpy().astype(np.int64)
    cuts = np.sort(np.stack([np.zeros_like(n), first % (n + 1), second % (n + 1), n]), axis=0)
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    ordinals = np.arange(len(flat)) - (np.cumsum(n) - n)[parents]
    parts = []
    for low, high in zip(cuts[:-1], cuts[1:]):
        inside = pc.filter(flat, pa.array((ordinals >= low[parents]) & (ordinals < high[parents])))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(high - low)).astype(np.int32)), inside)
        parts.append(pc.binary_join(lists, ""))
    return n, parts


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with some megabytes of text, which bound a task's memory."""
    upto = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
    edges = np.concatenate([[0], np.flatnonzero(np.diff(upto)) + 1, [len(upto)]])
    for begin, end in zip(edges[:-1], edges[1:]):
        yield batch.slice(begin, end - begin)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str = "character", marks: Marks = Marks(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n, form, output, prefix_chars, middle_chars): every row's text with its middle moved to the end.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``, which keeps the text as it is. A share of the texts
    stays plain, and so do empty and null ones and those that contain a mark. n
    counts the units, characters or words. Rows of equal id are
    cut by the same numbers. A null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]
    text = F.coalesce(text_column, F.lit(""))
    plain = (text == "") | text.rlike(marks.pattern) | (F.col("h3") % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(F.col("h4") % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column), *numbers)
    rows = rows.select("id", text.alias("text"), form.alias("form"), "h1", "h2")

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch) if len(batch) else ():
                n, (prefix, middle, suffix) = _parts(rows["text"], unit, rows["h1"].to_numpy(), rows["h2"].to_numpy())
                plain = pc.equal(rows["form"], PLAIN)
                head, tail = pc.binary_join_element_wise(marks.prefix, prefix, ""), pc.binary_join_element_wise(marks.suffix, suffix, "")
                turned = pc.equal(rows["form"], SUFFIX_FIRST)
                first, second = pc.if_else(turned, tail, head), pc.if_else(turned, head, tail)
                output = pc.binary_join_element_wise(first, second, marks.middle, middle, "")
                sizes = [pc.if_else(plain, None, pc.cast(pc.utf8_length(part), pa.int64())) for part in (prefix, middle)]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array(n), rows["form"], pc.if_else(plain, rows["text"], output), *sizes],
                    ["id", "n", "form", "output", "prefix_chars", "middle_chars"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, n bigint, form string, output string, prefix_chars bigint, middle_chars bigint"
    return rows.mapInArrow(rearrange, schema).withColumnRenamed("id", id_column)


def restored(output: Column | str, form: Column | str, marks: Marks = Marks()) -> Column:
    """The text from which :func:`fill_in_middle` has made ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, marks.pattern)
    return (
        F.when(form == PLAIN, output)
        .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
