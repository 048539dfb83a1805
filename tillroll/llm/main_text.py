"""Extract the main text of web pages by comparing each page with its neighbours on the host.

Pages of one template repeat menus, notices and calls to action line by line.
Pages are put in order of host and URL path; the text lines of two neighbours
are aligned by longest common subsequence, and lines that both have are
deleted. The page's own structure then checks the outcome: paragraphs of an
article stay even if a copy of the article is next door, and menus, forms or
comments go even if no neighbour has the same ones. Neighbours that are copies of
each other as a whole say nothing about what the host repeats.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.html_lines import ASIDE, BODY, OPEN, text_lines
from tillroll.llm.sharding import with_places

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
COPY_PERCENT = 80
PATH = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*?)(?:/|\.html?)?(?:[?#].*)?$"


def common_lines(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """The positions of a longest common subsequence in both lists."""
    begin = 0
    while begin < min(len(left), len(right)) and left[begin] == right[begin]:
        begin += 1
    end = 0
    while end < min(len(left), len(right)) - begin and left[-1 - end] == right[-1 - end]:
        end += 1
    places: dict[int, list[int]] = {}
    for j in range(len(right) - end - 1, begin - 1, -1):
        places.setdefault(right[j], []).append(j)
    # Longest increasing run of matching positions; each entry links to the one before it.
    tails: list[int] = []
    chains: list[tuple] = []
    for i in range(begin, len(left) - end):
        for j in places.get(left[i], ()):
            at = bisect_left(tails, j)
            chain = (i, j, chains[at - 1] if at else None)
            tails[at : at + 1], chains[at : at + 1] = [j], [chain]
    middle, chain = [], chains[-1] if chains else None
    while chain:
        middle.append(chain[:2])
        chain = chain[2]
    last = [(len(left) - k, len(right) - k) for k in range(end, 0, -1)]
    return [(k, k) for k in range(begin)] + middle[::-1] + last


def _hashes(lines: list[tuple[str, int]]) -> list[int]:
    return [int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), signed=True) for line, _ in lines]


def _are_copies(sizes: np.ndarray, others: np.ndarray, both: list[tuple[int, int]]) -> bool:
    """Whether two pages share most of their text, their longest lines included. ``sizes`` are those of their lines."""
    return all(
        of.sum() and 100 * of[at].sum() >= COPY_PERCENT * of.sum() and of[at].max() == of.max()
        for of, at in ((sizes, [i for i, _ in both]), (others, [j for _, j in both]))
    )


def shared_lines(pages: DataFrame) -> DataFrame:
    """(key, shared) for the ``pages`` (key, url, html) that have lines in common with a neighbour; ``shared`` numbers them.

    Neighbours are the pages before and after in URL order on the same host.
    URLs that differ only in query, fragment or ending name the same page,
    which is not compared with itself. Neither are copies of a page at other paths.
    """

    @F.pandas_udf("lines array<bigint>, sizes array<int>")
    def line_hashes(htmls: pd.Series) -> pd.DataFrame:
        pages = [text_lines(page) for page in htmls]
        # Text in an article's paragraphs stays anyway, so only pages without any can be copies that need care.
        whole = [any(part == BODY for _, part in lines) for lines in pages]
        sizes = [[0 if safe or part == ASIDE else len(line) for line, part in lines] for safe, lines in zip(whole, pages)]
        return pd.DataFrame({"lines": [_hashes(lines) for lines in pages], "sizes": sizes}, dtype=object)

    url = F.coalesce("url", F.lit(""))
    hashed = pages.select(
        F.lower(F.regexp_extract(url, HOST, 1)).alias("host"),
        F.regexp_extract(url, PATH, 1).alias("path"),
        "key",
        line_hashes("html").alias("_hashed"),
    ).select("host", "path", "key", "_hashed.*")
    placed = with_places(hashed, ["host", "path", "key"])
    before = placed.select(
        (F.col("_place") + 1).alias("_place"), *(F.col(c).alias(f"_{c}") for c in ("host", "path", "key", "lines", "sizes"))
    )
    pairs = placed.join(before, "_place").where("host = _host and path <> _path")
    pairs = pairs.select("key", "lines", "sizes", "_key", "_lines", "_sizes")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, lines, sizes, other, other_lines, other_sizes in batch.itertuples(index=False):
                both = common_lines(list(lines), list(other_lines))
                if both and not _are_copies(sizes, other_sizes, both):
                    rows += [(key, [i for i, _ in both]), (other, [j for _, j in both])]
            yield pd.DataFrame(rows, columns=["key", "shared"])

    found = pairs.mapInPandas(align, "key bigint, shared array<int>")
    return found.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"))


def extract_main_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The id, ``url`` and main ``text`` of every row of ``pages`` (id, url, html).

    Lines are joined by single spaces in page order. A page without main text,
    or with null html, has an empty text. Copies of a page keep their text, also at
    neighbouring URLs. Rows without a URL are neighbours of
    each other, on a host without a name.
    """
    keyed = pages.select(F.col(id_column), "url", "html", F.xxhash64(id_column, "url", "html").alias("key"))
    shared = shared_lines(keyed).withColumnRenamed("key", "_key")

    @F.pandas_udf("array<struct<line:string,part:int>>")
    def lines_of(htmls: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"line": line, "part": part} if part != ASIDE else None for line, part in text_lines(page)] for page in htmls],
            dtype=object,
        )

    lines = keyed.select(id_column, "url", "key", lines_of("html").alias("lines"))
    stays = F.filter(
        "lines",
        lambda line, at: (line["part"] == BODY) | (line["part"] == OPEN) & ~F.coalesce(F.array_contains("shared", at), F.lit(False)),
    )
    return lines.join(shared, F.col("key") == F.col("_key"), "left").select(
        id_column, "url", F.array_join(F.transform(stays, lambda line: line["line"]), " ").alias("text")
    )
