"""Benchmark decontamination: find test passages in training documents.

The n-grams of the test items form a hash set that every task holds; the
word windows of each document are looked up in it, and equality of the words
themselves decides.  Documents can then be marked, cut or dropped.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.shared import kept

#: Words of a window; a shorter item is one window as a whole.
WINDOW = 10
#: Characters of benchmark text that are sent to the tasks at once; larger
#: benchmarks are matched in several passes.
BLOCK_CHARACTERS = 20_000_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORDS).split() if text else []


class Windows:
    """The windows of a block of benchmark items, by their words."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        vocabulary: set[bytes] = set()
        for item, text in items:
            words = words_of(text)
            vocabulary.update(words)
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                self.items[size][b" ".join(words[start : start + size])].update([] if item is None else [item])
        self.items = {size: dict(windows) for size, windows in self.items.items()}
        self.known = dict.fromkeys(vocabulary, 1)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows (end exclusive, merged), and the items these belong to."""
        known = np.fromiter(map(self.known.get, words, repeat(0)), np.int8, len(words))
        run = np.concatenate([[0], np.cumsum(known, dtype=np.int64)])
        found, items = [], set()
        for size, windows in self.items.items():
            for start in np.flatnonzero(run[size:] - run[:-size] == size).tolist() if len(words) >= size else ():
                match = windows.get(b" ".join(words[start : start + size]))
                if match is not None:
                    found.append((start, start + size))
                    items |= match
        return merge_ranges(found), items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


_FOUND = "struct<n_words: long, ranges: array<struct<start: int, end: int>>, items: array<string>>"


def _matcher(items, window: int):
    """Function of a text and of what earlier passes found in it; ``items`` is a broadcast block of the benchmark."""

    @F.pandas_udf(_FOUND)
    def match(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        windows = Windows(items.value, window)
        for texts, ranges, names in batches:
            rows = []
            for text, before, named in zip(texts, ranges, names):
                words = words_of(text)
                found, of_items = windows.hits(words)
                if before is not None:
                    found = merge_ranges(found + [(r["start"], r["end"]) for r in before])
                    of_items = of_items.union(named)
                rows.append((len(words), [{"start": a, "end": b} for a, b in found], sorted(of_items)))
            yield pd.DataFrame(rows, columns=["n_words", "ranges", "items"])

    return match


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    output: str = "contamination",
    window: int = WINDOW,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """``documents`` with a struct column ``output``: ``n_words``, ``ranges``
    (word positions inside any test window, merged) and ``items`` (ids of the
    items with a window in the text, as text, sorted).

    A benchmark above ``block_characters`` is divided by item into blocks, and
    the documents are matched with one after the other, each pass written
    before the next.  Null and empty texts and items without words match
    nothing; a window of an item without an id counts, but names no item.
    """
    tests = benchmark.select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("binary").alias("text")
    ).where(F.col("text").isNotNull())
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_characters))
    context = documents.sparkSession.sparkContext
    marked = documents.withColumn(output, F.lit(None).cast(_FOUND))
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        items = context.broadcast([(row.item, bytes(row.text)) for row in part.collect()])

        match = _matcher(items, window)
        marked = marked.withColumn(
            output, match(F.col(text_column).cast("binary"), F.col(f"{output}.ranges"), F.col(f"{output}.items"))
        )
        if block + 1 < blocks:
            marked = kept(marked)
    return marked


def hit_words(ranges) -> F.Column:
    """Number of words in merged ranges."""
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a test window."""
    marked = mark_contamination(documents, benchmark, output="_contamination", **options)
    return marked.where(F.size("_contamination.ranges") == 0).drop("_contamination")


def cut_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``documents`` with the words inside test windows cut out of their texts."""
    marked = mark_contamination(documents, benchmark, text_column, output="_contamination", **options)

    @F.pandas_udf("string")
    def without(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([cut_words(text, found) for text, found in zip(texts, ranges)], dtype=object)

    touched = F.size("_contamination.ranges") > 0
    cut = without(F.col(text_column).cast("binary"), F.col("_contamination.ranges"))
    return marked.withColumn(text_column, F.when(touched, cut).otherwise(F.col(text_column))).drop("_contamination")


def cut_words(text: bytes | None, ranges) -> str | None:
    """``text`` without the words in ``ranges`` and the signs between them."""
    if text is None:
        return None
    inside = np.frombuffer(text.translate(_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    left, pieces = 0, []
    for r in ranges:
        pieces.append(text[left : starts[r["start"]]])
        left = ends[r["end"] - 1]
    return b"".join([*pieces, text[left:]]).decode("utf-8", "replace")
