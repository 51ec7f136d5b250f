"""Repeated passages by a distributed suffix sort.

Every string of ``length`` bytes that also starts earlier in the collection is
found, wherever it starts.  Sorting a suffix for each byte would move a
hundred times the text, so suffixes are sampled by content: each string of
``length`` bytes points to one anchor inside it, chosen by the bytes alone, so
that equal strings have equal anchors.  Neighbouring strings with one anchor
form a piece.

1. The suffixes at all anchors are range-partitioned by their leading bytes,
   with splitters that Spark samples, and each bucket is sorted by multikey
   quicksort.  A piece equal to an earlier one repeats as a whole; a piece
   that shares only the leading bytes with another may repeat in part.
2. The strings of those few pieces are sorted the same way, one by one.  Groups
   with one lead that were dealt to several buckets are compared across them.

Document and position take part in the order, so one passage that fills a
third of all text spreads over many buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.shared import written

LENGTH = 100
#: Anchors and pieces that a task sorts at a time, and pieces with one lead that stay together.
BUCKET_ANCHORS, BUCKET_PIECES, GROUP_PIECES = 500_000, 20_000, 5_000
#: Bytes of text that are searched for anchors together.
BLOCK = 1 << 18
#: Smaller parts of a multikey quicksort are sorted at once.
SMALL = 4096
#: A place packs the document's version, the start of a piece and its strings less one.
VERSION_BITS, START_BITS, COUNT_BITS = 26, 31, 6
MOST = 1 << COUNT_BITS
#: Share of a group of pieces that one bucket holds whole.
WHOLE_GROUP = -1
#: Stands for a missing id, and so comes before all others.
NO_ID = -(1 << 63)

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    powers = [np.full(size, f, np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64))]
    for row in powers:
        row[0] = 1
        np.cumprod(row, out=row)
    return powers[0], powers[1]


class Codes:
    """64-bit codes of all strings in a block of bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        code = (self.sums[end] - self.sums[start]) * self.down[start]
        code ^= code >> np.uint64(32)
        code *= np.uint64(0xD6E8FEB86659FD93)
        return code ^ code >> np.uint64(32)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_pieces(data: np.ndarray, starts_string: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of a block: start, number of strings, code of the anchor's leading bytes, code of the whole piece.

    ``starts_string`` marks where a string of ``length`` bytes lies within one
    text.  Within a string the place of the least short sample decides the
    anchor, modulo the number of possible anchors, which needs about half as
    many anchors as taking the least long one would.
    """
    lead = max(1, length * 54 // 100)
    choices = length - lead + 1
    sample = lead % choices or lead
    codes, size = Codes(data), len(data)
    place_bits = np.uint64((1 << size.bit_length()) - 1)
    samples = codes.of(slice(0, size - sample + 1), slice(sample, size + 1))
    samples = samples & ~place_bits | np.arange(len(samples), dtype=np.uint64)
    start = np.arange(size - length + 1)
    within = (_least(samples, length - sample + 1) & place_bits).astype(np.int64) - start
    anchor = start + within % choices
    valid = starts_string[: len(start)]
    begins = np.ones(len(start), bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1] | ((anchor[1:] - start[1:]) % MOST == MOST - 1)
    first = np.flatnonzero(begins & valid)
    last = np.flatnonzero(valid & np.append(begins[1:] | ~valid[1:], True))
    leading = codes.of(anchor[first], anchor[first] + lead)
    return first, last - first + 1, leading, codes.of(first, last + length)


def _blocks(texts: Iterable[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts joined into blocks, each with rows ``text``, ``offset``, ``size`` of its parts; long texts overlap by a string."""
    parts, rows, size = [], [], 0
    for at, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, BLOCK):
            part = text[offset : offset + BLOCK + length - 1]
            parts.append(part)
            rows.append((at, offset, len(part)))
            size += len(part)
            if size >= BLOCK:
                yield b"".join(parts), np.array(rows)
                parts, rows, size = [], [], 0
    if parts:
        yield b"".join(parts), np.array(rows)


def _anchors(length: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, versions = frame["doc"].to_numpy(), frame["version"].to_numpy()
            for data, rows in _blocks(frame["text"], length):
                ends = np.cumsum(rows[:, 2])
                starts_string = np.ones(len(data), bool)
                for end in ends:
                    starts_string[end - length + 1 : end] = False
                start, count, lead, piece = anchored_pieces(np.frombuffer(data, np.uint8), starts_string, length)
                part = np.searchsorted(ends, start, "right")
                text, offset, size = rows[part].T
                start = start - ends[part] + size + offset
                place = versions[text] << START_BITS + COUNT_BITS | start << COUNT_BITS | count - 1
                yield pd.DataFrame({"lead": lead.view(np.int64), "piece": piece.view(np.int64), "doc": ids[text], "place": place})

    return run


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order by several keys in turn, by three-way quicksort: only rows equal in one key look at the next."""
    order = np.arange(len(keys[0]))
    todo = [(0, len(order), 0)]
    while todo:
        low, high, depth = todo.pop()
        if high - low < 2 or depth == len(keys):
            continue
        rows = order[low:high]
        if len(rows) <= SMALL:
            order[low:high] = rows[np.lexsort([key[rows] for key in reversed(keys[depth:])])]
            continue
        values = keys[depth][rows]
        pivot = np.sort(values[:: len(values) // 8])[4]
        less, more = values < pivot, values > pivot
        order[low:high] = np.concatenate([rows[less], rows[~(less | more)], rows[more]])
        left, right = low + np.count_nonzero(less), high - np.count_nonzero(more)
        todo += [(low, left, depth), (left, right, depth + 1), (right, high, depth)]
    return order


def _changes(*keys: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before in any key."""
    found = np.ones(len(keys[0]), bool)
    if len(found):
        found[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return found


def _whole_bucket(frames: Iterator[pd.DataFrame], columns: list[str]) -> list[np.ndarray]:
    parts = [[frame[c].to_numpy() for c in columns] for frame in frames]
    return [np.concatenate(column) for column in zip(*parts)] if parts else []


def _judge_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of a bucket that repeat an earlier one, and those that may repeat in part.

    Of the latter, ``share`` tells which go to one bucket next: all with one
    lead, unless they are too many or another bucket may hold more of them.
    """
    keys = _whole_bucket(frames, ["lead", "piece", "doc", "place"])
    if not keys:
        return
    order = multikey_order(keys)
    lead, piece, doc, place = (key[order] for key in keys)
    new = _changes(lead, piece)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    whole = (doc != doc[first]) | (place != place[first])
    group = np.cumsum(_changes(lead)) - 1
    shared = np.bincount(group[new]) > 1
    shared[[0, -1]] = True  # other buckets may hold more of these
    in_part = new & shared[group]
    before = np.cumsum(in_part) - in_part
    rank = before - before[np.flatnonzero(_changes(lead))][group]
    split = np.bincount(group[in_part], minlength=len(shared)) > GROUP_PIECES
    split[[0, -1]] = True
    share = np.where(split[group], (TaskContext.get().partitionId() << 32) + rank // GROUP_PIECES, WHOLE_GROUP)
    yield pd.DataFrame({"lead": lead, "share": share, "doc": doc, "place": place, "whole": whole})[whole | in_part]


def _cut_pieces(length: int):
    """The text of every piece that may repeat in part."""

    def joined(parts) -> pd.DataFrame:
        *numbers, strings = zip(*parts)
        columns = dict(zip(("doc", "lead", "share", "place"), map(np.concatenate, numbers)))
        return pd.DataFrame({**columns, "text": list(chain.from_iterable(strings))})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for frame in frames:
            for doc, text, *pieces in zip(*(frame[c] for c in ("doc", "text", "lead", "share", "place"))):
                lead, share, place = map(np.asarray, pieces)
                start = _start(place)
                strings = [text[a:b] for a, b in zip(start.tolist(), (start + place % MOST + length).tolist())]
                parts.append((np.full(len(lead), doc), lead, share, place, strings))
                size += len(lead)
                if size > 10_000:
                    yield joined(parts)
                    parts, size = [], 0
        if parts:
            yield joined(parts)

    return run


def _start(place):
    return place >> COUNT_BITS & (1 << START_BITS) - 1


def _judge_strings(length: int):
    """Repeated strings of a bucket of pieces, neighbours together; and the
    first of each string in groups that other buckets share, with its code."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = _whole_bucket(frames, ["share", "doc", "place", "text"])
        if not columns:
            return
        share, doc, place, texts = columns
        data = np.frombuffer(b"".join(texts), np.uint8)
        count = place % MOST + 1
        piece = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        start = (np.cumsum(count + length - 1) - count - length + 1)[piece] + within
        head = np.zeros(len(start), np.int64)
        for i in range(min(8, length)):
            head = head << 8 | data[start + i]
        code = Codes(data).of(start, start + length).view(np.int64)
        doc, string = doc[piece], (place[piece] >> COUNT_BITS) + within << COUNT_BITS
        order = multikey_order([head, code, doc, string])
        new = _changes(head[order], code[order])
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        repeated = np.zeros(len(order), bool)
        repeated[order] = (doc[order] != doc[first]) | (string[order] != string[first])
        begins = np.flatnonzero(repeated & (_changes(piece) | ~np.append(False, repeated[:-1])))
        ends = np.flatnonzero(repeated & np.append(_changes(piece)[1:] | ~repeated[1:], True))
        yield pd.DataFrame({"doc": doc[begins], "place": string[begins] | ends - begins, "outer": False, "head": 0, "code": 0})
        outer = order[new]
        outer = outer[share[piece[outer]] != WHOLE_GROUP]
        yield pd.DataFrame({"doc": doc[outer], "place": string[outer], "outer": True, "head": head[outer], "code": code[outer]})

    return run


def _merged(length: int):
    @F.pandas_udf("array<struct<start: int, end: int>>")
    def merge(batch: pd.Series) -> pd.Series:
        """Byte ranges covered by the strings at the given places."""
        found = []
        for places in batch:
            places = np.sort(np.asarray(places))
            start = _start(places)
            end = np.maximum.accumulate(start + places % MOST + length)
            apart = np.append(True, start[1:] > end[:-1])
            found.append([{"start": a, "end": b} for a, b in zip(start[apart].tolist(), end[np.append(apart[1:], True)].tolist())])
        return pd.Series(found)

    return merge


def repeated_ranges(documents: DataFrame, key: str, text_column: str, length: int) -> DataFrame:
    """One row (``doc``, ``version``, ``ranges``) for each document with repeated strings."""
    texts = _texts(documents, key, text_column)
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = math.ceil(3 * size / length / BUCKET_ANCHORS) or 1
    anchors = texts.where(F.length("text") >= length).mapInPandas(_anchors(length), "lead long, piece long, doc long, place long")
    judged = written(
        anchors.repartitionByRange(buckets, "lead", "piece", "doc", "place").mapInPandas(
            _judge_anchors, "lead long, share long, doc long, place long, whole boolean"
        )
    )
    version = F.shiftrightunsigned("place", START_BITS + COUNT_BITS).alias("version")
    in_part = judged.where(~F.col("whole"))
    buckets = math.ceil(in_part.count() / BUCKET_PIECES) or 1
    pieces = in_part.groupBy("doc", version).agg(F.collect_list(F.struct("lead", "share", "place")).alias("pieces"))
    pieces = pieces.select("doc", "version", "pieces.lead", "pieces.share", "pieces.place")
    strings = written(
        texts.join(pieces, ["doc", "version"])
        .mapInPandas(_cut_pieces(length), "lead long, share long, doc long, place long, text binary")
        .repartitionByRange(buckets, "lead", "share")
        .mapInPandas(_judge_strings(length), "doc long, place long, outer boolean, head long, code long")
    )
    at = F.struct("doc", "place")
    across = (
        strings.where("outer")
        .withColumn("first", F.min(at).over(Window.partitionBy("head", "code")))
        .where(at != F.col("first"))
    )
    found = [rows.select("doc", "place") for rows in (judged.where("whole"), strings.where(~F.col("outer")), across)]
    return reduce(DataFrame.unionByName, found).groupBy("doc", version).agg(F.collect_list("place").alias("places")).select(
        "doc", "version", _merged(length)("places").alias("ranges")
    )


def _texts(documents: DataFrame, key: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return documents.select(_doc(key), _version(text).alias("version"), text.alias("text"))


def _doc(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc")


def _version(text: Column) -> Column:
    return F.crc32(text) % (1 << VERSION_BITS)


def mark_repeats(
    documents: DataFrame, key: str = "doc_id", text_column: str = "text", output: str = "repeats", length: int = LENGTH
) -> DataFrame:
    """``documents`` with the byte ranges of each text that repeat earlier text.

    A byte is in a range if a string of ``length`` bytes over it also starts
    earlier: in a document with a smaller id, or further up in the same one.
    ``output`` is an array of ``start`` and ``end`` (bytes of the UTF-8 text,
    end exclusive), in order and apart from each other, empty for texts
    without repeats and for null, empty and short ones.

    Ids are whole numbers; a missing id comes before all others.  Rows with
    the same id and text get the same ranges and don't count as repeats of
    each other; different texts with one id come in a fixed order.
    """
    found = written(repeated_ranges(documents, key, text_column, length)).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("ranges").alias("_ranges")
    )
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    none = F.array().cast("array<struct<start: int, end: int>>")
    return (
        documents.join(found, (_doc(key) == F.col("_doc")) & (_version(text) == F.col("_version")), "left")
        .withColumn(output, F.coalesce("_ranges", none))
        .drop("_doc", "_version", "_ranges")
    )


def without_ranges(text: Column, ranges: Column) -> Column:
    """The UTF-8 bytes of ``text`` outside ``ranges``; null texts are empty."""

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        kept = []
        for whole, gone in zip(texts, found):
            edges = [0, *(edge for r in gone for edge in (r["start"], r["end"])), len(whole)]
            kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.Series(kept, dtype=object)

    text = F.coalesce(text.cast("binary"), F.lit(b""))
    return F.when(F.size(ranges) > 0, cut(text, ranges)).otherwise(text)
