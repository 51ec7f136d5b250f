"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits, cut into
``max_bits + 1`` segments laid in a ring, have a segment from which every run
of consecutive segments stays within its proportional share of the budget.
The first segment of that run is equal in both, so fingerprints meet in a
bucket for each segment value; the shares of the longer runs drop most pairs
there before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.shared import Forest, components, kept, written

BITS = 64
SEED = 42
#: Fingerprints of one bucket that a task compares with each other.
BUCKET_ROWS = 32_768


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the ``shingle``-word shingles of a UTF-8 text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65_536):
        block = hashes[start : start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """One row (``id``, ``print``) for each document."""

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return documents.select(
        F.col(id_column).alias("id"), printed(F.col(text_column).cast("binary")).alias("print")
    )


def _segments(count: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each segment."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _link_buckets(max_bits: int):
    """Links within the buckets of a partition sorted by bucket."""
    segments = _segments(max_bits + 1)
    masks = np.array([((1 << width) - 1) << low for low, width in segments], np.uint64)

    def linked(bucket: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        forest, first, step = Forest(len(bucket)), bucket >> 32, 1
        at = np.flatnonzero(bucket[:-1] == bucket[1:])
        while len(at):
            near, used = at, np.zeros(len(at), np.int64)
            differ = prints[near] ^ prints[near + step]
            for run in range(1, len(segments)):
                used = used + np.bitwise_count(differ & masks[(first[near] + run) % len(segments)])
                within = used * len(segments) <= (run + 1) * max_bits
                near, used, differ = near[within], used[within], differ[within]
            forest.link(near, near + step)
            step += 1
            at = at[at + step < len(bucket)]
            at = at[bucket[at] == bucket[at + step]]
        tied = np.flatnonzero(forest.root != np.arange(len(bucket)))
        return pd.DataFrame({"node": prints[tied].view(np.int64), "root": prints[forest.root[tied]].view(np.int64)})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for frame in frames:
            if len(frame):
                bucket = np.concatenate([bucket, frame["bucket"].to_numpy()])
                prints = np.concatenate([prints, frame["print"].to_numpy().view(np.uint64)])
                whole = np.searchsorted(bucket, bucket[-1])  # the last bucket may go on in the next frame
                yield linked(bucket[:whole], prints[:whole])
                bucket, prints = bucket[whole:], prints[whole:]
        yield linked(bucket, prints)

    return run


def near_links(prints: DataFrame, max_bits: int = 2, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``node``, ``root``) that connect every two of the distinct
    fingerprints ``print`` that differ in at most ``max_bits`` bits, directly
    or through others that are as near.

    A bucket of more than ``bucket_rows`` fingerprints isn't compared in one
    task.  Its fingerprints are instead listed under every value within half
    of ``max_bits`` of them; near fingerprints share such a value, and all
    that share one are near.  This finds the same links, and a group then has
    at most as many members as there are such changes.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    buckets = [
        F.shiftrightunsigned("print", low).bitwiseAND((1 << width) - 1) + F.lit(i << 32)
        for i, (low, width) in enumerate(_segments(max_bits + 1))
    ]
    listed = prints.select("print", F.explode(F.array(*buckets)).alias("bucket"))
    crowded = listed.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket")
    compared = (
        listed.join(crowded, "bucket", "left_anti")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("bucket", "print")
        .mapInPandas(_link_buckets(max_bits), "node long, root long")
    )
    changes = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    signed = [change - (1 << BITS) if change >> (BITS - 1) else change for change in changes]
    spread = (
        listed.join(crowded, "bucket", "left_semi")
        .select("print")
        .distinct()
        .select("print", F.explode(F.array(*map(F.lit, signed))).alias("change"))
        .groupBy(F.col("print").bitwiseXOR(F.col("change")).alias("value"))
        .agg(F.collect_set("print").alias("near"))
        .where(F.size("near") > 1)
        .select(F.explode("near").alias("node"), F.array_min("near").alias("root"))
    )
    return compared.unionByName(spread)


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per document: ``id``, ``print`` (the fingerprint as a
    signed integer) and ``component`` (the least id of the group).  Copies are
    compared once.  Null and empty texts, and texts without words, have
    fingerprint 0 and are grouped like any other.  A null id is never a
    component, except in a group without other ids.
    """
    return _grouped(documents, id_column, text_column, shingle, max_bits, bucket_rows).select("id", "print", "component")


def _grouped(documents: DataFrame, id_column: str, text_column: str, shingle: int, max_bits: int, bucket_rows: int) -> DataFrame:
    """As ``near_duplicates``, with ``root``, a fingerprint that stands for the group."""
    printed = kept(fingerprints(documents, id_column, text_column, shingle))
    distinct = kept(printed.groupBy("print").agg(F.min("id").alias("least")))
    roots = components(near_links(distinct.select("print"), max_bits, bucket_rows))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    return printed.join(rooted.join(named, "root").select("print", "component", "root"), "print")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """``documents`` with exactly one row of each group: the one with the least id
    among those that have an id of their own.

    A group in which every id is missing or shared by several rows keeps one
    of these rows.
    """
    groups = kept(_grouped(documents, id_column, text_column, shingle, max_bits, bucket_rows))
    unclear = groups.groupBy("id").count().where(F.col("id").isNull() | (F.col("count") > 1)).select(F.col("id").alias("of"))
    stays = written(
        groups.join(unclear.withColumn("unclear", F.lit(True)), F.col("id").eqNullSafe(F.col("of")), "left")
        .groupBy("root")
        .agg(F.min(F.struct(F.col("unclear").isNotNull().alias("unclear"), "id", "print")).alias("row"))
        .select("row.*")
    )
    found = documents.join(stays.where(~F.col("unclear")), F.col(id_column) == F.col("id"), "left_semi")
    shared = stays.where("unclear")
    if shared.isEmpty():
        return found
    rows = documents.join(shared, F.col(id_column).eqNullSafe(F.col("id")), "left_semi")

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    same = F.col(id_column).eqNullSafe(F.col("id")) & (F.col("_print") == F.col("print"))
    one_each = (
        rows.withColumn("_print", printed(F.col(text_column).cast("binary")))
        .join(shared, same, "left_semi")
        .dropDuplicates([id_column, "_print"])
    )
    return found.unionByName(one_each.drop("_print"))
