"""Helpers that several corpus operators use: table reading, kept tables,
bounded training samples and connected components."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.plans.storage import shared_dir

#: Every fifth document, by checksum of its id, is never learned from.
HOLD_OUT_FOLDS = 5
#: Groups in which the rows of a label are ranked, one after the other; each divides the one before.
RANKED_IN = (4096, 64, 1)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there,
    so that later steps neither repeat its work nor depend on an executor."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder.  Unlike ``kept``, its size is
    known, so Spark can choose how to join it."""
    path = f"{shared_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def held_out(key: Column) -> Column:
    """True for the fifth of the keys that models are tested on."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % HOLD_OUT_FOLDS == 0


def labelled_texts(texts: DataFrame, labels: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` labelled keys for each label value.

    ``labels`` holds ``key`` and ``label``; rows with a null in either are
    left out, and so are held-out keys.  The choice follows a hash of the key,
    so it is the same in every run.  The bound makes the chosen keys small
    enough to send to every executor, and the texts stay where they are.
    A label is ranked in many groups first, so one that most rows share is no
    heavier for a task than others.
    """
    code = F.xxhash64(key)
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out(F.col(key))).select(key, label).distinct()
    for groups in RANKED_IN:
        order = Window.partitionBy(label, F.pmod(code, F.lit(groups))).orderBy(code, key)
        chosen = chosen.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label).drop("_place")
    return texts.join(F.broadcast(chosen), key)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (``node``, ``root``).

    Returns one row (``node``, ``root``) for each node that is not the least
    of its component, with the component's least node as ``root``.  Each round
    first ties every larger neighbour of a node to the node's least neighbour,
    then every smaller one, until nothing changes.  A round never makes more
    rows than it reads, so one huge component is no heavier than many small
    ones, and each round starts from a written table.
    """
    stars = kept(
        links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        .where(F.col("node") != F.col("root"))
        .distinct()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == seen or state[0] == 0:
            return stars
        seen = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        stars = kept(
            larger.join(least, "node")
            .select(
                F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
                F.col("least").alias("root"),
            )
            .distinct()
        )


class Forest:
    """Groups of linked positions in one block of rows.

    Keeps one root per group instead of the links themselves, so a block in
    which everything is alike yields one row per member, not one per pair.
    """

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right = left[apart], right[apart]
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(higher := self.root[self.root], self.root):
                self.root = higher
