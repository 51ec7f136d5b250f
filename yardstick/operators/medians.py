"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares of a group between which its middle values certainly lie, and the
#: accuracy of the estimates of these two: one in ACCURACY of the group's rows.
AROUND_MIDDLE = (0.4995, 0.5005)
ACCURACY = 10_000


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``; a null key equals a null, as it does in ``groupBy``."""
    named = {key: f"_key_{key}" for key in keys}
    same = reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(other)) for key, other in named.items()))
    return left.join(right.withColumnsRenamed(named), same, how).drop(*named.values())


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per group with any non-null ``value``: the ``keys`` and ``median``,
    the mean of the middle two values when their number is even.

    Sketches first tell a narrow range that holds the middle of each group.
    Only the distinct values in that range are then put in order, so no task
    ever sorts a whole group.  Rows with a null key form groups of their own.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    ranges = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_size"), F.percentile_approx("_value", list(AROUND_MIDDLE), ACCURACY).alias("_range")
    )
    # All values below the range fall into one row per group, which comes first.
    counted = (
        join_groups(rows, ranges, keys)
        .where(F.col("_value") <= F.col("_range")[1])
        .groupBy(*keys, "_size", F.when(F.col("_value") >= F.col("_range")[0], F.col("_value")).alias("_value"))
        .count()
    )
    in_order = Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first())
    up_to = F.col("_up_to")
    lower = F.min(F.when(up_to >= F.ceil(F.col("_size") / 2), F.col("_value")))
    upper = F.min(F.when(up_to >= F.floor(F.col("_size") / 2) + 1, F.col("_value")))
    return (
        counted.withColumn("_up_to", F.sum("count").over(in_order))
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )
