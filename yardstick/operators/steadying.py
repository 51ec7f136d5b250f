"""Steadier October shares: the mean of few yearly ratios is drawn towards the
mean of similar indicators.

An indicator with one closed year has a share as uncertain as that year was
unusual.  Within each group, the variance of ratios from year to year is set
against the variance between indicators; both together say how far a share
learned from n years can be trusted: n / (n + within / between).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import rate


def with_group(candidates: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Add each candidate indicator's ``group``: its latest measurement type, or
    ``other`` if that isn't one whose shares are usually learned."""
    latest = F.max_by("measurement_type", "value_date").over(Window.partitionBy("indicator_id"))
    return candidates.withColumn("group", F.when(latest.isin(*cfg.scalable_types), latest).otherwise(F.lit("other")))


def share_statistics(ratio: Column | str) -> list[Column]:
    """Aggregates over an indicator's yearly ratios that ``steady_shares`` needs."""
    return [F.count(ratio).alias("years"), F.avg(ratio).alias("plain_scale"), F.var_pop(ratio).alias("_spread")]


def steady_shares(series: DataFrame, groups: Sequence[str] = ("group",)) -> DataFrame:
    """Add ``scale``, each share after it was drawn towards its group's mean.

    ``series`` has one row per indicator with its ``share_statistics``.  One
    without any ratio takes the group's mean.  A plain share of 0 stays: nothing
    is reported by October, so nothing can be projected.  So does every share of
    a group in which no indicator has two ratios or only one has any.  Groups
    must be few, as those of ``with_group`` are: their means are broadcast.
    """
    n, mean = F.col("years"), F.col("plain_scale")
    totals = series.where(n > 0).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_series"),
        F.sum(n).alias("_ratios"),
        F.sum(n * n).alias("_squares"),
        (F.sum(n * mean) / F.sum(n)).alias("_mean"),
        F.sum(n * mean * mean).alias("_moment"),
        rate(F.sum(n * F.col("_spread")), F.sum(n - 1)).alias("_within"),
    )
    apart = F.col("_moment") - F.col("_ratios") * F.col("_mean") ** 2 - (F.col("_series") - 1) * F.col("_within")
    between = F.greatest(rate(apart, F.col("_ratios") - F.col("_squares") / F.col("_ratios")), F.lit(0.0))
    known = totals.select(*groups, "_mean", "_within", F.when(F.col("_series") > 1, between).alias("_between"))
    trust = F.coalesce(rate(n * F.col("_between"), n * F.col("_between") + F.col("_within")), F.lit(1.0))
    scale = (
        F.when(n == 0, F.col("_mean"))
        .when(mean == 0, mean)
        .otherwise(trust * mean + (1 - trust) * F.col("_mean"))
    )
    steady = series.join(F.broadcast(known), list(groups), "left").withColumn("scale", scale)
    return steady.drop("_spread", "_mean", "_within", "_between")
