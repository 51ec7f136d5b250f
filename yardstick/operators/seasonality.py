"""Learning the share of the full-year total that a cumulative indicator has
usually reached by the partial month (October).

For every cumulative indicator and fiscal year, the October year-to-date value
is divided by the same year's June (closing) total; the indicator's share is
the unweighted mean of those yearly ratios.  Analyst corrections then apply:

* the flag list overrides the source's additive tag on all rows of an id, and
  makes the id eligible whatever its measurement type;
* the scale list replaces the learned share of a listed id with a fixed
  replacement (0.333), and appends listed ids that have no learned share.

All steps are per-indicator aggregates over input that
``clean_observations`` has already partitioned by indicator_id, so the whole
chain runs without another shuffle of the observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import rate


def effective_flags(obs: DataFrame, flags: DataFrame) -> DataFrame:
    """Add ``listed`` (id is in the flag list) and ``effective_additive``.

    ``flags`` is a cleaned flag list (one row per id).  A listed id takes the
    listed flag on all its rows, true or false; other rows keep their tag.
    """
    listed = flags.select("indicator_id", F.col("additive").alias("_override"), F.lit(True).alias("listed"))
    return (
        obs.join(listed, "indicator_id", "left")
        .withColumn("listed", F.coalesce(F.col("listed"), F.lit(False)))
        .withColumn("effective_additive", F.coalesce(F.col("_override"), F.col("additive")))
        .drop("_override")
    )


def can_be_learned(cfg: ScoringConfig = DEFAULT) -> Column:
    """Whether a row of ``effective_flags`` may teach a share: it is effectively
    additive, and its measurement type is scalable or its id is in the flag list."""
    return F.col("effective_additive") & (F.col("measurement_type").isin(*cfg.scalable_types) | F.col("listed"))


def cumulative_candidates(obs: DataFrame, flags: DataFrame | None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Rows from which shares are learned.

    Those of ``can_be_learned`` in the partial or closing month.  Null values
    are kept: an id whose candidate values are all null is still learned, with
    a null share.  ``flags=None`` trusts the source's tags.
    """
    if flags is None:
        df = obs.withColumn("listed", F.lit(False)).withColumn("effective_additive", F.col("additive"))
    else:
        df = effective_flags(obs, flags)
    return df.filter(can_be_learned(cfg) & F.month("value_date").isin(cfg.partial_month, cfg.close_month))


def shares_known_then(obs: DataFrame, flags: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Each row of ``obs`` with the share that could be learned by its date.

    ``share`` is the unweighted mean, over the fiscal years before the row's
    own, of the same calendar month's value as a part of that year's closing
    value; years without such a ratio are skipped.  ``learned`` tells whether
    the indicator had any row to learn from by then.  All windows are within an
    indicator, by which clean observations are already partitioned: the first
    follows the order they are in, the others share one sort by fiscal year.
    """
    rows = effective_flags(obs, flags).withColumn("_teaches", F.coalesce(can_be_learned(cfg), F.lit(False)))
    month = F.month("value_date")
    known = F.when(F.col("_teaches"), F.col("value_ytd"))
    so_far = Window.partitionBy("indicator_id").orderBy("value_date")
    by_year = Window.partitionBy("indicator_id").orderBy("fiscal_year")
    closing = F.max(F.when(month == cfg.close_month, known)).over(by_year.rangeBetween(0, 0))
    earlier = by_year.rangeBetween(Window.unboundedPreceding, -1)
    means = [F.avg(F.when(month == number, F.col("_ratio"))).over(earlier) for number in range(1, 13)]
    return (
        rows.withColumn("learned", F.max("_teaches").over(so_far))
        .withColumn("_ratio", rate(known, closing))
        .withColumn("_means", F.array(*means))
        .withColumn("share", F.get("_means", month - 1))
        .drop("_teaches", "_ratio", "_means", "listed", "effective_additive")
    )


def period_ratios(candidates: DataFrame, cfg: ScoringConfig = DEFAULT, also: Sequence[str] = ()) -> DataFrame:
    """Per candidate id and fiscal year: October value, June value and their ratio.

    Pairs never cross fiscal years.  The ratio is null when either value is
    missing or June is 0.  ``also`` names columns to keep that are the same in
    all rows of an id.
    """
    month = F.month("value_date")
    v = F.col("value_ytd")
    return (
        candidates.groupBy("indicator_id", *also, "fiscal_year")
        .agg(
            F.max(F.when(month == cfg.partial_month, v)).alias("october"),
            F.max(F.when(month == cfg.close_month, v)).alias("june"),
        )
        .withColumn("ratio", rate("october", "june"))
    )


def mean_period_ratio(ratios: DataFrame) -> DataFrame:
    """Unweighted mean of each id's yearly ratios, skipping missing ones."""
    return ratios.groupBy("indicator_id").agg(
        F.avg("ratio").alias("scale"), F.count("ratio").alias("years")
    )


def corrected_share(learned: Column, share: Column, listed: Column, listed_share: Column, cfg: ScoringConfig) -> Column:
    """The share in force: a learned one is replaced if its id is ``listed``, and
    an id that was not learned takes the listed share."""
    replacement = F.lit(cfg.replacement_scale).cast("double") if cfg.replacement_scale is not None else listed_share
    return F.when(learned & listed, replacement).when(learned, share).otherwise(listed_share)


def apply_scale_overrides(learned: DataFrame, scales: DataFrame | None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Replace listed learned shares and append listed ids that were not learned.

    Output: indicator_id, scale, source (learned, replaced or appended),
    learned_scale (before overrides), years.
    """
    learned = learned.withColumn("_learned", F.lit(True))
    if scales is None:
        return learned.select(
            "indicator_id",
            "scale",
            F.lit("learned").alias("source"),
            F.col("scale").alias("learned_scale"),
            "years",
        )
    listed = scales.select("indicator_id", F.col("scale").alias("listed_scale"), F.lit(True).alias("_listed"))
    both = learned.join(listed, "indicator_id", "full")
    is_learned = F.coalesce(F.col("_learned"), F.lit(False))
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    return both.select(
        "indicator_id",
        corrected_share(is_learned, F.col("scale"), is_listed, F.col("listed_scale"), cfg).alias("scale"),
        F.when(is_learned & is_listed, F.lit("replaced"))
        .when(is_learned, F.lit("learned"))
        .otherwise(F.lit("appended"))
        .alias("source"),
        F.col("scale").alias("learned_scale"),
        F.coalesce(F.col("years"), F.lit(0)).cast("bigint").alias("years"),
    )


def scale_factors(
    obs: DataFrame,
    flags: DataFrame | None,
    scales: DataFrame | None,
    cfg: ScoringConfig = DEFAULT,
) -> DataFrame:
    """The corrected share table: one row per learned or listed indicator.

    ``obs`` are clean observations; ``flags`` and ``scales`` cleaned override
    lists, or None for a naive first pass.
    """
    candidates = cumulative_candidates(obs, flags, cfg)
    learned = mean_period_ratio(period_ratios(candidates, cfg))
    return apply_scale_overrides(learned, scales, cfg)
