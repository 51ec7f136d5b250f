"""Projections made in the past: the goal track month by month, and how well
each October's projection foretold the closed year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, DID_NOT_MEET, IMPROVING, MET_GOAL, NOT_IMPROVING
from yardstick.functions.columns import direction_verdict, project_full_year, rate
from yardstick.operators import outcomes, seasonality
from yardstick.operators.medians import exact_medians, join_groups
from yardstick.operators.prepare import can_be_scored
from yardstick.plans import inputs


def goal_track_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and month, how many indicators are on course to meet target.

    Each month's values are projected with the share of the year that the
    indicator had usually reached by that month in earlier years.  The track
    starts in the second fiscal year of the export, the first with a year to
    learn from.
    """
    columns = inputs.LEARNING_COLUMNS + ("reporting_agency", "service", "direction", "target")
    obs = inputs.observations(spark, data_dir, columns)
    start = date(DEFAULT.current_year - 6, DEFAULT.close_month + 1, 1)
    projected = (
        seasonality.shares_known_then(obs, inputs.flag_overrides(spark, data_dir))
        .where(F.col("value_date").between(F.lit(start), F.lit(DEFAULT.as_of)) & can_be_scored())
        .withColumn("projected", project_full_year("value_ytd", "share"))
    )
    verdict = direction_verdict("direction", "projected", "target", MET_GOAL, DID_NOT_MEET)
    judged = projected.select("reporting_agency", "service", "value_date", verdict.alias("verdict"))
    # Counted per service first, so that a service with many units doesn't multiply its indicators' rows.
    by_service = judged.groupBy("reporting_agency", "service", "value_date").agg(
        F.count_if(F.col("verdict") == MET_GOAL).alias("goal_met"),
        F.count_if(F.col("verdict") == DID_NOT_MEET).alias("goal_not_met"),
        F.count_if(F.col("verdict").isNull()).alias("goal_unknown"),
    )
    counts = (
        outcomes.attach_units(by_service, inputs.crosswalk(spark, data_dir))
        .groupBy("agency_code", "value_date")
        .agg(*[F.sum(name).alias(name) for name in ("goal_met", "goal_not_met", "goal_unknown")])
    )
    return counts.withColumn("success_rate", rate("goal_met", F.col("goal_met") + F.col("goal_not_met")))


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed fiscal year and measurement type, how well the projection made
    in October foretold the June total and the verdicts.

    Each year is projected only with what was known that October, and with
    the override lists as they are now.  All years are judged in one pass.
    """
    obs = inputs.learning_rows(spark, data_dir, also=["direction", "service", "target"])
    known = seasonality.shares_known_then(obs, inputs.flag_overrides(spark, data_dir))
    month, closing = F.month("value_date"), F.when(F.month("value_date") == DEFAULT.close_month, F.col("value_ytd"))
    by_year = Window.partitionBy("indicator_id").orderBy("fiscal_year")
    with_totals = known.withColumns(
        {
            "total": F.max(closing).over(by_year.rangeBetween(0, 0)),
            "before": F.max(closing).over(by_year.rangeBetween(-1, -1)),
        }
    )
    years = DEFAULT.history_years(5)
    octobers = with_totals.where(
        (month == DEFAULT.partial_month) & F.col("fiscal_year").between(years[0], years[-1]) & can_be_scored()
    )
    listed = inputs.scale_overrides(spark, data_dir).select("indicator_id", F.col("scale").alias("listed_share"), F.lit(True).alias("listed"))
    share = seasonality.corrected_share(
        F.col("learned"), F.col("share"), F.coalesce("listed", F.lit(False)), F.col("listed_share"), DEFAULT
    )
    judged = (
        octobers.join(listed, "indicator_id", "left")
        .withColumn("projected", project_full_year(F.col("value_ytd"), share))
        .where(F.col("projected").isNotNull() & F.col("total").isNotNull())
    )

    def same_verdict(benchmark: str, good: str, bad: str):
        foretold, came = (direction_verdict("direction", value, benchmark, good, bad) for value in ("projected", "total"))
        return F.col(benchmark).isNotNull() & foretold.eqNullSafe(came)

    keys = ["fiscal_year", "measurement_type"]
    counts = judged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("indicators"),
        F.count("target").alias("goal_judged"),
        F.count_if(same_verdict("target", MET_GOAL, DID_NOT_MEET)).alias("goal_confirmed"),
        F.count("before").alias("trend_judged"),
        F.count_if(same_verdict("before", IMPROVING, NOT_IMPROVING)).alias("trend_confirmed"),
    )
    error = F.try_divide(F.abs(F.col("projected") - F.col("total")), F.abs("total"))
    medians = exact_medians(judged.withColumn("error", error), keys, "error")
    return join_groups(counts, medians, keys, "left").select(
        *keys, "indicators", F.col("median").alias("median_error"), "goal_judged", "goal_confirmed", "trend_judged", "trend_confirmed"
    )
