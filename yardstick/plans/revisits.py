"""The analysis run again: for other dates, with saved shares, from a stored
table, and as things stood at an earlier day."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, IMPROVING, MET_GOAL, DID_NOT_MEET, NOT_IMPROVING, ScoringConfig
from yardstick.functions.columns import rate
from yardstick.operators import outcomes, rollups, seasonality
from yardstick.operators.prepare import clean_observations
from yardstick.plans import inputs, scoring
from yardstick.plans.storage import job_dir
from yardstick.sources.sinks import write_scale_factors
from yardstick.sources.tables import read_table

#: Months after the as-of month in which late entries are followed.
FOLLOWED_MONTHS = 15
#: Buckets of the stored observation table.
BUCKETS = 64


def agency_results(scored: DataFrame) -> DataFrame:
    """Verdict counts, totals and rates per scope (all, critical) and agency."""
    scopes = F.when(F.col("critical"), F.array(F.lit("all"), F.lit("critical"))).otherwise(F.array(F.lit("all")))
    counts = scored.withColumn("scope", F.explode(scopes)).groupBy("scope", "agency_code").agg(*rollups.verdict_count_aggs())
    return rollups.with_totals_and_rates(counts).select("scope", "agency_code", *rollups.COUNT_COLUMNS, *rollups.RATE_COLUMNS)


def repeat_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The agency results of three runs: last October with shares learned from what
    was known then, this October with the shares saved by that run, and the
    closed year without any.

    Shares are written to the job folder as ``scale_factors``.
    """
    saved = f"{job_dir(spark, 'repeat_analysis', data_dir, out_dir)}/scale_factors"
    year = DEFAULT.as_of.year
    earlier = replace(DEFAULT, as_of=date(year - 1, DEFAULT.partial_month, 1))
    write_scale_factors(scoring.learn_scale_factors(spark, data_dir, earlier), saved)
    runs = {
        "learned": replace(earlier, saved_scales=saved),
        "saved": replace(DEFAULT, saved_scales=saved),
        "none": DEFAULT.closed_year(year),
    }

    def results(scales: str, cfg: ScoringConfig) -> DataFrame:
        found = agency_results(scoring.scored_indicators(spark, data_dir, cfg))
        return found.select(F.lit(cfg.as_of).alias("as_of"), F.lit(scales).alias("scales"), *found.columns)

    return reduce(DataFrame.unionByName, (results(*run) for run in runs.items()))


def store_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "yardstick_observations", buckets: int = BUCKETS
) -> DataFrame:
    """Clean the export once and store it as a table bucketed by indicator.

    Jobs that name the table in ``ScoringConfig.stored_observations`` read it
    without cleaning or shuffling observations.  Fails if an indicator and
    date hold two different rows.
    """
    path = f"{job_dir(spark, 'store_observations', data_dir, out_dir)}/observations"
    rows = clean_observations(read_table(spark, data_dir, "observations"), inputs.SCORING_COLUMNS, partitions=buckets)
    writer = rows.write.mode("overwrite").bucketBy(buckets, "indicator_id")
    writer.sortBy("indicator_id", "value_date").option("path", path).saveAsTable(table)
    return spark.table(table)


def score_stored_indicators(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned export by indicator, and score all indicators from the stored table."""
    store_observations(spark, data_dir, out_dir)
    return scoring.score_indicators(spark, data_dir, replace(DEFAULT, stored_observations="yardstick_observations"))


def _in_state(indicator_id: Column, state: Column) -> Column:
    """Id of an indicator as known in one month; scoring treats each as a series of its own."""
    return F.shiftleft(indicator_id, 4).bitwiseOR(state.cast("long"))


def _in_all_states(listed: DataFrame) -> DataFrame:
    states = F.explode(F.sequence(F.lit(0), F.lit(FOLLOWED_MONTHS)))
    return listed.withColumn("_state", states).withColumn("indicator_id", _in_state(F.col("indicator_id"), F.col("_state"))).drop("_state")


def scorecard_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agency scorecard as it stood at the end of each of 15 months, and how it
    differs from the final one.

    An indicator is scored once for each month in which any of its rows was
    entered, from the rows entered by then; its result stands until the next
    such month.  All months are scored in one pass.  Ids must be below 2**59.
    """
    also = ["reporting_agency", "service", "direction", "critical", "target", "created_on"]
    created, as_of = F.col("created_on"), DEFAULT.as_of
    months = (F.year(created) - as_of.year) * 12 + F.month(created) - as_of.month
    entered = F.least(F.greatest(months, F.lit(0)), F.lit(FOLLOWED_MONTHS))
    rows = inputs.learning_rows(spark, data_dir, also=also).withColumn("_entered", entered)
    states = F.collect_set("_entered").over(Window.partitionBy("indicator_id"))
    rows = (
        rows.withColumn("_states", states)
        .withColumn("_state", F.explode(F.filter("_states", lambda state: state >= F.col("_entered"))))
        .withColumn("indicator_id", _in_state(F.col("indicator_id"), F.col("_state")))
        .withColumns({name: F.lit(None).cast("string") for name in ("indicator_name", "goal")})
    )
    flags, scales = (_in_all_states(read(spark, data_dir)) for read in (inputs.flag_overrides, inputs.scale_overrides))
    scored = outcomes.indicator_outcomes(rows, seasonality.scale_factors(rows, flags, scales), inputs.crosswalk(spark, data_dir))
    state = F.struct(F.col("indicator_id").bitwiseAND(15).alias("month"), "goal_verdict", "trend_1y")
    by_row = scored.groupBy(F.shiftright("indicator_id", 4), "agency_code", "unit_code", "unit_name").agg(
        F.sort_array(F.collect_list(state)).alias("states")
    )
    month = F.explode(F.sequence(F.lit(0), F.lit(FOLLOWED_MONTHS - 1)))
    followed = (
        by_row.select("agency_code", "states", month.alias("month"))
        .withColumn("_by_then", F.filter("states", lambda s: s["month"] <= F.col("month")))
        .withColumns({"then": F.get("_by_then", F.size("_by_then") - 1), "final": F.get("states", F.size("states") - 1)})
    )
    there = F.col("then").isNotNull()
    goal, trend = F.col("then.goal_verdict"), F.col("then.trend_1y")
    counts = followed.groupBy("month", "agency_code").agg(
        F.count_if(~there).alias("missing"),
        F.count_if(goal == MET_GOAL).alias("goal_met"),
        F.count_if(goal == DID_NOT_MEET).alias("goal_not_met"),
        F.count_if(there & goal.isNull()).alias("goal_unknown"),
        F.count_if(trend == IMPROVING).alias("improving_1y"),
        F.count_if(trend == NOT_IMPROVING).alias("not_improving_1y"),
        F.count_if(there & trend.isNull()).alias("unknown_1y"),
        F.count_if(there & ~goal.eqNullSafe(F.col("final.goal_verdict"))).alias("goal_revised"),
        F.count_if(there & ~trend.eqNullSafe(F.col("final.trend_1y"))).alias("trend_1y_revised"),
    )
    total = F.col("improving_1y") + F.col("not_improving_1y") + F.col("unknown_1y")
    return counts.select(
        F.last_day(F.add_months(F.lit(as_of), F.col("month"))).alias("known_on"),
        "agency_code",
        "missing",
        "goal_met",
        "goal_not_met",
        "goal_unknown",
        rate("goal_met", F.col("goal_met") + F.col("goal_not_met")).alias("success_rate"),
        "improving_1y",
        "not_improving_1y",
        "unknown_1y",
        rate("improving_1y", total).alias("improvement_rate_1y"),
        "goal_revised",
        "trend_1y_revised",
    )
