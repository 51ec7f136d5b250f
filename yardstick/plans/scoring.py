"""Learning shares, projecting and judging indicators, and the scorecards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.operators import outcomes, rollups, seasonality
from yardstick.plans import inputs


def scales(spark: SparkSession, data_dir: str, obs: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """The shares in force: the saved table if the run names one, else learned from
    clean observations and corrected by both override lists."""
    if cfg.saved_scales:
        return spark.read.parquet(cfg.saved_scales).select("indicator_id", "scale")
    return seasonality.scale_factors(
        obs, inputs.flag_overrides(spark, data_dir), inputs.scale_overrides(spark, data_dir), cfg
    )


def scored_indicators(
    spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT, years: Sequence[int] | None = None
) -> DataFrame:
    """The full indicator outcome table with working columns."""
    si = inputs.scoring_inputs(spark, data_dir, cfg)
    return outcomes.indicator_outcomes(
        si.snapshot, scales(spark, data_dir, si.learning, cfg), inputs.crosswalk(spark, data_dir, cfg), cfg, si.history, years
    )


def learn_scale_factors(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Per cumulative indicator, the share of its closed-year total usually
    reached by October, with the analyst's flag and scale corrections."""
    cfg = replace(cfg, saved_scales=None)
    learning = inputs.scoring_inputs(spark, data_dir, cfg).learning
    return scales(spark, data_dir, learning, cfg).select("indicator_id", "scale", "source")


def score_indicators(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Project each in-scope October value to a full year and judge it against
    target, last year and the three- and five-year means."""
    years = cfg.history_years(5)
    return scored_indicators(spark, data_dir, cfg).select(
        *outcomes.OUTCOME_COLUMNS, *[f"fy_{y}" for y in years], *outcomes.VERDICT_COLUMNS
    )


def indicator_report(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """As ``score_indicators``, with six closed years and the projection as the
    current one, in the column order of the published report."""
    closed = sorted(cfg.history_years(6))
    before, after = outcomes.OUTCOME_COLUMNS[:-2], outcomes.OUTCOME_COLUMNS[-2:]
    current = F.col("projected").alias(f"fy_{cfg.current_year}")
    return scored_indicators(spark, data_dir, cfg, years=closed).select(
        *before, *[f"fy_{year}" for year in closed], current, *after, *outcomes.VERDICT_COLUMNS
    )


def _scorecard_inputs(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT):
    return scored_indicators(spark, data_dir, cfg), inputs.crosswalk(spark, data_dir, cfg)


def unit_scorecard_all(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Per budget unit and reporting agency: verdict counts and rates of all
    indicators beside the unit's headcount and vacancy rate."""
    scored, xwalk = _scorecard_inputs(spark, data_dir, cfg)
    staffing = inputs.table(spark, data_dir, "unit_staffing")
    return rollups.sort_unit_report(rollups.unit_scorecard(scored, staffing, xwalk))


def unit_scorecard_critical(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """As ``unit_scorecard_all``, for critical indicators only."""
    scored, xwalk = _scorecard_inputs(spark, data_dir, cfg)
    staffing = inputs.table(spark, data_dir, "unit_staffing")
    return rollups.sort_unit_report(rollups.unit_scorecard(scored, staffing, xwalk, critical_only=True))


def agency_scorecard_all(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Per budget agency: verdict counts and rates of all indicators beside the
    agency's headcount and vacancy rate."""
    staffing = inputs.table(spark, data_dir, "agency_staffing")
    return rollups.sort_agency_report(rollups.agency_scorecard(scored_indicators(spark, data_dir, cfg), staffing))


def agency_scorecard_critical(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """As ``agency_scorecard_all``, for critical indicators only: the headline
    report setting each agency's success on its critical indicators beside
    its vacancy rate."""
    staffing = inputs.table(spark, data_dir, "agency_staffing")
    return rollups.sort_agency_report(
        rollups.agency_scorecard(scored_indicators(spark, data_dir, cfg), staffing, critical_only=True)
    )


def agency_goal_critical(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Per agency, how many critical indicators are on course to meet target,
    with the success rate and the vacancy rate."""
    return agency_scorecard_critical(spark, data_dir, cfg).select(
        "agency_code",
        "agency_name",
        "vacancy_rate",
        "goal_met",
        "goal_not_met",
        "goal_unknown",
        "goal_total",
        "success_rate",
    )


def current_snapshot(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """The October 2022 reports that can be scored: a value, a desired direction
    and a service."""
    from yardstick.operators.prepare import current_snapshot as snapshot

    obs = inputs.scoring_inputs(spark, data_dir, cfg).snapshot
    return snapshot(obs, cfg).select(
        "indicator_id", "reporting_agency", "service", "direction", "critical", "measurement_type", "value_ytd", "target"
    )


def current_projection(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Every in-scope October 2022 value projected to a full year with its learned share."""
    si = inputs.scoring_inputs(spark, data_dir, cfg)
    snap = outcomes.project_snapshot(si.snapshot, scales(spark, data_dir, si.learning, cfg), cfg)
    return snap.select("indicator_id", "value_ytd", "scale", "projected")


def goal_verdicts(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Each in-scope projection judged against its target in the desired direction."""
    from yardstick.config import DID_NOT_MEET, MET_GOAL
    from yardstick.functions.columns import direction_verdict

    si = inputs.scoring_inputs(spark, data_dir, cfg)
    snap = outcomes.project_snapshot(si.snapshot, scales(spark, data_dir, si.learning, cfg), cfg)
    verdict = direction_verdict("direction", "projected", "target", MET_GOAL, DID_NOT_MEET)
    return snap.select("indicator_id", "direction", "projected", "target", verdict.alias("verdict"))


def year_end_totals(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Each indicator's June (closed-year) total for every fiscal year before the current one."""
    return outcomes.year_end_totals(inputs.scoring_inputs(spark, data_dir, cfg).history, cfg)


def baseline_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and fiscal year, the mean closed-year total of the previous
    one, three and five years.

    Each closed-year total is sent to the five following years it is a
    baseline of (a fixed fan-out of five), then averaged per (id, year); no
    window over an unbounded history is needed.
    """
    history = inputs.scoring_inputs(spark, data_dir).history
    totals = outcomes.year_end_totals(history).filter(F.col("total").isNotNull())
    first, last = DEFAULT.current_year - 5, DEFAULT.current_year
    fanned = totals.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(5)))).withColumn(
        "target_year", F.col("fiscal_year") + F.col("lag")
    )
    fanned = fanned.filter(F.col("target_year").between(first, last))
    lag, t = F.col("lag"), F.col("total")
    return fanned.groupBy("indicator_id", F.col("target_year").alias("fiscal_year")).agg(
        F.max(F.when(lag == 1, t)).alias("prior_1y"),
        F.avg(F.when(lag <= 3, t)).alias("avg_3y"),
        F.avg(t).alias("avg_5y"),
        F.count(t).alias("n_5y"),
    )


def fiscal_year_matrix(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """One row per in-scope indicator: closed-year totals and the projected current year."""
    si = inputs.scoring_inputs(spark, data_dir, cfg)
    years = cfg.history_years(6)
    judged = outcomes.indicator_verdicts(si.snapshot, scales(spark, data_dir, si.learning, cfg), cfg, years, si.history)
    return judged.select(
        "indicator_id",
        "direction",
        "critical",
        *[f"fy_{y}" for y in years],
        F.col("projected").alias(f"fy_{cfg.current_year}"),
    )


def full_year_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the closed FY2022 from its June totals, without projection, against
    target and one- and five-year history."""
    cfg = DEFAULT.closed_year(2022)
    si = inputs.scoring_inputs(spark, data_dir, cfg)
    judged = outcomes.indicator_verdicts(si.snapshot, None, cfg, history_obs=si.history)
    mapped = outcomes.attach_units(judged, inputs.crosswalk(spark, data_dir, cfg))
    return mapped.select(
        "indicator_id", "agency_code", "unit_code", "critical", "projected", "avg_5y", "goal_verdict", "trend_1y", "trend_5y"
    )


def indicator_unit_map(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Every current indicator mapped to its budget units through its agency and service."""
    from yardstick.operators.prepare import current_snapshot as snapshot

    obs = inputs.scoring_inputs(spark, data_dir, cfg).snapshot
    mapped = outcomes.attach_units(snapshot(obs, cfg).select("indicator_id", "reporting_agency", "service"), inputs.crosswalk(spark, data_dir, cfg))
    return mapped.select("indicator_id", "agency_code", "unit_code", "unit_name")


def trend_verdict_matrix(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Goal verdicts cross-tabulated against the three trend verdicts, by critical flag."""
    keys = ["critical", "goal_verdict", "trend_1y", "trend_3y", "trend_5y"]
    return scored_indicators(spark, data_dir, cfg).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("indicator_id").alias("indicators")
    )
