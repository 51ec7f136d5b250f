"""Audit jobs: find outlying projections, check the shape of their series,
propose override rows and score again."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.operators import audit, outcomes, seasonality, segments
from yardstick.operators.prepare import flag_override_list, scale_override_list
from yardstick.plans import inputs
from yardstick.plans.storage import job_dir
from yardstick.sources.sinks import write_table
from yardstick.sources.tables import read_table


def _verdicts(si: inputs.ScoringInputs, flags, scales, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    learned = seasonality.scale_factors(si.learning, flags, scales, cfg)
    return outcomes.indicator_verdicts(si.snapshot, learned, cfg, history_obs=si.history)


def detect_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saw-tooth series: rising within each fiscal year, dropping at the next."""
    obs = inputs.observations(spark, data_dir, inputs.SERIES_COLUMNS)
    return audit.detect_cumulative(obs)


def detect_annual_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series logged once a year in the past that now report an October value."""
    obs = inputs.observations(spark, data_dir, inputs.SERIES_COLUMNS)
    return audit.detect_annual_only(obs)


def logging_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of each series that were logged as cumulative or as level values; one
    flag and one October share can't fit both."""
    return segments.logging_changes(inputs.observations(spark, data_dir, inputs.SERIES_COLUMNS))


def projection_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored indicators whose projection is far from their five-year average."""
    si = inputs.scoring_inputs(spark, data_dir)
    flags, scales = inputs.flag_overrides(spark, data_dir), inputs.scale_overrides(spark, data_dir)
    return audit.projection_outliers(_verdicts(si, flags, scales))


def outlier_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw history of every outlying indicator, for review."""
    si = inputs.scoring_inputs(spark, data_dir)
    flags, scales = inputs.flag_overrides(spark, data_dir), inputs.scale_overrides(spark, data_dir)
    outliers = audit.projection_outliers(_verdicts(si, flags, scales))
    timeline_columns = inputs.SERIES_COLUMNS + ("measurement_type", "additive")
    obs = inputs.observations(spark, data_dir, timeline_columns)
    return audit.outlier_timelines(obs, outliers).select(
        "indicator_id", "value_date", "fiscal_year", "value_ytd", "measurement_type", "additive"
    )


def approx_projection_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of projected / five-year-average ratios per
    measurement type, with the exact count outside the outlier band."""
    si = inputs.scoring_inputs(spark, data_dir)
    flags, scales = inputs.flag_overrides(spark, data_dir), inputs.scale_overrides(spark, data_dir)
    ratios = audit.projection_ratios(_verdicts(si, flags, scales)).filter(F.col("ratio").isNotNull())
    r = F.col("ratio")
    q = F.percentile_approx("ratio", [0.05, 0.25, 0.5, 0.75, 0.95], 10000)
    return ratios.groupBy("measurement_type").agg(
        F.count(F.lit(1)).alias("ids"),
        q.alias("_q"),
        F.count_if((r < DEFAULT.outlier_low) | (r > DEFAULT.outlier_high)).alias("outside_band"),
    ).select(
        "measurement_type",
        "ids",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["q05", "q25", "q50", "q75", "q95"])],
        "outside_band",
    )


def _listed_ids(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Ids named in an override list; only membership matters here."""
    return read_table(spark, data_dir, name).select("indicator_id").distinct()


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.observations(spark, data_dir, inputs.SERIES_COLUMNS)


def _naive_proposals(spark: SparkSession, data_dir: str, si: inputs.ScoringInputs, flags, scales) -> DataFrame:
    outliers = audit.projection_outliers(_verdicts(si, None, None))
    series = _series(spark, data_dir)
    return audit.propose_overrides(outliers, audit.detect_cumulative(series), audit.detect_annual_only(series), flags, scales)


def propose_overrides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Override rows proposed for outliers of a naive first pass: a true flag for
    saw-tooth series and a default share for annual-only ones.

    With ``out_dir`` the proposals are also written there beside copies of the
    existing lists (``flag_overrides``, ``scale_overrides``, ``proposals``).
    """
    si = inputs.scoring_inputs(spark, data_dir)
    proposals = _naive_proposals(
        spark, data_dir, si, _listed_ids(spark, data_dir, "flag_overrides"), _listed_ids(spark, data_dir, "scale_overrides")
    )
    if out_dir is None:
        return proposals
    write_table(proposals, f"{out_dir}/proposals")
    write_table(read_table(spark, data_dir, "flag_overrides"), f"{out_dir}/flag_overrides")
    write_table(read_table(spark, data_dir, "scale_overrides"), f"{out_dir}/scale_overrides")
    return spark.read.parquet(f"{out_dir}/proposals")


def audit_and_rescore(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit round: naive scores, outliers, proposals, then learn and score again.

    The proposals and the rescored indicator table are written under the job
    folder; the result is read back from it.  The cleaned slices of the
    export are kept for both actions.
    """
    out = job_dir(spark, "audit_and_rescore", data_dir, out_dir)
    si = inputs.scoring_inputs(spark, data_dir).persist()
    try:
        flags, scales = inputs.flag_overrides(spark, data_dir), inputs.scale_overrides(spark, data_dir)
        proposals = _naive_proposals(spark, data_dir, si, flags, scales)
        write_table(proposals, f"{out}/proposals")
        proposals = spark.read.parquet(f"{out}/proposals")
        new_flags, new_scales = audit.add_proposals(flags, scales, proposals)
        rescored = outcomes.indicator_outcomes(
            si.snapshot,
            seasonality.scale_factors(si.learning, flag_override_list(new_flags), scale_override_list(new_scales)),
            inputs.crosswalk(spark, data_dir),
            history_obs=si.history,
        )
        label = proposals.groupBy("indicator_id").agg(
            F.array_join(F.sort_array(F.collect_set("kind")), ",").alias("proposal")
        )
        table = rescored.join(label, "indicator_id", "left").select(
            "indicator_id", "agency_code", "unit_code", "proposal", "projected", "goal_verdict", "trend_1y", "trend_5y"
        )
        write_table(table, f"{out}/indicator_outcomes")
    finally:
        si.unpersist()
    return spark.read.parquet(f"{out}/indicator_outcomes")


def audit_to_fixpoint(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeat the audit round, adding proposals, until a round proposes nothing new.

    Every round scores with the overrides in force, finds outliers and
    proposes rows for ids not yet listed.  The lists only grow, so the loop
    ends after at most one round per indicator.  Each round's list is
    written to the job folder, which cuts the lineage; the cleaned slices of
    the export and the shape tests are computed once and kept for all rounds.
    Only an indicator whose overrides changed can be projected differently, so
    each later round scores just the indicators of the round before.
    """
    out = job_dir(spark, "audit_to_fixpoint", data_dir, out_dir)
    si = inputs.scoring_inputs(spark, data_dir).persist()
    series = _series(spark, data_dir)
    shapes = audit.detect_cumulative(series).persist(StorageLevel.MEMORY_AND_DISK)
    annual = audit.detect_annual_only(series).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flags, scales = inputs.flag_overrides(spark, data_dir), inputs.scale_overrides(spark, data_dir)
        state = audit.override_rows(flags, scales).withColumn("round", F.lit(0))
        write_table(state, f"{out}/round_0")
        state = spark.read.parquet(f"{out}/round_0")
        round_no, changed = 0, si
        while True:
            round_no += 1
            cur_flags = state.filter(F.col("kind") == "flag").select("indicator_id", "additive")
            cur_scales = state.filter(F.col("kind") == "scale").select("indicator_id", "scale")
            outliers = audit.projection_outliers(_verdicts(changed, cur_flags, cur_scales))
            new = audit.propose_overrides(outliers, shapes, annual, cur_flags, cur_scales)
            nxt = state.unionByName(new.withColumn("round", F.lit(round_no)))
            write_table(nxt, f"{out}/round_{round_no}")
            nxt = spark.read.parquet(f"{out}/round_{round_no}")
            if nxt.filter(F.col("round") == round_no).isEmpty():
                return nxt
            state = nxt
            changed = si.only(state.filter(F.col("round") == round_no))
    finally:
        si.unpersist()
        shapes.unpersist()
        annual.unpersist()


def mistag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators whose additive tag in force disagrees with the shape of their series."""
    from yardstick.plans.seasonality import effective_additive_flags

    obs = inputs.observations(spark, data_dir, inputs.SERIES_COLUMNS)
    return audit.mistag_candidates(effective_additive_flags(spark, data_dir), audit.detect_cumulative(obs))
