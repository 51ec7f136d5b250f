"""Jobs around the learned October shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import project_full_year
from yardstick.operators import prepare, seasonality, steadying
from yardstick.plans import inputs
from yardstick.plans.scoring import scales as corrected_scales


def naive_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-pass October shares that trust the source's tags and types."""
    obs = inputs.learning_rows(spark, data_dir)
    return seasonality.scale_factors(obs, None, None).select("indicator_id", "scale", "years")


def effective_additive_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator: the source's tag, the analyst's override and the tag in force."""
    obs = inputs.observations(spark, data_dir, ["indicator_id", "additive"], check=False)
    tagged = obs.groupBy("indicator_id").agg(F.bool_or(F.coalesce("additive", F.lit(False))).alias("tagged"))
    flags = inputs.flag_overrides(spark, data_dir).select("indicator_id", F.col("additive").alias("override"))
    out = tagged.join(flags, "indicator_id", "left")
    effective = F.coalesce("override", "tagged")
    return out.select(
        "indicator_id",
        "tagged",
        "override",
        effective.alias("effective"),
        (effective != F.col("tagged")).alias("changed"),
    )


def cumulative_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The October and June rows from which shares are learned, after flag corrections."""
    obs = inputs.learning_rows(spark, data_dir)
    cands = seasonality.cumulative_candidates(obs, inputs.flag_overrides(spark, data_dir))
    return cands.select("indicator_id", "value_date", "fiscal_year", "measurement_type", "value_ytd", "listed")


def period_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate indicator and fiscal year, the October value as a share of June."""
    obs = inputs.learning_rows(spark, data_dir)
    cands = seasonality.cumulative_candidates(obs, inputs.flag_overrides(spark, data_dir))
    return seasonality.period_ratios(cands).select("indicator_id", "fiscal_year", "october", "june", "ratio")


def scale_override_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which learned shares the analyst's scale list replaced and which ids it added."""
    obs = inputs.learning_rows(spark, data_dir)
    table = corrected_scales(spark, data_dir, obs)
    listed = inputs.scale_overrides(spark, data_dir).select("indicator_id", F.col("scale").alias("listed_scale"))
    effects = listed.join(table, "indicator_id", "left")
    return effects.select(
        "indicator_id",
        "listed_scale",
        "learned_scale",
        F.when(F.col("source") == "replaced", F.lit("replaced")).otherwise(F.lit("appended")).alias("action"),
        F.col("scale").alias("final_scale"),
    )


def scale_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final shares that cannot project sensibly: null, zero, negative or above one."""
    obs = inputs.learning_rows(spark, data_dir)
    s = F.col("scale")
    kind = (
        F.when(s.isNull(), F.lit("null"))
        .when(s == 0, F.lit("zero"))
        .when(s < 0, F.lit("negative"))
        .when(s > 1, F.lit("above_one"))
    )
    table = corrected_scales(spark, data_dir, obs)
    return table.select("indicator_id", "scale", kind.alias("kind"), "years").filter(F.col("kind").isNotNull())


def approx_scale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of the final shares per measurement type.

    ``percentile_approx`` keeps a mergeable sketch per group, so no group is
    ever sorted whole; its default accuracy bounds the rank error to 0.01%.
    """
    table = corrected_scales(spark, data_dir, inputs.learning_rows(spark, data_dir)).filter(F.col("scale").isNotNull())
    # Repeats can't change which row is the latest, so the types need no cleaning first.
    rows = inputs.table(spark, data_dir, "observations").select("indicator_id", "value_date", "measurement_type")
    types = prepare.latest_attributes(prepare.type_observations(rows), ["measurement_type"], DEFAULT.as_of)
    typed = table.join(types, "indicator_id", "left")
    q = F.percentile_approx("scale", [0.25, 0.5, 0.75], 10000)
    return typed.groupBy("measurement_type").agg(F.count(F.lit(1)).alias("ids"), q.alias("_q")).select(
        "measurement_type",
        "ids",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def _grouped_ratios(spark: SparkSession, data_dir: str, cfg: ScoringConfig) -> DataFrame:
    obs = inputs.learning_rows(spark, data_dir, cfg)
    candidates = seasonality.cumulative_candidates(obs, inputs.flag_overrides(spark, data_dir), cfg)
    return seasonality.period_ratios(steadying.with_group(candidates, cfg), cfg, also=["group"])


def steadier_scale_factors(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """The share table with learned shares drawn towards those of similar
    indicators, the more so the fewer years they rest on.

    New cumulative indicators, which have no closed year yet, get their group's
    mean.  The analyst's lists apply as to plain shares.  To score with these
    shares, store the table and name it in ``ScoringConfig.saved_scales``.
    """
    ratios = _grouped_ratios(spark, data_dir, cfg)
    series = ratios.groupBy("indicator_id", "group").agg(*steadying.share_statistics("ratio"))
    learned = steadying.steady_shares(series).select("indicator_id", "scale", "years")
    table = seasonality.apply_scale_overrides(learned, inputs.scale_overrides(spark, data_dir), cfg)
    return table.select("indicator_id", "scale", "source", "years")


def steadier_scale_errors(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """How far projections with plain and with steadier shares missed the closing
    totals of the last five closed years, by the number of years learned from.

    Each year is projected with shares learned from the years before it.  Errors
    are means of |projected - total| / |total|; ``closer`` and ``farther`` count
    the indicators that the steadier share brought nearer to or away from it.
    """
    years = cfg.history_years(5)
    year, judged = F.col("fiscal_year"), F.col("judged_year")
    own = {name: F.max(F.when(year == judged, F.col(name))).alias(name) for name in ("october", "june")}
    series = (
        _grouped_ratios(spark, data_dir, cfg)
        .where(year <= years[-1])
        .withColumn("judged_year", F.explode(F.sequence(F.greatest(year, F.lit(years[0])), F.lit(years[-1]))))
        .groupBy("indicator_id", "group", "judged_year")
        .agg(*steadying.share_statistics(F.when(year < judged, F.col("ratio"))), *own.values())
    )

    def error(scale: str):
        return F.try_divide(F.abs(project_full_year("october", scale) - F.col("june")), F.abs("june"))

    errors = (
        steadying.steady_shares(series, ["judged_year", "group"])
        .select("judged_year", "years", error("plain_scale").alias("plain"), error("scale").alias("steady"))
        .where(F.col("plain").isNotNull() & F.col("steady").isNotNull())
    )
    return errors.groupBy(judged.alias("fiscal_year"), "years").agg(
        F.count(F.lit(1)).alias("indicators"),
        F.avg("plain").alias("plain_error"),
        F.avg("steady").alias("steady_error"),
        F.count_if(F.col("steady") < F.col("plain") - 1e-9).alias("closer"),
        F.count_if(F.col("steady") > F.col("plain") + 1e-9).alias("farther"),
    )
