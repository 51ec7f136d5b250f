"""Auditing the source's additive tags.

A first pass learns shares while trusting the tags; projections far from the
five-year average then point at series whose tag is wrong.  Two shape tests
over each indicator's whole history decide what to propose:

* saw-tooth: the series rises within each fiscal year and drops at the start
  of the next, the signature of a cumulative (year-to-date) series;
* annual-only: the series was logged once a year in the past but now has an
  as-of value, so its partial-year value must be scaled with a default share.

Both tests are window or aggregate steps per indicator_id over input that is
already partitioned by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import rate


@dataclass(frozen=True)
class ShapeRules:
    """Thresholds of the saw-tooth test; shares are whole percentages so the
    test is exact integer arithmetic."""

    min_within_steps: int = 4
    within_not_falling_pct: int = 90
    min_cross_steps: int = 2
    cross_falling_pct: int = 80


SHAPE_RULES = ShapeRules()


def with_previous_value(obs: DataFrame) -> DataFrame:
    """Add ``prev``, the fiscal year and value of the series' previous non-null value by date."""
    order = Window.partitionBy("indicator_id").orderBy("value_date").rowsBetween(Window.unboundedPreceding, -1)
    v = F.col("value_ytd")
    point = F.when(v.isNotNull(), F.struct(F.col("fiscal_year").alias("fy"), v.alias("v")))
    return obs.withColumn("prev", F.last(point, ignorenulls=True).over(order))


def step_counts() -> dict[str, Column]:
    """Aggregates that count the steps of rows with ``prev``, by name.

    A step joins each non-null value to the previous non-null value by date.
    A within-year step stays in one fiscal year, a cross-year step goes into
    the next one; steps over a gap of more than one year count as neither.
    """
    v = F.col("value_ytd")
    has_step = v.isNotNull() & F.col("prev").isNotNull()
    within = has_step & (F.col("fiscal_year") == F.col("prev.fy"))
    cross = has_step & (F.col("fiscal_year") == F.col("prev.fy") + 1)
    return {
        "within_steps": F.count_if(within),
        "within_not_falling": F.count_if(within & (v >= F.col("prev.v"))),
        "cross_steps": F.count_if(cross),
        "cross_falling": F.count_if(cross & (v < F.col("prev.v"))),
    }


def series_steps(obs: DataFrame) -> DataFrame:
    """Per indicator, the step counts of its series of non-null values.

    Every indicator gets a row, with zero counts when it has fewer than two
    values.
    """
    counts = [count.alias(name) for name, count in step_counts().items()]
    return with_previous_value(obs).groupBy("indicator_id").agg(*counts)


def detect_cumulative(obs: DataFrame, rules: ShapeRules = SHAPE_RULES) -> DataFrame:
    """Step counts and the saw-tooth flag of every indicator, whatever its tag."""
    c = F.col
    saw = (
        (c("within_steps") >= rules.min_within_steps)
        & (c("within_not_falling") * 100 >= c("within_steps") * rules.within_not_falling_pct)
        & (c("cross_steps") >= rules.min_cross_steps)
        & (c("cross_falling") * 100 >= c("cross_steps") * rules.cross_falling_pct)
    )
    return series_steps(obs).withColumn("saw_tooth", saw)


def detect_annual_only(obs: DataFrame, cfg: ScoringConfig = DEFAULT, min_years: int = 2) -> DataFrame:
    """Indicators logged once a year in the past that now report an as-of value.

    An id qualifies when it has at least ``min_years`` past fiscal years with
    values, exactly one value in each of them, and a non-null as-of value.
    """
    v = F.col("value_ytd")
    per_year = obs.groupBy("indicator_id", "fiscal_year").agg(
        F.count(v).alias("n"),
        F.count_if((F.col("value_date") == F.lit(cfg.as_of)) & v.isNotNull()).alias("as_of_values"),
    )
    past = F.col("fiscal_year") < cfg.current_year
    per_id = per_year.groupBy("indicator_id").agg(
        F.count_if(past & (F.col("n") > 0)).alias("past_years"),
        F.count_if(past & (F.col("n") > 1)).alias("busy_years"),
        F.sum("as_of_values").alias("as_of_values"),
    )
    return per_id.filter(
        (F.col("past_years") >= min_years) & (F.col("busy_years") == 0) & (F.col("as_of_values") > 0)
    ).select("indicator_id", F.col("past_years").cast("bigint"))


def projection_ratios(verdicts: DataFrame) -> DataFrame:
    """projected / avg_5y per judged indicator; null when either is null or the mean is 0."""
    return verdicts.select(
        "indicator_id", "projected", "avg_5y", rate("projected", "avg_5y").alias("ratio"), "measurement_type"
    )


def projection_outliers(verdicts: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Indicators whose projection is strictly outside the band around the five-year mean."""
    r = F.col("ratio")
    return (
        projection_ratios(verdicts)
        .filter((r < cfg.outlier_low) | (r > cfg.outlier_high))
        .withColumn("side", F.when(r < cfg.outlier_low, F.lit("low")).otherwise(F.lit("high")))
        .select("indicator_id", "projected", "avg_5y", "ratio", "side")
    )


def outlier_timelines(obs: DataFrame, outliers: DataFrame) -> DataFrame:
    """The whole history of every outlying indicator (semi join on id)."""
    return obs.join(outliers.select("indicator_id"), "indicator_id", "left_semi")


PROPOSAL_COLUMNS = ("indicator_id", "kind", "additive", "scale")


def propose_overrides(
    outliers: DataFrame,
    shapes: DataFrame,
    annual_only: DataFrame,
    flags: DataFrame,
    scales: DataFrame,
    cfg: ScoringConfig = DEFAULT,
) -> DataFrame:
    """New override rows for outlying indicators.

    A true flag for saw-tooth outliers not already in the flag list, and the
    default share for annual-only outliers not already in the scale list.
    """
    ids = outliers.select("indicator_id")
    default_share = cfg.replacement_scale if cfg.replacement_scale is not None else 0.333
    flag_rows = (
        ids.join(shapes.filter(F.col("saw_tooth")).select("indicator_id"), "indicator_id", "left_semi")
        .join(flags.select("indicator_id"), "indicator_id", "left_anti")
        .select(
            "indicator_id",
            F.lit("flag").alias("kind"),
            F.lit(True).alias("additive"),
            F.lit(None).cast("double").alias("scale"),
        )
    )
    scale_rows = (
        ids.join(annual_only.select("indicator_id"), "indicator_id", "left_semi")
        .join(scales.select("indicator_id"), "indicator_id", "left_anti")
        .select(
            "indicator_id",
            F.lit("scale").alias("kind"),
            F.lit(None).cast("boolean").alias("additive"),
            F.lit(default_share).cast("double").alias("scale"),
        )
    )
    return flag_rows.unionByName(scale_rows)


def add_proposals(flags: DataFrame, scales: DataFrame, proposals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Override lists with the proposals appended."""
    new_flags = flags.select("indicator_id", "additive").unionByName(
        proposals.filter(F.col("kind") == "flag").select("indicator_id", "additive")
    )
    new_scales = scales.select("indicator_id", "scale").unionByName(
        proposals.filter(F.col("kind") == "scale").select("indicator_id", "scale")
    )
    return new_flags, new_scales


def override_rows(flags: DataFrame, scales: DataFrame) -> DataFrame:
    """Both override lists as rows of (indicator_id, kind, additive, scale)."""
    return flags.select(
        "indicator_id", F.lit("flag").alias("kind"), "additive", F.lit(None).cast("double").alias("scale")
    ).unionByName(
        scales.select(
            "indicator_id", F.lit("scale").alias("kind"), F.lit(None).cast("boolean").alias("additive"), "scale"
        )
    )


def mistag_candidates(effective: DataFrame, shapes: DataFrame, rules: ShapeRules = SHAPE_RULES) -> DataFrame:
    """Indicators whose tag in force disagrees with the shape of their series."""
    both = effective.select("indicator_id", "effective").join(shapes, "indicator_id")
    eff, saw = F.col("effective"), F.col("saw_tooth")
    issue = F.when(saw & ~eff, F.lit("untagged_cumulative")).when(
        eff & (F.col("within_steps") >= rules.min_within_steps) & ~saw, F.lit("tagged_not_cumulative")
    )
    return both.select("indicator_id", "effective", "saw_tooth", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )
