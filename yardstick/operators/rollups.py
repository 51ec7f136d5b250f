"""Scorecards: verdict counts and rates per budget unit and per agency, beside
the staffing figures.

Counting is one hash aggregate with map-side partial aggregation, so a unit or
agency that holds a large share of all indicators is pre-counted in every map
task and never shuffled whole.  Staffing is joined after counting, on the
separate code columns (units whose concatenated labels collide stay apart).
The unmapped indicators form one group with null codes; it is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstick.config import DID_NOT_MEET, IMPROVING, MET_GOAL, NOT_IMPROVING
from yardstick.functions.columns import headcount, rate

GOAL_COUNTS = ("goal_met", "goal_not_met", "goal_unknown", "goal_total")
TREND_1Y_COUNTS = ("improving_1y", "not_improving_1y", "unknown_1y", "total_1y")
TREND_5Y_COUNTS = ("improving_5y", "not_improving_5y", "unknown_5y", "total_5y")
COUNT_COLUMNS = GOAL_COUNTS + TREND_1Y_COUNTS + TREND_5Y_COUNTS
RATE_COLUMNS = ("success_rate", "improvement_rate_1y", "improvement_rate_5y")

UNIT_GRAIN = ("agency_code", "unit_code", "reporting_agency")
UNIT_COLUMNS = ("unit_key", "agency_code", "reporting_agency", "unit_code", "unit_name")
AGENCY_COLUMNS = ("agency_code", "agency_name")
STAFFING_COLUMNS = ("planned", "actual", "vacancy_rate")


def verdict_count_aggs() -> list[Column]:
    """The nine verdict counts; a null verdict is counted as unknown."""
    g, t1, t5 = F.col("goal_verdict"), F.col("trend_1y"), F.col("trend_5y")
    return [
        F.count_if(g == MET_GOAL).alias("goal_met"),
        F.count_if(g == DID_NOT_MEET).alias("goal_not_met"),
        F.count_if(g.isNull()).alias("goal_unknown"),
        F.count_if(t1 == IMPROVING).alias("improving_1y"),
        F.count_if(t1 == NOT_IMPROVING).alias("not_improving_1y"),
        F.count_if(t1.isNull()).alias("unknown_1y"),
        F.count_if(t5 == IMPROVING).alias("improving_5y"),
        F.count_if(t5 == NOT_IMPROVING).alias("not_improving_5y"),
        F.count_if(t5.isNull()).alias("unknown_5y"),
    ]


def with_totals_and_rates(counts: DataFrame) -> DataFrame:
    """Totals and rates from the nine counts.

    The goal total leaves unknowns out; the trend totals count them.  Rates
    are null when their denominator is 0.
    """
    c = F.col
    return counts.withColumns(
        {
            "goal_total": c("goal_met") + c("goal_not_met"),
            "total_1y": c("improving_1y") + c("not_improving_1y") + c("unknown_1y"),
            "total_5y": c("improving_5y") + c("not_improving_5y") + c("unknown_5y"),
        }
    ).withColumns(
        {
            "success_rate": rate("goal_met", "goal_total"),
            "improvement_rate_1y": rate("improving_1y", "total_1y"),
            "improvement_rate_5y": rate("improving_5y", "total_5y"),
        }
    )


def unit_grain(scored: DataFrame) -> DataFrame:
    """Scored rows keyed for the unit level: unmapped rows lose their agency name,
    so that all of them form one group."""
    mapped = F.col("agency_code").isNotNull()
    return scored.withColumn("reporting_agency", F.when(mapped, F.col("reporting_agency")))


def unit_names(crosswalk: DataFrame) -> DataFrame:
    """One name per unit from the usable crosswalk."""
    return crosswalk.groupBy("agency_code", "unit_code").agg(F.min("unit_name").alias("unit_name"))


def unit_staffing_lookup(unit_staffing: DataFrame) -> DataFrame:
    return unit_staffing.select("agency_code", "unit_code", *STAFFING_COLUMNS).distinct()


def agency_staffing_lookup(agency_staffing: DataFrame) -> DataFrame:
    """Agency staffing with headcount text turned into numbers."""
    return agency_staffing.select(
        "agency_code",
        "agency_name",
        headcount("planned").alias("planned"),
        headcount("actual").alias("actual"),
        "vacancy_rate",
    )


def unit_scorecard(
    scored: DataFrame,
    unit_staffing: DataFrame,
    crosswalk: DataFrame,
    critical_only: bool = False,
) -> DataFrame:
    """Per (agency_code, unit_code, reporting_agency) verdict counts and rates,
    with the unit's plan, actuals and vacancy rate."""
    rows = scored.filter(F.col("critical")) if critical_only else scored
    counts = unit_grain(rows).groupBy(*UNIT_GRAIN).agg(*verdict_count_aggs())
    out = (
        with_totals_and_rates(counts)
        .join(unit_names(crosswalk), ["agency_code", "unit_code"], "left")
        .join(unit_staffing_lookup(unit_staffing), ["agency_code", "unit_code"], "left")
        .withColumn("unit_key", F.concat("agency_code", "unit_code"))
    )
    return out.select(*UNIT_COLUMNS, *STAFFING_COLUMNS, *COUNT_COLUMNS, *RATE_COLUMNS)


def agency_scorecard(scored: DataFrame, agency_staffing: DataFrame, critical_only: bool = False) -> DataFrame:
    """Per crosswalk agency_code verdict counts and rates, with the agency's
    name, plan, actuals and vacancy rate."""
    rows = scored.filter(F.col("critical")) if critical_only else scored
    return agency_report(rows.groupBy("agency_code").agg(*verdict_count_aggs()), agency_staffing)


def agency_report(counts: DataFrame, agency_staffing: DataFrame) -> DataFrame:
    """The agency scorecard from the nine verdict counts of each agency."""
    out = with_totals_and_rates(counts).join(agency_staffing_lookup(agency_staffing), "agency_code", "left")
    return out.select(*AGENCY_COLUMNS, *STAFFING_COLUMNS, *COUNT_COLUMNS, *RATE_COLUMNS)


def sort_unit_report(df: DataFrame) -> DataFrame:
    """Order a unit report by its label as text, nulls last; ties by the codes."""
    return df.orderBy(
        F.col("unit_key").asc_nulls_last(),
        F.col("agency_code").asc_nulls_last(),
        F.col("unit_code").asc_nulls_last(),
        F.col("reporting_agency").asc_nulls_last(),
    )


def sort_agency_report(df: DataFrame) -> DataFrame:
    """Order an agency report by agency code as text (``156`` before ``17``), nulls last."""
    return df.orderBy(F.col("agency_code").asc_nulls_last())


SCORECARD_RUN_COLUMNS = (
    "level",
    "scope",
    "unit_key",
    "unit_code",
    "unit_name",
    "reporting_agency",
    "agency_code",
    "agency_name",
    *STAFFING_COLUMNS,
    *COUNT_COLUMNS,
    *RATE_COLUMNS,
)


def all_scorecards(
    scored: DataFrame,
    unit_staffing: DataFrame,
    agency_staffing: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """The four scorecards (unit and agency level, all and critical scope), stacked.

    One aggregation computes all four: every scored row is counted under scope
    ``all`` and, when critical, also under ``critical``, and grouping sets
    count the unit and the agency level in the same pass.  ``grouping_id``
    tells the agency subtotal from the unmapped unit group, whose codes are
    null too.
    """
    scopes = F.when(F.col("critical"), F.array(F.lit("all"), F.lit("critical"))).otherwise(F.array(F.lit("all")))
    rows = unit_grain(scored).withColumn("scope", F.explode(scopes))
    counts = rows.groupingSets(
        [["scope", *UNIT_GRAIN], ["scope", "agency_code"]], "scope", *UNIT_GRAIN
    ).agg(*verdict_count_aggs(), F.grouping_id().alias("_gid"))
    counts = with_totals_and_rates(counts)
    units = (
        counts.filter(F.col("_gid") == 0)
        .join(unit_names(crosswalk), ["agency_code", "unit_code"], "left")
        .join(unit_staffing_lookup(unit_staffing), ["agency_code", "unit_code"], "left")
        .select(
            F.lit("unit").alias("level"),
            "scope",
            F.concat("agency_code", "unit_code").alias("unit_key"),
            "unit_code",
            "unit_name",
            "reporting_agency",
            "agency_code",
            F.lit(None).cast("string").alias("agency_name"),
            *STAFFING_COLUMNS,
            *COUNT_COLUMNS,
            *RATE_COLUMNS,
        )
    )
    agencies = (
        counts.filter(F.col("_gid") != 0)
        .join(agency_staffing_lookup(agency_staffing), "agency_code", "left")
        .select(
            F.lit("agency").alias("level"),
            "scope",
            F.lit(None).cast("string").alias("unit_key"),
            F.lit(None).cast("string").alias("unit_code"),
            F.lit(None).cast("string").alias("unit_name"),
            F.lit(None).cast("string").alias("reporting_agency"),
            "agency_code",
            "agency_name",
            *STAFFING_COLUMNS,
            *COUNT_COLUMNS,
            *RATE_COLUMNS,
        )
    )
    return units.unionByName(agencies)


MEASURES = {
    "goal": ("goal_verdict", MET_GOAL, DID_NOT_MEET, ("goal_met", "goal_not_met", "goal_unknown")),
    "trend_1y": ("trend_1y", IMPROVING, NOT_IMPROVING, ("improving_1y", "not_improving_1y", "unknown_1y")),
    "trend_5y": ("trend_5y", IMPROVING, NOT_IMPROVING, ("improving_5y", "not_improving_5y", "unknown_5y")),
}


def rollup(scored: DataFrame, level: str, measure: str, critical_only: bool = False) -> DataFrame:
    """Counts of one verdict per unit or agency, with its total and rate.

    ``level`` is ``unit`` or ``agency``; ``measure`` is ``goal``, ``trend_1y`` or
    ``trend_5y``.  The goal total leaves unknown verdicts out, trend totals
    count them.  The scorecards compute all three measures in one pass; this
    is the single-measure form.
    """
    column, good, bad, names = MEASURES[measure]
    rows = scored.filter(F.col("critical")) if critical_only else scored
    keys = list(UNIT_GRAIN) if level == "unit" else ["agency_code"]
    if level == "unit":
        rows = unit_grain(rows)
    v = F.col(column)
    counts = rows.groupBy(*keys).agg(
        F.count_if(v == good).alias(names[0]),
        F.count_if(v == bad).alias(names[1]),
        F.count_if(v.isNull()).alias(names[2]),
    )
    total = F.col(names[0]) + F.col(names[1])
    if measure != "goal":
        total = total + F.col(names[2])
    return counts.withColumn("total", total).withColumn("rate", rate(names[0], "total"))
