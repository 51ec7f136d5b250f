"""Staffing figures: vacancy rates, combined units and agency totals.

The staffing reports hold one row per budget unit and per agency (a few
hundred rows); the operators are plain joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.functions.columns import headcount, rate
from yardstick.operators.prepare import require_unique


def _flag01(c: str):
    col = F.col(c).cast("string")
    return F.when(col == "1", F.lit(True)).when(col == "0", F.lit(False))


def staffing_table(unit_staffing: DataFrame, agency_staffing: DataFrame) -> DataFrame:
    """Both staffing reports in one typed table, labelled by level.

    Headcount text loses its thousands commas; text that is then no integer
    becomes null.  A repeated unit or agency key with different values fails
    the job.
    """
    units = unit_staffing.select(
        F.lit("unit").alias("level"),
        "agency_code",
        "agency_name",
        "unit_code",
        "unit_name",
        headcount("adopted").alias("adopted"),
        headcount("planned").alias("planned"),
        headcount("actual").alias("actual"),
        F.col("vacancy_rate").cast("double").alias("vacancy_rate"),
        _flag01("mayoral").alias("mayoral"),
        _flag01("large").alias("large"),
    ).distinct()
    agencies = agency_staffing.select(
        F.lit("agency").alias("level"),
        "agency_code",
        "agency_name",
        F.lit(None).cast("string").alias("unit_code"),
        F.lit(None).cast("string").alias("unit_name"),
        headcount("adopted").alias("adopted"),
        headcount("planned").alias("planned"),
        headcount("actual").alias("actual"),
        F.col("vacancy_rate").cast("double").alias("vacancy_rate"),
        _flag01("mayoral").alias("mayoral"),
        _flag01("large").alias("large"),
    ).distinct()
    both = units.unionByName(agencies)
    return require_unique(both, ["level", "agency_code", "unit_code"], "staffing")


def vacancy_rates(staffing: DataFrame) -> DataFrame:
    """Vacancies and the unrounded vacancy rate recomputed from plan and actuals.

    ``matches`` compares the stored rate with the recomputed one rounded to
    three places and then to two, the way the published figures were rounded.
    """
    vac = F.col("planned") - F.col("actual")
    recomputed = rate(vac, "planned")
    shown = F.round(F.round(recomputed, 3), 2)
    given = F.col("vacancy_rate")
    return staffing.select(
        "level",
        "agency_code",
        "unit_code",
        "planned",
        "actual",
        vac.alias("vacancies"),
        recomputed.alias("vacancy_rate"),
        given.alias("given_rate"),
        F.when(given.isNotNull() & recomputed.isNotNull(), given == shown).alias("matches"),
    )


def combine_units(unit_staffing: DataFrame, members: DataFrame) -> DataFrame:
    """Headcount of each combined unit rebuilt from its member units.

    Members missing from the staffing report are counted and add nothing.  The
    combined unit's own stored row is set beside the rebuilt figures.
    """
    staff = unit_staffing.select("agency_code", "unit_code", "planned", "actual").distinct()
    member_rows = members.select("agency_code", "unit_code", "member_unit_code").distinct()
    found = member_rows.join(
        staff.withColumnsRenamed({"unit_code": "member_unit_code"}).withColumn("_found", F.lit(True)),
        ["agency_code", "member_unit_code"],
        "left",
    )
    rebuilt = found.groupBy("agency_code", "unit_code").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("_found").isNull()).alias("missing_members"),
        F.sum("planned").alias("planned"),
        F.sum("actual").alias("actual"),
    )
    stored = staff.select(
        "agency_code", "unit_code", F.col("planned").alias("stored_planned"), F.col("actual").alias("stored_actual")
    )
    return rebuilt.join(stored, ["agency_code", "unit_code"], "left").select(
        "agency_code",
        "unit_code",
        "members",
        "missing_members",
        "planned",
        "actual",
        rate(F.col("planned") - F.col("actual"), "planned").alias("vacancy_rate"),
        "stored_planned",
        "stored_actual",
    )


def agency_staffing_totals(unit_staffing: DataFrame, members: DataFrame, agency_staffing: DataFrame) -> DataFrame:
    """Unit headcounts summed per agency, combined units left out, beside the
    agency report."""
    combined = members.select("agency_code", "unit_code").distinct()
    plain = unit_staffing.select("agency_code", "unit_code", "planned", "actual").distinct().join(
        combined, ["agency_code", "unit_code"], "left_anti"
    )
    per_agency = plain.groupBy("agency_code").agg(
        F.sum("planned").alias("unit_planned"), F.sum("actual").alias("unit_actual")
    )
    listed_units = unit_staffing.select("agency_code").distinct()
    report = agency_staffing.select(
        "agency_code",
        headcount("planned").alias("agency_planned"),
        headcount("actual").alias("agency_actual"),
    )
    agencies = listed_units.unionByName(report.select("agency_code")).distinct()
    out = agencies.join(per_agency, "agency_code", "left").join(report, "agency_code", "left")
    return out.select(
        "agency_code",
        "unit_planned",
        "unit_actual",
        rate(F.col("unit_planned") - F.col("unit_actual"), "unit_planned").alias("vacancy_rate"),
        "agency_planned",
        "agency_actual",
        (F.col("unit_planned") == F.col("agency_planned")).alias("plan_matches"),
    )


def overstaffed_units(unit_staffing: DataFrame) -> DataFrame:
    """Units whose October actual headcount exceeds the November plan."""
    over = unit_staffing.filter(F.col("actual") > F.col("planned"))
    return over.select(
        "agency_code",
        "unit_code",
        "unit_name",
        "planned",
        "actual",
        (F.col("actual") - F.col("planned")).alias("excess"),
        rate("actual", "planned").alias("ratio"),
    )
