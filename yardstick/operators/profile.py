"""Profiles and validations of the indicator export and the crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import parse_date_text, row_digest
from yardstick.operators.prepare import ATTRIBUTES, OBSERVATION_KEY, with_neighbour


def indicator_catalog(obs: DataFrame) -> DataFrame:
    """One descriptive row per indicator from its earliest report.

    Among several distinct rows on the earliest date, the one whose attributes
    are smallest in column order wins.  Attributes hardly ever change, so rows
    are first reduced to one per indicator and set of attributes.
    """
    date = F.col("value_date")
    versions = obs.groupBy("indicator_id", *ATTRIBUTES).agg(
        F.when(F.count(date) == F.count(F.lit(1)), F.min(date)).alias("_from"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.collect_set(date).alias("_dates"),
    )
    return versions.groupBy("indicator_id").agg(
        F.min(F.struct("_from", *ATTRIBUTES)).alias("_first"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_dates")))).cast("long").alias("reports"),
    ).select("indicator_id", *[F.col(f"_first.{a}").alias(a) for a in ATTRIBUTES], "first_date", "last_date", "reports")


def indicator_profile(catalog: DataFrame) -> DataFrame:
    """Number of indicators per desired direction and critical flag."""
    return catalog.groupBy("direction", "critical").agg(F.count(F.lit(1)).alias("indicators"))


def attribute_drift(raw: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Indicators whose descriptive attributes differ between reporting dates.

    Attributes are compared as exact text.  Rows are first reduced to one per
    indicator and set of attributes, with its first and last date.  Only those
    of indicators with several sets are unpivoted to (id, attribute, value) and
    compared.
    """
    date = parse_date_text("value_date", cfg.date_format)
    versions = raw.groupBy("indicator_id", *ATTRIBUTES).agg(F.min(date).alias("first_d"), F.max(date).alias("last_d"))
    sets = F.count(F.lit(1)).over(Window.partitionBy("indicator_id"))
    drifting = versions.repartition("indicator_id").withColumn("_sets", sets).filter(F.col("_sets") > 1)
    pairs = ", ".join(f"'{a}', CAST({a} AS STRING)" for a in ATTRIBUTES)
    stacked = drifting.select(
        "indicator_id",
        "first_d",
        "last_d",
        F.expr(f"stack({len(ATTRIBUTES)}, {pairs}) AS (attribute, value)"),
    ).filter(F.col("value").isNotNull())
    per_value = stacked.groupBy("indicator_id", "attribute", "value").agg(
        F.min("first_d").alias("first_d"), F.max("last_d").alias("last_d")
    )
    per_attr = per_value.groupBy("indicator_id", "attribute").agg(
        F.count(F.lit(1)).alias("values"),
        F.min(F.struct("first_d", "value")).alias("_first"),
        F.max(F.struct("last_d", "value")).alias("_last"),
    )
    return per_attr.filter(F.col("values") > 1).select(
        "indicator_id",
        "attribute",
        "values",
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("last_value"),
    )


def reporting_coverage(obs: DataFrame) -> DataFrame:
    """Per calendar month with any row: indicators and (id, date) pairs with a value.

    Repeats may be left in.  Each indicator and year is one row that holds a
    number per month: bit 0 tells that the month has any row, bits 1 to 31 the
    days with a value.  Dates that did not parse share a month of their own.
    """
    date = F.col("value_date")
    day = F.when(F.col("value_ytd").isNotNull(), F.coalesce(F.dayofmonth(date), F.lit(1))).otherwise(0)
    bits = F.lit(1).cast("long").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), day))
    months = {f"m{number}": F.coalesce(F.month(date), F.lit(0)) == number for number in range(13)}
    per_year = obs.groupBy("indicator_id", F.year(date).alias("year")).agg(
        *[F.bit_or(F.when(there, bits)).alias(name) for name, there in months.items()]
    )
    per_id = per_year.groupBy("indicator_id").agg(
        *[F.sum(F.bit_count(F.col(name)) - 1).alias(name) for name in months]
    )
    counts = per_id.agg(
        *[F.struct(F.count(n).alias("seen"), F.count_if(F.col(n) > 0).alias("indicators"), F.sum(n).alias("rows")).alias(n) for n in months]
    )
    by_month = F.explode(F.array(*[F.struct(F.lit(i or None).cast("int").alias("month"), F.col(n).alias("n")) for i, n in enumerate(months)]))
    return counts.select(by_month.alias("c")).filter("c.n.seen > 0").select("c.month", "c.n.indicators", "c.n.rows")


def dedupe_summary(raw: DataFrame, distinct_rows: DataFrame) -> DataFrame:
    """Per fiscal year: all rows, distinct rows, repeats and distinct indicators."""
    all_rows = raw.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("rows"))
    kept = distinct_rows.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.count_distinct("indicator_id").alias("indicators")
    )
    return all_rows.join(kept, "fiscal_year", "full").select(
        "fiscal_year",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).alias("repeated_rows"),
        F.coalesce("indicators", F.lit(0)).alias("indicators"),
    )


def conflicting_observations(raw: DataFrame) -> DataFrame:
    """Indicator dates reported with different values or attributes.

    Rows are compared whole, created_on aside; nulls equal nulls and NaN equals
    NaN.  Exact repeats are not conflicts.  Only checksums of the rows are
    shuffled and sorted; each that differs from the one before it is a version more.
    """
    compared = [c for c in raw.columns if c != "created_on"]
    sums = raw.select(*OBSERVATION_KEY, row_digest(compared, numbers=()).alias("sum")).repartition("indicator_id")
    changes = with_neighbour(sums, OBSERVATION_KEY, ["sum"]).filter(F.col("_before") != F.col("_digest"))
    return changes.groupBy(*OBSERVATION_KEY).agg((F.count(F.lit(1)) + 1).alias("versions"))


def late_revisions(rows: DataFrame, threshold_days: int = 90) -> DataFrame:
    """Per reporting agency: distinct rows, rows entered more than
    ``threshold_days`` after their month, the largest lag and the late share.

    ``rows`` are distinct typed rows with reporting_agency, value_date and
    created_on.  The hot agency is pre-aggregated in every map task.
    """
    lag = F.datediff(F.to_date("created_on"), F.col("value_date"))
    return (
        rows.withColumn("lag_days", lag)
        .groupBy("reporting_agency")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag_days") > threshold_days).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def series_date_columns(cfg: ScoringConfig = DEFAULT, first_year: int = 2016) -> list[tuple[str, object]]:
    """(column name, date) of every partial-month and closing-month date from
    the partial month of ``first_year`` to the as-of date."""
    from datetime import date

    out = []
    for year in range(first_year, cfg.as_of.year + 1):
        for month in sorted({cfg.close_month, cfg.partial_month}):
            d = date(year, month, 1)
            if (year, month) < (first_year, cfg.partial_month) or d > cfg.as_of:
                continue
            out.append((f"v_{year}_{month:02d}", d))
    return out


def series_date_matrix(obs: DataFrame, cfg: ScoringConfig = DEFAULT, first_year: int = 2016) -> DataFrame:
    """One row per indicator with a partial- or closing-month row, one column per such date.

    A pivot with the dates given explicitly, so Spark plans one aggregate and
    the schema does not depend on the data.
    """
    columns = series_date_columns(cfg, first_year)
    month = F.month("value_date")
    rows = obs.filter(month.isin(cfg.partial_month, cfg.close_month))
    d, v = F.col("value_date"), F.col("value_ytd")
    return rows.groupBy("indicator_id").agg(
        *[F.max(F.when(d == F.lit(day), v)).alias(name) for name, day in columns]
    )


def indicators_per_agency(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct indicators and reporting months per reporting agency.

    HyperLogLog sketches are merged map-side, so the hot agency costs no more
    than any other.  ``rows`` counts every raw row exactly.
    """
    id_month = F.when(
        F.col("value_ytd").isNotNull(), F.concat_ws("|", F.col("indicator_id").cast("string"), "value_date")
    )
    return rows.groupBy("reporting_agency").agg(
        F.approx_count_distinct("indicator_id", rsd).alias("indicators"),
        F.approx_count_distinct(id_month, rsd).alias("id_months"),
        F.count(F.lit(1)).alias("rows"),
    )


def multi_unit_services(crosswalk: DataFrame) -> DataFrame:
    """Services that the usable crosswalk maps to more than one unit."""
    per_service = crosswalk.select("reporting_agency", "service", "agency_code", "unit_code").distinct()
    agg = per_service.groupBy("reporting_agency", "service").agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("agency_code").alias("_agencies")
    )
    return agg.filter(F.col("units") > 1).select(
        "reporting_agency", "service", "units", (F.col("_agencies") > 1).alias("other_agency")
    )


def unit_key_collisions(units: DataFrame) -> DataFrame:
    """Distinct units whose codes, written together, give another unit's label."""
    distinct_units = units.select("agency_code", "unit_code").distinct().withColumn(
        "unit_key", F.concat("agency_code", "unit_code")
    )
    shared = distinct_units.groupBy("unit_key").agg(F.count(F.lit(1)).alias("units")).filter(F.col("units") > 1)
    return distinct_units.join(shared, "unit_key").select("unit_key", "agency_code", "unit_code", "units")


def unmapped_services(snapshot: DataFrame, crosswalk: DataFrame, usable: DataFrame) -> DataFrame:
    """Current (reporting_agency, service) pairs that no usable crosswalk row maps.

    reason is ``na_code`` when the crosswalk lists the pair but only without
    codes, else ``missing``.
    """
    pairs = snapshot.groupBy("reporting_agency", "service").agg(
        F.count_distinct("indicator_id").alias("indicators"),
        F.count_distinct(F.when(F.col("critical"), F.col("indicator_id"))).alias("critical"),
    )
    keys = ["reporting_agency", "service"]
    listed = crosswalk.select(*keys).distinct().withColumn("_listed", F.lit(True))
    unmapped = pairs.join(usable.select(*keys).distinct(), keys, "left_anti").join(listed, keys, "left")
    reason = F.when(F.col("_listed"), F.lit("na_code")).otherwise(F.lit("missing"))
    return unmapped.select(*keys, reason.alias("reason"), "indicators", "critical")
