"""Profiling and validation jobs over the export and the crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.config import DEFAULT
from yardstick.functions.columns import row_digest
from yardstick.operators import likeness, profile
from yardstick.operators.prepare import (
    ATTRIBUTES,
    clean_observations,
    current_snapshot,
    distinct_observations,
    month_is,
    type_observations,
    usable_crosswalk as clean_crosswalk,
)
from yardstick.plans import inputs
from yardstick.plans.storage import job_dir
from yardstick.sources.sinks import write_table
from yardstick.sources.tables import read_table

CATALOG_COLUMNS = ("indicator_id", "value_date", *ATTRIBUTES)


def indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per indicator, taken from its earliest report."""
    # Repeats change no minimum, maximum or set, so rows are aggregated as they are read.
    return profile.indicator_catalog(type_observations(read_table(spark, data_dir, "observations").select(*CATALOG_COLUMNS)))


def indicator_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of indicators per desired direction and critical flag."""
    return profile.indicator_profile(indicator_catalog(spark, data_dir))


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators whose descriptive attributes differ between reporting dates."""
    raw = read_table(spark, data_dir, "observations").select("indicator_id", "value_date", *ATTRIBUTES)
    return profile.attribute_drift(raw)


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, indicators and indicator dates with a reported value."""
    rows = read_table(spark, data_dir, "observations").select("indicator_id", "value_date", "value_ytd")
    return profile.reporting_coverage(type_observations(rows))


def series_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned series ordered by indicator and date (as a date, not text)."""
    obs = inputs.observations(spark, data_dir, inputs.SERIES_COLUMNS)
    return obs.select(*inputs.SERIES_COLUMNS).orderBy("indicator_id", "value_date")


def series_date_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator's October and June values laid out wide, one column per date."""
    months = month_is(DEFAULT.partial_month) | month_is(DEFAULT.close_month)
    return profile.series_date_matrix(inputs.observations(spark, data_dir, inputs.SERIES_COLUMNS, where=months))


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator dates reported with different values or attributes; empty is a pass."""
    return profile.conflicting_observations(read_table(spark, data_dir, "observations"))


def dedupe_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove exactly repeated export rows; report the repeats per fiscal year.

    The deduplicated table is written partitioned by fiscal_year under the job
    folder, and the summary reads it back.
    """
    out = job_dir(spark, "dedupe_observations", data_dir, out_dir)
    raw = read_table(spark, data_dir, "observations")
    write_table(distinct_observations(raw), f"{out}/observations", partition_by=["fiscal_year"])
    kept = spark.read.parquet(f"{out}/observations")
    return profile.dedupe_summary(raw, kept)


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting agency, values entered more than 90 days after their month."""
    raw = read_table(spark, data_dir, "observations")
    cols = ["indicator_id", "value_date", "created_on", "reporting_agency", "digest"]
    rows = clean_observations(raw.withColumn("digest", row_digest(raw.columns)), cols, check=False, by_indicator=False)
    return profile.late_revisions(rows)


def approx_indicators_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct indicators and reporting months per reporting agency."""
    raw = read_table(spark, data_dir, "observations").select(
        "reporting_agency", "indicator_id", "value_date", "value_ytd"
    )
    return profile.indicators_per_agency(raw.withColumn("value_ytd", F.when(~F.isnan("value_ytd"), F.col("value_ytd"))))


def usable_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service-to-unit crosswalk without unmapped rows and repeats."""
    return inputs.crosswalk(spark, data_dir)


def multi_unit_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services that the crosswalk maps to more than one budget unit."""
    return profile.multi_unit_services(inputs.crosswalk(spark, data_dir))


def unit_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct units whose concatenated agency and unit codes give the same label."""
    units = (
        inputs.crosswalk(spark, data_dir)
        .select("agency_code", "unit_code")
        .unionByName(read_table(spark, data_dir, "unit_staffing").select("agency_code", "unit_code"))
    )
    return profile.unit_key_collisions(units)


def unmapped_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current (reporting agency, service) pairs that no usable crosswalk row maps."""
    obs = inputs.scoring_inputs(spark, data_dir).snapshot
    raw_xwalk = read_table(spark, data_dir, "crosswalk")
    return profile.unmapped_services(current_snapshot(obs), raw_xwalk, clean_crosswalk(raw_xwalk))


def suggest_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three likeliest budget units for each service, for those that the
    crosswalk doesn't map and, as a test, for those that it does."""
    return likeness.suggest_units(unmapped_services(spark, data_dir), inputs.crosswalk(spark, data_dir))


def scope_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All and critical indicators left after each scope test.

    One aggregate per indicator, over the rows as they are read, records its
    critical flag and its as-of agency and service; the tests that need the
    crosswalk are looked up by those two.
    """
    cols = ("indicator_id", "value_date", "value_ytd", "reporting_agency", "service", "direction", "critical")
    rows = type_observations(read_table(spark, data_dir, "observations").select(*cols))
    reported = (F.col("value_date") == F.lit(DEFAULT.as_of)) & F.col("value_ytd").isNotNull()
    scoped = reported & (F.col("direction") != "None") & (F.col("service") != "")
    d = F.col("value_date")
    rank = F.when(d == F.lit(DEFAULT.as_of), F.lit("9999-12-31").cast("date")).otherwise(d)
    per_id = rows.groupBy("indicator_id").agg(
        F.max_by(F.struct("critical"), rank)["critical"].alias("critical"),
        F.coalesce(F.bool_or(reported), F.lit(False)).alias("s2"),
        F.max(F.when(scoped, F.struct("reporting_agency", "service"))).alias("current"),
    )
    staffed = read_table(spark, data_dir, "agency_staffing").select("agency_code").distinct().withColumn("staffed", F.lit(True))
    services = (
        inputs.crosswalk(spark, data_dir)
        .join(staffed, "agency_code", "left")
        .groupBy(F.struct("reporting_agency", "service").alias("current"))
        .agg(F.max(F.coalesce("staffed", F.lit(False))).alias("s5"))
    )
    per_id = per_id.join(services, "current", "left")
    passed = {
        1: F.lit(True),
        2: F.col("s2"),
        3: F.col("current").isNotNull(),
        4: F.col("s5").isNotNull(),
        5: F.coalesce("s5", F.lit(False)),
    }
    tests = {
        1: "all indicators",
        2: "value on the as-of date",
        3: "desired direction and service",
        4: "maps to a budget unit",
        5: "maps to a staffed agency",
    }
    crit = F.coalesce(F.col("critical"), F.lit(False))
    aggs = []
    for step, cond in passed.items():
        aggs += [F.count_if(cond).alias(f"n{step}"), F.count_if(cond & crit).alias(f"c{step}")]
    counts = per_id.agg(*aggs)
    rows = ", ".join(f"{s}, '{t}', n{s}, c{s}" for s, t in tests.items())
    return counts.select(F.expr(f"stack({len(tests)}, {rows}) AS (step, test, indicators, critical)"))
