"""Ingest jobs: the typed observation table, the override lists and the
upsert of successive exports into a kept table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import null_if_nan, parse_date_text, row_digest
from yardstick.operators.prepare import (
    OBSERVATION_KEY,
    by_indicator_id,
    export_partitions,
    flag_override_list,
    one_row_per_key,
    require_unique,
    scale_override_list,
    type_observations,
)
from yardstick.plans.storage import commit_versions, job_dir, newest_versions, version_path
from yardstick.sources.files import scan_lookup_csv, scan_observations_csv, scan_observations_json
from yardstick.sources.sinks import write_table
from yardstick.sources.tables import LOOKUPS, read_table, table_path

TYPED_COLUMNS = (
    "indicator_id",
    "indicator_name",
    "reporting_agency",
    "service",
    "goal",
    "direction",
    "critical",
    "measurement_type",
    "additive",
    "created_on",
    "value_date",
    "fiscal_year",
    "value_ytd",
    "target",
)


def quarantine_reason(raw: DataFrame, cfg: ScoringConfig = DEFAULT):
    """Why a raw row cannot be used, or null when it is valid."""
    d = parse_date_text("value_date", cfg.date_format)
    expected_fy = F.year(d) + F.when(F.month(d) > cfg.close_month, 1).otherwise(0)
    def flag_ok(c: str):
        return F.col(c).isin("Yes", "No")

    return (
        F.when(d.isNull(), F.lit("value_date does not parse"))
        .when(F.col("fiscal_year").isNull() | (F.col("fiscal_year") != expected_fy), F.lit("fiscal_year does not match value_date"))
        .when(~F.coalesce(flag_ok("critical"), F.lit(False)), F.lit("critical is not Yes or No"))
        .when(~F.coalesce(flag_ok("additive"), F.lit(False)), F.lit("additive is not Yes or No"))
    )


def typed_observations(raw: DataFrame, cfg: ScoringConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(valid typed distinct rows, quarantined raw rows with a reason)."""
    checked = raw.withColumn("reason", quarantine_reason(raw, cfg))
    valid = type_observations(checked.filter(F.col("reason").isNull()).drop("reason"), cfg)
    valid = one_row_per_key(by_indicator_id(valid, export_partitions(raw)), OBSERVATION_KEY, "observation")
    quarantined = checked.filter(F.col("reason").isNotNull())
    return valid.select(*TYPED_COLUMNS), quarantined


def ingest_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the raw export into a typed, deduplicated table partitioned by
    fiscal year, with unusable rows set aside in a quarantine table.

    The raw table is read with its declared schema.  Two different rows for one
    indicator and date fail the job.  Returns the typed table read back.
    """
    out = job_dir(spark, "ingest_observations", data_dir, out_dir)
    valid, quarantined = typed_observations(read_table(spark, data_dir, "observations"))
    write_table(valid, f"{out}/observations", partition_by=["fiscal_year"])
    write_table(quarantined, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/observations").select(*TYPED_COLUMNS)


def ingest_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both override lists validated and joined: one row per listed indicator."""
    flags = flag_override_list(read_table(spark, data_dir, "flag_overrides"))
    scales = scale_override_list(read_table(spark, data_dir, "scale_overrides"))
    return flags.join(scales, "indicator_id", "full").select("indicator_id", "additive", "scale")


MERGE_COLUMNS = ("indicator_id", "value_date", "fiscal_year", "value_ytd", "target", "created_on")
#: Kept rows also hold a digest of the whole export row, which tells different rows apart.
KEPT_COLUMNS = (*MERGE_COLUMNS, "digest")


def export_rows(raw: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Raw export rows reduced to the kept table's typed columns."""
    return raw.select(
        "indicator_id",
        parse_date_text("value_date", cfg.date_format).alias("value_date"),
        "fiscal_year",
        null_if_nan("value_ytd").alias("value_ytd"),
        null_if_nan("target").alias("target"),
        "created_on",
        row_digest(raw.columns).alias("digest"),
    )


def merge_export(kept: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert one export into the kept table: per (indicator_id, value_date) the
    row with the latest created_on wins.

    Exact repeats change nothing, so merging the same export again gives the
    same table.  Two different rows with the same latest created_on fail the
    merge.
    """
    both = kept.select(*KEPT_COLUMNS).unionByName(export.select(*KEPT_COLUMNS)).distinct()
    latest = F.max("created_on").over(Window.partitionBy(*OBSERVATION_KEY))
    winners = both.withColumn("_latest", latest).filter(
        F.col("created_on").eqNullSafe(F.col("_latest"))
    ).drop("_latest")
    return require_unique(winners, OBSERVATION_KEY, "latest export")


def _changed_years(kept: DataFrame, export: DataFrame) -> list[int]:
    """Fiscal years in which ``export`` has a row that ``kept`` lacks and that isn't older than the kept one."""
    pairs = export.alias("new").join(
        kept.select(*KEPT_COLUMNS).alias("old"), [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in OBSERVATION_KEY], "left"
    )
    same, outdated = F.lit(True), F.coalesce(F.col("new.created_on") < F.col("old.created_on"), F.lit(False))
    for column in KEPT_COLUMNS:
        same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    return sorted(row[0] for row in pairs.where(~same & ~outdated).select("new.year").distinct().collect())


def merge_observation_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: ScoringConfig = DEFAULT
) -> DataFrame:
    """Merge the indicator export into the kept observation table by key.

    The kept table is divided by fiscal year.  Only the years that the export
    changes are merged and written, as a new version of each; the others stay
    as they are.  A version counts once all its years are written, and the
    merge is idempotent, so rerunning after a stop, or merging the same
    export twice, gives the same table.
    """
    out = job_dir(spark, "merge_observation_exports", data_dir, out_dir)
    date = F.col("value_date")
    year = F.coalesce(F.year(date) + F.when(F.month(date) > cfg.close_month, 1).otherwise(0), F.lit(0))
    export = export_rows(read_table(spark, data_dir, "observations"), cfg).withColumn("year", year)

    def kept_years(versions: dict[str, int]) -> DataFrame:
        paths = [f"{version_path(out, 'v', number)}/year={name}" for name, number in sorted(versions.items())]
        return spark.read.parquet(*paths) if paths else spark.createDataFrame([], export.drop("year").schema)

    versions = newest_versions(spark, out)
    changed = _changed_years(kept_years(versions), export)
    if changed:
        base = kept_years({name: number for name, number in versions.items() if int(name) in changed})
        merged = merge_export(base, export.where(F.col("year").isin(changed)))
        number = max(versions.values(), default=0) + 1
        write_table(merged.withColumn("year", year), version_path(out, "v", number), ["year"])
        commit_versions(spark, out, [(str(name), number) for name in changed])
    return kept_years(newest_versions(spark, out)).select(*MERGE_COLUMNS)


def import_text_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Turn text files into the table folder that every other job reads.

    ``data_dir`` holds the indicator export as ``observations.csv`` or, without
    that, as saved pages in ``observations.json`` (one page per line), and the
    lookups as ``<table>.csv``; each can be a file or a folder of files.  The
    tables are written to ``out_dir`` as ``<table>.parquet``.  ``multi_line``
    allows line breaks within the cells of the export.  Returns the imported
    export, exact repeats kept.
    """
    out = job_dir(spark, "import_text_exports", data_dir, out_dir)
    source = f"{data_dir.rstrip('/')}/observations"
    try:
        spark.read.text(f"{source}.csv")
        export = scan_observations_csv(spark, f"{source}.csv", multi_line=multi_line)
    except AnalysisException:
        export = scan_observations_json(spark, f"{source}.json", multi_line=False)
    write_table(export, table_path(out, "observations"), compression="zstd")  # kept for good, so as small as can be
    for name in LOOKUPS:
        write_table(scan_lookup_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", name), table_path(out, name))
    return read_table(spark, out, "observations")
