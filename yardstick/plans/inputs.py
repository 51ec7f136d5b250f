"""Loading and cleaning the inputs that many jobs share."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import null_if_nan
from yardstick.operators.prepare import (
    clean_observations,
    export_partitions,
    month_is,
    flag_override_list,
    scale_override_list,
    usable_crosswalk,
)
from yardstick.sources.tables import read_table

# Raw columns that scoring reads; the long text columns of the export are left
# in the file unless a job asks for them.
SCORING_COLUMNS = (
    "indicator_id",
    "indicator_name",
    "reporting_agency",
    "service",
    "goal",
    "direction",
    "critical",
    "measurement_type",
    "additive",
    "value_date",
    "fiscal_year",
    "value_ytd",
    "target",
)
SERIES_COLUMNS = ("indicator_id", "value_date", "fiscal_year", "value_ytd")
LEARNING_COLUMNS = SERIES_COLUMNS + ("measurement_type", "additive")


def observations(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = SCORING_COLUMNS,
    cfg: ScoringConfig = DEFAULT,
    where: Column | None = None,
    check: bool = True,
    by_indicator: bool = True,
) -> DataFrame:
    """Clean observations (see ``clean_observations``) read from ``data_dir``."""
    raw = read_table(spark, data_dir, "observations")
    partitions = export_partitions(raw) if by_indicator or check else None
    return clean_observations(raw, columns, cfg, where, check, by_indicator, partitions)


def learning_rows(
    spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT, also: Sequence[str] = ()
) -> DataFrame:
    """The clean rows up to the as-of date that shares are learned from, those of the
    partial and the closing month, with the columns named in ``also``."""
    months = month_is(cfg.partial_month) | month_is(cfg.close_month)
    rows = observations(spark, data_dir, [*LEARNING_COLUMNS, *also], cfg, where=months)
    return rows.filter(F.col("value_date") <= F.lit(cfg.as_of))


def require_consistent_export(spark: SparkSession, data_dir: str) -> None:
    """Fail if any indicator and date, of whatever month, has different values or targets.

    Reads four narrow columns; copies and conflicts meet as one checksum range
    per indicator and date, before anything is shuffled.
    """
    checksum = F.xxhash64(null_if_nan("value_ytd"), null_if_nan("target"))
    rows = read_table(spark, data_dir, "observations").select("indicator_id", "value_date", checksum.alias("sum"))
    ranges = rows.groupBy("indicator_id", "value_date").agg(F.min("sum").alias("low"), F.max("sum").alias("high"))
    conflict = ranges.filter(F.col("low") != F.col("high")).first()
    if conflict:
        raise ValueError(f"conflicting observation rows for key {conflict.indicator_id}/{conflict.value_date}")


def flag_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_override_list(read_table(spark, data_dir, "flag_overrides"))


def scale_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return scale_override_list(read_table(spark, data_dir, "scale_overrides"))


def crosswalk(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    return usable_crosswalk(read_table(spark, data_dir, "crosswalk"), cfg)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


@dataclass(frozen=True)
class ScoringInputs:
    """The slices of the export that scoring reads, in two scans: the history is
    the part of the learning rows that closes fiscal years.

    Each scan is filtered on the raw date text, which Parquet evaluates in
    the scan, and keeps only the columns its step uses, so the long text
    columns are read and shuffled only for the as-of rows.
    """

    snapshot: DataFrame
    learning: DataFrame
    history: DataFrame

    def persist(self) -> "ScoringInputs":
        """Keep the slices for a job that runs several actions over them.

        Memory and disk, so nothing is lost to eviction; blocks of a lost
        executor are rebuilt from the lineage.  Call ``unpersist`` when done.
        """
        level = StorageLevel.MEMORY_AND_DISK
        return ScoringInputs(self.snapshot.persist(level), self.learning.persist(level), self.history.persist(level))

    def only(self, indicators: DataFrame) -> "ScoringInputs":
        """The slices of the given indicators."""
        ids = indicators.select("indicator_id").distinct()
        return ScoringInputs(*(df.join(ids, "indicator_id", "left_semi") for df in (self.snapshot, self.learning, self.history)))

    def unpersist(self) -> None:
        for df in (self.snapshot, self.learning, self.history):
            df.unpersist()


def stored_inputs(spark: SparkSession, cfg: ScoringConfig) -> ScoringInputs:
    """The same slices of a stored table, which is clean and bucketed by indicator, so that nothing is shuffled."""
    rows = spark.table(cfg.stored_observations).filter(F.col("value_date") <= F.lit(cfg.as_of))
    month = F.month("value_date")
    learning = rows.filter(month.isin(cfg.partial_month, cfg.close_month)).select(*LEARNING_COLUMNS)
    return ScoringInputs(
        snapshot=rows.filter(F.col("value_date") == F.lit(cfg.as_of)).select(*SCORING_COLUMNS),
        learning=learning,
        history=learning.filter(F.month("value_date") == cfg.close_month).select(*SERIES_COLUMNS),
    )


def scoring_inputs(spark: SparkSession, data_dir: str, cfg: ScoringConfig = DEFAULT) -> ScoringInputs:
    if cfg.stored_observations:
        return stored_inputs(spark, cfg)
    learning = learning_rows(spark, data_dir, cfg)
    return ScoringInputs(
        snapshot=observations(spark, data_dir, SCORING_COLUMNS, cfg, where=F.col("value_date") == F.lit(cfg.as_of_text)),
        learning=learning,
        history=learning.filter(F.month("value_date") == cfg.close_month).select(*SERIES_COLUMNS),
    )
