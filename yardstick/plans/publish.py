"""Jobs that publish a single table or report.

Each one computes a result with the matching builder (``scoring``,
``audit``), writes it under the job folder (``spark.checkpoint.dir`` unless
``out_dir`` is given) and returns the rows it wrote.  Every write overwrites
its own folder with content that depends only on the inputs, so a job that is
stopped and run again leaves the same rows behind.  The builders stay free of
side effects, so other jobs can compose them; ``reports.scorecard_run``
publishes all of these in one run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.operators import rollups
from yardstick.plans import audit, inputs, scoring
from yardstick.plans.storage import job_dir, run_dir
from yardstick.sources.sinks import write_quoted_report, write_report, write_table


def _published_table(spark: SparkSession, df: DataFrame, path: str, order: list[str]) -> DataFrame:
    write_table(df.orderBy(*order), path)
    return spark.read.parquet(path).orderBy(*order)


def _published_report(
    spark: SparkSession, report: DataFrame, path: str, sort: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write ``report`` as a table and, from that, as CSV (missing values as
    ``NA``); return the table's rows in report order, since CSV cannot tell a
    missing value from a name spelled like one."""
    write_table(report, f"{path}_table")
    written = sort(spark.read.parquet(f"{path}_table"))
    write_report(written, path)
    return written


def publish_scale_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Learn the October shares and write the share table (id, scale, source)."""
    out = run_dir(spark, "learn_scale_factors", data_dir, out_dir, cfg)
    return _published_table(spark, scoring.learn_scale_factors(spark, data_dir, cfg), f"{out}/scale_factors", ["indicator_id"])


def publish_indicator_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Score every in-scope indicator and write the indicator outcome table.

    Fails if any indicator and date of the export has conflicting rows."""
    inputs.require_consistent_export(spark, data_dir)
    out = run_dir(spark, "score_indicators", data_dir, out_dir, cfg)
    scored = scoring.score_indicators(spark, data_dir, cfg)
    write_table(scored, f"{out}/indicator_outcomes")
    return spark.read.parquet(f"{out}/indicator_outcomes")


def publish_indicator_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Write the indicator-level results as a CSV report: missing values as bare
    ``NA``, every text in double quotes.

    Fails if any indicator and date of the export has conflicting rows."""
    inputs.require_consistent_export(spark, data_dir)
    out = run_dir(spark, "indicator_report", data_dir, out_dir, cfg)
    write_table(scoring.indicator_report(spark, data_dir, cfg), f"{out}/indicator_report_table")
    report = spark.read.parquet(f"{out}/indicator_report_table")
    write_quoted_report(report, f"{out}/indicator_report")
    return report


def publish_unit_scorecard_all(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Write the unit scorecard of all indicators as a CSV report."""
    out = run_dir(spark, "unit_scorecard_all", data_dir, out_dir, cfg)
    report = scoring.unit_scorecard_all(spark, data_dir, cfg)
    return _published_report(spark, report, f"{out}/unit_scorecard_all", rollups.sort_unit_report)


def publish_unit_scorecard_critical(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Write the unit scorecard of critical indicators as a CSV report."""
    out = run_dir(spark, "unit_scorecard_critical", data_dir, out_dir, cfg)
    report = scoring.unit_scorecard_critical(spark, data_dir, cfg)
    return _published_report(spark, report, f"{out}/unit_scorecard_critical", rollups.sort_unit_report)


def publish_agency_scorecard_all(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Write the agency scorecard of all indicators as a CSV report."""
    out = run_dir(spark, "agency_scorecard_all", data_dir, out_dir, cfg)
    report = scoring.agency_scorecard_all(spark, data_dir, cfg)
    return _published_report(spark, report, f"{out}/agency_scorecard_all", rollups.sort_agency_report)


def publish_agency_scorecard_critical(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Write the agency scorecard of critical indicators as a CSV report: the
    headline report of the monthly run."""
    out = run_dir(spark, "agency_scorecard_critical", data_dir, out_dir, cfg)
    report = scoring.agency_scorecard_critical(spark, data_dir, cfg)
    return _published_report(spark, report, f"{out}/agency_scorecard_critical", rollups.sort_agency_report)


def publish_proposals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Propose override rows and write them beside copies of the existing lists."""
    return audit.propose_overrides(spark, data_dir, job_dir(spark, "propose_overrides", data_dir, out_dir))
