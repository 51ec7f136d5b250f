"""Where jobs keep the tables they write.

Written tables live in the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor can read them and a restarted job
finds them again.  The setting is read from the session; only a session with a local master
that leaves it unset gets a folder of the library's choosing.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` if the cluster sets it, else the folder set with
    ``SparkContext.setCheckpointDir``.  A session with a local master that
    sets neither (a laptop or a test run, where every task shares one
    machine) gets a fresh folder of its own, set once on the context; a
    cluster session without the setting is refused.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="yardstick-checkpoints-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, out_dir: str | None = None) -> str:
    """Output folder of ``job`` run on the tables in ``source``.

    ``out_dir`` if given, else a folder under the shared folder named for the
    job and a digest of the source path, so that a rerun on the same inputs
    finds its earlier progress and runs on other inputs never share state.
    """
    if out_dir:
        return out_dir.rstrip("/")
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/yardstick/{job}/{digest}"


def run_dir(spark: SparkSession, job: str, source: str, out_dir: str | None, cfg: ScoringConfig) -> str:
    """As ``job_dir``; runs for other dates than the default have a folder each."""
    return job_dir(spark, job if cfg.as_of == DEFAULT.as_of else f"{job}/{cfg.as_of}", source, out_dir)


def version_path(parent: str, prefix: str, number: int) -> str:
    return f"{parent.rstrip('/')}/{prefix}{number:010d}"


def write_version(df, parent: str, prefix: str, number: int) -> str:
    """Write ``df`` as version ``number`` under ``parent`` and log it as committed.

    The log row is appended only after the data write succeeded, so a
    version that a stop interrupted is never read; writing the same version
    again (a replayed batch) overwrites it with the same content.
    """
    path = version_path(parent, prefix, number)
    df.write.mode("overwrite").parquet(path)
    commit_versions(df.sparkSession, parent, [(prefix, number)])
    return path


def commit_versions(spark: SparkSession, parent: str, versions: list[tuple[str, int]]) -> None:
    """Log written versions ``(prefix, number)``, all of them or none."""
    log = spark.createDataFrame(versions, "prefix string, version long").coalesce(1)
    log.write.mode("append").parquet(f"{parent.rstrip('/')}/committed")


def newest_versions(spark: SparkSession, parent: str) -> dict[str, int]:
    """The newest committed version number of each prefix under ``parent``."""
    try:
        log = spark.read.parquet(f"{parent.rstrip('/')}/committed")
    except AnalysisException:
        return {}
    return {row.prefix: row.version for row in log.groupBy("prefix").agg(F.max("version").alias("version")).collect()}


def completed_folders(spark: SparkSession, parent: str, prefix: str) -> list[tuple[int, str]]:
    """Committed versions ``(number, path)`` under ``parent``, oldest first."""
    try:
        log = spark.read.parquet(f"{parent.rstrip('/')}/committed")
        rows = log.filter(F.col("prefix") == prefix).select("version").distinct().collect()
    except AnalysisException:
        return []
    return sorted((r.version, version_path(parent, prefix, r.version)) for r in rows)
