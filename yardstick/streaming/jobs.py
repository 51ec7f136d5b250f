"""Structured Streaming versions of the export jobs.

The export is read as a file stream: new Parquet files arrive in micro-batches
of a bounded number of files.  Each job keeps its progress and its state in a checkpoint under
the shared folder, so a restarted job continues from the last committed
batch and never emits a row twice.

* ``stream_dedupe_observations`` keeps every distinct row once: a streaming
  ``dropDuplicates`` holds the keys seen so far in the state store and the
  file sink appends exactly once.
* ``stream_reporting_coverage`` and ``stream_late_rows`` deduplicate in state
  and aggregate in the same query; each batch's complete result is written
  to its own numbered folder, so a replayed batch rewrites the same files.
* ``stream_agency_scorecard`` adds each batch's rows to a kept table,
  partitioned by batch and indicator bucket, and rescores the touched
  indicators from it, with the lookups held fixed.

The registered jobs drain what is available (``availableNow``) and return the
final result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardstick.config import DEFAULT
from yardstick.functions.columns import null_if_nan, parse_date_text, row_digest
from yardstick.operators import outcomes, rollups, seasonality
from yardstick.operators.prepare import clean_observations
from yardstick.plans import inputs
from yardstick.plans.storage import completed_folders, job_dir, write_version
from yardstick.sources.tables import OBSERVATIONS, read_table, table_path

#: Files of a micro-batch at most.
FILES_PER_BATCH = 1000
VERDICTS = ("goal_verdict", "trend_1y", "trend_5y")
TYPED_KEEP = ("indicator_id", "value_date", "fiscal_year", "value_ytd", "target", "created_on")


def observation_stream(
    spark: SparkSession, data_dir: str, file_glob: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """The export as a stream of raw rows, read with the declared schema.

    By default the table ``observations.parquet`` in ``data_dir``, whether it
    is one file, a folder of files or a folder partitioned by ``value_date``;
    files added to the folder later arrive as new batches.  ``file_glob``
    names files that lie in ``data_dir`` itself instead.  A batch takes at
    most ``max_files`` files, which bounds what deduplication holds per task.
    Fails if the table does not exist.
    """
    reader = spark.readStream.schema(OBSERVATIONS).option("maxFilesPerTrigger", max_files)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(data_dir)
    path = table_path(data_dir, "observations")
    listed = exported_files(spark, data_dir).first()
    if listed is None:
        raise FileNotFoundError(f"no files in {path}")
    if listed.path.endswith("/observations.parquet"):  # one file: a stream reads the folder it lies in
        return reader.option("pathGlobFilter", "observations.parquet").parquet(data_dir)
    return reader.parquet(path)


def exported_files(spark: SparkSession, data_dir: str, file_glob: str | None = None) -> DataFrame:
    """The files that ``observation_stream`` reads: ``path``, ``modificationTime`` and ``length``."""
    reader = spark.read.format("binaryFile")
    if file_glob:
        found = reader.option("pathGlobFilter", file_glob).load(data_dir)
    else:
        found = reader.option("recursiveFileLookup", True).load(table_path(data_dir, "observations"))
    return found.select("path", "modificationTime", "length")


def progress_dir(spark: SparkSession, out: str, files: DataFrame) -> str:
    """Folder of the progress made so far on ``files``.

    A stream never reads a file of the same name twice, so an export replaced
    in place would go unseen.  The files of each run are therefore logged
    before it starts.  If one of them has since changed or gone, the job
    starts over in a new folder and reads the export as it is now.
    """
    try:
        log = spark.read.parquet(f"{out}/files")
        number = log.agg(F.max("run")).first()[0]
    except AnalysisException:
        log, number = None, 0
    if log is not None:
        seen = log.where(F.col("run") == number)
        if not seen.join(files, ["path", "modificationTime", "length"], "left_anti").isEmpty():
            number += 1
        else:
            files = files.join(seen, "path", "left_anti")
    if not files.isEmpty():
        files.withColumn("run", F.lit(number)).write.mode("append").parquet(f"{out}/files")
    return f"{out}/run{number}" if number else out


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versioned_writer(out: str, finish: Callable[[DataFrame], DataFrame]):
    """foreachBatch body: write the batch's finished result to ``out/batch<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(finish(batch), out, "batch", batch_id)

    return write


def _latest_result(spark: SparkSession, out: str) -> DataFrame:
    done = completed_folders(spark, out, "batch")
    if not done:
        raise FileNotFoundError("the stream found no files to read")
    return spark.read.parquet(done[-1][1])


def dedupe_stream(raw: DataFrame) -> DataFrame:
    """Typed rows of the export, each distinct row once across all batches."""
    typed = raw.select(
        "indicator_id",
        parse_date_text("value_date", DEFAULT.date_format).alias("value_date"),
        "fiscal_year",
        null_if_nan("value_ytd").alias("value_ytd"),
        null_if_nan("target").alias("target"),
        "created_on",
        row_digest(raw.columns).alias("digest"),
    )
    return typed.dropDuplicates([*TYPED_KEEP, "digest"]).drop("digest")


def stream_dedupe_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, file_glob: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the export as a stream and append each distinct row once to a typed table."""
    out = progress_dir(spark, job_dir(spark, "stream_dedupe_observations", data_dir, out_dir), exported_files(spark, data_dir, file_glob))
    stream = dedupe_stream(observation_stream(spark, data_dir, file_glob, max_files))
    _run(stream.writeStream.format("parquet").option("path", f"{out}/observations").outputMode("append"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/observations").select(*TYPED_KEEP)


def coverage_stream(raw: DataFrame) -> DataFrame:
    """Per (month, indicator): distinct dates with a value, as a streaming aggregate."""
    d = parse_date_text("value_date", DEFAULT.date_format)
    rows = raw.select(
        "indicator_id",
        d.alias("value_date"),
        F.month(d).alias("month"),
        null_if_nan("value_ytd").isNotNull().alias("has_value"),
    ).dropDuplicates(["indicator_id", "value_date", "has_value"])
    return rows.groupBy("month", "indicator_id").agg(F.count_if("has_value").alias("n"))


def finish_coverage(per_id: DataFrame) -> DataFrame:
    return per_id.groupBy("month").agg(
        F.count_if(F.col("n") > 0).alias("indicators"), F.sum("n").cast("bigint").alias("rows")
    )


def stream_reporting_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, file_glob: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Per calendar month, indicators and indicator dates with a value, kept up to
    date as export rows stream in."""
    out = progress_dir(spark, job_dir(spark, "stream_reporting_coverage", data_dir, out_dir), exported_files(spark, data_dir, file_glob))
    per_id = coverage_stream(observation_stream(spark, data_dir, file_glob, max_files))
    writer = per_id.writeStream.outputMode("complete").foreachBatch(_versioned_writer(f"{out}/results", finish_coverage))
    _run(writer, f"{out}/checkpoint")
    return _latest_result(spark, f"{out}/results").select("month", "indicators", "rows")


def late_rows_stream(raw: DataFrame, threshold_days: int = 90) -> DataFrame:
    d = parse_date_text("value_date", DEFAULT.date_format)
    digest = row_digest(raw.columns).alias("digest")
    rows = raw.select("reporting_agency", "indicator_id", d.alias("value_date"), "created_on", digest).dropDuplicates(
        ["reporting_agency", "indicator_id", "value_date", "created_on", "digest"]
    )
    lag = F.datediff(F.to_date("created_on"), F.col("value_date"))
    return rows.withColumn("lag_days", lag).groupBy("reporting_agency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > threshold_days).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def finish_late_rows(per_agency: DataFrame) -> DataFrame:
    return per_agency.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def stream_late_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, file_glob: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Per agency, rows entered more than 90 days after their month, flagged as rows stream in."""
    out = progress_dir(spark, job_dir(spark, "stream_late_rows", data_dir, out_dir), exported_files(spark, data_dir, file_glob))
    agg = late_rows_stream(observation_stream(spark, data_dir, file_glob, max_files))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_versioned_writer(f"{out}/results", finish_late_rows))
    _run(writer, f"{out}/checkpoint")
    return _latest_result(spark, f"{out}/results").select(
        "reporting_agency", "rows", "late_rows", "max_lag_days", "late_share"
    )


def stream_agency_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_glob: str | None = None,
    max_files: int = FILES_PER_BATCH,
    lookup_dir: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Refresh the critical agency scorecard after each batch of export rows.

    Each batch is scored incrementally.  An indicator's share, history and
    verdicts depend only on its own rows and on the fixed lookups (override
    lists, crosswalk, staffing of ``lookup_dir``, default ``data_dir``), so a
    batch rescores just the indicators it touches, from all kept rows of
    those indicators.  Their earlier verdicts are taken from the agencies'
    counts and the new ones added, so a batch reads and writes no other
    indicator's scored rows.

    The kept rows, with the columns that scoring reads, form one table
    partitioned by batch number and by a hash bucket of ``indicator_id``
    (``buckets`` of them).  A batch is written with dynamic partition overwrite, so a
    replayed batch replaces only its own partitions; reading the touched
    indicators' history then lists only their buckets, not every kept file.
    The bucket numbers a batch touches are at most ``buckets`` small integers.
    Scored rows are divided the same way.  Counts and scorecards are written as
    numbered versions with a commit log, so a replayed batch starts from the
    counts before it and rewrites the same versions.  Repeats and arrival
    order do not matter, because scoring deduplicates the kept rows.
    """
    out = progress_dir(spark, job_dir(spark, "stream_agency_scorecard", data_dir, out_dir), exported_files(spark, data_dir, file_glob))
    lookups = lookup_dir or data_dir
    flags, scales = inputs.flag_overrides(spark, lookups), inputs.scale_overrides(spark, lookups)
    xwalk = inputs.crosswalk(spark, lookups)
    staffing = read_table(spark, lookups, "agency_staffing")
    kept_path, scored_path = f"{out}/kept", f"{out}/scored"
    divided = [T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())]
    texts = [T.StructField(name, T.StringType()) for name in ("agency_code", *VERDICTS)]
    scored_schema = T.StructType([OBSERVATIONS["indicator_id"], *texts, T.StructField("counts", T.BooleanType()), *divided])
    kept_schema = T.StructType([OBSERVATIONS[name] for name in inputs.SCORING_COLUMNS] + divided)

    def score(raw: DataFrame) -> DataFrame:
        obs = clean_observations(raw, inputs.SCORING_COLUMNS)
        return outcomes.indicator_outcomes(obs, seasonality.scale_factors(obs, flags, scales), xwalk)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows = (
            batch.select(*inputs.SCORING_COLUMNS)
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .withColumn("bucket", indicator_bucket("indicator_id", buckets))
        )
        _write_divided(rows, kept_path)
        kept = spark.read.schema(kept_schema).parquet(kept_path).filter(F.col("batch") <= batch_id)
        touched = kept.filter(F.col("batch") == batch_id).select("bucket", "indicator_id").distinct()
        hit = [r.bucket for r in touched.select("bucket").distinct().collect()]
        earlier = [p for n, p in completed_folders(spark, f"{out}/counts", "batch") if n < batch_id]
        if earlier:  # the first batch touches every kept row
            kept = kept.filter(F.col("bucket").isin(hit)).join(touched.select("indicator_id"), "indicator_id", "left_semi")
        rescored = score(kept)
        rescored = rescored.where("critical").select("indicator_id", "agency_code", *VERDICTS, F.lit(True).alias("counts"))
        # An indicator without a critical result keeps a row too, which replaces any earlier one.
        divided = touched.join(rescored, "indicator_id", "left").withColumn("batch", F.lit(batch_id).cast("long"))
        _write_divided(divided, scored_path)
        rows = spark.read.schema(scored_schema).parquet(scored_path).filter(F.col("batch") <= batch_id)
        rows = rows.filter(F.col("bucket").isin(hit)).join(touched.select("indicator_id"), "indicator_id", "left_semi")
        latest = F.max("batch").over(Window.partitionBy("indicator_id"))
        before = rows.filter(F.col("batch") < batch_id).withColumn("_latest", latest).filter(F.col("batch") == F.col("_latest"))
        parts = [_signed_counts(rows.filter(F.col("batch") == batch_id), 1), _signed_counts(before, -1)]
        if earlier:
            parts.append(spark.read.parquet(earlier[-1]))
        names = parts[0].columns[1:]
        counts = reduce(DataFrame.unionByName, parts).groupBy("agency_code").agg(*[F.sum(n).alias(n) for n in names])
        counts_path = write_version(counts.filter("indicators > 0"), f"{out}/counts", "batch", batch_id)
        card = rollups.agency_report(spark.read.parquet(counts_path), staffing)
        write_version(rollups.sort_agency_report(card), f"{out}/results", "batch", batch_id)

    stream = observation_stream(spark, data_dir, file_glob, max_files)
    _run(stream.writeStream.foreachBatch(refresh), f"{out}/checkpoint")
    return rollups.sort_agency_report(_latest_result(spark, f"{out}/results"))


def _write_divided(rows: DataFrame, path: str) -> None:
    """Write a batch's rows by batch and bucket, replacing what an earlier attempt left."""
    (
        rows.hint("rebalance", "bucket")  # few files per bucket, and large buckets split among tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", "bucket")
        .parquet(path)
    )


def _signed_counts(scored: DataFrame, sign: int) -> DataFrame:
    """Verdict counts per agency of rows to add (``sign`` 1) or to take away (-1)."""
    counts = scored.filter("counts").groupBy("agency_code").agg(*rollups.verdict_count_aggs(), F.count(F.lit(1)).alias("indicators"))
    return counts.select("agency_code", *[(F.col(name) * sign).alias(name) for name in counts.columns[1:]])


def indicator_bucket(column: str, buckets: int):
    """Hash bucket of an indicator id, in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


__all__ = [
    "observation_stream",
    "stream_agency_scorecard",
    "stream_dedupe_observations",
    "stream_late_rows",
    "stream_reporting_coverage",
]
