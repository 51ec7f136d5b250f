"""Writers for the scale table, the indicator table and the scorecard reports.

Every writer overwrites its target directory in one Spark job; the output
committer publishes the files only when all tasks succeed, so a job that is
stopped and run again leaves the same content behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str | None = None) -> None:
    """Write a Parquet table, replacing what was there; ``compression`` defaults to the session's."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_scale_factors(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save the two-column table of October shares (indicator_id, scale)."""
    out = df.select("indicator_id", "scale").orderBy("indicator_id")
    if fmt == "csv":
        out.write.mode("overwrite").option("header", True).csv(path)
    else:
        out.write.mode("overwrite").parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write one report as CSV with a header and missing values as ``NA``.

    The frame's own row order is kept: a sorted frame is written as ordered
    part files.  Text is written exactly, white space around it included.
    """
    (
        df.write.mode("overwrite")
        .options(header=True, nullValue="NA", emptyValue="", escape='"')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def write_quoted_report(df: DataFrame, path: str) -> None:
    """Write one report as CSV, every text in double quotes and missing values as
    bare ``NA``, so that the two can't be confused.  Each file starts with the header."""
    text = {name for name, kind in df.dtypes if kind == "string"}
    quoted = [
        F.coalesce(
            F.concat(F.lit('"'), F.replace(F.col(name), F.lit('"'), F.lit('""')), F.lit('"'))
            if name in text
            else F.col(name).cast("string"),
            F.lit("NA"),
        )
        for name in df.columns
    ]
    line = F.concat_ws(",", *quoted)
    starts_file = F.monotonically_increasing_id() % (1 << 33) == 0  # the ids of each task count up from a multiple
    headed = F.when(starts_file, F.concat(F.lit(",".join(df.columns) + "\n"), line)).otherwise(line)
    df.select(headed.alias("value")).write.mode("overwrite").text(path)
