"""Scans of text exports: the indicator export as CSV or saved JSON pages, and
the hand-kept lookup CSVs.

Text is read as strings and converted by name, because a typed CSV schema
silently turns ``Yes``/``No`` and similar spellings into null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardstick.functions.columns import FALSE_SPELLINGS, TRUE_SPELLINGS, headcount, null_if_nan, parse_flag
from yardstick.sources.tables import SCHEMAS

# Column names of the public indicator export, mapped to ours.
EXPORT_COLUMNS = {
    "ID": "indicator_id",
    "Indicator": "indicator_name",
    "Agency Full Name": "reporting_agency",
    "Service": "service",
    "Goal": "goal",
    "Desired Direction": "direction",
    "Critical": "critical",
    "Measurement Type": "measurement_type",
    "Additive": "additive",
    "Created On": "created_on",
    "Value Date": "value_date",
    "Fiscal Year": "fiscal_year",
    "Accepted Value YTD": "value_ytd",
    "Target MMR": "target",
}


#: Text is taken exactly: only an unquoted empty cell is missing, not a quoted
#: empty one, and no word such as NA or null is.
CSV_TEXT = {"header": True, "escape": '"', "nullValue": "\x00", "encoding": "UTF-8"}


def _number(c):
    """Number text, thousands commas allowed, to double; null when not a number."""
    return F.regexp_replace(F.trim(c), ",", "").try_cast("double")


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast string columns to the declared types, tolerating messy text."""
    exprs = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        if isinstance(field.dataType, T.BooleanType):
            c = parse_flag(F.trim(c), TRUE_SPELLINGS, FALSE_SPELLINGS)
        elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
            c = headcount(F.trim(c)).cast(field.dataType)
        elif isinstance(field.dataType, T.DoubleType):
            c = _number(c)
        elif isinstance(field.dataType, T.TimestampNTZType):
            c = F.coalesce(
                F.try_to_timestamp(c, F.lit("MM/dd/yyyy hh:mm:ss a")),
                F.try_to_timestamp(c, F.lit("MM/dd/yyyy")),
                F.try_to_timestamp(c),
            ).cast(T.TimestampNTZType())
        exprs.append(c.cast(field.dataType).alias(field.name))
    return df.select(exprs)


def _strip_header(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Trim header text (byte-order marks, spaces) and rename to our names."""
    renames = {}
    for name in df.columns:
        clean = name.lstrip("﻿").strip()
        renames[name] = mapping.get(clean, clean) if mapping else clean
    return df.withColumnsRenamed(renames)


#: Export columns that some downloads leave out.
OPTIONAL = ("goal", "created_on", "target")


def _require(df: DataFrame, names: Sequence[str], path: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(missing)}; its columns are {', '.join(df.columns)}")


def scan_observations_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None, multi_line: bool = False
) -> DataFrame:
    """Read the indicator export CSV into the raw observation schema.

    ``columns`` maps the file's header names to ours (default: the public
    export's names).  Flags stay ``Yes``/``No`` text and value_date stays
    ``MM/dd/yyyy`` text, exactly like the Parquet export, so every job reads
    either source the same way.  ``multi_line`` reads cells that hold line
    breaks; each file is then read by one task, so it is off unless needed.
    """
    raw = spark.read.options(**CSV_TEXT, multiLine=multi_line).csv(path)
    raw = _strip_header(raw, columns or EXPORT_COLUMNS)
    _require(raw, [name for name in SCHEMAS["observations"].fieldNames() if name not in OPTIONAL], path)
    schema = SCHEMAS["observations"]
    exprs = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in raw.columns else F.lit(None)
        if field.name == "created_on":
            c = F.coalesce(
                F.try_to_timestamp(c, F.lit("MM/dd/yyyy hh:mm:ss a")),
                F.try_to_timestamp(c, F.lit("MM/dd/yyyy")),
                F.try_to_timestamp(c),
            ).cast(T.TimestampNTZType())
        elif field.name == "service":
            # The export writes "no service" as empty text, which CSV reads as null.
            c = F.coalesce(c, F.lit(""))
        elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
            c = headcount(F.trim(c)).cast(field.dataType)
        elif isinstance(field.dataType, T.DoubleType):
            c = null_if_nan(_number(c))
        exprs.append(c.cast(field.dataType).alias(field.name))
    return raw.select(exprs)


def scan_observations_json(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None, multi_line: bool = True
) -> DataFrame:
    """Read saved pages of the open-data JSON feed: one JSON array per file, or,
    without ``multi_line``, one per line, which lets tasks share a file.

    Every field is read as text and converted like the CSV export; ``columns``
    maps the feed's field names to ours.
    """
    mapping = {k.lower().replace(" ", "_"): v for k, v in (columns or EXPORT_COLUMNS).items()}
    fields = list(mapping)
    text_schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    raw = spark.read.schema(text_schema).option("multiLine", multi_line).json(path)
    raw = raw.withColumnsRenamed(mapping)
    schema = SCHEMAS["observations"]
    exprs = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in raw.columns else F.lit(None)
        if field.name == "created_on":
            c = F.coalesce(F.try_to_timestamp(c), F.try_to_timestamp(c, F.lit("MM/dd/yyyy"))).cast(
                T.TimestampNTZType()
            )
        elif field.name == "service":
            # The feed leaves "no service" out.
            c = F.coalesce(c, F.lit(""))
        elif field.name == "value_date":
            # The feed writes ISO timestamps; the jobs expect MM/dd/yyyy text.
            c = F.coalesce(
                F.date_format(F.try_to_timestamp(c), "MM/dd/yyyy"),
                c,
            )
        elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
            c = headcount(F.trim(c)).cast(field.dataType)
        elif isinstance(field.dataType, T.DoubleType):
            c = null_if_nan(_number(c))
        exprs.append(c.cast(field.dataType).alias(field.name))
    return raw.select(exprs)


# Header names of the hand-kept lookup files, mapped to ours.
LOOKUP_COLUMNS = {
    "ID": "indicator_id",
    "reset Additive to": "additive",
    "set Oct value fraction of full year value to": "scale",
    "Agency.Full.Name": "reporting_agency",
    "Agency Full Name": "reporting_agency",
    "Raw.Service": "service",
    "Raw Service": "service",
    "Agency.Number": "agency_code",
    "Agency Number": "agency_code",
    "Unit.of.Appropriation": "unit_code",
    "Unit of Appropriation": "unit_code",
    "U.A.Name": "unit_name",
    "U/A Name": "unit_name",
    "UA Name": "unit_name",
    "Agency": "agency_code",
    "Agency Name": "agency_name",
    "Adopted": "adopted",
    "Adopted Budget": "adopted",
    "November Plan": "planned",
    "October Actuals": "actual",
    "Vacancy Rate": "vacancy_rate",
    "Vacancies": "vacancies",
    "Vacancie": "vacancies",
    "Mayoral": "mayoral",
    "Mayoral Agency": "mayoral",
    "Large": "large",
    "Large Agency": "large",
}


def scan_lookup_csv(
    spark: SparkSession, path: str, table: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a lookup CSV (overrides, crosswalk, staffing) into its declared schema.

    Accepts a byte-order mark, headers with spaces and slashes, quoted numbers
    with thousands commas, blank cells and an empty file (zero rows).
    """
    schema = SCHEMAS[table]
    mapping = dict(LOOKUP_COLUMNS)
    if columns:
        mapping.update(columns)
    text = spark.read.options(**CSV_TEXT, multiLine=True).csv(path)  # lookups are small
    if not text.columns:
        return spark.createDataFrame([], schema)
    text = _strip_header(text, mapping)
    _require(text, schema.fieldNames(), path)
    if table == "agency_staffing":
        # Agency headcounts stay text here, exactly as the Parquet table holds them.
        exprs = []
        for field in schema.fields:
            c = F.col(field.name) if field.name in text.columns else F.lit(None)
            if isinstance(field.dataType, T.StringType):
                exprs.append(c.cast("string").alias(field.name))
            elif isinstance(field.dataType, T.IntegerType):
                exprs.append(headcount(F.trim(c)).cast("int").alias(field.name))
            else:
                exprs.append(_number(c).cast(field.dataType).alias(field.name))
        return text.select(exprs)
    return _typed(text, schema)
