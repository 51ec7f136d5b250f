"""Declared schemas of the input tables and a Parquet reader that enforces them.

Reading with a declared schema keeps every job's schema independent of the
data and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS = T.StructType(
    [
        T.StructField("indicator_id", T.LongType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("reporting_agency", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("goal", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("critical", T.StringType()),
        T.StructField("measurement_type", T.StringType()),
        T.StructField("additive", T.StringType()),
        T.StructField("created_on", T.TimestampNTZType()),
        T.StructField("value_date", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("value_ytd", T.DoubleType()),
        T.StructField("target", T.DoubleType()),
    ]
)

FLAG_OVERRIDES = T.StructType(
    [T.StructField("indicator_id", T.LongType()), T.StructField("additive", T.BooleanType())]
)

SCALE_OVERRIDES = T.StructType(
    [T.StructField("indicator_id", T.LongType()), T.StructField("scale", T.DoubleType())]
)

CROSSWALK = T.StructType(
    [
        T.StructField("reporting_agency", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("agency_code", T.StringType()),
        T.StructField("unit_code", T.StringType()),
        T.StructField("unit_name", T.StringType()),
    ]
)

UNIT_STAFFING = T.StructType(
    [
        T.StructField("agency_code", T.StringType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("unit_code", T.StringType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("adopted", T.LongType()),
        T.StructField("planned", T.LongType()),
        T.StructField("actual", T.LongType()),
        T.StructField("vacancy_rate", T.DoubleType()),
        T.StructField("vacancies", T.LongType()),
        T.StructField("mayoral", T.IntegerType()),
        T.StructField("large", T.IntegerType()),
    ]
)

UNIT_MEMBERS = T.StructType(
    [
        T.StructField("agency_code", T.StringType()),
        T.StructField("unit_code", T.StringType()),
        T.StructField("member_unit_code", T.StringType()),
    ]
)

# Headcounts arrive as text with thousands commas (``1,571``).
AGENCY_STAFFING = T.StructType(
    [
        T.StructField("agency_code", T.StringType()),
        T.StructField("agency_name", T.StringType()),
        T.StructField("adopted", T.StringType()),
        T.StructField("planned", T.StringType()),
        T.StructField("actual", T.StringType()),
        T.StructField("vacancy_rate", T.DoubleType()),
        T.StructField("mayoral", T.IntegerType()),
        T.StructField("large", T.IntegerType()),
    ]
)

# Series judged by eye, to train and test the classifier of cumulative series.
SERIES_AUDIT = T.StructType(
    [
        T.StructField("indicator_id", T.LongType()),
        T.StructField("cumulative", T.BooleanType()),
        T.StructField("held_out", T.BooleanType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "observations": OBSERVATIONS,
    "flag_overrides": FLAG_OVERRIDES,
    "scale_overrides": SCALE_OVERRIDES,
    "crosswalk": CROSSWALK,
    "unit_staffing": UNIT_STAFFING,
    "unit_members": UNIT_MEMBERS,
    "agency_staffing": AGENCY_STAFFING,
    "series_audit": SERIES_AUDIT,
}

#: The hand-kept tables that scoring reads beside the export.
LOOKUPS = tuple(name for name in SCHEMAS if name not in ("observations", "series_audit"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared schema, e.g. an empty override list."""
    return spark.createDataFrame([], SCHEMAS[name])
