"""Small made-up input tables for unit tests."""

from __future__ import annotations

from datetime import datetime

from yardstick.sources.tables import SCHEMAS


def fiscal_year(date_text: str) -> int:
    month, _, year = date_text.split("/")
    return int(year) + (1 if int(month) > 6 else 0)


def obs(
    indicator_id: int,
    value_date: str,
    value: float | None,
    *,
    direction: str = "Up",
    critical: str = "Yes",
    additive: str = "Yes",
    measurement_type: str = "Number",
    target: float | None = None,
    agency: str = "Agency A",
    service: str = "Service S",
    name: str | None = None,
    created_on: datetime | None = None,
    fy: int | None = None,
) -> tuple:
    """One raw export row; attributes default to a critical, additive, upward series."""
    return (
        indicator_id,
        name or f"Indicator {indicator_id}",
        agency,
        service,
        "Goal G",
        direction,
        critical,
        measurement_type,
        additive,
        created_on or datetime(2022, 11, 1),
        value_date,
        fy if fy is not None else fiscal_year(value_date),
        value,
        target,
    )


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[table])


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write made-up tables as ``<folder>/<name>.parquet``; missing lookups are empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
