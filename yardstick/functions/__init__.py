"""Column expressions shared by the operators; all are built-in Spark functions."""

from yardstick.functions.columns import (
    composite_key,
    direction_verdict,
    headcount,
    null_if_nan,
    parse_date_text,
    parse_flag,
    project_full_year,
    rate,
)

__all__ = [
    "composite_key",
    "direction_verdict",
    "headcount",
    "null_if_nan",
    "parse_date_text",
    "parse_flag",
    "project_full_year",
    "rate",
]
