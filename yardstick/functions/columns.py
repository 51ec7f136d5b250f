"""Scalar Column expressions.

Everything here compiles to JVM expressions inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of true and false met in the indicator export and the lookup files.
TRUE_SPELLINGS = ("Yes", "TRUE", "True", "true", "1")
FALSE_SPELLINGS = ("No", "FALSE", "False", "false", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flag(c: Column | str, true_values=("Yes",), false_values=("No",)) -> Column:
    """Yes/No text to boolean; any other text, or null, becomes null."""
    c = _col(c)
    return F.when(c.isin(*true_values), F.lit(True)).when(c.isin(*false_values), F.lit(False))


def parse_date_text(c: Column | str, fmt: str = "MM/dd/yyyy") -> Column:
    """Date text to DateType; text that does not parse becomes null."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(fmt)))


def row_digest(columns: Sequence[str], numbers: Sequence[str] = ("value_ytd", "target")) -> Column:
    """A checksum of whole rows, so that jobs can tell different rows apart
    without carrying every column.  NaN in one of ``numbers`` counts as null."""
    values = [null_if_nan(name) if name in numbers else F.col(name) for name in columns]
    return F.xxhash64(*values, *[value.isNull() for value in values])


def null_if_nan(c: Column | str) -> Column:
    """NaN to null, so that comparisons and means skip it like a missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def headcount(c: Column | str) -> Column:
    """Headcount text such as ``1,571`` to bigint; null when not an integer."""
    c = _col(c)
    return F.regexp_replace(c.cast("string"), ",", "").try_cast("bigint")


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def project_full_year(value: Column | str, scale: Column | str) -> Column:
    """Full-year projection of a partial-year value.

    ``value / scale`` when a share is known, the value itself when there is
    none, and null when the share is 0 (it cannot be projected).
    """
    value, scale = _col(value), _col(scale)
    return F.when(scale.isNull(), value).otherwise(F.try_divide(value, scale))


def direction_verdict(
    direction: Column | str,
    value: Column | str,
    benchmark: Column | str,
    good: str,
    bad: str,
) -> Column:
    """Judge ``value`` against ``benchmark`` in the indicator's desired direction.

    ``good`` when the direction is Up and value >= benchmark, or Down and
    value <= benchmark (ties count as good); ``bad`` for the reverse; null when
    either side is missing or the direction is neither Up nor Down.
    """
    d, v, b = _col(direction), _col(value), _col(benchmark)
    known = v.isNotNull() & b.isNotNull() & ~F.isnan(v) & ~F.isnan(b)
    up, down = d == F.lit("Up"), d == F.lit("Down")
    return (
        F.when(known & up & (v >= b), F.lit(good))
        .when(known & down & (v <= b), F.lit(good))
        .when(known & up & (v < b), F.lit(bad))
        .when(known & down & (v > b), F.lit(bad))
    )


def composite_key(*cols: Column | str) -> Column:
    """Codes written together without a separator, as the budget labels them.

    Different units can share such a label, so it is for display only; joins
    use the separate code columns.
    """
    return F.concat(*[_col(c) for c in cols])
