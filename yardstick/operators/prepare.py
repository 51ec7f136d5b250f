"""Cleaning of the indicator export and the lookup tables.

The raw export repeats rows, writes flags as ``Yes``/``No`` text, dates as
``MM/dd/yyyy`` text and some missing numbers as NaN.  ``clean_observations``
turns it into one typed row per indicator and date:

1. keep only the columns a job needs (a whole-row distinct reads every
   column it is given, so project first);
2. type the columns row by row;
3. hash-partition by ``indicator_id``.  Every later step of the analysis works
   per indicator (per id and date, per id and fiscal year, per id over time,
   joins on id), so that one shuffle serves them all and no further exchange
   is planned.  Indicators hold tens of rows each, so the partitioning does
   not skew;
4. drop exact repeats, and fail the job when one indicator and date hold two
   different rows.  One sort by indicator and date does both, and later steps
   that follow an indicator over time find their rows in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import composite_key, null_if_nan, parse_date_text, parse_flag, row_digest

OBSERVATION_KEY = ("indicator_id", "value_date")
#: An export of so many rows is large; its tasks then get about TASK_ROWS of them.
LARGE_EXPORT = 10_000_000
TASK_ROWS = 250_000
ATTRIBUTES = (
    "indicator_name",
    "reporting_agency",
    "service",
    "goal",
    "direction",
    "critical",
    "measurement_type",
    "additive",
)


def type_observations(raw: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Row-by-row typing of raw export columns that are present.

    critical and additive become booleans (Yes/No), value_date a date, and NaN
    in value_ytd or target becomes null.  Text columns are kept as given.
    """
    exprs = []
    for name in raw.columns:
        if name in ("critical", "additive"):
            exprs.append(parse_flag(name).alias(name))
        elif name == "value_date":
            exprs.append(parse_date_text(name, cfg.date_format).alias(name))
        elif name in ("value_ytd", "target"):
            exprs.append(null_if_nan(name).alias(name))
        else:
            exprs.append(F.col(name))
    return raw.select(exprs)


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fail the job if two rows share ``keys``; otherwise pass rows through.

    The check is a windowed count inside the same plan, so it costs no extra
    Spark action; on input already partitioned by a prefix of ``keys`` it
    adds no exchange.
    """
    keys = list(keys)
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    label = F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    message = F.concat(F.lit(f"conflicting {what} rows for key "), label)
    checked = df.withColumn("_copies", copies)
    return checked.filter(F.when(F.col("_copies") > 1, F.raise_error(message)).otherwise(F.lit(True))).drop(
        "_copies"
    )


def with_neighbour(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``_digest``, a checksum of the row's ``columns`` (default: all), and
    ``_before``, that of the row before it among those with the same ``keys``.

    Rows of a key are sorted by checksum, so equal rows are neighbours.  On
    input partitioned by some of ``keys`` nothing is shuffled.
    """
    before = F.lag("_digest").over(Window.partitionBy(*keys).orderBy("_digest"))
    return df.withColumn("_digest", row_digest(columns or df.columns, numbers=())).withColumn("_before", before)


def export_partitions(raw: DataFrame) -> int | None:
    """Number of partitions for the rows of a large export; None leaves it to Spark.

    Spark merges partitions by their compressed size, and an indicator's rows
    are so alike that a task would then have to sort millions of them.
    Counting a Parquet table reads no more than its footers.
    """
    rows = raw.count()
    if rows < LARGE_EXPORT:
        return None
    return max(rows // TASK_ROWS, int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def by_indicator_id(df: DataFrame, partitions: int | None) -> DataFrame:
    """Hash-partitioned by indicator, into as many ``partitions`` if given."""
    return df.repartition(partitions, "indicator_id") if partitions else df.repartition("indicator_id")


def distinct_observations(raw: DataFrame) -> DataFrame:
    """Each distinct row once, hash-partitioned by indicator, whose rows share most of
    their text and so take less room when they are shuffled together."""
    compared = with_neighbour(by_indicator_id(raw, export_partitions(raw)), OBSERVATION_KEY)
    return compared.filter(~F.col("_before").eqNullSafe(F.col("_digest"))).drop("_digest", "_before")


def one_row_per_key(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Drop exact repeats; fail the job if two different rows share ``keys``."""
    label = F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    message = F.concat(F.lit(f"conflicting {what} rows for key "), label)
    differs = F.col("_before") != F.col("_digest")
    return with_neighbour(df, keys).filter(F.when(differs, F.raise_error(message)).otherwise(F.col("_before").isNull())).drop("_digest", "_before")


def clean_observations(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    cfg: ScoringConfig = DEFAULT,
    where: Column | None = None,
    check: bool = True,
    by_indicator: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Typed, deduplicated observations, hash-partitioned by indicator_id.

    ``columns`` are the raw columns the job needs (the key is always kept);
    ``where`` is a predicate on the raw columns, applied before typing so that
    Parquet can evaluate it in the scan.  With ``check`` the job fails when an
    indicator and date hold two different rows among those columns.  A job
    that aggregates by something other than the indicator passes
    ``by_indicator=False`` (and no check) to skip the repartition;
    ``partitions`` sets the number of partitions.
    """
    if where is not None:
        raw = raw.filter(where)
    if columns is not None:
        keep = list(OBSERVATION_KEY) + [c for c in columns if c not in OBSERVATION_KEY]
        raw = raw.select(*keep)
    typed = type_observations(raw, cfg)
    if by_indicator or check:
        typed = by_indicator_id(typed, partitions)
    return one_row_per_key(typed, OBSERVATION_KEY, "observation") if check else typed.distinct()


def month_is(month: int) -> Column:
    """Raw-text predicate: value_date (``MM/dd/yyyy``) falls in ``month``."""
    return F.col("value_date").startswith(f"{month:02d}/")


def can_be_scored() -> Column:
    """A row can be scored when it has a value, a desired direction other than
    ``None`` and a non-empty service."""
    return F.col("value_ytd").isNotNull() & (F.col("direction") != F.lit("None")) & (F.col("service") != F.lit(""))


def current_snapshot(obs: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Rows on the as-of date that can be scored; a null direction or service drops a row."""
    return obs.filter((F.col("value_date") == F.lit(cfg.as_of)) & can_be_scored())


def year_end_rows(obs: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Closed-year totals: rows dated on the first of the closing month."""
    d = F.col("value_date")
    return obs.filter((F.month(d) == cfg.close_month) & (F.dayofmonth(d) == 1))


def usable_crosswalk(crosswalk: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Crosswalk rows that map a service to a unit; unmapped rows and repeats go.

    ``unit_key`` is the budget's label for the unit (codes written together);
    different units can share it, so joins use the two code columns.
    """
    marker = F.lit(cfg.unmapped_marker)
    usable = crosswalk.filter(
        F.col("agency_code").isNotNull()
        & F.col("unit_code").isNotNull()
        & (F.col("agency_code") != marker)
        & (F.col("unit_code") != marker)
    )
    return (
        usable.select("reporting_agency", "service", "agency_code", "unit_code", "unit_name")
        .distinct()
        .withColumn("unit_key", composite_key("agency_code", "unit_code"))
    )


def one_value_per_key(df: DataFrame, key: str, value: str, what: str) -> DataFrame:
    """One ``(key, value)`` row per key; the job fails if a key holds two
    different values.

    A single hash aggregate (partial aggregation map-side, one shuffle, no
    sort): the key is consistent when its least and greatest values agree
    and its value is either null in every row or in none.  Exact repeats
    count once.
    """
    v = F.col(value)
    per_key = df.groupBy(key).agg(
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
        F.count(v).alias("_filled"),
        F.count(F.lit(1)).alias("_rows"),
    )
    conflict = (F.col("_lo") != F.col("_hi")) | ((F.col("_filled") > 0) & (F.col("_filled") < F.col("_rows")))
    message = F.concat(F.lit(f"conflicting {what} rows for key "), F.col(key).cast("string"))
    checked = per_key.filter(F.when(conflict, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(key, F.col("_lo").alias(value))


def flag_override_list(flag_overrides: DataFrame) -> DataFrame:
    """One corrected additive flag per listed indicator.

    Exact repeats count once; two different flags for one id fail the job.
    """
    return one_value_per_key(flag_overrides.select("indicator_id", "additive"), "indicator_id", "additive", "flag override")


def scale_override_list(scale_overrides: DataFrame) -> DataFrame:
    """One October share per listed indicator; conflicting values fail the job."""
    listed = scale_overrides.select("indicator_id", null_if_nan("scale").alias("scale"))
    return one_value_per_key(listed, "indicator_id", "scale", "scale override")


def latest_attributes(obs: DataFrame, columns: Sequence[str], prefer=None) -> DataFrame:
    """Per indicator, ``columns`` taken from its row dated ``prefer`` if it has
    one, else from its latest row.

    ``max_by`` keeps this one aggregate per indicator; the preferred row is
    ranked above every other date.
    """
    d = F.col("value_date")
    rank = d if prefer is None else F.when(d == F.lit(prefer), F.lit("9999-12-31").cast("date")).otherwise(d)
    picked = F.max_by(F.struct(*columns), rank)
    return obs.groupBy("indicator_id").agg(picked.alias("_latest")).select("indicator_id", "_latest.*")
