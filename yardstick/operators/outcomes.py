"""Projection of the current year and the four verdicts per indicator.

The in-scope rows of the as-of date are projected to a full year with the
learned share, then judged in the indicator's desired direction against the
target (goal verdict), last year's total and the three- and five-year means
of closed-year totals (trend verdicts).  Indicators are then mapped to budget
units through the crosswalk; a service mapped to two units counts in both, and
an unmapped indicator keeps one row with null codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, DID_NOT_MEET, IMPROVING, MET_GOAL, NOT_IMPROVING, ScoringConfig
from yardstick.functions.columns import direction_verdict, project_full_year
from yardstick.operators.prepare import current_snapshot, year_end_rows

SNAPSHOT_COLUMNS = (
    "indicator_id",
    "indicator_name",
    "reporting_agency",
    "service",
    "goal",
    "direction",
    "critical",
    "measurement_type",
    "value_ytd",
    "target",
)


def year_end_totals(obs: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """One closed-year total per indicator and fiscal year before the current one."""
    rows = year_end_rows(obs, cfg).filter(F.col("fiscal_year") < cfg.current_year)
    return rows.select("indicator_id", "fiscal_year", F.col("value_ytd").alias("total"))


def history(obs: DataFrame, cfg: ScoringConfig = DEFAULT, years: Sequence[int] | None = None) -> DataFrame:
    """Per indicator: one ``fy_<year>`` column per closed year, plus baselines.

    ``prior_1y`` is last year's total; ``avg_3y`` and ``avg_5y`` are means of
    the totals present in the last three and five closed years (null when
    none).  ``years`` picks the ``fy_`` columns (default: the last five).
    """
    years = list(years) if years is not None else cfg.history_years(5)
    cur = cfg.current_year
    span = max(5, cur - min(years)) if years else 5
    totals = year_end_totals(obs, cfg).filter(F.col("fiscal_year") >= cur - span)
    fy, v = F.col("fiscal_year"), F.col("total")
    return totals.groupBy("indicator_id").agg(
        *[F.max(F.when(fy == y, v)).alias(f"fy_{y}") for y in years],
        F.max(F.when(fy == cur - 1, v)).alias("prior_1y"),
        F.avg(F.when(fy >= cur - 3, v)).alias("avg_3y"),
        F.avg(F.when(fy >= cur - 5, v)).alias("avg_5y"),
        F.count(F.when(fy >= cur - 5, v)).alias("n_5y"),
    )


def project_snapshot(obs: DataFrame, scales: DataFrame | None, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """In-scope as-of rows with their share and full-year projection."""
    snap = current_snapshot(obs, cfg).select(*SNAPSHOT_COLUMNS)
    if cfg.project and scales is not None:
        snap = snap.join(scales.select("indicator_id", "scale"), "indicator_id", "left")
    else:
        snap = snap.withColumn("scale", F.lit(None).cast("double"))
    return snap.withColumn("projected", project_full_year("value_ytd", "scale"))


def judge(df: DataFrame) -> DataFrame:
    """Add goal_verdict and the three trend verdicts to projected rows."""
    d, p = F.col("direction"), F.col("projected")
    return df.withColumns(
        {
            "goal_verdict": direction_verdict(d, p, F.col("target"), MET_GOAL, DID_NOT_MEET),
            "trend_1y": direction_verdict(d, p, F.col("prior_1y"), IMPROVING, NOT_IMPROVING),
            "trend_3y": direction_verdict(d, p, F.col("avg_3y"), IMPROVING, NOT_IMPROVING),
            "trend_5y": direction_verdict(d, p, F.col("avg_5y"), IMPROVING, NOT_IMPROVING),
        }
    )


def indicator_verdicts(
    obs: DataFrame,
    scales: DataFrame | None,
    cfg: ScoringConfig = DEFAULT,
    years: Sequence[int] | None = None,
    history_obs: DataFrame | None = None,
) -> DataFrame:
    """One judged row per in-scope indicator, before unit mapping.

    ``obs`` supplies the as-of rows and ``history_obs`` (default ``obs``) the
    closed-year totals.  Attributes come from the as-of row alone, whatever
    older rows say.  Both inputs are partitioned by indicator_id, so the
    history join needs no further exchange.
    """
    snap = project_snapshot(obs, scales, cfg)
    hist = history(history_obs if history_obs is not None else obs, cfg, years)
    return judge(snap.join(hist, "indicator_id", "left"))


def attach_units(indicators: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Map indicators to units on exact (reporting_agency, service).

    ``crosswalk`` is the usable crosswalk.  One row per matched unit; an
    indicator with no match keeps one row with null codes.  The crosswalk is a
    small, fixed lookup, so Spark's size-checked broadcast join applies.
    """
    units = crosswalk.select("reporting_agency", "service", "agency_code", "unit_code", "unit_name", "unit_key")
    return indicators.join(units, ["reporting_agency", "service"], "left")


OUTCOME_COLUMNS = (
    "indicator_id",
    "indicator_name",
    "reporting_agency",
    "service",
    "goal",
    "direction",
    "critical",
    "agency_code",
    "unit_code",
    "unit_name",
    "unit_key",
    "target",
    "projected",
)
VERDICT_COLUMNS = ("avg_3y", "avg_5y", "goal_verdict", "trend_1y", "trend_3y", "trend_5y")


def indicator_outcomes(
    obs: DataFrame,
    scales: DataFrame | None,
    crosswalk: DataFrame,
    cfg: ScoringConfig = DEFAULT,
    history_obs: DataFrame | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """The indicator outcome table: one row per in-scope indicator and unit.

    Columns: attributes and unit codes, target, projection, the closed-year
    totals ``fy_<year>`` of ``years`` (default: the last five), the three- and five-year
    means and the four verdicts.  Extra working columns (measurement_type,
    value_ytd, scale, prior_1y, n_5y) follow.
    """
    years = years or cfg.history_years(5)
    scored = attach_units(indicator_verdicts(obs, scales, cfg, years, history_obs), crosswalk)
    fy_cols = [f"fy_{y}" for y in years]
    extra = ["measurement_type", "value_ytd", "scale", "prior_1y", "n_5y"]
    return scored.select(*OUTCOME_COLUMNS, *fy_cols, *VERDICT_COLUMNS, *extra)


def pivot_by_fiscal_year(
    panel: DataFrame, keys: Sequence[str], years: Sequence[int], value: str = "value"
) -> DataFrame:
    """One ``fy_<year>`` column per year, keyed by ``keys``.

    The years are given explicitly, so Spark plans a single aggregate and the
    schema does not depend on the data.  Keying by attributes as well as the
    id keeps an indicator whose attributes changed as several rows; scoring
    keys by id alone.
    """
    wide = panel.groupBy(*keys).pivot("fiscal_year", list(years)).agg(F.max(value))
    return wide.withColumnsRenamed({str(y): f"fy_{y}" for y in years})


def closed_year_verdicts(obs: DataFrame, years: Sequence[int], cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Verdicts of every closed fiscal year in ``years``, judged on its own June total.

    For year Y an indicator is in scope when its June row of Y has a value, a
    desired direction and a service.  The goal verdict compares that total
    with the row's target; the trend verdicts compare it with the total of
    Y-1 and with the mean of the totals present in Y-5..Y-1.  Each total is
    fanned out to the five later years it is a baseline of, so all years are
    judged in one pass with a fixed fan-out and no per-year loop.
    """
    junes = year_end_rows(obs, cfg).filter(F.col("fiscal_year") < cfg.current_year)
    totals = junes.filter(F.col("value_ytd").isNotNull()).select("indicator_id", "fiscal_year", "value_ytd")
    fanned = totals.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(5))))
    baselines = fanned.groupBy("indicator_id", (F.col("fiscal_year") + F.col("lag")).alias("fiscal_year")).agg(
        F.max(F.when(F.col("lag") == 1, F.col("value_ytd"))).alias("prior_1y"),
        F.avg("value_ytd").alias("avg_5y"),
    )
    scoped = junes.filter(
        F.col("fiscal_year").isin(*years)
        & F.col("value_ytd").isNotNull()
        & (F.col("direction") != F.lit("None"))
        & (F.col("service") != F.lit(""))
    ).select("indicator_id", "fiscal_year", "reporting_agency", "service", "direction", "critical", "target",
             F.col("value_ytd").alias("projected"))
    judged = scoped.join(baselines, ["indicator_id", "fiscal_year"], "left").withColumn(
        "avg_3y", F.lit(None).cast("double")
    )
    return judge(judged)
