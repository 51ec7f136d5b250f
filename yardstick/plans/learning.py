"""Learned jobs: a classifier for cumulative series and a full-year forecast."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.config import DEFAULT
from yardstick.operators import learning, seasonality
from yardstick.operators.prepare import current_snapshot
from yardstick.plans import inputs
from yardstick.plans.storage import job_dir
from yardstick.sources.sinks import write_table


def learned_cumulative_tagger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a classifier on the shapes of series judged by eye (``series_audit``),
    and score every indicator's chance of being cumulative.

    Rows: every indicator, with the tag in force, whether the model learned
    from it, the probability and the call at 0.5.  Series whose tag disagrees
    with the call are the candidates for the flag list.  The shapes are written
    to the job folder first, since fitting reads them many times.
    """
    series = inputs.observations(spark, data_dir, inputs.SERIES_COLUMNS + ("additive",))
    listed = inputs.flag_overrides(spark, data_dir).select("indicator_id", F.col("additive").alias("override"))
    path = f"{job_dir(spark, 'learned_cumulative_tagger', data_dir, out_dir)}/shapes"
    write_table(learning.shape_features(series), path)
    rows = learning.tagger_rows(spark.read.parquet(path), inputs.table(spark, data_dir, "series_audit"))
    scored = learning.apply_tagger(learning.fit_tagger(rows), rows)
    return scored.join(listed, "indicator_id", "left").select(
        "indicator_id",
        F.coalesce("override", "tagged").alias("effective"),
        F.col("label").isNotNull().alias("audited"),
        "probability",
        "predicted_cumulative",
    )


def learned_full_year_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast each in-scope indicator's full-year total from its October value,
    its learned share and its recent closed-year totals.

    Two learned forecasts compete with the plain share projection on the
    last closed year, each trained only on the years before it, and the share
    learned without the year it is judged on:

    * ``model``: one linear model on those inputs, all scaled by last year's
      total, fitted by least squares;
    * a per-indicator choice among the share projection, last year's total
      and the three-year mean, whichever had the smallest median error over
      the indicator's past years (method ``last_year``, ``avg_3y`` or
      ``share``).

    The one with the lowest mean relative error on the held-out year is
    refitted on every closed year and applied to the current one; if neither
    beats the share projection, the forecast is the share projection.

    Rows: every in-scope indicator, with the share projection, the forecast
    and the method behind it.
    """
    si = inputs.scoring_inputs(spark, data_dir)
    scales = seasonality.scale_factors(
        si.learning, inputs.flag_overrides(spark, data_dir), inputs.scale_overrides(spark, data_dir)
    )
    # One row per indicator and year, read by every fit and check below.
    rows = learning.forecast_rows(si.learning, si.history, scales).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current, last_closed = DEFAULT.current_year, DEFAULT.current_year - 1
        current_rows = rows.filter(F.col("fiscal_year") == current)
        candidates = {
            "model": learning.model_errors(rows, last_closed),
            "choice": learning.simple_choice_errors(rows, last_closed),
        }
        best, best_err = None, None
        for name, err in candidates.items():
            if err is None or err.mean is None or err.share_mean is None or err.mean >= err.share_mean:
                continue
            if best_err is None or err.mean < best_err:
                best, best_err = name, err.mean
        if best == "model":
            model = learning.fit_forecast(rows.filter(F.col("fiscal_year") < current))
            forecast = learning.apply_forecast(model, current_rows)
        elif best == "choice":
            forecast = learning.apply_simple_forecasts(current_rows, learning.choose_simple_forecasts(rows, current))
        else:
            forecast = current_rows.select(
                "indicator_id",
                "fiscal_year",
                "share_projection",
                F.col("share_projection").alias("forecast"),
                F.lit("share").alias("method"),
            )
        scope = current_snapshot(si.snapshot).select("indicator_id")
        in_scope = forecast.join(scope, "indicator_id", "left_semi")
        path = f"{job_dir(spark, 'learned_full_year_forecast', data_dir, out_dir)}/forecast"
        write_table(in_scope.select("indicator_id", "share_projection", "forecast", "method"), path)
    finally:
        rows.unpersist()
    return spark.read.parquet(path)
