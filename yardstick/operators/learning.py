"""Learned alternatives to the fixed audit rules and the fixed October share.

Features are per-indicator aggregates computed by Spark; models are Spark ML
estimators, so training runs as distributed aggregations over the feature
table (one row per indicator) and never gathers the data in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from yardstick.config import DEFAULT, ScoringConfig
from yardstick.functions.columns import rate
from yardstick.operators.audit import step_counts, with_previous_value

SHAPE_FEATURES = (
    "within_share",
    "cross_share",
    "log_within_steps",
    "log_cross_steps",
    "october_share",
    "has_october_share",
    "values_per_year",
)


def shape_features(obs: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Per indicator, numbers that describe the shape of its series, and ``tagged``,
    whether any of its rows is tagged additive.

    Step shares (how often the series rises within a year and falls into the
    next), how many steps there are, the mean October / June ratio whatever
    the tag says, and how many values a year it reports.  All come from one
    pass over the series, reduced to fiscal years first.
    """
    month = F.month("value_date")
    v = F.col("value_ytd")
    steps = step_counts()
    per_year = with_previous_value(obs).groupBy("indicator_id", "fiscal_year").agg(
        *[count.alias(name) for name, count in steps.items()],
        F.max(F.when(month == cfg.partial_month, v)).alias("october"),
        F.max(F.when(month == cfg.close_month, v)).alias("june"),
        F.count(v).alias("values"),
        F.bool_or(F.coalesce("additive", F.lit(False))).alias("tagged"),
    )
    per_id = per_year.groupBy("indicator_id").agg(
        *[F.sum(name).alias(name) for name in steps],
        F.avg(rate("october", "june")).alias("_october_share"),
        F.avg("values").alias("values_per_year"),
        F.bool_or("tagged").alias("tagged"),
    )
    c = F.col
    # Near zero the share itself; extreme shares stay apart without outweighing every other feature.
    share = c("_october_share") / (1 + F.abs("_october_share"))
    return per_id.select(
        "indicator_id",
        F.coalesce(rate("within_not_falling", "within_steps"), F.lit(0.0)).alias("within_share"),
        F.coalesce(rate("cross_falling", "cross_steps"), F.lit(0.0)).alias("cross_share"),
        F.log1p("within_steps").alias("log_within_steps"),
        F.log1p("cross_steps").alias("log_cross_steps"),
        F.coalesce(share, F.lit(0.0)).alias("october_share"),
        c("_october_share").isNotNull().cast("double").alias("has_october_share"),
        "values_per_year",
        "tagged",
    )


def tagger_rows(features: DataFrame, audit: DataFrame) -> DataFrame:
    """Every series with its audited label, null where it wasn't audited or is held out.

    ``audit`` lists series judged by eye: ``indicator_id``, ``cumulative``, ``held_out``.
    """
    judged = audit.select("indicator_id", F.when(~F.col("held_out"), F.col("cumulative").cast("double")).alias("label"))
    return features.join(judged, "indicator_id", "left")


def fit_tagger(rows: DataFrame):
    """A logistic regression on the shape features of the labelled rows."""
    assembler = VectorAssembler(inputCols=list(SHAPE_FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, model]).fit(rows.filter(F.col("label").isNotNull()))


def apply_tagger(model, rows: DataFrame) -> DataFrame:
    """Probability that each series is cumulative, and the 0.5-threshold call."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.withColumn("probability", p).withColumn("predicted_cumulative", F.col("probability") >= 0.5)


FORECAST_FEATURES = ("share_ratio", "one", "avg_3y_ratio")


def forecast_rows(
    learning: DataFrame, history: DataFrame, scales: DataFrame, cfg: ScoringConfig = DEFAULT
) -> DataFrame:
    """Per indicator and fiscal year: the inputs of a full-year forecast.

    For year Y: the October value projected with the learned share (for a
    closed year, the share learned from the other years, so that no year is
    judged by itself), last year's total and the mean of the three totals before, each divided by
    last year's total so that indicators of any size share one model; and,
    for closed years, the June total (the target), on the same scale.
    """
    month = F.month("value_date")
    v = F.col("value_ytd")
    octobers = learning.filter(month == cfg.partial_month).select("indicator_id", "fiscal_year", v.alias("october"))
    junes = history.filter((month == cfg.close_month) & (F.dayofmonth("value_date") == 1)).select(
        "indicator_id", "fiscal_year", v.alias("june")
    )
    prior = junes.select("indicator_id", (F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("june").alias("prior"))
    fanned = junes.filter(F.col("june").isNotNull()).withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(3))))
    base = fanned.groupBy("indicator_id", (F.col("fiscal_year") + F.col("lag")).alias("fiscal_year")).agg(
        F.avg("june").alias("avg_3y")
    )
    share = scales.select("indicator_id", "scale", "source", "years")
    rows = (
        octobers.join(junes, ["indicator_id", "fiscal_year"], "left")
        .join(prior, ["indicator_id", "fiscal_year"], "left")
        .join(base, ["indicator_id", "fiscal_year"], "left")
        .join(share, "indicator_id", "left")
    )
    own = F.when(F.col("source") == "learned", rate("october", "june"))
    others = F.try_divide(F.col("scale") * F.col("years") - own, F.col("years") - 1)
    without_year = F.when(own.isNull(), F.col("scale")).otherwise(others)
    projected = F.when(F.col("scale").isNull(), F.col("october")).otherwise(F.try_divide("october", without_year))
    return rows.select(
        "indicator_id",
        "fiscal_year",
        projected.alias("share_projection"),
        "prior",
        "june",
        rate(projected, "prior").alias("share_ratio"),
        F.lit(1.0).alias("one"),
        rate("avg_3y", "prior").alias("avg_3y_ratio"),
        rate("june", "prior").alias("target_ratio"),
    )


def fit_forecast(rows: DataFrame):
    """Least-squares weights of the forecast inputs, fitted on closed years."""
    usable = rows.filter(
        F.col("target_ratio").isNotNull() & F.col("share_ratio").isNotNull() & F.col("avg_3y_ratio").isNotNull()
    )
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="target_ratio", fitIntercept=False, regParam=0.0)
    return Pipeline(stages=[assembler, model]).fit(usable)


def apply_forecast(model, rows: DataFrame) -> DataFrame:
    """Forecast where every input is present, else the share projection."""
    complete = rows.filter(F.col("share_ratio").isNotNull() & F.col("avg_3y_ratio").isNotNull())
    predicted = model.transform(complete).select(
        "indicator_id", "fiscal_year", (F.col("prediction") * F.col("prior")).alias("_model")
    )
    out = rows.join(predicted, ["indicator_id", "fiscal_year"], "left")
    return out.select(
        "indicator_id",
        "fiscal_year",
        "share_projection",
        F.coalesce("_model", "share_projection").alias("forecast"),
        F.when(F.col("_model").isNotNull(), F.lit("model")).otherwise(F.lit("share")).alias("method"),
        "june",
    )


def relative_error(forecast: Column) -> Column:
    """|forecast - June| / |June|; null where the June total is unknown or 0."""
    june = F.col("june")
    return F.try_divide(F.abs(forecast - june), F.abs(june))


def held_out_errors(forecasts: DataFrame) -> Row:
    """Mean and median relative error of the forecast and of the share
    projection, over rows with a known, non-zero June total."""
    known = forecasts.filter(F.col("june").isNotNull() & (F.col("june") != 0))
    model, share = relative_error(F.col("forecast")), relative_error(F.col("share_projection"))
    return known.agg(
        F.avg(model).alias("mean"),
        F.avg(share).alias("share_mean"),
        F.percentile_approx(model, 0.5, 10000).alias("median"),
        F.percentile_approx(share, 0.5, 10000).alias("share_median"),
    ).first()


def model_errors(rows: DataFrame, validation_year: int) -> Row | None:
    """Fit on years before ``validation_year``; the errors on that year, or
    None when there is nothing to fit on."""
    train = rows.filter(F.col("fiscal_year") < validation_year)
    if train.filter(F.col("target_ratio").isNotNull()).isEmpty():
        return None
    model = fit_forecast(train)
    return held_out_errors(apply_forecast(model, rows.filter(F.col("fiscal_year") == validation_year)))


def simple_forecasts() -> dict[str, Column]:
    """Simple forecasts an indicator can be matched to: the share projection,
    last year's total, and the mean of the three totals before."""
    return {
        "share": F.col("share_projection"),
        "last_year": F.col("prior"),
        "avg_3y": F.col("avg_3y_ratio") * F.col("prior"),
    }


def choose_simple_forecasts(rows: DataFrame, before_year: int) -> DataFrame:
    """Per indicator, the simple forecast with the smallest median relative
    error over its closed years before ``before_year``.

    One grouped aggregate per indicator (partial aggregation map-side; an
    indicator holds one row per year).  Ties and indicators without a usable
    year keep the share projection.
    """
    past = rows.filter((F.col("fiscal_year") < before_year) & F.col("june").isNotNull() & (F.col("june") != 0))
    errors = past.groupBy("indicator_id").agg(
        *[F.median(relative_error(c)).alias(name) for name, c in simple_forecasts().items()]
    )
    inf = F.lit(float("inf"))
    share, last, avg3 = (F.coalesce(F.col(n), inf) for n in ("share", "last_year", "avg_3y"))
    method = (
        F.when((last < share) & (last <= avg3), F.lit("last_year"))
        .when(avg3 < share, F.lit("avg_3y"))
        .otherwise(F.lit("share"))
    )
    return errors.select("indicator_id", method.alias("method"))


def apply_simple_forecasts(rows: DataFrame, choice: DataFrame) -> DataFrame:
    """The chosen simple forecast per row; the share projection where the
    chosen input is missing or the indicator has no choice."""
    chosen = rows.join(choice, "indicator_id", "left")
    inputs = simple_forecasts()
    value = F.when(F.col("method") == "last_year", inputs["last_year"]).when(
        F.col("method") == "avg_3y", inputs["avg_3y"]
    )
    return chosen.select(
        "indicator_id",
        "fiscal_year",
        "share_projection",
        F.coalesce(value, F.col("share_projection")).alias("forecast"),
        F.when(value.isNotNull(), F.col("method")).otherwise(F.lit("share")).alias("method"),
        "june",
    )


def simple_choice_errors(rows: DataFrame, validation_year: int) -> Row:
    """Held-out errors of per-indicator choices made on the years before."""
    choice = choose_simple_forecasts(rows, validation_year)
    return held_out_errors(apply_simple_forecasts(rows.filter(F.col("fiscal_year") == validation_year), choice))
