"""How sure the link between vacancies and success is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.config import DID_NOT_MEET, IMPROVING, MET_GOAL
from yardstick.operators.rollups import agency_staffing_lookup
from yardstick.plans import inputs, scoring

#: Redraws, and the shares of them that lie below and above the interval.
REDRAWS, TAILS = 4000, (0.025, 0.975)
SEED = 7
SCOPES = ("all", "critical")
MEASURES = ("success_rate", "improvement_rate_1y", "improvement_rate_5y")


def indicator_patterns(scored: DataFrame) -> DataFrame:
    """How many indicators have the same rows: agency, critical flag and verdicts.

    Such indicators are alike in any redraw.  Their patterns are few, however
    many indicators there are: the agencies and verdicts bound them.
    """
    row = F.struct("agency_code", "critical", "goal_verdict", "trend_1y", "trend_5y")
    rows = F.sort_array(F.collect_list(row)).alias("rows")
    return scored.groupBy("indicator_id").agg(rows).groupBy("rows").count()


def _counts(rows, agencies: dict[str, int]) -> np.ndarray:
    """What one indicator adds to each agency: by scope and measure, the good verdicts and those that count."""
    added = np.zeros((len(agencies), len(SCOPES), len(MEASURES), 2))
    for row in rows:
        if row.agency_code in agencies:
            good = [row.goal_verdict == MET_GOAL, row.trend_1y == IMPROVING, row.trend_5y == IMPROVING]
            counted = [row.goal_verdict in (MET_GOAL, DID_NOT_MEET), True, True]
            added[agencies[row.agency_code], : 2 if row.critical else 1] += np.array([good, counted]).T
    return added


def correlation(vacancies: np.ndarray, counts: np.ndarray) -> float | None:
    """Across agencies that have a rate; None for fewer than three or without variance."""
    has_rate = counts[:, 1] > 0
    x, y = vacancies[has_rate], counts[has_rate, 0] / counts[has_rate, 1]
    if len(x) < 3 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def vacancy_success_interval(spark: SparkSession, data_dir: str, redraws: int = REDRAWS) -> DataFrame:
    """Per scope and measure, the correlation of agencies' vacancy rates with their
    results, and the interval that holds 95% of the correlations when the
    indicators are drawn anew.

    A redraw takes as many indicators as there are, with replacement: a
    multinomial draw of the patterns' counts, which equals drawing the
    indicators themselves.
    """
    patterns = indicator_patterns(scoring.scored_indicators(spark, data_dir)).orderBy("rows").collect()
    staffing = agency_staffing_lookup(inputs.table(spark, data_dir, "agency_staffing")).where("vacancy_rate is not null")
    rates = {row.agency_code: row.vacancy_rate for row in staffing.orderBy("agency_code").collect()}
    agencies = {code: i for i, code in enumerate(rates)}
    vacancies, sizes = np.array(list(rates.values())), np.array([p["count"] for p in patterns], np.int64)
    shape = (len(agencies), len(SCOPES), len(MEASURES), 2)
    added = np.array([_counts(p.rows, agencies).ravel() for p in patterns]).reshape(len(patterns), -1)

    def measured(drawn: np.ndarray, number: int) -> list[tuple]:
        totals = (drawn @ added).reshape(shape)
        return [
            (number, scope, measure, correlation(vacancies, totals[:, i, j]))
            for i, scope in enumerate(SCOPES)
            for j, measure in enumerate(MEASURES)
        ]

    def redraw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for number in frame["id"]:
                drawn = np.random.default_rng([SEED, number]).multinomial(sizes.sum(), sizes / sizes.sum()) if len(sizes) else sizes
                rows += measured(drawn, number)
            yield pd.DataFrame(rows, columns=["redraw", "scope", "measure", "correlation"])

    schema = "redraw long, scope string, measure string, correlation double"
    drawn = spark.range(redraws).mapInPandas(redraw, schema)
    exact = spark.createDataFrame(measured(sizes, -1), schema).select("scope", "measure", "correlation")
    found = F.when(~F.isnan("correlation"), F.col("correlation"))
    bounds = drawn.groupBy("scope", "measure").agg(*[F.percentile(found, F.lit(t)).alias(n) for t, n in zip(TAILS, ("low", "high"))])
    return exact.join(bounds, ["scope", "measure"])
