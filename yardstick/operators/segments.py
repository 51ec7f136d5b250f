"""Where a series changes between cumulative and level logging.

A cumulative series makes a saw-tooth: it doesn't fall within a fiscal year and
falls at the next.  Each step from one value to the next is labelled so that
the series' total cost is least; dynamic programming finds that labelling
exactly, for all series of a batch at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUMULATIVE, LEVEL = "cumulative", "level"
#: Costs in quarters: a step that breaks the saw-tooth though labelled
#: cumulative, any step labelled level, and a change of label.
BREAK, FLAT, CHANGE = 4, 1, 12
#: Costs are counted in this unit, so that the number of changes decides between equal ones.
UNIT = 1 << 20


def label_steps(breaks: list[np.ndarray]) -> list[np.ndarray]:
    """For each series, whether each step is labelled level.

    Among labellings of equal cost the one with fewest changes wins, then the
    one that is cumulative at the first step that differs.
    """
    lengths = np.array([len(own) for own in breaks])
    if not len(lengths) or not lengths.max():
        return [np.empty(0, bool) for _ in breaks]
    size = int(lengths.max())
    costs = np.zeros((len(breaks), size + 1, 2), np.int64)
    for i, own in enumerate(breaks):
        costs[i, : len(own), 0] = own * (BREAK * UNIT)
        costs[i, : len(own), 1] = FLAT * UNIT
    change = CHANGE * UNIT + 1
    best = costs  # least cost from a step to the end, by its label
    for at in range(size - 1, -1, -1):
        ahead = best[:, at + 1]
        best[:, at] += np.minimum(ahead, ahead[:, ::-1] + change)
    labels = np.zeros((len(breaks), size), np.int64)
    series = np.arange(len(breaks))
    for at in range(size):
        to = best[:, at] + (change * (np.arange(2) != labels[:, at - 1][:, None]) if at else 0)
        labels[series, at] = to[:, 0] > to[:, 1]
    return [labels[i, :n].astype(bool) for i, n in enumerate(lengths)]


def breaks_saw_tooth(values: np.ndarray, years: np.ndarray) -> np.ndarray:
    """Whether each step falls within a fiscal year, or doesn't fall between two."""
    return (np.diff(values) < 0) == (np.diff(years) == 0)


def logging_changes(obs: DataFrame) -> DataFrame:
    """One row per unbroken run of steps with one label; none for fewer than two values.

    ``obs`` are clean observations; a series holds at most one value a month,
    so an indicator's whole series fits one row.
    """
    point = F.struct("value_date", "fiscal_year", "value_ytd")
    series = (
        obs.where(F.col("value_ytd").isNotNull())
        .groupBy("indicator_id")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .where(F.size("points") > 1)
    )

    @F.pandas_udf("array<struct<level: boolean, first: int, last: int, breaks: long>>")
    def runs(values: pd.Series, years: pd.Series) -> pd.Series:
        broken = [breaks_saw_tooth(np.asarray(v), np.asarray(y)) for v, y in zip(values, years)]
        found = []
        for own, level in zip(broken, label_steps(broken)):
            edges = [0, *(np.flatnonzero(level[1:] != level[:-1]) + 1).tolist(), len(level)]
            found.append(
                [{"level": bool(level[a]), "first": a, "last": b, "breaks": int(own[a:b].sum())} for a, b in zip(edges, edges[1:])]
            )
        return pd.Series(found)

    numbered = series.select(
        "indicator_id", "points", F.posexplode(runs("points.value_ytd", "points.fiscal_year")).alias("run", "found")
    )
    return numbered.select(
        "indicator_id",
        (F.col("run") + 1).alias("run"),
        F.when(F.col("found.level"), LEVEL).otherwise(CUMULATIVE).alias("kind"),
        F.get("points.value_date", F.col("found.first")).alias("first_date"),
        F.get("points.value_date", F.col("found.last")).alias("last_date"),
        (F.col("found.last") - F.col("found.first")).cast("long").alias("steps"),
        F.col("found.breaks").alias("breaks"),
    )
