"""Properties of the scorecards on the sample tables and on shuffled, repeated input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import write_tables
from yardstick.operators.rollups import COUNT_COLUMNS
from yardstick.plans import scoring
from yardstick.sources.tables import SCHEMAS


def test_verdict_totals_agree_across_scorecards(spark, data_root):
    data = f"{data_root}/sf0.01"
    totals = []
    for card in (scoring.unit_scorecard_all, scoring.agency_scorecard_all):
        row = card(spark, data).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]).first()
        totals.append(tuple(row))
    assert totals[0] == totals[1]
    row = scoring.agency_scorecard_all(spark, data).agg(F.sum("total_1y"), F.sum("total_5y"), F.sum(F.col("goal_total") + F.col("goal_unknown"))).first()
    assert row[0] == row[1] == row[2]


def test_repeating_and_shuffling_rows_changes_no_verdict(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001"
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{src}/{name}.parquet").collect() for name in SCHEMAS}
    obs_rows = tables["observations"]
    tables["observations"] = list(reversed(obs_rows)) + obs_rows[::3]
    copy = write_tables(spark, f"{scratch_dir}/copy", **tables)
    cols = ["indicator_id", "agency_code", "unit_code", "goal_verdict", "trend_1y", "trend_3y", "trend_5y"]

    def verdicts(folder):
        return sorted(tuple(str(v) for v in r) for r in scoring.score_indicators(spark, folder).select(*cols).collect())

    assert verdicts(copy) == verdicts(src)
