"""Runs for other dates, late entries, logging changes, unit suggestions, intervals and replaced exports."""

from __future__ import annotations

import itertools
from dataclasses import replace
from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from tests.builders import obs, write_tables
from yardstick.config import DEFAULT
from yardstick.operators import likeness, segments
from yardstick.plans import profiling, revisits, scoring
from yardstick.sources.tables import LOOKUPS
from yardstick.streaming import jobs as streaming


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_an_earlier_october_is_scored_from_what_was_known_then(spark, scratch_dir):
    """By hand: October 2020 made half of June 2021, so 30 in October 2021 projects to 60; June 2022 isn't known yet."""
    rows = [obs(1, "10/01/2020", 20.0), obs(1, "06/01/2021", 40.0), obs(1, "10/01/2021", 30.0, target=50.0)]
    rows += [obs(1, "06/01/2022", 300.0), obs(1, "10/01/2022", 10.0, target=50.0)]
    data = write_tables(spark, f"{scratch_dir}/in", observations=rows)
    earlier = replace(DEFAULT, as_of=date(2021, 10, 1))
    assert [(r.projected, r.goal_verdict, r.fy_2021) for r in scoring.score_indicators(spark, data, earlier).collect()] == [(60.0, "Met_Goal", 40.0)]
    results = {(r.scales, r.scope): (r.goal_met, r.goal_not_met) for r in revisits.repeat_analysis(spark, data, f"{scratch_dir}/out").collect()}
    # With the saved share of one half, 10 projects to 20 in October 2022; June 2022 has no target.
    assert results == {("learned", s): (1, 0) for s in ("all", "critical")} | {("saved", s): (0, 1) for s in ("all", "critical")} | {
        ("none", s): (0, 0) for s in ("all", "critical")
    }


def test_scorecard_as_known_equals_a_run_on_the_export_of_that_day(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    found = revisits.scorecard_as_known(spark, data).where(F.col("known_on") == date(2022, 11, 30))
    raw = spark.read.parquet(f"{data}/observations.parquet")
    raw.where(F.to_date("created_on") <= date(2022, 11, 30)).write.parquet(f"{scratch_dir}/observations.parquet")
    for name in LOOKUPS:
        spark.read.parquet(f"{data}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    columns = ["agency_code", "goal_met", "goal_not_met", "goal_unknown", "improving_1y", "not_improving_1y", "unknown_1y"]
    expected = scoring.agency_scorecard_all(spark, scratch_dir).select(columns)
    there = found.where(F.col("goal_met") + F.col("goal_not_met") + F.col("goal_unknown") > 0)
    assert _rows(there.select(columns)) == _rows(expected)


def test_stored_observations_are_scored_without_a_shuffle(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    scored = revisits.score_stored_indicators(spark, data, scratch_dir)
    assert _rows(scored) == _rows(scoring.score_indicators(spark, data))
    stored = replace(DEFAULT, stored_observations="yardstick_observations")
    history = scoring.year_end_totals(spark, data, stored).groupBy("indicator_id").agg(F.avg("total"))
    assert "Exchange" not in history._jdf.queryExecution().toString()


def test_step_labels_equal_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    series = [rng.random(rng.integers(1, 11)) < 0.5 for _ in range(60)] + [np.array([True] * 9 + [False] * 9)]

    def cost(own, labels):
        changes = sum(a != b for a, b in itertools.pairwise(labels))
        return sum(0.25 if level else float(broken) for broken, level in zip(own, labels)) + 3 * changes, changes, labels

    for own, labels in zip(series[:-1], segments.label_steps(series)):
        best = min(cost(own, option) for option in itertools.product((False, True), repeat=len(own)))
        assert tuple(labels.tolist()) == best[2]


def test_logging_changes_of_a_series_that_turns_level(spark, scratch_dir):
    months = [(y, m) for y in range(2017, 2022) for m in range(1, 13)]
    values = [float((m - 7) % 12 + 1) if y < 2019 else 50.0 - i % 3 for i, (y, m) in enumerate(months)]
    rows = [obs(1, f"{m:02d}/01/{y}", v) for (y, m), v in zip(months, values)] + [obs(2, "10/01/2022", 1.0)]
    data = write_tables(spark, scratch_dir, observations=rows + rows[:3])
    from yardstick.plans.audit import logging_changes

    found = logging_changes(spark, data).orderBy("run").collect()
    assert [(r.indicator_id, r.run, r.kind) for r in found] == [(1, 1, "cumulative"), (1, 2, "level")]
    assert found[0].first_date == date(2017, 1, 1) and found[1].last_date == date(2021, 12, 1)
    assert found[0].last_date == found[1].first_date and sum(r.steps for r in found) == len(months) - 1


def test_suggestions_by_shared_rare_words(spark):
    crosswalk = spark.createDataFrame(
        [("Parks", "Plant street trees", "1", "10"), ("Parks", "Clean street", "1", "11"), ("Water", "Fix pipes", "2", "20")],
        "reporting_agency string, service string, agency_code string, unit_code string",
    )
    unmapped = spark.createDataFrame([("Forestry", "TREES, café"), ("None", "nothing alike")], "reporting_agency string, service string")
    found = {(r.service, r["rank"]): r for r in likeness.suggest_units(unmapped, crosswalk).collect()}
    trees = found["TREES, café", 1]
    weight = {n: np.log(1 + 5 / n) for n in (1, 2)}  # 5 services; "trees", "street" and "parks" stand in two
    assert (trees.unit_code, trees.correct) == ("10", None)
    assert trees.likeness == round(weight[2] / (3 * weight[2] + 3 * weight[1]), 6)
    assert found["Clean street", 1].unit_code == "10" and found["Clean street", 1].correct is False
    assert ("nothing alike", 1) not in found and ("Fix pipes", 1) not in found


def test_rows_that_differ_only_in_a_text_are_two_rows(spark, scratch_dir):
    late = datetime(2023, 6, 1)
    rows = [obs(1, "10/01/2022", 5.0, name=name, created_on=late) for name in ("one", "two", "two")]
    data = write_tables(spark, f"{scratch_dir}/in", observations=rows)
    assert [r.rows for r in profiling.late_revisions(spark, data).collect()] == [2]
    assert streaming.stream_dedupe_observations(spark, data, f"{scratch_dir}/a").count() == 2
    assert [r.rows for r in streaming.stream_late_rows(spark, data, f"{scratch_dir}/b").collect()] == [2]


def test_a_replaced_export_is_read_anew(spark, scratch_dir):
    for values in ([1.0, 2.0, 3.0], [4.0], [4.0]):
        data = write_tables(spark, f"{scratch_dir}/in", observations=[obs(i, "10/01/2022", v) for i, v in enumerate(values)])
        found = streaming.stream_dedupe_observations(spark, data, f"{scratch_dir}/out")
        assert sorted(r.value_ytd for r in found.collect()) == values
