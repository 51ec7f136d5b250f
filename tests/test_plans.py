"""Plan checks: no Python evaluation, no cartesian product, every window
partitioned, filters and projections reaching the scan."""

from __future__ import annotations

import os
import shutil

import pytest

from tests.helpers import TABLES
from yardstick.operators import prepare
from yardstick.operators import seasonality as seasonality_steps
from yardstick.operators.learning import shape_features
from yardstick.operators.prepare import clean_observations, distinct_observations
from yardstick.plans import inputs, learning, profiling, scoring, seasonality, tracking
from yardstick.plans.ingest import typed_observations
from yardstick.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_scans_are_pruned_and_filtered(spark, data_root):
    df = scoring.score_indicators(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(value_date,10/01/2022)" in text
    assert "StringStartsWith(value_date,06/)" in text
    scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "StringStartsWith(value_date,06/)" in ln]
    assert scans and all("indicator_name" not in ln for ln in scans)


TWO_MONTHS = [
    seasonality.naive_scale_factors,
    seasonality.cumulative_candidates,
    seasonality.period_ratios,
    seasonality.scale_override_effects,
    seasonality.scale_anomalies,
    profiling.series_date_matrix,
]


@pytest.mark.parametrize("job", TWO_MONTHS, ids=lambda j: j.__name__)
def test_jobs_on_two_months_read_only_those(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "observations.parquet" in ln]
    assert scans and all("StringStartsWith(value_date,10/)" in ln for ln in scans)


@pytest.mark.parametrize("job", [profiling.indicator_catalog, profiling.scope_funnel], ids=lambda j: j.__name__)
def test_profiles_read_the_export_once(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "observations.parquet" in ln]
    assert len(scans) == 1


def _copy_tables_with_export_partitioned_by_date(spark, src: str, dest: str) -> None:
    os.makedirs(dest)
    for name in TABLES:
        if name == "observations":
            spark.read.parquet(f"{src}/{name}.parquet").write.partitionBy("value_date").parquet(f"{dest}/{name}.parquet")
        else:
            shutil.copyfile(f"{src}/{name}.parquet", f"{dest}/{name}.parquet")


def test_export_partitioned_by_value_date_prunes_scans_and_scores_the_same(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.01"
    copy = f"{scratch_dir}/by_date"
    _copy_tables_with_export_partitioned_by_date(spark, src, copy)
    df = scoring.agency_scorecard_critical(spark, copy)
    scans = [ln for ln in plan_text(df).splitlines() if "observations.parquet" in ln]
    assert scans
    for line in scans:
        assert "value_date" in line.split("PartitionFilters: [", 1)[1].split("]", 1)[0], line

    def rows(frame):
        return sorted(tuple(str(v) for v in r) for r in frame.collect())

    assert rows(df) == rows(scoring.agency_scorecard_critical(spark, src))


def exchanges(df) -> list[str]:
    return [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]


def test_cleaning_shuffles_the_export_once(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "observations")
    cleaned = [clean_observations(raw), clean_observations(raw, partitions=8), typed_observations(raw)[0], distinct_observations(raw)]
    for df in cleaned:
        assert len(exchanges(df)) == 1 and "hashpartitioning(indicator_id" in exchanges(df)[0]


def test_months_are_counted_per_service_before_units_are_attached(spark, data_root):
    text = plan_text(tracking.goal_track_by_month(spark, f"{data_root}/sf0.001"))
    assert text.index("Join [reporting_agency") < text.index("HashAggregate(keys=[reporting_agency")


def test_conflicts_are_found_from_checksums(spark, data_root):
    df = profiling.conflicting_observations(spark, f"{data_root}/sf0.001")
    assert all("indicator_name" not in line for line in plan_text(df).split("Exchange hashpartitioning(indicator_id")[0].splitlines())
    assert "xxhash64" in plan_text(df)


@pytest.mark.parametrize("job", [profiling.indicator_profile, profiling.attribute_drift], ids=lambda j: j.__name__)
def test_profiles_reduce_rows_before_they_sort_or_unpivot_them(spark, data_root, job):
    below = plan_text(job(spark, f"{data_root}/sf0.001")).split("Exchange hashpartitioning(indicator_id")[-1]
    assert "HashAggregate" in below and not any(node in below for node in ("SortAggregate", "ObjectHash", "Generate", "Expand"))


def test_coverage_shuffles_one_row_per_indicator_and_year(spark, data_root):
    text = plan_text(profiling.reporting_coverage(spark, f"{data_root}/sf0.001"))
    assert "bit_or" in text.split("Exchange hashpartitioning(indicator_id")[-1]


def test_tagger_reads_shapes_that_were_written(spark, data_root, scratch_dir):
    df = learning.learned_cumulative_tagger(spark, f"{data_root}/sf0.001", f"{scratch_dir}/tagger")
    assert "observations.parquet" not in plan_text(df)


def test_shares_known_then_take_one_more_sort(spark, data_root):
    data = f"{data_root}/sf0.001"
    rows = seasonality_steps.shares_known_then(inputs.observations(spark, data, inputs.LEARNING_COLUMNS), inputs.flag_overrides(spark, data))
    sorts = [line for line in plan_text(rows).splitlines() if "Sort [indicator_id" in line and ("value_date" in line or "fiscal_year" in line)]
    assert len(sorts) == 2


def test_shapes_of_series_take_one_shuffle_and_no_join(spark, data_root):
    df = shape_features(inputs.observations(spark, f"{data_root}/sf0.001", inputs.SERIES_COLUMNS + ("additive",)))
    assert len(exchanges(df)) == 1 and "Join" not in plan_text(df)


def test_tasks_of_a_large_export_stay_small(spark, data_root, monkeypatch):
    data = f"{data_root}/sf0.001"
    rows = read_table(spark, data, "observations").count()
    monkeypatch.setattr(prepare, "LARGE_EXPORT", rows)
    monkeypatch.setattr(prepare, "TASK_ROWS", rows // 20)
    assert inputs.observations(spark, data, inputs.SERIES_COLUMNS).rdd.getNumPartitions() >= 20
