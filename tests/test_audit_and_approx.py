"""Audit rounds against their brute-force composition, and approximate jobs
against exact counts."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tests.builders import write_tables
from tests.helpers import duckdb_result
from yardstick.plans import audit, profiling, scoring, seasonality
from yardstick.plans import sql as reference
from yardstick.sources.tables import SCHEMAS


def _copy_with_overrides(spark, src, folder, flags, scales):
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{src}/{name}.parquet").collect() for name in SCHEMAS}
    tables["flag_overrides"] = tables["flag_overrides"] + flags
    tables["scale_overrides"] = tables["scale_overrides"] + scales
    return write_tables(spark, folder, **tables)


def test_audit_round_equals_scoring_with_the_proposals_added(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.01"
    proposals = audit.propose_overrides(spark, src).collect()
    flags = [(p.indicator_id, True) for p in proposals if p.kind == "flag"]
    scales = [(p.indicator_id, p.scale) for p in proposals if p.kind == "scale"]
    assert flags and scales
    copy = _copy_with_overrides(spark, src, f"{scratch_dir}/copy", flags, scales)
    cols = ["indicator_id", "agency_code", "unit_code", "projected", "goal_verdict", "trend_1y", "trend_5y"]
    expected = scoring.score_indicators(spark, copy).select(*cols)
    got = audit.audit_and_rescore(spark, src, f"{scratch_dir}/audit")
    def key(r):
        return tuple(str(v) for v in r)
    assert sorted(map(key, got.select(*cols).collect())) == sorted(map(key, expected.collect()))
    labelled = {r.indicator_id: r.proposal for r in got.select("indicator_id", "proposal").collect()}
    assert all(labelled[i] == "flag" for i, _ in flags if i in labelled)


def test_fixpoint_overrides_propose_nothing_more(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.01"
    final = audit.audit_to_fixpoint(spark, src, f"{scratch_dir}/fix").collect()
    assert {r.round for r in final} >= {0, 1}
    added = [r for r in final if r.round > 0]
    flags = [(r.indicator_id, r.additive) for r in added if r.kind == "flag"]
    scales = [(r.indicator_id, r.scale) for r in added if r.kind == "scale"]
    copy = _copy_with_overrides(spark, src, f"{scratch_dir}/copy", flags, scales)
    again = audit.audit_to_fixpoint(spark, copy, f"{scratch_dir}/fix2").collect()
    assert all(r.round == 0 for r in again)


def test_approximate_counts_are_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.1"
    exact = duckdb.sql(
        f"""SELECT reporting_agency, count(DISTINCT indicator_id) AS i,
                   count(DISTINCT (indicator_id, value_date)) FILTER (WHERE value_ytd IS NOT NULL AND NOT isnan(value_ytd)) AS m,
                   count(*) AS n
            FROM '{data}/observations.parquet' GROUP BY 1"""
    ).fetchall()
    got = {r.reporting_agency: r for r in profiling.approx_indicators_per_agency(spark, data).collect()}
    for agency, i, m, n in exact:
        r = got[agency]
        assert abs(r.indicators - i) <= 0.05 * i and abs(r.id_months - m) <= 0.05 * m and r.rows == n


def test_approximate_quartiles_have_ranks_within_one_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    table = scoring.learn_scale_factors(spark, data).filter(F.col("scale").isNotNull())
    approx = {r.measurement_type: r for r in seasonality.approx_scale_quantiles(spark, data).collect()}
    from yardstick.operators.prepare import latest_attributes
    from yardstick.plans import inputs

    types = latest_attributes(inputs.observations(spark, data, inputs.LEARNING_COLUMNS), ["measurement_type"], scoring.DEFAULT.as_of)
    per_type = {}
    for r in table.join(types, "indicator_id", "left").collect():
        per_type.setdefault(r.measurement_type, []).append(r.scale)
    for mtype, values in per_type.items():
        values.sort()
        n = len(values)
        assert approx[mtype].ids == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = getattr(approx[mtype], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (mtype, name)


def _assert_rank_within_one_percent(values, approx, quantiles, label):
    values = sorted(values)
    n = len(values)
    for q, name in quantiles:
        v = getattr(approx, name)
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (label, name, v)


def test_projection_ratio_quantiles_against_exact_ratios(spark, data_root):
    data = f"{data_root}/sf0.01"
    # Every scored indicator's projected / five-year-average ratio, by brute force in DuckDB.
    sql = reference.compose(
        ["_observations", "_candidates", "_scales", "_scored"],
        "SELECT measurement_type, projected / nullif(avg_5y, 0) AS ratio FROM judged",
    )
    exact = duckdb_result(sql, data).dropna(subset=["ratio"])
    got = {r.measurement_type: r for r in audit.approx_projection_ratio_quantiles(spark, data).collect()}
    assert set(got) == set(exact["measurement_type"])
    quantiles = ((0.05, "q05"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95"))
    for mtype, part in exact.groupby("measurement_type"):
        ratios = part["ratio"].tolist()
        row = got[mtype]
        assert row.ids == len(ratios)
        assert row.outside_band == sum(1 for x in ratios if x < 0.75 or x > 1.5)
        _assert_rank_within_one_percent(ratios, row, quantiles, mtype)
