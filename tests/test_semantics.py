"""Hand-worked cases: made-up rows whose expected results were worked out by hand."""

from __future__ import annotations

import math

import pytest

from tests.builders import frame, obs
from yardstick.config import DEFAULT, ScoringConfig
from yardstick.operators import outcomes, rollups, seasonality, staffing
from yardstick.operators.prepare import (
    clean_observations,
    flag_override_list,
    scale_override_list,
    usable_crosswalk,
)
from yardstick.operators.profile import indicator_catalog


def clean(spark, rows):
    return clean_observations(frame(spark, "observations", rows))


def shares(spark, rows, flags=(), scales=(), cfg=DEFAULT):
    o = clean(spark, rows)
    f = flag_override_list(frame(spark, "flag_overrides", list(flags)))
    s = scale_override_list(frame(spark, "scale_overrides", list(scales)))
    return {r.indicator_id: r for r in seasonality.scale_factors(o, f, s, cfg).collect()}


def test_share_is_mean_of_yearly_ratios_not_ratio_of_sums(spark):
    rows = [obs(1, "10/01/2019", 25.0), obs(1, "06/01/2020", 100.0), obs(1, "10/01/2020", 150.0), obs(1, "06/01/2021", 200.0)]
    assert shares(spark, rows)[1].scale == pytest.approx(0.5)


def test_october_without_june_is_not_paired_with_a_later_year(spark):
    rows = [obs(1, "10/01/2020", 30.0), obs(1, "10/01/2021", 50.0), obs(1, "06/01/2022", 200.0)]
    assert shares(spark, rows)[1].scale == pytest.approx(0.25)


def test_zero_june_gives_no_ratio(spark):
    rows = [obs(1, "10/01/2019", 10.0), obs(1, "06/01/2020", 0.0), obs(1, "10/01/2020", 25.0), obs(1, "06/01/2021", 100.0)]
    assert shares(spark, rows)[1].scale == pytest.approx(0.25)


def test_zero_share_gives_null_projection_and_verdicts(spark):
    rows = [
        obs(1, "10/01/2020", 0.0),
        obs(1, "06/01/2021", 100.0, target=50.0),
        obs(1, "10/01/2022", 5.0, target=50.0),
    ]
    o = clean(spark, rows)
    table = seasonality.scale_factors(o, None, None)
    (row,) = outcomes.indicator_verdicts(o, table).collect()
    assert row.scale == 0.0
    assert row.projected is None and row.goal_verdict is None and row.trend_1y is None


def test_projection_divides_by_share_or_keeps_value(spark):
    rows = [
        obs(1, "10/01/2021", 25.0), obs(1, "06/01/2022", 100.0), obs(1, "10/01/2022", 40.0),
        obs(2, "10/01/2022", 40.0, additive="No"),
    ]
    o = clean(spark, rows)
    got = {r.indicator_id: r.projected for r in outcomes.project_snapshot(o, seasonality.scale_factors(o, None, None)).collect()}
    assert got == {1: pytest.approx(160.0), 2: pytest.approx(40.0)}


def test_flag_override_true_makes_any_type_learnable(spark):
    rows = [obs(1, "10/01/2021", 20.0, measurement_type="Percent", additive="No"), obs(1, "06/01/2022", 80.0, measurement_type="Percent", additive="No")]
    assert shares(spark, rows, flags=[(1, True)])[1].scale == pytest.approx(0.25)


def test_flag_override_false_removes_a_tagged_series(spark):
    rows = [obs(1, "10/01/2021", 20.0), obs(1, "06/01/2022", 80.0)]
    assert 1 not in shares(spark, rows, flags=[(1, False)])


def test_scale_list_replaces_learned_and_appends_unlearned(spark):
    rows = [obs(1, "10/01/2021", 20.0), obs(1, "06/01/2022", 80.0), obs(2, "10/01/2022", 5.0, additive="No")]
    got = shares(spark, rows, scales=[(1, 0.25), (2, 0.25)])
    assert (got[1].scale, got[1].source) == (pytest.approx(0.333), "replaced")
    assert (got[2].scale, got[2].source) == (pytest.approx(0.25), "appended")


def test_repeated_override_counts_once_and_conflict_fails(spark):
    rows = [obs(1, "10/01/2021", 20.0), obs(1, "06/01/2022", 80.0)]
    assert len(shares(spark, rows, scales=[(3, 0.25), (3, 0.25)])) == 2
    with pytest.raises(Exception, match="conflicting"):
        shares(spark, rows, scales=[(3, 0.25), (3, 0.333)])


def test_conflicting_observations_fail_and_exact_repeats_do_not(spark):
    base = [obs(1, "10/01/2022", 5.0), obs(1, "10/01/2022", 5.0)]
    assert clean(spark, base).count() == 1
    with pytest.raises(Exception, match="conflicting"):
        clean(spark, base + [obs(1, "10/01/2022", 6.0)]).collect()


def test_ties_meet_goal_in_both_directions(spark):
    rows = [obs(1, "10/01/2022", 100.0, target=100.0, additive="No"), obs(2, "10/01/2022", 100.0, target=100.0, direction="Down", additive="No")]
    o = clean(spark, rows)
    got = {r.indicator_id: r.goal_verdict for r in outcomes.indicator_verdicts(o, None).collect()}
    assert got == {1: "Met_Goal", 2: "Met_Goal"}


def test_missing_or_nan_target_gives_no_verdict(spark):
    rows = [obs(1, "10/01/2022", 100.0, additive="No"), obs(2, "10/01/2022", 100.0, target=float("nan"), additive="No")]
    o = clean(spark, rows)
    assert {r.goal_verdict for r in outcomes.indicator_verdicts(o, None).collect()} == {None}


def test_sparse_history_means_use_present_years(spark):
    rows = [
        obs(1, "06/01/2018", 10.0, additive="No"),
        obs(1, "06/01/2021", 30.0, additive="No"),
        obs(1, "10/01/2022", 25.0, additive="No"),
    ]
    (row,) = outcomes.indicator_verdicts(clean(spark, rows), None).collect()
    assert row.avg_3y == pytest.approx(30.0) and row.avg_5y == pytest.approx(20.0)
    assert row.trend_1y is None and row.trend_5y == "Improving"


def scored_rows(spark, rows, xwalk_rows):
    o = clean(spark, rows)
    xw = usable_crosswalk(frame(spark, "crosswalk", xwalk_rows))
    return outcomes.indicator_outcomes(o, None, xw), xw


def test_rate_denominators(spark):
    rows = [
        obs(1, "10/01/2022", 10.0, target=5.0, additive="No"),
        obs(2, "10/01/2022", 1.0, target=5.0, additive="No"),
        obs(3, "10/01/2022", 1.0, additive="No"),
        obs(4, "10/01/2022", 1.0, additive="No"),
    ]
    scored, xw = scored_rows(spark, rows, [("Agency A", "Service S", "7", "1", "Unit")])
    (card,) = rollups.agency_scorecard(scored, frame(spark, "agency_staffing", [])).collect()
    assert (card.goal_met, card.goal_not_met, card.goal_unknown, card.goal_total) == (1, 1, 2, 2)
    assert card.success_rate == pytest.approx(0.5)
    assert card.total_1y == 4 and card.improvement_rate_1y == pytest.approx(0.0)


def test_no_targets_give_zero_total_and_null_rate(spark):
    rows = [obs(1, "10/01/2022", 10.0, additive="No")]
    scored, _ = scored_rows(spark, rows, [("Agency A", "Service S", "7", "1", "Unit")])
    (card,) = rollups.agency_scorecard(scored, frame(spark, "agency_staffing", [])).collect()
    assert card.goal_total == 0 and card.success_rate is None


def test_colliding_unit_labels_stay_apart(spark):
    rows = [
        obs(1, "10/01/2022", 10.0, additive="No", service="S1"),
        obs(2, "10/01/2022", 10.0, additive="No", service="S2"),
    ]
    xwalk = [("Agency A", "S1", "1", "11", "Unit one"), ("Agency A", "S2", "11", "1", "Unit two")]
    staff = [
        ("1", "ONE", "11", "Unit one", 10, 10, 8, 0.2, 2, 1, 0),
        ("11", "ELEVEN", "1", "Unit two", 20, 20, 10, 0.5, 10, 1, 0),
    ]
    scored, xw = scored_rows(spark, rows, xwalk)
    cards = rollups.unit_scorecard(scored, frame(spark, "unit_staffing", staff), xw).collect()
    assert sorted((c.agency_code, c.unit_code, c.unit_key, c.planned) for c in cards) == [
        ("1", "11", "111", 10),
        ("11", "1", "111", 20),
    ]


def test_unmapped_indicators_form_one_group(spark):
    rows = [
        obs(1, "10/01/2022", 10.0, additive="No", service="Nowhere", agency="Agency B"),
        obs(2, "10/01/2022", 10.0, additive="No", service="Elsewhere"),
    ]
    scored, xw = scored_rows(spark, rows, [("Agency A", "Service S", "7", "1", "Unit")])
    (card,) = rollups.unit_scorecard(scored, frame(spark, "unit_staffing", []), xw).collect()
    assert card.agency_code is None and card.reporting_agency is None and card.total_1y == 2
    assert card.planned is None


def test_attributes_come_from_the_current_row(spark):
    rows = [
        obs(1, "06/01/2020", 10.0, critical="No", additive="No"),
        obs(1, "06/01/2022", 12.0, additive="No"),
        obs(1, "10/01/2022", 15.0, additive="No"),
    ]
    (row,) = outcomes.indicator_outcomes(clean(spark, rows), None, usable_crosswalk(frame(spark, "crosswalk", []))).collect()
    assert row.critical is True and row.fy_2020 == 10.0 and row.fy_2022 == 12.0


def test_closed_year_scoring_uses_june_total(spark):
    rows = [obs(1, "06/01/2021", 10.0), obs(1, "06/01/2022", 20.0), obs(1, "10/01/2021", 5.0)]
    cfg = ScoringConfig().closed_year(2022)
    (row,) = outcomes.indicator_verdicts(clean(spark, rows), None, cfg).collect()
    assert row.projected == 20.0 and row.avg_5y == 10.0 and row.trend_1y == "Improving"


def test_catalog_keeps_the_earliest_name(spark):
    rows = [obs(1, "07/01/2017", 1.0, name="Old name"), obs(1, "08/01/2017", 2.0, name="New name")]
    o = clean_observations(frame(spark, "observations", rows), check=False)
    (row,) = indicator_catalog(o).collect()
    assert row.indicator_name == "Old name" and row.reports == 2


def test_vacancy_rate_sign_and_zero_plan(spark):
    staff = [
        ("1", "A", "1", "U1", 10, 10, 8, 0.2, 2, 1, 0),
        ("1", "A", "2", "U2", 10, 10, 12, -0.2, -2, 1, 0),
        ("1", "A", "3", "U3", 0, 0, 0, None, 0, 1, 0),
    ]
    table = staffing.staffing_table(frame(spark, "unit_staffing", staff), frame(spark, "agency_staffing", []))
    got = {r.unit_code: r for r in staffing.vacancy_rates(table).collect()}
    assert got["1"].vacancy_rate == pytest.approx(0.2) and got["1"].matches is True
    assert got["2"].vacancy_rate == pytest.approx(-0.2) and got["2"].vacancies == -2
    assert got["3"].vacancy_rate is None and got["3"].matches is None


def test_agency_headcount_text_loses_commas(spark):
    agencies = [("7", "AGENCY", "1,571", "1,966", "1,500", 0.24, 1, 1)]
    table = staffing.staffing_table(frame(spark, "unit_staffing", []), frame(spark, "agency_staffing", agencies))
    (row,) = table.collect()
    assert (row.adopted, row.planned, row.actual, row.mayoral) == (1571, 1966, 1500, True)
    assert math.isclose(row.vacancy_rate, 0.24)


def test_single_measure_rollups_match_the_scorecard(spark, data_root):
    from yardstick.plans.scoring import scored_indicators

    scored = scored_indicators(spark, f"{data_root}/sf0.001")
    card = {r.agency_code: r for r in rollups.agency_scorecard(scored, frame(spark, "agency_staffing", [])).collect()}
    for measure, total in (("goal", "goal_total"), ("trend_1y", "total_1y"), ("trend_5y", "total_5y")):
        for r in rollups.rollup(scored, "agency", measure).collect():
            assert r.total == getattr(card[r.agency_code], total)


def test_year_pivot_keeps_attribute_splits(spark):
    panel = spark.createDataFrame(
        [(1, True, 2020, 5.0), (1, False, 2021, 6.0), (2, True, 2021, 7.0)],
        "indicator_id bigint, critical boolean, fiscal_year int, value double",
    )
    wide = outcomes.pivot_by_fiscal_year(panel, ["indicator_id", "critical"], [2020, 2021])
    assert wide.columns == ["indicator_id", "critical", "fy_2020", "fy_2021"]
    assert wide.count() == 3


def test_override_list_keeps_repeats_once_and_fails_on_any_second_value(spark):
    from yardstick.operators.prepare import scale_override_list

    schema = "indicator_id long, scale double"
    nan = float("nan")
    ok = scale_override_list(spark.createDataFrame([(1, 0.5), (1, 0.5), (2, nan), (2, nan), (3, 0.25)], schema))
    assert sorted((r.indicator_id, r.scale) for r in ok.collect()) == [(1, 0.5), (2, None), (3, 0.25)]
    for rows in ([(1, 0.5), (1, 0.4)], [(1, nan), (1, 0.5)]):
        with pytest.raises(Exception, match="conflicting scale override rows for key 1"):
            scale_override_list(spark.createDataFrame(rows, schema)).collect()


def test_flag_list_keeps_repeats_once_and_fails_on_true_beside_false(spark):
    from yardstick.operators.prepare import flag_override_list

    schema = "indicator_id long, additive boolean"
    ok = flag_override_list(spark.createDataFrame([(1, True), (1, True), (2, False)], schema))
    assert sorted(tuple(r) for r in ok.collect()) == [(1, True), (2, False)]
    with pytest.raises(Exception, match="conflicting flag override rows for key 3"):
        flag_override_list(spark.createDataFrame([(3, True), (3, False)], schema)).collect()
