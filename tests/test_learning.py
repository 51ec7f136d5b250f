"""Learned jobs, judged on held-out made-up series."""

from __future__ import annotations

import random

from tests.builders import obs, write_tables
from yardstick.plans import learning


def _months(fy: int):
    for m in range(7, 13):
        yield f"{m:02d}/01/{fy - 1}", m - 6
    for m in range(1, 7):
        yield f"{m:02d}/01/{fy}", m + 6


def _cumulative(i: int, rng, tag: str):
    rows = []
    for fy in range(2017, 2023):
        total = 0.0
        for date, _ in _months(fy):
            total += rng.uniform(5, 15)
            rows.append(obs(i, date, round(total, 2), additive=tag))
    return rows


def _level(i: int, rng, tag: str):
    return [obs(i, date, round(rng.uniform(40, 60), 2), additive=tag) for fy in range(2017, 2023) for date, _ in _months(fy)]


def test_tagger_recognises_held_out_series(spark, scratch_dir):
    # Made-up series: ids 1-40 are cumulative, 41-80 are levels; the source tags
    # are wrong for a quarter of each, and even ids are held out.
    rng = random.Random(3)
    rows, audit = [], []
    for i in range(1, 81):
        cumulative = i <= 40
        wrong = i % 4 == 0
        tag = "Yes" if cumulative != wrong else "No"
        rows += (_cumulative if cumulative else _level)(i, rng, tag)
        audit.append((i, cumulative, i % 2 == 0))
    data = write_tables(spark, f"{scratch_dir}/in", observations=rows, series_audit=audit)
    got = {r.indicator_id: r.predicted_cumulative for r in learning.learned_cumulative_tagger(spark, data).collect()}
    held_out = [i for i in range(1, 81) if i % 2 == 0]
    correct = sum(got[i] == (i <= 40) for i in held_out)
    assert correct / len(held_out) >= 0.95


def test_tagger_agrees_with_held_out_judgements_on_the_sample(spark, data_root):
    data = f"{data_root}/sf0.01"
    audit = spark.read.parquet(f"{data}/series_audit.parquet").where("held_out")
    judged = learning.learned_cumulative_tagger(spark, data).join(audit, "indicator_id").collect()
    right = sum(r.predicted_cumulative == r.cumulative for r in judged)
    assert len(judged) > 20 and right / len(judged) >= 0.95
    assert not any(r.audited for r in judged)


def test_a_closed_year_is_projected_with_the_share_of_the_other_years(spark, scratch_dir):
    from yardstick.operators import learning as ops
    from yardstick.operators import seasonality
    from yardstick.plans import inputs

    # Made-up series with October shares 0.2, 0.4 and 0.3 of a June total of 100.
    octobers = {2020: 20.0, 2021: 40.0, 2022: 30.0, 2023: 30.0}
    rows = _yearly(1, octobers, {2020: 100.0, 2021: 100.0, 2022: 100.0})
    si = inputs.scoring_inputs(spark, write_tables(spark, f"{scratch_dir}/in", observations=rows))
    scales = seasonality.scale_factors(si.learning, None, None)
    got = {r.fiscal_year: round(r.share_projection, 6) for r in ops.forecast_rows(si.learning, si.history, scales).collect()}
    assert got == {2020: round(20 / 0.35, 6), 2021: round(40 / 0.25, 6), 2022: 100.0, 2023: 100.0}


def test_forecast_gives_every_scored_indicator_a_forecast_and_its_method(spark, scratch_dir):
    rng = random.Random(5)
    rows = []
    for i in range(1, 31):
        rows += _cumulative(i, rng, "Yes")
        rows.append(obs(i, "07/01/2022", 10.0, target=100.0))
        rows.append(obs(i, "10/01/2022", 40.0, target=100.0))
    data = write_tables(spark, f"{scratch_dir}/in", observations=rows)
    out = learning.learned_full_year_forecast(spark, data).collect()
    assert len(out) == 30
    assert all(r.forecast is not None and r.method in ("model", "share", "last_year", "avg_3y") for r in out)
    share_rows = [r for r in out if r.method == "share"]
    assert all(r.forecast == r.share_projection for r in share_rows)


def _yearly(i: int, octobers: dict, junes: dict):
    """Made-up series with only the October and June values of each fiscal year."""
    rows = []
    for fy, v in octobers.items():
        rows.append(obs(i, f"10/01/{fy - 1}", v, target=1.0))
    for fy, v in junes.items():
        rows.append(obs(i, f"06/01/{fy}", v, target=1.0))
    return rows


def test_forecast_learns_per_indicator_which_input_to_trust(spark, scratch_dir):
    # Made-up series.  Ids 1-20 close every year at 100 while their October
    # value jumps around, so last year's total is exact and the share is not.
    # Ids 21-40 grow at their own rate and reach exactly a third of the year
    # by October, so the share projection is exact and last year's total is not.
    rng = random.Random(9)
    rows, truth = [], {}
    for i in range(1, 21):
        rows += _yearly(i, {fy: round(rng.uniform(10, 70), 2) for fy in range(2017, 2024)}, {fy: 100.0 for fy in range(2017, 2023)})
        truth[i] = ("last_year", 100.0)
    for i in range(21, 41):
        growth = 1.1 + 0.02 * (i - 21)
        totals = {fy: 90.0 * growth ** (fy - 2017) for fy in range(2017, 2024)}
        rows += _yearly(i, {fy: t / 3 for fy, t in totals.items()}, {fy: t for fy, t in totals.items() if fy < 2023})
        truth[i] = ("share", totals[2023])
    data = write_tables(spark, f"{scratch_dir}/in", observations=rows)
    out = {r.indicator_id: r for r in learning.learned_full_year_forecast(spark, data).collect()}
    assert set(out) == set(truth)
    for i, (method, total) in truth.items():
        assert out[i].method == method, i
        assert abs(out[i].forecast - total) <= 1e-6 * total, i
        if method == "share":
            assert out[i].forecast == out[i].share_projection


def test_forecast_choice_matches_a_brute_force_choice(spark, data_root):
    import statistics

    from yardstick.operators import learning as ops
    from yardstick.operators import seasonality
    from yardstick.plans import inputs

    data = f"{data_root}/sf0.01"
    si = inputs.scoring_inputs(spark, data)
    scales = seasonality.scale_factors(si.learning, inputs.flag_overrides(spark, data), inputs.scale_overrides(spark, data))
    rows = ops.forecast_rows(si.learning, si.history, scales).collect()
    errors = {}
    for r in rows:
        if r.fiscal_year >= 2022 or r.june is None or r.june == 0:
            continue
        inputs_by_method = {
            "share": r.share_projection,
            "last_year": r.prior,
            "avg_3y": None if r.avg_3y_ratio is None or r.prior is None else r.avg_3y_ratio * r.prior,
        }
        per_id = errors.setdefault(r.indicator_id, {m: [] for m in inputs_by_method})
        for m, v in inputs_by_method.items():
            if v is not None:
                per_id[m].append(abs(v - r.june) / abs(r.june))
    inf = float("inf")
    expected = {}
    for i, per_id in errors.items():
        med = {m: statistics.median(v) if v else inf for m, v in per_id.items()}
        if med["last_year"] < med["share"] and med["last_year"] <= med["avg_3y"]:
            expected[i] = "last_year"
        elif med["avg_3y"] < med["share"]:
            expected[i] = "avg_3y"
        else:
            expected[i] = "share"
    frame = spark.createDataFrame(rows)
    got = {r.indicator_id: r.method for r in ops.choose_simple_forecasts(frame, 2022).collect()}
    assert got == expected
