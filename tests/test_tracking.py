"""Past projections: hand-worked cases, and medians against sorted values."""

from __future__ import annotations

import random
import statistics
from datetime import date

import pytest

from tests.builders import obs, write_tables
from yardstick.operators.medians import exact_medians
from yardstick.plans import tracking


def test_months_are_projected_with_shares_of_earlier_years(spark, scratch_dir):
    """January held 40 % and 60 % of the two years before, so 45 in January foretells 90."""
    rows = [
        obs(1, "01/01/2017", 40.0), obs(1, "06/01/2017", 100.0),
        obs(1, "01/01/2018", 60.0, target=100.0), obs(1, "06/01/2018", 100.0, target=100.0),
        obs(1, "01/01/2019", 45.0, target=95.0), obs(1, "01/01/2019", 45.0, target=95.0),
        obs(2, "01/01/2019", 45.0, target=40.0, additive="No"),
        obs(3, "01/01/2019", 45.0, direction="None"),
    ]
    data = write_tables(spark, scratch_dir, observations=rows, crosswalk=[("Agency A", "Service S", "002", "101", "Unit")])
    got = {r.value_date: (r.agency_code, r.goal_met, r.goal_not_met, r.goal_unknown, r.success_rate) for r in tracking.goal_track_by_month(spark, data).collect()}
    assert got == {
        date(2018, 1, 1): ("002", 1, 0, 0, 1.0),  # 60 / 0.4
        date(2018, 6, 1): ("002", 1, 0, 0, 1.0),
        date(2019, 1, 1): ("002", 1, 1, 0, 0.5),
    }


def test_backtest_uses_only_what_was_known_that_october(spark, scratch_dir):
    rows = [
        obs(1, "10/01/2016", 20.0), obs(1, "06/01/2017", 100.0),
        obs(1, "10/01/2017", 30.0, target=140.0), obs(1, "06/01/2018", 120.0),  # 150 foretold
        obs(2, "10/01/2017", 80.0, additive="No"), obs(2, "06/01/2018", 100.0),  # 80 foretold
        obs(3, "10/01/2017", 10.0, additive="No"), obs(3, "06/01/2018", 0.0),  # no error to tell
        obs(4, "10/01/2017", 10.0), obs(4, "06/01/2018", None),  # no total
    ]
    data = write_tables(spark, scratch_dir, observations=rows)
    (row,) = tracking.projection_backtest(spark, data).collect()
    assert row.median_error == pytest.approx((0.25 + 0.2) / 2)
    assert tuple(row)[:3] == (2018, "Number", 3)
    assert (row.goal_judged, row.goal_confirmed, row.trend_judged, row.trend_confirmed) == (1, 0, 1, 1)


def test_medians_equal_those_of_sorted_values(spark):
    rng = random.Random(6)
    groups = {
        "large": [rng.gauss(0, 1) for _ in range(60_001)],
        "even": [rng.gauss(0, 1) for _ in range(30_000)],
        "tied": [float(rng.randrange(3)) for _ in range(20_000)],
        "two": [1.0, 2.0],
        "one": [5.0, None],
        "none": [None],
        None: [8.0, 3.0, 4.0],
    }
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double").repartition(7)
    got = {r.k: r.median for r in exact_medians(rows, ["k"], "v").collect()}
    known = {k: [v for v in values if v is not None] for k, values in groups.items()}
    assert got == {k: pytest.approx(statistics.median(values)) for k, values in known.items() if values}
