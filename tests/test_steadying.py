"""Steadier shares: a case worked by hand, and series that have nothing to steady."""

from __future__ import annotations

import pytest

from tests.builders import obs, write_tables
from yardstick.plans import seasonality


def _year(indicator_id: int, year: int, october: float, june: float | None = 100.0, **more) -> list[tuple]:
    return [obs(indicator_id, f"10/01/{year - 1}", october, **more), obs(indicator_id, f"06/01/{year}", june, **more)]


def test_few_years_are_drawn_towards_the_group(spark, scratch_dir):
    """Ratios 0.2, 0.4 and 0.6, 0.8 and 0.2: within 0.02; between (0.232 - 2 * 0.02) / (5 - 9 / 5) = 0.06."""
    rows = [
        *_year(1, 2020, 20.0), *_year(1, 2021, 40.0),
        *_year(2, 2020, 60.0), *_year(2, 2021, 80.0),
        *_year(3, 2021, 20.0),
        obs(4, "10/01/2022", 30.0),  # no closed year yet
        *_year(5, 2021, 50.0, measurement_type="Currency"),  # alone in its group
        *_year(6, 2021, 0.0, measurement_type="TimeSpan"), *_year(7, 2021, 50.0, measurement_type="TimeSpan"),
        *_year(9, 2021, 10.0, additive="No"),
    ]
    data = write_tables(spark, scratch_dir, observations=rows, scale_overrides=[(2, 0.5), (10, 0.7)])
    got = {r.indicator_id: (r.scale, r.source, r.years) for r in seasonality.steadier_scale_factors(spark, data).collect()}
    mean = (0.2 + 0.4 + 0.6 + 0.8 + 0.2) / 5
    between = (2 * (0.3 - mean) ** 2 + 2 * (0.7 - mean) ** 2 + (0.2 - mean) ** 2 - 2 * 0.02) / (5 - 9 / 5)

    def drawn(share: float, years: int) -> float:
        trust = years / (years + 0.02 / between)
        return trust * share + (1 - trust) * mean

    assert got == {
        1: (pytest.approx(drawn(0.3, 2)), "learned", 2),
        2: (0.333, "replaced", 2),
        3: (pytest.approx(drawn(0.2, 1)), "learned", 1),
        4: (pytest.approx(mean), "learned", 0),
        5: (0.5, "learned", 1),
        6: (0.0, "learned", 1),
        7: (0.5, "learned", 1),
        10: (0.7, "appended", 0),
    }


def test_closed_years_are_judged_with_earlier_ones_only(spark, scratch_dir):
    rows = [*_year(1, 2017, 50.0), *_year(2, 2018, 40.0), *_year(1, 2018, 25.0)]
    data = write_tables(spark, scratch_dir, observations=rows)
    got = {(r.fiscal_year, r.years): tuple(r)[2:] for r in seasonality.steadier_scale_errors(spark, data).collect()}
    assert got == {
        (2018, 0): (1, pytest.approx(0.6), pytest.approx(0.2), 1, 0),  # 40 as it is, or 40 / 0.5
        (2018, 1): (1, pytest.approx(0.5), pytest.approx(0.5), 0, 0),
    }


def test_nothing_to_learn_from(spark, scratch_dir):
    data = write_tables(spark, scratch_dir)
    assert seasonality.steadier_scale_factors(spark, data).count() == 0
    assert seasonality.steadier_scale_errors(spark, data).count() == 0
