"""Every job that has reference SQL returns the same rows as that SQL in DuckDB.

The odd sample lists one indicator twice in the scale list with different
shares; jobs that read that list must fail there instead of guessing.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import yardstick.plans
import yardstick.streaming
from tests.helpers import assert_same_rows, duckdb_result
from yardstick.plans import sql as reference

CONFLICTING_SCALES = "SELECT count(*) FROM (SELECT indicator_id FROM scale_overrides GROUP BY 1 HAVING count(DISTINCT scale) > 1)"
CONFLICTING_FLAGS = "SELECT count(*) FROM (SELECT indicator_id FROM flag_overrides GROUP BY 1 HAVING count(DISTINCT additive) > 1)"


def _count(sql: str, data_dir: str) -> int:
    return int(duckdb_result(sql, data_dir).iloc[0, 0])


def job(name: str):
    for package in (yardstick.plans, yardstick.streaming):
        for mod in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{mod.name}")
            fn = getattr(module, name, None)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference.available())
def test_job_matches_reference_sql(spark, data_root, name, sample):
    data_dir = f"{data_root}/{sample}"
    sql = reference.reference_sql(name)
    # Jobs that use the listed values (not only the listed ids) must refuse conflicting lists.
    uses_scales = "listed_scales AS" in sql and _count(CONFLICTING_SCALES, data_dir) > 0
    uses_flags = "flags AS" in sql and _count(CONFLICTING_FLAGS, data_dir) > 0
    if uses_scales or uses_flags:
        with pytest.raises(Exception, match="conflicting"):
            job(name)(spark, data_dir).collect()
        return
    assert_same_rows(job(name)(spark, data_dir), duckdb_result(sql, data_dir))
