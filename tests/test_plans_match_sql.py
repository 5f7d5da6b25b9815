"""Test that each predefined query matches its reference SQL, where one is defined."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

from meterlake import plans
from tests.comparison import assert_same_table, run_sql

# These modules run full jobs that are tested separately, so one snapshot is enough here.
JOB_MODULES = {
    "trip_loads",
    "price_loads",
    "databases",
    "upkeep",
    "drills",
    "live_views",
}


def _discover_plan_cases():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        is_job = module_info.name in JOB_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__:
                for snapshot in (
                    ["awkward"] if is_job else ["awkward", "sample", "empty"]
                ):
                    yield pytest.param(query, sql, snapshot, id=f"{name}-{snapshot}")


@pytest.mark.parametrize(("query", "sql", "snapshot"), list(_discover_plan_cases()))
def test_query_matches_reference_sql(spark, request, query, sql, snapshot):
    snapshot_dir = request.getfixturevalue(f"{snapshot}_folder")
    assert_same_table(query(spark, snapshot_dir), run_sql(snapshot_dir, sql))
