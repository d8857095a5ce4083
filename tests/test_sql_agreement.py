"""Every query that has a SQL statement of its result agrees with DuckDB running
that statement over the same Parquet tables, on the regular and the odd tables."""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same_rows, duck_query

PLAN_MODULES = ["sensors", "transfers", "census", "activity", "signals"]


def _cases():
    for name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"fieldlab.plans.{name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                query = getattr(mod, attr[: -len("_SQL")].lower())
                yield pytest.param(query, getattr(mod, attr), id=f"{name}.{query.__name__}")


@pytest.mark.parametrize("query,sql", list(_cases()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, query, sql, folder):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), duck_query(data_dir, sql))
