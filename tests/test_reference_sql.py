"""Every job with a DuckDB reference statement returns the same rows as that statement.

The statements are written independently of the Spark code, from the same definitions, so
agreement on the regular and the odd tables (nulls, repeated rows and keys) guards both.
Floats are compared to six decimals, since float sums depend on the order of addition.
"""

from __future__ import annotations

import importlib

import pytest

from helpers import as_bag, as_list, duckdb_over

MODULES = ("txnrisk.plans.profiles", "txnrisk.plans.feed", "txnrisk.plans.labels",
           "txnrisk.plans.activity", "txnrisk.plans.report", "txnrisk.plans.cards",
           "txnrisk.plans.chargebacks", "txnrisk.plans.signals", "txnrisk.plans.revisions")


def _pairs():
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(module, job):
                    yield pytest.param(module, job, name, id=job)


def _ordered(sql: str) -> bool:
    tail = sql.rsplit(")", 1)[-1]
    return "ORDER BY" in tail and "LIMIT 1" not in tail


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,constant", list(_pairs()))
def test_job_matches_reference_sql(spark, data_dir, tables, module, job, constant):
    tables_dir = f"{data_dir}/{tables}"
    sql = getattr(module, constant)
    result = getattr(module, job)(spark, tables_dir)
    rows = result.collect()
    reference = duckdb_over(tables_dir).execute(sql)
    expected = reference.fetchall()
    assert result.columns == [c[0] for c in reference.description]
    if _ordered(sql):
        assert as_list(rows) == as_list(expected)
    else:
        assert as_bag(rows) == as_bag(expected)
