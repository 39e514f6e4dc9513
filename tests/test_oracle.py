"""Each registered job equals its DuckDB statement on the shared tables and the odd tables."""

from __future__ import annotations

import importlib

import pytest

from policyflow import jobs
from tests.compare import assert_same
from tests.conftest import data_dir

SQL_MODULES = [
    "policyflow.operators.cleaning",
    "policyflow.plans.final_load",
    "policyflow.plans.inspection",
    "policyflow.plans.layouts",
    "policyflow.plans.parents",
    "policyflow.plans.load_checks",
    "policyflow.plans.quality",
    "policyflow.plans.coverage",
    "policyflow.plans.load_audit",
    "policyflow.plans.replay",
    "policyflow.plans.history",
    "policyflow.plans.resolution",
]


def _statements():
    found = {}
    for name in SQL_MODULES:
        try:
            module = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if hasattr(jobs, job):
                    found[job] = getattr(module, attr)
    return found


STATEMENTS = _statements()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), root, STATEMENTS[name])
