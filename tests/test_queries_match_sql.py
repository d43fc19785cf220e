"""Every job with reference SQL returns exactly what the SQL returns, on two data sets:
the smallest scale and the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest

from cohortflow import params
from tests.oracle import compare

AREAS = ["report", "followups", "analytics", "quality", "nightly", "field_work"]


def _cases():
    cases = []
    for area in AREAS:
        jobs = importlib.import_module(f"cohortflow.plans.{area}")
        sql = importlib.import_module(f"cohortflow.plans.{area}_sql")
        for const in sorted(dir(sql)):
            if const.endswith("_SQL") and hasattr(jobs, const[:-4].lower() + "_job"):
                cases.append((area, const[:-4].lower(), const))
    return cases


CASES = _cases()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("area,name,const", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, dataset, area, name, const):
    base = f"{data_root}/{dataset}"
    job = getattr(importlib.import_module(f"cohortflow.plans.{area}"), name + "_job")
    sql = getattr(importlib.import_module(f"cohortflow.plans.{area}_sql"), const)
    ok, message = compare(job(spark, base), base, params.render_sql(sql))
    assert ok, message


def test_every_area_has_cases():
    assert len(CASES) >= 55
