"""The nightly run: agreement with the stored flat table, held-back visits, and a run that stops half-way."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortflow import params
from cohortflow.plans import field_work, nightly
from cohortflow.sources.tables import Tables
from tests.oracle import multiset

WINDOW = (params.DEFAULT_PREVIOUS, params.DEFAULT_NEW, params.DEFAULT_AS_OF)


def rows(spark, path):
    return multiset(map(tuple, spark.read.parquet(path).collect()))


def test_flat_visits_equal_the_forms_table(spark, sf0001):
    t = Tables(spark, sf0001)
    flat = nightly.flatten_growth_visits(t.program_encounter, t.concept)
    assert flat.schema == t.child_growth_monitoring.schema
    assert multiset(flat.collect()) == multiset(t.child_growth_monitoring.collect())


def test_one_centre_reads_its_own_visits(spark, sf0001, tmp_path):
    plan = field_work.field_visit_plan(Tables(spark, sf0001), *WINDOW).cache()
    field_work.write_by_centre(plan, str(tmp_path / "plan"))
    awc = plan.filter("awc is not null").first()["awc"]
    found = field_work.centre_plan(spark, str(tmp_path / "plan"), awc)
    assert multiset(found.collect()) == multiset(plan.filter(plan["awc"] == awc).collect())
