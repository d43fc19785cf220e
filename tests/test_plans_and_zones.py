"""Plan shape and time-zone independence.

No job may run Python per row, build a Cartesian product or a nested-loop join; results must
not depend on the session time zone, because all timestamps are zone-free wall-clock times.
"""

from __future__ import annotations

import datetime as dt
import importlib

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.dates import days_between
from cohortflow.functions.predicates import changed

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas"]

JOBS = [(area, name[:-4]) for area in ["report", "followups", "analytics", "quality"]
        for name in dir(importlib.import_module(f"cohortflow.plans.{area}"))
        if name.endswith("_job")]
# Jobs that write their result and return a read of it are checked through their inner plan.
WRITES = {"growth_report_build", "growth_report_build_literal", "refresh_report",
          "refresh_report_literal", "antenatal_schedule", "growth_schedule",
          "proposal_sink_dedup", "validate_encounters"}


@pytest.mark.parametrize("area,name", [j for j in JOBS if j[1] not in WRITES],
                         ids=[j[1] for j in JOBS if j[1] not in WRITES])
def test_plan_has_no_python_or_cartesian_operators(spark, sf0001, area, name):
    job = getattr(importlib.import_module(f"cohortflow.plans.{area}"), name + "_job")
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan]


def test_results_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 9, 12, 0, 0, 250000), dt.datetime(2024, 3, 11, 12, 0))],
        "a timestamp_ntz, b timestamp_ntz")
    q = df.select(days_between(F.col("b"), F.col("a")).alias("d"),
                  changed("a", dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 9, 13))
                  .alias("w"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(tuple(q.first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == (2 - 0.25 / 86400, True)
    assert len(set(results)) == 1
