"""Refresh laws and streaming jobs over several batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortflow import params
from cohortflow.plans import followups_sql, report
from cohortflow.sources.schemas import SOURCES
from cohortflow.sources.tables import Tables
from cohortflow.streaming.followups_stream import stream_follow_ups
from tests.oracle import compare, multiset

AS_OF = params.DEFAULT_AS_OF


def _rows(df):
    return multiset([tuple(r) for r in df.select(*report.REPORT_NAMES).collect()])


def _split_copy(spark, src: str, names: list[str], parts: int = 4) -> str:
    """Copy tables into folders of several files ordered by modification time."""
    out = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    for name in names:
        df = spark.read.schema(SOURCES[name]).parquet(f"{src}/{name}.parquet")
        key = "last_modified_date_time" if "last_modified_date_time" in df.columns else df.columns[0]
        df.repartitionByRange(parts, key).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def split_dir(spark, sf0001):
    return _split_copy(spark, sf0001, list(SOURCES))


def test_follow_up_stream_over_batches(spark, split_dir):
    root = tempfile.mkdtemp(prefix="fs-", dir="/tmp")
    got = stream_follow_ups(spark, split_dir, root, max_files_per_trigger=1)
    ok, msg = compare(got, split_dir, params.render_sql(followups_sql.STREAM_FOLLOW_UPS_SQL))
    assert ok, msg


def test_follow_up_stream_stores_the_enrolments_of_a_batch(spark, sf0001):
    names = [name for name in SOURCES if name != "program_encounter"]
    data, root = _split_copy(spark, sf0001, names, 1), tempfile.mkdtemp(prefix="fs-", dir="/tmp")
    visits = Tables(spark, sf0001).program_encounter
    # Made-up copies of antenatal visits, of types that no rule knows.
    odd = F.element_at(F.array(F.lit(None), F.lit(""), F.lit("a/b=c"), F.lit("007")), (F.col("id") % 4 + 1).cast("int"))
    more = visits.filter("encounter_type = 'ANC'").withColumns(
        {"encounter_type": odd, "id": -F.col("id"), "uuid": F.concat("uuid", F.lit("-odd"))})
    visits.unionByName(more).write.parquet(f"{data}/program_encounter.parquet")
    ok, msg = compare(stream_follow_ups(spark, data, root), data, params.render_sql(followups_sql.STREAM_FOLLOW_UPS_SQL))
    assert ok, msg
    changed = spark.read.parquet(f"{root}/changed/batch_id=0")
    assert changed.count() == visits.select("program_enrolment_id").distinct().count()
