"""Keep the growth report current from streams of changed source rows.

All seven sources are read as streams and united into one stream of rows tagged with their
table (columns of the other tables stay null), so every micro-batch is one consistent change
window. A batch:

1. appends its rows to per-table history folders keyed by batch id;
2. finds the children it touches (people, child enrolments, growth visits and admissions,
   voided rows included);
3. recomputes those children from the history so far, refreshes geography for everyone
   (households and addresses can change anyone's), and writes the next report version keyed by
   the batch id, recording it in the snapshot log only when complete.

Because touched children are always recomputed from everything seen so far, the final report
equals a full build over the complete tables whatever the batch boundaries or arrival order,
and a replayed batch rewrites the same version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import params
from cohortflow.plans.report import growth_report, month_start_of, named_children, renewed_report
from cohortflow.session import new_run_dir, stored
from cohortflow.sources import snapshots
from cohortflow.sources.schemas import SOURCES
from cohortflow.sources.tables import Tables
from cohortflow.streaming.common import (
    latest_versions,
    read_batches,
    read_history,
    run_available,
    stream_table,
    write_batch,
    write_history,
)

REPORT_SOURCES = ["individual", "program_enrolment", "child_growth_monitoring",
                  "child_nrc_admission", "address", "group_subject", "household"]
VISITS = "child_growth_monitoring"
# Report versions between those of two batches, for months that begin without new rows.
RENEWALS = 1000


def tagged_union(spark: SparkSession, base_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the report's source rows, each tagged with its table in ``_source``."""
    streams = [stream_table(spark, base_dir, name, max_files_per_trigger)
               .withColumn("_source", F.lit(name)) for name in REPORT_SOURCES]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def history_tables(spark: SparkSession, root: str, upto: int) -> Tables:
    """Source tables as accumulated by batches up to ``upto``; the newest copy of an id wins."""
    frames = {}
    for name in REPORT_SOURCES:
        df = read_batches(spark, root, f"history/{name}", upto=upto)
        frames[name] = (spark.createDataFrame([], SOURCES[name]) if df is None
                        else latest_versions(df, SOURCES[name].names))
    return Tables(spark, frames=frames)


def with_visits_of(t: Tables, root: str, upto: int, touched: DataFrame) -> Tables:
    """``t`` with the growth visits of the children in ``touched`` only, read from their buckets."""
    enrolments = t.program_enrolment.join(
        touched.withColumnRenamed("beneficiary_id", "individual_id"), "individual_id", "left_semi")
    visits = read_history(t.spark, root, f"history/{VISITS}", enrolments.select(
        F.col("id").alias("program_enrolment_id")), "program_enrolment_id", upto)
    return t.with_frames(**{VISITS: latest_versions(visits, SOURCES[VISITS].names)})


def process_batch(spark: SparkSession, root: str, as_of: dt.date, batch: DataFrame,
                  batch_id: int) -> None:
    """Apply one micro-batch to the stored report (see the module docstring)."""
    batch_frames = {}
    for name in REPORT_SOURCES:
        cols = [f.name for f in SOURCES[name].fields]
        rows = batch.filter(F.col("_source") == name).select(*cols)
        if name == VISITS:
            write_history(rows, root, f"history/{name}", batch_id, "program_enrolment_id")
        else:
            write_batch(rows, root, f"history/{name}", batch_id)
        batch_frames[name] = spark.read.schema(SOURCES[name]).parquet(
            f"{root}/history/{name}/batch_id={batch_id}")
    current = Tables(spark, frames=batch_frames)
    hist = history_tables(spark, root, batch_id)
    touched = named_children(current, None, None, enrolment_lookup=hist.program_enrolment) \
        .select(F.col("individual_id").alias("beneficiary_id")).distinct()
    version = (batch_id + 1) * RENEWALS
    prior = snapshots.latest_entry(spark, root, max_version=version - 1)
    if prior is None:
        report = growth_report(hist, as_of)
    else:
        old = snapshots.read_snapshot(spark, prior["path"])
        touched = stored(touched, "changed_children")
        if month_start_of(prior["as_of"]) == month_start_of(as_of):
            hist = with_visits_of(hist, root, batch_id, touched)
        report = renewed_report(old, hist, touched, as_of, prior["as_of"])
    snapshots.write_snapshot(report, root, version, None, as_of)


def stream_report_refresh(spark: SparkSession, base_dir: str, root: str,
                          as_of: dt.date = params.DEFAULT_AS_OF,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the report stream over everything available under ``base_dir``; return the report.

    When ``as_of`` has moved to another month and no row came since, the newest version is renewed too.
    """
    stream = tagged_union(spark, base_dir, max_files_per_trigger)
    run_available(stream, lambda df, i: process_batch(spark, root, as_of, df, i),
                  f"{root}/_checkpoint")
    entry = snapshots.latest_entry(spark, root)
    report = snapshots.read_snapshot(spark, entry["path"])
    if month_start_of(entry["as_of"]) == month_start_of(as_of):
        return report
    hist = history_tables(spark, root, entry["version"] // RENEWALS - 1)
    report = renewed_report(report, hist, report.select("beneficiary_id").limit(0), as_of, entry["as_of"])
    return snapshots.read_snapshot(
        spark, snapshots.write_snapshot(report, root, entry["version"] + 1, None, as_of))


def stream_report_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_report_refresh(spark, sf_dir, new_run_dir(spark, "report_stream"))
