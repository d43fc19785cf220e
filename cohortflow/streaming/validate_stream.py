"""Validate visit rows continuously, routing clean and quarantined rows to separate sinks.

Each batch is checked like the batch validation, against the static enrolment and concept
tables. Whether an id was already seen comes from the ids of earlier batches, so a copy
arriving in a later batch is reported as ``repeated_row`` and is not written to the clean sink
again. Every output is a folder per batch id, replaced if the batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.plans.quality import clean_visits, encounter_problems, quarantined_visits
from cohortflow.session import new_run_dir
from cohortflow.sources.tables import Tables
from cohortflow.streaming.common import read_batches, run_available, stream_table, write_batch


def process_batch(spark: SparkSession, root: str, enrolments: DataFrame, concepts: DataFrame,
                  batch: DataFrame, batch_id: int) -> None:
    write_batch(batch.select("id").distinct(), root, "seen", batch_id)
    earlier = read_batches(spark, root, "seen", before=batch_id)
    found = encounter_problems(batch, enrolments, concepts, earlier)
    write_batch(found.filter(F.size("problems") > 0), root, "found", batch_id)
    found = spark.read.parquet(f"{root}/found/batch_id={batch_id}")
    write_batch(found.select("id", F.explode("problems").alias("problem")), root, "problems", batch_id)
    write_batch(clean_visits(batch, found), root, "validated", batch_id)
    write_batch(quarantined_visits(batch, found), root, "quarantine", batch_id)


def stream_validate_encounters(spark: SparkSession, base_dir: str, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate every visit row available under ``base_dir``; return the (id, problem) set."""
    t = Tables(spark, base_dir)
    stream = stream_table(spark, base_dir, "program_encounter", max_files_per_trigger)
    run_available(stream, lambda df, i: process_batch(spark, root, t.program_enrolment, t.concept, df, i),
                  f"{root}/_checkpoint")
    return read_batches(spark, root, "problems").select("id", "problem").distinct()


def stream_validate_encounters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_validate_encounters(spark, sf_dir, new_run_dir(spark, "validate_stream"))
