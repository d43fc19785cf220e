"""The night's work after a sync: from raw visits to the growth report and the follow-up proposals.

Raw visits hold their answers as observation lists. A run checks them, holds back those with problems,
turns the growth visits among the others into the flat table that the report reads, builds the report
and proposes follow-up visits. Every run writes to a folder of its own, and the row that names the
folder is the last thing written: a run that fails leaves the results of the night before in place and
can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import params
from cohortflow.functions.observations import decoded_entries, dedup_observations
from cohortflow.plans import followups, quality, report
from cohortflow.session import new_run_dir, stored
from cohortflow.sources import snapshots
from cohortflow.sources.schemas import (
    CHILD_GROWTH_MONITORING,
    GROWTH_ANSWERS,
    PROGRAM_ENCOUNTER,
    REPORT_LABELS,
)
from cohortflow.sources.tables import Tables

# The question behind each answer column of the flat growth-visit table.
GROWTH_QUESTIONS = {
    "weight_for_age_status": "Weight for age Status",
    "weight_for_height_status": "Weight for Height Status",
    "height_for_age_status": "Height for age Status",
    "growth_faltering": "Growth Faltering",
    **{column: REPORT_LABELS[column] for column in [
        "nutritional_status", "height", "weight", "treatment_advice", "days_attended_awc_last_month",
        *GROWTH_ANSWERS]},
}


def flatten_growth_visits(encounters: DataFrame, concepts: DataFrame) -> DataFrame:
    """Every growth visit once, in any state, with one typed column for each question of the form.

    Of several entries for a question the last counts, even if it cannot be read. Unasked, unreadable,
    empty and unknown answers are null, and so is a coded answer that names several choices.
    """
    return flat_visits(encounters.filter(F.col("encounter_type") == followups.GROWTH_MONITORING)
                       .dropDuplicates(["id"]), concepts)


def flat_visits(visits: DataFrame, concepts: DataFrame) -> DataFrame:
    """``flatten_growth_visits`` for growth visits that come once each; their answer lists are not shuffled."""
    asked = concepts.filter(F.col("name").isin(*GROWTH_QUESTIONS.values())).select(F.col("uuid").alias("concept_uuid"))
    entries = visits.select("id", F.inline(dedup_observations(F.col("observations")))).join(
        asked, "concept_uuid", "left_semi")
    one = F.when(F.size("value_coded") == 1, F.get("value_coded", 0))
    # Grouping sorts answers. Those of one file part can be very many, so they are shuffled first, each with
    # only its question's number; a shuffled partition has a set size.
    questions = list(GROWTH_QUESTIONS.values())
    given = decoded_entries(entries, ["id"], concepts).select(
        "id", F.array_position(F.lit(questions), F.col("concept_name")).alias("question"), "value_number",
        F.coalesce("value_text", one).alias("text"))
    columns = []
    for field in CHILD_GROWTH_MONITORING.fields:
        if field.name in GROWTH_QUESTIONS:
            value = F.col("value_number") if field.dataType.typeName() == "decimal" else F.col("text")
            value = F.when(F.col("question") == questions.index(GROWTH_QUESTIONS[field.name]) + 1, value)
            columns.append(F.max(value).cast(field.dataType).alias(field.name))
    answers = given.repartition("id").groupBy("id").agg(*columns)
    return visits.join(answers, "id", "left").select(*CHILD_GROWTH_MONITORING.names)


def nightly_run(t: Tables, root: str, previous: dt.datetime | None, new: dt.datetime,
                as_of: dt.date) -> str:
    """One night's run over the sources as they stood at ``new``; returns the folder of its results.

    The folder holds the tables ``validated``, ``quarantine``, ``problems``, ``problem_counts``,
    ``growth_visits``, ``report`` and ``proposals`` (for visits changed since ``previous``). A visit held
    back in ``quarantine`` influences neither report nor proposals. The report is built from all clean
    visits each time, as a changed enrolment can release or hold back visits that did not change.
    """
    tables = t.at(new)
    folder = f"{root}/runs/{uuid.uuid4().hex}"
    quality.validate_encounters(tables.program_encounter, tables.program_enrolment, tables.concept, folder)
    read = t.spark.read
    visits = read.schema(PROGRAM_ENCOUNTER).parquet(f"{folder}/validated")
    growth = visits.filter(F.col("encounter_type") == followups.GROWTH_MONITORING)
    flat_visits(growth, tables.concept).write.parquet(f"{folder}/growth_visits")
    clean = tables.with_frames(
        program_encounter=visits,
        child_growth_monitoring=read.schema(CHILD_GROWTH_MONITORING).parquet(f"{folder}/growth_visits"))
    snapshots.labelled(report.growth_report(clean, as_of)).write.parquet(f"{folder}/report")
    proposals = followups.sink_dedup(followups.all_proposals(clean, previous, new, as_of), visits)
    proposals.write.parquet(f"{folder}/proposals")
    last = snapshots.latest_entry(t.spark, root)
    snapshots.record(t.spark, root, last["version"] + 1 if last else 1, new, as_of, folder)
    return folder


def nightly_follow_on(t: Tables, root: str, new: dt.datetime, as_of: dt.date) -> str:
    """The run that follows the last complete one under ``root``: its window begins at that run's cutoff."""
    last = snapshots.latest_entry(t.spark, root)
    return nightly_run(t, root, last["cutoff"] if last else None, new, as_of)


# --------------------------------------------------------------------------- jobs (spark, dir)

def flatten_growth_visits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return stored(flatten_growth_visits(t.program_encounter, t.concept), "growth_visits")


def nightly_run_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The growth report of one nightly run with the default window."""
    folder = nightly_run(Tables(spark, sf_dir), new_run_dir(spark, "nightly"), params.DEFAULT_PREVIOUS,
                         params.DEFAULT_NEW, params.DEFAULT_AS_OF)
    return snapshots.read_snapshot(spark, f"{folder}/report")
