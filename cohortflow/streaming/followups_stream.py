"""Propose follow-up visits continuously as visits arrive.

Each completed antenatal or growth visit is judged against the history stored when it was
saved: the visits whose last modification is not after its own, with its own modification
date as the reference date. History facts are therefore kept *as of a modification time*:

* slots and the closing delivery carry the earliest modification time at which they existed,
  and a trigger sees them when that time is not after its own;
* "is the latest antenatal visit" compares the trigger with the earliest modification time of
  any visit that sorts after it;
* the latest intervention answer is a running maximum in modification order, looked up with an
  as-of join (the greatest modification time not after the trigger's).

A batch appends its rows to the history table and (re)evaluates the triggers whose history it
changed: its own new triggers and any stored trigger of the same enrolment that is not older
than the batch's rows. Evaluations and proposals are written per batch id; the result keeps,
per trigger, the proposals of its latest evaluation. So the final proposals do not depend on
batch boundaries or arrival order, copies add nothing, and a replayed batch rewrites its own
folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_start, wall_clock_micros
from cohortflow.functions.observations import Questions
from cohortflow.functions.predicates import completed, flag, live
from cohortflow.operators.sequence import next_event_at_or_after
from cohortflow.plans import followups as fu
from cohortflow.session import new_run_dir
from cohortflow.sources.schemas import PROGRAM_ENCOUNTER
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

DAY_MICROS = 86_400_000_000


def _slot_since(history: DataFrame, slot: Column, cond: Column) -> DataFrame:
    """Per (enrolment, type, slot), the earliest modification time at which it was taken."""
    return history.filter(cond & F.col("earliest_visit_date_time").isNotNull()).groupBy(
        "program_enrolment_id", "encounter_type", slot.alias("_slot")).agg(
        F.min("last_modified_date_time").alias("since"))


def _seen_slot(t: DataFrame, slots: DataFrame, kind: str, slot: Column, name: str) -> DataFrame:
    s = slots.filter(F.col("encounter_type") == kind).select(
        "program_enrolment_id", "_slot", F.col("since").alias(f"_{name}_since"))
    t = t.withColumn("_slot", slot).join(s, ["program_enrolment_id", "_slot"], "left").drop("_slot")
    return t.withColumn(name, flag(F.col(f"_{name}_since") <= F.col("last_modified_date_time"))) \
        .drop(f"_{name}_since")


def antenatal_as_of(trig: DataFrame, history: DataFrame, enrolments: DataFrame,
                    d: Questions) -> DataFrame:
    """Antenatal triggers with every fact taken as of the trigger's modification time."""
    t = fu.trigger_answer_flags(trig, d)
    closed = history.filter((F.col("encounter_type") == fu.DELIVERY) & live() & completed()) \
        .groupBy("program_enrolment_id").agg(F.min("last_modified_date_time").alias("closed_since"))
    preg = enrolments.filter((F.col("program") == fu.PREGNANCY)
                             & F.col("program_exit_date_time").isNull()).select(
        F.col("id").alias("program_enrolment_id"), F.lit(True).alias("_preg"))
    t = t.join(preg, "program_enrolment_id", "left").join(closed, "program_enrolment_id", "left")
    t = t.withColumn("is_open", flag(F.col("_preg")) & (
        F.col("closed_since").isNull()
        | (F.col("closed_since") > F.col("last_modified_date_time"))))

    anc = history.filter((F.col("encounter_type") == fu.ANC) & live() & completed())
    after = Window.partitionBy("program_enrolment_id").orderBy(
        F.col("encounter_date_time").desc(), F.col("id").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    later = anc.select("id", F.min("last_modified_date_time").over(after).alias("later_since"))
    t = t.join(later, "id", "left").withColumn(
        "is_edit", F.col("later_since").isNull()
        | (F.col("later_since") > F.col("last_modified_date_time")))

    # Latest intervention answer as of each trigger: running maximum in modification order.
    number, text, coded, present = _answer(d, fu.INTERVENTION_REQUIRED)
    answers = history.filter(live() & completed()).select(
        "program_enrolment_id", "id", "encounter_date_time", "last_modified_date_time",
        present.alias("p"), flag(F.array_contains(coded, "Yes")).alias("yes")).filter("p")
    upto = Window.partitionBy("program_enrolment_id").orderBy("last_modified_date_time") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = answers.select(
        "program_enrolment_id", (-wall_clock_micros(F.col("last_modified_date_time"))).alias("ts"),
        F.max(F.struct("encounter_date_time", "id", "yes")).over(upto).alias("best"))
    keyed = t.select("id", "program_enrolment_id",
                     (-wall_clock_micros(F.col("last_modified_date_time"))).alias("ts"))
    found = next_event_at_or_after(keyed, running, ["program_enrolment_id"], "ts", ["ts", "best"],
                                   "a", bucket_of=lambda c: F.floor(c / F.lit(DAY_MICROS)))
    own_n, own_t, own_c, own_p = _answer(d, fu.INTERVENTION_REQUIRED)
    own = enrolments.select(F.col("id").alias("program_enrolment_id"),
                            flag(own_p & F.array_contains(own_c, "Yes")).alias("own_yes"))
    t = t.join(found.select("id", F.col("a")["best"]["yes"].alias("visit_yes"),
                            F.col("a").isNotNull().alias("has_visit_answer")), "id", "left") \
        .join(own, "program_enrolment_id", "left")
    t = t.withColumn("intervention", flag(F.when(
        flag(F.col("has_visit_answer")), F.col("visit_yes")).otherwise(F.col("own_yes"))))

    slots = _slot_since(history, month_start(F.col("earliest_visit_date_time")),
                        live() & F.col("cancel_date_time").isNull())
    t = _seen_slot(t, slots, fu.ANC, F.to_date("M"), "anc_slot_taken")
    t = _seen_slot(t, slots, fu.QRT_PW, month_start(F.col("T")), "qrt_slot_taken")
    return fu.antenatal_decisions(t)


def _answer(d: Questions, concept: str):
    number, text, coded = d.typed_value(F.col("observations"), concept)
    present = flag(number.isNotNull() | text.isNotNull() | (F.size(coded) > 0))
    return number, text, coded, present


def growth_as_of(trig: DataFrame, history: DataFrame, individuals: DataFrame,
                 d: Questions) -> DataFrame:
    """Growth triggers with the day-slot block as of the trigger and its own reference date."""
    people = individuals.select(F.col("id").alias("enrolment_person"), "date_of_birth")
    t = trig.join(people, "enrolment_person", "left")
    slots = _slot_since(history, F.to_date("earliest_visit_date_time"), live())
    t = _seen_slot(t, slots, fu.GROWTH_MONITORING, F.to_date("M"), "blocked")
    return fu.growth_decisions(t, d, F.to_date("last_modified_date_time"))


def process_batch(spark: SparkSession, root: str, t: Tables, d: Questions,
                  batch: DataFrame, batch_id: int) -> None:
    cols = [f.name for f in PROGRAM_ENCOUNTER.fields]
    # Of the answers, the rules read those to a few questions.
    write_history(batch.select(*cols).withColumn("observations", d.asked(F.col("observations"))),
                  root, "history", batch_id, "program_enrolment_id")
    this = spark.read.parquet(f"{root}/history/batch_id={batch_id}")
    write_batch(this.groupBy("program_enrolment_id").agg(F.min("last_modified_date_time").alias("_oldest")),
                root, "changed", batch_id)
    oldest = spark.read.parquet(f"{root}/changed/batch_id={batch_id}")
    # Every fact a trigger needs belongs to its own enrolment, so only the history of the
    # enrolments this batch touches is read back and de-duplicated, once for all facts.
    write_batch(latest_versions(
        read_history(spark, root, "history", oldest, "program_enrolment_id", batch_id), cols), root, "touched", batch_id)
    history = spark.read.parquet(f"{root}/touched/batch_id={batch_id}")
    affected = history.join(oldest, "program_enrolment_id", "inner").filter(
        F.col("last_modified_date_time") >= F.col("_oldest")).drop("_oldest")
    enrolments = t.program_enrolment
    anc = fu.triggers(affected, enrolments, fu.ANC, None, None)
    gro = fu.triggers(affected, enrolments, fu.GROWTH_MONITORING, None, None)
    anc_rows = fu.proposals(antenatal_as_of(anc, history, enrolments, d), fu.antenatal_rules())
    gro_rows = fu.proposals(growth_as_of(gro, history, t.individual, d), fu.growth_rules())
    evaluated = anc.select("trigger_uuid").unionByName(gro.select("trigger_uuid")).distinct()
    write_batch(evaluated, root, "evaluated", batch_id)
    write_batch(anc_rows.unionByName(gro_rows), root, "proposals", batch_id)


def stream_follow_ups(spark: SparkSession, base_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the follow-up stream over all visits available; return the current proposals."""
    t = Tables(spark, base_dir)
    d = Questions.from_frame(t.concept, *fu.ANTENATAL_QUESTIONS, *fu.GROWTH_QUESTIONS)
    stream = stream_table(spark, base_dir, "program_encounter", max_files_per_trigger)
    run_available(stream, lambda df, i: process_batch(spark, root, t, d, df, i),
                  f"{root}/_checkpoint")
    evaluated = read_batches(spark, root, "evaluated")
    latest = evaluated.groupBy("trigger_uuid").agg(F.max("batch_id").alias("batch_id"))
    proposals = read_batches(spark, root, "proposals")
    return proposals.join(latest, ["trigger_uuid", "batch_id"], "left_semi").select(
        *fu.PROPOSAL_COLUMNS)


def stream_follow_ups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_follow_ups(spark, sf_dir, new_run_dir(spark, "followups_stream"))
