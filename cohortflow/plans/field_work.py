"""Lists for field staff: visits still to make, children due for measuring, and people who changed centre."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import params
from cohortflow.functions.dates import month_start, ntz_literal
from cohortflow.functions.predicates import completed, flag, live
from cohortflow.functions.text import full_name
from cohortflow.plans import followups
from cohortflow.plans.report import child_enrolments, geography, household_centres
from cohortflow.session import new_run_dir, stored
from cohortflow.sources.tables import Tables

CENTRE = ["project_block", "sector", "awc"]
AGE_LIMIT_MONTHS = 60
# Files that one centre's rows are written to at most, so that the rows without a centre fit too.
FILES_PER_CENTRE = 8


# --------------------------------------------------------------------------- visits to make

def open_visits(encounters: DataFrame) -> DataFrame:
    """Stored visits with a due time that were neither made nor cancelled."""
    found = encounters.filter(live() & F.col("earliest_visit_date_time").isNotNull()
                              & ~completed() & F.col("cancel_date_time").isNull()).dropDuplicates(["id"])
    return found.select("program_enrolment_id", "encounter_type", F.lit("stored").alias("source"),
                        F.col("uuid").alias("source_uuid"),
                        F.col("earliest_visit_date_time").alias("earliest_date"),
                        F.col("max_visit_date_time").alias("max_date"))


def field_visit_plan(t: Tables, previous: dt.datetime, new: dt.datetime, as_of: dt.date) -> DataFrame:
    """Every visit still to make for live enrolments that have not ended, one for each slot.

    Open stored visits and unfulfilled proposals that claim the same slot of an enrolment are one visit:
    the stored one if there is any, then the earliest due, then the one with the smallest uuid.
    """
    enrolments = t.program_enrolment.filter(live() & F.col("program_exit_date_time").isNull()).select(
        F.col("id").alias("program_enrolment_id"), F.col("uuid").alias("enrolment_uuid"), "individual_id")
    proposed = stored(followups.sink_dedup(followups.all_proposals(t, previous, new, as_of), t.program_encounter),
                      "plan_proposals")
    waiting = followups.proposal_fulfilment(proposed, t.program_encounter, t.program_enrolment).filter(~F.col("fulfilled"))
    waiting = waiting.join(enrolments, "enrolment_uuid").select(
        "program_enrolment_id", "encounter_type", F.lit("proposed").alias("source"),
        F.col("trigger_uuid").alias("source_uuid"), "earliest_date", "max_date")
    candidates = open_visits(t.program_encounter).unionByName(waiting)
    first = F.min(F.struct((F.col("source") != "stored").alias("later"), "earliest_date", "source_uuid",
                           "max_date", "source")).alias("v")
    chosen = candidates.groupBy("program_enrolment_id", "encounter_type",
                                followups.proposal_slot().alias("slot")).agg(first)
    people = t.individual.select(F.col("id").alias("individual_id"),
                                 full_name(F.col("first_name"), F.col("last_name")).alias("person_name"))
    places = geography(t).select(F.col("beneficiary_id").alias("individual_id"), "village_hamlet", "awc")
    visit = F.col("v")
    return (chosen.join(enrolments, "program_enrolment_id").join(people, "individual_id", "left")
            .join(places, "individual_id", "left").select(
        "program_enrolment_id", "encounter_type", "slot", visit["source"].alias("source"),
        visit["source_uuid"].alias("source_uuid"), visit["earliest_date"].alias("earliest_date"),
        visit["max_date"].alias("max_date"),
        flag(visit["max_date"] < ntz_literal(dt.datetime.combine(as_of, dt.time()))).alias("overdue"),
        "individual_id", "person_name", "village_hamlet", "awc"))


def write_by_centre(plan: DataFrame, path: str) -> None:
    """Write the plan in one folder for each centre, named in the partition column ``centre``."""
    (plan.withColumn("centre", F.col("awc"))
     .repartition("centre", F.pmod(F.hash("individual_id"), F.lit(FILES_PER_CENTRE)))
     .write.partitionBy("centre").parquet(path))


def centre_plan(spark: SparkSession, path: str, awc: str) -> DataFrame:
    """One centre's visits, from its own files."""
    return spark.read.parquet(path).filter(F.col("centre").cast("string") == awc).drop("centre")


# --------------------------------------------------------------------------- measuring coverage

def growth_coverage_monthly(t: Tables, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Children under five due for measuring and those measured, per month and present centre.

    A child is due in every month that its time under five and an enrolment in the programme both touch.
    Each enrolment becomes a run of months, at most as many as are asked for.
    """
    people = t.individual.filter(live() & F.col("date_of_birth").isNotNull()).select(
        F.col("id").alias("individual_id"), "date_of_birth")
    enrolments = child_enrolments(t.program_enrolment).filter(live() & F.col("enrolment_date_time").isNotNull())
    fifth_birthday = F.add_months("date_of_birth", AGE_LIMIT_MONTHS)
    begin = F.greatest(month_start(F.col("date_of_birth")), month_start(F.col("enrolment_date_time")),
                       F.lit(first_month))
    end = F.least(month_start(F.date_sub(fifth_birthday, 1)), month_start(F.col("program_exit_date_time")),
                  F.lit(last_month))                       # a null exit is no limit
    due = (enrolments.join(people, "individual_id").select("individual_id", begin.alias("a"), end.alias("b"))
           .filter("a <= b").select("individual_id", F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
           .distinct())
    measured = t.child_growth_monitoring.filter(live() & completed()).select(
        "individual_id", month_start(F.col("encounter_date_time")).alias("month"), F.lit(1).alias("measured")).distinct()
    centres = household_centres(t.group_subject, t.household, t.address).select(
        F.col("person").alias("individual_id"), *CENTRE)
    rows = due.join(measured, ["individual_id", "month"], "left").join(centres, "individual_id", "left")
    return rows.groupBy("month", *CENTRE).agg(
        F.count("*").alias("children_due"), F.count("measured").alias("children_measured")).withColumn(
        "coverage", F.col("children_measured") / F.col("children_due"))


# --------------------------------------------------------------------------- changes of centre

def state_at(history: DataFrame, entity: str, cutoff: dt.datetime) -> DataFrame:
    """The newest version of each ``entity`` at ``cutoff`` (ties: the highest id), voided ones included."""
    others = [c for c in history.columns if c not in (entity, "id", "last_modified_date_time")]
    newest = history.filter(F.col("last_modified_date_time") <= ntz_literal(cutoff)).groupBy(entity).agg(
        F.max(F.struct("last_modified_date_time", F.col("id").alias("version"), *others)).alias("r"))
    return newest.select(F.col(entity).alias("id"), *[F.col("r")[c].alias(c) for c in others])


def household_centre_changes(t: Tables, previous: dt.datetime, new: dt.datetime) -> DataFrame:
    """People whose child-care centre differs between two cutoffs, by the stored versions of households
    and memberships. Gaining or losing a centre counts; a change that was undone in between does not."""
    def centres(cutoff: dt.datetime, prefix: str) -> DataFrame:
        found = household_centres(state_at(t.group_subject_history, "membership_id", cutoff),
                                  state_at(t.household_history, "household_id", cutoff), t.address)
        return found.select(F.col("person").alias("individual_id"), *[F.col(c).alias(prefix + c) for c in CENTRE])

    def same(column: str) -> Column:
        return F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))

    both = centres(previous, "old_").join(centres(new, "new_"), "individual_id", "full_outer")
    changed = both.filter(~(same(CENTRE[0]) & same(CENTRE[1]) & same(CENTRE[2])))
    people = t.individual.select(F.col("id").alias("individual_id"))
    return changed.join(people, "individual_id", "left_semi")


# --------------------------------------------------------------------------- jobs (spark, dir)

P, N, AS_OF = params.DEFAULT_PREVIOUS, params.DEFAULT_NEW, params.DEFAULT_AS_OF


def field_visit_plan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The plan with the default window, written by centre and read back."""
    path = f"{new_run_dir(spark, 'field_visit_plan')}/plan"
    write_by_centre(field_visit_plan(Tables(spark, sf_dir), P, N, AS_OF), path)
    return spark.read.parquet(path).drop("centre")


def growth_coverage_monthly_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coverage in the months of the default window."""
    last = (N - dt.timedelta(days=1)).date().replace(day=1)
    return growth_coverage_monthly(Tables(spark, sf_dir), P.date(), last)


def household_centre_changes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return household_centre_changes(Tables(spark, sf_dir), P, N)
