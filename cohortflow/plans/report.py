"""The per-child growth report: its components, full builds and incremental refreshes.

The report has one row per child with identity, geography, latest measurement, six nutrition
flags, last SAM and MAM dates, rehabilitation-centre admission and a relapse flag.

Two modes exist:

* **stable** (``growth_report``, ``refresh_report``): one row per live child with a live, dated
  child enrolment, computed from that child's full history. A refresh for a change window
  recomputes only the children touched by the window and equals a full build at the new
  cutoff, however time is cut into windows.
* **literal** (``literal_run`` and the ``*_literal`` jobs): the step-by-step insert-then-update
  procedure, each seeing only rows changed in its window, with their duplicate rows, blanking and
  window-limited facts.

Every component is a DataFrame keyed by person id. Visit facts are first aggregated per
enrolment (partial aggregation, so a very long-followed child does not create one oversized
task), then joined to the enrolment-sized table and aggregated per person.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow import params
from cohortflow.functions.dates import month_start
from cohortflow.functions.predicates import changed, changed_any, completed, live, yes_no
from cohortflow.functions.text import full_name
from cohortflow.operators.updates import append, empty_frame, update_from
from cohortflow.session import new_run_dir, stored
from cohortflow.sources import snapshots
from cohortflow.sources.schemas import (
    FLAG_COLUMNS,
    GEOGRAPHY_COLUMNS,
    IDENTITY_COLUMNS,
    MEASUREMENT_COLUMNS,
    REPORT_NAMES,
    REPORT_SCHEMA,
    STATUS_DATE_COLUMNS,
)
from cohortflow.sources.tables import Tables

CHILD = "Child"
SAM = "SAM"
MAM = "MAM"
ADMITTED = "Admitted"

# Exact status labels behind the six report flags: (flag, source column, matching value).
NUTRITION_FLAG_RULES = [
    ("severely_underweight", "weight_for_age_status", "Severely Underweight"),
    ("moderately_underweight", "weight_for_age_status", "Moderately Underweight"),
    ("sam", "weight_for_height_status", "SAM"),
    ("mam", "weight_for_height_status", "MAM"),
    ("moderately_stunted", "height_for_age_status", "Stunted"),
    ("severely_stunted", "height_for_age_status", "Severely Stunted"),
]

# Visit columns copied into the report's measurement columns (report name -> visit column).
MEASUREMENT_SOURCE = {
    "growth_falter_status": "growth_faltering",
    "height": "height",
    "weight": "weight",
    "to_be_monitored_by_qrt": "to_be_monitored_by_qrt",
    "going_to_ppk": "going_to_ppk",
    "going_to_creche": "going_to_creche",
    "exclusively_breastfed": "exclusively_breastfed",
    "currently_breastfed": "currently_breastfed",
    "days_attended_awc_last_month": "days_attended_awc_last_month",
    "receiving_egg_from_awc": "receiving_egg_from_awc",
    "receiving_thr_from_awc": "receiving_thr_from_awc",
    "attended_vhnd_last_month": "attended_vhnd_last_month",
    "treatment_advice": "treatment_advice",
    "enrolled_in_cmam": "enrolled_in_cmam",
    "availing_athr_under_cmam": "availing_athr_under_cmam",
    "received_additional_thr_mspy": "received_additional_thr_mspy",
}
FACT_COLUMNS = [c for c in REPORT_NAMES if c not in GEOGRAPHY_COLUMNS]
STATUS_SOURCE = ["weight_for_age_status", "weight_for_height_status", "height_for_age_status"]


# --------------------------------------------------------------------------- shared pieces

def child_enrolments(program_enrolment: DataFrame) -> DataFrame:
    return program_enrolment.filter(F.col("program") == F.lit(CHILD))


def identity_columns(ind: DataFrame) -> list[Column]:
    return [
        ind["id"].alias("beneficiary_id"),
        full_name(ind["first_name"], ind["last_name"]).alias("child_name"),
        ind["date_of_birth"].alias("date_of_birth"),
        ind["father_husband_name"].alias("father_name"),
        ind["mother_name"].alias("mother_name"),
    ]


def relapse_boundary(as_of: dt.date, months: int) -> Column:
    """First day of ``as_of``'s month minus ``months`` months, as a midnight timestamp."""
    return F.add_months(month_start(F.lit(as_of)), -months).cast("timestamp_ntz")


def nutrition_flag_columns(prefix: str = "") -> list[Column]:
    """The six Yes/No flags from the three classified statuses (exact, case-sensitive)."""
    return [yes_no(F.col(f"{prefix}{src}") == F.lit(value)).alias(flag)
            for flag, src, value in NUTRITION_FLAG_RULES]


def _measurement_struct_fields() -> list[Column]:
    fields = [F.col("encounter_date_time").alias("ts"), F.col("id").alias("id")]
    fields += [F.col(src).alias(src) for src in dict.fromkeys(MEASUREMENT_SOURCE.values())]
    fields += [F.col(c).alias(c) for c in STATUS_SOURCE]
    return fields


def _measurement_from(struct_col: str) -> dict[str, Column]:
    """Report measurement and flag columns read from a chosen-visit struct (null: no visit)."""
    s = F.col(struct_col)
    cols = {"date_of_measurement": F.to_date(s["ts"])}
    cols.update({dst: s[src] for dst, src in MEASUREMENT_SOURCE.items()})
    cols.update({flag: yes_no(s[src] == F.lit(value))
                 for flag, src, value in NUTRITION_FLAG_RULES})
    return cols


# --------------------------------------------------------------------------- literal components

def child_roster(individual: DataFrame, program_enrolment: DataFrame,
                 previous: dt.datetime | None, new: dt.datetime | None) -> DataFrame:
    """Children to insert for a window: one row per (changed person, live dated child enrolment).

    A person counts as changed when created or modified in the window; voided persons are
    included and a person with two such enrolments gives two identical rows.
    """
    enr = child_enrolments(program_enrolment).filter(
        live() & F.col("enrolment_date_time").isNotNull()).select("individual_id")
    ind = individual.filter(
        changed_any(["created_date_time", "last_modified_date_time"], previous, new))
    return ind.join(enr, ind["id"] == enr["individual_id"], "inner").select(*identity_columns(ind))


def last_status_dates(individual: DataFrame, program_enrolment: DataFrame, cgm: DataFrame,
                      previous: dt.datetime | None, new: dt.datetime | None) -> DataFrame:
    """Per person, the date of the latest SAM and MAM visit changed in the window (or null)."""
    visits = cgm.filter(live() & completed() & changed("last_modified_date_time", previous, new))
    per_enrolment = visits.groupBy("program_enrolment_id").agg(
        F.max(F.when(F.col("weight_for_height_status") == SAM, F.col("encounter_date_time")))
        .alias("last_sam"),
        F.max(F.when(F.col("weight_for_height_status") == MAM, F.col("encounter_date_time")))
        .alias("last_mam"),
    )
    enr = child_enrolments(program_enrolment).filter(live()).select(
        F.col("id").alias("program_enrolment_id"), "individual_id")
    per_person = enr.join(per_enrolment, "program_enrolment_id", "inner").groupBy(
        "individual_id").agg(F.max("last_sam").alias("last_sam"),
                             F.max("last_mam").alias("last_mam"))
    people = individual.select(F.col("id").alias("beneficiary_id"))
    return people.join(per_person, people["beneficiary_id"] == per_person["individual_id"],
                       "left").select(
        "beneficiary_id",
        F.to_date("last_sam").alias("date_of_last_sam"),
        F.to_date("last_mam").alias("date_of_last_mam"),
    )


def admission_flag(admissions: DataFrame, previous: dt.datetime | None,
                   new: dt.datetime | None, label: str = ADMITTED) -> DataFrame:
    """Per person with a live admission record changed in the window: '1' if any says admitted."""
    rows = admissions.filter(live() & changed("last_modified_date_time", previous, new))
    return rows.groupBy(F.col("individual_id").alias("beneficiary_id")).agg(
        F.max(F.when(F.col("admission_status") == F.lit(label), 1).otherwise(0))
        .cast("string").alias("admitted_to_nrc_before"))


def relapse_flag(individual: DataFrame, program_enrolment: DataFrame, cgm: DataFrame,
                 previous: dt.datetime | None, new: dt.datetime | None, as_of: dt.date,
                 months: int = params.DEFAULT_RELAPSE_MONTHS) -> DataFrame:
    """Per person with a child enrolment: 'Yes' when an old changed SAM visit has no recent one.

    For a changed, live, completed SAM visit V of enrolment E: E has a changed SAM visit of
    V's individual before the boundary and none on or after it (voided visits count in both
    tests). Both tests depend only on (V.individual_id, E), so one aggregation per pair
    replaces the two correlated subqueries.
    """
    b = relapse_boundary(as_of, months)
    sam = cgm.filter((F.col("weight_for_height_status") == SAM)
                     & changed("last_modified_date_time", previous, new))
    pairs = sam.groupBy("individual_id", "program_enrolment_id").agg(
        F.max(F.coalesce(live() & completed(), F.lit(False))).alias("has_trigger"),
        F.max(F.coalesce(F.col("encounter_date_time") < b, F.lit(False))).alias("before"),
        F.max(F.coalesce(F.col("encounter_date_time") >= b, F.lit(False))).alias("after"),
    ).filter(F.col("has_trigger") & F.col("before") & ~F.col("after"))
    enr = child_enrolments(program_enrolment).select(
        F.col("id").alias("program_enrolment_id"), F.col("individual_id").alias("person"))
    relapsed = pairs.select("program_enrolment_id").distinct().join(
        enr, "program_enrolment_id", "inner").select("person").distinct()
    people = individual.select(F.col("id").alias("beneficiary_id")).join(
        enr.select(F.col("person").alias("beneficiary_id")).distinct(), "beneficiary_id",
        "left_semi")
    return people.join(relapsed, people["beneficiary_id"] == relapsed["person"], "left").select(
        "beneficiary_id",
        F.when(F.col("person").isNotNull(), F.lit("Yes")).otherwise(F.lit("No")).alias("relapse"))


def latest_measurement(individual: DataFrame, program_enrolment: DataFrame, cgm: DataFrame,
                       previous: dt.datetime | None, new: dt.datetime | None,
                       with_flags: bool = False) -> DataFrame:
    """Per live person with a dated child enrolment, the latest visit changed in the window.

    Every enrolment without such a visit contributes an empty candidate that ranks above
    every visit (descending order with nulls first), so it blanks the person's columns.
    Ties on the visit time go to the highest visit id.
    """
    visits = cgm.filter(live() & completed() & changed("last_modified_date_time", previous, new))
    per_enrolment = visits.groupBy("program_enrolment_id").agg(
        F.max(F.struct(*_measurement_struct_fields())).alias("cand"))
    people = individual.filter(live()).select(F.col("id").alias("person"))
    enr = child_enrolments(program_enrolment).filter(F.col("enrolment_date_time").isNotNull()) \
        .select(F.col("id").alias("program_enrolment_id"), F.col("individual_id").alias("person"))
    enr = enr.join(people, "person", "left_semi")
    per_person = enr.join(per_enrolment, "program_enrolment_id", "left").groupBy("person").agg(
        F.max(F.col("cand").isNull()).alias("has_empty"), F.max("cand").alias("best"))
    chosen = per_person.select(
        F.col("person").alias("beneficiary_id"),
        F.when(~F.col("has_empty"), F.col("best")).alias("visit"))
    measured = _measurement_from("visit")
    keep = MEASUREMENT_COLUMNS + (FLAG_COLUMNS if with_flags else [])
    return chosen.select(F.col("beneficiary_id"), F.col("visit")["id"].alias("visit_id"),
                         *[measured[c].alias(c) for c in keep])


def nutrition_flags(cgm: DataFrame) -> DataFrame:
    """Six Yes/No flags per growth visit from its three classified statuses."""
    return cgm.select("id", *nutrition_flag_columns())


def referral_flag(cgm: DataFrame, label: str = "Referred to CHC") -> DataFrame:
    """Per growth visit, 'Yes' when the treatment advice refers the child to the CHC."""
    return cgm.select("id", yes_no(F.col("treatment_advice") == F.lit(label))
                      .alias("referred_to_chc"))


def village_enrichment(individual: DataFrame, address: DataFrame) -> DataFrame:
    """Block, GP and village of every person from their live home address (type not checked)."""
    addr = (address.filter(live()).select(
        F.col("id").alias("address_id"), "block", "gp", "village_hamlet"))
    ind = individual.select(F.col("id").alias("beneficiary_id"), "address_id")
    return ind.join(addr, "address_id", "left").select(
        "beneficiary_id", "block", "gp", "village_hamlet")


def household_centres(group_subject: DataFrame, household: DataFrame, address: DataFrame) -> DataFrame:
    """Household id and centre of every member (``person``) of a live household; the lowest id wins.

    Goes person -> live membership -> live household -> live centre address whose uuid equals
    the household's AWC field exactly.
    """
    members = group_subject.filter(live()).select(
        F.col("member_subject_id").alias("person"), F.col("group_subject_id").alias("hh_id"))
    hh = household.filter(live()).select(F.col("id").alias("hh_id"), "awc_name")
    centre = (address.filter(live()).select(
        F.col("uuid").alias("awc_name"), "project_block", "sector", "awc"))
    cand = members.join(hh, "hh_id", "inner").join(centre, "awc_name", "left")
    return cand.groupBy("person").agg(
        F.min(F.struct("hh_id", "project_block", "sector", "awc")).alias("c")).select("person", "c.*")


def household_centre_enrichment(individual: DataFrame, group_subject: DataFrame,
                                household: DataFrame, address: DataFrame) -> DataFrame:
    """Household id and centre (project, sector, AWC) of every person; lowest live household wins."""
    ind = individual.select(F.col("id").alias("beneficiary_id"))
    centres = household_centres(group_subject, household, address)
    return ind.join(centres, ind["beneficiary_id"] == centres["person"], "left").drop("person")


def geography(t: Tables) -> DataFrame:
    """Village and centre columns of every person."""
    village = village_enrichment(t.individual, t.address)
    centres = household_centres(t.group_subject, t.household, t.address)
    return village.join(centres, village["beneficiary_id"] == centres["person"], "left").drop("person")


def identity_refresh(individual: DataFrame, program_enrolment: DataFrame,
                     previous: dt.datetime | None, new: dt.datetime | None) -> DataFrame:
    """New identity values for live persons modified in the window with a dated child enrolment."""
    enr = child_enrolments(program_enrolment).filter(
        F.col("enrolment_date_time").isNotNull()).select(F.col("individual_id").alias("id"))
    ind = individual.filter(live() & changed("last_modified_date_time", previous, new))
    return ind.join(enr, "id", "left_semi").select(*identity_columns(ind))


def latest_visit_status_dates(individual: DataFrame, program_enrolment: DataFrame,
                              cgm: DataFrame, previous: dt.datetime | None,
                              new: dt.datetime | None) -> DataFrame:
    """Per live child enrolment, SAM / MAM date only when its latest changed visit has it."""
    enr = child_enrolments(program_enrolment).filter(live()).select(
        F.col("id").alias("program_enrolment_id"), F.col("individual_id").alias("beneficiary_id"))
    enr = enr.join(individual.select(F.col("id").alias("beneficiary_id")), "beneficiary_id",
                   "left_semi")
    visits = cgm.filter(live() & completed() & changed("last_modified_date_time", previous, new))
    latest = visits.groupBy("program_enrolment_id").agg(F.max(F.struct(
        F.col("encounter_date_time").alias("ts"), F.col("id").alias("id"),
        F.col("weight_for_height_status").alias("status"))).alias("v"))
    return enr.join(latest, "program_enrolment_id", "inner").select(
        "beneficiary_id", "program_enrolment_id",
        F.when(F.col("v")["status"] == SAM, F.to_date(F.col("v")["ts"])).alias("date_of_last_sam"),
        F.when(F.col("v")["status"] == MAM, F.to_date(F.col("v")["ts"])).alias("date_of_last_mam"))


def admission_after_response(program_enrolment: DataFrame, cgm: DataFrame,
                             program_encounter: DataFrame, admissions: DataFrame,
                             previous: dt.datetime | None, new: dt.datetime | None,
                             label: str = ADMITTED,
                             response_type: str = "QRT Child") -> DataFrame:
    """Admission reached through a completed response-team visit, where either record changed.

    Voiding is ignored. Response visits and admissions are joined on the person, so another
    child's records never count; their order in time is not tested.
    """
    in_window = changed("last_modified_date_time", previous, new)
    visited = cgm.filter(completed()).select(F.col("program_enrolment_id").alias("id")).distinct()
    with_visit = child_enrolments(program_enrolment).join(visited, "id", "left_semi") \
        .select(F.col("individual_id").alias("person")).distinct()
    responses = program_encounter.filter(
        (F.col("encounter_type") == F.lit(response_type)) & completed()).groupBy(
        F.col("individual_id").alias("person")).agg(
        F.max(F.coalesce(in_window, F.lit(False))).alias("q_changed"))
    adm = admissions.groupBy(F.col("individual_id").alias("person")).agg(
        F.max(F.coalesce(in_window, F.lit(False))).alias("a_changed"),
        F.max(F.coalesce(F.col("admission_status") == F.lit(label), F.lit(False)))
        .alias("a_label"),
        F.max(F.coalesce((F.col("admission_status") == F.lit(label)) & in_window, F.lit(False)))
        .alias("a_label_changed"))
    j = with_visit.join(responses, "person", "inner").join(adm, "person", "left")
    a_changed = F.coalesce(F.col("a_changed"), F.lit(False))
    j = j.filter(F.col("q_changed") | a_changed)
    admitted = (F.coalesce(F.col("a_label"), F.lit(False)) & F.col("q_changed")) | F.coalesce(
        F.col("a_label_changed"), F.lit(False))
    return j.select(F.col("person").alias("beneficiary_id"),
                    F.when(admitted, F.lit("Yes")).otherwise(F.lit("No")).alias("admitted"))


def mother_lookup(individual: DataFrame, relationship: DataFrame,
                  relationship_type: DataFrame,
                  mother_types: tuple[str, ...] = ("Mother-Son", "Mother-Daughter")) -> DataFrame:
    """Each child's live mother through a live mother-to-child link; lowest mother id wins."""
    types = (relationship_type.filter(F.col("name").isin(list(mother_types)))
                              .select(F.col("id").alias("relationship_type_id")).distinct())
    mothers = individual.filter(live()).select(
        F.col("id").alias("mother_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("mother_name"))
    links = relationship.filter(live()).join(types, "relationship_type_id", "left_semi").select(
        F.col("individual_b_id").alias("child_id"), F.col("individual_a_id").alias("mother_id"))
    links = links.join(mothers.select("mother_id"), "mother_id", "left_semi")
    first = links.groupBy("child_id").agg(F.min("mother_id").alias("mother_id"))
    return first.join(mothers, "mother_id", "inner").select("child_id", "mother_id", "mother_name")


# --------------------------------------------------------------------------- stable build

def growth_report(t: Tables, as_of: dt.date,
                  months: int = params.DEFAULT_RELAPSE_MONTHS) -> DataFrame:
    """The stable report: one row per live child with a live, dated child enrolment.

    All facts come from the child's full history at the sources' cutoff.
    """
    return with_geography(child_facts(t, as_of, months), t)


def with_geography(facts: DataFrame, t: Tables) -> DataFrame:
    """The report: the facts of each child with their village and centre as they stand."""
    report = facts.join(geography(t), "beneficiary_id", "left")
    return report.select(*[F.col(c).cast(REPORT_SCHEMA[c].dataType).alias(c) for c in REPORT_NAMES])


def child_facts(t: Tables, as_of: dt.date, months: int = params.DEFAULT_RELAPSE_MONTHS,
                persons: DataFrame | None = None) -> DataFrame:
    """All report columns but geography, one row per child.

    ``persons`` (a one-column frame of person ids named ``beneficiary_id``) limits the build to those
    children, which is how a refresh recomputes only what changed.
    """
    ind = t.individual
    enr = child_enrolments(t.program_enrolment).filter(
        live() & F.col("enrolment_date_time").isNotNull()).select(
        F.col("id").alias("program_enrolment_id"), F.col("individual_id").alias("person"))
    people = ind.filter(live())
    if persons is not None:
        enr = enr.join(persons.withColumnRenamed("beneficiary_id", "person"), "person", "left_semi")
        people = people.join(persons.withColumnRenamed("beneficiary_id", "id"), "id", "left_semi")

    b = relapse_boundary(as_of, months)
    visits = t.child_growth_monitoring.filter(live() & completed())
    if persons is not None:
        visits = visits.join(enr.select("program_enrolment_id"), "program_enrolment_id",
                             "left_semi")
    sam = F.col("weight_for_height_status") == SAM
    per_enrolment = visits.groupBy("program_enrolment_id").agg(
        F.max(F.struct(*_measurement_struct_fields())).alias("latest"),
        F.max(F.when(sam, F.col("encounter_date_time"))).alias("last_sam"),
        F.max(F.when(F.col("weight_for_height_status") == MAM, F.col("encounter_date_time")))
        .alias("last_mam"),
        F.max(F.coalesce(sam & (F.col("encounter_date_time") < b), F.lit(False))).alias("before"),
        F.max(F.coalesce(sam & (F.col("encounter_date_time") >= b), F.lit(False))).alias("after"),
    )
    per_person = enr.join(per_enrolment, "program_enrolment_id", "left").groupBy("person").agg(
        F.max("latest").alias("latest"), F.max("last_sam").alias("last_sam"),
        F.max("last_mam").alias("last_mam"),
        F.max(F.col("before") & ~F.col("after")).alias("relapsed"))

    adm = t.child_nrc_admission.filter(live()).groupBy(F.col("individual_id").alias("person")).agg(
        F.max(F.when(F.col("admission_status") == ADMITTED, 1).otherwise(0)).cast("string")
        .alias("admitted_to_nrc_before"))
    # Each child with an enrolment has a row in ``per_person``, measured or not.
    roster = people.select(*identity_columns(people))
    j = (roster.join(per_person, roster["beneficiary_id"] == per_person["person"], "inner").drop("person")
         .join(adm, roster["beneficiary_id"] == adm["person"], "left").drop("person"))
    cols = {
        "nutritional_status": F.lit(None).cast("string"),
        "relapse": F.when(F.coalesce(F.col("relapsed"), F.lit(False)), F.lit("Yes"))
        .otherwise(F.lit("No")),
        "date_of_last_sam": F.to_date("last_sam"),
        "date_of_last_mam": F.to_date("last_mam"),
    }
    cols.update(_measurement_from("latest"))
    return j.select(*[(cols[c] if c in cols else F.col(c)).cast(REPORT_SCHEMA[c].dataType).alias(c)
                      for c in FACT_COLUMNS])


# --------------------------------------------------------------------------- literal runs

def literal_run(report: DataFrame, t: Tables, previous: dt.datetime | None,
                new: dt.datetime | None, as_of: dt.date,
                months: int = params.DEFAULT_RELAPSE_MONTHS) -> DataFrame:
    """One run of the insert-and-update steps for the window (previous, new].

    Appends the window's roster, then overwrites each component's columns in every row whose
    person has a component row, even with null. The updates write disjoint columns and read
    only the key, so their order does not matter; only "insert first" does.
    """
    ind, pe, cgm = t.individual, t.program_enrolment, t.child_growth_monitoring
    report = append(report, child_roster(ind, pe, previous, new))
    report = update_from(report, last_status_dates(ind, pe, cgm, previous, new),
                         "beneficiary_id", STATUS_DATE_COLUMNS)
    report = update_from(report, admission_flag(t.child_nrc_admission, previous, new),
                         "beneficiary_id", ["admitted_to_nrc_before"])
    report = update_from(report, relapse_flag(ind, pe, cgm, previous, new, as_of, months),
                         "beneficiary_id", ["relapse"])
    report = update_from(report, latest_measurement(ind, pe, cgm, previous, new, with_flags=True),
                         "beneficiary_id", MEASUREMENT_COLUMNS + FLAG_COLUMNS)
    report = update_from(report, geography(t), "beneficiary_id", GEOGRAPHY_COLUMNS)
    report = update_from(report, identity_refresh(ind, pe, previous, new),
                         "beneficiary_id", IDENTITY_COLUMNS)
    return report


def empty_report(spark: SparkSession) -> DataFrame:
    """The empty, typed 40-column report."""
    return empty_frame(spark, REPORT_SCHEMA)


def growth_report_literal(t: Tables, as_of: dt.date) -> DataFrame:
    """First literal run on an empty report with a window covering all time."""
    return literal_run(empty_report(t.spark), t, None, None, as_of)


# --------------------------------------------------------------------------- refresh

def changed_children(t: Tables, previous: dt.datetime | None,
                     new: dt.datetime | None) -> DataFrame:
    """Person ids whose report rows a window touches, with the sources that named them.

    Changes in people (created or modified), child enrolments, growth visits (their own person
    and their enrolment's person) and admission records count, voided rows included.
    """
    labels = F.array(*[F.lit(x) for x in ["individual", "enrolment", "visit", "admission"]])
    agg = named_children(t, previous, new).groupBy("individual_id").agg(F.collect_set("src").alias("srcs"))
    return agg.select(
        "individual_id",
        F.transform(F.array_sort("srcs"), lambda i: labels[i]).alias("sources"))


def named_children(t: Tables, previous: dt.datetime | None, new: dt.datetime | None,
                   enrolment_lookup: DataFrame | None = None) -> DataFrame:
    """Person ids named by changed rows, once for each, with the number of their source.

    ``enrolment_lookup`` (default: the enrolments of ``t``) resolves a changed visit's
    enrolment to its person.
    """
    in_window = changed("last_modified_date_time", previous, new)
    pe = t.program_enrolment
    people = t.individual.filter(
        changed_any(["created_date_time", "last_modified_date_time"], previous, new)
    ).select(F.col("id").alias("individual_id"), F.lit(0).alias("src"))
    enrol = child_enrolments(pe).filter(in_window).select("individual_id", F.lit(1).alias("src"))
    visits = t.child_growth_monitoring.filter(in_window).select("individual_id", "program_enrolment_id")
    visit_people = visits.select("individual_id", F.lit(2).alias("src"))
    lookup = pe if enrolment_lookup is None else enrolment_lookup
    enr_people = visits.select(F.col("program_enrolment_id").alias("id")).distinct().join(
        lookup.select("id", "individual_id"), "id", "inner").select(
        "individual_id", F.lit(2).alias("src"))
    adm = t.child_nrc_admission.filter(in_window).select("individual_id", F.lit(3).alias("src"))
    return people.unionByName(enrol).unionByName(visit_people).unionByName(enr_people) \
        .unionByName(adm).filter(F.col("individual_id").isNotNull())


def refresh_report(old: DataFrame, t: Tables, previous: dt.datetime, new: dt.datetime,
                   as_of: dt.date, old_as_of: dt.date | None = None,
                   months: int = params.DEFAULT_RELAPSE_MONTHS) -> DataFrame:
    """The stable report at ``new`` from the stored report at ``previous``.

    Children touched by the window are found once, and their ids stored for the steps that need them.
    """
    touched = stored(named_children(t, previous, new).select(
        F.col("individual_id").alias("beneficiary_id")).distinct(), "changed_children")
    return renewed_report(old, t.at(new), touched, as_of, old_as_of, months)


def renewed_report(old: DataFrame, t: Tables, touched: DataFrame, as_of: dt.date,
                   old_as_of: dt.date | None, months: int = params.DEFAULT_RELAPSE_MONTHS) -> DataFrame:
    """``old`` with the children in ``touched`` recomputed from their full history in ``t``.

    Geography is renewed for everyone (an address or household concerns people who did not change),
    and the relapse flag for everyone when ``as_of`` moved to another month.
    """
    kept = old.select(*FACT_COLUMNS).join(touched, "beneficiary_id", "left_anti")
    if month_start_of(old_as_of) != month_start_of(as_of):
        relapse = child_facts(t, as_of, months).select("beneficiary_id", "relapse")
        kept = update_from(kept, relapse, "beneficiary_id", ["relapse"])
    fresh = child_facts(t, as_of, months, persons=touched)
    return with_geography(kept.select(*FACT_COLUMNS).unionByName(fresh), t)


def month_start_of(day: dt.date | None) -> dt.date | None:
    return day and day.replace(day=1)


def refresh_stored_report(spark: SparkSession, t: Tables, root: str, new: dt.datetime,
                          as_of: dt.date) -> str:
    """Advance the report stored under ``root`` to cutoff ``new`` and return its folder.

    With no stored version the report is built in full. Otherwise the newest version is read,
    refreshed for (its cutoff, new] and written as the next version; the log row that
    advances the stored cutoff is appended only after the folder is complete.
    """
    entry = snapshots.latest_entry(spark, root)
    if entry is None:
        report = growth_report(t.at(new), as_of)
        return snapshots.write_snapshot(report, root, 1, new, as_of)
    if entry["cutoff"] is not None and entry["cutoff"] >= new:
        if month_start_of(entry["as_of"]) == month_start_of(as_of):
            return entry["path"]
        new = entry["cutoff"]       # no new rows, but relapse depends on the month of ``as_of``
    old = snapshots.read_snapshot(spark, entry["path"])
    report = refresh_report(old, t, entry["cutoff"], new, as_of, entry["as_of"])
    return snapshots.write_snapshot(report, root, entry["version"] + 1, new, as_of)


def snapshot_diff(a: DataFrame, b: DataFrame, key: str = "beneficiary_id") -> DataFrame:
    """Per key whose rows differ: 'added', 'removed' or 'changed' with the changed columns."""
    cols = [c for c in a.columns if c != key]
    x = a.select(key, F.struct(*cols).alias("a"))
    y = b.select(key, F.struct(*cols).alias("b"))
    j = x.join(y, key, "full_outer")
    diff = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in cols])))
    change = (F.when(F.col("a").isNull(), F.lit("added"))
              .when(F.col("b").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    out = j.select(key, change.alias("change"),
                   F.when(F.col("a").isNull() | F.col("b").isNull(),
                          F.array().cast("array<string>")).otherwise(diff).alias("changed_columns"))
    return out.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def report_history(t: Tables, root: str, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """Per child, each state of its report row, from the snapshots stored under ``root``.

    The stored report is first advanced to every one of the ascending ``cutoffs``, each with its own
    date as reference date; those it has already passed cost nothing, so a stopped run goes on where
    it stood. A state holds from the cutoff ``valid_from`` until ``valid_to``, which is null for the
    current one; ``changed_columns`` tells what differs from the state before. A snapshot in which a
    child's row is the same starts no new state.
    """
    newest = snapshots.latest_entry(t.spark, root)
    for cutoff in cutoffs if newest is None else [c for c in cutoffs if c > newest["cutoff"]]:
        refresh_stored_report(t.spark, t, root, cutoff, cutoff.date())
    rows = snapshots.read_versions(t.spark, root)
    values = [c for c in rows.columns if c not in ("beneficiary_id", "cutoff")]
    in_order = Window.partitionBy("beneficiary_id").orderBy("cutoff")
    before = F.col("before")
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in values])))
    return (rows.withColumn("before", F.lag(F.struct(*values)).over(in_order))
            .withColumn("changed_columns", F.when(before.isNull(), F.array().cast("array<string>"))
                        .otherwise(changed))
            .filter(before.isNull() | (F.size("changed_columns") > 0))
            .select("beneficiary_id", F.row_number().over(in_order).alias("version"),
                    F.col("cutoff").alias("valid_from"), F.lead("cutoff").over(in_order).alias("valid_to"),
                    "changed_columns", *values))


# --------------------------------------------------------------------------- jobs (spark, dir)
# Each job reads the source tables under ``sf_dir`` and runs with the default parameters of
# ``cohortflow.params``.

P, N, AS_OF = params.DEFAULT_PREVIOUS, params.DEFAULT_NEW, params.DEFAULT_AS_OF


def child_roster_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return child_roster(t.individual, t.program_enrolment, P, N)


def last_status_dates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return last_status_dates(t.individual, t.program_enrolment, t.child_growth_monitoring, P, N)


def admission_flag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return admission_flag(Tables(spark, sf_dir).child_nrc_admission, P, N)


def relapse_flag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return relapse_flag(t.individual, t.program_enrolment, t.child_growth_monitoring, P, N, AS_OF)


def latest_measurement_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return latest_measurement(t.individual, t.program_enrolment, t.child_growth_monitoring, P, N)


def nutrition_flags_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nutrition_flags(Tables(spark, sf_dir).child_growth_monitoring)


def referral_flag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return referral_flag(Tables(spark, sf_dir).child_growth_monitoring)


def village_enrichment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return village_enrichment(t.individual, t.address)


def household_centre_enrichment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return household_centre_enrichment(t.individual, t.group_subject, t.household, t.address)


def identity_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return identity_refresh(t.individual, t.program_enrolment, P, N)


def latest_visit_status_dates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return latest_visit_status_dates(t.individual, t.program_enrolment,
                                     t.child_growth_monitoring, P, N)


def admission_after_response_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return admission_after_response(t.program_enrolment, t.child_growth_monitoring,
                                    t.program_encounter, t.child_nrc_admission, P, N)


def mother_lookup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return mother_lookup(t.individual, t.individual_relationship, t.individual_relationship_type)


def growth_report_build_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full stable build, written as a labelled snapshot with its as_of, then read back."""
    t = Tables(spark, sf_dir)
    root = new_run_dir(spark, "growth_report")
    path = snapshots.write_snapshot(growth_report(t, AS_OF), root, 1, None, AS_OF)
    return snapshots.read_snapshot(spark, path)


def growth_report_build_literal_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First literal run over all time on the empty report, written as a snapshot."""
    t = Tables(spark, sf_dir)
    root = new_run_dir(spark, "growth_report_literal")
    path = snapshots.write_snapshot(growth_report_literal(t, AS_OF), root, 1, None, AS_OF)
    return snapshots.read_snapshot(spark, path)


def refresh_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report at the previous cutoff, then refresh it for (previous, new]."""
    t = Tables(spark, sf_dir)
    root = new_run_dir(spark, "growth_report_refresh")
    refresh_stored_report(spark, t, root, P, AS_OF)
    return snapshots.read_snapshot(spark, refresh_stored_report(spark, t, root, N, AS_OF))


def refresh_report_literal_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two literal runs, (-inf, previous] then (previous, new], each written as a snapshot."""
    t = Tables(spark, sf_dir)
    root = new_run_dir(spark, "growth_report_literal_refresh")
    first = literal_run(empty_report(spark), t, None, P, AS_OF)
    p1 = snapshots.write_snapshot(first, root, 1, P, AS_OF)
    second = literal_run(snapshots.read_snapshot(spark, p1), t, P, N, AS_OF)
    return snapshots.read_snapshot(spark, snapshots.write_snapshot(second, root, 2, N, AS_OF))


def changed_children_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changed_children(Tables(spark, sf_dir), P, N)


def report_snapshot_diff_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return snapshot_diff(growth_report(t.at(P), AS_OF), growth_report(t.at(N), AS_OF))


def report_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return report_history(Tables(spark, sf_dir), new_run_dir(spark, "report_history"), params.DEFAULT_CUTOFFS)
