"""Monitoring summaries over visits, children, pregnancies and households.

Counts are aggregations whose distinct counts Spark plans as partial aggregates. Jobs that
depend on the order of one enrolment's visits (SAM episodes, status transitions, weight gain,
response times) use the bucketed sequence operators, so one enrolment with a very long
history is spread over many tasks. Approximate jobs use Spark's sketches
(``approx_count_distinct``, ``percentile_approx``) with error bounds set tighter than the
dashboards need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import params
from cohortflow.functions.dates import (
    age_years,
    days_between,
    hours_between,
    month_start,
    whole_months,
)
from cohortflow.functions.observations import Questions
from cohortflow.functions.predicates import completed, live
from cohortflow.operators.graph import connected_components
from cohortflow.operators.sequence import next_event_at_or_after, sequence_neighbours
from cohortflow.plans import followups
from cohortflow.plans.report import child_enrolments, growth_report, village_enrichment
from cohortflow.sources.tables import Tables

SAM = "SAM"
MAM = "MAM"
STUNTED = ["Stunted", "Severely Stunted"]
UNDERWEIGHT = ["Moderately Underweight", "Severely Underweight"]
ADMITTED = "Admitted"


def _distinct_if(cond, col: str):
    return F.count_distinct(F.when(cond, F.col(col)))


# --------------------------------------------------------------------------- visit counts

def monthly_visit_counts(encounters: DataFrame) -> DataFrame:
    """Completed visits and enrolments served per month and visit type (repeats count once)."""
    v = encounters.filter(live() & completed())
    return v.groupBy(month_start(F.col("encounter_date_time")).alias("month"), "encounter_type") \
        .agg(F.count_distinct("id").alias("visits"),
             F.count_distinct("program_enrolment_id").alias("enrolments"))


def visit_timeliness(encounters: DataFrame) -> DataFrame:
    """Each completed visit with a due window as early, on time or late."""
    v = encounters.filter(live() & completed() & F.col("earliest_visit_date_time").isNotNull()
                          & F.col("max_visit_date_time").isNotNull()).dropDuplicates(["id"])
    ts = F.col("encounter_date_time")
    timing = (F.when(ts < F.col("earliest_visit_date_time"), "early")
              .when(ts > F.col("max_visit_date_time"), "late").otherwise("on_time"))
    return v.select("id", "encounter_type", timing.alias("timing"),
                    days_between(ts, F.col("earliest_visit_date_time")).alias("days_from_due"))


def overdue_visits(encounters: DataFrame, enrolments: DataFrame, as_of: dt.date) -> DataFrame:
    """Scheduled visits of open, live enrolments whose window closed before ``as_of``."""
    v = encounters.filter(live() & F.col("encounter_date_time").isNull()
                          & F.col("cancel_date_time").isNull()
                          & (F.col("max_visit_date_time") < F.lit(as_of).cast("timestamp_ntz")))
    enr = enrolments.filter(live() & F.col("program_exit_date_time").isNull()).select(
        F.col("id").alias("program_enrolment_id"))
    v = v.join(enr, "program_enrolment_id", "left_semi").dropDuplicates(["id"])
    return v.select("id", "program_enrolment_id", "individual_id", "encounter_type",
                    "earliest_visit_date_time", "max_visit_date_time",
                    F.date_diff(F.lit(as_of), F.to_date("max_visit_date_time")).cast("int")
                    .alias("days_overdue"))


def duplicate_scheduled_visits(encounters: DataFrame) -> DataFrame:
    """Open scheduled visits of one type due on one day for one enrolment, two or more ids."""
    v = encounters.filter(live() & F.col("encounter_date_time").isNull()
                          & F.col("cancel_date_time").isNull()
                          & F.col("earliest_visit_date_time").isNotNull())
    g = v.groupBy("program_enrolment_id", "encounter_type",
                  F.to_date("earliest_visit_date_time").alias("due_day")).agg(
        F.array_sort(F.collect_set("id")).alias("visit_ids"))
    return g.select("program_enrolment_id", "encounter_type", "due_day",
                    F.size("visit_ids").cast("long").alias("visits"), "visit_ids") \
        .filter(F.col("visits") >= 2)


def sync_lag_quantiles(encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of visit-to-last-edit delay, per visit type.

    ``percentile_approx`` keeps a bounded-size summary per group; with ``accuracy`` 10,000 the
    rank error is at most 0.01% of the group, and groups of up to that size are exact.
    """
    v = encounters.filter(live() & completed()).dropDuplicates(["id"]).select(
        "encounter_type",
        hours_between(F.col("last_modified_date_time"), F.col("encounter_date_time"))
        .alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("encounter_type").agg(F.count(F.lit(1)).alias("visits"), q.alias("q")) \
        .select("encounter_type", "visits", F.col("q")[0].alias("p50_hours"),
                F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours"))


# --------------------------------------------------------------------------- growth summaries

def _counted_growth(cgm: DataFrame, individual: DataFrame, address: DataFrame) -> DataFrame:
    v = cgm.filter(live() & completed())
    block = village_enrichment(individual, address).select(
        F.col("beneficiary_id").alias("individual_id"), "block")
    return v.join(block, "individual_id", "left").withColumn(
        "month", month_start(F.col("encounter_date_time")))


def monthly_status_prevalence(cgm: DataFrame, individual: DataFrame,
                              address: DataFrame) -> DataFrame:
    """Children measured and found malnourished, stunted or underweight, per month and block."""
    v = _counted_growth(cgm, individual, address)
    return v.groupBy("month", "block").agg(
        F.count_distinct("individual_id").alias("children_measured"),
        _distinct_if(F.col("weight_for_height_status") == SAM, "individual_id")
        .alias("sam_children"),
        _distinct_if(F.col("weight_for_height_status") == MAM, "individual_id")
        .alias("mam_children"),
        _distinct_if(F.col("height_for_age_status").isin(STUNTED), "individual_id")
        .alias("stunted_children"),
        _distinct_if(F.col("weight_for_age_status").isin(UNDERWEIGHT), "individual_id")
        .alias("underweight_children"))


def approx_children_by_area_month(cgm: DataFrame, individual: DataFrame, address: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """Approximate distinct children per month and block (HyperLogLog++, ``rsd`` 1%)."""
    v = _counted_growth(cgm, individual, address)
    return v.groupBy("month", "block").agg(
        F.approx_count_distinct("individual_id", rsd).alias("children"))


def status_disagreement(cgm: DataFrame) -> DataFrame:
    """Visits whose nutritional status contradicts weight-for-height, ignoring case and spaces."""
    a, b = F.col("nutritional_status"), F.col("weight_for_height_status")
    v = cgm.filter(live() & completed() & a.isNotNull() & b.isNotNull())
    return v.filter(F.lower(F.trim(a)) != F.lower(F.trim(b))).select(
        "id", "individual_id", "nutritional_status", "weight_for_height_status")


def unmeasured_children(individual: DataFrame, enrolments: DataFrame, cgm: DataFrame,
                        as_of: dt.date, days: int) -> DataFrame:
    """Enrolled children under five with no measurement in the last ``days`` days."""
    a = F.lit(as_of)
    open_child = child_enrolments(enrolments).filter(
        live() & F.col("enrolment_date_time").isNotNull()
        & F.col("program_exit_date_time").isNull()).select(F.col("individual_id").alias("id"))
    kids = individual.filter(live() & F.col("date_of_birth").isNotNull()
                             & (F.col("date_of_birth") <= a)
                             & (age_years(F.col("date_of_birth"), a) < 5)) \
        .join(open_child, "id", "left_semi").select(F.col("id").alias("individual_id"))
    enr = child_enrolments(enrolments).select(F.col("id").alias("program_enrolment_id"),
                                              F.col("individual_id").alias("person"))
    seen = cgm.filter(live() & completed() & (F.to_date("encounter_date_time") <= a)) \
        .groupBy("program_enrolment_id").agg(F.max("encounter_date_time").alias("last")) \
        .join(enr, "program_enrolment_id", "inner") \
        .groupBy(F.col("person").alias("individual_id")).agg(F.max("last").alias("last"))
    out = kids.join(seen, "individual_id", "left").select(
        "individual_id", F.to_date("last").alias("last_measurement_date"))
    return out.filter(F.col("last_measurement_date").isNull()
                      | (F.date_diff(a, F.col("last_measurement_date")) > F.lit(days)))


def weight_quantiles_by_age(cgm: DataFrame, individual: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th weight percentiles by sex and age in months (0-59)."""
    people = individual.filter(F.col("date_of_birth").isNotNull()).select(
        F.col("id").alias("individual_id"), "gender", "date_of_birth")
    v = cgm.filter(live() & completed() & F.col("weight").isNotNull()).join(
        people, "individual_id", "inner")
    v = v.withColumn("age_months", whole_months(F.col("date_of_birth"),
                                                F.to_date("encounter_date_time")).cast("int"))
    v = v.filter((F.col("age_months") >= 0) & (F.col("age_months") <= 59))
    q = F.percentile_approx(F.col("weight").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return v.groupBy("gender", "age_months").agg(F.count(F.lit(1)).alias("visits"), q.alias("q")) \
        .select("gender", "age_months", "visits", F.col("q")[0].alias("p10"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def age_band_counts(individual: DataFrame, enrolments: DataFrame, address: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Enrolled children by block and whole years of age (5 and over together)."""
    a = F.lit(as_of)
    open_child = child_enrolments(enrolments).filter(
        live() & F.col("enrolment_date_time").isNotNull()
        & F.col("program_exit_date_time").isNull()).select(F.col("individual_id").alias("id"))
    kids = individual.filter(live()).join(open_child, "id", "left_semi")
    age = F.when(F.col("date_of_birth").isNull() | (F.col("date_of_birth") > a), None) \
        .otherwise(F.least(age_years(F.col("date_of_birth"), a), F.lit(5)))
    block = village_enrichment(individual, address).select(
        F.col("beneficiary_id").alias("id"), "block")
    return kids.select("id", age.cast("int").alias("age_years")).join(block, "id", "left") \
        .groupBy("block", "age_years").agg(F.count_distinct("id").alias("children"))


def area_nutrition_summary(report: DataFrame) -> DataFrame:
    """Report rows per block, GP and village: children, measured and flag counts."""
    def yes(c: str):
        return F.count(F.when(F.col(c) == "Yes", 1))

    return report.groupBy("block", "gp", "village_hamlet").agg(
        F.count(F.lit(1)).alias("children"),
        F.count("date_of_measurement").alias("measured"),
        yes("sam").alias("sam"), yes("mam").alias("mam"),
        yes("severely_underweight").alias("severely_underweight"),
        yes("moderately_underweight").alias("moderately_underweight"),
        yes("severely_stunted").alias("severely_stunted"),
        yes("moderately_stunted").alias("moderately_stunted"),
        yes("relapse").alias("relapse"),
        F.count(F.when(F.col("admitted_to_nrc_before") == "1", 1)).alias("admitted"))


def nrc_admission_summary(admissions: DataFrame) -> DataFrame:
    """Monthly admission records, admissions and children involved."""
    a = admissions.filter(live())
    admitted = F.col("admission_status") == ADMITTED
    return a.groupBy(month_start(F.col("encounter_date_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(admitted, 1)).alias("admitted"),
        F.count_distinct("individual_id").alias("children"),
        _distinct_if(admitted, "individual_id").alias("children_admitted"))


# --------------------------------------------------------------------------- sequences

def _growth_sequence(cgm: DataFrame, extra_filter=None, carry=None) -> DataFrame:
    v = cgm.filter(live() & completed())
    if extra_filter is not None:
        v = v.filter(extra_filter)
    return sequence_neighbours(v, ["program_enrolment_id"], "encounter_date_time", "id",
                               carry or [])


def sam_episodes(cgm: DataFrame) -> DataFrame:
    """Runs of consecutive SAM visits per child enrolment, with the visit that ended each.

    Starts and ends of runs are found from each visit's neighbours; the k-th start of an
    enrolment pairs with its k-th end, so episodes are matched by a keyed join.
    """
    seq = _growth_sequence(cgm, F.col("weight_for_height_status").isNotNull(),
                           ["weight_for_height_status", "individual_id"])
    is_sam = F.col("weight_for_height_status") == SAM
    prev_sam = F.coalesce(F.col("prev_weight_for_height_status") == SAM, F.lit(False))
    next_sam = F.coalesce(F.col("next_weight_for_height_status") == SAM, F.lit(False))
    # Rank starts and ends within their enrolment with the bucketed sequence operator, so a
    # long-followed enrolment is not ranked in one task.
    starts = seq.filter(is_sam & ~prev_sam).select(
        "program_enrolment_id", "individual_id", "id", F.col("seq_pos").alias("start_pos"),
        F.col("encounter_date_time").alias("start_time"))
    starts = sequence_neighbours(starts, ["program_enrolment_id"], "start_time", "id", []) \
        .select("program_enrolment_id", "individual_id", "start_pos", "start_time",
                F.col("seq_pos").alias("episode_no"))
    ends = seq.filter(is_sam & ~next_sam).select(
        "program_enrolment_id", "id", F.col("seq_pos").alias("end_pos"),
        F.col("encounter_date_time").alias("end_time"),
        F.col("next_encounter_date_time").alias("recovered_time"))
    ends = sequence_neighbours(ends, ["program_enrolment_id"], "end_time", "id", []) \
        .select("program_enrolment_id", "end_pos", "end_time", "recovered_time",
                F.col("seq_pos").alias("episode_no"))
    e = starts.join(ends, ["program_enrolment_id", "episode_no"], "inner")
    return e.select("program_enrolment_id", F.col("episode_no").cast("int"), "individual_id",
                    "start_time", "end_time",
                    (F.col("end_pos") - F.col("start_pos") + 1).cast("long").alias("visits"),
                    "recovered_time")


def sam_recovery_time(episodes: DataFrame) -> DataFrame:
    """Per month episodes began: episodes, recovered ones and mean days to recovery."""
    d = days_between(F.col("recovered_time"), F.col("start_time"))
    return episodes.groupBy(month_start(F.col("start_time")).alias("start_month")).agg(
        F.count(F.lit(1)).alias("episodes"), F.count("recovered_time").alias("recovered"),
        F.avg(d).alias("mean_days_to_recovery"))


def status_transition_counts(cgm: DataFrame) -> DataFrame:
    """Counts of weight-for-height status changes between consecutive visits (null is a value)."""
    seq = _growth_sequence(cgm, carry=["weight_for_height_status"])
    pairs = seq.filter(F.col("next_id").isNotNull())
    return pairs.groupBy(F.col("weight_for_height_status").alias("from_status"),
                         F.col("next_weight_for_height_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("program_enrolment_id").alias("enrolments"))


def growth_velocity(cgm: DataFrame) -> DataFrame:
    """Weight change per day between consecutive weighed visits of each child enrolment."""
    seq = _growth_sequence(cgm, F.col("weight").isNotNull(), ["weight"])
    pairs = seq.filter(F.col("prev_id").isNotNull())
    days = days_between(F.col("encounter_date_time"), F.col("prev_encounter_date_time"))
    change = (F.col("weight") - F.col("prev_weight")).cast("decimal(18,4)")
    return pairs.select(
        F.col("id").alias("visit_id"), "program_enrolment_id",
        F.col("prev_id").alias("previous_visit_id"), days.alias("days_between"),
        change.alias("weight_change"),
        F.when(days != 0, change.cast("double") * 1000.0 / days).alias("grams_per_day"))


def qrt_response_time(cgm: DataFrame, encounters: DataFrame,
                      response_type: str = "QRT Child") -> DataFrame:
    """For each SAM visit, the first completed response-team visit at or after it."""
    sam = cgm.filter(live() & completed() & (F.col("weight_for_height_status") == SAM)).select(
        F.col("id").alias("sam_visit_id"), "program_enrolment_id",
        F.col("encounter_date_time").alias("ts"))
    resp = encounters.filter((F.col("encounter_type") == response_type) & live() & completed()) \
        .select("program_enrolment_id", F.col("encounter_date_time").alias("ts"), "id")
    found = next_event_at_or_after(sam, resp, ["program_enrolment_id"], "ts", ["ts", "id"], "r")
    return found.select("sam_visit_id", "program_enrolment_id",
                        F.col("r")["id"].alias("response_visit_id"),
                        days_between(F.col("r")["ts"], F.col("ts")).alias("days_to_response"))


# --------------------------------------------------------------------------- pregnancies

def pregnancy_anc_summary(encounters: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per delivered pregnancy: antenatal visits before delivery and days from the first one."""
    v = encounters.filter(live() & completed())
    delivered = v.filter(F.col("encounter_type") == followups.DELIVERY).groupBy(
        "program_enrolment_id").agg(F.min("encounter_date_time").alias("delivery_time"))
    preg = enrolments.filter(F.col("program") == followups.PREGNANCY).select(
        F.col("id").alias("program_enrolment_id"))
    delivered = delivered.join(preg, "program_enrolment_id", "left_semi")
    anc = v.filter(F.col("encounter_type") == followups.ANC).select(
        "program_enrolment_id", "id", "encounter_date_time")
    j = delivered.join(anc, "program_enrolment_id", "left")
    before = F.col("encounter_date_time") < F.col("delivery_time")
    g = j.groupBy("program_enrolment_id", "delivery_time").agg(
        F.count_distinct(F.when(before, F.col("id"))).alias("anc_visits_before_delivery"),
        F.min(F.when(before, F.col("encounter_date_time"))).alias("first_anc_time"))
    return g.select("program_enrolment_id", "delivery_time", "anc_visits_before_delivery",
                    "first_anc_time",
                    days_between(F.col("delivery_time"), F.col("first_anc_time"))
                    .alias("days_first_anc_to_delivery"))


def anaemia_monthly(encounters: DataFrame, concepts: DataFrame) -> DataFrame:
    """Monthly haemoglobin readings, severe anaemia visits and women affected."""
    d = Questions.from_frame(concepts, followups.HB)
    v = encounters.filter((F.col("encounter_type") == followups.ANC) & live() & completed()) \
        .dropDuplicates(["id"]).select(
        "id", "individual_id", "encounter_date_time",
        d.number(F.col("observations"), followups.HB).alias("hb")).filter(F.col("hb").isNotNull())
    severe = F.col("hb") < F.lit(followups.SEVERE_ANAEMIA_BELOW)
    return v.groupBy(month_start(F.col("encounter_date_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("visits_with_hb"),
        F.count(F.when(severe, 1)).alias("severe_anaemia_visits"),
        _distinct_if(severe, "individual_id").alias("women_with_severe_anaemia"),
        F.avg("hb").alias("mean_hb"))


def high_risk_pregnancy_register(encounters: DataFrame, enrolments: DataFrame,
                                 concepts: DataFrame) -> DataFrame:
    """Open, live pregnancies with latest Hb, intervention answer, risk conditions, last ANC."""
    d = Questions.from_frame(concepts, *followups.ANTENATAL_QUESTIONS)
    open_ = followups.open_enrolments(enrolments, encounters).join(
        enrolments.filter(live()).select(F.col("id").alias("program_enrolment_id")),
        "program_enrolment_id", "left_semi")
    hb = followups.latest_observation(encounters, enrolments, concepts, followups.HB, d).select(
        "program_enrolment_id", F.col("value_number").alias("latest_hb"))
    interv = followups.latest_observation(encounters, enrolments, concepts,
                                          followups.INTERVENTION_REQUIRED, d).select(
        "program_enrolment_id", F.col("value_coded").alias("intervention_required"))
    anc = encounters.filter((F.col("encounter_type") == followups.ANC) & live() & completed())
    risk_v = anc.select("program_enrolment_id",
                        F.explode(d.coded(F.col("observations"), followups.HIGH_RISK)).alias("c"))
    risk_e = enrolments.select(F.col("id").alias("program_enrolment_id"),
                               F.explode(d.coded(F.col("observations"), followups.HIGH_RISK))
                               .alias("c"))
    risks = risk_v.unionByName(risk_e).groupBy("program_enrolment_id").agg(
        F.array_sort(F.collect_set("c")).alias("high_risk_conditions"))
    last = anc.groupBy("program_enrolment_id").agg(
        F.max("encounter_date_time").alias("last_anc_time"))
    j = (open_.join(hb, "program_enrolment_id", "left")
         .join(interv, "program_enrolment_id", "left")
         .join(risks, "program_enrolment_id", "left")
         .join(last, "program_enrolment_id", "left"))
    return j.select("program_enrolment_id", "individual_id", "latest_hb", "intervention_required",
                    F.coalesce(F.col("high_risk_conditions"), F.array().cast("array<string>"))
                    .alias("high_risk_conditions"), "last_anc_time")


# --------------------------------------------------------------------------- households, families

def household_roster(household: DataFrame, group_subject: DataFrame, individual: DataFrame,
                     address: DataFrame, as_of: dt.date) -> DataFrame:
    """Per live household: live members, children under five and its centre."""
    a = F.lit(as_of)
    people = individual.filter(live()).select(F.col("id").alias("person"), "date_of_birth")
    members = group_subject.filter(live()).select(
        F.col("group_subject_id").alias("household_id"), F.col("member_subject_id").alias("person"))
    m = members.join(people, "person", "inner")
    young = (F.col("date_of_birth") <= a) & (age_years(F.col("date_of_birth"), a) < 5)
    counts = m.groupBy("household_id").agg(
        F.count_distinct("person").alias("members"),
        _distinct_if(young, "person").alias("children_under_5"))
    centre = (address.filter(live()).select(
        F.col("uuid").alias("awc_name"), "awc"))
    centre = centre.groupBy("awc_name").agg(F.min("awc").alias("awc"))
    hh = household.filter(live()).select(F.col("id").alias("household_id"), "awc_name")
    return hh.join(counts, "household_id", "left").join(centre, "awc_name", "left").select(
        "household_id", F.coalesce(F.col("members"), F.lit(0)).alias("members"),
        F.coalesce(F.col("children_under_5"), F.lit(0)).alias("children_under_5"), "awc")


def family_clusters(individual: DataFrame, relationship: DataFrame, group_subject: DataFrame,
                    household: DataFrame) -> DataFrame:
    """Connected families through live relationships and shared live households.

    Shared households are modelled as connector nodes (each member linked to its household)
    rather than as all pairs of members, so a large household adds one edge per member. Person
    node ids are 2*id and household node ids 2*id+1; a family's id is its smallest person id.
    """
    people = individual.select(F.col("id").alias("pid"))
    rel = relationship.filter(live()).select(F.col("individual_a_id").alias("a"),
                                              F.col("individual_b_id").alias("b"))
    rel = rel.join(people.select(F.col("pid").alias("a")), "a", "left_semi") \
        .join(people.select(F.col("pid").alias("b")), "b", "left_semi")
    hh = household.filter(live()).select(F.col("id").alias("hh"))
    mem = group_subject.filter(live()).select(F.col("member_subject_id").alias("a"),
                                              F.col("group_subject_id").alias("hh")) \
        .join(hh, "hh", "left_semi").join(people.select(F.col("pid").alias("a")), "a", "left_semi")
    edges = rel.select((F.col("a") * 2).alias("src"), (F.col("b") * 2).alias("dst")).unionByName(
        mem.select((F.col("a") * 2).alias("src"), (F.col("hh") * 2 + 1).alias("dst")))
    nodes = people.select((F.col("pid") * 2).alias("node"))
    comp = connected_components(nodes, edges, "node", "src", "dst")
    persons = comp.select(F.expr("node div 2").alias("individual_id"), "component")
    per = persons.groupBy("component").agg(F.min("individual_id").alias("cluster_id"),
                                           F.count(F.lit(1)).alias("cluster_size"))
    return persons.join(per, "component", "inner").select("individual_id", "cluster_id",
                                                          "cluster_size")


# --------------------------------------------------------------------------- jobs (spark, dir)

AS_OF, DAYS = params.DEFAULT_AS_OF, params.DEFAULT_UNMEASURED_DAYS


def monthly_visit_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return monthly_visit_counts(Tables(spark, sf_dir).program_encounter)


def visit_timeliness_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visit_timeliness(Tables(spark, sf_dir).program_encounter)


def overdue_visits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return overdue_visits(t.program_encounter, t.program_enrolment, AS_OF)


def duplicate_scheduled_visits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return duplicate_scheduled_visits(Tables(spark, sf_dir).program_encounter)


def sync_lag_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sync_lag_quantiles(Tables(spark, sf_dir).program_encounter)


def monthly_status_prevalence_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return monthly_status_prevalence(t.child_growth_monitoring, t.individual, t.address)


def approx_children_by_area_month_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return approx_children_by_area_month(t.child_growth_monitoring, t.individual, t.address)


def status_disagreement_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return status_disagreement(Tables(spark, sf_dir).child_growth_monitoring)


def unmeasured_children_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return unmeasured_children(t.individual, t.program_enrolment, t.child_growth_monitoring,
                               AS_OF, DAYS)


def weight_quantiles_by_age_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return weight_quantiles_by_age(t.child_growth_monitoring, t.individual)


def age_band_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return age_band_counts(t.individual, t.program_enrolment, t.address, AS_OF)


def area_nutrition_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return area_nutrition_summary(growth_report(Tables(spark, sf_dir), AS_OF))


def nrc_admission_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return nrc_admission_summary(Tables(spark, sf_dir).child_nrc_admission)


def sam_episodes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sam_episodes(Tables(spark, sf_dir).child_growth_monitoring)


def sam_recovery_time_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sam_recovery_time(sam_episodes(Tables(spark, sf_dir).child_growth_monitoring))


def status_transition_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return status_transition_counts(Tables(spark, sf_dir).child_growth_monitoring)


def growth_velocity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return growth_velocity(Tables(spark, sf_dir).child_growth_monitoring)


def qrt_response_time_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return qrt_response_time(t.child_growth_monitoring, t.program_encounter)


def pregnancy_anc_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return pregnancy_anc_summary(t.program_encounter, t.program_enrolment)


def anaemia_monthly_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return anaemia_monthly(t.program_encounter, t.concept)


def high_risk_pregnancy_register_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return high_risk_pregnancy_register(t.program_encounter, t.program_enrolment, t.concept)


def household_roster_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return household_roster(t.household, t.group_subject, t.individual, t.address, AS_OF)


def family_clusters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return family_clusters(t.individual, t.individual_relationship, t.group_subject, t.household)
