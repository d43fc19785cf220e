"""Follow-up visit proposals for whole populations of visits.

A follow-up rule looks at one completed visit (the *trigger*) and its enrolment's history and
proposes zero to two next visits, each with a type, an earliest and a latest date. Here every
rule is a set-based job: the history is first reduced to per-enrolment facts (open or closed,
taken month and day slots, latest completed visit, latest answer to a question), the triggers
are joined to those facts once, and each proposal is a condition plus two date expressions. The
proposals of a trigger are an array of optional structs expanded with ``inline``; no Python
runs per row and no visit is ever joined to another visit.

Two rules exist:

* **antenatal** (trigger type ``ANC``): the next routine ``ANC`` visit, a response-team visit
  (``QRT PW``) for severe anaemia or a facility intervention, or else a ``PW Home Visit`` for a
  high-risk pregnancy.
* **growth** (trigger type ``Growth Monitoring``): the next routine visit for children under
  five, a response-team visit (``QRT Child``) for a referral or SAM, or else a
  ``Child Home Visit``.

``M`` is midnight on the first of the month after the trigger's due time (its actual time when
no due time was recorded) and ``T`` is its actual time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import params
from cohortflow.functions.dates import (
    add_days,
    age_years,
    month_last_millisecond,
    month_start,
    next_month_start,
)
from cohortflow.functions.observations import Questions, decoded_entries, dedup_observations
from cohortflow.functions.predicates import changed, completed, flag, live
from cohortflow.operators.history import latest_per_key
from cohortflow.operators.sequence import next_event_at_or_after
from cohortflow.plans.report import household_centre_enrichment
from cohortflow.session import stored
from cohortflow.sources.tables import Tables

# Visit types, programmes and question names the rules read, spelled as the forms store them.
ANC = "ANC"
QRT_PW = "QRT PW"
PW_HOME_VISIT = "PW Home Visit"
DELIVERY = "Delivery"
GROWTH_MONITORING = "Growth Monitoring"
QRT_CHILD = "QRT Child"
CHILD_HOME_VISIT = "Child Home Visit"
PREGNANCY = "Pregnancy"

HB = "Hb Value"
ANM_RECOMMENDS = "Did the ANM recommend for a medical facility intervention?"
INTERVENTION_REQUIRED = "Is there a medical facillity intervention required for treatment?"
HIGH_RISK = "High risk condition"
TREATMENT_ADVICE = "What is the treatment advise for the SAM/MAM/GF2 child?"
NUTRITIONAL_STATUS = "Nutritional Status"
GROWTH_FALTERING = "Growth Faltering"
TREATMENT_AT_HOME = "Treatment at home"

ANTENATAL_QUESTIONS = (HB, ANM_RECOMMENDS, INTERVENTION_REQUIRED, HIGH_RISK)
GROWTH_QUESTIONS = (TREATMENT_ADVICE, NUTRITIONAL_STATUS, GROWTH_FALTERING)

SEVERE_ANAEMIA_BELOW = 7.0
ROUTINE_AGE_LIMIT_YEARS = 5

PROPOSAL_COLUMNS = ["trigger_uuid", "enrolment_uuid", "name", "encounter_type",
                    "earliest_date", "max_date"]


# --------------------------------------------------------------------------- history facts

def decode_observations(encounters: DataFrame, concepts: DataFrame) -> DataFrame:
    """One row per (visit, known concept) with typed, readable values.

    Each visit id is decoded once; a concept repeated in a list keeps its last entry; coded
    answers become answer names in list order, unknown answer uuids dropped.
    """
    enc = encounters.select("id", "observations").dropDuplicates(["id"])
    entries = enc.select(F.col("id").alias("encounter_id"), F.inline(dedup_observations(F.col("observations"))))
    return decoded_entries(entries, ["encounter_id"], concepts).select(
        "encounter_id", "concept_uuid", "concept_name", "data_type", "value_number", "value_text", "value_coded")


def open_enrolments(enrolments: DataFrame, history: DataFrame,
                    closing_type: str = DELIVERY, program: str = PREGNANCY) -> DataFrame:
    """Enrolments of a programme not exited and with no live completed closing visit."""
    closed = history.filter((F.col("encounter_type") == F.lit(closing_type)) & live()
                            & completed()).select(F.col("program_enrolment_id").alias("id"))
    return enrolments.filter((F.col("program") == F.lit(program))
                             & F.col("program_exit_date_time").isNull()) \
        .join(closed, "id", "left_anti") \
        .select(F.col("id").alias("program_enrolment_id"), "individual_id")


def month_slot_taken(history: DataFrame) -> DataFrame:
    """Months in which an enrolment has a live, uncancelled visit of a type due."""
    return history.filter(live() & F.col("cancel_date_time").isNull()
                          & F.col("earliest_visit_date_time").isNotNull()).select(
        "program_enrolment_id", "encounter_type",
        month_start(F.col("earliest_visit_date_time")).alias("slot_month")).distinct()


def day_slot_taken(history: DataFrame) -> DataFrame:
    """Days on which an enrolment has a live visit of a type due, cancelled ones included."""
    return history.filter(live() & F.col("earliest_visit_date_time").isNotNull()).select(
        "program_enrolment_id", "encounter_type",
        F.to_date("earliest_visit_date_time").alias("slot_day")).distinct()


def latest_completed_visit(history: DataFrame) -> DataFrame:
    """Per (enrolment, type), the live completed visit with the latest actual time (ties: id)."""
    latest = latest_per_key(history.filter(live() & completed()),
                            ["program_enrolment_id", "encounter_type"],
                            ["encounter_date_time", "id"], ["uuid"], "v")
    return latest.select("program_enrolment_id", "encounter_type",
                         F.col("v")["o1"].alias("visit_id"), F.col("v")["uuid"].alias("visit_uuid"),
                         F.col("v")["o0"].alias("encounter_date_time"))


def latest_observation(history: DataFrame, enrolments: DataFrame, concepts: DataFrame,
                       concept_name: str = INTERVENTION_REQUIRED,
                       d: Questions | None = None) -> DataFrame:
    """Per enrolment, the newest present value of a concept over its live completed visits.

    Falls back to the enrolment's own observations (source_visit_id null). A value is present
    when it is not null and not an empty list. Visits are not limited to those before any
    trigger.
    """
    d = d or Questions.from_frame(concepts, concept_name)

    def values(obs: Column) -> tuple[Column, Column, Column, Column]:
        number, text, coded = d.typed_value(obs, concept_name)
        present = number.isNotNull() | text.isNotNull() | (F.size(coded) > 0)
        return number, text, coded, flag(present)

    number, text, coded, present = values(F.col("observations"))
    from_visits = history.filter(live() & completed()).select(
        "program_enrolment_id", "encounter_date_time", "id", number.alias("n"),
        text.alias("t"), coded.alias("c"), present.alias("p")).filter("p")
    best = latest_per_key(from_visits, ["program_enrolment_id"], ["encounter_date_time", "id"],
                          ["n", "t", "c"], "v")
    number_e, text_e, coded_e, present_e = values(F.col("observations"))
    own = enrolments.select(F.col("id").alias("program_enrolment_id"), number_e.alias("n"),
                            text_e.alias("t"), coded_e.alias("c"), present_e.alias("p"))
    j = own.join(best, "program_enrolment_id", "left")
    has_visit = F.col("v").isNotNull()
    return j.filter(has_visit | F.col("p")).select(
        "program_enrolment_id",
        F.when(has_visit, F.col("v")["o1"]).alias("source_visit_id"),
        F.when(has_visit, F.col("v")["n"]).otherwise(F.col("n")).alias("value_number"),
        F.when(has_visit, F.col("v")["t"]).otherwise(F.col("t")).alias("value_text"),
        F.when(has_visit, F.col("v")["c"]).otherwise(F.col("c")).alias("value_coded"))


# --------------------------------------------------------------------------- triggers

def triggers(encounters: DataFrame, enrolments: DataFrame, encounter_type: str,
             previous: dt.datetime | None, new: dt.datetime | None) -> DataFrame:
    """Live, completed visits of a type changed in the window whose enrolment exists, each once.

    Adds the enrolment's uuid, person and exit time, ``T`` (actual time) and ``M`` (midnight
    on the first of the month after the due time, or after ``T`` when no due time exists).
    """
    t = encounters.filter((F.col("encounter_type") == F.lit(encounter_type)) & live()
                          & completed() & changed("last_modified_date_time", previous, new))
    t = t.dropDuplicates(["id"])
    enr = enrolments.select(
        F.col("id").alias("program_enrolment_id"), F.col("uuid").alias("enrolment_uuid"),
        F.col("individual_id").alias("enrolment_person"),
        F.col("program_exit_date_time").alias("enrolment_exit"))
    return t.join(enr, "program_enrolment_id", "inner").select(
        "id", F.col("uuid").alias("trigger_uuid"), "program_enrolment_id", "enrolment_uuid",
        "enrolment_person", "enrolment_exit", "observations", "last_modified_date_time",
        F.col("encounter_date_time").alias("T"),
        next_month_start(F.coalesce(F.col("earliest_visit_date_time"),
                                    F.col("encounter_date_time"))).alias("M"))


def asked_only(encounters: DataFrame, d: Questions) -> DataFrame:
    """The visits with only their answers to ``d``: what a rule reads is all that need be shuffled."""
    return encounters.withColumn("observations", d.asked(F.col("observations")))


def _slot_flag(frame: DataFrame, slots: DataFrame, encounter_type: str, slot: Column,
               name: str) -> DataFrame:
    """Add boolean ``name``: the enrolment has a taken slot of the type at ``slot``."""
    s = slots.filter(F.col("encounter_type") == F.lit(encounter_type)).select(
        "program_enrolment_id", F.col(slots.columns[-1]).alias("_slot"),
        F.lit(True).alias(name))
    return frame.withColumn("_slot", slot).join(s, ["program_enrolment_id", "_slot"], "left") \
        .drop("_slot").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def proposals(frame: DataFrame, rules: list[tuple[str, Column, Column, Column]]) -> DataFrame:
    """Expand each trigger into the proposals whose condition holds.

    ``rules`` holds (type, condition, earliest, latest); ``name`` equals the type.
    """
    arr = F.array_compact(F.array(*[
        F.when(flag(cond), F.struct(F.lit(kind).alias("encounter_type"),
                                    earliest.cast("timestamp_ntz").alias("earliest_date"),
                                    latest.cast("timestamp_ntz").alias("max_date")))
        for kind, cond, earliest, latest in rules]))
    out = frame.select("trigger_uuid", "enrolment_uuid", F.inline(arr))
    return out.select("trigger_uuid", "enrolment_uuid", F.col("encounter_type").alias("name"),
                      "encounter_type", "earliest_date", "max_date")


# --------------------------------------------------------------------------- antenatal rule

def trigger_answer_flags(t: DataFrame, d: Questions) -> DataFrame:
    """The antenatal flags read from the trigger's own answers: anaemic, recommended, high risk."""
    obs = F.col("observations")
    return t.withColumns({
        "anaemic": flag(d.number(obs, HB) < F.lit(SEVERE_ANAEMIA_BELOW)),
        "recommended": flag(F.array_contains(d.coded(obs, ANM_RECOMMENDS), "Yes")),
        "high_risk": flag(F.size(d.coded(obs, HIGH_RISK)) > 0),
    })


def antenatal_decisions(t: DataFrame) -> DataFrame:
    """Branch conditions from the gate, the five flags and the two slot flags."""
    escalate = ~F.col("qrt_slot_taken") & (
        F.col("anaemic") | F.col("intervention") | F.col("recommended"))
    return t.withColumns({
        "propose_anc": F.col("is_open") & ~F.col("anc_slot_taken"),
        "propose_qrt": F.col("is_open") & escalate,
        "propose_home": F.col("is_open") & ~escalate & F.col("high_risk") & ~F.col("is_edit")
        & ~F.col("intervention") & ~F.col("recommended"),
    })


def antenatal_frame(encounters: DataFrame, enrolments: DataFrame, concepts: DataFrame,
                    previous: dt.datetime | None, new: dt.datetime | None,
                    history: DataFrame | None = None) -> DataFrame:
    """Antenatal triggers with their gate, five risk flags, slot flags and branch conditions."""
    history = encounters if history is None else history
    d = Questions.from_frame(concepts, *ANTENATAL_QUESTIONS)
    t = trigger_answer_flags(triggers(asked_only(encounters, d), enrolments, ANC, previous, new), d)
    interv = latest_observation(history, enrolments, concepts, INTERVENTION_REQUIRED, d).select(
        "program_enrolment_id",
        flag(F.array_contains("value_coded", "Yes")).alias("intervention"))
    latest_anc = latest_completed_visit(history.filter(F.col("encounter_type") == ANC)).select(
        "program_enrolment_id", F.col("visit_id").alias("latest_anc_id"))
    open_ = open_enrolments(enrolments, history).select(
        "program_enrolment_id", F.lit(True).alias("is_open"))
    t = (t.join(interv, "program_enrolment_id", "left")
          .join(latest_anc, "program_enrolment_id", "left")
          .join(open_, "program_enrolment_id", "left"))
    t = t.withColumns({
        "intervention": flag(F.col("intervention")),
        "is_edit": flag(F.col("id") == F.col("latest_anc_id")),
        "is_open": flag(F.col("is_open")),
    })
    slots = month_slot_taken(history)
    t = _slot_flag(t, slots, ANC, F.to_date("M"), "anc_slot_taken")
    t = _slot_flag(t, slots, QRT_PW, month_start(F.col("T")), "qrt_slot_taken")
    return antenatal_decisions(t)


def antenatal_rules(kinds: tuple[str, ...] = (ANC, QRT_PW, PW_HOME_VISIT)):
    m, t = F.col("M"), F.col("T")
    rules = {
        ANC: (ANC, F.col("propose_anc"), m, month_last_millisecond(m)),
        QRT_PW: (QRT_PW, F.col("propose_qrt"), t, add_days(t, 30)),
        PW_HOME_VISIT: (PW_HOME_VISIT, F.col("propose_home"), m, add_days(m, 7)),
    }
    return [rules[k] for k in kinds]


def antenatal_risk_flags(encounters: DataFrame, enrolments: DataFrame, concepts: DataFrame,
                         previous: dt.datetime | None, new: dt.datetime | None) -> DataFrame:
    """The five antenatal flags of every antenatal trigger, never null."""
    f = antenatal_frame(encounters, enrolments, concepts, previous, new)
    return f.select("trigger_uuid", "enrolment_uuid", "anaemic", "intervention", "recommended",
                    "is_edit", "high_risk")


def antenatal_schedule(encounters: DataFrame, enrolments: DataFrame, concepts: DataFrame,
                       previous: dt.datetime | None, new: dt.datetime | None,
                       kinds: tuple[str, ...] = (ANC, QRT_PW, PW_HOME_VISIT),
                       history: DataFrame | None = None) -> DataFrame:
    """Antenatal proposals of every trigger in the window (all three branches by default)."""
    f = antenatal_frame(encounters, enrolments, concepts, previous, new, history)
    return proposals(f, antenatal_rules(kinds))


# --------------------------------------------------------------------------- growth rule

def growth_decisions(t: DataFrame, d: Questions, as_of: dt.date | Column) -> DataFrame:
    """Branch conditions from the trigger's answers, the day-slot block and the age test.

    Needs ``blocked``, ``date_of_birth`` and ``observations``. ``as_of`` may be a column
    (a per-trigger reference date) or a date.
    """
    obs = F.col("observations")
    advice = d.coded(obs, TREATMENT_ADVICE)
    advice_present = flag(F.size(advice) > 0)
    advice_home = flag((F.size(advice) == 1)
                       & (F.try_element_at(advice, F.lit(1)) == TREATMENT_AT_HOME))
    status_sam = flag(d.text(obs, NUTRITIONAL_STATUS) == F.lit("SAM"))
    gf1 = flag(d.text(obs, GROWTH_FALTERING) == F.lit("GF1"))
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    young = flag(age_years(F.col("date_of_birth"), ref) < F.lit(ROUTINE_AGE_LIMIT_YEARS))
    escalate = (advice_present & ~advice_home) | status_sam
    return t.withColumns({
        "young": young,
        "propose_gm": ~F.col("blocked") & young,
        "propose_qrt": ~F.col("blocked") & escalate,
        "propose_home": ~F.col("blocked") & ~escalate & ~status_sam & (advice_home | gf1),
    })


def growth_frame(encounters: DataFrame, enrolments: DataFrame, individuals: DataFrame,
                 concepts: DataFrame, previous: dt.datetime | None, new: dt.datetime | None,
                 as_of: dt.date | Column, history: DataFrame | None = None) -> DataFrame:
    """Growth triggers with the day-slot block, the age test and branch conditions.

    Exit, cancellation and enrolment voiding are ignored, as the rule does.
    """
    history = encounters if history is None else history
    d = Questions.from_frame(concepts, *GROWTH_QUESTIONS)
    t = triggers(asked_only(encounters, d), enrolments, GROWTH_MONITORING, previous, new)
    people = individuals.select(F.col("id").alias("enrolment_person"), "date_of_birth")
    t = t.join(people, "enrolment_person", "left")
    slots = day_slot_taken(history)
    t = _slot_flag(t, slots, GROWTH_MONITORING, F.to_date("M"), "blocked")
    return growth_decisions(t, d, as_of)


def growth_rules(kinds: tuple[str, ...] = (GROWTH_MONITORING, QRT_CHILD, CHILD_HOME_VISIT),
                 age_gates_all: bool = False):
    m, t = F.col("M"), F.col("T")
    gate = F.col("young") if age_gates_all else F.lit(True)
    rules = {
        GROWTH_MONITORING: (GROWTH_MONITORING, F.col("propose_gm"), m, add_days(m, 30)),
        QRT_CHILD: (QRT_CHILD, F.col("propose_qrt") & gate, t, add_days(t, 30)),
        CHILD_HOME_VISIT: (CHILD_HOME_VISIT, F.col("propose_home") & gate, add_days(t, 15),
                           add_days(t, 22)),
    }
    return [rules[k] for k in kinds]


def growth_schedule(encounters: DataFrame, enrolments: DataFrame, individuals: DataFrame,
                    concepts: DataFrame, previous: dt.datetime | None, new: dt.datetime | None,
                    as_of: dt.date | Column,
                    kinds: tuple[str, ...] = (GROWTH_MONITORING, QRT_CHILD, CHILD_HOME_VISIT),
                    age_gates_all: bool = False, history: DataFrame | None = None) -> DataFrame:
    """Growth proposals of every trigger in the window.

    With ``age_gates_all`` a child failing the age test gets no proposal at all, not even a
    response-team or home visit.
    """
    f = growth_frame(encounters, enrolments, individuals, concepts, previous, new, as_of, history)
    return proposals(f, growth_rules(kinds, age_gates_all))


# --------------------------------------------------------------------------- sinks and reports

def trigger_times(encounters: DataFrame) -> DataFrame:
    """Actual time of each visit uuid (repeated rows collapse)."""
    return encounters.select(F.col("uuid").alias("trigger_uuid"),
                             F.col("encounter_date_time").alias("trigger_time")) \
        .groupBy("trigger_uuid").agg(F.min("trigger_time").alias("trigger_time"))


def proposal_slot() -> Column:
    """The slot a visit claims: the month it is due for ``ANC`` and ``QRT PW``, the day for other types."""
    return F.when(F.col("encounter_type").isin(ANC, QRT_PW), month_start(F.col("earliest_date"))) \
        .otherwise(F.to_date("earliest_date"))


def sink_dedup(proposed: DataFrame, encounters: DataFrame) -> DataFrame:
    """One proposal per (enrolment, type, slot): the earliest trigger's, ties smallest uuid.

    The choice is an aggregation, combined partially before the shuffle.
    """
    p = proposed.withColumn("slot", proposal_slot()).join(trigger_times(encounters), "trigger_uuid", "left")
    best = p.groupBy("enrolment_uuid", "encounter_type", "slot").agg(F.min(F.struct(
        F.col("trigger_time").alias("tt"), "trigger_uuid", "name", "earliest_date",
        "max_date")).alias("b"))
    return best.select(F.col("b")["trigger_uuid"].alias("trigger_uuid"), "enrolment_uuid",
                       F.col("b")["name"].alias("name"), "encounter_type",
                       F.col("b")["earliest_date"].alias("earliest_date"),
                       F.col("b")["max_date"].alias("max_date"), "slot")


def all_proposals(t: Tables, previous: dt.datetime | None, new: dt.datetime | None,
                  as_of: dt.date) -> DataFrame:
    """Antenatal and growth proposals of one window together."""
    a = antenatal_schedule(t.program_encounter, t.program_enrolment, t.concept, previous, new)
    g = growth_schedule(t.program_encounter, t.program_enrolment, t.individual, t.concept,
                        previous, new, as_of)
    return a.unionByName(g)


def centre_worklist(deduped: DataFrame, t: Tables) -> DataFrame:
    """Proposals per (centre, month of earliest date, type) for planning field staff."""
    enr = t.program_enrolment.select(F.col("uuid").alias("enrolment_uuid"),
                                     F.col("individual_id").alias("beneficiary_id"))
    centre = household_centre_enrichment(t.individual, t.group_subject, t.household, t.address) \
        .select("beneficiary_id", "awc")
    p = deduped.join(enr, "enrolment_uuid", "left").join(centre, "beneficiary_id", "left")
    return p.groupBy("awc", month_start(F.col("earliest_date")).alias("month"),
                     "encounter_type").agg(F.count(F.lit(1)).alias("proposals"))


def proposal_fulfilment(proposed: DataFrame, encounters: DataFrame,
                        enrolments: DataFrame) -> DataFrame:
    """Whether each proposal was done within its window, and by which visit.

    The fulfilling visit is the first live completed visit of the same enrolment and type at or
    after the earliest date (ties: smallest uuid); it fulfils when it is not after the latest
    date. An as-of lookup, so no proposal is paired with every visit of its enrolment.
    """
    enr = enrolments.select(F.col("uuid").alias("enrolment_uuid"),
                            F.col("id").alias("program_enrolment_id"))
    p = proposed.join(enr, "enrolment_uuid", "left").withColumn(
        "ts", F.col("earliest_date"))
    visits = encounters.filter(live() & completed()).select(
        "program_enrolment_id", "encounter_type", F.col("encounter_date_time").alias("ts"),
        F.col("uuid").alias("visit_uuid"))
    found = next_event_at_or_after(p, visits, ["program_enrolment_id", "encounter_type"], "ts",
                                   ["ts", "visit_uuid"], "nxt")
    ok = flag(F.col("nxt")["ts"] <= F.col("max_date"))
    return found.select("trigger_uuid", "enrolment_uuid", "encounter_type", "earliest_date",
                        "max_date", ok.alias("fulfilled"),
                        F.when(ok, F.col("nxt")["visit_uuid"]).alias("fulfilling_visit_uuid"))


# --------------------------------------------------------------------------- jobs (spark, dir)

P, N, AS_OF = params.DEFAULT_PREVIOUS, params.DEFAULT_NEW, params.DEFAULT_AS_OF


def decode_observations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return decode_observations(t.program_encounter, t.concept)


def open_enrolments_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return open_enrolments(t.program_enrolment, t.program_encounter)


def month_slot_taken_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return month_slot_taken(Tables(spark, sf_dir).program_encounter)


def day_slot_taken_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return day_slot_taken(Tables(spark, sf_dir).program_encounter)


def latest_completed_visit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_completed_visit(Tables(spark, sf_dir).program_encounter)


def latest_observation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return latest_observation(t.program_encounter, t.program_enrolment, t.concept)


def antenatal_risk_flags_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return antenatal_risk_flags(t.program_encounter, t.program_enrolment, t.concept, P, N)


def antenatal_next_visit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return antenatal_schedule(t.program_encounter, t.program_enrolment, t.concept, P, N, (ANC,))


def antenatal_escalation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return antenatal_schedule(t.program_encounter, t.program_enrolment, t.concept, P, N,
                              (QRT_PW,))


def antenatal_home_visit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return antenatal_schedule(t.program_encounter, t.program_enrolment, t.concept, P, N,
                              (PW_HOME_VISIT,))


def antenatal_schedule_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    rows = antenatal_schedule(t.program_encounter, t.program_enrolment, t.concept, P, N)
    return stored(rows, "antenatal_proposals")


def growth_next_visit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return growth_schedule(t.program_encounter, t.program_enrolment, t.individual, t.concept,
                           P, N, AS_OF, (GROWTH_MONITORING,))


def growth_escalation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return growth_schedule(t.program_encounter, t.program_enrolment, t.individual, t.concept,
                           P, N, AS_OF, (QRT_CHILD,))


def growth_home_visit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return growth_schedule(t.program_encounter, t.program_enrolment, t.individual, t.concept,
                           P, N, AS_OF, (CHILD_HOME_VISIT,))


def growth_schedule_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    rows = growth_schedule(t.program_encounter, t.program_enrolment, t.individual, t.concept,
                           P, N, AS_OF)
    return stored(rows, "growth_proposals")


def growth_schedule_age_gated_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return growth_schedule(t.program_encounter, t.program_enrolment, t.individual, t.concept,
                           P, N, AS_OF, age_gates_all=True)


def proposal_sink_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    rows = sink_dedup(all_proposals(t, P, N, AS_OF), t.program_encounter)
    return stored(rows, "deduplicated_proposals")


def centre_worklist_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return centre_worklist(sink_dedup(all_proposals(t, P, N, AS_OF), t.program_encounter), t)


def proposal_fulfilment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return proposal_fulfilment(all_proposals(t, P, N, AS_OF), t.program_encounter,
                               t.program_enrolment)
