"""Follow-up rules on hand-built visits: the rules' twenty documented cases and edge cases.

All people, enrolments, visits and answers here are made up for the tests. The clock is fixed:
each trigger is due and done at 2024-03-15 10:00 and saved then, and as_of is 2024-03-15.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cohortflow.plans import followups as fu
from cohortflow.sources import schemas

T0 = dt.datetime(2024, 3, 15, 10, 0)
AS_OF = dt.date(2024, 3, 15)
PREV, NEW = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)

A = ("ANC", dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 30, 23, 59, 59, 999000))
QP = ("QRT PW", T0, dt.datetime(2024, 4, 14, 10, 0))
G = ("Growth Monitoring", dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1))
QC = ("QRT Child", T0, dt.datetime(2024, 4, 14, 10, 0))
HC = ("Child Home Visit", dt.datetime(2024, 3, 30, 10, 0), dt.datetime(2024, 4, 6, 10, 0))

# Made-up concept dictionary: (uuid, name, data type).
CONCEPTS = [
    ("c-hb", "Hb Value", "Numeric"),
    ("c-rec", "Did the ANM recommend for a medical facility intervention?", "Coded"),
    ("c-int", "Is there a medical facillity intervention required for treatment?", "Coded"),
    ("c-risk", "High risk condition", "Coded"),
    ("c-adv", "What is the treatment advise for the SAM/MAM/GF2 child?", "Coded"),
    ("c-ns", "Nutritional Status", "Text"),
    ("c-gf", "Growth Faltering", "Text"),
    ("a-yes", "Yes", "NA"),
    ("a-no", "No", "NA"),
    ("a-bmi", "BMI less than 18.5", "NA"),
    ("a-home", "Treatment at home", "NA"),
    ("a-chc", "Referred to CHC", "NA"),
]
YES_NO = {"Yes": "a-yes", "No": "a-no"}
ADVICE = {"home": "a-home", "CHC": "a-chc"}


def obs(**answers):
    out = []
    for concept, value in answers.items():
        if value is not None:
            out.append((concept, json.dumps({"answer": value})))
    return out


class World:
    """Builder of the four input tables for one batch of rule cases."""

    def __init__(self):
        self.people, self.enrolments, self.visits = [], [], []
        self.next_id = 1

    def _id(self):
        self.next_id += 1
        return self.next_id

    def enrolment(self, program, born=None, exit_time=None):
        pid, eid = self._id(), self._id()
        self.people.append((pid, f"p{pid}", "A", "B", "Female", born, None, None, None, False,
                            T0, T0))
        self.enrolments.append((eid, f"e{eid:06d}", pid, program, T0, exit_time, False, T0, []))
        return eid, pid

    def visit(self, eid, pid, kind, observations, due=T0, done=T0, cancelled=None, saved=T0,
              voided=False):
        vid = self._id()
        self.visits.append((vid, f"v{vid:06d}", eid, pid, kind, due, None, done, cancelled, voided,
                            saved, observations))
        return f"v{vid:06d}"

    def frames(self, spark):
        concept = spark.createDataFrame([(u, n, t, None, False) for u, n, t in CONCEPTS],
                                        schemas.CONCEPT)
        return (spark.createDataFrame(self.visits, schemas.PROGRAM_ENCOUNTER),
                spark.createDataFrame(self.enrolments, schemas.PROGRAM_ENROLMENT),
                spark.createDataFrame(self.people, schemas.INDIVIDUAL), concept)


def proposals_by_trigger(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["trigger_uuid"], set()).add(
            (r["encounter_type"], r["earliest_date"], r["max_date"]))
    return out


ANTENATAL_CASES = [
    # (hb, recommended, intervention, high risk, extra, expected)
    (12, "Yes", "No", True, "anc_due_april", {QP}),
    (12, "No", "No", False, None, {A}),
    (11, "No", "No", True, None, {A}),
    (12, "No", "Yes", True, None, {A, QP}),
    (6, "No", "Yes", True, None, {A, QP}),
    (6, "Yes", "Yes", True, None, {A, QP}),
    (12, "Yes", "No", False, None, {A, QP}),
    (5, "Yes", "No", True, None, {A, QP}),
    (5, "Yes", "Yes", True, "delivered", set()),
]


def test_antenatal_documented_cases(spark):
    w = World()
    expected = {}
    for hb, rec, interv, risk, extra, want in ANTENATAL_CASES:
        eid, pid = w.enrolment("Pregnancy")
        answers = obs(**{"c-hb": hb, "c-rec": YES_NO[rec], "c-int": YES_NO[interv]})
        if risk:
            answers += obs(**{"c-risk": ["a-bmi"]})
        if extra == "anc_due_april":
            w.visit(eid, pid, "ANC", [], due=dt.datetime(2024, 4, 1), done=None,
                    saved=dt.datetime(2024, 2, 1))
        if extra == "delivered":
            w.visit(eid, pid, "Delivery", [], saved=dt.datetime(2024, 2, 1))
        expected[w.visit(eid, pid, "ANC", answers)] = want
    enc, enr, _, concept = w.frames(spark)
    got = proposals_by_trigger(fu.antenatal_schedule(enc, enr, concept, PREV, NEW))
    for trigger, want in expected.items():
        assert got.get(trigger, set()) == want, trigger


GROWTH_CASES = [
    # (age in years, advice, status, faltering, expected, expected with the age gate on all)
    (2, "home", "SAM", "GF1", {G, QC}, {G, QC}),
    (5.1, "home", "SAM", "GF2", {QC}, set()),
    (2, "home", "SAM", "None", {G, QC}, {G, QC}),
    (2, "CHC", "MAM", "GF2", {G, QC}, {G, QC}),
    (2, "home", "MAM", "GF2", {G, HC}, {G, HC}),
    (2, "home", "MAM", "GF1", {G, HC}, {G, HC}),
    (2, "CHC", "MAM", "None", {G, QC}, {G, QC}),
    (2, "CHC", "Normal", "GF1", {G, QC}, {G, QC}),
    (2, "home", "Normal", "GF1", {G, HC}, {G, HC}),
    (2, "CHC", "Normal", "GF2", {G, QC}, {G, QC}),
    (2, None, "Normal", "None", {G}, {G}),
]


def _born(age_years):
    return dt.date(2022, 3, 15) if age_years == 2 else dt.date(2019, 2, 1)


@pytest.mark.parametrize("age_gates_all", [False, True])
def test_growth_documented_cases(spark, age_gates_all):
    w = World()
    expected = {}
    for age, advice, status, faltering, want, want_gated in GROWTH_CASES:
        eid, pid = w.enrolment("Child", born=_born(age))
        answers = obs(**{"c-adv": ADVICE.get(advice), "c-ns": status, "c-gf": faltering})
        expected[w.visit(eid, pid, "Growth Monitoring", answers)] = (
            want_gated if age_gates_all else want)
    enc, enr, people, concept = w.frames(spark)
    got = proposals_by_trigger(fu.growth_schedule(enc, enr, people, concept, PREV, NEW, AS_OF,
                                                  age_gates_all=age_gates_all))
    for trigger, want in expected.items():
        assert got.get(trigger, set()) == want, trigger


def test_growth_edge_cases(spark):
    w = World()
    exp = {}
    # Home treatment with the status missing still gets the home visit.
    eid, pid = w.enrolment("Child", born=dt.date(2022, 3, 15))
    exp[w.visit(eid, pid, "Growth Monitoring", obs(**{"c-adv": "a-home"}))] = {G, HC}
    # The day before the fifth birthday is under five; the birthday itself is not.
    eid, pid = w.enrolment("Child", born=dt.date(2019, 3, 16))
    exp[w.visit(eid, pid, "Growth Monitoring", [])] = {G}
    eid, pid = w.enrolment("Child", born=dt.date(2019, 3, 15))
    exp[w.visit(eid, pid, "Growth Monitoring", [])] = set()
    # A cancelled visit already due on day M still blocks the growth rule.
    eid, pid = w.enrolment("Child", born=dt.date(2022, 3, 15))
    w.visit(eid, pid, "Growth Monitoring", [], due=dt.datetime(2024, 4, 1), done=None,
            cancelled=dt.datetime(2024, 3, 20), saved=dt.datetime(2024, 2, 1))
    exp[w.visit(eid, pid, "Growth Monitoring", obs(**{"c-ns": "SAM"}))] = set()
    # An exited enrolment changes nothing for the growth rule.
    eid, pid = w.enrolment("Child", born=dt.date(2022, 3, 15), exit_time=T0)
    exp[w.visit(eid, pid, "Growth Monitoring", [])] = {G}
    # Due 31 December and done 2 January: the next visit is due 1 January.
    eid, pid = w.enrolment("Child", born=dt.date(2022, 3, 15))
    exp[w.visit(eid, pid, "Growth Monitoring", [], due=dt.datetime(2023, 12, 31, 9),
                done=dt.datetime(2024, 1, 2, 9))] = {
        ("Growth Monitoring", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31))}
    # No due time: M follows the actual time.
    eid, pid = w.enrolment("Child", born=dt.date(2022, 3, 15))
    exp[w.visit(eid, pid, "Growth Monitoring", [], due=None)] = {G}
    enc, enr, people, concept = w.frames(spark)
    got = proposals_by_trigger(fu.growth_schedule(enc, enr, people, concept, PREV, NEW, AS_OF))
    for trigger, want in exp.items():
        assert got.get(trigger, set()) == want, trigger


def test_antenatal_edge_cases(spark):
    w = World()
    exp = {}
    # Hb exactly 7 with no other risk gives no escalation; a missing Hb neither.
    for hb in (7, None):
        eid, pid = w.enrolment("Pregnancy")
        exp[w.visit(eid, pid, "ANC", obs(**{"c-hb": hb}))] = {A}
    # An earlier "intervention required: Yes" escalates a trigger that does not answer it.
    eid, pid = w.enrolment("Pregnancy")
    w.visit(eid, pid, "ANC", obs(**{"c-int": "a-yes"}), due=dt.datetime(2024, 2, 10),
            done=dt.datetime(2024, 2, 10), saved=dt.datetime(2024, 2, 10))
    exp[w.visit(eid, pid, "ANC", [])] = {A, QP}
    # A cancelled ANC visit next month does not take the slot.
    eid, pid = w.enrolment("Pregnancy")
    w.visit(eid, pid, "ANC", [], due=dt.datetime(2024, 4, 3), done=None,
            cancelled=dt.datetime(2024, 3, 20), saved=dt.datetime(2024, 2, 1))
    exp[w.visit(eid, pid, "ANC", [])] = {A}
    # An exited pregnancy gets nothing.
    eid, pid = w.enrolment("Pregnancy", exit_time=T0)
    exp[w.visit(eid, pid, "ANC", obs(**{"c-hb": 5}))] = set()
    # Anaemic and high risk but the QRT PW slot is taken and the trigger is not the latest
    # visit: falls through to a home visit.
    eid, pid = w.enrolment("Pregnancy")
    w.visit(eid, pid, "QRT PW", [], due=dt.datetime(2024, 3, 20), done=None,
            saved=dt.datetime(2024, 2, 1))
    w.visit(eid, pid, "ANC", [], due=dt.datetime(2024, 3, 16), done=dt.datetime(2024, 3, 16),
            saved=dt.datetime(2024, 2, 1))
    exp[w.visit(eid, pid, "ANC", obs(**{"c-hb": 6, "c-risk": ["a-bmi"]}))] = {
        A, ("PW Home Visit", dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 8))}
    enc, enr, _, concept = w.frames(spark)
    got = proposals_by_trigger(fu.antenatal_schedule(enc, enr, concept, PREV, NEW))
    for trigger, want in exp.items():
        assert got.get(trigger, set()) == want, trigger


def test_sink_keeps_one_proposal_per_slot(spark):
    w = World()
    eid, pid = w.enrolment("Child", born=dt.date(2022, 3, 15))
    first = w.visit(eid, pid, "Growth Monitoring", [], done=dt.datetime(2024, 3, 10, 9))
    w.visit(eid, pid, "Growth Monitoring", [], done=dt.datetime(2024, 3, 12, 9))
    enc, enr, people, concept = w.frames(spark)
    props = fu.growth_schedule(enc, enr, people, concept, PREV, NEW, AS_OF)
    assert props.count() == 2
    kept = fu.sink_dedup(props, enc).collect()
    assert [r["trigger_uuid"] for r in kept] == [first]
