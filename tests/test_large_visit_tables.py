"""What keeps jobs over the visit table within bounds as it grows: narrow shuffles and even tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cohortflow.plans import followups, nightly, quality
from cohortflow.sources.schemas import PROGRAM_ENCOUNTER
from cohortflow.sources.tables import Tables


def _plan(df, mode="formatted"):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode))


@pytest.mark.parametrize("streamed", [False, True])
def test_validation_shuffles_no_observations(spark, sf0001, streamed):
    t = Tables(spark, sf0001)
    earlier = [t.program_encounter.select("id").limit(5)] if streamed else []
    found = quality.encounter_problems(t.program_encounter, t.program_enrolment, t.concept, *earlier)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _plan(found))
    assert shuffled and not any(re.search(r"\b(observations|value_json)#", columns) for columns in shuffled)
    if streamed:
        assert found.filter("old").count() == earlier[0].distinct().count()


def test_each_different_answer_is_read_once(spark):
    # Made-up visits: a repeated concept, a null one and a copy of a visit.
    rows = [(1, [("a", '{"answer": 2}'), ("b", "?"), ("a", '{"answer": 2}')]), (2, [("a", '{"answer": 7}')]),
            (2, [("a", '{"answer": 7}')]), (3, None), (4, [(None, None), (None, '{"answer": "x"}')])]
    visits = spark.createDataFrame(rows, "id long, observations array<struct<concept_uuid: string, value_json: string>>")
    concepts = spark.createDataFrame([("a", "Weight")], "uuid string, name string")
    profile = quality.observation_profile(visits, concepts)
    assert {tuple(r) for r in profile.collect()} == {
        ("a", "Weight", 3, 2, 0, 2.0, 7.0, 2), ("b", None, 1, 1, 1, None, None, 1), (None, None, 2, 1, 1, None, None, 1)}
    assert "Expand" not in _plan(profile)       # which would copy every entry for each distinct count


def test_single_growth_visits_are_flattened_without_shuffling_their_answers(spark, sf0001):
    t = Tables(spark, sf0001)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _plan(nightly.flat_visits(t.program_encounter, t.concept)))
    assert shuffled and not any("observations#" in columns for columns in shuffled)


def test_growth_answers_are_grouped_once_shuffled(spark, sf0001):
    t = Tables(spark, sf0001)
    # Made-up visits without an id, a list, a known question or a readable answer, and one with two choices.
    asked = {r["name"]: r["uuid"] for r in t.concept.collect()}
    height, advice = asked["Height"], asked[followups.TREATMENT_ADVICE]
    lists = [(None, [(height, '{"answer": 80}')]), (1, None), (2, [("unknown", '{"answer": 80}'), (None, None)]),
             (3, [(height, "?"), (advice, None)]), (4, [(height, '{"answer": 80}'), (height, '{"answer": 81.5}')]),
             (5, [(advice, f'{{"answer": ["{height}"]}}')]), (6, [(advice, f'{{"answer": ["{height}", "{advice}"]}}')])]
    visits = spark.createDataFrame(
        [tuple({"id": i, "observations": o}.get(c) for c in PROGRAM_ENCOUNTER.names) for i, o in lists], PROGRAM_ENCOUNTER)
    flat = nightly.flat_visits(visits, t.concept)
    assert {r["id"]: (r["height"] and float(r["height"]), r["treatment_advice"]) for r in flat.collect()} == {
        None: (None, None), 1: (None, None), 2: (None, None), 3: (None, None), 4: (81.5, None), 5: (None, "Height"),
        6: (None, None)}
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _plan(flat))
    assert any("question#" in columns for columns in shuffled) and not any("max#" in columns for columns in shuffled)


def test_rules_take_along_only_the_answers_they_read(spark, sf0001):
    t = Tables(spark, sf0001)
    names = {r["uuid"]: r["name"] for r in t.concept.collect()}
    growth = followups.growth_frame(t.program_encounter, t.program_enrolment, t.individual, t.concept, None, None,
                                    followups.AS_OF)
    antenatal = followups.antenatal_frame(t.program_encounter, t.program_enrolment, t.concept, None, None)
    for frame, questions in ((growth, followups.GROWTH_QUESTIONS), (antenatal, followups.ANTENATAL_QUESTIONS)):
        found = frame.select(F.explode("observations.concept_uuid").alias("uuid")).distinct().collect()
        assert found and {names[r["uuid"]] for r in found} <= set(questions)
