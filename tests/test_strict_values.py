"""Values that are no strict JSON object, components of awkward shapes, and a new reference month."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortflow.functions.observations import answer_number, answer_text, has_answer_key
from cohortflow.operators.graph import connected_components
from cohortflow.plans import followups
from cohortflow.sources.tables import Tables
from tests.oracle import multiset


def test_only_strict_objects_have_an_answer(spark):
    good = [('{"answer": 5}', 5.0), ('{"answer":-0.25}', -0.25), ('{"answer": 1e3}', 1000.0), ('{"answer": 007}', None),
            (' {"other": [1], "answer": 5} ', 5.0), ('{"answer": "5"}', None), ('{"answer": "a\\"]"}', None)]
    bad = ["{'answer': 5}", '{"answer": 5} x', '{"answer": 5}{"answer": 6}', '{"answer": 5}, {"answer": 6}',
           '{"answer": 5', "[1]", "", None, '{"answer": 5}] x', '{"answer": 5}, {"end": 1}] x', '{"answer": 5}}',
           '{"answer": "a\nb"}']
    rows = spark.createDataFrame([(v,) for v in [v for v, _ in good] + bad], "v string").select(
        answer_number("v"), has_answer_key("v"), answer_text(F.col("v"))).collect()
    assert [r[0] for r in rows] == [n for _, n in good] + [None] * len(bad)
    assert [r[1] for r in rows] == [v != '{"answer": 007}' for v, _ in good] + [False] * len(bad)
    assert [r[2] for r in rows[4:7]] == ["5", "5", 'a"]'] and {r[2] for r in rows[7:]} == {None}


def test_a_large_dictionary_decodes_like_a_small_one(spark, sf0001):
    t = Tables(spark, sf0001)
    more = spark.range(50_001).select(
        F.concat(F.lit("c"), "id").alias("uuid"), F.concat(F.lit("name "), "id").alias("name"),
        F.when(F.col("id") % 2 == 0, "NA").otherwise("Coded").alias("data_type"),
        F.lit(None).cast("array<string>").alias("answers"), F.lit(False).alias("is_voided"))
    rows = [(-1, [("c7", '{"answer": ["c50000", "unknown", "c2"]}'), ("c9", '{"answer": "c4"}'),
                  ("c11", '{"answer": []}'), ("c13", '{"answer": "gone"}'), ("c15", '{"answer": ["c2"'),
                  ("c9", '{"answer": "c6"}')])]
    made_up = spark.createDataFrame(rows, "id long, observations array<struct<concept_uuid: string, value_json: string>>")
    visits = t.program_encounter.select("id", "observations").limit(200)
    found = followups.decode_observations(visits.unionByName(made_up), t.concept.unionByName(more))
    assert {r["concept_uuid"]: r["value_coded"] for r in found.filter("encounter_id = -1").collect()} == {
        "c7": ["name 50000", "name 2"], "c9": ["name 6"], "c11": [], "c13": [], "c15": None}
    before = followups.decode_observations(visits, t.concept)
    assert multiset(before.collect()) == multiset(found.filter("encounter_id >= 0").collect())


def test_components_equal_union_find(spark):
    rnd = random.Random(7)
    graphs = [[(1, 5), (3, 5), (3, 6), (2, 6)]]
    graphs += [[(rnd.randrange(14), rnd.randrange(14)) for _ in range(rnd.randrange(12))] for _ in range(3)]
    for edges in graphs:
        group = list(range(14))
        for a, b in edges:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
        nodes = spark.createDataFrame([(i,) for i in range(14)], "node long")
        found = connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()
        assert sorted(map(tuple, found)) == list(enumerate(group))
