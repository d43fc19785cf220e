"""Generic operators against brute-force Python on small generated inputs.

The inputs are made up for the tests; one key holds far more rows than the others, like the
one long-followed enrolment in real data.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from cohortflow.operators.graph import connected_components
from cohortflow.operators.sequence import next_event_at_or_after, sequence_neighbours

EVENTS = StructType([StructField("k", LongType()), StructField("ts", TimestampNTZType()),
                     StructField("id", LongType()), StructField("v", StringType())])


def _events(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        k = 0 if rnd.random() < 0.5 else rnd.randint(1, 8)
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        rows.append((k, ts, i, rnd.choice(["SAM", "MAM", None])))
    return rows


def test_sequence_neighbours_matches_sorting(spark):
    rows = _events()
    df = spark.createDataFrame(rows, EVENTS)
    got = {r["id"]: (r["seq_pos"], r["prev_id"], r["next_id"], r["prev_v"])
           for r in sequence_neighbours(df, ["k"], "ts", "id", ["v"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            prev = seq[i - 1] if i else None
            nxt = seq[i + 1] if i + 1 < len(seq) else None
            want[r[2]] = (i + 1, prev and prev[2], nxt and nxt[2], prev and prev[3])
    assert got == want


def test_next_event_at_or_after_matches_scan(spark):
    rows = _events(400, seed=3)
    left = spark.createDataFrame([r for r in rows if r[2] % 3 == 0], EVENTS).select("k", "ts", "id")
    right = spark.createDataFrame([r for r in rows if r[2] % 3 != 0], EVENTS) \
        .select("k", "ts", F.col("id").alias("rid"))
    got = {r["id"]: (r["n"]["rid"] if r["n"] else None)
           for r in next_event_at_or_after(left, right, ["k"], "ts", ["ts", "rid"], "n").collect()}
    want = {}
    for k, ts, i, _ in rows:
        if i % 3:
            continue
        later = [(r[1], r[2]) for r in rows if r[2] % 3 and r[0] == k and r[1] >= ts]
        want[i] = min(later)[1] if later else None
    assert got == want


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 200))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(100, 160)]  # a long chain
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    nd = spark.createDataFrame([(n,) for n in nodes], "node long")
    ed = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(nd, ed).collect()}
    assert got == want


def test_scale_settings_grow_with_input():
    from cohortflow.session import scale_settings
    small, big = scale_settings(10 * 2**30), scale_settings(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
