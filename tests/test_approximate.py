"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import calendar
import math

import duckdb

from cohortflow.plans import analytics
from tests.oracle import TABLES


def _con(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = 0 if n <= 100 else 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
    return any(abs(r - target) <= slack for r in ranks)


def test_sync_lag_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = analytics.sync_lag_quantiles_job(spark, base).collect()
    con = _con(base)
    for r in got:
        lags = [x[0] for x in con.execute(
            "SELECT DISTINCT ON (id) epoch_us(last_modified_date_time - encounter_date_time)"
            " / 3600000000.0 FROM program_encounter WHERE is_voided = false AND"
            " encounter_date_time IS NOT NULL AND encounter_type = ?", [r["encounter_type"]]
        ).fetchall()]
        assert r["visits"] == len(lags)
        for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")]:
            assert _rank_ok(lags, q, r[col]), (r["encounter_type"], q)


def test_approx_children_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {(r["month"], r["block"]): r["children"]
              for r in analytics.approx_children_by_area_month_job(spark, base).collect()}
    exact = {(r["month"], r["block"]): r["children_measured"]
             for r in analytics.monthly_status_prevalence_job(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v), k


def test_weight_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = _con(base)
    weights = {}
    rows = con.execute(
        "SELECT i.gender, i.date_of_birth, CAST(v.encounter_date_time AS DATE), "
        "CAST(v.weight AS DOUBLE) FROM child_growth_monitoring v JOIN individual i "
        "ON i.id = v.individual_id WHERE v.is_voided = false AND v.encounter_date_time IS NOT NULL"
        " AND v.weight IS NOT NULL AND i.date_of_birth IS NOT NULL").fetchall()
    for g, born, day, w in rows:
        m = (day.year - born.year) * 12 + day.month - born.month
        y, mo = divmod(born.month - 1 + m, 12)
        d = min(born.day, calendar.monthrange(born.year + y, mo + 1)[1])
        if (born.year + y, mo + 1, d) > (day.year, day.month, day.day):
            m -= 1
        if 0 <= m <= 59:
            weights.setdefault((g, m), []).append(w)
    got = analytics.weight_quantiles_by_age_job(spark, base).collect()
    assert {(r["gender"], r["age_months"]) for r in got} == set(weights)
    for r in got:
        vals = weights[(r["gender"], r["age_months"])]
        assert r["visits"] == len(vals)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(vals, q, r[col]), (r["gender"], r["age_months"], q)
