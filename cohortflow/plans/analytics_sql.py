"""Reference SQL (DuckDB dialect) for the monitoring summaries, used by the tests.

Sequence jobs use ``lag``/``lead`` windows over whole enrolments and gaps-and-islands
grouping, and as-of lookups use ``LATERAL`` subqueries: the straightforward single-node forms of
what the Spark plans compute in buckets. Approximate jobs have no entry here; their tests check
the stated error bounds instead.
"""

from __future__ import annotations

from cohortflow.plans.followups_sql import DEC_ENROLMENTS, DEC_VISITS
from cohortflow.plans.report_sql import GROWTH_REPORT_BUILD_SQL

MONTHLY_VISIT_COUNTS_SQL = """
SELECT CAST(date_trunc('month', encounter_date_time) AS DATE) AS month, encounter_type,
       count(DISTINCT id) AS visits, count(DISTINCT program_enrolment_id) AS enrolments
FROM program_encounter WHERE is_voided = false AND encounter_date_time IS NOT NULL
GROUP BY ALL
"""

VISIT_TIMELINESS_SQL = """
SELECT DISTINCT id, encounter_type,
  CASE WHEN encounter_date_time < earliest_visit_date_time THEN 'early'
       WHEN encounter_date_time > max_visit_date_time THEN 'late' ELSE 'on_time' END AS timing,
  epoch_us(encounter_date_time - earliest_visit_date_time) / 86400000000.0 AS days_from_due
FROM program_encounter
WHERE is_voided = false AND encounter_date_time IS NOT NULL
  AND earliest_visit_date_time IS NOT NULL AND max_visit_date_time IS NOT NULL
"""

OVERDUE_VISITS_SQL = """
SELECT DISTINCT v.id, v.program_enrolment_id, v.individual_id, v.encounter_type,
  v.earliest_visit_date_time, v.max_visit_date_time,
  CAST(date_diff('day', CAST(v.max_visit_date_time AS DATE), {as_of}) AS INTEGER) AS days_overdue
FROM program_encounter v JOIN program_enrolment e ON e.id = v.program_enrolment_id
WHERE v.is_voided = false AND v.encounter_date_time IS NULL AND v.cancel_date_time IS NULL
  AND v.max_visit_date_time < CAST({as_of} AS TIMESTAMP)
  AND e.is_voided = false AND e.program_exit_date_time IS NULL
"""

DUPLICATE_SCHEDULED_VISITS_SQL = """
SELECT program_enrolment_id, encounter_type, CAST(earliest_visit_date_time AS DATE) AS due_day,
       count(DISTINCT id) AS visits, list_sort(list(DISTINCT id)) AS visit_ids
FROM program_encounter
WHERE is_voided = false AND encounter_date_time IS NULL AND cancel_date_time IS NULL
  AND earliest_visit_date_time IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 2
"""

_COUNTED_GROWTH = """
  SELECT v.*, a.block, CAST(date_trunc('month', v.encounter_date_time) AS DATE) AS month
  FROM child_growth_monitoring v
  LEFT JOIN individual i ON i.id = v.individual_id
  LEFT JOIN address a ON a.id = i.address_id AND a.is_voided = false
  WHERE v.is_voided = false AND v.encounter_date_time IS NOT NULL
"""

MONTHLY_STATUS_PREVALENCE_SQL = f"""
SELECT month, block, count(DISTINCT individual_id) AS children_measured,
  count(DISTINCT individual_id) FILTER (WHERE weight_for_height_status = 'SAM') AS sam_children,
  count(DISTINCT individual_id) FILTER (WHERE weight_for_height_status = 'MAM') AS mam_children,
  count(DISTINCT individual_id) FILTER (
    WHERE height_for_age_status IN ('Stunted', 'Severely Stunted')) AS stunted_children,
  count(DISTINCT individual_id) FILTER (
    WHERE weight_for_age_status IN ('Moderately Underweight', 'Severely Underweight'))
    AS underweight_children
FROM ({_COUNTED_GROWTH}) g GROUP BY month, block
"""

STATUS_DISAGREEMENT_SQL = """
SELECT id, individual_id, nutritional_status, weight_for_height_status
FROM child_growth_monitoring
WHERE is_voided = false AND encounter_date_time IS NOT NULL
  AND nutritional_status IS NOT NULL AND weight_for_height_status IS NOT NULL
  AND lower(trim(nutritional_status)) <> lower(trim(weight_for_height_status))
"""

UNMEASURED_CHILDREN_SQL = """
WITH kids AS (
  SELECT i.id FROM individual i
  WHERE i.is_voided = false AND i.date_of_birth IS NOT NULL AND i.date_of_birth <= {as_of}
    AND i.date_of_birth + INTERVAL 5 YEAR > {as_of}
    AND EXISTS (SELECT 1 FROM program_enrolment e WHERE e.individual_id = i.id
                AND e.program = 'Child' AND e.is_voided = false
                AND e.enrolment_date_time IS NOT NULL AND e.program_exit_date_time IS NULL)
), last AS (
  SELECT e.individual_id, CAST(max(v.encounter_date_time) AS DATE) AS d
  FROM child_growth_monitoring v JOIN program_enrolment e ON e.id = v.program_enrolment_id
  WHERE e.program = 'Child' AND v.is_voided = false AND v.encounter_date_time IS NOT NULL
    AND CAST(v.encounter_date_time AS DATE) <= {as_of}
  GROUP BY e.individual_id
)
SELECT k.id AS individual_id, l.d AS last_measurement_date
FROM kids k LEFT JOIN last l ON l.individual_id = k.id
WHERE l.d IS NULL OR date_diff('day', l.d, {as_of}) > {days}
"""

AGE_BAND_COUNTS_SQL = """
WITH kids AS (
  SELECT DISTINCT i.id, i.date_of_birth, i.address_id FROM individual i
  JOIN program_enrolment e ON e.individual_id = i.id AND e.program = 'Child'
       AND e.is_voided = false AND e.enrolment_date_time IS NOT NULL
       AND e.program_exit_date_time IS NULL
  WHERE i.is_voided = false
)
SELECT a.block,
  CAST(CASE WHEN k.date_of_birth IS NULL OR k.date_of_birth > {as_of} THEN NULL
       ELSE least(5, (SELECT max(n) FROM range(0, 200) r(n)
                      WHERE k.date_of_birth + to_years(CAST(n AS INTEGER)) <= {as_of})) END AS INTEGER)
    AS age_years,
  count(DISTINCT k.id) AS children
FROM kids k LEFT JOIN address a ON a.id = k.address_id AND a.is_voided = false
GROUP BY ALL
"""

AREA_NUTRITION_SUMMARY_SQL = f"""
SELECT block, gp, village_hamlet, count(*) AS children,
  count(date_of_measurement) AS measured,
  count(*) FILTER (WHERE sam = 'Yes') AS sam, count(*) FILTER (WHERE mam = 'Yes') AS mam,
  count(*) FILTER (WHERE severely_underweight = 'Yes') AS severely_underweight,
  count(*) FILTER (WHERE moderately_underweight = 'Yes') AS moderately_underweight,
  count(*) FILTER (WHERE severely_stunted = 'Yes') AS severely_stunted,
  count(*) FILTER (WHERE moderately_stunted = 'Yes') AS moderately_stunted,
  count(*) FILTER (WHERE relapse = 'Yes') AS relapse,
  count(*) FILTER (WHERE admitted_to_nrc_before = '1') AS admitted
FROM ({GROWTH_REPORT_BUILD_SQL}) r GROUP BY ALL
"""

NRC_ADMISSION_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', encounter_date_time) AS DATE) AS month, count(*) AS records,
  count(*) FILTER (WHERE admission_status = 'Admitted') AS admitted,
  count(DISTINCT individual_id) AS children,
  count(DISTINCT individual_id) FILTER (WHERE admission_status = 'Admitted') AS children_admitted
FROM child_nrc_admission WHERE is_voided = false GROUP BY ALL
"""

SAM_EPISODES_SQL = """
WITH s AS (
  SELECT *, row_number() OVER w AS pos,
    lead(encounter_date_time) OVER w AS next_time,
    weight_for_height_status = 'SAM' AS is_sam
  FROM child_growth_monitoring
  WHERE is_voided = false AND encounter_date_time IS NOT NULL
    AND weight_for_height_status IS NOT NULL
  WINDOW w AS (PARTITION BY program_enrolment_id ORDER BY encounter_date_time, id)
), isl AS (
  SELECT *, pos - row_number() OVER (PARTITION BY program_enrolment_id, is_sam
                                     ORDER BY encounter_date_time, id) AS grp
  FROM s
), ep AS (
  SELECT program_enrolment_id, grp,
    arg_min_null(individual_id, pos) AS individual_id,
    min(encounter_date_time) AS start_time, max(encounter_date_time) AS end_time,
    count(*) AS visits, arg_max_null(next_time, pos) AS recovered_time, min(pos) AS first_pos
  FROM isl WHERE is_sam GROUP BY program_enrolment_id, grp
)
SELECT program_enrolment_id,
  CAST(row_number() OVER (PARTITION BY program_enrolment_id ORDER BY first_pos) AS INTEGER)
    AS episode_no,
  individual_id, start_time, end_time, visits, recovered_time
FROM ep
"""

SAM_RECOVERY_TIME_SQL = f"""
SELECT CAST(date_trunc('month', start_time) AS DATE) AS start_month, count(*) AS episodes,
  count(recovered_time) AS recovered,
  avg(epoch_us(recovered_time - start_time) / 86400000000.0) AS mean_days_to_recovery
FROM ({SAM_EPISODES_SQL}) e GROUP BY ALL
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH s AS (
  SELECT program_enrolment_id, weight_for_height_status AS from_status,
    lead(weight_for_height_status) OVER w AS to_status, lead(id) OVER w AS next_id
  FROM child_growth_monitoring
  WHERE is_voided = false AND encounter_date_time IS NOT NULL
  WINDOW w AS (PARTITION BY program_enrolment_id ORDER BY encounter_date_time, id)
)
SELECT from_status, to_status, count(*) AS transitions,
       count(DISTINCT program_enrolment_id) AS enrolments
FROM s WHERE next_id IS NOT NULL GROUP BY ALL
"""

GROWTH_VELOCITY_SQL = """
WITH s AS (
  SELECT id, program_enrolment_id, encounter_date_time, weight,
    lag(id) OVER w AS prev_id, lag(encounter_date_time) OVER w AS prev_time,
    lag(weight) OVER w AS prev_weight
  FROM child_growth_monitoring
  WHERE is_voided = false AND encounter_date_time IS NOT NULL AND weight IS NOT NULL
  WINDOW w AS (PARTITION BY program_enrolment_id ORDER BY encounter_date_time, id)
)
SELECT id AS visit_id, program_enrolment_id, prev_id AS previous_visit_id,
  epoch_us(encounter_date_time - prev_time) / 86400000000.0 AS days_between,
  CAST(weight - prev_weight AS DECIMAL(18, 4)) AS weight_change,
  CASE WHEN encounter_date_time <> prev_time
       THEN CAST(weight - prev_weight AS DOUBLE) * 1000.0
            / (epoch_us(encounter_date_time - prev_time) / 86400000000.0) END AS grams_per_day
FROM s WHERE prev_id IS NOT NULL
"""

QRT_RESPONSE_TIME_SQL = """
SELECT s.id AS sam_visit_id, s.program_enrolment_id, r.id AS response_visit_id,
  epoch_us(r.encounter_date_time - s.encounter_date_time) / 86400000000.0 AS days_to_response
FROM child_growth_monitoring s
LEFT JOIN LATERAL (
  SELECT q.id, q.encounter_date_time FROM program_encounter q
  WHERE q.program_enrolment_id = s.program_enrolment_id AND q.encounter_type = 'QRT Child'
    AND q.is_voided = false AND q.encounter_date_time IS NOT NULL
    AND q.encounter_date_time >= s.encounter_date_time
  ORDER BY q.encounter_date_time, q.id LIMIT 1
) r ON true
WHERE s.is_voided = false AND s.encounter_date_time IS NOT NULL
  AND s.weight_for_height_status = 'SAM'
"""

PREGNANCY_ANC_SUMMARY_SQL = """
WITH d AS (
  SELECT v.program_enrolment_id, min(v.encounter_date_time) AS delivery_time
  FROM program_encounter v JOIN program_enrolment e ON e.id = v.program_enrolment_id
  WHERE e.program = 'Pregnancy' AND v.encounter_type = 'Delivery' AND v.is_voided = false
    AND v.encounter_date_time IS NOT NULL
  GROUP BY v.program_enrolment_id
)
SELECT d.program_enrolment_id, d.delivery_time,
  (SELECT count(DISTINCT a.id) FROM program_encounter a
   WHERE a.program_enrolment_id = d.program_enrolment_id AND a.encounter_type = 'ANC'
     AND a.is_voided = false AND a.encounter_date_time < d.delivery_time)
    AS anc_visits_before_delivery,
  f.t AS first_anc_time,
  epoch_us(d.delivery_time - f.t) / 86400000000.0 AS days_first_anc_to_delivery
FROM d LEFT JOIN LATERAL (
  SELECT min(a.encounter_date_time) AS t FROM program_encounter a
  WHERE a.program_enrolment_id = d.program_enrolment_id AND a.encounter_type = 'ANC'
    AND a.is_voided = false AND a.encounter_date_time < d.delivery_time
) f ON true
"""

ANAEMIA_MONTHLY_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (p.id) p.id, p.individual_id, p.encounter_date_time, d.value_number AS hb
  FROM program_encounter p JOIN {DEC_VISITS} d ON d.owner_id = p.id AND d.concept_name = 'Hb Value'
  WHERE p.encounter_type = 'ANC' AND p.is_voided = false AND p.encounter_date_time IS NOT NULL
    AND d.value_number IS NOT NULL
)
SELECT CAST(date_trunc('month', encounter_date_time) AS DATE) AS month, count(*) AS visits_with_hb,
  count(*) FILTER (WHERE hb < 7) AS severe_anaemia_visits,
  count(DISTINCT individual_id) FILTER (WHERE hb < 7) AS women_with_severe_anaemia,
  avg(hb) AS mean_hb
FROM v GROUP BY ALL
"""


def _latest_value(concept: str, col: str) -> str:
    return f"""(
  SELECT CASE WHEN fv.id IS NOT NULL THEN fv.{col} ELSE fe.{col} END FROM
    (SELECT 1) one
    LEFT JOIN (
      SELECT v.id, dv.{col} FROM program_encounter v JOIN {DEC_VISITS} dv ON dv.owner_id = v.id
      WHERE v.program_enrolment_id = e.id AND v.is_voided = false
        AND v.encounter_date_time IS NOT NULL AND dv.concept_name = '{concept}'
        AND (dv.value_number IS NOT NULL OR dv.value_text IS NOT NULL OR len(dv.value_coded) > 0)
      ORDER BY v.encounter_date_time DESC, v.id DESC LIMIT 1) fv ON true
    LEFT JOIN (
      SELECT de.{col} FROM {DEC_ENROLMENTS} de WHERE de.owner_id = e.id
        AND de.concept_name = '{concept}'
        AND (de.value_number IS NOT NULL OR de.value_text IS NOT NULL OR len(de.value_coded) > 0)
    ) fe ON true
)"""


HIGH_RISK_PREGNANCY_REGISTER_SQL = f"""
WITH anc AS (
  SELECT * FROM program_encounter
  WHERE encounter_type = 'ANC' AND is_voided = false AND encounter_date_time IS NOT NULL
), conds AS (
  SELECT v.program_enrolment_id AS eid, unnest(d.value_coded) AS c
  FROM anc v JOIN {DEC_VISITS} d ON d.owner_id = v.id AND d.concept_name = 'High risk condition'
  UNION ALL
  SELECT d.owner_id, unnest(d.value_coded) FROM {DEC_ENROLMENTS} d
  WHERE d.concept_name = 'High risk condition'
)
SELECT e.id AS program_enrolment_id, e.individual_id,
  {_latest_value('Hb Value', 'value_number')} AS latest_hb,
  {_latest_value('Is there a medical facillity intervention required for treatment?',
                 'value_coded')} AS intervention_required,
  coalesce((SELECT list_sort(list(DISTINCT c)) FROM conds WHERE conds.eid = e.id),
           CAST([] AS VARCHAR[])) AS high_risk_conditions,
  (SELECT max(a.encounter_date_time) FROM anc a WHERE a.program_enrolment_id = e.id)
    AS last_anc_time
FROM program_enrolment e
WHERE e.program = 'Pregnancy' AND e.program_exit_date_time IS NULL AND e.is_voided = false
  AND NOT EXISTS (SELECT 1 FROM program_encounter v WHERE v.program_enrolment_id = e.id
                  AND v.encounter_type = 'Delivery' AND v.is_voided = false
                  AND v.encounter_date_time IS NOT NULL)
"""

HOUSEHOLD_ROSTER_SQL = """
SELECT h.id AS household_id,
  (SELECT count(DISTINCT i.id) FROM group_subject g JOIN individual i ON i.id = g.member_subject_id
   WHERE g.group_subject_id = h.id AND g.is_voided = false AND i.is_voided = false) AS members,
  (SELECT count(DISTINCT i.id) FROM group_subject g JOIN individual i ON i.id = g.member_subject_id
   WHERE g.group_subject_id = h.id AND g.is_voided = false AND i.is_voided = false
     AND i.date_of_birth <= {as_of} AND i.date_of_birth + INTERVAL 5 YEAR > {as_of})
    AS children_under_5,
  (SELECT min(a.awc) FROM address a WHERE a.uuid = h.awc_name AND a.is_voided = false) AS awc
FROM household h WHERE h.is_voided = false
"""

FAMILY_CLUSTERS_SQL = """
WITH RECURSIVE edges AS (
  SELECT r.individual_a_id AS a, r.individual_b_id AS b FROM individual_relationship r
  WHERE r.is_voided = false
    AND r.individual_a_id IN (SELECT id FROM individual)
    AND r.individual_b_id IN (SELECT id FROM individual)
  UNION
  SELECT g1.member_subject_id, g2.member_subject_id
  FROM group_subject g1 JOIN group_subject g2 ON g1.group_subject_id = g2.group_subject_id
  JOIN household h ON h.id = g1.group_subject_id AND h.is_voided = false
  WHERE g1.is_voided = false AND g2.is_voided = false
    AND g1.member_subject_id IN (SELECT id FROM individual)
    AND g2.member_subject_id IN (SELECT id FROM individual)
), und AS (
  SELECT a, b FROM edges UNION SELECT b, a FROM edges
), reach(node, label) AS (
  SELECT id, id FROM individual
  UNION
  SELECT u.b, r.label FROM reach r JOIN und u ON u.a = r.node
), comp AS (
  SELECT node, min(label) AS cluster_id FROM reach GROUP BY node
)
SELECT node AS individual_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM comp
"""
