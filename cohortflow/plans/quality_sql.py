"""Reference SQL (DuckDB dialect) for the data-quality jobs, used by the tests."""

from __future__ import annotations

OBSERVATION_PROFILE_SQL = """
WITH e AS (
  SELECT s.id, u.o.concept_uuid AS concept_uuid, u.o.value_json AS value_json
  FROM (SELECT DISTINCT ON (id) id, observations FROM program_encounter) s,
       unnest(s.observations) AS u(o)
), p AS (
  SELECT *, CASE WHEN json_valid(value_json) THEN json_type(value_json, '$.answer') END AS jt
  FROM e
)
SELECT p.concept_uuid, (SELECT min(c.name) FROM concept c WHERE c.uuid = p.concept_uuid)
    AS concept_name,
  count(*) AS entries, count(DISTINCT id) AS encounters,
  count(*) FILTER (WHERE jt IS NULL) AS unparseable,
  min(CASE WHEN jt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
      THEN CAST(json_extract(value_json, '$.answer') AS DOUBLE) END) AS min_number,
  max(CASE WHEN jt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
      THEN CAST(json_extract(value_json, '$.answer') AS DOUBLE) END) AS max_number,
  count(DISTINCT value_json) AS distinct_values
FROM p GROUP BY p.concept_uuid
"""


def _ref(src: str, col: str, dst: str, key: str) -> str:
    return f"""
SELECT '{src}.{col}' AS reference, count(*) AS non_null_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {dst} d WHERE d.{key} = s.{col}))
    AS unresolved_rows
FROM {src} s WHERE s.{col} IS NOT NULL"""


REFERENCE_INTEGRITY_CHECK_SQL = "\nUNION ALL".join(_ref(*r) for r in [
    ("individual", "address_id", "address", "id"),
    ("program_enrolment", "individual_id", "individual", "id"),
    ("program_encounter", "individual_id", "individual", "id"),
    ("child_nrc_admission", "individual_id", "individual", "id"),
    ("group_subject", "member_subject_id", "individual", "id"),
    ("individual_relationship", "individual_a_id", "individual", "id"),
    ("individual_relationship", "individual_b_id", "individual", "id"),
    ("program_encounter", "program_enrolment_id", "program_enrolment", "id"),
    ("child_growth_monitoring", "program_enrolment_id", "program_enrolment", "id"),
    ("group_subject", "group_subject_id", "household", "id"),
    ("household", "awc_name", "address", "uuid"),
    ("individual_relationship", "relationship_type_id", "individual_relationship_type", "id"),
])

VALIDATE_ENCOUNTERS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS copies FROM program_encounter
), j AS (
  SELECT v.*, e.id AS eid, e.individual_id AS eperson, e.program AS eprogram,
    CASE WHEN v.encounter_type IN ('Growth Monitoring', 'QRT Child', 'Child Home Visit')
         THEN 'Child'
         WHEN v.encounter_type IN ('ANC', 'QRT PW', 'PW Home Visit', 'Delivery')
         THEN 'Pregnancy' END AS need
  FROM v LEFT JOIN program_enrolment e ON e.id = v.program_enrolment_id
), o AS (
  SELECT j.id, u.o.concept_uuid AS cu, u.o.value_json AS vj,
    c.uuid IS NOT NULL AS known_concept, c.data_type,
    CASE WHEN json_valid(u.o.value_json) THEN json_type(u.o.value_json, '$.answer') END AS jt
  FROM j, unnest(j.observations) AS u(o)
  LEFT JOIN concept c ON c.uuid = u.o.concept_uuid
)
SELECT id, 'repeated_row' AS problem FROM j WHERE copies > 1
UNION ALL SELECT id, 'unknown_enrolment' FROM j WHERE eid IS NULL
UNION ALL SELECT id, 'individual_mismatch' FROM j
  WHERE eid IS NOT NULL AND individual_id IS DISTINCT FROM eperson
UNION ALL SELECT id, 'type_not_in_program' FROM j
  WHERE eid IS NOT NULL AND need IS NOT NULL AND eprogram IS DISTINCT FROM need
UNION ALL SELECT id, 'null_observations' FROM j WHERE observations IS NULL
UNION ALL SELECT DISTINCT id, 'unknown_concept' FROM o WHERE NOT known_concept
UNION ALL SELECT id, 'repeated_concept' FROM o GROUP BY id HAVING count(*) > count(DISTINCT cu)
UNION ALL SELECT DISTINCT id, 'malformed_value' FROM o WHERE jt IS NULL
UNION ALL SELECT DISTINCT id, 'non_numeric_value' FROM o
  WHERE data_type = 'Numeric' AND jt IS NOT NULL
    AND jt NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
UNION ALL SELECT id, 'completed_and_cancelled' FROM j
  WHERE encounter_date_time IS NOT NULL AND cancel_date_time IS NOT NULL
"""
