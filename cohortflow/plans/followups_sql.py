"""Reference SQL (DuckDB dialect) for the follow-up jobs, used by the tests as an independent check.

Observations are decoded by unnesting with ordinality and joining the concept table; the rules
use correlated subqueries per trigger, unlike the Spark plans' per-enrolment aggregates.
"""

from __future__ import annotations

NUMERIC_JSON = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UINTEGER', 'INTEGER')"


def _decode(source: str, id_col: str) -> str:
    """Decoded observation rows (owner id, concept name/uuid/type, typed values) of a table."""
    return f"""(
  SELECT owner_id, concept_uuid, concept_name, data_type,
    CASE WHEN data_type = 'Numeric' AND jt IN {NUMERIC_JSON}
         THEN CAST(json_extract(value_json, '$.answer') AS DOUBLE) END AS value_number,
    CASE WHEN data_type = 'Text' AND jt IS NOT NULL AND jt <> 'NULL'
         THEN json_extract_string(value_json, '$.answer') END AS value_text,
    CASE WHEN data_type = 'Coded' THEN (
      SELECT coalesce(list(c2.name ORDER BY a.pos), CAST([] AS VARCHAR[]))
      FROM unnest(uuids) WITH ORDINALITY AS a(u, pos) JOIN concept c2 ON c2.uuid = a.u)
    END AS value_coded
  FROM (
    SELECT o.owner_id, o.concept_uuid, c.name AS concept_name, c.data_type, o.value_json,
      CASE WHEN json_valid(o.value_json) THEN json_type(o.value_json, '$.answer') END AS jt,
      CASE WHEN json_valid(o.value_json) AND json_type(o.value_json, '$.answer') = 'ARRAY'
             THEN CAST(json_extract(o.value_json, '$.answer') AS VARCHAR[])
           WHEN json_valid(o.value_json) AND json_type(o.value_json, '$.answer') <> 'NULL'
             THEN [json_extract_string(o.value_json, '$.answer')] END AS uuids
    FROM (
      SELECT s.{id_col} AS owner_id, u.o.concept_uuid AS concept_uuid,
             u.o.value_json AS value_json, u.pos
      FROM (SELECT DISTINCT ON ({id_col}) {id_col}, observations FROM {source}) s,
           unnest(s.observations) WITH ORDINALITY AS u(o, pos)
      QUALIFY row_number() OVER (PARTITION BY s.{id_col}, u.o.concept_uuid ORDER BY u.pos DESC) = 1
    ) o JOIN concept c ON c.uuid = o.concept_uuid
  ) x
)"""


DEC_VISITS = _decode("program_encounter", "id")
DEC_ENROLMENTS = _decode("program_enrolment", "id")

DECODE_OBSERVATIONS_SQL = f"""
SELECT owner_id AS encounter_id, concept_uuid, concept_name, data_type, value_number, value_text,
       value_coded
FROM {DEC_VISITS} d
"""

OPEN_ENROLMENTS_SQL = """
SELECT e.id AS program_enrolment_id, e.individual_id
FROM program_enrolment e
WHERE e.program = 'Pregnancy' AND e.program_exit_date_time IS NULL
  AND NOT EXISTS (SELECT 1 FROM program_encounter v WHERE v.program_enrolment_id = e.id
                  AND v.encounter_type = 'Delivery' AND v.is_voided = false
                  AND v.encounter_date_time IS NOT NULL)
"""

MONTH_SLOT_TAKEN_SQL = """
SELECT DISTINCT program_enrolment_id, encounter_type,
       CAST(date_trunc('month', earliest_visit_date_time) AS DATE) AS slot_month
FROM program_encounter
WHERE is_voided = false AND cancel_date_time IS NULL AND earliest_visit_date_time IS NOT NULL
"""

DAY_SLOT_TAKEN_SQL = """
SELECT DISTINCT program_enrolment_id, encounter_type,
       CAST(earliest_visit_date_time AS DATE) AS slot_day
FROM program_encounter
WHERE is_voided = false AND earliest_visit_date_time IS NOT NULL
"""

LATEST_COMPLETED_VISIT_SQL = """
SELECT DISTINCT ON (program_enrolment_id, encounter_type)
       program_enrolment_id, encounter_type, id AS visit_id, uuid AS visit_uuid,
       encounter_date_time
FROM program_encounter
WHERE is_voided = false AND encounter_date_time IS NOT NULL
ORDER BY program_enrolment_id, encounter_type, encounter_date_time DESC, id DESC
"""


def _latest_observation(concept: str) -> str:
    return f"""
WITH dv AS (SELECT * FROM {DEC_VISITS} d WHERE concept_name = '{concept}'
            AND (value_number IS NOT NULL OR value_text IS NOT NULL OR len(value_coded) > 0)),
de AS (SELECT * FROM {DEC_ENROLMENTS} d WHERE concept_name = '{concept}'
            AND (value_number IS NOT NULL OR value_text IS NOT NULL OR len(value_coded) > 0)),
fromv AS (
  SELECT DISTINCT ON (v.program_enrolment_id) v.program_enrolment_id, v.id AS source_visit_id,
         dv.value_number, dv.value_text, dv.value_coded
  FROM program_encounter v JOIN dv ON dv.owner_id = v.id
  WHERE v.is_voided = false AND v.encounter_date_time IS NOT NULL
  ORDER BY v.program_enrolment_id, v.encounter_date_time DESC, v.id DESC
)
SELECT e.id AS program_enrolment_id,
       CASE WHEN f.program_enrolment_id IS NOT NULL THEN f.source_visit_id END AS source_visit_id,
       CASE WHEN f.program_enrolment_id IS NOT NULL THEN f.value_number ELSE de.value_number END
         AS value_number,
       CASE WHEN f.program_enrolment_id IS NOT NULL THEN f.value_text ELSE de.value_text END
         AS value_text,
       CASE WHEN f.program_enrolment_id IS NOT NULL THEN f.value_coded ELSE de.value_coded END
         AS value_coded
FROM program_enrolment e
LEFT JOIN fromv f ON f.program_enrolment_id = e.id
LEFT JOIN de ON de.owner_id = e.id
WHERE f.program_enrolment_id IS NOT NULL OR de.owner_id IS NOT NULL
"""


INTERVENTION = "Is there a medical facillity intervention required for treatment?"
LATEST_OBSERVATION_SQL = _latest_observation(INTERVENTION)


def _triggers(kind: str) -> str:
    return f"""trig AS (
  SELECT DISTINCT ON (v.id) v.*, e.uuid AS enrolment_uuid, e.individual_id AS enrolment_person,
    e.program AS enrolment_program, e.program_exit_date_time AS enrolment_exit,
    v.encounter_date_time AS t_time,
    CAST(date_trunc('month', coalesce(v.earliest_visit_date_time, v.encounter_date_time))
         + INTERVAL 1 MONTH AS TIMESTAMP) AS m_time
  FROM program_encounter v JOIN program_enrolment e ON e.id = v.program_enrolment_id
  WHERE v.encounter_type = '{kind}' AND v.is_voided = false AND v.encounter_date_time IS NOT NULL
    AND v.last_modified_date_time > {{previous}} AND v.last_modified_date_time <= {{new}}
  ORDER BY v.id
)"""


def _val(col: str, concept: str) -> str:
    return (f"(SELECT max({col}) FROM {DEC_VISITS} d "
            f"WHERE d.owner_id = t.id AND d.concept_name = '{concept}')")


ANTENATAL_FRAME = f"""
WITH {_triggers('ANC')},
interv AS ({LATEST_OBSERVATION_SQL}),
f AS (
  SELECT t.uuid AS trigger_uuid, t.enrolment_uuid, t.t_time, t.m_time, t.program_enrolment_id,
    coalesce({_val('value_number', 'Hb Value')} < 7, false) AS anaemic,
    coalesce(list_contains({_val('value_coded',
             'Did the ANM recommend for a medical facility intervention?')}, 'Yes'), false)
      AS recommended,
    coalesce(len({_val('value_coded', 'High risk condition')}) > 0, false) AS high_risk,
    coalesce((SELECT list_contains(i.value_coded, 'Yes') FROM interv i
              WHERE i.program_enrolment_id = t.program_enrolment_id), false) AS intervention,
    coalesce(t.id = (SELECT v2.id FROM program_encounter v2
                     WHERE v2.program_enrolment_id = t.program_enrolment_id
                       AND v2.encounter_type = 'ANC' AND v2.is_voided = false
                       AND v2.encounter_date_time IS NOT NULL
                     ORDER BY v2.encounter_date_time DESC, v2.id DESC LIMIT 1), false) AS is_edit,
    (t.enrolment_program = 'Pregnancy' AND t.enrolment_exit IS NULL
     AND NOT EXISTS (SELECT 1 FROM program_encounter dv WHERE dv.program_enrolment_id = t.program_enrolment_id
                     AND dv.encounter_type = 'Delivery' AND dv.is_voided = false
                     AND dv.encounter_date_time IS NOT NULL)) AS is_open,
    EXISTS (SELECT 1 FROM program_encounter s WHERE s.program_enrolment_id = t.program_enrolment_id
            AND s.encounter_type = 'ANC' AND s.is_voided = false AND s.cancel_date_time IS NULL
            AND date_trunc('month', s.earliest_visit_date_time) = date_trunc('month', t.m_time))
      AS anc_taken,
    EXISTS (SELECT 1 FROM program_encounter s WHERE s.program_enrolment_id = t.program_enrolment_id
            AND s.encounter_type = 'QRT PW' AND s.is_voided = false AND s.cancel_date_time IS NULL
            AND date_trunc('month', s.earliest_visit_date_time) = date_trunc('month', t.t_time))
      AS qrt_taken
  FROM trig t
),
g AS (
  SELECT *, (NOT qrt_taken AND (anaemic OR intervention OR recommended)) AS escalate FROM f
)"""

ANTENATAL_RISK_FLAGS_SQL = ANTENATAL_FRAME + """
SELECT trigger_uuid, enrolment_uuid, anaemic, intervention, recommended, is_edit, high_risk FROM g
"""

ANC_ROWS = """
SELECT trigger_uuid, enrolment_uuid, 'ANC' AS name, 'ANC' AS encounter_type, m_time AS earliest_date,
       CAST(m_time + INTERVAL 1 MONTH - INTERVAL 1 MILLISECOND AS TIMESTAMP) AS max_date
FROM g WHERE is_open AND NOT anc_taken"""

QRT_PW_ROWS = """
SELECT trigger_uuid, enrolment_uuid, 'QRT PW', 'QRT PW', t_time, t_time + INTERVAL 30 DAY
FROM g WHERE is_open AND escalate"""

PW_HOME_ROWS = """
SELECT trigger_uuid, enrolment_uuid, 'PW Home Visit', 'PW Home Visit', m_time,
       m_time + INTERVAL 7 DAY
FROM g WHERE is_open AND NOT escalate AND high_risk AND NOT is_edit AND NOT intervention
  AND NOT recommended"""

ANTENATAL_NEXT_VISIT_SQL = ANTENATAL_FRAME + ANC_ROWS
ANTENATAL_ESCALATION_SQL = ANTENATAL_FRAME + QRT_PW_ROWS.replace(
    "SELECT trigger_uuid, enrolment_uuid, 'QRT PW', 'QRT PW', t_time, t_time + INTERVAL 30 DAY",
    "SELECT trigger_uuid, enrolment_uuid, 'QRT PW' AS name, 'QRT PW' AS encounter_type, "
    "t_time AS earliest_date, t_time + INTERVAL 30 DAY AS max_date")
ANTENATAL_HOME_VISIT_SQL = ANTENATAL_FRAME + """
SELECT trigger_uuid, enrolment_uuid, 'PW Home Visit' AS name, 'PW Home Visit' AS encounter_type,
       m_time AS earliest_date, m_time + INTERVAL 7 DAY AS max_date
FROM g WHERE is_open AND NOT escalate AND high_risk AND NOT is_edit AND NOT intervention
  AND NOT recommended"""
ANTENATAL_SCHEDULE_SQL = ANTENATAL_FRAME + ANC_ROWS + "\nUNION ALL" + QRT_PW_ROWS + \
    "\nUNION ALL" + PW_HOME_ROWS

GROWTH_FRAME = f"""
WITH {_triggers('Growth Monitoring')},
f AS (
  SELECT t.uuid AS trigger_uuid, t.enrolment_uuid, t.t_time, t.m_time,
    EXISTS (SELECT 1 FROM program_encounter s WHERE s.program_enrolment_id = t.program_enrolment_id
            AND s.encounter_type = 'Growth Monitoring' AND s.is_voided = false
            AND CAST(s.earliest_visit_date_time AS DATE) = CAST(t.m_time AS DATE)) AS blocked,
    coalesce((SELECT p.date_of_birth + INTERVAL 5 YEAR > {{as_of}} FROM individual p
              WHERE p.id = t.enrolment_person), false) AS young,
    {_val('value_coded', 'What is the treatment advise for the SAM/MAM/GF2 child?')} AS advice,
    {_val('value_text', 'Nutritional Status')} AS status,
    {_val('value_text', 'Growth Faltering')} AS faltering
  FROM trig t
),
g AS (
  SELECT *,
    coalesce(len(advice) > 0, false) AS advice_present,
    coalesce(len(advice) = 1 AND advice[1] = 'Treatment at home', false) AS advice_home,
    coalesce(status = 'SAM', false) AS status_sam,
    coalesce(faltering = 'GF1', false) AS gf1
  FROM f
),
h AS (
  SELECT *, ((advice_present AND NOT advice_home) OR status_sam) AS escalate FROM g
)"""

GM_ROWS = """
SELECT trigger_uuid, enrolment_uuid, 'Growth Monitoring' AS name,
       'Growth Monitoring' AS encounter_type, m_time AS earliest_date,
       m_time + INTERVAL 30 DAY AS max_date
FROM h WHERE NOT blocked AND young"""

QRT_CHILD_ROWS = """
SELECT trigger_uuid, enrolment_uuid, 'QRT Child' AS name, 'QRT Child' AS encounter_type,
       t_time AS earliest_date, t_time + INTERVAL 30 DAY AS max_date
FROM h WHERE NOT blocked AND escalate"""

CHILD_HOME_ROWS = """
SELECT trigger_uuid, enrolment_uuid, 'Child Home Visit' AS name,
       'Child Home Visit' AS encounter_type, t_time + INTERVAL 15 DAY AS earliest_date,
       t_time + INTERVAL 22 DAY AS max_date
FROM h WHERE NOT blocked AND NOT escalate AND NOT status_sam AND (advice_home OR gf1)"""

GROWTH_NEXT_VISIT_SQL = GROWTH_FRAME + GM_ROWS
GROWTH_ESCALATION_SQL = GROWTH_FRAME + QRT_CHILD_ROWS
GROWTH_HOME_VISIT_SQL = GROWTH_FRAME + CHILD_HOME_ROWS
GROWTH_SCHEDULE_SQL = GROWTH_FRAME + GM_ROWS + "\nUNION ALL" + QRT_CHILD_ROWS + \
    "\nUNION ALL" + CHILD_HOME_ROWS
GROWTH_SCHEDULE_AGE_GATED_SQL = GROWTH_FRAME + GM_ROWS + "\nUNION ALL" + \
    QRT_CHILD_ROWS + " AND young\nUNION ALL" + CHILD_HOME_ROWS + " AND young"


def _all_proposals() -> str:
    anc = ANTENATAL_SCHEDULE_SQL
    gro = GROWTH_SCHEDULE_SQL
    return f"SELECT * FROM ({anc}) a UNION ALL SELECT * FROM ({gro}) b"


PROPOSAL_SINK_DEDUP_SQL = f"""
WITH p AS ({_all_proposals()}),
tt AS (SELECT uuid, min(encounter_date_time) AS trigger_time FROM program_encounter GROUP BY uuid),
s AS (
  SELECT p.*, tt.trigger_time,
    CASE WHEN p.encounter_type IN ('ANC', 'QRT PW')
         THEN CAST(date_trunc('month', p.earliest_date) AS DATE)
         ELSE CAST(p.earliest_date AS DATE) END AS slot
  FROM p LEFT JOIN tt ON tt.uuid = p.trigger_uuid
)
SELECT DISTINCT ON (enrolment_uuid, encounter_type, slot)
       trigger_uuid, enrolment_uuid, name, encounter_type, earliest_date, max_date, slot
FROM s ORDER BY enrolment_uuid, encounter_type, slot, trigger_time NULLS FIRST, trigger_uuid
"""

CENTRE_WORKLIST_SQL = f"""
WITH d AS ({PROPOSAL_SINK_DEDUP_SQL}),
centre AS (
  SELECT DISTINCT ON (person) person, awc FROM (
    SELECT gs.member_subject_id AS person, h.id AS hh_id, a.project_block, a.sector, a.awc
    FROM group_subject gs
    JOIN household h ON h.id = gs.group_subject_id AND h.is_voided = false
    LEFT JOIN address a ON a.uuid = h.awc_name AND a.is_voided = false
    WHERE gs.is_voided = false
  ) c ORDER BY person, hh_id, project_block NULLS FIRST, sector NULLS FIRST, awc NULLS FIRST
)
SELECT c.awc, CAST(date_trunc('month', d.earliest_date) AS DATE) AS month, d.encounter_type,
       count(*) AS proposals
FROM d LEFT JOIN program_enrolment e ON e.uuid = d.enrolment_uuid
LEFT JOIN centre c ON c.person = e.individual_id
GROUP BY ALL
"""

PROPOSAL_FULFILMENT_SQL = f"""
WITH p AS ({_all_proposals()})
SELECT p.trigger_uuid, p.enrolment_uuid, p.encounter_type, p.earliest_date, p.max_date,
  f.uuid IS NOT NULL AS fulfilled, f.uuid AS fulfilling_visit_uuid
FROM p
LEFT JOIN LATERAL (
  SELECT v.uuid FROM program_encounter v JOIN program_enrolment e ON e.id = v.program_enrolment_id
  WHERE e.uuid = p.enrolment_uuid AND v.encounter_type = p.encounter_type
    AND v.is_voided = false AND v.encounter_date_time IS NOT NULL
    AND v.encounter_date_time >= p.earliest_date AND v.encounter_date_time <= p.max_date
  ORDER BY v.encounter_date_time, v.uuid LIMIT 1
) f ON true
"""


def _as_of_trigger(frame: str) -> str:
    """The rule SQL with every history lookup cut at the trigger's own modification time."""
    cut = frame.replace(
        "AND v.last_modified_date_time > {previous} AND v.last_modified_date_time <= {new}", "")
    for alias in ("v2", "dv", "s"):
        cut = cut.replace(f"WHERE {alias}.program_enrolment_id = t.program_enrolment_id",
                          f"WHERE {alias}.program_enrolment_id = t.program_enrolment_id "
                          f"AND {alias}.last_modified_date_time <= t.last_modified_date_time")
    cut = cut.replace("> {as_of}", "> CAST(t.last_modified_date_time AS DATE)")
    cut = cut.replace(
        "coalesce((SELECT list_contains(i.value_coded, 'Yes') FROM interv i\n"
        "              WHERE i.program_enrolment_id = t.program_enrolment_id), false)",
        f"""coalesce(list_contains(coalesce(
      (SELECT dv2.value_coded FROM program_encounter v3 JOIN {DEC_VISITS} dv2 ON dv2.owner_id = v3.id
       WHERE v3.program_enrolment_id = t.program_enrolment_id AND v3.is_voided = false
         AND v3.encounter_date_time IS NOT NULL
         AND v3.last_modified_date_time <= t.last_modified_date_time
         AND dv2.concept_name = '{INTERVENTION}' AND len(dv2.value_coded) > 0
       ORDER BY v3.encounter_date_time DESC, v3.id DESC LIMIT 1),
      (SELECT de2.value_coded FROM {DEC_ENROLMENTS} de2 WHERE de2.owner_id = t.program_enrolment_id
         AND de2.concept_name = '{INTERVENTION}' AND len(de2.value_coded) > 0)), 'Yes'), false)""")
    cut = cut.replace("interv AS (" + LATEST_OBSERVATION_SQL + "),", "")
    return cut


STREAM_FOLLOW_UPS_SQL = (
    "SELECT * FROM (" + _as_of_trigger(ANTENATAL_SCHEDULE_SQL) + ") a UNION ALL SELECT * FROM ("
    + _as_of_trigger(GROWTH_SCHEDULE_SQL) + ") b")
