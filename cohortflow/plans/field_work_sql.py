"""Reference SQL (DuckDB dialect) for the field staff's lists, used by the tests."""

from __future__ import annotations

from cohortflow.plans.followups_sql import PROPOSAL_FULFILMENT_SQL, PROPOSAL_SINK_DEDUP_SQL
from cohortflow.plans.report_sql import CENTRE_SQL, GEO_CTE, NAME

FIELD_VISIT_PLAN_SQL = f"""
WITH {GEO_CTE}, fulfilled AS (
  SELECT trigger_uuid, encounter_type FROM ({PROPOSAL_FULFILMENT_SQL}) f WHERE fulfilled
), candidates AS (
  SELECT DISTINCT 0 AS place, 'stored' AS source, program_enrolment_id, encounter_type, uuid AS source_uuid,
    earliest_visit_date_time AS earliest_date, max_visit_date_time AS max_date
  FROM program_encounter WHERE is_voided = false AND earliest_visit_date_time IS NOT NULL
    AND encounter_date_time IS NULL AND cancel_date_time IS NULL
  UNION ALL
  SELECT 1, 'proposed', e.id, d.encounter_type, d.trigger_uuid, d.earliest_date, d.max_date
  FROM ({PROPOSAL_SINK_DEDUP_SQL}) d JOIN program_enrolment e ON e.uuid = d.enrolment_uuid
  ANTI JOIN fulfilled f ON f.trigger_uuid = d.trigger_uuid AND f.encounter_type = d.encounter_type
)
SELECT c.program_enrolment_id, c.encounter_type,
  CAST(CASE WHEN c.encounter_type IN ('ANC', 'QRT PW') THEN date_trunc('month', c.earliest_date)
       ELSE c.earliest_date END AS DATE) AS slot,
  c.source, c.source_uuid, c.earliest_date, c.max_date,
  coalesce(c.max_date < CAST({{as_of}} AS TIMESTAMP), false) AS overdue, e.individual_id,
  CASE WHEN i.id IS NOT NULL THEN {NAME.format(a='i')} END AS person_name, v.village_hamlet, v.awc
FROM candidates c
JOIN program_enrolment e ON e.id = c.program_enrolment_id AND e.is_voided = false AND e.program_exit_date_time IS NULL
LEFT JOIN individual i ON i.id = e.individual_id
LEFT JOIN geo v ON v.beneficiary_id = e.individual_id
QUALIFY row_number() OVER (PARTITION BY 1, 2, 3 ORDER BY c.place, c.earliest_date, c.source_uuid) = 1
""".replace("PARTITION BY 1, 2, 3", "PARTITION BY c.program_enrolment_id, c.encounter_type, slot")

GROWTH_COVERAGE_MONTHLY_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS DATE) AS month_end
  FROM generate_series({{previous}}, {{new}} - INTERVAL 1 DAY, INTERVAL 1 MONTH) s(m)
), due AS (
  SELECT m.month, i.id, EXISTS (
    SELECT 1 FROM child_growth_monitoring g WHERE g.individual_id = i.id AND g.is_voided = false
      AND g.encounter_date_time >= m.month AND g.encounter_date_time < m.month_end) AS measured
  FROM months m, individual i
  WHERE i.is_voided = false AND i.date_of_birth < m.month_end AND i.date_of_birth + INTERVAL 5 YEAR > m.month
    AND EXISTS (SELECT 1 FROM program_enrolment e WHERE e.individual_id = i.id AND e.is_voided = false
      AND e.program = 'Child' AND e.enrolment_date_time < m.month_end
      AND (e.program_exit_date_time IS NULL OR e.program_exit_date_time >= m.month))
)
SELECT month, project_block, sector, awc, count(*) AS children_due, count_if(measured) AS children_measured,
  count_if(measured) / count(*) AS coverage
FROM due LEFT JOIN ({CENTRE_SQL}) c ON c.beneficiary_id = due.id GROUP BY ALL
"""


def _centres_at(cutoff: str) -> str:
    def state(entity: str, table: str) -> str:
        return (f"SELECT * EXCLUDE (id), {entity} AS id FROM {table} WHERE last_modified_date_time <= {cutoff} "
                f"QUALIFY row_number() OVER (PARTITION BY {entity} ORDER BY last_modified_date_time DESC, "
                f"{table}.id DESC) = 1")
    return (f"(WITH household AS ({state('household_id', 'household_history')}), "
            f"group_subject AS ({state('membership_id', 'group_subject_history')}) SELECT * FROM ({CENTRE_SQL}) c)")


HOUSEHOLD_CENTRE_CHANGES_SQL = f"""
SELECT i.id AS individual_id, o.project_block AS old_project_block, o.sector AS old_sector, o.awc AS old_awc,
  n.project_block AS new_project_block, n.sector AS new_sector, n.awc AS new_awc
FROM individual i LEFT JOIN {_centres_at("{previous}")} o ON o.beneficiary_id = i.id
LEFT JOIN {_centres_at("{new}")} n ON n.beneficiary_id = i.id
WHERE (o.project_block, o.sector, o.awc) IS DISTINCT FROM (n.project_block, n.sector, n.awc)
"""
