"""Reference SQL (DuckDB dialect) for the nightly jobs, used by the tests."""

from __future__ import annotations

from cohortflow.plans.followups_sql import DECODE_OBSERVATIONS_SQL
from cohortflow.plans.nightly import GROWTH_QUESTIONS
from cohortflow.plans.quality_sql import VALIDATE_ENCOUNTERS_SQL
from cohortflow.plans.report_sql import GROWTH_REPORT_BUILD_SQL, cut_sources
from cohortflow.sources.schemas import CHILD_GROWTH_MONITORING


def _answer(column: str) -> str:
    if CHILD_GROWTH_MONITORING[column].dataType.typeName() == "decimal":
        value = "CAST(d.value_number AS DECIMAL(18, 4))"
    else:
        value = "coalesce(d.value_text, CASE WHEN len(d.value_coded) = 1 THEN d.value_coded[1] END)"
    return (f"(SELECT {value} FROM answers d WHERE d.encounter_id = v.id "
            f"AND d.concept_name = '{GROWTH_QUESTIONS[column]}') AS {column}")


FLATTEN_GROWTH_VISITS_SQL = f"""
WITH answers AS MATERIALIZED ({DECODE_OBSERVATIONS_SQL})
SELECT {", ".join(_answer(c) if c in GROWTH_QUESTIONS else f"v.{c}" for c in CHILD_GROWTH_MONITORING.names)}
FROM (SELECT DISTINCT ON (id) * FROM program_encounter) v WHERE v.encounter_type = 'Growth Monitoring'
"""

# Visits with a problem that keeps them out are left out before anything else reads the table.
NIGHTLY_RUN_SQL = cut_sources(f"""
WITH held_back AS MATERIALIZED (
  SELECT id FROM ({VALIDATE_ENCOUNTERS_SQL}) p WHERE problem NOT IN ('repeated_row', 'repeated_concept')
), flat AS MATERIALIZED ({FLATTEN_GROWTH_VISITS_SQL}),
child_growth_monitoring AS (SELECT * FROM flat WHERE id NOT IN (SELECT id FROM held_back))
SELECT * FROM ({GROWTH_REPORT_BUILD_SQL}) r
""", "{new}")
