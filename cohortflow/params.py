"""Default run parameters of the jobs.

The jobs take these as arguments; the defaults below are what the ``*_job(spark, sf_dir)``
entry points use when they are run without arguments.
"""

from __future__ import annotations

import datetime as dt

# Change window (previous, new]: a row is changed when previous < last_modified <= new.
DEFAULT_PREVIOUS = dt.datetime(2025, 7, 1, 0, 0, 0)
DEFAULT_NEW = dt.datetime(2026, 1, 1, 0, 0, 0)
# Moments at which the report's history keeps a snapshot, ascending.
DEFAULT_CUTOFFS = (DEFAULT_PREVIOUS, dt.datetime(2025, 10, 1), DEFAULT_NEW)
# Reference date for ages, the relapse boundary and overdue visits.
DEFAULT_AS_OF = dt.date(2026, 1, 15)
# Relapse look-back in months before the first day of as_of's month.
DEFAULT_RELAPSE_MONTHS = 1
# Days without a measurement after which a child is listed as unmeasured.
DEFAULT_UNMEASURED_DAYS = 60


def sql_params(
    previous: dt.datetime = DEFAULT_PREVIOUS,
    new: dt.datetime = DEFAULT_NEW,
    as_of: dt.date = DEFAULT_AS_OF,
    days: int = DEFAULT_UNMEASURED_DAYS,
) -> dict[str, str]:
    """Literal SQL spellings of the parameters, for the reference SQL templates."""
    return {
        "previous": f"TIMESTAMP '{previous:%Y-%m-%d %H:%M:%S}'",
        "new": f"TIMESTAMP '{new:%Y-%m-%d %H:%M:%S}'",
        "as_of": f"DATE '{as_of:%Y-%m-%d}'",
        "days": str(int(days)),
    }


def render_sql(template: str, **overrides) -> str:
    """Fill ``{previous}``, ``{new}``, ``{as_of}`` and ``{days}`` in a SQL template."""
    return template.format(**sql_params(**overrides))
