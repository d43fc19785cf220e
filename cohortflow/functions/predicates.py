"""Row-state predicates: live, completed, changed in a window, and null-safe flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.dates import ntz_literal


def live(df_or_prefix: str = "") -> Column:
    """Not soft-deleted. A null ``is_voided`` is not live."""
    return F.col(f"{df_or_prefix}is_voided") == F.lit(False)


def completed(prefix: str = "") -> Column:
    """The visit has an actual date-time."""
    return F.col(f"{prefix}encounter_date_time").isNotNull()


def changed(col: str | Column, previous: dt.datetime | None,
            new: dt.datetime | None) -> Column:
    """``previous < col <= new``; a missing bound is open. Bare comparisons reach the scan."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if previous is not None:
        cond = cond & (c > ntz_literal(previous))
    if new is not None:
        cond = cond & (c <= ntz_literal(new))
    return cond


def changed_any(cols: list[str], previous: dt.datetime | None,
                new: dt.datetime | None) -> Column:
    """True when any of the columns lies in the window."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | changed(c, previous, new)
    return cond


def flag(cond: Column) -> Column:
    """Two-valued logic: a null condition counts as false (so it can be safely negated)."""
    return F.coalesce(cond, F.lit(False))


def yes_no(cond: Column) -> Column:
    """'Yes' when the condition holds, else 'No' (including null)."""
    return F.when(flag(cond), F.lit("Yes")).otherwise(F.lit("No"))
