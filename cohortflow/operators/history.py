"""Per-key summaries of visit histories, all as aggregations.

Aggregations combine partially on the map side before the shuffle, so a key that holds a
large share of all rows (one long-followed child, one busy enrolment) costs one partial row
per task instead of one oversized task. Top-1-per-key is therefore written as
``max(struct(order..., payload...))`` rather than a ``row_number`` window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   payload: list[str], name: str = "latest") -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order`` tuple.

    ``order`` is compared left to right (nulls lowest), so ties on the first column are broken
    by the next ones. The result has ``keys`` plus one struct column ``name``.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(p).alias(p) for p in payload]
    return df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(name))


def last_time_when(df: DataFrame, keys: list[str], ts: str,
                   conditions: dict[str, Column]) -> DataFrame:
    """Per key, the greatest ``ts`` among rows meeting each condition (one column each)."""
    return df.groupBy(*keys).agg(
        *[F.max(F.when(cond, F.col(ts))).alias(name) for name, cond in conditions.items()]
    )


def ever(df: DataFrame, keys: list[str], conditions: dict[str, Column]) -> DataFrame:
    """Per key, whether any row meets each condition (false when rows exist but none does)."""
    return df.groupBy(*keys).agg(
        *[F.max(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()]
    )


def slots(df: DataFrame, keys: list[str], slot: Column, slot_name: str) -> DataFrame:
    """Distinct (keys, slot) pairs: the calendar buckets already taken per key."""
    return df.select(*keys, slot.alias(slot_name)).distinct()
