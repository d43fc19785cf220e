"""Order-dependent operators over per-key event sequences, tolerant of hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task; when one
enrolment holds a large share of all visits that task holds it all. These operators split each
key's sequence into calendar buckets (days by default), run the window per (key, bucket), and
then stitch bucket edges together from a per-(key, bucket) summary whose size is bounded by the
number of buckets a key spans, not by its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_neighbours(df: DataFrame, keys: list[str], ts: str, tiebreak: str,
                        carry: list[str], bucket: Column | None = None) -> DataFrame:
    """Add the position and the previous and next row's values within each key's sequence.

    Rows are ordered by (``ts``, ``tiebreak``), both non-null. Adds ``seq_pos`` (1-based) and,
    for each column c of ``[ts, tiebreak] + carry``, ``prev_c`` and ``next_c`` (null at the
    ends).
    """
    cols = list(dict.fromkeys([ts, tiebreak, *carry]))
    bucket = F.to_date(F.col(ts)) if bucket is None else bucket
    b = df.withColumn("_bkt", bucket)
    in_bucket = Window.partitionBy(*keys, "_bkt").orderBy(ts, tiebreak)
    whole_bucket = Window.partitionBy(*keys, "_bkt")
    b = b.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_n", F.count(F.lit(1)).over(whole_bucket)
    )
    for c in cols:
        b = b.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket)).withColumn(
            f"_lead_{c}", F.lead(c).over(in_bucket)
        )
    edge = F.struct(*[F.col(c) for c in cols])
    summary = b.groupBy(*keys, "_bkt").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(edge).alias("_first"), F.max(edge).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bkt")
    summary = summary.select(
        *keys, "_bkt",
        F.coalesce(
            F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(across).alias("_prev_last"),
        F.lead("_first").over(across).alias("_next_first"),
    )
    joined = b.join(summary, [*keys, "_bkt"], "inner")
    out = [F.col(c) for c in df.columns]
    out.append((F.col("_offset") + F.col("_rn")).alias("seq_pos"))
    for c in cols:
        out.append(F.when(F.col("_rn") == 1, F.col("_prev_last")[c])
                   .otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}"))
        out.append(F.when(F.col("_rn") == F.col("_n"), F.col("_next_first")[c])
                   .otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}"))
    return joined.select(*out)


def next_event_at_or_after(left: DataFrame, right: DataFrame, keys: list[str], ts: str,
                           right_fields: list[str], name: str = "next_event",
                           bucket_of=None) -> DataFrame:
    """For each left row, the first right row of the same key at or after its ``ts``.

    ``right_fields`` must start with ``ts`` and then tie-breakers; the first right row is the
    least struct of them. Adds the struct column ``name`` (null when none follows). An as-of
    join without pairing rows: left and right rows are interleaved, and from the latest row back a running
    minimum gives the next right row, first within each (key, day) bucket and then over the
    per-bucket summary for later days. Both take time in proportion to their rows.
    """
    bucket_of = bucket_of or (lambda c: F.to_date(c))
    lcols = left.columns
    r_struct = F.struct(*[F.col(f) for f in right_fields])
    l_side = left.select(
        *[F.col(c) for c in lcols], F.col(ts).alias("_ts"), F.lit(True).alias("_is_left"),
        F.lit(None).cast(right.select(r_struct.alias("r")).schema["r"].dataType).alias("_r"),
    )
    r_side = right.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) if c not in keys else F.col(c)
          for c in lcols],
        F.col(ts).alias("_ts"), F.lit(False).alias("_is_left"), r_struct.alias("_r"),
    )
    u = l_side.unionByName(r_side).withColumn("_bkt", bucket_of(F.col("_ts")))
    back = (Window.partitionBy(*keys, "_bkt").orderBy(F.col("_ts").desc())
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_same_bucket", F.min("_r").over(back))
    summary = u.groupBy(*keys, "_bkt").agg(F.min("_r").alias("_bucket_min"))
    later = (Window.partitionBy(*keys).orderBy(F.col("_bkt").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, "_bkt", F.min("_bucket_min").over(later).alias("_later"))
    lefts = u.filter(F.col("_is_left")).join(summary, [*keys, "_bkt"], "inner")
    return lefts.select(
        *[F.col(c) for c in lcols],
        F.coalesce(F.col("_same_bucket"), F.col("_later")).alias(name),
    )
