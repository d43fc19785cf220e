"""Dealing large groups out in blocks, so that all members can be compared but no task gets them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_blocks(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """Adds ``own``, ``low`` and ``high``; each (group, low, high) is to be compared within itself.

    A group of n rows gets about n / ``size`` blocks. Each row comes once for every block of its
    group, so any two rows of a group meet, and rows of different blocks meet exactly once.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / size).cast("int")
    return (rows.join(sizes, group).withColumn("blocks", blocks).drop("n")
            .withColumn("own", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other", "blocks"))
