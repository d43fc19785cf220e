"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Every document of a source is expected in the mix equally often: the source's target over its
size. The running sum of these expectations, shifted by one random offset, crosses a whole number
once for each copy the document gets. Half of the documents run from short to long, then the others
from long to short, so all lengths are taken evenly and what one half takes too much of, the other
lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.tables import read
from cohortflow.session import cut_lineage

WEIGHTS = (5, 2, 1)     # of the sources in code-point order, repeating
MOST_COPIES = 3         # a target stops at so many times its source's size
_STRANDS = 64           # parts that the documents of one source and size are numbered in


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of ``source`` and ``size``.

    The total is shared by weight. No target exceeds ``most`` times its source's size; what others
    leave is shared again by weight. This settles where each target is its weight times one common
    rate, or its cap: the rate follows from a running sum over the sources by cap per weight.
    """
    source = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    source = source.withColumn("weight", weight.cast("double")).withColumn(
        "cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (source.withColumn("rate", rate)
            # The rate rises with each cap it passes, and falls where a cap is not reached.
            .withColumn("rate", F.max("rate").over(everything))
            .select("source", F.col("source_size").cast("long").alias("source_size"),
                    F.least(F.col("cap"), F.col("rate") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 0, carried: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``doc_id``, ``source`` and ``text``: ``size`` in words, ``source_size``, ``target``, ``copies``, ``taken``.

    Words are runs of characters other than ASCII white space. Null texts have size 0; a null
    source is a source, last in order. ``taken`` counts the words of all copies. The same rows and
    ``seed`` give the same mix. Ids may be null or repeat: every row has its own copies, so what is
    needed of ``docs`` afterwards is named in ``carried`` instead of joined by id.
    """
    measured = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")),
                                       F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"), *(F.col(c).alias(f"carried_{c}") for c in carried))
    sizes = cut_lineage(measured.select("doc_id", "source", "size", "text_hash"))
    # A struct equals another with nulls in the same places, so a null source joins too.
    spread = F.when(F.col("doc_id").isNull(), F.col("text_hash")).otherwise(F.xxhash64("doc_id"))
    cell = F.struct("source", "size", F.pmod(spread, F.lit(_STRANDS)).alias("strand"))
    falling = F.col("cell.strand") % 2
    running = Window.partitionBy("cell.source").orderBy(
        falling, F.when(falling == 0, F.col("cell.size")).otherwise(-F.col("cell.size")), "cell.strand")
    cells = (sizes.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(running) - F.col("n")))
    targets = source_targets(sizes, weights, most)
    cells = (cells.join(targets, cells["cell.source"].eqNullSafe(targets["source"]))
             .select("cell", "before", "source_size", "target"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    number = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_hash"))
    return ((measured if carried else sizes).withColumn("cell", cell).withColumn("number", number)
            .join(cells, "cell")
            .withColumn("place", F.col("before") + F.col("number"))
            .withColumn("expected", expected).withColumn("offset", offset)
            .withColumn("copies", F.floor(F.col("place") * F.col("expected") + F.col("offset"))
                        - F.floor((F.col("place") - 1) * F.col("expected") + F.col("offset")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies", "source",
                    *(F.col(f"carried_{c}").alias(c) for c in carried)))


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every row of ``documents``."""
    return mix_sources(read(spark, base_dir, "documents"))
