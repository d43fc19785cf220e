"""From raw documents to piece ids for training, in five stages.

1. ``language``: documents in no known language go.
2. ``near_copies``: of each group of near-copies, the document with the smallest id stays.
3. ``private_data``: personal data in the texts is replaced by its kind.
4. ``mixing``: each source's documents are repeated or left out to meet its target weight.
5. ``pieces``: every text becomes the ids of its pieces.

Each stage is written to the shared checkpoint folder and read again before the next one, so a
lost executor repeats part of one stage at most. Texts go to Python workers in small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import language, mixing, near_copies, pieces, private_data
from cohortflow.llm.tables import read
from cohortflow.session import new_run_dir, send_small_batches, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text reads like one of the languages in ``docs``."""
    send_small_batches(spark)
    return language.in_known_language(docs, language.fit(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are no near-copy of one with a smaller id, one row for each id.

    Documents without an id all stay.
    """
    send_small_batches(spark)
    groups = near_copies.near_copy_groups(docs)
    ids = (groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("first"))
           .filter("n > 1 or doc_id != first"))
    ids = stored(ids, "corpus")
    # Few ids repeat, so only their rows are grouped.
    repeated = docs.join(ids.filter("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    one = repeated.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns).unionByName(one)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced."""
    send_small_batches(spark)
    return private_data.redact(docs, private_data.fit(docs))


def at_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))
    return (mixing.mix_sources(rows, carried=("row",)).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source`` and ``piece_ids`` of each document."""
    send_small_batches(spark)
    return pieces.encode(docs.select("doc_id", "source", "text"), pieces.tokenizer_path()).select(
        "doc_id", "source", "piece_ids")


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("private_data", without_private_data),
    ("mixing", at_target_weights),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` table under ``sf_dir``."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
