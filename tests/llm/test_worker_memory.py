"""What whole texts take in Python workers."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

import corpus_pipeline
from cohortflow.llm import language
from cohortflow.session import send_small_batches

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def rows_at_once(spark) -> int:
    """The most rows that a worker gets in one batch."""
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    return max(r["n"] for r in spark.range(0, 5000, 1, 1).mapInArrow(count, "n long").collect())


def test_stages_send_small_batches_unless_the_session_names_a_size(spark):
    docs = spark.createDataFrame([(1, "a text", "en", "s")], "doc_id long, text string, lang string, source string")
    try:
        spark.conf.unset(BATCH_ROWS)
        corpus_pipeline.without_private_data(spark, docs, "")
        assert rows_at_once(spark) == 1000
        spark.conf.set(BATCH_ROWS, 3000)
        send_small_batches(spark)
        assert rows_at_once(spark) == 3000
    finally:
        spark.conf.unset(BATCH_ROWS)


def test_languages_of_a_large_batch_are_looked_up_in_little_memory():
    texts = ["abcd efgh " * 100] * 2000
    code, offsets, _ = language._letters(texts[:2])
    gram, count = np.unique(language._grams(code, offsets), return_counts=True)

    class Sent:
        value = language._estimate(gram, np.stack([count, count], 1), ["xx", "yy"])

    batch = pa.RecordBatch.from_pydict({"doc_id": range(2000), "text": texts})
    list(language._identify(Sent, ["doc_id"])(iter([batch.slice(0, 1)])))     # fills what is kept for all texts
    tracemalloc.start()
    found = sum(b.num_rows for b in language._identify(Sent, ["doc_id"])(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2000
    assert peak < 40e6
