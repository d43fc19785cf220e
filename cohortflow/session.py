"""Session helpers: where jobs write, and how plans are cut.

Jobs write snapshots, proposals and streaming state under the shared folder the cluster names
in ``spark.checkpoint.dir``. Only when that setting is absent do we register a folder of our own:
one in the warehouse, or a temporary one in a local session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="cohortflow-")
        else:       # executors share the warehouse, but no folder of this machine
            root = f"{spark.conf.get('spark.sql.warehouse.dir')}/cohortflow-{uuid.uuid4().hex}"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cohortflow/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` and read back, so that later steps share the rows.

    Spark knows the size of a written table and so joins a small one without a shuffle.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return the re-read plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def send_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Python workers get at most ``rows`` rows at once, unless the session names a number itself.

    With Spark's default of 10,000, a batch of whole texts takes tens of megabytes, several times over
    in the executor and in each of its workers.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, rows)


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
                   min_shuffle_partitions: int = 200) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of Parquet on a cluster.

    Shuffle partitions are sized so each holds about ``target_partition_bytes`` before AQE
    coalesces small ones; skewed join partitions (one long-followed enrolment, one large
    household) are split at run time; file splits keep scan tasks to a predictable size.
    Apply with ``SparkSession.builder.config(map=scale_settings(n))``.
    """
    partitions = max(min_shuffle_partitions, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
