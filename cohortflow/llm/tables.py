"""Reading the collections by path and the row numbers that all operators treat alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` (a Parquet file or folder) under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def send_file(spark: SparkSession, path: str) -> str:
    """Give every executor the file at ``path``; returns the name that ``SparkFiles.get`` takes."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]
