"""Loading source tables with their explicit schemas.

``Tables`` is a lazy bundle: a table is read (as a scan in the plan, not into memory) the first
time a job asks for it, so a job that needs three tables never touches the other eight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.dates import ntz_literal

from cohortflow.sources.schemas import SOURCES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Source tables of one data set, read lazily and optionally cut at a modification time.

    ``cutoff`` keeps only rows with ``last_modified_date_time <= cutoff`` in every table that
    has that column: the state of the sources as they stood at that moment.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None, cutoff: dt.datetime | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames = dict(frames or {})
        self.cutoff = cutoff

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        df = self._frames[name]
        if self.cutoff is not None and "last_modified_date_time" in df.columns:
            df = df.filter(F.col("last_modified_date_time") <= ntz_literal(self.cutoff))
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def at(self, cutoff: dt.datetime | None) -> "Tables":
        """The same sources, cut at ``cutoff`` (None keeps every row)."""
        return Tables(self.spark, self.base_dir, self._frames, cutoff)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """The same sources with some tables replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base_dir, merged, self.cutoff)
