"""cohortflow: Spark jobs over longitudinal programme records.

People, their programme enrolments and their visits are read as DataFrames and turned into a
per-child growth report, proposed follow-up visits, monitoring summaries and data-quality
checks, in batch or with Structured Streaming. Every job is a lazy DataFrame plan built from
Spark's own operators, so Catalyst prunes columns, pushes filters into the Parquet scan and
picks join strategies; no job uses a row-at-a-time Python UDF.
"""

__version__ = "0.1.0"
