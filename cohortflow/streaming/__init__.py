"""Structured Streaming jobs: report refresh, follow-ups, monthly counts and validation.

Every job reads its source tables as file streams and does its work in ``foreachBatch``.
State lives in tables, never in memory: each batch writes its history rows and outputs to
folders named by batch id (overwritten if the batch is replayed after a failure), and the
stream's checkpoint records which batches are done, so a restarted job resumes where it
stopped and a replayed batch leaves the same result.
"""
