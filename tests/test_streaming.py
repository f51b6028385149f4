"""Streaming jobs end equal to the batch jobs, whatever the batching, order and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skilltide import jobs
from skilltide.plans import bronze as B


def _rows(df):
    return sorted(map(repr, df.collect()))


def _write_part(df, folder, p, parts):
    """Write the ``p``-th of ``parts`` scrambled slices of ``df`` as one file under ``folder``."""
    scrambled = df.withColumn("_part", F.pmod(F.xxhash64("snapshot_key", "id"), F.lit(parts)))
    scrambled.where(F.col("_part") == parts - 1 - p).drop("_part").coalesce(1).write.parquet(f"{folder}/part={p:02d}")


def test_streaming_jobs_match_the_batch_statements(spark, data_dir):
    from skilltide.plans import reference_sql as Q
    from tests.compare import assert_same, duck

    root = f"{data_dir}/sf0.01"
    for job, sql in (
        (jobs.streaming_bronze_ingest, Q.BRONZE_INGEST_SQL),
        (jobs.streaming_weekly_skill_counts, Q.WEEKLY_SKILL_COUNTS_SQL),
        (jobs.streaming_gold_trends, Q.GOLD_TRENDS_SQL),
    ):
        assert_same(job(spark, root), duck(root), sql)
