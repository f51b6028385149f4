"""Layers keep their former version when a write fails, and updates touch only what changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skilltide import jobs
from skilltide.plans import bronze as B
from skilltide.plans import history as H
from skilltide.sources.layers import layer_note, read_layer, update_layer, write_layer


def test_a_write_that_fails_midway_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "layer")
    write_layer(spark.range(10), path, note={"day": 1})
    held = read_layer(spark, path)
    fails = F.when(F.col("id") == 99, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="made up for the test"):
        write_layer(spark.range(0, 100, 1, 8).select(fails.cast("long").alias("id")), path, note={"day": 2})
    assert read_layer(spark, path).count() == 10 and layer_note(spark, path) == {"day": 1}
    # A job may replace the table that it reads, and earlier readers keep theirs.
    write_layer(read_layer(spark, path).where("id < 3"), path)
    assert (read_layer(spark, path).count(), held.count()) == (3, 10)


def test_an_update_keeps_the_files_of_other_parts(spark, tmp_path):
    path = str(tmp_path / "layer")
    df = spark.createDataFrame([("c#", 1), ("a/b = %", 2), ("", 3), (None, 4)], "skill string, n long")
    write_layer(df, path, by="skill")
    before = set(read_layer(spark, path).inputFiles())
    update_layer(spark.createDataFrame([(9, "c++")], "n long, skill string"), path, drop={"c#"})
    after = read_layer(spark, path)
    assert sorted((r.skill or "", r.n) for r in after.collect()) == [("", 3), ("", 4), ("a/b = %", 2), ("c++", 9)]
    assert len(before - set(after.inputFiles())) == 1
    update_layer(df.limit(0), path, drop={"c++", "a/b = %", "__HIVE_DEFAULT_PARTITION__"})
    assert read_layer(spark, path).schema == df.schema and read_layer(spark, path).isEmpty()


def _tables(spark, data_dir, root, rows):
    raw = B.to_raw_schema(spark.createDataFrame(rows, "snapshot_key string, fetched_at timestamp, id string, position string"))
    raw.write.mode("overwrite").parquet(f"{root}/raw_postings.parquet")
    for table in ("skill_terms", "label_rules"):
        spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet").write.mode("overwrite").parquet(f"{root}/{table}.parquet")
    spark.catalog.clearCache()
    return raw


def _rows(df):
    return sorted(map(repr, df.collect()))


day = lambda d, h=0: dt.datetime(2026, 8, d, h)
# Made-up postings.
WEEKS = [
    [("a", day(3), "1", "python"), ("a", day(3), "2", "java"), ("a", day(3), "3", "java, go")],
    [("b", day(10), "1", "writer"), ("b", day(10), "4", "java")],
    [("c", day(17), "2", "kotlin"), ("c", day(17), "5", "python")],
]


def test_gold_refresh_runs_once_for_each_snapshot(spark, data_dir, tmp_path):
    path = str(tmp_path / "gold")
    run = lambda root: jobs.gold_incremental_refresh(spark, root, "2026-08-05", path)
    for n, changed in ((2, True), (2, False), (3, True), (3, False)):
        root = str(tmp_path / f"tables{n}{changed}")
        _tables(spark, data_dir, root, sum(WEEKS[:n], []))
        files = set(read_layer(spark, path).inputFiles()) if (n, changed) != (2, True) else set()
        assert run(root).isEmpty() != changed
        assert _rows(read_layer(spark, path)) == _rows(jobs.gold_of(spark, root))
        assert changed or set(read_layer(spark, path).inputFiles()) == files


def test_history_takes_a_snapshot_on_both_sides_of_the_cutoff_whole(spark, data_dir, tmp_path):
    # Snapshot b was stamped with two times; its posting 1 differs between its rows.
    rows = [*WEEKS[0], ("b", day(10), "1", "x"), ("b", day(12), "1", "w"), ("b", day(12), "2", "java"), ("b", day(12), "9", "n"), *WEEKS[2]]
    root, path = str(tmp_path / "tables"), str(tmp_path / "history")
    raw = _tables(spark, data_dir, root, rows)
    want = _rows(H.scd2_history(raw))
    for cutoff in ("2026-08-01", "2026-08-11", "2026-08-30"):
        assert _rows(jobs.posting_history_scd2(spark, root, cutoff)) == want
    assert _rows(jobs.posting_history_scd2(spark, root, "2026-08-11", path)) == want
    files = set(read_layer(spark, path).inputFiles())
    assert _rows(jobs.posting_history_scd2(spark, root, None, path)) == want
    assert set(read_layer(spark, path).inputFiles()) == files
