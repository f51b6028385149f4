"""Feed splitting and typing against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from skilltide import jobs
from skilltide.sources import tables as tb

FOLDERS = ["sf0.01", "odd", "sf0.1"]


def _responses(spark, root):
    df = tb.feed_responses(spark, root)
    return df, [r.asDict() for r in df.collect()]


def _made_up(spark):
    # Made-up bodies for the test: every typing corner in one place.
    bodies = [
        (1, 200, '[{"legal":"x"},{"id":"1","salary_min":5,"tags":["a",1,null]},{"id":2,"salary_min":"9","tags":"x"},'
                 '{"id":null,"salary_max":1.5},7,{"id":12345678901234567890},{"id":true,"company":{"a":1}},[]]'),
        (2, 200, '[{"id":"1"'),
        (3, 200, '{"error":"rate limited"}'),
        (4, 200, "   "),
        (5, 200, None),
        (6, 200, "[]"),
        (7, 500, '[{"id":"9"}]'),
        (8, 200, '[{"legal":"only a notice"}]'),
        (9, 200, '[{"id":"s\\u00e3o","position":"Dev \\"Sr\\""}]'),
    ]
    rows = [(rid, None, "https://feed.invalid/api", code, body) for rid, code, body in bodies]
    df = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, source_url string, status_code int, body string")
    return df, [dict(zip(["response_id", "fetched_at", "source_url", "status_code", "body"], r)) for r in rows]


def _cases(spark, data_dir):
    yield _made_up(spark)
    for folder in FOLDERS:
        yield _responses(spark, f"{data_dir}/{folder}")


def _norm(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_feed_statements_in_sql(spark, data_dir, folder):
    from skilltide import jobs
    from skilltide.plans import reference_sql as Q
    from tests.compare import assert_same, duck

    root = f"{data_dir}/{folder}"
    assert_same(jobs.drop_notices(spark, root), duck(root), Q.DROP_NOTICES_SQL)
    assert_same(jobs.feed_quarantine(spark, root), duck(root), Q.FEED_QUARANTINE_SQL)


def test_brackets_and_text_behind_the_array_are_malformed_everywhere(spark, tmp_path):
    # Made-up bodies: the first two are one valid array each, all others are not.
    good = ['[{"id":"1"}]', ' [ {"id":"2"} ]\n']
    bad = ['[{"id":"3"}]]', '[{"id":"3"}]] junk', '[{"id":"3"}],0] junk', '[{"id":"3"}],', '[{"id":"3"}],[]', '[{"id":"3"}', '[{"id":"3"}],"', "]["]
    rows = [(i, dt.datetime(2026, 8, 3, 8, 0, i), "u", 200, b) for i, b in enumerate(good + bad)]
    schema = "response_id long, fetched_at timestamp, source_url string, status_code int, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/feed_responses.parquet")
    for job in ("drop_notices", "feed_schema_parse", "feed_landing", "streaming_feed_landing", "raw_snapshot_scan"):
        assert sorted((r.response_id, r.id) for r in getattr(jobs, job)(spark, str(tmp_path)).collect()) == [(0, "1"), (1, "2")], job
    reasons = {r.response_id: r.reason for r in jobs.feed_quarantine(spark, str(tmp_path)).collect()}
    assert reasons == {i: "malformed" for i in range(2, len(rows))}
    assert jobs.feed_field_errors(spark, str(tmp_path)).isEmpty()
