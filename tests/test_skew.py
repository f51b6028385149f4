"""Hot keys: one id, one company and one description each hold a third of the rows."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skilltide import jobs
from skilltide.plans import reference_sql as Q
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def hot_root(data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("hot")
    for name in ("skill_terms", "label_rules", "report_templates", "trigger_runs", "feed_responses"):
        shutil.copy(f"{data_dir}/sf0.01/{name}.parquet", root / f"{name}.parquet")
    # Made-up postings for the test: skewed keys, repeats, nulls and ties on purpose.
    rows = []
    start = dt.datetime(2026, 1, 5, 8, 0, tzinfo=dt.timezone.utc)
    for i in range(3000):
        snap = i % 12
        fetched = start + dt.timedelta(days=7 * snap)
        key = f"raw/jobs/{fetched:%Y/%m/%d}/jobs_{fetched:%Y%m%dT%H%M%S}Z.json"
        hot = i % 3 == 0
        rows.append(
            {
                "snapshot_key": key,
                "fetched_at": fetched,
                "id": "" if hot else (None if i % 97 == 0 else str(1000 + i % 400)),
                "position": ["Senior Python Engineer", "Jr. Data Engineer", "Staff  SRE", None][i % 4],
                "company": "Hot Co" if i % 3 == 1 else ["Acme", "ACME ", "Beta"][i % 3],
                "description": "Same text: Spark, Kafka and SQL, remote." if i % 3 == 2 else f"Role {i % 50} with Go and AWS; hybrid",
                "location": "Lisboa",
                "tags": ["dev", None] if i % 5 == 0 else ["dev"],
                "date": f"2026-01-{1 + i % 28:02d}" if i % 11 else "n/a",
                "salary_min": 50000 + i % 7,
                "salary_max": 90000 if i % 13 else None,
            }
        )
    schema = pa.schema(
        [
            ("snapshot_key", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("id", pa.string()),
            ("position", pa.string()), ("company", pa.string()), ("description", pa.string()),
            ("location", pa.string()), ("tags", pa.list_(pa.string())), ("date", pa.string()),
            ("salary_min", pa.int64()), ("salary_max", pa.int64()),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), root / "raw_postings.parquet")
    return str(root)


@pytest.mark.parametrize(
    "name",
    ["bronze_ingest", "gold_trends", "company_top_skills", "snapshot_quality", "repost_groups", "posting_change_log", "skill_cooccurrence"],
)
def test_hot_keys_match_reference_sql(spark, hot_root, name):
    assert_same(getattr(jobs, name)(spark, hot_root), duck(hot_root), getattr(Q, name.upper() + "_SQL"))
