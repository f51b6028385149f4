"""Queries without a SQL statement, checked against exhaustive plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from skilltide import jobs
from skilltide.operators.components import connected_components
from skilltide.operators.sketches import log_bucket_quantiles
from skilltide.plans import bronze as B
from skilltide.plans import quality as QL
from skilltide.plans import reposts as RP
from skilltide.sources import tables as tb
from skilltide.sources.layers import read_layer

WORD = re.compile(r"[^\W_]+")


def _norm_text(s):
    return re.sub(r"\s+", " ", (s or "").lower()).strip()


def _bronze_rows(spark, root):
    return [r.asDict() for r in jobs.bronze_of(spark, root).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_against_all_pairs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    bronze = jobs.bronze_of(spark, root)
    sets = {}
    for r in bronze.collect():
        if r.description is None:
            continue
        w = WORD.findall(r.description.lower())
        if len(w) >= 3:
            sets[r.id] = {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            exact[(a, b)] = j
    got = {(r.id_a, r.id_b): r.similarity for r in RP.near_duplicate_postings(bronze).collect()}
    assert len(got) == len(set(got))
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert pair in exact and abs(exact[pair] - j) < 1e-12
    assert all(p in got for p, j in exact.items() if j == 1.0)
    high = [p for p, j in exact.items() if j >= 0.9]
    assert sum(p in got for p in high) >= 0.95 * len(high)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repost_components_against_union_find(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _bronze_rows(spark, root)
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def day(s):
        if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?", s, re.S):
            return None
        try:
            return dt.date.fromisoformat(s[:10])
        except ValueError:
            return None

    groups = collections.defaultdict(list)
    for r in rows:
        d = _norm_text(r["description"])
        if len(d.split(" ")) >= 3:
            groups[("d", d)].append(r["id"])
        c, p, pd = _norm_text(r["company"]), _norm_text(r["position"]), day(r["date"])
        if c and p and pd is not None:
            groups[("l", c, p, pd)].append(r["id"])
    for ids in groups.values():
        for other in ids[1:]:
            union(ids[0], other)
    members = collections.defaultdict(list)
    for i in parent:
        members[find(i)].append(i)
    want = sorted((i, min(m), len(m)) for m in members.values() if len(m) >= 2 for i in m)
    got = sorted(tuple(r) for r in RP.repost_components(jobs.bronze_of(spark, root)).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_relanded_snapshots_against_multisets(spark, data_dir, folder):
    raw = tb.raw_postings(spark, f"{data_dir}/{folder}")
    fields = ["id", "position", "company", "description", "location", "tags", "date", "salary_min", "salary_max"]
    bags = collections.defaultdict(collections.Counter)
    first = {}
    for r in raw.collect():
        bags[r.snapshot_key][tuple(tuple(r[f]) if isinstance(r[f], list) else r[f] for f in fields)] += 1
        first[r.snapshot_key] = min(first.get(r.snapshot_key, r.fetched_at), r.fetched_at)
    want = set()
    for a, b in itertools.combinations(bags, 2):
        if bags[a] == bags[b]:
            o, c = sorted([a, b], key=lambda k: (first[k], k))
            want.add((o, c, sum(bags[a].values()), int((first[c] - first[o]).total_seconds() // 1)))
    got = {tuple(r) for r in QL.relanded_snapshots(raw).collect()}
    assert got == want


def test_quantile_buckets_within_bound(spark, data_dir):
    silver = jobs.silver_of(spark, f"{data_dir}/sf0.01")
    got = {r.skill: r for r in jobs.approx_salary_quantiles_by_skill(spark, f"{data_dir}/sf0.01").collect()}
    mids = collections.defaultdict(list)
    for r in silver.collect():
        if r.salary_min is not None and r.salary_max is not None and 0 < r.salary_min <= r.salary_max:
            for s in r.skills:
                mids[s].append((r.salary_min + r.salary_max) / 2)
    assert set(got) == set(mids)
    for skill, values in mids.items():
        values.sort()
        n = len(values)
        assert got[skill].n_postings == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            exact = next(v for v in values if sum(x <= v for x in values) >= q * n)
            assert abs(got[skill][name] - exact) <= 0.02 * exact


def test_quantile_buckets_on_made_up_values(spark):
    # Made-up values for the test: wide range, repeats and a hot group.
    rows = [("a", float(v)) for v in [1, 2, 2, 3, 1000, 1001, 5e8]] + [("hot", float(v % 97 + 1)) for v in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in log_bucket_quantiles(df, "g", "v", {"p50": 0.5}).collect()}
    for g in ("a", "hot"):
        values = sorted(v for k, v in rows if k == g)
        exact = next(v for v in values if sum(x <= v for x in values) >= 0.5 * len(values))
        assert abs(got[g].p50 - exact) <= 0.01 * exact


def test_distinct_ids_within_bound(spark, data_dir):
    raw = tb.raw_postings(spark, f"{data_dir}/sf0.1")
    exact = {r.snapshot_key: r.n for r in raw.groupBy("snapshot_key").agg(F.count_distinct("id").alias("n")).collect()}
    for r in QL.approx_distinct_ids_per_snapshot(raw).collect():
        assert abs(r.distinct_ids - exact[r.snapshot_key]) <= 0.02 * exact[r.snapshot_key]


def _content_key(r):
    def k(v):
        if isinstance(v, list):
            return (1, [(x is not None, x) for x in v])
        return (v is not None, v)

    return tuple(k(r[c]) for c in ["position", "company", "description", "location", "date", "salary_min", "salary_max", "tags"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_historical_reports_against_rebuilds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    raw = tb.raw_postings(spark, root)
    tagger = jobs.tagger_of(spark, root)
    from skilltide.plans.silver import enrich

    # Tag every raw row once; tagging is per row, so bronze at any moment reuses these tags.
    keyed = raw.withColumn("_k", F.monotonically_increasing_id())
    tags = {
        r._k: (r.ingest_week, tuple(r.skills))
        for r in enrich(keyed.withColumnRenamed("id", "_id").withColumnRenamed("_k", "id"), tagger)
        .select("id", "ingest_week", "skills")
        .withColumnRenamed("id", "_k")
        .collect()
    }
    rows = [r.asDict() for r in keyed.collect()]
    runs = [r for r in tb.trigger_runs(spark, root).collect() if r.status == "succeeded"]
    keys = {}
    for r in rows:
        keys[r["snapshot_key"]] = min(keys.get(r["snapshot_key"], r["fetched_at"]), r["fetched_at"])
    want = set()
    for run in runs:
        if run.snapshot_key not in keys:
            continue
        cut = keys[run.snapshot_key]
        best = {}
        for r in rows:
            if r["id"] is None or r["fetched_at"] > cut:
                continue
            rank = (r["fetched_at"], r["snapshot_key"])
            cur = best.get(r["id"])
            if cur is None or rank > (cur["fetched_at"], cur["snapshot_key"]) or (
                rank == (cur["fetched_at"], cur["snapshot_key"]) and _content_key(r) < _content_key(cur)
            ):
                best[r["id"]] = r
        counts = collections.Counter()
        for r in best.values():
            week, skills = tags[r["_k"]]
            for s in skills:
                counts[(week, s)] += 1
        dated = [w for w, _ in counts if w is not None]
        if not dated:
            continue
        latest = max(dated)
        for (week, skill), n in counts.items():
            if week != latest:
                continue
            earlier = [w for w, s in counts if s == skill and (w is None or w < week)]
            prev = None
            if earlier:
                prev_week = None if all(w is None for w in earlier) else max(w for w in earlier if w is not None)
                prev = counts[(prev_week, skill)]
            delta = n - (prev or 0)
            status = "new" if prev is None else ("up" if delta > 0 else "down" if delta < 0 else "flat")
            want.add((run.run_id, week, skill, n, prev, delta, status))
    got = {tuple(r) for r in jobs.historical_weekly_reports(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_equals_full_rebuild(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    merged = jobs.bronze_upsert(spark, root)
    full = jobs.bronze_of(spark, root)
    cols = [c for c in full.columns]
    assert sorted(map(repr, merged.select(*cols).collect())) == sorted(map(repr, full.collect()))
    raw = tb.raw_postings(spark, root)
    old = {r.id: r for r in jobs.B.bronze_as_of(raw, jobs.midpoint_fetch_time(raw)).collect()}
    for r in merged.collect():
        if r.id not in old:
            assert r.action == "insert"
        else:
            same = all(r[c] == old[r.id][c] for c in cols)
            assert r.action == ("keep" if same else "update")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_gold_applies_to_full_gold(spark, data_dir, folder, tmp_path):
    root = f"{data_dir}/{folder}"
    for name, cutoff in (("midpoint", None), ("early", "1990-01-01")):
        path = str(tmp_path / name)
        changes = jobs.gold_incremental_refresh(spark, root, cutoff, path)
        stored = read_layer(spark, path)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, jobs.gold_of(spark, root).collect()))
        assert cutoff is None or changes.where("change <> 'added'").isEmpty()


def test_incremental_gold_drops_a_skill_that_is_gone(spark, data_dir, tmp_path):
    # A made-up posting whose only skill is edited away.
    day = lambda d: dt.datetime(2026, 8, d)
    raw = B.to_raw_schema(
        spark.createDataFrame(
            [("a", day(3), "1", "python"), ("a", day(3), "2", "java"), ("b", day(10), "1", "writer")],
            "snapshot_key string, fetched_at timestamp, id string, position string",
        )
    )
    root = str(tmp_path / "tables")
    raw.write.parquet(f"{root}/raw_postings.parquet")
    for table in ("skill_terms", "label_rules"):
        spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    changes = jobs.gold_incremental_refresh(spark, root, "2026-08-05", str(tmp_path / "gold"))
    assert [(r.skill, r.change) for r in changes.collect()] == [("python", "removed")]
    assert [r.skill for r in read_layer(spark, str(tmp_path / "gold")).collect()] == ["java"]


def test_long_chains_form_one_cluster(spark):
    chain = spark.createDataFrame([(1, 5), (5, 7), (7, 9), (9, 2)], "u long, v long")
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(n, 1) for n in (1, 2, 5, 7, 9)}
    rng = random.Random(4)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    label = list(range(200))
    for _ in label:
        for u, v in edges:
            label[u] = label[v] = min(label[u], label[v])
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((n, label[n]) for n in {n for u, v in edges if u != v for n in (u, v)})


@pytest.mark.parametrize("job", ["bronze_ingest", "silver_enrich", "gold_trends"])
def test_layer_jobs_replace_the_table_at_a_path(spark, data_dir, tmp_path, job):
    path = str(tmp_path / "table")
    run = getattr(jobs, job)
    first = sorted(map(repr, run(spark, f"{data_dir}/sf0.001", path).collect()))
    assert sorted(map(repr, run(spark, f"{data_dir}/sf0.001", path).collect())) == first
    changed = sorted(map(repr, run(spark, f"{data_dir}/odd", path).collect()))
    assert changed == sorted(map(repr, run(spark, f"{data_dir}/odd").collect())) != first


def test_weekly_run_writes_layers_and_reruns_unchanged(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    layers = str(tmp_path / "layers")
    first = sorted(map(repr, jobs.weekly_batch_run(spark, root, layers).collect()))
    assert first == sorted(map(repr, jobs.report_brief(spark, root).collect()))
    for name, want in (("bronze", jobs.bronze_of), ("silver", jobs.silver_of), ("gold", jobs.gold_of)):
        stored = read_layer(spark, f"{layers}/{name}")
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, want(spark, root).collect()))
    again = sorted(map(repr, jobs.weekly_batch_run(spark, root, layers).collect()))
    assert again == first


def test_views_read_stored_layers_when_named(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    layers = str(tmp_path / "layers")
    jobs.weekly_batch_run(spark, root, layers).collect()
    want = sorted(map(repr, jobs.skill_cooccurrence(spark, root).collect()))
    spark.conf.set(jobs.LAYERS_SETTING, layers)
    try:
        stored = jobs.skill_cooccurrence(spark, root)
        assert sorted(map(repr, stored.collect())) == want
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert "raw_postings" not in plan
    finally:
        spark.conf.unset(jobs.LAYERS_SETTING)
