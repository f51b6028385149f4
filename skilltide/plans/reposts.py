"""Reposted postings: exact repost groups, transitive repost clusters, near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import posting_date
from skilltide.functions.text import normalize_text, shingles, words
from skilltide.operators.components import connected_components
from skilltide.operators.minhash import band_keys, hash_coefficients, shingle_hashes, with_signatures
from skilltide.sources.layers import use_shared_checkpoints


def repost_groups(bronze: DataFrame) -> DataFrame:
    """Postings sharing normalized company, title and description under different ids.

    Groups are aggregated (min id, size) and joined back by key: no pairs are formed, so a
    hot group costs one aggregate row, not its square.
    """
    keys = ["_c", "_p", "_d"]
    keyed = bronze.select(
        "id",
        normalize_text("company").alias("_c"),
        normalize_text("position").alias("_p"),
        normalize_text("description").alias("_d"),
    ).where((F.col("_c") != "") | (F.col("_p") != "") | (F.col("_d") != ""))
    groups = (
        keyed.groupBy(*keys)
        .agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, keys).select("id", "group_id", "group_size")


def _star_edges(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Link every member of each key group to the group's smallest id."""
    rep = keyed.groupBy(*keys).agg(F.min("id").alias("_rep"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return keyed.join(rep, keys).where(F.col("id") != F.col("_rep")).select(F.col("id").alias("u"), F.col("_rep").alias("v"))


def repost_components(bronze: DataFrame) -> DataFrame:
    """Clusters linked by equal descriptions (3+ words) or equal company, title and date."""
    norm = bronze.select(
        "id",
        normalize_text("company").alias("_c"),
        normalize_text("position").alias("_p"),
        normalize_text("description").alias("_d"),
        posting_date("date").alias("_day"),
    )
    by_text = norm.where(F.size(F.split("_d", " ")) >= 3).select("id", "_d")
    by_listing = norm.where((F.col("_c") != "") & (F.col("_p") != "") & F.col("_day").isNotNull()).select(
        "id", "_c", "_p", "_day"
    )
    edges = _star_edges(by_text, ["_d"]).unionByName(_star_edges(by_listing, ["_c", "_p", "_day"]))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("component_id"), "component_size"
    )


def near_duplicate_postings(
    bronze: DataFrame, threshold: float = 0.8, bands: int = 16, rows: int = 6, seed: int = 7
) -> DataFrame:
    """Pairs of postings whose description 3-word shingle sets have Jaccard >= ``threshold``.

    Postings with identical shingle sets are collapsed to one representative first; all
    their pairs have similarity 1. Representatives are banded by MinHash (``bands`` x
    ``rows``), candidate pairs meeting in some bucket are verified with exact set sizes,
    and verified pairs are expanded back to member ids. With 16 bands of 6 rows a pair at
    J = 0.9 is a candidate with probability above 0.9999, at J = 0.8 above 0.99.
    """
    sets = (
        bronze.where(F.col("description").isNotNull())
        .select("id", shingles(words("description")).alias("_set"))
        .where(F.col("_set").isNotNull())
    )
    # Shingling reads every description once; the sets feed four branches below.
    use_shared_checkpoints(bronze.sparkSession)
    sets = sets.withColumn("_key", F.sha2(F.concat_ws("\n", "_set"), 256)).checkpoint()
    # Postings that share a shingle set exactly, known by its digest; the representative is the
    # smallest id.
    firsts = sets.groupBy("_key").agg(F.min("id").alias("rep"))
    members = sets.select("id", "_key").join(firsts, "_key").select("id", "rep")
    reps = sets.join(firsts.select(F.col("rep").alias("id")), "id", "left_semi").select(F.col("id").alias("rep"), "_set")
    exact = (
        members.alias("a")
        .join(members.alias("b"), "rep")
        .where(F.col("a.id") < F.col("b.id"))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(1.0).alias("similarity"))
    )
    # MinHash banding over distinct sets only.
    coefficients = hash_coefficients(bands * rows, seed)
    hashed = reps.select("rep", shingle_hashes(F.col("_set")).alias("_h"))
    signed = with_signatures(hashed, "rep", "_h", coefficients)
    buckets = signed.select("rep", F.explode(band_keys(F.col("signature"), bands, rows)).alias("k")).select(
        "rep", "k.band", "k.bucket"
    ).checkpoint()
    candidates = (
        buckets.alias("x")
        .join(buckets.alias("y"), ["band", "bucket"])
        .where(F.col("x.rep") < F.col("y.rep"))
        .select(F.col("x.rep").alias("rep_a"), F.col("y.rep").alias("rep_b"))
        .distinct()
    )
    set_a = reps.select(F.col("rep").alias("rep_a"), F.col("_set").alias("_a"))
    set_b = reps.select(F.col("rep").alias("rep_b"), F.col("_set").alias("_b"))
    inter = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - inter
    verified = (
        candidates.join(set_a, "rep_a")
        .join(set_b, "rep_b")
        .select("rep_a", "rep_b", (inter / union).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ma = members.select(F.col("id").alias("_ia"), F.col("rep").alias("rep_a"))
    mb = members.select(F.col("id").alias("_ib"), F.col("rep").alias("rep_b"))
    near = verified.join(ma, "rep_a").join(mb, "rep_b").select(
        F.least("_ia", "_ib").alias("id_a"), F.greatest("_ia", "_ib").alias("id_b"), "similarity"
    )
    return exact.unionByName(near)
