"""Column names and types shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields a posting carries, in feed order.
POSTING_FIELDS: list[str] = [
    "id",
    "position",
    "company",
    "description",
    "location",
    "tags",
    "date",
    "salary_min",
    "salary_max",
]

# Content fields compared when deciding whether a posting changed between snapshots.
CONTENT_FIELDS: list[str] = [c for c in POSTING_FIELDS if c != "id"]

# Text fields typed as strings; a JSON number keeps its text, anything else is null.
STRING_FIELDS: list[str] = ["id", "position", "company", "description", "location", "date"]
INTEGER_FIELDS: list[str] = ["salary_min", "salary_max"]

POSTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("date", T.StringType()),
        T.StructField("salary_min", T.LongType()),
        T.StructField("salary_max", T.LongType()),
    ]
)

# Raw snapshot rows: where the row came from, then the posting.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        *POSTING_SCHEMA.fields,
    ]
)

SILVER_EXTRA = ["skills", "seniority", "work_mode", "ingest_week"]
SILVER_COLUMNS = POSTING_FIELDS + SILVER_EXTRA
GOLD_COLUMNS = ["ingest_week", "skill", "job_count", "prev_week_count", "delta", "status"]
