"""skilltide: weekly skill trends from job-posting snapshots, built on Spark DataFrames.

Layers follow the usual medallion shape:

* raw     -- landed feed snapshots, one row per posting element (``sources``)
* bronze  -- one row per posting id, the most recently fetched version (``plans.bronze``)
* silver  -- bronze plus skills, seniority, work mode and posting week (``plans.silver``)
* gold    -- postings per (week, skill) compared with the skill's previous week (``plans.gold``)

Every transformation is a plain ``DataFrame -> DataFrame`` function built from native
Spark expressions, so Catalyst can prune, push down and fuse it.
"""

__all__ = ["schema"]
