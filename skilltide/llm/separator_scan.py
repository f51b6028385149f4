"""Token counts of the documents in flat token files that have no index.

A file is a plain run of little-endian ids with an end-of-document id between documents. It is
read in blocks by many tasks at once. Each block reports where its separators are. A prefix scan
over one small row for each block then tells which document it continues and where that began, and
the blocks list their documents side by side again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilltide.llm.textscan import list_array
from skilltide.sources.layers import materialize

BLOCK_BYTES = 8 << 20


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as seen by Python, and the path within it."""
    local = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, start, n_tokens`` for every document of every file below ``folder``.

    Documents are numbered from 0 in each file and ``start`` is the position of their first
    token. Two separators in a row hold an empty document; tokens after the last separator are a
    document of their own. Empty files have none. The folder must be on a store that both Spark
    and pyarrow can open.
    """
    if block_bytes % width:
        raise ValueError("blocks must hold whole ids")
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length").where("length > 0")
    offset = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    asked = files.select("file", "length", offset.alias("offset"))
    tasks = spark.sparkContext.defaultParallelism * 4
    asked = asked.repartition(tasks, "file", "offset")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['file']} does not hold whole ids")
                system, path = open_folder(row["file"])
                with system.open_input_file(path) as f:
                    data = f.read_at(min(block_bytes, row["length"] - row["offset"]), row["offset"])
                ids = np.frombuffer(data, dtype=f"<u{width}")
                ends = np.flatnonzero(ids == separator) + row["offset"] // width
                last = (row["offset"] + len(data)) // width
                if row["offset"] + len(data) == row["length"] and ids[-1] != separator:
                    ends = np.append(ends, last)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["offset"]]), list_array(ends, np.array([0, len(ends)]))],
                    ["file", "offset", "ends"],
                )

    blocks = materialize(asked.mapInArrow(run, "file string, offset long, ends array<long>"), "separators")
    blocks = blocks.where(F.size("ends") > 0)
    earlier = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ended = blocks.select("file", "offset", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = ended.select(
        "file",
        "offset",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("document"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1).cast("long")).alias("before"),
    )
    placed = blocks.join(carried, ["file", "offset"])
    starts = F.transform(F.concat(F.array("before"), F.slice("ends", 1, F.size("ends") - 1)), lambda e: e + 1)
    found = placed.select("file", "document", F.posexplode(F.arrays_zip(starts.alias("start"), "ends")))
    return found.select(
        "file",
        (F.col("document") + F.col("pos")).alias("document"),
        F.col("col.start").alias("start"),
        (F.col("col.ends") - F.col("col.start")).alias("n_tokens"),
    )
