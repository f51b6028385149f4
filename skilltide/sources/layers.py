"""Layer storage: versions side by side, and a pointer that is switched last.

A layer is a folder. Each write puts its files into a new version folder below it and then adds a
small file that lists the folders which make up the layer from now on. A job that fails midway
leaves the former version readable, readers that have begun keep theirs, and a job may replace the
table that it reads. Older versions are left for the store's own retention rules to remove.

A layer may be split by the values of one column. Then an update writes only the parts that change.
Layers are read with ``read_layer``; reading the folder as a plain table fails instead of mixing versions.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

DEFAULT_FORMAT = "parquet"
_VERSION = "version"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path``, and the path as one of its own."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def _current(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """Number and content of the newest pointer."""
    pointers = [name for name in _children(spark, f"{path}/_current") if name.endswith(".json")]
    if not pointers:
        return 0, None
    fs, file = _file_system(spark, f"{path}/_current/{pointers[-1]}")
    stream = fs.open(file)
    try:
        return int(pointers[-1][:-5]), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, number: int, content: dict) -> None:
    """Add pointer ``number``. It appears under its name only when it is complete."""
    fs, hidden = _file_system(spark, f"{path}/_current/{uuid.uuid4().hex}.part")
    stream = fs.create(hidden, False)
    stream.writeBytes(json.dumps(content))
    stream.close()
    _, target = _file_system(spark, f"{path}/_current/{number:09d}.json")
    if fs.exists(target) or not fs.rename(hidden, target):
        raise RuntimeError(f"another job has replaced {path} in the meantime")


def _write_version(df: DataFrame, path: str, number: int, fmt: str, by: str | None) -> list[str]:
    """Store ``df`` in a version folder of its own and name the folders that hold its rows."""
    version = f"{_VERSION}={number}-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt)
    (writer.partitionBy(by) if by else writer).save(f"{path}/_versions/{version}")
    if not by:
        return [version]
    parts = _children(df.sparkSession, f"{path}/_versions/{version}")
    return [f"{version}/{part}" for part in parts if part.startswith(f"{by}=")]


def write_layer(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, by: str | None = None, note: dict | None = None, columns: list[str] | None = None) -> None:
    """Replace the layer at ``path`` with ``df``, split by column ``by`` if given.

    ``note`` is kept with this version, for ``layer_note``. If ``columns`` are given, readers see only
    these unless they ask for others.
    """
    path = path.rstrip("/")
    number, _ = _current(df.sparkSession, path)
    folders = _write_version(df, path, number + 1, fmt, by)
    _switch(df.sparkSession, path, number + 1, {"folders": folders, "by": by, "schema": df.schema.jsonValue(), "columns": columns or df.columns, "note": note})


def update_layer(df: DataFrame, path: str, drop: set[str], fmt: str = DEFAULT_FORMAT, note: dict | None = None) -> None:
    """Add the rows of ``df`` to a split layer, whose parts for the values in ``drop`` go.

    All other parts stay as they are, files included.
    """
    path = path.rstrip("/")
    number, current = _current(df.sparkSession, path)
    if not current["by"]:
        raise ValueError(f"{path} is not split by a column; replace it whole")
    kept = [f for f in current["folders"] if unquote(f.split("=")[-1]) not in drop]
    names = [field["name"] for field in current["schema"]["fields"]]
    folders = _write_version(df.select(*names), path, number + 1, fmt, current["by"])
    _switch(df.sparkSession, path, number + 1, current | {"folders": kept + folders, "note": note})


def layer_exists(spark: SparkSession, path: str) -> bool:
    return _current(spark, path.rstrip("/"))[1] is not None


def layer_note(spark: SparkSession, path: str) -> dict:
    """What the last write of the layer noted about it."""
    _, current = _current(spark, path.rstrip("/"))
    return (current or {}).get("note") or {}


def read_layer(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, columns: list[str] | None = None) -> DataFrame:
    """The current version of the layer at ``path``. Later writes don't affect it."""
    path = path.rstrip("/")
    _, current = _current(spark, path)
    if current is None:
        raise FileNotFoundError(f"no layer at {path}")
    schema = StructType.fromJson(current["schema"])
    columns = columns or current["columns"]
    if not current["folders"]:
        return spark.createDataFrame([], schema).select(*columns)
    reader = spark.read.format(fmt).schema(schema.add(_VERSION, StringType())).option("basePath", f"{path}/_versions")
    return reader.load([f"{path}/_versions/{f}" for f in current["folders"]]).select(*columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has created itself under a fresh name."""
    fs, folder = _file_system(spark, path)
    fs.delete(folder, True)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for materialized tables, ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the session's shared folder if it is not set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, below one folder for each application.

    Once an application has ended, everything that it stored there can go with that folder.
    """
    return f"{shared_root(spark)}/skilltide/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
