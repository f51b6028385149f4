"""Spark settings for large runs of the jobs in this package.

The plans rely on adaptive execution for three things: coalescing small shuffle
partitions, splitting skewed join partitions (hot repost groups, hot graph nodes), and
switching joins of small aggregated tables to broadcasts once their real size is known.
Shuffle partitions are sized from the input so each holds about ``target_bytes``.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024


def shuffle_partitions(input_bytes: int, total_cores: int, target_bytes: int = 256 * MIB) -> int:
    """Enough partitions for ``target_bytes`` each, and at least two waves of tasks."""
    by_size = math.ceil(input_bytes / target_bytes)
    return max(by_size, 2 * total_cores, 1)


def large_run_conf(input_bytes: int, total_cores: int, target_bytes: int = 256 * MIB) -> dict[str, str]:
    partitions = shuffle_partitions(input_bytes, total_cores, target_bytes)
    size = f"{target_bytes // MIB}m"
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
