"""Session settings sized to the input, for the warehouse's jobs.

The jobs shuffle on the record key, the session key and the subscriber line.
These settings size the shuffle by the input: about ``target_partition_bytes``
of shuffled data per task, never fewer than two tasks per core, and leave
adaptive execution to coalesce small partitions, split skewed join partitions
(one busy subscriber line) and turn joins with a small measured side into
broadcast joins.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1 << 20


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of Parquet on ``total_cores`` cores."""
    partitions = max(2 * total_cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * MIB),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
