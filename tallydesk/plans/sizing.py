"""Partition sizing for a reporting run, derived from the size of the exported tables.

The reports leave physical choices to Catalyst and adaptive execution; what
they cannot infer is how many shuffle partitions a run over a given export
needs. :func:`scale_settings` picks that number so each shuffle partition
holds about ``partition_bytes`` of input before adaptive execution merges
small ones, and turns on the adaptive features the reports rely on at scale:
partition coalescing, splitting of skewed join partitions (a conversation or
agent holding a large share of the rows) and local shuffle reads.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1 << 20


def input_bytes(spark: SparkSession, source_dir: str) -> int:
    """Total size in bytes of the files under ``source_dir``, read from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def scale_settings(
    total_bytes: int,
    partition_bytes: int = 256 * MIB,
    min_partitions: int = 200,
    max_partitions: int = 10_000_000,
) -> dict[str, str]:
    """SQL settings for a run over ``total_bytes`` of compressed input.

    Shuffle partitions are ``total_bytes / partition_bytes`` within
    ``[min_partitions, max_partitions]``; scan splits and the adaptive target
    use the same size, so scan tasks, shuffle tasks and skew splits stay
    comparable in memory.
    """
    if partition_bytes <= 0:
        raise ValueError("partition_bytes must be positive")
    partitions = min(max(math.ceil(total_bytes / partition_bytes), min_partitions), max_partitions)
    size = f"{max(partition_bytes // MIB, 1)}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
    }


def apply_scale_settings(spark: SparkSession, source_dir: str, **kw) -> dict[str, str]:
    """Measure the export under ``source_dir`` and set :func:`scale_settings` on the session; returns them."""
    settings = scale_settings(input_bytes(spark, source_dir), **kw)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
