"""Batch-keyed sinks for ``foreachBatch`` and readers that rebuild the current table from them.

Each micro-batch lands at ``<sink>/batch=<id>/run=<attempt>/``. A batch that
already has a complete attempt is skipped, so replays after a restart write
nothing twice. Update-mode aggregates carry the batch id, and the reader keeps
the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallydesk.plans.storage import _fs, complete_versions, new_run_id

#: Bounds a micro-batch, so that a long backlog is worked off in steps that can each be resumed.
FILES_PER_BATCH = 2000
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_writer(sink_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that lands each micro-batch once, tagged with its batch id."""

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        target = f"{sink_dir.rstrip('/')}/batch={batch_id:012d}"
        if complete_versions(spark, target):
            return
        out = transform(df) if transform is not None else df
        out.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            f"{target}/run={new_run_id()}"
        )

    return write


def _batch_ids_and_paths(spark: SparkSession, sink_dir: str) -> list[tuple[int, str]]:
    fs, root = _fs(spark, sink_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            target = f"{sink_dir.rstrip('/')}/{name}"
            runs = complete_versions(spark, target)
            if runs:
                out.append((int(name[len("batch="):]), f"{target}/run={runs[-1]}"))
    return sorted(out)


def _base(spark: SparkSession, sink_dir: str) -> tuple[int, str | None]:
    """The newest complete compaction: the last batch it covers and its folder."""
    runs = complete_versions(spark, f"{sink_dir.rstrip('/')}/base")
    if not runs:
        return -1, None
    upto = int(runs[-1].split("-", 1)[0])
    return upto, f"{sink_dir.rstrip('/')}/base/run={runs[-1]}"


def read_appended_with_batch(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """Landed rows with their batch id: the newest compaction plus every batch after it."""
    full = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
    upto, base = _base(spark, sink_dir)
    paths = [p for b, p in _batch_ids_and_paths(spark, sink_dir) if b > upto]
    if base is not None:
        paths = [base] + paths
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def read_appended(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """Every landed row of an append-mode sink."""
    return read_appended_with_batch(spark, sink_dir, schema).drop("_batch")


def read_current(spark: SparkSession, sink_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per key of an update-mode sink."""
    return read_current_from(read_appended_with_batch(spark, sink_dir, schema), schema, keys)


def compact(spark: SparkSession, sink_dir: str, schema: T.StructType, keys: list[str] | None = None) -> int:
    """Fold the landed batches into a new base version, so later reads skip the batches it covers.

    With ``keys`` (update-mode sinks) the base holds the newest row per key;
    without them (append-mode sinks) it holds every row. Batches stay in
    place; readers simply stop reading the ones a base covers. Returns the
    last batch id covered, or -1 when nothing has landed.
    """
    landed = _batch_ids_and_paths(spark, sink_dir)
    if not landed:
        return -1
    upto = landed[-1][0]
    rows = read_appended_with_batch(spark, sink_dir, schema).filter(F.col("_batch") <= upto)
    if keys:
        rows = read_current_from(rows, schema, keys)
    rows.select(*schema.fieldNames(), F.lit(upto).cast("long").alias("_batch")).write.mode("errorifexists").parquet(
        f"{sink_dir.rstrip('/')}/base/run={upto:012d}-{new_run_id()}"
    )
    return upto


def read_current_from(rows: DataFrame, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Newest row per key among rows tagged with ``_batch``."""
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("_batch")).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A table of a source folder read as a stream of files.

    ``<source_dir>/<name>/`` or ``<source_dir>/<name>.parquet`` is read when it is a
    folder of files; otherwise the single file ``<source_dir>/<name>.parquet`` is
    picked from the folder. A micro-batch takes up to :data:`FILES_PER_BATCH` files.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    for path in (f"{source_dir.rstrip('/')}/{name}", f"{source_dir.rstrip('/')}/{name}.parquet"):
        fs, folder = _fs(spark, path)
        if fs.exists(folder) and fs.getFileStatus(folder).isDirectory():
            return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


