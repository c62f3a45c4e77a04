"""Versioned result folders: each run writes a new version; readers take the newest complete one.

A dataset lives at ``<root>/<name>/run=<run_id>/``. A version is complete
once Spark's job commit has written its ``_SUCCESS`` marker, so a run that
stops midway leaves either the earlier complete version or nothing visible,
never a partial result. Nothing is deleted; old versions stay for audit and
can be expired by the storage's own retention rules.

A run that writes several datasets commits them together: once all are complete, it
leaves a marker under ``<root>/_runs/``. Readers that combine datasets ask for the newest
committed run, so they never mix the results of two runs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_run_id(now: dt.datetime | None = None) -> str:
    """Run ids sort by start time, with a random suffix so concurrent runs never collide."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``).

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is made and registered; a cluster without the setting is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", "") or spark.conf.get("spark.checkpoint.dir", "") or ""
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tallydesk-")
        sc.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}/{new_run_id()}"


def source_dir_for(spark: SparkSession, purpose: str, source_dir: str) -> str:
    """The folder under the shared work folder where all runs of a job over one source keep their output."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/{purpose}/source={source}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_versions(spark: SparkSession, dataset_dir: str) -> list[str]:
    """Run ids of the complete versions of a dataset, oldest first."""
    fs, root = _fs(spark, dataset_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                runs.append(name[len("run="):])
    return sorted(runs)


def latest_version_path(spark: SparkSession, dataset_dir: str) -> str | None:
    runs = complete_versions(spark, dataset_dir)
    return f"{dataset_dir.rstrip('/')}/run={runs[-1]}" if runs else None


def write_version(
    df: DataFrame, dataset_dir: str, run_id: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (), **options: str
) -> str:
    """Write ``df`` as a new version of a dataset and return its folder."""
    path = f"{dataset_dir.rstrip('/')}/run={run_id}"
    df.write.mode("errorifexists").format(fmt).options(**options).partitionBy(*partition_by).save(path)
    return path


def commit_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Make all datasets that a run has written under ``root`` visible to readers of whole runs."""
    fs, marker = _fs(spark, f"{root.rstrip('/')}/_runs/{run_id}")
    fs.create(marker, False).close()


def committed_run(spark: SparkSession, root: str, names: Iterable[str]) -> str | None:
    """The newest committed run that wrote all of the named datasets."""
    fs, runs = _fs(spark, f"{root.rstrip('/')}/_runs")
    if fs.exists(runs):
        for run_id in sorted((status.getPath().getName() for status in fs.listStatus(runs)), reverse=True):
            if all(run_id in complete_versions(spark, f"{root.rstrip('/')}/{name}") for name in names):
                return run_id
    return None


def read_run(spark: SparkSession, root: str, schemas: Mapping[str, T.StructType | str | None], fmt: str = "parquet",
             **options: str) -> dict[str, DataFrame]:
    """The named datasets as one run left them. A schema of ``None`` is taken from the files."""
    run_id = committed_run(spark, root, schemas)
    if run_id is None:
        raise FileNotFoundError(f"no committed run with {', '.join(schemas)} under {root}")
    found = {}
    for name, schema in schemas.items():
        reader = spark.read.format(fmt).options(**options)
        found[name] = (reader if schema is None else reader.schema(schema)).load(f"{root.rstrip('/')}/{name}/run={run_id}")
    return found


def read_latest(spark: SparkSession, dataset_dir: str, fmt: str = "parquet", schema=None, **options: str) -> DataFrame:
    """The newest complete version of a dataset."""
    path = latest_version_path(spark, dataset_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {dataset_dir}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)



class Staging:
    """Intermediate tables of one run, each written once to the shared work folder and read back.

    A staged table cuts the lineage: when executors are lost, later steps
    reread files instead of repeating what led to them. It also gives Spark a
    measured size, so it can broadcast a small table and split the skewed
    partitions of a large one.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        kept.staged_at = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of tables that :meth:`keep` of this object returned and nothing needs any more."""
        for table in tables:
            fs, path = _fs(self.spark, table.staged_at)
            fs.delete(path, True)
