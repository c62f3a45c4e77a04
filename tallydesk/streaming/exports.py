"""Notices when an export that streams read has been rewritten in place.

A file stream never reads a path twice, so it would miss rows of a file that was replaced under
the same name and keep those of files that are gone. Each run therefore records the size and time of
every source file. If a recorded file is still as it was, the stream goes on and reads
what has been added. Otherwise it starts anew, in a state folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.plans.storage import _fs, complete_versions, new_run_id, read_latest, write_version

_FILE = ["path", "modificationTime", "length"]


def source_files(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """``path, modificationTime, length`` of every file of some tables; no file is opened."""
    found = []
    for name in tables:
        for path in (f"{source_dir.rstrip('/')}/{name}", f"{source_dir.rstrip('/')}/{name}.parquet"):
            fs, place = _fs(spark, path)
            if fs.exists(place):
                found.append(path)
                break
    if not found:
        return spark.createDataFrame([], "path string, modificationTime timestamp, length bigint")
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(found).select(*_FILE)


def state_dir(spark: SparkSession, home: str, source_dir: str, tables: tuple[str, ...]) -> str:
    """The folder under ``home`` where a stream over these tables goes on, a new one if the export was rewritten.

    The record is written before the stream starts: a run that stops midway is taken up
    again, and a file replaced meanwhile is noticed by the next one.
    """
    now = source_files(spark, source_dir, tables)
    state = new_run_id()
    if complete_versions(spark, f"{home}/files"):
        there = now.withColumn("_there", F.lit(True))
        known = read_latest(spark, f"{home}/files").join(there, _FILE, "left").agg(
            F.max("state").alias("state"), F.count_if(F.col("_there").isNull()).alias("changed")).first()
        if known["state"] is not None and not known["changed"]:
            state = known["state"]
    write_version(now.withColumn("state", F.lit(state)), f"{home}/files", new_run_id())
    return f"{home}/state={state}"
