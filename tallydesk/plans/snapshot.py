"""The whole reporting run: land the sources, compute every report under one configuration,
write one dataset per result plus a run manifest, and merge event batches by id."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallydesk.operators import directory, labels, satisfaction, scope, service_times, volume
from tallydesk.operators.kpis import sla_struct
from tallydesk.plans.storage import Staging, _fs, commit_run, new_run_id, read_run, write_version
from tallydesk.schemas import REPORTING_EVENTS, TABLE_SCHEMAS
from tallydesk.sources.tables import HelpDesk, read_table

# Results written by a snapshot run, in the order they are written.
SNAPSHOT_RESULTS = (
    "daily_agent_volume",
    "daily_agent_csat",
    "csat_distribution",
    "csat_responses",
    "daily_service_times",
    "daily_label_counts",
    "daily_hourly_volume",
    "status_totals",
    "team_directory",
    "inbox_directory",
    "agent_directory",
    "team_volume",
    "message_type_totals",
    "run_manifest",
)


#: Results that need the messages, and wait for their digest.
MESSAGE_RESULTS = ("daily_service_times", "message_type_totals", "run_manifest")


def extracted_at_text(as_of: dt.datetime, offset_hours: int = -3) -> str:
    """A run instant as ISO-8601 text at a fixed offset, e.g. ``2026-05-01T09:30:00-03:00``."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone(dt.timedelta(hours=offset_hours))).isoformat()


def run_manifest(hd: HelpDesk, as_of: dt.datetime | None = None) -> DataFrame:
    """One row of the snapshot's scalars and maps: run time, totals, bot-first count and thresholds."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    cfg = hd.config
    statuses = volume.status_totals(hd)
    types = directory.message_type_totals(hd)

    def as_map(df: DataFrame, key: str) -> F.Column:
        entries = F.sort_array(F.collect_list(F.struct(F.col(key), F.col("n"))))
        return df.agg(F.map_from_entries(entries)).scalar()

    total = F.coalesce(types.agg(F.sum("n")).scalar(), F.lit(0)).cast("bigint")
    bot_first = service_times.bot_first_audit(hd).select("n").scalar()
    return hd.messages.sparkSession.range(1).select(
        F.lit(extracted_at_text(as_of, cfg.manifest_offset_hours)).alias("extracted_at"),
        total.alias("total_messages"),
        bot_first.alias("bot_first"),
        as_map(statuses, "status").alias("status_totals"),
        as_map(types, "message_type").alias("message_types"),
        sla_struct(cfg).alias("sla"),
    )


def build_snapshot(hd: HelpDesk, as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Every snapshot result as a lazy DataFrame, all under ``hd.config``."""
    cfg = hd.config
    first = scope.first_response_detail(hd)
    return {
        "daily_agent_volume": volume.daily_agent_volume(hd),
        "daily_agent_csat": satisfaction.daily_agent_csat(hd),
        "csat_distribution": satisfaction.csat_distribution(hd),
        "csat_responses": satisfaction.csat_responses(hd),
        "daily_service_times": service_times.daily_service_times(
            service_times.daily_resolution_time(hd),
            service_times.daily_first_response(first, cfg.unknown_agent_name),
        ),
        "daily_label_counts": labels.daily_label_counts(hd),
        "daily_hourly_volume": volume.daily_hourly_volume(hd),
        "status_totals": volume.status_totals(hd),
        "team_directory": directory.team_directory(hd),
        "inbox_directory": directory.inbox_directory(hd),
        "agent_directory": directory.agent_directory(hd),
        "team_volume": volume.team_volume(hd),
        "message_type_totals": directory.message_type_totals(hd),
        "run_manifest": run_manifest(hd, as_of),
    }


# JSON lines that keep NULL fields, write UTF-8 text as is and ISO dates and times.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "encoding": "UTF-8",
}


def export_results_json(
    results: dict[str, DataFrame | Callable[[], DataFrame]], out_dir: str, run_id: str | None = None, parallelism: int = 16
) -> DataFrame:
    """Write each result, or what a function returns as such, as a new JSON-lines version under ``<out_dir>/<name>/``.

    The results are independent, so up to ``parallelism`` of them are written
    at once as concurrent Spark jobs, and committed together; small results then fill executors that a
    large one leaves idle. The default lets every snapshot result start at once. Returns one row per result with the number of
    records read back from what was written, read with the result's own schema.
    """
    run_id = run_id or new_run_id()

    def write(item: tuple[str, DataFrame | Callable[[], DataFrame]]) -> tuple[str, str, DataFrame]:
        name, result = item
        df = result if isinstance(result, DataFrame) else result()
        return name, write_version(df, f"{out_dir.rstrip('/')}/{name}", run_id, "json", **JSON_OPTIONS), df

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = list(pool.map(write, results.items()))
    if written:
        commit_run(written[0][2].sparkSession, out_dir, run_id)
    counts = []
    for name, path, df in written:
        back = df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(path)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows_read_back")).select(F.lit(name).alias("result"), "rows_read_back"))
    return reduce(DataFrame.unionByName, counts)


def read_results_json(spark: SparkSession, out_dir: str, schemas: dict[str, T.StructType | str]) -> dict[str, DataFrame]:
    """Exported results by name, all from the newest run that wrote every one of them to its end."""
    return read_run(spark, out_dir, schemas, "json", **JSON_OPTIONS)


def with_saved_digest(hd: HelpDesk) -> HelpDesk:
    """Scan the messages once and save what the reports need of them, for all reports of a run."""
    return hd.with_digest(Staging(hd.users.sparkSession, "message-digest").keep(scope.message_digest(hd)))


def support_snapshot_export(
    hd: HelpDesk, out_dir: str, as_of: dt.datetime | None = None, run_id: str | None = None
) -> DataFrame:
    """The whole run: every snapshot result written once, with its row count as written.

    The messages are scanned once for all results that need them, while the others are written; other tables are read
    per result, with only the columns it needs.
    """
    results: dict = build_snapshot(hd, as_of)
    with ThreadPoolExecutor(max_workers=1) as pool:
        saved = pool.submit(lambda: build_snapshot(with_saved_digest(hd), as_of))
        results |= {name: lambda name=name: saved.result()[name] for name in MESSAGE_RESULTS}
        written = export_results_json(results, out_dir, run_id)
    return written.select("result", F.col("rows_read_back").alias("rows"))


def land_help_desk_tables(spark: SparkSession, source_dir: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Land a typed Parquet copy of each source table as a new version under ``<out_dir>/<table>/``.

    A table missing a required column fails the job; survey answers without a
    comment column land with NULL comments. Rows are copied as read.
    """
    run_id = run_id or new_run_id()
    counts = []
    for name in TABLE_SCHEMAS:
        src = read_table(spark, source_dir, name)
        path = write_version(src, f"{out_dir.rstrip('/')}/{name}", run_id)
        read_n = src.agg(F.count(F.lit(1))).scalar()
        landed = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        counts.append(
            landed.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("table_name"), read_n.alias("rows_read"), "rows_written"
            )
        )
    commit_run(spark, out_dir, run_id)
    return reduce(DataFrame.unionByName, counts)


def merge_reporting_events(batch: DataFrame, store_dir: str) -> int:
    """Merge a batch of reporting events into the stored table, keyed by event id.

    Ids already stored are neither inserted again nor altered; repeated rows
    within the batch land once. The merge only appends, so rerunning it after
    a failure completes the missing ids and adds nothing else. Returns the
    number of ids added.
    """
    spark = batch.sparkSession
    fresh = batch.select(*REPORTING_EVENTS.fieldNames()).dropDuplicates(["id"])
    fs, root = _fs(spark, store_dir)
    if fs.exists(root):
        stored = spark.read.schema(REPORTING_EVENTS).parquet(store_dir).select("id")
        fresh = fresh.join(stored, "id", "left_anti")
    fresh = fresh.persist()
    try:
        added = fresh.count()
        fresh.write.mode("append").parquet(store_dir)
    finally:
        fresh.unpersist()
    return added


def read_stored_events(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(REPORTING_EVENTS).parquet(store_dir)

