"""Streaming reports: each ``start_*`` launches a checkpointed query into a sink folder and each
``read_*`` rebuilds the current result from that sink.

Lateness never drops a row: no watermark is set, so state is kept per key
(one row per conversation, day, hour, label or message type) and late rows
update old keys. For per-conversation state at scale, use the RocksDB state
store, which :func:`use_rocksdb_state` selects when the session has no choice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallydesk.config import DEFAULT_CONFIG, ReportConfig
from tallydesk.functions.expressions import (
    EXACT,
    bucket_day,
    decode_message_type,
    decode_status,
    in_scope,
    seconds_between,
    to_zone,
    weekday_sunday0,
)
from tallydesk.schemas import CONVERSATIONS, CSAT_RESPONSES, MESSAGES, REPORTING_EVENTS, STATUS_CHANGES
from tallydesk.sources.tables import read_table
from tallydesk.streaming.sink import (
    batch_writer,
    compact,
    read_appended,
    read_current,
    stream_table,
    use_rocksdb_state,
)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming report keeps its checkpoint and its sink."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.root.rstrip('/')}/sink"


def _start(df: DataFrame, paths: StreamPaths, mode: str, available_now: bool = True) -> StreamingQuery:
    use_rocksdb_state(df.sparkSession)
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(batch_writer(paths.sink))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Message type totals ---------------------------------------------------------------

_TYPE_TOTALS = T.StructType([T.StructField("message_type", T.StringType()), T.StructField("n", T.LongType())])


def start_message_type_totals(spark: SparkSession, source_dir: str, paths: StreamPaths, **kw) -> StreamingQuery:
    msgs = stream_table(spark, source_dir, "messages", MESSAGES)
    agg = msgs.groupBy(decode_message_type(F.col("message_type")).alias("message_type")).agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, paths, "update", **kw)


def read_message_type_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.sink, _TYPE_TOTALS, ["message_type"])


# Hourly arrivals -------------------------------------------------------------------

_HOURLY = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("hour", T.IntegerType()), T.StructField("n", T.LongType())]
)


def start_hourly_arrivals(
    spark: SparkSession, source_dir: str, paths: StreamPaths, config: ReportConfig = DEFAULT_CONFIG, **kw
) -> StreamingQuery:
    conv = stream_table(spark, source_dir, "support_conversations", CONVERSATIONS).filter(in_scope(config))
    local = to_zone(F.col("created_at"), config.bucket_tz)
    agg = conv.groupBy(F.to_date(local).alias("day"), F.hour(local).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, paths, "update", **kw)


def read_hourly_arrivals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    cur = read_current(spark, paths.sink, _HOURLY, ["day", "hour"])
    return cur.select("day", "hour", weekday_sunday0(F.col("day")).alias("dow"), "n")


# Daily label counts ----------------------------------------------------------------

_LABELS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("label", T.StringType()), T.StructField("n", T.LongType())]
)


def start_daily_label_counts(
    spark: SparkSession, source_dir: str, paths: StreamPaths, config: ReportConfig = DEFAULT_CONFIG, **kw
) -> StreamingQuery:
    conv = stream_table(spark, source_dir, "support_conversations", CONVERSATIONS).filter(
        in_scope(config) & F.col("cached_label_list").isNotNull() & (F.col("cached_label_list") != "")
    )
    uses = conv.select("created_at", F.explode(F.split(F.col("cached_label_list"), ",")).alias("_tok"))
    agg = uses.groupBy(
        bucket_day(F.col("created_at"), config.bucket_tz).alias("day"),
        F.trim(F.col("_tok"), F.lit(" ")).alias("label"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, paths, "update", **kw)


def read_daily_label_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.sink, _LABELS, ["day", "label"])


# Daily resolution time -------------------------------------------------------------

_RESOLUTION = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("agent", T.StringType()),
        T.StructField("value_sum", T.DecimalType(38, 9)),
        T.StructField("value_n", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def start_daily_resolution_time(
    spark: SparkSession, source_dir: str, paths: StreamPaths, config: ReportConfig = DEFAULT_CONFIG, **kw
) -> StreamingQuery:
    """Resolution events as a stream against the conversation and user tables; sums and counts per day and agent."""
    events = stream_table(spark, source_dir, "reporting_events", REPORTING_EVENTS).filter(
        (F.col("name") == "conversation_resolved") & ~F.col("user_id").eqNullSafe(config.system_user_id)
    )
    conv = read_table(spark, source_dir, "support_conversations")
    excluded = conv.filter(~in_scope(config)).select(F.col("id").alias("_excluded_id"))
    users = read_table(spark, source_dir, "users").select(F.col("id").alias("user_id"), F.col("name").alias("_agent"))
    kept = (
        events.join(excluded, events["conversation_id"] == excluded["_excluded_id"], "left_outer")
        .filter(F.col("_excluded_id").isNull())
        .join(users, "user_id", "left_outer")
    )
    agg = kept.groupBy(
        bucket_day(F.col("created_at"), config.bucket_tz).alias("day"),
        F.coalesce(F.col("_agent"), F.lit(config.unknown_agent_name)).alias("agent"),
    ).agg(
        F.sum(F.col("value").cast(EXACT)).cast("decimal(38,9)").alias("value_sum"),
        F.count("value").alias("value_n"),
        F.count(F.lit(1)).alias("n"),
    )
    return _start(agg, paths, "update", **kw)


def read_daily_resolution_time(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    cur = read_current(spark, paths.sink, _RESOLUTION, ["day", "agent"])
    mean = F.try_divide(F.col("value_sum"), F.col("value_n").cast("decimal(20,0)"))
    return cur.select(
        "day", "agent", F.lit("conversation_resolved").alias("event"),
        F.round(mean, 0).cast("double").alias("avg_seconds"), "n",
    )


# First response and bot-first audit ------------------------------------------------

_FIRST_STATE = T.StructType(
    [
        T.StructField("conversation_id", T.LongType()),
        T.StructField(
            "first",
            T.StructType(
                [
                    T.StructField("created_at", T.TimestampNTZType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("sender", T.StringType()),
                ]
            ),
        ),
        T.StructField("opened_at", T.TimestampNTZType()),
        T.StructField("in_scope", T.BooleanType()),
    ]
)


def _first_message_state(
    spark: SparkSession, source_dir: str, candidates: DataFrame, sender: str, config: ReportConfig
) -> DataFrame:
    """Union of candidate messages and conversations, reduced to one state row per conversation.

    Either side may arrive first; a late, earlier message replaces the pick
    because the state keeps the minimum of (created_at, id).
    """
    first_type = _FIRST_STATE["first"].dataType
    cand = candidates.select(
        "conversation_id",
        F.struct("created_at", "id", F.col(sender).cast("string").alias("sender")).alias("first"),
        F.lit(None).cast("timestamp_ntz").alias("opened_at"),
        F.lit(None).cast("boolean").alias("in_scope"),
    )
    conv = stream_table(spark, source_dir, "support_conversations", CONVERSATIONS).select(
        F.col("id").alias("conversation_id"),
        F.lit(None).cast(first_type).alias("first"),
        F.col("created_at").alias("opened_at"),
        in_scope(config).alias("in_scope"),
    )
    return cand.unionByName(conv).groupBy("conversation_id").agg(
        F.min("first").alias("first"), F.max("opened_at").alias("opened_at"), F.max("in_scope").alias("in_scope")
    )


def start_first_response(
    spark: SparkSession, source_dir: str, paths: StreamPaths, config: ReportConfig = DEFAULT_CONFIG, **kw
) -> StreamingQuery:
    agents = (
        read_table(spark, source_dir, "users")
        .filter(~F.col("id").eqNullSafe(config.system_user_id))
        .select(F.col("id").alias("sender_id"))
    )
    msgs = stream_table(spark, source_dir, "messages", MESSAGES).filter(F.col("message_type") == 1)
    if config.require_user_sender:
        msgs = msgs.filter(F.col("sender_type") == "User")
    candidates = msgs.join(agents, "sender_id", "inner")
    return _start(_first_message_state(spark, source_dir, candidates, "sender_id", config), paths, "update", **kw)


def read_first_response(
    spark: SparkSession, source_dir: str, paths: StreamPaths, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    cur = read_current(spark, paths.sink, _FIRST_STATE, ["conversation_id"]).filter(
        F.col("in_scope") & F.col("opened_at").isNotNull() & F.col("first").isNotNull()
    )
    names = read_table(spark, source_dir, "users").select(F.col("id").alias("responder_id"), F.col("name").alias("responder"))
    return (
        cur.select(
            "conversation_id",
            bucket_day(F.col("opened_at"), config.bucket_tz).alias("day"),
            F.col("first.sender").cast("long").alias("responder_id"),
            seconds_between(F.col("opened_at"), F.col("first.created_at")).cast("double").alias("first_response_seconds"),
        )
        .join(names, "responder_id", "left")
        .select("conversation_id", "day", "responder_id", "responder", "first_response_seconds")
    )


def start_bot_first_audit(
    spark: SparkSession, source_dir: str, paths: StreamPaths, config: ReportConfig = DEFAULT_CONFIG, **kw
) -> StreamingQuery:
    msgs = stream_table(spark, source_dir, "messages", MESSAGES).filter(F.col("message_type") == 1)
    return _start(_first_message_state(spark, source_dir, msgs, "sender_type", config), paths, "update", **kw)


def read_bot_first_audit(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    cur = read_current(spark, paths.sink, _FIRST_STATE, ["conversation_id"])
    sender = F.col("first.sender")
    return cur.agg(
        F.count_if(F.col("in_scope") & F.col("opened_at").isNotNull() & sender.isNotNull() & (sender != "User")).alias("n")
    )


# Exactly-once landings -------------------------------------------------------------

_ALERTS = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("conversation_id", T.LongType()),
        T.StructField("agent", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("feedback", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


def start_negative_feedback_alerts(
    spark: SparkSession,
    source_dir: str,
    paths: StreamPaths,
    max_rating: int = 3,
    config: ReportConfig = DEFAULT_CONFIG,
    **kw,
) -> StreamingQuery:
    """Each low-rated answer once, across batches and restarts; no label filter."""
    answers = stream_table(spark, source_dir, "csat_survey_responses", CSAT_RESPONSES).filter(
        F.col("rating").isNotNull() & (F.col("rating") <= max_rating)
    )
    users = read_table(spark, source_dir, "users").select(F.col("id").alias("assigned_agent_id"), F.col("name").alias("_agent"))
    alerts = (
        answers.dropDuplicates(["id"])
        .join(users, "assigned_agent_id", "left_outer")
        .select(
            F.col("id").alias("answer_id"),
            "conversation_id",
            F.coalesce(F.col("_agent"), F.lit(config.unknown_agent_name)).alias("agent"),
            "rating",
            F.coalesce(F.col("feedback_message"), F.lit("")).alias("feedback"),
            "created_at",
        )
    )
    return _start(alerts, paths, "append", **kw)


def read_negative_feedback_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_appended(spark, paths.sink, _ALERTS)


def start_event_landing(spark: SparkSession, source_dir: str, paths: StreamPaths, **kw) -> StreamingQuery:
    """Reporting events landed once per event id; the id state survives restarts in the checkpoint."""
    events = stream_table(spark, source_dir, "reporting_events", REPORTING_EVENTS)
    return _start(events.dropDuplicates(["id"]), paths, "append", **kw)


def read_event_landing(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_appended(spark, paths.sink, REPORTING_EVENTS)


# Overdue alerts ----------------------------------------------------------------------

_LAST_CHANGE = T.StructType(
    [
        T.StructField("conversation_id", T.LongType()),
        T.StructField("due_at", T.TimestampNTZType()),
        T.StructField(
            "last",
            T.StructType(
                [
                    T.StructField("changed_at", T.TimestampNTZType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("status", T.IntegerType()),
                    T.StructField("assignee_id", T.LongType()),
                ]
            ),
        ),
    ]
)


def start_overdue_alerts(
    spark: SparkSession, source_dir: str, paths: StreamPaths, target_hours: int = 24, config: ReportConfig = DEFAULT_CONFIG, **kw
) -> StreamingQuery:
    """The latest status change of each in-scope conversation up to ``target_hours`` after it was opened.

    Every change also counts towards the row without a conversation, which holds
    the log's latest change: alerts are due up to then. A stream keeps the hours it began with.
    """
    due = (
        read_table(spark, source_dir, "support_conversations").filter(in_scope(config))
        .select(F.col("id").alias("_id"), (F.col("created_at") + F.make_dt_interval(hours=F.lit(target_hours))).alias("due_at"))
    )
    changes = stream_table(spark, source_dir, "conversation_status_changes", STATUS_CHANGES)
    change = F.struct("changed_at", "id", "status", "assignee_id").alias("last")
    in_time = F.when(F.col("changed_at") <= F.col("due_at"), F.col("_id")).alias("conversation_id")
    nothing = F.lit(None)
    rows = changes.join(due, changes["conversation_id"] == due["_id"], "left_outer").select(
        F.explode(F.array_distinct(F.array(
            F.struct(in_time, F.when(in_time.isNotNull(), F.col("due_at")).alias("due_at")),
            F.struct(nothing.cast("bigint").alias("conversation_id"), nothing.cast("timestamp_ntz").alias("due_at")),
        ))).alias("_key"), change,
    )
    latest = rows.groupBy("_key.conversation_id").agg(F.max("_key.due_at").alias("due_at"), F.max("last").alias("last"))
    return _start(latest, paths, "update", **kw)


def read_overdue_alerts(
    spark: SparkSession, source_dir: str, paths: StreamPaths, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Conversations that were still unresolved when due, with the status and agent they had then."""
    current = read_current(spark, paths.sink, _LAST_CHANGE, ["conversation_id"])
    log_end = current.filter("conversation_id IS NULL").agg(F.max("last.changed_at")).scalar()
    names = read_table(spark, source_dir, "users").select(F.col("id").alias("assignee_id"), F.col("name").alias("_agent"))
    return (
        current.filter(F.col("conversation_id").isNotNull() & ~F.col("last.status").eqNullSafe(1) & (F.col("due_at") <= log_end))
        .select("conversation_id", "due_at", decode_status(F.col("last.status")).alias("status"), "last.assignee_id")
        .join(names, "assignee_id", "left")
        .select("conversation_id", "due_at", "status", F.coalesce("_agent", F.lit(config.unassigned_name)).alias("agent"))
    )


OVERDUE_ALERTS_SQL = """
WITH due AS (
  SELECT id, created_at + INTERVAL 24 HOUR AS due_at FROM support_conversations c
  WHERE NOT list_contains(string_split(coalesce(c.cached_label_list, ''), ','), 'finalizar-silencioso')),
state AS (
  SELECT d.id, d.due_at, s.status, s.assignee_id,
    row_number() OVER (PARTITION BY d.id ORDER BY s.changed_at DESC, s.id DESC) AS place
  FROM due d JOIN conversation_status_changes s ON s.conversation_id = d.id AND s.changed_at <= d.due_at)
SELECT s.id AS conversation_id, s.due_at,
  CASE s.status WHEN 0 THEN 'open' WHEN 1 THEN 'resolved' WHEN 2 THEN 'pending' WHEN 3 THEN 'snoozed'
    ELSE coalesce(s.status::VARCHAR, 'None') END AS status,
  coalesce(u.name, 'Nao atribuido') AS agent
FROM state s LEFT JOIN users u ON u.id = s.assignee_id
WHERE s.place = 1 AND s.status IS DISTINCT FROM 1
  AND s.due_at <= (SELECT max(changed_at) FROM conversation_status_changes)
"""


# Sink layout of each report: row schema and, for update-mode sinks, the key.
SINK_LAYOUTS: dict[str, tuple[T.StructType, list[str] | None]] = {
    "message_type_totals": (_TYPE_TOTALS, ["message_type"]),
    "hourly_arrivals": (_HOURLY, ["day", "hour"]),
    "daily_label_counts": (_LABELS, ["day", "label"]),
    "daily_resolution_time": (_RESOLUTION, ["day", "agent"]),
    "first_response": (_FIRST_STATE, ["conversation_id"]),
    "bot_first_audit": (_FIRST_STATE, ["conversation_id"]),
    "negative_feedback_alerts": (_ALERTS, None),
    "event_landing": (REPORTING_EVENTS, None),
    "overdue_alerts": (_LAST_CHANGE, ["conversation_id"]),
}


def compact_report(spark: SparkSession, report: str, paths: StreamPaths) -> int:
    """Fold a report's landed micro-batches into a base version; see :func:`tallydesk.streaming.sink.compact`."""
    schema, keys = SINK_LAYOUTS[report]
    return compact(spark, paths.sink, schema, keys)
