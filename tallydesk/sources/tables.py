"""Scans of the help-desk tables with their declared schemas.

Every reader returns plain DataFrames; nothing is collected. A Parquet export
is read with column pruning and filter pushdown left to Catalyst; a database
is read over JDBC in parallel slices of its id range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallydesk.config import DEFAULT_CONFIG, ReportConfig
from tallydesk.plans.storage import _fs
from tallydesk.schemas import CSAT_RESPONSES, OPTIONAL_COLUMNS, STATUS_CHANGES, TABLE_SCHEMAS


def conform_schema(df: DataFrame, schema: T.StructType, optional: frozenset[str] = frozenset()) -> DataFrame:
    """Return ``df`` in the declared shape: declared columns, in order, cast to their types.

    A missing column raises unless it is listed in ``optional``, in which case
    it comes out as a typed NULL. Extra columns are dropped. Casts to the type
    a column already has are removed by the optimizer, so pushdown is kept.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present and f.name not in optional]
    if missing:
        raise ValueError(f"source is missing required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name.lower() in present:
            cols.append(F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_csat_schema(csat: DataFrame) -> DataFrame:
    """Survey answers in the current shape; older exports without a comment column get NULL comments."""
    return conform_schema(csat, CSAT_RESPONSES, OPTIONAL_COLUMNS["csat_survey_responses"])


#: Path of an export -> when it last changed, its size, and the schema its files have.
_FILE_SCHEMAS: dict[str, tuple[int, int, T.StructType]] = {}


def _read_export(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet export with the schema of its files, whose footers are opened again only after the export has changed.

    A store that keeps no time for a folder reports 0; its exports are inspected every time.
    """
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return spark.read.parquet(path)  # a path only Spark's own readers resolve, or an error that names it
    status = fs.getFileStatus(folder)
    state = (status.getModificationTime(), status.getLen())
    known = _FILE_SCHEMAS.get(path)
    if known is not None and state[0] > 0 and known[:2] == state:
        return spark.read.schema(known[2]).parquet(path)
    table = spark.read.parquet(path)
    _FILE_SCHEMAS[path] = (*state, table.schema)
    return table


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one exported table ``<source_dir>/<name>.parquet`` in its declared shape.

    The file's own schema decides: a missing required column is an error,
    an absent optional one reads as NULL.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return conform_schema(_read_export(spark, path), TABLE_SCHEMAS[name], OPTIONAL_COLUMNS.get(name, frozenset()))


def read_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported log of status changes in its declared shape."""
    return conform_schema(_read_export(spark, f"{source_dir.rstrip('/')}/conversation_status_changes.parquet"), STATUS_CHANGES)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    partition_column: str = "id",
) -> DataFrame:
    """Read one help-desk table over JDBC in ``num_partitions`` parallel id slices.

    The id bounds are fetched with one aggregate query so the slices cover the
    actual range; rows outside the bounds still land in the edge slices, so no
    row is lost if the table grows between the two reads. Connection details
    always come from the caller.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {name}) b",
            properties=props,
        ).first()
    )
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, name, properties=props)
    else:
        raw = spark.read.jdbc(
            url,
            name,
            column=partition_column,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=max(1, num_partitions),
            properties=props,
        )
    return conform_schema(raw, TABLE_SCHEMAS[name], OPTIONAL_COLUMNS.get(name, frozenset()))


_ATTRS = {
    "conversations": "support_conversations",
    "messages": "messages",
    "events": "reporting_events",
    "csat": "csat_survey_responses",
    "users": "users",
    "contacts": "contacts",
    "teams": "teams",
    "inboxes": "inboxes",
}


class HelpDesk:
    """The eight help-desk tables of one source, plus the run's configuration.

    Tables are given as DataFrames or as zero-argument functions that read
    them; a table is read only when a report first uses it. Lookup tables
    (users, teams, inboxes) are joined without a hint by default, so Spark's
    size-based join selection and adaptive execution broadcast them only
    while their measured size is under the broadcast threshold. With
    ``config.broadcast_max_rows`` set, a bounded row count decides instead.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]], config: ReportConfig = DEFAULT_CONFIG):
        missing = [t for t in _ATTRS.values() if t not in tables]
        if missing:
            raise ValueError(f"missing tables: {', '.join(missing)}")
        self._sources = dict(tables)
        self._loaded: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self.config = config
        #: What :func:`tallydesk.operators.scope.message_digest` returned, if a run has saved it for its reports.
        self.digest: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        """Source table by its name, read on first use."""
        if name not in self._loaded:
            src = self._sources[name]
            self._loaded[name] = src if isinstance(src, DataFrame) else src()
        return self._loaded[name]

    def __getattr__(self, attr: str) -> DataFrame:
        if attr in _ATTRS:
            return self.table(_ATTRS[attr])
        raise AttributeError(attr)

    def lookup(self, name: str) -> DataFrame:
        """``users``, ``teams`` or ``inboxes`` for a lookup join."""
        df = getattr(self, name)
        limit = self.config.broadcast_max_rows
        if limit is None:
            return df
        if name not in self._small:
            self._small[name] = df.limit(limit + 1).count() <= limit
        return F.broadcast(df) if self._small[name] else df

    def with_config(self, config: ReportConfig) -> HelpDesk:
        other = HelpDesk(self._sources, config)
        other._loaded = dict(self._loaded)
        return other

    def with_digest(self, digest: DataFrame) -> HelpDesk:
        """The same tables; reports that the digest can answer no longer scan the messages."""
        other = self.with_config(self.config)
        other.digest = digest
        return other

    def tables(self) -> dict[str, DataFrame]:
        """Source table name -> DataFrame."""
        return {name: self.table(name) for name in _ATTRS.values()}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], config: ReportConfig = DEFAULT_CONFIG) -> HelpDesk:
        """Wrap in-memory or already-read DataFrames, conforming each to its declared shape."""
        conf = {
            name: conform_schema(df, TABLE_SCHEMAS[name], OPTIONAL_COLUMNS.get(name, frozenset()))
            for name, df in tables.items()
        }
        return cls(conf, config)


def read_help_desk(
    spark: SparkSession, source_dir: str, config: ReportConfig = DEFAULT_CONFIG
) -> HelpDesk:
    """All eight exported tables under ``source_dir``, each read lazily on first use."""
    return HelpDesk(
        {name: (lambda n=name: read_table(spark, source_dir, n)) for name in TABLE_SCHEMAS},
        config,
    )


def jdbc_help_desk(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    config: ReportConfig = DEFAULT_CONFIG,
    num_partitions: int = 64,
) -> HelpDesk:
    """All eight tables read from a database over JDBC, each in parallel id slices."""
    return HelpDesk(
        {
            name: (lambda n=name: read_jdbc_table(spark, url, n, properties, num_partitions))
            for name in TABLE_SCHEMAS
        },
        config,
    )


CONFORM_CSAT_SCHEMA_SQL = """
SELECT id, conversation_id, contact_id, assigned_agent_id, rating, feedback_message, created_at
FROM csat_survey_responses
"""
