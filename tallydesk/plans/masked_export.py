"""A copy of the help-desk tables without personal data, on which all reports still run.

Names, e-mails, phone numbers and comments are replaced by keyed hashes (HMAC-SHA-256 of the value
under a secret). Equal values get equal replacements, so records of one person can still be
linked, but nobody can recompute a replacement from a guessed value without the secret. The secret
itself is never written.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.plans.storage import commit_run, committed_run, new_run_id
from tallydesk.schemas import TABLE_SCHEMAS
from tallydesk.sources.tables import read_status_changes, read_table

PERSONAL = {
    "contacts": ("name", "email", "phone_number"),
    "users": ("name", "email"),
    "csat_survey_responses": ("feedback_message",),
}
TABLES = (*TABLE_SCHEMAS, "conversation_status_changes")


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def masked(column: str, secret: str, table: str) -> Column:
    """The column with each value replaced; NULL and blank ones stay. E-mails are compared without case and outer white space."""
    value = F.col(column)
    key = hmac.new(secret.encode(), f"{table}.{column}".encode(), hashlib.sha256).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.lower(_trimmed(value)) if column == "email" else value
    code = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)
    if column == "email":
        code = F.concat(code, F.lit("@masked.invalid"))
    return F.when(_trimmed(value) != "", code).otherwise(value)


def masked_export(spark: SparkSession, source_dir: str, out_dir: str, secret: str | None = None) -> DataFrame:
    """Write a masked copy of every table and return its rows and replaced values per table.

    The copies are exports like their source, see :func:`masked_source`. A rerun replaces them for readers once all
    tables are complete. Without a ``secret`` the run makes one of its own and forgets it.
    """
    secret = secret or secrets.token_hex(32)
    run_id = new_run_id()
    for name in TABLES:
        table = read_status_changes(spark, source_dir) if name == "conversation_status_changes" else read_table(spark, source_dir, name)
        table.withColumns({c: masked(c, secret, name) for c in PERSONAL.get(name, ())}).write.parquet(f"{out_dir}/run={run_id}/{name}.parquet")
    commit_run(spark, out_dir, run_id)

    counts = None
    for name in TABLES:
        copy = spark.read.parquet(f"{out_dir}/run={run_id}/{name}.parquet")
        replaced = sum((F.count_if(_trimmed(F.col(c)) != "") for c in PERSONAL.get(name, ())), F.lit(0))
        row = copy.agg(F.count(F.lit(1)).alias("rows"), replaced.cast("bigint").alias("replaced")).select(F.lit(name).alias("table_name"), "rows", "replaced")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def masked_source(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest complete copy, to be read like any export."""
    run_id = committed_run(spark, out_dir, ())
    if run_id is None:
        raise FileNotFoundError(f"no masked copy under {out_dir}")
    return f"{out_dir}/run={run_id}"
