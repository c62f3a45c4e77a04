"""Contact identity merge: contacts linked by a shared e-mail or phone number are one person.

Persons are the connected components of the link graph. Every contact is linked to the
smallest contact id that shares a key with it (normalised e-mail, phone), so no pairs
are formed, however many contacts share a key. Steps are written to the shared work
folder, which cuts the lineage and lets Spark split the join on a key that many contacts share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydesk.functions.expressions import bucket_day
from tallydesk.operators.components import connected_components
from tallydesk.operators.scope import in_scope_conversations
from tallydesk.plans.storage import Staging
from tallydesk.sources.tables import HelpDesk


def contact_keys(contacts: DataFrame) -> DataFrame:
    """``(contact_id, key)`` memberships: trimmed lower-case e-mail when non-empty, phone when non-NULL."""
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    by_email = contacts.filter(email.isNotNull() & (email != "")).select(
        F.col("id").alias("contact_id"), F.concat(F.lit("e:"), email).alias("key")
    )
    by_phone = contacts.filter(F.col("phone_number").isNotNull()).select(
        F.col("id").alias("contact_id"), F.concat(F.lit("p:"), F.col("phone_number")).alias("key")
    )
    return by_email.unionByName(by_phone).distinct()


def contact_identity_merge(hd: HelpDesk) -> DataFrame:
    """One row per contact: its person id (smallest contact id in its group) and the group's size."""
    staging = Staging(hd.contacts.sparkSession, "identity")
    members = staging.keep(contact_keys(hd.contacts))
    lowest = staging.keep(members.groupBy("key").agg(F.min("contact_id").alias("_lowest")))
    links = members.join(lowest, "key").filter("contact_id <> _lowest").select("contact_id", "_lowest")
    persons = staging.keep(connected_components(links, staging))
    labels = hd.contacts.select(F.col("id").alias("contact_id")).join(persons, F.col("contact_id") == F.col("node"), "left").select(
        "contact_id", F.coalesce("component", "contact_id").alias("person_id"))
    sizes = staging.keep(persons.groupBy("component").agg(F.count(F.lit(1)).alias("_size")))
    return labels.join(sizes, F.col("person_id") == F.col("component"), "left").select(
        "contact_id", "person_id", F.coalesce("_size", F.lit(1)).cast("bigint").alias("group_size"))


def monthly_unique_customers(hd: HelpDesk, persons: DataFrame | None = None) -> DataFrame:
    """Customers per UTC creation month: distinct contact records against distinct merged persons.

    Counts in-scope conversations that name a contact. A contact id missing
    from the contacts table is its own person. ``merged_away`` is how many
    contact records of the month are duplicates of another record of the same
    person, the inflation the merge removes. Conversations are first counted
    per month and contact id, a partial-then-final aggregate, so the join with
    the person mapping sees one row per month and contact however many
    conversations a customer holds. ``persons`` defaults to
    :func:`contact_identity_merge`.
    """
    persons = contact_identity_merge(hd) if persons is None else persons
    mapping = persons.select("contact_id", "person_id").distinct()
    per_contact = (
        in_scope_conversations(hd)
        .filter(F.col("contact_id").isNotNull())
        .groupBy(F.trunc(bucket_day(F.col("created_at"), hd.config.bucket_tz), "month").alias("month"), "contact_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_contact.join(mapping, "contact_id", "left")
        .groupBy("month")
        .agg(
            F.sum("_n").cast("bigint").alias("conversations"),
            F.count(F.lit(1)).alias("contacts"),
            F.count_distinct(F.coalesce(F.col("person_id"), F.col("contact_id"))).alias("persons"),
        )
        .select("month", "conversations", "contacts", "persons", (F.col("contacts") - F.col("persons")).alias("merged_away"))
    )
