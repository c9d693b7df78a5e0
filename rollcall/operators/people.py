"""Contacts that are probably one person, because email addresses link them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import mailbox
from rollcall.operators.components import connected_components


def address_links(contact: DataFrame, email: DataFrame) -> DataFrame:
    """``contact_id`` and ``first``, the lowest contact id with the same address.

    An address that very many contacts share gives each of them one link, not one for every pair.
    """
    people = contact.select(F.col("id").alias("contact_id")).distinct()
    owners = email.select("contact_id", mailbox("email").alias("mailbox")).where("mailbox != ''").distinct()
    owners = owners.join(people.hint("merge"), "contact_id", "left_semi")
    shared = owners.groupBy("mailbox").agg(F.min("contact_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return owners.join(shared.hint("merge"), "mailbox").select("contact_id", "first").where("contact_id != first").distinct()


def same_person_contacts(contact: DataFrame, email: DataFrame, counted: DataFrame) -> DataFrame:
    """Contacts that share their person with others.

    ``person_id`` is the person's lowest contact id, ``contacts`` its number of contacts and
    ``counted`` how many of those are in the table ``counted`` (distinct ``contact_id``).
    All tables here grow with the contacts, so none is broadcast.
    """
    people = connected_components(address_links(contact, email)).toDF("contact_id", "person_id")
    marked = people.join(counted.select("contact_id", F.lit(1).alias("one")).hint("merge"), "contact_id", "left")
    sizes = marked.groupBy("person_id").agg(F.count("*").alias("contacts"), F.count("one").alias("counted"))
    return people.join(sizes.hint("merge"), "person_id").select("contact_id", "person_id", "contacts", "counted")
