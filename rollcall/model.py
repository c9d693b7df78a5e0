"""Schemas, constants and the bundle of CRM tables that every job passes around.

All jobs work on eight tables of a CRM: people (``contact``), their addresses
(``email``), current group memberships (``group_contact``), the append-only log
of membership changes (``subscription_history``), recorded events
(``activity``) with the contacts they involve (``activity_contact``),
``campaign`` and the coded dimension ``option_value``.  A job never mutates a
table; it returns a new :class:`Tables` in which only the changed tables are
new DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Settings and their defaults: the member group and the activity type name used
# to record removals.
MEMBER_GROUP_ID = 42
LEAVE_TYPE_NAME = "Leave"
# The Join activity type of the shipped CRM data.  The backfill takes it as a
# required argument; this is only the value the command line and reports use.
JOIN_TYPE_ID = 57

# Membership and history status labels, matched exactly (case and spaces count).
ADDED = "Added"
REMOVED = "Removed"
PENDING = "Pending"
STATUS_LABELS = (ADDED, REMOVED, PENDING)

# History method recorded for a removal made by cleanup.
ADMIN_METHOD = "Admin"
# Activity status "Completed", used for Leave and Join activities alike.
COMPLETED_STATUS_ID = 2
# activity_contact.record_type_id of the source contact of an activity.
SOURCE_ROLE = 2
# Subject of a Join activity created by the backfill.
BACKFILL_SUBJECT = "updateBySQL"
# A contact source that starts with this text (any case) names a petition
# campaign by its external identifier.  The trailing space is part of it.
PETITION_PREFIX = "speakout petition "
# Largest distance, inclusive and on either side, between an Added event and a
# Join activity that still counts as "the Join of that subscription".
TOLERANCE_SECONDS = 60
# Reasons in a Leave subject are joined with this separator and the subject is
# cut to this many characters.
REASON_SEPARATOR = ", "
SUBJECT_MAX_CHARS = 255
# Batch sizes of one run; cleanup reads a limit of 0 as its default, the
# backfill reads 0 as "create nothing".
CLEANUP_DEFAULT_LIMIT = 100
BACKFILL_DEFAULT_LIMIT = 1000
# Option group that holds activity types.
ACTIVITY_TYPE_GROUP = "activity_type"
# Contact flags that are removal reasons when equal to 1 and must all be 0 for
# a contact to be counted.  The reason label is the column name.
FLAG_COLUMNS = ("is_opt_out", "do_not_email", "is_deleted", "is_deceased")
# Reason label for a member without any address, and prefix of hold reasons.
NO_EMAIL_REASON = "no_email"
ON_HOLD_REASON_PREFIX = "on_hold:"


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def schema_of(columns: str) -> T.StructType:
    """StructType from ``"name TYPE, ..."`` with the four types the tables use."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)



# The fixed columns and types of each table.  Ids and codes that reach 64 bits
# are BIGINT; flags and small codes INT; times TIMESTAMP_NTZ (whole seconds).
SCHEMAS: dict[str, T.StructType] = {
    "contact": schema_of(
        "id BIGINT, contact_type STRING, display_name STRING, is_deleted INT, "
        "is_opt_out INT, do_not_email INT, is_deceased INT, source STRING, "
        "created_date TIMESTAMP_NTZ"
    ),
    "email": schema_of(
        "id BIGINT, contact_id BIGINT, email STRING, is_primary INT, on_hold INT, "
        "location_type_id INT"
    ),
    "group_contact": schema_of(
        "id BIGINT, group_id BIGINT, contact_id BIGINT, status STRING"
    ),
    "subscription_history": schema_of(
        "id BIGINT, contact_id BIGINT, group_id BIGINT, date TIMESTAMP_NTZ, "
        "method STRING, status STRING"
    ),
    "activity": schema_of(
        "id BIGINT, activity_type_id BIGINT, subject STRING, "
        "activity_date_time TIMESTAMP_NTZ, status_id INT, campaign_id BIGINT, "
        "details STRING"
    ),
    "activity_contact": schema_of(
        "activity_id BIGINT, contact_id BIGINT, record_type_id INT"
    ),
    "campaign": schema_of(
        "id BIGINT, name STRING, title STRING, external_identifier STRING, "
        "campaign_type_id INT, start_date TIMESTAMP_NTZ, is_active INT"
    ),
    "option_value": schema_of(
        "id BIGINT, option_group_id STRING, name STRING, label STRING, value BIGINT, "
        "is_active INT, weight INT"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


@dataclass(frozen=True)
class Tables:
    """The eight CRM tables of one consistent state, or those that a job asked for."""

    contact: DataFrame | None = None
    email: DataFrame | None = None
    group_contact: DataFrame | None = None
    subscription_history: DataFrame | None = None
    activity: DataFrame | None = None
    activity_contact: DataFrame | None = None
    campaign: DataFrame | None = None
    option_value: DataFrame | None = None

    def with_changes(self, **changed: DataFrame) -> "Tables":
        """A new bundle where the named tables are replaced."""
        return replace(self, **changed)

    def as_dict(self) -> dict[str, DataFrame]:
        """The loaded tables by name."""
        return {f.name: df for f in fields(self) if (df := getattr(self, f.name)) is not None}


@dataclass(frozen=True)
class RunResult:
    """What a changing job hands back.

    ``tables`` is the new state, ``changed`` names the tables that differ from
    the input, ``count`` is the number of contacts the run handled and
    ``seconds`` its elapsed wall time.  ``batch`` is the frozen batch the run
    worked on, ``first_new_ids`` maps each appended table to the smallest id an
    appended row may carry, and ``appended`` holds the frozen new rows of each
    appended table together with the contact (and group) they belong to.
    ``additions`` holds the same new rows with exactly the table's columns, for
    publishing an appended table as its old folders plus one new folder.
    ``regrouped`` holds, for a table in which only one group changed, that group
    and all its rows, so that publishing leaves the other groups where they are.
    """

    tables: Tables
    changed: tuple[str, ...]
    count: int
    seconds: float
    batch: DataFrame
    first_new_ids: dict[str, int]
    appended: dict[str, DataFrame]
    additions: dict[str, DataFrame] = field(default_factory=dict)
    regrouped: dict[str, tuple[int, DataFrame]] = field(default_factory=dict)
