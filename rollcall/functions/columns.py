"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.model import (
    ADDED,
    FLAG_COLUMNS,
    NO_EMAIL_REASON,
    ON_HOLD_REASON_PREFIX,
    REASON_SEPARATOR,
    SUBJECT_MAX_CHARS,
)


def is_added(status: str = "status") -> Column:
    """Status exactly ``Added``; NULL, other case or stray spaces never match."""
    return F.col(status) == F.lit(ADDED)


def flags_clear() -> Column:
    """All four contact flags equal 0, as a filter: NULL or any other value fails.

    Plain equalities (a NULL makes the row fail the filter) so that the test
    is pushed down to the Parquet scan.
    """
    cond = None
    for name in FLAG_COLUMNS:
        test = F.col(name) == 0
        cond = test if cond is None else cond & test
    return cond


def flag_reason_list() -> Column:
    """Array of the names of the flags equal to 1 (NULL or 2 gives nothing)."""
    return F.array_compact(
        F.array(*[F.when(F.col(name) == 1, F.lit(name)) for name in FLAG_COLUMNS])
    )


def on_hold_reason(code: str = "on_hold") -> Column:
    """``on_hold:<code>`` with the code in plain decimal."""
    return F.concat(F.lit(ON_HOLD_REASON_PREFIX), F.col(code).cast("string"))


def no_email_reason() -> Column:
    return F.lit(NO_EMAIL_REASON)


def subject_of(reasons: Column) -> Column:
    """Distinct reasons sorted by code point, joined and cut to the subject size."""
    text = F.array_join(F.array_sort(F.array_distinct(reasons)), REASON_SEPARATOR)
    return F.substring(text, 1, SUBJECT_MAX_CHARS)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, as written.

    Built from the calendar fields, which never pass through the session time
    zone: a zone with daylight saving would otherwise stretch or fold the hour
    around a change and put two close times an hour apart.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(col)).cast("long") * 86_400
        + F.hour(col) * 3_600
        + F.minute(col) * 60
        + F.second(col)
    )


def within(a: str | Column, b: str | Column, seconds: int) -> Column:
    """``|a - b| <= seconds`` on timestamps, inclusive on both sides."""
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    tol = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    return (x >= y - tol) & (x <= y + tol)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a zone-less timestamp, as a DATE."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def petition_source_key(source: str = "source") -> Column:
    """Lower-cased source, the side of the campaign lookup that contacts give."""
    return F.lower(F.col(source))


def campaign_key(prefix: str, identifier: str = "external_identifier") -> Column:
    """Lower-cased prefix plus identifier; NULL when the identifier is NULL."""
    return F.lower(F.concat(F.lit(prefix), F.col(identifier)))


def mailbox(address: str) -> Column:
    """An address without outer spaces and with A-Z in lower case; other characters as stored."""
    return F.translate(F.trim(address), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
