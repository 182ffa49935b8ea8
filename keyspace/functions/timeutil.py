"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def utc_instant(text: str) -> Column:
    """The instant ``text`` (``YYYY-MM-DD HH:MM:SS``) denotes in UTC, as a TIMESTAMP."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
