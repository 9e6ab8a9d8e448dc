"""Conversions between wall-clock timestamps (timestamp_ntz) and instants.

Event-time windows and watermarks work on instants. Telemetry times are wall
clock without a zone; mapping a wall-clock time to the instant with the same
UTC reading keeps hour windows on whole clock hours whatever the session's
time zone, and mapping back restores the wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_instant(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c))


def as_wall_clock(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH))
