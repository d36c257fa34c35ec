"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds whose microseconds fit in 64 bits, which is all that a timestamp can hold.
_MOST_SECONDS = 2**63 // 1_000_000 - 1


def seconds_to_timestamp(seconds) -> Column:
    """Epoch seconds as a timestamp; null only where a timestamp has no room for it."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(s.between(-_MOST_SECONDS, _MOST_SECONDS), F.timestamp_seconds(s))


def floor_time(ts, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / seconds) * seconds)


def add_seconds(ts, seconds: int) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return t + F.make_interval(secs=F.lit(seconds))


def seconds_between(later, earlier) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def whole_seconds_between(later, earlier) -> Column:
    """later - earlier in whole seconds, truncated toward zero."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    diff = F.unix_micros(a) - F.unix_micros(b)
    return (diff / F.lit(1_000_000)).cast("bigint")
