"""A bounded, repeatable sample of labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_labels(labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """(key, label) of about ``rows`` labelled keys at most, chosen by a hash of the key.

    Null labels are left out, and a key with several labels has the largest. Held-out keys must be
    filtered out before. The size is bounded by ``rows``, so it can be broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    return known.where(uniform(F.col(key), "label sample") < share)


def uniform(key: Column, salt: str) -> Column:
    """A number above 0 and below 1 that depends on ``key`` and ``salt`` only."""
    return (F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
