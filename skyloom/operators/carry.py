"""Per-key running "last set value" and "first hit" scans that split hot keys.

The per-aircraft merge is a carry-forward in arrival order. Computed as one
window per aircraft, a transponder that sends a tenth of all messages would be
sorted in a single task. The scan is associative, so it is split along the
arrival blocks (contiguous seq ranges):

1. an aggregate per (key, block) summarises each block (partial aggregation,
   on the block partitioning the messages already have);
2. a small window per key over those summaries gives what earlier blocks
   carry into each block;
3. each carry-in becomes one extra row at the head of its (key, block) group,
   and one window per (key, block), bounded by the block size, scans the
   group. Carry rows are hash-partitioned like the messages, so the union
   keeps the messages' partitioning and they are not exchanged again.

Values are carried as ``struct(seq, ...)`` so that ``max``/``min`` pick the
latest/earliest occurrence, and so that a deliberately null value that *was*
set (a JSON-null call sign) is still a non-null struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyloom.operators.sequence import BLOCK

_CARRY = "_carry_row"


def scan_per_key(df: DataFrame, key: str, last: dict[str, Column] | None = None,
                 first: dict[str, Column] | None = None,
                 max_before: dict[str, Column] | None = None, order: str = "seq",
                 block: str = BLOCK, partitions: int | None = None) -> DataFrame:
    """Add one column per spec.

    ``last[name]`` becomes the latest non-null value of the expression at or
    before the row (in ``order``) within the row's ``key``; ``first[name]`` the
    earliest non-null one. Those expressions must be structs whose first field
    is ``order`` so that ordering the structs orders them in time.
    ``max_before[name]`` is the greatest value of the expression over the
    key's rows strictly before the row (null for the first).

    ``partitions`` is the number of hash partitions of ``df`` on ``block``;
    given it, the carry rows are laid out the same way and the messages are
    not shuffled again.
    """
    last = dict(last or {})
    first = dict(first or {})
    max_before = dict(max_before or {})
    names = [*last, *first, *max_before]
    rows = df.select("*", *[c.alias(n) for n, c in {**last, **first, **max_before}.items()],
                     F.lit(False).alias(_CARRY))

    summary = rows.groupBy(key, block).agg(
        *[F.max(n).alias(n) for n in last],
        *[F.min(n).alias(n) for n in first],
        *[F.max(n).alias(n) for n in max_before])
    prev_w = (Window.partitionBy(key).orderBy(block)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        key, block,
        *[F.last(n, ignorenulls=True).over(prev_w).alias(n) for n in last],
        *[F.first(n, ignorenulls=True).over(prev_w).alias(n) for n in first],
        *[F.max(n).over(prev_w).alias(n) for n in max_before],
        F.lit(True).alias(_CARRY))
    carry = carry.repartition(partitions, block) if partitions else carry.repartition(block)

    # Carry rows sort first in their group: ``_carry_row`` descending, then order.
    group = Window.partitionBy(key, block).orderBy(F.desc(_CARRY), order)
    upto_row = group.rowsBetween(Window.unboundedPreceding, 0)
    before_row = group.rowsBetween(Window.unboundedPreceding, -1)
    both = rows.unionByName(carry, allowMissingColumns=True)
    scanned = both.select(
        *[c for c in both.columns if c not in names],
        *[F.last(n, ignorenulls=True).over(upto_row).alias(n) for n in last],
        *[F.first(n, ignorenulls=True).over(upto_row).alias(n) for n in first],
        *[F.max(n).over(before_row).alias(n) for n in max_before])
    return scanned.where(~F.col(_CARRY)).drop(_CARRY)
