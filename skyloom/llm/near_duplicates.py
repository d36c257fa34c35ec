"""Groups of near-duplicate texts: an exact set-similarity join on word shingles.

A text is the set of its runs of SHINGLE words. Two texts link when their sets' Jaccard
similarity is 0.75 or more. The join puts every set in one global order, rare shingles
first; two sets can only link if they share a shingle early in that order, in their prefixes.

- Texts with equal prefixes and equal sizes form a group, and only groups are compared.
  Copies of a text are one group with one member, however many there are.
- Each group is first compared with one leader among those that share a prefix shingle with
  it. In a crowd of near copies this joins nearly all texts without looking at all pairs.
- Then all pairs of groups that share a prefix shingle, could reach the similarity and are
  not yet connected are expanded to their members and verified. No link between unconnected
  texts is left out, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyloom.llm.components import components
from skyloom.llm.store import table, written
from skyloom.llm.words import mix, ngram_hashes, row_blocks, word_hashes

SHINGLE = 5
COUNTERS = 1 << 17  # shared counters from which the order of shingles is taken

# 100 * intersection >= 75 * union, for an intersection of at most ``most`` and sizes a and b
_CAN_LINK = "7 * least(a_size - a_at, b_size - b_at) >= 3 * (a_size + b_size)"


def _shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each row."""
    words, counts = word_hashes(column)
    hashes, have = ngram_hashes(words, counts, SHINGLE)
    ends = np.cumsum(have)
    for start, end in zip(ends - have, ends):
        yield np.unique(hashes[start:end])


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many texts hold shingles of each of COUNTERS hash classes, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                found = [(s % np.uint64(COUNTERS)).astype(np.int64) for s in _shingles(part.column(0))]
                sums += np.bincount(np.concatenate(found), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTERS)), pa.array(sums)], ["counter", "n"])

    out = np.zeros(COUNTERS, np.int64)
    for counter, n in texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n")).collect():
        out[counter] = n
    return out


def signatures(texts: DataFrame, frequency: np.ndarray) -> DataFrame:
    """(id, size, set_hash, prefix_hash, prefix) of each text; set_hash has 128 bits and names the whole set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                sizes, sets, heads, prefixes = [], [], [], []
                for s in _shingles(part.column(1)):
                    # A link needs a shared shingle among the first quarter of the larger set, plus one.
                    order = np.lexsort((s, frequency[(s % np.uint64(COUNTERS)).astype(np.int64)]))[:len(s) // 4 + 1]
                    prefix = s[order]
                    sizes.append(len(s))
                    sets.append(mix(s).sum(dtype=np.uint64).tobytes() + mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).tobytes())
                    heads.append(int(mix(prefix + np.arange(len(prefix), dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64)))
                    prefixes.append(prefix.view(np.int64))
                starts = np.append(0, np.cumsum([len(p) for p in prefixes])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(heads, pa.int64()),
                    pa.ListArray.from_arrays(starts, np.concatenate(prefixes))], ["id", "size", "set_hash", "prefix_hash", "prefix"])

    return texts.mapInArrow(sign, "id long, size long, set_hash binary, prefix_hash long, prefix array<long>")


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of text ids whose shingle sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "a_text"):
                good = []
                for a, b in zip(_shingles(part.column(2)), _shingles(part.column(3))):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    good.append(7 * both >= 3 * (len(a) + len(b)))
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"{name}_text"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text").mapInArrow(verify, "a long, b long")


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    A component is named by its smallest key. Texts that are null, empty or all white space have no
    shingles and are alone. Keys are integers; rows that repeat a key share its component, and a null
    key has none.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = written(signatures(texts, shingle_counts(texts)), "signatures")
    known = signed.where("id is not null and size > 0")

    # Members: one text for each different set. Groups: members with equal sizes and prefixes.
    members = known.groupBy("size", "set_hash", "prefix_hash").agg(F.min("id").alias("member"), F.count("*").alias("copies"))
    groups = members.groupBy("size", "prefix_hash").agg(F.min("member").alias("group"), F.count("*").alias("n"), F.sum("copies").alias("copies"))
    members = written(members.join(groups.select("size", "prefix_hash", "group"), ["size", "prefix_hash"]).select("size", "set_hash", "member", "group"), "members")
    heads = known.select("id", "prefix").dropDuplicates(["id"]).join(groups.withColumnRenamed("group", "id"), "id")
    places = heads.select("id", "size", "copies", F.posexplode("prefix").alias("at", "shingle"))
    # The leader of a shingle: the group with most copies, then the smallest.
    leader = F.max(F.struct("copies", -F.col("size"), -F.col("id"), "at"))
    leaders = places.groupBy("shingle").agg(F.count("*").alias("holders"), leader.alias("first")).where("holders > 1")
    shared = written(places.join(leaders, "shingle").select(
        "shingle", "id", "size", "at", (-F.col("first.col3")).alias("b"), (-F.col("first.col2")).alias("b_size"), F.col("first.at").alias("b_at")), "shared-shingles")

    met = (shared.select(F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("at").alias("a_at"), "b", "b_size", "b_at")
           .where("a != b").where(_CAN_LINK).groupBy("a", "b").count())
    chosen = met.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    inside = members.where("member != group").select(F.col("member").alias("a"), F.col("group").alias("b"))
    compared = shared.select("id").union(inside.select("a")).union(inside.select("b")).distinct()
    held = written(texts.join(compared, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    first = written(linked(chosen.union(inside), held), "links")
    reached = written(components(first), "components")

    part = F.coalesce("component", "member").alias("component")
    placed = written(members.join(reached.withColumnRenamed("id", "member"), "member", "left").select("member", "group", part), "members")
    spans = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_places = shared.select("shingle", "id", "size", "at").join(spans.withColumnRenamed("group", "id"), "id")
    unsettled = open_places.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least != most").select("shingle")
    # Two groups that also have the shingle before this one in common have met there already.
    before = F.lag("shingle").over(W.partitionBy("id").orderBy("at")).alias("before")
    open_places = written(open_places.join(unsettled, "shingle").select("*", before), "open-shingles")
    side = lambda name: open_places.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "size", "at", "low", "high", "before")])
    apart = "a_id < b_id and not (a_low = a_high and b_low = b_high and a_low = b_low) and coalesce(a_before != b_before, true)"
    group_pairs = side("a").join(side("b"), "shingle").where(apart).where(_CAN_LINK).select("a_id", "b_id").distinct()
    within = spans.where("low != high").select(F.col("group").alias("a_id"), F.col("group").alias("b_id"))
    member = lambda name: placed.select(F.col("group").alias(f"{name}_id"), F.col("member").alias(name), F.col("component").alias(f"{name}_part"))
    pairs = (group_pairs.union(within).join(member("a"), "a_id").join(member("b"), "b_id")
             .where("a_part != b_part and (a_id != b_id or a < b)").select("a", "b"))
    rest = written(linked(pairs, held), "links")
    reached = components(first.union(rest))

    named = members.join(reached.withColumnRenamed("id", "member"), "member", "left").select(
        "size", "set_hash", F.coalesce("component", "member").alias("component_id"))
    return (signed.select("id", "size", "set_hash").join(named, ["size", "set_hash"], "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest key, of each group of near duplicates.

    Rows without a key or without words are kept.
    """
    found = near_duplicate_components(docs, key, text)
    others = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(others, key, "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the size of its shingle set and its group of near duplicates."""
    return near_duplicate_components(table(spark, folder, "documents"))
