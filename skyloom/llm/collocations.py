"""Phrases whose words occur together far more often than apart, found by dynamic itemset counting.

The texts are dealt into shards, which are scanned in turn, round and round. Single words are counted
from the first scan on. As soon as both shorter parts of a phrase (without its last and without its
first word) have reached the threshold, the phrase is counted too, in the middle of a round, and one
full cycle of shards decides whether it reaches the threshold itself. Phrases of all lengths are so
counted side by side, in fewer scans than one full pass for each length.

The scans count phrases by a hash. Which ones have reached the threshold, and since which scan, is told
by a table of slots that phrases share. It is all that is sent to the tasks; its size follows the number
of words up to MOST_SLOTS. Phrases that share a slot can only make the scans count more than they need:
a last pass counts the texts of all phrases with a reached slot exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyloom.llm.store import table, written
from skyloom.llm.tokens import WordRule, Words, byte_set, joined
from skyloom.llm.words import _ROOT, mix, row_blocks
from skyloom.plans.runs import run_folder

LONGEST = 5
SUPPORT = 100
KEPT = 2000
SHARDS = 4
MOST_SLOTS = 1 << 26
UNKNOWN = "und"
SCAN_BYTES = 4 << 20  # text counted at once, which bounds a task's memory
NAMING_BYTES = 1 << 20  # the same in the last pass, whose tasks hold their counts as well
MOST_HELD = 1 << 22  # phrases that a task counts before it passes them on

_WORDS = WordRule(" \t.,;:!?\n\x0b\f\r", fold_case=True)
_BREAKS = byte_set(".,;:!?\n\x0b\f\r")


class _Runs(NamedTuple):
    """The phrases of one length at which counting has arrived, by their first words."""
    length: int
    words: Words
    at: np.ndarray
    names: np.ndarray
    reached: np.ndarray  # the scan after which each one's slot had reached the threshold, plus one; 0 if none
    begun: np.ndarray  # the scan from which each one is counted


def _runs(part: pa.RecordBatch, slots: np.ndarray, longest: int) -> Iterator[_Runs]:
    """All runs of words in (lang, text) whose shorter parts have reached the threshold, length by length."""
    words = _WORDS.read(part.column(1))
    langs = part.column(0).dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs.dictionary.to_pylist()], np.uint64)
    row = np.repeat(np.arange(part.num_rows), words.counts)
    piece = np.searchsorted(np.flatnonzero(_BREAKS.take(words.data)), words.starts)
    follows = np.zeros(len(row) + longest, bool)  # whether a word goes on the piece of the one before it
    follows[1:len(row)] = (np.diff(piece) == 0) & (np.diff(row) == 0)

    at, begun = np.arange(len(row)), np.zeros(len(row), np.uint8)
    sums = seeds[langs.indices.to_numpy()][row]
    reached = np.zeros(len(row) + 1, np.uint8)
    for length in range(1, longest + 1):
        sums = sums * np.uint64(_ROOT) + words.hashes[at + length - 1]
        names = mix(sums)
        now = slots[names & np.uint64(len(slots) - 1)]
        yield _Runs(length, words, at, names, now, begun)
        # A shared slot can be older than the phrase's own count, so a longer phrase never begins before its parts.
        reached[:] = 0
        reached[at] = np.where(now > 0, np.maximum(now, begun), 0)
        ready = (now > 0) & (reached[at + 1] > 0) & follows[at + length]
        at, sums = at[ready], sums[ready]
        begun = np.maximum(reached[at], reached[at + 1])


def _slot_count(n_bytes: int, support: int) -> int:
    """A power of two, at least four slots for each phrase that can reach the threshold in words of six bytes."""
    most_phrases = n_bytes // 6 // support * (LONGEST - 1)
    return min(MOST_SLOTS, 1 << max(12, (4 * most_phrases).bit_length()))


def _dealt(docs: DataFrame, shards: int, text: str, lang: str) -> DataFrame:
    """(lang, text, shard) of all rows with a text, written so that a scan reads one shard's files only."""
    path = run_folder(docs.sparkSession, "shards")
    rows = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"),
                       (F.monotonically_increasing_id() % shards).cast("int").alias("shard")).where("text != ''")
    rows.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shards: int = SHARDS,
                     text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases that occur ``support`` times or more in their language, and all words' number.

    Returns (lang, phrase, words, a) and (lang, n). A null language counts as ``und``; null and
    empty texts have no words; repeated rows count each time.
    """
    spark = docs.sparkSession
    dealt = _dealt(docs, shards, text, lang)
    slots = np.zeros(_slot_count(dealt.agg(F.sum(F.octet_length("text"))).first()[0] or 0, support), np.uint8)
    scan = last = 0  # the next scan, and the first one after a phrase last reached the threshold
    undecided = spark.createDataFrame([], "name long, n long, since int")
    while scan < last + shards:
        sent = spark.sparkContext.broadcast(slots)

        def count(batches: Iterator[pa.RecordBatch], scan=scan, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in row_blocks(batch, "text", SCAN_BYTES):
                    for runs in _runs(part, sent.value, longest):
                        names, n = np.unique(runs.names[(runs.reached == 0) & (scan < runs.begun.astype(int) + shards)], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["name", "n"])

        found = dealt.where(F.col("shard") == scan % shards).select("lang", "text").mapInArrow(count, "name long, n long")
        counts = written(found.withColumn("since", F.lit(scan)).unionAll(undecided).groupBy("name").agg(F.sum("n").alias("n"), F.min("since").alias("since")), "phrase-counts")
        sent.destroy()
        slot = F.col("name").bitwiseAND(F.lit(len(slots) - 1)).cast("int").alias("slot")
        new = counts.where(F.col("n") >= support).select(slot).distinct().toArrow().column(0).to_numpy()
        undecided = counts.where((F.col("n") < support) & (F.col("since") + shards - 1 > scan))
        scan += 1
        if len(new):
            slots, last = slots.copy(), scan
            slots[new] = scan

    exact = _named_counts(dealt, slots, longest)
    exact = written(exact.groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.sum("a").alias("a")), "phrases")
    return exact.where("phrase is not null").where(F.col("a") >= support), exact.where("phrase is null and a > 0").select("lang", F.col("a").alias("n"))


def _named_counts(texts: DataFrame, slots: np.ndarray, longest: int) -> DataFrame:
    """Counts (lang, phrase, words, a) of all phrases with a reached slot, in parts to be added up.

    Rows without a phrase count all words. Nearly every task meets nearly every frequent phrase, so there are only
    as many tasks as keep the cores busy: the parts of a phrase then don't grow in number with the texts.
    """
    context, most = texts.sparkSession.sparkContext, MOST_HELD
    sent = context.broadcast(slots)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in batches:
            for part in row_blocks(batch, "text", NAMING_BYTES):
                for runs in _runs(part, sent.value, longest):
                    if runs.length == 1:
                        row = np.repeat(np.arange(part.num_rows), runs.words.counts)
                        yield _named(part.column(0), pa.nulls(part.num_rows, pa.string()), np.ones(part.num_rows), runs.words.counts)
                    known = np.flatnonzero(runs.reached)
                    names, first, n = np.unique(runs.names[known], return_index=True, return_counts=True)
                    new = runs.at[known[first[tally.add(names, n)]]]
                    tally.texts.append(_named(part.column(0).take(pa.array(row[new])), joined(runs.words, new, runs.length), np.full(len(new), runs.length), np.zeros(len(new))))
                if len(tally.n) >= most:
                    yield from tally.rows()
                    tally = _Tally()
        yield from tally.rows()

    few = texts.select("lang", "text").coalesce(2 * context.defaultParallelism)
    return few.mapInArrow(name, "lang string, phrase string, words int, a long")


def _named(lang: pa.Array, phrase: pa.Array, words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(words.astype(np.int32)), pa.array(n.astype(np.int64))], ["lang", "phrase", "words", "a"])


class _Tally:
    """Counts of one task's phrases by name, so that each phrase leaves the task once, or once for each ``MOST_HELD`` phrases."""

    def __init__(self):
        self.names, self.place, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.texts: list[pa.RecordBatch] = []  # the phrases of each ``add``'s new names, in order

    def add(self, names: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Count ascending names; tells which are new."""
        at = np.searchsorted(self.names, names)
        new = np.append(self.names, np.uint64(0))[at] != names
        new |= at == len(self.names)
        self.n[self.place[at[~new]]] += n[~new]
        self.place = np.insert(self.place, at[new], len(self.n) + np.arange(new.sum()))
        self.names = np.insert(self.names, at[new], names[new])
        self.n = np.append(self.n, n[new])
        return new

    def rows(self) -> Iterator[pa.RecordBatch]:
        first = 0
        for part in self.texts:
            yield part.set_column(3, "a", pa.array(self.n[first:first + part.num_rows]))
            first += part.num_rows


def collocations(docs: DataFrame, support: int = SUPPORT, kept: int = KEPT, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``kept`` best phrases of two to five words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they explain it best, ``n`` all words.
    A phrase that only ever occurs inside one longer phrase is left out. An empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, support, text=text, lang=lang)
    longer = phrases.where("words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    # A phrase inside a longer one with the same count has that count at every length between them, so the next length tells.
    inside = (longer.where("words > 2").select("lang", "a", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
              .distinct())
    own = longer.join(inside, ["lang", "phrase", "a"], "left_anti")
    cuts = own.select("lang", "phrase", "a", "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    known = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("top", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n")).withColumn("bottom", wide("l") * wide("r"))
              .withColumn("score", F.expr("top div bottom")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranked in groups first, so that no task holds all phrases of one language.
    group = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))).alias("group")
    near = best.select("*", group).withColumn("rank", F.row_number().over(W.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= kept)
    ranked = near.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= kept)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return collocations(table(spark, folder, "documents"))
