"""Ranked search of a corpus for many short texts at once, by the best position algorithm.

A document's score for an item sums the impacts of the item's terms in it. Each task holds a slice of
the documents as impact lists: for every term, the documents that hold it, strongest first. An item's
lists are read from the top, side by side. Every document met is looked up in all its lists, which also
tells its places there. A list's best position is the last one up to which every place has been met;
no unmet document can score more than the impacts at the best positions together. As soon as that sum
is strictly below the score of the last kept document, the rest of the lists is not read. A best
position is never above the last one read in turn, so this stops no later than reading positions would.

A task carries each item's best documents from slice to slice, and only those leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyloom.llm.store import table
from skyloom.llm.tokens import WordRule
from skyloom.llm.words import row_blocks

KEPT = 50
BLOCK_CHARS = 1 << 21  # characters of items searched for in one pass, which bounds what is broadcast
SLICE_BYTES = 8 << 20  # text indexed at once, which bounds a task's memory
FIRST_DEPTH = 32

# Terms are runs of ASCII letters, digits and all signs beyond ASCII.
_TERMS = WordRule("".join(chr(i) for i in range(128) if not chr(i).isalnum()), fold_case=True)


class Items(NamedTuple):
    """Items to search for: ``terms[first[i]:first[i + 1]]`` are the numbers of item i's terms in ``hashes``."""
    keys: list[int | None]
    hashes: np.ndarray  # of all items' terms, ascending
    first: np.ndarray
    terms: np.ndarray


class Lists(NamedTuple):
    """Impact lists of one slice: those of term t lie at ``first[t]:first[t + 1]``, strongest first."""
    first: np.ndarray
    rows: np.ndarray
    impacts: np.ndarray
    lookup: np.ndarray  # (term, row) as one number, ascending
    place: np.ndarray  # where each of them lies in the lists
    size: int  # rows of the slice


def _found(part: pa.RecordBatch, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The searched terms in (id, text): (term, row) as one ascending number, how often, and the terms of each row."""
    words = _TERMS.read(part.column(1))
    at = np.searchsorted(hashes, words.hashes).clip(max=len(hashes) - 1)
    hit = hashes[at] == words.hashes
    row = np.repeat(np.arange(part.num_rows), words.counts)
    keys, tf = np.unique(at[hit] * part.num_rows + row[hit], return_counts=True)
    return keys, tf, words.counts


def _lists(part: pa.RecordBatch, hashes: np.ndarray, weight: np.ndarray, n_docs: int, n_terms: int) -> Lists:
    keys, tf, lengths = _found(part, hashes)
    term, row = np.divmod(keys, part.num_rows)
    length = 50 + 50 * lengths[row] * n_docs // max(n_terms, 1)
    impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
    order = np.lexsort((-impact, term))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Lists(np.searchsorted(term, np.arange(len(hashes) + 1)), row[order], impact[order], keys, place, part.num_rows)


def best_rows(lists: Lists, terms: np.ndarray, kept: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores that hold all of the slice's share in the ``kept`` best documents.

    ``known`` are scores already found elsewhere. Rows that score like the last kept document are all met.
    """
    starts, ends = lists.first[terms], lists.first[terms + 1]
    terms, starts, ends = terms[starts < ends], starts[starts < ends], ends[starts < ends]
    met = np.zeros(lists.size, bool)
    seen = [np.zeros(b - a, bool) for a, b in zip(starts, ends)]
    best = np.zeros(len(terms), np.int64)  # places met without a gap, from the top of each list
    rows, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    read, depth = 0, FIRST_DEPTH
    while len(terms):
        new = np.unique(np.concatenate([lists.rows[min(a + read, b):min(a + depth, b)] for a, b in zip(starts, ends)]))
        new = new[~met[new]]
        met[new] = True
        wanted = terms[:, None] * lists.size + new
        at = np.searchsorted(lists.lookup, wanted).clip(max=len(lists.lookup) - 1)
        place = np.where(lists.lookup[at] == wanted, lists.place[at], -1)
        rows.append(new)
        scores.append(np.where(place >= 0, lists.impacts[place], 0).sum(0))
        limit = 0
        for i, (a, b) in enumerate(zip(starts, ends)):
            seen[i][place[i][place[i] >= 0] - a] = True
            gap = np.argmin(seen[i][best[i]:]) if best[i] < b - a else 0
            best[i] = b - a if best[i] == b - a or seen[i][best[i] + gap] else best[i] + gap
            # Unmet documents lie below the best position, if the list has any left.
            limit += lists.impacts[a + best[i] - 1] if 0 < best[i] < b - a else 0
        all_scores = np.concatenate([known, *scores])
        if (best == ends - starts).all() or len(all_scores) >= kept and limit < np.partition(all_scores, -kept)[-kept]:
            break
        read, depth = depth, 2 * depth
    return np.concatenate(rows), np.concatenate(scores)


def _items(keys: list[int | None], texts: pa.Array) -> Items:
    """Rows that repeat a key are one item with the terms of all of them."""
    words = _TERMS.read(texts)
    names = {key: i for i, key in enumerate(dict.fromkeys(keys))}
    item = np.repeat(np.array([names[k] for k in keys]), words.counts)
    hashes, term = np.unique(words.hashes, return_inverse=True)
    item, term = np.divmod(np.unique(item * max(len(hashes), 1) + term), max(len(hashes), 1))
    return Items(list(names), hashes, np.searchsorted(item, np.arange(len(names) + 1)), term)


def item_blocks(items: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[Items]:
    """All items with any terms, in blocks of about BLOCK_CHARS characters."""
    known = items.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("text is not null").distinct()
    blocks = math.ceil((known.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if rows.num_rows:
            found = _items(rows.column("key").to_pylist(), pa.concat_arrays(rows.column("text").chunks))
            if len(found.hashes):
                yield found


def term_statistics(docs: DataFrame, hashes: np.ndarray, slice_bytes: int = SLICE_BYTES) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and how many documents hold each searched term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(hashes) + 2, np.int64)
        for batch in batches:
            for part in row_blocks(batch, "text", slice_bytes):
                keys, _, lengths = _found(part, hashes)
                sums[:-2] += np.bincount(keys // part.num_rows, minlength=len(hashes))
                sums[-2:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["term", "n"])

    sums = np.zeros(len(hashes) + 2, np.int64)
    for term, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():  # one row a term
        sums[term] = n
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def search(docs: DataFrame, items: DataFrame, kept: int = KEPT, key: str = "doc_id", text: str = "text",
           slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``kept`` best documents of each item, equal scores by smaller key.

    Null texts have no terms; documents that score 0 are not listed, nor are those without a key, which count
    in the statistics all the same. Repeated documents are ranked one by one. Keys are integers.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    out = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in item_blocks(items):
        n_docs, n_terms, held = term_statistics(rows, block.hashes, slice_bytes)
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

        def rank(batches: Iterator[pa.RecordBatch], block=block, weight=weight, n_docs=n_docs, n_terms=n_terms) -> Iterator[pa.RecordBatch]:
            none = np.zeros(0, np.int64)
            best = [(none, none)] * len(block.keys)
            for batch in batches:
                for part in row_blocks(batch, "text", slice_bytes):
                    lists, ids = _lists(part, block.hashes, weight, n_docs, n_terms), part.column(0).to_numpy()
                    for i, (known, scores) in enumerate(best):
                        met, new = best_rows(lists, block.terms[block.first[i]:block.first[i + 1]], kept, scores)
                        known, scores = np.concatenate([known, ids[met]]), np.concatenate([scores, new])
                        order = np.lexsort((known, -scores))[:kept]
                        best[i] = known[order], scores[order]
            item = np.repeat(np.arange(len(best)), [len(k) for k, _ in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.keys, pa.int64()).take(pa.array(item)), *[pa.array(np.concatenate([b[j] for b in best])) for j in (0, 1)]], ["item_id", "doc_id", "score"])

        out = out.unionAll(rows.where("id is not null").mapInArrow(rank, out.schema))
    place = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return out.where("score > 0").withColumn("rank", place).where(F.col("rank") <= kept).select("item_id", "rank", F.col("doc_id").alias(key), "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item, to judge by eye what a corpus knows of it."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
