"""Documents that contain benchmark items, up to a few edits.

An item may differ from its copy by a budget of character edits. Cut into one piece more
than the budget, at least one piece of it must survive unchanged. All pieces are looked up in
one pass over a document; where one is found, Myers' bit-parallel algorithm measures the
edit distance of the whole item to the text around it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.store import table

EDIT_SHARE = 0.05  # edits allowed for each character of an item
BLOCK_CHARS = 1 << 21  # characters of items searched for in one pass, which bounds what is broadcast
_GAPS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words joined by single spaces, without punctuation."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def nearest(item: str, text: str, most: int) -> int | None:
    """The least edit distance between ``item`` and any part of ``text``, if it is at most ``most``."""
    if item in text:
        return 0
    length = len(item)
    ones, top = (1 << length) - 1, 1 << (length - 1)
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    up, down, score, best = ones, 0, length, length
    for c in text:
        same = where.get(c, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & ones, up & across
        score += bool(more & top) - bool(less & top)
        best = min(best, score)
        more, less = more << 1 & ones, less << 1 & ones
        up, down = less | ~(vertical | more) & ones, more & vertical
    return best if best <= most else None


class ItemFinder:
    """Looks for many items in a text at once."""

    def __init__(self, items: list[tuple[int | None, str]], share: float = EDIT_SHARE):
        import ahocorasick

        # Items without a key are told apart by their place in the list.
        # The spaces around an item make it match whole words only.
        self.items = [((None, i) if key is None else key, f" {text} ", int(len(text) * share)) for i, (key, text) in enumerate(items)]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((number, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int | tuple[None, int], int]:
        """The least number of edits at which each item found occurs in ``text``; (None, place) names an item without a key."""
        found: dict[int | tuple[None, int], int] = {}
        tried: set[tuple[int, int]] = set()
        text = f" {text} "
        for end, places in self.pieces.iter(text):
            for number, piece_end in places:
                key, item, budget = self.items[number]
                if found.get(key) == 0:
                    continue
                # Places of one occurrence differ by its edits at most; windows of twice that width cover both.
                width = 2 * budget + 1
                place = (end + 1 - piece_end) // width
                if (number, place) in tried:
                    continue
                tried.add((number, place))
                start = place * width - budget
                edits = nearest(item, text[max(0, start):start + width + 3 * budget + len(item)], budget)
                if edits is not None and edits < found.get(key, budget + 1):
                    found[key] = edits
        return found


def item_blocks(items: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[list[tuple[int | None, str]]]:
    """All items with any words, in lists of about BLOCK_CHARS characters."""
    known = items.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").distinct()
    blocks = math.ceil((known.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()
        yield [(r["key"], plain(r["text"])) for r in rows if plain(r["text"])]


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", share: float = EDIT_SHARE) -> DataFrame:
    """(key, item_id, edits) for every document and benchmark item in it.

    Case, punctuation and line breaks don't count. Null and empty texts contain nothing, and items
    without words are not searched for. An item without an id is given as null. Repeated documents give repeated results.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = docs.sparkSession.createDataFrame([], f"key {kind}, item_id long, edits int")
    for block in item_blocks(items):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, share)
            for batch in batches:
                hits = [(i, item, edits) for i, t in enumerate(batch.column(1).to_pylist()) for item, edits in finder.find(plain(t)).items()]
                at, item, edits = zip(*hits) if hits else ((), (), ())
                item = [None if isinstance(i, tuple) else i for i in item]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, pa.int64()), pa.array(edits, pa.int32())],
                                                 ["key", "item_id", "edits"])

        out = out.unionAll(rows.mapInArrow(search, f"key {kind}, item_id long, edits int"))
    return out.withColumnRenamed("key", key)


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs``, with all columns, that contain no benchmark item."""
    at = docs.columns.index(text)
    for block in item_blocks(items):

        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, share)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(plain(t)) for t in batch.column(at).to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
