"""Exact token counts of every prefix of a text, for a word-wise BPE vocabulary.

The vocabulary splits a text into pieces (runs of letters, single digits, runs of
other signs) and encodes each piece by itself. The number of tokens up to the end
of piece i is therefore ``count[i - 1] + tokens(piece i)``. One pass stores these
sums with the offsets at which the pieces end, and then the whole count, the count
of any such prefix, and the longest prefix within a budget are lookups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.store import table

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CACHED_PIECES = 400_000

# The vocabulary's split pattern; the white space before a piece, which it drops, is kept with the piece.
_PIECE = regex.compile(r"\s*(?:(?i:'s|'t|'re|'ve|'m|'ll|'d)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)")
_ASCII_PIECE = re.compile(r"\s*(?:'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[A-Za-z]+|[0-9]|[^\sA-Za-z0-9]+)")
# Texts that the vocabulary's own rules must split: its special strings, signs whose class changes
# when they are normalised, and control characters that not every library takes for white space.
_LATIN = re.compile("[\t\n\r -~¡-§©«¬®°±¶·»-įĲ-ž‐-‧‰-›€]*")
_SPECIAL = "<|"


class PrefixCounter:
    """Token counts at the ends of a text's pieces; encodes each different piece once.

    Pieces are kept in two generations. When the newer one is full it becomes the older one, from which pieces
    still in use move on, so frequent pieces are never forgotten.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(ends, totals): code points read and tokens so far, at the end of each piece."""
        return self.all_counts([text])[0]

    def all_counts(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """``counts`` of several texts, whose new pieces are encoded in one call."""
        split = [None if _SPECIAL in t or not _LATIN.fullmatch(t) else (_ASCII_PIECE if t.isascii() else _PIECE).findall(t) for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        missing = set().union(*filter(None, split)).difference(self.known)
        self.known.update((p, self.older[p]) for p in missing if p in self.older)
        new = [p for p in missing if p not in self.older]
        self.known.update((p, len(code.ids)) for p, code in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)))
        return [self._encoded(t) if pieces is None else self._summed(pieces) for t, pieces in zip(texts, split)]

    def _summed(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, pieces), np.int32, len(pieces))
        sizes = np.fromiter(map(self.known.__getitem__, pieces), np.int32, len(pieces))
        return np.cumsum(lengths, dtype=np.int32), np.cumsum(sizes, dtype=np.int32)

    def _encoded(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        ends = np.maximum.accumulate(np.array([end for _, end in offsets], np.int32)) if offsets else np.zeros(0, np.int32)
        last = np.append(ends[1:] != ends[:-1], True) if len(ends) else np.zeros(0, bool)
        return ends[last], (np.flatnonzero(last) + 1).astype(np.int32)


@lru_cache(maxsize=1)
def _worker_counter(vocabulary: str) -> PrefixCounter:
    """One counter for all tasks of a Python worker, so later tasks find most pieces known."""
    return PrefixCounter(vocabulary)


def prefix_token_counts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, ends, totals): after ends[i] code points, the text has made totals[i] tokens.

    A null or empty text, or one of white space alone, has empty arrays. Rows are independent:
    repeated rows and keys give repeated results, and other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = counter.all_counts([t or "" for t in part.column(1).to_pylist()])
                starts = np.append(0, np.cumsum([len(e) for e, _ in found])).astype(np.int32)
                lists = [pa.ListArray.from_arrays(starts, np.concatenate([f[i] for f in found])) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *lists], ["key", "n_bytes", "ends", "totals"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, ends array<int>, totals array<int>").withColumnRenamed("key", key)


def whole_count(totals: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0)).cast("long")


def prefix_within(ends: Column, totals: Column, budget: int) -> Column:
    """Code points of the longest prefix, ending with a piece, that has at most ``budget`` tokens."""
    fitting = F.size(F.filter(totals, lambda n: n <= budget))
    return F.when(fitting > 0, F.try_element_at(ends, fitting)).otherwise(F.lit(0))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = prefix_token_counts(table(spark, folder, "documents"), vocabulary)
    tokens = whole_count(F.col("totals"))
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > TOKEN_LIMIT).alias("over_limit"))
