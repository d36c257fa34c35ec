"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyloom.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, kept):
    held = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, total = sum(1 for _, t in held if t), sum(sum(t.values()) for _, t in held)
    df = Counter(w for _, t in held for w in t)
    wanted = {}
    for key, text in items:
        wanted.setdefault(key, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        scores = []
        for key, tf in held:
            m = 100 - 50 + 50 * sum(tf.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 20 * m))
                        for w in words if tf[w])
            if score > 0 and key is not None:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:kept], 1)]
    return out


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with rare and common words, copies, and rows without words or keys."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Élan", "naïve", "X_y", "it's"]
    text = lambda n: rng.choice([" ", "-", ", "]).join(rng.choice(vocabulary[:1 + int(rng.random() ** 3 * 64)]) for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(900)]
    docs += [(1000 + i, "w1 w2 w3 copy") for i in range(80)] + [(2000, None), (2001, ""), (2002, "--"), (None, "w1 w2"), (5, "W1 w60")]
    items = [(i, text(12)) for i in range(12)] + [(20, "copy"), (21, None), (22, "nowhere"), (None, "élan Élan"), (3, "w59"), (3, "w59")]
    return docs, items


@pytest.mark.parametrize("slice_bytes", [1 << 10, 8 << 20])
def test_equals_scores_of_all_documents(spark, corpus, slice_bytes):
    docs, items = corpus
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(items, "item_id long, text string"), kept=10, slice_bytes=slice_bytes).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_search(docs, items, 10)))


def test_stops_before_the_end_of_the_lists():
    """A thousand documents with one strong term each: the best ones are known after a few places."""
    texts = ["rare " * max(1, 40 - i) + "common " * 5 for i in range(1000)]
    part = pa.record_batch([pa.array(range(1000)), pa.array(texts)], ["id", "text"])
    hashes = np.unique(ranked_search._TERMS.read(pa.array(["rare common"])).hashes)
    lists = ranked_search._lists(part, hashes, np.array([1000, 1000]), 1000, 10_000)
    rows, scores = ranked_search.best_rows(lists, np.array([0, 1]), 5, np.zeros(0, np.int64))
    assert len(rows) < 500
    every = ranked_search.best_rows(lists, np.array([0, 1]), 1001, np.zeros(0, np.int64))
    assert sorted(scores)[-5:] == sorted(every[1])[-5:] and len(every[0]) == 1000


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search.search(none, items).count() == 0
    assert ranked_search.search(items.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).count() == 0
