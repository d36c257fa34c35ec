"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyloom.llm import collocations as collocations_module
from skyloom.llm.collocations import collocations, frequent_phrases


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_counts(rows):
    """Occurrences of each (lang, phrase) of one to five words, and the words of each language."""
    counts, words = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\f\r]", lower(text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, 6):
                counts.update((lang or "und", " ".join(found[i:i + n])) for i in range(len(found) - n + 1))
    return counts, words


def plain_collocations(rows, support, kept):
    counts, total = plain_counts(rows)
    candidates = {k: a for k, a in counts.items() if a >= support and " " in k[1]}
    out = []
    for (lang, phrase), a in candidates.items():
        if any(g == lang and b >= a and phrase != p and f" {phrase} " in f" {p} " for (g, p), b in candidates.items()):
            continue
        words = phrase.split(" ")
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, phrase, a, left, right, total[lang], score))
    ranked = []
    for lang in {r[0] for r in out}:
        best = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:kept]
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(best)]
    return ranked


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: a few fixed phrases among random words, parted by all kinds of signs."""
    rng = random.Random(7)
    words = ["The", "the", "of", "São", "paulo", "été", "x", "new", "york", "city", "new york city hall", "a\x01b"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", " \r"]) for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "fr", None])))
    return rows + [(None, "en"), ("", "fr"), ("...", None), ("very late words here", "en")] + [("very late words here", "de")] * 30


@pytest.mark.parametrize("kept", [5, 1000])
def test_equals_plain_count(spark, corpus, kept):
    docs = spark.createDataFrame(corpus, "text string, lang string").repartition(3)
    found = [tuple(r) for r in collocations(docs, support=12, kept=kept).collect()]
    assert sorted(found) == sorted(plain_collocations(corpus, 12, kept))
    assert len(found) > 10


@pytest.mark.parametrize("shards, slots", [(1, 1 << 26), (3, 1 << 26), (3, 64)])
def test_phrases_activated_late_are_counted_in_full(spark, corpus, monkeypatch, shards, slots):
    """Also with so few slots that nearly all phrases share one."""
    monkeypatch.setattr(collocations_module, "MOST_SLOTS", slots)
    docs = spark.createDataFrame(corpus, "text string, lang string").coalesce(1)
    phrases, totals = frequent_phrases(docs, support=12, shards=shards)
    counts, words = plain_counts(corpus)
    assert {(r.lang, r.phrase): r.a for r in phrases.collect()} == {k: a for k, a in counts.items() if a >= 12}
    assert {r.lang: r.n for r in totals.collect()} == {k: n for k, n in words.items() if n}


@pytest.mark.parametrize("held, batch", [(1 << 22, 10_000), (50, 10)])
def test_parts_of_a_count_follow_the_cores(spark, corpus, monkeypatch, held, batch):
    """Not the number of files that the texts lie in. A task that holds too many phrases passes on its counts early."""
    monkeypatch.setattr(collocations_module, "MOST_HELD", held)
    rows_per_batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows_per_batch)
    spark.conf.set(rows_per_batch, batch)
    docs = spark.createDataFrame([(lang or "und", text) for text, lang in corpus if text], "lang string, text string").repartition(60)
    every_slot = np.ones(1 << 12, np.uint8)
    try:
        parts = collocations_module._named_counts(docs, every_slot, 5).where("phrase is not null").collect()
    finally:
        spark.conf.set(rows_per_batch, before)
    found = Counter()
    for part in parts:
        found[part.lang, part.phrase] += part.a
    assert found == plain_counts(corpus)[0]
    most = max(Counter((p.lang, p.phrase) for p in parts).values())
    assert (most <= 2 * spark.sparkContext.defaultParallelism) == (held > 50)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
