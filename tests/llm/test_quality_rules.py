"""Text statistics against a plain count, and the robust estimate against planted junk."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyloom.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(re.findall("[A-Z]", text or ""))]


ODD = st.text(st.sampled_from("aAé# |\n\r　\x85"), max_size=60)
REPEATING = st.builds(lambda a, b, n: f"{a} {' '.join(b)} x\n" * n + a, ODD, st.lists(st.sampled_from("abc"), max_size=12), st.integers(0, 4))


@given(st.lists(st.none() | ODD | REPEATING, max_size=6))
@settings(max_examples=300, deadline=None)
def test_counts_equal_plain_ones(texts):
    found = quality_rules.text_counts(pa.array(texts, pa.string()))
    assert np.stack(found, 1).tolist() == [plain_counts(t) for t in texts]


def made_up_text(rng, kind):
    """Random words of one style: prose, or prose with a table sign after each word."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(30, 400))]
    return (" | " if kind == "table" else " ").join(words)


def test_junk_is_rejected_by_the_standard_of_its_source(spark):
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, "table" if i % 5 == 0 else "prose"), "en", "prose site") for i in range(400)]
    rows += [(1000 + i, made_up_text(rng, "table"), "en", "table site") for i in range(300)]
    rows += [(2000, "too short", "en", "prose site"), (2001, None, None, None), (2002, "", "en", None), (2003, "same eight words again and again and again\n" * 9, "en", "prose site"),
             (2004, made_up_text(rng, "table"), "xx", "rare language"), (2005, made_up_text(rng, "prose"), "en", None)]
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept == (i % 5 != 0) for i in range(400))
    assert all(found[i].kept for i in range(1000, 1300))
    assert [found[i].base_failed for i in range(2000, 2006)] == [True, True, True, True, False, False]
    assert not any(found[i].kept for i in range(2000, 2004)) and found[2004].kept and found[2005].kept


def test_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
