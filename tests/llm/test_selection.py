"""Near duplicates, benchmark items, toxicity and resampling against plain versions or held-out labels."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from skyloom.llm import components, decontamination, importance, near_duplicates, toxicity
from skyloom.llm.store import table

SCHEMA = "doc_id long, text string, size string, component string"


def plain_components(texts):
    """Group every pair of texts whose sets of five-word runs are similar enough."""
    sets = {}
    for key, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    home = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = {k: low if v == high else v for k, v in home.items()}
    return {k: (len(s), home[k]) for k, s in sets.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, seed):
    r = random.Random(seed)
    bases = [[r.choice("abcdefghijklmnop") * r.randint(1, 3) for _ in range(n)] for n in (3, 12, 40, 60, 60, 90)]
    rows = [(900, None), (901, ""), (902, " \t"), (903, "One"), (904, "one"), (905, "one two"), (906, "x " * 20_000)]
    for i in range(120):
        w = list(r.choice(bases))
        for _ in range(r.choice([0, 0, 1, 1, 2, 3])):
            w[r.randrange(len(w))] = r.choice("qrstuv")
        rows.append((i * 7 % 120, " ".join(w[r.choice([0, 0, 1]):])))
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], SCHEMA)
    got = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == plain_components(rows)
    left = near_duplicates.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(x["doc_id"] for x in left.collect()) == sorted({c for _, c in got.values()})


def test_near_duplicates_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "", ""), (1, "a b c d e f", "", ""), (None, "a b c d e f", "", "")], SCHEMA)
    got = sorted((str(x["doc_id"]), x["n_shingles"], str(x["component_id"])) for x in near_duplicates.near_duplicate_components(docs).collect())
    assert got == [("1", 2, "1"), ("1", 2, "1"), ("None", 2, "None")]
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (4, 4)], "a long, b long")
    got = {r["id"]: r["component"] for r in components.components(links).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, 3: 3, 5: 3}


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item):
        new = [i + 1]
        for j, d in enumerate(text):
            new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_edit_distance_equals_the_table_method():
    r = random.Random(3)
    for _ in range(400):
        item, text = ("".join(r.choice("abc") for _ in range(r.randint(1, n))) for n in (12, 30))
        assert decontamination.nearest(item, text, len(item)) == plain_distance(item, text)


def test_items_are_found_within_their_budget():
    r = random.Random(4)
    items = [(k, "".join(r.choice("abcde ") for _ in range(n)).strip() or "a") for k, n in enumerate((10, 40, 80, 120, 200))]
    finder = decontamination.ItemFinder(items, 0.1)
    for _ in range(150):
        _, item = r.choice(items)
        copy = list(item)
        for _ in range(r.randint(0, len(item) // 8)):
            copy[r.randrange(len(copy))] = r.choice(["", "x", "ab"])
        text = "".join(r.choice("abcde ") for _ in range(r.randint(0, 50))) + "".join(copy) + "".join(r.choice("abcde ") for _ in range(30))
        expected = {k: d for k, i in items if (d := plain_distance(f" {i} ", f" {text} ")) <= int(len(i) * 0.1)}
        assert finder.find(text) == expected


def test_contaminated_documents(spark, sf_small):
    items = spark.createDataFrame([(1, "The quick, brown fox jumps over the lazy dog again and again."), (2, None), (3, "?!")], "item_id long, text string")
    rows = [(1, "intro THE QUICK brown\nfox jumps over the lazy cog again and again, end"), (2, "the quick brown fox"), (3, None), (4, ""), (1, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    assert [tuple(r) for r in decontamination.find_items(docs, items).collect()] == [(1, 1, 1)]
    assert sorted(r["text"] or "" for r in decontamination.without_items(docs, items).collect()) == ["", "", "clean", "the quick brown fox"]
    assert decontamination.find_items(docs, items.limit(0)).count() == 0 == decontamination.find_items(docs.limit(0), items).count()
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_documents(spark, sf_small).where("edits = 0").collect()}
    known = [(i["item_id"], i["text"]) for i in table(spark, sf_small, "benchmark").collect()]
    verbatim = {(d["doc_id"], k) for d in table(spark, sf_small, "documents").collect() for k, t in known if t in (d["text"] or "")}
    assert verbatim and verbatim <= found


def test_short_items_match_whole_words():
    finder = decontamination.ItemFinder([(1, "art")])
    assert [finder.find(t) for t in ("start of the day", "art", "modern art", "art of war", "the art of war")] == [{}, {1: 0}, {1: 0}, {1: 0}, {1: 0}]


def test_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, "one item of a benchmark"), (None, "another item without id"), (3, "third")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "One item of a benchmark, another item without id."), (2, "clean")], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.find_items(docs, items).collect()] == [(1, None, 0)] * 2
    assert [r["doc_id"] for r in decontamination.without_items(docs, items).collect()] == [2]


def test_grammar_weighs_clauses():
    plain, score = toxicity.Grammar(), lambda t: toxicity.Grammar().score(toxicity.Grammar().patterns(t))
    assert plain.patterns("You are an idiot.")[toxicity.PATTERNS.index("D")] == 1
    assert plain.patterns("He is no idiot")[toxicity.PATTERNS.index("i")] == 1 or plain.patterns("not an idiot")[toxicity.PATTERNS.index("i")] == 1
    assert plain.patterns("She said: fine. She said idiot")[toxicity.PATTERNS.index("J")] == 1
    assert score("you idiot") > toxicity.REJECTED_FROM > score("not an idiot") > score("") == score("a kind word")
    assert plain.patterns("word " * 50_000 + "you moron " * 9)[toxicity.PATTERNS.index("D")] == toxicity.MOST


def test_grammar_reads_long_clauses_whole():
    grammar, count = toxicity.Grammar(), lambda text, p: toxicity.Grammar().patterns(text)[toxicity.PATTERNS.index(p)]
    for far in ("word " * 100, "word " * 30 + "idiot " + "word " * 100):
        assert count(f"She said {far} idiot", "J") == 1 + far.count("idiot") and count(f"She said {far} idiot", "I") == 0
        assert grammar.score(grammar.patterns(f"She said {'word ' * 100} idiot")) < toxicity.REJECTED_FROM
        assert count(f"She said {far}. An idiot", "I") == 1
    for n in range(30, 60):
        assert count("idiot " + "word " * n + "not an idiot", "i") == 1


def test_stem_pattern_finds_the_longest_stem():
    stems = ("ab", "abcd", "abx", "b.c", "é")
    grammar = toxicity.Grammar(stems)
    for word in ("ab", "abc", "abcde", "abxy", "b.cd", "bxc", "a", "él", ""):
        longest = max((s for s in stems if word.startswith(s)), key=len, default=None)
        found = grammar.insult.match(word)
        assert (found and found[0]) == longest


def test_toxicity_of_held_out_documents(spark, sf_small):
    folder = sf_small.replace("sf0.001", "sf0.01")
    scored = toxicity.document_toxicity(spark, folder)
    rows = scored.join(table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    wrong = sum(r["predicted"] != r["toxic"] for r in rows)
    assert scored.count() == table(spark, folder, "documents").count() and wrong <= 0.05 * len(rows)


def test_toxicity_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "you idiot", "x"), (3, "you idiot", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(3, None), (1, 0)], "doc_id long, toxic int")
    grammar = toxicity.fit(docs, labels)
    assert toxicity.score_texts(docs, grammar).where("score between 0 and 1").count() == 4
    assert [r["doc_id"] for r in toxicity.without_toxic(docs, grammar).orderBy("doc_id").collect()] == [1, 2]
    assert toxicity.score_texts(docs.limit(0), toxicity.fit(docs.limit(0), labels.limit(0))).count() == 0


def test_resampling_prefers_good_documents(spark, sf_small):
    folder = sf_small.replace("sf0.001", "sf0.01")
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    learned = labels.where("quality = 1").where(~toxicity.held_out("doc_id")).select("doc_id")
    kept = importance.resample(docs, learned)
    assert kept.count() == round(importance.KEPT_SHARE * docs.count())
    held = labels.where(toxicity.held_out("doc_id")).join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    share = {r["quality"]: r["share"] for r in held.groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[1] > 0.85 > 0.4 > share[0]


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a b", 1), (3, "a b", 1), (None, "c", 1)], "doc_id long, text string, draw int")
    assert importance.resample(docs, docs.where("doc_id = 3").select("doc_id").distinct(), 0.6).count() == 3
    assert importance.resample(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0
