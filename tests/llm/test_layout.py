"""Shards, batches and vector search against plain versions; the pipeline's stages in a row."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from skyloom.llm import packing, sharding, vector_search
from skyloom.llm.store import table


@pytest.mark.parametrize("dimensions,bits", [(2, 1), (2, 4), (3, 3), (4, 3)])
def test_hilbert_neighbours_touch(dimensions, bits):
    order = np.argsort(sharding.hilbert_positions(dimensions, bits))
    assert sorted(order) == list(range(1 << dimensions * bits))
    cells = np.array([[c >> bits * d & ((1 << bits) - 1) for d in range(dimensions)] for c in order])
    assert (np.abs(np.diff(cells, axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_prune(spark, sf_small):
    rows = sharding.document_shards(spark, sf_small).collect()
    assert len(rows) == table(spark, sf_small, "documents").count()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("n", [0, 1, 7, 501])
def test_shards_of_odd_tables(spark, tmp_path, n):
    rows = [(i % 50, None if i % 3 else "s%d" % (i % 7), 5 if i % 2 else None, "x") for i in range(n)]
    df = spark.createDataFrame(rows, "id long, source string, size int, rank string")
    out = sharding.curve_shards(df, ["source", "size", "id"], 4, group_rows=20)
    got = Counter(r["shard"] for r in out.collect())
    assert sum(got.values()) == n and (not n or max(got.values()) - min(got.get(s, 0) for s in range(4)) <= 1)
    sharding.write_shards(out, str(tmp_path / "out"), 6)
    assert n == 0 or spark.read.parquet(str(tmp_path / "out")).count() == n


def waste(histogram, boundaries):
    return sum(n * (min(b for b in boundaries if b >= length) - length) for length, n in histogram.items())


def test_boundaries_waste_least():
    r = random.Random(5)
    for _ in range(60):
        histogram = {length: r.randint(1, 9) for length in r.sample(range(0, 30), r.randint(1, 8))}
        k = r.randint(1, 4)
        best = min(waste(histogram, c) for n in range(1, k + 1) for c in combinations(sorted(histogram), n) if max(c) == max(histogram))
        chosen = packing.bucket_boundaries(histogram, k)
        assert len(chosen) <= k and waste(histogram, chosen) == best
    assert packing.bucket_boundaries({}, 3) == []


def test_packing_keeps_every_token(spark):
    lengths = [None, 0, 1, 1, 5, 9, 10, 11, 25, 100] * 5
    rows = spark.createDataFrame([(i % 40, n, "x") for i, n in enumerate(lengths)], "doc_id long, words int, part string")
    out = packing.pack(rows, "doc_id", "words", buckets=3, batch_tokens=20, longest=10).collect()
    assert sum(r["length"] for r in out) == sum(n or 0 for n in lengths) and len(out) == sum(max(1, -(-(n or 0) // 10)) for n in lengths)
    batches = Counter((r["padded_length"], r["batch"]) for r in out)
    assert all(length * n <= 20 for (length, _), n in batches.items()) and all(r["length"] <= r["padded_length"] for r in out)
    assert len({(r["padded_length"], r["batch"], r["slot"]) for r in out}) == len(out)
    assert packing.pack(rows.limit(0), "doc_id", "words").count() == 0


def test_search_equals_all_products(spark, sf_small):
    vectors = {r["vec_id"]: np.floor(1024 * np.array(r["embedding"], float)).astype(int) for r in table(spark, sf_small, "embeddings").collect()}
    got = defaultdict(list)
    for r in vector_search.nearest_vectors(spark, sf_small).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in (k for k in vectors if k % 100 == 0):
        assert got.pop(q) == sorted(((k, int(v @ vectors[q])) for k, v in vectors.items() if k != q), key=lambda x: (-x[1], x[0]))[:10]
    assert not got


def test_search_of_odd_tables(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, None), (6, []), (7, [1.0]), (8, [-2.0, 0.5]), (2, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = [tuple(r) for r in vector_search.search(df.where("vec_id in (0, 3, 5, 7)"), df).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1 << 20), (0, 2, 2, 1 << 20), (0, 3, 2, 1 << 20), (0, 4, 8, -2 << 20)]
    assert vector_search.search(df.limit(0), df).count() == 0 == vector_search.search(df, df.limit(0)).count()


def test_pipeline_stages(spark, sf_small):
    import corpus_pipeline
    from skyloom.llm import near_duplicates, secret_scan
    from skyloom.llm.store import written

    docs = table(spark, sf_small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = written(stage(spark, docs, sf_small), "pipeline-test")
        assert after.columns == docs.columns and 0.8 * docs.count() <= after.count() <= docs.count(), name
        docs = after
    assert near_duplicates.near_duplicate_components(docs).where("doc_id != component_id").count() == 0
    assert secret_scan.find_secrets(docs).where("exists(spans, s -> s.kind = 'hex')").count() == 0
    batches = corpus_pipeline.pack_batches(spark, docs, sf_small)
    assert batches.select("doc_id").distinct().count() == docs.count()
