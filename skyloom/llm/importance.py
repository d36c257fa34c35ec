"""Sampling of documents that read like a target collection.

Two generative models give each hashed n-gram of words a probability: one for the target,
known good documents, and one for the whole raw corpus. The ratio of the two is a document's
importance. Adding Gumbel noise to its logarithm and keeping the largest values draws
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.labelled import sample_labels, uniform
from skyloom.llm.ranks import largest
from skyloom.llm.store import table, written
from skyloom.llm.words import ngram_hashes, row_blocks, word_hashes

FEATURES = 1 << 15
TARGET_ROWS = 20_000  # labelled documents that the target model is fitted on, at most
KEPT_SHARE = 0.8


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single words and word pairs of the rows, and the row of each."""
    words, counts = word_hashes(column)
    pairs, have = ngram_hashes(words, counts, 2)
    rows = np.arange(len(counts))
    both = np.concatenate([words, pairs]) % np.uint64(FEATURES)
    return both.astype(np.int64), np.concatenate([np.repeat(rows, counts), np.repeat(rows, have)])


def log_ratios(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Logarithm of target to raw probability for each feature; raw counts cover all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                feature, row = _features(part.column(0))
                sums[0] += np.bincount(feature, minlength=FEATURES)
                good = np.asarray(part.column(1).to_numpy(zero_copy_only=False), bool)
                sums[1] += np.bincount(feature[good[row]], minlength=FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(sums[0]), pa.array(sums[1])], ["feature", "raw", "target"])

    marked = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(target.select(F.col(key).alias("key"), F.lit(True).alias("good"))), "key", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good")))
    sums = marked.mapInArrow(count, "feature long, raw long, target long").groupBy("feature").agg(F.sum("raw"), F.sum("target"))
    out = np.zeros((FEATURES, 2))
    for feature, raw, good in sums.collect():  # FEATURES rows
        out[feature] = raw, good
    share = (out + 1.0) / (out.sum(0) + FEATURES)
    return np.log(share[:, 1] / share[:, 0])


def importance(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, log_weight): the log ratio of the models' probabilities of a document; 0 without any words."""
    kind = docs.schema[key].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                feature, row = _features(part.column(1))
                total = np.bincount(row, ratios[feature], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total, pa.float64())], ["key", "log_weight"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(weigh, f"key {kind}, log_weight double").withColumnRenamed("key", key))


def resample(docs: DataFrame, target: DataFrame, share: float = KEPT_SHARE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, log_weight, draw) of the sampled documents: ``share`` of all rows, rounded.

    ``target`` lists the keys of good documents, few enough to broadcast. Noise depends on the key alone,
    so a rerun draws the same rows. Null and empty texts weigh 0; repeated keys have equal draws.
    """
    weighed = importance(docs, log_ratios(docs, target, key, text), key, text)
    noise = -F.log(-F.log(uniform(F.col(key), "gumbel")))
    drawn = written(weighed.withColumn("draw", F.col("log_weight") + noise), "importance")
    total = drawn.count()
    return largest(drawn, "draw", key, round(share * total), total)


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Four fifths of all documents, drawn by their likeness to documents labelled as good."""
    labels = table(spark, folder, "labels").where("quality = 1")
    return resample(table(spark, folder, "documents"), sample_labels(labels, "quality", TARGET_ROWS))
