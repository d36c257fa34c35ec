"""Documents whose text statistics are far from what is usual for their language and source.

Two rules hold everywhere: a text has at least 20 words, and at most 30 % of its words repeat. Beyond
them each source sets its own standard. The statistics of a text form a vector, and the minimum
covariance determinant gives the centre and shape of its source's most concentrated three quarters, which
junk among the texts cannot shift. Texts at a great Mahalanobis distance from them are rejected.

The estimate takes concentration steps: measure all distances, take the nearest three quarters of the
rows, estimate anew. All steps are aggregates over one narrow table with a row for each text. Sources with
few texts are measured by their language as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.store import table, written
from skyloom.llm.tokens import WordRule, byte_set
from skyloom.llm.words import _ROOT, mix, row_blocks

FEWEST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
WINDOW = 8
CORE = 0.75  # share of a group's rows that its estimate rests on
FEWEST_ROWS = 200  # of a group with an estimate of its own
MOST_STEPS = 8
FARTHEST = 30.9  # squared distance that one text in 100,000 exceeds where the vector is normally distributed (chi-square, 5 parts)
SLICE_BYTES = 4 << 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
# The vector's parts, and the least spread taken for each: where nearly all texts of a source agree, small differences mean nothing.
PARTS = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / n_words)": 0.1,
    "sqrt(n_dup_lines / n_words)": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_capitals / word_chars)": 0.1,
}
_PAIRS = [(i, j) for i in range(len(PARTS)) for j in range(i, len(PARTS))]

_SPACE = " \t\n\x0b\f\r"
_WORDS, _LINES = WordRule(_SPACE, fold_case=False), WordRule("\n", fold_case=False)
_IS_SPACE, _IS_SYMBOL = byte_set(_SPACE), byte_set("#*$%&|<>")


def _sums(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes are marked in each row."""
    out, filled = np.zeros(len(offsets) - 1, np.int64), offsets[:-1] < offsets[1:]
    if filled.any():
        out[filled] = np.add.reduceat(marked, offsets[:-1][filled], dtype=np.int64)
    return out


def _repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash whether its row has an equal one before it, and whether it has any other."""
    _, first, same, n = np.unique(mix(hashes + row.astype(np.uint64) * np.uint64(_ROOT)), return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    return later, n[same] > 1


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """COUNTS of each text, as arrays; all 0 for null and empty texts."""
    words = _WORDS.read(column)
    data, offsets = words.data, words.offsets
    row = np.repeat(np.arange(len(column)), words.counts)

    lines = _LINES.read(column)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_row = np.repeat(np.arange(len(column)), lines.counts)[with_word]
    again, _ = _repeats(lines.hashes[with_word], line_row)

    windows = max(len(row) - WINDOW + 1, 0)
    run = np.zeros(windows, np.uint64)
    for k in range(WINDOW):
        run = run * np.uint64(_ROOT) + words.hashes[k:k + windows]
    at = np.flatnonzero(row[:windows] == row[WINDOW - 1:])
    _, twice = _repeats(run[at], row[at])
    edges = np.zeros(len(row) + 1, np.int64)
    edges[at[twice]] += 1
    edges[at[twice] + WINDOW] -= 1
    covered = np.cumsum(edges[:-1]) > 0

    chars = ((data & 0xC0) != 0x80) & ~_IS_SPACE[data]
    count = lambda rows: np.bincount(rows, minlength=len(column))
    return [words.counts, _sums(chars, offsets), _sums(_IS_SYMBOL[data], offsets), count(line_row[again]), count(row[covered]),
            _sums((data >= 65) & (data <= 90), offsets)]


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(key, lang, source) and COUNTS of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *map(pa.array, text_counts(part.column(3)))], ["key", "lang", "source", *COUNTS])

    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("key", "lang", "source"))
    return rows.mapInArrow(measure, f"{kinds}, {', '.join(f'{c} long' for c in COUNTS)}")


def _distance(centre: str, inverse: str) -> Column:
    """Squared Mahalanobis distance of the vector x."""
    off = [F.col("x")[i] - F.col(centre)[i] for i in range(len(PARTS))]
    return sum((F.col(inverse)[k] * off[i] * off[j] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0))


def _inverses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre, inverse covariance and its log determinant from each group's sums."""
    floor = np.diag(np.square(list(PARTS.values())))
    up = tuple(np.array(_PAIRS).T)
    for batch in batches:
        rows = batch.to_pandas()
        n = rows["n"].to_numpy()[:, None]
        centre = np.stack(rows["sums"].to_list()) / n if len(rows) else np.zeros((0, len(PARTS)))
        square = np.zeros((len(rows), len(PARTS), len(PARTS)))
        square[:, up[0], up[1]] = np.stack(rows["products"].to_list()) / n if len(rows) else 0
        square[:, up[1], up[0]] = square[:, up[0], up[1]]
        shape = square - centre[:, :, None] * centre[:, None, :] + floor
        rows["centre"], rows["inverse"] = list(centre), list(np.linalg.inv(shape)[:, up[0], up[1]])
        rows["size"] = np.linalg.slogdet(shape)[1]
        yield pa.RecordBatch.from_pandas(rows[["lang", "source", "centre", "inverse", "size"]], preserve_index=False)


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates (lang, source, centre, inverse, size) of the vectors x of each group."""
    group = ["lang", "source"]
    n = range(len(PARTS))
    # Tables with one row a group are written: Spark then knows their size and, where it can, sends them to the vectors, which stay in place.
    medians = written(vectors.groupBy(*group).agg(F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in n]).alias("centre")), "quality-estimates")
    off = vectors.join(medians, group).groupBy(*group, "centre").agg(
        *[F.percentile_approx(F.abs(F.col("x")[i] - F.col("centre")[i]), 0.5, 1000).alias(f"m{i}") for i in n])
    floors = list(PARTS.values())
    spread = [1.4826 * F.col(f"m{i}") for i in n]
    start = off.select(*group, "centre", F.array(*[1 / (spread[i] * spread[i] + floors[i] ** 2) if i == j else F.lit(0.0) for i, j in _PAIRS]).alias("inverse"))
    now, size = written(start, "quality-estimates"), None
    for _ in range(MOST_STEPS):
        measured = vectors.join(now, group).select(*group, "x", _distance("centre", "inverse").alias("d"))
        edge = written(measured.groupBy(*group).agg(F.percentile_approx("d", CORE, 1000).alias("edge")), "quality-estimates")
        core = measured.join(edge, group).where("d <= edge").groupBy(*group).agg(
            F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in n]).alias("sums"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in _PAIRS]).alias("products"))
        now = written(core.mapInArrow(_inverses, "lang string, source string, centre array<double>, inverse array<double>, size double"), "quality-estimates")
        before, size = size, now.agg(F.sum("size")).first()[0]
        if size is None or before is not None and before - size < 0.001 * abs(size):
            break
    return now


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(key, *COUNTS, base_failed, distance, kept) for every row.

    ``distance`` is null for texts without words and for languages with fewer than FEWEST_ROWS usable texts; such
    texts are judged by the two fixed rules alone. Rows without a language or source form groups of their own.
    """
    counted = written(text_statistics(docs, key, text, lang, source), "text-statistics")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    name = lambda c: F.concat(F.lit("="), F.coalesce(F.col(c).cast("string"), F.lit("")), F.when(F.col(c).isNull(), "?").otherwise(""))
    rows = counted.withColumn("base_failed", failed).select(
        "key", *COUNTS, "base_failed", name("lang").alias("lang"), name("source").alias("source"),
        F.when(F.col("n_words") > 0, F.array(*[F.expr(p) for p in PARTS])).alias("x"))
    # Each usable text counts for its source and, under an empty source name, for its language.
    usable = rows.where("not base_failed").select("lang", F.explode(F.array("source", F.lit(""))).alias("source"), "x")
    large = usable.groupBy("lang", "source").count().where(F.col("count") >= FEWEST_ROWS).select("lang", "source")
    known = robust_estimates(written(usable.join(large, ["lang", "source"], "left_semi"), "quality-vectors"))
    own = known.select("lang", "source", F.col("centre").alias("own"), F.col("inverse").alias("own_inverse"))
    all_of = known.where("source = ''").select("lang", F.col("centre").alias("whole"), F.col("inverse").alias("whole_inverse"))
    measured = rows.join(own, ["lang", "source"], "left").join(all_of, "lang", "left")
    distance = F.when(F.col("own").isNotNull(), _distance("own", "own_inverse")).otherwise(_distance("whole", "whole_inverse"))
    return (measured.withColumn("distance", distance)
            .select(F.col("key").alias(key), *COUNTS, "base_failed", "distance",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether a training corpus should keep it."""
    found = judge(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_capitals", "distance")
