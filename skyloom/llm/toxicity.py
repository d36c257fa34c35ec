"""Toxicity by a weighted finite-state grammar over clauses.

Words are first mapped to a few classes: insult, threat, target, negation, speech, other.
Small transducers then rewrite the classes of a clause: a negation softens what follows it,
a verb of speech marks what follows as reported, a target makes an insult or threat
directed. Their composition is one machine that reads a clause once and names the
patterns it matched. A document's score is the logistic sum of its patterns' weights.

Insults are learned as word stems that toxic documents share and others lack; the patterns'
weights are fitted to the same labels, starting from the grammar's own weights.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.labelled import sample_labels
from skyloom.llm.store import table

TRAINING_ROWS = 50_000  # labelled documents that the model is fitted on, at most
REJECTED_FROM = 0.7

# Word lists of the grammar, in English, German, French and Spanish.
INSULTS = "idiot moron stupid loser scum pathetic worthless imbecile dumbass idiota imbécile estúpido trottel"
THREATS = "kill murder hurt destroy strangle töten umbringen tuer frapper matar golpear"
TARGETS = "you your yourself he him she her they them people du dich dein ihr euch tu toi te ton vous votre tú usted ustedes"
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca"
SPEECH = "said says say called quoted wrote claimed reported sagte nannte schrieb dit disait appelé écrit dijo llamó escribió"
SPAN = 3  # words that a negation or target reaches

# Symbols: I insult, T threat, P target, N negation, S speech, o other; lower-case i, t softened;
# J, K insult and threat that someone reports; D, H directed at someone.
WEIGHTS = {"I": 4.0, "D": 5.0, "J": 2.0, "i": 1.0, "T": 2.5, "H": 4.5, "K": 1.0, "t": 0.0}
PATTERNS = tuple(WEIGHTS)
BIAS = -3.0
MOST = 3  # matches of one pattern that still add to a score


class Transducer:
    """A deterministic machine: ``step(state, symbol)`` gives the next state and the symbol written."""

    def __init__(self, start, step):
        self.start, self.step = start, step

    def then(self, other: Transducer) -> Transducer:
        """The composition: what this machine writes, ``other`` reads."""

        def step(state, symbol):
            mine, between = self.step(state[0], symbol)
            theirs, out = other.step(state[1], between)
            return (mine, theirs), out

        return Transducer((self.start, other.start), step)

    def table(self, symbols: str) -> list[dict[str, tuple[int, str]]]:
        """The reachable states as numbers, each with its moves."""
        number, todo, moves = {self.start: 0}, [self.start], []
        for state in todo:
            row = {}
            for symbol in symbols:
                after, out = self.step(state, symbol)
                if after not in number:
                    number[after] = len(todo)
                    todo.append(after)
                row[symbol] = (number[after], out)
            moves.append(row)
        return moves


def _reach(trigger: str, rewrite: dict[str, str], span: int | None) -> Transducer:
    """Rewrites symbols that come within ``span`` words after a trigger; to the clause's end without a span."""

    def step(left, symbol):
        if symbol == trigger:
            return span or 1, symbol
        return (max(left - 1, 0) if span else left), rewrite.get(symbol, symbol) if left else symbol

    return Transducer(0, step)


GRAMMAR = (_reach("N", {"I": "i", "T": "t"}, SPAN)
           .then(_reach("S", {"I": "J", "T": "K"}, None))
           .then(_reach("P", {"I": "D", "T": "H"}, SPAN)))
MACHINE = GRAMMAR.table("ITPNSo")

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLASSES = {w: s for s, words in (("P", TARGETS), ("N", NEGATIONS), ("S", SPEECH)) for w in words.split()}


def _any_of(words: set[str]) -> str:
    """A pattern for the longest of ``words`` at a place; it reads a beginning that they share once."""
    rests: dict[str, set[str]] = {}
    for word in words - {""}:
        rests.setdefault(word[0], set()).add(word[1:])
    branches = "|".join(re.escape(first) + _any_of(rest) for first, rest in sorted(rests.items()))
    return f"(?:{branches})" + "?" * ("" in words) if rests else ""


@dataclass
class Grammar:
    """Insult stems and the weights of patterns; scores texts."""

    stems: tuple[str, ...] = tuple(INSULTS.split())
    weights: tuple[float, ...] = (BIAS, *WEIGHTS.values())

    def __post_init__(self):
        self.threats = frozenset(THREATS.split())
        firsts = "".join(re.escape(c) for c in sorted({w[0] for w in (*self.stems, *self.threats)}))
        self.loaded = re.compile(rf"\b(?=[{firsts}])(?:{_any_of(set(self.stems))}|{_any_of(set(self.threats))}\b)")
        self.insult = re.compile(_any_of(set(self.stems)))

    def patterns(self, text: str) -> tuple[int, ...]:
        """How often each pattern occurs, up to MOST, in PATTERNS' order."""
        low, found, at, state = text.lower(), Counter(), 0, 0
        for hit in self.loaded.finditer(low):
            if hit.start() < at:
                continue
            # A clause begins after a stop. Within one the machine goes on from the last match, so each word is read once.
            stop = max(low.rfind(c, at, hit.start()) for c in ".!?;:\n")
            if stop >= 0:
                at, state = stop + 1, 0
            end = _WORD.match(low, hit.start()).end()
            for word in _WORD.findall(low, at, end):
                symbol = "I" if self.insult.match(word) else "T" if word in self.threats else _CLASSES.get(word, "o")
                state, out = MACHINE[state][symbol]
                if out in WEIGHTS:
                    found[out] += 1
            at = end
        return tuple(min(found[p], MOST) for p in PATTERNS)

    def score(self, counts: tuple[int, ...]) -> float:
        total = self.weights[0] + sum(w * n for w, n in zip(self.weights[1:], counts))
        return 1 / (1 + math.exp(-min(max(total, -30), 30)))


def learn_stems(texts: DataFrame) -> list[str]:
    """Word starts that mark the rows of (text, label) with label 1.

    A stem is the longest start that the same toxic documents share, at least 90 times in 100 in toxic
    ones, and so frequent that chance would hardly give one such stem among all candidates.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part, found = batch.slice(at, 2000), (Counter(), Counter())
                for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = set(_WORD.findall((text or "").lower()))
                    found[label == 1].update({w[:n] for w in words for n in range(4, min(len(w), 12) + 1)})
                stems = list(found[0].keys() | found[1].keys())
                yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in found)], ["stem", "clean", "toxic"])

    totals = {r["toxic"]: r["count"] for r in texts.groupBy((F.col("label") == 1).alias("toxic")).count().collect()}
    toxic, rows = totals.get(True, 0), sum(totals.values())
    if not toxic or toxic == rows:
        return []
    stems = (texts.mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3"))
    marks = stems.where("toxic >= 9 * clean").collect()  # few: toxic documents' own words
    least = math.log(20 * max(len(marks), 1)) / math.log(rows / toxic)
    counts = {r["stem"]: r["toxic"] for r in marks}
    longer = Counter()
    for stem, n in counts.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    out: list[str] = []
    for stem in sorted((s for s, n in counts.items() if n >= max(3, least) and longer[s] < 0.98 * n), key=len):
        if not any(stem.startswith(s) for s in out):
            out.append(stem)
    return out


def fit_weights(rows: list[tuple[tuple[int, ...], int, int]]) -> tuple[float, ...]:
    """Bias and pattern weights for (pattern counts, label, documents), drawn towards the grammar's own."""
    prior = np.array([BIAS, *WEIGHTS.values()])
    x = np.array([(1, *counts) for counts, _, _ in rows], float)
    y, n = np.array([label for _, label, _ in rows], float), np.array([k for *_, k in rows], float)
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (y - p)) - (w - prior)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
        w = w + step * min(1, 2 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Grammar:
    """A grammar fitted to at most TRAINING_ROWS labelled documents; the plain one if no label occurs."""
    sample = sample_labels(labels, label, TRAINING_ROWS, key).withColumnRenamed(key, "_key")
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(sample), "_key").select("text", F.col("label").cast("int"))
    grammar = Grammar(tuple(dict.fromkeys([*INSULTS.split(), *learn_stems(texts)])))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(zip((grammar.patterns(t or "") for t in batch.column(0).to_pylist()), batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([list(c) for c, _ in found], pa.list_(pa.int32())), pa.array([y for _, y in found], pa.int32()),
                                              pa.array(list(found.values()), pa.int64())], ["counts", "label", "n"])

    # One row for each combination of counts, of which there are few.
    seen = texts.mapInArrow(match, "counts array<int>, label int, n long").groupBy("counts", "label").agg(F.sum("n")).collect()
    return Grammar(grammar.stems, fit_weights([(tuple(c), y, n) for c, y, n in seen])) if seen else grammar


def score_texts(docs: DataFrame, grammar: Grammar, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row, from its text alone; null and empty texts have the score of no match."""
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [grammar.score(grammar.patterns(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key))


def without_toxic(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below REJECTED_FROM."""
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([grammar.score(grammar.patterns(t or "")) < REJECTED_FROM for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str) -> Column:
    """Documents whose labels are never learned from: a third of all, by a checksum of the id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; labels of held-out documents are not used."""
    docs = table(spark, folder, "documents")
    grammar = fit(docs, table(spark, folder, "labels").where(~held_out("doc_id")))
    return score_texts(docs, grammar).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                             (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"))
