"""Text quality scores learned without hand-made labels.

Several simple labellers each call a text good, bad or say nothing, by one figure of it.
Expectation-maximisation estimates from their agreements how often each is right, and so
how likely a text with given votes is good.  These likelihoods are the labels from which a
linear scorer learns over hashed features: the text's byte triples and its figures in steps.

Votes are counted over all documents, and their number of combinations is fixed by the
number of labellers.  Null texts count as empty; texts without words are bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.words import hash_words, mixed
from sitelens.sources.tables import read_table

#: Documents from which the scorer learns at most; beyond it those with the smallest hashed ids are taken.
TRAINING_ROWS = 12_000
BUCKETS = 1 << 14
EPOCHS = 5
RATE = 0.5
_BLOCK = 1 << 22


class Labeller(NamedTuple):
    """Good if the figure lies in `good`, bad if it lies outside `fair`, else no vote."""

    figure: str
    good: tuple[float, float]
    fair: tuple[float, float]


LABELLERS = (
    Labeller("symbols", (0, 0.02), (0, 0.05)),
    Labeller("marked_words", (0, 0.05), (0, 0.2)),
    Labeller("capitals", (0, 0.15), (0, 0.4)),
    Labeller("repeats", (0, 0.1), (0, 0.3)),
    Labeller("long_repeats", (0, 0.1), (0, 0.25)),
    Labeller("word_length", (3, 9), (2, 13)),
    Labeller("words", (20, np.inf), (4, np.inf)),
    Labeller("sentence_words", (3, 40), (1.5, 100)),
)
FIGURES = tuple(x.figure for x in LABELLERS)
_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_PLAIN = np.isin(_BYTES, np.frombuffer(b".,;:'\"()-?", np.uint8)) | (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = ~(_LETTER | _SPACE | _PLAIN)


def figures(text: str | None) -> np.ndarray:
    """The figures named in FIGURES, all 0 for a text without words."""
    data = (text or "").encode()
    codes = np.frombuffer(data, np.uint8)
    count = np.bincount(codes, minlength=256)
    words = hash_words([data]).hash
    if not len(words):
        return np.zeros(len(FIGURES))
    letters = max(1, count[_LETTER].sum())
    return np.array([
        count[_SYMBOL].sum() / len(data), np.count_nonzero(_SYMBOL[codes[:-1]] & _SPACE[codes[1:]]) / len(words), count[_CAPITAL].sum() / letters, _repeated(words, 3), _repeated(words, 9),
        letters / len(words), len(words), len(words) / max(1, count[46] + count[63] + count[33]),
    ])


def _repeated(words: np.ndarray, length: int) -> float:
    """The share of runs of `length` words (told apart by their first, middle and last one) that came before."""
    if len(words) < length:
        return 0.0
    n = len(words) - length + 1
    runs = mixed(words[:n] + np.uint64(3) * words[length // 2 :][:n] + np.uint64(5) * words[length - 1 :])
    return 1 - len(np.unique(runs)) / n


def votes(values: np.ndarray) -> int:
    """One digit to base 3 per labeller: 0 bad, 1 no vote, 2 good."""
    code = 0
    for value, (_, good, fair) in zip(values, LABELLERS):
        code = 3 * code + (2 if good[0] <= value <= good[1] else 1 if fair[0] <= value <= fair[1] else 0)
    return code


def likelihoods(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """How likely a text is good, for each combination of votes, given how many texts have it.

    Labellers are taken to err independently.  The first guess is each text's share of good votes.
    """
    codes = np.array(sorted(counts), np.int64)
    weight = np.array([counts[c] for c in codes.tolist()], float)
    digits = codes[:, None] // 3 ** np.arange(len(LABELLERS) - 1, -1, -1) % 3
    good = np.where((digits == 0).any(axis=1), 0.25, 0.95) * digits.mean(axis=1) / 2
    for _ in range(rounds):
        sides = []
        for share in (good, 1 - good):
            mass = weight * share
            odds = np.log((mass.sum() + 1) / (weight.sum() + 2))
            for k in range(len(LABELLERS)):
                by_vote = np.bincount(digits[:, k], mass, 3) + 0.1
                odds = odds + np.log(by_vote / by_vote.sum())[digits[:, k]]
            sides.append(odds)
        good = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -30, 30)))
    return dict(zip(codes.tolist(), good.tolist()))


def features(text: str | None, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, weights): shares of byte triples scaled to length 1, and one bucket for each figure's step."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    shares = np.zeros(BUCKETS)
    for i in range(0, len(data) - 2, _BLOCK):
        x = data[i : i + _BLOCK + 2].astype(np.uint32)
        triples = (x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]) * np.uint32(2654435761) >> np.uint32(18)
        shares += np.bincount(triples, minlength=BUCKETS)
    used = np.flatnonzero(shares)
    steps = np.floor(4 * np.log2(values + 0.01)).astype(np.int64) + 64 + 1000 * np.arange(len(values))
    steps = (mixed(steps.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    return np.append(used, steps), np.append(shares[used] / max(1.0, np.linalg.norm(shares)), np.full(len(steps), 0.5))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Logistic regression on labels between 0 and 1, with a learning rate per bucket; the last weight is the bias."""
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-3)
    for _ in range(EPOCHS):
        for (at, x), label in zip(rows, labels):
            at, x = np.append(at, BUCKETS), np.append(x, 1.0)
            slope = (1 / (1 + np.exp(-np.clip(weights[at] @ x, -30, 30))) - label) * x
            seen[at] += slope**2
            weights[at] -= RATE * slope / np.sqrt(seen[at])
    return weights


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def vote(docs: DataFrame) -> DataFrame:
    """(doc_id, votes) per row of `docs`."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            codes = pa.array([votes(figures(x.as_py())) for x in part.column(1)], pa.int32())
            yield pa.RecordBatch.from_arrays([part.column(0), codes], ["doc_id", "votes"])

    return _rows(docs).mapInArrow(run, "doc_id long, votes int")


def train(docs: DataFrame, good: dict[int, float]) -> np.ndarray:
    """Weights learned by one task from a bounded sample of `docs`; `good` is from `likelihoods`."""

    def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for part in parts:
            for text in part.column(1):
                values = figures(text.as_py())
                at, x = features(text.as_py(), values)
                rows.append((at.astype(np.int32), x.astype(np.float32)))
                labels.append(good.get(votes(values), 0.5))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([fit(rows, np.array(labels)).tobytes()])], ["weights"])

    chosen = docs.select(F.col("doc_id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).distinct()
    sample = _rows(docs).join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).drop("id")
    learned = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned.weights) if learned else np.zeros(BUCKETS + 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) per row of `docs`, from 0 (bad) to 1 (good)."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = []
            for text in part.column(1):
                at, x = features(text.as_py(), figures(text.as_py()))
                scores.append(1 / (1 + np.exp(-np.clip(weights[at] @ x + weights[-1], -700, 700))))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return _rows(docs).mapInArrow(run, "doc_id long, score double")


def rate(docs: DataFrame) -> DataFrame:
    """(doc_id, score, keep) per row of `docs`, learned from `docs` itself."""
    counts = {row.votes: row["count"] for row in vote(docs).groupBy("votes").count().collect()}
    weights = train(docs, likelihoods(counts))
    return score(docs, weights).withColumn("keep", F.col("score") >= 0.5)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    return rate(read_table(spark, data_dir, "documents"))
