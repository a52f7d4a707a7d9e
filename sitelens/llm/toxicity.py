"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: each coordinate has its own learning rate
and an L1 penalty keeps most weights at exactly zero, so the model is a short list of
(bucket, weight) pairs that every task can hold.

A document's features are the distinct buckets of its single words, its pairs of
neighbouring words and its pairs with one word between.  Null texts count as empty and
get the score of the bias alone; with no labelled rows at all every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.words import Words, batches, hash_words, mixed
from sitelens.sources.tables import read_table

#: Labelled documents used for learning at most; beyond it those with the smallest hashed ids are taken.
TRAINING_ROWS = 12_000
BUCKETS = 1 << 20
EPOCHS = 5
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.1


class Model(NamedTuple):
    bias: float
    buckets: np.ndarray
    weights: np.ndarray


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every single word, pair of neighbours and pair with one word between."""
    texts, hashes = [words.text], [words.hash]
    for gap in (1, 2):
        same = words.text[:-gap] == words.text[gap:]
        texts.append(words.text[gap:][same])
        hashes.append(mixed(words.hash[:-gap][same] + np.uint64(3) * words.hash[gap:][same], gap))
    return np.concatenate(texts), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def fit(features: list[np.ndarray], labels: np.ndarray) -> Model:
    """FTRL-proximal over the rows in the given order, EPOCHS times; the bias has no penalty."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        penalty = np.full(len(z), L1)[at] if isinstance(at, slice) else np.full(len(at), L1)
        penalty[-1] = 0
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    rows = [np.append(x, BUCKETS) for x in features]
    for _ in range(EPOCHS):
        for at, label in zip(rows, labels):
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope * slope
    w = weights(slice(None))
    used = np.flatnonzero(w[:-1])
    return Model(float(w[-1]), used, w[used])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic), leaving out rows that `held_out` marks.

    Features are made where the texts are.  One task fits the model; its input is bounded
    by TRAINING_ROWS.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").where(~held_out("doc_id"))
        .select(F.col("doc_id").alias("id"), F.col("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    )

    def featurise(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = []
            for texts in batches(x.as_py() for x in part.column("text")):
                text, bucket = grams(hash_words(texts))
                keys = np.unique(text * BUCKETS + bucket)
                cuts = np.searchsorted(keys, np.arange(1, len(texts)) * BUCKETS)
                made += [(x % BUCKETS).astype("<i4").tobytes() for x in np.split(keys, cuts)]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array(made, pa.binary())], ["id", "label", "features"])

    def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for part in parts for row in zip(*(c.to_pylist() for c in part.columns))]
        rows.sort(key=lambda row: (mixed(np.array([row[0]], np.int64).view(np.uint64))[0], row[0]))
        if rows:
            model = fit([np.frombuffer(x, "<i4") for _, _, x in rows], np.array([y for _, y, _ in rows]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(model.buckets, -1)), pa.array(np.append(model.weights, model.bias))], ["bucket", "weight"]
            )

    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "id")
    features = texts.select("id", "label", "text").mapInArrow(featurise, "id long, label double, features binary")
    learned = features.repartition(1).mapInArrow(learn, "bucket long, weight double").toPandas()
    bias = learned.loc[learned.bucket < 0, "weight"]
    learned = learned[learned.bucket >= 0]
    return Model(float(bias.iloc[0]) if len(bias) else -np.inf, learned.bucket.to_numpy(np.int64), learned.weight.to_numpy(float))


def held_out(id_column: str) -> Column:
    """A fifth of the ids, kept for measuring and never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) per row of `docs`; score lies between 0 and 1, higher for toxic texts."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS)
        weights[model.buckets] = model.weights
        for part in parts:
            sums = [np.zeros(0)]
            for texts in batches(x.as_py() for x in part.column(1)):
                text, bucket = grams(hash_words(texts))
                hit = weights[bucket] != 0
                keys = np.unique(text[hit] * BUCKETS + bucket[hit])
                sums.append(np.bincount(keys // BUCKETS, weights[keys % BUCKETS], len(texts)))
            scores = np.exp(-np.logaddexp(0, -(np.concatenate(sums) + model.bias)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it was kept out of learning."""
    docs = read_table(spark, data_dir, "documents")
    scores = score(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    toxic = score(docs, train(docs, labels)).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti")
