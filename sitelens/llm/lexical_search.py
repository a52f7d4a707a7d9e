"""Ranked search for words: the documents that match an item's words best, found without scoring them all.

Documents are dealt into blocks.  A block keeps, for every word that some item asks for, the
documents that hold it in order of id, with the word's impact on each one's score, and a sparse
table that tells the largest impact in any stretch of that list at once.  Those maxima, summed
over an item's words, bound the score of every document in an interval.  The search takes the
intervals with the highest bounds first, scores the document with the largest single impact,
and cuts the interval there; intervals with few entries are scored at once.  It ends when no
bound reaches the worst of the best documents found.  What one block finds first serves all
others as a floor.

Words are runs of ASCII letters and digits and of characters beyond ASCII, in ASCII lower case,
told apart by 64-bit hashes.  A word's weight falls with the number of documents that hold it;
long documents count less.  All scores are whole numbers, so results are the same on every run.

Null texts have no words.  Documents and items with a null id take no part; repeated document
rows rank as documents of their own, and items that share an id are one item with all their words.
Equal scores rank by the smaller doc_id.  Documents without any of the item's words, or whose
score is zero, are never returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.llm.store import stored
from sitelens.llm.words import batches, hash_words
from sitelens.sources.tables import read_table

BEST = 10
#: Share of a document's length in its score, in hundredths.
LENGTH_SHARE = 90
#: About as many (word, document) entries make a block.
BLOCK_ENTRIES = 1 << 20
ITEMS_AT_ONCE = 1024
_SIEVE = 1 << 22
_INTERVALS_AT_ONCE = 32
_FEW_ENTRIES = 1024


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, word) for every distinct word of every item; word is its hash."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            first = 0
            for texts in batches(x.as_py() for x in part.column("text")):
                words = hash_words(texts)
                ids = part.column("item_id").take(pa.array(words.text + first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.hash.view(np.int64))], ["item_id", "word"])
                first += len(texts)

    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    return rows.mapInArrow(run, "item_id long, word long").distinct()


def count_words(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """(doc_id, length, words, counts) per document with words: its length in words, and its words that `asked` may hold.

    A sieve of fixed size stands for the words of `asked` (word), so it lets a few others through.
    """
    marks = np.zeros(_SIEVE, bool)
    marks[[row[0] for row in asked.select(F.col("word").bitwiseAND(F.lit(_SIEVE - 1)).cast("int")).distinct().collect()]] = True
    packed = np.packbits(marks)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve = np.unpackbits(packed).view(bool)
        for part in parts:
            first = 0
            for texts in batches(x.as_py() for x in part.column("text")):
                words = hash_words(texts)
                lengths = np.bincount(words.text, minlength=len(texts))
                kept = sieve[words.hash & np.uint64(_SIEVE - 1)]
                text, word = words.text[kept], words.hash[kept].view(np.int64)
                order = np.lexsort((word, text))
                text, word = text[order], word[order]
                new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (word[1:] != word[:-1])][: len(text)])
                cuts = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
                columns = [
                    part.column("doc_id").slice(first, len(texts)), pa.array(lengths),
                    pa.ListArray.from_arrays(cuts, pa.array(word[new])),
                    pa.ListArray.from_arrays(cuts, pa.array(np.diff(np.r_[new, len(text)]))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "words", "counts"]).filter(pa.array(lengths > 0))
                first += len(texts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(run, "doc_id long, length long, words array<long>, counts array<long>")


def build_index(counted: DataFrame) -> DataFrame:
    """One row per block of documents: its words with the number of documents of each, and the packed entries."""
    documents, length, entries = counted.agg(F.count("*"), F.sum("length"), F.sum(F.size("words"))).first()
    blocks = 1 + (entries or 0) // BLOCK_ENTRIES

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        lengths = table["length"].to_pylist()
        norms = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length for n in lengths])
        held = np.array([len(x) for x in table["words"]])
        doc = np.repeat(np.arange(len(held)), held)
        word, count = (table[name].combine_chunks().flatten().to_numpy() for name in ("words", "counts"))
        order = np.lexsort((doc, word))
        doc, word, count = doc[order], word[order], count[order]
        impact = 1_000_000_000 * count // (1000 * count + 8 * norms[doc])
        words, first = np.unique(word, return_index=True)
        packed = [table["doc_id"].to_numpy(), doc.astype(np.int32), impact.astype(np.int32)]
        return pa.table(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([words], pa.list_(pa.int64())),
             pa.array([np.diff(np.r_[first, len(word)])], pa.list_(pa.int64())), *[pa.array([x.tobytes()]) for x in packed]],
            names=["block", "words", "holders", "ids", "docs", "impacts"],
        )

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    return counted.select(block, "*").groupBy("block").applyInArrow(
        build, "block int, words array<long>, holders array<long>, ids binary, docs binary, impacts binary"
    )


class Block:
    """The entries of one block, list after list, and the place of the largest impact in any stretch of a list."""

    def __init__(self, words: np.ndarray, holders: np.ndarray, ids: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self.words, self.ids, self.docs, self.impacts = words, ids, docs, impacts
        self.starts = np.r_[0, np.cumsum(holders)]
        self.keys = np.repeat(np.arange(len(words)), holders) * len(ids) + docs
        levels = int(holders.max(initial=1)).bit_length()
        self.peaks = np.zeros((levels, len(docs)), np.int32)
        self.peaks[0] = np.arange(len(docs))
        for level in range(1, levels):
            reach = 1 << level - 1
            left, right = self.peaks[level - 1, : len(docs) - 2 * reach + 1], self.peaks[level - 1, reach : len(docs) - reach + 1]
            self.peaks[level, : len(left)] = np.where(impacts[left] >= impacts[right], left, right)

    def peak(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of the largest impact from `begin` to before `end`; any place where that is empty."""
        level = np.maximum(np.frexp(end - begin)[1] - 1, 0)
        left = self.peaks[level, np.minimum(begin, len(self.docs) - 1)]
        right = self.peaks[level, np.maximum(end - (1 << level), 0)]
        return np.where(self.impacts[left] >= self.impacts[right], left, right)


class Intervals(NamedTuple):
    """Document intervals of one item: first document, each word's stretch of entries, bound, document to cut at."""

    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bound: np.ndarray
    cut: np.ndarray

    def take(self, which: np.ndarray) -> Intervals:
        return Intervals(*(x[which] for x in self))


def _bounded(block: Block, weights: np.ndarray, first: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Intervals:
    peaks = block.peak(begin, end)
    most = np.where(end > begin, weights * block.impacts[peaks], 0)
    cut = block.docs[peaks[np.arange(len(peaks)), most.argmax(axis=1)]]
    return Intervals(first, begin, end, most.sum(axis=1), cut)


def search(block: Block, lists: np.ndarray, weights: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores): the k best of a block for the words in `lists`, among scores from `floor` up, best first.

    Documents are given by their place in the block.
    """
    open_ones = _bounded(block, weights, np.zeros(1, int), block.starts[lists][None], block.starts[lists + 1][None])
    docs, scores = np.zeros(0, int), np.zeros(0, int)
    while True:
        least, last = (scores[-1], docs[-1]) if len(docs) == k else (floor, len(block.ids))
        open_ones = open_ones.take((open_ones.bound > least) | (open_ones.bound == least) & (open_ones.first < last))
        if not len(open_ones.bound):
            return docs, scores
        order = np.lexsort((open_ones.first, -open_ones.bound))
        now, later = open_ones.take(order[:_INTERVALS_AT_ONCE]), open_ones.take(order[_INTERVALS_AT_ONCE:])
        few = (now.end - now.begin).sum(axis=1) <= _FEW_ENTRIES
        whole, wide = now.take(few), now.take(~few)

        sizes = (whole.end - whole.begin).ravel()
        entries = np.repeat(whole.begin.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        gains = np.repeat(np.tile(weights, len(whole.bound)), sizes) * block.impacts[entries]
        at = np.searchsorted(block.keys, lists * len(block.ids) + wide.cut[:, None])
        held = (at < wide.end) & (block.docs[np.minimum(at, len(block.docs) - 1)] == wide.cut[:, None])
        gained = np.where(held, weights * block.impacts[np.minimum(at, len(block.docs) - 1)], 0).sum(axis=1)

        new, place = np.unique(block.docs[entries], return_inverse=True)
        totals = np.zeros(len(new), int)
        np.add.at(totals, place, gains)
        docs, scores = np.concatenate([docs, new, wide.cut]), np.concatenate([scores, totals, gained])
        order = np.lexsort((docs, -scores))[:k]
        order = order[scores[order] >= floor]
        docs, scores = docs[order], scores[order]

        halves = _bounded(
            block, weights, np.concatenate([wide.first, wide.cut + 1]),
            np.concatenate([wide.begin, at + held]), np.concatenate([at, wide.end]),
        )
        open_ones = Intervals(*(np.concatenate(x) for x in zip(later, halves)))


def search_blocks(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): the k best documents of every block for every row of `items` (item_id, words, weights, floor)."""
    groups = 1 + items.count() // ITEMS_AT_ONCE
    asked = items.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("asked")).agg(
        F.collect_list(F.struct("item_id", "words", "weights", "floor")).alias("items")
    )
    last = index.agg(F.max("block")).first()[0] or 0

    def run(key: tuple, table: pa.Table) -> pa.Table:
        found = []
        for row in range(table.num_rows):
            words, holders = (table[name][row].values.to_numpy() for name in ("words", "holders"))
            ids = np.frombuffer(table["ids"][row].as_py(), np.int64)
            block = Block(words, holders, ids, *(np.frombuffer(table[name][row].as_py(), np.int32) for name in ("docs", "impacts")))
            for item in table["items"][row].as_py():
                wanted, weights = np.array(item["words"]), np.array(item["weights"])
                lists = np.searchsorted(words, wanted).clip(max=len(words) - 1)
                held = words[lists] == wanted
                if held.any():
                    docs, scores = search(block, lists[held], weights[held], k, item["floor"])
                    found += [(item["item_id"], i, s) for i, s in zip(ids[docs].tolist(), scores.tolist())]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["item_id", "doc_id", "score"])

    pairs = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(index.where("size(words) > 0"), "block")
    return pairs.groupBy("block", "asked").applyInArrow(run, "item_id long, doc_id long, score long")


def rank(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of `docs` (doc_id, text) for each item of `items` (item_id, text)."""
    asked = stored(item_words(items))
    counted = stored(count_words(docs, asked))
    index = stored(build_index(counted))
    documents = counted.count()
    holders = index.select(F.explode(F.arrays_zip("words", "holders")).alias("x")).groupBy(F.col("x.words").alias("word")).agg(F.sum("x.holders").alias("holders"))
    weight = F.floor(1000 * F.log((2 * F.lit(float(documents)) + 2) / (2 * F.col("holders") + 1)))
    weighted = stored(
        asked.join(holders, "word").groupBy("item_id")
        .agg(F.collect_list(F.struct("word", weight.alias("weight"))).alias("x"))
        .select("item_id", F.col("x.word").alias("words"), F.col("x.weight").alias("weights"))
    )
    first = search_blocks(index.where("block = 0"), weighted.withColumn("floor", F.lit(1)), k)
    floors = first.groupBy("item_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    best = search_blocks(index, stored(weighted.join(floors, "item_id", "left").fillna(1, ["floor"])), k)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return rank(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
