"""Passages that occur, almost unchanged, in more than one document.

A passage has at least MIN_WORDS words.  Two count as near copies if their sets of
five-word shingles have a Jaccard similarity of SIMILARITY or more.

Every stretch of shingles has a least hash.  In the Cartesian tree over a document's
hashes, a shingle is the least of all stretches within its window: the stretch between
the nearest lesser hashes on both sides.  The few windows that are long enough for a
passage stand for all passages of a document.  A passage that two documents share has
the same least shingle in both, and words before or after it in common, so the windows
of both meet in an equality join on these; a comparison of how far the windows reach
sorts out most chance hits.  Several hash functions make up for passages whose least
shingle was changed.

A passage that thousands of documents share would give millions of pairs.  So of all
documents whose windows meet, each is compared, word by word, with the first one only.
Windows that this leaves without a near copy may still have one among the others.  For
these, every stretch of MIN_WORDS words around the window becomes a key, as a whole and
with each of its parts left out in turn.  Documents that meet there hold the same
stretch but for one place, so comparing each with the first is enough.  The work grows
with the number of windows, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.llm.store import stored
from sitelens.llm.words import batches, hash_words, mixed
from sitelens.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_WORDS = 50
SIMILARITY = 0.8
HASHES = 4
#: Words that must agree on one side of the least shingle, itself included.  A changed word leaves so many on one side nearly everywhere.
SIDE_WORDS = 12
#: Parts of a stretch of MIN_WORDS words, one of which may differ.
PART_WORDS = 10
_PLACE_BITS = np.uint64(28)


def shingles(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of each run of `length` words."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(total)


def least_places(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each run of `length` hashes the place of the least one, the first on ties."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.int64)
    keys = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(n, dtype=np.uint64)
    rows = np.concatenate([keys, np.full(-n % length, np.iinfo(np.uint64).max)]).reshape(-1, length)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[: n - length + 1], ahead[length - 1 : n])
    return (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _nearest_before(keys: np.ndarray, equal: bool) -> np.ndarray:
    """For each key the index of the nearest lesser one before it, or with `equal` of the nearest not greater; -1 if none.

    All keys look back at once, and those that meet a greater key go on from where that one looks.
    """
    keys = np.concatenate([[0], keys.astype(np.int64) + 1])
    limit = keys + equal
    back = np.arange(-1, len(keys) - 1)
    open_ones = np.arange(1, len(keys))
    while len(open_ones := open_ones[keys[back[open_ones]] >= limit[open_ones]]):
        back[open_ones] = back[back[open_ones]]
    return back[1:] - 1


def compact_windows(hashes: np.ndarray, length: int, bars: np.ndarray) -> np.ndarray:
    """Columns place, first, last of every hash that is the least of a stretch of at least `length`.

    No stretch reaches over one of the `bars`, which are true between two texts.  Only the
    least hashes of runs of `length` can be the least of longer ones, and the nearest lesser
    ones on both sides are among them too, so the Cartesian tree is built over those alone.
    """
    hashes = np.where(bars, np.uint64(0), hashes)
    chosen = bars.copy()
    chosen[least_places(hashes, length)] = True
    places = np.flatnonzero(chosen)
    keys = hashes[places] >> _PLACE_BITS
    edges = np.concatenate([places, [len(hashes), -1]])
    first = edges[_nearest_before(keys, True)] + 1
    last = edges[len(places) - 1 - _nearest_before(keys[::-1], False)[::-1]] - 1
    found = np.stack([places, first, last])
    return found[:, ~bars[places] & (last - first + 1 >= length)]


def windows(docs: DataFrame) -> DataFrame:
    """(key, doc_id, place, before, after) of all long windows, each key once per document.

    `place` is the word at which the least shingle begins; `before` and `after` say how
    many shingles the window reaches to its sides, up to what a passage needs.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, at = part.column(0).to_numpy(), 0
            for texts in batches(x.as_py() for x in part.column(1)):
                words = hash_words(texts)
                text, key, place, before, after = window_keys(words.text, words.hash)
                doc = ids[at + text]
                columns = [pa.array(key), pa.array(doc), pa.array(place << 16 | before << 8 | after)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "spot"])
                at += len(texts)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "key long, doc_id long, spot long")


def window_keys(text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, key, place, before, after) of the windows of several texts, given the text and hash of each word.

    A window has two keys, for the words up to and from its least shingle.
    """
    length = MIN_WORDS - SHINGLE_WORDS + 1
    plain, sides = shingles(words), shingles(words, SIDE_WORDS)
    if len(plain) < length:
        return (np.zeros(0, np.int64),) * 5
    bars = text[: len(plain)] != text[SHINGLE_WORDS - 1 :]
    whole = text[: len(sides)] == text[SIDE_WORDS - 1 :]
    found = []
    for salt in range(HASHES):
        place, first, last = compact_windows(mixed(plain, salt + 1), length, bars)
        for start, side in ((place + SHINGLE_WORDS - SIDE_WORDS, 1), (place, 2)):
            ok = (start >= 0) & (start < len(sides))
            ok[ok] = whole[start[ok]]
            key = mixed(sides[start[ok]], 10 * salt + side).view(np.int64)
            found.append(np.stack([key, place[ok], np.minimum(place - first, length)[ok], np.minimum(last - place, length)[ok]]))
    key, place, *reach = np.concatenate(found, axis=1)
    owner = text[place]
    own_key = key ^ mixed(owner.astype(np.uint64), 1).view(np.int64)  # the same key in another text counts as another
    order = np.argsort(own_key, kind="stable")
    begin = np.flatnonzero(np.diff(own_key[order], prepend=~own_key[order[:1]]))
    if not len(begin):
        return (np.zeros(0, np.int64),) * 5
    before, after = (np.maximum.reduceat(x[order], begin) for x in reach)
    one = order[begin]
    return owner[one], key[one], place[one] - np.searchsorted(text, owner[one]), before, after


def shared_passages(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Near copies between two documents, given their word hashes: (start, end) in `a`, then in `b`, in words.

    Runs of equal shingles are found first and joined over changed words for as long as
    the whole stays similar enough.
    """
    x, y = shingles(a), shingles(b)
    values, first = np.unique(y, return_index=True)
    if not len(x) or not len(values):
        return []
    at = np.minimum(np.searchsorted(values, x), len(values) - 1)
    known = np.flatnonzero(values[at] == x)
    found: list[tuple[int, int, int, int]] = []
    # equal runs that may make one passage; the last figure is how much further back a run reaches over the one before
    runs: list[tuple[int, int, int, int, int]] = []
    i = 0

    def similar(start: int, end: int, other: int, other_end: int) -> bool:
        p, q = np.unique(x[start:end]), np.unique(y[other:other_end])
        common = len(np.intersect1d(p, q, assume_unique=True))
        return common >= SIMILARITY * (len(p) + len(q) - common)

    def joined(some: list[tuple[int, int, int, int, int]]) -> tuple[int, int, int, int]:
        start, _, other, _, back = some[0]
        return start - back, some[-1][1], other - back, some[-1][3]

    def fits() -> bool:
        """Whether the last run goes on with the passage of those before it."""
        start, end, other, other_end = joined(runs)
        equal = sum(run[1] - run[0] for run in runs) + runs[0][4]
        return runs[-1][2] >= runs[-2][3] and equal >= SIMILARITY * (end - start + other_end - other - equal)

    def keep(some: list[tuple[int, int, int, int, int]]) -> None:
        whole = [joined(some)] if some else []
        for now in whole if whole and similar(*whole[0]) else [joined([run]) for run in some]:
            if min(now[1] - now[0], now[3] - now[2]) + SHINGLE_WORDS - 1 >= MIN_WORDS:
                more = SHINGLE_WORDS - 1
                found.append((now[0], now[1] + more, now[2], now[3] + more))

    while i < len(known):
        start = int(known[i])
        other = runs[-1][3] + start - runs[-1][1] if runs else len(y)  # where it goes on if words were only replaced
        if other >= len(y) or y[other] != x[start]:
            other = int(first[at[start]])
        n = min(len(x) - start, len(y) - other)
        differ = np.flatnonzero(x[start : start + n] != y[other : other + n])
        end = start + (int(differ[0]) if len(differ) else n)
        other_end = other + end - start
        n = min(start, other)
        differ = np.flatnonzero(x[start - n : start] != y[other - n : other])
        n -= int(differ[-1]) + 1 if len(differ) else 0
        back = max(0, runs[-1][1] - start + n) if runs else 0
        runs.append((start - n + back, end, other - n + back, other_end, back))
        if len(runs) > 1 and not fits():
            keep(runs[:-1])
            while len(runs) > 1 and not fits():
                del runs[0]
        i = int(np.searchsorted(known, end))
    keep(runs)
    return found


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The passages shared by each pair (doc_id, other_id), with word and character positions in both."""
    others = texts.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text"))
    both = pairs.join(texts, "doc_id").join(others, "other_id").select("doc_id", "other_id", "text", "other_text")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for doc_id, other_id, *pair in zip(*part.columns):
                data = [(x.as_py() or "").encode() for x in pair]
                words = [hash_words([x]) for x in data]
                for found in shared_passages(words[0].hash, words[1].hash):
                    places: list[int] = []
                    for own, x, (start, end) in zip(words, data, (found[:2], found[2:])):
                        before = len(x[: own.begin[start]].decode())
                        places += [start, end, before, before + len(x[own.begin[start] : own.end[end - 1]].decode())]
                    rows.append((doc_id.as_py(), other_id.as_py(), *places))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], COMPARED)

    return both.mapInArrow(run, ", ".join(f"{c} long" for c in COMPARED))


PLACES = ["first_word", "end_word", "start", "end"]
COMPARED = ["doc_id", "other_id", *PLACES, *[f"other_{c}" for c in PLACES]]


def stretch_keys(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys of each stretch of MIN_WORDS words around `places`: as a whole, and with each part left out.

    The part left out may also be a word longer, so that a stretch meets one with a word more or less.
    """
    parts = shingles(words, PART_WORDS)
    starts = np.unique(places[:, None] + np.arange(SHINGLE_WORDS - MIN_WORDS, 1))
    at = np.arange(0, MIN_WORDS, PART_WORDS)
    weights = mixed(at.astype(np.uint64), 1) | np.uint64(1)
    found = []
    for left_out in range(-1, len(at)):
        for longer in (0, 1) if 0 < left_out < len(at) - 1 else (0,):
            shift = at + longer * (np.arange(len(at)) > left_out)
            fit = starts[(starts >= 0) & (starts + shift[-1] < len(parts))]
            rows = parts[fit[:, None] + shift]
            if left_out >= 0:
                rows[:, left_out] = left_out
            found.append(mixed((rows * weights).sum(axis=1, dtype=np.uint64)))
    return np.unique(np.concatenate(found)).view(np.int64)


def _stretches(texts: DataFrame, spots: DataFrame) -> DataFrame:
    """(key, doc_id) for the stretches around the least shingles at `spots` (doc_id, place)."""
    places = spots.groupBy("doc_id").agg(F.collect_set("place").alias("places"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for doc_id, text, places in zip(*part.columns):
                keys = stretch_keys(hash_words([(text.as_py() or "").encode()]).hash, np.array(places.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), doc_id.as_py()))], ["key", "doc_id"])

    return texts.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(run, "key long, doc_id long")


def _without_copy(spots: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of `spots` (doc_id, place, any others) that lie in none of the passages `found`."""
    covered = found.select("doc_id", "first_word", "end_word").union(found.select("other_id", "other_first_word", "other_end_word"))
    inside = (spots["doc_id"] == covered["doc_id"]) & spots["place"].between(covered["first_word"], covered["end_word"] - 1)
    return spots.join(covered, inside, "left_anti")


def _meeting(windows: DataFrame) -> DataFrame:
    """Pairs (doc_id, other_id) of windows with the first one of the same key, if both reach far enough for a passage."""
    others = windows.where("doc_id = first_id").select("key", F.col("before").alias("other_before"), F.col("after").alias("other_after"))
    overlap = F.least("before", "other_before") + F.least("after", "other_after") + SHINGLE_WORDS
    met = windows.where("doc_id > first_id").join(others, "key").where(overlap >= MIN_WORDS)
    return met.select("doc_id", F.col("first_id").alias("other_id")).distinct()


def _firsts(keyed: DataFrame) -> DataFrame:
    """(key, first_id) of the keys that several documents have."""
    ends = keyed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return ends.where("first_id < last_id").select("key", "first_id")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of `docs` (doc_id, text) that another document repeats: doc_id, start, end, first_id.

    `first_id` is the document it was compared with, or the document itself if others were
    compared with it.  Passages of a document that touch are one.  Positions are
    characters, ends exclusive.  Documents with a null id are left out; null texts hold no
    passages.
    """
    made = windows(docs)
    shared = stored(
        made.join(stored(_firsts(made)), "key")
        .selectExpr("*", "spot >> 16 as place", "(spot >> 8) & 255 as before", "spot & 255 as after").drop("spot")
    )
    pairs = stored(_meeting(shared))
    involved = shared.select("doc_id").distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(involved, "doc_id", "left_semi"))
    found = stored(compare(pairs, texts))
    left = stored(_without_copy(shared.where("doc_id > first_id").select("key", "doc_id", "place"), found))
    keyed = stored(_stretches(texts, left.join(_firsts(left), "key", "left_semi")))
    more = keyed.join(_firsts(keyed), "key").where("doc_id > first_id").select("doc_id", F.col("first_id").alias("other_id")).distinct()
    found = found.union(compare(more.join(pairs, ["doc_id", "other_id"], "left_anti"), texts))

    rows = found.select("doc_id", "start", "end", F.col("other_id").alias("first_id")).union(
        found.select("other_id", "other_start", "other_end", "other_id")
    ).distinct()
    order = Window.partitionBy("doc_id").orderBy("start", "end", "first_id")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("new", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int"))
        .withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
        .drop("passage")
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that occurs in several documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
