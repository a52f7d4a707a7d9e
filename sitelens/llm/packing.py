"""Packing of tokenised documents into sequences of a fixed length, wasting as little as possible.

Pieces above a third of the capacity fit at most twice into one sequence: each, from
the largest down, is matched with the largest other one that still fits.  Smaller pieces
then go, from the largest down, into the fullest sequence that has room for them.

Only a piece's length matters for its place.  So the placement is worked out on the
number of pieces of each length, which is never more than `capacity` numbers however
many documents there are, and gives for each length runs of equal places.  The pieces
of one length are then numbered and the n-th takes the n-th place.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.llm.store import stored
from sitelens.llm.tokens import END_OF_DOCUMENT, default_tokenizer, load_encoder, token_ids
from sitelens.sources.tables import read_table

CAPACITY = 2048
#: Pieces are dealt into groups of about this size, within which those of a length are numbered.
GROUP_PIECES = 20_000


class Run(NamedTuple):
    """Places of pieces of one length: numbers `first` to `first + count - 1`, `each` in a sequence."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places for `counts[length]` pieces of each length."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, number of sequences)
    sequences = 0

    def place(length: int, count: int, each: int, sequence: int, room: int) -> None:
        runs.append(Run(length, used[length], count, each, sequence, capacity - room))
        used[length] += count
        left[length] -= count

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        a = large[-1]
        fits = bisect.bisect_right(large, capacity - a)
        b = large[fits - 1] if fits else 0
        n = left[a] // 2 if a == b else min(left[a], left[b]) if b else left[a]
        if a == b and left[a] == 1:
            b, n = (large[fits - 2] if fits > 1 else 0), 1
        place(a, n, 1, sequences, capacity)
        if b:
            place(b, n, 1, sequences, capacity - a)
        gaps.setdefault(capacity - a - b, []).append((sequences, n))
        sequences += n
        large = [length for length in large if left[length]]

    rooms = sorted(gaps)
    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                room, sequence, n = capacity, sequences, -(-left[length] // each)
                sequences += n
            else:
                room = rooms[at]
                sequence, n = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
                each = room // length
            full = min(n, left[length] // each)
            rest = min(left[length] - full * each, each) if full < n else 0
            if full:
                place(length, full * each, each, sequence, room)
            if rest:
                place(length, rest, rest, sequence + full, room)
            for first, number, more in (
                (sequence, full, room - each * length),
                (sequence + full, 1 if rest else 0, room - rest * length),
                (sequence + full + bool(rest), n - full - bool(rest), room),
            ):
                if number:
                    if more not in gaps:
                        bisect.insort(rooms, more)
                    gaps.setdefault(more, []).append((first, number))
    return runs


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` (doc_id, piece, length, any others) with sequence_id and offset in it.

    Lengths are at least 1 and at most `capacity`.  `pieces` is read several times, so
    it should be a stored table.  Sequences are filled from 0 without gaps.
    """
    spark = pieces.sparkSession
    groups = 1 + pieces.count() // GROUP_PIECES
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("numbering_group")
    sizes = pieces.groupBy(group, "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("numbering_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {row.length: row.n for row in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan(counts, capacity), "length long, first long, count long, each long, sequence long, offset long"
    )

    own = Window.partitionBy("numbering_group", "length").orderBy("doc_id", "piece")
    numbered = (
        pieces.select("doc_id", "piece", "length", group, F.struct("*").alias("row"))
        .withColumn("own_number", F.row_number().over(own) - 1)
        .join(starts.drop("n"), ["numbering_group", "length"])
        .withColumn("number", F.col("own_number") + F.col("before"))
    )
    turn = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(runs), "length")
        .where((turn >= 0) & (turn < F.col("count")))
        .select(
            "row.*",
            (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
            (F.col("offset") + turn % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def cut(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of `docs` (doc_id, text): doc_id, piece, start, length, ids.

    A document is its token ids and one end-of-document id; a null text is empty.  Longer
    ones than `capacity` are cut into full pieces, and only the first may be shorter.
    `ids` holds little-endian unsigned 32-bit numbers.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for part in parts:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids = np.append(token_ids(encoder, text.as_py(), tokenizer), END_OF_DOCUMENT).astype("<u4")
                ends = np.arange(len(ids) % capacity or capacity, len(ids) + 1, capacity).tolist()
                for i, (a, b) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc_id, i, a, b - a, ids[a:b].tobytes()))
                held += len(ids)
                if held > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names, types = ["doc_id", "piece", "start", "length", "ids"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of `docs` with their ids, their sequence and their offset in it."""
    return place_pieces(stored(cut(docs, tokenizer, capacity)), capacity)


def packing_list(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum in place of its ids, which are stored nowhere."""
    pieces = cut(docs, tokenizer).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return place_pieces(stored(pieces)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    return packing_list(read_table(spark, data_dir, "documents"), default_tokenizer())
