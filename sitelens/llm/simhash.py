"""SimHash fingerprints of texts and groups of texts whose fingerprints are almost equal.

A fingerprint has 64 bits; each is 1 if it is set in over half of the hashes of the
text's word shingles.  Texts link when their fingerprints differ in few bits, and
groups are the connected components of those links.

Finding the links: with d bits of tolerance a fingerprint is cut into d // 2 + 1
segments, so that two linked fingerprints differ by at most one bit in one segment.
The segments are indexed whole and once per bit with that bit left out; linked
fingerprints then share such a key, and an equality join with a bit count finds them.

Large groups of near copies would share keys all over.  So each fingerprint is first
linked to one centre per whole segment, which joins most of such a group into one
component; the full search then returns only links between different components.

A fingerprint has dozens of keys, which Spark's size estimates leave out.  So the joins on
keys ask for a merge join: a broadcast would bring all keys to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.components import connected_components
from sitelens.llm.store import stored
from sitelens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_HASHES_AT_ONCE = 1 << 16

_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:].tolist()
    first = [0, *(ends[: n - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _HASHES_AT_ONCE):
        spans = zip(first[i : i + _HASHES_AT_ONCE], last[i : i + _HASHES_AT_ONCE])
        hashes = np.array([_hash(joined[a:b]) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, bits) per row: the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, bits long")


def similar_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """`prints` (id, bits) with `component`: the smallest id reachable over links of at most `max_bits`.

    Rows with a null id link nothing and get the component of their fingerprint, null if
    no other row has it.
    """
    nodes = stored(prints.where("id is not null").groupBy("bits").agg(F.min("id").alias("node")))
    close = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits
    segments = _segments(max_bits)

    whole = nodes.select("node", "bits", F.explode(F.array(*[_part(i, start, width) for i, (start, width) in enumerate(segments)])).alias("key"))
    centres = whole.groupBy("key").agg(F.min_by("bits", "node").alias("bits"), F.min("node").alias("node"))
    first = connected_components(
        whole.alias("x").join(centres.alias("y").hint("merge"), (F.col("x.key") == F.col("y.key")) & (F.col("x.node") > F.col("y.node")) & close)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    nodes = stored(
        nodes.join(first, "node", "left").select("node", "bits", F.coalesce("component", "node").alias("component"))
    )

    apart = F.col("x.component") != F.col("y.component")
    links = _keyed(nodes, segments, None).alias("x").join(
        _keyed(nodes, segments, None).alias("y").hint("merge"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.component") > F.col("y.component")) & close,
    ).select(F.col("x.component").alias("a"), F.col("y.component").alias("b")).unionByName(
        _keyed(nodes, segments, 1).alias("x").join(
            _keyed(nodes, segments, 0).alias("y").hint("merge"), (F.col("x.key") == F.col("y.key")) & apart & close
        ).select(F.col("x.component").alias("a"), F.col("y.component").alias("b"))
    )
    last = connected_components(links)
    groups = nodes.join(last, nodes["component"] == last["node"], "left").select(
        "bits", F.coalesce(last["component"], nodes["component"]).alias("component")
    )
    return prints.join(groups, "bits", "left").select("id", "bits", "component")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    cuts = [round(64 * i / (max_bits // 2 + 1)) for i in range(max_bits // 2 + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _part(segment: int, start: int, width: int, left_out: int | None = None) -> Column:
    """A hash of one segment, or of what remains of it without one bit, and of which one it is."""
    mask = ((1 << width) - 1) << start
    if left_out is not None:
        mask &= ~(1 << left_out)
    mask = mask - (1 << 64) if mask >> 63 else mask
    kept = F.col("bits").bitwiseAND(F.lit(mask).cast("long"))
    return F.xxhash64(kept, F.lit(segment if left_out is None else 64 + left_out))


def _keyed(nodes: DataFrame, segments: list[tuple[int, int]], bit: int | None) -> DataFrame:
    """A row per key: whole segments, or segments without a bit that is `bit` in this fingerprint."""
    if bit is None:
        keys = [_part(i, start, width) for i, (start, width) in enumerate(segments)]
    else:
        keys = [
            F.when(F.getbit("bits", F.lit(k)) == bit, _part(i, start, width, k))
            for i, (start, width) in enumerate(segments)
            for k in range(start, start + width)
        ]
    return nodes.select("bits", "component", F.explode(F.array(*keys)).alias("key")).where("key is not null")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest doc_id of its group of near copies."""
    prints = stored(fingerprints(read_table(spark, data_dir, "documents")))
    return similar_groups(prints).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    All columns of `docs` are kept, and so are documents with a null id.
    """
    prints = stored(fingerprints(docs))
    dropped = similar_groups(prints).where("id <> component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(dropped, "doc_id", "left_anti")
