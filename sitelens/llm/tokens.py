"""Token ids of texts under a public byte-level vocabulary, and token counts of flat token files."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from sitelens.llm.store import stored

END_OF_DOCUMENT = 0
LONG_SPACE = 50_000
BLOCK_TOKENS = 1 << 16
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The vocabulary file used unless another is named: byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level BPE file in the `tokenizers` JSON format.

    Its ids equal those of the `tokenizers` library without added special tokens, in a
    fraction of the time.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {token["content"]: token["id"] for token in saved["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte[c] for c in token): i for token, i in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _load_slow(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(encoder: tiktoken.Encoding, text: str | None, path: str | None = None) -> np.ndarray:
    """The ids of one text; none for null.

    The fast encoder fails on very long white space.  Texts with such go to the `tokenizers`
    library, with the vocabulary file `path` (by default the one of `default_tokenizer`).
    """
    text = text or ""
    if len(text) > LONG_SPACE and any(m.end() - m.start() > LONG_SPACE for m in re.finditer(r"\s+", text)):
        return np.array(_load_slow(path or default_tokenizer()).encode(text, add_special_tokens=False).ids, np.uint32)
    return np.array(encoder.encode(text, allowed_special="all"), np.uint32)


def read_token_files(spark: SparkSession, path: str, width: int = 2) -> DataFrame:
    """Flat files of token ids as blocks: file, block (from 0), ids.

    The files hold nothing but little-endian numbers of `width` bytes.  Each file is read
    by one task, so a corpus should be cut into files of some hundred MB at most.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for file, content in zip(part.column(0), part.column(1)):
                data, size = content.as_py(), BLOCK_TOKENS * width
                for i in range(0, len(data), size):
                    yield pa.RecordBatch.from_arrays([pa.array([file.as_py()]), pa.array([i // size]), pa.array([data[i : i + size]])], ["file", "block", "ids"])

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, "file string, block long, ids binary")


def document_lengths(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """One row per document in token files: file, document (from 0), start, tokens, complete.

    `blocks` (file, block, ids) are consecutive parts of each file.  A document ends before
    each `separator`, which counts for neither side; two in a row hold an empty document.
    What follows a file's last separator, if anything, is an incomplete document.  Null or
    empty blocks hold nothing.

    Each block is searched on its own for separators.  A running total over the blocks of
    a file then tells where each block starts and where its first document began, so
    documents may stretch over any number of blocks.
    """

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = [np.frombuffer(x.as_py() or b"", f"<u{width}") for x in part.column(2)]
            ends = pa.array([np.flatnonzero(x == separator) for x in ids], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(map(len, ids), pa.int64()), ends], ["file", "block", "size", "ends"])

    searched = stored(
        blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), "ids")
        .mapInArrow(search, "file string, block long, size long, ends array<long>")
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        searched.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
        .withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("first_document", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("open_since", F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(before), F.lit(0)))
    )
    within = searched.select("file", "block", "ends").join(totals.where("n > 0").drop("size", "n", "last"), ["file", "block"])
    whole = within.select(
        "file", "first_document", "offset", "open_since", F.posexplode(F.arrays_zip("ends", F.concat(F.array(F.lit(None)), "ends").alias("previous"))).alias("i", "x")
    ).where("x.ends is not null").select(
        "file", (F.col("first_document") + F.col("i")).alias("document"),
        F.coalesce(F.col("offset") + F.col("x.previous") + 1, "open_since").alias("start"), (F.col("offset") + F.col("x.ends")).alias("end"),
        F.lit(True).alias("complete"),
    )
    rest = totals.groupBy("file").agg(
        F.sum("n").alias("document"), F.coalesce(F.max(F.col("offset") + F.col("last") + 1), F.lit(0)).alias("start"),
        F.sum("size").alias("end"), F.lit(False).alias("complete"),
    ).where("end > start")
    return whole.unionByName(rest).select("file", "document", "start", (F.col("end") - F.col("start")).alias("tokens"), "complete")
