"""Secrets in texts: passwords, access keys and tokens.

Plain patterns find assignments such as `token = "..."`, access key ids and long hexadecimal
runs; these always count.  A linear-chain conditional random field adds secrets in other
forms, such as a password in a sentence or in a database address.  It tags tokens by their
shape, the words next to them and the kind of file, and was taught by the small invented
files in `example_secrets`.

The tagger looks at every token of the whole text.  Its spans count only where no plain one
overlaps them.

Positions count characters from 0, ends exclusive.  A null text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import chain_tagger
from sitelens.llm.example_secrets import Example, examples
from sitelens.llm.words import batches, hash_words
from sitelens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
ASSIGNED_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: Beginnings of words that often stand close before a secret.
NAMES = (b"pass", b"pwd", b"pw", b"secret", b"cred", b"bearer", b"kennwort", b"contrase", b"key", b"token", b"auth", b"login", b"admin", b"root")
#: Longer words, and those of several kinds of characters in turn, count by their length and kinds only.
LONGEST_WORD = 12

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_HEX = _DIGIT | (_BYTES >= 97) & (_BYTES <= 102)
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13) | (_BYTES == 0)
_CODE = np.isin(_BYTES, np.frombuffer(b"{}[]();=<>$", np.uint8))
#: One odd number for each feature, to hash it by.
_FACTORS = np.random.default_rng(1).integers(1, 2**63, 17, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: 0 for white space, else one bit for marks, digits, capitals, and small letters with all beyond ASCII.
_KIND = np.select([_SPACE, _DIGIT, _UPPER, _LOWER | (_BYTES >= 128)], [0, 2, 4, 8], 1).astype(np.uint8)


class Span(NamedTuple):
    text: int
    begin: int
    end: int
    kind: int


class Tokens(NamedTuple):
    """Words and marks in order: the text of each, its first byte and the byte after it in the run, and its features."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    features: np.ndarray


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(marked.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def _bits(numbers: np.ndarray) -> np.ndarray:
    return np.frexp(numbers)[1].astype(np.uint64)


def _joined(*parts: np.ndarray | int) -> np.ndarray:
    """One number for each row of the parts, to be hashed."""
    total = np.uint64(0)
    for part in parts:
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.asarray(part, np.uint64)
    return total


def _places(data: bytes, names: tuple[bytes, ...]) -> list[int]:
    """Where any of `names` stands, in order."""
    found = []
    for name in names:
        at = data.find(name)
        while at >= 0:
            found.append(at)
            at = data.find(name, at + 1)
    return sorted(found)


class Batch:
    """Several texts as one run of bytes, each ended by a zero byte."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.data = b"\0".join(texts) + b"\0"
        self.lower = self.data.lower()
        self.codes = np.frombuffer(self.data, np.uint8)
        self.first = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])
        self.characters = np.concatenate([[0], np.cumsum((self.codes & 0xC0) != 0x80)])

    def text_of(self, at: int) -> int:
        return int(np.searchsorted(self.first, at, "right")) - 1

    def place(self, text: int, at: int) -> int:
        """Byte `at` of the run as a character of its text."""
        return int(self.characters[at] - self.characters[self.first[text]])

    def plain_spans(self) -> list[Span]:
        """What the plain patterns find, kind after kind."""
        found = []
        end = 0
        for at in _places(self.lower, ASSIGNED_NAMES):
            match = ASSIGN.match(self.lower, at) if at >= end else None
            if match:
                end = match.end()
                if len(match[1]) >= LEAST["assign"]:
                    found.append((at, end, 0))
        found += [(*m.span(), 1) for m in ACCESS.finditer(self.data) if len(m[0]) >= LEAST["access"]]
        begin, end = _runs(_HEX[self.codes])
        long = end - begin >= LEAST["hex"]
        found += [(a, b, 2) for a, b in zip(begin[long].tolist(), end[long].tolist())]
        return [Span(t := self.text_of(a), self.place(t, a), self.place(t, b), kind) for a, b, kind in found]

    def tokens(self) -> Tokens:
        """Every word and mark of the texts."""
        kinds = _KIND[self.codes]
        begins, ends = _runs(kinds > 1)
        starts = kinds == 1
        starts[begins] = True
        begin = np.flatnonzero(starts)
        if not len(begin):
            return Tokens(begin, begin, begin, np.zeros((0, 1), np.uint16))
        is_word = kinds[begin] > 1
        end = begin + 1
        end[is_word] = ends
        text = np.searchsorted(self.first, begin, "right") - 1
        size = _bits(np.minimum(end - begin, 64))
        mix = _joined(np.bitwise_or.reduceat(kinds, begin), size)
        changes = np.concatenate([[False], (kinds[1:] != kinds[:-1]) & (kinds[1:] > 1)])
        changes[begins] = False
        changed = np.add.reduceat(changes, begin, dtype=np.int64)
        outline = _joined(kinds[begin], kinds[end - 1], np.minimum(changed, 4), size)
        mix = _joined(mix, _bits(np.minimum(changed, 31)))
        jumble = _joined(8 * changed // (end - begin), np.minimum(size, 4))
        name = self.codes[begin].astype(np.uint64)
        name[is_word] = np.where((ends - begins > LONGEST_WORD) | (changed[is_word] > 1), mix[is_word], hash_words(self.texts).hash)
        head = np.zeros(len(begin), np.uint64)
        for i in range(4):
            at = np.minimum(begin + i, end - 1)
            head = head * np.uint64(256) + np.where(begin + i < end, self.codes[at], 0).astype(np.uint64)

        same = text[1:] == text[:-1]
        touching = begin[1:] == end[:-1]
        left, right, rough_left, rough_right = np.zeros((4, len(begin)), np.uint64)
        left[1:] = np.where(same, _joined(name[:-1], 1 + touching), 0)
        right[:-1] = np.where(same, _joined(name[1:], 1 + touching), 0)
        rough_left[1:] = np.where(same, _joined(jumble[:-1], 1 + touching), 0)
        rough_right[:-1] = np.where(same, _joined(jumble[1:], 1 + touching), 0)
        tied = np.concatenate([[0], touching]) + 2 * np.concatenate([touching, [0]])

        # The words before a token, nearest first; the number of a word that isn't there is 0.
        words = np.concatenate([np.full(4, -1), np.flatnonzero(is_word)])
        last = np.cumsum(is_word) - is_word + 4
        named = np.isin(begin, _places(self.lower, NAMES))
        before, near = [], np.zeros(len(begin), np.int64)
        for i in range(1, 5):
            word = words[last - i]
            there = (word >= 0) & (text[word] == text)
            before.append(np.where(there, name[word], 0))
            near = np.where((near == 0) & there & named[word], i, near)
        share = np.add.reduceat(_CODE[self.codes], self.first[:-1], dtype=np.int64) / np.diff(self.first)
        code = ((share > 0.003) + (share > 0.02).astype(int))[text]
        features = [
            mix, outline, jumble, head, left, right, *before[:3], _joined(mix, left), _joined(near, mix), _joined(near, tied), _joined(code, mix), name,
            _joined(rough_left, jumble, kinds[begin]), _joined(rough_right, jumble, kinds[begin]), np.zeros(len(begin), np.uint64),
        ]
        shift = np.uint64(65 - chain_tagger.BUCKETS.bit_length())
        buckets = [(x * factor >> shift).astype(np.uint16) for x, factor in zip(features, _FACTORS)]
        return Tokens(text, begin, end, np.stack(buckets, axis=1))


def learn(made: list[Example]) -> chain_tagger.Tagger:
    """The tagger taught by example files."""
    batch = Batch([x.text.encode() for x in made])
    tokens, rows = batch.tokens(), []
    edges = np.searchsorted(tokens.text, np.arange(len(made) + 1))
    for i, example in enumerate(made):
        own = slice(edges[i], edges[i + 1])
        inside = [example.begin <= batch.place(i, a) < example.end for a in tokens.begin[own]]
        tags = [0 if not now else 2 if before else 1 for before, now in zip([False, *inside], inside)]
        if tags:
            rows.append((tokens.features[own], np.array(tags)))
    return chain_tagger.fit(rows)


def learned_spans(batch: Batch, tagger: chain_tagger.Tagger) -> Iterator[Span]:
    """Spans by the likeliest tags of each whole text."""
    tokens = batch.tokens()
    first = np.diff(tokens.text, prepend=-1) > 0
    tags = chain_tagger.likeliest(tagger, tokens.features, first)
    begins = np.flatnonzero(tags == chain_tagger.BEGIN)
    others = np.append(np.flatnonzero(tags != chain_tagger.INSIDE), len(tags))
    ends = others[np.searchsorted(others, begins, "right")] - 1
    for text, a, b in zip(tokens.text[begins].tolist(), tokens.begin[begins].tolist(), tokens.end[ends].tolist()):
        yield Span(text, batch.place(text, a), batch.place(text, b), 3)


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row of `docs` (doc_id, text): an array of (begin, end, kind) in order; kind is a place in KINDS."""
    tagger = learn(examples())

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            spans: list[list[tuple[int, int, int]]] = []
            for texts in batches(x.as_py() for x in part.column("text")):
                batch, found = Batch(texts), [[] for _ in texts]
                for span in batch.plain_spans():
                    found[span.text].append(span[1:])
                plain = [sorted(x) for x in found]
                for span in learned_spans(batch, tagger):
                    if not any(a < span.end and span.begin < b for a, b, _ in plain[span.text]):
                        found[span.text].append(span[1:])
                spans += [[dict(zip(("begin", "end", "kind"), x)) for x in sorted(text, key=lambda s: (s[0], s[2]))] for text in found]
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, spans array<struct<begin:int,end:int,kind:int>>")


def _written(spans: Column) -> Column:
    """kind:begin:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["begin"], x["end"])), ",")


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: plain finds per kind and their digest, and all spans."""
    counts = [F.expr(f"size(filter(spans, x -> x.kind = {i}))").cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])]
    return find(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_written(F.expr("filter(spans, x -> x.kind < 3)")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans")
    )
