"""Benchmark passages inside documents, found in spite of a few changed characters.

A passage may contain up to e errors (inserted, deleted or replaced characters), one per
CHARACTERS_PER_ERROR characters of the item.  If an item is cut into e + 1 pieces, at
least one piece stands unchanged in every such passage.  So all pieces are searched at
once in each text, and each hit is verified with Myers' bit-parallel edit distance.

Texts are compared in lower case, with each run of white space as one space.  Items
shorter than MIN_CHARACTERS could turn up inside other words by chance, so they count only
without errors and as whole words.  Null and empty items are not searched for.  A null text
has no passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.sources.tables import read_table

CHARACTERS_PER_ERROR = 20
MIN_CHARACTERS = 30
#: Items are searched for in blocks of at most this many characters (or one item), each in a pass over the documents.
BLOCK_CHARACTERS = 1_000_000

Items = tuple[tuple[int, str], ...]


def normal(text: str | None) -> str:
    """Lower case, single spaces."""
    return " ".join((text or "").lower().split())


def errors_allowed(item: str) -> int:
    return len(item) // CHARACTERS_PER_ERROR if len(item) >= MIN_CHARACTERS else 0


def _cuts_word(text: str, place: int) -> bool:
    return text[max(0, place - 1) : place].isalnum() and text[place : place + 1].isalnum()


@lru_cache(maxsize=4)
def _pieces(items: Items) -> ahocorasick.Automaton:
    """Finds every piece of every item; a hit gives (item number, place in the item) pairs."""
    places = defaultdict(list)
    for i, (_, item) in enumerate(items):
        n = errors_allowed(item) + 1
        cuts = [len(item) * k // n for k in range(n + 1)]
        for a, b in zip(cuts, cuts[1:]):
            places[item[a:b]].append((i, a))
    found = ahocorasick.Automaton()
    for piece, at in places.items():
        found.add_word(piece, (len(piece), at))
    found.make_automaton()
    return found


def closest(item: str, text: str) -> tuple[int, int]:
    """(errors, end) of the part of `text` most like `item`, by Myers' algorithm; the first such end."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    up, down, errors = full, 0, len(item)
    best = (errors, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        x = (((same & up) + up) ^ up) | same
        more, fewer = down | ~(x | up) & full, up & x
        if more & top:
            errors += 1
        elif fewer & top:
            errors -= 1
            if errors < best[0]:
                best = (errors, end)
        more, fewer = more << 1 & full, fewer << 1 & full
        v = same | down
        up, down = fewer | ~(v | more) & full, more & v
    return best


def passages(text: str, items: Items) -> list[tuple[int, int, int, int]]:
    """(item number, start, end, errors) of every passage in normalised `text`; those of an item don't overlap."""
    candidates = defaultdict(set)
    for last, (length, places) in _pieces(items).iter(text):
        for i, offset in places:
            candidates[i].add(last + 1 - length - offset)
    found = []
    for i, starts in sorted(candidates.items()):
        item, allowed, free = items[i][1], errors_allowed(items[i][1]), 0
        for start in sorted(starts):
            if start + len(item) - allowed <= free:
                continue
            if len(item) < MIN_CHARACTERS and (_cuts_word(text, start) or _cuts_word(text, start + len(item))):
                continue
            if start >= free and text.startswith(item, start):
                found.append((i, start, start + len(item), 0))
                free = start + len(item)
                continue
            a = max(free, start - allowed)
            errors, end = closest(item, text[a : start + len(item) + 2 * allowed])
            if errors <= allowed:
                _, length = closest(item[::-1], text[a : a + end][::-1])
                found.append((i, a + end - length, a + end, errors))
                free = a + end
    return found


def _original_places(text: str) -> list[int]:
    """The place in `text` of each character of its normal form, and of its end."""
    places, gap = [], None
    for i, c in enumerate(text):
        if c.isspace():
            gap = i if gap is None else gap
        else:
            if gap is not None and places:
                places.append(gap)
            gap = None
            places.extend([i] * len(c.lower()))
    return [*places, places[-1] + 1 if places else 0]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, errors) for each passage of `benchmark` (item_id, text) in `docs`.

    Start and end are character positions in the document's own text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, start long, end long, errors int"
    names = ["doc_id", "item_id", "start", "end", "errors"]

    def search(items: Items) -> DataFrame:
        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                found = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    text = text.as_py() or ""
                    hits = passages(normal(text), items)
                    if hits:
                        place = _original_places(text)
                        found += [(doc_id, items[i][0], place[a], place[b - 1] + 1, e) for i, a, b, e in hits]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names).cast(ARROW)

        return rows.mapInArrow(run, schema)

    found = rows.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        found = found.unionByName(search(items))
    return found


ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32())])


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    block: list[tuple[int, str]] = []
    size = 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").toLocalIterator():
        item = normal(text)
        if not item:
            continue
        if block and size + len(item) > BLOCK_CHARACTERS:
            yield tuple(block)
            block, size = [], 0
        block.append((item_id, item))
        size += len(item)
    if block:
        yield tuple(block)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    found = find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")
