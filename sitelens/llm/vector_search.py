"""Nearest vectors by inner product over short codes, with exact scores for the final ranking.

A vector's code is its direction with every coordinate rounded to 16 bits.  From two codes
follow an estimate of the inner product and a strict bound on its error, so a vector is left
out only if k others are surely nearer.  The rest are scored on the original vectors, and
the answer is that of comparing everything.

Codes of queries and rows meet in blocks of bounded size; whole vectors are only joined to
the few pairs that remain.  Of equal vectors only the k + 1 smallest ids can be an answer.

Vectors that are null, all zero, of another length than most, or that hold nulls, infinities
or NaN take no part.  Equal scores rank by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.sources.tables import read_table

NEIGHBOURS = 20
BLOCK_ROWS = 131_072
BLOCK_QUERIES = 65_536
#: Queries are dealt into smaller blocks until this many tasks share the work.
TASKS = 24
STEPS = 32_767
_CELLS_AT_ONCE = 1 << 23


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that take part."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where(
        "vec_id is not null and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    )
    width = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == (width or 0))


def encode(rows: DataFrame) -> DataFrame:
    """(vec_id, code, length) of `rows` (vec_id, vector)."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(part.num_rows, -1)
                most = np.abs(vectors).max(axis=1, keepdims=True)
                lengths = np.linalg.norm(vectors / most, axis=1, keepdims=True)
                codes = np.rint(vectors / most / lengths * STEPS).astype(np.int16)
                packed = pa.array([x.tobytes() for x in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), packed, pa.array((most * lengths)[:, 0])], ["vec_id", "code", "length"])

    return rows.select("vec_id", "vector").mapInArrow(run, "vec_id long, code binary, length double")


def _decoded(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.int16).reshape(table.num_rows, -1)
    return table["vec_id"].to_numpy(), codes.astype(np.float32) / np.float32(STEPS)


def near_pairs(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """(query_id, vec_id, least, most): pairs that may be among a query's k nearest, with bounds of score / query length."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0, np.float32))]
    if queries.num_rows and rows.num_rows:
        (query_ids, asked), (ids, codes) = _decoded(queries), _decoded(rows)
        width, lengths = codes.shape[1], rows["length"].to_numpy().astype(np.float32)
        rounding = np.sqrt(width) / 2 / STEPS
        error = lengths * np.float32(2 * rounding + rounding**2 + (width + 8) * 2.0**-23)
        codes *= lengths[:, None]
        # A query's own rows don't count.
        wanted = k + int(np.unique(ids, return_counts=True)[1].max())
        # The k-th best of the best of each group is no better than the k-th best of all, and found sooner.
        size = max(1, min(64, len(ids) // (8 * wanted)))
        groups = len(ids) // size
        step = max(1, _CELLS_AT_ONCE // len(ids))
        for a in range(0, len(asked), step):
            least = asked[a : a + step] @ codes.T - error
            if groups >= wanted:
                best = least[:, : groups * size].reshape(len(least), size, groups).max(axis=1)
                floor = np.partition(best, groups - wanted, axis=1)[:, groups - wanted, None]
            else:
                floor = np.float32(-np.inf)
            query, row = np.divmod(np.flatnonzero(least + 2 * error >= floor), len(ids))
            other = query_ids[a + query] != ids[row]
            query, row = query[other], row[other]
            found.append((query_ids[a + query], ids[row], least[query, row], least[query, row] + 2 * error[row]))
    return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "least", "most"])


def nearest(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors of each row for which `is_query` holds."""
    rows = usable(vectors)
    queries = rows.where(is_query)
    n, asked = rows.count(), queries.count()
    row_blocks = 1 + n // BLOCK_ROWS
    query_blocks = 1 + max(asked // BLOCK_QUERIES, min(asked // 1024, TASKS // row_blocks))
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    first_copies = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)

    def dealt(table: DataFrame, own: int, others: int, pair: str) -> DataFrame:
        """Every row once for each block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        met = encode(table).select("*", block.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))
        return met.select(F.expr(pair).cast("int").alias("pair"), "vec_id", "code", "length").repartition(2 * own * others, "pair").groupBy("pair")

    found = dealt(queries, query_blocks, row_blocks, f"own * {row_blocks} + other").cogroup(
        dealt(first_copies, row_blocks, query_blocks, f"other * {row_blocks} + own")
    ).applyInArrow(lambda left, right: near_pairs(left, right, k), "query_id long, vec_id long, least float, most float")
    best = Window.partitionBy("query_id").orderBy(F.desc("least")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = found.withColumn("floor", F.nth_value("least", k).over(best)).where("floor is null or most >= floor").select("query_id", "vec_id").distinct()
    score = F.aggregate(F.zip_with("query", "vector", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda total, x: total + x)
    scored = near.join(rows, "vec_id").join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id").select(
        "query_id", "vec_id", score.alias("score")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
