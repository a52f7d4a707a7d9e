"""Whitening of embeddings: uncorrelated components of variance one, largest variance first.

Coordinates are put on a grid of whole numbers, so that copies of a vector compare equal
and count once, and so that counts and sums are exact.  Spark gathers the covariance of the
distinct vectors; what reaches the driver is one matrix of the vectors' width, however many
rows there are.  Its components come from spectral divide and conquer: the polar factor of
the shifted matrix (by QDWH iteration) tells the directions above the shift from those
below, and each of the two subspaces is split again until single components remain.

Vectors that are null, that hold nulls, NaN, infinities or entries of 2**31 or more in size,
or that have another length than most take no part.  Directions without variance are left
out, so a table of equal vectors, or an empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.store import stored
from sitelens.sources.tables import read_table

COMPONENTS = 16
#: Steps of the grid to one unit, and the whole number that stands for zero.
STEPS, ZERO = 64, 1_000_000
_EPS = np.finfo(float).eps


class Centre(NamedTuple):
    """The mean of the distinct vectors as exact whole numbers: whole + rest / count in each dimension."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def distance(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.count


class Whitening(NamedTuple):
    """Component k of a vector is its distance from the centre times column k of `directions`."""

    centre: Centre
    directions: np.ndarray
    explained: np.ndarray


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by the QR form of the weighted Halley iteration."""
    x, low, eye = a / np.linalg.norm(a), _EPS, np.eye(len(a))
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[: len(a)] @ basis[len(a) :].T
        new = (new + new.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 10 * _EPS and moved < 1e-6:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the upper part of the spectrum, and their number."""
    middle, eye = np.diag(a), np.eye(len(a))
    reach = np.linalg.norm(a - middle.mean() * eye) / np.sqrt(len(a))
    shifts = [np.median(middle), *(middle.mean() + reach * s for s in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37, 0.53, -0.53, 0.71, -0.71))]
    start = np.random.default_rng(len(a)).standard_normal(a.shape)
    for shift in shifts:
        above = (polar_factor(a - shift * eye) + eye) / 2
        k = round(np.trace(above))
        if 0 < k < len(a) and np.linalg.norm(above @ above - above) < 1e-10 * len(a):
            upper = np.linalg.qr(above @ start[:, :k])[0]
            return np.linalg.qr(above @ upper, mode="complete")[0], k
    raise ArithmeticError("no shift separates the spectrum")


def components(a: np.ndarray, wanted: int, small: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    small = _EPS * np.linalg.norm(a) if small is None else small
    if np.linalg.norm(a - np.diag(np.diag(a))) <= small:
        order = np.argsort(-np.diag(a), kind="stable")[:wanted]
        return np.diag(a)[order], np.eye(len(a))[:, order]
    basis, k = _split(a)
    values, vectors = [], []
    for part in (basis[:, :k], basis[:, k:]):
        if wanted > sum(map(len, values)):
            inner = part.T @ a @ part
            value, vector = components((inner + inner.T) / 2, wanted - sum(map(len, values)), small)
            values.append(value)
            vectors.append(part @ vector)
    return np.concatenate(values), np.hstack(vectors)


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the vectors that take part; x is an array of whole numbers."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "forall(vector, c -> c is not null and abs(c) < 2147483648D) and size(vector) > 0"
    )
    width = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    grid = F.transform("vector", lambda c: F.floor(c * STEPS) + ZERO)
    return rows.where(F.size("vector") == (width or 0)).select("vec_id", grid.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of products(x) over all batches of `rows`; each task sends one matrix, and they are added row by row."""

    def each_task(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            if part.num_rows:
                more = products(_matrix(part.column("x")))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([x.tobytes() for x in total])], ["line", "sums"])

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in table["sums"])
        return pa.table({"line": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([total.tobytes()])})

    schema = "line int, sums binary"
    lines = rows.select("x").mapInArrow(each_task, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.stack([np.frombuffer(row.sums) for row in sorted(lines)])


def centre_of(distinct: DataFrame) -> Centre | None:
    """The exact mean of the rows of `distinct` (x), or None if there are none."""

    def totals(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                sums = _matrix(part.column("x")).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(sums)), pa.int32()), pa.array([part.num_rows] * len(sums)), pa.array(sums)], ["dimension", "n", "total"]
                )

    sums = distinct.mapInArrow(totals, "dimension int, n long, total long").groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(28,0)")).alias("total")
    ).orderBy("dimension").collect()
    if not sums:
        return None
    whole, rest = zip(*(divmod(int(row.total), row.n) for row in sums))
    return Centre(sums[0].n, np.array(whole), np.array(rest))


def fit(distinct: DataFrame, wanted: int = COMPONENTS) -> Whitening | None:
    """Learn up to `wanted` components from the rows of `distinct` (x); None if nothing varies."""
    centre = centre_of(distinct)
    if centre is None:
        return None

    def products(x: np.ndarray) -> np.ndarray:
        far = centre.distance(x)
        return far.T @ far

    covariance = _summed(distinct, products) / centre.count
    values, vectors = components(covariance, min(wanted, len(covariance)))
    kept = values > len(covariance) * _EPS * np.trace(covariance)
    if not kept.any():
        return None
    return Whitening(centre, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows of `distinct` is from the identity, in its worst entry."""

    def products(x: np.ndarray) -> np.ndarray:
        white = model.centre.distance(x) @ model.directions
        return white.T @ white

    return float(np.abs(_summed(distinct, products) / model.centre.count - np.eye(len(model.explained))).max())


def _deviations(x: np.ndarray, centre: Centre) -> list[int | None]:
    """Exact squared distances from the centre, times the squared count; None beyond 64 bits."""
    far = x - centre.whole
    reach = (int(np.abs(far).max(initial=0)) + 1) * centre.count
    if x.shape[1] * reach**2 >= 2**63:
        far = far.astype(object)
    squares = ((far * centre.count - centre.rest) ** 2).sum(axis=1)
    return [int(s) if s < 2**63 else None for s in squares]


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) per row of `rows` (vec_id, x); whitened is an array of components."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                x = _matrix(part.column("x"))
                white = pa.array(list(model.centre.distance(x) @ model.directions), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(_deviations(x, model.centre), pa.int64()), white], ["vec_id", "deviation", "whitened"]
                )

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, with the share of variance that each explains."""
    rows = on_grid(read_table(spark, data_dir, "embeddings"))
    distinct = stored(rows.select("x").distinct())
    model = fit(distinct)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    shares = F.array(*map(F.lit, model.explained.tolist()))
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.centre.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(distinct, model)).alias("identity_error"),
    )
