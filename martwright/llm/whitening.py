"""Whiten embeddings by the principal components of their covariance, worked out beyond double precision.

Components become whole numbers on a grid, so sums over any number of rows are exact and come out alike on every
run.  Tasks multiply their own vectors; Spark adds up the products, of which there are as many as the
square of the dimension, however many rows there are.  From them follows the exact covariance, the same as if every vector had been
centred first.

Its eigenvectors start in single precision and are corrected by Ogita-Aishima iterations, which consist of matrix
products in extended precision and double the number of right digits each time.  Eigenvalues too close to be told apart
at that stage are separated by a small eigenproblem of their own, shifted to the middle of the cluster.

The covariance is that of the distinct vectors; all rows are whitened by it.  Rows whose vector is null, or holds nulls or
values that are not finite, are dropped, and so are rows whose length is not the most common one (of equally common ones, the
longest).  Repeated rows give repeated results.  Directions without any variance cannot be whitened and are left out, so
a table of equal vectors, like an empty one, gives no rows.  Columns other than the key and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import stored
from martwright.sources.tables import read_table

STEPS = 64  # grid points for each unit of a component
ORIGIN = 1_000_000
COMPONENTS = 16


def on_grid(vector: str) -> Column:
    """The components of ``vector`` as whole numbers; null unless all of them are finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(ORIGIN).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column with rows of one length as the rows of a matrix, measured from the origin of the grid."""
    return column.flatten().to_numpy().reshape(len(column), -1) - ORIGIN


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` without rounding: by floating-point products while those are exact, else by Python's own integers."""
    top = int(np.abs(rows).max(initial=0))
    if top * top * len(rows) < 1 << 53:
        return (rows.T.astype(np.float64) @ rows).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The matrices ``products`` gives for the vectors of each task, added up by Spark."""

    def batches(rows):
        total = None
        for batch in rows:
            if len(batch):
                found = products(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            values = total.ravel().tolist()
            yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "value": pa.array(
                values, pa.float64()) if kind == "double" else pa.array(map(Decimal, values), pa.decimal128(38, 0))})

    entries = vectors.mapInArrow(batches, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = max((e.i for e in entries), default=-1) + 1
    total = np.zeros((size, size), object)
    for e in entries:
        total[e.i, e.j] = e.value if kind == "double" else int(e.value)
    return total


def covariance(distinct: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their sums from the origin of the grid, and their covariance in extended precision."""
    total = summed(distinct, lambda rows: exact_products(np.c_[np.ones(len(rows), np.int64), rows]), "decimal(38,0)")
    if not len(total):
        return 0, np.zeros(0, object), np.zeros((0, 0), np.longdouble)
    n, sums = total[0, 0], total[0, 1:]
    centred = n * total[1:, 1:] - np.outer(sums, sums)
    exact = [Fraction(v, n * n) for v in centred.ravel().tolist()]
    high = [float(v) for v in exact]
    low = [float(v - Fraction(h)) for v, h in zip(exact, high, strict=True)]
    return n, sums, (np.array(high, np.longdouble) + np.array(low, np.longdouble)).reshape(centred.shape)


def corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.longdouble]:
    """One Ogita-Aishima iteration for approximate eigenvectors ``x`` of ``a``: better ones, eigenvalues, and how far these may be off."""
    short = np.eye(len(a), dtype=np.longdouble) - x.T @ x
    turned = x.T @ (a @ x)
    short, turned = (short + short.T) / 2, (turned + turned.T) / 2  # else small gaps turn rounding into skewed axes
    values = np.diag(turned) / (1 - np.diag(short))
    off = 2 * (np.linalg.norm((turned - np.diag(values)).astype(np.float64)) + np.linalg.norm(a.astype(np.float64)) * np.linalg.norm(short.astype(np.float64)))
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > off
    change = np.where(apart, (turned + values[None, :] * short) / np.where(apart, gap, 1), short / 2)
    return x + x @ change, values, np.longdouble(off)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a`` from large to small, and its unit eigenvectors as columns.

    Corrections go on until they no longer halve the error, which rounding then makes up.
    """
    scale = np.abs(a).max(initial=0) or np.longdouble(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    while True:
        better, values, off = corrected(a, x)
        if off >= before / 2:
            break
        before, order = off, np.argsort(-values)
        x, values = better[:, order], values[order]
        ends = np.flatnonzero(np.r_[values[:-1] - values[1:] > off, True][:len(values)]) + 1
        for start, end in zip([0, *ends], ends):
            if end - start > 1:
                # Measured from the middle of the cluster, its differences are large enough for a solver in double precision.
                own, middle = x[:, start:end], values[start:end].mean()
                inner = own.T @ (a @ own) - middle * (own.T @ own)
                width = np.abs(inner).max() or np.longdouble(1)
                x[:, start:end] = own @ np.linalg.eigh(-(inner / width).astype(np.float64))[1].astype(np.longdouble)
    x = x + x @ (np.eye(len(a), dtype=np.longdouble) - x.T @ x) / 2
    values = np.diag(x.T @ (a @ x))
    order = np.argsort(-values)
    return values[order] * scale, x[:, order]


def whiten(df: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Per row and component: key, ``component`` from 1, ``n`` distinct vectors, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the squared distance, on the grid and times ``n`` squared, from the mean.  ``explained`` is the component's share of
    the variance.  ``identity_error`` tells how far the covariance of all whitened distinct vectors is from the identity, at most.
    """
    rows = stored(df.select(F.col(key).alias("key"), on_grid(vector).alias("x")).filter("x is not null"), "grid_vectors")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("x") == (usual["size"] if usual else 0))
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    n, sums, spread = covariance(distinct)
    values, axes = eigenvectors(spread)
    total = np.trace(spread)
    found = min(components, int(np.count_nonzero(values > total * len(values) * np.finfo(np.float64).eps)))
    turn = (axes[:, :found] / np.sqrt(values[:found])).astype(np.float64)
    explained = (values[:found] / total).astype(np.float64) if found else np.zeros(0)

    def from_mean(own: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, as exact integers."""
        return own * n - sums.astype(np.int64) if fits(own) else own.astype(object) * n - sums

    def fits(own: np.ndarray) -> bool:
        reach = n * int(np.abs(own).max(initial=0)) + max(map(abs, sums), default=0)
        return reach * reach * max(1, len(sums)) < 1 << 63

    def whitened(own: np.ndarray) -> np.ndarray:
        return (from_mean(own) / n).astype(np.float64) @ turn

    unit = summed(distinct, lambda own: whitened(own).T @ whitened(own), "double").astype(np.float64) / max(1, n)
    identity_error = float(np.abs(unit - np.eye(len(unit))).max(initial=0))

    def batches(batches_in):
        for batch in batches_in:
            own = matrix(batch.column(1)) if len(batch) else np.zeros((0, len(sums)), np.int64)
            deviation = (from_mean(own) ** 2).sum(axis=1).tolist()
            size = len(batch) * found
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), found))), pa.array(np.tile(np.arange(1, found + 1), len(batch)), pa.int32()),
                pa.array(np.full(size, n), pa.int64()), pa.array([Decimal(d) for d in deviation for _ in range(found)], pa.decimal128(38, 0)),
                pa.array(whitened(own).ravel()), pa.array(np.tile(explained, len(batch))), pa.array(np.full(size, identity_error))],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = df.schema[key].dataType.simpleString()
    return rows.mapInArrow(batches, f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
                                    "identity_error double").withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding; a deviation too large for a long is null."""
    found = whiten(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
