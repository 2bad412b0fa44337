"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated by sign flips and fast Hadamard transforms.  The nearest signed axes after a few such
rotations name a bucket, and next-nearest axes name a few more that the vector also enters.  More rows get more rotations, so that
buckets stay small and work grows with the rows, not with their square.  Every
pair that shares a bucket in any of several tables is verified by its cosine in double precision.

Equal vectors are collapsed first and counted with their number of copies.  Buckets too large for one
task are cut into blocks, and every two blocks meet in a task of their own, so no bucket is capped.  A task
gives counts and a few connecting links, never all pairs.

Vectors that are null or zero, or hold a null or non-finite component, link with nothing, nor do vectors
with a null label.  Vectors of different lengths are never compared.  Ids should be unique; rows that
repeat an id count as copies.  Columns other than those named are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from martwright.llm.chunks import whole_groups
from martwright.llm.components import components
from martwright.llm.frames import stored
from martwright.sources.tables import read_table

COSINE = 0.93
TABLES = 10
PROBES = 3
BLOCK = 2_048
SMALL = 64  # groups up to this size are compared many at a time


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows


def bucket_codes(vectors: np.ndarray, rotations: int, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """For each vector its ``probes`` buckets in every table, as integers.

    A bucket stands for the nearest axes after several rotations.  Each further bucket takes the second-nearest axis of one rotation,
    starting with that where it is hardly farther than the nearest.
    """
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng(7).choice([-1.0, 1.0], (rotations, tables, 3, width))  # the same in every task
    codes = np.empty((n, tables, probes), np.int32)
    for t in range(tables):
        axes, loss = np.empty((n, rotations, 2), np.int64), np.empty((n, rotations))
        for r in range(rotations):
            turned = padded
            for flip in signs[r, t]:
                turned = hadamard(turned * flip) / np.sqrt(width)
            nearest = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            nearest = np.take_along_axis(nearest, np.argsort(-np.abs(np.take_along_axis(turned, nearest, 1)), axis=1, kind="stable"), 1)
            reach = np.take_along_axis(turned, nearest, 1)
            axes[:, r], loss[:, r] = 2 * nearest + (reach < 0), np.abs(reach[:, 0]) - np.abs(reach[:, 1])
        vary = np.argsort(loss, axis=1, kind="stable")
        for probe in range(probes):
            chosen = axes[:, :, 0].copy()
            if probe:
                own = vary[:, probe - 1]
                chosen[np.arange(n), own] = axes[np.arange(n), own, 1]
            code = np.full(n, t, np.int64)
            for axis in chosen.T:
                code = (code * 1_000_003 + axis) % ((1 << 31) - 1)
            codes[:, t, probe] = code
    return codes.reshape(n, -1)


def rotations_for(rows: int, size: int) -> int:
    """So many rotations that evenly spread vectors would leave at most some tens in a bucket, and two at least."""
    return max(PROBES - 1, math.ceil(math.log(max(1, rows / SMALL)) / math.log(2 * max(2, size))))


def linked_pairs(vectors: np.ndarray, groups: np.ndarray, side: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one group with enough cosine; the rows come sorted by group.

    ``side`` tells the two blocks of a cut bucket apart; pairs within one block are found elsewhere.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        part = slice(start, start + size)
        close = np.triu(vectors[part] @ vectors[part].T >= cosine, 1)
        if side[part].any():
            close &= side[part, None] != side[None, part]
        found.append(tuple(at + start for at in np.nonzero(close)))
    # Small groups are compared together: each row with the first, second, ... one after it.
    left = np.repeat(np.where(sizes > SMALL, starts + 1, starts + sizes), sizes)
    cut = np.repeat(np.maximum.reduceat(side, starts) > 0, sizes)
    rows = np.arange(len(groups))
    for step in range(1, SMALL):
        rows = rows[rows + step < left[rows]]
        if not len(rows):
            break
        a = rows[~cut[rows] | (side[rows] != side[rows + step])]
        a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= cosine]
        found.append((a, a + step))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def first_meeting(codes: np.ndarray, a: np.ndarray, b: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """For each pair met in ``bucket`` whether no smaller bucket holds it too."""
    new = np.ones(len(a), bool)
    for column in codes.T:
        new &= (column[a] >= bucket[a]) | ~(column[a][:, None] == codes[b]).any(axis=1)
    return new


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _links(cosine: float):
    """A function for mapInArrow over rows sorted by group; gives id, found neighbours, and a node it hangs on."""

    def batches(rows):
        for table in whole_groups(rows):
            ids, copies, groups, bucket, side = (table[c].to_numpy() for c in ("id", "copies", "group", "bucket", "side"))
            sizes = table["size"].to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                part = table.take(pa.array(own))
                vectors = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(own), -1).astype(np.float64)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                codes = part["codes"].combine_chunks().flatten().to_numpy().reshape(len(own), -1)
                a, b = linked_pairs(vectors, groups[own], side[own], cosine)
                new = first_meeting(codes, a, b, bucket[own])
                count = np.bincount(a[new], copies[own][b[new]], len(own)) + np.bincount(b[new], copies[own][a[new]], len(own))
                root = roots(len(own), a, b)
                some = (count > 0) | (root != np.arange(len(own)))
                yield pa.RecordBatch.from_pydict({"id": ids[own][some], "links": count[some].astype(np.int64), "root": ids[own][root][some]})

    return batches


def near_duplicates(df: DataFrame, key: str, vector: str, label: str, cosine: float = COSINE, rotations: int | None = None) -> DataFrame:
    """Per row of ``df``: its key, ``n_links`` (other vectors linked with it) and ``component_id`` (smallest key it reaches)."""
    kind = "float" if df.schema[vector].dataType.elementType == FloatType() else "double"
    usable = F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).alias("id"), F.col(vector).cast(f"array<{kind}>").alias("vector"), F.col(label).cast("string").alias("label"))
    rows = rows.withColumn("same", F.when(F.coalesce(usable, F.lit(False)), F.struct(
        F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.lit(1), "label", "vector").alias("y"))))
    distinct = rows.filter("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))

    n_rows = df.count()

    def hashed(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("vector"))
            sizes = np.diff(column.offsets.to_numpy())
            codes = [None] * len(batch)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                found = bucket_codes(column.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size).astype(np.float64), rotations or rotations_for(n_rows, size))
                for k, own in zip(at, found, strict=True):
                    codes[k] = own
            yield batch.append_column("codes", pa.array(codes, pa.list_(pa.int32())))

    distinct = stored(distinct.select("id", "copies", "label", "vector").mapInArrow(
        hashed, f"id long, copies long, label string, vector array<{kind}>, codes array<int>"), "hashed_vectors")
    entries = distinct.withColumn("bucket", F.explode(F.array_distinct("codes")))
    place = ["label", F.size("vector").alias("size"), "bucket"]
    blocks = entries.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    entries = entries.withColumn("size", F.size("vector")).join(blocks, ["label", "size", "bucket"])
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("label", "size", "bucket", F.least(own, other), F.greatest(own, other)).alias("group"),
        "bucket", "id", "copies", "size", "vector", "codes", ((own > other)).cast("int").alias("side"))
    found = stored(entries.repartition("group").sortWithinPartitions("group").mapInArrow(
        _links(cosine), "id long, links long, root long"), "vector_links")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    totals = rows.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies")).filter("same is not null")
    results = totals.join(linked, "id", "left").join(reached, "id", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.select("id", "same").join(results, "same", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near-duplicates of others under the same label, and which one of each group to keep."""
    found = near_duplicates(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
