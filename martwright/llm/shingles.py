"""Near-duplicate texts: a Jaccard join of word n-gram sets through token-group matrices.

Each text becomes the set of its distinct word n-grams.  Equal sets are collapsed first.  Texts whose sets
are alike fall into common buckets by bands of minimum hashes; there are as many bands as the threshold
needs for two sets at it to miss each other in all of them at most once in a hundred thousand pairs.  A bucket's texts are then partitioned into groups.
A matrix holds the union of each group's n-grams; its overlap with a text bounds how similar any member can be,
and only groups whose bound reaches the threshold are opened and compared member by member.

In a bucket of many texts, every text is first compared with the bucket's smallest id.  Those that link with it
need no comparison among themselves.  They and the others are dealt into blocks, and each block of the others meets
every block in a task of its own, so no link is lost and no task holds more than two blocks.

A null or empty text has no n-grams and links with nothing.  A text shorter than n words has its whole
word sequence as its one n-gram.  Rows that repeat an id are one text with several sets.  Columns other than
the key and the text are ignored.  N-grams are compared by 32-bit hashes within a pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.components import components
from martwright.llm.frames import meet, stored
from martwright.llm.language_model import WordHashes
from martwright.sources.tables import read_table

ROWS = 4  # minimum hashes in a band
MISSED = 1e-5  # how often two sets at the threshold may miss each other in all bands
BLOCK = 2_000
MATRIX_BYTES = 100_000_000
MAX_BROADCAST_IDS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def band_factors(percent: int) -> np.ndarray:
    """A factor for each minimum hash, with as many bands as sets that are ``percent`` percent alike need to meet."""
    apart = 1 - (percent / 100) ** ROWS
    bands = math.ceil(math.log(MISSED) / math.log(apart)) if apart > 0 else 1
    return np.random.default_rng(11).integers(1, 1 << 62, bands * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; of all words together if there are fewer."""
    if not len(words):
        return words
    runs = len(words) - n + 1 if len(words) >= n else 1
    width = min(n, len(words))
    found = np.full(runs, width, np.uint64)
    for k in range(width):
        found = (found ^ words[k:k + runs]) * MIX
        found ^= found >> np.uint64(29)
    return np.unique(found)


def band_hashes(ngrams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One hash for each band of minimum hashes."""
    least = np.full(len(factors), ~np.uint64(0))
    for at in range(0, len(ngrams), 4096):
        least = np.minimum(least, (ngrams[at:at + 4096, None] * factors).min(axis=0))
    bands = least.reshape(-1, ROWS) >> np.uint64(20)
    total = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        total = (total ^ column) * MIX
        total ^= total >> np.uint64(31)
    return total.astype(np.int64)


def ngram_sets(df: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """Per row: key, ``size`` of its set, a 128-bit ``same`` of the set, its ``bands``, and its ``ngrams`` as sorted 32-bit hashes."""

    factors = band_factors(percent)

    def batches(rows):
        for batch in rows:
            known = WordHashes()
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                sets = [ngram_set(np.fromiter(map(known.__getitem__, (t or "").encode().lower().split()), np.uint64), n)
                        for t in part.column(1).to_pylist()]
                short = [np.unique((s >> np.uint64(32)).astype(np.uint32)).view(np.int32) for s in sets]
                same = [f"{np.bitwise_xor.reduce(s * MIX):016x}{(s * s).sum(dtype=np.uint64):016x}" if len(s) else None for s in sets]
                ends = np.cumsum([0, *map(len, short)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.string()),
                    pa.array([band_hashes(s, factors) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *short])))],
                    names=["id", "size", "same", "bands", "ngrams"])

    return df.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        batches, "id long, size long, same string, bands array<long>, ngrams array<int>")


class TokenGroups:
    """Groups of linked sets over one numbering of their tokens, with a matrix of which group has which token."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        _, numbers, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # The most common tokens come first.  Those of a single set overlap with nothing and need no column.
        place = np.empty(len(count), np.int64)
        place[np.argsort(-count, kind="stable")] = np.arange(len(count))
        self.sets = np.split(place[numbers], np.cumsum([len(s) for s in sets])[:-1])
        self.percent, self.mark = percent, np.zeros(len(count), bool)
        self.common = int(np.count_nonzero(count > 1))
        self.matrix = np.zeros((4, min(self.common, MATRIX_BYTES // len(sets))), bool)
        self.members: list[list[int]] = []

    def similar(self, size: int, other: int) -> bool:
        """Whether the marked set of ``size`` tokens links with set ``other``."""
        shared = int(np.count_nonzero(self.mark[self.sets[other]]))
        return 100 * shared >= self.percent * (size + len(self.sets[other]) - shared)

    def add(self, k: int) -> Iterator[int]:
        """Put set ``k`` in a group; gives one linked member of every group that has any."""
        own = self.sets[k]
        self.mark[own] = True
        columns = own[own < self.matrix.shape[1]]
        # Common tokens for which the matrix has no room may be in any group.
        overlap = np.count_nonzero(self.matrix[:len(self.members), columns], axis=1) + np.count_nonzero(own < self.common) - len(columns)
        home = None
        for g in np.flatnonzero(100 * overlap >= self.percent * len(own)):
            partner = next((m for m in self.members[g] if self.similar(len(own), m)), None)
            if partner is not None:
                home = g if home is None else home
                yield partner
        if home is None:
            home = len(self.members)
            self.members.append([])
            if home == len(self.matrix):
                self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
        self.members[home].append(k)
        self.matrix[home, columns] = True
        self.mark[own] = False


def by_group(work: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to each run of two or more rows with the same ``group``; the rows come sorted by it."""

    def batches(rows):
        held: list[pa.RecordBatch] = []
        for batch in rows:
            group = batch["group"].to_numpy()
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if held and end > start and held[0]["group"][0] != batch["group"][start]:
                    if sum(map(len, held)) > 1:
                        yield work(pa.Table.from_batches(held))
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if sum(map(len, held)) > 1:
            yield work(pa.Table.from_batches(held))

    return batches


def meetings(members: DataFrame, stars: DataFrame) -> DataFrame:
    """The ``group`` of every task that a text takes part in.

    ``members`` has the texts of each bucket, its number of texts ``n`` and its smallest id ``lead``; ``stars`` has
    the texts that link with a lead.
    """
    small = members.filter(F.col("n") <= BLOCK).select(F.xxhash64("bucket").alias("group"), "id")
    large = members.filter(F.col("n") > BLOCK).join(stars.withColumn("linked", F.lit(True)), ["id", "lead"], "left")
    # A bucket whose texts all link with its smallest id has nothing left to compare.
    others = large.filter("linked is null").groupBy("bucket").agg(F.count("*").alias("others"))
    free, tied = F.ceil(F.col("others") / BLOCK), F.ceil((F.col("n") - F.col("others")) / BLOCK)
    draw, block, other = F.xxhash64("id"), F.col("block"), F.col("other")
    dealt = large.join(others, "bucket").select(
        "bucket", "id", F.when(F.col("linked"), free + F.pmod(draw, tied)).otherwise(F.pmod(draw, free)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.when(F.col("linked"), free).otherwise(free + tied) - 1)).alias("other"))
    # The smallest id is in a block of its own kind, so every block has another to meet.
    return small.unionByName(dealt.filter(block != other).select(
        F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)).alias("group"), "id"))


def sets_of(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The n-grams of the texts in ``ids``; where these are few enough to tell every task, no other n-grams are shuffled later."""
    ids = ids.distinct()
    few = ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS
    return sets.select("id", "ngrams").join(F.broadcast(ids) if few else ids, "id", "left_semi")


def near_duplicates(df: DataFrame, key: str, text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``df``: its key, ``n_shingles``, and ``component_id``, the smallest key it reaches over links.

    Two texts link when their sets of ``n``-word runs have a Jaccard similarity of at least ``percent`` percent.
    The key is a long.
    """
    sets = stored(ngram_sets(df, key, text, n, percent), "ngram_sets")
    alike = sets.filter("size > 0").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    entries = sets.join(alike, ["id", "same"], "left_semi").select("id", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("lead"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    # Copies tend to share many buckets; of buckets with the same texts one is enough.
    buckets = buckets.filter("n > 1").groupBy("n", "lead", "ids").agg(F.min("bucket").alias("bucket"))
    members = stored(entries.join(buckets, "bucket").select("bucket", "id", "lead", "n"), "buckets")
    large = members.filter(F.col("n") > BLOCK)

    shared = F.size(F.array_intersect("ngrams", "lead_ngrams"))
    near = 100 * shared >= percent * (F.size("ngrams") + F.size("lead_ngrams") - shared)
    stars = members.select("id", "lead").limit(0)
    if not large.isEmpty():
        tokens, pairs = sets_of(sets, large.select("id")), large.select("id", "lead").distinct()
        stars = stored(pairs.join(tokens, "id").join(tokens.select(F.col("id").alias("lead"), F.col("ngrams").alias("lead_ngrams")), "lead")
                       .filter(near).select("id", "lead").distinct(), "stars")

    def link(rows: pa.Table) -> pa.RecordBatch:
        ids, column = rows["id"].to_numpy(), rows["ngrams"].combine_chunks()
        groups = TokenGroups(np.split(column.flatten().to_numpy(), np.cumsum(np.diff(column.offsets.to_numpy()))[:-1]), percent)
        found = [(ids[k], ids[other]) for k in range(len(ids)) for other in groups.add(k)]
        return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    tasks = stored(meetings(members, stars), "meetings")
    tasks = tasks.join(sets_of(sets, tasks.select("id")), "id").select("group", "id", "ngrams")
    links = tasks.repartition("group").sortWithinPartitions("group").mapInArrow(by_group(link), "a long, b long")
    reached = components(links.unionByName(stars.select(F.col("id").alias("a"), F.col("lead").alias("b"))))
    classes = stored(alike.join(reached, alike["id"] == reached["node"], "left").select(
        "same", "copies", F.coalesce("component", "id").alias("component_id")), "classes")
    rows = sets.select("id", "size", "same")
    found = meet(rows.filter("size > 0"), classes, "same", "copies").select("id", "size", "component_id")
    return found.unionByName(rows.filter("size = 0").select("id", "size", F.col("id").alias("component_id"))).select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), "component_id")


def one_of_each(df: DataFrame, key: str, text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df`` without those that a row with a smaller key makes redundant."""
    found = near_duplicates(df, key, text, n, percent)
    return df.join(found.filter(F.col(key) != F.col("component_id")).select(key), key, "left_anti").select(*df.columns)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of others, by four-word runs with at least 85 percent in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", n=4, percent=85)
