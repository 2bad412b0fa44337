"""Align the tokens that two tokenizers make of the same texts, and count over the corpus which ids stand for each other.

Tokenizer A is byte-level, B a SentencePiece model; both read a text with one space before it.  Wherever a token of A and
one of B end at the same byte, a group ends.  All tokens of A in a group are linked with all of B there.

Most groups hold one token of each side with the same bytes.  An array made once from the two vocabularies gives
for every id of A the id of B with its bytes, so such a pair is known by its A id alone: tasks count these pairs in a vector as long
as the vocabulary.  Only pairs from other groups are shuffled.  There are few different ones, so their counts are usually sent to all tasks.

Texts are cut before spaces that follow something else, where neither tokenizer has a token reaching across, and each stretch
between two cuts is aligned once.

A null or empty text has no tokens.  Neither has one that a tokenizer changes, so that its tokens no longer spell the text.
Every row is a document of its own, whatever its key.  Columns other than the key and the text are ignored.
No rows give no rows.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.chunks import ChunkIds, byte_letters, few_rows
from martwright.llm.frames import meet, stored
from martwright.llm.pieces import SPACE, load_model
from martwright.sources.tables import read_table

STRETCH = re.compile(r"(?<!\s) ")
MORE, LAST_OF_A, LAST_OF_B = range(3)  # what follows a token: another of its side, the B side, the next group
SEPARATORS = ",|;"
CHANGED = -1  # stands for a stretch that a tokenizer changes


class Aligner:
    """Both tokenizers, the bytes of their tokens, and a memory of aligned stretches."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.a, self.model = Tokenizer.from_file(path_a), load_model(path_b)
        self.a.encode_special_tokens = True
        self.b = self.model.encoder
        letters = byte_letters()
        with open(path_a, encoding="utf-8") as file:
            added = {t["id"]: t["content"] for t in json.load(file)["added_tokens"]}
        pieces_a = [self.a.id_to_token(k) for k in range(self.a.get_vocab_size())]
        self.bytes_a = [added[k].encode() if k in added else bytes(map(letters.__getitem__, t)) for k, t in enumerate(pieces_a)]
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.b.is_byte(k) else t.replace(SPACE, " ").encode()
                        for k, t in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, known), np.int64) for known in (self.bytes_a, self.bytes_b))
        ids_b = {spelled: k for k, spelled in reversed([*enumerate(self.bytes_b)])}
        self.same = np.array([ids_b.get(spelled, -1) for spelled in self.bytes_a], np.int64)
        self.names = [f"{k}{s}" for k in range(max(len(self.bytes_a), len(self.bytes_b))) for s in SEPARATORS]
        self.memory = ChunkIds(self.align)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides for a text that starts with a space; None if either does not spell it."""
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text.replace(" ", SPACE))
        whole = text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def align(self, stretches: list[str]) -> list[bytes]:
        """For each stretch its tokens group by group, those of A first, as ``3 * id`` plus what follows the token."""
        joint = [s for s in stretches if not s[-1].isspace() and SPACE not in s]  # the others could run into the next one
        found = self.tokens("".join(joint))
        known = dict(zip(joint, self.grouped(*found, joint), strict=True)) if found else {}
        return [known.get(s) or self.align_alone(s) for s in stretches]

    def align_alone(self, stretch: str) -> bytes:
        found = self.tokens(stretch)
        return self.grouped(*found, [stretch])[0] if found else np.array([CHANGED], np.int32).tobytes()

    def grouped(self, a: np.ndarray, b: np.ndarray, stretches: list[str]) -> list[bytes]:
        """The codes of each stretch, given the ids of all of them together."""
        ends = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        borders = np.intersect1d(*ends)
        place = np.r_[2 * np.searchsorted(borders, ends[0]), 2 * np.searchsorted(borders, ends[1]) + 1]
        order = np.argsort(place, kind="stable")
        place, codes = place[order], 3 * np.r_[a, b][order]
        last = np.r_[place[1:] != place[:-1], True][:len(place)]
        codes[last] += 1 + place[last] % 2
        groups = np.searchsorted(borders, np.cumsum([len(s.encode()) for s in stretches]))
        cuts = [0, *np.searchsorted(place, 2 * groups + 1, "right").tolist()]
        packed = codes.astype(np.int32).tobytes()
        return [packed[4 * x:4 * y] for x, y in pairwise(cuts)]

    @staticmethod
    def split(text: str) -> list[str]:
        return [" " + s for s in STRETCH.split(text)[1:]] if text else []

    def documents(self, texts: list[str | None]) -> list[np.ndarray]:
        """The codes of each text; none for a text that a tokenizer changes."""
        found = [np.frombuffer(p, np.int32) for p in self.memory.texts([t and " " + t for t in texts], self.split)]
        return [codes[:0] if (codes == CHANGED).any() else codes for codes in found]


@lru_cache(maxsize=1)
def load_aligner(path_a: str, path_b: str) -> Aligner:
    """The tokenizers, read once in each Python process."""
    return Aligner(path_a, path_b)


def links(codes: list[np.ndarray], same: np.ndarray) -> dict[str, np.ndarray]:
    """Sizes of every document, and its distinct linked pairs with how often each occurs.

    ``same_a`` are ids of A linked with the id of B that has their bytes; ``pair`` holds all other pairs, as A id times 2^32 plus B id.
    """
    sizes = np.array([len(c) for c in codes], np.int64)
    document, tokens = np.repeat(np.arange(len(codes)), sizes), np.concatenate([np.empty(0, np.int32), *codes]).astype(np.int64)
    ids, after = tokens // 3, tokens % 3
    group = np.cumsum(after == LAST_OF_B) - (after == LAST_OF_B)
    in_b = np.cumsum(after == LAST_OF_A) - (after == LAST_OF_A) > group
    n_groups = int(group[-1]) + 1 if len(group) else 0
    of_a, of_b = np.bincount(group[~in_b], minlength=n_groups), np.bincount(group[in_b], minlength=n_groups)
    a, a_group, b = ids[~in_b], group[~in_b], ids[in_b]
    times = of_b[a_group]
    first = (np.cumsum(of_b) - of_b)[a_group]
    partner = b[np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)]
    a, where = np.repeat(a, times), np.repeat(document[~in_b], times)
    alike = same[a] == partner
    out = {"n_a": np.bincount(document[~in_b], minlength=len(codes)), "n_b": np.bincount(document[in_b], minlength=len(codes)),
           "n_groups": np.bincount(document[after == LAST_OF_B], minlength=len(codes)), "n_links": np.bincount(where, minlength=len(codes))}
    for name, chosen, value in (("same_a", alike, a), ("pair", ~alike, a << 32 | partner)):
        order = np.lexsort((value[chosen], where[chosen]))
        value, own = value[chosen][order], where[chosen][order]
        begin = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (own[1:] != own[:-1])][:len(value)])
        out[name], out[f"{name}_times"] = value[begin], np.diff(np.r_[begin, len(value)])
        out[f"{name}_ends"] = np.cumsum(np.r_[0, np.bincount(own[begin], minlength=len(codes))])
    return out


def align(df: DataFrame, key: str, text: str = "text", path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Per row of ``df``: key, token counts, ``groups`` as in ``a1,a2|b1;a3|b2,b3``, and its distinct pairs with their numbers of links."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    path_a, path_b = path_a or os.path.join(folder, "byte_bpe_50k.json"), path_b or os.path.join(folder, "piece_bpe_32k.model")
    sizes, lists = ["n_a", "n_b", "n_groups", "n_links"], ["same_a", "same_a_times", "pair", "pair_times"]

    def batches(rows):
        aligner = load_aligner(path_a, path_b)
        for batch in few_rows(rows):
            codes = aligner.documents(batch.column(1).to_pylist())
            found = links(codes, aligner.same)
            groups = ["".join(map(aligner.names.__getitem__, c.tolist()))[:-1] for c in codes]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[name], pa.int64()) for name in sizes), pa.array(groups, pa.string()), *(
                pa.ListArray.from_arrays(pa.array(found[name.replace("_times", "") + "_ends"], pa.int32()), pa.array(found[name], pa.int64()))
                for name in lists)], names=["key", *sizes, "groups", *lists])

    kind = df.schema[key].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"{name} long" for name in sizes), "groups string", *(f"{name} array<long>" for name in lists)])
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(batches, schema).withColumnRenamed("key", key)


def same_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each id of A is linked with the id of B that has its bytes; tasks count in one vector."""

    def batches(rows):
        total = np.zeros(0, np.int64)
        for batch in rows:
            found = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["a", "documents"])

    return aligned.select("same_a").mapInArrow(batches, "a long, documents long").groupBy("a").agg(F.sum("documents").alias("documents"))


def with_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` (a stored table) without its lists, but with ``n_best`` and ``count_sum``.

    The count of a pair is the number of documents that hold it.  ``count_sum`` adds it up over a document's links; ``n_best`` is how
    many of them are the most common for their A id.
    """
    spark = aligned.sparkSession
    pairs = stored(aligned.select(F.explode("pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "linked_pairs")
    from_pairs = pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    # One row for each id of the vocabulary at most.
    known = same_counts(aligned).join(from_pairs, "a", "full").select("a", F.coalesce("documents", F.lit(0)), F.coalesce("most", F.lit(0))).collect()
    counts = np.zeros((2, max((r[0] for r in known), default=-1) + 1), np.int64)
    for a, documents, most in known:
        counts[:, a] = documents, max(documents, most)
    best = spark.createDataFrame(list(enumerate(counts[1].tolist())), "a long, best long")
    pairs = pairs.withColumn("a", F.shiftright("pair", 32)).join(F.broadcast(best), "a").select("pair", "documents", (F.col("documents") == F.col("best")).alias("top"))

    def batches(rows):
        for batch in rows:
            ids, times = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            own = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            documents, most = counts[:, ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.bincount(own, w, len(batch)).astype(np.int64)) for w in (
                times * (documents == most), times * documents))], names=["row", "n_best", "count_sum"])

    same = aligned.select("row", "same_a", "same_a_times").mapInArrow(batches, "row long, n_best long, count_sum long")
    others = aligned.select("row", F.explode(F.arrays_zip("pair", "pair_times")).alias("p")).select("row", "p.pair", F.col("p.pair_times").alias("times"))
    others = meet(others, pairs, "pair", "documents").select("row", F.when(F.col("top"), F.col("times")).otherwise(0).alias("n_best"),
                                                             (F.col("times") * F.col("documents")).alias("count_sum"))
    sums = same.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("same_a", "same_a_times", "pair", "pair_times").join(sums, "row").drop("row")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document line up in two tokenizers, and how common its links are."""
    found = align(read_table(spark, data_dir, "documents"), "doc_id").withColumn("row", F.monotonically_increasing_id())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_counts(stored(found.withColumn("groups_sha256", digest).drop("groups"), "aligned_documents"))
