"""Pack tokenised documents into training sequences of a fixed length by best-fit decreasing.

Documents become token ids with an end mark, and only those longer than a sequence are cut.
Pieces are dealt evenly over shards by a hash of their key.  Each shard places its pieces from long
to short, each into the open sequence with the least room that still takes it, which a segment tree
over the possible amounts of room finds in logarithmic time.  A shard leaves at most a few sequences
part-filled out of the tens of thousands it makes.

A null text counts as an empty one and gives a piece that holds the end mark alone.  Ties in length
are placed by key.  Keys should be unique: equal keys give pieces that cannot be told apart.
Columns other than the key and the text are ignored.  No rows give no sequences.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.chunks import byte_letters, few_rows
from martwright.llm.frames import stored
from martwright.sources.tables import read_table

LENGTH = 4096
END_ID = 1
SHARD_PIECES = 65_536
# Letters that the tokenizer only writes small, then marks that form a token group of their own.  Apostrophes may
# belong to a short form and "<" may begin a special token.
LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
MARKS = string.punctuation.replace("'", "").replace("<", "")
PLAIN = f"^[{LETTERS}]+[{re.escape(MARKS)}]*$"


def split(texts: pa.Array) -> pa.ListArray:
    """The words of each text: the tokenizer drops white space and never joins across it."""
    # It ignores case, except in the names of its special tokens.
    any_case = pc.and_not(pc.string_is_ascii(texts), pc.match_substring(texts, "<|"))
    return pc.ascii_split_whitespace(pc.if_else(any_case, pc.ascii_lower(texts), texts))


def each_once(encode: Callable[[list[str]], list[bytes]], values: pa.Array) -> pa.Array:
    """What ``encode`` gives for each value; equal ones are encoded once."""
    found = values.dictionary_encode()
    return pa.array(encode(found.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(found.indices)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Callable[[pa.Array], pa.Array]:
    """A function that gives the packed token ids of texts.  The tokenizer is read once in each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merge, letters = tokenizer.model.tokenize, {b: c for c, b in byte_letters().items()}
    packed = [k.to_bytes(4, "little") for k in range(tokenizer.get_vocab_size())]

    def merged(parts: list[str]) -> list[bytes]:
        """Letters or marks alone need no more than the merging of their bytes."""
        return [b"".join([packed[t.id] for t in merge(p if p.isascii() else "".join(map(letters.__getitem__, p.encode())))]) for p in parts]

    def whole(words: list[str]) -> list[bytes]:
        return [b"".join(map(packed.__getitem__, e.ids)) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(texts: pa.Array) -> pa.Array:
        split_texts = split(texts)
        found = split_texts.flatten().dictionary_encode()
        words = found.dictionary
        is_plain = pc.match_substring_regex(words, PLAIN)
        plain, other = words.filter(is_plain), words.filter(pc.invert(is_plain))
        stems, marks = pc.utf8_lower(pc.utf8_rtrim(plain, MARKS)), pc.utf8_ltrim(plain, LETTERS)
        ids = pc.replace_with_mask(words.cast(pa.binary()), is_plain, pc.binary_join_element_wise(each_once(merged, stems), each_once(merged, marks), b""))
        ids = pc.replace_with_mask(ids, pc.invert(is_plain), pa.array(whole(other.to_pylist()), pa.binary()))
        return pc.binary_join(pa.ListArray.from_arrays(split_texts.offsets, ids.take(found.indices)), b"")

    return encode


def token_pieces(df: DataFrame, key: str, text: str = "text", tokenizer: str | None = None,
                 length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``length`` tokens: key, ``piece``, ``start``, ``length``, and ``ids`` as packed 32-bit integers."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], np.uint32).tobytes()

    def batches(rows):
        encode = load_tokenizer(path)
        encoded = (pa.record_batch([b.column(0), encode(b.column(1).fill_null(""))], ["key", "ids"]) for b in rows)
        for batch in few_rows(encoded):
            row, piece, ids = [], [], []
            for k, packed in enumerate(batch.column(1).to_pylist()):
                packed += end
                cut = [packed[i:i + 4 * length] for i in range(0, len(packed), 4 * length)]
                row += [k] * len(cut)
                piece += range(len(cut))
                ids += cut
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                pa.array([p * length for p in piece], pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary())], names=["key", "piece", "start", "length", "ids"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        batches, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


class OpenSequences:
    """Open sequences by the room they have left, with a segment tree over the amounts of room."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.some = bytearray(2 * self.leaves)  # 1 where a sequence is open somewhere below the node
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = 1
            node >>= 1

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the open sequence with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.some[node]:
            while node & 1:  # no right neighbour under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.some[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.some[node] = 0
            while node > 1 and not self.some[node ^ 1]:
                node >>= 1
                self.some[node] = 0
        return sequence, room


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; the lengths descend."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, made = OpenSequences(length), 0
    for k, need in enumerate(lengths.tolist()):
        found = tree.tightest(need)
        if found is None:
            found, made = (made, length), made + 1
        sequences[k], offsets[k] = found[0], length - found[1]
        if found[1] > need:
            tree.put(found[0], found[1] - need)
    return sequences, offsets


def pack(pieces: DataFrame, order: list[str], length: int = LENGTH, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` (with a column ``length``) plus the ``sequence_id`` each belongs to and its ``offset`` there.

    ``order`` names the columns that identify a piece.
    """
    shards = -(-pieces.count() // shard_pieces) or 1
    out = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="shard__").sort_values(["length", *order], ascending=[False] + [True] * len(order))
        sequence, offset = best_fit(group["length"].to_numpy(), length)
        return group.assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    return pieces.withColumn("shard__", F.pmod(F.xxhash64(*order), F.lit(shards))).groupBy("shard__").applyInPandas(place, out)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packed(read_table(spark, data_dir, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    """Places of all pieces of ``documents``, with a checksum of their ids."""
    pieces = token_pieces(documents, "doc_id").select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token_pieces"), ["doc_id", "piece"])
