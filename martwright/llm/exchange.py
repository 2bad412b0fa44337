"""Questions that many blocks of text ask a table too large for any one of them.

Texts are dealt into blocks of some megabytes.  Each block boils its texts down to sorted 64-bit keys and
sends them, packed, to the shards that own them.  A shard sees what every block sent for a key,
and answers each block in the order it was asked.  The answers meet the texts again in one cogroup,
which reuses the exchange that dealt the texts, so texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 7_500_000  # a task holds some thirty times this
MESSAGE = "shard int, block int, keys binary, data binary"


def in_blocks(texts: DataFrame, by: str, text: str = "text") -> tuple[DataFrame, int]:
    """``texts`` with the ``block`` that each row belongs to by a hash of column ``by``, and the number of blocks."""
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    return texts.withColumn("block", F.pmod(F.xxhash64(by), F.lit(blocks)).cast("int")), blocks


def sent(keys: np.ndarray, data: np.ndarray, shards: int, block: int) -> pa.Table:
    """One message for each shard that owns any of the keys.  ``keys`` ascend; a shard owns a range of them, and the rest of a key is kept to 32 bits."""
    width = (1 << 64) // shards + 1
    ends = np.searchsorted(keys, np.array([min(width * s, (1 << 64) - 1) for s in range(1, shards)], np.uint64))
    cuts = [0, *ends.tolist(), len(keys)]
    drop = np.uint64(max(0, width.bit_length() - 32))
    asked = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    low = [((keys[a:b] - np.uint64(width * s)) >> drop).astype(np.uint32).tobytes() for s, a, b in asked]
    return pa.table({"shard": pa.array([s for s, _, _ in asked], pa.int32()), "block": pa.array([block] * len(asked), pa.int32()),
                     "keys": pa.array(low, pa.binary()), "data": pa.array([data[a:b].tobytes() for _, a, b in asked], pa.binary())})


def ask(texts: DataFrame, shards: int, question: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        answer: Callable[[np.ndarray, list[bytes], np.ndarray], np.ndarray],
        use: Callable[[pa.Table, list[bytes]], pa.Table], schema: str) -> DataFrame:
    """Run a question through the shards and give its answers back to the blocks that asked.

    ``question(rows)`` gives ascending keys and an array of data beside them.  ``answer(keys, data, blocks)``
    sees all that a shard was sent, one after another, and returns one value for each key.
    ``use(rows, answers)`` makes the result of a block from its texts and the packed answers in key order.
    """

    def ask_shards(rows: pa.Table) -> pa.Table:
        return sent(*question(rows), shards, rows["block"][0].as_py())

    def answer_blocks(messages: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint32) for k in messages["keys"].to_pylist()]
        values = answer(np.concatenate(keys), messages["data"].to_pylist(), np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
        cuts = np.cumsum([0, *map(len, keys)]).tolist()
        return pa.table({"shard": messages["shard"], "block": messages["block"],
                         "data": pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def use_answers(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return use(rows, answers.sort_by("shard")["data"].to_pylist())

    answers = texts.groupBy("block").applyInArrow(ask_shards, MESSAGE).groupBy("shard").applyInArrow(
        answer_blocks, "shard int, block int, data binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(use_answers, schema)
