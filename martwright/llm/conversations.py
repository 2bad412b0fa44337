"""Collapse logged snapshots of growing conversations, then render the ones that remain.

Chat services often log a conversation anew after every exchange, so one conversation appears as
many rows-sets, each a prefix of the next.  Every conversation gets a rolling hash of its turns up to
each length.  A conversation whose whole hash equals another's prefix of the same length, where the
other is longer, is dropped by an anti-join; of equal conversations the smallest id stays.

Null ids, roles and texts are values of their own: a null role or text differs from an empty one, and
rows without a conversation id are ignored, as nothing says what they belong to.  Turns are taken in order
of turn number, null first; rows repeated exactly count once; ties in turn number are ordered by role and text.
Columns other than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.frames import stored
from martwright.sources.tables import read_table

BLOCK = 1_000  # turns that one task orders, and one output row holds, at most a few times over


def numbered_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Distinct turns of each conversation with their ``position`` from 0.

    Turns are numbered within blocks of turn numbers, then moved up by the size of the blocks before,
    so that a conversation of any length is ordered by many tasks.
    """
    rows = turns.select(F.col(key).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    rows = rows.filter("conversation is not null").distinct().withColumn(
        "block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))))
    before = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conversation", "block").agg(F.count("*").alias("size")).select(
        "conversation", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("conversation", "block").orderBy("turn", "role", "text")
    return rows.withColumn("row", F.row_number().over(inside)).join(sizes, ["conversation", "block"]).select(
        "conversation", "role", "text", (F.col("offset") + F.col("row") - 1).alias("position"))


def prefix_hashes(numbered: DataFrame) -> DataFrame:
    """For every turn the hash of its conversation up to there, and ``last``: whether the conversation ends there.

    The hash is the exclusive or of one hash for each position and its content, taken twice with
    different salts for 128 bits.  Like the positions, it is rolled within blocks first.
    """
    content = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    rows = numbered.select("conversation", "position", F.floor(F.col("position") / BLOCK).alias("block"),
                           *[F.xxhash64(F.lit(salt), *content).alias(salt) for salt in ("a", "b")])
    before = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conversation")
    blocks = rows.groupBy("conversation", "block").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("position").alias("end")).select(
        "conversation", "block", F.max("end").over(whole).alias("end"),
        *[F.coalesce(F.bit_xor(s).over(before), F.lit(0)).alias(f"{s}_before") for s in ("a", "b")])
    inside = Window.partitionBy("conversation", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    rolled = rows.select("conversation", "block", "position", *[F.bit_xor(s).over(inside).alias(s) for s in ("a", "b")])
    return rolled.join(blocks, ["conversation", "block"]).select(
        "conversation", "position", *[F.col(s).bitwiseXOR(F.col(f"{s}_before")).alias(s) for s in ("a", "b")],
        (F.col("position") == F.col("end")).alias("last"))


def maximal_conversations(hashes: DataFrame) -> DataFrame:
    """Ids of conversations that are no prefix of a longer one, one id for equal conversations."""
    same = ["position", "a", "b"]
    whole = hashes.filter("last").groupBy(*same).agg(F.min("conversation").alias("conversation"))
    prefixes = hashes.filter("not last").select(*same).distinct()
    return whole.join(prefixes, same, "left_anti").select("conversation")


def _rendered(role: Column, text: Column) -> Column:
    """One turn between markers; a marker inside the text gets a space so that it stays text."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), plain, F.lit("<|end|>\n"))


def format_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The maximal conversations as training text: id, ``part``, ``n_turns`` and ``text``.

    A conversation of more than a thousand turns continues in further parts.
    """
    numbered = stored(numbered_turns(turns, key, turn, role, text), "numbered_turns")
    kept = maximal_conversations(stored(prefix_hashes(numbered), "turn_prefixes"))
    ordered = F.sort_array(F.collect_list(F.struct("position", _rendered(F.col("role"), F.col("text")).alias("text"))))
    parts = numbered.join(kept, "conversation", "left_semi").groupBy(
        "conversation", F.floor(F.col("position") / BLOCK).alias("part")).agg(ordered.alias("turns"))
    return parts.select(F.col("conversation").alias(key), "part", F.size("turns").alias("n_turns"),
                        F.array_join(F.col("turns.text"), "").alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training text, without the snapshots that later ones contain."""
    return format_chats(read_table(spark, data_dir, "conversations"))
