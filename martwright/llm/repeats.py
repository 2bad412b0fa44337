"""Remove passages that an earlier document already holds, found by comparing suffixes in shards of like text.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller key is removed.  The work is
dealt out by content, so that equal strings meet wherever their documents are:

1. Each string has an anchor: the run of 16 bytes in it with the least hash.  Blocks of documents ask
   the shards that own the anchors which ones other documents hold too.  Most text ends here.
2. Stretches of text around shared anchors go to the shard of their anchor, each distinct one once a block.
   Shard borders are found by binary search in the sorted anchors, so no string is split between shards.
3. A shard numbers the suffixes of its stretches by prefix doubling: numbers for 8 bytes are paired into numbers for
   16, 32 and 50, and only suffixes that still tie are looked at again.  Equal numbers show common prefixes of the full
   length, and each string learns the smallest key that has it.  The order of suffixes is not needed to find strings
   of one fixed length, so no suffix array is built or merged.
4. The covered places go back to the documents.

Matches never cross documents.  A null text counts as an empty one; texts shorter than ``LENGTH`` stay whole.
Every row is a document of its own, whatever its key; the key only tells which documents are earlier.
Rows with the same key do not remove each other's text.  Rows without a key come last.  Columns other than the
key and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from martwright.llm.exchange import ask, in_blocks
from martwright.sources.tables import read_table

LENGTH = 50
GRAM = 16
SLICE_BYTES = 250_000  # the working arrays of a slice then stay in a processor's cache, and its places within PLACE
SHARDS_PER_BLOCK = 4  # ranking suffixes takes more memory for each byte than reading a block
PLACE = np.uint64((1 << 24) - 1)  # low bits that hold a place within a slice
MIX = np.uint64(0x9E3779B97F4A7C15)
LAST = (1 << 63) - 1

STRETCH = np.dtype([("anchor", "u8"), ("content", "u8"), ("start", "i8"), ("size", "i8"), ("key", "i8")])
# What a shard is sent: each distinct stretch once, and for every place in the block where it stands the document's key.
CONTENT = np.dtype([("anchor", "u8"), ("content", "u8"), ("size", "u2")])
COPY = np.dtype([("key", "i8"), ("of", "u4"), ("at", "i4")])
SPAN = np.dtype([("start", "i4"), ("end", "i4")])  # places in the block, which name the document too


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one integer; zeros follow the end."""
    words = np.zeros(len(data) + 8, np.uint64)
    words[:len(data)] = data
    for step in (1, 2, 4):
        words[:-step] |= words[step:] << np.uint64(8 * step)
    return words[:len(data)]


def in_order(rows: pa.Table) -> pa.Table:
    """The rows of a block in an order that does not depend on how they arrived, so that places in the block stay valid."""
    return rows.sort_by([("key", "ascending"), ("text", "ascending")])


def texts_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of a block: their keys, where each begins with the end of the last, and their bytes."""
    column = pa.concat_arrays([pa.array([], pa.string()), *rows["text"].chunks])
    offsets = np.frombuffer(column.buffers()[1] or bytes(4), np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return rows["key"].fill_null(LAST).to_numpy(), offsets.astype(np.int64) - offsets[0], data


def slices(keys: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of a block bit by bit: where a slice begins, the keys of its documents, where each ends in it, and their bytes.

    A document longer than a slice gets several, which overlap so that each of its strings is whole in one of them.
    """
    at = 0
    while at < len(keys):
        begin = int(offsets[at])
        end = int(np.searchsorted(offsets, begin + SLICE_BYTES, "right")) - 1
        if end > at:
            yield begin, keys[at:end], offsets[at + 1:end + 1] - begin, data[begin:offsets[end]]
            at = end
            continue
        at += 1
        for start in range(begin, int(offsets[at]) - LENGTH + 1, SLICE_BYTES - LENGTH + 1):
            part = data[start:min(start + SLICE_BYTES, int(offsets[at]))]
            yield start, keys[at - 1:at], np.array([len(part)]), part


def block_stretches(keys: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """The stretches of each slice of a block, with their places in the block."""
    found = []
    for begin, *part in slices(keys, offsets, data):
        found.append(stretches(*part))
        found[-1]["start"] += begin
    return found


def stretches(keys: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Runs of neighbouring strings with the same anchor, each as one stretch of text within a document."""
    if len(data) < LENGTH:
        return np.empty(0, STRETCH)
    words = eight_bytes(data)
    hashes = words * MIX
    hashes[:-8] ^= (words[8:] >> np.uint64(5)) * MIX
    hashes = (hashes ^ hashes >> np.uint64(32)) * MIX
    least = hashes & ~PLACE | np.arange(len(data), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, LENGTH - GRAM + 1 - 32):
        least = np.minimum(least[:-step], least[step:])
    least = (least & PLACE).astype(np.int64)[:len(data) - LENGTH + 1]
    starts = np.r_[0, ends[:-1]]
    document = np.repeat(np.arange(len(ends)), ends - starts)[:len(least)]
    whole = np.arange(LENGTH, LENGTH + len(least)) <= ends[document]
    first = whole & np.r_[True, (least[1:] != least[:-1]) | ~whole[:-1]]
    last = whole & np.r_[(least[1:] != least[:-1]) | ~whole[1:], True]
    found = np.empty(int(first.sum()), STRETCH)
    found["start"] = begin = np.flatnonzero(first)
    found["size"] = size = np.flatnonzero(last) + LENGTH - begin
    # Least hashes are small numbers; multiplied, they spread evenly over the shards again.
    found["anchor"] = hashes[least[begin]] * MIX
    found["key"] = keys[document[begin]]
    return found


def content_hashes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``data``; they are at least eight bytes long."""
    words = eight_bytes(data)
    content = size.astype(np.uint64) * MIX
    for step in range(0, int(size.max(initial=0)), 8):
        more = step < size
        content[more] = (content[more] ^ words[start[more] + np.minimum(step, size[more] - 8)]) * MIX
        content ^= content >> np.uint64(29)
    return content


def _anchors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors of a block, and whether several of its documents have each."""
    return distinct_anchors(block_stretches(*texts_of(rows)))


def distinct_anchors(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found = np.concatenate([np.empty(0, STRETCH), *parts])
    order = np.argsort(found["anchor"])
    anchor, key = found["anchor"][order], found["key"][order]
    begin = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]][:len(anchor)])
    if not len(begin):
        return anchor, np.empty(0, np.uint8)
    return anchor[begin], (np.minimum.reduceat(key, begin) != np.maximum.reduceat(key, begin)).astype(np.uint8)


def _shared(anchors: np.ndarray, data: list[bytes], _) -> np.ndarray:
    """1 for each anchor that several documents have, in one block or in different ones."""
    _, where = np.unique(anchors, return_inverse=True)
    return (np.bincount(where, 1 + np.frombuffer(b"".join(data), np.uint8))[where] > 1).astype(np.uint8)


def _text(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` one after another."""
    ends = np.cumsum(size)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]


def _shared_stretches(shards: int):
    """A function that sends the stretches around shared anchors to the shards of these anchors."""

    def send(rows: pa.Table, answers: list[bytes]) -> pa.Table:
        keys, offsets, data = texts_of(in_order(rows))
        every = block_stretches(keys, offsets, data)
        anchors, shared = distinct_anchors(every)[0], np.frombuffer(b"".join(answers), np.uint8).astype(bool)
        found = np.concatenate([np.empty(0, STRETCH), *(
            part[shared[np.searchsorted(anchors, part["anchor"])]] for part in every if len(part))])
        found = found[np.argsort(found["anchor"])]
        found["content"] = content_hashes(data, found["start"], found["size"])
        copies = np.empty(len(found), COPY)
        copies["key"], copies["at"] = found["key"], found["start"]
        borders = np.array([(1 << 64) // shards * s for s in range(1, shards)], np.uint64)
        cuts, parts = [0, *np.searchsorted(found["anchor"], borders).tolist(), len(found)], []
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                _, first, copies["of"][a:b] = np.unique(found["content"][a:b], return_index=True, return_inverse=True)
                own = found[a:b][first]
                contents = np.empty(len(own), CONTENT)
                for name in CONTENT.names:
                    contents[name] = own[name]
                parts.append((shard, copies[a:b].tobytes(), contents.tobytes(), _text(data, own["start"], own["size"]).tobytes()))
        block = rows["block"][0].as_py() if len(rows) else 0
        return pa.table({"shard": pa.array([p[0] for p in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
                         **{name: pa.array([p[k] for p in parts], pa.binary()) for k, name in ((1, "places"), (2, "contents"), (3, "text"))}})

    return send


def refine(ranks: np.ndarray, step: int) -> np.ndarray:
    """Numbers that tell suffixes apart, without ordering them, by twice ``step`` bytes (or as far as ``step`` adds) from ``ranks`` by fewer; only ties are sorted again."""
    tied = np.bincount(ranks)[ranks] > 1
    after = np.r_[ranks[step:], np.zeros(min(step, len(ranks)), ranks.dtype)][:len(ranks)]
    pairs = ranks[tied].astype(np.uint64) << np.uint64(32) | after[tied].astype(np.uint64)
    order, where = np.unique(pairs, return_inverse=True)
    out = ranks.copy()
    # A group keeps its number for its first part; the other parts get numbers beyond all in use.
    group = (order >> np.uint64(32)).astype(np.int64)
    fresh = np.r_[False, group[1:] == group[:-1]][:len(group)]
    group[fresh] = int(ranks.max(initial=0)) + 1 + np.arange(int(fresh.sum()))
    out[tied] = group[where]
    return out


def earliest(text: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For every string of full length in the stretches of ``text``, the least of ``keys`` among stretches that hold it."""
    _, ranks = np.unique(eight_bytes(text), return_inverse=True)
    for step in (8, 16, LENGTH - 32):
        ranks = refine(ranks, step)
    strings = sizes - LENGTH + 1
    ends = np.cumsum(strings)
    at = np.arange(ends[-1]) + np.repeat(np.cumsum(sizes) - sizes - ends + strings, strings)
    least = np.full(int(ranks.max()) + 1, LAST)
    np.minimum.at(least, ranks[at], np.repeat(keys, strings))
    return least[ranks[at]]


def _mixed_spans(found: np.ndarray, strings: np.ndarray, begin: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of stretches of which only some strings are covered, and the stretch each belongs to."""
    place = np.cumsum(strings) - strings
    row = np.repeat(np.arange(len(found)), strings)
    earlier = least[np.arange(len(row)) + (begin - place)[row]] < found["key"][row]
    edge = np.zeros(len(row) + 1, bool)
    edge[place] = edge[-1] = True
    opens = np.flatnonzero(earlier & (edge[:-1] | np.r_[True, ~earlier[:-1]][:len(row)]))
    closes = np.flatnonzero(earlier & (edge[1:] | np.r_[~earlier[1:], True][:len(row)]))
    row = row[opens]
    spans = np.empty(len(row), SPAN)
    spans["start"] = found["at"][row] + opens - place[row]
    spans["end"] = found["at"][row] + closes - place[row] + LENGTH
    return row, spans


def _covered(messages: pa.Table) -> pa.Table:
    """The spans of documents whose strings an earlier document holds, by block."""
    copies = [np.frombuffer(p, COPY) for p in messages["places"].to_pylist()]
    sent = [np.frombuffer(c, CONTENT) for c in messages["contents"].to_pylist()]
    block = np.repeat(messages["block"].to_numpy(), [len(p) for p in copies])
    offsets = np.repeat(np.cumsum([0, *map(len, sent)])[:-1], [len(p) for p in copies])
    found, sent = np.concatenate(copies), np.concatenate(sent)
    _, first, where = np.unique(sent["content"], return_index=True, return_inverse=True)
    where = where[offsets + found["of"]]
    sizes, anchors = sent["size"][first].astype(np.int64), sent["anchor"][first]
    keys = np.full(len(first), LAST)
    np.minimum.at(keys, where, found["key"])
    strings = sizes - LENGTH + 1
    begin = np.cumsum(strings) - strings
    least = np.repeat(keys, strings)

    # Stretches that are the only ones around their anchor hold no string that another has.
    _, same, count = np.unique(anchors, return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[same] > 1)
    if len(several):
        text = np.frombuffer(b"".join(messages["text"].to_pylist()), np.uint8)
        starts = np.cumsum(sent["size"], dtype=np.int64) - sent["size"]
        start = starts[first[several]]
        own = _text(text, start, sizes[several])
        where_to = np.arange(strings[several].sum()) + np.repeat(begin[several] - np.cumsum(strings[several]) + strings[several], strings[several])
        least[where_to] = earliest(own, sizes[several], keys[several])

    # Most stretches are covered as a whole or not at all; only the others are looked at string by string.
    most, some = np.maximum.reduceat(least, begin)[where], np.minimum.reduceat(least, begin)[where]
    whole = most < found["key"]
    mixed = ~whole & (some < found["key"])
    spans = np.empty(int(whole.sum()), SPAN)
    spans["start"] = found["at"][whole]
    spans["end"] = spans["start"] + sizes[where[whole]]
    row, parts = _mixed_spans(found[mixed], strings[where[mixed]], begin[where[mixed]], least)
    spans, block = np.concatenate([spans, parts]), np.concatenate([block[whole], block[mixed][row]])
    blocks = np.unique(block)
    return pa.table({"block": pa.array(blocks, pa.int32()),
                     "spans": pa.array([spans[block == b].tobytes() for b in blocks], pa.binary())})


def _cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document without its covered bytes, and the removed runs."""
    spans = np.frombuffer(b"".join(answers["spans"].to_pylist()), SPAN)
    spans = spans[np.argsort(spans["start"])]
    rows = in_order(rows)
    _, offsets, data = texts_of(rows)
    cuts = np.searchsorted(spans["start"], offsets)
    kept, removed = [], []
    for a, b, start, end in zip(cuts, cuts[1:], offsets, offsets[1:]):
        text, own = data[start:end], spans[a:b]
        depth = np.bincount(own["start"] - start, minlength=len(text) + 1) - np.bincount(own["end"] - start, minlength=len(text) + 1)
        gone = np.cumsum(depth[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
        removed.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
        kept.append(text[~gone].tobytes())
    return pa.table({"key": rows["key"], "carried": rows["carried"], "kept": pa.array(kept, pa.binary()),
                     "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})


def remove_repeats(df: DataFrame, key: str, text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``df``: its ``key`` (a long), the bytes ``kept`` of its text, the maximal runs ``removed``, and a struct ``carried`` of its columns ``carry``."""
    carried = F.struct(*carry, F.lit(0).alias("of_row"))
    rows, blocks = in_blocks(df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), carried.alias("carried")), "key")
    shards = SHARDS_PER_BLOCK * blocks
    around = ask(rows, shards, _anchors, _shared, _shared_stretches(shards), "shard int, block int, places binary, contents binary, text binary")
    spans = around.groupBy("shard").applyInArrow(_covered, "block int, spans binary")
    run = StructType().add("start", "long").add("end", "long")
    schema = StructType([rows.schema["key"], rows.schema["carried"]]).add("kept", "binary").add("removed", ArrayType(run))
    return rows.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(_cut, schema)


def without_repeats(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The rows of ``df`` with earlier passages cut out of their text; a character cut in half goes altogether, and a null text becomes empty."""
    found = remove_repeats(df, key, text, tuple(c for c in df.columns if c != text))
    whole = F.col("kept").cast("string")
    cut = F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit(""))
    return found.select(*[F.when(F.size("removed") > 0, cut).otherwise(whole).alias(c) if c == text
                          else F.col("carried")[c].alias(c) for c in df.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents"), "doc_id")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select(F.col("key").alias("doc_id"), (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
