"""Remove long passages that earlier documents hold word for word: seeds are winnowed, joined, and extended both ways.

A window is ``WINDOW`` words in a row.  Each has an anchor, the run of ``GRAM`` words in it with the least hash, so
equal windows have equal anchors at the same place.  Neighbouring windows with one anchor form a seed.

1. Seeds whose anchor stands in one document only are dropped; in most text that is all of them.
2. Seeds with the same words throughout are joined with the earliest document that holds these words, which covers all others whole.
3. What is left are seeds that share an anchor but differ further out.  They are compared with the earliest one of their group: the match is
   extended left and right from the anchor, and where it spans a window, that stretch is covered.  Windows that reach beyond the match
   stay open, and split the group by the place and the word where they part from it, since windows that are equal part from it alike.
   This goes on in ever smaller groups until none has two documents.  Nothing is compared with more than one other at a time.
4. Overlapping stretches join into the maximal repeats of a document, which are cut out.

Groups that fit a task are worked off there together with others; larger ones take a step at a time as tables, with their rows dealt over many
tasks.  Texts are shuffled once, or not at all if few of them share seeds.

Words are runs of characters other than ASCII white space, compared as written by 64-bit hashes.  Matches never cross documents.  A null or empty text
has no words.  Rows with the same key do not remove each other's words, and rows without a key come last.  Columns other than the key and the text
are ignored.  No rows give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.chunks import few_rows, whole_groups
from martwright.llm.frames import meet, stored
from martwright.llm.language_model import WordHashes
from martwright.sources.tables import read_table

WINDOW = 50
GRAM = 8
REACH = WINDOW - GRAM  # words of a window on either side of its anchor, at most
WIDTH = 2 * REACH + GRAM  # columns of a seed's words; the anchor begins at column REACH
GROUP_ROWS = 20_000
FEW_TEXTS = 300_000  # up to so many texts that share seeds, their seeds and spans are sent to all tasks
LAST = (1 << 63) - 1
MIX = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(MIX), -1, 1 << 64))  # its inverse, as it is odd

SEED = "row long, key long, start int, before int, windows int, anchor long, content long"
ITEM = "group long, row long, key long, start int, low int, high int, words binary"
SPAN = "row long, start int, end int"


def mixed(*parts: np.ndarray) -> np.ndarray:
    """One hash of several columns."""
    total = np.zeros(1, np.uint64)
    for part in parts:
        total = (total ^ part.astype(np.uint64)) * MIX
        total = total ^ total >> np.uint64(29)
    return total


def words_of(texts: list[str], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in turn, and where each text ends."""
    found = [np.fromiter(map(known.__getitem__, t.encode().split()), np.uint64) for t in texts]
    return np.concatenate([np.empty(0, np.uint64), *found]), np.cumsum([len(f) for f in found], dtype=np.int64)


def winnow(words: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The seeds of texts that end at ``ends``: text, first word and number of windows, and where the anchor is."""
    if len(words) < WINDOW:
        return {name: np.empty(0, np.int64) for name in ("text", "at", "windows", "anchor_at", "anchor", "content")}
    grams = words
    for step in (1, 2, 4):
        grams = mixed(grams[:-step], grams[step:])
    least, place = grams, np.arange(len(grams))
    # The least of REACH + 1 grams, the leftmost of equal ones, from minima over 2, 4, ... of them.
    for step in (1, 2, 4, 8, 16, REACH + 1 - 32):
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
    starts = np.arange(len(place))
    text = np.searchsorted(ends, starts, "right")
    whole = starts + WINDOW <= ends[text]
    new = np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(whole & new)
    windows = np.add.reduceat(whole, np.flatnonzero(new))[np.searchsorted(np.flatnonzero(new), first)]
    # Sums of words times powers of an odd number give the hash of any stretch.
    powers = np.cumprod(np.full(len(words), MIX))
    sums = np.r_[np.uint64(0), np.cumsum(words * powers)]
    back = np.cumprod(np.full(len(words), BACK))
    content = (sums[first + windows + WINDOW - 1] - sums[first]) * back[first]
    return {"text": text[first], "at": first, "windows": windows, "anchor_at": place[first], "anchor": grams[place[first]],
            "content": mixed(content, windows, place[first] - first)}


def seeds(texts: DataFrame) -> DataFrame:
    def batches(rows):
        for batch in few_rows(rows):
            words, ends = words_of(batch["text"].to_pylist(), WordHashes())
            found = winnow(words, ends)
            begin = np.r_[0, ends][found["text"]]
            own = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays([
                batch["row"].take(own), batch["key"].take(own), pa.array(found["at"] - begin, pa.int32()), pa.array(found["anchor_at"] - found["at"], pa.int32()),
                pa.array(found["windows"], pa.int32()), *(pa.array(found[name].view(np.int64)) for name in ("anchor", "content"))],
                names=["row", "key", "start", "before", "windows", "anchor", "content"])

    return texts.mapInArrow(batches, SEED)


def with_words(texts: DataFrame, open_seeds: DataFrame, few: bool) -> DataFrame:
    """The seeds as items of groups, each with its words in columns around the anchor; ``few`` says whether all tasks can be told the seeds."""
    wanted = open_seeds.groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "before", "windows")).alias("seeds"))
    wanted = F.broadcast(wanted) if few else wanted

    def batches(rows):
        for batch in few_rows(rows, 100):
            words, ends = words_of(batch["text"].to_pylist(), WordHashes())
            own = np.repeat(np.arange(len(batch)), batch["seeds"].value_lengths().to_numpy())
            anchor, start, before, windows = (part.to_numpy() for part in batch["seeds"].flatten().flatten())
            for at in range(0, len(own), 5_000):
                part = slice(at, at + 5_000)
                low = REACH - before[part]
                high = low + windows[part] + WINDOW - 1
                place = np.r_[0, ends][own[part], None] + start[part, None] - low[:, None] + np.arange(WIDTH)
                inside = (np.arange(WIDTH) >= low[:, None]) & (np.arange(WIDTH) < high[:, None])
                found = np.where(inside, words[np.where(inside, place, 0)], np.uint64(0))
                yield Items(anchor[part], batch["row"].to_numpy()[own[part]], batch["key"].to_numpy()[own[part]], start[part], low, high, found).batch()

    return texts.join(wanted, "row").select("row", "key", "text", "seeds").mapInArrow(batches, ITEM)


class Items:
    """Seeds, or what is left open of them: words ``low`` to ``high`` (columns), the first being word ``start`` of the document."""

    def __init__(self, group, row, key, start, low, high, words):
        self.columns, self.words = [np.asarray(c, np.int64) for c in (group, row, key, start, low, high)], words

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, prefix: str = "") -> Items:
        columns = [batch[prefix + name] for name in ("group", "row", "key", "start", "low", "high")]
        words = np.frombuffer(b"".join(batch[prefix + "words"].to_pylist()), np.uint64).reshape(-1, WIDTH)
        return cls(*(c.to_numpy() for c in columns), words)

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.int32()] * 3
        words = pa.array([w.tobytes() for w in self.words], pa.binary())
        return pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(self.columns, kinds, strict=True)), words],
                                          names=["group", "row", "key", "start", "low", "high", "words"])

    def take(self, chosen: np.ndarray) -> Items:
        return Items(*(c[chosen] for c in self.columns), self.words[chosen])

    def __len__(self) -> int:
        return len(self.words)


def extend(items: Items, leads: Items) -> tuple[np.ndarray, Items]:
    """Extend the match of each item with its lead both ways: the covered spans, and the windows left open as items of smaller groups."""
    group, row, key, start, low, high = items.columns
    _, _, lead_key, _, lead_low, lead_high = leads.columns
    column = np.arange(WIDTH)
    apart = (items.words != leads.words) | (column < np.maximum(low, lead_low)[:, None]) | (column >= np.minimum(high, lead_high)[:, None])
    left = np.where(apart[:, :REACH].any(axis=1), REACH - np.argmax(apart[:, REACH - 1::-1], axis=1), 0)
    right = np.where(apart[:, REACH:].any(axis=1), REACH + np.argmax(apart[:, REACH:], axis=1), WIDTH)
    covered = (right - left >= WINDOW) & (lead_key < key)
    spans = np.stack([row, start + left - low, start + right - low], axis=1)[covered]

    def still_open(chosen: np.ndarray, side: int, parting: np.ndarray, low_now: np.ndarray, high_now: np.ndarray) -> list[np.ndarray]:
        at = np.flatnonzero(chosen)
        word = items.words[at, parting[at]]
        names = mixed(group[at], np.full(len(at), side), parting[at], word).view(np.int64)
        return [names, row[at], key[at], (start + low_now - low)[at], low_now[at], high_now[at], items.words[at]]

    begin = np.maximum(left, right - WINDOW + 1)
    parts = [still_open(left > low, 0, left - 1, low, np.minimum(high, left - 1 + WINDOW)),
             still_open((right < high) & (begin <= high - WINDOW), 1, right, begin, high)]
    return spans, Items(*(np.concatenate(c) for c in zip(*parts, strict=True)))


def finish(items: Items) -> np.ndarray:
    """All covered spans in whole groups."""
    found = [np.empty((0, 3), np.int64)]
    while len(items):
        group, row, key, start, *_ = items.columns
        order = np.lexsort((start, row, key, group))
        begin = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
        size = np.diff(np.r_[begin, len(order)])
        several = np.repeat(key[order[begin]] != key[order[begin + size - 1]], size)
        lead = np.repeat(order[begin], size)[several]
        spans, items = extend(items.take(order[several]), items.take(lead))
        found.append(spans)
    return np.concatenate(found)


def span_batch(spans: np.ndarray) -> list[pa.Array]:
    return [pa.array(spans[:, 0], pa.int64()), pa.array(spans[:, 1], pa.int32()), pa.array(spans[:, 2], pa.int32())]


def finished(items: DataFrame) -> DataFrame:
    """The covered spans of groups that each fit a task."""

    def batches(rows):
        for table in whole_groups(rows):
            yield pa.RecordBatch.from_arrays(span_batch(finish(Items.read(table))), names=["row", "start", "end"])

    return items.repartition("group").sortWithinPartitions("group").mapInArrow(batches, SPAN)


def one_step(items: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every item of large groups compared with its group's lead: spans (without ``group``) and items left open."""
    names = items.columns
    lead = F.min(F.struct("key", "row", "start", *[c for c in names if c not in ("key", "row", "start")]))
    leads = items.join(sizes.select("group"), "group", "left_semi").groupBy("group").agg(lead.alias("lead"), F.count("*").alias("n"))
    pairs = meet(items, leads, "group", "n").select(*names, *[F.col(f"lead.{c}").alias(f"lead_{c}") for c in names])

    def batches(rows):
        for batch in few_rows(rows, 5_000):
            spans, left = extend(Items.read(batch), Items.read(batch, "lead_"))
            yield pa.RecordBatch.from_pydict({"end": pa.nulls(len(left), pa.int32()), **dict(zip(names, left.batch().columns, strict=True))})
            row, start, end = span_batch(spans)
            blank = {c: pa.nulls(len(spans), pa.binary() if c == "words" else pa.int32() if c in ("low", "high") else pa.int64()) for c in names}
            yield pa.RecordBatch.from_pydict({"end": end, **blank, "row": row, "start": start})

    return pairs.mapInArrow(batches, f"end int, {ITEM}")


def covered_spans(texts: DataFrame, group_rows: int) -> DataFrame:
    """Stretches of at least a window that an earlier document holds, as a list for each row; they may overlap."""
    every = stored(seeds(texts), "passage_seeds")
    anchors = every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("key").alias("a"), F.max("key").alias("b"))
    anchors = stored(anchors.filter("a < b").select("anchor", "n"), "shared_anchors")
    shared = stored(meet(every, anchors, "anchor", "n").select(*every.columns), "shared_seeds")
    contents = stored(shared.groupBy("content").agg(F.first("anchor").alias("of"), F.count("*").alias("n"), F.min("key").alias("first")), "contents")
    open_groups = contents.groupBy(F.col("of").alias("anchor")).agg(
        F.sum("n").alias("n"), F.count("*").alias("contents"), F.min("first").alias("a"), F.max("first").alias("b"))
    open_groups = stored(open_groups.filter("a < b").select("anchor", "n", "contents"), "open_groups")
    joined = stored(meet(shared, contents.drop("of"), "content", "n").drop("content", "n"), "joined_seeds")
    whole = joined.filter("first < key").select("row", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))
    left = meet(joined.filter("first = key"), open_groups, "anchor", "n")
    few = joined.select("row").distinct().limit(FEW_TEXTS + 1).count() <= FEW_TEXTS

    small, large = left, left.filter(F.col("contents") > group_rows)
    spans = [whole]
    if not open_groups.filter(F.col("contents") > group_rows).isEmpty():
        small = left.filter(F.col("contents") <= group_rows)
        items = stored(with_words(texts, large, few), "open_seeds")
        while True:
            sizes = items.groupBy("group").agg(F.count("*").alias("n"), F.min("key").alias("a"), F.max("key").alias("b")).filter("a < b")
            sizes = stored(sizes, "open_groups")
            rest = items.join(sizes.filter(F.col("n") <= group_rows), "group", "left_semi")
            spans.append(finished(rest))
            sizes = sizes.filter(F.col("n") > group_rows)
            if sizes.isEmpty():
                break
            step = stored(one_step(items, sizes), "open_seeds")
            spans.append(step.filter("group is null").select("row", "start", "end"))
            items = step.filter("group is not null").drop("end")
    spans.append(finished(with_words(texts, small, few)))
    found = spans[0]
    for more in spans[1:]:
        found = found.unionByName(more)
    found = found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return F.broadcast(found) if few else found


def remove_passages(df: DataFrame, key: str, text: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """Per row of ``df``: its ``key`` (a long), ``n_words``, the maximal runs of words ``removed``, and the words ``kept``, joined by spaces."""
    own = F.coalesce(text, F.lit(""))
    texts = df.select(F.xxhash64(key, own).alias("row"), F.coalesce(key, F.lit(LAST)).cast("long").alias("key"), own.alias("text"))
    spans = covered_spans(texts, group_rows)

    def batches(rows):
        for batch in few_rows(rows):
            sizes, removed, kept = [], [], []
            for words, own in zip((t.split() for t in batch["text"].cast(pa.binary()).to_pylist()), batch["spans"], strict=True):
                sizes.append(len(words))
                if not own.is_valid:
                    removed.append([])
                    kept.append(b" ".join(words))
                    continue
                start, end = (part.to_numpy() for part in own.values.flatten())
                depth = np.cumsum(np.bincount(start, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1))
                edges = np.flatnonzero(np.diff(np.r_[False, depth > 0])).reshape(-1, 2).tolist()
                removed.append([{"start": a, "end": b} for a, b in edges])
                kept.append(b" ".join(w for a, b in zip([0, *(b for _, b in edges)], [*(a for a, _ in edges), len(words)]) for w in words[a:b]))
            run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(removed, run), pa.array(kept, pa.binary()).cast(pa.string())],
                                             names=["key", "n_words", "removed", "kept"])

    found = texts.join(spans, "row", "left").select("key", "text", "spans").mapInArrow(
        batches, "key long, n_words long, removed array<struct<start:long,end:long>>, kept string")
    return found.withColumn("key", F.nullif("key", F.lit(LAST)))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and a digest of the words left."""
    found = remove_passages(read_table(spark, data_dir, "documents"), "doc_id")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select(F.col("key").alias("doc_id"), "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
