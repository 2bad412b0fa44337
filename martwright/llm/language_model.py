"""Cross-entropy difference between a target and a background language model.

Both are bigram models over one shared vocabulary with the same smoothing: one counts the target documents,
the other all documents.  A document's score is the mean over its words of its loss under the target model
less its loss under the background model; the lower, the more it reads like the target.

Counts cover every document and grow with the corpus.  Words are runs of characters between white
space, in lower case.  A null or empty text has no words and a difference of 0.  Repeated rows count
and score each on their own.  Without target rows all differences are those of an empty target model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.exchange import ask, in_blocks
from martwright.sources.tables import read_table

BIGRAM_SHARE = 0.7
UNSEEN = 2.0 ** -20  # chance of each word before any is counted
PRIOR_WORDS = 1_000.0  # weight of that chance, in words
START = np.uint64(0x5851F42D4C957F2D)  # stands before the first word; far from 0, as keys are sent without their lowest bits
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each worked out once."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh3_64_intdigest

        self[word] = found = xxh3_64_intdigest(word)
        return found


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each word of all texts in turn, the hashes of the words so numbered, and how many words each text has."""
    split = pc.utf8_split_whitespace(texts)
    found = split.flatten().dictionary_encode()
    numbers = found.indices.to_numpy()
    distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(map(WordHashes().__getitem__, map(str.lower, distinct)), np.uint64, len(distinct))
    # White space at either end of a text leaves an empty word there.
    real = numbers != pc.index(found.dictionary, "").as_py()
    text = np.repeat(np.arange(len(split)), split.value_lengths().to_numpy())
    return numbers[real], hashes, np.bincount(text[real], minlength=len(split))


def _ngrams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.ChunkedArray]:
    """Ascending keys of the block; places there of the word, context and bigram at each word of its documents; words by document; whether each
    document is a target; their ids.  Key 0 stands for all words."""
    flagged = rows["text"].is_null().to_numpy() & rows["target"].to_numpy()
    targets = np.unique(rows["key"].to_numpy()[flagged])
    documents = rows.filter(pa.array(~flagged))
    numbers, hashes, sizes = numbered_words(documents["text"].combine_chunks())
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    words = hashes[numbers]
    before = np.r_[START, words[:-1]][:len(words)]
    before[first] = START
    pairs, pair = np.unique((before * MIX + (words >> np.uint64(7))) * MIX ^ words, return_inverse=True)
    keys, place = np.unique(np.r_[np.uint64(0), START, hashes, pairs], return_inverse=True)
    word = place[2 + numbers]
    context = np.r_[place[1], word[:-1]][:len(word)]
    context[first] = place[1]
    return keys, np.stack([word, context, place[2 + len(hashes) + pair]]), sizes, np.isin(documents["key"].to_numpy(), targets), documents["key"]


def _question(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of the block with their counts in target and in all documents."""
    keys, (word, context, pair), sizes, target, _ = _ngrams(rows)
    of_target = np.repeat(target, sizes)
    starts = context == np.searchsorted(keys, START)
    counted = np.r_[np.zeros_like(word), word, context[starts], pair]
    counts = [np.bincount(counted, w, len(keys)) for w in (np.r_[of_target, of_target, of_target[starts], of_target], None)]
    return keys, np.stack(counts, axis=1).astype(np.uint32)


def _answer(keys: np.ndarray, data: list[bytes], _) -> np.ndarray:
    """Each key's counts summed over all blocks."""
    counts = np.frombuffer(b"".join(data), np.uint32).reshape(-1, 2)
    _, where = np.unique(keys, return_inverse=True)
    return np.stack([np.bincount(where, counts[:, k])[where] for k in (0, 1)], axis=1).astype(np.float32)


def _use(rows: pa.Table, answers: list[bytes]) -> pa.Table:
    _, places, sizes, _, ids = _ngrams(rows)
    counts = np.frombuffer(b"".join(answers), np.float32).reshape(-1, 2)
    word, context, pair = (counts[k].astype(np.float64) for k in places)
    single = (word + PRIOR_WORDS * UNSEEN) / (counts[0] + PRIOR_WORDS)
    chance = BIGRAM_SHARE * pair / np.maximum(context, 1) + (1 - BIGRAM_SHARE) * single
    document = np.repeat(np.arange(len(sizes)), sizes)
    loss = np.stack([np.bincount(document, bits, len(sizes)) for bits in -np.log2(chance).T], axis=1) / np.maximum(sizes, 1)[:, None]
    return pa.table({"key": ids, "n_words": sizes, "target_loss": loss[:, 0], "background_loss": loss[:, 1], "difference": loss[:, 0] - loss[:, 1]})


def cross_entropy_difference(documents: DataFrame, targets: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Per document: its key, words, loss in bits a word under either model, and the ``difference``.

    ``targets`` holds the keys of the target documents; the key is a long.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.lit(False).alias("target"))
    flags = targets.select(F.col(key).alias("key"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("target"))
    blocks, n = in_blocks(rows.unionByName(flags), "key")
    return ask(blocks, n, _question, _answer, _use,
               "key long, n_words long, target_loss double, background_loss double, difference double").withColumnRenamed("key", key)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like those labelled good, a third of which is left out to test the scores on."""
    labels = read_table(spark, data_dir, "labels")
    good = labels.filter((F.col("quality") == 1) & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1))
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), good, "doc_id")
