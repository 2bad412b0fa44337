"""Losses of both language models against plain counting, on invented texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import exchange, language_model


def plain_losses(texts, counted):
    """Mean loss per word of each text under a bigram model of the texts in ``counted``."""
    single, context, pairs = Counter(), Counter(), Counter()
    for k in counted:
        words = texts[k].lower().split()
        single.update(words)
        context.update(["<s>"] * bool(words) + words)
        pairs.update(zip(["<s>", *words], words))
    share, prior, total = language_model.BIGRAM_SHARE, language_model.PRIOR_WORDS, sum(single.values())
    losses = {}
    for k, text in texts.items():
        words = text.lower().split()
        chances = [share * pairs[a, b] / max(context[a], 1) + (1 - share) * (single[b] + prior * language_model.UNSEEN) / (total + prior)
                   for a, b in zip(["<s>", *words], words)]
        losses[k] = -sum(map(math.log2, chances)) / max(1, len(words))
    return losses


@pytest.mark.parametrize("block_bytes", [7_500_000, 300])
def test_losses_match_plain_counting(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    texts = {k: " ".join(rng.choice(["a", "B", "cc", "d", f"w{k % 7}"]) for _ in range(rng.randrange(40))) for k in range(40)}
    df = spark.createDataFrame([(k, t or None, "x") for k, t in texts.items()], "id long, text string, key string")
    found = {r["id"]: (r.target_loss, r.background_loss) for r in language_model.cross_entropy_difference(df, df.filter("id < 9").select("id"), "id").collect()}
    target, background = plain_losses(texts, range(9)), plain_losses(texts, texts)
    assert found == {k: pytest.approx((target[k], background[k]), abs=1e-4) for k in texts}


def test_words_are_numbered_once_and_split_at_any_white_space():
    texts = ["", " ", " a  B\nA\tb ", "ΑΣ ΑΣΑ Σ.", "\x1cx\x85y\u3000İ", "a " * 50]
    numbers, hashes, sizes = language_model.numbered_words(pa.array(texts))
    words = [t.lower().split() for t in texts]
    known = language_model.WordHashes()
    assert sizes.tolist() == [len(w) for w in words]
    assert hashes[numbers].tolist() == [known[w] for ws in words for w in ws]
    assert len(hashes) == len(np.unique(numbers)) + 1  # the empty word at the ends of texts has a number, too
