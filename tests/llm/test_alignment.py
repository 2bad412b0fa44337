"""Aligned tokens against a plain reading of both tokenizers' own output, on invented texts."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.llm import alignment, frames

TEXTS = ["unbelievable misalignments, again and again", "unbelievable misalignments", None, "", " ", "a\n  b", "trail  ", "  lead\n\n  y\t z  ",
         "<|endoftext|> hi <s> </s>", "a ▁ b", "é ü  　  k\x85  x \x1c  y", "🎉 🎉🎉  ok", "don't 12345 x=1;", "word " * 3_000, "same", "same"]


def plain_groups(text, a, b):
    """Groups of ids, found by walking both token lists side by side."""
    from sentencepiece import SentencePieceProcessor

    if not text or "▁" in text:
        return []
    ids = [a.a.encode(" " + text, add_special_tokens=False).ids, SentencePieceProcessor(model_file=b).encode(text)]
    sizes, groups = (a.bytes_a, a.bytes_b), []
    while ids[0]:
        group, reach = ([], []), [0, 0]
        while not reach[0] or reach[0] != reach[1]:
            side = int(reach[1] < reach[0])
            group[side].append(ids[side].pop(0))
            reach[side] += len(sizes[side][group[side][-1]])
        groups.append(group)
    return groups


@pytest.mark.parametrize("few_keys", [1_000, 3])
def test_alignment_matches_a_plain_walk(spark, monkeypatch, few_keys):
    monkeypatch.setattr(frames, "FEW_KEYS", few_keys)
    monkeypatch.setattr(frames, "MANY_ROWS", 2)
    folder = os.environ["TOKENIZER_DIR"]
    path_b = f"{folder}/piece_bpe_32k.model"
    aligner = alignment.load_aligner(f"{folder}/byte_bpe_50k.json", path_b)
    groups = [plain_groups(t, aligner, path_b) for t in TEXTS]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    count = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)

    df = spark.createDataFrame([(k % 14, t, k) for k, t in enumerate(TEXTS)], "id int, text string, key int").repartition(3)
    found = alignment.align(df, "id").withColumn("row", F.monotonically_increasing_id())
    rows = sorted(map(tuple, alignment.with_counts(frames.stored(found, "aligned")).collect()))
    assert rows == sorted((k % 14, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own),
                           ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
                           sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own))
                          for k, (g, own) in enumerate(zip(groups, links, strict=True)))


def test_no_rows(spark):
    found = alignment.align(spark.createDataFrame([], "id long, text string"), "id").withColumn("row", F.monotonically_increasing_id())
    assert alignment.with_counts(frames.stored(found, "aligned")).collect() == []
