"""Removed passages against brute force on invented texts."""

import random

import pytest

from martwright.llm import frames, passages


def plain(rows):
    """Per row the words that no earlier key's window covers."""
    texts = [(k if k is not None else 1 << 63, (t or "").encode().split()) for k, t in rows]
    first = {}
    for k, words in texts:
        for i in range(len(words) - 49):
            window = tuple(words[i:i + 50])
            first[window] = min(k, first.get(window, k))
    kept = []
    for k, words in texts:
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < k:
                gone.update(range(i, i + 50))
        kept.append((k if k < 1 << 63 else None, len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(kept, key=str)


def invented_rows(seed):
    """Texts made of shared passages, some with words changed, between words of their own."""
    rng = random.Random(seed)
    common = [[f"c{p}w{rng.randrange(40)}" for _ in range(rng.choice([30, 49, 50, 60, 120, 200]))] for p in range(8)]
    rows = []
    for k in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            part = list(rng.choice(common))
            for _ in range(rng.choice([0, 0, 1, 3])):
                part[rng.randrange(len(part))] = rng.choice(["new", "other", f"x{k}"])
            words += part[rng.choice([0, 0, 7]):] + [f"own{k}_{rng.randrange(9)}" for _ in range(rng.choice([0, 1, 30]))]
        rows.append((k, rng.choice([" ", "\n ", "\t"]).join(words)))
    rows += [(200, rows[3][1]), (201, rows[3][1]), (201, rows[4][1]), (None, rows[5][1]), (None, "word " * 300), (202, "word " * 120),
             (203, None), (204, ""), (205, "é x y " * 60), (206, " ".join(f"long{i % 5_000}" for i in range(20_000))), (207, " ".join(f"long{i}" for i in range(5_000)))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("seed", "group_rows", "few"), [(1, 20_000, 10_000), (2, 5, 3)])
def test_passages_match_brute_force(spark, monkeypatch, seed, group_rows, few):
    monkeypatch.setattr(frames, "FEW_KEYS", few)
    monkeypatch.setattr(frames, "MANY_ROWS", 4)
    monkeypatch.setattr(passages, "FEW_TEXTS", few)
    rows = invented_rows(seed)
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "id long, text string, key string").repartition(3)
    found = passages.remove_passages(df, "id", group_rows=group_rows).collect()
    assert sorted([(r.key, r.n_words, r.kept) for r in found], key=str) == plain(rows)
    assert all(b - a >= 50 for r in found for a, b in r.removed)


def test_no_rows(spark):
    assert passages.remove_passages(spark.createDataFrame([], "id long, text string"), "id").collect() == []
