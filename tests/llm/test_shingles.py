"""Near copies against all pairs compared one by one, on invented texts."""

import random

import pytest

from martwright.llm import frames, shingles


def plain_components(rows, n, percent):
    sets = {}
    for k, text in rows:
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    component = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {k: (len(sets[k]), component[k]) for k in sets}


@pytest.mark.parametrize(("block", "broadcast"), [(2_000, 2_000_000), (5, 3)])
def test_components_match_all_pairs(spark, monkeypatch, block, broadcast):
    monkeypatch.setattr(shingles, "BLOCK", block)
    monkeypatch.setattr(shingles, "MAX_BROADCAST_IDS", broadcast)
    monkeypatch.setattr(frames, "FEW_KEYS", broadcast)
    monkeypatch.setattr(frames, "MANY_ROWS", 2)
    rng = random.Random(7)
    rows = [(400, None), (401, ""), (402, "one two"), (403, "ONE two"), (404, "one two three")]
    for base in range(6):
        words = [f"w{base}_{rng.randrange(50)}" for _ in range(150)]
        for k in range(20):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5, 9])):
                own[rng.randrange(len(own))] = f"x{rng.randrange(99)}"
            rows.append((20 * base + k, " ".join(own)))
    rng.shuffle(rows)
    df = spark.createDataFrame([(k, t, 0) for k, t in rows], "id long, text string, size int").repartition(3)
    found = {r["id"]: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(df, "id", n=4, percent=85).collect()}
    assert found == plain_components(rows, 4, 85)
