"""Collapsed conversations against a comparison of all of them, on invented chats."""

import random

import pytest

from martwright.llm import conversations


@pytest.mark.parametrize("block", [1_000, 2])
def test_only_maximal_conversations_stay(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    chats = {k: [(rng.choice(["user", None]), rng.choice(["hi", "no", "", None])) for _ in range(rng.randrange(1, 7))] for k in range(60)}
    for k in range(60, 120):
        other = chats[rng.randrange(60)]
        chats[k] = other[:rng.randrange(1, len(other) + 1)] + [("user", f"new {k}")] * rng.randrange(2)
    kept = {k for k, own in chats.items() if not any(
        other[:len(own)] == own and (len(other) > len(own) or j < k) for j, other in chats.items() if j != k)}
    rows = [(k, t, role, text, "x") for k, own in chats.items() for t, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + rows[:20], "conv_id long, turn long, role string, text string, position string")
    parts = {}
    for r in conversations.format_chats(df).collect():
        parts.setdefault(r.conv_id, {})[r.part] = r.text
    assert {k: "".join(own[p] for p in sorted(own)) for k, own in parts.items()} == {
        k: "".join(f"<|{role or 'unknown'}|>\n{text or ''}<|end|>\n" for role, text in chats[k]) for k in kept}


def test_no_turns(spark):
    assert conversations.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
