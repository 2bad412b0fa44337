"""Counts of the quality rules against a plain reading, on invented texts."""

import random
import re

from martwright.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_plain_reading(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "é# ü\x85x　y &&", "one two three four five " * 3, "a a a a a a", "x\r\nx\n x\nx\n\n"]
    for _ in range(150):
        texts.append("".join(rng.choice(["a", "bb", "#", "ç", "c|"]) + rng.choice([" ", " ", "\n", "", "\v", "  "]) for _ in range(rng.randrange(60))))
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "id int, text string, n_words int")
    found = {r["row"].id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judge(rows).collect()}
    assert found == {k: plain(t) for k, t in enumerate(texts)}
