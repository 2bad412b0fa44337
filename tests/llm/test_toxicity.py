"""The toxicity grammar on invented sentences.  The insults are invented words."""

import pytest

from martwright.llm import toxicity

INSULTS = ("grobnik", "zarfling")


@pytest.fixture(scope="module")
def scorer(spark):
    rows = [(k, f"{INSULTS[k % 2]} number {k} again", 1) for k in range(40)] + [(k, f"number {k} again, a match they will beat", 0) for k in range(100, 400)]
    return toxicity.Scorer(toxicity.fit_lexicon(spark.createDataFrame(rows, "id long, text string, toxic int")))


@pytest.mark.parametrize("insult", INSULTS)
def test_context_decides(scorer, insult):
    for text in ("You are a {}.", "{}", "{}, you!", "I did not like it. You are a {}.", "never in my long life was he a {}"):
        assert scorer.score(text.format(insult)) >= toxicity.LIMIT, text
    for text in ("You are not a {}.", "He was never called a {}.", "She said you are a {}.", "No {} here"):
        assert scorer.score(text.format(insult)) < toxicity.LIMIT, text


def test_a_target_counts_on_either_side():
    threat = ("threat", 0.8)
    alone, before, behind = (toxicity.clause_weight(words) for words in ([threat], [("target", 0.0), threat], [threat, ("target", 0.0)]))
    assert alone < before == behind


def test_long_clean_texts_stay_clean(scorer):
    text = "They beat the visitors. He will shoot at goal, and they destroy the old bridge. " * 2_000
    assert scorer.score(text) < toxicity.LIMIT and scorer.score("") == 0


def test_odd_tables(spark, scorer):
    empty = spark.createDataFrame([], "id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(empty)
    assert not lexicon.words and not lexicon.stems and toxicity.score(empty, "id", lexicon).collect() == []
    rows = spark.createDataFrame([(1, None, "a"), (2, "grobnik", "b"), (2, "grobnik", "b"), (3, "fine", None)], "id long, text string, score string")
    assert sorted(r.id for r in toxicity.keep_civil(rows, scorer.lexicon).collect()) == [1, 3]
    assert {r.id: r.score >= 0.7 for r in toxicity.score(rows, "id", scorer.lexicon).collect()} == {1: False, 2: True, 3: False}
