"""The training-data operators on small invented texts, against plain readings of their rules."""

import os

import numpy as np
import pytest

from martwright.llm import (
    conversations,
    html_text,
    language_model,
    packing,
    pieces,
    quality,
    repeats,
    shingles,
    toxicity,
    vectors,
)

# All texts below are made up for these tests.
LONG = " ".join(f"word{i % 997}x{i}" for i in range(9_000))
PASSAGE = "the quick brown fox jumps over the lazy dog near the river bank"
TEXTS = {
    1: f"first {PASSAGE} end", 2: f"second text, {PASSAGE}", 3: None, 4: "", 5: "é" * 60, 6: "x" + "é" * 59, 7: LONG,
    8: LONG + " tail", 9: "a b\n\n a b\n$ # a b", 10: "one two three", 11: "one two three", 12: "<|endoftext|> \x00 ▁ 　 I'm  here \x1c",
    13: "<|ENDOFTEXT|> İ. it'S o'Clock, É! x--, ΣΑΣ. naïve... a<|endoftext|>B",
}


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with an extra column whose name an operator also uses inside."""
    return spark.createDataFrame([(k, t, "other") for k, t in TEXTS.items()], "doc_id long, text string, key string")


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_repeats_match_brute_force(documents):
    first = {}
    for k, t in TEXTS.items():
        data = (t or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], k)
    found = by_id(repeats.remove_repeats(documents, "doc_id"), "key")
    for k, t in TEXTS.items():
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < k:
                gone[i:i + 50] = b"\1" * 50
        assert bytes(found[k].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g), k
    assert set(repeats.without_repeats(documents, "doc_id").columns) == {"doc_id", "text", "key"}


def test_repeats_leave_other_rows_with_the_same_key_alone(spark):
    own = {name: " ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue", "grey")}
    rows = [(1, PASSAGE), (None, PASSAGE + own["red"]), (None, own["green"]), (5, own["blue"]), (5, PASSAGE + own["grey"])]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    assert sorted(bytes(r.kept).decode() for r in found) == sorted([PASSAGE, *own.values()])


def test_repeats_are_found_far_into_a_long_text(spark):
    filler = np.random.default_rng(5).bytes(8_500_000).hex()  # beyond the places that 24 bits can hold
    rows = spark.createDataFrame([(1, PASSAGE), (2, filler + PASSAGE)], "doc_id long, text string")
    found = by_id(repeats.remove_repeats(rows, "doc_id"), "key")
    assert [(r.start, r.end) for r in found[2].removed] == [(len(filler), len(filler) + len(PASSAGE))]


def test_pieces_match_the_library_and_cover_the_text(documents):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=pieces.default_model())
    encoded = pieces.encode(documents, "doc_id")
    decoded = by_id(pieces.decode(encoded, "doc_id"))
    for k, row in by_id(encoded).items():
        text = TEXTS[k] or ""
        assert row.ids == library.encode(text)
        assert b"".join(text.encode()[a:b] for a, b in zip(row.starts, row.ends, strict=True)) == text.encode()
        assert decoded[k].text == library.decode(row.ids)


def test_packing_is_gapless_and_exact(documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = packing.token_pieces(documents, "doc_id", length=64)
    ids = {}
    for r in sorted(tokens.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 64 * r.piece
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, np.uint32).tolist())
    assert ids == {k: [*library.encode(t or "", add_special_tokens=False).ids, 1] for k, t in TEXTS.items()}
    places = packing.pack(tokens.drop("ids"), ["doc_id", "piece"], 64, shard_pieces=100).collect()
    ends = {}
    for r in sorted(places, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(places) == tokens.count()


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit(np.array([7, 6, 4, 3, 3]), 10)
    assert sequence.tolist() == [0, 1, 1, 0, 2] and offset.tolist() == [0, 0, 6, 7, 0]


def test_quality_counts(documents):
    rows = {r.row.doc_id: r for r in quality.judge(documents).collect()}
    assert (rows[9].n_words, rows[9].n_symbols, rows[9].n_dup_lines) == (8, 2, 0)
    assert rows[3].n_words == 0 and not rows[3].kept and rows[1].kept
    assert {r.doc_id for r in quality.keep_good(documents).collect()} == {k for k, r in rows.items() if r.kept}


def test_near_copies(documents):
    found = by_id(shingles.near_duplicates(documents, "doc_id"))
    assert found[8].component_id == 7 and found[11].component_id == 10
    assert all(found[k].component_id == k for k in (1, 2, 3, 4)) and found[3].n_shingles == 0
    assert shingles.one_of_each(documents, "doc_id").count() == len(TEXTS) - 2


def test_no_task_compares_more_than_two_blocks(spark, monkeypatch):
    block = 40

    class Watched(shingles.TokenGroups):
        def __init__(self, sets, percent):
            assert len(sets) <= 3 * block  # two blocks, which a hash fills unevenly
            super().__init__(sets, percent)

    monkeypatch.setattr(shingles, "BLOCK", block)
    monkeypatch.setattr(shingles, "TokenGroups", Watched)
    # One template with some words of each text's own: alike, but below the threshold.
    template = " ".join(f"common{i}" for i in range(400))
    rows = [(i, template + "".join(f" own{i}x{k}" for k in range(80))) for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(0, 400, 40)]
    found = by_id(shingles.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id"))
    assert all(r.component_id == k % 1000 for k, r in found.items())


def test_bands_follow_the_threshold():
    for percent in (50, 80, 85, 100):
        bands = len(shingles.band_factors(percent)) // shingles.ROWS
        assert (1 - (percent / 100) ** shingles.ROWS) ** bands <= 1e-5


def test_toxicity_learns_words_and_weighs_clauses(spark):
    bad = [(i, f"clause {i}. you are a blorp{'' if i % 2 else ' and a zugg'} today", 1) for i in range(30)]
    good = [(100 + i, f"clause {i}. you are a friend and a helper today", 0) for i in range(60)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(bad + good, "doc_id long, text string, toxic int"))
    scorer = toxicity.Scorer(lexicon)
    assert "blorp" in lexicon.words and scorer.score("you blorp") > scorer.score("he was not called a blorp") > 0
    assert scorer.score("") == 0 == scorer.score("a friend")


def test_threat_verbs_do_not_condemn_long_clean_texts(spark):
    bad = [(i, f"clause {i}. they will stab you", 1) for i in range(30)]
    good = [(100 + i, f"clause {i}. they will beat you to the station", 0) for i in range(60)]
    scorer = toxicity.Scorer(toxicity.fit_lexicon(spark.createDataFrame(bad + good, "doc_id long, text string, toxic int")))
    report = "They beat the visitors. People shoot at the goal, and he can destroy and hurt any defence. "
    assert scorer.score(report * 200) < toxicity.LIMIT <= scorer.score("He will stab you.")


def test_main_text_by_host_consensus(spark):
    page = ("<html><body><nav>menu</nav><div class='post-{}'><h1>T &amp; x</h1><p>Body  text of page {} is here.<p>More</div>"
            "<div class=comments><p>A very long comment that no one should ever see in the text of a page.</p></div></body></html>")
    rows = [(i, f"http://a.example/{i}", page.format(i, i)) for i in range(3)] + [(9, None, None)]
    found = by_id(html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id"), "page_id")
    assert found[1].text == "T & x\nBody text of page 1 is here.\nMore" and found[9].text == ""
    assert "comment" not in found[2].text


def test_snapshots_collapse(spark):
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t}") for c, n in ((1, 2), (2, 4), (3, 4)) for t in range(n)]
    turns += [(4, 0, None, None), (None, 0, "user", "lost")]
    found = conversations.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.conv_id for r in found) == [2, 4]


def test_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    all_rows = np.concatenate([base, base + draw.normal(size=base.shape) * 0.1, base[:5]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(all_rows)] + [(900, None, 1), (901, [0.0] * 16, 1), (902, base[0].tolist(), None)]
    found = by_id(vectors.near_duplicates(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label"), "id")
    unit = all_rows / np.linalg.norm(all_rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(links))) >= 0.9 * links.sum()
    assert all(found[i].n_links <= n for i, n in enumerate(links)) and all(found[i].n_links == 0 for i in (900, 901, 902))


def test_language_model_prefers_the_target(spark):
    texts = [(i, "alpha beta gamma delta " * 5) for i in range(10)] + [(50 + i, "junk noise static hiss " * 5) for i in range(10)] + [(99, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = by_id(language_model.cross_entropy_difference(rows, rows.filter("doc_id < 5"), "doc_id"))
    assert found[7].difference < found[55].difference and found[99].n_words == 0 and found[99].difference == 0


def test_empty_tables(documents):
    none = documents.limit(0)
    for result in (repeats.remove_repeats(none, "doc_id"), pieces.encode(none, "doc_id"), quality.judge(none),
                   packing.packed(none), shingles.near_duplicates(none, "doc_id"),
                   language_model.cross_entropy_difference(none, none, "doc_id")):
        assert result.count() == 0
