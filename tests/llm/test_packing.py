"""Token ids of invented texts against the tokenizers library, and how often words are encoded."""

import os
import random

import numpy as np
import pyarrow as pa

from martwright.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for this test: letters, marks, white space and special names that meet in odd ways.
PARTS = ["a", "B", "é", "É", "é", "J̌", "'s", "<", "<|endoftext|>", "<|ENDOFTEXT|>", ".", "-]", "\\^", "=", "̸", "×", "ª", "İ", "Σ", "漢",
         "1", "the", "ing", " ", " ", "\n", "\x0b", "\x1c", "\x85", "\xa0", "　", "\x00"]


def test_ids_are_those_of_the_library():
    from tokenizers import Tokenizer

    draw = random.Random(4)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(14))) for _ in range(5_000)]
    expected = [np.array(e.ids, np.uint32).tobytes() for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    assert packing.load_tokenizer(PATH)(pa.array(texts)).to_pylist() == expected


def test_equal_words_are_encoded_once():
    asked = []

    def encode(words):
        asked.extend(words)
        return [w.encode() * 2 for w in words]

    assert packing.each_once(encode, pa.array(["b", "a", "b", "", "a"])).to_pylist() == [b"bb", b"aa", b"bb", b"", b"aa"]
    assert asked == ["b", "a", ""]
