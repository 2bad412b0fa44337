"""Encoding with a model that has a compiled character map, against the library itself."""

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from martwright.llm import pieces

# Invented texts with full-width letters, ligatures, combining accents and odd spaces.
TEXTS = ["ｆｕｌｌ　ｗｉｄｔｈ", "ﬁne  été ½ ", "  plain  words ", "", "①②\tㇷ゚ x y", "▁ mark"]


@pytest.mark.parametrize("trims", [False, True])
def test_normalised_pieces_match_the_library(scratch, trims):
    model, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(pieces.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    rules.ParseFromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trims
    with open(f"{scratch}/mapped.model", "wb") as file:
        file.write(model.SerializeToString())
    library = SentencePieceProcessor(model_file=f"{scratch}/mapped.model")
    for text, found in zip(TEXTS, pieces.PieceModel(f"{scratch}/mapped.model").encode(TEXTS), strict=True):
        ids, starts, ends = found.tolist()
        assert ids == library.encode(text), text
        assert starts == sorted(starts) and max(ends, default=0) <= len(text.encode())
