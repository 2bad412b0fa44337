"""SentencePiece encoding that keeps, for every piece, the bytes of the source text it stands for.

A text is first normalised: at each place the longest prefix that the model's compiled
character map knows is replaced, and the source position of every character written is noted.
The normalised text is cut where a word begins, because no piece of these models reaches
across that boundary, and each word is encoded once.  The noted positions then carry the
pieces back to byte spans of the source.

A null text counts as an empty one; an empty text has no pieces.  Rows are encoded one by one:
repeated rows give equal results, and columns other than the key and the text are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.chunks import ChunkIds, few_rows, int_lists
from martwright.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 bytes, then the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``text[at:]`` and its replacement."""
        if not self.units:
            return None
        found, node = None, self._child(0, self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


class PieceModel:
    """A SentencePiece model with its normaliser taken apart, so that positions survive."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trims = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        pieces = [p.piece for p in proto.pieces]
        if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces or any(
                p.type == p.USER_DEFINED for p in proto.pieces) or any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p) for p in pieces):
            raise ValueError("only models whose pieces end at word boundaries are supported")
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self.encoder = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown = proto.trainer_spec.unk_id
        self.sizes = np.array([self._sizes("?" if p.type == p.BYTE else p.piece) for p in proto.pieces], np.int32)
        self.words = ChunkIds(self._encode_words)

    @staticmethod
    def _sizes(surface: str) -> tuple[int, int]:
        """Bytes of a piece in the normalised text, and with marks turned back into spaces."""
        return len(surface.encode()), len(surface.replace(SPACE, " ").encode())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """For each word one row per piece: its id and its two sizes."""
        found = self.encoder.encode(words)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        rows = np.column_stack([ids, self.sizes[ids]]).astype(np.int32).tobytes()
        ends = np.cumsum([0, *map(len, found)]) * 12
        packed = [rows[a:b] for a, b in pairwise(ends.tolist())]
        for k in [k for k, x in enumerate(found) if self.unknown in x]:
            pieces = self.encoder.encode(words[k], out_type="immutable_proto").pieces
            packed[k] = np.array([(p.id, *self._sizes(p.surface)) for p in pieces], np.int32).tobytes()
        return packed

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and the source byte that each of its bytes, and its end, came from.

        The positions are None where spaces were marked and nothing else changed, as in most texts.
        """
        if not text:
            return "", None
        if not self.map.units and not self.trims and SPACE not in text:
            return SPACE * self.prefix + text.replace(" ", SPACE), None
        source, parts, at = text.encode(), [], 0
        while at < len(source):
            lead = source[at]
            char = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            length, new = self.map.longest_prefix(source, at) or (char, source[at:at + char])
            parts.append((new, at, at + length))
            at += length
        if self.trims:
            parts = self._single_spaces(parts)
        if not parts:
            return "", None
        if self.prefix:
            parts.insert(0, (b" ", parts[0][1], parts[0][1]))
        written, origin = [], []
        for new, start, end in parts:
            new = new.replace(b" ", SPACE.encode())
            written.append(new)
            origin += range(start, end) if len(new) == end - start else [start] * len(new)
        return b"".join(written).decode(), np.array([*origin, parts[-1][2]], np.int32)

    @staticmethod
    def _single_spaces(parts: list[tuple[bytes, int, int]]) -> list[tuple[bytes, int, int]]:
        """The parts without spaces at both ends, and with one space for each run of them."""
        kept: list[tuple[bytes, int, int]] = []
        after_space = True
        for new, start, end in parts:
            new = new.lstrip(b" ") if after_space else new
            if new:
                kept.append((new, start, end))
                after_space = new.endswith(b" ")
        while kept and kept[-1][0].endswith(b" "):
            new, start, end = kept.pop()
            if new.rstrip(b" "):
                kept.append((new.rstrip(b" "), start, end))
        return kept

    @staticmethod
    def split(normal: str) -> list[str]:
        """The words of a normalised text, each with the marks before it; a line end stands alone."""
        if SPACE * 2 in normal or " " in normal or normal.endswith(SPACE):
            return WORD.findall(normal)
        return normal.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text three rows: the id of each piece, its first source byte, and the source byte after it."""
        normal = [self.normalise(t) for t in texts]
        for (_, origin), packed in zip(normal, self.words.texts([n for n, _ in normal], self.split), strict=True):
            ids, sizes, plain = np.frombuffer(packed, np.int32).reshape(-1, 3).T
            if origin is None:
                ends = np.cumsum(plain, dtype=np.int32) - self.prefix  # the first mark stands for no byte
                starts = ends - plain
                starts[:1] = 0
            else:
                ends = np.cumsum(sizes, dtype=np.int32)
                starts, ends = origin[ends - sizes], origin[ends]
            yield np.stack([ids, starts, ends])


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model, read once in each Python process."""
    return PieceModel(path)


@lru_cache(maxsize=2)
def load_decoder(path: str):
    """The library's own decoder, which needs little memory beside a :class:`PieceModel`."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(df: DataFrame, key: str, text: str = "text", model: str | None = None) -> DataFrame:
    """Per row of ``df``: its key, the piece ids of its text, and where each piece starts and ends in the text's bytes."""
    path = model or default_model()

    def batches(rows):
        known = load_model(path)
        for batch in few_rows(rows):
            found = list(known.encode([t or "" for t in batch.column(1).to_pylist()]))
            all_rows, sizes = np.concatenate([np.empty((3, 0), np.int32), *found], axis=1), [f.shape[1] for f in found]
            lists = [int_lists(row, sizes) for row in all_rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["key", "ids", "starts", "ends"])

    kind = df.schema[key].dataType.simpleString()
    found = df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        batches, f"key {kind}, ids array<int>, starts array<int>, ends array<int>")
    return found.withColumnRenamed("key", key)


def decode(df: DataFrame, key: str, ids: str = "ids", model: str | None = None) -> DataFrame:
    """Per row of ``df``: its key, its piece ids, and the ``text`` they stand for."""
    path = model or default_model()

    def batches(rows):
        decoder = load_decoder(path)
        for batch in few_rows(rows):
            column = batch.column(1)
            # Cut from one array: Arrow's own conversion would make an object for every piece first.
            values, ends = column.values.to_numpy(), column.offsets.to_pylist()
            texts = [decoder.decode(values[a:b].tolist()) if b > a else "" for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["key", "ids", "text"])

    kind = df.schema[key].dataType.simpleString()
    found = df.select(F.col(key).alias("key"), F.col(ids).alias("ids")).mapInArrow(
        batches, f"key {kind}, ids array<int>, text string")
    return found.withColumnsRenamed({"key": key, "ids": ids})


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document, to compare encoders across releases."""
    encoded = encode(read_table(spark, data_dir, "documents"), "doc_id")
    return decode(encoded, "doc_id").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
