"""Encode texts chunk by chunk, remembering the token ids of chunks already seen."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa

REMEMBERED = 200_000
TOGETHER = 64


class ChunkIds:
    """Token ids of chunks as packed bytes; ``encode`` is asked only for chunks not lately seen.

    Two generations are kept.  When the younger holds ``REMEMBERED`` chunks the older is forgotten,
    so memory stays bounded on any input and frequent chunks stay known.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[bytes]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, parts: list[list[str]]) -> None:
        """Make sure that the younger generation holds the chunks of all ``parts``."""
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(parts)))
        if new:
            if len(self.known) > REMEMBERED:
                self.older, self.known = self.known, {}
                new = set(chain.from_iterable(parts))
            unseen = [c for c in new if c not in self.older]
            self.known.update((c, self.older[c]) for c in new if c in self.older)
            self.known.update(zip(unseen, self.encode(unseen), strict=True))

    def chunks(self, chunks: list[str]) -> list[bytes]:
        """The packed ids of each chunk."""
        self.learn([chunks])
        return list(map(self.known.__getitem__, chunks))

    def texts(self, texts: Sequence[str], split: Callable[[str], list[str]]) -> Iterator[bytes]:
        """The packed ids of each text; a few texts at a time share one call for what is new."""
        for at in range(0, len(texts), TOGETHER):
            parts = [split(t) for t in texts[at:at + TOGETHER]]
            self.learn(parts)
            for chunks in parts:
                yield b"".join(map(self.known.__getitem__, chunks))


def byte_letters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that little is held as Python objects at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 5_000) -> Iterator[pa.Table]:
    """Batches that come sorted by ``group``, joined and cut so that no group is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            groups = table["group"].to_numpy()
            cut = int(np.flatnonzero(groups != groups[-1])[-1]) + 1 if groups[0] != groups[-1] else 0
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def int_lists(values: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """An Arrow array of int lists: ``values`` cut into rows of these sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes], dtype=np.int32)), pa.array(values.astype(np.int32)))
