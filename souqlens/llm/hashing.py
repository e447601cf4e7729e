"""Hashes of byte strings inside texts, for whole batches of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BYTE_VALUES = np.random.default_rng(20251).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
TEXTS_AT_ONCE = 1_000_000
# Groups of texts have about that many bytes, unless a single text has more.
USUAL_SIZE = 1 << 21


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    """The first powers of a base; those that most groups of texts need are kept."""
    return _made_powers(base, USUAL_SIZE)[:size] if size <= USUAL_SIZE else _made_powers.__wrapped__(base, size)


@cache
def _made_powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Substrings:
    """Hashes any substring of some bytes in constant time, from running sums."""

    def __init__(self, data: np.ndarray):
        self.back = _powers(pow(BASE, -1, 2**64), len(data) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data))))

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the bytes from each start to its end; equal strings have equal ones."""
        # The sum over a string is shifted back by its start.
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + np.asarray(lengths).astype(np.uint64))


def text_groups(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[bytes]]]:
    """Runs of rows whose texts are handled together, as (first row, texts)."""
    first, size, texts = 0, 0, []
    for row, text in enumerate(batch.column(column)):
        texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(texts[-1])
        if size >= TEXTS_AT_ONCE:
            yield first, texts
            first, size, texts = row + 1, 0, []
    if texts:
        yield first, texts
