"""Token ids of whole texts.

Each text is cut into the pieces that the byte-level vocabulary never merges across (words
with their leading space, numbers, symbols, white space). A text repeats most of its
pieces, so each task encodes only pieces it has not met and looks up the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from souqlens.llm.hashing import text_groups

# A text with this string is encoded whole, as the string is one token of its own.
SPECIAL = "<|endoftext|>"
# Pieces that a task remembers at most, and the bytes of all of them.
MAX_KNOWN = 400_000
MAX_KNOWN_BYTES = 1 << 24
# The tokenizer returns much more than ids for each piece, so it gets few at a time.
ENCODED_AT_ONCE = 4096
SYMBOL, LETTER, NUMBER, WHITE = range(4)


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point. White space is Unicode's."""
    import regex

    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = ord("-")  # surrogates are no characters
    every = points.tobytes().decode("utf-32-le")
    kinds = np.full(len(every), SYMBOL, dtype=np.uint8)
    for kind, name in ((LETTER, "L"), (NUMBER, "N"), (WHITE, "White_Space")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[run.start():run.end()] = kind
    return kinds


def piece_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks the code points that begin a piece, by the vocabulary's published pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

    `texts` are the places where a text begins; no piece goes beyond a text.
    """
    kinds = character_kinds()[points]
    opens = np.zeros(len(points) + 3, dtype=bool)
    opens[texts] = True
    opens[len(points):] = True
    starts = opens.copy()
    starts[1:len(points)] |= kinds[1:] != kinds[:-1]
    # The last white space before something else stands alone, or joins it if it is a space.
    after = np.flatnonzero((kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & ~opens[1:len(points)]) + 1
    starts[after - 1] = True
    starts[after] = points[after - 1] != ord(" ")
    # An apostrophe that begins a piece takes the endings of English short forms with it.
    quote = np.flatnonzero((points == ord("'")) & starts[:len(points)])
    padded = np.append(points, np.zeros(2, dtype=points.dtype))
    one, two = padded[quote + 1], padded[quote + 2]
    inside = ~opens[quote + 1]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    long = inside & ~opens[quote + 2] & np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    starts[quote[short | long] + 1] = False
    starts[quote[short] + 2] = True
    starts[quote[long] + 3] = True
    return starts[:len(points)]


class PieceEncoder:
    """Encodes texts with one vocabulary file and remembers the ids of pieces.

    Made once per task and dropped with it, so workers that run many tasks don't grow.
    """

    def __init__(self, path: str, end_id: int | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.line_end = self._encoded("\n")[0]
        self._forget()

    def _forget(self) -> None:
        """The ids of known piece k are those from `ends[k]` to `ends[k + 1]`."""
        self.known, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Adds new pieces. Most are encoded together, each on a line of its own, as nothing
        is merged across the end of a line."""
        lines, alone = [], []
        for piece in pieces:
            (alone if piece[-1].isspace() or SPECIAL in piece else lines).append(piece)
        found, sizes = [self.ids], []
        for k in range(0, len(lines), ENCODED_AT_ONCE):
            ids = self._encoded("\n".join(lines[k:k + ENCODED_AT_ONCE]))
            ends = np.flatnonzero(ids == self.line_end)
            sizes.append(np.diff(ends, prepend=-1, append=len(ids)) - 1)
            found.append(np.delete(ids, ends))
        for piece in alone:
            found.append(self._encoded(piece))
            sizes.append([len(found[-1])])
        self.known = pa.concat_arrays([self.known, pa.array(lines + alone, pa.string())])
        self.ids = np.concatenate(found)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes), dtype=np.int64))

    def _pieces(self, texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
        """All pieces of several texts, and where each text starts in them (with the end)."""
        data = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        if data.isascii():
            points, places = np.frombuffer(data, dtype=np.uint8), None
        else:
            points = np.frombuffer(data.decode().encode("utf-32-le"), dtype=np.uint32)
            # A code point starts at each byte that does not continue another.
            places = np.append(np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80), len(data))
        firsts = bounds if places is None else np.searchsorted(places, bounds)
        marks = piece_starts(points, firsts[:-1])
        for k, text in enumerate(texts):
            if SPECIAL.encode() in text:
                marks[firsts[k] + 1:firsts[k + 1]] = False
        starts = np.append(np.flatnonzero(marks), len(points))
        offsets = (starts if places is None else places[starts]).astype(np.int32)
        return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(starts, firsts)

    def joined(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of several texts one after the other, and where each text starts in
        them (with the end as last entry). `end_id` comes after each text."""
        pieces, bounds = self._pieces(texts)
        coded = pieces.dictionary_encode()
        if len(self.known) > MAX_KNOWN or self.known.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        place = pc.index_in(coded.dictionary, value_set=self.known)
        new, before = coded.dictionary.filter(place.is_null()), len(self.known)
        place = np.array(place.fill_null(-1))
        if len(new):
            self._learn(new.to_pylist())
            place[place < 0] = before + np.asarray(pc.index_in(new, value_set=self.known.slice(before)))
        which = place[np.asarray(coded.indices)]
        first = self.ends[which]
        lengths = self.ends[which + 1] - first
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        starts = ends[bounds]
        if self.end_id is not None:
            ids = np.insert(ids, starts[1:], np.uint32(self.end_id))
            starts = starts + np.arange(len(starts))
        return ids, starts

    def groups(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of rows whose texts are encoded together, as (first row, ids, starts)."""
        for first, texts in text_groups(batch):
            yield first, *self.joined(texts)
