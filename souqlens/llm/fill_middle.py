"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model trained on them learns to write what belongs between a given start and end.
Cuts fall between words or between characters. Texts are cut as bytes, while cuts between
characters and the reported lengths count characters. Most characters are one byte, so
only the others are recorded, with the bytes they have in excess; everything between them
is arithmetic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqlens.llm.common import text_of
from souqlens.llm.hashing import text_groups

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
MARKERS = ("<P>", "<S>", "<M>")
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


class CharacterPlaces:
    """Converts places in a UTF-8 text between bytes and characters."""

    def __init__(self, data: np.ndarray):
        # The first byte of a longer character tells how many follow it.
        self.bytes = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes]
        self.excess = np.append(0, np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0)))
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self.excess[np.searchsorted(self.characters, places)]


def word_ends(data: np.ndarray) -> np.ndarray:
    """The end of each word, and the end of the text if white space follows the last one."""
    inside = ~SPACES[data]
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    return ends if not len(data) or inside[-1] else np.append(ends, len(data))


def draws(id_col: str, seed: int) -> Column:
    """Four numbers below 2**32 for a document, from its id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42, between: str = "words", markers: tuple[str, str, str] = MARKERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One training text per document, `percent` of them with the middle at the end.

    `between` is "words" (white space belongs to the word after it) or "characters".
    `markers` introduce the prefix, the suffix and the middle. The form `psm` is prefix,
    suffix, middle; `spm`, which `suffix_first_percent` of the rearranged texts get, begins
    with the suffix. Returns the id, `n` (words or characters), `form`, `prefix_chars` and
    `middle_chars` (NULL for plain texts) and `output`.

    Missing and empty texts, and those that contain a marker, stay as they are (`plain`);
    a missing text gives an empty one. Any part may be empty. The draws depend on the id
    alone, so rows with equal ids are cut by the same draws, as are all without one.
    """
    if between not in ("words", "characters"):
        raise ValueError(f"texts are cut between words or characters, not {between}")
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)

    def rearranged(text: bytes, drawn: list[int]) -> tuple:
        data = np.frombuffer(text, dtype=np.uint8)
        places = CharacterPlaces(data)
        ends = word_ends(data) if between == "words" else None
        n = int(places.to_characters(np.array([len(data)]))[0]) if ends is None else len(ends)
        if not text or drawn[2] % 100 >= percent or any(m in text for m in (prefix_mark, suffix_mark, middle_mark)):
            return n, PLAIN, None, None, text
        cuts = np.sort(np.array(drawn[:2]) % (n + 1))
        if ends is None:
            in_characters, (a, b) = cuts, places.to_bytes(cuts)
        else:
            a, b = np.append(0, ends)[cuts]
            in_characters = places.to_characters(np.array([a, b]))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        sizes = int(in_characters[0]), int(in_characters[1] - in_characters[0])
        if drawn[3] % 100 < suffix_first_percent:
            return n, SUFFIX_FIRST, *sizes, b"".join((suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle))
        return n, PREFIX_FIRST, *sizes, b"".join((prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for first, texts in text_groups(batch):
                drawn = batch.column("drawn").slice(first, len(texts)).to_pylist()
                columns = zip(*map(rearranged, texts, drawn))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(texts)), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"), draws(id_col, seed).alias("drawn"))
    made = texts.mapInArrow(rearrange, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return made.withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of an output of `fill_in_middle`."""
    part = F.split(output, "|".join(re.escape(m) for m in markers), -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
        .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
