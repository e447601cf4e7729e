"""Vectors as short codes (product quantisation).

Vectors are cut into parts, and each part is replaced by the number of the nearest entry
in a codebook for its position. Codebooks are learned in rounds: parts are assigned to
their nearest entries, and each entry moves to the mean of its parts.

The distinct parts of a batch form a trie, in which parts that begin with the same numbers
share the way from the root. It is walked from left to right in stretches of leaves. Each
node holds its distances to all entries over the dimensions so far, so what parts have in
common is added up once. All numbers are whole, so results do not depend on partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqlens.llm.common import stored
from souqlens.operators.joins import broadcast_if, is_small, join_null_safe

# Components are whole multiples of 1/SCALE, and count as no more than LARGEST of them.
SCALE = 1024
LARGEST = 1 << 24
# Leaves of the trie that are walked at once.
LEAVES = 512


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """`id`, `label` and `vector` in whole numbers, without vectors that are missing or
    hold a missing or non-finite component."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(vector_col, lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * SCALE))).cast("int"))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled.alias("vector"))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and the squared
    distance to it. `parts` are distinct and in lexicographic order."""
    width = parts.shape[1]
    far = 2 * max(np.abs(parts).max(), np.abs(entries).max()) + 1
    kind = np.int32 if width * int(far) ** 2 < 2**31 else np.int64
    parts, entries = parts.astype(kind), np.ascontiguousarray(entries.T, dtype=kind)
    # The first dimension in which a part leaves the way of the one before.
    leaves_at = np.append(0, (parts[1:] != parts[:-1]).argmax(axis=1))
    codes, errors = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)
    for start in range(0, len(parts), LEAVES):
        stretch, branch = parts[start:start + LEAVES], leaves_at[start:start + LEAVES].copy()
        branch[0] = 0
        nodes, distances = np.zeros(1, dtype=np.int64), np.zeros((1, entries.shape[1]), dtype=kind)
        for dimension in range(width):
            children = np.flatnonzero(branch <= dimension)
            step = stretch[children, dimension, None] - entries[dimension]
            if len(children) > len(nodes):
                distances = distances[np.searchsorted(nodes, children, side="right") - 1]
            distances += step * step
            nodes = children
        codes[start:start + LEAVES] = distances.argmin(axis=1)
        errors[start:start + LEAVES] = distances.min(axis=1)
    return codes, errors


def _parts(batch: pa.RecordBatch, width: int, n_parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each position: the distinct parts in order, which of them each row has, and how
    many rows have each."""
    vectors = batch.column("vector")
    if (np.asarray(vectors.value_lengths()) != width * n_parts).any():
        raise ValueError(f"all vectors must have {width * n_parts} components")
    whole = np.asarray(vectors.flatten()).reshape(-1, n_parts, width)
    for position in range(n_parts):
        yield np.unique(whole[:, position], axis=0, return_inverse=True, return_counts=True)


def learn_codebooks(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks for the vectors of `whole_vectors`: an array (part, entry, component).

    They start as the parts of the vectors with the `n_entries` smallest ids (equal ids in
    the order of the vectors, missing ones last) and have fewer entries if there are fewer
    vectors. Means are rounded down; entries without parts stay as they are. All vectors
    must have the same number of components, a multiple of `n_parts`.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(n_entries).select("vector").collect()
    if not first:
        return np.empty((n_parts, 0, 0), dtype=np.int64)
    if len(first[0].vector) % n_parts:
        raise ValueError(f"{len(first[0].vector)} components cannot be cut into {n_parts} equal parts")
    books = np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2)
    width = books.shape[2]

    def sums_with(books: np.ndarray) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The sum of each component, and in the last place the number of parts.
            sums = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)
            for batch in batches:
                for position, (parts, _, copies) in enumerate(_parts(batch, width, n_parts)):
                    codes, _ = nearest(parts, books[position])
                    np.add.at(sums[position], codes, np.column_stack((parts, np.ones_like(copies))) * copies[:, None])
            places = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "value"])

        return vectors.select("vector").mapInArrow(add_up, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))

    for _ in range(rounds):
        sums = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)
        for place, value in sums_with(books).collect():  # as many rows as the codebooks have numbers
            sums.flat[place] = value
        used = sums[..., -1:] > 0
        books = np.where(used, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """`id`, `label`, `code` (one byte per part, at most 256 entries) and `error`, the
    squared distance between the vector and what the code stands for."""
    n_parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.empty((len(batch), n_parts), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for position, (parts, which, _) in enumerate(_parts(batch, width, n_parts) if len(batch) else ()):
                found, far = nearest(parts, books[position])
                codes[:, position] = found[which]
                errors += far[which]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                names=["id", "label", "code", "error"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    return vectors.mapInArrow(assign, f"id {kinds['id']}, label {kinds['label']}, code binary, error long")


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks that turn codes back into vectors.

    Returns the id, `code`, `error` and `label_error` (the errors of all vectors with the
    same label added up; those without a label are one group). Vectors that are missing or
    hold a missing or non-finite component are left out; components beyond 16,384 count as
    that. Repeated rows are coded alike; an empty table gives an empty result.
    """
    whole = stored(whole_vectors(vectors, id_col, vector_col, label_col), "whole-vectors")
    books = learn_codebooks(whole, n_parts, n_entries, rounds)
    coded = stored(encode(whole, books), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    found = join_null_safe(coded, broadcast_if(by_label, is_small(by_label)), ["label"])
    return found.select(F.col("id").alias(id_col), "code", "error", "label_error"), books
