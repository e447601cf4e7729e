"""Fill-in-the-middle texts, fingerprints and vector codes against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from souqlens.llm import fill_middle, similar_prints, vector_codes

SPACE = r"\x20\x09-\x0D"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ---------------------------------------------------------------- fill in the middle


def expected_middle(doc_id, text: str | None, units: str) -> tuple:
    text = text or ""
    found = re.findall(units, text, re.DOTALL)
    n = len(found)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(found[:a]), "".join(found[a:b]), "".join(found[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), output


@pytest.mark.parametrize("between, units", [("words", rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"), ("characters", ".")])
def test_middles_move_to_the_end(spark, corpus, odd_rows, between, units):
    texts = list(corpus[1].values()) + ["has <S> inside " * 3, "  lead and trail \n", "é漢𝔘 " * 50, "𝔘", "\t "] * 4
    rows = list(enumerate(texts)) + [(None, "no id at all"), (3, "ids repeat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    made = fill_middle.fill_in_middle(docs, between=between)
    found = made.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == sorted((expected_middle(i, t, units) for i, t in rows), key=repr)
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert sorted((r.doc_id or -1, r.restored) for r in found) == sorted((i or -1, t or "") for i, t in rows)
    assert fill_middle.fill_in_middle(odd_rows).count() == 7


def test_no_texts_to_rearrange(no_rows):
    assert fill_middle.fill_in_middle(no_rows).count() == 0
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(no_rows, between="lines")


# ---------------------------------------------------------------- fingerprints


def expected_print(text: str | None) -> int:
    words = re.findall(rf"[^{SPACE}]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_within(prints: list[int], bits: int) -> dict[int, int]:
    """The least linked print of each, from all pairs."""
    group = {p: p for p in prints}
    for a in group:
        for b in group:
            if group[a] != group[b] and (a ^ b).bit_count() <= bits:
                low, high = sorted((group[a], group[b]))
                group = {p: low if g == high else g for p, g in group.items()}
    return group


def test_similar_documents(corpus, odd_rows, no_rows):
    docs, texts = corpus
    prints = {i: expected_print(t) for i, t in texts.items()}
    group = groups_within(list(prints.values()), 4)
    least: dict[int, int] = {}
    for i in sorted(prints):
        least.setdefault(group[prints[i]], i)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_prints.similar_documents(docs).collect()}
    assert found == {i: (f"{p:016x}", least[group[p]]) for i, p in prints.items()}
    odd = [(r.doc_id, r.component_id) for r in similar_prints.similar_documents(odd_rows).collect()]
    assert sorted(odd, key=repr) == sorted([(None, 4), (None, 4), (4, 4), (4, 4), (4, 4), (None, 2), (2, 2)], key=repr)
    assert similar_prints.similar_documents(no_rows).count() == 0


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    text = " ".join(f"Word{i % 50}" for i in range(403))
    whole = similar_prints.fingerprint(text.encode())
    monkeypatch.setattr(similar_prints, "WORDS_AT_ONCE", 2)
    assert similar_prints.fingerprint(text.encode()) == whole
    assert whole % 2**64 == expected_print(text)


def clustered_prints(rng: random.Random) -> list[int]:
    """Numbers around a few centres, in chains and far apart from each other."""
    centres = [rng.getrandbits(64) for _ in range(6)]
    flipped = lambda p, n: p ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = [flipped(rng.choice(centres), rng.choice([1, 2, 3, 5, 6, 7])) for _ in range(400)]
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flipped(chain[-1], 4))
    return list(dict.fromkeys(prints + chain + [0, 2**64 - 1, 2**63]))


@pytest.mark.parametrize("most_rows", [1 << 18, 8])
def test_prints_within_four_bits(spark, most_rows):
    # With few rows per task, the large nodes of the trie are cut into blocks.
    prints = clustered_prints(random.Random(4))
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    found = similar_prints.similar_fingerprints(df, most_rows=most_rows).collect()
    members: dict[int, set] = defaultdict(set)
    for p, g in groups_within(prints, 4).items():
        members[g].add(signed(p))
    assert {r.fingerprint: r.component for r in found} == {p: min(group) for group in members.values() for p in group}
    assert len(found) == len(prints) > len(members) > 5


# ---------------------------------------------------------------- vector codes


def expected_codes(rows: list[tuple], n_entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    whole = {i: [int(np.floor(x * 1024)) for x in v] for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // 4
    parts = {i: [v[p * width:(p + 1) * width] for p in range(4)] for i, v in whole.items()}
    books = [[parts[i][p] for i in sorted(parts)[:n_entries]] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda part, book: min(range(len(book)), key=lambda k: far(part, book[k]))
    for _ in range(rounds):
        for p in range(4):
            own = defaultdict(list)
            for i in parts:
                own[best(parts[i][p], books[p])].append(parts[i][p])
            books[p] = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else e for k, e in enumerate(books[p])]
    coded = {i: [best(parts[i][p], books[p]) for p in range(4)] for i in parts}
    errors = {i: sum(far(parts[i][p], books[p][coded[i][p]]) for p in range(4)) for i in parts}
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += errors.get(i, 0)
    return {i: (bytes(coded[i]), errors[i], by_label[label]) for i, _, label in rows if i in parts}, np.array(books)


def test_vector_codes(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5, -0.25]) for _ in range(12)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(50)]  # repeated vectors
    rows += [(-1, None, 1), (-2, [0.1] * 11 + [None], 2), (-3, [float("nan")] * 12, 1), (-4, [float("-inf")] * 12, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    expected, expected_books = expected_codes(rows, 16, 3)
    for leaves in (512, 7):
        monkeypatch.setattr(vector_codes, "LEAVES", leaves)
        coded, books = vector_codes.compress_vectors(df, n_entries=16, rounds=3)
        assert (books == expected_books).all()
        assert {r.vec_id: (bytes(r.code), r.error, r.label_error) for r in coded.collect()} == expected


def test_few_and_extreme_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int, code string, id int"
    none, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert none.count() == 0 and books.size == 0
    rows = [(1, [1e30, -1e30, 0.0, 0.5], None, "x", 1), (1, [1e30, -1e30, 0.0, 0.5], None, "x", 1), (None, [0.0] * 4, 3, "x", 1)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema))
    assert books.shape == (4, 3, 1) and [r.error for r in coded.collect()] == [0, 0, 0]
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 5, 1, "", 1)], schema))
