"""Copies, near copies, repeated lines and passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from souqlens.llm.exact_copies import exact_copies
from souqlens.llm.lines import by_rarity, drop_repeated_lines, shingle_levels, shingles
from souqlens.llm.near_copies import drop_near_copies, near_copies
from souqlens.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str) -> frozenset:
    words = WORD.findall(text)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return 100 * len(a & b) >= 75 * len(a | b) > 0


def test_exact_copies_match_the_reference_sql(spark, corpus):
    from pathlib import Path

    import souqlens.llm

    docs, texts = corpus
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(docs).collect()}
    documents = docs.select("doc_id", "text").toPandas()
    sql = (Path(souqlens.llm.__file__).parent / "sql/exact_copies.sql").read_text()
    assert found == {r[0]: tuple(r[1:]) for r in duckdb.sql(sql).fetchall()}
    # A filter of one word marks everything as possibly repeated; the result is the same.
    assert found == {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(docs, filter_words=1).collect()}


def near_groups(texts: dict[int, str | None]) -> tuple[dict[int, frozenset], dict[int, int]]:
    """The shingle set and the least linked id of each text, from all pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {i: shingle_set((t or "").translate(lower)) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and similar(sets[a], sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def test_near_copies(corpus):
    docs, texts = corpus
    sets, group = near_groups(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(group.values())


def test_near_copies_around_the_threshold(spark):
    # Edits of one text: most pairs lie close to the threshold, on either side of it.
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    texts = {}
    for i in range(150):
        words = list(base)
        for k in range(rng.choice([1, 2, 3, 4, 5])):
            words[rng.randrange(150)] = f"edit{i}x{k}"
        texts[i] = " ".join(words)
    sets, group = near_groups(texts)
    assert len(set(group.values())) > 5
    found = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_repeated_passages(corpus):
    docs, texts = corpus
    length = 40
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[k:k + length] for b in data.values() for k in range(len(b) - length + 1))
    found = {r.doc_id: r for r in remove_repeats(docs, length).collect()}
    assert len(found) == len(data)
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if counts[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        assert bytes(found[i].kept_bytes) == bytes(x for x, g in zip(b, gone) if not g)
        assert [(s.start, s.end) for s in found[i].removed] == [m.span() for m in re.finditer(b"\1+", gone)]
        assert found[i].n_bytes == len(b)


def test_repeated_lines(corpus):
    docs, texts = corpus
    seen: dict[frozenset, None] = {}
    expected = {}
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            words = shingle_set(line)
            if not any(similar(words, other) for other in seen):
                kept.append(line)
            if words:
                seen[words] = None
        expected[i] = None if text is None else "\n".join(kept)
    left = drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == expected
    assert expected != texts


def test_shingles_that_many_lines_share_come_last(spark):
    found = spark.range(3000).select(F.concat(F.lit("w"), "id").alias("word")).withColumn("shingle", shingles(F.array("word"))[0])
    same, pairs = {}, []
    for r in found.orderBy("shingle").collect():
        other = same.setdefault(r.shingle % 2**16, r)
        if (r.shingle - other.shingle) % 2**18:
            pairs.append((other.word, r.word))
    # The last 16 bits alone don't tell these made-up words apart, the last 18 do.
    assert pairs
    for common, rare in (pairs[0], pairs[0][::-1]):
        texts = spark.createDataFrame([(k, k, common) for k in range(50)] + [(50, 50, rare)], "key long, id long, text string")
        first = lambda word: by_rarity(shingles(F.array(F.lit(word))), shingle_levels(texts))[0]
        assert spark.range(1).select(first(rare) < first(common)).first()[0]


def test_short_lines_with_equal_32_bit_hashes_stay(spark):
    # Made-up lines, chosen because Spark's 32-bit hash of their words is the same.
    texts = {1: "Order 9656 shipped", 2: "Order 287084 shipped", 3: "Order 9656  shipped"}
    hashes = {spark.sql(f"SELECT hash(split('{texts[i]}', ' ')) AS h").first().h for i in (1, 2)}
    assert len(hashes) == 1
    left = drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {1: texts[1], 2: texts[2], 3: ""}


def test_repeated_rows_leave_one_document(spark):
    text = "these are more than five words of one made-up text"
    rows = [(1, text)] * 3 + [(2, text)] * 2 + [(3, "a text of its own")] * 2 + [(4, "")] * 2 + [(5, "once")] + [(None, " ")] * 2 + [(None, "no id")] * 2
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, left.collect())) == {
        (1, text): 1, (3, "a text of its own"): 1, (4, ""): 1, (5, "once"): 1, (None, " "): 2, (None, "no id"): 1,
    }


def test_missing_and_repeated_ids(odd_rows, no_rows):
    copies = exact_copies(odd_rows).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies) == {
        (None, 4, 4, False): 2, (4, 4, 4, True): 2, (4, 4, 1, True): 1, (None, 2, 2, False): 1, (2, 2, 2, True): 1,
    }
    near = near_copies(odd_rows).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in near) == {(None, 4, False): 2, (4, 4, True): 3, (None, None, True): 1, (2, 2, True): 1}
    assert drop_near_copies(odd_rows).count() == 4
    digest = hashlib.sha256(b"").hexdigest()
    assert [hashlib.sha256(r.kept_bytes).hexdigest() == digest for r in remove_repeats(odd_rows).collect()].count(True) == 6
    assert drop_repeated_lines(odd_rows).count() == 7
    for operator in (exact_copies, near_copies, drop_near_copies, remove_repeats, drop_repeated_lines):
        assert operator(no_rows).count() == 0
