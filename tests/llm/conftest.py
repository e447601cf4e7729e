"""Small corpora that the tests build themselves. All texts are made up."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, row string, key int, id string, word string"


def prose(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    words = [f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", ".", ","]) for _ in range(n_words)]
    return "".join(w + rng.choice([" "] * 12 + ["\n", "  "]) for w in words)


@pytest.fixture(scope="session")
def corpus(spark):
    """(DataFrame, {id: text}): prose with copies, near copies, shared passages, odd rows
    and columns whose names the operators might use themselves."""
    rng = random.Random(5)
    texts: list[str | None] = [prose(rng, rng.choice([3, 8, 40, 200, 400])) for _ in range(60)]
    passage = prose(rng, 80)
    for k in range(0, 60, 7):
        texts.append(prose(rng, 30) + passage + prose(rng, 30))
        words = texts[k].split(" ")
        words[len(words) // 2] = "changed"
        texts += [texts[k], " ".join(words), texts[k].upper().replace(" ", " \t", 3)]
    texts += [None, None, "", " \n\t", "é", "one two three", "One  two three", "a" * 3000, "ab " * 900, prose(rng, 20_000), "𝔘nicode ñ 漢字 " * 40]
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4 // 2}", "x", i, None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3), dict(enumerate(texts))


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Rows with missing and repeated ids."""
    text = "the same eight words stand in this text " * 30
    rows = [(None, text), (None, text), (4, text), (4, text), (4, "other words"), (None, None), (2, None)]
    return spark.createDataFrame([(i, t, None, None, "x", 1, None, "y") for i, t in rows], COLUMNS)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], COLUMNS)
