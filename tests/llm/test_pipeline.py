"""The corpus pipeline from end to end on a small made-up corpus, and on an empty one."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_models import text_in

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module", autouse=True)
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def test_documents_with_copies_and_odd_rows(spark, tmp_path):
    rng = random.Random(11)
    texts = [(i, text_in(lang, rng, 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    repeated = [texts[0]] * 3  # one document that arrives three more times
    copies = [(100 + i, texts[i][1] + " extra", texts[i][2]) for i in range(10)]
    odd = [(200, None, "aa"), (201, "", None), (202, "12 34 %", None), (None, None, None)]
    rows = [(i, t, lang, rng.choice(["s", "t", None]), None) for i, t, lang in texts + repeated + copies + odd]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Later copies lose their only line, and texts without a letter have no language.
    assert {p.doc_id for p in pieces if p.length > 1} == {i for i, _, _ in texts}
    assert not {200, 201, 202, None} & {p.doc_id for p in pieces}
    used: Counter = Counter()
    for p in pieces:
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 2048


def test_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
