"""Language, quality, secrets, packing, mixing and shards on small made-up corpora."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from souqlens.llm import language, mixing, packing, quality, secrets, shards
from souqlens.llm.tokens import PieceEncoder

SYLLABLES = {"aa": ["ba", "ket", "mon", "ti", "lo"], "bb": ["schu", "wig", "ern", "ost", "fah"], "cc": ["ñez", "ío", "que", "gar", "ull"]}


def text_in(lang: str, rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words))


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(texts: list[str | None], vocabulary: str) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_language_of_held_out_texts(spark, no_rows):
    rng = random.Random(1)
    rows = [(i, text_in(lang, rng, 40), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34 %", None), (902, "", None)], "doc_id long, text string, lang string")
    samples = language.language_samples(docs.where("doc_id < 90"))
    found = {r.doc_id: r for r in language.identify_language(docs, samples).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[90:]) >= 0.97 * len(rows[90:])
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.keep_identified(docs, samples).columns == docs.columns
    assert language.keep_identified(no_rows, language.language_samples(no_rows)).count() == 0


def test_rules_find_noisy_texts(spark, no_rows):
    rng = random.Random(2)
    good = [text_in("aa", rng, 60) for _ in range(200)]
    noisy = [" ".join(rng.choice([w, "#$%|", "<&>"]) for w in text_in("aa", rng, 60).split()) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + noisy)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    rules = quality.learn_rules(quality.labelled_sample(docs.where("doc_id % 2 = 0"), labels))
    held_out = quality.judge_quality(docs.where("doc_id % 2 = 1"), rules).collect()
    assert all((r.rule > 0) == (r.doc_id >= 200) for r in held_out)
    assert quality.learn_rules([]) == []
    assert quality.judge_quality(no_rows, []).count() == 0


def test_statistics_of_odd_texts(spark):
    texts = [None, "", " \n ", "a b\na b\n\nx", "one two three four five six seven eight nine " * 2, "é#$ 漢"]
    found = quality.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [
        (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (5, 5, 0, 1, 0), (18, 72, 0, 0, 18), (2, 4, 2, 0, 0),
    ]


def test_secrets(spark, odd_rows):
    # All credentials here are made up for the test.
    rng = random.Random(3)
    draw = lambda n: "".join(rng.choices("ABCDEFGHJKMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=n))
    texts = [f"{text_in('aa', rng, 30)} token = \"{draw(24)}\" {text_in('bb', rng, 30)}" for _ in range(80)]
    hidden = draw(32)
    odd = [f"ñ key {hidden} end", "wigernostfahschuwigern bakettiketmonbaketlo", "password=abc secret: hunter22", None, "AKIA" + "Q7" * 8]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id int, text string")
    ratios = secrets.train_models(secrets.labelled_strings(docs.where("doc_id < 80")))
    found = {r.doc_id: r for r in secrets.find_secrets(docs, ratios).collect()}
    spans = lambda i: [(s.kind, s.start, s.end) for s in found[i].known + found[i].random]
    assert all([s.kind for s in found[i].known] == ["assign"] for i in range(80))
    assert spans(80) == [("random", 6, 38)]
    assert spans(81) == [] and spans(83) == []
    assert spans(82) == [("assign", 13, 29)]
    assert spans(84) == [("access", 0, 20)]
    assert secrets.find_secrets(odd_rows, ratios).count() == 7


def test_random_strings_are_told_from_identifiers(spark, sf001):
    # The random strings are made up for the test.
    rng = random.Random(8)
    alphabets = ["abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]
    drawn = ["".join(rng.choices(alphabets[i % 2], k=rng.randint(20, 48))) for i in range(200)]
    identifiers = """HttpServletRequestWrapper AbstractBeanFactoryPostProcessor InternalServerErrorException getElementsByClassName
        /usr/local/share/applications node_modules/typescript/lib /var/log/nginx/access max_connection_pool_size user_id_to_session_map
        DEFAULT_REQUEST_TIMEOUT_MS Content-Transfer-Encoding XMLHttpRequestEventTarget 2025-12-08T10-15-30 internationalization
        signature________________ ======================== ------------------------ //////////////////////// total+++++++++++++++++++""".split()
    ratios = secrets.train_models(secrets.labelled_strings(spark.read.parquet(f"{sf001}/documents.parquet")))
    texts = spark.createDataFrame(list(enumerate(drawn + identifiers)), "doc_id int, text string")
    found = {r.doc_id for r in secrets.find_secrets(texts, ratios).where("size(random) > 0").collect()}
    assert len([i for i in found if i < 200]) >= 190
    assert [identifiers[i - 200] for i in found if i >= 200] == []


def test_packing_keeps_every_id(corpus, odd_rows, no_rows, vocabulary):
    docs, texts = corpus
    pieces = packing.pack_documents(docs, vocabulary, length=256, open_sequences=8).collect()
    expected = dict(zip(texts, ids_of(list(texts.values()), vocabulary)))
    by_doc: dict[int, list] = {}
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == expected.keys()
    for i, ids in expected.items():
        at = 0
        for k, p in enumerate(sorted(by_doc[i], key=lambda p: p.piece)):
            data = np.array(ids[p.start:p.start + p.length], dtype="<u4").tobytes()
            assert (p.piece, p.start, p.ids_crc32) == (k, at, zlib.crc32(data))
            assert p.length == 256 or k == 0
            at += p.length
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert len(by_sequence) <= 1.05 * sum(map(len, expected.values())) / 256 + 8
    assert packing.pack_documents(odd_rows, vocabulary).count() == 7
    assert packing.pack_documents(no_rows, vocabulary).count() == 0


def test_special_strings_are_one_token(spark, vocabulary):
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a <|endoftext|><|endoftext|>", "<|endof text|> 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.length, r.ids_crc32) for r in packing.token_pieces(docs, vocabulary).collect()}
    assert found == {i: (len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())) for i, ids in enumerate(ids_of(texts, vocabulary))}


def test_copies_are_spread_over_sequences(spark, vocabulary):
    rng = random.Random(9)
    texts = [text_in("aa", rng, 20) for _ in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts) for _ in range(4)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, vocabulary, length=512).collect()
    shared = Counter((p.doc_id, p.sequence_id) for p in pieces)
    assert len(pieces) == 400 and sum(n - 1 for n in shared.values()) < 100


def test_budget_flows_to_siblings_first():
    supply = {("a", "x"): 100, ("a", "y"): 100, ("b", "z"): 1000}
    # x may give 100; what it lacks goes to y, and b gets no more than its half.
    assert mixing.share_out(300, supply, {("a",): 1, ("b",): 1, ("a", "x"): 4, ("a", "y"): 1}, 1) == {("a", "x"): 100, ("a", "y"): 50, ("b", "z"): 150}
    # Only when both are used up does the rest go to b.
    assert mixing.share_out(600, supply, {("a",): 1, ("b",): 1}, 1) == {("a", "x"): 100, ("a", "y"): 100, ("b", "z"): 400}


def test_mixing_meets_its_budget(corpus, no_rows):
    docs, texts = corpus
    words = {i: max(1, len((t or "").split())) for i, t in texts.items()}
    all_kept = mixing.mix(docs, ["lang", "source"], {("en",): 0.5, ("de",): 0.25, (None,): 0.25}).collect()
    assert {r.doc_id for r in all_kept} == set(texts)
    assert Counter(r.epoch for r in all_kept)[0] == len(texts)
    named = mixing.mix(docs.withColumnRenamed("word", "Epoch"), ["lang"], {})
    assert named.columns[-2:] == ["Epoch", "epoch_"] and named.count() == len(texts)
    half = mixing.mix(docs, ["lang", "source"], {}, total_tokens=sum(words.values()) / 2, epoch_col=None)
    assert half.columns == docs.columns
    got: Counter = Counter()
    for r in half.collect():
        got[r.lang, r.source] += words[r.doc_id]
    for leaf, tokens in got.items():
        own = [words[i] for i in texts if (["en", "de", None][i % 3], f"s{i % 4 // 2}") == leaf]
        assert sum(own) / 2 <= tokens < sum(own) / 2 + max(own)
    assert mixing.mix(no_rows, ["lang"], {}).count() == 0


def test_shards_hold_every_id_once(corpus, no_rows, tmp_path, vocabulary):
    docs, texts = corpus
    files = shards.write_shards(docs, f"file://{tmp_path}/a", vocabulary, length=64, per_shard=100).orderBy("shard").collect()
    data = np.concatenate([np.fromfile(f.path, dtype="<u2") for f in files])
    assert [f.first_place for f in files] == [100 * k for k in range(len(files))]
    assert all(f.n_sequences == 100 for f in files[:-1]) and len(data) % 64 == 0
    extra = Counter(data.tolist())
    extra.subtract(i for ids in ids_of(list(texts.values()), vocabulary) for i in ids)
    assert {i for i, n in extra.items() if n} <= {0}
    assert shards.write_shards(no_rows, f"file://{tmp_path}/b", vocabulary).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 17, 4097])
def test_places_are_a_permutation(n):
    assert sorted(shards.shuffled_places(np.arange(n), n, 7)) == list(range(n))


def test_new_words_are_encoded_together(vocabulary):
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    # Made-up words, and strings at which the cut into pieces is easy to get wrong.
    odd = [" ", "  ", "\n", "\t", "'s", "'ll", "'", "'r", "a", "é", "漢字", "½", "12", "#$", "\u3000", "\x85", "<|endoftext|>", "𝔘", "\x1c"]
    rng = random.Random(9)
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 9))) for _ in range(2000)]
    encoder = PieceEncoder(vocabulary, 0)
    ids, starts = encoder.joined([t.encode() for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == ids_of(texts, vocabulary)

    encoder.tokenizer = Counted(encoder.tokenizer)
    words = " ".join(f"{text_in('aa', rng, 1)}{text_in('bb', rng, 1)}" for _ in range(20_000))
    assert encoder.joined([words.encode()])[0].tolist() == ids_of([words], vocabulary)[0]
    assert encoder.tokenizer.texts < 20
