"""One ready-made job per operator, over the `documents` table of a folder.

Each job is a function of a session and the folder; vocabulary files are looked up in the
folder that TOKENIZER_DIR names unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.llm import exact_copies as copies
from souqlens.llm import fill_middle, language, lines, mixing, near_copies, packing, quality, repeats, secrets, shards, similar_prints, vector_codes
from souqlens.llm.common import shared_uri
from souqlens.session import new_work_dir
from souqlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# Weights of the languages in the mix, in both domains; other languages and all sources
# keep the proportions they have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
LONG_FORM_WORDS = 1000


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its equal texts."""
    return copies.exact_copies(read_table(spark, folder, "documents"))


def packed(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary_path(vocabulary))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, packed."""
    return packed(read_table(spark, folder, "documents"))


def held_out(id_col: Column) -> Column:
    """A third of the documents, by a checksum of their id, that no model learns from."""
    return F.crc32(id_col.cast("string")) % 3 == 1


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents not held out."""
    docs = read_table(spark, folder, "documents")
    samples = language.language_samples(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_language(docs, samples)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept.

    Very short and very repetitive documents always go; learned rules judge the others.
    """
    docs = read_table(spark, folder, "documents")
    rules = quality.learn_rules(quality.labelled_sample(docs, read_table(spark, folder, "labels")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("rule") == 0)).alias("kept"), "rule",
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known format every document holds, and where all are."""
    docs = read_table(spark, folder, "documents")
    ratios = secrets.train_models(secrets.labelled_strings(docs))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return secrets.find_secrets(docs, ratios).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("known", "random"))).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def repeats_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of passages that the corpus repeats."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier line resembles."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents"))


def mixed(docs: DataFrame, epoch_col: str | None = "epoch") -> DataFrame:
    """The documents in the target weights of their languages; none is lost.

    The tree is domain (long or short texts), language and source.
    """
    domain = F.when(mixing.n_tokens() >= LONG_FORM_WORDS, "long").otherwise("short")
    weights = {(domain, lang): w for domain in ("long", "short") for lang, w in LANGUAGE_WEIGHTS.items()}
    return mixing.mix(docs, [domain, "lang", "source"], weights, epoch_col=epoch_col)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, mixed."""
    return mixed(read_table(spark, folder, "documents"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The list of shard files with all documents' token ids in training order."""
    out = shared_uri(spark, new_work_dir(spark, "token-shards"))
    return shards.write_shards(read_table(spark, folder, "documents"), out, vocabulary_path())


def fill_middle_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the fill-in-the-middle text of every document and of what it restores."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(fill_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of similar documents."""
    return similar_prints.similar_documents(read_table(spark, folder, "documents"))


def codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    return coded.withColumn("code", F.lower(F.hex("code"))).withColumn("codebooks_sha256", F.lit(vector_codes.books_digest(books)))
