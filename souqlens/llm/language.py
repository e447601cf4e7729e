"""Language identification by compression.

A text compresses best when the compressor has just seen the same language. Each language
has a raw-content Zstandard dictionary of sample text; a text gets the language whose
dictionary makes it smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Long texts are compressed in blocks: within a long stretch a text teaches the compressor
# more about itself than the dictionary does.
BLOCK_BYTES = 2048
# Short matches tell languages apart, so matches of three bytes count.
SEARCH = {"window_log": 18, "chain_log": 16, "hash_log": 16, "search_log": 4, "min_match": 3, "target_length": 16}


def language_samples(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", docs_per_language: int = 400, sample_bytes: int = 100_000) -> dict[str, bytes]:
    """Sample text per language, to be used as dictionaries.

    Takes up to `docs_per_language` labelled documents of each language, in the order of a
    hash of their id, and an equal share of `sample_bytes` from each; the sample is
    bounded by these two parameters. Rows without a language, an id or a text are not
    used. The number of languages must be small enough for one process. The most frequent
    language comes first.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    usable = rows.where("lang is not null and id is not null and text != ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        usable.select("lang", "id")
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
        .select("id").distinct()
    )
    share = sample_bytes // docs_per_language
    rows = (
        usable.join(F.broadcast(chosen), "id", "left_semi")
        .select("lang", F.xxhash64("id").alias("place"), F.substring("text", 1, share).alias("text"))
        .collect()
    )
    counts = usable.groupBy("lang").count().collect()
    samples: dict[str, list[str]] = {lang: [] for _, lang in sorted((-row["count"], row["lang"]) for row in counts)}
    for row in sorted(rows):
        samples[row["lang"]].append(row["text"].lower())
    return {lang: "\n".join(texts).encode() for lang, texts in samples.items()}


def _compressors(samples: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    settings = zstandard.ZstdCompressionParameters(strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False, **SEARCH)
    made = []
    for _, sample in samples:
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=words))
    return made


def compressed_sizes(text: bytes, compressors: list) -> list[int]:
    """The size of the text with each compressor, summed over its blocks."""
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


def identify_language(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.003, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text.

    Returns the id, `lang_pred`, `score` and `accepted`. `score` is the share by which the
    best language's result is smaller than the second best's, scaled so that a fifth or
    more gives 1. A text is accepted if that share is at least `min_margin`. A missing
    text, or one without any letter, is `und` with score 0 and not accepted. Equal sizes
    go to the language that comes first in `samples`, with score 0. With one known
    language every text with a letter gets it with score 1, with none all are `und`.
    """
    known = tuple(samples.items())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(known)
        for batch in batches:
            langs, scores, accepted = [], [], []
            for text, lettered in zip(batch.column("text"), batch.column("lettered").to_pylist()):
                lang, margin = UNKNOWN, 0.0
                if lettered and known:
                    sizes = compressed_sizes(text.as_buffer().to_pybytes(), compressors)
                    best = min(range(len(sizes)), key=sizes.__getitem__)
                    second = min(sizes[:best] + sizes[best + 1:], default=None)
                    lang, margin = known[best][0], 1.0 if second is None else 1 - sizes[best] / second
                langs.append(lang)
                scores.append(min(1.0, 5 * margin))
                accepted.append(lang != UNKNOWN and margin >= min_margin)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["id", "lang_pred", "score", "accepted"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"), F.lower(text_col).alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    found = texts.mapInArrow(predict, f"id {kind}, lang_pred string, score double, accepted boolean")
    return found.withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.003, text_col: str = "text") -> DataFrame:
    """The documents whose language is clear, with all their columns as they were."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    found = identify_language(whole, samples, min_margin, id_col="row", text_col="text")
    return found.where("accepted").select("row.*")
