"""Predefined corpus queries over a directory with the Parquet tables ``documents``, ``labels`` and ``pages``.

Each query applies one operator to a full table and returns hashes instead of large texts and token id arrays.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import decode_documents, encode_documents, read_ranks
from tallyhouse.llm.frames import store
from tallyhouse.llm.language import LanguageProfiles
from tallyhouse.llm.lines import deduplicate_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.passages import drop_duplicate_passages
from tallyhouse.llm.quality import QualityModel, with_text_statistics
from tallyhouse.llm.search import SearchIndex
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.templates import extract_main_text
from tallyhouse.sources.dataset import Dataset

MIN_PASSAGE_WORDS = 51


def read_table(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(Dataset(spark, sf_dir).path(table))


def vocabulary_path(extension: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of the 50,000-token byte-level vocabulary file with the given ``extension``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{extension}"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _is_quality_holdout() -> Column:
    return _in_fold(0, 5)


def quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and quality ``label`` for labelled documents, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_quality_holdout())
    return labels.select("doc_id", F.col("quality").alias("label"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using each document whose id is divisible by 100 as a query."""
    docs = read_table(spark, sf_dir)
    queries = docs.filter(F.col("doc_id") % 100 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(docs).search(queries)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and remaining text hash."""
    deduplicated = deduplicate_lines(read_table(spark, sf_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels from training."""
    doc_stats = store(
        with_text_statistics(read_table(spark, sf_dir)).select("doc_id", "statistics")
    )
    scored = QualityModel.fit(
        doc_stats.join(quality_labels(spark, sf_dir), "doc_id")
    ).classify(doc_stats)
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def describe_pieces(chunks: DataFrame) -> DataFrame:
    """Return the boundaries of each chunk, replacing its token ids with a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in its source document and in its 1,024-token training sequence."""
    return describe_pieces(
        pack_documents(
            read_table(spark, sf_dir), vocabulary_path("json", tokenizer_dir)
        )
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's main text and the number of blocks removed as host-level boilerplate."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_template_blocks",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, sf_dir).withColumn("held_out", _in_fold(2, 4))
    profiles = LanguageProfiles.fit(docs.filter(~F.col("held_out")))
    return profiles.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop duplicate 400-byte substrings and return each document's removal counts and remaining text hash.

    A duplicate passage of over 50 words is retained if it is under 400 bytes. The last two columns count the bytes and
    maximal spans covered by all duplicate passages of over 50 words in the input, whether or not they were removed.
    """
    deduplicated = drop_duplicate_passages(
        read_table(spark, sf_dir), mark_words=MIN_PASSAGE_WORDS
    )
    word_bytes = F.aggregate(
        "word_spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.stop - span.start,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        word_bytes.alias("n_repeated_word_bytes"),
        F.size("word_spans").cast("bigint").alias("n_word_spans"),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    ranks = read_ranks(vocabulary_path("tiktoken", tokenizer_dir))
    decoded = decode_documents(
        encode_documents(read_table(spark, sf_dir), ranks), ranks
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
