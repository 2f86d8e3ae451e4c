"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the document schema and keep ``n_chars`` in sync with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import freeing_shuffles
from tallyhouse.llm.lines import deduplicate_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.passages import drop_duplicate_passages
from tallyhouse.llm.quality import QualityModel, with_text_statistics
from tallyhouse.llm.queries import (
    MIN_PASSAGE_WORDS,
    quality_labels,
    read_table,
    vocabulary_path,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.operators.joins import join_lookup
from tallyhouse.runtime import scratch_folder, scratch_scope
from tallyhouse.sources.files import HadoopFileSystem, new_folder


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the other columns in a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restore_extra_columns(
    result: DataFrame, docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Project ``result`` back to the schema of ``docs``."""
    overrides = {"text": F.col("text")}
    if new_text is not None:
        overrides = {"text": new_text, "n_chars": F.length(new_text).cast("bigint")}
    return result.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty, and duplicate rows get the same prediction. With no labels, all documents are kept.
    """
    labelled = join_lookup(
        read_table(spark, sf_dir).select("doc_id", "text"),
        quality_labels(spark, sf_dir),
        "doc_id",
    )
    model = QualityModel.fit(with_text_statistics(labelled))
    return _restore_extra_columns(
        model.classify(with_text_statistics(_pack_extra_columns(docs))).filter(
            "predicted = 1"
        ),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document that contains it. No rows are dropped; null text becomes empty."""
    return _restore_extra_columns(
        deduplicate_lines(_pack_extra_columns(docs)), docs, F.col("text")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one copy of the first document in each group.

    Null and blank texts form a single group. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of at least 400 bytes or more than 50 words.

    No rows are dropped; null text becomes empty.
    """
    deduplicated = drop_duplicate_passages(
        _pack_extra_columns(docs), whole_characters=True, min_words=MIN_PASSAGE_WORDS
    )
    return _restore_extra_columns(deduplicated, docs, F.col("kept").cast("string"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Return one row per chunk, with its token ids and checksum."""
    return pack_documents(docs, vocabulary_path("json")).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    Once a stage's output is written, its intermediate tables and the previous output are deleted. The shared folder
    therefore holds at most two versions of the corpus plus one stage's intermediate tables, and only the packed output
    remains at the end. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir)
    folder = scratch_folder(spark, "pipeline")
    previous_path = None
    for name, stage in STAGES:
        with new_folder(folder, name) as output, scratch_scope():
            result, path = stage(spark, docs, sf_dir), f"{folder}/{output}"
            with freeing_shuffles(spark):
                result.write.parquet(path, compression="zstd")
        if previous_path:
            HadoopFileSystem(spark).delete_own(previous_path)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return docs
