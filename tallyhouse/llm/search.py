"""Exact BM25 top-k search over a sharded inverted index.

Each task builds bounded-size shards from its input partition, so postings are never shuffled. A search runs
block-max WAND on every shard. All shards use corpus-wide statistics for scoring, so merging their results gives
the exact global top-k.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.duplex import with_read_ahead
from tallyhouse.llm.arrays import run_starts
from tallyhouse.llm.frames import store, sanitize_text, use_small_batches, workspace
from tallyhouse.llm.wand import BlockMaxIndex, TopK
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.sources.files import HadoopFileSystem

BM25_K1 = 1.2
B = 0.75
TOP_K = 10

SHARD_POSTINGS = 1_500_000
BLOCK_BYTES = 32 << 20

_SHARD_SCHEMA = "doc_ids array<bigint>, lengths array<int>, terms array<string>, list_sizes array<int>, docs binary, counts binary"
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"


def count_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the term, text index and count for each distinct term per text. Terms are lowercase alphanumeric runs."""
    words = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]+")
    is_term = pc.not_equal(words.flatten(), "")
    encoded = words.flatten().filter(is_term).dictionary_encode()
    text_indices = pc.list_parent_indices(words).filter(is_term).to_numpy()
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    terms = pa.DictionaryArray.from_arrays(pairs.astype(np.int32), encoded.dictionary)
    return terms, (pairs >> 32).astype(np.int32), counts.astype(np.int32)


class _ShardBuilder:
    def __init__(self):
        self._parts: list[tuple] = []
        self.documents = self.postings = 0

    def add(self, batch: pa.RecordBatch) -> None:
        terms, doc_indices, counts = count_terms(batch["text"])
        self._parts.append(
            (terms, np.array(batch["doc_id"]), doc_indices + self.documents, counts)
        )
        self.documents, self.postings = self.documents + len(
            batch
        ), self.postings + len(doc_indices)

    def finish(self) -> pa.RecordBatch:
        """Return the shard as a single row. Documents are ordered by descending length for tight block-max bounds."""
        terms, *numeric_chunks = zip(*self._parts)
        terms, (doc_ids, doc_indices, counts) = pa.chunked_array(
            terms
        ).combine_chunks(), map(np.concatenate, numeric_chunks)
        lengths = np.bincount(doc_indices, counts, len(doc_ids)).astype(np.int32)
        length_order = np.argsort(-lengths)
        doc_indices = length_order.argsort().astype(np.int32)[doc_indices]
        posting_order = np.argsort(
            terms.indices.to_numpy().astype(np.int64) << 32 | doc_indices
        )
        list_sizes = np.bincount(terms.indices.to_numpy()).astype(np.int32)
        list_values = (
            doc_ids[length_order],
            lengths[length_order],
            terms.dictionary,
            list_sizes,
        )
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in list_values
        ]
        columns += [
            pa.array([values[posting_order].astype("<i4").tobytes()])
            for values in (doc_indices, counts)
        ]
        return pa.record_batch(columns, _SHARD_SCHEMA.split()[::2])


def open_shard(
    shard: pa.RecordBatch, weights: np.ndarray, mean_length: float, k1: float, b: float
) -> BlockMaxIndex:
    """Load the first shard in a batch. Each impact score is the BM25 saturated term frequency times the term weight."""
    doc_ids, lengths, list_sizes = (
        shard[name][0].values.to_numpy()
        for name in ("doc_ids", "lengths", "list_sizes")
    )
    doc_indices, counts = (
        np.frombuffer(shard[name][0].as_buffer(), "<i4") for name in ("docs", "counts")
    )
    length_norms = k1 * (1 - b + b * lengths / mean_length)
    impacts = counts / (counts + length_norms[doc_indices])
    impacts *= (weights * (k1 + 1)).repeat(list_sizes)
    return BlockMaxIndex(doc_ids, list_sizes, doc_indices, impacts)


def _search_shards(
    shards: DataFrame,
    query_block: Broadcast,
    k: int,
    mean_length: float,
    k1: float,
    b: float,
) -> DataFrame:
    """Return each partition's top-k hits per query in a block. Pruning thresholds carry over between shards."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, terms, weights = query_block.value
        query_spans = [
            slice(*span) for span in pairwise([*run_starts(query_ids), len(query_ids)])
        ]
        collectors = [TopK(k) for _ in query_spans]
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            shard_terms = shard["terms"][0].values
            term_ids = pc.index_in(terms.dictionary, shard_terms).fill_null(-1)
            term_ids = term_ids.to_numpy().astype(np.int64)[terms.indices.to_numpy()]
            in_shard = term_ids >= 0
            term_weights = np.zeros(len(shard_terms))
            term_weights[term_ids[in_shard]] = weights[in_shard]
            index = open_shard(shard, term_weights, mean_length, k1, b)
            for span, collector in zip(query_spans, collectors):
                index.search(term_ids[span][in_shard[span]], collector)
            del index
        yield pa.record_batch(
            {
                "query_id": query_ids[run_starts(query_ids)].repeat(
                    [len(collector.ids) for collector in collectors]
                ),
                "doc_id": np.concatenate([collector.ids for collector in collectors]),
                "score": np.concatenate([collector.scores for collector in collectors]),
            }
        )

    return shards.mapInArrow(search_partition, _HITS_SCHEMA)


@dataclass(frozen=True)
class SearchIndex:
    """Materialized ``shards``, one per row, and corpus statistics, including per-term document ``frequencies``."""

    shards: DataFrame
    frequencies: DataFrame
    documents: int
    mean_length: float

    @classmethod
    def build(
        cls, docs: DataFrame, shard_postings: int = SHARD_POSTINGS
    ) -> SearchIndex:
        """Index the full text of every row with a non-null ``doc_id``. Other columns are ignored.

        Null and empty texts count as documents but never match. Duplicate rows are indexed as separate documents.
        """
        use_small_batches(docs.sparkSession)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            builder = _ShardBuilder()
            for batch in batches:
                builder.add(batch)
                if builder.postings + builder.documents >= shard_postings:
                    yield builder.finish()
                    builder = _ShardBuilder()
            if builder.documents:
                yield builder.finish()

        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        ).dropna(subset="doc_id")
        shards = store(texts.mapInArrow(with_read_ahead(build_shards), _SHARD_SCHEMA))
        posting_counts = shards.select(
            F.inline(F.arrays_zip("terms", "list_sizes")).alias("term", "size")
        )
        frequencies = store(
            posting_counts.groupBy("term").agg(F.sum("size").alias("documents"))
        )
        num_docs, num_words = (
            shards.select(F.explode("lengths").alias("words"))
            .agg(F.count("*"), F.sum("words"))
            .first()
        )
        return cls(
            shards, frequencies, num_docs, num_words / num_docs if num_words else 1.0
        )

    def save(self, path: str) -> None:
        """Write the index to a directory with no existing index. The statistics file goes last as a commit marker."""
        self.shards.write.parquet(f"{path}/shards", compression="zstd")
        self.frequencies.write.parquet(f"{path}/frequencies", compression="zstd")
        statistics = json.dumps(
            {"documents": self.documents, "mean_length": self.mean_length}
        )
        HadoopFileSystem(self.shards.sparkSession).publish_text(
            f"{path}/statistics.json", statistics
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SearchIndex:
        """Load an index written by :meth:`save`."""
        statistics = json.loads(
            HadoopFileSystem(spark).read_text(f"{path}/statistics.json")
        )
        return cls(
            spark.read.parquet(f"{path}/shards"),
            spark.read.parquet(f"{path}/frequencies"),
            **statistics,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = TOP_K,
        k1: float = BM25_K1,
        b: float = B,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        Each distinct term in the full query text has IDF weight ``ln(1 + (N - n + 0.5) / (n + 0.5))``, where n of the N
        documents contain it. Ties are broken by ascending ``doc_id``. A hit must share a term with the query, so null
        or empty queries and empty indexes return no hits. Rows with the same ``query_id`` form a single query, and
        rows with a null ``query_id`` are ignored.

        Args:
            queries: DataFrame with ``query_id`` and ``text`` columns.
            block_bytes: Approximate size of each query block. Blocks are broadcast to all shards one at a time.
        """
        if k < 1:
            raise ValueError("A search returns at least one document per query")
        spark = self.shards.sparkSession
        results = [spark.createDataFrame([], _HITS_SCHEMA + ", rank int").limit(0)]
        with workspace() as materialize:
            weighted = materialize(self._weigh(queries))
            num_blocks = -(
                -(weighted.agg(F.sum(20 + F.octet_length("term"))).first()[0] or 0)
                // block_bytes
            )
            # Sort by block so that reading one block can skip the data pages of the others.
            blocks = materialize(
                weighted.withColumn(
                    "block", F.pmod(F.xxhash64("query_id"), max(num_blocks, 1))
                ).orderBy("block")
            )
            for block_id in range(num_blocks):
                table = (
                    blocks.filter(F.col("block") == block_id).drop("block").toArrow()
                )
                if len(table):
                    results.append(self._search_block(table, k, k1, b))
        return reduce(DataFrame.unionByName, results).select(
            "query_id", "rank", "doc_id", "score"
        )

    def _weigh(self, queries: DataFrame) -> DataFrame:
        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms, row_indices, _ = count_terms(batch["text"])
                yield pa.record_batch(
                    {
                        "query_id": batch["query_id"].take(row_indices),
                        "term": terms.dictionary_decode(),
                    }
                )

        texts = queries.select(
            F.col("query_id").cast("bigint"), sanitize_text().alias("text")
        ).dropna(subset="query_id")
        terms = texts.mapInArrow(
            with_read_ahead(tokenize), "query_id bigint, term string"
        ).distinct()
        idf = F.log1p(
            (self.documents - F.col("documents") + 0.5) / (F.col("documents") + 0.5)
        )
        return terms.join(self.frequencies, "term").select(
            "query_id", "term", idf.alias("weight")
        )

    def _search_block(self, table: pa.Table, k: int, k1: float, b: float) -> DataFrame:
        # Use the same summation order in every shard so identical documents get identical floating-point scores.
        table = table.sort_by(
            [("query_id", "ascending"), ("weight", "descending"), ("term", "ascending")]
        )
        terms = table["term"].combine_chunks().dictionary_encode()
        query_block = self.shards.sparkSession.sparkContext.broadcast(
            (table["query_id"].to_numpy(), terms, table["weight"].to_numpy())
        )
        hits = _search_shards(self.shards, query_block, k, self.mean_length, k1, b)
        top_hits = store(
            top_n_per_group(
                hits, ["query_id"], [F.desc("score"), F.asc("doc_id")], k, "rank"
            )
        )
        query_block.destroy()
        return top_hits
