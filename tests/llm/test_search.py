"""Test BM25 search against a brute-force reference that scores every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.search import SearchIndex
from tallyhouse.llm.wand import BlockMaxIndex, TopK
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def search_brute_force(rows, queries, k):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower()))

    doc_term_counts = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in doc_term_counts) / len(rows)

    def score(counts, query_terms):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        idf = {
            term: math.log(
                1 + (len(rows) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in query_terms
        }
        return math.fsum(
            idf[term] * counts[term] * 2.2 / (counts[term] + length_norm)
            for term in query_terms
        )

    for query_id, text in queries:
        top_k = sorted(
            (-round(score(counts, count_terms(text)), 10), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


@pytest.mark.parametrize("block_docs", [1, 8, 256])
@pytest.mark.parametrize("query_terms", [1, 3, 60])
def test_pruning_skips_most_documents_and_returns_exact_top_k(block_docs, query_terms):
    rng = np.random.default_rng(1)
    impacts = rng.integers(1, 9, (200, 20_000)) * (
        rng.random((200, 20_000)) < 0.5 / np.arange(1, 201)[:, None]
    )
    doc_ids, (terms, docs) = rng.permutation(20_000), impacts.nonzero()
    index = BlockMaxIndex(
        doc_ids,
        np.bincount(terms),
        docs,
        (1 + terms // 8) * impacts[terms, docs] / 4,
        block_docs,
    )
    for _ in range(20):
        query_term_ids = np.sort(rng.choice(200, query_terms, replace=False))[::-1]
        top_k = TopK(5)
        weights = 1.0 + query_term_ids // 8
        index.search(query_term_ids, top_k)
        expected = sorted(zip(-weights @ impacts[query_term_ids] / 4, doc_ids))[:5]
        assert list(zip(-top_k.scores, top_k.ids)) == expected
    assert index.scored < 20 * 20_000 / 10


def test_ranking_across_shards_and_query_blocks_matches_brute_force(spark):
    texts = (
        [generate_text(seed, 5 + seed % 90) for seed in range(300)]
        + [generate_text(7, 12)] * 9
        + EDGE_CASE_TEXTS
        + [generate_text(1, 30_000)]
    )
    rows = [*enumerate(texts), (3, texts[3])]
    queries = [
        *rows[::25],
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, "TH, unheard-of!"),
        (2001, texts[7]),
    ]
    index = SearchIndex.build(
        with_conflicting_columns(
            documents(spark, [*rows, (None, "th")], 5), "terms score"
        ),
        100,
    )
    queries_df = with_conflicting_columns(
        documents(spark, [*queries, queries[0], (None, "th")]), "term weight block"
    )
    hits = index.search(
        queries_df.withColumnRenamed("doc_id", "query_id"), k=6, block_bytes=6000
    )
    assert_same_rows(hits, list(search_brute_force(rows, queries, 6)))


@pytest.mark.parametrize(
    ("texts", "hits"), [([], 0), ([None, ""], 0), ([None, "", "word"], 1)]
)
def test_search_handles_indexes_and_shards_without_terms(spark, texts, hits):
    docs = documents(spark, texts).repartitionByRange(3, "doc_id")
    assert (
        SearchIndex.build(docs)
        .search(documents(spark, ["word"]).toDF("query_id", "text"))
        .count()
        == hits
    )


def test_saved_index_is_searchable_in_new_session(spark, tmp_path):
    rows = [(seed, generate_text(seed, 5 + seed)) for seed in range(40)]
    new_session = spark.newSession()
    SearchIndex.build(documents(spark, rows)).save(str(tmp_path))
    hits = SearchIndex.load(new_session, str(tmp_path)).search(
        documents(new_session, rows[::9]).toDF("query_id", "text"), k=3
    )
    assert_same_rows(hits, list(search_brute_force(rows, rows[::9], 3)))
