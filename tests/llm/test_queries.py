"""End-to-end tests for the built-in corpus queries."""

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries, queries_sql
from tests.llm import test_search, test_simhash
from tests.llm.corpus import documents, generate_text
from tests.support.compare import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def texts(tiny_data):
    return (
        pd.read_parquet(f"{tiny_data}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path("json"))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_line_dedup_matches_reference_sql(spark, small_data):
    expected = connect_duckdb(small_data).execute(queries_sql.LINE_DEDUP).fetchall()
    assert_same_rows(queries.line_dedup(spark, small_data), expected)


def test_similar_documents(spark, tiny_data, texts):
    query_docs = [(doc_id, text) for doc_id, text in texts.items() if doc_id % 100 == 0]
    assert_same_rows(
        queries.similar_documents(spark, tiny_data),
        [*test_search.search_brute_force(texts.items(), query_docs, 10)],
    )


def test_simhash_groups(spark, tiny_data, texts):
    groups = test_simhash.components(
        {doc_id: test_simhash.fingerprint(text) for doc_id, text in texts.items()}
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", component)
        for doc_id, value, component in groups
    ]
    assert_same_rows(queries.simhash_groups(spark, tiny_data), expected)


def test_passage_dedup_empties_duplicates_and_preserves_hashes_of_unchanged_documents(
    spark, tiny_data, texts
):
    for row in queries.passage_dedup(spark, tiny_data).collect():
        content = texts[row.doc_id].encode()
        if len(content) >= 400 and list(texts.values()).count(texts[row.doc_id]) > 1:
            word_span_stats = (
                (len(content.strip()), 1) if len(content.split()) > 50 else (0, 0)
            )
            assert row[1:] == (
                len(content),
                len(content),
                1,
                sha256(b""),
                *word_span_stats,
            )
        assert (row.kept_sha256 == sha256(content)) == (row.n_removed == 0)


def test_passage_dedup_counts_spans_over_50_words_below_byte_threshold(spark, tmp_path):
    short_passage = generate_text(1, 51, "abcdefg")
    fifty_words = generate_text(2, 50, "abcdefg")
    long_passage = generate_text(3, 200, "abcdefg")
    assert len(short_passage) < 400 < len(long_passage)
    cases = [
        (f"< {short_passage} >", f"< {short_passage} >", 0, len(short_passage), 1),
        (
            f"[ {short_passage} | {long_passage} ]",
            f"[ {short_passage} |]",
            1,
            len(short_passage) + len(long_passage),
            2,
        ),
        (f"( {long_passage} )", "()", 1, len(long_passage), 1),
        (f"< {fifty_words} >", f"< {fifty_words} >", 0, 0, 0),
        (f"[ {fifty_words} ]", f"[ {fifty_words} ]", 0, 0, 0),
        ("", "", 0, 0, 0),
    ]
    documents(spark, [text for text, *_ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduped_text),
            n_spans,
            sha256(deduped_text.encode()),
            *word_span_stats,
        )
        for doc_id, (text, deduped_text, n_spans, *word_span_stats) in enumerate(cases)
    ]
    actual_df = queries.passage_dedup(spark, str(tmp_path))
    assert actual_df.columns[5:] == ["n_repeated_word_bytes", "n_word_spans"]
    assert_same_rows(actual_df, expected)


def test_packing(spark, tiny_data, token_ids):
    pieces = queries.packing(spark, tiny_data).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in token_ids.values()
    )
    for piece in pieces:
        ids = np.array([*token_ids[piece.doc_id], 0], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )


def test_bpe_round_trip(spark, tiny_data, texts, token_ids):
    expected = [
        (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(texts[doc_id].encode()))
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, tiny_data), expected)


def test_page_texts_extracts_article_content(spark, medium_data):
    def extract_article(page):
        blocks = re.split(
            "</h1>|<p>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    actual = (
        queries.page_texts(spark, medium_data)
        .toPandas()
        .merge(pd.read_parquet(f"{medium_data}/pages.parquet"))
    )
    assert actual.text.tolist() == actual.html.map(extract_article).tolist()
    assert (
        actual.n_chars == actual.text.str.len()
    ).all() and actual.n_template_blocks.any()
