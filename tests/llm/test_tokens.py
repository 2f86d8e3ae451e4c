"""Test BPE tokenization and sequence packing against the tiktoken and tokenizers libraries."""

import json
import random
import struct
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import decode_documents, encode_documents, read_ranks
from tallyhouse.llm.merging import BpeMerger
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.queries import vocabulary_path
from tallyhouse.llm.splitting import PreTokenizer
from tallyhouse.llm.words import SPLIT_PATTERN, WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic fragments that cover every branch of the split pattern.
TEXT_FRAGMENTS = [*"ab Z  \n\n\t\r.,'s1éß!中\x1c\x85\xa0 　", "<|endoftext|>", "'ll"]


def generate_random_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path("tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("abc", max_size=15), min_size=1),
)
def test_single_and_batch_merges_match_naive_bpe(tokens, texts):
    token_ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([n]) for n in range(256)] + [t.encode() for t in tokens]
        )
    }

    def merge_naive(piece):
        parts = [bytes([byte]) for byte in piece]
        while pairs := [
            (token_ranks[a + b], pos)
            for pos, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in token_ranks
        ]:
            pos = min(pairs)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return pack_token_ids([token_ranks[part] for part in parts])

    merger = BpeMerger(token_ranks, BpeMerger.pair_table(token_ranks))
    pieces = [text.encode() for text in texts]
    assert (
        list(map(merger.merge, pieces))
        == list(merger.merge_together(pieces, 16))
        == list(map(merge_naive, pieces))
    )


def test_word_splitting_preserves_token_ids(library):
    texts = generate_random_texts(20_000)
    encoder = WordEncoder(
        lambda words: (pack_token_ids(library.encode_ordinary(word)) for word in words)
    )
    for batch in (texts[:10_000], texts[5000:], [""], ["a"]):
        ids, offsets = encoder.encode(pa.array(["skipped", *batch])[1:])
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(library.encode_ordinary, batch))


def test_pre_tokenizer_splits_overridden_characters_like_their_substitutes():
    pre_tokenizer = PreTokenizer({"é": "#", "§": "x", "¶": "0"})
    assert pre_tokenizer.split("café's a§b 1¶2") == ["caf", "é'", "s", " a§b", " 1¶2"]
    assert pre_tokenizer.split("naïve's") == ["naïve", "'s"]


def test_encoding_matches_tiktoken_across_unicode_code_points(spark, ranks, library):
    code_points = [code for code in range(0, 0x40000, 7) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f" a{chr(code)}'s 1{chr(code)}." for code in code_points[offset::50])
        for offset in range(50)
    ]
    ids_by_text = {
        row.text: row.ids
        for row in encode_documents(documents(spark, texts), ranks).collect()
    }
    assert all(
        ids_by_text[text] == pack_token_ids(library.encode_ordinary(text))
        for text in texts
    )


def test_document_encoding_matches_tiktoken_and_round_trips(spark, ranks, library):
    rows = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2000),
        generate_text(1, 50_000),
        "ab" * 10_000,
        " " * 3000,
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids n_tokens decoded")
    actual = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids = library.encode_ordinary(row.text or "")
        assert (row.ids, row.n_tokens, row.decoded) == (
            pack_token_ids(ids),
            len(ids),
            (row.text or "").encode(),
        )
    assert (
        decode_documents(encode_documents(documents(spark, []), ranks), ranks).collect()
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        encode_documents(docs, {b"a": 0})


@pytest.mark.parametrize(
    "lower_case", [False, True], ids=["plain byte-level", "with a normalizer"]
)
def test_packing_emits_each_token_once_and_fills_sequences(spark, tmp_path, lower_case):
    tokenizer_config = json.loads(Path(vocabulary_path("json")).read_text())
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            tokenizer_config
            | ({"normalizer": {"type": "Lowercase"}} if lower_case else {})
        )
    )
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(500),
        generate_text(1, 9000),
        " " * 1500 + "x",
    ]

    docs = with_conflicting_columns(
        documents(spark, texts, partitions=5), "ids part start offset"
    )
    pieces = pack_documents(docs, str(path), length=64).collect()
    for doc_id, group in groupby(sorted(pieces), lambda piece: piece.doc_id):
        ids, group = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ], list(group)
        assert b"".join(piece.ids for piece in group) == pack_token_ids(ids)
        assert all(
            p.ids == pack_token_ids(ids[p.start : p.start + p.length])
            and p.doc_tokens == len(ids)
            for p in group
        )
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            divmod(position, 64) == (piece.sequence_id, piece.offset)
            and 0 < piece.length <= 64 - piece.offset
        )
        position += piece.length
    assert {piece.doc_id for piece in pieces} == set(range(len(texts)))


@pytest.mark.parametrize(("copies", "last_size"), [(3, 1), (5, 8)])
def test_last_sequence_is_padded_only_if_length_is_not_power_of_two(
    spark, library, copies, last_size
):
    pieces = pack_documents(
        documents(spark, [(None, "a b")] * copies, 7), vocabulary_path("json"), length=8
    )
    first, last = sorted(assemble_sequences(pieces, length=8).collect())
    token_stream = [*library.encode_ordinary("a b"), 0] * copies + [0]
    assert (first.ids, last.ids) == (
        pack_token_ids(token_stream[:8]),
        pack_token_ids(token_stream[8 : 8 + last_size]),
    )
    assert [tuple(boundary) for boundary in first.boundaries] == [
        (0, 3, None, 0),
        (3, 3, None, 0),
        (6, 2, None, 0),
    ]


def test_packing_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), vocabulary_path("json")).collect() == []
