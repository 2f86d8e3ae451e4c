"""Test induced suffix sorting and duplicate passage removal against brute-force references."""

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.induced_sort import SpillAllocator, sort_suffixes
from tallyhouse.llm.passages import Segmenter, WordSegmenter, drop_duplicate_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=4), st.integers(1, 12)), max_size=9
).map(lambda runs: "".join(unit * count for unit, count in runs).encode())


@settings(deadline=None, max_examples=150)
@given(
    REPETITIVE_TEXT_STRATEGY | st.binary(max_size=80),
    st.sampled_from([1, 4, 400]),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_brute_force_for_any_block_size(
    text, max_lcp, block_size
):
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, max_lcp, SpillAllocator(block_size)
    )
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in pairwise([len(text), *expected])
    ]
    assert (suffix_array.tolist(), lcp.tolist()) == (expected, expected_lcp)


def test_suffix_sort_peak_memory_is_below_input_size():
    text = (generate_text(1, 110_000) * 2).encode()
    allocator = SpillAllocator(block=2048)
    mapped_text = allocator.concatenate([np.frombuffer(text, np.uint8)])
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(mapped_text, 256, 50, allocator)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(text) / 2
    assert (np.sort(suffix_array) == np.arange(len(text))).all()
    for rank in range(1, len(text), 101):
        previous, current = (
            text[pos : pos + 50] for pos in suffix_array[rank - 1 : rank + 1]
        )
        assert previous <= current and lcp[rank] == len(
            os.path.commonprefix([previous, current])
        )


@given(REPETITIVE_TEXT_STRATEGY, st.integers(1, 8))
def test_each_window_is_in_one_segment_and_equal_windows_share_their_anchor(
    text, anchor_bytes
):
    segments = Segmenter(8, anchor_bytes).cut(text)
    windows = [
        (pos, anchor)
        for start, length, anchor, _ in segments
        for pos in range(start, start + length - 7)
    ]
    assert [pos for pos, _ in windows] == list(range(len(text) - 7))
    assert len({(text[pos : pos + 8], anchor) for pos, anchor in windows}) == len(
        {text[pos : pos + 8] for pos, _ in windows}
    )


def test_batch_segmentation_matches_per_text_segmentation():
    texts = [generate_text(seed, 7 * seed) for seed in range(120)] + [
        generate_text(1, 40_000),
        "ab " * 900,
        *EDGE_CASE_TEXTS,
        generate_text(2, 99),
    ]
    texts = [(text or "").encode() for text in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    for segmenter in Segmenter(400, 200), WordSegmenter(51, 25):
        expected = np.concatenate(
            [
                segmenter.cut(text)[:, :3] + [offset, 0, 0]
                for offset, text in zip(offsets, texts)
            ]
        )
        assert (
            segmenter.cut(b"".join(texts), offsets)[:, :3].tolist() == expected.tolist()
        )


def assert_matches_brute_force(actual, min_bytes):
    texts = [(row.text or "").encode() for row in actual]
    counts = Counter(
        text[pos : pos + min_bytes]
        for text in texts
        for pos in range(len(text) - min_bytes + 1)
    )
    for row, text in zip(actual, texts):
        removed = np.zeros(len(text), bool)
        for pos in range(len(text) - min_bytes + 1):
            if counts[text[pos : pos + min_bytes]] > 1:
                removed[pos : pos + min_bytes] = True
        assert row.kept == np.frombuffer(text, np.uint8)[~removed].tobytes()
        n_spans = sum(is_removed for is_removed, _ in groupby(removed))
        assert (row.n_bytes, row.n_removed, len(row.spans)) == (
            len(text),
            removed.sum(),
            n_spans,
        )


def test_removes_all_occurrences_of_duplicate_400_byte_passages(spark):
    passage = generate_text(1, 150)
    below_min = generate_text(2, 200, "abcdefg")[:399]
    at_min = generate_text(3, 200, "abcdefg")[:400]
    rows = [
        f"{generate_text(seed, 90)} {passage} {generate_text(-seed, 70, 'xyz')}"
        for seed in range(10, 25)
    ]
    rows += [
        f"<{below_min}>",
        f"[{below_min}]",
        f"<{at_min}>",
        f"[{at_min}]",
        at_min[:200],
        at_min[200:],
        "a" * 400,
        "b" * 401,
    ]
    rows += [
        generate_text(4, 15_000) + passage,
        f"{generate_text(5, 80)} in between {generate_text(5, 80)}",
        "ab " * 30_000,
        *EDGE_CASE_TEXTS,
    ]
    rows += [
        (900, generate_text(6, 100)),
        (900, generate_text(6, 100)),
        (900, generate_text(7, 100)),
        (None, passage),
        (None, generate_text(8, 99)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "piece data match result spans start"
    )
    actual = drop_duplicate_passages(docs).collect()
    assert len(actual) == len(rows) and {row.piece for row in actual} == {"piece"}
    assert_matches_brute_force(actual, 400)


def test_frequent_anchors_and_small_shards_do_not_affect_results(spark):
    rng = random.Random(2)
    noise = ["".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(240)]
    passage = "a shared passage of some length"
    texts = [
        f"{prefix}{passage[: rng.randint(12, 31)]}{suffix}"
        for prefix, suffix in pairwise(noise)
    ]
    texts = [
        *texts[::2],
        *("".join(rng.choices("xy", k=150)) for _ in range(30)),
        texts[0],
        "z" * 90,
    ]
    assert_matches_brute_force(
        drop_duplicate_passages(documents(spark, texts), 20, False, 500, 2).collect(),
        20,
    )


def assert_matches_brute_force_with_words(actual, min_bytes, min_words):
    def iter_windows(text):
        yield from (
            (text[pos : pos + min_bytes], pos, pos + min_bytes)
            for pos in range(len(text) - min_bytes + 1)
        )
        words = text.split()
        bounds = [word.span() for word in re.finditer(rb"\S+", text)]
        for pos in range(len(words) - min_words + 1):
            yield tuple(words[pos : pos + min_words]), bounds[pos][0], bounds[
                pos + min_words - 1
            ][1]

    texts = [(row.text or "").encode() for row in actual]
    counts = Counter(content for text in texts for content, _, _ in iter_windows(text))
    for row, text in zip(actual, texts):
        removed = np.zeros(len(text), bool)
        for content, start, stop in iter_windows(text):
            if counts[content] > 1:
                removed[start:stop] = True
        assert row.kept == np.frombuffer(text, np.uint8)[~removed].tobytes()
        n_spans = sum(is_removed for is_removed, _ in groupby(removed))
        assert (row.n_bytes, row.n_removed, len(row.spans)) == (
            len(text),
            removed.sum(),
            n_spans,
        )


def test_removes_duplicate_passages_meeting_word_or_byte_threshold(spark):
    passage = generate_text(1, 51, "abcdefg")
    below_min = generate_text(2, 50, "abcdefg")
    long_words = generate_text(3, 40, ["wide", "words", "é中文"])
    rows = [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed, 30, 'xyz')}"
        for seed in range(10, 20)
    ]
    rows += [
        f"< {below_min} >",
        f"[ {below_min} ]",
        f"< {long_words} >",
        f"[ {long_words} ]",
        passage.replace(" ", "\r\n\t", 7),
    ]
    rows += [
        f"{generate_text(4, 34_000, 'hijk')} {passage}",
        f"{generate_text(5, 55, 'lmn')} between {generate_text(5, 55, 'lmn')}",
    ]
    rows += [
        passage[:90],
        passage[90:],
        "o " * 51,
        "p " * 52,
        "q r " * 9000,
        " " * 399,
        *EDGE_CASE_TEXTS,
    ]
    rows += [
        (900, generate_text(6, 60, "stu")),
        (900, generate_text(6, 60, "stu")),
        (900, generate_text(7, 60, "stu")),
        (None, passage),
    ]
    actual = drop_duplicate_passages(documents(spark, rows), min_words=51).collect()
    assert len(actual) == len(rows)
    assert_matches_brute_force_with_words(actual, 400, 51)


def test_frequent_word_anchors_and_small_shards_do_not_affect_results(spark):
    rng = random.Random(3)
    passage = generate_text(1, 16).split()
    texts = [
        [
            *generate_text(n, n % 9).split(),
            *passage[: rng.randint(7, 16)],
            *generate_text(-n, n % 5).split(),
        ]
        for n in range(90)
    ]
    texts += [rng.choices(["x", "y", "xy"], k=70) for _ in range(30)]
    texts = [
        "".join(word + rng.choice([" "] * 9 + ["\n", " \t"]) for word in words).rstrip()
        for words in texts
    ]
    actual = drop_duplicate_passages(
        documents(spark, texts), 400, False, 500, 2, min_words=10
    ).collect()
    assert_matches_brute_force_with_words(actual, 400, 10)


def test_mark_words_reports_duplicate_spans_without_removing_them(spark):
    passage = generate_text(1, 12)
    rows = [
        f"{generate_text(seed, 5, 'abc')} {passage} {generate_text(-seed, 5, 'xyz')}"
        for seed in range(2, 8)
    ]
    rows += [
        f"{passage} and {passage}",
        passage.replace(" ", "\r\n", 3),
        (None, passage),
        "o " * 10,
        "p " * 11,
    ]
    rows += [
        (900, generate_text(8, 100)),
        (900, generate_text(8, 100)),
        "z" * 401,
        *EDGE_CASE_TEXTS,
    ]
    actual = drop_duplicate_passages(documents(spark, rows), mark_words=10).collect()
    assert len(actual) == len(rows)
    assert_matches_brute_force(actual, 400)

    texts = [(row.text or "").encode() for row in actual]
    ngrams_by_doc = [
        [tuple(words[pos : pos + 10]) for pos in range(len(words) - 9)]
        for words in map(bytes.split, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for row, text, ngrams in zip(actual, texts, ngrams_by_doc):
        words, covered = list(re.finditer(rb"\S+", text)), np.zeros(len(text), bool)
        for pos, ngram in enumerate(ngrams):
            covered[words[pos].start() : words[pos + 9].end()] |= counts[ngram] > 1
        assert row.word_spans == [
            match.span() for match in re.finditer(b"\x01+", covered.tobytes())
        ]


def test_spans_can_be_expanded_to_utf8_character_boundaries(spark):
    docs = documents(spark, ["1é-shared-é1", "2ĩ-shared-è2"])
    actual = drop_duplicate_passages(docs, 6, whole_characters=True).collect()
    assert sorted(row.kept for row in actual) == [b"11", b"22"]


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_passages(documents(spark, [])).collect() == []
