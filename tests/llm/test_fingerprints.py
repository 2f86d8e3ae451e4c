"""Tests that compare hash-threshold sketches with exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    sketch_to_hex,
    fingerprint_documents,
    merge,
    sketch,
)
from tallyhouse.runtime import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def get_shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def make_text_pairs_df(spark, rows):
    return local_frame(spark, rows, "text string, other string")


@pytest.mark.parametrize(("fraction", "tolerance"), [(1, 1e-12), (1 / 8, 0.1)])
def test_similarity_estimates_are_accurate_for_very_different_text_lengths(
    spark, fraction, tolerance
):
    book = generate_text(1, 60_000)
    excerpt = " ".join(book.split()[500:1700])
    rows = [
        (excerpt, book),
        (f"{excerpt} {generate_text(2, 1200)}", book),
        (generate_text(3, 900), book),
        (book, excerpt.upper()),
    ]
    similarity_df = fingerprint_documents(
        make_text_pairs_df(spark, rows), ["other"], fraction
    )
    assert not uses_python_udf(similarity_df)
    for row in similarity_df.collect():
        shingles = get_shingles(row.text)
        other_shingles = get_shingles(row.other)
        assert row.other_containment == pytest.approx(
            len(shingles & other_shingles) / len(shingles), abs=tolerance
        )
        assert row.other_resemblance == pytest.approx(
            len(shingles & other_shingles) / len(shingles | other_shingles),
            abs=tolerance,
        )


def test_sketch_keeps_hashes_below_threshold_and_merges_by_union(spark):
    words = generate_text(4, 2000).split()
    halves_df = make_text_pairs_df(
        spark, [(" ".join(words[:1004]), " ".join(words[1000:]))]
    )
    full_text = F.lit(" ".join(words))
    all_hashes, sampled, merged, downsampled = halves_df.select(
        sketch(full_text, 1),
        sketch(full_text),
        merge(sketch("text"), sketch("other")),
        merge(sketch(full_text, 1 / 2)),
    ).first()
    assert len(all_hashes) == len(get_shingles(" ".join(words)))
    assert (
        sampled
        == merged
        == downsampled
        == [value for value in all_hashes if value < 2**60]
    )


def test_fingerprinting_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "Two  words"),
        (None, "two words"),
        (7, "other words"),
    ]
    sketches_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows), "sketch text_sketch"), ["text"]
    )
    results = sketches_df.withColumn("hex", sketch_to_hex("sketch")).collect()
    hex_by_text = {row.text: row.hex for row in results}
    assert len(results) == len(rows) and {
        (row.text_containment, row.text_resemblance) for row in results
    } == {(1, 1)}
    assert hex_by_text[None] == hex_by_text[""] == hex_by_text["\n"] == ""
    assert (
        hex_by_text["Two  words"]
        == hex_by_text["two words"]
        != hex_by_text["other words"]
        and len(hex_by_text["a"]) == 16
    )
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_empty_sketch_has_zero_similarity_and_zero_fraction_is_rejected(spark):
    results = fingerprint_documents(
        make_text_pairs_df(spark, [(None, "word"), ("word", "")]), ["other"]
    ).collect()
    assert [(row.other_containment, row.other_resemblance) for row in results] == [
        (0, 0),
        (0, 0),
    ]
    with pytest.raises(ValueError, match="fraction"):
        sketch("text", 0)
