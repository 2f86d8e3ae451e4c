"""Test SimHash fingerprints, pivot filtering and connected components against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.frames import workspace
from tallyhouse.llm.graph import find_connected_components
from tallyhouse.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tallyhouse.runtime import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[pos : pos + 4]) for pos in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def components(fingerprints):
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            groups[left] is not groups[right]
            and distance(fingerprints[left], fingerprints[right]) <= 4
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, value, min(groups[doc_id])) for doc_id, value in fingerprints.items()
    ]


def generate_clustered_fingerprints(count):
    rng = random.Random(1)
    centres = [0, -1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        for _ in range(count)
    )
    return [signed(rng.choice(centres) ^ mask) for mask in flip_masks]


@pytest.mark.parametrize("pivots", [1, 32])
def test_pivot_filter_finds_all_pairs_within_radius(pivots):
    fingerprints = generate_clustered_fingerprints(500)
    actual = find_pairs_within_radius(
        np.array(fingerprints), np.arange(500) % 2, 4, pivots
    )
    same_cell_pairs = [(a, b) for a, b in combinations(range(500), 2) if a % 2 == b % 2]
    expected = [
        (a, b)
        for a, b in same_cell_pairs
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert (
        sorted(
            tuple(sorted(pair)) for left, right in actual for pair in zip(left, right)
        )
        == expected
    )


def test_splitting_oversized_cells_preserves_components(spark):
    fingerprints = dict(
        zip(
            random.Random(2).sample(range(-999, 999), 500),
            generate_clustered_fingerprints(500),
        )
    )
    fingerprints_df = local_frame(
        spark, fingerprints.items(), "doc_id bigint, fingerprint bigint"
    )
    assert_same_rows(
        group_fingerprints(fingerprints_df, cell_rows=24), components(fingerprints)
    )


def test_chain_and_star_components_use_smallest_node_as_root(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (200, leaf) for leaf in range(100, 150)
    ]
    with workspace() as materialize:
        roots = find_connected_components(
            local_frame(spark, edges, "node bigint, other bigint"), materialize
        )
        assert_same_rows(
            roots,
            [(node, 0) for node in range(1, 40)]
            + [(n, 100) for n in [*range(101, 150), 200]],
        )


def test_documents_are_fingerprinted_and_grouped(spark):
    base = generate_text(1, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        f"{base} more",
        base.replace(" ", "\n"),
        "A b",
        "a  B",
        generate_text(2, 40_000),
    ]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    docs = with_conflicting_columns(
        documents(spark, [*texts, (0, None), (None, ""), (None, "no id")]),
        "fingerprint component_id",
    )
    expected = [
        *components(fingerprints),
        (0, 0, 0),
        (None, 0, 0),
        (None, fingerprint("no id"), None),
    ]
    assert_same_rows(near_duplicate_groups(docs), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "the same"),
        (5, "the same"),
        (9, "The Same"),
        (7, generate_text(1, 50)),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "place component_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "place"), [(5, "place"), (7, "place")])
    assert drop_near_duplicates(documents(spark, [])).collect() == []
