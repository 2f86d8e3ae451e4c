"""Tests that compare line deduplication with a brute-force reference implementation."""

import random
import string

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.lines import LineIndex, deduplicate_lines
from tallyhouse.runtime import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def deduplicate_lines_brute_force(rows):
    def normalize(line):
        return line.strip(string.whitespace).encode().lower().decode()

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            min_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or min_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("batches", [1, 4])
def test_keeps_duplicate_lines_only_in_document_with_lowest_id(spark, batches):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 3) for seed in range(60)] + [
        "",
        "short",
        "123456789",
        "😀" * 9,
        "😀" * 10,
    ]
    line_pool += [
        "École normale",
        "école normale",
        "ÉCOLE NORMALE",
        "\x0b plain line here\r",
        "Plain Line Here",
    ]
    line_pool += [
        "\N{NO-BREAK SPACE}plain line here",
        "\N{KELVIN SIGN}elvin and more",
        "kelvin and more",
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    long_text = "\n".join(f"line number {n}" for n in range(20_000))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (2**63 - 1, f"{long_text}\nits own line"),
        (-(2**63), long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "match result line line_hash line_nos n_lines"
    )
    deduped_df = deduplicate_lines(docs, batches=batches)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        list(deduplicate_lines_brute_force(rows)),
    )
    assert deduped_df.columns == [*docs.columns, "n_dropped"] and not uses_python_udf(
        deduped_df
    )


@pytest.mark.parametrize("texts", [[], ["tiny", "tiny"]])
def test_input_without_long_lines_is_unchanged(spark, texts):
    assert [
        row.text for row in deduplicate_lines(documents(spark, texts)).collect()
    ] == texts


def test_index_runs_are_sorted_compacted_by_level_and_persisted(spark, tmp_path):
    def index_document(doc_id):
        lines = [
            (bytes([n % 7, n]), doc_id) for n in range(10 * doc_id, 10 * doc_id + 15)
        ]
        index = LineIndex(spark, tmp_path / "it's here", buckets=2, fan_out=2)
        duplicates_df = index.admit(
            local_frame(spark, lines, "line_hash binary, doc_id bigint")
        )
        return duplicates_df.count(), sorted(index.levels.values())

    assert [index_document(doc_id) for doc_id in range(4)] == [
        (0, [0]),
        (5, [0, 0]),
        (5, [0, 1]),
        (5, [0, 0, 1]),
    ]
    assert index_document(3) == (5, [0, 2])
    for path in tmp_path.rglob("*.parquet"):
        hashes = pq.read_table(path)["line_hash"].to_pylist()
        assert hashes == sorted(set(hashes))
    assert spark.sql("SHOW TABLES LIKE 'line_run_*'").isEmpty()


def test_compacted_runs_are_deleted_only_by_their_writer(spark, tmp_path):
    def ingest(rows):
        index = LineIndex(spark, tmp_path, buckets=2, fan_out=2)
        deduped_rows = deduplicate_lines(
            documents(spark, rows), index, batches=4
        ).collect()
        return (
            deduped_rows,
            set(index.levels),
            {path.name for path in tmp_path.glob("run-*")},
        )

    rows = [
        (doc_id, f"a line that all share\nthe line of number {doc_id}")
        for doc_id in range(10)
    ]
    first_rows, first_runs, runs_on_disk = ingest(rows[:9])
    assert len(first_runs) == 3 and runs_on_disk == first_runs
    second_rows, second_runs, runs_on_disk = ingest(rows[9:])
    assert (
        first_runs.isdisjoint(second_runs) and runs_on_disk == first_runs | second_runs
    )
    assert sorted(map(tuple, first_rows + second_rows)) == list(
        deduplicate_lines_brute_force(rows)
    )
