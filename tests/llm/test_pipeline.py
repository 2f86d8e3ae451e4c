"""Test the corpus pipeline stages with synthetic documents."""

from pathlib import Path

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.frames import store
from tallyhouse.runtime import local_frame, shared_folder
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def article(seed, n_sentences=60):
    return " ".join(
        f"{generate_text(1000 * seed + n, 6).capitalize()}, the {generate_text(-seed - n, 4)}."
        for n in range(n_sentences)
    )


def test_each_stage_transforms_previous_stage_output(spark, small_data):
    passage = article(1, 9)
    duplicate_line = "This line stands in two documents."
    input_texts = {
        9000: f"{article(2)}\n{duplicate_line}",
        9001: f"{duplicate_line}\n{article(3)}",
        9002: article(2).replace(" ", "  ", 1),
        9003: f"{article(4)} é{passage}é {article(5)}",
        9004: f"{article(6)} ĩ{passage}è {article(7)}",
        9005: " ".join(f"{word}$$$" for word in article(8).split()),
        9006: None,
    }
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*input_texts.items(), (9001, input_texts[9001])]
    ]
    docs = local_frame(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs = with_conflicting_columns(docs, "others score kept n_lines spans")
    expected_dtypes, texts_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, small_data))
        actual = docs.collect()
        assert docs.dtypes == expected_dtypes
        assert all(
            (row.score, row.kept, row.n_chars) == ("score", "kept", len(row.text or ""))
            for row in actual
        )
        texts_by_stage.append({row.doc_id: row.text for row in actual})

    quality_filtered, line_deduped, doc_deduped, passage_deduped = texts_by_stage
    assert quality_filtered.keys() == {9000, 9001, 9002, 9003, 9004}
    assert (line_deduped[9000], line_deduped[9001]) == (input_texts[9000], article(3))
    assert doc_deduped.keys() == {9000, 9001, 9003, 9004} and len(actual) == len(
        doc_deduped
    )
    assert passage_deduped[9003] == f"{article(4)}  {article(5)}" and passage_deduped[
        9001
    ] == article(3)
    assert {
        piece.doc_id
        for piece in corpus_pipeline.pack(spark, docs, small_data).collect()
    } == doc_deduped.keys()


def test_removes_duplicate_passages_over_50_words_even_if_under_400_bytes(
    spark, tiny_data
):
    over_fifty_words = generate_text(1, 51, "abcdefg")
    fifty_words = generate_text(2, 50, "abcdefg")
    assert len(over_fifty_words.encode()) < 400
    texts = [
        f"one {over_fifty_words} two",
        f"three {over_fifty_words} four",
        f"five {fifty_words} six",
        f"seven {fifty_words} eight",
    ]
    actual = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, texts), tiny_data
    ).collect()
    assert [row.text for row in sorted(actual)] == [
        "one  two",
        "three  four",
        *texts[2:],
    ]


def test_empty_input_returns_no_rows(spark, tiny_data, tmp_path):
    for table in ("documents", "labels"):
        queries.read_table(spark, tiny_data, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_cleans_up_intermediate_tables(spark, tiny_data):
    def list_table_dirs():
        return {path.parent for path in Path(shared_folder(spark)).rglob("*.parquet")}

    existing_dirs = list_table_dirs()
    pieces = corpus_pipeline.run(spark, tiny_data).collect()
    assert [
        table.name.split("-")[0] for table in list_table_dirs() - existing_dirs
    ] == ["packing"]
    assert (
        sum(piece.length for piece in pieces)
        == sum(piece.doc_tokens for piece in pieces if piece.start == 0)
        > 0
    )
