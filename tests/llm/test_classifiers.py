"""Tests for the quality classifier and language identification: numerical results, held-out accuracy and edge cases."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.language import LanguageProfiles, LetterEmbeddings, count_trigrams
from tallyhouse.llm.quality import (
    STATISTICS,
    FourierFeatures,
    QualityModel,
    isotonic_regression,
    with_text_statistics,
)
from tallyhouse.runtime import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    z = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, 2.0, seed=0)(
        pa.array(list(points))
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(z @ z.T - kernel).max() < 0.04


def test_isotonic_regression_pools_violators_by_weight():
    assert isotonic_regression(
        np.array([0.1, 0.8, 0.2, 0.9]), np.array([1, 1, 3, 1])
    ) == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_quality_model_matches_ridge_solution_and_is_calibrated(spark):
    rng = np.random.default_rng(2)
    inputs = np.zeros((4000, len(STATISTICS)))
    inputs[:, :2] = rng.normal(size=(4000, 2))
    true_probs = np.where(np.hypot(*inputs[:, :2].T) < 1.2, 0.9, 0.15)
    labels = (rng.random(4000) < true_probs).astype(int)
    train_df = local_frame(
        spark, zip(inputs, labels), "statistics array<double>, label int"
    ).repartition(3)
    model = QualityModel.fit(train_df, count=64, bandwidth=1.0)
    z = model.features(pa.array(list(inputs)))
    assert (z.T @ z + 0.1 * np.eye(64)) @ model.weights == pytest.approx(
        z.T @ (labels - labels.mean())
    )
    scored = model.classify(train_df).toPandas()
    assert ((scored.score - scored.label) ** 2).mean() < 1.1 * (
        true_probs * (1 - true_probs)
    ).mean()
    assert (scored.label - scored.score).groupby(
        scored.predicted
    ).mean().abs().max() < 0.02


def test_quality_model_is_accurate_without_label_leakage(spark, small_data, tmp_path):
    labels = pd.read_parquet(f"{small_data}/labels.parquet")
    scored = (
        queries.quality_scores(spark, small_data)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    held_out = scored[scored.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).mean() > 0.93

    # Deliberately flip every held-out label; the scores must not change.
    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    rescored = (
        queries.quality_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    pd.testing.assert_frame_equal(scored, rescored, atol=1e-6)


@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_scores_edge_case_rows_with_fewer_than_two_classes(spark, label, score):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        (None, "twice"),
        (None, "twice"),
    ]
    stats_df = with_text_statistics(
        with_conflicting_columns(documents(spark, rows), "statistics score step")
    )
    model = QualityModel.fit(
        stats_df.withColumn("label", F.lit(label).cast("int")), count=16
    )
    assert [row.score for row in model.classify(stats_df).collect()] == [score] * len(
        rows
    )
    assert model.classify(with_text_statistics(documents(spark, []))).collect() == []


def test_text_embedding_is_weighted_sum_of_trigram_vectors():
    embeddings = LetterEmbeddings(256)
    text = generate_text(1, 700, "abcdefghié中")

    def embed_letter(char, shift):
        return np.roll(1 - 2 * embeddings.letter_bits(ord(char)).astype(int), shift)

    trigram_counts = pd.Series(
        [f" {text} "[i : i + 3] for i in range(len(text))]
    ).value_counts()
    expected = sum(
        n.bit_length() * embed_letter(a, 2) * embed_letter(b, 1) * embed_letter(c, 0)
        for (a, b, c), n in trigram_counts.items()
    )
    assert (
        embeddings.bundle(*count_trigrams(f"1. {text.upper().replace(' ', ', ')}!"))
        == expected
    ).all()


def test_language_id_is_accurate_on_held_out_documents(spark, small_data):
    predictions = queries.language_id(spark, small_data).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{small_data}/documents.parquet")
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.97 and predictions.score.between(0, 1).all()


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    train_rows = [
        ("zz", "a"),
        ("aa", "a"),
        ("th", generate_text(1, 300)),
        (None, "a"),
        ("none", "123"),
        ("none", None),
    ]
    profiles = LanguageProfiles.fit(
        local_frame(spark, train_rows, "lang string, text string")
    )
    assert profiles.languages == ["aa", "th", "zz"]
    long_text = generate_text(2, 100_000)
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, (None, "a")]), "score result"
    )
    predictions = {
        row.text: (row.lang_pred, row.score) for row in profiles.predict(docs).collect()
    }
    assert predictions[None] == predictions[""] == predictions["12 34 !?"] == ("und", 0)
    assert (
        predictions["a"] == ("aa", pytest.approx(1))
        and predictions[long_text][0] == "th"
    )

    empty_profiles = LanguageProfiles.fit(
        local_frame(spark, [], "lang string, text string")
    )
    assert [
        row.lang_pred
        for row in empty_profiles.predict(documents(spark, ["a"])).collect()
    ] == ["und"]
    assert profiles.predict(documents(spark, [])).collect() == []


def test_predictions_are_unchanged_after_save_and_load(spark, tmp_path):
    def save_and_load(model):
        path = str(tmp_path / type(model).__name__)
        model.to_frame(spark).write.parquet(path)
        return type(model).from_frame(spark.read.parquet(path))

    rows = [
        (
            (generate_text(n, 30), "th", 1)
            if n % 2
            else (generate_text(n, 30, "xyz$"), "xy", 0)
        )
        for n in range(40)
    ]
    docs = local_frame(
        spark, [*rows, (None, None, None)], "text string, lang string, label int"
    )
    stats_df = with_text_statistics(docs)
    model = QualityModel.fit(stats_df, count=32)
    profiles = LanguageProfiles.fit(docs, 256)
    assert (
        save_and_load(model).classify(stats_df).collect()
        == model.classify(stats_df).collect()
    )
    assert (
        save_and_load(profiles).predict(docs).collect()
        == profiles.predict(docs).collect()
    )
