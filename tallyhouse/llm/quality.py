"""Document quality classifier using kernel ridge regression on text statistics, with probability calibration.

Random Fourier features approximate a Gaussian kernel, so training aggregates the normal equations across partitions
in a single pass. A second pass computes each example's leave-one-out score for isotonic calibration.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import sanitize_text, use_small_batches, workspace
from tallyhouse.runtime import local_frame

NUM_FEATURES = 512
RIDGE_PENALTY = 0.1
QUALITY_THRESHOLD = 0.3

_CALIBRATION_BINS = 500
_ROWS_PER_BATCH = 2048
_MODEL_SCHEMA = (
    "centre array<double>, frequencies array<array<double>>, phases array<double>, weights array<double>, "
    "base_rate double, raw_scores array<double>, probabilities array<double>, blank_score double"
)

# Byte classes whose relative frequencies are used as features. Non-ASCII characters belong to no class.
_SENTENCE_MARKS = ".,;:'\"-?()"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_MARKS
    ),
    "spaces": " \t",
    "line_breaks": "\n",
}
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "byte_entropy",
    *_BYTE_CLASSES,
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
    "finished_lines",
)


def measure_text(text: bytes) -> list[float]:
    """Compute :data:`STATISTICS` for the full text (all 0 if blank). Ratios are square-rooted to spread small values."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    ratios = (
        *(_BYTE_CLASS_MASKS @ byte_freqs),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        (len(words) - 1 - len(set(pairwise(words)))) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
    )
    entropy = -nonzero_freqs @ np.log2(nonzero_freqs)
    return [
        math.log1p(len(words)),
        math.log(len(text) / len(words)),
        entropy,
        *map(math.sqrt, ratios),
    ]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array column computed from each row's text. Null text is treated as empty."""
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(map(measure_text, texts.to_pylist()), pa.list_(pa.float64()))

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return docs.withColumn(
        "statistics",
        compute_statistics.asNondeterministic()(sanitize_text().cast("binary")),
    )


def _is_blank() -> Column:
    return F.col("statistics")[STATISTICS.index("log_words")] == 0


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel on standardized inputs."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        count: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        """Sample features for the kernel ``exp(-|x - y|^2 / (2 bandwidth^2))``. Zero-variance inputs are ignored."""
        rng = np.random.default_rng(seed)
        scale = bandwidth * np.where(stddev > 1e-9, stddev, np.inf)
        frequencies = rng.standard_normal((len(mean), count)) / scale[:, None]
        return cls(mean, frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        return np.cos(
            (inputs - self.centre) @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))


def _iter_batches(rows: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        rows.slice(offset, _ROWS_PER_BATCH)
        for offset in range(0, len(rows), _ROWS_PER_BATCH)
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Compute ``Z'[Z | y - base_rate]`` over all examples. Each matrix row is reduced as a separate group."""
    num_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for rows in (rows for batch in batches for rows in _iter_batches(batch)):
            z = features(rows["statistics"])
            sums += z.T @ np.column_stack((z, rows["label"].to_numpy() - base_rate))
        yield pa.record_batch({"row": range(num_features), "sums": list(sums)})

    def merge_row_sums(partial_sums: pa.Table) -> pa.Table:
        return pa.table(
            {
                "row": partial_sums["row"][:1],
                "sums": [partial_sums["sums"].to_numpy().sum()],
            }
        )

    schema = "row bigint, sums array<double>"
    totals = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_row_sums, schema)
    )
    return np.stack(totals.toArrow().sort_by("row")["sums"].to_numpy())


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values``, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        size = 1
        while pools and pools[-1][0] >= mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in pools], [size for _, _, size in pools])


def _calibration_curve(
    examples: DataFrame, raw_score: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return raw scores and their isotonic label rates, aggregating all examples into fixed-width score bins."""
    score_bin = F.round(
        F.greatest(F.least(raw_score, F.lit(2.0)), F.lit(-1.0)) * _CALIBRATION_BINS
    )
    bin_stats = (
        examples.select(score_bin.alias("step"), "label")
        .groupBy("step")
        .agg(F.avg("label"), F.count("*"))
    )
    bins, rates, counts = np.array(sorted(bin_stats.collect())).T
    return bins / _CALIBRATION_BINS, isotonic_regression(rates, counts)


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression on Fourier features, with a calibration curve from raw score to the probability of label 1.

    Attributes:
        blank_score: Fallback score for blank text, which has no usable statistics. This is the mean label of the
            blank training examples, or 0 if there were none.
    """

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    raw_scores: np.ndarray
    probabilities: np.ndarray
    blank_score: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        count: int = NUM_FEATURES,
        ridge: float = RIDGE_PENALTY,
        bandwidth: float = 5.0,
        seed: int = 0,
    ) -> QualityModel:
        """Fit the model on the ``statistics`` and ``label`` columns of all rows, using ``count`` Fourier features.

        Rows whose label is not 0 or 1 are ignored, and rows are not deduplicated. If the training set has only one
        class, every score equals that label. If it is empty, every score is 0.5.
        """
        num_inputs = len(STATISTICS)
        with workspace() as materialize:
            examples = materialize(
                examples.select("statistics", F.col("label").cast("double")).filter(
                    "label IN (0, 1)"
                )
            )
            input_cols = [F.col("statistics")[index] for index in range(num_inputs)]
            moments = F.array(*map(F.avg, input_cols)), F.array(
                *map(F.stddev_pop, input_cols)
            )
            rates = F.avg("label"), F.avg(F.when(_is_blank(), F.col("label")))
            base_rate, blank_rate, mean, stddev = examples.agg(*rates, *moments).first()
            if base_rate is None:
                features = FourierFeatures.draw(
                    np.zeros(num_inputs), np.zeros(num_inputs), count, bandwidth, seed
                )
                return cls(
                    features,
                    np.zeros(count),
                    0.5,
                    np.array([0.5]),
                    np.array([0.5]),
                    0.5,
                )

            features = FourierFeatures.draw(
                np.array(mean), np.array(stddev), count, bandwidth, seed
            )
            equations = _normal_equations(examples, features, base_rate)
            # Invert via eigendecomposition: multithreaded LU deadlocks after a fork in some OpenBLAS builds.
            eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
            inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
            weights = inverse @ equations[:, -1]

            @F.arrow_udf("double")
            def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
                chunks = [
                    (z @ weights, (z @ inverse * z).sum(axis=1))
                    for z in map(features, _iter_batches(statistics))
                ]
                fitted, leverage = map(np.concatenate, zip(*chunks))
                return pa.array(
                    (base_rate + fitted - leverage * labels.to_numpy()) / (1 - leverage)
                )

            curve = _calibration_curve(
                examples, score_leave_one_out("statistics", "label")
            )
        return cls(features, weights, base_rate, *curve, blank_rate or 0.0)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        features, *params = astuple(self)
        return local_frame(
            spark,
            [[np.asarray(value).tolist() for value in (*features, *params)]],
            _MODEL_SCHEMA,
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> QualityModel:
        centre, frequencies, phases, *params = (
            np.array(value) if np.ndim(value) else value for value in df.first()
        )
        return cls(FourierFeatures(centre, frequencies, phases), *params)

    def classify(
        self, doc_stats: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) based on ``statistics``.

        Each row is scored independently with no shuffle, including long or empty texts, duplicates and null ids.
        Empty input gives empty output. Other columns pass through unless they share a name with an output column.
        """
        features = self.features
        weights = self.weights
        curve = (self.raw_scores - self.base_rate, self.probabilities)

        @F.arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            fitted = np.concatenate(
                [features(rows) @ weights for rows in _iter_batches(statistics)]
            )
            return pa.array(np.interp(fitted, *curve).clip(0, 1))

        probability = F.when(_is_blank(), self.blank_score).otherwise(
            predict_probability("statistics")
        )
        scored = doc_stats.withColumn("score", F.round(probability, 9))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
