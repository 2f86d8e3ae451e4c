"""Language identification using hyperdimensional computing.

Each letter has a fixed random bipolar vector. An n-gram is encoded by rotating each letter's vector by its position
and multiplying the results (binding). N-gram vectors are summed into a text vector, and text vectors into a language
prototype (bundling). The predicted language is the one whose prototype has the highest cosine similarity to the text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import sanitize_text, use_small_batches, with_struct_fields
from tallyhouse.runtime import local_frame

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_NGRAMS_PER_BATCH = 255


def count_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character trigrams of the lowercased text, as packed code points, and their weights.

    Each run of non-letters is collapsed to one space. A weight is the bit length of the count, which stops repeated
    words from dominating and keeps all sums integral.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.concatenate(([True], is_letter[:-1]))
    letters = np.where(is_letter, code_points, ord(" "))[keep_mask].astype(np.int64)
    packed = (
        letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
    ) << _CODE_POINT_BITS | letters[2:]
    trigrams, counts = np.unique(packed, return_counts=True)
    return trigrams, np.frexp(counts)[1]


class LetterEmbeddings:
    """A lazily populated cache of random letter vectors. Each sign is stored as one bit, so binding is an XOR."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        self._row_of = np.full(1 << _CODE_POINT_BITS, -1, np.int32)
        self._rotations = np.empty((0, _NGRAM_SIZE, dimensions // 8), np.uint8)

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Derive a letter's bit vector deterministically from its code point. A 1 represents a negative sign."""
        digest = hashlib.shake_128(int(code_point).to_bytes(4)).digest(
            self._dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8))

    def _rows(self, letters: np.ndarray) -> np.ndarray:
        uncached = letters[self._row_of[letters] < 0]
        if len(uncached):
            uncached = np.unique(uncached)
            bits = np.stack([self.letter_bits(letter) for letter in uncached])
            rotations = np.stack(
                [np.roll(bits, shift, axis=1) for shift in range(_NGRAM_SIZE)], axis=1
            )
            self._row_of[uncached] = len(self._rotations) + np.arange(len(uncached))
            self._rotations = np.concatenate(
                (self._rotations, np.packbits(rotations, axis=2))
            )
        return self._row_of[letters]

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the integer-weighted sum of the vectors of packed trigrams.

        The weights are processed one bit at a time. Negative signs are counted in the individual bytes of 64-bit
        words, so each addition covers eight dimensions.
        """
        shifts = np.arange(_NGRAM_SIZE)[:, None]
        rows = self._rows(
            trigrams >> (_CODE_POINT_BITS * shifts) & ((1 << _CODE_POINT_BITS) - 1)
        )
        negative_counts = np.zeros(self._dimensions)
        for bit in range(int(weights.max(initial=0)).bit_length()):
            selected = rows.compress(weights >> bit & 1, axis=1)
            for start in range(0, selected.shape[1], _NGRAMS_PER_BATCH):
                vectors = np.bitwise_xor.reduce(
                    self._rotations[
                        selected[:, start : start + _NGRAMS_PER_BATCH], shifts
                    ]
                )
                negative_counts += 2.0**bit * np.unpackbits(vectors, axis=1).view(
                    np.uint64
                ).sum(axis=0).view(np.uint8)
        return weights.sum() - 2 * negative_counts


def _nearest_language(
    vector: np.ndarray, languages: list[str], prototypes: np.ndarray
) -> tuple[str, float]:
    norm = np.linalg.norm(vector)
    if not norm or not languages:
        return UNDETERMINED, 0.0
    similarities = prototypes @ vector / norm
    best_index = similarities.argmax()
    return languages[best_index], min(max(similarities[best_index], 0.0), 1.0)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, each with an L2-normalized prototype vector."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
        """Fit one prototype per ``lang`` from the examples' ``text``. Each task emits one partial sum per language.

        Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
        """
        if dimensions < 8 or dimensions % 8:
            raise ValueError(
                "The number of dimensions must be a positive multiple of 8"
            )
        use_small_batches(examples.sparkSession)

        def sum_vectors_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            embeddings = LetterEmbeddings(dimensions)
            sums = defaultdict(float)
            for batch in batches:
                features_by_language = defaultdict(list)
                for language, text in zip(
                    batch["lang"].to_pylist(), batch["text"].to_pylist()
                ):
                    features_by_language[language].append(count_trigrams(text))
                for language, features in features_by_language.items():
                    trigrams, weights = map(np.concatenate, zip(*features))
                    unique_trigrams, inverse = np.unique(trigrams, return_inverse=True)
                    sums[language] += embeddings.bundle(
                        unique_trigrams, np.bincount(inverse, weights).astype(np.int64)
                    )
            for language, vector in sums.items():
                if vector.any():
                    yield pa.record_batch(
                        {
                            "lang": [language] * dimensions,
                            "axis": range(dimensions),
                            "sum": vector,
                        }
                    )

        labelled = examples.filter(F.col("lang").isNotNull()).select(
            "lang", sanitize_text().alias("text")
        )
        partial_sums = labelled.mapInArrow(
            sum_vectors_by_language, "lang string, axis bigint, sum double"
        )
        totals = partial_sums.groupBy("lang", "axis").agg(F.sum("sum").alias("sum"))
        table = totals.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
        if len(table) > MAX_LANGUAGES * dimensions:
            raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
        table = table.sort_by([("lang", "ascending"), ("axis", "ascending")])
        sums = table["sum"].to_numpy().reshape(-1, dimensions)
        return cls(
            table["lang"].to_pylist()[::dimensions],
            sums / np.linalg.norm(sums, axis=1, keepdims=True),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the profiles to a DataFrame for storage, with one row per language."""
        return local_frame(
            spark,
            zip(self.languages, self.prototypes),
            "lang string, prototype array<double>",
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LanguageProfiles:
        rows = sorted(df.select("lang", "prototype").collect())
        prototypes = (
            np.array([row.prototype for row in rows])
            if rows
            else np.empty((0, DIMENSIONS))
        )
        return cls([row.lang for row in rows], prototypes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language as ``lang_pred`` and its cosine similarity, clipped to [0, 1], as ``score``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if no languages were fitted.
        Ties resolve to the first language. Rows are scored independently without a shuffle, including long texts,
        duplicates and rows without an id. Empty input produces empty output. Other columns are preserved unless an
        output column has the same name.
        """
        use_small_batches(docs.sparkSession)
        languages = self.languages
        prototypes = self.prototypes

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            embeddings = LetterEmbeddings(prototypes.shape[1])
            for texts in batches:
                vectors = (
                    embeddings.bundle(*count_trigrams(text))
                    for text in texts.to_pylist()
                )
                predictions = [
                    _nearest_language(vector, languages, prototypes)
                    for vector in vectors
                ]
                yield pa.array(
                    predictions,
                    pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
                )

        return with_struct_fields(docs, predict_language(sanitize_text()))
