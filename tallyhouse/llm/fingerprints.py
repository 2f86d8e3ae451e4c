"""FracMinHash (scaled MinHash) document sketches, implemented with built-in Spark functions.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. All documents are thus sampled at
the same rate and on the same shingles, so texts of very different lengths are comparable and sketches merge by union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.frames import evaluate_once, sanitize_text

SHINGLE_WORDS = 5
SKETCH_FRACTION = 1 / 8

_HASH_RANGE = 2**63


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
    )
    hashes = F.transform(
        starts,
        lambda start: F.shiftrightunsigned(
            F.xxhash64(F.slice(words, start, shingle_words)), 1
        ),
    )
    return F.when(F.size(words) > 0, hashes).otherwise(F.array())


def _build_sketch(hashes: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    threshold = F.lit(int(fraction * _HASH_RANGE) - 1)

    def filter_hashes(values: Column) -> Column:
        max_hash = F.greatest(F.array_min(values), threshold)
        return evaluate_once(
            max_hash, lambda limit: F.filter(values, lambda value: value <= limit)
        )

    return F.sort_array(F.array_distinct(evaluate_once(hashes, filter_hashes)))


def sketch(
    text: ColumnOrName,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Hash a text's lowercased word shingles and return the 63-bit hashes below the threshold in ascending order.

    A text shorter than one shingle is treated as a single shingle. If no hash is below the threshold, the minimum hash
    is kept so that short texts remain distinguishable. Null or blank text produces an empty sketch.
    """
    words = F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(r"\S+"), 0)
    return _build_sketch(
        evaluate_once(
            words, lambda word_array: _shingle_hashes(word_array, shingle_words)
        ),
        fraction,
    )


def merge(*sketches: Column, fraction: float = SKETCH_FRACTION) -> Column:
    """Merge sketches into a sketch of the union of their shingles. A smaller ``fraction`` also downsamples it."""
    return _build_sketch(F.concat(*sketches), fraction)


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``.

    An empty sketch is contained only in another empty sketch.
    """
    ratio = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))
    return F.coalesce(ratio, (F.size(whole) == 0).cast("double"))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Return 1 if both are empty."""
    similarity = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(similarity, F.lit(1.0))


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Serialize a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs: DataFrame,
    comparison_columns: Sequence[str] = (),
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``sketch`` of each row's text and compare it with the texts in that row's ``comparison_columns``.

    Each comparison column adds ``<name>_sketch``, ``<name>_containment`` (of ``text`` in that column) and
    ``<name>_resemblance``. No shuffle is needed: rows are processed independently, including duplicates and rows with a
    null id. Empty input produces empty output, and other columns pass through unless an output column has the same name.
    """
    source_columns = {"sketch": "text"} | {
        f"{name}_sketch": name for name in comparison_columns
    }
    sketched = docs.withColumns(
        {
            name: sketch(text, fraction, shingle_words)
            for name, text in source_columns.items()
        }
    )
    return sketched.withColumns(
        {
            f"{name}_{metric.__name__}": metric(
                F.col("sketch"), F.col(f"{name}_sketch")
            )
            for name in comparison_columns
            for metric in (containment, resemblance)
        }
    )
