"""Skew-aware joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
"""Maximum row count for broadcasting a narrow lookup table."""

BROADCAST_TEXT_BYTES = 64 << 20
"""Maximum total size, in bytes, of the string and binary columns in a broadcast lookup table."""

HOT_SHARE = 0.002
"""A key is hot if it exceeds this fraction of all rows, so there are at most 500 hot keys."""

_TRACKED_KEYS = 10_000


def sketch_hot_keys(rows: DataFrame, key: str) -> list:
    """Estimate the hot keys, which may include null. Uses a fixed-size sketch and one narrow scan; shuffles no keys."""
    top_k_expr = F.expr(f"approx_top_k({key}, {round(1 / HOT_SHARE)}, {_TRACKED_KEYS})")
    count, non_null_count, top_keys = rows.agg(
        F.count("*"), F.count(key), top_k_expr
    ).first()
    counts = dict(top_keys) | {None: count - non_null_count}
    return [
        value for value, frequency in counts.items() if frequency > HOT_SHARE * count
    ]


def counted_hot_keys(counts: DataFrame, key: str, count: str) -> list:
    """Return the hot keys from a materialized table of row counts per key."""
    total_rows = counts.agg(F.sum(count)).scalar()
    return [
        value
        for (value,) in counts.filter(F.col(count) > HOT_SHARE * total_rows)
        .select(key)
        .collect()
    ]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: Callable[[], Sequence] | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow, materialized ``lookup`` table that has one row per key.

    The lookup is measured and broadcast if it fits the thresholds. Otherwise only its hot-key rows are
    broadcast, to avoid shuffling those keys, and the remaining keys use a sort-merge join.

    Args:
        how: A join type that evaluates each left row independently: 'inner', 'left', 'left_semi' or 'left_anti'.
        hot_keys: Returns the hot keys of ``rows``; called only for a large lookup. Defaults to :func:`sketch_hot_keys`.
    """
    byte_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    ]
    count, text_bytes = lookup.agg(
        F.count("*"), F.sum(sum(byte_sizes, F.lit(0)))
    ).first()
    if count <= BROADCAST_ROWS and (text_bytes or 0) <= BROADCAST_TEXT_BYTES:
        return rows.join(F.broadcast(lookup), key, how)
    hot_key_values = hot_keys() if hot_keys else sketch_hot_keys(rows, key)
    if not hot_key_values:
        return rows.join(lookup.hint("merge"), key, how)
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot_key_values if value is not None]
    )
    hot_joined_df = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), key, how
    )
    return hot_joined_df.unionByName(
        rows.filter(~is_hot).join(lookup.hint("merge"), key, how)
    )


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality. Key columns are kept only from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions: list[Column] = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
