"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, quoted
from tallyhouse.runtime import materialize, materialized

Store = Callable[[DataFrame], DataFrame]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(column)), F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB to bound Python worker memory, unless the session already sets a size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "1m")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, unless the session explicitly disables it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, "zstd")


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def store_temp(df: DataFrame) -> DataFrame:
            with freeing_shuffles(df.sparkSession):
                return stack.enter_context(materialized(df, "zstd"))

        yield store_temp


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns, replacing columns of the same name."""
    name = unique_column_name(df, "result")
    nested_df = df.withColumn(name, struct)
    return nested_df.withColumns(
        {field: F.col(name)[field] for field in nested_df.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_fields: Callable[[Column], Column],
    broadcast: bool = False,
) -> DataFrame:
    """Left-join a materialized lookup with one row per key, and add the struct ``build_fields(match)`` as columns.

    ``join_keys`` maps lookup columns to expressions over ``df``; column names cannot collide between the two sides.
    A lookup grows with the corpus, and its compressed size is a poor estimate of its size in memory. The default is
    therefore a sort-merge join, where Spark splits skewed partitions. Set ``broadcast`` only after measuring the lookup.
    """
    name = unique_column_name(df, "match")
    match = F.col(name)
    join_condition = [key_expr == match[key] for key, key_expr in join_keys.items()]
    nested_lookup_df = lookup_df.select(F.struct("*").alias(name)).hint(
        "broadcast" if broadcast else "merge"
    )
    return with_struct_fields(
        df.join(nested_lookup_df, join_condition, "left"), build_fields(match)
    ).drop(name)


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, key_expr: Column, hot_keys: Sequence
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a salted lookup and join keys for :func:`join_lookup` that spread ``hot_keys`` across shuffle partitions.

    The lookup row for each hot key is replicated once per salt. A row's salt is a hash of its primitive columns, so a
    retried task sends it to the same partition.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    primitive_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "<" not in dtype and dtype != "variant"
    ]
    max_salt = F.when(F.col(key).isin(hot_keys), num_salts - 1).otherwise(0)
    salt = F.when(
        key_expr.isin(hot_keys), F.pmod(F.hash(*primitive_cols), num_salts)
    ).otherwise(0)
    return lookup_df.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt))), {
        key: key_expr,
        "salt": salt,
    }


def compute_id_boundaries(df: DataFrame, num_ranges: int) -> list[int]:
    """Return the ascending lower bounds of at most ``num_ranges`` ranges of ``doc_id`` with similar row counts."""
    quantiles = [i / num_ranges for i in range(num_ranges)]
    min_id, bounds = df.agg(
        F.min("doc_id"),
        F.percentile_approx("doc_id", quantiles, max(1000, 4 * num_ranges)),
    ).first()
    return (
        []
        if min_id is None
        else [min_id, *sorted({bound for bound in bounds[1:] if bound > min_id})]
    )
