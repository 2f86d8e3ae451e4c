"""Runtime utilities shared by all jobs: scratch space, lineage truncation and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import HadoopFileSystem

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Per-process subfolder of the shared folder. Cleanup never deletes anything outside it.
_OWN_FOLDER = f"tallyhouse-{uuid.uuid4().hex}"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

SUMMARY_ROWS = 50_000
"""Maximum number of rows that :func:`settle` keeps in driver memory."""


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder; a cluster must name one.
    """
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder.rstrip("/")
    if spark.conf.get("spark.master").split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/{_OWN_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch space, invalidating any DataFrames that still read from it."""
    _remove_scratch(spark, f"{shared_folder(spark)}/{_OWN_FOLDER}")


def _remove_scratch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = HadoopFileSystem(spark).locate(path)
    fs.delete(hadoop_path, True)


def _materialize_to_parquet(
    path: str, df: DataFrame, compression: str | None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, to avoid recomputing a reused result.

    The copy survives executor loss and gives downstream plans accurate size statistics and column pruning.
    """
    if scope := _SCOPE.get():
        return scope.enter_context(materialized(df, compression))
    return _materialize_to_parquet(
        scratch_folder(df.sparkSession, "step"), df, compression
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block. For jobs that write their output elsewhere."""
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


@contextmanager
def materialized(df: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy on exit so long-running jobs do not accumulate scratch files."""
    path = scratch_folder(df.sparkSession, "step")
    try:
        yield _materialize_to_parquet(path, df, compression)
    finally:
        _remove_scratch(df.sparkSession, path)


def settle(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a summary DataFrame that has few columns and usually few rows.

    Results of up to :data:`SUMMARY_ROWS` rows are collected into a local relation; larger ones are materialized.
    """
    arrow_table = df.limit(SUMMARY_ROWS + 1).toArrow()
    if arrow_table.num_rows > SUMMARY_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(arrow_table, schema=df.schema)


def broadcast_if_local(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the result of :func:`settle` if it was small enough to become a local relation."""
    return F.broadcast(df) if df.isLocal() else df


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model parameters or a run summary, via Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)),
        schema=spark_schema,
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
