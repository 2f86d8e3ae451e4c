"""The warehouse: a directory of named tables that can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.functions.dates import date_key_to_month_key
from tallyhouse.runtime import local_frame
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.tables import Table


class Warehouse:
    """A warehouse rooted at ``base_dir``, which does not need to contain any tables yet.

    Args:
        facts_by_month: Partition fact tables by month when building the star schema. This costs one shuffle,
            but enables partition pruning for date filters and later merges.
        plain_parquet: Also maintain a plain Parquet copy in ``<base_dir>/<table>/current`` for external tools.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        facts_by_month: bool = False,
        plain_parquet: bool = False,
    ):
        self.spark = spark
        self.folder = str(base_dir).rstrip("/")
        self.facts_by_month = facts_by_month
        self._plain_parquet = plain_parquet

    def table(
        self, name: str, month: Column | None = None, bucket: Column | None = None
    ) -> Table:
        """Return a table by name. Writes are partitioned by ``month`` (yyyymm) or ``bucket``, if given."""
        return Table(
            self.spark, f"{self.folder}/{name}", month, bucket, self._plain_parquet
        )

    def monthly_fact(self, name: str) -> Table:
        """Return a table partitioned by the month of its ``date_id``."""
        return self.table(name, date_key_to_month_key("date_id"))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_if_present(self, name: str) -> DataFrame | None:
        table = self.table(name)
        return table.read() if table.exists() else None

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read back the committed version."""
        table = self.table(name)
        return table.read(version=table.replace(df).number)

    def all_tables(self) -> list[Table]:
        """Return a table for every entry in the warehouse directory, whether committed or not."""
        fs = HadoopFileSystem(self.spark)
        return (
            list(map(self.table, sorted(fs.child_names(self.folder))))
            if fs.exists(self.folder)
            else []
        )

    def table_names(self) -> list[str]:
        """Return the names of committed tables, excluding any whose first write is still in progress."""
        return [table.name for table in self.all_tables() if table.exists()]

    def catalogue(self) -> DataFrame:
        """List every committed table with its current ``version`` and ``row_count``."""
        tables = map(self.table, self.table_names())
        rows = [
            (table.name, table.version().number, table.read().count())
            for table in tables
        ]
        return local_frame(
            self.spark, rows, "table_name string, version int, row_count bigint"
        )

    def register_views(self) -> list[str]:
        """Register the current version of every table as a temporary view with the same name.

        Tables partitioned by month also expose ``yyyymm``. Filter on it to prune partitions.
        """
        names = self.table_names()
        for name in names:
            self.table(name).read_with_month().createOrReplaceTempView(name)
        return names

    def sql(self, sql_query: str, **parameters) -> DataFrame:
        """Run a SELECT query against the tables. Keyword arguments are bound to its ``:name`` parameters."""
        self.register_views()
        return self.spark.sql(sql_query, args=parameters)
