"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` follows the layout described by :class:`tallyhouse.sources.dataset.Dataset` and is never modified.
Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the data read back
from it. To choose the output locations, call the underlying job in :mod:`tallyhouse.plans`.

Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL, where one exists, in a constant
named after the query in uppercase. The tests compare the two results.
"""
