"""DataFrame operators that take and return DataFrames, independent of storage locations."""
