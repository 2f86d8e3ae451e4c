"""Compare each built-in query that has reference SQL with the result of running that SQL in DuckDB."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import queries
from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows

pytestmark = pytest.mark.filterwarnings(
    "ignore::tallyhouse.sources.staging.StagingFallbackWarning"
)

# The overtime indicator varies only in its eleventh digit, so its z-scores are accurate to only five digits.
TOLERANCES = {"features_standardized": 1e-4}


def discover_reference_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            sql_module = importlib.import_module(module.name)
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if (
                    query.__module__ == query_module.__name__
                    and name[0] != "_"
                    and hasattr(sql_module, name.upper())
                ):
                    yield name, (query, getattr(sql_module, name.upper()))


REFERENCE_QUERIES = dict(discover_reference_queries())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, running four at a time because small inputs leave most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name):
        result_df = REFERENCE_QUERIES[name][0](spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = connect_duckdb(data_dir).execute(REFERENCE_QUERIES[name][1])
    columns, rows = results[name].result()
    assert columns == [column[0] for column in expected.description]
    assert rows
    assert_same_rows(rows, expected.fetchall(), TOLERANCES.get(name, 1e-7))
