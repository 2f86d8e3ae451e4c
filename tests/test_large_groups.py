"""Tests that operators splitting large groups across tasks match their naive reference implementations."""

import random
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse import runtime
from tallyhouse.operators import joins, quantiles
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.prices import normal_price_ranges, find_price_outliers
from tallyhouse.operators.quantiles import (
    aggregate_with_medians,
    column_medians,
    column_quantiles,
    exact_quantiles,
)
from tallyhouse.operators.ranking import rank_globally
from tallyhouse.runtime import local_frame
from tests.support import brute_force, frames
from tests.support.compare import assert_same_rows, collect_rows

PERCENTILES = (0, 20, 50, 60, 99, 100)


def compute_reference_quantile(values, percentile):
    ordered = sorted(value for value in values if value is not None and value == value)
    index, remainder = divmod((len(ordered) - 1) * percentile, 100)
    lower = Fraction(ordered[index])
    return (
        float(
            lower + (Fraction(ordered[index + 1]) - lower) * remainder / 100
            if remainder
            else lower
        ),
        ordered[index],
    )


@pytest.mark.parametrize("in_task_values", [100, 6000], ids=["narrowing", "sorting"])
def test_quantiles_are_exact_across_distributions(spark, monkeypatch, in_task_values):
    monkeypatch.setattr(quantiles, "IN_TASK_VALUES", in_task_values)
    rng, size = random.Random(2), 6000
    columns = {
        "normal": [rng.gauss() for _ in range(size)],
        "one_hot_value": [
            rng.choice([5.0, rng.random() * 10, rng.random()]) for _ in range(size)
        ],
        "neighbouring_doubles": [
            1 + rng.randrange(900) * 2.0**-52 for _ in range(size - 2)
        ]
        + [1.001, 1.0000001],
        "all_magnitudes": [
            rng.choice([-1, 1]) * 10.0 ** rng.uniform(-320, 308) for _ in range(size)
        ],
        "mostly_missing": [None, float("nan"), 0.0, -0.0, 3.0] + [None] * (size - 5),
        "constant": [7.25] * size,
    }
    df = local_frame(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    result = column_quantiles(df, list(columns), PERCENTILES)
    for name, values in columns.items():
        expected = [
            compute_reference_quantile(values, percentile) for percentile in PERCENTILES
        ]
        assert [quantile.lower for quantile in result[name]] == [
            lower for _, lower in expected
        ], name
        np.testing.assert_allclose(
            [q.value for q in result[name]],
            [value for value, _ in expected],
            rtol=1e-14,
        )


@pytest.mark.parametrize("in_task_values", [-1, 100], ids=["narrowing", "sorting"])
def test_medians_interpolate_and_handle_infinity_and_empty_input(
    spark, monkeypatch, in_task_values
):
    monkeypatch.setattr(quantiles, "IN_TASK_VALUES", in_task_values)
    values = [
        (1.0, -np.inf, None),
        (2.0, 1.0, None),
        (3.0, np.inf, None),
        (4.0, np.inf, None),
        (None, np.inf, None),
    ]
    df = local_frame(spark, values, "a double, b double, c double")
    assert column_medians(df, ["a", "b", "c"]) == {"a": 2.5, "b": np.inf, "c": None}
    assert column_medians(df.limit(0), ["a"]) == {"a": None}


def test_quantile_weights_act_as_frequencies(spark):
    counts = [("k", 1.0, 10**12), ("k", 2.0, 1), ("k", 4.0, 10**12 + 1)]
    df = local_frame(spark, counts, "g string, value double, weight long")
    assert collect_rows(exact_quantiles(df, ["g"], [50])) == [("k", 50, 3.0, 2.0)]
    with pytest.raises(ValueError, match="whole numbers"):
        exact_quantiles(df, ["g"], [0.5])


@pytest.mark.parametrize(
    "summary_rows",
    [runtime.SUMMARY_ROWS, 1],
    ids=["few crowded groups", "too many to hold"],
)
def test_medians_match_reference_for_skewed_groups(spark, monkeypatch, summary_rows):
    monkeypatch.setattr(runtime, "SUMMARY_ROWS", summary_rows)
    rng = random.Random(3)
    keys = [rng.choice([0, 0, None, 1, rng.randrange(2, 200)]) for _ in range(3000)]
    records = [
        (
            key,
            rng.choice([None, rng.gauss(1000, 1)]),
            None if key == 1 else rng.random(),
        )
        for key in keys
    ]
    df = local_frame(spark, records, "k int, x double, y double")
    result = aggregate_with_medians(
        df, ["k"], {"mx": "x", "my": "y"}, F.count("*"), in_task_values=50
    )

    def get_median(key, column):
        values = [
            record[column]
            for record in records
            if record[0] == key and record[column] is not None
        ]
        return statistics.median(values) if values else None

    assert_same_rows(
        result,
        [
            (key, keys.count(key), get_median(key, 1), get_median(key, 2))
            for key in set(keys)
        ],
        1e-12,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_standard_join(
    spark, how, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    keys = [1] * 300 + [999] * 100 + [None] * 200 + list(range(2, 60))
    df = local_frame(spark, enumerate(keys), "n int, k long")
    lookup = local_frame(
        spark, [(key, key * 2) for key in range(1, 100, 2)], "k long, v long"
    )
    assert set(joins.sketch_hot_keys(df, "k")) == {1, 999, None}
    for hot_keys in (None, lambda: [], lambda: [None]):
        assert_same_rows(
            join_lookup(df, lookup, "k", how, hot_keys), df.join(lookup, "k", how)
        )


def test_global_ranks_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).selectExpr(
        "id", "double(if(id % 3 = 0, 50, id * 7919 % 101)) + 1 AS amount"
    )
    order = [F.desc("amount"), F.asc("id")]
    share = F.sum("amount").over(Window.orderBy(*order)) / F.sum("amount").over(
        Window.partitionBy()
    )
    expected = df.select(
        "*",
        F.row_number().over(Window.orderBy(*order)).alias("place"),
        share.alias("share"),
    )
    assert_same_rows(rank_globally(df, order, "place", share_of="amount"), expected)


@pytest.mark.parametrize(
    "in_task_values", [10_000, 20], ids=["in tasks", "across tasks"]
)
def test_price_outliers_are_clipped_until_convergence(spark, in_task_values):
    rng = random.Random(4)
    prices = {
        1: [round(rng.gauss(20, 1), 2) for _ in range(400)]
        + [200.0, 2000.0, 20_000.0, 1e15],
        2: [5.0] * 40 + [50.0, 500.0],
        3: [9.99],
        4: [1.0] * 9 + [11.0],
        5: [float(price) for price in range(30)],
    }
    invalid = [(None, 1.0), (1, None), (1, float("nan")), (6, float("inf"))]
    sales = frames.sales(
        spark,
        "product_id unit_price",
        [(p, x) for p, xs in prices.items() for x in xs] + invalid,
    )
    expected = [
        (product, *brute_force.compute_clipped_price_stats(values))
        for product, values in prices.items()
    ]
    ranges = runtime.materialize(
        normal_price_ranges(sales, in_task_values=in_task_values)
    )
    assert_same_rows(ranges, expected)
    outlier_counts = find_price_outliers(sales, ranges).groupBy("product_id").count()
    assert_same_rows(outlier_counts, [(row[0], row[2]) for row in expected if row[2]])
