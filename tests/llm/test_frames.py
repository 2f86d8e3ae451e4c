"""Tests for the join helpers shared by the corpus operators, using synthetic keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.frames import join_lookup, salt_hot_keys


@pytest.mark.parametrize(("hot", "is_spread"), [([0], True), ([], False)])
def test_salting_reduces_skew_without_changing_join_results(spark, hot, is_spread):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "map(1, 2) AS salt"
    )
    lookup_df = session.range(2000).selectExpr("id AS key", "id + 7 AS value")
    lookup_df, join_keys = salt_hot_keys(skewed_df, lookup_df, "key", F.col("key"), hot)
    joined_df = join_lookup(
        skewed_df,
        lookup_df,
        join_keys,
        lambda match: F.struct(match["value"].alias("value")),
    )
    results = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in results) == list(range(3000))
    assert all(
        row.value == (row.key + 7 if row.key in range(2000) else None)
        for row in results
    )
    assert (
        max(Counter(row.task for row in results if row.key == 0).values()) < 600
    ) == is_spread
