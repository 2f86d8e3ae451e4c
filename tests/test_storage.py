"""Versioned tables, staging with its CSV fallback, the warehouse, and scratch space."""

import os
import random
import struct
import time
from datetime import datetime
from functools import partial
from pathlib import Path
from threading import Thread
from types import SimpleNamespace
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import runtime
from tallyhouse.feeds import HR, SALES
from tallyhouse.operators.dimensions import employee_profile
from tallyhouse.plans.gate import ingest_with_quality_gate
from tallyhouse.plans.ingest import ingest_extract
from tallyhouse.plans.retention import expire_versions
from tallyhouse.runtime import local_frame
from tallyhouse.sources.extracts import read_csv
from tallyhouse.sources.files import HadoopFileSystem, new_folder
from tallyhouse.sources.staging import (
    Staging,
    StagingFallbackWarning,
    UnreadableStagingError,
)
from tallyhouse.sources.tables import CommitLog, Table
from tallyhouse.sources.warehouse import Warehouse
from tests.support import frames
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import crash_when_publishing
from tests.support.work import count_input_rows


def collect_sale_ids(df):
    return sorted(row.sale_id for row in df.collect())


def make_sales_with_ids(spark, *ids):
    return frames.sales(spark, "sale_id", [(sale_id,) for sale_id in ids])


def truncate_parquet(folder):
    # Simulate file corruption caused by a full disk.
    for path in Path(folder).rglob("*.parquet"):
        path.write_bytes(b"PAR1")


@pytest.fixture
def without_parquet(spark, staging):
    """Open the same staging folder with an unavailable codec, so Parquet writes fail only during task execution."""
    return Staging(spark, staging.folder, parquet_options={"compression": "lzo"})


def test_replace_overwrites_rows_and_keeps_version_history(spark, tmp_path):
    table = Table(spark, tmp_path / "t")
    assert not table.exists()
    assert table.replace(make_sales_with_ids(spark, 1, 2)).rows_written == 2
    table.replace(make_sales_with_ids(spark, 3))
    assert (
        collect_sale_ids(table.read()),
        collect_sale_ids(table.read(version=1)),
    ) == ([3], [1, 2])
    assert table.unused_folders() == table.paths(table.version(1))
    assert table.unused_folders(keep_versions=2) == []


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path / "t")
    with crash_when_publishing("t"):
        table.replace(make_sales_with_ids(spark, 1))
    with pytest.raises(FileNotFoundError, match="Table t"):
        table.read()
    table.replace(make_sales_with_ids(spark, 2))
    with crash_when_publishing("t"):
        table.append(make_sales_with_ids(spark, 3), applied={"monday": 0})
    assert (collect_sale_ids(table.read()), table.has_applied("monday")) == ([2], False)


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    commit_log = CommitLog(HadoopFileSystem(spark), str(tmp_path))
    commit_log.add(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        commit_log.add(1, {"writer": "second"})
    assert commit_log.read(commit_log.latest()) == {"writer": "first"}


def test_append_rejects_already_applied_batch(spark, tmp_path):
    table = Table(spark, tmp_path / "t")
    table.append(make_sales_with_ids(spark, 1), applied={"stream": 4})
    with pytest.raises(FileExistsError, match="already applied"):
        table.append(make_sales_with_ids(spark, 1), applied={"stream": 4})
    assert collect_sale_ids(table.read()) == [1]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_append_supports_schema_evolution(spark, tmp_path, file_format):
    table = Table(spark, tmp_path / "t")
    table.replace(
        local_frame(spark, [(1, "x")], "a int, b string"), file_format=file_format
    )
    table.append(local_frame(spark, [(2.5, 2)], "c double, a int"))
    assert_same_rows(table.read(), [(1, "x", None), (2, None, 2.5)])
    assert collect_rows(table.read_appended(1, 2)) == [(2, None, 2.5)]
    table.rewrite(table.read())
    with pytest.raises(ValueError, match="rewritten"):
        table.read_appended(2, 3)


def test_rewrite_leaves_other_partitions_untouched(spark, tmp_path):
    table = Table(spark, tmp_path / "with space" / "t", month=F.col("m"))
    v1 = table.replace(
        local_frame(
            spark, [(202401, "a"), (202402, "b"), (None, "c")], "m int, v string"
        )
    )
    assert_same_rows(
        table.read({"0", "202402", "209912"}), [(202402, "b"), (None, "c")]
    )
    v2 = table.rewrite(
        local_frame(spark, [(202403, "b")], "m int, v string"),
        partitions={"202402", "202403"},
    )
    assert_same_rows(table.read(), [(202401, "a"), (202403, "b"), (None, "c")])
    assert v2.folders["202401"] == v1.folders["202401"]
    assert table.changed_months(1, 2) == {"202402", "202403"}


def test_csv_fallback_round_trips_all_values(spark, without_parquet):
    rng = random.Random(7)
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\x00",
        "\N{BOM}",
        "a",
        "null",
        "é",
        "😀",
        "'",
    ]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(5000)] + [
        None,
        "x" * 30_000,
    ]
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in notes[4:]] + [
        0.125,
        float("inf"),
        -float("inf"),
        None,
    ]
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(2023, 9, 3, 0, 30, 0, 1),
        datetime.max,
        None,
    ]
    records = [
        (
            rng.choice([2**63 - 1, -(2**63), None]),
            rng.choice(timestamps),
            value if value == value else None,
            note,
        )
        for value, note in zip(doubles, notes)
    ]
    df = frames.sales(
        spark, "sale_id sale_date quantity note", [*records, (None,) * 4]
    ).drop("row_no")
    with pytest.warns(StagingFallbackWarning, match="stg_sales"):
        assert without_parquet.write(SALES, df).file_format == "csv"
    loaded_df = without_parquet.read(SALES)
    assert loaded_df.dtypes == df.dtypes
    assert sorted(collect_rows(loaded_df), key=repr) == sorted(
        collect_rows(df), key=repr
    )


def test_staging_reads_latest_copy_in_either_format(spark, staging, without_parquet):
    staging.write(SALES, make_sales_with_ids(spark, 1))
    with pytest.warns(StagingFallbackWarning):
        without_parquet.write(SALES, make_sales_with_ids(spark, 2))
    assert collect_sale_ids(staging.read(SALES)) == [2]
    staging.write(SALES, make_sales_with_ids(spark, 3))
    assert collect_sale_ids(staging.read(SALES)) == [3]
    truncate_parquet(staging.folder)
    with pytest.warns(StagingFallbackWarning, match="unreadable"):
        assert collect_sale_ids(staging.read(SALES)) == [2]


def test_staging_reads_latest_readable_copy_from_any_writer(spark, staging):
    table = staging.table(SALES)
    table.replace(make_sales_with_ids(spark, 1), file_format="csv")
    staging.write(SALES, make_sales_with_ids(spark, 2))
    truncate_parquet(*table.paths(staging.write(SALES, make_sales_with_ids(spark, 3))))
    with pytest.warns(StagingFallbackWarning, match="unreadable"):
        assert collect_sale_ids(staging.read(SALES)) == [2]
    Path(staging.folder, "stg_sales.csv").write_text("sale_id\n4\n")
    assert collect_sale_ids(staging.read(SALES)) == [4]
    staging.write(SALES, make_sales_with_ids(spark, 5))
    assert collect_sale_ids(staging.read(SALES)) == [5]


def test_job_cancellation_and_input_errors_do_not_trigger_csv_fallback(
    spark, staging, recwarn
):
    def cancel_once_running():
        while not spark.sparkContext.statusTracker().getActiveJobsIds():
            time.sleep(0.1)
        spark.sparkContext.cancelAllJobs()

    # Drain the listener bus so jobs from earlier tests are no longer reported as active.
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    slow_df = spark.range(0, 3000, 1, 1).selectExpr(
        "java_method('java.lang.Thread', 'sleep', 10L) AS note"
    )
    Thread(target=cancel_once_running, daemon=True).start()
    with pytest.raises(Exception, match="cancelled"):
        staging.write(SALES, slow_df)
    with pytest.raises(Exception, match="made-up failure"):
        staging.write(
            SALES,
            spark.range(1).selectExpr("string(raise_error('made-up failure')) AS note"),
        )
    assert not staging.table(SALES).exists() and StagingFallbackWarning not in [
        warning.category for warning in recwarn
    ]


@pytest.mark.parametrize("single_line", [False, True])
def test_csv_read_preserves_order_and_splits_files_only_in_single_line_mode(
    spark, tmp_path, single_line
):
    session = spark.newSession()
    folder = tmp_path / "hr.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    folder.mkdir()
    for name, departments in (
        ("a b+.csv", range(5000, 3000, -1)),
        ("a!.csv", range(3000)),
    ):
        lines = "".join(f"{n},1,{n}\n" for n in departments)
        (folder / name).write_text(f"Record_ID,Employee_ID,Department_ID\n{lines}")
    assert (
        read_csv(session, str(folder), single_line).rdd.getNumPartitions() > 2
    ) == single_line
    staging = Staging(session, tmp_path / "staging", single_line_csv=single_line)
    assert ingest_extract(str(folder), HR, staging) == 5000
    assert employee_profile(staging.read(HR)).first().department_id == 5000


@pytest.fixture(params=[True, False], ids=["hard links", "no hard links"])
def hard_links(request, monkeypatch):
    if not request.param:
        monkeypatch.setattr(
            Path,
            "hardlink_to",
            Mock(side_effect=OSError("made-up storage without hard links")),
        )
    return request.param


def test_plain_copy_stays_in_sync_after_every_write(spark, tmp_path, hard_links):
    def make_df(*months):
        return local_frame(spark, [(month,) for month in months], "m int")

    def read_plain_months():
        return sorted(pd.read_parquet(tmp_path / "t" / "current").m)

    Table(spark, tmp_path / "t", month=F.col("m"), plain=True).replace(
        make_df(202401, 202402)
    )
    table = Table(spark, tmp_path / "t", month=F.col("m"))
    files = set(tmp_path.glob("t/current/*/*.parquet"))
    with crash_when_publishing("t"):
        table.rewrite(make_df(202402, 202402), partitions={"202402"})
    table.rewrite(make_df(202402, 202402), partitions={"202402"})
    assert (
        read_plain_months() == [202401, 202402, 202402]
        and sum(path.exists() for path in files) == 1
    )
    table.append(make_df(202403).withColumn("added", F.lit(1)))
    assert (
        "added" in pd.read_parquet(table.plain_location)
        and len(read_plain_months()) == 4
    )
    table.replace(make_df())
    assert read_plain_months() == []


@pytest.mark.parametrize("by_month", [False, True])
def test_plain_copy_rescans_rows_only_without_hard_links(
    spark, tmp_path, hard_links, by_month
):
    rows = [(1, "2024-01-01"), (1, "2024-01-01"), (1, "2024-02-01"), (None, None)]
    sales = frames.sales(spark, "sale_id sale_date", rows)
    staging = Staging(spark, tmp_path / "a b", plain_parquet=True)
    table = staging.table(SALES, by_month)
    for df in (sales, sales.limit(0), sales):
        assert count_input_rows(spark, partial(table.replace, df)) == (
            0 if hard_links else df.count()
        )
        assert expire_versions(staging).left == []
        plain_df = spark.read.parquet(table.plain_location).drop("slice")
        assert plain_df.dtypes == df.dtypes
        assert_same_rows(plain_df, df)
        assert_same_rows(table.read(), df)


@pytest.mark.parametrize(
    "how", [{"file_format": "csv"}, {"options": {"compression": "lz4"}}]
)
def test_plain_copy_is_snappy_parquet_regardless_of_table_format(spark, tmp_path, how):
    table = Table(spark, tmp_path / "t", plain=True)
    table.replace(make_sales_with_ids(spark, 1, 2), **how)
    assert sorted(pd.read_parquet(table.plain_location).sale_id) == [1, 2]
    assert {"".join(path.suffixes) for path in tmp_path.glob("t/current/*/part-*")} == {
        ".snappy.parquet"
    }


def test_retention_skips_unmanaged_and_in_progress_folders(spark, warehouse):
    table = warehouse.table("t")
    for sale_id in (1, 2, 3):
        table.replace(make_sales_with_ids(spark, sale_id))
    with crash_when_publishing("t"):
        table.replace(make_sales_with_ids(spark, 4))
    unmanaged_folder = Path(table.path, "data-from-elsewhere")
    unmanaged_folder.mkdir()
    with new_folder(table.path, "data") as in_progress_folder:
        Path(table.path, in_progress_folder).mkdir()
        result = expire_versions(warehouse, keep_versions=2)
        assert result.bytes > 0 and result.left == sorted(
            [str(unmanaged_folder), f"{table.path}/{in_progress_folder}"]
        )
        assert (
            len(list(Path(table.path).glob("data-*"))) == 4
            and expire_versions(warehouse, 2).files == 0
        )
    assert (
        collect_sale_ids(table.read()),
        collect_sale_ids(table.read(version=2)),
    ) == ([3], [2])
    with pytest.raises(FileNotFoundError, match="freed"):
        table.read(version=1)


def test_delivery_with_over_five_percent_invalid_rows_is_fully_quarantined(
    spark, staging
):
    passing_rows = [
        ("2024-01-01", n, "2024-01-01", "junk" if n == 0 else 1.0) for n in range(20)
    ]
    failing_rows = [
        ("2024-01-02", n, "2024-01-01", "junk" if n == 20 else 1.0)
        for n in range(20, 39)
    ]
    raw_df = frames.make_extract_df(
        spark,
        SALES,
        "received_at sale_id sale_date quantity",
        passing_rows + failing_rows,
    )
    for _ in range(2):
        report_df = ingest_with_quality_gate([(SALES, raw_df)], staging)
    assert_same_rows(
        report_df.select("row_count", "unreadable_rows", "held"),
        [(20, 1, False), (19, 1, True)],
    )
    assert collect_sale_ids(staging.read(SALES)) == list(range(20))
    assert_same_rows(staging.quarantine("sales").read(), raw_df.where("sale_id >= 20"))


def test_staging_distinguishes_missing_from_corrupt_tables(spark, staging):
    assert staging.read_if_present(HR) is None
    with pytest.raises(FileNotFoundError, match="stg_hr"):
        staging.read(HR)
    staging.write(HR, frames.hr(spark, "record_id", [(1,)]))
    truncate_parquet(staging.folder)
    with pytest.raises(UnreadableStagingError, match="stg_hr"):
        staging.read_if_present(HR)


def test_external_files_are_loaded_with_feed_schema(spark, tmp_path):
    def assert_loaded(quantity):
        loaded_df = (
            Staging(spark, tmp_path)
            .read(SALES)
            .select("sale_id", "sale_date", "quantity", "store_id")
        )
        assert_same_rows(
            loaded_df,
            [(7, datetime(2023, 9, 3), quantity, None), (None, None, quantity, None)],
        )

    pandas_df = pd.DataFrame(
        {"sale_id": [7, None], "sale_date": pd.to_datetime(["2023-09-03", None])}
    )
    pandas_df.assign(quantity=9.0).to_parquet(tmp_path / "stg_sales.parquet")
    assert_loaded(9.0)
    os.utime(tmp_path / "stg_sales.parquet", (1, 1))
    pandas_df.assign(quantity=0.125).to_csv(
        tmp_path / "stg_sales.csv", index=False, lineterminator="\r\n"
    )
    assert_loaded(0.125)


def test_reopened_warehouse_supports_sql_by_table_name(spark, warehouse):
    warehouse.store("fact_sales", make_sales_with_ids(spark, 1, 2, 3))
    with crash_when_publishing("half_written"):
        warehouse.store("half_written", make_sales_with_ids(spark, 1))
    reopened = Warehouse(spark, warehouse.folder)
    assert reopened.table_names() == ["fact_sales"]
    assert collect_sale_ids(
        reopened.sql("SELECT * FROM fact_sales WHERE sale_id > :floor", floor=1)
    ) == [2, 3]


def test_scratch_uses_shared_folder_and_cleanup_deletes_only_scratch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "not ours").mkdir()
    retained_df = runtime.materialize(spark.range(3))
    with runtime.materialized(spark.range(5)) as temp_df:
        assert temp_df.count() == 5
    with runtime.scratch_scope():
        assert runtime.materialize(spark.range(7)).count() == 7
    assert {path.as_uri() for path in tmp_path.rglob("*.parquet")} == set(
        retained_df.inputFiles()
    )
    runtime.cleanup_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    settings = {"spark.master": "yarn"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf=settings))
    assert (
        runtime.shared_folder(
            SimpleNamespace(conf=settings | {"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )


def test_only_small_summaries_are_kept_in_driver_memory(spark):
    assert runtime.settle(spark.range(10)).isLocal()
    large_df = runtime.settle(spark.range(runtime.SUMMARY_ROWS + 5))
    assert (large_df.isLocal(), large_df.count()) == (False, runtime.SUMMARY_ROWS + 5)
