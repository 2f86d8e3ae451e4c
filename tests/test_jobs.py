"""End-to-end tests for the batch jobs, including failure handling, resumed runs and the CLI."""

import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.feeds import FEEDS, HR, SALES
from tallyhouse.operators.facts import fact_sales
from tallyhouse.operators.features import WITH_OVERTIME_SHARE
from tallyhouse.plans.analytics import REPORTS, run_pca
from tallyhouse.plans.control import RunControl
from tallyhouse.plans.end_to_end import run_from_extracts, run_from_workbooks
from tallyhouse.plans.ingest import ingest_extract, ingest_workbooks
from tallyhouse.plans.star import build_star
from tallyhouse.queries import common_sql, end_to_end, features_sql, star_sql
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.warehouse import Warehouse
from tests.support import brute_force, frames
from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.support.faults import crash_when_publishing
from tests.support.xlsx import workbook


def build_expected_summary(staged_dir):
    """Build the expected run summary from a directory of ``staged_<feed>`` tables."""
    conn = connect_duckdb(staged_dir)
    staged_sql = common_sql.union_per_feed(
        lambda feed: f"SELECT 'stg_{feed.name}', count(*) FROM staged_{feed.name}"
    )
    monthly_features = brute_force.table(staged_dir, features_sql.FEATURES_MONTHLY, 1)[
        2
    ]
    counts = [
        *conn.execute(staged_sql).fetchall(),
        *conn.execute(star_sql.ROW_COUNTS).fetchall(),
    ]
    components = [
        (name, None, ratio)
        for name, ratio, _ in brute_force.ReferencePCA(monthly_features).variance_rows()
    ]
    return [
        (*count, None)
        for count in [*counts, ("features_monthly", len(monthly_features))]
    ] + components


def test_workbook_pipeline_produces_expected_summary(spark, data_dir, tmp_path):
    sheets = brute_force.read_workbook_sheets(data_dir)
    for feed in FEEDS:
        rows = [
            dict(zip(feed.columns, row), row_no=n)
            for n, row in enumerate(brute_force.staged_rows(sheets, feed))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / f"staged_{feed.name}.parquet"
        )
    assert_same_rows(
        end_to_end.run_all(spark, data_dir), build_expected_summary(tmp_path), 1e-5
    )


def test_resumed_run_matches_uninterrupted_run(spark, data_dir, tmp_path):
    for feed in FEEDS:
        connect_duckdb(data_dir).execute(
            f"COPY {common_sql.ingested(feed)} TO '{tmp_path}/staged_{feed.name}.parquet'"
        )
    assert_same_rows(
        end_to_end.run_all_resume(spark, data_dir),
        build_expected_summary(tmp_path),
        1e-5,
    )


def test_resumed_run_builds_only_missing_or_stale_outputs(
    tiny_data, staging, warehouse, tmp_path
):
    extracts = {feed.name: str(tmp_path / f"{feed.name}.parquet") for feed in FEEDS}
    for name, path in extracts.items():
        shutil.copyfile(f"{tiny_data}/raw_{name}.parquet", path)

    def run_pipeline():
        built_steps = set()
        control = RunControl(resume=True, stop_before=built_steps.add)
        return built_steps, run_from_extracts(
            extracts, staging, warehouse, str(tmp_path / "reports"), control=control
        )

    with crash_when_publishing("fact_sales"):
        run_pipeline()
    assert not (tmp_path / "reports").exists()
    built_steps, summary = run_pipeline()
    assert built_steps == {"fact_sales", "model"}
    assert (
        summary.row_counts["fact_sales"]
        == summary.row_counts["stg_sales"]
        == warehouse.read("fact_sales").count()
    )

    built_steps, rerun_summary = run_pipeline()
    assert (built_steps, rerun_summary.row_counts) == (set(), summary.row_counts)

    pq.write_table(pq.read_table(extracts["hr"]).slice(20), extracts["hr"])
    assert run_pipeline()[0] == {"stg_hr", "dim_employee", "model"}


def test_month_partitioned_rebuild_leaves_no_stale_rows(
    spark, awkward_data, tiny_data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, facts_by_month=True)
    for input_dir in (tiny_data, awkward_data):
        build_star(Dataset(spark, input_dir).history(), warehouse)
    conn = connect_duckdb(awkward_data)
    for name, query in star_sql.STAR.items():
        assert_same_rows(warehouse.read(name), conn.execute(query).fetchall())
    september_sql = f"FROM ({star_sql.FACT_SALES}) WHERE date_id // 100 = 202309"
    assert_same_rows(
        warehouse.table("fact_sales").read({"202309"}),
        conn.execute(september_sql).fetchall(),
    )


def test_missing_feed_input_fails_before_any_write(
    spark, tiny_data, staging, warehouse, tmp_path
):
    files = frames.workbooks(
        spark, [("sales", workbook([["Sale_ID"], [1]])), ("hr", b"")]
    )
    with pytest.raises(FileNotFoundError, match="'inventory'"):
        run_from_workbooks(files, staging, warehouse, str(tmp_path / "reports"))
    extracts = {
        feed.name: Dataset(spark, tiny_data).extract_path(feed) for feed in FEEDS
    } | {"hr": f"{tmp_path}/none"}
    with pytest.raises(FileNotFoundError, match="'hr'"):
        run_from_extracts(extracts, staging, warehouse, str(tmp_path / "reports"))
    with pytest.raises(FileNotFoundError, match="'hr'"):
        ingest_extract(str(tmp_path), HR, staging)
    with pytest.raises(FileNotFoundError, match="stg_sales"):
        build_star(staging, warehouse)
    assert list(tmp_path.iterdir()) == []


def test_ingest_deduplicates_resent_workbooks_and_quarantines_unreadable_ones(
    spark, staging
):
    sales_xlsx = workbook([["Ticket", "Sale_ID"], [1, 8], [2, 9]])
    files = [
        ("sales", sales_xlsx),
        ("sales", sales_xlsx),
        ("inventory", workbook([["Date"]])),
        ("hr", b""),
    ]
    summary = ingest_workbooks(
        frames.workbooks(spark, files),
        staging,
        header_map={"sales": {"Ticket": "sale_id"}},
    )
    assert summary.rows_read == {"sales": 4, "inventory": 0, "hr": 0}
    assert summary.rows_staged == {"sales": 2, "inventory": 0, "hr": 0}
    assert_same_rows(
        staging.read(SALES).select("workbook_id", "sheet_row", "sale_id"),
        [(1, 2, 1), (1, 3, 2)],
    )
    assert collect_rows(
        staging.quarantine("workbooks").read().select("workbook_id", "feed")
    ) == [(4, "hr")]


def test_csv_extract_maps_sheet_headers_to_columns(staging, tmp_path):
    lines = [
        "Sale_ID,Sales_Amount,Till",
        '1,"1.250,5",A',
        '1,"1,250.5",A',
        "1,1250.5,B",
        "x,7%,",
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    assert ingest_extract(str(tmp_path / "sales.csv"), SALES, staging) == 3
    staged = staging.read(SALES).select("sale_id", "sales_amount", "quantity", "Till")
    assert_same_rows(
        staged,
        [(1, 1250.5, None, "A"), (1, 1250.5, None, "B"), (None, None, None, None)],
    )


def test_parquet_extract_tolerates_schema_drift(staging, tmp_path):
    columns = {
        "sale_id": pa.array([1], pa.int32()),
        "quantity": [0.125],
        "unit_price": [{"text": "2,5"}],
        "till": [4],
    }
    pq.write_table(pa.table(columns), tmp_path / "sales.parquet")
    ingest_extract(str(tmp_path / "sales.parquet"), SALES, staging)
    assert collect_rows(staging.read(SALES).select(*columns, "sale_date")) == [
        (1, 0.125, 2.5, 4, None)
    ]


def test_pca_runs_on_sales_only_and_rejects_insufficient_data(
    spark, staging, warehouse, tmp_path
):
    def fit_pca(n_months, **options):
        rows = [
            (f"{2020 + n // 12}-{n % 12 + 1:02d}-01", float(n), float(n * n), 1.0, 2.0)
            for n in range(n_months)
        ]
        sales = frames.sales(
            spark,
            "sale_date quantity sales_amount discount_percent profit_margin",
            rows,
        )
        warehouse.store("fact_sales", fact_sales(sales))
        return run_pca(warehouse, staging, str(tmp_path / "reports"), **options).model

    model = fit_pca(20, n_components=99)
    assert len(model.names) == 14 and model.ratios[:2].sum() == pytest.approx(1)
    variance_report = (
        (tmp_path / "reports" / "pca_explained_variance.csv").read_text().splitlines()
    )
    assert [line.split(",")[0] for line in variance_report[1:]] == model.names
    assert (
        "overtime_share" in fit_pca(20, feature_set=WITH_OVERTIME_SHARE).scaler.features
    )
    with pytest.raises(ValueError, match="at least 5 months"):
        fit_pca(4)
    with pytest.raises(ValueError, match="no sales"):
        fit_pca(0)


def test_cli_runs_individual_stages_and_full_pipeline(
    spark, tiny_data, tmp_path, capsys
):
    for file in pq.read_table(f"{tiny_data}/workbooks.parquet").to_pylist():
        (tmp_path / f"{file['feed']}_{file['workbook_id']}.xlsx").write_bytes(
            file["xlsx_bytes"]
        )
    sources = {feed.name: f"{tmp_path}/{feed.name}_*.xlsx" for feed in FEEDS}
    (tmp_path / "feeds.yml").write_text(
        json.dumps({"sources": {"local_files": sources}})
    )
    config, staging, warehouse, reports = (
        f"--{option}={tmp_path}/{name}"
        for option, name in [
            ("config", "feeds.yml"),
            ("staging", "s"),
            ("warehouse", "w"),
            ("reports", "r"),
        ]
    )

    def run_cli(*args):
        cli.main(args)
        return json.loads(capsys.readouterr().out)

    staged_counts = run_cli("ingest", config, staging)["rows_staged"]
    star_counts = run_cli("model", staging, warehouse)["row_counts"]
    analytics = run_cli("analytics", staging, warehouse, reports, "--components=3")
    assert star_counts["fact_sales"] == staged_counts["sales"] > 0
    assert [
        Path(path).name for path in analytics["reports"] if Path(path).is_file()
    ] == list(REPORTS)

    full_run = run_cli("run-all", config, staging, warehouse, reports, "--components=3")
    assert full_run["row_counts"].items() >= star_counts.items()
    assert full_run["explained_variance_ratio"] == pytest.approx(
        analytics["explained_variance_ratio"], abs=1e-5
    )

    run_cli(
        "sql",
        warehouse,
        f"--output={tmp_path}/answer",
        "SELECT count(*) AS sales FROM fact_sales",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/answer").first().sales == staged_counts["sales"]
    )
    with pytest.raises(SystemExit):
        run_cli("ingest", config, staging, f"--hr={tmp_path}/nothing")
    assert "No workbook for feed 'hr'" in capsys.readouterr().err


def test_cli_runs_predefined_query(spark, tiny_data, tmp_path, capsys):
    cli.main(
        [
            "query",
            "star.dim_store",
            f"--data={tiny_data}",
            f"--output={tmp_path}/stores",
        ]
    )
    expected = connect_duckdb(tiny_data).execute(star_sql.DIM_STORE).fetchall()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/stores"), expected)
    with pytest.raises(SystemExit):
        cli.main(
            [
                "query",
                "star.dim_moon",
                f"--data={tiny_data}",
                f"--output={tmp_path}/moons",
            ]
        )
    assert "there is no query star.dim_moon" in capsys.readouterr().err
