"""Command-line interface. Each command runs as one Spark application. See ``python -m tallyhouse --help``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import Config
from tallyhouse.feeds import FEEDS
from tallyhouse.models.components import DEFAULT_COMPONENTS
from tallyhouse.operators.features import FEATURES, WITH_OVERTIME_SHARE
from tallyhouse.plans.analytics import AnalyticsSummary, run_pca
from tallyhouse.plans.end_to_end import run_from_extracts, run_from_workbooks
from tallyhouse.plans.ingest import ingest_extracts, ingest_workbooks
from tallyhouse.plans.star import build_star, star_summary
from tallyhouse.runtime import cleanup_scratch, shared_folder
from tallyhouse.session import start_session
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import read_workbook_files


def _load_config(args: argparse.Namespace) -> Config:
    config = Config.load(args.config) if args.config else Config()
    source_overrides = {
        feed.name: getattr(args, feed.name)
        for feed in FEEDS
        if getattr(args, feed.name)
    }
    return replace(config, sources=config.sources | source_overrides)


def _create_staging(spark: SparkSession, args: argparse.Namespace) -> Staging:
    return Staging(
        spark,
        args.staging,
        plain_parquet=args.plain_parquet,
        single_line_csv=args.single_line_csv,
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.facts_by_month, args.plain_parquet)


def _summarize_analytics(analytics: AnalyticsSummary) -> dict:
    model = analytics.model
    return {
        "months": model.n_rows,
        "features": len(model.scaler.features),
        "explained_variance_ratio": dict(zip(model.names, model.ratios.tolist())),
        "reports": analytics.report_paths,
    }


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Cleanse the source data and load it into the three staging tables."""
    config = _load_config(args)
    staging = _create_staging(spark, args)
    if config.delivers_extracts():
        return {
            "rows_staged": ingest_extracts(config.sources, staging, config.header_map)
        }
    return asdict(
        ingest_workbooks(
            read_workbook_files(spark, config.sources), staging, config.header_map
        )
    )


def _run_model(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the star schema from staging."""
    warehouse = _warehouse(spark, args)
    row_counts = build_star(_create_staging(spark, args), warehouse)
    undated_counts = (
        star_summary(warehouse)
        .filter("undated_rows > 0")
        .select("table_name", "undated_rows")
    )
    return {"row_counts": row_counts, "undated_rows": dict(undated_counts.collect())}


def _run_analytics(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run PCA on the monthly features and write the reports."""
    warehouse = Warehouse(spark, args.warehouse)
    staging = Staging(spark, args.staging)
    feature_set = WITH_OVERTIME_SHARE if args.overtime_share else FEATURES
    return _summarize_analytics(
        run_pca(
            warehouse, staging, args.reports, args.components, feature_set=feature_set
        )
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run ingest, model and analytics. For extract sources, up-to-date outputs are reused."""
    config = _load_config(args)
    locations = _create_staging(spark, args), _warehouse(spark, args), args.reports
    if config.delivers_extracts():
        summary = run_from_extracts(
            config.sources, *locations, config.header_map, args.components
        )
    else:
        workbooks = read_workbook_files(spark, config.sources)
        summary = run_from_workbooks(
            workbooks, *locations, config.header_map, args.components
        )
    return {"row_counts": summary.row_counts, **_summarize_analytics(summary.analytics)}


def _sql(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a SELECT over the warehouse and write its result as Parquet to a new folder."""
    return _export_result(
        Warehouse(spark, args.warehouse).sql(args.select), args.output
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a predefined query over a data folder and write its result as Parquet to a new folder."""
    return _export_result(args.query(spark, args.data), args.output)


def _export_result(result: DataFrame, folder: str) -> dict:
    result.write.parquet(folder)
    return {"columns": result.columns, "output": folder}


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"tallyhouse.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


_FOLDER_ARG = {"required": True, "metavar": "FOLDER"}
_SOURCE_ARGS = {
    "--config": {"help": "YAML file with the sources and the header map"},
    **{
        f"--{feed.name}": {
            "metavar": "PATH",
            "help": "workbooks, or a .parquet or .csv extract",
        }
        for feed in FEEDS
    },
}
_STORAGE_ARGS = {"--staging": _FOLDER_ARG, "--warehouse": _FOLDER_ARG}
_FILE_FORMAT_ARGS = {
    "--plain-parquet": {
        "action": "store_true",
        "help": "also keep each table as ordinary Parquet in <table>/current",
    },
    "--single-line-csv": {
        "action": "store_true",
        "help": "no CSV value has a line break, so large files can be split",
    },
}
_PARTITION_ARGS = {
    "--facts-by-month": {
        "action": "store_true",
        "help": "store the facts month by month",
    }
}
_REPORT_ARGS = {
    "--reports": _FOLDER_ARG,
    "--components": {"type": int, "default": DEFAULT_COMPONENTS, "metavar": "COUNT"},
}
_OVERTIME_ARGS = {
    "--overtime-share": {
        "action": "store_true",
        "help": "measure overtime as a share of hours worked",
    }
}
_QUERY_ARGS = {
    "query": {
        "type": _resolve_query,
        "help": "module and name, such as customers.segment_revenue",
    }
}

_COMMANDS = {
    "ingest": (
        _run_ingest,
        _SOURCE_ARGS | {"--staging": _FOLDER_ARG} | _FILE_FORMAT_ARGS,
    ),
    "model": (_run_model, _STORAGE_ARGS | _FILE_FORMAT_ARGS | _PARTITION_ARGS),
    "analytics": (_run_analytics, _STORAGE_ARGS | _REPORT_ARGS | _OVERTIME_ARGS),
    "run-all": (
        _run_all,
        _SOURCE_ARGS
        | _STORAGE_ARGS
        | _FILE_FORMAT_ARGS
        | _PARTITION_ARGS
        | _REPORT_ARGS,
    ),
    "sql": (_sql, {"select": {}, "--warehouse": _FOLDER_ARG, "--output": _FOLDER_ARG}),
    "query": (
        _run_query,
        _QUERY_ARGS | {"--data": _FOLDER_ARG, "--output": _FOLDER_ARG},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Retail feeds to a star schema and its analyses."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument, options in arguments.items():
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log = logging.getLogger("tallyhouse")
    log.setLevel(logging.INFO)
    spark = start_session()
    log.info("Intermediate results go to %s", shared_folder(spark))
    try:
        print(json.dumps(args.command(spark, args), indent=2))
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tallyhouse: {error}\n")
    finally:
        cleanup_scratch(spark)
