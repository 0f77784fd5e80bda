"""Command-line interface. Every command exits with status 1 on any failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rostermark.catalog import get_registered_queries
from rostermark.plans.refresh import full_refresh
from rostermark.plans.reports import REPORTS, write_reports
from rostermark.plans.staging import register_views
from rostermark.plans.star_schema import STAR_SCHEMAS
from rostermark.plans.verification import VERIFIED_TABLES, VerificationError, verify
from rostermark.plans.warehouse import Warehouse
from rostermark.quality.audit import audit_export
from rostermark.session import create_session_builder
from rostermark.sources.files import publish_csv, write_csv

log = logging.getLogger(__name__)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.getActiveSession()
        or create_session_builder().config("spark.log.level", "WARN").getOrCreate()
    )


def _output_result(df: DataFrame, name: str, options: argparse.Namespace) -> None:
    if options.output:
        df = publish_csv(df, f"{options.output}/results/{name}.csv")
    df.show(options.show, truncate=60)


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in get_registered_queries().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _cmd_refresh(options: argparse.Namespace) -> None:
    full_refresh(_get_spark_session(), options.input, options.output).show(
        truncate=False
    )


def _cmd_run(options: argparse.Namespace) -> None:
    job = get_registered_queries()[options.name]
    if "output_dir" in inspect.signature(job).parameters:
        job(_get_spark_session(), options.input, options.output).show(
            options.show, truncate=60
        )
    else:
        _output_result(job(_get_spark_session(), options.input), options.name, options)


def _cmd_verify(options: argparse.Namespace) -> None:
    tables = Warehouse(_get_spark_session(), options.warehouse).attach(
        required=VERIFIED_TABLES
    )
    verification = verify(tables, register_views(tables))
    verification.outcomes.orderBy("passed", "check_name", "subject").show(
        options.show, truncate=False
    )
    verification.raise_for_failures()


def _cmd_audit(options: argparse.Namespace) -> None:
    findings = audit_export(Warehouse(_get_spark_session(), options.warehouse))
    findings = findings.orderBy(*findings.columns)
    finding_count = 0
    if options.output:
        finding_count = write_csv(
            findings, f"{options.output}/results/audit_star_schema.csv"
        )
    else:
        for finding_count, (table, check, value, row_count) in enumerate(
            findings.toLocalIterator(), start=1
        ):
            print(f"{table} {check}: {value!r} ({row_count})")
    if finding_count:
        raise VerificationError(
            f"The export in {options.warehouse} has {finding_count} findings"
        )


def _cmd_reports(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(), options.warehouse)
    written_reports = write_reports(
        warehouse.attach(required=STAR_SCHEMAS), warehouse, options.names or REPORTS
    )
    log.info("Refreshed %d reports in %s", len(written_reports), warehouse.folder)


def _cmd_sql(options: argparse.Namespace) -> None:
    tables = Warehouse(_get_spark_session(), options.warehouse).attach()
    if "stg_employees" in tables:
        register_views(tables)
    _output_result(
        _get_spark_session().sql(options.file.read_text(encoding="utf-8")),
        options.file.stem,
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    def make_parent(flag: str, **kwargs: object) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(flag, **kwargs)
        return parent_parser

    inputs = make_parent("--input", required=True, help="folder of the input tables")
    output = make_parent("--output", help="folder to write to")
    warehouse_output = make_parent(
        "--output", required=True, help="folder of the warehouse"
    )
    warehouse = make_parent(
        "--warehouse", required=True, help="output folder of an earlier refresh"
    )
    show = make_parent(
        "--show", type=int, default=25, metavar="ROWS", help="rows to print"
    )
    query = make_parent(
        "name",
        choices=get_registered_queries(),
        metavar="NAME",
        help="a name from the list command",
    )
    commands = {
        "list": (_cmd_list, "list the queries and jobs", []),
        "refresh": (
            _cmd_refresh,
            "take raw inputs through to the reports",
            [inputs, warehouse_output],
        ),
        "run": (_cmd_run, "run one query or job", [query, inputs, output, show]),
        "verify": (_cmd_verify, "verify a loaded warehouse", [warehouse, show]),
        "audit": (
            _cmd_audit,
            "name every value in an exported star schema that fails a check",
            [warehouse, output],
        ),
        "reports": (
            _cmd_reports,
            "rewrite some or all reports",
            [warehouse, make_parent("names", nargs="*", metavar="NAME")],
        ),
        "sql": (
            _cmd_sql,
            "run a Spark SQL file on a warehouse",
            [make_parent("file", type=Path), warehouse, output, show],
        ),
    }
    parser = argparse.ArgumentParser(
        prog="rostermark", description="Benchmark a roster against the labour market."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, help_text, parents) in commands.items():
        subparsers.add_parser(name, help=help_text, parents=parents).set_defaults(
            action=handler
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(options)
    except Exception:
        log.exception("The command failed")
        return 1
    return 0
