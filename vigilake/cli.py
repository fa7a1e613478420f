"""Audit cloud activity logs and resource inventories."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vigilake.detection.catalog import Thresholds
from vigilake.plans import audit
from vigilake.reporting import dashboard
from vigilake.reporting.guide import default_guide
from vigilake.reporting.report import export_document, read_report
from vigilake.schemas import TABLE_SCHEMAS
from vigilake.session import build_session
from vigilake.sources.quarantine import get_quarantine
from vigilake.sources.tables import write_table

_QUERY_PACKAGES = (
    "ingest",
    "detection",
    "reporting",
    "investigations",
    "posture",
    "models",
    "plans",
    "streaming",
)

_THRESHOLD_HELP = {
    "failures": "failed calls that make a brute-force burst",
    "failure_minutes": "the window in which they are counted",
    "addresses": "login addresses that make a user suspicious",
    "address_minutes": "the window in which they are counted",
    "admin_calls": "calls on one date that make the admin account overused",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("vigilake").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(
            f"There is no input at {error.getMessageParameters()['path']}."
        ) from None


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each `queries` module, keyed by name."""
    modules = [
        import_module(f"vigilake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full audit on raw JSON files."""
    guide_df = _load_guide(spark, options)
    thresholds = _thresholds(options)
    report = audit.run_audit(
        spark, options.logs, options.inventory, guide_df, options.out, thresholds
    )
    report.summary.show(truncate=False)


def _parse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Flatten raw JSON files to CSV."""
    input_paths = (options.logs, options.inventory)
    output_dir = options.out
    audit.parse_to_csv(
        spark,
        *input_paths,
        output_dir,
        output_dir,
        quarantine=get_quarantine(output_dir),
    ).show()


def _detect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the rules to flat CSV and write the report."""
    thresholds = _thresholds(options)
    findings_df = audit.detect_in_csv(
        spark, options.logs, options.inventory, options.out, thresholds
    )
    audit.publish_report(
        findings_df, _load_guide(spark, options), options.out
    ).summary.show(truncate=False)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a stored report's timestamp, metrics and top findings."""
    report = read_report(spark, options.report)
    finding_filter = dashboard.Selection(options.severity, options.rule)
    print(f"Report of {report.summary.first().generated_at}")
    dashboard.build_panels(report, finding_filter).show(100, truncate=False)
    if report.findings.where(finding_filter.matches()).isEmpty():
        print("No finding matches the selection.")
    else:
        dashboard.filter_findings(report, finding_filter).show(
            options.rows, truncate=False
        )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a stored report as part files that concatenate into one JSON document."""
    export_document(
        read_report(spark, options.report), f"{options.out}/report_document"
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of tables and store its result in OUT/result."""
    query = discover_queries()[options.name]
    has_outputs = "out" in inspect.signature(query).parameters
    result_df = query(
        spark, options.data, **({"out": options.out} if has_outputs else {})
    )
    write_table(result_df, f"{options.out}/result").show()


def _load_guide(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.guide:
        return spark.read.schema(TABLE_SCHEMAS["rule_guide"]).parquet(options.guide)
    return default_guide(spark)


def _thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(options, field.name) for field in fields(Thresholds)}
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vigilake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--logs", required=True, help="log files, or a Parquet table of them"
    )
    input_parser.add_argument(
        "--inventory", required=True, help="inventory files, or a table of them"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", required=True, help="the folder under which outputs are stored"
    )
    report_parser = argparse.ArgumentParser(add_help=False)
    report_parser.add_argument(
        "--report", required=True, help="a report folder or JSON document"
    )
    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--guide", help="a Parquet rule guide to use instead of the built-in one"
    )
    for field in fields(Thresholds):
        rules_parser.add_argument(
            "--" + field.name.replace("_", "-"),
            type=_positive,
            default=field.default,
            metavar="N",
            help=f"{_THRESHOLD_HELP[field.name]}; default: %(default)s",
        )

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("audit", _audit, input_parser, output_parser, rules_parser)
    add_command("parse", _parse, input_parser, output_parser)
    add_command("detect", _detect, input_parser, output_parser, rules_parser)
    add_command("export", _export, report_parser, output_parser)
    dashboard_parser = add_command("dashboard", _dashboard, report_parser)
    dashboard_parser.add_argument(
        "--severity", action="append", help="repeatable; default: all"
    )
    dashboard_parser.add_argument(
        "--rule", action="append", help="repeatable; default: all"
    )
    dashboard_parser.add_argument(
        "--rows", type=_positive, default=20, help="findings to print"
    )
    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    return parser
