"""Command-line interface with a subcommand for each job, report and monitor."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from floorwise.catalog import queries as catalog
from floorwise.catalog.dictionary import validate_stage
from floorwise.errors import FloorwiseError
from floorwise.history import queries as history
from floorwise.learning import queries as learning
from floorwise.plans import structural
from floorwise.plans.crm_reconciliation import crm_reconciliation_job
from floorwise.plans.lot_acceptance import lot_acceptance_job
from floorwise.plans.number_repair import number_repair_job
from floorwise.plans.premise_extract import premise_extract_job, special_flats_job
from floorwise.plans.premise_lookup import premise_lookup_job
from floorwise.plans.premise_report import premise_report_job
from floorwise.plans.report_pack import premise_report_pack
from floorwise.plans.sheet_import import import_sheets
from floorwise.plans.source_snapshot import source_snapshot_job
from floorwise.plans.stores import refresh_standards, update_lot_register
from floorwise.plans.tep_sheet import object_tep_sheet, tep_sheet_job
from floorwise.plans.value_archive import value_archive_job
from floorwise.portfolio import queries as portfolio
from floorwise.premises import queries as premises
from floorwise.quality import queries as quality
from floorwise.reports import Report, discover_reports
from floorwise.sales import queries as sales
from floorwise.session import build_session
from floorwise.sinks.csv import write_csv
from floorwise.sinks.editions import Editions
from floorwise.sinks.folder import Folder
from floorwise.sources.jdbc import JdbcWarehouse
from floorwise.sources.schemas import SHEET_SCHEMAS
from floorwise.sources.sheets import Locale, with_sheets
from floorwise.sources.warehouse import ParquetWarehouse, Warehouse
from floorwise.streaming.calcs import CalcActivity, CalcDelays, LatestCalcs
from floorwise.streaming.crm_check import CrmCheck
from floorwise.streaming.element_totals import ElementTotals
from floorwise.streaming.monitor import Monitor, read_file_stream
from floorwise.streaming.validation import ValueValidation
from floorwise.volumes import queries as volumes

JOBS = (
    source_snapshot_job,
    value_archive_job,
    number_repair_job,
    lot_acceptance_job,
    premise_extract_job,
    special_flats_job,
    premise_lookup_job,
    tep_sheet_job,
    object_tep_sheet,
    premise_report_job,
    premise_report_pack,
    crm_reconciliation_job,
    structural.volumes_extract_job,
    structural.nomenclature_export_job,
    structural.bill_completeness_job,
    structural.standards_export_job,
    structural.standard_estimate_job,
    structural.element_placement_job,
    structural.qa_log_job,
    update_lot_register,
    refresh_standards,
)
REPORTS = discover_reports(
    catalog, premises, volumes, sales, history, portfolio, quality, learning
)
COMMANDS = {job.__name__: job for job in JOBS} | REPORTS

MONITORS: dict[str, type[Monitor]] = {
    "watch_latest_calcs": LatestCalcs,
    "watch_calc_activity": CalcActivity,
    "watch_calc_delays": CalcDelays,
    "watch_element_totals": ElementTotals,
    "watch_premise_values": ValueValidation,
    "watch_crm_export": CrmCheck,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code: 0 on success, 1 on a user-correctable error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("floorwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        _write_result(arguments.run(spark, arguments), arguments)
    except FloorwiseError as error:
        print(f"floorwise: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="floorwise", description="Reports on building models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: object, handler: Callable
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(doc_source)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="publish the result here instead of showing it"
        )
        subparser.add_argument("--format", choices=("csv", "parquet"), default="csv")
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to show; default: 50"
        )
        return subparser

    for name, function in COMMANDS.items():
        subparser = add_command(name, function, _compute)
        _add_source_options(subparser)
        for option in _get_command_options(function):
            _add_option(subparser, option)
    for name, monitor_cls in MONITORS.items():
        subparser = add_command(name, monitor_cls, _watch)
        subparser.add_argument(
            "--landing", required=True, help="folder with a subfolder per table"
        )
        subparser.add_argument(
            "--folder", required=True, help="where progress and result are kept"
        )
        subparser.add_argument(
            "--interval", help="keep running and look this often, e.g. '1 minute'"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        subparser.add_argument(
            "--partitions", type=int, help="of the state; fixed once started"
        )
        if "source" in _get_monitor_inputs(monitor_cls):
            _add_source_options(subparser)
    subparser = add_command("import_sheets", import_sheets, _import)
    subparser.add_argument(
        "--folder", required=True, help="where the typed tables are published"
    )
    _add_sheet_options(subparser)
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="Parquet folder or jdbc: URL")
    parser.add_argument(
        "--connection", type=_json_file, default={}, help="JDBC settings as JSON"
    )
    parser.add_argument(
        "--values", help="read values from this archive or repair folder instead"
    )
    parser.add_argument(
        "--choices", help="folder in which runs share their chosen calculations"
    )
    _add_sheet_options(parser)


def _add_sheet_options(parser: argparse.ArgumentParser) -> None:
    for sheet in SHEET_SCHEMAS:
        parser.add_argument(
            _to_flag(sheet), help="path of this sheet as CSV or Parquet"
        )
    parser.add_argument(
        "--encoding", default="utf-8", help="of CSV sheets, e.g. windows-1251"
    )
    parser.add_argument(
        "--decimal", default=".", help="their decimal mark; default: a point"
    )


def _get_command_options(function: Report) -> list[inspect.Parameter]:
    """Return a command's keyword-only parameters, excluding the sheet options shared by all."""
    parameters = inspect.signature(function).parameters.values()
    return [
        param
        for param in parameters
        if param.kind is param.KEYWORD_ONLY and param.name not in SHEET_SCHEMAS
    ]


def _get_monitor_inputs(monitor_cls: type[Monitor]) -> list[str]:
    """Return the parameter names of a monitor's `start`: streamed tables and optionally 'source'."""
    return list(inspect.signature(monitor_cls.start).parameters)[1:]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    if option.annotation is bool:
        parser.add_argument(_to_flag(option.name), action="store_true")
        return
    required = option.default is option.empty
    parser.add_argument(
        _to_flag(option.name),
        type=int if option.annotation is int else str,
        nargs=(
            "+" if option.annotation in (Sequence[str], Sequence[str] | None) else None
        ),
        required=required,
        default=None if required else option.default,
        help=None if required or option.default is None else "default: %(default)s",
    )


def _json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _source(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if arguments.source.startswith("jdbc:"):
        source = JdbcWarehouse(spark, arguments.source, **arguments.connection)
    else:
        source = ParquetWarehouse(spark, arguments.source, choices=arguments.choices)
    if arguments.values:
        source = source.with_values(arguments.values)
    return with_sheets(
        source,
        Locale(arguments.encoding, arguments.decimal),
        **_get_sheet_paths(arguments),
    )


def _get_sheet_paths(arguments: argparse.Namespace) -> dict[str, str]:
    return {name: path for name in SHEET_SCHEMAS if (path := getattr(arguments, name))}


def _import(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = {
        name: getattr(arguments, name) for name in ("encoding", "decimal", "folder")
    }
    return import_sheets(spark, _get_sheet_paths(arguments), **options)


def _compute(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    function = COMMANDS[arguments.command]
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_command_options(function)
    }
    source = _source(spark, arguments)
    if options.get("stage") is not None:
        validate_stage(source, options["stage"])
    return function(spark, source, **options)


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    def resolve_input(name: str) -> DataFrame | Warehouse:
        if name == "source":
            return _source(spark, arguments)
        return read_file_stream(
            spark, name, f"{arguments.landing}/{name}", arguments.files_per_batch
        )

    monitor_cls = MONITORS[arguments.command]
    monitor = monitor_cls(
        spark, arguments.folder, arguments.interval, arguments.partitions
    )
    monitor.start(
        *map(resolve_input, _get_monitor_inputs(monitor_cls))
    ).awaitTermination()
    return monitor.result()


def _write_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output is None:
        result_df.show(arguments.show, truncate=45)
        return
    with Editions(
        Folder(result_df.sparkSession, arguments.output)
    ).publish() as edition:
        path = (edition.folder / arguments.command).path
        if arguments.format == "csv":
            write_csv(result_df, path)
        else:
            result_df.write.parquet(path)
    print(path)
