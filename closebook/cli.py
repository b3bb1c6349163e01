"""Command-line interface. Commands exit with status 1 when a data quality check fails."""

import argparse
import csv
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from closebook.functions.periods import year_of
from closebook.jobs import close, load, pack
from closebook.jobs.landing import land_sources, read_ledger_extract
from closebook.operators.quality import QualityCheckError, enforce_checks
from closebook.operators.star import regional_summary
from closebook.plans.catalog import PLANS
from closebook.scaling.scratch import materialize
from closebook.session import get_session
from closebook.sources import folders
from closebook.sources.inputs import read_input
from closebook.sources.payloads import PAYLOADS, as_payload_files
from closebook.sources.store import TableStore, open_store
from closebook.sources.warehouse import read_warehouse
from closebook.streaming import feeds
from closebook.streaming.runner import (
    process_available_batches,
    read_parquet_stream,
    start,
)

log = logging.getLogger(__name__)

_REPORT_OPTIONS = (
    "warehouse_dir",
    "period",
    "year",
    "scenario",
    "groups",
    "control_total",
)


def _show_table(df: DataFrame, args: Namespace, vertical: bool = False) -> None:
    """Print the first `args.rows` rows of a stored table."""
    df.show(args.rows, truncate=False, vertical=vertical)


def _print_csv(df: DataFrame) -> None:
    """Print all rows as CSV, fetching them to the driver one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(materialize(df).toLocalIterator(prefetchPartitions=True))


def _cmd_land(spark: SparkSession, args: Namespace) -> None:
    """Create the input tables from a ledger CSV, a budget workbook, a master workbook and a sales CSV."""
    extract = read_ledger_extract(
        spark, args.ledger, not args.single_line, args.renumber
    )
    land_sources(extract, args.budget, args.master, args.sales, args.input)


def _cmd_close(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the full close, and publish it if all checks pass."""
    store = TableStore(spark, args.output)
    _show_table(close.run_close(args.input, store, args.period), args, vertical=True)
    enforce_checks(store.read(close.QUALITY_REPORT))


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Load the warehouse from the input tables. Each table is written to <output>/<table> as plain Parquet."""
    ledger = (
        spark.read.parquet(args.extract)
        if args.extract
        else read_input(spark, args.input, "gl_raw")
    )
    store = TableStore(spark, args.output)
    _show_table(
        load.load_extract(ledger, args.input, store, args.period, args.control_total),
        args,
        vertical=True,
    )


def _cmd_load_files(spark: SparkSession, args: Namespace) -> None:
    """Load the warehouse from folders of delivered ledger extracts and workbooks."""
    extracts = folders.read_csv_files(spark, args.extracts, "ledger")
    workbooks = folders.read_workbook_files(spark, args.workbooks)
    warehouse = load.load_warehouse_from_files(
        extracts, workbooks, TableStore(spark, args.output), args.period
    )
    _print_csv(regional_summary(warehouse.fact_pnl, warehouse.dim_costcenter))


def _cmd_check(spark: SparkSession, args: Namespace) -> None:
    """Run the six data quality checks on the loaded warehouse."""
    report = close.check_warehouse(
        args.input, TableStore(spark, args.output), args.period, args.control_total
    )
    _show_table(report.orderBy("check_no"), args)
    print(
        "{} of {} checks passed".format(
            *report.agg(count_if("passed"), count("*")).first()
        )
    )
    enforce_checks(report)


def _cmd_analyse(spark: SparkSession, args: Namespace) -> None:
    """Build the variance report for one period from the loaded warehouse."""
    report = close.analyse_period(
        args.input, TableStore(spark, args.output), args.period
    )
    _show_table(report.orderBy("section", "item_order", "item", "measure"), args)


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Write each period's headline figures as JSON."""
    store = TableStore(spark, args.output)
    close.export_payloads(args.input, store)
    print(*store.paths(PAYLOADS), sep="\n")


def _cmd_verify(spark: SparkSession, args: Namespace) -> None:
    """Validate commentary figures against the payloads in --payloads, in --input, or exported to --output."""
    if not (args.texts or args.input):
        raise SystemExit("verify needs --texts or --input")
    store = open_store(spark, args.output)
    docs = (
        folders.read_commentaries(spark, args.texts)
        if args.texts
        else read_input(spark, args.input, "commentaries")
    )
    if args.payloads:
        payloads = folders.read_payload_files(spark, args.payloads)
    elif args.input:
        payloads = read_input(spark, args.input, "payload_files")
    else:
        payloads = as_payload_files(store.read(PAYLOADS))
    rejected = close.verify_drafts(docs, payloads, store).filter(~col("passed"))
    if rejected_count := rejected.count():
        _print_csv(rejected)
        raise QualityCheckError(
            f"texts that quote figures their payload lacks: {rejected_count}"
        )
    print("every text quotes only figures of its payload")


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report and print all rows, or write it to --output as <name>_report."""
    plan = PLANS[args.name]
    plan_params = inspect.signature(plan).parameters
    if not (args.input or args.warehouse_dir):
        raise SystemExit("report needs --input or --warehouse")
    options = {
        name: value
        for name in _REPORT_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - plan_params.keys():
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    if args.name == "warehouse_slice" and options.keys() & pack.FactFilter._fields:
        options = pack.FactFilter()._asdict() | options
    if "output_dir" in plan_params:
        options["output_dir"] = args.output
    result = plan(spark, args.input or args.warehouse_dir, **options)
    if not args.output:
        _print_csv(result)
        return
    store = TableStore(spark, args.output)
    table = f"{args.name}_report"
    _show_table(store.write(table, result), args)
    print("the whole report is in", *store.paths(table))


def _cmd_pack(spark: SparkSession, args: Namespace) -> None:
    """Write the management reports from a stored warehouse. The filters select the fact rows to list."""
    fact_filter = pack.FactFilter(
        args.slice_period, args.year, args.scenario, args.groups
    )
    warehouse = read_warehouse(TableStore(spark, args.warehouse_dir))
    _print_csv(
        pack.write_report_pack(
            warehouse, TableStore(spark, args.output), args.period, fact_filter
        )
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Apply the Parquet files that land in <inbox>/<table>/ to the stored tables of a streaming job."""
    store = TableStore(spark, args.output)
    stream, handler = feeds.FEEDS[args.job](
        lambda table, schema: read_parquet_stream(
            spark, f"{args.inbox}/{table}", schema, args.files
        ),
        args.input,
        store,
    )
    if args.every:
        start(stream, handler, store, args.every).awaitTermination()
    else:
        process_available_batches(stream, handler, store)


def _cmd_paths(spark: SparkSession, args: Namespace) -> None:
    """Print the paths that make up a stored table, for a reporting tool to read."""
    store = TableStore(spark, args.output, args.published)
    print(*(store.unused_folders if args.unused else store.paths)(args.table), sep="\n")


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table into a few evenly sized files."""
    TableStore(spark, args.output).compact(args.table)


def _validate_period(text: str) -> str:
    year_of(text)
    return text


_ARGUMENTS = {
    "--input": {"help": "folder of input tables"},
    "--output": {"help": "folder of stored tables"},
    "--period": {"help": "the month to close, as yyyy-MM", "type": _validate_period},
    "--warehouse": {
        "help": "folder of a loaded warehouse, to read instead of the raw ledger",
        "dest": "warehouse_dir",
    },
    "--control-total": {
        "help": "the number of ledger lines that the sender counted",
        "type": int,
    },
    "--extract": {
        "help": "a ledger extract in Parquet, to load instead of the one among the inputs"
    },
    "--slice-period": {
        "help": "only the fact rows of this month",
        "type": _validate_period,
    },
    "--year": {"help": "only the fact rows of this year", "type": int},
    "--scenario": {"help": "only the fact rows of Actual or of Budget"},
    "--groups": {"help": "only the fact rows of these P&L groups", "nargs": "+"},
    "--ledger": {"help": "ledger CSV file or folder"},
    "--single-line": {
        "help": "no ledger field holds a line break, so files can be split",
        "action": "store_true",
    },
    "--renumber": {
        "help": "number the ledger lines anew, as their ids are not numbers",
        "action": "store_true",
    },
    "--budget": {"help": "budget workbook or folder"},
    "--master": {"help": "workbook with the chart of accounts and the stores"},
    "--sales": {"help": "CSV file or folder of units and prices sold"},
    "--extracts": {"help": "folder of delivered ledger CSV files"},
    "--workbooks": {"help": "folder of submitted XLSX files"},
    "--texts": {"help": "folder of .txt files, each named after its payload or period"},
    "--payloads": {"help": "folder of .json files"},
    "--inbox": {"help": "folder with a subfolder for each table that arrives"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; otherwise stop when caught up"
    },
    "--files": {"help": "most files to take in one batch", "type": int},
    "--published": {
        "help": "the last published close, not the latest draft",
        "action": "store_true",
    },
    "--unused": {
        "help": "the folders that the table no longer needs",
        "action": "store_true",
    },
    "name": {"choices": PLANS, "metavar": "name", "help": ", ".join(PLANS)},
    "job": {"choices": feeds.FEEDS},
    "table": {"help": "a table such as fact_pnl"},
}

# Command name -> (handler, required arguments, optional arguments).
_COMMANDS = {
    "land": (
        _cmd_land,
        "--ledger --budget --master --sales --input",
        "--single-line --renumber",
    ),
    "close": (_cmd_close, "--input --output --period", ""),
    "load": (_cmd_load, "--input --output --period", "--extract --control-total"),
    "load-files": (_cmd_load_files, "--extracts --workbooks --output --period", ""),
    "check": (_cmd_check, "--input --output --period", "--control-total"),
    "analyse": (_cmd_analyse, "--input --output --period", ""),
    "export": (_cmd_export, "--input --output", ""),
    "verify": (_cmd_verify, "", "--texts --payloads --input --output"),
    "report": (
        _report,
        "name",
        "--input --warehouse --output --period --year --scenario --groups --control-total",
    ),
    "pack": (
        _cmd_pack,
        "--warehouse --output --period",
        "--slice-period --year --scenario --groups",
    ),
    "stream": (_stream, "job --inbox --input --output", "--every --files"),
    "paths": (_cmd_paths, "table --output", "--published --unused"),
    "compact": (_cmd_compact, "table --output", ""),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook", description="Month-end financial close on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="rows to print of a table that is stored whole",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in required.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = True
        for argument in optional.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    try:
        args.run(get_session(args.cores), args)
    except QualityCheckError as exc:
        log.error("%s", exc)
        return 1
    return 0
