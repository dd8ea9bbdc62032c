"""Build, validate and query a supply chain warehouse.

Exits with 0 on success, 1 if a step or a quality check failed, and 2 on a usage error.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from staranise.incremental.progress import IncompleteSourceError
from staranise.ingest.update import update_warehouse
from staranise.jobs import FAMILIES, JOBS, JOBS_RECORDING_CHECKS, Job
from staranise.maintenance.compaction import sales_fact_compaction
from staranise.maintenance.erasure import customer_erasure
from staranise.plans.audit import count_rows
from staranise.plans.build import BuildError, build, resume
from staranise.plans.layer_jobs import get_table_inventory
from staranise.plans.model import LAYER_BY_TABLE, LAYERS, MARTS, RAW, open_tables
from staranise.quality.checks import Expect
from staranise.quality.differences import compare_marts
from staranise.quality.suite import (
    get_baseline_expectations,
    check_warehouse,
    latest_checks_passed,
    quality_suite,
    build_suite_checks,
)
from staranise.session import get_session
from staranise.sources.exports import ExportFolder
from staranise.sources.lines import read_landing_lines
from staranise.sources.registry import SOURCES
from staranise.storage.table import ForeignDataError, MissingTableError
from staranise.storage.warehouse import Warehouse, is_warehouse
from staranise.streaming.catalog import FEEDS
from staranise.streaming.feeds import Inbox

logger = logging.getLogger(__name__)

SUCCESS, FAILURE = 0, 1


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("staranise").setLevel(logging.INFO)
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        return args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except (
        AnalysisException,
        BuildError,
        MissingTableError,
        ForeignDataError,
        IncompleteSourceError,
    ) as error:
        logger.error("%s", error)
        return FAILURE


def _build(args: argparse.Namespace) -> int:
    """Build the warehouse layers from an export directory and validate the marts."""
    layers = args.layers or LAYERS
    if RAW in layers and not args.exports and not args.resume:
        raise UsageError("the raw layer needs --exports")
    spark = get_session()
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    exports = (
        ExportFolder(spark, args.exports, args.multiline, dict(args.dates))
        if args.exports
        else None
    )
    if args.resume:
        resume(warehouse, exports)
    else:
        build(warehouse, exports, layers)

    row_counts = {
        row.table_name: row.row_count
        for row in get_table_inventory(warehouse).collect()
    }
    for name, layer in LAYER_BY_TABLE.items():
        if layer in layers and name in row_counts:
            print(f"{layer + '.' + name:<40}{row_counts[name]:>18,} rows")
    return _run_quality_checks(warehouse, args) if MARTS in layers else SUCCESS


def _update(args: argparse.Namespace) -> int:
    """Incrementally load landing files into all layers and validate the marts."""
    warehouse = _open_existing_warehouse(args)
    lines = read_landing_lines(warehouse.spark, args.delivery)
    _output_result(update_warehouse(warehouse, [lines], args.expectations), args)
    return SUCCESS if latest_checks_passed(warehouse) else FAILURE


def _compact(args: argparse.Namespace) -> int:
    """Compact small files in the sales fact table."""
    warehouse = _open_existing_warehouse(args)
    return _output_result(
        sales_fact_compaction(warehouse.spark, warehouse.root, warehouse), args
    )


def _erase(args: argparse.Namespace) -> int:
    """Permanently erase customers from all stored tables and anonymize their sales."""
    warehouse = _open_existing_warehouse(args)
    customer_ids = None if args.former else ",".join(map(str, args.ids))
    return _output_result(
        customer_erasure(warehouse.spark, warehouse.root, warehouse, customer_ids), args
    )


def _check(args: argparse.Namespace) -> int:
    """Run the 37 quality checks on the stored marts."""
    return _run_quality_checks(_open_existing_warehouse(args), args)


def _baseline(args: argparse.Namespace) -> int:
    """Print baseline expectations that accept the row counts and known defects from the latest checks."""
    baseline = get_baseline_expectations(_open_existing_warehouse(args))
    print(
        json.dumps(
            {
                name: asdict(expectation)
                for name, expectation in sorted(baseline.items())
            },
            indent=2,
        )
    )
    return SUCCESS


def _tables(args: argparse.Namespace) -> int:
    """List the stored tables with their row counts."""
    tables = {
        table.name: table.read()
        for table in _open_existing_warehouse(args).complete_tables()
    }
    for name, row_count in sorted(count_rows(tables).collect() if tables else ()):
        print(f"{name:<40}{row_count:>18,} rows")
    return SUCCESS


def _sql(args: argparse.Namespace) -> int:
    """Run a Spark SQL statement against the stored tables."""
    warehouse = _open_existing_warehouse(args)
    for table in warehouse.complete_tables():
        table.register()
    return _output_result(warehouse.spark.sql(args.statement), args)


def _diff(args: argparse.Namespace) -> int:
    """Compare the marts of two warehouses or export directories by key."""
    spark = get_session()
    return _output_result(
        compare_marts(open_tables(spark, args.old), open_tables(spark, args.new)), args
    )


def _jobs(_args: argparse.Namespace) -> int:
    """List the jobs with their descriptions and parameters."""
    for family, jobs in FAMILIES.items():
        print(f"\n{family}")
        for job in jobs:
            defaults = " ".join(
                f"{name}={value}"
                for name, value in _configurable_parameters(job).items()
            )
            print(
                f"  {job.__name__} {defaults}".rstrip(),
                f"      {_docstring_summary(job)}",
                sep="\n",
            )
    return SUCCESS


def _run(args: argparse.Namespace) -> int:
    """Run a single job on a warehouse or an export directory."""
    job = JOBS[args.job]
    options = dict(_parse_job_parameter(job, assignment) for assignment in args.set)
    for name in ("into", "expectations"):
        if getattr(args, name) and name not in inspect.signature(job).parameters:
            raise UsageError(f"{args.job} does not take --{name}")
    spark = get_session()
    if args.into:
        options["into"] = Warehouse(spark, args.into, args.prefix)
    elif job in JOBS_RECORDING_CHECKS:
        options["into"] = Warehouse.fresh(spark, args.job)
    if args.expectations:
        options["expectations"] = args.expectations

    result = job(spark, args.data, **options)
    _output_result(result, args)
    if job is quality_suite:
        return SUCCESS if result.first().suite_passed else FAILURE
    return (
        FAILURE
        if job in JOBS_RECORDING_CHECKS and not latest_checks_passed(options["into"])
        else SUCCESS
    )


def _feed(args: argparse.Namespace) -> int:
    """Stream files from an inbox directory into a live table."""
    writer = FEEDS[args.feed](
        Warehouse(get_session(), args.warehouse, args.prefix),
        Inbox(args.inbox, args.format),
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    return SUCCESS


def _parser() -> argparse.ArgumentParser:
    prefix_args = argparse.ArgumentParser(add_help=False)
    prefix_args.add_argument(
        "--prefix",
        default="",
        help="put before the warehouse's database names in the catalog",
    )
    warehouse_args = argparse.ArgumentParser(add_help=False, parents=[prefix_args])
    warehouse_args.add_argument("warehouse", help="the warehouse's folder")
    quality_args = argparse.ArgumentParser(add_help=False)
    quality_args.add_argument(
        "--expectations",
        type=_expectations,
        metavar="FILE",
        help="JSON like that of 'baseline'",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all result rows to this new folder as Parquet",
    )
    output_args.add_argument(
        "--rows",
        type=int,
        default=50,
        help="otherwise print this many (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="staranise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[..., int], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
            parents=parents,
        )
        subparser.set_defaults(command=command)
        return subparser

    build_parser = add_command("build", _build, warehouse_args, quality_args)
    build_parser.add_argument(
        "--exports", metavar="FOLDER", help="holds <source>.csv or <source>.parquet"
    )
    build_parser.add_argument(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    build_parser.add_argument(
        "--dates",
        action="append",
        default=[],
        type=_date_pattern,
        metavar="SOURCE=PATTERN",
        help="how a source's CSV files write dates if not as declared, such as flavours=M/d/yy",
    )
    scope_group = build_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--layers", nargs="+", choices=LAYERS, help="write only these layers"
    )
    scope_group.add_argument(
        "--resume", action="store_true", help="continue from the first unfinished layer"
    )

    add_command(
        "update", _update, warehouse_args, quality_args, output_args
    ).add_argument("delivery", help="holds <source>/<file>.csv")
    add_command("compact", _compact, warehouse_args, output_args)
    erase_group = add_command(
        "erase", _erase, warehouse_args, output_args
    ).add_mutually_exclusive_group(required=True)
    erase_group.add_argument(
        "--ids", nargs="+", type=int, metavar="ID", help="these customers"
    )
    erase_group.add_argument(
        "--former",
        action="store_true",
        help="all customers whom the newest snapshot lacks",
    )

    add_command("check", _check, warehouse_args, quality_args)
    add_command("baseline", _baseline, warehouse_args)
    add_command("tables", _tables, warehouse_args)
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command("jobs", _jobs)

    diff_parser = add_command("diff", _diff, output_args)
    diff_parser.add_argument("old")
    diff_parser.add_argument("new")

    run_parser = add_command("run", _run, prefix_args, quality_args, output_args)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name listed by 'jobs'"
    )
    run_parser.add_argument(
        "data", help="a warehouse, or a folder of exports or of delivered files"
    )
    run_parser.add_argument(
        "--into",
        metavar="WAREHOUSE",
        help="where to store tables (default: a new warehouse)",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    feed_parser = add_command("feed", _feed, warehouse_args)
    feed_parser.add_argument("feed", choices=FEEDS)
    feed_parser.add_argument("inbox", help="the folder in which files arrive")
    feed_parser.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="default: %(default)s",
    )
    feed_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: take what is there and stop)",
    )
    return parser


def _open_existing_warehouse(args: argparse.Namespace) -> Warehouse:
    spark = get_session()
    if not is_warehouse(spark, args.warehouse):
        raise MissingTableError(f"there is no warehouse at {args.warehouse}")
    return Warehouse(spark, args.warehouse, args.prefix)


def _run_quality_checks(warehouse: Warehouse, args: argparse.Namespace) -> int:
    return SUCCESS if check_warehouse(warehouse, args.expectations) else FAILURE


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return SUCCESS


def _date_pattern(assignment: str) -> tuple[str, str]:
    source, _, pattern = assignment.partition("=")
    if source not in SOURCES or not pattern:
        raise argparse.ArgumentTypeError(
            f"expected a pattern for one of {', '.join(SOURCES)}"
        )
    return source, pattern


def _expectations(path: str) -> dict[str, Expect]:
    """Load a JSON object that maps each check name to an exact expected value or the fields of an ``Expect``."""
    try:
        expectations = {
            name: Expect.exactly(value) if isinstance(value, int) else Expect(**value)
            for name, value in json.loads(
                Path(path).read_text(encoding="utf-8")
            ).items()
        }
        build_suite_checks(expectations=expectations)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return expectations


def _docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _configurable_parameters(job: Job) -> dict[str, object]:
    """Return the job parameters that ``--set`` can override, with their defaults."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and name not in ("into", "expectations")
    }


def _parse_job_parameter(job: Job, assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    defaults = _configurable_parameters(job)
    if name not in defaults:
        raise UsageError(
            f"{job.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
        )
    convert = {bool: json.loads, int: int, float: float}.get(type(defaults[name]), str)
    try:
        return name, convert(raw_value)
    except ValueError as error:
        raise UsageError(f"{raw_value!r} is no value for {name}") from error
