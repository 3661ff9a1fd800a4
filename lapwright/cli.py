"""The command line: refresh a namespace, look into it, or run a job on a data folder."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapwright.analysis.facts import build_facts
from lapwright.analysis.questions import answer_questions
from lapwright.jobs import discover_jobs
from lapwright.operators.rows import create_literal_df
from lapwright.plans.bronze import (
    IngestionFailed,
    TableLoad,
    check_setup,
    refresh_bronze,
)
from lapwright.plans.gold import ROW_COUNTS_SCHEMA, refresh_gold
from lapwright.plans.landing import SEASONS
from lapwright.plans.refresh import refresh_all
from lapwright.plans.silver import TableFlow, refresh_silver
from lapwright.plans.stored import report
from lapwright.schemas import ANALYST_QUESTIONS
from lapwright.session import build_session, work_scope
from lapwright.sources.api import ApiSource, RecordedApi
from lapwright.sources.folder import DataFolder
from lapwright.sources.live import LiveApi
from lapwright.sources.namespace import Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is _jobs:
        return _jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapwright").setLevel(logging.INFO)
    try:
        with work_scope():
            return args.command(spark or build_session(), args) or 0
    except IngestionFailed as failure:
        _print_table(TableLoad._fields, failure.loads)
        print(failure, file=sys.stderr)
        return 1


def _setup(spark: SparkSession, args: Arguments) -> int:
    """Create the namespace, and check that the API answers and that stored meetings can be read."""
    check = check_setup(
        _namespace(spark, args), _source(spark, args), max(args.seasons)
    )
    result = check.first()
    _print_table(check.columns, [result])
    return 1 if result.failed_requests else 0


def _bronze(spark: SparkSession, args: Arguments) -> None:
    """Fetch from the API and replace the six bronze tables."""
    source = _source(spark, args)
    loads = refresh_bronze(
        _namespace(spark, args), source, args.seasons, resume=args.resume
    )
    _print_table(TableLoad._fields, loads)


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the two silver tables from the stored bronze ones."""
    _print_table(
        TableFlow._fields, refresh_silver(_namespace(spark, args), strict=args.strict)
    )


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the three gold tables from the stored silver and bronze ones."""
    _print_table(ROW_COUNTS_SCHEMA.names, refresh_gold(_namespace(spark, args)).items())


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Run bronze, silver and gold in turn."""
    source = _source(spark, args)
    counts = refresh_all(
        _namespace(spark, args), source, args.seasons, resume=args.resume
    )
    _print_table(ROW_COUNTS_SCHEMA.names, counts.items())


def _preview(spark: SparkSession, args: Arguments) -> None:
    """Show a few rows of a stored table."""
    _namespace(spark, args).preview(args.table, args.rows).show(args.rows)


def _ask(spark: SparkSession, args: Arguments) -> None:
    """Answer questions in plain words from the stored tables."""
    questions = create_literal_df(
        spark, enumerate(args.questions, 1), ANALYST_QUESTIONS
    )
    answers = answer_questions(questions, build_facts(_namespace(spark, args)))
    answers.orderBy("question_id", "seasons", "position", "figure").show(
        args.rows, truncate=False
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a job on a data folder, and show its result or write it as Parquet."""
    _write_or_show(discover_jobs()[args.job](spark, args.data_dir), args)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report or analysis on the tables of a refreshed namespace."""
    _write_or_show(report(_namespace(spark, args), args.job, args.season), args)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _jobs() -> int:
    """List the jobs that `run` and `report` take."""
    _print_table(
        ["job", "result"],
        [
            (name, inspect.getdoc(job).splitlines()[0])
            for name, job in discover_jobs().items()
        ],
    )
    return 0


def _namespace(spark: SparkSession, args: Arguments) -> Namespace:
    return Namespace(spark, args.namespace, args.location, args.format)


def _source(spark: SparkSession, args: Arguments) -> ApiSource:
    if args.recorded:
        return RecordedApi(DataFolder(spark, args.recorded).responses)
    return LiveApi(args.base_url, args.connections)


def _print_table(header: Sequence[str], rows: Iterable[Sequence]) -> None:
    lines = [[str(cell) for cell in row] for row in (header, *rows)]
    widths = [max(map(len, column)) for column in zip(*lines)]
    for line in lines:
        print(
            "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        )


def _build_parser() -> ArgumentParser:
    target = ArgumentParser(add_help=False)
    target.add_argument(
        "--namespace", required=True, help="the database that holds the tables"
    )
    target.add_argument("--location", help="its folder, if not in the warehouse")
    target.add_argument(
        "--format", default="parquet", help="the file format of its tables"
    )

    fetching = ArgumentParser(add_help=False)
    origin = fetching.add_mutually_exclusive_group(required=True)
    origin.add_argument("--base-url", nargs="+", help="the live service of each series")
    origin.add_argument(
        "--recorded",
        metavar="DATA_DIR",
        help="a data folder whose api_responses are replayed",
    )
    fetching.add_argument("--seasons", nargs="+", type=int, default=SEASONS)
    fetching.add_argument(
        "--connections", type=int, default=8, help="requests in flight to each service"
    )

    restarting = ArgumentParser(add_help=False)
    restarting.add_argument(
        "--resume",
        action="store_true",
        help="keep the answers that the last run landed",
    )

    job = ArgumentParser(add_help=False)
    job.add_argument("job", choices=discover_jobs(), metavar="JOB")
    job.add_argument("--output", help="a new folder for the result")

    parser = ArgumentParser(prog="lapwright", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        function, *parents: ArgumentParser, rows: int | None = None
    ) -> ArgumentParser:
        sub = commands.add_parser(
            function.__name__.lstrip("_"), parents=parents, help=function.__doc__
        )
        sub.set_defaults(command=function)
        if rows:
            sub.add_argument(
                "--rows", type=int, default=rows, help="how many rows to show"
            )
        return sub

    command(_setup, target, fetching)
    command(_bronze, target, fetching, restarting)
    command(_silver, target).add_argument(
        "--strict", action="store_true", help="fail on values that do not convert"
    )
    command(_gold, target)
    command(_refresh, target, fetching, restarting)
    command(_preview, target, rows=5).add_argument("table")
    command(_ask, target, rows=50).add_argument("questions", nargs="+")
    command(_run, job, rows=20).add_argument("--data-dir", required=True)
    command(_report, job, target, rows=20).add_argument(
        "--season", type=int, help="for the jobs that take one"
    )
    command(_jobs)
    return parser
