"""The commands' names and options."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, date, datetime

from starmart.cli import commands
from starmart.plans.ledger import INITIAL_WATERMARK


def build_parser(description: str) -> ArgumentParser:
    """A parser whose result has the chosen command's function in ``run``."""
    parser = ArgumentParser(prog="starmart", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_options in option_groups:
            add_options(subparser)

    command(commands.run_setup, _warehouse, _catalog)
    command(commands.run_extract, _source, _run_time, _lookback, _extraction)
    command(
        commands.run_refresh, _warehouse, _source, _run_time, _lookback, _refresh_mode
    )
    command(commands.run_restore, _warehouse, _archive, _run_time)
    command(commands.run_repair, _warehouse, _source, _run_time)
    command(commands.run_branch_files, _warehouse, _dropped_files)
    command(commands.run_stream, _warehouse, _one_feed, _interval)
    command(commands.run_stream_revenue, _warehouse, _two_feeds, _interval)
    command(commands.run_publish, _warehouse, _publication)
    command(commands.run_gate, _warehouse)
    command(commands.run_validate, _warehouse)
    command(commands.run_constraints, _warehouse)
    command(commands.run_verify, _warehouse)
    command(commands.run_superseded, _warehouse)
    command(commands.run_profile, _source, _run_time, _profile)
    command(commands.run_dashboard, _warehouse, _filters)
    command(commands.run_report, _report, _filters)
    command(commands.run_job, _job, _archive)
    return parser


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="root folder of the warehouse")


def _catalog(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog-prefix", default="", help="put before the layers' names"
    )


def _archive(parser: ArgumentParser) -> None:
    parser.add_argument("--archive", required=True, help="folder of archived extracts")


def _source(parser: ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--archive", help="folder of archived extracts, read as of the run time"
    )
    origin.add_argument("--landing", help="folder of CSV extracts with their sidecars")
    origin.add_argument("--jdbc-url", help="URL of the source database")
    _add_connection_args(parser)


def _add_connection_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--connections", type=int, default=8, help="most connections per table"
    )


def _run_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-at", type=_utc_time, default="now", help="run time, by default UTC"
    )


def _utc_time(text: str) -> datetime:
    moment = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _lookback(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lookback-days", type=int, default=0, help="days to read again"
    )


def _refresh_mode(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--incremental", action="store_true", help="rewrite only what changed"
    )
    parser.add_argument(
        "--despite-errors",
        action="store_true",
        help="load gold although a bronze table failed",
    )


def _extraction(parser: ArgumentParser) -> None:
    parser.add_argument("--to", required=True, help="landing folder")
    start = parser.add_mutually_exclusive_group()
    start.add_argument(
        "--watermark",
        type=date.fromisoformat,
        default=INITIAL_WATERMARK,
        help="extract the invoices dated after this day",
    )
    start.add_argument(
        "--watermark-from", metavar="WAREHOUSE", help="take it from this ledger"
    )


def _dropped_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folders", required=True, help="glob pattern of the branches' folders"
    )


def _one_feed(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=commands.STREAMED_TABLES)
    parser.add_argument("--folder", required=True, help="where the Parquet files land")
    parser.add_argument(
        "--schema", required=True, help="their columns, as in CREATE TABLE"
    )


def _two_feeds(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--invoices", required=True, help="where the invoice files land"
    )
    parser.add_argument("--lines", required=True, help="where the line files land")


def _interval(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )


def _publication(parser: ArgumentParser) -> None:
    names = list(commands.DIMENSIONS)
    parser.add_argument("--jdbc-url", required=True, help="URL of the target database")
    parser.add_argument("--dimensions", nargs="+", choices=names, default=names)
    parser.add_argument(
        "--text-type", default="TEXT", help="its type for text of any length"
    )
    _add_connection_args(parser)


def _profile(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", nargs="+", help="the tables to profile; by default all"
    )
    parser.add_argument("--to", required=True, help="folder of the saved profile")


def _filters(parser: ArgumentParser) -> None:
    parser.add_argument("--years", type=int, nargs=2, metavar=("FIRST", "LAST"))
    for option in ("--category", "--territory", "--delivery-method"):
        parser.add_argument(
            option, action="append", help="a name to keep; may be repeated"
        )


def _report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=commands.REPORTS, metavar="name", help="%(choices)s"
    )
    parser.add_argument("location", help="a warehouse or an extract archive")
    parser.add_argument("--top", type=int, help="length of a ranking")
    parser.add_argument("--to", help="folder of the saved report")


def _job(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=commands.JOBS, metavar="name", help="%(choices)s"
    )
    parser.add_argument("--target", help="folder for the tables that the job stores")
    parser.add_argument("--run-at", type=_utc_time, help="run time, by default now")
    parser.add_argument("--to", help="new folder for the result")
