"""Turn a marketplace export into a star schema, keep it current and report on it."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence

from starcart import commands, tables
from starcart.catalog import JOBS, STREAMS
from starcart.operators.cleaning import KeyPolicy
from starcart.plans.refresh import TIME_LIMITS, Refresh, RefreshFailed
from starcart.plans.run_state import RefreshInProgress
from starcart.session import get_session
from starcart.sources.warehouse import Warehouse

log = logging.getLogger("starcart")

# These errors have self-explanatory messages, so they are logged without a stack trace.
_EXPECTED_ERRORS = (
    FileNotFoundError,
    ValueError,
    RefreshFailed,
    RefreshInProgress,
    commands.CheckFailed,
)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _add_key_value_option(
    command: ArgumentParser, flag: str, help_text: str, metavar: str = "NAME=VALUE"
) -> None:
    command.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _add_source_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--file-prefix",
        default=tables.FILE_PREFIX,
        help="how the export's file names start",
    )
    _add_key_value_option(command, "--file", "a table's own file name", "TABLE=FILE")


def _add_cleaning_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--key-policy",
        choices=[policy.value for policy in KeyPolicy],
        default=KeyPolicy.DROP.value,
        help="drop keyless rows, or keep all rows and replace the key by a flag",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on a malformed number or time"
    )


def _add_parquet_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--compression", help="the Parquet codec, such as gzip or zstd"
    )


def _add_warehouse_options(command: ArgumentParser) -> None:
    command.add_argument("--url", required=True, help="the JDBC URL of the warehouse")
    command.add_argument(
        "--user", help=f"its user; the password is ${commands.PASSWORD_ENV_VAR}"
    )
    _add_key_value_option(command, "--jdbc-option", "a further connection setting")
    command.add_argument(
        "--tables-at-once",
        type=int,
        default=Warehouse.tables_at_once,
        help="how many tables are loaded side by side",
    )
    command.add_argument(
        "--connections-per-table",
        type=int,
        default=Warehouse.connections_per_table,
        help="how many connections write or read one table",
    )


def _add_refresh_options(command: ArgumentParser) -> None:
    for add_options in (
        _add_source_options,
        _add_cleaning_options,
        _add_parquet_options,
        _add_warehouse_options,
    ):
        add_options(command)
    command.add_argument(
        "--retries", type=int, default=Refresh.retries, help="per failed stage"
    )
    command.add_argument(
        "--retry-wait", type=float, default=Refresh.retry_wait, help="in seconds"
    )
    for stage, limit in TIME_LIMITS.items():
        command.add_argument(
            f"--{stage}-limit", type=float, default=limit, help="seconds per try"
        )
    command.add_argument(
        "--from-start", action="store_true", help="do not resume a stopped run"
    )
    command.add_argument(
        "--ledger", action="store_true", help="recount every layer afterwards"
    )


def _add_merge_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--last-orders", help="a last-order dimension to keep current as well"
    )
    command.add_argument(
        "--start-from", help="first start the tables afresh from this order fact"
    )
    command.add_argument(
        "--publish", metavar="OUTPUT", help="then write them to this output layer"
    )


def _add_drop_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--start-from", help="first start the star afresh from this output layer"
    )
    command.add_argument(
        "--publish", metavar="OUTPUT", help="then write it to this output layer"
    )


def _add_backfill_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--month", action="append", metavar="YYYY-MM", help="reload only this one"
    )
    command.add_argument(
        "--load-no", type=int, default=1, help="the number to mark the rows with"
    )


def _add_run_options(command: ArgumentParser) -> None:
    command.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'jobs' lists"
    )
    command.add_argument("data", help="an export, a raw layer or a processed layer")
    _add_key_value_option(command, "--set", "a setting of the job")
    command.add_argument(
        "--out", help="store the result as this Parquet table, do not show it"
    )
    command.add_argument("--rows", type=int, default=60, help="how many rows to show")


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument("job", choices=STREAMS)
    command.add_argument("source", nargs="+", help="the folders in which files arrive")
    command.add_argument(
        "--table", required=True, help="the folder of the table to keep"
    )
    command.add_argument(
        "--checkpoint", required=True, help="the folder for progress and state"
    )
    command.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. every '1 minute'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starcart", description=__doc__)
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, path_args: Sequence[str], *option_adders: Callable
    ) -> None:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for path_arg in path_args:
            command.add_argument(path_arg, help=f"the {path_arg} folder or URI")
        for add_options in option_adders:
            add_options(command)

    add_command("refresh", commands.refresh, ["source", "lake"], _add_refresh_options)
    add_command("extract", commands.extract, ["source", "raw"], _add_source_options)
    add_command(
        "clean",
        commands.clean,
        ["raw", "processed"],
        _add_cleaning_options,
        _add_parquet_options,
    )
    add_command(
        "transform", commands.transform, ["processed", "output"], _add_parquet_options
    )
    add_command("load", commands.load, ["output"], _add_warehouse_options)
    add_command("verify", commands.verify, ["output"], _add_warehouse_options)
    add_command("restore", commands.restore, ["target"])
    add_command("merge", commands.merge, ["updates", "orders"], _add_merge_options)
    add_command(
        "merge-drops", commands.merge_drops, ["drops", "star"], _add_drop_options
    )
    add_command(
        "backfill", commands.backfill_months, ["data", "table"], _add_backfill_options
    )
    add_command("stream", commands.stream, [], _add_stream_options)
    add_command("run", commands.run_job, [], _add_run_options)
    jobs_parser = subparsers.add_parser(
        "jobs", help="List the audits, reports and models."
    )
    jobs_parser.add_argument(
        "job", nargs="?", choices=JOBS, metavar="job", help="describe only this one"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(commands.describe_jobs(args.job))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.handler(get_session(f"starcart {args.command}", dict(args.conf)), args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
