"""The commands' arguments."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, date, datetime

from tallyhouse.catalog import QUERIES
from tallyhouse.cli import commands
from tallyhouse.models.layout import PERIOD_COLUMNS
from tallyhouse.reports import REPORTS
from tallyhouse.rules import LOOKBACK_DAYS


def month(text: str) -> date:
    """The first day of a month that is written like 2025-01."""
    return datetime.strptime(text, "%Y-%m").date()


def instant(text: str) -> datetime:
    """An ISO date or time, taken as UTC unless it names a zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """A Spark setting that is written like name=value."""
    name, value = text.split("=", 1)
    return name, value


# The options that several commands have.
_SHARED_OPTIONS = {
    "data": {"required": True, "help": "folder of the input tables"},
    "raw": {"required": True, "help": "folder of the raw zone"},
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "partition-by": {
        "choices": PERIOD_COLUMNS,
        "default": "month",
        "help": "size of the warehouse's date partitions",
    },
    "folder": {"required": True, "help": "folder of the job's rows and state"},
    "seeds": {
        "help": "read vendor_mapping.csv and category_mapping.csv from this folder"
    },
    "run-time": {"type": instant, "help": "time of the store snapshot (default: now)"},
    "loaded-from": {
        "type": instant,
        "help": "take only the rows loaded from this time on",
    },
    "loaded-before": {
        "type": instant,
        "help": "take only the rows loaded before this time",
    },
    "out": {
        "help": "write the whole result to this new folder instead of showing its first rows"
    },
}
_WAREHOUSE_OPTIONS = ("warehouse", "partition-by")
_LOAD_OPTIONS = ("data", "loaded-from", "loaded-before")


def build_parser() -> ArgumentParser:
    """A parser whose result has the function to run as `command`."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Wholesale sales analytics on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many cores of this machine instead of the cluster",
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *shared: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in shared:
            subparser.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        return subparser

    add(commands.load_month, "data", "raw").add_argument(
        "month", type=month, help="like 2025-01"
    )

    backfill = add(commands.backfill, "data", "raw")
    backfill.add_argument("first", type=month, help="like 2025-01")
    backfill.add_argument("last", type=month, help="like 2025-06")
    backfill.add_argument("--name", help="a new name back-fills finished months again")
    backfill.add_argument(
        "--adopt",
        action="store_true",
        help="start a missing raw table from the input sales_raw",
    )

    add(commands.extract, *_LOAD_OPTIONS, "folder", "out")
    add(commands.publish_files, *_LOAD_OPTIONS, "folder", "out").add_argument(
        "table", help="name in the catalog"
    )
    report_counts = add(commands.report_counts, "data", "raw", *_WAREHOUSE_OPTIONS)
    report_counts.add_argument("months", type=month, nargs="*", help="default: all")

    full_refresh, incremental, catch_up = (
        add(command, "data", *_WAREHOUSE_OPTIONS, "seeds", "run-time")
        for command in (commands.full_refresh, commands.incremental, commands.catch_up)
    )
    incremental.add_argument(
        "--lookback-days", type=int, default=LOOKBACK_DAYS, help="default: %(default)s"
    )
    for build in (full_refresh, incremental, catch_up):
        build.add_argument(
            "--stores-from-lines",
            action="store_true",
            help="do without the input store_snapshots",
        )
    checks = (
        add(command, "data", *_WAREHOUSE_OPTIONS)
        for command in (commands.check, commands.check_keys)
    )
    for reader in (full_refresh, incremental, catch_up, *checks):
        reader.add_argument(
            "--raw",
            help="read this raw zone's published table instead of the input sales_raw",
        )

    add(commands.restate, "data", *_WAREHOUSE_OPTIONS, "seeds", "out")
    add(commands.snapshot_stores, *_WAREHOUSE_OPTIONS, "run-time")
    add(commands.refresh_dashboard, *_WAREHOUSE_OPTIONS)
    add(
        commands.run_all, "data", "raw", *_WAREHOUSE_OPTIONS, "seeds", "run-time", "out"
    )

    stream = add(commands.stream, "data", "folder", "seeds")
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, like '5 minutes' (default: stop when drained)",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )
    stream.add_argument(
        "--partition-by",
        choices=PERIOD_COLUMNS,
        help="default: day for staging, else month",
    )

    add(commands.slice_totals, "data", *_WAREHOUSE_OPTIONS, "out")
    slice_lines = add(commands.slice_lines, "data", *_WAREHOUSE_OPTIONS)
    slice_lines.add_argument("--out", required=True, help="new folder for the lines")
    for bound in ("--date-from", "--date-to"):
        slice_lines.add_argument(
            bound,
            type=date.fromisoformat,
            help="like 2025-01-31, included (default: open)",
        )
    for name in ("--category", "--vendor"):
        slice_lines.add_argument(
            name,
            action="append",
            default=[],
            help="a reported name; repeatable (default: all)",
        )

    add(commands.report, *_WAREHOUSE_OPTIONS, "out").add_argument(
        "name", choices=REPORTS, metavar="name", help="%(choices)s"
    )
    add(commands.sql, *_WAREHOUSE_OPTIONS, "out").add_argument("statement")
    add(commands.query, "data", "out").add_argument(
        "name", choices=QUERIES, metavar="name", help="%(choices)s"
    )
    add(commands.superseded).add_argument(
        "root", help="a warehouse, a raw zone, a stream or the shared folder"
    )
    return parser
