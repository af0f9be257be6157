"""Helpers for declaring CLI commands, plus shared arguments and report output."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daymend.errors import InvalidArgument
from daymend.functions.days import validate_days
from daymend.schemas import DAY
from daymend.sources.partitioned import CatalogTable, ParquetFolder, PartitionedTable
from daymend.sources.raw_folder import RawFolder

SUCCESS, FAILURE, MALFORMED = 0, 1, 2

ALL_DAYS = "all"

Argument = tuple[str, dict[str, Any]]
CommandHandler = Callable[[SparkSession, Namespace], int]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand and its arguments. The handler's name and docstring provide its name and help text."""

    run: CommandHandler
    arguments: tuple[Argument, ...]

    def add_to(self, subparsers: Any) -> None:
        """Register the command as a subparser."""
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for argument_name, options in self.arguments:
            parser.add_argument(argument_name, **options)


def command(*arguments: Argument) -> Callable[[CommandHandler], Command]:
    """Return a decorator that wraps a ``(spark, args)`` handler in a :class:`Command`."""
    return lambda handler: Command(handler, arguments)


def make_argument(name: str, **options: Any) -> Argument:
    """Define an argument, using the same options as ``ArgumentParser.add_argument``."""
    return name, options


def make_flag(name: str, help_text: str) -> Argument:
    """Define a boolean flag."""
    return make_argument(name, action="store_true", help=help_text)


def make_table_argument(name: str) -> Argument:
    """Define a required option that names a partitioned table."""
    return make_argument(
        name, required=True, help="a catalog table, or a folder if it has a slash"
    )


def make_days_argument(default: str | None = None) -> Argument:
    """Define the positional ``days`` argument, which is required unless a default is given."""
    options = {"nargs": "?", "default": default} if default else {}
    return make_argument(
        "days", help=f"yyyyMMdd days separated by blanks, or {ALL_DAYS!r}", **options
    )


LIVE_TABLE_ARGS = (
    make_table_argument("--live"),
    make_argument(
        "--day-column", default=DAY, help="the partition column of a live folder"
    ),
)
OUT_ARG = make_argument(
    "--out", help="a new folder for the report, which is otherwise printed"
)
FILES_FLAG = make_flag(
    "--files",
    "take all tables as folders of files, which are copied byte for byte whatever their columns",
)


def open_live_table(spark: SparkSession, args: Namespace) -> PartitionedTable:
    """Open the table specified by :data:`LIVE_TABLE_ARGS`."""
    if getattr(args, "files", False):
        return _open_raw_folder(spark, args.live, args.day_column)
    if "/" in args.live:
        return ParquetFolder(spark, args.live, day_column=args.day_column)
    return CatalogTable(spark, args.live)


def open_table_like(live: PartitionedTable, name: str) -> PartitionedTable:
    """Open another table alongside ``live``. A folder need not exist yet and inherits the live table's schema."""
    if isinstance(live, RawFolder):
        return _open_raw_folder(live.spark, name, live.day_column)
    if "/" in name:
        return ParquetFolder(live.spark, name, live.schema, live.day_column)
    return CatalogTable(live.spark, name)


def resolve_days(args: Namespace, table: PartitionedTable) -> list[str]:
    """Return the requested days, expanding ``all`` to every partition in the table."""
    return table.days() if args.days == ALL_DAYS else validate_days(args.days)


def show(report: DataFrame, args: Namespace, max_rows: int | None = None) -> int:
    """Write the report to ``--out`` as Parquet if set, otherwise print it sorted by its first column."""
    if args.out is not None:
        report.write.parquet(args.out)
    else:
        report.orderBy(report[0]).show(max_rows or report.count(), truncate=False)
    return SUCCESS


def _open_raw_folder(spark: SparkSession, name: str, day_column: str) -> RawFolder:
    if "/" not in name:
        raise InvalidArgument(f"--files takes folders, and {name} has no slash")
    return RawFolder(spark, name, day_column)
