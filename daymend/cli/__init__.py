"""Repair daily partitions and load keyed documents. Cluster settings come from spark-submit.

The exit status is 0 on success, 1 if the job failed, was rejected, rolled back a partition or
quarantined documents, and 2 if an argument is invalid, in which case nothing has been written.
"""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daymend.cli import documents, partitions, reports, streams
from daymend.cli.commands import FAILURE, MALFORMED
from daymend.errors import DaymendError, InvalidArgument

log = logging.getLogger(__name__)


def run() -> None:
    """Run the command given in ``sys.argv``, stop Spark and exit."""
    try:
        sys.exit(main())
    finally:
        if spark := SparkSession.getActiveSession():
            spark.stop()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, reusing the active SparkSession if there is one."""
    parser = ArgumentParser(prog="daymend", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for command in (
        *partitions.COMMANDS,
        *documents.COMMANDS,
        *streams.COMMANDS,
        *reports.COMMANDS,
    ):
        command.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daymend").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"daymend {args.name}")
    try:
        return args.run(
            (builder.enableHiveSupport() if args.hive else builder).getOrCreate(), args
        )
    except DaymendError as error:
        log.error("%s", error)
        return MALFORMED if isinstance(error, InvalidArgument) else FAILURE
