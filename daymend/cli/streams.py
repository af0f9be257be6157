"""CLI command for running streaming jobs on readings from an input directory."""

import time
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from daymend.cli.commands import SUCCESS, make_argument, command, make_flag
from daymend.functions.counters import DEFAULT_LIMIT, parse_limit
from daymend.schemas import READINGS_SCHEMA, SESSION_KEY
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import (
    ParquetFolder,
    infer_merged_schema,
    require_matching_columns,
)
from daymend.streaming import cleaning, documents, feeds, monitors

# Jobs that maintain a keyed table: job name -> (job function, key columns, bucketing columns).
_MONITORS = {
    "sessions": (documents.session_documents, SESSION_KEY, SESSION_KEY),
    "fault-windows": (monitors.fault_windows, monitors.WINDOW_KEY, monitors.WINDOW_KEY),
    "fault-episodes": (
        monitors.fault_episodes,
        monitors.EPISODE_KEY,
        monitors.EPISODE_BUCKET_KEY,
    ),
}


@command(
    make_argument("job", choices=["repair", "dedup", *_MONITORS]),
    make_argument("inbox", help="the folder in which Parquet files of readings arrive"),
    make_argument("out", help="the folder of the result"),
    make_argument("checkpoint", help="the folder from which a stopped job goes on"),
    make_argument(
        "--schema",
        help="the columns of the files, as DDL; by default those of readings",
    ),
    make_argument("--limit", type=parse_limit, default=DEFAULT_LIMIT),
    make_argument(
        "--buckets",
        type=int,
        help="bucket a monitor's table from its next full write on",
    ),
    make_argument("--pause", type=float, default=60, help="seconds between two rounds"),
    make_flag("--once", "process what has arrived, then stop"),
)
def stream(spark: SparkSession, args: Namespace) -> int:
    """Clean or monitor readings as they arrive in a directory, failing on a schema mismatch."""
    schema = StructType.fromDDL(args.schema) if args.schema else READINGS_SCHEMA
    while True:
        if inferred_schema := infer_merged_schema(
            spark, [args.inbox], recursiveFileLookup=True
        ):
            require_matching_columns(
                schema, inferred_schema, f"the stream from {args.inbox}"
            )
        cleaning.log_repair_counts(
            feeds.run_available_now(spark, _writer(spark, schema, args))
        )
        if args.once:
            return SUCCESS
        time.sleep(args.pause)


def _writer(
    spark: SparkSession, schema: StructType, args: Namespace
) -> DataStreamWriter:
    readings_df = feeds.read_feed(spark, args.inbox, schema)
    if args.job == "repair":
        return cleaning.repair_stream(
            readings_df, args.out, args.checkpoint, args.limit
        )
    if args.job == "dedup":
        return cleaning.dedup_stream(
            readings_df, ParquetFolder(spark, args.out, schema), args.checkpoint
        )
    monitor_fn, key_cols, bucket_keys = _MONITORS[args.job]
    table = KeyedTable(
        spark, args.out, key_cols, buckets=args.buckets, bucket_keys=bucket_keys
    )
    return monitor_fn(readings_df, table, args.checkpoint, limit=args.limit)


COMMANDS = (stream,)
