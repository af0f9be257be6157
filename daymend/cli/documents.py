"""CLI commands for loading documents into a stored index, bulk files or a search cluster."""

import os
from argparse import BooleanOptionalAction, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daymend.cli.commands import (
    FAILURE,
    LIVE_TABLE_ARGS,
    OUT_ARG,
    SUCCESS,
    make_argument,
    resolve_days,
    command,
    make_days_argument,
    open_live_table,
    show,
    make_flag,
)
from daymend.errors import InvalidArgument
from daymend.operators.actions import DEFAULT_INDEX, INDEX, UPDATE
from daymend.plans import bulk, cluster_load, index_load, index_sync, redelivery
from daymend.sources.batch_files import read_batch
from daymend.sources.keyed import KeyedTable
from daymend.sources.search_cluster import cluster_from_environment

_LOADERS = {
    "replace": index_load.load_by_replacement,
    "upsert": index_load.load_by_upsert,
    "patch": index_load.load_patches,
}
_RESEND_SELECTORS = {
    "replace": redelivery.replacements_to_resend,
    "upsert": redelivery.upserts_to_resend,
}

_BATCH_ARG = make_argument(
    "batch",
    help="Parquet with id, or with doc for patches; seq gives the order of an id's rows",
)
_INDEX_ARG = make_argument("--index", default=DEFAULT_INDEX)
_ROOT_ARG = make_argument(
    "--root", required=True, help="the folder that holds the indexes"
)
_BUCKETS_ARG = make_argument(
    "--buckets", type=int, help="bucket the index by id from its next full write on"
)
_VERSIONED_FLAG = make_flag(
    "--versioned",
    "send seq as the version of whole documents, so that an older one never wins",
)


@command(
    make_argument("mode", choices=list(_LOADERS)),
    _BATCH_ARG,
    _ROOT_ARG,
    _INDEX_ARG,
    _BUCKETS_ARG,
    make_argument(
        "--incremental",
        action=BooleanOptionalAction,
        help="store only the touched documents; by default if few",
    ),
)
def load_index(spark: SparkSession, args: Namespace) -> int:
    """Load documents into a table-backed index."""
    index = _index(spark, args)
    batch_df = _read_batch(spark, args).drop("batch_no")
    rejects_path = index.folder.path(f"_rejects/{args.mode}")
    return _get_exit_code(
        _LOADERS[args.mode](index, batch_df, rejects_path, incremental=args.incremental)
    )


@command(
    _BATCH_ARG,
    _ROOT_ARG,
    _INDEX_ARG,
    make_argument("--series", default="batches", help="the name under which to resume"),
)
def load_series(spark: SparkSession, args: Namespace) -> int:
    """Upsert documents into a stored index one batch_no at a time, applying each batch exactly once."""
    index = _index(spark, args)
    batches_df = _read_batch(spark, args)
    reports = index_load.load_batch_series(
        index, batches_df, index.folder.path("_rejects/series"), args.series
    )
    return _get_exit_code(*reports.values())


@command(_ROOT_ARG, _INDEX_ARG, _BUCKETS_ARG)
def compact_index(spark: SparkSession, args: Namespace) -> int:
    """Compact an index's incremental loads into one snapshot and print the unused directories."""
    index = _index(spark, args)
    index.compact()
    print(*index.unused_folders(), sep="\n")
    return SUCCESS


@command(
    _BATCH_ARG,
    make_argument("out", help="a folder that does not exist yet"),
    _INDEX_ARG,
    make_argument("--op", choices=[INDEX, UPDATE], default=INDEX),
    _VERSIONED_FLAG,
)
def export_bulk(spark: SparkSession, args: Namespace) -> int:
    """Write documents as newline-delimited JSON bulk files."""
    batch_df = _read_batch(spark, args).drop("batch_no")
    return _get_exit_code(
        bulk.export_documents(
            batch_df,
            args.out,
            f"{args.out}/_rejects",
            args.index,
            args.op,
            args.versioned,
        )
    )


@command(
    make_argument("mode", choices=["replace", "upsert"]),
    _BATCH_ARG,
    make_argument(
        "outcomes",
        help="a folder for the cluster's answers: a new one, or that of this load to resume it",
    ),
    _VERSIONED_FLAG,
    make_flag("--by-batch", "send and record one batch_no at a time"),
    make_flag(
        "--retry-as-update", "send the failures of a replacement once more, as updates"
    ),
    make_flag("--collapse", "send only the last row of each id"),
    make_argument(
        "--after",
        help="the outcomes of a finished load of this batch: send only what an outage kept from it",
    ),
    make_argument(
        "--doc-type",
        help="the document type of an upsert, for clusters that still have types",
    ),
)
def load_cluster(spark: SparkSession, args: Namespace) -> int:
    """Load documents into the search cluster configured by the ELASTIC_* environment variables."""
    cluster = cluster_from_environment({**spark.sparkContext.environment, **os.environ})
    batch_df = (
        _read_batch(spark, args)
        if args.by_batch
        else _read_batch(spark, args).drop("batch_no")
    )
    if args.mode == "upsert" and args.versioned:
        raise InvalidArgument("only a replacement can carry versions")
    if args.mode == "upsert":
        load_fn = partial(cluster_load.upsert_in_cluster, doc_type=args.doc_type)
    else:
        load_fn = partial(
            cluster_load.replace_in_cluster,
            retry_as_update=args.retry_as_update,
            versioned=args.versioned,
        )
    if args.after:
        batch_df = _RESEND_SELECTORS[args.mode](
            batch_df, cluster_load.read_final_outcomes(spark, args.after)
        )
    chunk_by = "batch_no" if args.by_batch else None
    _, report = load_fn(
        cluster, batch_df, args.outcomes, collapse=args.collapse, chunk_by=chunk_by
    )
    return _get_exit_code(report)


@command(
    make_argument("outcomes", help="the folder that load-cluster was given"), OUT_ARG
)
def load_status(spark: SparkSession, args: Namespace) -> int:
    """Show how many actions in a cluster load have received a response and how many are pending."""
    return show(cluster_load.read_load_progress(spark, args.outcomes), args)


@command(
    *LIVE_TABLE_ARGS,
    _ROOT_ARG,
    make_argument("--index", default="readings"),
    make_days_argument(),
    OUT_ARG,
)
def sync_index(spark: SparkSession, args: Namespace) -> int:
    """Sync a stored readings index with the live table after a partition swap."""
    live_table = open_live_table(spark, args)
    changes_df = index_sync.sync_after_swap(
        _index(spark, args), live_table, resolve_days(args, live_table)
    )
    return show(
        changes_df if args.out else changes_df.groupBy("change_kind").count(), args
    )


@command(
    *LIVE_TABLE_ARGS,
    _ROOT_ARG,
    make_argument("--index", default="subscribers"),
    make_days_argument(),
)
def load_attributes(spark: SparkSession, args: Namespace) -> int:
    """Upsert vendor attributes from readings into the matching subscriber documents."""
    live_table = open_live_table(spark, args)
    index = _index(spark, args)
    rejects_path = index.folder.path("_rejects/attributes")
    return _get_exit_code(
        *index_sync.load_subscriber_attributes(
            index, live_table.read(resolve_days(args, live_table)), rejects_path
        ).values()
    )


def _index(spark: SparkSession, args: Namespace) -> KeyedTable:
    return KeyedTable(
        spark, f"{args.root}/{args.index}", buckets=getattr(args, "buckets", None)
    )


def _read_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the input batch, generating ``seq`` if missing unless it is used as the document version."""
    batch_df = read_batch(
        spark, args.batch, numbered=not getattr(args, "versioned", False)
    )
    if "seq" not in batch_df.columns:
        raise InvalidArgument("versions come from seq, which the batch lacks")
    return batch_df


def _get_exit_code(*reports: index_load.LoadReport) -> int:
    return FAILURE if any(report.error_occurred for report in reports) else SUCCESS


COMMANDS = (
    load_index,
    load_series,
    compact_index,
    export_bulk,
    load_cluster,
    load_status,
    sync_index,
    load_attributes,
)
