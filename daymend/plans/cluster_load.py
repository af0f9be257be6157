"""Load a batch of documents into a running search cluster, or through any other sender.

Every row with an id is sent and gets an outcome, including the error reason if it failed. All rows with
the same id are handled by one task. For heavily skewed ids, ``collapse`` deduplicates to the latest row
per id and reports the others as ``superseded``. In that case there is no fallback to an earlier row if
the latest is rejected, and map column entries are not merged across rows.

An interrupted load resumes when rerun with the same arguments, and rerunning a finished load sends
nothing. ``chunk_by`` optionally names a column, such as a batch number, that is not part of the
documents: each phase sends and checkpoints the rows for one value at a time, in ascending order.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.errors import InvalidArgument, TableNotFoundError
from daymend.operators.actions import (
    INDEX,
    UPDATE,
    action_columns,
    retry_failed_as_updates,
    to_bulk_actions,
)
from daymend.operators.delivery import send_actions
from daymend.operators.documents import get_latest_documents, with_document_id
from daymend.operators.joins import null_safe_join
from daymend.operators.outcomes import (
    APPLIED,
    CONFLICT,
    FAILED,
    INSERT,
    ORPHAN,
    classify_outcomes,
)
from daymend.operators.sending import DeliveryPolicy, Sender
from daymend.plans.index_load import LoadReport, reject_missing_ids
from daymend.schemas import SUPPLIED
from daymend.session import create_report_df
from daymend.sources.outcome_log import OutcomeLog
from daymend.sources.scratch import ScratchSpace
from daymend.sources.storage import Folder, write_new_table

log = logging.getLogger(__name__)

INSERTED, SUPERSEDED = "inserted", "superseded"

_OUTCOME_COLUMNS = (
    "seq",
    "op",
    "id",
    "source_seq",
    "attempts",
    "outcome",
    "http_status",
    "error_type",
    "error_reason",
)
# A finished load can be rerun to retry its failures as updates, which produces a separate set of final outcomes.
_FINAL = "outcomes"
_FINAL_AFTER_RETRIES = "outcomes_after_retries"


class Cluster(Protocol):
    """The interface for a load's destination, implemented over HTTP by :class:`SearchCluster`."""

    index: str
    send: Sender

    def index_exists(self) -> bool:
        """Return whether the index exists in the destination."""


@dataclass(frozen=True)
class ClusterReport(LoadReport):
    """Action counts for a load. ``failed`` includes orphans and rows without an id.

    ``stale`` counts actions that succeeded on retry after a later action for the same id was applied.
    """

    failed_inserts: int = 0
    superseded: int = 0
    stale: int = 0

    @property
    def error_occurred(self) -> bool:
        """Whether any action failed or may have left a stale document in the index."""
        return self.failed + self.stale > 0


def replace_in_cluster(
    cluster: Cluster,
    batch: DataFrame,
    outcomes_dir: str,
    retry_as_update: bool = False,
    policy: DeliveryPolicy = DeliveryPolicy(),
    collapse: bool = False,
    versioned: bool = False,
    chunk_by: str | None = None,
    annotate: Callable[[DataFrame], DataFrame] = lambda df: df,
    annotate_retries: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, ClusterReport]:
    """Index each row as the full document for its id and return each row's final outcome.

    With ``versioned``, each action uses its ``seq`` as the document version, so the index rejects
    out-of-order writes. These are reported as ``superseded`` and are not errors. This requires
    ``seq`` to be non-negative and to increase monotonically across loads.

    With ``retry_as_update``, failed actions are retried once as updates, which are unversioned.
    See :func:`upsert_in_cluster` for ``annotate`` and :func:`send_actions` for ``annotate_retries``.
    Outcomes and rows without an id are written under ``outcomes_dir``.
    """
    if versioned and retry_as_update:
        raise InvalidArgument(
            "an update has no version, so a retry as one could overwrite a newer document"
        )
    batch = with_document_id(batch, "id")
    passthrough_cols = [chunk_by] if chunk_by else []
    to_send_df = get_latest_documents(batch) if collapse else batch
    actions_df = to_bulk_actions(
        to_send_df, INDEX, cluster.index, versioned=versioned, carry=passthrough_cols
    )
    replies_df = send_actions(
        annotate(actions_df),
        cluster.send,
        f"{outcomes_dir}/index",
        policy,
        chunk_by,
        annotate_retries,
    )
    if retry_as_update:
        retries_df = retry_failed_as_updates(actions_df, replies_df).select(
            *actions_df.columns
        )
        retry_replies_df = send_actions(
            annotate(retries_df),
            cluster.send,
            f"{outcomes_dir}/update",
            policy,
            chunk_by,
        )
        max_applied_df = (
            replies_df.filter("ok").groupBy("id").agg(F.max("seq").alias("newest"))
        )
        is_stale = F.col("overwrote_newer") | F.col("ok") & F.coalesce(
            F.col("seq") < F.col("newest"), F.lit(False)
        )
        retry_replies_df = (
            null_safe_join(retry_replies_df, max_applied_df, ["id"], "left")
            .withColumn("overwrote_newer", is_stale)
            .drop("newest")
        )
        replies_df = replies_df.filter("ok").unionByName(retry_replies_df)
    is_version_conflict = F.lit(versioned) & (F.col("http_status") == CONFLICT)
    outcome = (
        F.when(F.col("ok"), APPLIED)
        .when(is_version_conflict, SUPERSEDED)
        .otherwise(FAILED)
    )
    outcomes_df = replies_df.withColumns(
        {"source_seq": F.col("seq"), "outcome": outcome}
    )
    table_name = _FINAL_AFTER_RETRIES if retry_as_update else _FINAL
    return _finalize_load(
        outcomes_df, batch, outcomes_dir, INDEX if collapse else None, table_name
    )


def upsert_in_cluster(
    cluster: Cluster,
    batch: DataFrame,
    outcomes_dir: str,
    doc_type: str | None = None,
    policy: DeliveryPolicy = DeliveryPolicy(),
    collapse: bool = False,
    annotate: Callable[[DataFrame], DataFrame] = lambda df: df,
    chunk_by: str | None = None,
) -> tuple[DataFrame, ClusterReport]:
    """Send each row as an update, insert the documents reported missing, and return the outcomes of both phases.

    Update outcomes come from :func:`classify_outcomes`. Each ``insert`` outcome triggers an index action
    with the same ``seq``, using the first row for the echoed id, which is recorded as ``source_seq``.
    That action's outcome is ``inserted`` or ``failed``. ``annotate`` can add columns for the sender,
    such as a routing key, to the actions of either phase.

    Raises :class:`TableNotFoundError` before sending anything if the index does not exist. Outcomes and
    rows without an id are written under ``outcomes_dir``.
    """
    if not cluster.index_exists():
        raise TableNotFoundError(f"the cluster has no index {cluster.index}")
    if collapse and SUPPLIED in batch.columns:
        raise InvalidArgument(
            "the rows supply different fields, so an id's last row cannot stand for the others"
        )
    batch = with_document_id(batch, "id")
    passthrough_cols = [chunk_by] if chunk_by else []
    to_send_df = get_latest_documents(batch) if collapse else batch
    updates_df = to_bulk_actions(
        to_send_df, UPDATE, cluster.index, doc_type, carry=passthrough_cols
    )
    replies_df = send_actions(
        annotate(updates_df), cluster.send, f"{outcomes_dir}/update", policy, chunk_by
    )
    echoed_df = replies_df.withColumnsRenamed({"id": "sent_id"}).withColumnsRenamed(
        {"echoed_id": "id"}
    )
    update_outcomes_df = classify_outcomes(echoed_df, batch).withColumns(
        {"id": F.col("sent_id"), "source_seq": F.col("seq")}
    )

    missing_df = update_outcomes_df.filter(F.col("outcome") == INSERT).select(
        "seq", F.col("insert_seq").alias("source_seq")
    )
    documents_df = to_bulk_actions(batch, carry=passthrough_cols).select(
        F.col("seq").alias("source_seq"), "id", "document"
    )
    with ScratchSpace(batch.sparkSession, "misses") as scratch:
        # Materialize so that the batch lookup runs once for both the inserts and their outcomes.
        missing_df = scratch.keep(missing_df)
        chunked_df = (
            missing_df.join(batch.select("seq", *passthrough_cols), "seq")
            if passthrough_cols
            else missing_df
        )
        inserts_df = chunked_df.join(documents_df, "source_seq").select(
            "*", *action_columns(INDEX, cluster.index, doc_type)
        )
        insert_outcomes_df = (
            send_actions(
                annotate(inserts_df),
                cluster.send,
                f"{outcomes_dir}/index",
                policy,
                chunk_by,
            ).join(missing_df, "seq")
            # All inserts for an id use the same source row, so their order does not matter.
            .withColumns(
                {
                    "outcome": F.when(F.col("ok"), INSERTED).otherwise(FAILED),
                    "overwrote_newer": F.lit(False),
                }
            )
        )
        outcomes_df = update_outcomes_df.unionByName(
            insert_outcomes_df, allowMissingColumns=True
        )
        return _finalize_load(
            outcomes_df, batch, outcomes_dir, UPDATE if collapse else None
        )


def read_load_progress(spark: SparkSession, outcomes_dir: str) -> DataFrame:
    """Return action and reply counts for each started phase of a running, interrupted or finished load."""
    progress_by_op = {
        op: OutcomeLog(spark, f"{outcomes_dir}/{op}").progress()
        for op in (INDEX, UPDATE)
    }
    if not any(progress_by_op.values()):
        raise TableNotFoundError(f"no load has begun in {outcomes_dir}")
    schema = "op string, actions long, succeeded long, failed long, waiting long"
    return create_report_df(
        spark,
        ((op, *counts) for op, counts in progress_by_op.items() if counts),
        schema,
    )


def read_final_outcomes(spark: SparkSession, outcomes_dir: str) -> DataFrame:
    """Read the final outcomes of a finished load."""
    folder = Folder(spark, outcomes_dir)
    if not (
        table_name := next(filter(folder.exists, (_FINAL_AFTER_RETRIES, _FINAL)), None)
    ):
        raise TableNotFoundError(
            f"{outcomes_dir} holds no finished load; resume a stopped one first"
        )
    return spark.read.parquet(folder.path(table_name))


def _finalize_load(
    outcomes_df: DataFrame,
    batch: DataFrame,
    outcomes_dir: str,
    unsent_op: str | None,
    table_name: str = _FINAL,
) -> tuple[DataFrame, ClusterReport]:
    """Write the outcomes, adding a ``superseded`` one for each unsent row, and return them with their counts."""
    outcomes_df = outcomes_df.select(*_OUTCOME_COLUMNS, "overwrote_newer")
    if unsent_op:
        unsent_df = (
            batch.filter(F.col("id").isNotNull())
            .join(outcomes_df, "seq", "left_anti")
            .select("seq", "id")
        )
        unsent_values = {
            "op": unsent_op,
            "attempts": 0,
            "outcome": SUPERSEDED,
            "overwrote_newer": False,
        }
        unsent_df = unsent_df.withColumns(
            {"source_seq": F.col("seq")}
            | {name: F.lit(value) for name, value in unsent_values.items()}
        )
        outcomes_df = outcomes_df.unionByName(unsent_df, allowMissingColumns=True)
    folder = Folder(batch.sparkSession, outcomes_dir)
    if not folder.exists(table_name):
        write_new_table(outcomes_df, folder, table_name)
    stored_df = batch.sparkSession.read.schema(outcomes_df.schema).parquet(
        folder.path(table_name)
    )

    outcome = F.col("outcome")
    rejected_count = reject_missing_ids(
        batch, folder.path("rejected"), "delivery"
    ).failed
    counts_df = stored_df.agg(
        F.count_if(outcome.isin(APPLIED, INSERTED)),
        F.count_if(outcome.isin(FAILED, ORPHAN)) + rejected_count,
        F.count_if((outcome == FAILED) & (F.col("op") == INDEX)),
        F.count_if(outcome == SUPERSEDED),
        F.count_if("overwrote_newer"),
    )
    report = ClusterReport(*counts_df.first())
    log.log(logging.WARNING if report.error_occurred else logging.INFO, "%s", report)
    return stored_df, report
