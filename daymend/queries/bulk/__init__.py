"""Queries that build bulk actions for the invoice batch and analyze the bulk responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.audits import batches, loads
from daymend.operators import actions, outcomes
from daymend.operators.actions import DEFAULT_INDEX, INDEX, UPDATE
from daymend.plans import bulk, redelivery
from daymend.queries.workspace import Workspace
from daymend.sources.bulk_files import read_bulk_files
from daymend.sources.exports import read_export, read_json_export, read_invoice_batch


def to_bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index action for each batch row that has an id."""
    return actions.to_bulk_actions(read_invoice_batch(spark, data_dir))


def write_bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch to bulk files as update actions and read it back."""
    return _export_and_read_back(spark, data_dir, UPDATE)


def bulk_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch to bulk files as index actions and read it back."""
    return _export_and_read_back(spark, data_dir, INDEX)


def replacements_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch rows whose logged index action failed in an outage and that no newer applied row supersedes."""
    batch = read_invoice_batch(spark, data_dir)
    results = read_export(spark, data_dir, "bulk_results")
    return redelivery.replacements_to_resend(
        batch, redelivery.outcomes_from_log(batch, results, INDEX)
    )


def upserts_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch rows needed to complete the logged updates: ordered replays and missing documents' first rows."""
    batch = read_invoice_batch(spark, data_dir)
    results = read_export(spark, data_dir, "bulk_results")
    return redelivery.upserts_to_resend(
        batch, redelivery.outcomes_from_log(batch, results, UPDATE)
    )


def plan_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each load run into requests of 500 actions and report the ids that could race across requests."""
    return batches.plan_requests(read_export(spark, data_dir, "invoice_batch"))


def parse_bulk_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw bulk responses into one outcome per action, including malformed ones."""
    with Workspace(spark, data_dir) as workspace:
        return bulk.read_responses(
            read_json_export(spark, data_dir, "bulk_responses"),
            workspace.path("unreadable"),
        )


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final result of each index and update action, and how the loader must handle it."""
    return _classify_logged_outcomes(spark, data_dir, None)


def classify_update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each update as done, needing an insert, failed or ignored."""
    return _classify_logged_outcomes(spark, data_dir, UPDATE).drop("op", "ok")


def tally_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes for the update load and the index load, treating each as a single batch."""
    return outcomes.tally_outcomes(
        _classify_logged_outcomes(spark, data_dir, None), ["op"]
    )


def tally_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed actions by load run and action type."""
    batch, results = (
        read_export(spark, data_dir, table)
        for table in ("invoice_batch", "bulk_results")
    )
    return loads.count_load_results(batch, results)


def retry_failed_as_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each failed index action into an update action with the same document."""
    batch = read_invoice_batch(spark, data_dir).filter(F.col("id").isNotNull())
    sent_actions = batch.select(
        "seq", *actions.action_columns(INDEX, DEFAULT_INDEX), *batch.columns[1:]
    ).drop("doc_type")
    final_results = outcomes.get_final_results(
        read_export(spark, data_dir, "bulk_results"), INDEX
    )
    return actions.retry_failed_as_updates(sent_actions, final_results)


def reconcile_actions_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sent index actions with their results and return the state of every action on either side."""
    with Workspace(spark, data_dir) as workspace:
        batch = read_invoice_batch(spark, data_dir)
        results = workspace.export("bulk_results")
        return bulk.reconcile_load(batch, results, workspace.path("dead_letters"))


def index_after_partial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index contents after the partially failed index load, flagging stale documents."""
    index, results = (
        read_export(spark, data_dir, table)
        for table in ("invoice_index", "bulk_results")
    )
    return loads.compute_index_after_load(
        index, read_invoice_batch(spark, data_dir), results
    )


def _classify_logged_outcomes(
    spark: SparkSession, data_dir: str, op: str | None
) -> DataFrame:
    final_results = outcomes.get_final_results(
        read_export(spark, data_dir, "bulk_results"), op
    )
    return outcomes.classify_outcomes(
        final_results, read_invoice_batch(spark, data_dir)
    )


def _export_and_read_back(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    with Workspace(spark, data_dir) as workspace:
        batch = read_invoice_batch(spark, data_dir)
        bulk.export_documents(
            batch, workspace.path("bulk"), workspace.path("rejects"), op=op
        )
        document_schema = batch.drop("seq", "id").schema
        parsed_df = read_bulk_files(spark, workspace.path("bulk"), document_schema, op)
        return parsed_df.select("id", "id_position", "op", "index_name", "document.*")
