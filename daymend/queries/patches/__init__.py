"""Queries that validate, profile and load the sparse JSON patches."""

from pyspark.sql import DataFrame, SparkSession

from daymend.audits import patches
from daymend.operators.actions import DEFAULT_INDEX, action_body
from daymend.plans import bulk, index_load
from daymend.queries.workspace import Workspace
from daymend.sources.exports import read_json_export


def validate_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and quarantined patches separately and return each patch's validation result."""
    with Workspace(spark, data_dir) as workspace:
        return index_load.quarantine_invalid_patches(
            _read_patch_export(spark, data_dir), workspace.path("screened")
        )


def patch_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that occur in the patches."""
    return patches.profile_json_fields(_read_patch_export(spark, data_dir))


def patch_field_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which patches set and cleared each field of each document."""
    return patches.compute_field_lineage(_read_patch_export(spark, data_dir))


def build_update_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a partial-update action for each patch with a valid id."""
    with Workspace(spark, data_dir) as workspace:
        actions = bulk.prepare_updates(
            _read_patch_export(spark, data_dir),
            workspace.path("rejects"),
            doc_type="invoice",
        )
        return actions.withColumn("document", action_body()).withColumnRenamed(
            "document", "body"
        )


def index_upsert_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid patches into a scratch copy of the index and return its documents."""
    with Workspace(spark, data_dir) as workspace:
        index = workspace.index(DEFAULT_INDEX, workspace.export("invoice_index"))
        index_load.load_patches(
            index, _read_patch_export(spark, data_dir), workspace.path("rejects")
        )
        return index.read()


def _read_patch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_json_export(spark, data_dir, "invoice_patches")
