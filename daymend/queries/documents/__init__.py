"""Queries that load the invoice batch into the invoice index and report what the load would change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymend.audits import batches, duplicates
from daymend.functions.hashing import hashed_id
from daymend.operators import documents
from daymend.operators.actions import DEFAULT_INDEX
from daymend.plans import index_load, index_sync
from daymend.queries.workspace import Workspace
from daymend.sources.exports import read_export, read_invoice_batch
from daymend.sources.keyed import KeyedTable

_FULL_READING_KEY = ("device_id", "acct_session_id", "session_key", "timestamp_s")


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "invoice_index")


def with_document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a document id to each reading by hashing its key."""
    return documents.with_document_id(
        read_export(spark, data_dir, "readings"), hashed_id(_FULL_READING_KEY)
    )


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable document id to each distinct reading key, including keys with nulls."""
    return duplicates.assign_key_ids(
        read_export(spark, data_dir, "readings"), _FULL_READING_KEY
    )


def replace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index that would result from a full-document replace load, without writing it."""
    return documents.replace_documents(
        _index(spark, data_dir), read_invoice_batch(spark, data_dir)
    )


def update_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index that would result if the batch only updated existing documents."""
    return documents.update_documents(
        _index(spark, data_dir), read_invoice_batch(spark, data_dir)
    )


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index that would result from an upsert, without writing it."""
    return documents.upsert_documents(
        _index(spark, data_dir), read_invoice_batch(spark, data_dir)
    )


def upsert_screened_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserted index, shuffling only the existing documents that match a Bloom filter of the batch ids."""
    return documents.upsert_documents(
        _index(spark, data_dir), read_invoice_batch(spark, data_dir), screen=True
    )


def update_existing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index after a partial update of status, total and tags, with an update count per document."""
    updates = read_invoice_batch(spark, data_dir).select(
        "seq", "id", "status", "total_cents", "tags"
    )
    return documents.update_documents(
        _index(spark, data_dir), updates, count_as="updates"
    )


def insert_missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first batch row for each id that is not in the index."""
    return documents.insert_missing_documents(
        _index(spark, data_dir), read_invoice_batch(spark, data_dir)
    )


def index_replace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch into a stored copy of the index by replacing documents, and return the result."""
    with Workspace(spark, data_dir) as workspace:
        index = workspace.index(DEFAULT_INDEX, _index(spark, data_dir))
        index_load.load_by_replacement(
            index, read_invoice_batch(spark, data_dir), workspace.path("rejects")
        )
        return index.read()


def index_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch into a stored copy of the index and return the result."""
    with Workspace(spark, data_dir) as workspace:
        index = workspace.index(DEFAULT_INDEX, _index(spark, data_dir))
        index_load.load_by_upsert(
            index, read_invoice_batch(spark, data_dir), workspace.path("rejects")
        )
        return index.read()


def readings_to_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index from the valid readings, with one document per key."""
    with Workspace(spark, data_dir) as workspace:
        index = KeyedTable(spark, workspace.path("readings"))
        index_load.load_readings(
            index, workspace.export("readings"), workspace.path("rejects")
        )
        return index.read()


def upsert_attribute_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all readings month by month and return each subscriber's attributes, sorted by name."""
    with Workspace(spark, data_dir) as workspace:
        index = KeyedTable(spark, workspace.path("subscribers"))
        index_sync.load_subscriber_attributes(
            index, workspace.export("readings"), workspace.path("rejects")
        )
        entries = F.sort_array(F.map_entries("attrs")).cast(
            "array<struct<name: string, value: string>>"
        )
        return index.read().select("subscriber_id", entries.alias("attrs"))


def batch_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each load run's ids are present, unique and already in the index."""
    return batches.audit_batch_ids(
        read_export(spark, data_dir, "invoice_batch"), _index(spark, data_dir)
    )


def changed_documents_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch documents that would change the index, excluding no-ops."""
    return batches.find_changed_documents(
        read_invoice_batch(spark, data_dir), _index(spark, data_dir)
    )


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change the batch makes to the status, total or note of an existing document."""
    tracked_columns = ["status", "total_cents", "note"]
    return batches.build_change_log(
        read_invoice_batch(spark, data_dir), _index(spark, data_dir), tracked_columns
    )


def replace_vs_upsert_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that would differ between a replace load and an upsert."""
    return batches.compare_replace_and_upsert(
        read_invoice_batch(spark, data_dir), _index(spark, data_dir)
    )
