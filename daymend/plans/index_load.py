"""Load documents into an index backed by a stored table.

A large batch rewrites the whole index, which takes one join and keeps reads cheap. A small batch
writes only the affected documents; ``incremental`` overrides the choice. Loads are atomic in both
modes, and invalid rows are written to ``rejects``.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.errors import BatchOutOfOrderError, InvalidArgument
from daymend.functions.columns import all_not_null, column
from daymend.functions.counters import DEFAULT_LIMIT, passes
from daymend.functions.hashing import readable_id, row_hash
from daymend.functions.json_values import OVER_LIMIT
from daymend.operators.cleaning import filter_counters
from daymend.operators.dedup import dedup_by_key
from daymend.operators.documents import (
    get_latest_documents,
    replace_documents,
    upsert_documents,
    with_document_id,
)
from daymend.operators.patches import VALID, classify_patches, patch_values
from daymend.schemas import PATCH_FIELDS_SCHEMA, SUPPLIED
from daymend.sources.batch_files import read_batch
from daymend.sources.keyed import KeyedTable, LoadStep
from daymend.sources.rejects import write_rejects
from daymend.sources.scratch import materialize

log = logging.getLogger(__name__)

# A batch is loaded incrementally if the index has at least this many documents per batch row.
_SMALL_BATCH_RATIO = 5

# Only the last part is free text, so concatenating the parts with a separator is unambiguous.
READING_ID_PARTS = ("device_id", "timestamp_s", "session_key")


@dataclass(frozen=True)
class LoadReport:
    """Counts of applied and rejected actions (not distinct ids)."""

    succeeded: int
    failed: int

    @property
    def error_occurred(self) -> bool:
        """Whether any action failed."""
        return self.failed > 0


@dataclass(frozen=True)
class ReadingsReport:
    """Counts of readings read, removed as over-limit and rejected for an incomplete key, and of documents stored."""

    read: int
    removed: int
    rejected: int
    stored: int


def load_by_replacement(
    index: KeyedTable, batch: DataFrame, rejects: str, incremental: bool | None = None
) -> LoadReport:
    """Replace each document with the latest row for its id. Create the index if it does not exist."""
    batch = with_document_id(batch, "id").drop(SUPPLIED)
    report = reject_missing_ids(batch, rejects)
    if not index.exists() or _is_incremental(index, report, incremental):
        index.put(get_latest_documents(batch).drop("seq"))
    else:
        index.publish(replace_documents(index.read(), batch))
    return _log_report(index, report)


def load_by_upsert(
    index: KeyedTable, batch: DataFrame, rejects: str, incremental: bool | None = None
) -> LoadReport:
    """Update existing documents in ``seq`` order and insert new ones from the first row for their id.

    A batch from :func:`read_batch` may list the fields each row supplies; other fields then keep their
    values. Raises :class:`TableNotFoundError` before any write if the index does not exist.
    """
    index.require()
    batch = with_document_id(batch, "id")
    report = reject_missing_ids(batch, rejects)
    _upsert(index, batch, _is_incremental(index, report, incremental))
    return _log_report(index, report)


def upsert_files(index: KeyedTable, location: str, rejects: str) -> LoadReport:
    """Run :func:`load_by_upsert` on a folder of Parquet files as one batch. The files may have different columns."""
    index.require()
    return load_by_upsert(
        index, read_batch(index.spark, location, numbered=True), rejects
    )


def load_patches(
    index: KeyedTable,
    patches: DataFrame,
    rejects: str,
    patch_schema: StructType = PATCH_FIELDS_SCHEMA,
    incremental: bool | None = None,
) -> LoadReport:
    """Upsert sparse JSON documents like :func:`load_by_upsert`, rejecting the invalid ones."""
    index.require()
    is_valid = F.col("verdict") == VALID
    # Parsing is expensive, so materialize once and reuse the result for the counts, the rejects and the merge.
    classified_df = materialize(
        classify_patches(patches, patch_schema).select(
            "seq",
            "id",
            "verdict",
            OVER_LIMIT,
            F.when(~is_valid, F.col("doc")).alias("doc"),
            *patch_values(patch_schema),
        ),
        "patches",
    )
    report = LoadReport(
        *classified_df.agg(F.count_if(is_valid), F.count_if(~is_valid)).first()
    )
    if report.error_occurred:
        write_rejects(
            classified_df.filter(~is_valid).select("seq", "doc", "verdict", OVER_LIMIT),
            rejects,
        )
    _upsert(
        index,
        classified_df.filter(is_valid).drop("verdict", OVER_LIMIT, "doc"),
        _is_incremental(index, report, incremental),
    )
    return _log_report(index, report)


def load_batch_series(
    index: KeyedTable,
    batches: DataFrame,
    rejects: str,
    series: str = "batches",
    incremental: bool = True,
) -> dict[int, LoadReport]:
    """Upsert ``batches`` one at a time in ascending ``batch_no`` order, each exactly once.

    Upserts are not idempotent: replaying one would change the documents it inserted. The index
    therefore records each batch in the same commit that makes it visible, and a restart skips
    those recorded for ``series``. Raises :class:`BatchOutOfOrderError` before any write if a new
    batch is numbered below a committed one, or if a committed batch's contents differ. Each
    document's ``last_batch_no`` is the last batch containing its id. Returns the reports of the
    batches loaded by this run.
    """
    index.require()
    batch_no_col, batches = F.col("batch_no"), with_document_id(batches, "id")
    # Exclude seq from the checksum: if it was generated on read, it may differ between runs.
    checksum = F.sum(
        row_hash(field for field in batches.schema if field.name != "seq").cast(
            "decimal(19,0)"
        )
    )
    digests = dict(batches.groupBy(batch_no_col).agg(checksum.cast("string")).collect())
    if None in digests:
        raise InvalidArgument("every row of a series needs a batch_no")
    committed = index.steps_taken(series)
    skipped = [
        batch_no for batch_no in digests if committed and batch_no <= max(committed)
    ]
    if conflicts := sorted(
        no
        for no in skipped
        if no not in committed or committed[no] not in (None, digests[no])
    ):
        raise BatchOutOfOrderError(
            f"{series} has gone past batches {conflicts} without these rows; load them as a new series"
        )
    pending_df = materialize(
        batches.filter(~batch_no_col.isin(skipped)), "batches", partition_by="batch_no"
    )

    counts_df = pending_df.groupBy(batch_no_col).agg(
        F.count("id"), F.count_if(F.col("id").isNull())
    )
    reports = {
        batch_no: LoadReport(*counts)
        for batch_no, *counts in counts_df.orderBy(batch_no_col).collect()
    }
    if any(report.error_occurred for report in reports.values()):
        write_rejects(
            pending_df.filter(F.col("id").isNull()),
            rejects,
            F.concat(F.lit(f"{series}-"), batch_no_col.cast("string")),
        )
    for batch_no, report in reports.items():
        batch = pending_df.filter(batch_no_col == batch_no).withColumnRenamed(
            "batch_no", "last_batch_no"
        )
        _upsert(
            index, batch, incremental, LoadStep(series, batch_no, digests[batch_no])
        )
        _log_report(index, report)
    return reports


def build_reading_documents(
    readings: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Convert within-limit readings to documents, one per device, timestamp and session key.

    Readings that share an id are deduplicated, keeping the most recently received.
    """
    valid_df = filter_counters(readings, limit=limit).filter(
        all_not_null(READING_ID_PARTS)
    )
    latest_df = dedup_by_key(
        valid_df, READING_ID_PARTS, ["received_at"], keep_last=True
    )
    return with_document_id(latest_df, readable_id(READING_ID_PARTS))


def load_readings(
    index: KeyedTable, readings: DataFrame, rejects: str, limit: int = DEFAULT_LIMIT
) -> ReadingsReport:
    """Store the output of :func:`build_reading_documents`, rejecting within-limit readings with an incomplete key."""
    has_full_key = all_not_null(READING_ID_PARTS)
    read_count, removed_count, rejected_count = readings.agg(
        F.count("*"),
        F.count_if(~passes(limit)),
        F.count_if(passes(limit) & ~has_full_key),
    ).first()
    if rejected_count:
        write_rejects(
            filter_counters(readings, limit=limit).filter(~has_full_key), rejects
        )
    index.put(build_reading_documents(readings, limit))
    report = ReadingsReport(
        read_count, removed_count, rejected_count, index.read().count()
    )
    log.info("%s: %s", index.folder.location, report)
    return report


def quarantine_invalid_patches(
    patches: DataFrame, location: str, patch_schema: StructType = PATCH_FIELDS_SCHEMA
) -> DataFrame:
    """Write patches, with their raw text and verdict, to the ``place=valid`` and ``place=quarantine`` partitions.

    ``location`` must not already exist. Returns each patch's verdict, read back from the output.
    """
    destination = F.when(F.col("verdict") == VALID, "valid").otherwise("quarantine")
    classified_df = (
        classify_patches(patches, patch_schema)
        .drop("members")
        .withColumn("place", destination)
    )
    classified_df.write.parquet(location, partitionBy="place")
    stored_df = patches.sparkSession.read.schema(classified_df.schema).parquet(location)
    return stored_df.select("seq", "verdict", "id", "bad_fields", "unknown_fields")


def reject_missing_ids(
    batch: DataFrame, rejects: str, load_name: str | None = None
) -> LoadReport:
    """Reject rows with a null id using :func:`write_rejects`, and count the remaining rows as succeeded."""
    is_missing_id = column("id").isNull()
    report = LoadReport(
        *batch.agg(F.count_if(~is_missing_id), F.count_if(is_missing_id)).first()
    )
    if report.error_occurred:
        write_rejects(batch.filter(is_missing_id), rejects, load_name)
    return report


def _is_incremental(
    index: KeyedTable, report: LoadReport, override: bool | None
) -> bool:
    return (
        report.succeeded * _SMALL_BATCH_RATIO <= index.snapshot_rows()
        if override is None
        else override
    )


def _upsert(
    index: KeyedTable, batch: DataFrame, incremental: bool, step: LoadStep | None = None
) -> None:
    fields_column = SUPPLIED if SUPPLIED in batch.columns else None
    if incremental:
        index.put(
            upsert_documents(
                index.lookup(batch.select("id")), batch, fields=fields_column
            ),
            step,
        )
    else:
        index.publish(upsert_documents(index.read(), batch, fields=fields_column), step)


def _log_report(index: KeyedTable, report: LoadReport) -> LoadReport:
    level = logging.WARNING if report.error_occurred else logging.INFO
    log.log(
        level,
        "%s: %d actions succeeded, %d failed",
        index.folder.location,
        report.succeeded,
        report.failed,
    )
    return report
