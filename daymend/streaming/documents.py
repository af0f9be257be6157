"""Streaming updates to stored documents from rows that may arrive out of order.

Each document is versioned by the ``seq`` of its content, and only a greater ``seq`` overwrites
it. Stale updates, duplicate deliveries and replayed micro-batches therefore have no effect.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from daymend.functions.columns import all_not_null, any_of, column
from daymend.functions.counters import DEFAULT_LIMIT, passes
from daymend.functions.json_values import (
    has_type,
    restore_long_numbers,
    cast_variant_strict,
)
from daymend.operators.documents import get_latest_documents
from daymend.operators.joins import null_safe_join
from daymend.operators.patches import parse_patches
from daymend.schemas import COUNTERS, SESSION_KEY
from daymend.session import cached
from daymend.sources.keyed import KeyedTable
from daymend.sources.rejects import write_rejects
from daymend.streaming.feeds import for_each_batch, upsert_stream

VERSION_COLUMN = "version_seq"


def session_documents(
    readings: DataFrame, table: KeyedTable, checkpoint: str, limit: int = DEFAULT_LIMIT
) -> DataStreamWriter:
    """Upsert one document per session with its time range, latest valid counters and ``stopped`` flag."""
    sessions_df = (
        readings.filter(passes(limit) & all_not_null([*SESSION_KEY, "timestamp_s"]))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("timestamp_s").alias("first_timestamp_s"),
            F.max(
                F.struct(F.col("timestamp_s").alias("last_timestamp_s"), *COUNTERS)
            ).alias("last"),
            F.bool_or(F.col("status_type").eqNullSafe("Stop")).alias("stopped"),
        )
    )
    return upsert_stream(
        sessions_df.select(*SESSION_KEY, "first_timestamp_s", "last.*", "stopped"),
        table,
        checkpoint,
    )


def replace_stream(
    documents: DataFrame, index: KeyedTable, rejects_path: str, checkpoint: str
) -> DataStreamWriter:
    """Upsert whole documents, unless the indexed document has an equal or greater :data:`VERSION_COLUMN`."""
    index.require()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_rejects(
            batch_df.filter(F.col("id").isNull()),
            rejects_path,
            _make_load_name(checkpoint, batch_id),
        )
        existing_df = index.lookup(batch_df.select("id"), [VERSION_COLUMN])
        versions_df = existing_df.select(
            "id", _version(existing_df, VERSION_COLUMN).alias("_stored_seq")
        )
        latest_df = get_latest_documents(batch_df).join(versions_df, "id", "left")
        updates_df = latest_df.filter(_is_newer(F.col("seq"), F.col("_stored_seq")))
        index.put(
            updates_df.withColumn(VERSION_COLUMN, F.col("seq")).drop(
                "seq", "_stored_seq"
            )
        )

    return for_each_batch(documents, checkpoint, merge_batch)


def patch_stream(
    patches: DataFrame,
    index: KeyedTable,
    fields: StructType,
    rejects_path: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Apply partial JSON updates to existing documents field by field, without inserting new ones.

    Each of ``fields`` is versioned separately in a ``NAME_seq`` column, so a late patch updates
    only the fields that newer patches have not set. A member of the wrong type is ignored without
    affecting the others. Patches with an invalid or unknown ID go to ``rejects_path`` with a reason.
    """
    index.require()

    def build_field_write(name: str) -> Column:
        value = F.col("members")[name]
        data_type = fields[name].dataType
        is_valid = value.isNotNull() & has_type(value, data_type)
        typed_value = cast_variant_strict(
            value, data_type, restore_long_numbers(F.col("doc"), F.col("members"))[name]
        )
        return F.when(is_valid, F.struct("seq", typed_value.alias("value"))).alias(name)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = F.struct(*map(build_field_write, fields.names)).alias("_writes")
        reason = (
            F.when(F.col("id").isNull(), "no_usable_id")
            .otherwise("unknown_id")
            .alias("reason")
        )
        with (
            cached(
                parse_patches(batch_df).select("seq", "doc", "id", writes)
            ) as parsed_df,
            cached(index.lookup(parsed_df.select("id"))) as existing_df,
        ):
            rejected_df = null_safe_join(
                parsed_df, existing_df.select("id"), ["id"], "left_anti"
            ).select("seq", "doc", reason)
            write_rejects(
                rejected_df, rejects_path, _make_load_name(checkpoint, batch_id)
            )
            index.put(_apply_newer_writes(existing_df, parsed_df, fields.names))

    return for_each_batch(patches, checkpoint, merge_batch)


def last_patch_seq(documents: DataFrame, fields: StructType) -> Column:
    """Return the highest ``seq`` that :func:`patch_stream` has applied to any of the fields."""
    return F.array_max(
        F.array(*(_version(documents, f"{name}_seq") for name in fields.names))
    )


def _apply_newer_writes(
    existing_df: DataFrame, parsed_df: DataFrame, field_names: list[str]
) -> DataFrame:
    writes = F.col("_writes")
    latest_writes = (
        F.max_by(writes[name], writes[name]["seq"]).alias(name) for name in field_names
    )
    latest_df = parsed_df.groupBy("id").agg(F.struct(*latest_writes).alias("_writes"))
    is_newer, updates = {}, {}
    for name in field_names:
        version = _version(existing_df, f"{name}_seq")
        is_newer[name] = _is_newer(writes[name]["seq"], version)
        updates[name] = F.when(is_newer[name], writes[name]["value"]).otherwise(
            column(name)
        )
        updates[f"{name}_seq"] = F.greatest(writes[name]["seq"], version)
    return (
        existing_df.join(latest_df, "id")
        .filter(any_of(is_newer.values()))
        .withColumns(updates)
        .drop("_writes")
    )


def _version(documents: DataFrame, name: str) -> Column:
    """Return the named version column, or null if no stream has added it to the index yet."""
    return column(name) if name in documents.columns else F.lit(None).cast("long")


def _is_newer(incoming_seq: Column, stored_seq: Column) -> Column:
    return incoming_seq.isNotNull() & (
        stored_seq.isNull() | (incoming_seq > stored_seq)
    )


def _make_load_name(checkpoint: str, batch_id: int) -> str:
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"
