"""Build bulk API actions for a search index.

An action is a row with ``seq``, ``op``, ``index_name``, ``doc_type``, ``id`` and ``document``
(single-line JSON). ``index`` writes the full document; ``update`` merges it into an existing
document and fails if there is none. A versioned action also has a ``version``, and the index
rejects it if the stored version is higher.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.errors import InvalidArgument
from daymend.functions.columns import column, quoted
from daymend.functions.fields import Path
from daymend.schemas import SUPPLIED

INDEX = "index"
UPDATE = "update"
DEFAULT_INDEX = "invoices"

VERSION = "version"
# external_gte also accepts an equal version, so an action resent by a retried task still succeeds.
_VERSION_TYPE = "external_gte"

# Keep null fields: in an update, null clears a field while omitting it leaves it unchanged. Timestamps are UTC.
DOCUMENT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def action_columns(op: str, index: str, doc_type: str | None = None) -> list[Column]:
    """Return the literal ``op``, ``index_name`` and ``doc_type`` columns shared by all actions in a load."""
    if op not in (INDEX, UPDATE):
        raise InvalidArgument(f"an action is {INDEX!r} or {UPDATE!r}, not {op!r}")
    return [
        F.lit(op).alias("op"),
        F.lit(index).alias("index_name"),
        F.lit(doc_type).cast("string").alias("doc_type"),
    ]


def to_bulk_actions(
    batch: DataFrame,
    op: str = INDEX,
    index: str = DEFAULT_INDEX,
    doc_type: str | None = None,
    key: str = "id",
    seq: str = "seq",
    versioned: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one action per row with a non-null key. The document is the row as JSON, excluding ``seq``.

    ``versioned`` uses ``seq`` as the action's version and is supported only for ``index`` actions.
    The ``carry`` columns are passed through to the output and excluded from the document. If the
    batch has a :data:`SUPPLIED` column, each document contains only the fields listed there.
    """
    if versioned and op != INDEX:
        raise InvalidArgument("only index actions can carry a version")
    doc_schema = StructType(
        [field for field in batch.schema if field.name not in (seq, SUPPLIED, *carry)]
    )
    full_document = F.to_json(
        F.struct(*map(column, doc_schema.names)), DOCUMENT_JSON_OPTIONS
    )
    return batch.filter(column(key).isNotNull()).select(
        column(seq).alias("seq"),
        *action_columns(op, index, doc_type),
        column(key).cast("string").alias("id"),
        (
            _supplied_fields_to_json(doc_schema)
            if SUPPLIED in batch.columns
            else full_document
        ).alias("document"),
        *([column(seq).cast("long").alias(VERSION)] if versioned else []),
        *map(column, carry),
    )


def patch_action_columns(
    index: str = DEFAULT_INDEX, doc_type: str | None = None
) -> list[Column]:
    """Return the update action columns for a parsed patch with a valid id, using its raw JSON as the document.

    No field is added, dropped or cast. ``member_count`` is the number of fields the update sets,
    and ``null_members`` is the number it sets to null.
    """
    null_values = F.filter(
        F.map_values("members"), lambda value: F.is_variant_null(value)
    )
    return [
        F.col("seq"),
        *action_columns(UPDATE, index, doc_type),
        F.col("id"),
        # In valid JSON an unescaped line break can only be whitespace, so replacing it is safe.
        F.translate("doc", "\r\n", "  ").alias("document"),
        F.size("members").alias("member_count"),
        F.size(null_values).alias("null_members"),
    ]


def action_header(versioned: bool = False) -> Column:
    """Build an action's metadata line for a bulk request: operation, target document and optional version."""
    version_fields = (
        [F.col(VERSION), F.lit(_VERSION_TYPE).alias("version_type")]
        if versioned
        else []
    )
    metadata = F.struct(
        F.col("index_name").alias("_index"),
        F.col("doc_type").alias("_type"),
        F.col("id").alias("_id"),
        *version_fields,
    )
    return F.to_json(F.create_map("op", metadata), {"ignoreNullFields": "true"})


def action_body() -> Column:
    """Build an action's source line for a bulk request. Upserts are disabled for updates."""
    update_body = F.concat(
        F.lit('{"doc":'), F.col("document"), F.lit(',"doc_as_upsert":false}')
    )
    return F.when(F.col("op") == UPDATE, update_body).otherwise(F.col("document"))


def retry_failed_as_updates(actions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the failed actions, converted to updates with the same document.

    ``outcomes`` has one row per ``seq`` that got a response. Its HTTP status and error type are
    included in the result.
    """
    failures = outcomes.filter(~F.col("ok")).select("seq", "http_status", "error_type")
    return actions.join(failures, "seq").withColumn("op", F.lit(UPDATE))


def _supplied_fields_to_json(schema: StructType, parent_path: Path = ()) -> Column:
    """Serialise a row's supplied fields as a JSON object, recursing into nested structs."""
    entries = []
    for field in schema:
        path = (*parent_path, field.name)
        field_json = F.to_json(
            F.struct(F.expr(".".join(map(quoted, path))).alias(field.name)),
            DOCUMENT_JSON_OPTIONS,
        )
        entry = F.when(
            F.array_contains(SUPPLIED, ".".join(path)), _strip_braces(field_json)
        )
        if isinstance(field.dataType, StructType):
            has_supplied_child = F.exists(
                SUPPLIED, lambda name: name.startswith(".".join(path) + ".")
            )
            key_prefix = F.lit(f"{json.dumps(field.name)}:")
            entry = entry.when(
                has_supplied_child,
                F.concat(key_prefix, _supplied_fields_to_json(field.dataType, path)),
            )
        entries.append(entry)
    return F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))


def _strip_braces(text: Column) -> Column:
    return F.substring(text, 2, F.length(text) - 2)
