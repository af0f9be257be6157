"""Load a batch of documents into a keyed table: replace, update, insert and upsert.

``target`` has one row per key. ``batch`` may contain duplicate keys; its unique ``seq`` column gives
the load order, and every other column is a document field. Rows with a null key are ignored.
The batch is first aggregated to one row per key, so even a hot key that makes up a third of it
is partially aggregated in each task and the subsequent join is one-to-one. A batch may add new
fields, but is rejected if it would change the type of an existing one.

Pass ``screen`` when the batch touches a small fraction of a large target. A Bloom filter on the batch's
keys then splits the target as it is read, and only the documents that may match are shuffled.
The result is the same, at the cost of two more passes over the batch's keys and a second scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import column
from daymend.functions.fields import union_with_schema_evolution
from daymend.operators.field_writes import FieldWrites
from daymend.operators.screening import may_match


def with_document_id(
    df: DataFrame, id_expr: Column | str, key: str = "id"
) -> DataFrame:
    """Add the document id, cast to string, as the first column."""
    id_col = column(id_expr) if isinstance(id_expr, str) else id_expr
    return df.select(
        id_col.cast("string").alias(key), *(column(c) for c in df.columns if c != key)
    )


def get_latest_documents(
    batch: DataFrame, key: str = "id", seq: str = "seq"
) -> DataFrame:
    """Return the latest row for each key, including its ``seq`` column."""
    return _reduce_by_key(
        batch, key, F.max_by(_non_key_struct(batch, key), column(seq))
    )


def replace_documents(
    target: DataFrame, batch: DataFrame, key: str = "id", seq: str = "seq"
) -> DataFrame:
    """Replace each document with the latest batch row for its key, inserting it if the key is new.

    Replaced documents lose any fields missing from the batch; new fields are added to the schema.
    """
    latest_df = get_latest_documents(batch, key, seq).drop(seq)
    unchanged_df = target.join(latest_df, key, "left_anti").select(
        *map(column, target.columns)
    )
    return union_with_schema_evolution(unchanged_df, latest_df)


def insert_missing_documents(
    target: DataFrame, batch: DataFrame, key: str = "id", seq: str = "seq"
) -> DataFrame:
    """Return the first row for each key missing from the target, with the key's row count as ``batch_rows``."""
    first_row = F.min_by(_non_key_struct(batch, key), column(seq))
    candidates_df = _reduce_by_key(
        batch, key, first_row, F.count("*").alias("batch_rows")
    )
    return candidates_df.join(target.select(column(key)), key, "left_anti")


def update_documents(
    target: DataFrame,
    batch: DataFrame,
    key: str = "id",
    seq: str = "seq",
    fields: str | None = None,
    count_as: str | None = None,
    screen: bool = False,
) -> DataFrame:
    """Apply the batch rows to existing documents in ``seq`` order, without inserting new ones.

    A supplied null overwrites; a field that is not supplied keeps its value. Structs are merged
    field by field, maps entry by entry, and arrays are replaced entirely. Every column counts as supplied
    unless ``fields`` names an array column that lists the paths each row supplies: ``billing`` for an
    entire field, ``billing.city`` for one nested field, ``billing.`` for an empty object.
    ``count_as`` names an extra column with the number of rows applied to each document.
    """
    return _merge_documents(
        target, batch, key, seq, fields, count_as, screen, create=False
    )


def upsert_documents(
    target: DataFrame,
    batch: DataFrame,
    key: str = "id",
    seq: str = "seq",
    fields: str | None = None,
    screen: bool = False,
) -> DataFrame:
    """Update existing documents as in :func:`update_documents`, and insert each new key from its first row.

    This is equivalent to sending the batch as updates and then inserting the missing documents. Later
    rows for a new key are ignored, so loading a batch is not idempotent.
    """
    return _merge_documents(target, batch, key, seq, fields, None, screen, create=True)


def _non_key_struct(batch: DataFrame, key: str) -> Column:
    return F.struct(*(column(name) for name in batch.columns if name != key))


def _drop_null_keys(batch: DataFrame, key: str) -> DataFrame:
    return batch.filter(column(key).isNotNull())


def _reduce_by_key(
    batch: DataFrame, key: str, row_agg: Column, *extra_aggs: Column
) -> DataFrame:
    grouped_df = (
        _drop_null_keys(batch, key)
        .groupBy(column(key))
        .agg(row_agg.alias("_row"), *extra_aggs)
    )
    return grouped_df.select(column(key), "_row.*", *grouped_df.columns[2:])


def _merge_documents(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    seq: str,
    fields: str | None,
    count_as: str | None,
    screen: bool,
    create: bool,
) -> DataFrame:
    documents_df = batch.drop(seq, *([fields] if fields else []))
    # Union with an empty batch to add any new top-level or nested fields to the target schema.
    target = union_with_schema_evolution(target, documents_df.limit(0))
    if screen:
        is_candidate = may_match(target, batch, [key])
        unchanged_df = target.filter(~is_candidate).select(
            "*", *([F.lit(0).alias(count_as)] if count_as else [])
        )
        return _merge_documents(
            target.filter(is_candidate),
            batch,
            key,
            seq,
            fields,
            count_as,
            False,
            create,
        ).unionByName(unchanged_df)
    field_writes = FieldWrites(target.schema, documents_df.drop(key).schema, fields)

    reduced_df = field_writes.reduced(_drop_null_keys(batch, key), key, column(seq))
    writes_to_apply = (
        F.when(F.col("_stored"), F.col("_last")).otherwise(F.col("_first"))
        if create
        else F.col("_last")
    )
    count_cols = [F.coalesce("_rows", F.lit(0)).alias(count_as)] if count_as else []
    return (
        target.withColumn("_stored", F.lit(True))
        .join(reduced_df, key, "full" if create else "left")
        .withColumn("_written", writes_to_apply)
        .select(*field_writes.applied("_written"), *count_cols)
    )
