"""Incremental exact deduplication of documents arriving as Parquet files, in pure Spark SQL.

Two texts are equal if they are identical once all ASCII whitespace is removed. One stream appends
each new row's id, length, SHA-256 digest and locator (file and row index) to a ledger. A second
stream keeps the id and locator of the first row of each digest in RocksDB state, with no TTL.
Whenever a row matches a known digest, both texts are fetched by locator and compared in full,
so a hash collision cannot cause a false duplicate. No text is kept in the state store.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymend.errors import ConcurrentWriteError
from daymend.functions.columns import column
from daymend.llm.stored import (
    materialize_as_parquet,
    escape_glob,
    locator,
    exclude_rows,
)
from daymend.llm.texts import text_or_empty
from daymend.operators.joins import null_safe_join
from daymend.operators.screening import matching_rows
from daymend.session import scoped_settings, get_shuffle_partitions
from daymend.sources.scratch import ScratchSpace, materialize
from daymend.sources.storage import Folder, write_new_table
from daymend.streaming.feeds import run_available_now, for_each_batch, read_feed

# The query stops once it has caught up, so its state stores need not stay loaded on the executors.
_UNLOAD_STATE_STORES_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
_MIN_ROWS_PER_STORE = 100_000
# Prune the scan by file path when the candidates span at most this many files; otherwise scan all files.
_MAX_NAMED_FILES = 10_000


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest function."""
    return F.sha2(text, 256)


class ExactDeduplicator:
    """Incrementally deduplicate the files in ``source``, a directory or a single file.

    Checkpoints, state and results are stored in ``state_folder``, which must be on storage shared by
    all executors. An interrupted run resumes from there, and no row is counted twice. Ingested files
    must not be moved or deleted, since later duplicates are verified against them.

    ``source`` may also be a DataFrame from :func:`materialize_as_parquet`. In that case only its rows
    are ingested, all at once, regardless of any other files present in or added to its directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | DataFrame,
        schema: StructType,
        state_folder: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._schema = schema
        self._state = Folder(spark, state_folder)
        self._id_col = id_col
        self._text_col = text_col
        self._digest = digest

    def ingest(self) -> None:
        """Process all files that have arrived since the last call."""
        spark, state = self._spark, self._state
        ledger_df = self._noted()
        if ledger_df.isStreaming:
            ledger_writer = ledger_df.writeStream.format("parquet").option(
                "path", state.path("ledger")
            )
            run_available_now(
                spark,
                ledger_writer.option(
                    "checkpointLocation", state.path("ledger-progress")
                ),
            )
        elif not state.exists("ledger"):
            write_new_table(ledger_df, state, "ledger")

        new_rows = read_feed(spark, state.path("ledger"), ledger_df.schema)
        first_seen = new_rows.groupBy("digest").agg(
            F.min(F.struct("seen_at", "doc_id", "locator")).alias("first")
        )
        # Each micro-batch contains the new rows plus the aggregation state of their digests.
        combined = new_rows.unionByName(first_seen, allowMissingColumns=True)
        with scoped_settings(spark, _UNLOAD_STATE_STORES_CONF):
            run_available_now(
                spark,
                for_each_batch(
                    combined, state.path("progress"), self._check_batch, "update"
                ),
            )

    def decisions(self) -> DataFrame:
        """Return one row per document ingested so far, including dropped duplicates.

        Among equal texts, the row with the most code points is kept. Ties are broken by smallest id
        (nulls last), then by file and row index. ``keep_id`` is that row's id and ``kept`` flags it.
        ``first_id`` is the id under which the digest was first seen, and never changes. The other
        columns are ``doc_id``, ``group_size``, ``digest`` and ``locator``.

        Null, empty and whitespace-only texts are all equal. Texts are compared in full. Rows are
        identified by locator, so exactly one of several identical rows is kept. Empty input gives an
        empty result, and columns other than the id and the text are never read.
        """
        ledger_schema = self._noted().schema
        schema = (
            StructType(ledger_schema.fields[:])
            .add("first_id", ledger_schema["doc_id"].dataType)
            .add("variant", "string")
        )
        batch_paths = [
            self._state.path(name)
            for name in self._state.names()
            if name.startswith("checked-")
        ]
        rows = self._spark.read.schema(schema).parquet(*batch_paths)
        sort_key = F.struct(
            -F.col("length"), F.col("doc_id").isNull(), "doc_id", "locator"
        )
        groups = rows.groupBy("digest", "variant").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        return null_safe_join(rows, groups, ["digest", "variant"]).select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("best.locator")).alias("kept"),
            "digest",
            "first_id",
            "locator",
        )

    def _noted(self) -> DataFrame:
        source = self._source
        text = text_or_empty(self._text_col)
        if isinstance(source, str):
            # A file stream requires a directory or a glob; this glob matches either a file or a directory.
            parent, _, name = escape_glob(source.rstrip("/")).rpartition("/")
            source = read_feed(
                self._spark,
                parent + "/{" + name.replace(",", r"\,") + "}",
                self._schema,
            )
        return source.select(
            column(self._id_col).alias("doc_id"),
            F.length(text).alias("length"),
            self._digest(remove_whitespace(text)).alias("digest"),
            locator(source).alias("locator"),
            F.current_timestamp().alias("seen_at"),
        )

    def _check_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows with their digest's first id, and a ``variant`` on hash collision."""
        with ScratchSpace(self._spark, "dedup") as scratch:
            batch_df.write.parquet(scratch.path("batch"))
            if self._state.exists(commit_dir := f"checked-{batch_id:012}"):
                return
            combined = self._spark.read.schema(batch_df.schema).parquet(
                scratch.path("batch")
            )
            first_seen = combined.filter(F.col("first").isNotNull()).select(
                "digest", "first"
            )
            rows = scratch.keep(
                null_safe_join(
                    combined.filter(F.col("first").isNull()).drop("first"),
                    first_seen,
                    ["digest"],
                )
            )
            is_candidate = F.col("locator") != F.col("first.locator")
            compared = self._compare(rows.filter(is_candidate), scratch)
            checked = rows.filter(~is_candidate).unionByName(
                compared, allowMissingColumns=True
            )
            tmp_dir = f"draft-{scratch.location.rpartition('-')[2]}"
            checked.withColumn("first_id", F.col("first.doc_id")).drop(
                "first"
            ).write.parquet(self._state.path(tmp_dir))
            self._state.move(tmp_dir, commit_dir)

    def _compare(self, candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Add ``variant``: null if a row's normalized text matches its digest's first row, otherwise that text."""
        locators = scratch.keep(
            candidates.select(
                F.explode(F.array("locator", "first.locator")).alias("locator")
            ).distinct()
        )
        source = self._source
        if isinstance(source, str):
            source = self._spark.read.schema(self._schema).parquet(
                escape_glob(source), recursiveFileLookup=True
            )
        files = [
            row.file
            for row in locators.select("locator.file")
            .distinct()
            .limit(_MAX_NAMED_FILES + 1)
            .collect()
        ]
        if len(files) <= _MAX_NAMED_FILES:
            source = source.filter(
                source.metadataColumn("_metadata")["file_path"].isin(files)
            )
        source_texts = source.select(
            locator(source).alias("locator"),
            text_or_empty(self._text_col).alias("text"),
        )
        fetched = matching_rows(source_texts, locators, ["locator"])
        texts = scratch.keep(
            fetched.withColumn("text", remove_whitespace(F.col("text")))
        )
        first_texts = texts.toDF("first_locator", "first_text")
        with_text = candidates.join(texts, "locator", "left").withColumn(
            "first_locator", F.col("first.locator")
        )
        is_missing = F.col("text").isNull() | F.col("first_text").isNull()
        variant = F.when(
            is_missing,
            F.raise_error("a file that was taken in is gone from the source"),
        ).when(F.col("text") != F.col("first_text"), F.col("text"))
        return null_safe_join(with_text, first_texts, ["first_locator"], "left").select(
            *candidates.columns, variant.alias("variant")
        )


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return :meth:`ExactDeduplicator.decisions` for a static DataFrame, keeping state in a scratch directory."""
    return _compute_dedup_decisions(materialize_as_parquet(docs), id_col, text_col)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with their original columns."""
    stored_df = materialize_as_parquet(docs)
    return exclude_rows(
        stored_df,
        _compute_dedup_decisions(stored_df, id_col, text_col).filter(~F.col("kept")),
    )


def _compute_dedup_decisions(
    stored_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    spark = stored_df.sparkSession
    n_rows = stored_df.count()
    # AQE cannot coalesce streaming state partitions, so cap the number of state stores for small inputs.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_STORE
    )
    with ScratchSpace(spark, "dedup-state") as scratch:
        job = ExactDeduplicator(
            spark, stored_df, stored_df.schema, scratch.location, id_col, text_col
        )
        with scoped_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    min(get_shuffle_partitions(spark), max_partitions)
                )
            },
        ):
            job.ingest()
        decisions = materialize(job.decisions(), "decisions")
    if (n_decisions := decisions.count()) != n_rows:
        raise ConcurrentWriteError(
            f"{n_rows} documents led to {n_decisions} decisions, so their files have changed"
        )
    return decisions
