"""Repair, deduplicate and publish daily partitions, and load keyed documents, with Spark.

This module exports the core API: DataFrame operators, table abstractions and jobs.
Audits, streams, estimates and models are available from their subpackages.
"""

from daymend.operators.actions import retry_failed_as_updates, to_bulk_actions
from daymend.operators.cleaning import (
    audit_counts,
    filter_counters,
    probe_rows,
    scan_partition,
    scan_partitions,
)
from daymend.operators.dedup import dedup_by_key, dedup_rows
from daymend.operators.documents import (
    insert_missing_documents,
    replace_documents,
    update_documents,
    upsert_documents,
    with_document_id,
)
from daymend.operators.hash_tree import locate_differences
from daymend.operators.outcomes import classify_outcomes, tally_outcomes
from daymend.operators.partitions import (
    backup_partitions,
    drop_partitions,
    overwrite_partitions,
    promote_partitions,
    recover_partitions,
    restore_partitions,
    write_partition_clones,
)
from daymend.operators.sending import DeliveryPolicy
from daymend.plans.bulk import write_bulk_actions
from daymend.plans.compaction import ProbeLayout, compact_partitions, sort_partitions
from daymend.plans.dedup import dedup_partitions
from daymend.plans.index_load import load_by_replacement, load_by_upsert, upsert_files
from daymend.plans.publish import dedup_and_swap, repair_and_swap
from daymend.plans.relocation import publish_partitions, roll_back_publication
from daymend.plans.repair import repair_partitions
from daymend.plans.swap import swap_partitions
from daymend.sources.batch_files import read_batch
from daymend.sources.keyed import KeyedTable
from daymend.sources.partitioned import CatalogTable, ParquetFolder
from daymend.sources.raw_folder import RawFolder

__version__ = "0.1.0"

__all__ = [
    "CatalogTable",
    "DeliveryPolicy",
    "KeyedTable",
    "ParquetFolder",
    "ProbeLayout",
    "RawFolder",
    "audit_counts",
    "backup_partitions",
    "classify_outcomes",
    "compact_partitions",
    "dedup_and_swap",
    "dedup_by_key",
    "dedup_partitions",
    "dedup_rows",
    "drop_partitions",
    "filter_counters",
    "insert_missing_documents",
    "load_by_replacement",
    "load_by_upsert",
    "locate_differences",
    "overwrite_partitions",
    "probe_rows",
    "promote_partitions",
    "publish_partitions",
    "read_batch",
    "recover_partitions",
    "repair_and_swap",
    "repair_partitions",
    "replace_documents",
    "restore_partitions",
    "retry_failed_as_updates",
    "roll_back_publication",
    "scan_partition",
    "scan_partitions",
    "sort_partitions",
    "swap_partitions",
    "tally_outcomes",
    "to_bulk_actions",
    "update_documents",
    "upsert_documents",
    "upsert_files",
    "with_document_id",
    "write_bulk_actions",
    "write_partition_clones",
]
