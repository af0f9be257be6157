"""Clean and publish partitions in one call. The swap starts only if cleaning succeeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daymend.functions.counters import DEFAULT_LIMIT
from daymend.functions.days import validate_days
from daymend.operators.partitions import Days, promote_partitions, require_no_backup
from daymend.plans.dedup import dedup_partitions
from daymend.plans.repair import repair_partitions
from daymend.plans.swap import swap_partitions
from daymend.schemas import COUNTERS
from daymend.sources.partitioned import PartitionedTable, require_disjoint_locations


def repair_and_swap(
    live: PartitionedTable,
    staged: PartitionedTable,
    backup: PartitionedTable,
    days: Days,
    counters: Sequence[str] = COUNTERS,
    limit: int | str = DEFAULT_LIMIT,
) -> DataFrame:
    """Repair the given partitions into staging and publish them. Return the swap report.

    A partition with no within-limit rows is not swapped and keeps its existing rows.
    """
    days = _validate_swap_days(live, staged, backup, days)
    repair_partitions(live, staged, days, counters, limit)
    return swap_partitions(live, staged, backup, days)


def dedup_and_swap(
    live: PartitionedTable,
    clones: PartitionedTable,
    backup: PartitionedTable,
    days: Days,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate the given partitions into ``clones`` and publish them. Return the swap report.

    Partitions missing from the live table are not cloned.
    """
    days = _validate_swap_days(live, clones, backup, days)
    dedup_partitions(live, clones, set(days).intersection(live.days()), keys)
    return swap_partitions(live, clones, backup, days)


def publish_new_days(
    live: PartitionedTable, staged: PartitionedTable, days: Days
) -> list[str]:
    """Copy the given staged partitions for which the live table has no rows, and return their days.

    A swap skips these partitions because there is nothing to back up. Live rows are never overwritten.
    """
    days = validate_days(days)
    live.refresh()
    live_counts = live.row_counts(days)
    return promote_partitions(
        staged, live, [day for day in days if day not in live_counts]
    )


def _validate_swap_days(
    live: PartitionedTable,
    staged: PartitionedTable,
    backup: PartitionedTable,
    days: Days,
) -> list[str]:
    """Check the swap's preconditions up front to fail fast, since cleaning can take hours."""
    days = validate_days(days)
    require_disjoint_locations(live, staged, backup)
    require_no_backup(backup, days)
    # The swap sees every live partition in storage, so cleaning must not miss unregistered ones.
    live.refresh()
    return days
