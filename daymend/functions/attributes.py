"""Parsing of vendor attributes stored as semicolon-delimited ``name=value`` pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_entry(entry: Column) -> Column:
    parts = F.split(entry, "=", 2)
    return F.struct(parts[0].alias("name"), F.get(parts, 1).alias("value"))


def parse_attributes(text: Column) -> Column:
    """Parse attributes into an array of ``(name, value)`` structs sorted by name.

    Null input returns null. Empty entries are dropped, an entry without ``=`` gets a null value,
    and duplicate names keep the last value. Whitespace is not trimmed.
    """

    def add_sort_key(entry: Column, position: Column) -> Column:
        return F.struct(
            F.substring_index(entry, "=", 1).alias("name"),
            position.alias("position"),
            entry.alias("piece"),
        )

    def keep_last_per_name(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["name"].eqNullSafe(F.get(entries, i + 1)["name"]),
        )

    sorted_entries = F.sort_array(
        F.transform(F.array_remove(F.split(text, ";"), ""), add_sort_key)
    )
    # Bind the sorted array to a lambda variable so it is evaluated once instead of per element.
    deduped_entries = F.transform(F.array(sorted_entries), keep_last_per_name)[0]
    return F.transform(deduped_entries, lambda entry: _parse_entry(entry["piece"]))
