"""Data sources and sinks: tables, folders, journals and search clusters."""
