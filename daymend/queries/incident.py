"""Date constants for the exported readings, used by the predefined queries."""

from daymend.functions.days import days_between

# Date range of the export. A device timestamp outside this range indicates an incorrect clock.
FIRST_DAY, LAST_DAY = "20241101", "20250131"

# The days that were loaded more than once, and an epoch second within them known to have duplicates.
DUPLICATED_DAYS = days_between("20241107", "20241119")
PROBE_DAY, PROBE_SECOND = "20241108", 1731067806
