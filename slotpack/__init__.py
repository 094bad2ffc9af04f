"""slotpack: compact time-series fact tables on Spark.

Raw events are rolled up to one row per entity and day, and each entity's
month is packed into one row of fixed-length 31-slot arrays indexed
backwards from the month's last day (slot 0 is the last day).  The packed
table keeps day-level detail with up to ~30x fewer rows; it can be totalled,
joined to dimensions, expanded back to dated rows and reconciled against its
source, all with built-in DataFrame operations.
"""

from slotpack.spec import CompactSpec, Measure, TAXI, TAXI_ZONE, TELEMETRY, WEB

__all__ = ["CompactSpec", "Measure", "TAXI", "TAXI_ZONE", "TELEMETRY", "WEB"]
