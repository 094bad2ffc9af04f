"""Descriptions of a compact fact: entity keys, event time and measures.

A spec is all the operators need to know about a dataset.  The taxi layout
is one preset; telemetry, web analytics and a two-column taxi key are
others, and any other entity/time/measure layout works the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SLOTS = 31  # every packed array has one slot per possible day of a month


@dataclass(frozen=True)
class Measure:
    """One daily measure.

    ``agg`` is ``count`` (rows, ``source`` unused), ``sum`` or
    ``count_distinct`` of ``source``.  ``daily`` names the column in the
    daily fact, ``array`` the packed array, ``expanded`` the column after
    expansion and ``grid`` the zero-filled grid column.
    """

    daily: str
    agg: str
    source: str | None
    dtype: str  # "bigint" or "double": the element type of the packed array
    array: str
    expanded: str
    grid: str | None = None

    @property
    def zero(self):
        return 0.0 if self.dtype == "double" else 0


@dataclass(frozen=True)
class CompactSpec:
    """Entity keys, event time and measures of one compact fact layout.

    ``utc_time`` says the time column is an instant whose UTC calendar
    date is wanted; otherwise it is a wall-clock timestamp used as stored.
    The first measure must be the row count: the activity flag and the
    active-day expansion depend on it.
    """

    keys: tuple[str, ...]
    time_col: str
    measures: tuple[Measure, ...]
    date_col: str = "trip_date"
    month_col: str = "activity_month"
    slot_col: str = "reverse_day_index"
    flags_array: str = "activity_flags_array"
    flag_grid: str = "activity_flag_val"
    utc_time: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        if not self.measures or self.measures[0].agg != "count":
            raise ValueError("the first measure of a spec must be the row count")

    @property
    def count(self) -> Measure:
        return self.measures[0]

    def measure(self, name: str) -> Measure:
        for m in self.measures:
            if name in (m.daily, m.array, m.expanded, m.grid):
                return m
        raise KeyError(name)

    def only(self, *names: str) -> "CompactSpec":
        """The same layout restricted to the row count and the named measures."""
        keep = [self.count] + [self.measure(n) for n in names if self.measure(n) is not self.count]
        return CompactSpec(self.keys, self.time_col, tuple(keep), self.date_col,
                           self.month_col, self.slot_col, self.flags_array,
                           self.flag_grid, self.utc_time)

    def with_keys(self, *keys: str) -> "CompactSpec":
        return CompactSpec(tuple(keys), self.time_col, self.measures, self.date_col,
                           self.month_col, self.slot_col, self.flags_array,
                           self.flag_grid, self.utc_time)


# Taxi trip columns as delivered: the trip count and eight summed measures,
# with their daily, packed-array, expanded and zero-filled grid names.
TAXI = CompactSpec(
    keys=("vendorID",),
    time_col="tpepPickupDateTime",
    measures=(
        Measure("trip_count", "count", None, "bigint",
                "daily_trip_counts_array", "trip_count", "daily_trip_count_val"),
        Measure("total_passengerCount", "sum", "passengerCount", "bigint",
                "daily_passenger_counts_array", "passenger_count", "daily_passenger_count_val"),
        Measure("total_tripDistance", "sum", "tripDistance", "double",
                "daily_trip_distances_array", "trip_distance", "daily_trip_distance_val"),
        Measure("total_fareAmount", "sum", "fareAmount", "double",
                "daily_fare_amounts_array", "fare_amount", "daily_fare_amount_val"),
        Measure("total_extra", "sum", "extra", "double",
                "daily_extra_amounts_array", "extra", "daily_extra_amount_val"),
        Measure("total_mtaTax", "sum", "mtaTax", "double",
                "daily_mta_taxes_array", "mta_tax", "daily_mta_tax_val"),
        Measure("total_tipAmount", "sum", "tipAmount", "double",
                "daily_tip_amounts_array", "tip_amount", "daily_tip_amount_val"),
        Measure("total_tollsAmount", "sum", "tollsAmount", "double",
                "daily_tolls_amounts_array", "tolls_amount", "daily_tolls_amount_val"),
        Measure("total_totalAmount", "sum", "totalAmount", "double",
                "daily_total_amounts_array", "total_amount", "daily_total_amount_val"),
    ),
)

# Taxi trips keyed by vendor and pickup zone, with trips, fares and totals.
TAXI_ZONE = TAXI.with_keys("vendorID", "puLocationId").only(
    "total_fareAmount", "total_totalAmount")

# Device telemetry: messages and summed readings per device and UTC day.
TELEMETRY = CompactSpec(
    keys=("device_id",),
    time_col="reading_ts",
    date_col="reading_date",
    utc_time=True,
    measures=(
        Measure("reading_count", "count", None, "bigint",
                "daily_reading_counts_array", "reading_count"),
        Measure("total_reading", "sum", "reading", "double",
                "daily_reading_sums_array", "total_reading"),
    ),
)

# Web analytics: hits and distinct sessions per site and UTC day.
WEB = CompactSpec(
    keys=("site",),
    time_col="hit_ts",
    date_col="hit_date",
    utc_time=True,
    measures=(
        Measure("hit_count", "count", None, "bigint",
                "daily_hit_counts_array", "hit_count"),
        Measure("session_count", "count_distinct", "session_id", "bigint",
                "daily_session_counts_array", "session_count"),
    ),
)
