"""Data-quality checks on raw events: repeats, totals, placement, lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpack.functions.calendar import event_date, month_start
from slotpack.operators.joins import join_nullsafe
from slotpack.sources.files import RAW_TRIP_SCHEMA, check_schema


def repeated_rows(raw: DataFrame, columns: list[str], keys: list[str], month_of: str) -> DataFrame:
    """Per entity-month: total rows, distinct rows and the repeats among them.

    Rows are equal when all ``columns`` are (NULL equals NULL).  All rows are
    counted by a hash of their columns; whole rows are compared only where a
    hash occurs more than once.
    """
    groups = [*keys, "activity_month"]
    rows = raw.select(*columns, month_start(F.to_date(month_of)).alias("activity_month"),
                      F.xxhash64(*columns).alias("_hash"))
    hashes = rows.groupBy(*groups, "_hash").agg(F.count(F.lit(1)).alias("_rows"))
    totals = hashes.groupBy(*groups).agg(F.sum("_rows").alias("total_rows"))
    repeats = (rows.join(hashes.where("_rows > 1").select("_hash"), "_hash", "left_semi")
               .groupBy(*columns, "activity_month").agg((F.count(F.lit(1)) - 1).alias("_repeats"))
               .groupBy(*groups).agg(F.sum("_repeats").alias("repeated_rows")).where("repeated_rows > 0"))
    return join_nullsafe(totals, repeats, groups).select(
        *groups, "total_rows", (F.col("total_rows") - F.col("repeated_rows")).alias("distinct_rows"), "repeated_rows")


def message_copies(df: DataFrame) -> DataFrame:
    """One row per distinct message (all columns equal) with its delivery count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


# Fare components that make up a trip's stated total.
FARE_COMPONENTS = ["fareAmount", "extra", "mtaTax", "improvementSurcharge", "tipAmount", "tollsAmount"]


def total_mismatch(raw: DataFrame, tol: float = 0.005) -> DataFrame:
    """Trips whose stated total differs from the sum of its components.

    NULL components read as 0; both the component sum and the difference are
    rounded to two decimals.
    """
    parts = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_COMPONENTS])
    comp = F.round(parts, 2)
    return (raw.where(F.col("totalAmount").isNotNull())
               .withColumn("component_sum", comp)
               .withColumn("difference", F.round(F.col("totalAmount") - F.col("component_sum"), 2))
               .where(F.abs(F.col("difference")) > tol))


def split_by_period(raw: DataFrame, time_col: str, start: str, end: str):
    """Split rows into (passed, quarantined) for a load period [start, end).

    The files must match the raw trip schema, else the load fails as a
    whole.  Quarantined rows keep their columns and carry a ``reason``:
    ``null_pickup_time`` or ``pickup_outside_period``.
    """
    checked = check_schema(raw, RAW_TRIP_SCHEMA, "trip load")
    t = F.col(time_col)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    reason = (F.when(t.isNull(), "null_pickup_time")
               .when((t < lo) | (t >= hi), "pickup_outside_period"))
    tagged = checked.withColumn("reason", reason)
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return passed, quarantined


def late_messages(readings: DataFrame, event_col: str = "reading_ts",
                  arrival_col: str = "received_ts", key: str = "device_id",
                  late_after_seconds: int = 3600, date_col: str = "reading_date") -> DataFrame:
    """Per entity and UTC event day: late messages and their largest delay.

    delay = arrival - event in whole seconds (truncated toward zero,
    negative when the sender's clock runs ahead).
    """
    delay = ((F.unix_micros(arrival_col) - F.unix_micros(event_col)) / F.lit(1_000_000)).cast("bigint")
    late = (readings.where(F.col(event_col).isNotNull())
                    .withColumn("_delay", delay)
                    .where(F.col("_delay") > late_after_seconds))
    return (late.groupBy(key, event_date(event_col, utc=True).alias(date_col))
                .agg(F.count(F.lit(1)).alias("late_count"),
                     F.max("_delay").alias("max_delay_seconds")))
