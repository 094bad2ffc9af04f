"""Device telemetry jobs: the trip compaction rules with a device key and UTC days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.functions.calendar import event_date, month_start
from slotpack.operators import quality, reconcile, series
from slotpack.operators.daily import daily_fact
from slotpack.operators.expand import expand
from slotpack.operators.pack import pack
from slotpack.plans import stored
from slotpack.sources.files import read_parquet, read_readings, table_path
from slotpack.spec import TELEMETRY


DAILY = "fact_device_daily_activity"
PACKED = "fact_device_activity"
#: Buckets of the device id, so that a device's month is read from one small part of the month.
DEVICE_BUCKETS = 4


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The device_readings table of a data folder, schema-checked."""
    return read_readings(spark, table_path(root, "device_readings"))


def telemetry_redelivery_dedup(spark, root):
    """One row per distinct message with the number of times it was delivered."""
    return quality.message_copies(readings(spark, root))


def telemetry_daily_fact(spark, root):
    """Messages and summed readings per device and UTC reading day."""
    return daily_fact(readings(spark, root), TELEMETRY)


def telemetry_compact(spark, root):
    """Each device-month packed into 31-slot arrays of daily counts and sums."""
    return pack(readings(spark, root), TELEMETRY)


def telemetry_registry_join(spark, root):
    """Devices, messages and readings per registry region and UTC day.

    Unregistered devices and devices without a region fall in region NULL.
    """
    daily = daily_fact(readings(spark, root), TELEMETRY).where(F.col("reading_date").isNotNull())
    registry = read_parquet(spark, table_path(root, "device_registry")).select("device_id", "region")
    return (daily.join(registry, "device_id", "left")
                 .groupBy("region", "reading_date")
                 .agg(F.count_distinct("device_id").alias("devices"),
                      F.sum("reading_count").cast("bigint").alias("reading_count"),
                      F.sum("total_reading").alias("total_reading")))


def telemetry_silent_days(spark, root):
    """Days without messages between a device's first and last reporting day of a month."""
    return series.silent_days(telemetry_compact(spark, root), TELEMETRY)


def telemetry_late_readings(spark, root):
    """Messages arriving more than an hour after their reading, per device and day."""
    return quality.late_messages(readings(spark, root))


def telemetry_anomalies(spark, root, z: float = 2.0):
    """Device days whose message count is more than z deviations from the month mean."""
    cal = expand(telemetry_compact(spark, root), TELEMETRY, "calendar")
    return series.month_anomalies(cal, TELEMETRY, "reading_count", z)


def telemetry_reconcile_compact_daily(spark, root):
    """Device-dates where the packed telemetry, expanded to active days, disagrees with its daily fact.

    The same check as for trips, with the device spec: a correct build
    reports only the messages without a reading time, as 'missing'.
    """
    daily = daily_fact(readings(spark, root), TELEMETRY)
    packed = pack(readings(spark, root), TELEMETRY)
    return reconcile.reconcile_daily(expand(packed, TELEMETRY, "active"), daily, TELEMETRY)


def telemetry_compaction_ratio_by_month(spark, root):
    """Messages, device-days and device-months per month: the row reduction for telemetry."""
    return series.compaction_ratio(readings(spark, root), TELEMETRY)


def merge_deliveries(messages: DataFrame, daily: str, packed: str, key_buckets: int | None = DEVICE_BUCKETS,
                     spec=TELEMETRY, received: str = "received_ts") -> None:
    """Merge messages into a stored daily and packed table, one delivery for each UTC month of arrival.

    Deliveries come in time order and may hold earlier readings.  Each is known by
    its month, so one that was merged already changes nothing.
    """
    arrived = month_start(event_date(received, utc=True))
    months = [r[0] for r in messages.select(arrived.alias("m")).distinct().orderBy("m").collect()]
    for month in months:
        stored.deliver(messages.where(arrived == F.lit(month)), spec, daily, packed, f"arrived-{month:%Y-%m}",
                       key_buckets)


def telemetry_merge_deliveries(spark, root):
    """The packed device table after all monthly deliveries were merged into it and its daily table."""
    messages = readings(spark, root)
    stored.publish_daily(messages.limit(0), TELEMETRY, DAILY, DEVICE_BUCKETS)
    stored.publish_packed(messages.limit(0), TELEMETRY, PACKED, DEVICE_BUCKETS)
    merge_deliveries(messages, DAILY, PACKED)
    return stored.read_packed(spark, TELEMETRY, PACKED)


def relayout_packed_devices(spark, root):
    """The packed device table after its deliveries' many small files were rewritten as few large ones."""
    telemetry_merge_deliveries(spark, root)
    return stored.relayout(spark, TELEMETRY, PACKED)


def device_month(spark: SparkSession, device: int, month: str, registry: DataFrame, name: str = PACKED) -> DataFrame:
    """A device's month day by day from the stored packed table, with its model and region if registered."""
    days = stored.lookup_days(spark, TELEMETRY, (device,), month, name).drop("activity_month")
    return days.join(registry.select("device_id", "model", "region"), "device_id", "left")


def lookup_device_month(spark, root):
    """The gateway's February 2024, day by day."""
    stored.publish_packed(readings(spark, root), TELEMETRY, PACKED, DEVICE_BUCKETS)
    return device_month(spark, 900000000001, "2024-02-01", read_parquet(spark, table_path(root, "device_registry")))
