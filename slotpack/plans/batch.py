"""Jobs that store tables: ingest, daily and packed facts, merges and lookups.

Tables go to the session's warehouse folder and are registered by name:
``raw_trips`` (partitioned by pickup year), ``fact_vendor_daily_activity``
and ``fact_vendor_activity`` (both partitioned by ``activity_month``, so
month lookups prune and late deliveries rewrite only the months they
touch).  Every overwrite publishes a complete new version before the name
moves to it; appends and merges are idempotent per delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotpack.functions.calendar import event_date
from slotpack.operators import quality, reconcile
from slotpack.operators.daily import daily_fact
from slotpack.operators.expand import expand
from slotpack.operators.pack import compact_columns, pack, pack_daily
from slotpack.plans import stored
from slotpack.sources import catalog
from slotpack.sources.files import (DEVICE_READING_SCHEMA, DEVICE_SCHEMA, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA,
                                    SITE_HIT_SCHEMA, read_declared, read_trips, table_path)
from slotpack.spec import TAXI

RAW = "raw_trips"
DAILY = "fact_vendor_daily_activity"
COMPACT = "fact_vendor_activity"
QUARANTINE = "quarantined_trips"

DAILY_COLUMNS = stored.daily_columns(TAXI)


class ReconciliationFailed(RuntimeError):
    """The packed fact disagrees with the daily fact; nothing was published."""


def with_year(df: DataFrame, time_col: str = TAXI.time_col) -> DataFrame:
    """Add the calendar year of a time column, NULL when the time is.

    The year of an instant is that of its UTC date; dates and timestamps without
    a zone give the year as written.
    """
    instant = df.schema[time_col].dataType.typeName() == "timestamp"
    return df.withColumn("year", F.year(event_date(time_col, utc=instant)))


# -- building the three tables --------------------------------------------------------

def ingest_layout(spark: SparkSession, source: str, name: str, schema: StructType, time_col: str) -> DataFrame:
    """Store Parquet files of a declared layout as a table partitioned by the year of ``time_col``.

    Every file is checked against ``schema`` first; one that lacks a column or holds
    it with another type fails the load and is named, and the earlier table stays.
    All rows and columns are stored as delivered, together with ``year``.
    """
    rows = with_year(read_declared(spark, source, schema), time_col)
    catalog.publish(rows, name, partition_by=["year"])
    return spark.table(name).select(*rows.columns)


def ingest(spark: SparkSession, source: str, name: str = RAW) -> DataFrame:
    """Store every row and column of the trip files, partitioned by pickup year."""
    ingest_layout(spark, source, name, RAW_TRIP_SCHEMA, TAXI.time_col)
    return read_raw(spark, name)


def ingest_any_layout_by_year(spark, root):
    """Rows per year of four differently laid out inputs, each stored as a table of its own."""
    layouts = {"device_readings": (DEVICE_READING_SCHEMA, "reading_ts"), "site_hits": (SITE_HIT_SCHEMA, "hit_ts"),
               "device_registry": (DEVICE_SCHEMA, "installed_on"), "late_trips": (RAW_TRIP_SCHEMA, TAXI.time_col)}
    counts = [ingest_layout(spark, table_path(root, source), f"stored_{source}", schema, time_col)
              .groupBy(F.lit(source).alias("table_name"), "year").agg(F.count(F.lit(1)).alias("row_count"))
              for source, (schema, time_col) in layouts.items()]
    return reduce(DataFrame.union, counts)


def read_raw(spark: SparkSession, name: str = RAW) -> DataFrame:
    """The stored raw table with its 17 columns and the year."""
    return spark.table(name).select(*RAW_TRIP_COLUMNS, "year")


def read_daily(spark: SparkSession, name: str = DAILY) -> DataFrame:
    """The stored daily fact in its published column order."""
    return stored.read_daily(spark, TAXI, name)


def read_compact(spark: SparkSession, name: str = COMPACT) -> DataFrame:
    """The stored packed fact in its published column order."""
    return stored.read_packed(spark, TAXI, name)


def publish_daily(raw: DataFrame, name: str = DAILY, key_buckets: int | None = None) -> DataFrame:
    """Store the daily fact of trips partitioned by month (and key bucket when ``key_buckets`` is set)."""
    return stored.publish_daily(raw, TAXI, name, key_buckets)


def publish_compact(raw: DataFrame, name: str = COMPACT, key_buckets: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Store the packed fact of trips partitioned by month (and key bucket when ``key_buckets`` is set)."""
    return stored.publish_packed(raw, TAXI, name, key_buckets, fmt)


def ingest_trips_by_year(spark, root):
    """Trip files stored as table raw_trips partitioned by pickup year, read back."""
    return ingest(spark, table_path(root, "taxi_trips"))


def daily_vendor_fact(spark, root):
    """The daily vendor fact stored as fact_vendor_daily_activity, read back."""
    return publish_daily(read_trips(spark, table_path(root, "taxi_trips")))


def compact_vendor_fact(spark, root):
    """The packed vendor-month fact stored as fact_vendor_activity, read back."""
    return publish_compact(read_trips(spark, table_path(root, "taxi_trips")))


def full_refresh(spark, root):
    """Raw, daily and packed tables rebuilt from the trip files, then reconciled.

    All three are written as new versions first; the table names move to
    them only when reconciling the packed fact against the daily fact finds
    no 'extra' or 'different' row.  Otherwise the job fails and the
    previously published tables stay current.
    """
    raw_df = with_year(read_trips(spark, table_path(root, "taxi_trips")))
    raw_path = catalog.write_version(raw_df, RAW, partition_by=["year"])
    raw = spark.read.schema(raw_df.schema).parquet(raw_path).select(*RAW_TRIP_COLUMNS, "year")
    daily_df = daily_fact(raw, TAXI)
    daily_path = catalog.write_version(daily_df, DAILY, partition_by=["activity_month"],
                                       rebalance=True)
    daily = spark.read.schema(daily_df.schema).parquet(daily_path).select(*DAILY_COLUMNS)
    # The packed fact is built from the stored daily table, not from the raw rows again.
    packed_df = pack_daily(daily, TAXI)
    compact_path = catalog.write_version(packed_df, COMPACT,
                                         partition_by=["activity_month"], rebalance=True)
    packed = spark.read.schema(packed_df.schema).parquet(compact_path).select(*compact_columns(TAXI))
    bad = (reconcile.reconcile_daily(expand(packed, TAXI, "active"), daily, TAXI)
           .where(F.col("status").isin("extra", "different")).count())
    if bad:
        raise ReconciliationFailed("packed fact disagrees with the daily fact")
    catalog.register(spark, RAW, raw_path, partitioned=True, schema=raw_df.schema, partition_by=["year"])
    catalog.register(spark, DAILY, daily_path, partitioned=True, schema=daily_df.schema, partition_by=["activity_month"])
    catalog.register(spark, COMPACT, compact_path, partitioned=True, schema=packed_df.schema, partition_by=["activity_month"])
    return footprint(spark, [RAW, DAILY, COMPACT]).select("table_name", "row_count")


# -- sizes and lookups --------------------------------------------------------------

def footprint(spark: SparkSession, names: list[str], compact_name: str = COMPACT) -> DataFrame:
    """Row count and stored size of tables, and rows per packed row.

    Sizes are the catalog's statistics (``ANALYZE TABLE ... NOSCAN``: the
    total length of the current data files, 0 for an empty table); row
    counts are exact counts.  The report has one row per table.
    """
    stats = []
    for n in names:
        spark.sql(f"ANALYZE TABLE {n} COMPUTE STATISTICS NOSCAN")
        size = spark.sql(f"DESCRIBE TABLE EXTENDED {n}").where("col_name = 'Statistics'").collect()
        size_bytes = int(size[0]["data_type"].split()[0]) if size else 0
        stats.append((n, spark.table(n).count(), size_bytes))
    compact_rows = spark.table(compact_name).count()
    df = spark.createDataFrame(stats, "table_name string, row_count bigint, size_bytes bigint")
    return df.select("table_name", "row_count", "size_bytes",
                     F.round(F.col("size_bytes") / F.lit(1024.0 ** 2), 2).alias("size_mb"),
                     F.round(F.col("size_bytes") / F.lit(1024.0 ** 3), 2).alias("size_gb"),
                     (F.col("row_count") / F.lit(float(compact_rows) if compact_rows else None)
                      .cast("double")).alias("rows_per_compact_row"))


def table_footprint(spark, root):
    """Rows and bytes of the raw, daily and packed tables built from the trip files."""
    raw = ingest(spark, table_path(root, "taxi_trips"))
    publish_daily(raw)
    publish_compact(raw)
    return footprint(spark, [RAW, DAILY, COMPACT])


def lookup_compact(spark: SparkSession, vendor, month: str, name: str = COMPACT) -> DataFrame:
    """One vendor's packed row for one month from the stored table."""
    return stored.lookup_packed(spark, TAXI, (vendor,), month, name)


def lookup_daily(spark: SparkSession, vendor, month: str, name: str = DAILY) -> DataFrame:
    """One entity's daily rows for one month in date order, by SQL over the stored table."""
    key_type = spark.table(name).schema["vendorID"].dataType.simpleString()
    cols = ", ".join(DAILY_COLUMNS)
    return spark.sql(
        f"SELECT {cols} FROM {name} "
        f"WHERE vendorID = CAST(:vendor AS {key_type}) AND activity_month = CAST(:month AS DATE) "
        f"ORDER BY trip_date",
        args={"vendor": vendor, "month": month})


def lookup_raw(spark: SparkSession, vendor, year: int, month: int, name: str = RAW) -> DataFrame:
    """One vendor's raw trips for one calendar month, in pickup order.

    States the partition predicate ``year = y`` and a half-open timestamp
    range, so only one year's folder is listed and the range reaches the
    Parquet reader.
    """
    t = read_raw(spark, name)
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year + month // 12), F.lit(month % 12 + 1), F.lit(1),
                              F.lit(0), F.lit(0), F.lit(0))
    key_type = t.schema["vendorID"].dataType
    return (t.where((F.col("year") == year) &
                    (F.col("vendorID") == F.lit(vendor).cast(key_type)) &
                    (F.col(TAXI.time_col) >= lo) & (F.col(TAXI.time_col) < hi))
             .orderBy(TAXI.time_col))


def lookup_compact_month(spark, root):
    """Vendor 2's packed row for September 2019 from the stored packed table."""
    publish_compact(read_trips(spark, table_path(root, "taxi_trips")))
    return lookup_compact(spark, 2, "2019-09-01")


def lookup_daily_month(spark, root):
    """Vendor 2's daily rows for September 2019, in date order."""
    publish_daily(read_trips(spark, table_path(root, "taxi_trips")))
    return lookup_daily(spark, 2, "2019-09-01")


def lookup_raw_month(spark, root):
    """Vendor 2's raw trips of September 2019 from the year-partitioned table."""
    ingest(spark, table_path(root, "taxi_trips"))
    return lookup_raw(spark, 2, 2019, 9)


def compact_invariant_check(spark, root):
    """Structural rule violations of the stored packed table (none when correct)."""
    from slotpack.operators.reconcile import invariant_violations

    publish_compact(read_trips(spark, table_path(root, "taxi_trips")))
    return invariant_violations(read_compact(spark), TAXI)


# -- validation and late deliveries ------------------------------------------------------

def validate_load(spark: SparkSession, source: str, start: str, end: str,
                  quarantine: str = QUARANTINE):
    """Check trip files and quarantine rows outside the load period.

    Fails on a missing or wrongly typed column.  Quarantined rows, with
    their reason, are stored as table ``quarantine``; returns the passed
    rows and the stored quarantine table.
    """
    passed, bad = quality.split_by_period(read_trips(spark, source), TAXI.time_col, start, end)
    catalog.publish(bad, quarantine)
    return passed, spark.table(quarantine)


def trip_row_validation(spark, root):
    """Trip rows quarantined for loading 2019-2020, with the reason."""
    _, bad = validate_load(spark, table_path(root, "taxi_trips"),
                           "2019-01-01 00:00:00", "2021-01-01 00:00:00")
    return bad.select(*RAW_TRIP_COLUMNS, "reason")


def append_late(spark: SparkSession, source: str, name: str = RAW, batch_id: str | None = None) -> bool:
    """Append a late delivery to the year-partitioned raw table, once per delivery."""
    batch = read_trips(spark, source)
    bid = batch_id or catalog.batch_id_of(batch)
    return catalog.append_batch(with_year(batch), name, ["year"], bid)


def append_late_trips_raw(spark, root):
    """The raw table after appending the late delivery (applied twice, stored once)."""
    ingest(spark, table_path(root, "taxi_trips"))
    append_late(spark, table_path(root, "late_trips"))
    append_late(spark, table_path(root, "late_trips"))
    return read_raw(spark)


def merge_daily(spark: SparkSession, source: str, name: str = DAILY,
                batch_id: str | None = None) -> bool:
    """Merge a late delivery into the stored daily fact, rewriting touched partitions only."""
    batch = read_trips(spark, source)
    return stored.add_daily(batch, TAXI, name, batch_id or catalog.batch_id_of(batch))


def late_batch_merge_daily(spark, root):
    """The stored daily fact after merging the late delivery (twice, counted once)."""
    publish_daily(read_trips(spark, table_path(root, "taxi_trips")))
    merge_daily(spark, table_path(root, "late_trips"))
    merge_daily(spark, table_path(root, "late_trips"))
    return read_daily(spark)


def merge_compact(spark: SparkSession, source: str, name: str = COMPACT,
                  batch_id: str | None = None) -> bool:
    """Merge a late delivery into the stored packed fact, rewriting touched partitions only."""
    batch = read_trips(spark, source)
    return stored.add_packed(batch, TAXI, name, batch_id or catalog.batch_id_of(batch))


def late_batch_merge_compact(spark, root):
    """The stored packed fact after merging the late delivery (twice, counted once)."""
    publish_compact(read_trips(spark, table_path(root, "taxi_trips")))
    merge_compact(spark, table_path(root, "late_trips"))
    merge_compact(spark, table_path(root, "late_trips"))
    return read_compact(spark)


def restate_trip_quarter(spark, root, first: str = "2020-10-01", last: str = "2020-12-31"):
    """The packed table after a quarter's trips were replaced by their corrected delivery in all three tables."""
    raw = ingest(spark, table_path(root, "taxi_trips"))
    publish_daily(raw)
    publish_compact(raw)
    corrected = read_trips(spark, table_path(root, "late_trips"))
    stored.restate(corrected, TAXI, RAW, DAILY, COMPACT, first, last, f"restated-{first}-{last}")
    return read_compact(spark)


def packed_fact_in_format(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """Store the packed fact in one format, merge the late delivery there and compare it with one build of both."""
    name = f"{COMPACT}_{fmt}"
    trips, late = (read_trips(spark, table_path(root, t)) for t in ("taxi_trips", "late_trips"))
    publish_compact(trips, name, fmt=fmt)
    merge_compact(spark, table_path(root, "late_trips"), name)
    merged = read_compact(spark, name)
    differing = reconcile.compact_diff(merged, pack(trips.unionByName(late), TAXI), TAXI)
    label = F.lit(fmt).alias("format")
    trips_in = F.aggregate(TAXI.count.array, F.lit(0).cast("long"), lambda total, n: total + n)
    found = merged.select(F.lit(1).alias("rows"), trips_in.alias("trips"), F.lit(0).alias("differs")).union(
        differing.select(F.lit(0), F.lit(0), F.lit(1)))
    return found.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (
        ("rows", "row_count"), ("trips", "trip_count"), ("differs", "differing_rows"))]).select(label, "*")


def publish_packed_fact_formats(spark, root, formats: tuple[str, ...] = ("parquet", "orc")):
    """Rows, trips and differences of the packed fact in each storage format, late delivery merged."""
    return reduce(DataFrame.union, [packed_fact_in_format(spark, root, f) for f in formats])
