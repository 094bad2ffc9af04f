"""Continuously maintained daily and packed facts.

Each micro-batch is aggregated like any other delivery, and its counts and
sums are added to the stored table in ``foreachBatch``.  The stream itself
keeps no state, so its memory does not grow with the table, and no row is
dropped as late.  A micro-batch is known by its table's generation and its
number: replaying one after a failure changes nothing, and one that stopped
while its partitions were being written is completed before the next.
Progress lives in a checkpoint folder, so a restart resumes where it stopped.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotpack.functions.calendar import event_date, month_start
from slotpack.operators.daily import daily_fact
from slotpack.operators.pack import pack
from slotpack.plans import batch, stored
from slotpack.sources import catalog
from slotpack.sources.files import DEVICE_READING_SCHEMA, RAW_TRIP_SCHEMA, SITE_HIT_SCHEMA, table_path
from slotpack.spec import TAXI, WEB, CompactSpec


def _stream_home(spark: SparkSession, name: str, source: str, schema: T.StructType,
                 parts: list[str]) -> str:
    """Create (once) and register the table for one (table, source) pair; return its checkpoint.

    The table lives in a generation folder named by the ``_current``
    pointer, and the checkpoint folder is named after that generation, so
    a table rebuilt from nothing never resumes from an earlier table's
    progress.  A table that no stream made is never displaced.
    """
    if spark.catalog.tableExists(name) and "/stream-" not in catalog.location(spark, name):
        raise ValueError(f"table {name} was not made by a stream; give the stream's table another name")
    tag = hashlib.sha256(
        f"{catalog.warehouse_root(spark)}|{name}|{source}|{','.join(parts)}".encode()).hexdigest()[:16]
    base = f"{catalog.warehouse_root(spark)}/{name}/stream-{tag}"
    pointer = f"{base}/_current"
    if not catalog.exists(spark, pointer):
        fresh = f"{base}/g-{uuid.uuid4().hex}"
        (spark.createDataFrame([], schema).write.mode("errorifexists")
              .partitionBy(*parts).parquet(fresh))
        catalog.write_text(spark, pointer, fresh)
    table = catalog.read_text(spark, pointer).strip()
    generation = table.rsplit("/g-", 1)[1]
    catalog.register(spark, name, table, partitioned=True, schema=schema, partition_by=parts)
    return f"{catalog.stream_checkpoint_root(spark)}/streams/{name}-{tag}-{generation}"


def _read_stream(spark: SparkSession, source: str, schema: T.StructType,
                 files_per_batch: int | None) -> DataFrame:
    """A file stream over one file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if catalog.is_file(spark, source):
        folder, _, leaf = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", leaf).parquet(folder)
    return reader.parquet(source)


def _run(stream: DataFrame, name: str, checkpoint: str, add: Callable[[DataFrame, str, str], bool]) -> None:
    """Add every new micro-batch to table ``name`` by ``add(rows, name, batch_id)``."""
    generation = checkpoint.rsplit("-", 1)[1]

    def sink(rows: DataFrame, number: int) -> None:
        add(rows, name, f"{generation}-{number}")

    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    catalog.refresh(stream.sparkSession, name)


def stream_daily_fact(spark: SparkSession, source: str, name: str = "streamed_vendor_daily_activity",
                      key_buckets: int | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep a daily vendor fact current from a stream of trip files.

    With ``key_buckets`` the table is also partitioned by a hash bucket of
    the vendor, so each micro-batch rewrites only the touched (month,
    bucket) partitions.  ``files_per_batch`` limits a micro-batch; by default
    it takes all files that are there.
    """
    empty = stored.with_key_bucket(
        daily_fact(spark.createDataFrame([], RAW_TRIP_SCHEMA), TAXI), TAXI, key_buckets)
    checkpoint = _stream_home(spark, name, source, empty.schema, stored.layout(TAXI, key_buckets))
    stored.set_buckets(spark, name, key_buckets)
    _run(_read_stream(spark, source, RAW_TRIP_SCHEMA, files_per_batch), name, checkpoint,
         lambda rows, table, batch_id: stored.add_daily(rows, TAXI, table, batch_id))
    return batch.read_daily(spark, name)


def stream_compact_fact(spark: SparkSession, source: str, name: str = "streamed_vendor_activity",
                        key_buckets: int | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep a packed vendor-month fact current from a stream of trip files.

    The parameters are those of ``stream_daily_fact``.
    """
    empty = stored.with_key_bucket(
        pack(spark.createDataFrame([], RAW_TRIP_SCHEMA), TAXI), TAXI, key_buckets)
    checkpoint = _stream_home(spark, name, source, empty.schema, stored.layout(TAXI, key_buckets))
    stored.set_buckets(spark, name, key_buckets)
    _run(_read_stream(spark, source, RAW_TRIP_SCHEMA, files_per_batch), name, checkpoint,
         lambda rows, table, batch_id: stored.add_packed(rows, TAXI, table, batch_id))
    return batch.read_compact(spark, name)


def device_daily(readings: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Count and total of the readings per device and UTC day, without late arrivals.

    A reading counts only when its time is known and it arrives at most
    ``grace_hours`` after the end (next UTC midnight) of its reading day.  The
    rule looks at the row alone, so it holds whatever the batching.
    """
    day = event_date("reading_ts", utc=True)
    deadline = (F.unix_date(day).cast("bigint") + 1) * 86_400_000_000 + grace_hours * 3_600_000_000
    return (readings.where(F.col("reading_ts").isNotNull() & (F.unix_micros("received_ts") <= deadline))
            .groupBy("device_id", day.alias("reading_date"), month_start(day).alias("activity_month"))
            .agg(F.count(F.lit(1)).alias("reading_count"), F.sum("reading").alias("total_reading")))


def stream_device_daily(spark: SparkSession, source: str, name: str = "device_daily",
                        grace_hours: int = 48, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``device_daily`` totals current from the message stream; files may arrive in any order."""
    def add(rows: DataFrame, table: str, batch_id: str) -> bool:
        return stored.add_totals(device_daily(rows, grace_hours), table, ["reading_count", "total_reading"],
                                ["activity_month"], batch_id)

    empty = device_daily(spark.createDataFrame([], DEVICE_READING_SCHEMA))
    checkpoint = _stream_home(spark, name, source, empty.schema, ["activity_month"])
    _run(_read_stream(spark, source, DEVICE_READING_SCHEMA, files_per_batch), name, checkpoint, add)
    return spark.table(name).select("device_id", "reading_date", "reading_count", "total_reading")


def stream_distinct_fact(spark: SparkSession, source: str, schema: T.StructType, spec: CompactSpec, name: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep a packed fact with a distinct count current from a stream of event files.

    The distinct values of every entity and day are stored in a table of their own,
    ``<name>_values``.  Each micro-batch appends only those it lacks, and the counts of
    the entity-months it touches are taken from there.  A value that returns in a
    later batch, or after a restart, therefore counts once.
    """
    none = spark.createDataFrame([], schema)
    checkpoint = _stream_home(spark, name, source, pack(none, spec).schema, [spec.month_col])
    values, generation = f"{name}_values", checkpoint.rsplit("-", 1)[1]
    folder = f"{catalog.warehouse_root(spark)}/{values}/stream-{generation}"
    empty = stored.member_rows(none, spec)
    if not catalog.exists(spark, folder):
        empty.write.partitionBy(spec.month_col).parquet(folder)
    catalog.register(spark, values, folder, partitioned=True, schema=empty.schema, partition_by=[spec.month_col])
    _run(_read_stream(spark, source, schema, files_per_batch), name, checkpoint,
         lambda rows, table, batch_id: stored.add_packed(rows, spec, table, batch_id, values))
    return stored.read_packed(spark, spec, name)


def streaming_daily_fact(spark, root):
    """The daily vendor fact maintained from a stream of the trip file."""
    return stream_daily_fact(spark, table_path(root, "taxi_trips"))


def streaming_compact_fact(spark, root):
    """The packed vendor-month fact maintained from a stream of the trip file."""
    return stream_compact_fact(spark, table_path(root, "taxi_trips"))


def streaming_device_daily(spark, root):
    """Device daily totals from the message stream, late arrivals dropped."""
    return stream_device_daily(spark, table_path(root, "device_readings"))


def streaming_web_compact(spark, root):
    """The packed monthly hits and sessions of every site, maintained from the stream of hits."""
    return stream_distinct_fact(spark, table_path(root, "site_hits"), SITE_HIT_SCHEMA, WEB, "streamed_site_activity")
