"""Stored daily and packed tables of any layout, described by its spec.

Both tables are partitioned by month, so month lookups prune and deliveries
rewrite only the months they touch.  With key buckets, a hash bucket of the
entity key is a second partition column: a delivery then rewrites, and a lookup
of one entity reads, only one bucket of the month.  Within a file rows are
sorted by entity.

Every change carries a batch id and counts once, however often it is repeated.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpack.functions.calendar import event_date, month_start, reverse_day_index
from slotpack.operators.daily import daily_fact
from slotpack.operators.expand import expand
from slotpack.operators.joins import join_nullsafe
from slotpack.operators.pack import compact_columns, pack, pack_summary, unpack_slots
from slotpack.sources import catalog
from slotpack.spec import CompactSpec

KEY_BUCKET = "key_bucket"


# -- layout ---------------------------------------------------------------------------

def bucket_of(keys: list, buckets: int) -> Column:
    """The hash bucket of an entity, from its key columns or from literals of the same types."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def with_key_bucket(df: DataFrame, spec: CompactSpec, buckets: int | None) -> DataFrame:
    """Add the key-bucket partition column when ``buckets`` is set."""
    return df.withColumn(KEY_BUCKET, bucket_of(spec.keys, buckets)) if buckets else df


def layout(spec: CompactSpec, buckets: int | None) -> list[str]:
    """Partition columns of a daily or packed table."""
    return [spec.month_col, KEY_BUCKET] if buckets else [spec.month_col]


def key_buckets_of(spark: SparkSession, name: str) -> int | None:
    """Number of key buckets of a stored table, None without."""
    if KEY_BUCKET not in spark.table(name).columns:
        return None
    return int(spark.sql(f"SHOW TBLPROPERTIES {name} ('slotpack.key_buckets')").collect()[0]["value"])


def set_buckets(spark: SparkSession, name: str, buckets: int | None) -> None:
    """Record a table's number of key buckets, which merges and lookups read back."""
    if buckets:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('slotpack.key_buckets' = '{int(buckets)}')")


def daily_columns(spec: CompactSpec) -> list[str]:
    """Column order of a daily table."""
    return [*spec.keys, spec.month_col, spec.date_col, *[m.daily for m in spec.measures]]


def read_daily(spark: SparkSession, spec: CompactSpec, name: str) -> DataFrame:
    """A stored daily table in its published column order."""
    return spark.table(name).select(*daily_columns(spec))


def read_packed(spark: SparkSession, spec: CompactSpec, name: str) -> DataFrame:
    """A stored packed table in its published column order."""
    return spark.table(name).select(*compact_columns(spec))


# -- building ---------------------------------------------------------------------------

def _publish(df: DataFrame, spec: CompactSpec, name: str, key_buckets: int | None, fmt: str) -> None:
    parts = layout(spec, key_buckets)
    df = with_key_bucket(df, spec, key_buckets).hint("rebalance", *parts).sortWithinPartitions(*parts, *spec.keys)
    catalog.publish(df, name, partition_by=parts, fmt=fmt)
    set_buckets(df.sparkSession, name, key_buckets)


def publish_daily(events: DataFrame, spec: CompactSpec, name: str, key_buckets: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Store the events' daily fact as table ``name`` and read it back."""
    _publish(daily_fact(events, spec), spec, name, key_buckets, fmt)
    return read_daily(events.sparkSession, spec, name)


def publish_packed(events: DataFrame, spec: CompactSpec, name: str, key_buckets: int | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Store the events' packed fact as table ``name`` and read it back."""
    _publish(pack(events, spec), spec, name, key_buckets, fmt)
    return read_packed(events.sparkSession, spec, name)


# -- adding deliveries --------------------------------------------------------------------

def add_totals(delta: DataFrame, name: str, sums: list[str], parts: list[str], batch_id: str) -> bool:
    """Add counts and sums to a stored table, once per batch id.

    Rows that agree in all other columns become one row; a sum is NULL only
    when both sides are.  Only the partitions that ``delta`` touches are
    rewritten.
    """
    spark = delta.sparkSession
    keys = [c for c in delta.columns if c not in sums]
    delta = delta.persist()

    def build():
        touched = spark.table(name).select(*delta.columns).where(catalog.touched_partitions(delta, parts))
        return touched.unionByName(delta).groupBy(*keys).agg(
            *[F.sum(c).cast(delta.schema[c].dataType).alias(c) for c in sums])

    try:
        return catalog.replace_partitions(spark, name, build, parts, batch_id)
    finally:
        delta.unpersist()


def add_daily(events: DataFrame, spec: CompactSpec, name: str, batch_id: str) -> bool:
    """Add events to a stored daily table, once per batch id.  Distinct counts cannot be added up."""
    if any(m.agg == "count_distinct" for m in spec.measures):
        raise ValueError("distinct counts cannot be added up; store the distinct values instead")
    buckets = key_buckets_of(events.sparkSession, name)
    return add_totals(with_key_bucket(daily_fact(events, spec), spec, buckets), name,
                      [m.daily for m in spec.measures], layout(spec, buckets), batch_id)


def member_rows(events: DataFrame, spec: CompactSpec) -> DataFrame:
    """The distinct values that a spec counts: one row per entity, day and value."""
    value = next(m.source for m in spec.measures if m.agg == "count_distinct")
    day = event_date(spec.time_col, utc=spec.utc_time)
    return (events.select(*spec.keys, month_start(day).alias(spec.month_col), day.alias(spec.date_col), value)
            .where(F.col(spec.date_col).isNotNull() & F.col(value).isNotNull()).distinct())


def add_members(events: DataFrame, spec: CompactSpec, name: str, batch_id: str) -> bool:
    """Append the distinct values that a stored table of them lacks, once per batch id."""
    rows = member_rows(events, spec).persist()
    try:
        known = events.sparkSession.table(name).where(catalog.touched_partitions(rows, spec.month_col))
        same = reduce(and_, [rows[c].eqNullSafe(known[c]) for c in rows.columns])
        return catalog.append_batch(rows.join(known, same, "left_anti"), name, [spec.month_col], batch_id)
    finally:
        rows.unpersist()


def add_packed(events: DataFrame, spec: CompactSpec, name: str, batch_id: str, members: str | None = None) -> bool:
    """Add events to a stored packed table, once per batch id.

    Only touched partitions are rewritten; in them, the touched entity-months are
    packed again from the stored slots and the new events' slots, and the other
    rows are carried over as stored.

    A distinct count needs ``members``, a stored table of the values counted so
    far.  It is brought up to date first, and the counts of the touched
    entity-months are taken from it, so a stop between the two loses nothing.
    """
    distinct = [m for m in spec.measures if m.agg == "count_distinct"]
    if len(distinct) > (members is not None):
        raise ValueError("each distinct count needs a stored table of its values; one is supported")
    additive = spec.only(*[m.daily for m in spec.measures if m not in distinct])
    spark, keys = events.sparkSession, [*spec.keys, spec.month_col]
    buckets = key_buckets_of(spark, name)
    parts = layout(spec, buckets)
    if distinct:
        add_members(events, spec, members, batch_id)
    delta = with_key_bucket(pack(events, additive), spec, buckets).persist()

    def build():
        touched = catalog.touched_partitions(delta, parts)
        current = spark.table(name).select(*compact_columns(spec), *parts[1:]).where(touched)
        changed = delta.select(*keys)
        same = reduce(and_, [current[k].eqNullSafe(changed[k]) for k in keys])
        slots = (unpack_slots(current.join(changed, same, "left_semi"), additive)
                 .unionByName(unpack_slots(delta, additive)))
        summary = (slots.groupBy(*keys, spec.slot_col)
                        .agg(*[F.sum(m.array).cast(m.dtype).alias(m.daily) for m in additive.measures]))
        if distinct:
            values = spark.table(members).where(catalog.touched_partitions(delta, spec.month_col))
            counts = values.groupBy(*keys, reverse_day_index(spec.date_col).alias(spec.slot_col)).agg(
                F.count(distinct[0].source).alias(distinct[0].daily))
            summary = join_nullsafe(summary, counts, [*keys, spec.slot_col], "left")
        return (current.join(changed, same, "left_anti")
                .unionByName(with_key_bucket(pack_summary(summary, spec), spec, buckets)))

    try:
        return catalog.replace_partitions(spark, name, build, parts, batch_id)
    finally:
        delta.unpersist()


def deliver(events: DataFrame, spec: CompactSpec, daily: str, packed: str, batch_id: str,
            key_buckets: int | None = None) -> None:
    """Bring a stored daily and a stored packed table forward by one delivery.

    Tables that do not exist yet are created.  Each table records the batch id
    itself, so a delivery that stopped between the two is completed by repeating it,
    and one that both have is ignored.
    """
    spark = events.sparkSession
    for name, publish in ((daily, publish_daily), (packed, publish_packed)):
        if not spark.catalog.tableExists(name):
            publish(events.limit(0), spec, name, key_buckets)
    add_daily(events, spec, daily, batch_id)
    add_packed(events, spec, packed, batch_id)


# -- rewriting small files ------------------------------------------------------------------

def _fingerprint(df: DataFrame) -> tuple:
    """Number of rows and a sum over their hashes, the same in any order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def relayout(spark: SparkSession, spec: CompactSpec, name: str, file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite a stored packed table in fewer, larger files and read it back; no row changes.

    Months stay partitions.  Key buckets are kept only as far as the largest month
    needs them for files of about ``file_bytes``.  The rows go to a new version
    folder and are compared with the stored ones before the name moves there, so
    a stop leaves the old table, or the new one under ``<name>_relaid``, which the
    next run then renames.  Batches that the table holds stay known.  The old
    files are left in place.
    """
    relaid = f"{name}_relaid"
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(relaid):
        spark.sql(f"ALTER TABLE {relaid} RENAME TO {name}")
        return read_packed(spark, spec, name)
    catalog.finish_replacements(spark, name, layout(spec, key_buckets_of(spark, name)))
    files = spark.table(name).select(spec.month_col, "_metadata.file_path", "_metadata.file_size").distinct()
    largest = files.groupBy(spec.month_col).agg(F.sum("file_size").alias("n")).agg(F.max("n")).first()[0] or 0
    buckets = -(-largest // file_bytes) if largest > file_bytes else None
    parts, fmt, rows = layout(spec, buckets), catalog.table_format(spark, name), read_packed(spark, spec, name)
    sorted_rows = (with_key_bucket(rows, spec, buckets).hint("rebalance", *parts)
                   .sortWithinPartitions(*parts, *spec.keys))
    path = catalog.write_version(sorted_rows, name, partition_by=parts, fmt=fmt)
    catalog.carry_batches(spark, name, path)
    catalog.register(spark, relaid, path, partitioned=True, fmt=fmt, schema=sorted_rows.schema, partition_by=parts)
    set_buckets(spark, relaid, buckets)
    if _fingerprint(rows) != _fingerprint(read_packed(spark, spec, relaid)):
        spark.sql(f"DROP TABLE {relaid}")
        raise RuntimeError(f"the rewritten files of {name} differ from the stored rows; the table is unchanged")
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {relaid} RENAME TO {name}")
    return read_packed(spark, spec, name)


# -- correcting a date range ----------------------------------------------------------------

def whole_months(first: str, last: str) -> list[date]:
    """The 1st of every month from ``first`` to ``last``, which must begin and end months."""
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    if start.day != 1 or (end + timedelta(1)).day != 1 or end < start:
        raise ValueError("a restatement covers whole months")
    return [date(n // 12, n % 12 + 1, 1) for n in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)]


def restate(corrected: DataFrame, spec: CompactSpec, raw: str, daily: str, packed: str, first: str, last: str,
            restatement: str) -> None:
    """Replace all events dated ``first`` to ``last`` (whole months) in the three stored tables.

    The raw table, partitioned by ``year``, comes first: its events outside the range,
    those without a time included, stay, and those in it are replaced by the
    ``corrected`` events of the range.  The daily and packed months are then built from
    the stored raw table.  Every table records the restatement by its name: after a stop,
    repeating it takes up where it stopped, and repeating a finished one changes
    nothing.
    """
    spark, months = corrected.sparkSession, whole_months(first, last)
    day = event_date(spec.time_col, utc=spec.utc_time)
    inside = F.coalesce(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")), F.lit(False))
    years = sorted({m.year for m in months})

    def new_raw():
        kept = spark.table(raw).where(F.col("year").isin(years) & ~inside)
        return kept.unionByName(corrected.where(inside).withColumn("year", F.year(day)).select(*kept.columns))

    def apply(name: str, column: str, values: list, rows: DataFrame, build) -> None:
        if not catalog.applied(spark, name, restatement):
            left = {r[0] for r in rows.select(column).distinct().collect()}
            catalog.empty_partitions(spark, name, column, [v for v in values if v not in left])
            catalog.replace_partitions(spark, name, build, layout_of(name), restatement)

    def layout_of(name: str) -> list[str]:
        return ["year"] if name == raw else layout(spec, key_buckets_of(spark, name))

    apply(raw, "year", years, new_raw(), new_raw)
    stored = spark.table(raw).where(F.col("year").isin(years) & inside)
    touched = stored.select(month_start(day).alias(spec.month_col))
    for name, build in ((daily, daily_fact), (packed, pack)):
        apply(name, spec.month_col, months, touched,
              lambda name=name, build=build: with_key_bucket(build(stored, spec), spec, key_buckets_of(spark, name)))


# -- lookups -----------------------------------------------------------------------------------

def lookup_packed(spark: SparkSession, spec: CompactSpec, entity: tuple, month: str, name: str) -> DataFrame:
    """One entity's packed row for one month from the stored table.

    The month, given as a string, is compared as a date and prunes partitions; so
    does the entity's bucket where the table has key buckets.
    """
    table = spark.table(name)
    keys = [F.lit(v).cast(table.schema[k].dataType) for k, v in zip(spec.keys, entity, strict=True)]
    found = table.where(F.col(spec.month_col) == F.lit(month).cast("date"))
    buckets = key_buckets_of(spark, name)
    if buckets:
        bucket = spark.range(1).select(bucket_of(keys, buckets)).first()[0]
        found = found.where(F.col(KEY_BUCKET) == bucket)
    return found.where(reduce(and_, [F.col(k).eqNullSafe(v) for k, v in zip(spec.keys, keys)])).select(
        *compact_columns(spec))


def lookup_days(spark: SparkSession, spec: CompactSpec, entity: tuple, month: str, name: str) -> DataFrame:
    """One entity's month as dated days, idle days as zeros; no rows when the month is not stored."""
    return expand(lookup_packed(spark, spec, entity, month, name), spec, "calendar")
