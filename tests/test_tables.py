"""Stored tables: versioned overwrite, pruning, idempotent appends and merges."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_equal
from slotpack.operators.daily import daily_fact
from slotpack.operators.pack import pack, pack_daily
from slotpack.operators.reconcile import invariant_violations
from slotpack.plans import batch
from slotpack.sources import catalog
from slotpack.sources.files import SchemaMismatch, read_trips, table_path
from slotpack.spec import TAXI


def _files(spark, name, partition):
    root = catalog.location(spark, name).replace("file:", "")
    folder = os.path.join(root, partition)
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


def test_ingest_keeps_every_row_and_replaces(spark, sf001):
    src = read_trips(spark, table_path(sf001, "taxi_trips"))
    first = batch.ingest_trips_by_year(spark, sf001)
    assert first.count() == src.count()
    again = batch.ingest_trips_by_year(spark, sf001)
    assert again.count() == src.count()
    assert again.columns == [*src.columns, "year"]
    assert again.where("tpepPickupDateTime IS NULL AND year IS NOT NULL").count() == 0


def test_raw_lookup_reads_one_partition(spark, sf001):
    df = batch.lookup_raw_month(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "year" in plan
    text = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = df._jdf.queryExecution().explainString(text)
    assert "PartitionFilters: [isnotnull(year" in formatted and "= 2019" in formatted
    rows = df.collect()
    assert rows and all(r.vendorID == 2 and r.year == 2019 for r in rows)
    times = [r.tpepPickupDateTime for r in rows]
    assert times == sorted(times)


def test_append_once_and_only_touched_partitions(spark, sf001):
    raw = batch.ingest_trips_by_year(spark, sf001)
    base = raw.count()
    late_rows = read_trips(spark, table_path(sf001, "late_trips"))
    late_years = {r.year for r in late_rows.select(F.year(TAXI.time_col).alias("year")).distinct().collect()}
    untouched = [y for y in [2002, 2008, 2088] if y not in late_years]
    before = {y: _files(spark, batch.RAW, f"year={y}") for y in untouched}
    assert batch.append_late(spark, table_path(sf001, "late_trips")) is True
    assert batch.append_late(spark, table_path(sf001, "late_trips")) is False
    after = batch.read_raw(spark)
    assert after.count() == base + late_rows.count()
    for y in untouched:
        assert _files(spark, batch.RAW, f"year={y}") == before[y]


def test_merge_daily_equals_rebuild(spark, sf001):
    merged = batch.late_batch_merge_daily(spark, sf001)
    both = read_trips(spark, table_path(sf001, "taxi_trips")).unionByName(
        read_trips(spark, table_path(sf001, "late_trips")))
    rows_equal([tuple(r) for r in merged.collect()],
               [tuple(r) for r in daily_fact(both, TAXI).collect()])


def test_merge_compact_equals_rebuild(spark, sf001):
    merged = batch.late_batch_merge_compact(spark, sf001)
    both = read_trips(spark, table_path(sf001, "taxi_trips")).unionByName(
        read_trips(spark, table_path(sf001, "late_trips")))
    rows_equal([tuple(r) for r in merged.collect()], [tuple(r) for r in pack(both, TAXI).collect()])


def test_full_refresh_publishes_counts(spark, sf001):
    out = {r.table_name: r.row_count for r in batch.full_refresh(spark, sf001).collect()}
    assert out["raw_trips"] == read_trips(spark, table_path(sf001, "taxi_trips")).count()
    assert out["fact_vendor_daily_activity"] == spark.table("fact_vendor_daily_activity").count()
    assert out["fact_vendor_activity"] == spark.table("fact_vendor_activity").count()


def test_full_refresh_fails_without_publishing(spark, sf001, monkeypatch):
    batch.full_refresh(spark, sf001)
    published = {n: catalog.location(spark, n) for n in (batch.RAW, batch.DAILY, batch.COMPACT)}

    def broken_pack(daily, spec):
        good = pack_daily(daily, spec)
        return good.withColumn(spec.count.array,
                               F.transform(spec.count.array, lambda n: F.when(n > 0, n + 1).otherwise(n)))

    monkeypatch.setattr(batch, "pack_daily", broken_pack)
    with pytest.raises(batch.ReconciliationFailed):
        batch.full_refresh(spark, sf001)
    assert {n: catalog.location(spark, n) for n in published} == published


def test_footprint_reports_three_tables(spark, sf001):
    rows = {r.table_name: r for r in batch.table_footprint(spark, sf001).collect()}
    assert set(rows) == {"raw_trips", "fact_vendor_daily_activity", "fact_vendor_activity"}
    assert rows["fact_vendor_activity"].rows_per_compact_row == 1.0
    assert all(r.size_bytes > 0 for r in rows.values())
    assert rows["raw_trips"].size_mb == round(rows["raw_trips"].size_bytes / 1024 ** 2, 2)


def test_invariants_clean_and_planted(spark, sf001):
    assert batch.compact_invariant_check(spark, sf001).count() == 0
    good = batch.read_compact(spark).where("vendorID = 2").limit(1)
    bad = good.select(
        "vendorID", F.lit("2019-02-01").cast("date").alias("activity_month"),
        F.slice(F.col(TAXI.flags_array), 1, 30).alias(TAXI.flags_array),
        F.transform(TAXI.count.array, lambda n: F.lit(-1).cast("bigint")).alias(TAXI.count.array),
        *[F.col(m.array) for m in TAXI.measures[1:2]],
        F.transform(TAXI.measures[2].array, lambda x: F.lit(None).cast("double")).alias(TAXI.measures[2].array),
        *[F.col(m.array) for m in TAXI.measures[3:]])
    rules = {r.rule for r in invariant_violations(bad.unionByName(bad), TAXI).collect()}
    assert rules == {"length", "null_element", "padding_nonzero", "flag_mismatch",
                     "negative_count", "empty_month", "duplicate_key"}


def test_wrong_schema_fails_the_load(spark, tmp_path):
    # Made-up file whose fare column has the wrong type.
    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, "12.50")], "vendorID int, fareAmount string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        batch.validate_load(spark, path, "2019-01-01 00:00:00", "2021-01-01 00:00:00")


def test_bucketed_merges_equal_rebuild(spark, sf001):
    src = read_trips(spark, table_path(sf001, "taxi_trips"))
    late = table_path(sf001, "late_trips")
    both = src.unionByName(read_trips(spark, late))
    batch.publish_daily(src, "bucketed_daily", key_buckets=4)
    batch.publish_compact(src, "bucketed_compact", key_buckets=4)
    assert "key_bucket" in spark.table("bucketed_daily").columns
    for _ in range(2):
        batch.merge_daily(spark, late, "bucketed_daily")
        batch.merge_compact(spark, late, "bucketed_compact")
    rows_equal([tuple(r) for r in batch.read_daily(spark, "bucketed_daily").collect()],
               [tuple(r) for r in daily_fact(both, TAXI).collect()])
    rows_equal([tuple(r) for r in batch.read_compact(spark, "bucketed_compact").collect()],
               [tuple(r) for r in pack(both, TAXI).collect()])
