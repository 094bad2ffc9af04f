"""Stored tables of any layout: ingest, deliveries, lookups, corrections, formats and streams."""

import pytest
from pyspark.sql import functions as F

from helpers import rows_equal
from slotpack.operators.pack import pack
from slotpack.plans import batch, stored, telemetry
from slotpack.sources import catalog
from slotpack.sources.files import (RAW_TRIP_SCHEMA, SchemaMismatch, read_trips, table_path)
from slotpack.spec import TAXI, TELEMETRY


def rows(df):
    return [tuple(r) for r in df.collect()]


class Stopped(Exception):
    """Stands for a job that is ended from outside."""


def stop_after(monkeypatch, owner, name, calls):
    """Let ``owner.name`` work ``calls`` times and then end the job."""
    real, done = getattr(owner, name), []

    def limited(*args, **kwargs):
        if len(done) == calls:
            raise Stopped
        done.append(1)
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, name, limited)


# -- ingest -------------------------------------------------------------------------

@pytest.mark.parametrize("change, problem", [
    (lambda df: df.drop("fareAmount"), "missing column fareAmount"),
    (lambda df: df.withColumn("fareAmount", F.col("fareAmount").cast("string")), "fareAmount is string"),
    (lambda df: df.withColumn("vendorID", F.col("vendorID").cast("long")), "vendorID is bigint"),
])
def test_a_load_fails_and_names_the_file_that_differs(spark, odd, tmp_path, change, problem):
    trips, folder = spark.read.parquet(table_path(odd, "taxi_trips")).coalesce(1), f"{tmp_path}/trips"
    trips.write.parquet(folder)
    trips.write.mode("append").parquet(folder)
    whole = batch.ingest_layout(spark, folder, "several_trips", RAW_TRIP_SCHEMA, TAXI.time_col).count()
    change(trips).write.parquet(f"{tmp_path}/other")
    (other,) = tmp_path.glob("other/part-*.parquet")
    other.rename(f"{folder}/part-99999-other.parquet")
    with pytest.raises(SchemaMismatch, match=f"part-99999-other.*{problem}"):
        batch.ingest_layout(spark, folder, "several_trips", RAW_TRIP_SCHEMA, TAXI.time_col)
    assert whole == 2 * trips.count() == spark.table("several_trips").count()


def test_every_layout_is_stored_whole_by_year(spark, odd):
    got = rows(batch.ingest_any_layout_by_year(spark, odd))
    for table, time_col in (("device_readings", "reading_ts"), ("site_hits", "hit_ts"),
                            ("device_registry", "installed_on"), ("late_trips", "tpepPickupDateTime")):
        source = spark.read.parquet(table_path(odd, table))
        assert sorted((r for r in got if r[0] == table), key=str) == sorted(
            ((table, r[0], r[1]) for r in source.groupBy(F.year(time_col)).count().collect()), key=str)
        assert sorted(spark.table(f"stored_{table}").columns) == sorted([*source.columns, "year"])


# -- devices ------------------------------------------------------------------------------

def test_small_files_are_rewritten_without_changing_a_row(spark, odd, monkeypatch):
    messages = telemetry.readings(spark, odd)
    telemetry.merge_deliveries(messages.where("received_ts < '2024-03-01'"), "relaid_days", "relaid_months")
    before = sorted(rows(stored.read_packed(spark, TELEMETRY, "relaid_months")), key=str)
    files = len(spark.table("relaid_months").inputFiles())
    with monkeypatch.context() as patch:
        patch.setattr(stored, "_fingerprint", lambda df, seen=[]: seen.append(1) or len(seen))
        with pytest.raises(RuntimeError, match="differ"):
            stored.relayout(spark, TELEMETRY, "relaid_months")
    assert len(spark.table("relaid_months").inputFiles()) == files
    for _ in range(2):
        after = stored.relayout(spark, TELEMETRY, "relaid_months")
        assert sorted(rows(after), key=str) == before
        months = after.select("activity_month").distinct().count()
        assert len(spark.table("relaid_months").inputFiles()) == months < files
    # A stop between the last two steps leaves the table under its other name.
    spark.sql("ALTER TABLE relaid_months RENAME TO relaid_months_relaid")
    assert sorted(rows(stored.relayout(spark, TELEMETRY, "relaid_months")), key=str) == before
    # Old deliveries stay known, and new ones can be merged.
    telemetry.merge_deliveries(messages, "relaid_days", "relaid_months")
    rows_equal(rows(stored.read_packed(spark, TELEMETRY, "relaid_months")), rows(pack(messages, TELEMETRY)))


def test_device_tables_follow_their_deliveries_through_stops(spark, odd, monkeypatch):
    messages = telemetry.readings(spark, odd)
    for calls in (0, 3):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_after(patch, catalog, "_overwrite", calls)
            telemetry.merge_deliveries(messages, "device_days", "device_months")
    for _ in range(2):
        telemetry.merge_deliveries(messages, "device_days", "device_months")
        rows_equal(rows(stored.read_packed(spark, TELEMETRY, "device_months")), rows(telemetry.telemetry_compact(spark, odd)))
        rows_equal(rows(stored.read_daily(spark, TELEMETRY, "device_days")), rows(telemetry.telemetry_daily_fact(spark, odd)))


def test_a_device_month_is_read_from_its_own_bucket(spark, odd):
    found = telemetry.lookup_device_month(spark, odd)
    days = {r["reading_date"].day: r for r in found.collect()}
    assert sorted(days) == list(range(1, 30))
    expected = {r["reading_date"].day: r["reading_count"] for r in telemetry.telemetry_daily_fact(spark, odd).where(
        "device_id = 900000000001 and activity_month = '2024-02-01'").collect()}
    assert {d: r["reading_count"] for d, r in days.items() if r["reading_count"]} == expected
    one = stored.lookup_packed(spark, TELEMETRY, (900000000001,), "2024-02-01", telemetry.PACKED)
    month = spark.table(telemetry.PACKED).where("activity_month = date'2024-02-01'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "key_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert month.select("key_bucket").distinct().count() > 1
    registry = spark.createDataFrame([], "device_id long, model string, region string")
    assert telemetry.device_month(spark, 900000000001, "2024-02-01", registry).where("model is null").count() == 29
    assert telemetry.device_month(spark, 5, "2024-02-01", registry).count() == 0


# -- corrections ------------------------------------------------------------------------------

@pytest.mark.parametrize("months, stops", [(("2020-10-01", "2020-12-31"), (0, 1))])
def test_a_restated_range_replaces_all_three_tables_once(spark, odd, monkeypatch, months, stops):
    first, last = months
    trips, late = (read_trips(spark, table_path(odd, t)) for t in ("taxi_trips", "late_trips"))
    late = late.where("vendorID = 2 and tpepPickupDateTime >= '2020-11-01'")  # leaves months without trips
    raw = batch.ingest(spark, table_path(odd, "taxi_trips"))
    batch.publish_daily(raw)
    batch.publish_compact(raw)

    def restate():
        stored.restate(late, TAXI, batch.RAW, batch.DAILY, batch.COMPACT, first, last, f"correction-{first}")

    for calls in stops:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_after(patch, catalog, "_overwrite", calls)
            restate()
    inside = F.coalesce(F.to_date("tpepPickupDateTime").between(first, last), F.lit(False))
    expected = trips.where(~inside).unionByName(late.where(inside))
    for _ in range(2):
        restate()
        rows_equal(rows(batch.read_raw(spark).drop("year")), rows(expected))
        rows_equal(rows(batch.read_compact(spark)), rows(pack(expected, TAXI)))
        assert batch.read_daily(spark).agg(F.sum("trip_count")).first()[0] == expected.count()
    with pytest.raises(ValueError):
        stored.whole_months("2020-10-02", "2020-12-31")


# -- formats --------------------------------------------------------------------------------------

def test_each_format_holds_the_same_packed_fact(spark, odd):
    got = rows(batch.publish_packed_fact_formats(spark, odd))
    assert [r[0] for r in got] == ["parquet", "orc"] and got[0][1:] == got[1][1:] and got[0][3] == 0
    assert catalog.table_format(spark, "fact_vendor_activity_orc") == "orc"
    with pytest.raises(Exception, match="no_such_format"):
        batch.packed_fact_in_format(spark, odd, "no_such_format")


# -- streams with distinct counts --------------------------------------------------------------------
