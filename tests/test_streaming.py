"""Streaming jobs end equal to their batch counterparts, and resume after a restart."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows_equal
from slotpack.operators.daily import daily_fact
from slotpack.operators.pack import pack
from slotpack.sources.files import read_trips, table_path
from slotpack.spec import TAXI
from slotpack.streaming import facts


def test_stream_daily_fact_equals_batch_and_resumes(spark, sf001):
    first = [tuple(r) for r in facts.streaming_daily_fact(spark, sf001).collect()]
    want = [tuple(r) for r in daily_fact(read_trips(spark, table_path(sf001, "taxi_trips")), TAXI).collect()]
    rows_equal(first, want)
    again = [tuple(r) for r in facts.streaming_daily_fact(spark, sf001).collect()]
    rows_equal(again, want)


def test_stream_compact_fact_equals_batch(spark, odd):
    got = [tuple(r) for r in facts.streaming_compact_fact(spark, odd).collect()]
    want = [tuple(r) for r in pack(read_trips(spark, table_path(odd, "taxi_trips")), TAXI).collect()]
    rows_equal(got, want)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stream_device_daily_drops_late_arrivals(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {(r.device_id, r.reading_date): (r.reading_count, r.total_reading)
           for r in facts.streaming_device_daily(spark, folder).collect()}
    pdf = pq.read_table(table_path(folder, "device_readings")).to_pandas()
    pdf = pdf[pdf.reading_ts.notna()]
    day = pdf.reading_ts.dt.tz_convert("UTC").dt.floor("D")
    deadline = day + __import__("pandas").Timedelta(days=3)
    kept = pdf[pdf.received_ts <= deadline].assign(d=day.dt.date)
    want = kept.groupby(["device_id", "d"]).agg(n=("reading", "size"), s=("reading", "sum"),
                                                 c=("reading", "count"))
    assert len(got) == len(want)
    for (dev, d), row in want.iterrows():
        n, s = got[(dev, d)]
        assert n == row.n
        assert (s is None and row.c == 0) or abs(s - row.s) < 1e-6


def test_stream_resumes_in_a_new_session(spark, sf001, tmp_path):
    # A second process with the same warehouse and checkpoint folder finds the stream's
    # progress and adds nothing.
    import subprocess
    import sys
    import textwrap

    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    first = facts.streaming_daily_fact(spark, sf001).count()
    from slotpack.sources.catalog import stream_checkpoint_root
    root = stream_checkpoint_root(spark)
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {str(__import__('os').getcwd())!r})
        from pyspark.sql import SparkSession
        s = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", {warehouse!r})
             .config("spark.checkpoint.dir", {root!r}).getOrCreate())
        from slotpack.streaming import facts
        n = facts.streaming_daily_fact(s, {sf001!r}).count()
        print("ROWS", n)
    """)
    import glob
    local = root.replace("file:", "")

    def commits():
        return sorted(glob.glob(f"{local}/streams/streamed_vendor_daily_activity-*/commits/*"))

    before = commits()
    assert before
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert f"ROWS {first}" in out.stdout, out.stderr[-2000:]
    assert commits() == before


def test_bucketed_streams_equal_batch(spark, odd):
    raw = read_trips(spark, table_path(odd, "taxi_trips"))
    daily = facts.stream_daily_fact(spark, table_path(odd, "taxi_trips"), "bucketed_stream_daily",
                                    key_buckets=4)
    assert "key_bucket" in spark.table("bucketed_stream_daily").columns
    rows_equal([tuple(r) for r in daily.collect()], [tuple(r) for r in daily_fact(raw, TAXI).collect()])
    packed = facts.stream_compact_fact(spark, table_path(odd, "taxi_trips"), "bucketed_stream_compact",
                                       key_buckets=4)
    rows_equal([tuple(r) for r in packed.collect()], [tuple(r) for r in pack(raw, TAXI).collect()])


def test_several_files_in_any_order_with_a_restart_equal_batch(spark, sf001, tmp_path):
    trips = read_trips(spark, table_path(sf001, "taxi_trips"))
    readings = spark.read.parquet(table_path(sf001, "device_readings"))

    def deliver(part):
        # Both halves cover all days, so arrival times overlap between the files.
        trips.where(F.pmod(F.xxhash64(*trips.columns), F.lit(2)) == part).repartition(2).write.mode(
            "append").parquet(f"{tmp_path}/trips")
        readings.where(F.pmod(F.xxhash64(*readings.columns), F.lit(2)) == part).repartition(2).write.mode(
            "append").parquet(f"{tmp_path}/readings")

    for part in (1, 0):
        deliver(part)
        daily = facts.stream_daily_fact(spark, f"{tmp_path}/trips", "several_daily", files_per_batch=1)
        packed = facts.stream_compact_fact(spark, f"{tmp_path}/trips", "several_packed")
        devices = facts.stream_device_daily(spark, f"{tmp_path}/readings", "several_devices", files_per_batch=1)
    rows_equal([tuple(r) for r in daily.collect()], [tuple(r) for r in daily_fact(trips, TAXI).collect()])
    rows_equal([tuple(r) for r in packed.collect()], [tuple(r) for r in pack(trips, TAXI).collect()])
    rows_equal([tuple(r) for r in devices.collect()],
               [tuple(r) for r in facts.device_daily(readings).drop("activity_month").collect()])


def test_a_stream_does_not_displace_another_table(spark, sf001):
    spark.range(1).write.mode("overwrite").saveAsTable("someones_table")
    with pytest.raises(ValueError, match="someones_table"):
        facts.stream_daily_fact(spark, table_path(sf001, "taxi_trips"), "someones_table")
