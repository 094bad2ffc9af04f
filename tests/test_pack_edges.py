"""Packing and expansion on hand-written trips covering every month length and NULL case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotpack.operators import reconcile, series
from slotpack.operators.daily import daily_fact
from slotpack.operators.expand import expand
from slotpack.operators.pack import pack
from slotpack.spec import TAXI

T = dt.datetime
# Made-up trips: (vendorID, pickup, passengers, fare, tip); other amounts are 0.0.
ROWS = [
    (1, T(2019, 1, 31, 23, 59, 59), 1, 10.00, 1.00),   # last second of a month, slot 0
    (1, T(2019, 1, 31, 0, 0, 0), 2, 5.50, None),       # a NULL inside a sum
    (1, T(2019, 1, 1, 8, 0, 0), 1, 7.25, None),        # slot 30; all-NULL tip sum
    (1, T(2019, 2, 1, 0, 0, 0), 3, 20.00, 4.00),       # 28-day month, slot 27
    (2, T(2020, 2, 29, 12, 0, 0), 1, 8.00, 2.00),      # leap day
    (2, T(2020, 2, 1, 12, 0, 0), 1, -8.00, 0.00),      # negative amount kept
    (2, T(2019, 9, 1, 6, 0, 0), 0, 0.00, 0.00),        # active day of zeros
    (2, T(2019, 9, 30, 18, 0, 0), 1, 6.00, 0.50),      # 30-day month
    (2, T(2019, 9, 30, 18, 0, 0), 1, 6.00, 0.50),      # repeated row kept
    (None, T(2019, 9, 15, 10, 0, 0), 1, 9.00, 1.00),   # NULL entity
    (2, None, 1, 3.00, 0.50),                          # NULL time
]


@pytest.fixture(scope="module")
def trips(spark):
    schema = ("vendorID int, tpepPickupDateTime timestamp_ntz, passengerCount int, "
              "fareAmount double, tipAmount double")
    df = spark.createDataFrame(ROWS, schema)
    zero = {c: F.lit(0.0) for c in ["tripDistance", "extra", "mtaTax", "tollsAmount", "totalAmount"]}
    return df.withColumns(zero)


def _sparse(arr):
    return {i: v for i, v in enumerate(arr) if v}


def test_packed_rows(trips):
    got = {(r.vendorID, r.activity_month): r for r in pack(trips, TAXI).collect()}
    assert set(got) == {(1, dt.date(2019, 1, 1)), (1, dt.date(2019, 2, 1)),
                        (2, dt.date(2019, 9, 1)), (2, dt.date(2020, 2, 1)),
                        (None, dt.date(2019, 9, 1))}
    jan = got[(1, dt.date(2019, 1, 1))]
    assert _sparse(jan.daily_trip_counts_array) == {0: 2, 30: 1}
    assert _sparse(jan.daily_passenger_counts_array) == {0: 3, 30: 1}
    assert _sparse(jan.daily_fare_amounts_array) == {0: 15.5, 30: 7.25}
    assert _sparse(jan.daily_tip_amounts_array) == {0: 1.0}
    feb = got[(1, dt.date(2019, 2, 1))]
    assert _sparse(feb.daily_trip_counts_array) == {27: 1}
    sep = got[(2, dt.date(2019, 9, 1))]
    assert _sparse(sep.daily_trip_counts_array) == {0: 2, 29: 1}
    assert _sparse(sep.daily_fare_amounts_array) == {0: 12.0}
    leap = got[(2, dt.date(2020, 2, 1))]
    assert _sparse(leap.daily_fare_amounts_array) == {0: 8.0, 28: -8.0}
    assert _sparse(got[(None, dt.date(2019, 9, 1))].daily_trip_counts_array) == {15: 1}
    for r in got.values():
        for name in [TAXI.flags_array] + [m.array for m in TAXI.measures]:
            arr = getattr(r, name)
            assert len(arr) == 31 and None not in arr
        assert r.activity_flags_array == [1 if n > 0 else 0 for n in r.daily_trip_counts_array]


def test_expansion_counts(trips):
    packed = pack(trips, TAXI)
    assert expand(packed, TAXI, "all").count() == 155
    assert expand(packed, TAXI, "calendar").count() == 148
    active = expand(packed, TAXI, "active")
    assert active.count() == 8
    assert active.where(F.col("trip_date") < F.col("activity_month")).count() == 0


def test_padding_decodes_into_previous_month(trips):
    allrows = expand(pack(trips, TAXI), TAXI, "all")
    sep30 = allrows.where("vendorID = 2 AND activity_month = DATE'2019-09-01'").where(
        "trip_date = DATE'2019-08-31'").collect()
    assert len(sep30) == 1 and sep30[0].trip_count == 0


def test_daily_fact_keeps_null_groups(trips):
    daily = daily_fact(trips, TAXI).collect()
    assert len(daily) == 9
    jan1 = [r for r in daily if r.trip_date == dt.date(2019, 1, 1)][0]
    assert jan1.total_tipAmount is None
    timeless = [r for r in daily if r.trip_date is None]
    assert len(timeless) == 1 and timeless[0].activity_month is None


def test_reconcile_reports_only_the_timeless_row(trips):
    out = reconcile.reconcile_daily(expand(pack(trips, TAXI), TAXI, "active"),
                                    daily_fact(trips, TAXI), TAXI).collect()
    assert [(r.vendorID, r.trip_date, r.status, r.daily_trip_count) for r in out] == \
        [(2, None, "missing", 1)]


def test_reconcile_finds_planted_errors(trips, spark):
    packed = pack(trips, TAXI)
    active = expand(packed, TAXI, "active")
    dropped = active.where("NOT (vendorID = 1 AND trip_date = DATE'2019-02-01')")
    extra = spark.createDataFrame([(1, dt.date(2019, 1, 1), dt.date(2019, 1, 15))],
                                  "vendorID int, activity_month date, trip_date date")
    extra = extra.select("*", *[F.lit(1 if m.dtype == "bigint" else 1.0).cast(m.dtype)
                               .alias(m.expanded) for m in TAXI.measures])
    altered = dropped.withColumn(
        "fare_amount", F.when(F.col("trip_date") == F.lit(dt.date(2019, 9, 30)),
                              F.col("fare_amount") + 0.01).otherwise(F.col("fare_amount")))
    out = reconcile.reconcile_daily(altered.unionByName(extra), daily_fact(trips, TAXI), TAXI)
    got = {(r.vendorID, r.trip_date, r.status) for r in out.collect()}
    assert got == {(2, None, "missing"), (1, dt.date(2019, 2, 1), "missing"),
                   (1, dt.date(2019, 1, 15), "extra"), (2, dt.date(2019, 9, 30), "different")}


def test_reconcile_raw_statuses(trips):
    packed = pack(trips, TAXI)
    out = reconcile.reconcile_raw(trips, expand(packed, TAXI, "calendar"), TAXI).collect()
    status = {(r.vendorID, r.activity_month): (r.status, r.raw_trips, r.compact_trips) for r in out}
    assert status[(2, None)] == ("unplaced", 1, 0)
    assert all(s == "ok" for k, (s, _, _) in status.items() if k[1] is not None)


def test_first_last_and_idle_days(trips):
    packed = pack(trips, TAXI)
    fl = {(r.vendorID, r.activity_month): r for r in series.first_last_active(packed, TAXI).collect()}
    jan = fl[(1, dt.date(2019, 1, 1))]
    assert (jan.first_active_date, jan.last_active_date, jan.active_days) == \
        (dt.date(2019, 1, 1), dt.date(2019, 1, 31), 2)
    idle = series.idle_days(packed, TAXI)
    per_month = {(r.vendorID, r.activity_month): r["count"]
                 for r in idle.groupBy("vendorID", "activity_month").count().collect()}
    assert per_month[(1, dt.date(2019, 2, 1))] == 27
    assert per_month[(2, dt.date(2020, 2, 1))] == 27


def test_empty_input_packs_to_nothing(trips):
    assert pack(trips.limit(0), TAXI).count() == 0


def test_zoned_time_near_a_month_end(spark):
    # Made-up rows: a UTC instant just before midnight at a month end.
    from slotpack.spec import TELEMETRY
    df = spark.createDataFrame(
        [(7, dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=dt.timezone.utc), 1.5),
         (7, dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc), 2.0)],
        "device_id bigint, reading_ts timestamp, reading double")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = {r.activity_month: r for r in pack(df, TELEMETRY).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[dt.date(2024, 1, 1)].daily_reading_counts_array[0] == 1
    assert rows[dt.date(2024, 2, 1)].daily_reading_counts_array[28] == 1
