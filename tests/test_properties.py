"""Packing laws on generated trips, and the shape of the packing plan."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows_equal
from slotpack.operators.daily import daily_fact
from slotpack.operators.expand import expand
from slotpack.operators.pack import pack
from slotpack.plans import batch, trips
from slotpack.spec import TAXI

AMOUNTS = ["tripDistance", "fareAmount", "extra", "mtaTax", "tipAmount", "tollsAmount", "totalAmount"]
SCHEMA = ("vendorID int, tpepPickupDateTime timestamp_ntz, passengerCount int, "
          + ", ".join(f"{a} double" for a in AMOUNTS))

money = st.one_of(st.none(), st.integers(-5000, 20000).map(lambda c: c / 100))
trip = st.tuples(
    st.one_of(st.none(), st.sampled_from([1, 2, 6])),
    st.one_of(st.none(), st.datetimes(dt.datetime(2019, 12, 1), dt.datetime(2020, 3, 31, 23, 59, 59))),
    st.one_of(st.none(), st.integers(0, 6)),
    *[money for _ in AMOUNTS],
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trip, min_size=0, max_size=60))
def test_packing_laws(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    packed = pack(df, TAXI).cache()
    for r in packed.collect():
        last = (r.activity_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        days = last.day
        for name in [TAXI.flags_array] + [m.array for m in TAXI.measures]:
            arr = getattr(r, name)
            assert len(arr) == 31 and None not in arr
            assert all(v == 0 for v in arr[days:])
        assert r.activity_flags_array == [1 if n > 0 else 0 for n in r.daily_trip_counts_array]
    # Array totals equal raw sums per entity-month (NULL as 0).
    sums = (df.where(F.col(TAXI.time_col).isNotNull())
              .groupBy("vendorID", F.trunc(F.to_date(TAXI.time_col), "MM").alias("activity_month"))
              .agg(F.count(F.lit(1)).alias("n"),
                   *[F.coalesce(F.sum(a), F.lit(0.0)).alias(a) for a in AMOUNTS]))
    totals = packed.select("vendorID", "activity_month",
                           F.aggregate(TAXI.count.array, F.lit(0).cast("bigint"), lambda a, x: a + x),
                           *[F.aggregate(TAXI.measure(f"total_{a}").array, F.lit(0.0), lambda a, x: a + x)
                             for a in AMOUNTS])
    rows_equal([tuple(r) for r in totals.collect()], [tuple(r) for r in sums.collect()])
    # Expanding to active days gives back the dated daily rows, NULL sums as 0.
    daily = daily_fact(df, TAXI).where(F.col("trip_date").isNotNull()).select(
        "vendorID", "activity_month", "trip_date",
        *[F.coalesce(F.col(m.daily), F.lit(m.zero)).cast(m.dtype) for m in TAXI.measures])
    rows_equal([tuple(r) for r in expand(packed, TAXI, "active").collect()],
               [tuple(r) for r in daily.collect()])
    # Repartitioning the input changes nothing beyond rounding.
    rows_equal([tuple(r) for r in pack(df.repartition(7), TAXI).collect()],
               [tuple(r) for r in packed.collect()])
    packed.unpersist()


def _plan(df):
    """The executed physical plan; with adaptive execution, only its final form."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_pack_plan_has_two_shuffles_and_no_join_or_sort(spark, sf001):
    plan = _plan(trips.compact(spark, sf001))
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "Join" not in plan
    assert "Sort " not in plan and "SortExec" not in plan


def test_array_analyses_need_no_shuffle(spark, sf001):
    packed = trips.compact(spark, sf001)
    base = _plan(packed).count("Exchange")
    from slotpack.operators import series
    assert _plan(series.monthly_totals(packed, TAXI)).count("Exchange") == base
    assert _plan(expand(packed, TAXI, "calendar")).count("Exchange") == base


def test_month_lookups_prune_partitions(spark, sf001):
    batch.publish_compact(batch.read_trips(spark, batch.table_path(sf001, "taxi_trips")))
    df = batch.lookup_compact(spark, 2, "2019-09-01")
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    assert "PartitionFilters: [isnotnull(activity_month" in text
    assert df.count() == 1
