"""Independent SQL statements (DuckDB dialect) of trip jobs, over views named like the input tables.

Each constant states, independently of the DataFrame code, what one job
returns.  The statements avoid Spark-only functions; slots are computed
as day differences to the month's last day, and padding as slots at or
past the month's length.
"""

# Slots of every month present in the trips, dated, with padding marked.
SLOT_CALENDAR_SQL = """
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month
  FROM taxi_trips WHERE tpepPickupDateTime IS NOT NULL
)
SELECT activity_month, CAST(s AS INTEGER) AS reverse_day_index,
       CAST(last_day(activity_month) - CAST(s AS INTEGER) AS DATE) AS slot_date,
       CAST(last_day(activity_month) - CAST(s AS INTEGER) AS DATE) < activity_month AS is_padding
FROM months, range(0, 31) AS r(s)
"""

# Calendar columns of every trip row.
TRIP_CALENDAR_COLUMNS_SQL = """
SELECT *, CAST(tpepPickupDateTime AS DATE) AS trip_date,
       CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
       CAST(date_diff('day', CAST(tpepPickupDateTime AS DATE),
                      last_day(CAST(tpepPickupDateTime AS DATE))) AS INTEGER) AS reverse_day_index
FROM taxi_trips
"""

# Active days per vendor-month, the base of several queries below.
_ACTIVE_DAYS = """
active AS (
  SELECT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
         CAST(tpepPickupDateTime AS DATE) AS trip_date, COUNT(*) AS trip_count
  FROM taxi_trips WHERE tpepPickupDateTime IS NOT NULL
  GROUP BY ALL
)"""

# First and last active dates and active-day count per vendor-month.
FIRST_LAST_ACTIVE_DAY_SQL = f"""
WITH {_ACTIVE_DAYS}
SELECT vendorID, activity_month, MIN(trip_date) AS first_active_date,
       MAX(trip_date) AS last_active_date, CAST(COUNT(*) AS INTEGER) AS active_days
FROM active GROUP BY vendorID, activity_month
"""

# Real days without trips inside each vendor-month that has trips.
IDLE_DAYS_IN_ACTIVE_MONTHS_SQL = f"""
WITH {_ACTIVE_DAYS},
months AS (SELECT DISTINCT vendorID, activity_month FROM active),
days AS (
  SELECT vendorID, activity_month, CAST(d AS DATE) AS idle_date
  FROM months, generate_series(activity_month, last_day(activity_month), INTERVAL 1 DAY) AS g(d)
)
SELECT d.vendorID, d.activity_month, d.idle_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.vendorID IS NOT DISTINCT FROM d.vendorID
                  AND a.trip_date = d.idle_date)
"""

# Number of vendor-months per count of active days.
ACTIVE_DAYS_DISTRIBUTION_SQL = f"""
WITH {_ACTIVE_DAYS},
per_month AS (SELECT vendorID, activity_month, COUNT(*) AS n FROM active GROUP BY ALL)
SELECT CAST(n AS INTEGER) AS active_days, COUNT(*) AS entity_months FROM per_month GROUP BY n
"""

# Raw, daily and packed row counts per month.
COMPACTION_RATIO_BY_MONTH_SQL = f"""
WITH {_ACTIVE_DAYS},
per_vendor AS (SELECT vendorID, activity_month, COUNT(*) AS d, SUM(trip_count) AS r
               FROM active GROUP BY ALL)
SELECT activity_month, CAST(SUM(r) AS BIGINT) AS raw_rows, CAST(SUM(d) AS BIGINT) AS daily_rows,
       COUNT(*) AS compact_rows, CAST(SUM(d) AS DOUBLE) / COUNT(*) AS daily_per_compact
FROM per_vendor GROUP BY activity_month
"""

# Active days and trips per vendor and ISO weekday.
WEEKDAY_PROFILE_SQL = f"""
WITH {_ACTIVE_DAYS}
SELECT vendorID, CAST(isodow(trip_date) AS INTEGER) AS weekday, COUNT(*) AS active_days,
       CAST(SUM(trip_count) AS BIGINT) AS trip_count,
       CAST(SUM(trip_count) AS DOUBLE) / COUNT(*) AS avg_trips_per_active_day
FROM active GROUP BY ALL
"""

# Longest run of consecutive active dates per vendor, earliest on ties.
ACTIVE_DAY_STREAKS_SQL = f"""
WITH {_ACTIVE_DAYS},
days AS (SELECT DISTINCT vendorID, trip_date FROM active),
isl AS (
  SELECT vendorID, trip_date,
         date_diff('day', DATE '1970-01-01', trip_date)
           - ROW_NUMBER() OVER (PARTITION BY vendorID ORDER BY trip_date) AS grp
  FROM days
),
runs AS (SELECT vendorID, MIN(trip_date) AS s, MAX(trip_date) AS e, COUNT(*) AS n
         FROM isl GROUP BY vendorID, grp),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendorID ORDER BY n DESC, s) AS k,
                  COUNT(*) OVER (PARTITION BY vendorID) AS run_count FROM runs)
SELECT vendorID, CAST(n AS INTEGER) AS streak_days, s AS streak_start, e AS streak_end, run_count
FROM ranked WHERE k = 1
"""

# Each vendor's five busiest days, ties to the earlier date.
BUSIEST_DAYS_TOPK_SQL = f"""
WITH {_ACTIVE_DAYS},
days AS (SELECT vendorID, trip_date, SUM(trip_count) AS trip_count FROM active GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendorID ORDER BY trip_count DESC, trip_date) AS r
           FROM days)
SELECT vendorID, CAST(r AS INTEGER) AS rank, trip_date, CAST(trip_count AS BIGINT) AS trip_count
FROM ranked WHERE r <= 5
"""

# Each vendor's share of all trips on every date.
VENDOR_DAILY_SHARE_SQL = f"""
WITH {_ACTIVE_DAYS},
days AS (SELECT vendorID, trip_date, CAST(SUM(trip_count) AS BIGINT) AS trip_count FROM active GROUP BY ALL)
SELECT vendorID, trip_date, trip_count,
       CAST(SUM(trip_count) OVER (PARTITION BY trip_date) AS BIGINT) AS day_total,
       CAST(trip_count AS DOUBLE) / SUM(trip_count) OVER (PARTITION BY trip_date) AS share
FROM days
"""

# Trips against the same vendor's month a year earlier.
YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH {_ACTIVE_DAYS},
m AS (SELECT vendorID, activity_month, CAST(SUM(trip_count) AS BIGINT) AS trip_count FROM active GROUP BY ALL)
SELECT a.vendorID, a.activity_month, a.trip_count, b.trip_count AS prior_year_trip_count,
       a.trip_count - b.trip_count AS yoy_change,
       CASE WHEN b.trip_count <> 0 THEN CAST(a.trip_count - b.trip_count AS DOUBLE) / b.trip_count END
         AS yoy_change_pct
FROM m a LEFT JOIN m b ON a.vendorID IS NOT DISTINCT FROM b.vendorID
  AND b.activity_month = CAST(a.activity_month - INTERVAL 12 MONTH AS DATE)
"""

# Exact repeated trip rows per vendor-month.
DUPLICATE_TRIP_ROWS_SQL = """
SELECT vendorID, activity_month, CAST(SUM(c) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS repeated_rows
FROM (SELECT vendorID, tpepPickupDateTime, tpepDropoffDateTime, passengerCount, tripDistance,
             puLocationId, doLocationId, rateCodeId, storeAndFwdFlag, paymentType, fareAmount, extra,
             mtaTax, improvementSurcharge, tipAmount, tollsAmount, totalAmount,
             CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
             COUNT(*) AS c
      FROM taxi_trips GROUP BY ALL) x
GROUP BY vendorID, activity_month HAVING SUM(c) > COUNT(*)
"""

# Vendor-months a late delivery touches, with trip counts before and in it.
LATE_BATCH_AFFECTED_MONTHS_SQL = """
WITH b AS (
  SELECT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
         COUNT(*) AS late_trips
  FROM late_trips WHERE tpepPickupDateTime IS NOT NULL GROUP BY ALL
), e AS (
  SELECT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
         COUNT(*) AS existing_trips
  FROM taxi_trips WHERE tpepPickupDateTime IS NOT NULL GROUP BY ALL
)
SELECT b.vendorID, b.activity_month, b.late_trips, COALESCE(e.existing_trips, 0) AS existing_trips
FROM b LEFT JOIN e ON b.vendorID IS NOT DISTINCT FROM e.vendorID AND b.activity_month = e.activity_month
"""

# Rows quarantined when loading 2019-2020, with the reason.
TRIP_ROW_VALIDATION_SQL = """
SELECT *, CASE WHEN tpepPickupDateTime IS NULL THEN 'null_pickup_time'
               ELSE 'pickup_outside_period' END AS reason
FROM taxi_trips
WHERE tpepPickupDateTime IS NULL
   OR tpepPickupDateTime < TIMESTAMP '2019-01-01 00:00:00'
   OR tpepPickupDateTime >= TIMESTAMP '2021-01-01 00:00:00'
"""

# Vendor 2's raw trips of September 2019 with the partition column.
LOOKUP_RAW_MONTH_SQL = """
SELECT *, CAST(year(tpepPickupDateTime) AS INTEGER) AS year FROM taxi_trips
WHERE vendorID = 2 AND tpepPickupDateTime >= TIMESTAMP '2019-09-01 00:00:00'
  AND tpepPickupDateTime < TIMESTAMP '2019-10-01 00:00:00'
ORDER BY tpepPickupDateTime
"""

# Only the daily rows without a date disagree with a correct packed fact.
RECONCILE_COMPACT_DAILY_SQL = """
SELECT vendorID, CAST(NULL AS DATE) AS trip_date, 'missing' AS status, COUNT(*) AS daily_trip_count,
       CAST(NULL AS BIGINT) AS compact_trip_count
FROM taxi_trips WHERE tpepPickupDateTime IS NULL GROUP BY vendorID
"""

# Trailing seven-day mean of daily trips over each vendor's calendar days.
DAILY_TREND_SQL = f"""
WITH {_ACTIVE_DAYS},
months AS (SELECT DISTINCT vendorID, activity_month FROM active),
cal AS (
  SELECT m.vendorID, CAST(g.d AS DATE) AS trip_date, COALESCE(a.trip_count, 0) AS trip_count
  FROM months m, generate_series(m.activity_month, last_day(m.activity_month), INTERVAL 1 DAY) AS g(d)
  LEFT JOIN active a ON a.vendorID IS NOT DISTINCT FROM m.vendorID AND a.trip_date = CAST(g.d AS DATE)
)
SELECT a.vendorID, a.trip_date, CAST(a.trip_count AS BIGINT) AS trip_count,
       (SELECT AVG(b.trip_count) FROM cal b WHERE b.vendorID IS NOT DISTINCT FROM a.vendorID
          AND b.trip_date BETWEEN a.trip_date - 6 AND a.trip_date) AS trend_7d
FROM cal a
"""


# ---------------------------------------------------------------------------
# Jobs whose values are sums of doubles: compared with a tolerance.
# ---------------------------------------------------------------------------

# The daily vendor fact: count and eight sums per vendor and pickup date.
DAILY_VENDOR_FACT_SQL = """
SELECT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
       CAST(tpepPickupDateTime AS DATE) AS trip_date, COUNT(*) AS trip_count,
       CAST(SUM(passengerCount) AS BIGINT) AS total_passengerCount,
       SUM(tripDistance) AS total_tripDistance, SUM(fareAmount) AS total_fareAmount,
       SUM(extra) AS total_extra, SUM(mtaTax) AS total_mtaTax, SUM(tipAmount) AS total_tipAmount,
       SUM(tollsAmount) AS total_tollsAmount, SUM(totalAmount) AS total_totalAmount
FROM taxi_trips GROUP BY ALL
"""

# The slot-keyed summary behind the packed arrays; rows with a NULL time included.
_SLOT_SUMMARY = """
summary AS (
  SELECT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
         CAST(date_diff('day', CAST(tpepPickupDateTime AS DATE),
                        last_day(CAST(tpepPickupDateTime AS DATE))) AS INTEGER) AS reverse_day_index,
         COUNT(*) AS trip_count, CAST(SUM(passengerCount) AS BIGINT) AS total_passengerCount,
         SUM(tripDistance) AS total_tripDistance, SUM(fareAmount) AS total_fareAmount,
         SUM(extra) AS total_extra, SUM(mtaTax) AS total_mtaTax, SUM(tipAmount) AS total_tipAmount,
         SUM(tollsAmount) AS total_tollsAmount, SUM(totalAmount) AS total_totalAmount
  FROM taxi_trips GROUP BY ALL
)"""

DAILY_SLOT_SUMMARY_SQL = f"WITH {_SLOT_SUMMARY} SELECT * FROM summary"

# All 31 slots of every observed vendor-month, joined null-safely to the summary.
_GRID = _SLOT_SUMMARY + """,
grid AS (
  SELECT m.vendorID, m.activity_month, CAST(r.s AS INTEGER) AS reverse_day_index
  FROM (SELECT DISTINCT vendorID, activity_month FROM summary WHERE activity_month IS NOT NULL) m,
       range(0, 31) AS r(s)
),
dense AS (
  SELECT g.vendorID, g.activity_month, g.reverse_day_index, s.trip_count, s.total_passengerCount,
         s.total_tripDistance, s.total_fareAmount, s.total_extra, s.total_mtaTax, s.total_tipAmount,
         s.total_tollsAmount, s.total_totalAmount
  FROM grid g LEFT JOIN summary s ON g.vendorID IS NOT DISTINCT FROM s.vendorID
   AND g.activity_month = s.activity_month AND g.reverse_day_index = s.reverse_day_index
)"""

DENSE_DAY_GRID_SQL = f"WITH {_GRID} SELECT * FROM dense"

ZERO_FILLED_GRID_SQL = f"""WITH {_GRID}
SELECT vendorID, activity_month, reverse_day_index,
       CASE WHEN trip_count > 0 THEN 1 ELSE 0 END AS activity_flag_val,
       COALESCE(trip_count, 0) AS daily_trip_count_val,
       COALESCE(total_passengerCount, 0) AS daily_passenger_count_val,
       COALESCE(total_tripDistance, 0.0) AS daily_trip_distance_val,
       COALESCE(total_fareAmount, 0.0) AS daily_fare_amount_val,
       COALESCE(total_extra, 0.0) AS daily_extra_amount_val,
       COALESCE(total_mtaTax, 0.0) AS daily_mta_tax_val,
       COALESCE(total_tipAmount, 0.0) AS daily_tip_amount_val,
       COALESCE(total_tollsAmount, 0.0) AS daily_tolls_amount_val,
       COALESCE(total_totalAmount, 0.0) AS daily_total_amount_val
FROM dense
"""

# The packed fact as grid, left join and slot-ordered lists.
COMPACT_VENDOR_FACT_SQL = f"""WITH {_GRID}
SELECT vendorID, activity_month,
  list(CASE WHEN trip_count > 0 THEN 1 ELSE 0 END ORDER BY reverse_day_index) AS activity_flags_array,
  list(COALESCE(trip_count, 0) ORDER BY reverse_day_index) AS daily_trip_counts_array,
  list(COALESCE(total_passengerCount, 0) ORDER BY reverse_day_index) AS daily_passenger_counts_array,
  list(COALESCE(total_tripDistance, 0.0) ORDER BY reverse_day_index) AS daily_trip_distances_array,
  list(COALESCE(total_fareAmount, 0.0) ORDER BY reverse_day_index) AS daily_fare_amounts_array,
  list(COALESCE(total_extra, 0.0) ORDER BY reverse_day_index) AS daily_extra_amounts_array,
  list(COALESCE(total_mtaTax, 0.0) ORDER BY reverse_day_index) AS daily_mta_taxes_array,
  list(COALESCE(total_tipAmount, 0.0) ORDER BY reverse_day_index) AS daily_tip_amounts_array,
  list(COALESCE(total_tollsAmount, 0.0) ORDER BY reverse_day_index) AS daily_tolls_amounts_array,
  list(COALESCE(total_totalAmount, 0.0) ORDER BY reverse_day_index) AS daily_total_amounts_array
FROM dense GROUP BY vendorID, activity_month
"""

# Every slot of every packed row as a dated row, zeros where idle.
_EXPANDED = _GRID + """,
expanded AS (
  SELECT vendorID, activity_month, CAST(last_day(activity_month) - reverse_day_index AS DATE) AS trip_date,
         COALESCE(trip_count, 0) AS trip_count, COALESCE(total_passengerCount, 0) AS passenger_count,
         COALESCE(total_tripDistance, 0.0) AS trip_distance, COALESCE(total_fareAmount, 0.0) AS fare_amount,
         COALESCE(total_extra, 0.0) AS extra, COALESCE(total_mtaTax, 0.0) AS mta_tax,
         COALESCE(total_tipAmount, 0.0) AS tip_amount, COALESCE(total_tollsAmount, 0.0) AS tolls_amount,
         COALESCE(total_totalAmount, 0.0) AS total_amount
  FROM dense
)"""

EXPAND_ALL_SLOTS_SQL = f"WITH {_EXPANDED} SELECT * FROM expanded"
EXPAND_CALENDAR_DAYS_SQL = f"WITH {_EXPANDED} SELECT * FROM expanded WHERE trip_date >= activity_month"
EXPAND_ACTIVE_DAYS_SQL = f"WITH {_EXPANDED} SELECT * FROM expanded WHERE trip_count > 0"

# Active days and measure totals per vendor-month.
MONTHLY_TOTALS_SQL = f"""WITH {_EXPANDED}
SELECT vendorID, activity_month, CAST(SUM(CASE WHEN trip_count > 0 THEN 1 ELSE 0 END) AS INTEGER) AS active_days,
       CAST(SUM(trip_count) AS BIGINT) AS trip_count, CAST(SUM(passenger_count) AS BIGINT) AS passenger_count,
       SUM(trip_distance) AS total_trip_distance, SUM(fare_amount) AS total_fare_amount,
       SUM(extra) AS total_extra, SUM(mta_tax) AS total_mta_tax, SUM(tip_amount) AS total_tip_amount,
       SUM(tolls_amount) AS total_tolls_amount, SUM(total_amount) AS total_total_amount
FROM expanded GROUP BY vendorID, activity_month
"""

# Trips and takings per vendor and Monday-starting week.
WEEKLY_TOTALS_SQL = f"""WITH {_EXPANDED}
SELECT vendorID, CAST(date_trunc('week', trip_date) AS DATE) AS week_start,
       CAST(COUNT(*) AS INTEGER) AS active_days, CAST(SUM(trip_count) AS BIGINT) AS trip_count,
       SUM(fare_amount) AS total_fare_amount, SUM(total_amount) AS total_total_amount
FROM expanded WHERE trip_count > 0 GROUP BY ALL
"""

# Days more than two population deviations from their vendor-month mean, decided exactly
# in integers: (n*x - S)^2 > 4 * (n*Q - S^2) with S and Q the month's sum and sum of squares.
DAILY_ANOMALIES_SQL = f"""WITH {_EXPANDED},
cal AS (SELECT * FROM expanded WHERE trip_date >= activity_month),
scored AS (SELECT vendorID, activity_month, trip_date, trip_count,
                  AVG(trip_count) OVER w AS month_mean, STDDEV_POP(trip_count) OVER w AS month_std,
                  CAST(COUNT(*) OVER w AS HUGEINT) AS n, CAST(SUM(trip_count) OVER w AS HUGEINT) AS s1,
                  CAST(SUM(trip_count * trip_count) OVER w AS HUGEINT) AS s2
           FROM cal WINDOW w AS (PARTITION BY vendorID, activity_month))
SELECT vendorID, activity_month, trip_date, trip_count, month_mean, month_std,
       (trip_count - month_mean) / month_std AS z_score FROM scored
WHERE n * s2 - s1 * s1 > 0 AND (n * trip_count - s1) * (n * trip_count - s1) > 4 * (n * s2 - s1 * s1)
"""

# Trips whose stated total differs from the sum of their components.
TOTAL_AMOUNT_MISMATCH_SQL = """
WITH c AS (
  SELECT *, round(COALESCE(fareAmount, 0) + COALESCE(extra, 0) + COALESCE(mtaTax, 0)
                  + COALESCE(improvementSurcharge, 0) + COALESCE(tipAmount, 0)
                  + COALESCE(tollsAmount, 0), 2) AS component_sum
  FROM taxi_trips WHERE totalAmount IS NOT NULL
)
SELECT *, round(totalAmount - component_sum, 2) AS difference FROM c
WHERE abs(round(totalAmount - component_sum, 2)) > 0.005
"""


# The raw table: every trip row with its pickup year.
INGEST_TRIPS_BY_YEAR_SQL = """
SELECT *, CAST(year(tpepPickupDateTime) AS INTEGER) AS year FROM taxi_trips
"""

# The raw table after appending the late delivery: both inputs, every row once per occurrence.
APPEND_LATE_TRIPS_RAW_SQL = """
SELECT *, CAST(year(tpepPickupDateTime) AS INTEGER) AS year FROM taxi_trips
UNION ALL
SELECT *, CAST(year(tpepPickupDateTime) AS INTEGER) AS year FROM late_trips
"""

# A correct packed fact agrees with raw trips everywhere; timeless rows are unplaced.
RECONCILE_COMPACT_RAW_SQL = """
SELECT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
       COUNT(*) AS raw_trips,
       CASE WHEN tpepPickupDateTime IS NULL THEN 0 ELSE COUNT(*) END AS compact_trips,
       0 AS mismatched_days,
       CASE WHEN tpepPickupDateTime IS NULL THEN 'unplaced' ELSE 'ok' END AS status
FROM taxi_trips
GROUP BY vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE),
         tpepPickupDateTime IS NULL
"""

# Vendor-months the late delivery adds or changes, with the slots it changes.
COMPACT_TABLE_DIFF_SQL = """
WITH late AS (
  SELECT DISTINCT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
         CAST(tpepPickupDateTime AS DATE) AS d
  FROM late_trips WHERE tpepPickupDateTime IS NOT NULL
), before AS (
  SELECT DISTINCT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month
  FROM taxi_trips WHERE tpepPickupDateTime IS NOT NULL
)
SELECT l.vendorID, l.activity_month,
       CASE WHEN b.activity_month IS NULL THEN 'added' ELSE 'changed' END AS status,
       CAST(CASE WHEN b.activity_month IS NULL THEN 31 ELSE COUNT(*) END AS INTEGER) AS changed_slots
FROM late l LEFT JOIN before b ON l.vendorID IS NOT DISTINCT FROM b.vendorID
  AND l.activity_month = b.activity_month
GROUP BY l.vendorID, l.activity_month, b.activity_month
"""

# Month totals from the arrays against raw trips; a correct build is 'ok' everywhere.
RECONCILE_MONTHLY_TOTALS_SQL = """
SELECT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
       COUNT(*) AS raw_trips, COUNT(*) AS compact_trips,
       COALESCE(SUM(totalAmount), 0.0) AS raw_total_amount,
       COALESCE(SUM(totalAmount), 0.0) AS compact_total_amount, 'ok' AS status
FROM taxi_trips WHERE tpepPickupDateTime IS NOT NULL GROUP BY ALL
"""

# Monthly totals, the base of the comparisons and roll-ups below.
_MONTHLY = """
monthly AS (
  SELECT vendorID, CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
         COUNT(DISTINCT CAST(tpepPickupDateTime AS DATE)) AS active_days, COUNT(*) AS trip_count,
         COALESCE(SUM(totalAmount), 0.0) AS total_total_amount
  FROM taxi_trips WHERE tpepPickupDateTime IS NOT NULL GROUP BY ALL
)"""

# Each vendor-month against the same vendor's previous calendar month.
MONTH_OVER_MONTH_CHANGE_SQL = f"""WITH {_MONTHLY}
SELECT a.vendorID, a.activity_month, a.trip_count, b.trip_count AS prev_trip_count,
       a.trip_count - b.trip_count AS trip_change,
       CASE WHEN b.trip_count <> 0 THEN CAST(a.trip_count - b.trip_count AS DOUBLE) / b.trip_count END
         AS trip_change_pct,
       a.total_total_amount, b.total_total_amount AS prev_total_amount
FROM monthly a LEFT JOIN monthly b ON a.vendorID IS NOT DISTINCT FROM b.vendorID
  AND b.activity_month = CAST(a.activity_month - INTERVAL 1 MONTH AS DATE)
"""

# Vendor-year, vendor and grand totals.
MONTHLY_TOTALS_ROLLUP_SQL = f"""WITH {_MONTHLY}
SELECT 'vendor_year' AS level, vendorID, CAST(year(activity_month) AS INTEGER) AS year,
       CAST(SUM(active_days) AS BIGINT) AS active_days, CAST(SUM(trip_count) AS BIGINT) AS trip_count,
       SUM(total_total_amount) AS total_total_amount
FROM monthly GROUP BY vendorID, year(activity_month)
UNION ALL
SELECT 'vendor', vendorID, NULL, CAST(SUM(active_days) AS BIGINT), CAST(SUM(trip_count) AS BIGINT),
       SUM(total_total_amount)
FROM monthly GROUP BY vendorID
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(active_days) AS BIGINT), CAST(SUM(trip_count) AS BIGINT),
       SUM(total_total_amount)
FROM monthly
"""

# Calendar rows between 2019-12-15 and 2020-03-15 with trips, fares and totals.
DATE_RANGE_DRILLDOWN_SQL = f"""WITH {_EXPANDED}
SELECT vendorID, trip_date, trip_count, fare_amount, total_amount FROM expanded
WHERE trip_date >= activity_month AND trip_date BETWEEN DATE '2019-12-15' AND DATE '2020-03-15'
"""

# Trips packed on (vendor, pickup zone): counts, fares and totals per slot.
VENDOR_ZONE_COMPACT_SQL = """
WITH s AS (
  SELECT vendorID, puLocationId,
         CAST(date_trunc('month', CAST(tpepPickupDateTime AS DATE)) AS DATE) AS activity_month,
         CAST(date_diff('day', CAST(tpepPickupDateTime AS DATE),
                        last_day(CAST(tpepPickupDateTime AS DATE))) AS INTEGER) AS slot,
         COUNT(*) AS n, SUM(fareAmount) AS fare, SUM(totalAmount) AS total
  FROM taxi_trips WHERE tpepPickupDateTime IS NOT NULL GROUP BY ALL
), g AS (
  SELECT k.vendorID, k.puLocationId, k.activity_month, CAST(r.i AS INTEGER) AS slot
  FROM (SELECT DISTINCT vendorID, puLocationId, activity_month FROM s) k, range(0, 31) AS r(i)
), d AS (
  SELECT g.*, s.n, s.fare, s.total FROM g LEFT JOIN s
    ON g.vendorID IS NOT DISTINCT FROM s.vendorID AND g.puLocationId IS NOT DISTINCT FROM s.puLocationId
   AND g.activity_month = s.activity_month AND g.slot = s.slot
)
SELECT vendorID, puLocationId, activity_month,
       list(CASE WHEN n > 0 THEN 1 ELSE 0 END ORDER BY slot) AS activity_flags_array,
       list(COALESCE(n, 0) ORDER BY slot) AS daily_trip_counts_array,
       list(COALESCE(fare, 0.0) ORDER BY slot) AS daily_fare_amounts_array,
       list(COALESCE(total, 0.0) ORDER BY slot) AS daily_total_amounts_array
FROM d GROUP BY vendorID, puLocationId, activity_month
"""

# Trips and fares per pickup borough and day.
BOROUGH_DAILY_ROLLUP_SQL = """
SELECT z.borough, CAST(t.tpepPickupDateTime AS DATE) AS trip_date, COUNT(*) AS trip_count,
       COALESCE(SUM(t.fareAmount), 0.0) AS total_fare_amount,
       COALESCE(SUM(t.totalAmount), 0.0) AS total_total_amount
FROM taxi_trips t LEFT JOIN taxi_zones z ON t.puLocationId = z.locationId
WHERE t.tpepPickupDateTime IS NOT NULL GROUP BY ALL
"""

# The fleet-wide packed row per month: the trips packed with no entity key.
FLEET_COMPACT_ROLLUP_SQL = COMPACT_VENDOR_FACT_SQL.replace(
    "FROM dense GROUP BY vendorID, activity_month", "FROM dense GROUP BY activity_month").replace(
    "SELECT vendorID, activity_month,\n  list(", "SELECT activity_month,\n  list(").replace(
    "FROM taxi_trips GROUP BY ALL", "FROM (SELECT * REPLACE (CAST(NULL AS INTEGER) AS vendorID) FROM taxi_trips) GROUP BY ALL")

# The daily fact over both deliveries together.
LATE_BATCH_MERGE_DAILY_SQL = DAILY_VENDOR_FACT_SQL.replace(
    "FROM taxi_trips GROUP BY ALL",
    "FROM (SELECT * FROM taxi_trips UNION ALL SELECT * FROM late_trips) GROUP BY ALL")

# The packed fact over both deliveries together.
LATE_BATCH_MERGE_COMPACT_SQL = COMPACT_VENDOR_FACT_SQL.replace(
    "FROM taxi_trips GROUP BY ALL",
    "FROM (SELECT * FROM taxi_trips UNION ALL SELECT * FROM late_trips) GROUP BY ALL")

# Row counts of the three tables a full refresh publishes.
FULL_REFRESH_SQL = """
SELECT 'raw_trips' AS table_name, COUNT(*) AS row_count FROM taxi_trips
UNION ALL
SELECT 'fact_vendor_daily_activity', COUNT(*) FROM (
  SELECT DISTINCT vendorID, CAST(tpepPickupDateTime AS DATE) FROM taxi_trips)
UNION ALL
SELECT 'fact_vendor_activity', COUNT(*) FROM (
  SELECT DISTINCT vendorID, date_trunc('month', CAST(tpepPickupDateTime AS DATE)) FROM taxi_trips
  WHERE tpepPickupDateTime IS NOT NULL)
"""

# A correct packed table breaks no structural rule.
COMPACT_INVARIANT_CHECK_SQL = """
SELECT CAST(NULL AS INTEGER) AS vendorID, CAST(NULL AS DATE) AS activity_month,
       CAST(NULL AS VARCHAR) AS rule
WHERE FALSE
"""

# Vendor 2's daily rows of September 2019.
LOOKUP_DAILY_MONTH_SQL = f"""
SELECT * FROM ({DAILY_VENDOR_FACT_SQL}) d
WHERE vendorID = 2 AND activity_month = DATE '2019-09-01' ORDER BY trip_date
"""

# Vendor 2's packed row of September 2019.
LOOKUP_COMPACT_MONTH_SQL = f"""
SELECT * FROM ({COMPACT_VENDOR_FACT_SQL}) c
WHERE vendorID = 2 AND activity_month = DATE '2019-09-01'
"""

# Packed rows with the vendor dimension's name and code.
VENDOR_DIMENSION_JOIN_SQL = f"""
SELECT c.*, v.vendor_name, v.vendor_code
FROM ({COMPACT_VENDOR_FACT_SQL}) c LEFT JOIN dim_vendor v ON c.vendorID = v.vendorID
"""

# The packed fact with every double rounded to two decimals.
SERIES_STRINGS_ROUNDTRIP_SQL = f"""
SELECT vendorID, activity_month, activity_flags_array, daily_trip_counts_array,
       daily_passenger_counts_array,
       list_transform(daily_trip_distances_array, lambda x: round(x, 2)) AS daily_trip_distances_array,
       list_transform(daily_fare_amounts_array, lambda x: round(x, 2)) AS daily_fare_amounts_array,
       list_transform(daily_extra_amounts_array, lambda x: round(x, 2)) AS daily_extra_amounts_array,
       list_transform(daily_mta_taxes_array, lambda x: round(x, 2)) AS daily_mta_taxes_array,
       list_transform(daily_tip_amounts_array, lambda x: round(x, 2)) AS daily_tip_amounts_array,
       list_transform(daily_tolls_amounts_array, lambda x: round(x, 2)) AS daily_tolls_amounts_array,
       list_transform(daily_total_amounts_array, lambda x: round(x, 2)) AS daily_total_amounts_array
FROM ({COMPACT_VENDOR_FACT_SQL}) c
"""

# What the trip streams hold after the whole table has arrived.
STREAMING_DAILY_FACT_SQL = DAILY_VENDOR_FACT_SQL
STREAMING_COMPACT_FACT_SQL = COMPACT_VENDOR_FACT_SQL
