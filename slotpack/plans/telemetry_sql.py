"""Independent SQL statements (DuckDB dialect) of telemetry jobs.

UTC dates are derived from microseconds since the epoch, so no session
time zone is involved.
"""

# UTC calendar date of an instant column, as a DuckDB expression template.
_UTC_DATE = "CAST(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER) AS DATE)"

# Late messages per device and UTC reading day.
TELEMETRY_LATE_READINGS_SQL = f"""
WITH d AS (
  SELECT device_id, {_UTC_DATE.format(c='reading_ts')} AS reading_date,
         CAST(trunc((epoch_us(received_ts) - epoch_us(reading_ts)) / 1000000) AS BIGINT) AS delay
  FROM device_readings WHERE reading_ts IS NOT NULL
)
SELECT device_id, reading_date, COUNT(*) AS late_count, MAX(delay) AS max_delay_seconds
FROM d WHERE delay > 3600 GROUP BY ALL
"""

# Distinct messages with their delivery counts.
TELEMETRY_REDELIVERY_DEDUP_SQL = """
SELECT device_id, reading_ts, received_ts, reading, battery_pct, status, COUNT(*) AS copies
FROM device_readings GROUP BY ALL
"""

# Days without messages between each device-month's first and last reporting day.
TELEMETRY_SILENT_DAYS_SQL = f"""
WITH d AS (
  SELECT DISTINCT device_id, {_UTC_DATE.format(c='reading_ts')} AS reading_date
  FROM device_readings WHERE reading_ts IS NOT NULL
), span AS (
  SELECT device_id, CAST(date_trunc('month', reading_date) AS DATE) AS activity_month,
         MIN(reading_date) AS lo, MAX(reading_date) AS hi
  FROM d GROUP BY ALL
)
SELECT s.device_id, s.activity_month, CAST(g.x AS DATE) AS silent_date
FROM span s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(x)
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.device_id = s.device_id AND d.reading_date = CAST(g.x AS DATE))
"""


# Messages and summed readings per device and UTC day.
TELEMETRY_DAILY_FACT_SQL = f"""
SELECT device_id, CAST(date_trunc('month', {_UTC_DATE.format(c='reading_ts')}) AS DATE) AS activity_month,
       {_UTC_DATE.format(c='reading_ts')} AS reading_date, COUNT(*) AS reading_count,
       SUM(reading) AS total_reading
FROM device_readings GROUP BY ALL
"""

# Devices, messages and readings per registry region and UTC day.
TELEMETRY_REGISTRY_JOIN_SQL = f"""
WITH d AS (
  SELECT device_id, {_UTC_DATE.format(c='reading_ts')} AS reading_date, COUNT(*) AS n, SUM(reading) AS s
  FROM device_readings WHERE reading_ts IS NOT NULL GROUP BY ALL
)
SELECT r.region, d.reading_date, COUNT(DISTINCT d.device_id) AS devices,
       CAST(SUM(d.n) AS BIGINT) AS reading_count, SUM(d.s) AS total_reading
FROM d LEFT JOIN device_registry r ON d.device_id = r.device_id GROUP BY ALL
"""

# Per-device packed arrays of daily message counts and reading sums.
TELEMETRY_COMPACT_SQL = f"""
WITH s AS (
  SELECT device_id, CAST(date_trunc('month', {_UTC_DATE.format(c='reading_ts')}) AS DATE) AS activity_month,
         CAST(date_diff('day', {_UTC_DATE.format(c='reading_ts')},
                        last_day({_UTC_DATE.format(c='reading_ts')})) AS INTEGER) AS slot,
         COUNT(*) AS n, SUM(reading) AS total
  FROM device_readings WHERE reading_ts IS NOT NULL GROUP BY ALL
), g AS (
  SELECT k.device_id, k.activity_month, CAST(r.i AS INTEGER) AS slot
  FROM (SELECT DISTINCT device_id, activity_month FROM s) k, range(0, 31) AS r(i)
), d AS (
  SELECT g.*, s.n, s.total FROM g LEFT JOIN s
    ON g.device_id = s.device_id AND g.activity_month = s.activity_month AND g.slot = s.slot
)
SELECT device_id, activity_month,
       list(CASE WHEN n > 0 THEN 1 ELSE 0 END ORDER BY slot) AS activity_flags_array,
       list(COALESCE(n, 0) ORDER BY slot) AS daily_reading_counts_array,
       list(COALESCE(total, 0.0) ORDER BY slot) AS daily_reading_sums_array
FROM d GROUP BY device_id, activity_month
"""


# Only messages without a reading time are unplaced by a correct packed table.
TELEMETRY_RECONCILE_COMPACT_DAILY_SQL = """
SELECT device_id, CAST(NULL AS DATE) AS reading_date, 'missing' AS status,
       COUNT(*) AS daily_reading_count, CAST(NULL AS BIGINT) AS compact_reading_count
FROM device_readings WHERE reading_ts IS NULL GROUP BY device_id
"""


# Messages, device-days and device-months per UTC month.
TELEMETRY_COMPACTION_RATIO_BY_MONTH_SQL = f"""
WITH d AS (
  SELECT device_id, CAST(date_trunc('month', {_UTC_DATE.format(c='reading_ts')}) AS DATE) AS activity_month,
         {_UTC_DATE.format(c='reading_ts')} AS reading_date, COUNT(*) AS n
  FROM device_readings WHERE reading_ts IS NOT NULL GROUP BY ALL
), e AS (SELECT device_id, activity_month, COUNT(*) AS days, SUM(n) AS n FROM d GROUP BY ALL)
SELECT activity_month, CAST(SUM(n) AS BIGINT) AS raw_rows, CAST(SUM(days) AS BIGINT) AS daily_rows,
       COUNT(*) AS compact_rows, CAST(SUM(days) AS DOUBLE) / COUNT(*) AS daily_per_compact
FROM e GROUP BY activity_month
"""

# Device days more than two deviations from the device-month's mean count (silent days as 0),
# decided exactly in integers as for trips.
TELEMETRY_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT device_id, {_UTC_DATE.format(c='reading_ts')} AS reading_date, COUNT(*) AS n
  FROM device_readings WHERE reading_ts IS NOT NULL GROUP BY ALL
), months AS (
  SELECT DISTINCT device_id, CAST(date_trunc('month', reading_date) AS DATE) AS activity_month FROM d
), cal AS (
  SELECT m.device_id, m.activity_month, CAST(g.x AS DATE) AS reading_date, COALESCE(d.n, 0) AS reading_count
  FROM months m, generate_series(m.activity_month, last_day(m.activity_month), INTERVAL 1 DAY) AS g(x)
  LEFT JOIN d ON d.device_id = m.device_id AND d.reading_date = CAST(g.x AS DATE)
), scored AS (
  SELECT *, AVG(reading_count) OVER w AS month_mean, STDDEV_POP(reading_count) OVER w AS month_std,
         CAST(COUNT(*) OVER w AS HUGEINT) AS n, CAST(SUM(reading_count) OVER w AS HUGEINT) AS s1,
         CAST(SUM(reading_count * reading_count) OVER w AS HUGEINT) AS s2
  FROM cal WINDOW w AS (PARTITION BY device_id, activity_month)
)
SELECT device_id, activity_month, reading_date, CAST(reading_count AS BIGINT) AS reading_count,
       month_mean, month_std, (reading_count - month_mean) / month_std AS z_score
FROM scored
WHERE n * s2 - s1 * s1 > 0 AND (n * reading_count - s1) * (n * reading_count - s1) > 4 * (n * s2 - s1 * s1)
"""

# Device daily totals counting readings that arrive within 48 hours of their day's end.
STREAMING_DEVICE_DAILY_SQL = f"""
SELECT device_id, {_UTC_DATE.format(c='reading_ts')} AS reading_date, COUNT(*) AS reading_count,
       SUM(reading) AS total_reading
FROM device_readings
WHERE reading_ts IS NOT NULL
  AND epoch_us(received_ts) <= (date_diff('day', DATE '1970-01-01', {_UTC_DATE.format(c='reading_ts')}) + 1)
                               * 86400000000 + 48 * 3600000000
GROUP BY ALL
"""
