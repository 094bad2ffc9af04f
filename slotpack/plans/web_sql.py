"""Independent SQL statements (DuckDB dialect) of web analytics jobs."""

_UTC_DATE = "CAST(DATE '1970-01-01' + CAST(floor(epoch_us(hit_ts) / 86400000000) AS INTEGER) AS DATE)"

# Hits and distinct sessions per site and UTC day.
WEB_DAILY_FACT_SQL = f"""
SELECT site, CAST(date_trunc('month', {_UTC_DATE}) AS DATE) AS activity_month, {_UTC_DATE} AS hit_date,
       COUNT(*) AS hit_count, COUNT(DISTINCT session_id) AS session_count
FROM site_hits GROUP BY ALL
"""

# Exact monthly distinct sessions beside the sum of daily distinct counts.
WEB_MONTHLY_DISTINCT_SESSIONS_SQL = f"""
WITH h AS (SELECT site, CAST(date_trunc('month', {_UTC_DATE}) AS DATE) AS activity_month,
                  {_UTC_DATE} AS d, session_id FROM site_hits),
daily AS (SELECT site, activity_month, d, COUNT(DISTINCT session_id) AS n FROM h GROUP BY ALL)
SELECT m.site, m.activity_month, m.monthly_sessions, CAST(s.summed AS BIGINT) AS summed_daily_sessions
FROM (SELECT site, activity_month, COUNT(DISTINCT session_id) AS monthly_sessions FROM h GROUP BY ALL) m
JOIN (SELECT site, activity_month, SUM(n) AS summed FROM daily GROUP BY ALL) s
  ON m.site = s.site AND m.activity_month = s.activity_month
"""


# Per-site packed arrays of daily hits and daily distinct sessions.
WEB_ACTIVITY_COMPACT_SQL = f"""
WITH s AS (
  SELECT site, CAST(date_trunc('month', {_UTC_DATE}) AS DATE) AS activity_month,
         CAST(date_diff('day', {_UTC_DATE}, last_day({_UTC_DATE})) AS INTEGER) AS slot,
         COUNT(*) AS n, COUNT(DISTINCT session_id) AS sessions
  FROM site_hits GROUP BY ALL
), g AS (
  SELECT k.site, k.activity_month, CAST(r.i AS INTEGER) AS slot
  FROM (SELECT DISTINCT site, activity_month FROM s) k, range(0, 31) AS r(i)
), d AS (
  SELECT g.*, s.n, s.sessions FROM g LEFT JOIN s
    ON g.site = s.site AND g.activity_month = s.activity_month AND g.slot = s.slot
)
SELECT site, activity_month,
       list(CASE WHEN n > 0 THEN 1 ELSE 0 END ORDER BY slot) AS activity_flags_array,
       list(COALESCE(n, 0) ORDER BY slot) AS daily_hit_counts_array,
       list(COALESCE(sessions, 0) ORDER BY slot) AS daily_session_counts_array
FROM d GROUP BY site, activity_month
"""


# Hits, site-days and site-months per UTC month.
WEB_COMPACTION_RATIO_BY_MONTH_SQL = f"""
WITH d AS (
  SELECT site, CAST(date_trunc('month', {_UTC_DATE}) AS DATE) AS activity_month, {_UTC_DATE} AS hit_date,
         COUNT(*) AS n
  FROM site_hits GROUP BY ALL
), e AS (SELECT site, activity_month, COUNT(*) AS days, SUM(n) AS n FROM d GROUP BY ALL)
SELECT activity_month, CAST(SUM(n) AS BIGINT) AS raw_rows, CAST(SUM(days) AS BIGINT) AS daily_rows,
       COUNT(*) AS compact_rows, CAST(SUM(days) AS DOUBLE) / COUNT(*) AS daily_per_compact
FROM e GROUP BY activity_month
"""


# Distinct visitors of the 1, 7 and 28 days that end with each date of a site.
WEB_ROLLING_ACTIVE_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT site, visitor_id, {_UTC_DATE} AS d FROM site_hits WHERE visitor_id IS NOT NULL),
c AS (SELECT site, CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS activity_date
      FROM v GROUP BY site)
SELECT c.site, c.activity_date,
       COUNT(DISTINCT CASE WHEN v.d = c.activity_date THEN visitor_id END) AS active_1d,
       COUNT(DISTINCT CASE WHEN v.d > c.activity_date - 7 THEN visitor_id END) AS active_7d,
       COUNT(DISTINCT visitor_id) AS active_28d
FROM c LEFT JOIN v ON v.site = c.site AND v.d <= c.activity_date AND v.d > c.activity_date - 28
GROUP BY ALL
"""

# Visitors of each weekly cohort that are active in each later week of the site.
WEB_VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT site, visitor_id, CAST(date_trunc('week', {_UTC_DATE}) AS DATE) AS w
           FROM site_hits WHERE visitor_id IS NOT NULL),
f AS (SELECT site, visitor_id, MIN(w) AS cohort_week FROM v GROUP BY ALL),
s AS (SELECT site, cohort_week, COUNT(*) AS cohort_size FROM f GROUP BY ALL),
l AS (SELECT site, MAX(w) AS latest FROM v GROUP BY site),
g AS (SELECT s.*, CAST(unnest(range(0, (latest - cohort_week) // 7 + 1)) AS INTEGER) AS weeks_since
      FROM s JOIN l ON s.site = l.site),
a AS (SELECT f.site, f.cohort_week, (v.w - f.cohort_week) // 7 AS weeks_since, COUNT(*) AS n
      FROM f JOIN v ON f.site = v.site AND f.visitor_id = v.visitor_id GROUP BY ALL)
SELECT g.site, g.cohort_week, g.weeks_since, g.cohort_size, COALESCE(a.n, 0) AS active_visitors,
       COALESCE(a.n, 0) / g.cohort_size AS retention
FROM g LEFT JOIN a ON a.site = g.site AND a.cohort_week = g.cohort_week AND a.weeks_since = g.weeks_since
"""
