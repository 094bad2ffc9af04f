"""Independent SQL statements of the jobs whose results are exact, keyed by job name.

Jobs whose results are sums of doubles are checked in the test suite with
a tolerance instead, since the last digits of a floating-point sum depend
on the order of addition.
"""

from slotpack.plans import telemetry_sql, trips_sql, web_sql

ORACLE_SQL: dict[str, str] = {
    "slot_calendar": trips_sql.SLOT_CALENDAR_SQL,
    "trip_calendar_columns": trips_sql.TRIP_CALENDAR_COLUMNS_SQL,
    "first_last_active_day": trips_sql.FIRST_LAST_ACTIVE_DAY_SQL,
    "idle_days_in_active_months": trips_sql.IDLE_DAYS_IN_ACTIVE_MONTHS_SQL,
    "active_days_distribution": trips_sql.ACTIVE_DAYS_DISTRIBUTION_SQL,
    "compaction_ratio_by_month": trips_sql.COMPACTION_RATIO_BY_MONTH_SQL,
    "weekday_profile": trips_sql.WEEKDAY_PROFILE_SQL,
    "active_day_streaks": trips_sql.ACTIVE_DAY_STREAKS_SQL,
    "busiest_days_topk": trips_sql.BUSIEST_DAYS_TOPK_SQL,
    "vendor_daily_share": trips_sql.VENDOR_DAILY_SHARE_SQL,
    "year_over_year_change": trips_sql.YEAR_OVER_YEAR_CHANGE_SQL,
    "duplicate_trip_rows": trips_sql.DUPLICATE_TRIP_ROWS_SQL,
    "late_batch_affected_months": trips_sql.LATE_BATCH_AFFECTED_MONTHS_SQL,
    "trip_row_validation": trips_sql.TRIP_ROW_VALIDATION_SQL,
    "lookup_raw_month": trips_sql.LOOKUP_RAW_MONTH_SQL,
    "reconcile_compact_daily": trips_sql.RECONCILE_COMPACT_DAILY_SQL,
    "daily_trend": trips_sql.DAILY_TREND_SQL,
    "telemetry_late_readings": telemetry_sql.TELEMETRY_LATE_READINGS_SQL,
    "telemetry_redelivery_dedup": telemetry_sql.TELEMETRY_REDELIVERY_DEDUP_SQL,
    "telemetry_silent_days": telemetry_sql.TELEMETRY_SILENT_DAYS_SQL,
    "ingest_trips_by_year": trips_sql.INGEST_TRIPS_BY_YEAR_SQL,
    "append_late_trips_raw": trips_sql.APPEND_LATE_TRIPS_RAW_SQL,
    "reconcile_compact_raw": trips_sql.RECONCILE_COMPACT_RAW_SQL,
    "compact_table_diff": trips_sql.COMPACT_TABLE_DIFF_SQL,
    "telemetry_reconcile_compact_daily": telemetry_sql.TELEMETRY_RECONCILE_COMPACT_DAILY_SQL,
    "telemetry_compaction_ratio_by_month": telemetry_sql.TELEMETRY_COMPACTION_RATIO_BY_MONTH_SQL,
    "full_refresh": trips_sql.FULL_REFRESH_SQL,
    "compact_invariant_check": trips_sql.COMPACT_INVARIANT_CHECK_SQL,
}

# Statements of jobs whose results are sums of doubles (checked with a tolerance).
TOLERANT_SQL: dict[str, str] = {
    "daily_vendor_fact": trips_sql.DAILY_VENDOR_FACT_SQL,
    "daily_slot_summary": trips_sql.DAILY_SLOT_SUMMARY_SQL,
    "dense_day_grid": trips_sql.DENSE_DAY_GRID_SQL,
    "zero_filled_grid": trips_sql.ZERO_FILLED_GRID_SQL,
    "compact_vendor_fact": trips_sql.COMPACT_VENDOR_FACT_SQL,
    "expand_all_slots": trips_sql.EXPAND_ALL_SLOTS_SQL,
    "expand_calendar_days": trips_sql.EXPAND_CALENDAR_DAYS_SQL,
    "expand_active_days": trips_sql.EXPAND_ACTIVE_DAYS_SQL,
    "monthly_totals": trips_sql.MONTHLY_TOTALS_SQL,
    "weekly_totals": trips_sql.WEEKLY_TOTALS_SQL,
    "daily_anomalies": trips_sql.DAILY_ANOMALIES_SQL,
    "total_amount_mismatch": trips_sql.TOTAL_AMOUNT_MISMATCH_SQL,
    "reconcile_monthly_totals": trips_sql.RECONCILE_MONTHLY_TOTALS_SQL,
    "month_over_month_change": trips_sql.MONTH_OVER_MONTH_CHANGE_SQL,
    "monthly_totals_rollup": trips_sql.MONTHLY_TOTALS_ROLLUP_SQL,
    "date_range_drilldown": trips_sql.DATE_RANGE_DRILLDOWN_SQL,
    "vendor_zone_compact": trips_sql.VENDOR_ZONE_COMPACT_SQL,
    "borough_daily_rollup": trips_sql.BOROUGH_DAILY_ROLLUP_SQL,
    "fleet_compact_rollup": trips_sql.FLEET_COMPACT_ROLLUP_SQL,
    "late_batch_merge_daily": trips_sql.LATE_BATCH_MERGE_DAILY_SQL,
    "late_batch_merge_compact": trips_sql.LATE_BATCH_MERGE_COMPACT_SQL,
    "telemetry_daily_fact": telemetry_sql.TELEMETRY_DAILY_FACT_SQL,
    "telemetry_registry_join": telemetry_sql.TELEMETRY_REGISTRY_JOIN_SQL,
    "telemetry_compact": telemetry_sql.TELEMETRY_COMPACT_SQL,
    "lookup_daily_month": trips_sql.LOOKUP_DAILY_MONTH_SQL,
    "lookup_compact_month": trips_sql.LOOKUP_COMPACT_MONTH_SQL,
    "vendor_dimension_join": trips_sql.VENDOR_DIMENSION_JOIN_SQL,
    "series_strings_roundtrip": trips_sql.SERIES_STRINGS_ROUNDTRIP_SQL,
    "streaming_daily_fact": trips_sql.STREAMING_DAILY_FACT_SQL,
    "streaming_compact_fact": trips_sql.STREAMING_COMPACT_FACT_SQL,
    "telemetry_anomalies": telemetry_sql.TELEMETRY_ANOMALIES_SQL,
    "streaming_device_daily": telemetry_sql.STREAMING_DEVICE_DAILY_SQL,
}
