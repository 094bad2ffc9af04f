"""Every job by name, for the command line."""

from slotpack.plans import batch, telemetry, trips, web
from slotpack.streaming import facts

JOBS = {
    # building the three tables
    "ingest_trips_by_year": batch.ingest_trips_by_year,
    "ingest_any_layout_by_year": batch.ingest_any_layout_by_year,
    "daily_vendor_fact": batch.daily_vendor_fact,
    "compact_vendor_fact": batch.compact_vendor_fact,
    "full_refresh": batch.full_refresh,
    # intermediate views
    "trip_calendar_columns": trips.trip_calendar_columns,
    "daily_slot_summary": trips.daily_slot_summary,
    "dense_day_grid": trips.dense_day_grid,
    "zero_filled_grid": trips.zero_filled_grid,
    "slot_calendar": trips.slot_calendar,
    # expansion
    "expand_active_days": trips.expand_active_days,
    "expand_calendar_days": trips.expand_calendar_days,
    "expand_all_slots": trips.expand_all_slots,
    "date_range_drilldown": trips.date_range_drilldown,
    # checks
    "reconcile_compact_daily": trips.reconcile_compact_daily,
    "reconcile_compact_raw": trips.reconcile_compact_raw,
    "reconcile_monthly_totals": trips.reconcile_monthly_totals,
    "compact_table_diff": trips.compact_table_diff,
    "compact_invariant_check": batch.compact_invariant_check,
    # storage
    "table_footprint": batch.table_footprint,
    "lookup_compact_month": batch.lookup_compact_month,
    "lookup_daily_month": batch.lookup_daily_month,
    "lookup_raw_month": batch.lookup_raw_month,
    "publish_packed_fact_formats": batch.publish_packed_fact_formats,
    "series_strings": trips.series_strings,
    "series_strings_roundtrip": trips.series_strings_roundtrip,
    # analyses on the arrays
    "monthly_totals": trips.monthly_totals,
    "monthly_totals_rollup": trips.monthly_totals_rollup,
    "month_over_month_change": trips.month_over_month_change,
    "year_over_year_change": trips.year_over_year_change,
    "first_last_active_day": trips.first_last_active_day,
    "idle_days_in_active_months": trips.idle_days_in_active_months,
    "active_days_distribution": trips.active_days_distribution,
    "compaction_ratio_by_month": trips.compaction_ratio_by_month,
    "fleet_compact_rollup": trips.fleet_compact_rollup,
    "vendor_dimension_join": trips.vendor_dimension_join,
    # analyses on expanded days
    "vendor_daily_share": trips.vendor_daily_share,
    "busiest_days_topk": trips.busiest_days_topk,
    "weekday_profile": trips.weekday_profile,
    "weekly_totals": trips.weekly_totals,
    "active_day_streaks": trips.active_day_streaks,
    "daily_trend": trips.daily_trend,
    "daily_anomalies": trips.daily_anomalies,
    "ewma_daily_trips": trips.ewma_daily_trips,
    "daily_trip_forecast": trips.daily_trip_forecast,
    "learned_day_anomalies": trips.learned_day_anomalies,
    "weekday_seasonal_forecast_accuracy": trips.weekday_seasonal_forecast_accuracy,
    # two-column key
    "vendor_zone_compact": trips.vendor_zone_compact,
    "borough_daily_rollup": trips.borough_daily_rollup,
    # quality
    "duplicate_trip_rows": trips.duplicate_trip_rows,
    "total_amount_mismatch": trips.total_amount_mismatch,
    "trip_row_validation": batch.trip_row_validation,
    # late deliveries
    "late_batch_affected_months": trips.late_batch_affected_months,
    "append_late_trips_raw": batch.append_late_trips_raw,
    "late_batch_merge_daily": batch.late_batch_merge_daily,
    "late_batch_merge_compact": batch.late_batch_merge_compact,
    "restate_trip_quarter": batch.restate_trip_quarter,
    # estimates and graph
    "approx_daily_fare_quantiles": trips.approx_daily_fare_quantiles,
    "approx_top_pickup_zones": trips.approx_top_pickup_zones,
    "sampled_monthly_trip_estimate": trips.sampled_monthly_trip_estimate,
    "zone_flow_pagerank": trips.zone_flow_pagerank,
    # streams
    "streaming_daily_fact": facts.streaming_daily_fact,
    "streaming_compact_fact": facts.streaming_compact_fact,
    "streaming_device_daily": facts.streaming_device_daily,
    "streaming_web_compact": facts.streaming_web_compact,
    # telemetry
    "telemetry_merge_deliveries": telemetry.telemetry_merge_deliveries,
    "relayout_packed_devices": telemetry.relayout_packed_devices,
    "lookup_device_month": telemetry.lookup_device_month,
    "telemetry_daily_fact": telemetry.telemetry_daily_fact,
    "telemetry_compact": telemetry.telemetry_compact,
    "telemetry_registry_join": telemetry.telemetry_registry_join,
    "telemetry_silent_days": telemetry.telemetry_silent_days,
    "telemetry_late_readings": telemetry.telemetry_late_readings,
    "telemetry_anomalies": telemetry.telemetry_anomalies,
    "telemetry_redelivery_dedup": telemetry.telemetry_redelivery_dedup,
    "telemetry_reconcile_compact_daily": telemetry.telemetry_reconcile_compact_daily,
    "telemetry_compaction_ratio_by_month": telemetry.telemetry_compaction_ratio_by_month,
    # web
    "web_daily_fact": web.web_daily_fact,
    "web_activity_compact": web.web_activity_compact,
    "web_monthly_distinct_sessions": web.web_monthly_distinct_sessions,
    "approx_monthly_sessions": web.approx_monthly_sessions,
    "web_compaction_ratio_by_month": web.web_compaction_ratio_by_month,
    "web_rolling_active_visitors": web.web_rolling_active_visitors,
    "web_visitor_retention": web.web_visitor_retention,
}
