"""Named catalogue of the jobs, for the command line and for tests.

Each entry maps a job name to a function ``(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from tripstream.plans import demos, feeds, fleet, labs, reports, trips
from tripstream.streaming import jobs as streams

JOBS = {
    "ride_cleansing_job": labs.ride_cleansing_job,
    "rides_and_fares_job": labs.rides_and_fares_job,
    "hourly_tips_job": labs.hourly_tips_job,
    "long_ride_alerts_job": labs.long_ride_alerts_job,
    "ride_count_job": labs.ride_count_job,
    "count_with_timeout_job": demos.count_with_timeout_job,
    "watermarks_job": demos.watermarks_job,
    "side_output_job": demos.side_output_job,
    "execution_mode_job": demos.execution_mode_job,
    "operator_demo_job": demos.operator_demo_job,
    "enrich_rides_job": demos.enrich_rides_job,
    "connected_streams_job": demos.connected_streams_job,
    "deduplicator_job": demos.deduplicator_job,
    "running_concat": demos.running_concat_job,
    "tumbling_by_key": demos.tumbling_by_key_job,
    "tumbling_global": demos.tumbling_global_job,
    "split_tokens": demos.split_tokens_job,
    "filter_by_length": demos.filter_by_length_job,
    "filter_by_prefix": demos.filter_by_prefix_job,
    "parse_ints": demos.parse_ints_job,
    "scan_rides": feeds.scan_rides,
    "scan_fares": feeds.scan_fares,
    "scan_fares_bounded": feeds.scan_fares_bounded,
    "sink_roundtrip": feeds.sink_roundtrip,
    "export_ride_lines": feeds.export_ride_lines,
    "export_fare_lines": feeds.export_fare_lines,
    "export_ride_fare_lines": feeds.export_ride_fare_lines,
    "export_enriched_ride_lines": feeds.export_enriched_ride_lines,
    "dedup_ride_events": feeds.dedup_ride_events,
    "dedup_fares": feeds.dedup_fares,
    "ride_status_upsert": feeds.ride_status_upsert,
    "hourly_tips": reports.hourly_tips,
    "hourly_top_driver_ties": reports.hourly_top_driver_ties,
    "running_top_driver": reports.running_top_driver,
    "daily_top_driver": reports.daily_top_driver,
    "daily_driver_earnings": reports.daily_driver_earnings,
    "hourly_tips_by_payment_type": reports.hourly_tips_by_payment_type,
    "unmatched_fares": reports.unmatched_fares,
    "ride_fare_mismatch": reports.ride_fare_mismatch,
    "rides_with_fares_consuming": reports.rides_with_fares_consuming,
    "rides_with_fares_consuming_leftover": reports.rides_with_fares_consuming_leftover,
    "late_fares": reports.late_fares,
    "hourly_tips_on_time": reports.hourly_tips_on_time,
    "watermark_in_order": reports.watermark_in_order,
    "watermark_bounded": reports.watermark_bounded,
    "late_ride_events": reports.late_ride_events,
    "ride_starts": reports.ride_starts,
    "rides_with_cells": reports.rides_with_cells,
    "completed_rides": reports.completed_rides,
    "open_ride_events": reports.open_ride_events,
    "first_ride_per_driver": reports.first_ride_per_driver,
    "hourly_ride_counts": reports.hourly_ride_counts,
    "trip_distance": reports.trip_distance,
    "trip_distance_corrected": reports.trip_distance_corrected,
    "trip_heading": reports.trip_heading,
    "trip_heading_corrected": reports.trip_heading_corrected,
    "rides_near_point": reports.rides_near_point,
    "ride_speed": reports.ride_speed,
    "minutes_by_start_cell": reports.minutes_by_start_cell,
    "cell_flows": reports.cell_flows,
    "pickup_cell_centers": reports.pickup_cell_centers,
    "hourly_top_pickup_cell": reports.hourly_top_pickup_cell,
    "route_cell_traffic": reports.route_cell_traffic,
    "long_rides_by_start_cell": reports.long_rides_by_start_cell,
    "trip_minutes_quantiles_approx": reports.trip_minutes_quantiles_approx,
    "driver_idle_sessions": reports.driver_idle_sessions,
    "trip_table_job": trips.trip_table_job,
    "taxi_empty_runs_job": trips.taxi_empty_runs_job,
    "fleet_load_job": trips.fleet_load_job,
    "travel_time_job": trips.travel_time_job,
    "driver_payout_job": fleet.driver_payout_job,
    "demand_forecast_job": fleet.demand_forecast_job,
    "ride_pooling_job": fleet.ride_pooling_job,
    "rides_in_event_order": reports.rides_in_event_order,
    "hourly_active_drivers_approx": reports.hourly_active_drivers_approx,
    "running_ride_count_stream": streams.running_ride_count_stream,
    "rides_with_fares_stream": streams.rides_with_fares_stream,
    "hourly_top_driver_stream": streams.hourly_top_driver_stream,
    "long_ride_alerts_stream": streams.long_ride_alerts_stream,
    "long_ride_alerts_eager": streams.long_ride_alerts_eager,
    "rides_and_fares_restart": streams.rides_and_fares_restart,
    "rides_with_fares_consuming_stream": streams.rides_with_fares_consuming_stream,
    "enrichment_state_job": streams.enrichment_state_job,
    "live_blocklist_job": streams.live_blocklist_job,
}
