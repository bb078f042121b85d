"""Every job of the library by name. Each takes a session and the folder
holding the input tables and returns a DataFrame."""

from __future__ import annotations

from sitepulse.plans import air, clean, datasets, forecast, history, ingest, refresh, reports, stored
from sitepulse.streaming import ingest as stream_ingest
from sitepulse.streaming import jobs as stream_jobs

JOBS = {
    "after_high_water_mark": ingest.readings_after_marks,
    "air_series": air.air_series,
    "anchor_coverage": datasets.anchor_counts,
    "anchor_sample_times": air.anchored_samples,
    "approx_spike_threshold": clean.approx_spike_threshold,
    "asof_nearest": datasets.nearest_matches,
    "asof_previous": stream_jobs.previous_air_values,
    "assemble_features": datasets.assembled_features,
    "assign_event_ids": ingest.event_ids,
    "audit_common_anchors": datasets.anchor_audit,
    "backfill_range": ingest.backfill,
    "canonicalize_metrics": ingest.channel_values,
    "channel_completeness": reports.channel_completeness,
    "choose_donors": history.chosen_donors,
    "classify_devices": ingest.device_families,
    "clean_table": clean.clean_table,
    "common_anchors": datasets.common_anchor_list,
    "conform_features": datasets.conformed_features,
    "consumption_forecast": forecast.consumption_forecast,
    "correct_history": history.corrected_history,
    "counter_delta_backward": clean.backward_deltas,
    "counter_segments": clean.meter_segments,
    "decode_frames": air.decoded_frames,
    "dedupe_by_key": datasets.deduped_labels,
    "desk_occupancy_profile": reports.desk_occupancy_profile,
    "detail_table": stored.detail_table,
    "device_health": reports.device_health,
    "event_buckets": ingest.time_buckets,
    "fill_forward_backward": clean.filled_history,
    "filter_counter_spikes": clean.spike_filtered,
    "finalize_discrete": clean.finalized_discrete,
    "flatten_payloads": ingest.payload_fields,
    "forward_targets": datasets.forward_labels,
    "high_water_marks": ingest.new_marks,
    "horizon_datasets": datasets.horizon_datasets,
    "hourly_energy_by_site": reports.hourly_energy_by_site,
    "imputation_models": clean.fitted_models,
    "impute_from_donors": clean.imputed_targets,
    "impute_with_saved_models": clean.imputed_with_saved_models,
    "incremental_refresh": refresh.incremental_refresh,
    "ingest_readings": ingest.ingest_readings,
    "ingest_summary": ingest.ingest_counts,
    "interpolate_short_gaps": clean.interpolated_history,
    "last_real_observation": clean.last_real_air,
    "late_document_report": reports.late_document_report,
    "latest_n": datasets.latest_readings,
    "line_repeats": reports.line_repeats,
    "local_calendar": clean.local_calendar,
    "lookback_consumption": datasets.lookback_lags,
    "mask_out_of_range": clean.masked_history,
    "merge_buckets": ingest.bucket_readings,
    "meter_intervals": clean.meter_intervals,
    "meter_resets": clean.meter_resets,
    "model_calendar": clean.model_calendar,
    "normalize_timezone": clean.normalized_timezone,
    "pad_or_cap_stale": clean.padded_air,
    "padding_audit": clean.padding_audit,
    "parse_payloads": ingest.payload_maps,
    "pivot_samples": air.first_samples,
    "project_payloads": ingest.typed_payloads,
    "prune_detail": stored.pruned_detail,
    "publish_snapshot": datasets.published_snapshot,
    "quarantine_frames": air.frame_rejects,
    "read_raw_events": ingest.raw_events,
    "recode_occupancy": clean.recoded_occupancy,
    "refresh_stored_tables": stored.refreshed_tables,
    "resample_grid": air.sample_grid,
    "room_aggregates": clean.room_summary,
    "scale_units": air.scaled_samples,
    "serving_snapshot": datasets.serving_snapshot,
    "stream_air_events": stream_jobs.air_events,
    "stream_air_restart": stream_jobs.air_restart,
    "stream_bucket_merge": stream_jobs.bucket_merge,
    "stream_fill_last_known": stream_jobs.fill_last_known,
    "stream_ingest": stream_ingest.streamed_history,
    "stream_late_readings": stream_jobs.late_readings,
    "stream_meter_consumption": stream_jobs.meter_consumption,
    "stream_normalize": stream_jobs.normalized_events,
    "tag_metric_groups": clean.metric_groups,
    "trailing_stats": datasets.trailing_history_stats,
    "union_batches": ingest.union_batches,
    "unusual_consumption": history.unusual_consumption,
    "upsert_readings": ingest.upserted_history,
    "wide_channel_table": clean.wide_channels,
    "write_horizon_datasets": datasets.written_datasets,
}
