"""Registry of jobs, keyed by CLI name."""

from beatbook.plans.estimates.sampling import sampled_domestic_share
from beatbook.plans.estimates.sketches import (
    approx_distinct_rollup,
    approx_filing_delay_quantiles,
    approx_heavy_blocks,
)
from beatbook.plans.filing.late_arrests import late_arrest_rates
from beatbook.plans.filing.nowcast import late_filing_nowcast
from beatbook.plans.filing.restatements import year_count_restatements
from beatbook.plans.ingest.current import current_incidents, upsert_feed_into_incidents
from beatbook.plans.ingest.export import export_incident_csv
from beatbook.plans.ingest.load import load_incident_table
from beatbook.plans.ingest.publish import publish_feed_topics
from beatbook.plans.ingest.quarantine import quarantine_bad_lines
from beatbook.plans.ingest.validity import incident_version_history
from beatbook.plans.messages.audit import (
    cross_topic_reconciliation,
    live_count_inflation,
    topic_delivery_audit,
)
from beatbook.plans.messages.cleaning import decode_row_payloads, unwrap_field_messages
from beatbook.plans.messages.lookback import (
    domestic_pct_timeline,
    history_plus_live_counts,
)
from beatbook.plans.models.arrests import arrest_likelihood_model
from beatbook.plans.models.clusters import block_mix_clusters, incident_location_centers
from beatbook.plans.models.domestic import domestic_flag_imputation
from beatbook.plans.models.forecasts import (
    monthly_type_forecast,
    next_year_block_forecast,
)
from beatbook.plans.places.emerging import emerging_hotspot_scan
from beatbook.plans.places.hotspots import hotspot_areas
from beatbook.plans.places.profiles import block_profiles, frequent_type_sets
from beatbook.plans.places.rankings import (
    block_concentration,
    block_rank_changes,
    ranking_hit_rate,
    street_ranking,
    top_blocks_per_year_and_type,
)
from beatbook.plans.places.repeats import near_repeat_share, repeat_domestic_incidents
from beatbook.plans.plain_text.lines import comma_split_damage, raw_line_census
from beatbook.plans.plain_text.pieces import (
    raw_boolean_token_counts,
    raw_field_projection,
    raw_not_false_block_share,
    raw_year_slice_counts,
)
from beatbook.plans.plain_text.results import raw_stored_results
from beatbook.plans.quality.fields import (
    block_spelling_merge,
    field_completeness_by_year,
    offense_code_mismatches,
)
from beatbook.plans.quality.linked_reports import linked_report_groups
from beatbook.plans.quality.places import fill_missing_places
from beatbook.plans.quality.revisions import type_reclassifications
from beatbook.plans.report.questions import (
    block_arrest_share,
    domestic_counts,
    domestic_share,
    type_counts,
    year_counts,
)
from beatbook.plans.report.rankings import ranking_slice, tuple_text_round_trip
from beatbook.plans.report.refresh import refresh_stored_counts
from beatbook.plans.report.summary import batch_summary_report
from beatbook.plans.trends.breakdowns import (
    domestic_arrests_by_setting,
    incident_cube,
    type_trend_by_year,
)
from beatbook.plans.trends.districts import district_daily_trend, weekday_hour_profile
from beatbook.streaming import (
    apps,
    block_lists,
    block_watch,
    boards,
    landing,
    per_incident,
    totals,
)

# Jobs that run once over the tables in a data directory.
JOBS = {
    job.__name__: job
    for job in (
        batch_summary_report,
        domestic_counts,
        domestic_share,
        type_counts,
        block_arrest_share,
        year_counts,
        ranking_slice,
        tuple_text_round_trip,
        refresh_stored_counts,
        load_incident_table,
        quarantine_bad_lines,
        publish_feed_topics,
        current_incidents,
        upsert_feed_into_incidents,
        incident_version_history,
        export_incident_csv,
        raw_line_census,
        raw_field_projection,
        raw_boolean_token_counts,
        raw_not_false_block_share,
        raw_year_slice_counts,
        raw_stored_results,
        comma_split_damage,
        decode_row_payloads,
        unwrap_field_messages,
        history_plus_live_counts,
        cross_topic_reconciliation,
        topic_delivery_audit,
        live_count_inflation,
        domestic_pct_timeline,
        type_reclassifications,
        field_completeness_by_year,
        offense_code_mismatches,
        block_spelling_merge,
        linked_report_groups,
        fill_missing_places,
        year_count_restatements,
        late_arrest_rates,
        late_filing_nowcast,
        incident_cube,
        type_trend_by_year,
        domestic_arrests_by_setting,
        weekday_hour_profile,
        district_daily_trend,
        top_blocks_per_year_and_type,
        block_concentration,
        block_rank_changes,
        ranking_hit_rate,
        street_ranking,
        block_profiles,
        repeat_domestic_incidents,
        near_repeat_share,
        hotspot_areas,
        frequent_type_sets,
        emerging_hotspot_scan,
        approx_heavy_blocks,
        approx_distinct_rollup,
        approx_filing_delay_quantiles,
        sampled_domestic_share,
        arrest_likelihood_model,
        domestic_flag_imputation,
        monthly_type_forecast,
        next_year_block_forecast,
        block_mix_clusters,
        incident_location_centers,
        apps.stream_domestic_and_types_app,
        apps.stream_years_and_blocks_app,
        boards.stream_domestic_counts,
        boards.stream_domestic_pct,
        boards.stream_top_types,
        boards.stream_year_counts,
        boards.stream_top_blocks,
        apps.feed_to_live_snapshots,
        landing.stream_archive_payloads,
        landing.stream_upsert_incidents,
        per_incident.stream_current_type_counts,
        per_incident.stream_domestic_by_type,
        block_lists.stream_weekly_top_blocks,
        block_watch.stream_block_bursts,
        totals.stream_reporting_delay,
        totals.stream_serious_by_district,
        block_watch.stream_block_record_alerts,
        block_lists.stream_approx_top_blocks,
    )
}

# Streaming jobs that consume a source until stopped.
LIVE_JOBS = {
    "domestic_counts": boards.DomesticBoard,
    "domestic_pct": boards.DomesticPercentage,
    "top_types": boards.TypeBoard,
    "year_counts": boards.YearBoard,
    "top_blocks": boards.BlockBoard,
    "block_counts": totals.BlockCounts,
    "reporting_delay": totals.ReportingDelay,
    "serious_by_district": totals.SeriousByDistrict,
    "archive_payloads": landing.PayloadArchive,
    "upsert_incidents": landing.LiveIncidents,
    "current_type_counts": per_incident.CurrentTypeCounts,
    "domestic_by_type": per_incident.DomesticByType,
    "weekly_top_blocks": block_lists.WeeklyTopBlocks,
    "approx_top_blocks": block_lists.ApproxTopBlocks,
    "block_bursts": block_watch.BlockBursts,
    "block_record_alerts": block_watch.BlockRecordAlerts,
}
