"""The library's jobs paired with their reference SQL, for the comparison tests."""

from logbeam.plans import activity, breakdowns, events, growth, ingest, records, sales, support, traffic, windows
from logbeam.streaming import replay

BATCH = [
    (ingest.startup_log_parse, ingest.STARTUP_LOG_PARSE_SQL),
    (ingest.event_log_parse, ingest.EVENT_LOG_PARSE_SQL),
    (ingest.collector_lines, ingest.COLLECTOR_LINES_SQL),
    (ingest.raw_line_contains, ingest.RAW_LINE_CONTAINS_SQL),
    (ingest.hourly_line_volume, ingest.HOURLY_LINE_VOLUME_SQL),
    (ingest.log_quality_daily, ingest.LOG_QUALITY_DAILY_SQL),
    (activity.dau_total_by_date, activity.DAU_TOTAL_BY_DATE_SQL),
    (activity.dau_hourly_first_seen, activity.DAU_HOURLY_FIRST_SEEN_SQL),
    (activity.dau_dashboard_job, activity.DAU_DASHBOARD_JOB_SQL),
    (activity.new_devices_daily, activity.NEW_DEVICES_DAILY_SQL),
    (activity.dashboard_totals, activity.DASHBOARD_TOTALS_SQL),
    (activity.dau_by_area_os_version, activity.DAU_BY_AREA_OS_VERSION_SQL),
    (activity.new_device_retention, activity.NEW_DEVICE_RETENTION_SQL),
    (activity.weekly_active_devices, activity.WEEKLY_ACTIVE_DEVICES_SQL),
    (activity.channel_new_devices, activity.CHANNEL_NEW_DEVICES_SQL),
    (activity.late_dau_restatements, activity.LATE_DAU_RESTATEMENTS_SQL),
    (activity.weekly_active_job, activity.WEEKLY_ACTIVE_JOB_SQL),
    (breakdowns.area_valid_startups, breakdowns.AREA_VALID_STARTUPS_SQL),
    (breakdowns.area_os_contains_devices, breakdowns.AREA_OS_CONTAINS_DEVICES_SQL),
    (breakdowns.os_version_report_job, breakdowns.OS_VERSION_REPORT_JOB_SQL),
    (breakdowns.device_os_switches, breakdowns.DEVICE_OS_SWITCHES_SQL),
    (breakdowns.unseen_device_startups, breakdowns.UNSEEN_DEVICE_STARTUPS_SQL),
    (breakdowns.dedup_audit, breakdowns.DEDUP_AUDIT_SQL),
    (breakdowns.device_profile_latest, breakdowns.DEVICE_PROFILE_LATEST_SQL),
    (breakdowns.version_adoption_daily, breakdowns.VERSION_ADOPTION_DAILY_SQL),
    (breakdowns.area_spelling_variants, breakdowns.AREA_SPELLING_VARIANTS_SQL),
    (events.event_type_daily_counts, events.EVENT_TYPE_DAILY_COUNTS_SQL),
    (events.page_transition_counts, events.PAGE_TRANSITION_COUNTS_SQL),
    (events.item_top_k_daily, events.ITEM_TOP_K_DAILY_SQL),
    (events.online_devices_detail, events.ONLINE_DEVICES_DETAIL_SQL),
    (events.online_sessions, events.ONLINE_SESSIONS_SQL),
    (events.session_length_stats, events.SESSION_LENGTH_STATS_SQL),
    (records.call_record_job, records.CALL_RECORD_JOB_SQL),
    (records.calls_at_second, records.CALLS_AT_SECOND_SQL),
    (records.contact_call_totals, records.CONTACT_CALL_TOTALS_SQL),
    (records.call_duration_quantiles, records.CALL_DURATION_QUANTILES_SQL),
    (records.contact_directory_clean, records.CONTACT_DIRECTORY_CLEAN_SQL),
    (records.unknown_number_calls, records.UNKNOWN_NUMBER_CALLS_SQL),
    (records.person_etl_job, records.PERSON_ETL_JOB_SQL),
    (records.people_lookup, records.PEOPLE_LOOKUP_SQL),
    (records.phone_prefix_groups, records.PHONE_PREFIX_GROUPS_SQL),
    (records.class_score_job, records.CLASS_SCORE_JOB_SQL),
    (records.class_top_scores, records.CLASS_TOP_SCORES_SQL),
    (records.page_hit_rows, records.PAGE_HIT_ROWS_SQL),
    (records.page_visit_job, records.PAGE_VISIT_JOB_SQL),
    (records.approx_top_pages, records.APPROX_TOP_PAGES_SQL),
    (sales.sale_detail_page_job, sales.SALE_DETAIL_PAGE_JOB_SQL),
    (sales.sales_by_age_band, sales.SALES_BY_AGE_BAND_SQL),
    (sales.sales_by_gender, sales.SALES_BY_GENDER_SQL),
    (sales.sale_region_map_job, sales.SALE_REGION_MAP_JOB_SQL),
    (sales.daily_category_revenue, sales.DAILY_CATEGORY_REVENUE_SQL),
    (sales.sale_dedup_snapshot, sales.SALE_DEDUP_SNAPSHOT_SQL),
    (sales.sale_keyword_search, sales.SALE_KEYWORD_SEARCH_SQL),
    (sales.criteria_filter_rows, sales.CRITERIA_FILTER_ROWS_SQL),
    (sales.bulk_update_rows, sales.BULK_UPDATE_ROWS_SQL),
    (sales.bulk_delete_rows, sales.BULK_DELETE_ROWS_SQL),
    (sales.count_matching_rows, sales.COUNT_MATCHING_ROWS_SQL),
    (sales.distinct_values, sales.DISTINCT_VALUES_SQL),
    (sales.ordered_rows, sales.ORDERED_ROWS_SQL),
    (windows.word_window_counts, windows.WORD_WINDOW_COUNTS_SQL),
    (events.cart_conversion_job, events.CART_CONVERSION_JOB_SQL),
    (events.app_error_version_job, events.APP_ERROR_VERSION_JOB_SQL),
    (growth.device_growth_job, growth.DEVICE_GROWTH_JOB_SQL),
    (growth.channel_revenue_job, growth.CHANNEL_REVENUE_JOB_SQL),
    (growth.region_market_job, growth.REGION_MARKET_JOB_SQL),
    (growth.dashboard_refresh_job, growth.DASHBOARD_REFRESH_JOB_SQL),
    (traffic.call_load_job, traffic.CALL_LOAD_JOB_SQL),
    (traffic.web_traffic_job, traffic.WEB_TRAFFIC_JOB_SQL),
    (ingest.log_field_catalog_job, ingest.LOG_FIELD_CATALOG_SQL),
    (sales.sales_dashboard_job, sales.SALES_DASHBOARD_SQL),
    (events.also_clicked_job, events.ALSO_CLICKED_JOB_SQL),
    (support.device_day_history, support.DEVICE_DAY_HISTORY_SQL),
    (support.person_erasure_job, support.PERSON_ERASURE_SQL),
]

STREAMING = [
    (replay.dau_stream_job, replay.DAU_STREAM_JOB_SQL),
    (replay.region_device_os_job, replay.REGION_DEVICE_OS_JOB_SQL),
    (replay.region_user_period_job, replay.REGION_USER_PERIOD_JOB_SQL),
    (replay.region_os_share_job, replay.REGION_OS_SHARE_JOB_SQL),
    (replay.online_device_window_job, replay.ONLINE_DEVICE_WINDOW_JOB_SQL),
    (replay.online_peak_job, replay.ONLINE_PEAK_JOB_SQL),
    (replay.launch_session_stream_job, replay.LAUNCH_SESSION_STREAM_JOB_SQL),
    (replay.online_session_stream_job, events.ONLINE_SESSIONS_SQL),
    (replay.dau_stream_audit_job, breakdowns.DEDUP_AUDIT_SQL),
    (replay.top_words_window_job, windows.TOP_WORDS_WINDOW_JOB_SQL),
    (replay.message_count_window_job, windows.MESSAGE_COUNT_WINDOW_JOB_SQL),
    (replay.record_count_window_job, windows.RECORD_COUNT_WINDOW_JOB_SQL),
    (replay.log_collector_job, replay.LOG_COLLECTOR_JOB_SQL),
    (replay.device_activity_feed_job, replay.DEVICE_ACTIVITY_FEED_JOB_SQL),
]
