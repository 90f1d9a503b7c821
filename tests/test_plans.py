"""Physical plans: one scan of the collector log per report, no Python evaluation,
and filters that reach the scan."""

import re

import pytest

from logbeam.plans import activity, breakdowns, events, ingest, records, sales

REPORTS = [ingest.hourly_line_volume, ingest.log_quality_daily, activity.dau_total_by_date,
           activity.dau_hourly_first_seen, activity.new_devices_daily, activity.dashboard_totals,
           activity.dau_by_area_os_version, activity.weekly_active_devices, activity.channel_new_devices,
           activity.approx_dau_by_area, activity.late_dau_restatements, activity.new_device_retention,
           breakdowns.device_os_switches,
           breakdowns.unseen_device_startups, breakdowns.dedup_audit,
           breakdowns.version_adoption_daily, events.event_type_daily_counts, events.page_transition_counts,
           events.item_top_k_daily, events.online_devices_detail, events.online_sessions,
           events.session_length_stats]


def final_plan(df) -> str:
    """The physical plan, planned without adaptive execution so that every scan
    and subquery is printed once."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_collector_reports_read_the_log_once(spark, small_dir, job):
    plan = final_plan(job(spark, small_dir))
    assert len(re.findall(r"FileScan parquet [^\n]*app_log_raw", plan)) == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_people_lookups_share_one_scan(spark, small_dir):
    assert final_plan(records.people_lookup(spark, small_dir)).count("FileScan") == 1


def test_projection_and_filters_reach_the_scan(spark, small_dir):
    plan = final_plan(sales.sale_detail_page_job(spark, small_dir))
    scans = re.findall(r"FileScan parquet [^\n]*sale_detail[^\n]*", plan)
    assert scans
    for scan in scans:
        assert "EqualTo(dt,2024-03-15)" in scan and "StringContains(sku_name,red)" in scan
        assert "region" not in scan.split("ReadSchema")[1]
    assert any("user_gender:string" in scan for scan in scans)
    plan = final_plan(records.calls_at_second(spark, small_dir, out_dir=None))
    assert "EqualTo(ctime,20240315120000)" in plan
