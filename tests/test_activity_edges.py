"""Edge cases of parsing and daily active devices, on tables the tests build."""

import re

from logbeam.functions.applog import startup_rows
from logbeam.functions.timecols import derive_time_columns
from logbeam.plans import activity, ingest
from tables import event, log_rows, startup, write_tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_startup_keeps_its_hour_in_any_arrival_order(spark, tmp_path):
    lines = [startup("mid_1", "2024-03-15 09:10:00"), startup("mid_1", "2024-03-15 08:10:00")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    assert rows(activity.dau_hourly_first_seen(spark, base), "log_hour", "n") == [("08", 1)]
    totals = activity.dau_total_by_date(spark, base).collect()
    assert [(str(r.log_date), r.dau) for r in totals] == [("2024-03-15", 1)]


def test_midnight_splits_days_in_utc_but_not_in_shanghai(spark, tmp_path):
    lines = [startup("mid_1", "2024-03-15 23:59:59.999"), startup("mid_1", "2024-03-16 00:00:00.000")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    raw = ingest.app_log(spark, base)
    utc = {str(r.log_date) for r in startup_rows(raw).collect()}
    assert utc == {"2024-03-15", "2024-03-16"}
    shanghai = derive_time_columns(startup_rows(raw).drop("log_date", "log_hour", "log_hour_minute"),
                                   "ts", "Asia/Shanghai")
    assert {str(r.log_date) for r in shanghai.collect()} == {"2024-03-16"}
    assert {r.log_hour_minute for r in shanghai.collect()} == {"07:59", "08:00"}


def test_date_without_data_gives_zero_rows(spark, tmp_path):
    base = write_tables(spark, tmp_path, app_log_raw=log_rows([startup("mid_1", "2024-03-01 10:00:00")]))
    chart = activity.dau_dashboard_job(spark, base, date="2024-03-15").collect()
    assert len(chart) == 24 and all(r.today == 0 and r.yesterday == 0 for r in chart)
    totals = {r.id: r.value for r in activity.dashboard_totals(spark, base, date="2024-03-15").collect()}
    assert totals == {"dau": 0, "newMid": 0}


def test_only_broken_lines_are_rejected_and_empty_ids_dropped(spark, tmp_path):
    reordered = '{"ts": %d, "vs": "2.0", "mid": "mid_2", "type": "startup", "net": "wifi", "trace": "%s"}' % (
        1710496800000, "x" * 3000)
    lines = [startup("mid_1", "2024-03-15 10:00:00"), reordered,
             startup("mid_1", "2024-03-15 10:00:00")[:40],  # truncated on purpose
             startup("", "2024-03-15 10:00:00"), startup(None, "2024-03-15 10:00:00"),
             '{"type": "startup", "uid": "9", "ts": 1710496800000}', None]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines, "2024-03-15 10:00:01"))
    parsed = ingest.startup_log_parse(spark, base)
    assert rows(parsed, "mid") == [("mid_1",), ("mid_2",)]
    quality = ingest.log_quality_daily(spark, base).collect()[0]
    assert (quality.lines, quality.unparseable, quality.no_mid) == (7, 2, 3)


def test_missing_ts_falls_back_to_arrival(spark, tmp_path):
    line = '{"type": "startup", "mid": "mid_5"}'
    base = write_tables(spark, tmp_path, app_log_raw=log_rows([line], "2024-03-15 06:30:00"))
    r = ingest.startup_log_parse(spark, base).collect()[0]
    assert (str(r.log_date), r.log_hour, r.log_hour_minute) == ("2024-03-15", "06", "06:30")


def test_weekly_login_threshold_counts_each_login(spark, tmp_path):
    rows_ = []
    for mid, n in (("a", 6), ("b", 7), ("c", 8)):
        rows_ += [(mid, 20240325 + (i % 7)) for i in range(n)]
    rows_ += [("a", 20240324), ("d", None), (None, 20240330), ("", 20240330),
              ("b", 1711843200000)]  # epoch ms of 2024-03-31 00:00 UTC
    base = write_tables(spark, tmp_path, activity_rows=rows_)
    got = rows(activity.weekly_active_job(spark, base, as_of="2024-03-31"), "id", "num")
    assert got == [("b", 8), ("c", 8)]


def test_new_devices_never_exceed_daily_actives(spark, small_dir):
    dau = {r.log_date: r.dau for r in activity.dau_total_by_date(spark, small_dir).collect()}
    new = {r.log_date: r.new_devices for r in activity.new_devices_daily(spark, small_dir).collect()}
    hourly = activity.dau_hourly_first_seen(spark, small_dir).groupBy("log_date").sum("n").collect()
    assert set(dau) == set(new) and all(new[d] <= dau[d] for d in dau)
    assert all(dau[r.log_date] == r["sum(n)"] for r in hourly)


def test_retention_is_null_past_the_last_date(spark, tmp_path):
    lines = [startup("a", "2024-03-01 10:00:00"), startup("a", "2024-03-02 10:00:00"),
             startup("b", "2024-03-02 11:00:00"), startup("a", "2024-03-08 10:00:00")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    got = {str(r.cohort_date): (r.cohort, r.day1, r.day7)
           for r in activity.new_device_retention(spark, base).collect()}
    assert got == {"2024-03-01": (1, 1, 1), "2024-03-02": (1, 0, None)}


def test_events_of_startup_devices_are_not_startups(spark, tmp_path):
    lines = [event("mid_1", "2024-03-15 10:00:00"), startup("mid_1", "2024-03-15 10:00:05")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    assert ingest.startups(spark, base).count() == 1 and ingest.events(spark, base).count() == 1


def test_reports_read_the_typed_table_the_same_way(spark, small_dir):
    typed = ingest.startup_log_parse(spark, small_dir)
    from_raw = sorted(map(tuple, activity.dau_by_area_os_version(spark, small_dir).collect()), key=repr)
    from_typed = sorted(map(tuple, activity.dau_by_area_os_version(spark, small_dir, starts=typed).collect()),
                        key=repr)
    assert from_raw == from_typed


def test_dashboard_reads_only_two_date_partitions(spark, small_dir, tmp_path):
    stored = activity.write_dau_detail(spark, small_dir, str(tmp_path / "detail"))
    chart = activity.hourly_today_vs_yesterday(stored, "2024-03-15")
    chart.collect()
    plan = chart._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*log_date#\d+ IN \(2024-03-15,2024-03-14\)", plan)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gaps_of_several_days_are_filled(spark, tmp_path):
    lines = [startup("a", "2024-03-01 10:00:00"), startup("b", "2024-03-10 10:00:00"),
             startup("a", "2024-03-10 11:00:00")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    dau = [(str(r.log_date), r.dau) for r in activity.dau_total_by_date(spark, base).orderBy("log_date").collect()]
    assert dau == [("2024-03-01", 1)] + [(f"2024-03-{d:02d}", 0) for d in range(2, 10)] + [("2024-03-10", 2)]
    new = {str(r.log_date): r.new_devices for r in activity.new_devices_daily(spark, base).collect()}
    assert len(new) == 10 and new["2024-03-01"] == 1 and new["2024-03-10"] == 1 and sum(new.values()) == 2
    week = {str(r.as_of): r.devices for r in activity.weekly_active_devices(spark, base).collect()}
    assert len(week) == 10 and week["2024-03-07"] == 1 and week["2024-03-08"] == 0 and week["2024-03-10"] == 2


def test_profile_upsert_reruns_and_late_lines(spark, tmp_path):
    lines = [startup("m1", "2024-03-15 10:00:00", os="ios", vs="1"),
             startup("m1", "2024-03-15 12:00:00", os="andriod", vs="2"),
             startup("m2", "2024-03-15 11:00:00"),
             startup("m1", "2024-03-15 09:00:00", vs="0")]  # late: earlier ts, later position
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    starts = ingest.startups(spark, base)
    path = str(tmp_path / "profiles")
    first, rest = starts.where("line_id < 2"), starts.where("line_id >= 2")
    for load in (first, rest, rest, first):
        activity.upsert_profiles(spark, path, load)
    got = {r.mid: (r.os, r.vs, r.startups, r.first_seen.hour, r.last_seen.hour)
           for r in activity.read_profiles(spark, path, activity.profile_schema(starts)).collect()}
    assert got == {"m1": ("andriod", "2", 3, 9, 12), "m2": ("ios", "1.0", 1, 11, 11)}


def test_single_ingest_pass_feeds_reports_and_quarantine(spark, odd_dir, tmp_path):
    from logbeam.plans import events
    stored = ingest.ingest_lines(spark, odd_dir, str(tmp_path / "lines"))
    rejects = ingest.rejected_lines(stored)
    raw = ingest.app_log(spark, odd_dir)
    assert rejects.count() == raw.count() - stored.where("kind <> 'rejected'").count()
    assert rejects.where("line IS NOT NULL").count() == raw.where("line IS NOT NULL").count() - \
        stored.where("kind <> 'rejected'").count()
    starts = stored.where("kind = 'startup'")
    evs = stored.where("kind = 'event'")

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)
    assert rows(activity.dau_total_by_date(spark, odd_dir, starts=starts)) == \
        rows(activity.dau_total_by_date(spark, odd_dir))
    assert rows(events.event_type_daily_counts(spark, odd_dir, evs=evs)) == \
        rows(events.event_type_daily_counts(spark, odd_dir))
