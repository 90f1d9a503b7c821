"""Streaming jobs: several micro-batches, restarts from checkpoint, late rows.

Input files are added to a table folder between runs; each run drains what is
there with an available-now trigger and resumes from the same checkpoint.
"""

import datetime as dt

from pyspark.sql import functions as F

from logbeam.plans import activity
from logbeam.schemas import APP_LOG_RAW, WORD_LINE
from logbeam.sources.tables import stream_table
from logbeam.streaming import jobs
from logbeam.streaming.runner import AVAILABLE_NOW, finish
from tables import at, event, log_rows, startup

TABLE = "app_log_raw"


def add_file(spark, base, rows, schema=APP_LOG_RAW, name=TABLE):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def drain(spark, base, start, root, schema=APP_LOG_RAW, name=TABLE, **kw):
    lines = stream_table(spark, base, name, schema, max_files_per_trigger=1)
    finish(start(lines, root, trigger=AVAILABLE_NOW, **kw))


def renumber(rows, first):
    return [(first + i, r[1], r[2]) for i, r in enumerate(rows)]


def test_dau_stream_across_batches_and_restart(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "out")
    first = log_rows([startup("m1", "2024-03-15 09:10:00", vs="late"), startup("m2", "2024-03-15 10:00:00")])
    add_file(spark, base, first)
    drain(spark, base, jobs.start_dau_stream, root)
    # the earlier startup of m1 arrives in a later batch, with a resent copy of m2
    # and a line broken on purpose
    second = renumber(log_rows([startup("m1", "2024-03-15 08:10:00", vs="early"),
                                startup("m2", "2024-03-15 10:00:00"), "{broken"]), 10)
    add_file(spark, base, second)
    drain(spark, base, jobs.start_dau_stream, root)
    drain(spark, base, jobs.start_dau_stream, root)  # nothing new: nothing changes
    detail = {(r.mid, r.log_hour, r.vs) for r in jobs.read_dau_detail(spark, root).collect()}
    assert detail == {("m1", "08", "early"), ("m2", "10", "1.0")}
    seen = spark.read.parquet(f"{root}/seen").collect()
    assert sorted((r.set_key, r.member) for r in seen) == [("dau:2024-03-15", "m1"), ("dau:2024-03-15", "m2")]
    assert spark.read.parquet(f"{root}/rejects").count() == 1


def test_dau_stream_drops_rows_behind_the_watermark(spark, tmp_path):
    # a row is behind the watermark once its whole day has closed
    base, root = str(tmp_path / "in"), str(tmp_path / "out")
    add_file(spark, base, log_rows([startup("m1", "2024-03-16 12:00:00")]))
    drain(spark, base, jobs.start_dau_stream, root, lateness="1 hour")
    add_file(spark, base, renumber(log_rows([startup("m2", "2024-03-15 20:00:00"),
                                             startup("m3", "2024-03-16 09:00:00")]), 10))
    drain(spark, base, jobs.start_dau_stream, root, lateness="1 hour")
    assert {r.mid for r in jobs.read_dau_detail(spark, root).collect()} == {"m1", "m3"}


def test_stream_matches_batch_detail(spark, small_dir, tmp_path):
    root = str(tmp_path / "out")
    drain(spark, small_dir, jobs.start_dau_stream, root)
    stream = {tuple(r) for r in jobs.read_dau_detail(spark, root).collect()}
    batch = {tuple(r) for r in activity.dau_detail(activity.startups(spark, small_dir)).collect()}
    assert stream == batch


def test_region_sets_and_share(spark, tmp_path):
    base = str(tmp_path / "in")
    add_file(spark, base, log_rows([startup("m1", "2024-03-15 10:00:00", os="ios"),
                                    startup("m1", "2024-03-15 10:01:00", os="andriod"),
                                    startup("m2", "2024-03-15 10:02:00", os="andriod"),
                                    startup("m3", "2024-03-15 10:03:00", os="andriod", area=" beijing")]))
    add_file(spark, base, renumber(log_rows([startup("m1", "2024-03-15 11:00:00", os="ios")]), 10))
    sets, share = str(tmp_path / "sets"), str(tmp_path / "share")
    drain(spark, base, jobs.start_region_device_os, sets)
    drain(spark, base, jobs.start_region_device_os, sets)
    got = {r.os: r.devices for r in jobs.read_region_device_os(spark, sets).collect()}
    assert got == {"ios": 1, "andriod": 2}
    drain(spark, base, jobs.start_region_os_share, share)
    r = jobs.read_region_os_share(spark, share).collect()[0]
    assert (r.area, r.records, r.os_records, r.share) == ("beijing", 5, 2, 0.4)


def test_share_is_null_without_records(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "share")
    add_file(spark, base, log_rows([startup("m1", "2024-03-15 10:00:00", area="hubei")]))
    drain(spark, base, jobs.start_region_os_share, root)
    r = jobs.read_region_os_share(spark, root).collect()[0]
    assert (r.records, r.os_records, r.share) == (0, 0, None)


def naive(text):
    return at(text).replace(tzinfo=None)


def test_online_counts_over_batches_keep_the_latest_write(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "online")
    add_file(spark, base, log_rows([event("a", "2024-03-15 10:00:01"), event("b", "2024-03-15 10:00:02")]))
    add_file(spark, base, renumber(log_rows([event("b", "2024-03-15 10:00:03"),
                                             event("a", "2024-03-15 10:00:04")]), 10))
    drain(spark, base, jobs.start_online_devices, root)
    got = {r.window_start.replace(tzinfo=None): r.online for r in jobs.read_online_counts(spark, root).collect()}
    assert got == {naive("2024-03-15 09:59:20"): 2, naive("2024-03-15 09:59:40"): 2,
                   naive("2024-03-15 10:00:00"): 2}


def test_streams_bound_what_a_task_scans(spark, tmp_path):
    base, setting = str(tmp_path / "in"), "spark.sql.files.maxPartitionBytes"
    add_file(spark, base, log_rows([event("m1", "2024-03-15 09:10:00")]))
    before = spark.conf.get(setting)
    try:
        for size, want in (("128m", str(16 << 20)), ("1m", "1m")):
            spark.conf.set(setting, size)
            drain(spark, base, jobs.start_online_devices, str(tmp_path / size))
            assert spark.conf.get(setting) == want
    finally:
        spark.conf.set(setting, before)


def test_streams_share_large_batches_between_more_tasks(spark, tmp_path):
    base, root, own = str(tmp_path / "in"), str(tmp_path / "online"), spark.newSession()
    for key, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.shuffle.partitions", "1"),
                       ("spark.sql.files.openCostInBytes", "16m"),
                       ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b"),
                       ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")):
        own.conf.set(key, value)
    for i in range(6):  # six files, so six splits
        add_file(spark, base, renumber(log_rows([event(f"m{n}", "2024-03-15 10:00:01") for n in range(20)]), 20 * i))
    finish(jobs.start_online_devices(stream_table(own, base, TABLE, APP_LOG_RAW), root, trigger=AVAILABLE_NOW))
    written = own.read.parquet(f"{root}/device_windows/versions").select("_metadata.file_path").distinct()
    assert written.count() > 1
    assert own.conf.get("spark.sql.shuffle.partitions") == "1"
    assert {r.online for r in jobs.read_online_counts(own, root).collect()} == {20}


def test_word_stream_counts_late_rows(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "words")
    add_file(spark, base, [(at("2024-03-15 10:02:00"), "a b")], WORD_LINE, "word_lines")
    add_file(spark, base, [(at("2024-03-15 10:00:05"), "a a")], WORD_LINE, "word_lines")
    drain(spark, base, jobs.start_word_counts, root, schema=WORD_LINE, name="word_lines")
    top = jobs.read_top_words(spark, root).where(F.col("window_start") == dt.datetime(2024, 3, 15, 10, 0))
    assert [(r.rank, r.word, r.n) for r in top.collect()] == [(1, "a", 2)]


def test_collector_stamps_archives_and_routes(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "collector")
    # the last line is broken on purpose
    add_file(spark, base, log_rows([startup("m1", "2024-03-15 10:00:00"), '{"type":"event","mid":"m1"}', "{bad"],
                                   received="2024-03-15 10:00:01"))
    drain(spark, base, jobs.start_log_collector, root)
    drain(spark, base, jobs.start_log_collector, root)
    ledger = sorted(jobs.read_collector_ledger(spark, root).collect(), key=lambda r: r.line_id)
    assert [r.topic for r in ledger] == ["startup", None, None]
    assert '"ts":1710496801000' in ledger[0].stamped and ledger[2].stamped == "{bad"
    assert spark.read.text(f"{root}/archive").count() == 3


def test_stamps_replace_ts_wherever_it_stands(spark):
    """Made-up lines, some of them broken on purpose; 1 is the arrival time in milliseconds."""
    want = {'{"ts":5,"a":1}': '{"a":1,"ts":1}', '{"a":1, "ts" : "5" }': '{"a":1,"ts":1}', '{"a":1,"ts":-5e3,"b":{}}': '{"a":1,"b":{},"ts":1}',
            '{"ts":5}': '{"ts":1}', ' { } ': ' {"ts":1}', '{\n"a":{"b":1} \n}\n': '{\n"a":{"b":1},"ts":1}',
            '{"ts":5,"ts":6}': '{"ts":5,"ts":6,"ts":1}', '{"a":"ts"}': '{"a":"ts","ts":1}', '{"a":"}"}': '{"a":"}","ts":1}',
            '{"ts":{"b":1}}': '{"ts":{"b":1},"ts":1}', '{"ts":5} }': '{"ts":5} }', "[1]": "[1]", "": "", None: None}
    stamp = dt.datetime(1970, 1, 1, 0, 0, 0, 1000, dt.timezone.utc)
    rows = [(i, stamp, line) for i, line in enumerate(want)] + [(99, None, '{"type":"startup"}')]
    got = {r.line_id: r for r in jobs.stamp_lines(spark.createDataFrame(rows, APP_LOG_RAW)).collect()}
    assert [got[i].stamped for i in range(len(want))] == list(want.values())
    assert (got[99].stamped, got[99].log_date, got[99].topic) == (None, None, "startup")


def test_stamping_parses_each_line_once(spark):
    lines = spark.range(1).selectExpr("id AS line_id", "timestamp_millis(id) AS received_at", "CAST(id AS STRING) AS line")
    plan = jobs.stamp_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == plan.count("regexp_extract(") == plan.count("regexp_replace(") == 1


def test_sessions_are_emitted_once_closed(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "sessions")
    add_file(spark, base, log_rows([event("s", "2024-03-15 12:00:00"), event("s", "2024-03-15 12:05:00"),
                                    event("s", "2024-03-15 12:10:01")]))
    drain(spark, base, jobs.start_online_sessions, root, lateness="1 minute", step_ms=60_000)
    # a later event moves the watermark past the first session's end only
    add_file(spark, base, renumber(log_rows([event("t", "2024-03-15 12:14:00")]), 10))
    drain(spark, base, jobs.start_online_sessions, root, lateness="1 minute", step_ms=60_000)
    drain(spark, base, jobs.start_online_sessions, root, lateness="1 minute", step_ms=60_000)
    got = [(r.mid, r.session_start.replace(tzinfo=None), r.events)
           for r in jobs.read_online_sessions(spark, root).collect()]
    assert got == [("s", dt.datetime(2024, 3, 15, 12, 0), 2)]
    jobs.close_online_sessions(spark, root, step_ms=60_000)
    jobs.close_online_sessions(spark, root, step_ms=60_000)  # nothing is left to close
    got = sorted((r.mid, r.session_start.replace(tzinfo=None), r.events)
                 for r in jobs.read_online_sessions(spark, root).collect())
    assert got == [("s", dt.datetime(2024, 3, 15, 12, 0), 2), ("s", dt.datetime(2024, 3, 15, 12, 10, 1), 1),
                   ("t", dt.datetime(2024, 3, 15, 12, 14), 1)]


def test_sessions_over_late_lines_and_fast_clocks(spark, tmp_path):
    """Made-up devices: a late line joins two sessions, and one clock runs a year ahead."""
    base, root = str(tmp_path / "in"), str(tmp_path / "sessions")
    batches = [("2024-03-15 12:09:00", [event("s", "2024-03-15 12:00:00"), event("s", "2024-03-15 12:08:00"),
                                        event("fast", "2025-03-15 12:00:00")]),
               ("2024-03-15 14:00:00", [event("s", "2024-03-15 12:04:00"), event("t", "2024-03-15 13:58:00")]),
               ("2024-03-19 00:00:00", [event("t", "2024-03-19 00:00:00")])]
    for n, (received, lines) in enumerate(batches):
        add_file(spark, base, renumber(log_rows(lines, received), 10 * n))
        drain(spark, base, jobs.start_online_sessions, root)
    day = dt.datetime(2024, 3, 15)
    closed = {(r.mid, r.session_start.replace(tzinfo=None) - day, r.events) for r in jobs.read_online_sessions(spark, root).collect()}
    assert closed == {("s", dt.timedelta(hours=12), 3), ("t", dt.timedelta(hours=13, minutes=58), 1)}
    jobs.close_online_sessions(spark, root)
    assert sorted(r.mid for r in jobs.read_online_sessions(spark, root).collect()) == ["fast", "s", "t", "t"]


def test_audit_counts_each_batch_against_earlier_sets(spark, tmp_path):
    from logbeam.schemas import SEEN_SET
    base, root = str(tmp_path / "in"), str(tmp_path / "audit")
    seen = spark.createDataFrame([("dau:2024-03-15", "old")], SEEN_SET)
    for n in range(2):
        add_file(spark, base, renumber(log_rows([startup("old", "2024-03-15 10:00:00"), startup("m", "2024-03-15 10:00:00"),
                                                 startup("m", "2024-03-15 10:00:00")]), 10 * n))
        for _ in range(2):  # the second run finds nothing new
            finish(jobs.start_dau_audit(stream_table(spark, base, TABLE, APP_LOG_RAW), seen, root, AVAILABLE_NOW))
    assert [tuple(r)[1:] for r in jobs.read_dau_audit(spark, root).collect()] == [(6, 2, 1)]
    grown = {tuple(r) for r in jobs.read_grown_sets(spark, seen, root).collect()}
    assert grown == {("dau:2024-03-15", "old"), ("dau:2024-03-15", "m")}


def split_into_files(spark, base, folder, name, schema, order_col, parts=4):
    """Copy a stored table into `parts` files by arrival order, one micro-batch each."""
    from pyspark.sql import Window
    rows = spark.read.parquet(f"{base}/{name}.parquet")
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        part = ranked.where(F.col("_part") == i).drop("_part")
        spark.createDataFrame(part.collect(), schema).coalesce(1).write.mode("append") \
            .parquet(f"{folder}/{name}.parquet")


def test_streams_over_several_batches_equal_batch_jobs(spark, small_dir, tmp_path):
    from logbeam.plans import events, windows
    from logbeam.plans.activity import dau_detail, startups
    base = str(tmp_path / "in")
    split_into_files(spark, small_dir, base, TABLE, APP_LOG_RAW, "line_id")
    split_into_files(spark, small_dir, base, "word_lines", WORD_LINE, "ts")

    dau_root, online_root, period_root = (str(tmp_path / n) for n in ("dau", "online", "period"))
    drain(spark, base, jobs.start_dau_stream, dau_root)
    drain(spark, base, jobs.start_online_devices, online_root)
    drain(spark, base, jobs.start_region_user_period, period_root)
    words_root = str(tmp_path / "words")
    drain(spark, base, jobs.start_word_counts, words_root, schema=WORD_LINE, name="word_lines")

    def same(a, b):
        return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)

    assert same(jobs.read_dau_detail(spark, dau_root), dau_detail(startups(spark, small_dir)))
    assert same(jobs.read_online_counts(spark, online_root),
                events.online_counts(events.online_devices_detail(spark, small_dir)))
    assert same(jobs.read_word_counts(spark, words_root), windows.word_window_counts(spark, small_dir))
    periods = jobs.read_region_user_period(spark, period_root).collect()
    totals = {}
    for r in periods:
        totals.setdefault(r.window_start, [0, r.users_total])[0] += r.users
    assert all(parts == total for parts, total in totals.values())
    assert spark.read.parquet(f"{dau_root}/detail").select("batch_id").distinct().count() > 1


def test_top_words_of_closed_windows_only(spark, tmp_path):
    from logbeam.streaming.runner import current_watermark
    base, root = str(tmp_path / "in"), str(tmp_path / "words")
    add_file(spark, base, [(at("2024-03-15 10:00:05"), "a b a"), (at("2024-03-15 10:10:00"), "c")],
             WORD_LINE, "word_lines")
    lines = stream_table(spark, base, "word_lines", WORD_LINE)
    queries = jobs.start_word_counts(lines, root, trigger=AVAILABLE_NOW, lateness="1 minute")
    finish(queries)
    mark = current_watermark(queries[0])
    assert mark is not None and mark.startswith("2024-03-15T10:09:00")
    closed = jobs.read_top_words(spark, root, closed_before=mark.replace("T", " ").rstrip("Z"))
    assert {r.word for r in closed.collect()} == {"a", "b"}
    assert {r.word for r in jobs.read_top_words(spark, root).collect()} == {"a", "b", "c"}


def test_jobs_read_the_ingest_stream_without_parsing_again(spark, small_dir, tmp_path):
    from logbeam.plans.activity import dau_detail, startups
    ingest_root, dau_root = str(tmp_path / "ingest"), str(tmp_path / "dau")
    drain(spark, small_dir, jobs.start_ingest, ingest_root)
    typed = jobs.typed_line_stream(spark, ingest_root)
    finish(jobs.start_dau_stream(typed, dau_root, trigger=AVAILABLE_NOW))
    got = sorted(map(tuple, jobs.read_dau_detail(spark, dau_root).collect()), key=repr)
    want = sorted(map(tuple, dau_detail(startups(spark, small_dir)).collect()), key=repr)
    assert got == want
    rejected = spark.read.parquet(f"{ingest_root}/lines").where("kind = 'rejected'").count()
    raw = spark.read.parquet(f"{small_dir}/app_log_raw.parquet")
    assert rejected == raw.count() - spark.read.parquet(f"{ingest_root}/lines").where("kind <> 'rejected'").count()


def test_future_dated_line_does_not_empty_the_streams(spark, tmp_path):
    """Made-up devices; one of them has a clock that runs a year ahead."""
    first = [startup("fast", "2025-03-10 10:00:00"), startup("a", "2024-03-10 10:00:00"),
             event("fast", "2025-03-10 10:00:00"), event("a", "2024-03-10 10:00:00")]
    later = [startup("b", "2024-03-10 10:05:00"), startup("c", "2024-03-10 10:06:00"),
             event("b", "2024-03-10 10:05:01"), event("b", "2024-03-10 10:05:02")]
    src = str(tmp_path / "topic")
    root = str(tmp_path / "out")
    for n, lines in enumerate((first, later)):
        rows = [(n * 100 + i, at("2024-03-10 11:00:00"), line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, APP_LOG_RAW).coalesce(1).write.mode("append").parquet(src)
        topic = spark.readStream.schema(APP_LOG_RAW).parquet(src)
        finish(jobs.start_dau_stream(topic, f"{root}/dau", AVAILABLE_NOW))
        finish(jobs.start_region_user_period(topic, f"{root}/period", trigger=AVAILABLE_NOW))
        finish(jobs.start_online_devices(topic, f"{root}/online", trigger=AVAILABLE_NOW))
    assert {r.mid for r in jobs.read_dau_detail(spark, f"{root}/dau").collect()} == {"fast", "a", "b", "c"}
    assert jobs.read_region_user_period(spark, f"{root}/period").count() == 4
    assert jobs.read_online_counts(spark, f"{root}/online").count() > 0


def test_a_batch_reads_only_the_folders_it_touched(spark, tmp_path):
    from logbeam.sinks.keyed import read_touched, write_batch
    path = str(tmp_path / "store")
    rows = spark.createDataFrame([(i, f"2024-03-{10 + i % 3}") for i in range(30)], "n long, day string")
    write_batch(rows, path, 0, ["day"])
    write_batch(rows.where("day = '2024-03-11'"), path, 1, ["day"])
    own, touched = read_touched(spark, path, rows.schema, 1, "day")
    assert own.count() == 10 and touched.count() == 20
    assert all("day=2024-03-11" in f for f in touched.inputFiles())
    assert read_touched(spark, path, rows.schema, 2, "day")[1].count() == 0


def test_a_failed_version_leaves_the_current_one(spark, tmp_path):
    from logbeam.sinks.keyed import read_version, write_version
    path, rows = str(tmp_path / "table"), spark.range(3)
    assert read_version(spark, path, rows.schema).count() == 0
    write_version(rows, path)
    spark.range(1).write.parquet(f"{path}/version=1")  # a load that stopped before it was done
    assert read_version(spark, path, rows.schema).count() == 3
    write_version(spark.range(5), path)
    assert read_version(spark, path, rows.schema).count() == 5
