"""Edge cases of the record, sales and window jobs, on tables the tests build."""

from decimal import Decimal

from pyspark.sql import functions as F

from logbeam.operators.edits import count_where, criteria, delete_where, predicate, update_where
from logbeam.plans import events, records, sales, windows
from tables import at, event, log_rows, write_tables


def naive(text):
    return at(text).replace(tzinfo=None)


def test_page_rule_and_rejects(spark, tmp_path):
    # made-up access-log lines, some malformed on purpose
    lines = [('1.2.3.4 - - [15/Mar/2024:10:00:00 +0000] "GET /a/b.jsp?x=1 HTTP/1.1" 200 5',),
             ('1.2.3.4 - - [15/Mar/2024:10:00:00 +0000] "GET /a/b.jsp?x=/y HTTP/1.1" 200 5',),
             ('host 1.2.3.4 - - [15/Mar/2024:10:00:00 +0000] "GET /a/ HTTP/1.1" 200 5',),
             ('1.2.3.4 - - [15/Mar/2024:10:00:00 +0000] GET /a/c.jsp HTTP/1.1 200 5',),
             ('1.2.3.4 - - [15/Mar/2024:10:00:00 +0000] "GET" 200 5',),
             ('',)]
    base = write_tables(spark, tmp_path, access_lines=lines)
    pages = sorted(r.page for r in records.page_hit_rows(spark, base).collect())
    assert pages == ["", "b.jsp?x=1", "y"]
    visits = {r.page: r.visits for r in records.page_visit_job(spark, base).collect()}
    assert visits == {"": 1, "b.jsp?x=1": 1, "y": 1}


def test_words_ties_and_empty_pieces(spark, tmp_path):
    t = at("2024-03-15 10:00:01")
    lines = [(t, "b a  a "), (t, "b"), (t, None), (t, ""), (t, "Red réd red")]
    base = write_tables(spark, tmp_path, word_lines=lines)
    top = windows.rank_words(windows.word_counts(windows.read_table(spark, base, "word_lines")))
    first = [(r.rank, r.word, r.n) for r in top.where(F.col("window_start") == at("2024-03-15 10:00:00"))
             .orderBy("rank").collect()]
    assert first == [(1, "a", 2), (2, "b", 2), (3, "Red", 1)]


def test_window_end_is_exclusive(spark, tmp_path):
    lines = [(at("2024-03-15 10:00:20"), "w")]
    base = write_tables(spark, tmp_path, word_lines=lines)
    starts = sorted(r.window_start for r in windows.word_window_counts(spark, base).collect())
    assert starts == [at("2024-03-15 10:00:10").replace(tzinfo=None), at("2024-03-15 10:00:20").replace(tzinfo=None)]


def test_online_needs_two_events_and_sessions_split_after_gap(spark, tmp_path):
    lines = [event("a", "2024-03-15 10:00:01"), event("a", "2024-03-15 10:00:05"),
             event("b", "2024-03-15 10:00:02"),
             event("s", "2024-03-15 12:00:00"), event("s", "2024-03-15 12:05:00"),
             event("s", "2024-03-15 12:10:01")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    online = events.online_devices_detail(spark, base).collect()
    assert {r.mid for r in online} == {"a"} and all(r.n == 2 for r in online)
    sess = sorted((r.session_start, r.session_end, r.events)
                  for r in events.online_sessions(spark, base).where("mid = 's'").collect())
    assert sess == [(naive("2024-03-15 12:00:00"), naive("2024-03-15 12:10:00"), 2),
                    (naive("2024-03-15 12:10:01"), naive("2024-03-15 12:15:01"), 1)]


def test_criteria_nulls_and_bulk_edits(spark):
    df = spark.createDataFrame([(1, "gansu", "5"), (None, "gansu", "5"), (5, None, "5"), (2, "x", "1")],
                               "sku_num int, region string, user_level string")
    picked = df.where(criteria([[("sku_num", "not in", (1, 2, 3))]])).collect()
    assert [r.sku_num for r in picked] == [5]
    assert df.where(criteria([])).count() == 4 and df.where(criteria([[], []])).count() == 4
    kept = delete_where(df, predicate("sku_num", ">", 1)).collect()
    assert sorted((r.sku_num is None, r.sku_num) for r in kept) == [(False, 1), (True, None)]
    cond = predicate("region", "=", "gansu") & predicate("user_level", "=", "5")
    upd = update_where(df, cond, {"user_level": "4", "region": None}, skip_nulls=True).collect()
    assert sorted((r.region or "", r.user_level) for r in upd) == [("", "5"), ("gansu", "4"), ("gansu", "4"), ("x", "1")]
    assert count_where(df, predicate("sku_num", "not in", (1, 2))).first().n == 1
    assert df.where(predicate("sku_num", "between", (1, 2))).count() == 2
    assert df.where(predicate("region", "is null")).count() == 1


def _sale(user, age, gender, name="red cup", dt_="2024-03-15", num=1):
    return (user, "sku_1", gender, age, "1", Decimal("1.00"), name, "tm", "c1", "c2", "c3", "cat",
            "g", "k", "spu", num, 1, None if num is None else Decimal("1.00") * num, dt_, "beijing")


def test_age_bands_genders_and_page(spark, tmp_path):
    rows_ = [_sale("u1", 19, "F"), _sale("u2", 20, "M"), _sale("u3", 30, None), _sale("u4", 31, "F"),
             _sale("u5", None, "F"), _sale("u6", 40, "M", name="blue cup"), _sale("u7", 25, "M", dt_="2024-03-14")]
    base = write_tables(spark, tmp_path, sale_detail=rows_)
    bands = {r.band: (r.n, round(r.share, 3)) for r in sales.sales_by_age_band(spark, base).collect()}
    assert bands == {"20岁以下": (1, 0.2), "20-30岁": (2, 0.4), "30岁以上": (1, 0.2), None: (1, 0.2)}
    genders = {r.gender: r.n for r in sales.sales_by_gender(spark, base).collect()}
    assert genders == {"女": 3, "男": 1, None: 1}
    page = sales.sale_detail_page_job(spark, base, page=2, size=2).collect()
    assert [(r.row_no, r.total, r.user_id) for r in page] == [(3, 5, "u3"), (4, 5, "u4")]


def test_csv_export_keeps_exact_text(spark, tmp_path):
    # invented person records with awkward text
    lines = [('{"name": "a, \\"b\\"", "sex": "F", "phone": "135", "address": "town_x  "}',),
             ('{"name": "", "phone": null, "address": "  lead"}',),
             ('{"name": "c", "sex": "M"',)]
    base = write_tables(spark, tmp_path, people_lines=lines)
    got = sorted((tuple(r) for r in records.person_etl_job(spark, base, out_dir=str(tmp_path / "etl")).collect()),
                 key=repr)
    assert got == sorted([("", None, None, "  lead"), ('a, "b"', "F", "135", "town_x  ")], key=repr)


def test_call_totals_and_unknown_numbers(spark, tmp_path):
    # made-up call records and phone book, with invalid dates and durations on purpose
    calls = [("15600000001", "13500000002", "20240315080000", "0042"),
             ("15600000001", "13500000002", "20240315080000", "0042"),
             ("15600000001", "40012345678", "20240315090000", " 10"),
             ("15600000001", "13500000003", "20240230090000", None),
             ("13500000002", "15600000001", "", "x1")]
    contacts = [("张三", "156 0000 0001"), ("Li", "135-0000-0002"), ("Ann", "13500000002"), (None, "13500000003")]
    base = write_tables(spark, tmp_path, call_records=calls, contacts=contacts)
    totals = {r.call1: (r.name, r.calls, r.seconds) for r in records.contact_call_totals(spark, base).collect()}
    assert totals == {"15600000001": ("张三", 4, 94), "13500000002": ("Ann", 1, 0)}
    unknown = {r.call1: (r.calls, r.callees) for r in records.unknown_number_calls(spark, base).collect()}
    assert unknown == {"15600000001": (1, 1)}
    q = records.call_duration_quantiles(spark, base).collect()
    assert [(str(r.call_date), r.calls, r.p50, r.p90) for r in q] == [("2024-03-15", 3, 42.0, 42.0)]
    directory = {r.tel: (r.name, r.names, r.valid) for r in records.contact_directory_clean(spark, base).collect()}
    assert directory["13500000002"] == ("Ann", 2, True) and directory["13500000003"] == (None, 0, True)


def test_top_scores_ranks_repeated_rows(spark, tmp_path):
    rows_ = [("a", "x", 90), ("a", "x", 90), ("a", "b", 80), ("a", "c", 80), ("a", "d", 70), ("a", "e", 60),
             ("a", "n", None), ("b", "z", None)]
    base = write_tables(spark, tmp_path, exam_scores=rows_)
    top = [(r.rank, r.name, r.chengji) for r in records.class_top_scores(spark, base).orderBy("rank").collect()]
    assert top == [(1, "x", 90), (2, "x", 90), (3, "b", 80), (4, "c", 80), (5, "d", 70)]
    avg = {r.banji: r.average for r in records.class_score_job(spark, base).collect()}
    assert avg["b"] is None and abs(avg["a"] - 470 / 6) < 1e-9


def test_sql_over_a_view_binds_parameters(spark):
    from logbeam.sources.files import sql_over_view
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    out = sql_over_view(df, "kv", "SELECT k FROM kv WHERE v >= :lo", {"lo": 2}).collect()
    assert [r.k for r in out] == ["b"]


def test_hour_map_holds_only_hours_with_devices(spark, small_dir):
    from logbeam.plans import activity as act
    detail = act.dau_detail(act.startups(spark, small_dir))
    row = act.hour_count_map(detail, "2024-03-15").collect()
    hourly = {r.log_hour: r.n for r in act.dau_hourly_first_seen(spark, small_dir).collect()
              if str(r.log_date) == "2024-03-15"}
    assert (dict(row[0].hours) if row else {}) == hourly


def test_page_table_numbers_appended_rows(spark, tmp_path):
    from logbeam.plans.records import append_numbered
    path = str(tmp_path / "pages")
    append_numbered(spark, spark.createDataFrame([("b", 1), ("a", 2)], "url string, num bigint"), path, [F.col("url")])
    append_numbered(spark, spark.createDataFrame([("c", 5)], "url string, num bigint"), path, [F.col("url")])
    assert sorted((r.id, r.url) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_readers_of_delimited_json_and_text_files(spark, tmp_path):
    from logbeam.schemas import ACTIVITY, CALL
    from logbeam.sources.files import read_delimited, read_json_lines, read_lines
    from logbeam.plans import activity
    tsv, csv, js, txt = (str(tmp_path / n) for n in ("calls.tsv", "act.csv", "scores.json", "people.txt"))
    with open(tsv, "w") as f:
        f.write('15600000001\t13500000002\t20240315080000\t0042\n13500000001\t"x\t20240315080001\t 7\n')
    with open(csv, "w") as f:
        f.write("mid_1,20240331\nmid_1,20240330\n,20240330\nmid_2,\n")
    with open(js, "w") as f:
        f.write('{"banji": "a", "name": "n1", "chengji": 90}\n{"chengji": 70, "name": "n2", "banji": "a"}\n')
    with open(txt, "w") as f:
        f.write('{"name": "p", "sex": "F", "phone": "135", "address": "x "}\n{"name": \n')
    calls = read_delimited(spark, tsv, CALL, "\t")
    hits = records.call_record_job(spark, None, source=calls, writer=records.snapshot_writer(str(tmp_path / "o")))
    assert [tuple(r) for r in hits.collect()] == [("15600000001", "13500000002", "20240315080000", "0042")]
    assert calls.where("call2 = '\"x'").count() == 1  # quotes are plain text
    weekly = activity.weekly_active_job(spark, None, as_of="2024-03-31", min_logins=2,
                                        activity=read_delimited(spark, csv, ACTIVITY, ","),
                                        out_dir=str(tmp_path / "w"))
    assert [(r.id, r.num) for r in weekly.collect()] == [("mid_1", 2)]
    avg = records.class_score_job(spark, None, scores=read_json_lines(spark, js)).collect()
    assert [(r.banji, r.average) for r in avg] == [("a", 80.0)]
    people = records.person_etl_job(spark, None, lines=read_lines(spark, txt), out_dir=str(tmp_path / "etl"))
    assert [tuple(r) for r in people.collect()] == [("p", "F", "135", "x ")]


def test_person_addresses_and_preview(spark, tmp_path, capsys):
    from logbeam.sinks.files import preview
    # made-up person lines, one broken on purpose
    lines = spark.createDataFrame([('{"name": "a", "address": "x"}',), ('{"name": ',)], "line string")
    out = records.person_addresses(lines)
    assert [tuple(r) for r in out.collect()] == [("x", "a")]
    preview(out, 5)
    assert "address" in capsys.readouterr().out
