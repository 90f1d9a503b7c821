"""Reports from stored summaries, against exact counts."""

from collections import Counter

from oracle import data_dir, duckdb_rows
from pyspark.sql import functions as F

from logbeam.functions.text import access_page
from logbeam.plans import ingest, summaries
from logbeam.plans.traffic import access_requests
from logbeam.schemas import APP_LOG_RAW
from logbeam.sources.tables import read_table
from tables import at, log_rows, startup


def test_overlap_is_near_the_exact_count(spark):
    for scale in ("sf0.001", "odd"):
        base = data_dir(scale)
        want = {r[:3]: r[3:] for r in duckdb_rows(base, summaries.ACTIVE_OVERLAP_SQL)[1]}
        got = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.active_overlap_job(spark, base).collect()}
        assert got.keys() == want.keys()
        assert all(abs(g - w) <= 0.05 * want[k][0] for k in want for g, w in zip(got[k], want[k]))


def test_large_overlaps_stay_within_the_error(spark, tmp_path):
    """100,000 made-up devices in one week and as many in the next; half of them in both."""
    weeks = [("2024-03-04", 0), ("2024-03-11", 50_000)]
    starts = None
    for day, first in weeks:
        rows = spark.range(first, first + 100_000).select(F.lit(day).cast("date").alias("log_date"), F.col("id").cast("string").alias("mid"))
        starts = rows if starts is None else starts.unionByName(rows)
    summaries.update_device_sketches(spark, str(tmp_path), starts)
    both = [r for r in summaries.active_overlap(spark.read.parquet(str(tmp_path))).collect() if r.kind == "week" and r.period_a != r.period_b]
    assert len(both) == 1 and abs(both[0].either_est - 150_000) < 7_500 and abs(both[0].both_est - 50_000) < 7_500


def test_late_devices_join_their_date_and_repeats_change_nothing(spark, tmp_path):
    def load(*rows):
        log = spark.createDataFrame(log_rows([startup(m, f"{d} 10:00:00") for d, m in rows]), APP_LOG_RAW)
        summaries.update_device_sketches(spark, str(tmp_path), ingest.startup_rows(log).select("log_date", "mid"))

    load(("2024-03-10", "a"), ("2024-03-11", "a"))
    for _ in range(2):
        load(("2024-03-10", "a"), ("2024-03-10", "late"))
    rows = spark.read.parquet(str(tmp_path)).select(F.col("log_date").cast("string"), F.theta_sketch_estimate("devices")).collect()
    assert sorted(map(tuple, rows)) == [("2024-03-10", 2), ("2024-03-11", 1)]


def test_top_pages_are_near_the_exact_counts(spark):
    for scale in ("sf0.001", "odd"):
        base, days = data_dir(scale), {}
        page, ok = access_page("line")
        parsed = access_requests(read_table(spark, base, "access_lines"), page=page, ok=ok).where("accepted AND ok")
        for r in parsed.select(F.unix_date(F.to_date("time")).alias("day"), "page").collect():
            days.setdefault(r.day, Counter())[r.page] += 1
        got = {}
        for r in summaries.top_pages_period_job(spark, base).withColumn("day", F.unix_date("log_date")).collect():
            got.setdefault((r.day, r.days), []).append(r)
        assert got.keys() == {(d, n) for d in days for n in (1, 7)}
        for (day, n), rows in got.items():
            exact = sum((days.get(day - i, Counter()) for i in range(n)), Counter())
            assert sorted(r["rank"] for r in rows) == list(range(1, min(10, len(exact)) + 1))
            assert sorted((r.visits_est for r in rows), reverse=True) == [c for _, c in exact.most_common(10)]
            assert all(r.visits_est == exact[r.page] for r in rows)


def test_a_report_can_use_fields_without_a_column(spark, tmp_path):
    lines = [startup("a", "2024-03-10 10:00:00", net="wifi"), '{"type":"error","msg":"x","code":5,"code":7}', '{"type":3}', "{broken"]
    typed = ingest.typed_lines(spark.createDataFrame([(i, at("2024-03-10 11:00:00"), x) for i, x in enumerate(lines)], APP_LOG_RAW))
    typed.write.parquet(str(tmp_path / "lines"))
    stored = spark.read.parquet(str(tmp_path / "lines"))
    assert [r[0] for r in stored.select(F.try_variant_get("object", "$.net", "string")).collect() if r[0]] == ["wifi"]
    assert [r[0] for r in stored.select(F.try_variant_get("object", "$.code", "int")).collect() if r[0]] == [7]
    fields = {(r.log_type, r.field, r.kind): r.lines for r in ingest.log_field_catalog(stored).collect()}
    assert fields[(None, "type", "number")] == 1 and fields[("error", "code", "number")] == 1
