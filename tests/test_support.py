"""Device histories, erasure, recommendations and churn risk.  All log lines here are made up for the tests."""

import glob

import pyarrow.parquet as pq
from oracle import data_dir
from pyspark.sql import functions as F

from logbeam.plans import churn, events, ingest, support
from logbeam.schemas import APP_LOG_RAW
from logbeam.session import new_work_dir
from tables import at, event, log_rows, startup, write_tables


def test_a_lookup_needs_one_of_many_files(spark, tmp_path):
    lines = [startup(f"mid_{i % 2000}", f"2024-03-10 10:{i // 100:02}:00") for i in range(4000)]
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        stored = support.store_device_lines(spark.createDataFrame(log_rows(lines), APP_LOG_RAW), str(tmp_path / "lines"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{tmp_path}/lines/*/*.parquet")]
    at_mid = [c for c in range(files[0].num_columns) if files[0].row_group(0).column(c).path_in_schema == "mid"][0]
    ranges = [m.row_group(g).column(at_mid).statistics for m in files for g in range(m.num_row_groups)]
    assert len(ranges) > 20 and sum(r.min <= "mid_77" <= r.max for r in ranges) <= 2
    assert [r.line_id for r in support.device_day(stored, "mid_77", "2024-03-10").orderBy("pos").collect()] == [77, 2077]


def test_history_holds_late_and_resent_lines_of_any_type(spark):
    rows = [(1, at("2024-03-12 09:00:00"), startup("a", "2024-03-10 10:00:00")), (2, at("2024-03-10 12:00:00"), '{"mid":"a"}'),
            (3, at("2024-03-10 12:00:00"), '{"mid":"a"}'), (4, at("2024-03-10 12:00:00"), '{"mid":"a"'),
            (5, at("2024-03-10 12:00:00"), event("ab", "2024-03-10 10:00:00")), (6, at("2024-03-10 12:00:00"), None)]
    stored = support.store_device_lines(spark.createDataFrame(rows, APP_LOG_RAW), new_work_dir(spark, "test-lines"))
    got = support.device_day(stored, "a", "2024-03-10").collect()
    assert sorted((r.pos, r.line_id, r.log_type) for r in got) == [(1, 1, "startup"), (2, 2, None), (3, 3, None)]
    assert support.device_day(stored, "a", "2024-03-12").count() == 0


def test_erasure_leaves_others_alone_and_a_second_run_removes_nothing(spark, tmp_path):
    lines = [startup("mid_7", "2024-03-10 10:00:00", uid="1"), startup("b", "2024-03-10 10:00:00", uid="7"),
             startup("mid_77", "2024-03-10 10:00:00", uid="77"), startup("mid_77", "2024-03-10 10:00:00", uid="77"),
             '{"mid":"mid_7","ui', '{"uid":"7', '{"uid":"77', '{"x":"a mid_7"}', startup("b", "2024-03-11 10:00:00", uid="2")]
    base = write_tables(spark, tmp_path / "in", app_log_raw=log_rows(lines), activity_rows=[("mid_7", 1), (None, 2), ("b", 3), ("b", 3)],
                        seen_sets=[("dau:2024-03-10", "mid_7"), ("dau:2024-03-10", "b")])
    spark.read.parquet(f"{data_dir('sf0.001')}/sale_detail.parquet").limit(5).withColumn("user_id", F.lit("8")).write.parquet(f"{base}/sale_detail.parquet")

    def erase(folder, out):
        return {r[0]: r[1:] for r in support.person_erasure_job(spark, folder, "mid_7", "7", str(tmp_path / out)).collect()}

    assert erase(base, "one") == {"app_log_raw": (9, 4), "activity_rows": (4, 1), "seen_sets": (2, 1), "sale_detail": (5, 0)}
    assert erase(str(tmp_path / "one"), "two") == {"app_log_raw": (5, 0), "activity_rows": (3, 0), "seen_sets": (1, 0), "sale_detail": (5, 0)}
    detail = spark.read.parquet(f"{tmp_path}/one/dau_detail").select("mid", "uid").distinct().collect()
    assert sorted(map(tuple, detail)) == [("b", "2"), ("mid_77", "77")]


def test_devices_with_many_items_count_in_full(spark, small_dir):
    whole, dealt = (sorted(map(tuple, events.also_clicked_job(spark, small_dir, part=n).collect())) for n in (1000, 3))
    assert whole == dealt and whole


def test_churn_risk_ranks_as_well_as_rare_use_and_ignores_later_lines(spark):
    starts = ingest.startups(spark, data_dir("sf0.1")).select("mid", "log_date").cache()
    ago = F.date_diff("log_date", F.lit("2024-03-24").cast("date"))
    seen = starts.groupBy("mid").agg(F.count_if(ago <= 0).alias("lines"), (F.count_if(ago.between(1, 7)) == 0).alias("lost"))
    risk = churn.device_churn_job(spark, "", starts=starts)
    got = risk.join(seen, "mid").toPandas()

    def ordered(score):
        ranks, lost = score.rank(), got["lost"]
        return (ranks[lost].sum() - lost.sum() * (lost.sum() + 1) / 2) / (lost.sum() * (~lost).sum())

    assert got["risk"].between(0, 1).all() and abs(got["risk"].mean() - got["lost"].mean()) < 0.1
    assert ordered(got["risk"]) >= ordered(-got["lines"]) - 0.02
    early = churn.device_churn_job(spark, "", starts=starts.where(ago <= 0))
    assert {r.mid: round(r.risk, 9) for r in early.collect()} == {m: round(r, 9) for m, r in zip(got["mid"], got["risk"])}
    first_week = churn.device_churn_job(spark, "", as_of="2024-03-05", starts=starts)
    assert {r.risk for r in first_week.collect()} == {0.5}
    starts.unpersist()
