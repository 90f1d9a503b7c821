"""Text exports keep every value as it is, and stores report real faults."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from logbeam.operators.graph import join_component_stats
from logbeam.plans import activity, records
from logbeam.sinks.files import append_csv
from logbeam.sinks.keyed import read_stored
from tables import log_rows, startup, write_tables

# people made up for the tests, with awkward text on purpose
NAMES = ["line\nbreak", "\\N", "", None, ' "quoted", ', "back\\slash\\", "a\r\nb", "tab\t", '\\"']


def people_lines(names, phones=None):
    phones = phones or ["13500000000"] * len(names)
    return [(json.dumps({"name": n, "sex": "F", "phone": p, "address": "x"}),) for n, p in zip(names, phones)]


def test_person_table_reads_back_exact_text(spark, tmp_path):
    base = write_tables(spark, tmp_path, people_lines=people_lines(NAMES))
    got = [r.name for r in records.person_etl_job(spark, base).collect()]
    assert sorted(got, key=str) == sorted(NAMES, key=str)


def test_csv_keeps_spaces(spark, tmp_path):
    append_csv(spark.createDataFrame([(" 10", "b ")], "a string, b string"), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == [" 10,b "]


def test_empty_phone_has_an_empty_prefix(spark, tmp_path):
    base = write_tables(spark, tmp_path, people_lines=people_lines(["a", "b", "c", "d"], ["", "1", "0135", None]))
    got = {r.prefix: [p.name for p in r.people] for r in records.phone_prefix_groups(spark, base).collect()}
    assert got == {"": ["a"], "1": ["b"], "013": ["c"]}


def test_one_person_can_match_several_lookups(spark, tmp_path):
    base = write_tables(spark, tmp_path, people_lines=people_lines(["a", "b"], ["135", None]))
    got = sorted((r.lookup, r.name) for r in records.people_lookup(spark, base, address="x").collect())
    assert got == [("address", "a"), ("address", "b"), ("phone", "a"), ("sex", "a"), ("sex", "b")]


def test_component_stats_reach_large_and_small_components(spark):
    nodes = spark.range(5000).select(F.col("id").alias("node"), F.when(F.col("id") < 4000, 0).otherwise(F.col("id")).alias("label"))
    stats = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    got = join_component_stats(nodes, stats, "size").groupBy("size").count().collect()
    assert {r["size"]: r["count"] for r in got} == {4000: 4000, 1: 1000}


def test_dashboard_reads_two_days_of_a_stored_detail(spark, tmp_path):
    lines = [startup("a", "2024-03-15 10:00:01"), startup("b", "2024-03-14 10:00:01"), startup("c", "2024-03-13 10:00:01")]
    base = write_tables(spark, tmp_path, app_log_raw=log_rows(lines))
    detail = activity.write_dau_detail(spark, base, str(tmp_path / "detail"))
    board = activity.dau_dashboard_job(spark, str(tmp_path / "nowhere"), detail=detail)
    assert [(r.today, r.yesterday) for r in board.where("hour = '10'").collect()] == [(1, 1)]
    plan = board._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [log_date" in plan and "app_log_raw" not in plan


def test_a_store_that_cannot_be_read_is_not_an_empty_one(spark, tmp_path):
    schema = spark.range(0).schema
    assert read_stored(spark, str(tmp_path / "none"), schema).count() == 0
    spark.range(3).write.parquet(str(tmp_path / "some"))
    with pytest.raises(AnalysisException):  # the same column twice
        read_stored(spark, str(tmp_path / "some"), StructType([*schema, *schema])).count()
