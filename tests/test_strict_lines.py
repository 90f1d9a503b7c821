"""Lines that are almost one JSON object, and merges across topic partitions."""

import pytest
from tables import at, startup

from logbeam.functions.applog import parse_app_lines, startup_rows
from logbeam.plans.activity import profile_schema, read_profiles, upsert_profiles
from logbeam.schemas import APP_LOG_RAW
from logbeam.streaming.jobs import stamp_lines

WHOLE = '{"type":"startup","mid":"m1","ts":1710064800000}'
# deliberately broken lines
BROKEN = [WHOLE + WHOLE, WHOLE + " x", WHOLE + "]" + WHOLE, WHOLE + "],[" + WHOLE, WHOLE + "]]x", WHOLE + "," + WHOLE,
          "{'type':'startup','mid':'m1'}", WHOLE[:-4], "", "5", "[]", "null"]


def _log(spark, lines):
    return spark.createDataFrame([(i, at("2024-03-10 11:00:00"), line) for i, line in enumerate(lines)], APP_LOG_RAW)


def test_only_one_whole_object_is_parsed(spark):
    rows = parse_app_lines(_log(spark, [WHOLE, f"  {WHOLE} ", *BROKEN, None])).orderBy("line_id").collect()
    assert [r.parsed for r in rows] == [True, True] + [False] * (len(BROKEN) + 1)


@pytest.mark.parametrize("mid", ["123", '{"x":1}', "null", '""', "true"])
def test_device_ids_must_be_strings(spark, mid):
    assert startup_rows(_log(spark, [WHOLE.replace('"m1"', mid)])).count() == 0


def test_huge_time_counts_as_missing(spark):
    row = startup_rows(_log(spark, [WHOLE.replace("1710064800000", str(2**63 - 1))])).first()
    assert row.ts == row.received_at


@pytest.mark.parametrize("text, ms", [
    (str(-2**63), None), (str(2**63 - 1), None), ("1e400", None), ("-62135596800001", None), ("253402300799999", 253402300799999),
    ("1.710064800000E12", 1710064800000), ("1.7E12", 1700000000000), ('"1710064800000"', 1710064800000), ("null", None), ("-1", -1)])
def test_any_time_is_read_or_missing(spark, text, ms):
    row = parse_app_lines(_log(spark, [WHOLE.replace("1710064800000", text)])).selectExpr(
        "parsed", "ts_ms", "unix_millis(ts) AS ts", "unix_millis(received_at) AS arrival").first()
    assert (row.parsed, row.ts_ms, row.ts) == (True, ms, row.arrival if ms is None else ms)


@pytest.mark.parametrize("text", ["NaN", "Infinity", "+Infinity", "-INF"])
def test_numbers_that_json_lacks_are_rejected(spark, text):
    assert not parse_app_lines(_log(spark, [WHOLE.replace("1710064800000", text)])).first().parsed


def test_a_stream_survives_any_time(spark, tmp_path):
    from logbeam.streaming import jobs
    from logbeam.streaming.runner import AVAILABLE_NOW, finish
    times = [str(-2**63), "NaN", "1.710064800000E12", str(2**63 - 1)]
    _log(spark, [WHOLE.replace("1710064800000", t) for t in times]).write.parquet(str(tmp_path / "in"))
    topic = spark.readStream.schema(APP_LOG_RAW).parquet(str(tmp_path / "in"))
    finish(jobs.start_dau_stream(topic, str(tmp_path / "out"), AVAILABLE_NOW))
    row = jobs.read_dau_detail(spark, str(tmp_path / "out")).first()
    assert (row.mid, row.log_hour) == ("m1", "10")


def test_stamp_changes_nothing_else(spark):
    lines = ['{"mid":"a","ts":1,"v":1.50,"n":123456789012345678901234567890123456789012}', '{"mid":"a","mid":"b"}',
             '{"a":{"ts":5},"ts":7}', "{}"]
    got = [r.stamped for r in stamp_lines(_log(spark, lines)).orderBy("line_id").collect()]
    ms = "1710068400000"
    assert got == [lines[0].replace('"ts":1,', "")[:-1] + f',"ts":{ms}}}', '{"mid":"a","mid":"b","ts":%s}' % ms,
                   '{"a":{"ts":5},"ts":7,"ts":%s}' % ms, '{"ts":%s}' % ms]


def test_profiles_count_lines_of_every_topic_partition(spark, tmp_path):
    """A device's later line may come through a partition with a lower number."""
    def load(rows):
        return startup_rows(spark.createDataFrame([(i, at(t), startup("m", t)) for i, t in rows], APP_LOG_RAW))

    path = str(tmp_path / "profiles")
    first, second = load([((3 << 40) + 5, "2024-03-10 10:00:00")]), load([((1 << 40) + 9, "2024-03-11 10:00:00")])
    for rows in (first, second, second):
        upsert_profiles(spark, path, rows)
    row = read_profiles(spark, path, profile_schema(first)).first()
    assert (row.startups, str(row.last_seen)[:10]) == (2, "2024-03-11")
