"""Sessions per launch over several micro-batches, restarts and late lines."""

from logbeam.schemas import APP_LOG_RAW
from logbeam.streaming import launches
from logbeam.streaming.runner import AVAILABLE_NOW, finish
from tables import at, event, startup


def test_events_find_their_launch_across_restarts(spark, tmp_path):
    """Made-up devices: `m` is launched long before its events and again between them; `fast` is a year ahead."""
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    batches = [
        [("2024-03-01 08:00:00", startup("m", "2024-03-01 08:00:00")), ("2024-03-01 09:00:00", event("fast", "2025-03-01 09:00:00"))],
        [("2024-03-10 10:00:00", event("m", "2024-03-10 10:00:00")), ("2024-03-10 10:04:00", event("m", "2024-03-10 10:04:00")),
         ("2024-03-10 10:04:00", event("none", "2024-03-10 10:04:00"))],
        [("2024-03-12 09:00:00", startup("m", "2024-03-10 10:02:00")), ("2024-03-12 09:00:00", event("m", "2024-03-10 10:02:00"))],
        [("2024-03-20 10:00:00", startup("x", "2024-03-20 10:00:00"))],
    ]
    for n, lines in enumerate(batches):
        rows = [(10 * n + i, at(received), line) for i, (received, line) in enumerate(lines)]
        spark.createDataFrame(rows, APP_LOG_RAW).coalesce(1).write.mode("append").parquet(src)
        topic = spark.readStream.schema(APP_LOG_RAW).parquet(src)
        for _ in range(2):  # the second run finds nothing new
            finish(launches.start_launch_sessions(topic, root, trigger=AVAILABLE_NOW))

    def sessions():
        rows = launches.read_launch_sessions(spark, root).selectExpr(
            "mid", "date_format(launched_at, 'dd HH:mm') AS launch", "date_format(session_start, 'dd HH:mm') AS start", "events").collect()
        return sorted(map(tuple, rows), key=repr)

    closed = [("m", "01 08:00", "10 10:00", 1), ("m", "10 10:02", "10 10:02", 2), ("none", None, "10 10:04", 1)]
    assert sessions() == closed
    assert launches.read_launched_events(spark, root).count() == 4
    for _ in range(2):
        launches.close_launch_sessions(spark, root)
    assert sessions() == [("fast", None, "01 09:00", 1), *closed]
