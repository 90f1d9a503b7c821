"""Stores whose closed dates are compacted."""

import pytest
from pyspark.sql import functions as F

from logbeam.schemas import APP_LOG_RAW
from logbeam.sinks import generations
from logbeam.streaming import jobs
from logbeam.streaming.runner import AVAILABLE_NOW, finish
from tables import at, event

SCHEMA = "n long, day string"


def _add(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))


def _store(spark, path, batch_id, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return generations.store_rows(df, path, df.schema, "day", batch_id, F.max("day"), _add)


def _read(spark, path):
    rows = generations.read_rows(spark, path, spark.createDataFrame([], SCHEMA).schema, "day")
    return {r.day: r.n for r in _add(rows).collect()}, rows.inputFiles()


def test_a_closed_date_is_one_generation(spark, tmp_path):
    path = str(tmp_path / "store")
    assert _read(spark, path)[0] == {}
    for i in range(6):
        _store(spark, path, i, [(1, "2024-03-10"), (1, "2024-03-11")][: 1 + i % 2])
    assert _read(spark, path)[0] == {"2024-03-10": 6, "2024-03-11": 3}
    assert _store(spark, path, 6, [(5, "2024-03-12")]) == (["2024-03-12"], "2024-03-12")
    counts, files = _read(spark, path)
    assert counts == {"2024-03-10": 6, "2024-03-11": 3, "2024-03-12": 5}
    assert len([f for f in files if "day=2024-03-10" in f]) == 1 and len(files) == 3


def test_a_late_or_repeated_batch_counts_once(spark, tmp_path):
    path = str(tmp_path / "store")
    for i in range(3):
        _store(spark, path, i, [(1, "2024-03-10"), (1, f"2024-03-2{i}")])
    late = [(10, "2024-03-10"), (1, "2024-03-29")]
    for _ in range(2):  # a micro-batch is run again after a failure
        _store(spark, path, 3, late)
        counts, files = _read(spark, path)
        assert counts["2024-03-10"] == 13
        assert len([f for f in files if "day=2024-03-10" in f]) == 1


def test_an_interrupted_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    for i in range(2):
        _store(spark, path, i, [(1, "2024-03-10")])

    def stop(*_):
        raise RuntimeError("stopped before the manifest was written")

    with monkeypatch.context() as m:
        m.setattr(generations, "_point", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            _store(spark, path, 2, [(1, "2024-03-12")])
    assert _read(spark, path)[0] == {"2024-03-10": 2, "2024-03-12": 1}
    _store(spark, path, 2, [(1, "2024-03-12")])
    assert _read(spark, path)[0] == {"2024-03-10": 2, "2024-03-12": 1}


def test_online_peaks_over_many_batches(spark, tmp_path):
    """Made-up devices: two are online on the first day, and a late line adds a third."""
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    days = [("2024-03-10 10:00:00", "a"), ("2024-03-10 10:00:01", "b"), ("2024-03-20 10:00:00", "a"), ("2024-03-10 10:00:02", "c")]
    for i, (when, mid) in enumerate(days):
        received = at("2024-03-20 12:00:00" if i == 3 else when)
        rows = [(10 * i + k, received, event(mid, when)) for k in range(2)]
        spark.createDataFrame(rows, APP_LOG_RAW).coalesce(1).write.mode("append").parquet(src)
        finish(jobs.start_online_devices(spark.readStream.schema(APP_LOG_RAW).parquet(src), root, trigger=AVAILABLE_NOW))
    got = [(str(r.log_date), r.peak, r.windows) for r in jobs.read_online_peaks(spark, root).orderBy("log_date").collect()]
    assert got == [("2024-03-10", 3, 3), ("2024-03-20", 1, 3)]
    assert set(generations.read_manifest(spark, f"{root}/online")) == {"2024-03-10"}
