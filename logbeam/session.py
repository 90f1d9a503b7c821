"""Session construction and the shared work folder.

Jobs that persist intermediate tables (stream sinks, keyed stores, snapshots,
lineage cuts) write below one shared folder: the session's checkpoint folder
(`spark.checkpoint.dir`).  On a cluster that must be a shared file system;
only a local master may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "logbeam", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state, taken from the session's checkpoint setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running logbeam jobs")
        root = tempfile.mkdtemp(prefix="logbeam-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    return f"{work_root(spark)}/logbeam/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise a DataFrame in the checkpoint folder, dropping its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bound_splits(spark: SparkSession, most: int = 16 << 20) -> None:
    """Let a task scan at most `most` bytes of files; a smaller setting of the session stays.

    A task that counts rows by key before a shuffle holds all keys of its part of the
    files.  Compressed rows can grow a hundredfold there, so the part must stay small
    however large the files are.
    """
    size = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if size > most:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(most))


def shuffle_parts(spark: SparkSession) -> int:
    """How many parts a shuffle has before adaptive execution joins small ones."""
    return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
               or spark.conf.get("spark.sql.shuffle.partitions"))


def bound_shuffles(scan: DataFrame, per_split: int = 4, most: int = 16 << 20) -> None:
    """Let shuffles in the session of `scan` have at least `per_split` parts for each split of its files.

    With a fixed number of parts, a task that merges rows by key holds more keys the
    larger the input is.  Adaptive execution joins small parts again, up to `most`
    bytes; a larger number and a smaller size of the session stay.
    """
    spark = scan.sparkSession
    parts = per_split * scan.rdd.getNumPartitions()
    if parts > shuffle_parts(spark):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    conf = spark._jsparkSession.sessionState().conf()
    if conf.getConf(conf.ADVISORY_PARTITION_SIZE_IN_BYTES()) > most:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(most))
