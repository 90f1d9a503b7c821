"""Keyed stores on files: versioned batches, merges by key, add-only sets.

These are the sinks of the streaming jobs and of the batch upserts.  Each
write is idempotent, so a micro-batch replayed after a failure leaves the store
as it was:

* `write_batch` appends a micro-batch's rows under its batch id (a replay
  overwrites its own files).  The work per micro-batch is proportional to
  the batch, not to the store.  `read_best` takes, per key, the row with the
  smallest (or largest) order tuple over all stored versions, which is the
  current value of a monotone aggregate (earliest startup, running count).
* `write_version` stores a whole table beside its current version, then switches.
* `merge_best` rewrites the partitions an incoming batch load touches so that
  they hold one best row per key (for batch upserts); the merged rows are
  checkpointed first, so the overwrite never reads files it deletes.
* `add_members` appends only members not yet present (null-safe keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from logbeam.operators.dedup import best_per_key
from logbeam.session import cut_lineage, shuffle_parts


def _exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # any other fault must not pass for an empty store
            raise
        return None


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _clustered(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows dealt by partition columns, so that the number of files follows the dates written.

    Up to an eighth of the shuffle partitions write to one date, so a backfill of
    one busy day is still shared out, also where adaptive execution is off.
    """
    if not by:
        return df
    writers = max(1, shuffle_parts(df.sparkSession) // 8)
    return df.repartition(*by, F.pmod(F.xxhash64(*df.columns), F.lit(writers)))


def merge_best(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str],
               order: Sequence[str], partition_by: Sequence[str] = (), largest: bool = False) -> None:
    """Merge `incoming` into the table at `path`, keeping the best row per key."""
    cols = incoming.columns
    existing = _exists(spark, path, incoming.schema)
    rows = incoming
    if existing is not None:
        if partition_by:
            touched = incoming.select(*partition_by).distinct()
            existing = existing.join(touched, list(partition_by), "left_semi")
        rows = existing.select(*cols).unionByName(incoming)
    carry = [c for c in cols if c not in keys]
    merged = best_per_key(rows, keys, order, carry, largest=largest).select(*cols)
    merged = cut_lineage(_clustered(merged, partition_by))
    w = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def add_members(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str],
                partition_by: Sequence[str] = ()) -> None:
    """Append rows of `incoming` whose keys are not in the set at `path` yet.

    Only the partitions that `incoming` has rows for are opened.
    """
    new = cut_lineage(incoming.select(*keys).distinct())
    existing = _exists(spark, path, new.schema)
    if existing is not None:
        for c in partition_by:
            existing = existing.where(F.col(c).isin([r[0] for r in new.select(c).distinct().collect()]))
        new = new.join(existing, _null_safe_on(new, existing, keys), "left_anti")
    w = _clustered(new, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty one with `schema` when nothing was written yet."""
    found = _exists(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store a micro-batch's rows under (partitions, batch_id); a replay of the
    same batch overwrites exactly its own partitions."""
    (_clustered(df, partition_by).withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_touched(spark: SparkSession, path: str, schema: StructType, batch_id: int, by: str,
                 most: int = 100) -> tuple[DataFrame, DataFrame]:
    """What micro-batch `batch_id` wrote, and all stored rows of the `by` partitions it touched.

    Only these partitions' folders are listed and read, however many the store
    has; a batch that touches more than `most` of them reads the whole store.
    """
    schema, reader = _with_batch(schema), spark.read.option("basePath", path)
    try:
        own = reader.schema(schema).parquet(f"{path}/{by}=*/batch_id={batch_id}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        none = spark.createDataFrame([], schema)  # the batch had no rows
        return none, none
    values = [r[0] for r in own.select(F.col(by).cast("string")).distinct().limit(most + 1).collect()]
    if not values:
        return own, own
    if len(values) > most or None in values:
        return own, spark.read.schema(schema).parquet(path)
    return own, reader.schema(schema).parquet(*[f"{path}/{by}={v}" for v in values])


def write_version(df: DataFrame, path: str) -> None:
    """Store a table as a new version below `path`, and only then make it the current one.

    A failure midway leaves the version before in place.
    """
    versions = _exists(df.sparkSession, f"{path}/current", _VERSION)
    last = versions.agg(F.max("version")).first()[0] if versions is not None else None
    version = 0 if last is None else last + 1
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    df.sparkSession.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("append").parquet(f"{path}/current")


def read_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current version of a table, or an empty one if none was written yet."""
    versions = _exists(spark, f"{path}/current", _VERSION)
    if versions is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={versions.agg(F.max('version')).first()[0]}")


_VERSION = StructType([StructField("version", LongType())])


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType())])


def read_best(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
              order: Sequence[str], largest: bool = False) -> DataFrame:
    """Per key, the stored version with the smallest (or largest) `order` tuple."""
    stored = read_stored(spark, path, _with_batch(schema)).drop("batch_id")
    carry = [c for c in schema.names if c not in keys]
    return best_per_key(stored, keys, order, carry, largest=largest).select(*schema.names)
