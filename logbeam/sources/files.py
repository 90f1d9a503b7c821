"""File, JDBC, Kafka and socket readers for the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Text lines, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when not given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str) -> DataFrame:
    """Headerless delimited records bound by position to a declared schema, no quoting."""
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("quote", "\u0000").option("mode", "PERMISSIVE").csv(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A whole database table; give a numeric partition column to read it in parallel."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def kafka_lines(spark: SparkSession, brokers: str, topic: str, offsets: str = "latest") -> DataFrame:
    """A topic as a stream of (line_id, received_at, line); needs the Kafka connector.

    Offsets are only unique within a topic partition, so line_id packs the
    partition into the high bits: partition * 2^40 + offset.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic).option("startingOffsets", offsets).load())
    return raw.selectExpr("shiftleft(CAST(partition AS BIGINT), 40) + offset AS line_id",
                          "timestamp AS received_at", "CAST(value AS STRING) AS line")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket, stamped with their arrival time."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", "true").load())
    return raw.selectExpr("timestamp AS ts", "value")


def sql_over_view(df: DataFrame, name: str, sql: str, args: dict | None = None) -> DataFrame:
    """Register `df` as a temporary view and run parameterised Spark SQL over it.

    Parameters are bound by name (`:as_of` in the text, {"as_of": ...} in
    `args`), so values are never spliced into the statement.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args or {})
