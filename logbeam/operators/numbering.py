"""Global row numbers in a sort order, without moving all rows to one task.

Rows are range-partitioned on the order and sorted within partitions; every
row then gets its index within its partition.  Partition sizes (one row per
partition) give each partition's starting offset, which is joined back as a
broadcast whose size is the number of partitions.  Rows tied on the order are
numbered in an arbitrary but fixed order, and may spread over partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbeam.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """Add `name`: 1, 2, ... in `order` over the whole DataFrame."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a seeded random tie-break lets rows with equal sort keys spread over
    # several range partitions instead of one; it is stable on recomputation
    # because the input is read in the same order
    keyed = df.withColumn("_tie", F.rand(17))
    full = [*order, F.col("_tie")]
    ranged = keyed.repartitionByRange(n, *full).sortWithinPartitions(*full)
    # monotonically_increasing_id packs (partition id, index in partition); it is
    # evaluated in the same stage as the sort, and the result is materialised so
    # that the sampled range bounds cannot change on recomputation.
    tagged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", 33)
    idx = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_offset"))
    out = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + idx + 1).drop("_mid", "_part", "_offset", "_tie")
