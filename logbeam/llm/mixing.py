"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target size.  A document is due target / source size copies:
the whole part is taken at once, and the fraction is a probability of one copy
more.  Probabilities are settled in pairs: words are moved at random between two
documents of a source until one of them is certainly in or out, while the words
expected from the pair stay the same.  So a source meets its target but for the
last open document, however uneven the sizes are.

Documents are settled in small blocks, and what each block leaves open meets in
the blocks of the next level of a tree, until one document per source is open.
A source that holds most documents is spread over as many blocks as it needs.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.store import store
from logbeam.operators.numbering import number_rows
from logbeam.sources.tables import read_table

BLOCK = 256
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
_UNIT = float(1 << 52)


def words(text: str = "text") -> Column:
    """The number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows with `source` and `size`.

    Sources in code point order, null last, weigh `weights` in turn and share the
    size of all rows.  A target stops at `most` times its source's size; the
    excess goes to the others by weight until none is above.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = number_rows(sums, [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("pos") - 1) % len(weights) + 1).cast("int"))
    placed = store(placed.select("source", "source_size", weight.alias("weight")), "mix-sources")
    limit = F.col("source_size") * most
    share, full = 0.0, -1
    while True:  # each round fills at least one source more, or is the last
        over = F.col("weight") * share > limit
        got = placed.agg(F.sum("source_size"), F.coalesce(F.sum(F.when(over, limit)), F.lit(0)),
                         F.sum(F.when(~over, F.col("weight"))), F.count(F.when(over, 1))).first()
        if got[3] == full or not got[0] or not got[2]:
            break
        share, full = (got[0] - got[1]) / got[2], got[3]
    return placed.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * share).alias("target"))


def _draw(*parts) -> Column:
    """A number from 0 to 1 that depends on `parts` alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 12) / F.lit(_UNIT)


def _settle(items: Column, level: int) -> Column:
    """Settle a block: `open`, the one item whose chance is left, and `done`, the others."""

    def pair(state, b):
        a = state.open
        up = F.least(a["size"] * (1 - a.chance), b["size"] * b.chance)      # words that can go from b to a
        down = F.least(a["size"] * a.chance, b["size"] * (1 - b.chance))    # and from a to b
        to_a = _draw(a.draw, b.draw, F.lit(level)) * (up + down) < down
        a_ends = F.when(to_a, a["size"] * (1 - a.chance) <= b["size"] * b.chance).otherwise(
            a["size"] * a.chance <= b["size"] * (1 - b.chance))
        end = F.when(to_a == a_ends, 1.0).otherwise(0.0)  # the one that ends is in if it gained words
        moved = F.when(to_a, up).otherwise(-down)
        rest = F.when(a_ends, b.chance - moved / b["size"]).otherwise(a.chance + moved / a["size"])
        return F.struct(
            F.when(a_ends, b).otherwise(a).withField("chance", F.greatest(F.lit(0.0), F.least(F.lit(1.0), rest))).alias("open"),
            F.concat(state.done, F.array(F.when(a_ends, a).otherwise(b).withField("chance", end))).alias("done"))

    first = F.element_at(items, 1)
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))),
                       F.struct(first.alias("open"), F.slice(items, 1, 0).alias("done")), pair)


def number_repeats(rows: DataFrame, run: int = 10_000) -> DataFrame:
    """Number equal rows from 0 in the column `repeat`, however many there are.

    Equal rows can stand for each other, so they are counted and dealt out again,
    `run` at a time, and never meet in one task.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    begun = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(run).cast("long"))))
    last = F.least(F.col("_from") + run, F.col("_n")) - 1
    return begun.select(*rows.columns, F.explode(F.sequence("_from", last)).alias("repeat"))


def mix_sources(sized: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, block: int = BLOCK) -> DataFrame:
    """Decide how many copies of each row of `sized` (doc_id, source, size) the mix takes.

    Returns doc_id, source, size, source_size, target, copies; rows without words
    get no copy.  Repeated rows are decided one by one and spread over the blocks.  A null size counts as 0.
    """
    sized = sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sized = store(number_repeats(sized), "mix-sizes")
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "_source")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("due", F.when(F.col("size") > 0, due).otherwise(0.0))
    rows = rows.withColumn("whole", F.floor("due")).withColumn("chance", F.col("due") - F.col("whole"))
    item = F.struct((-F.col("size")).alias("order"), F.xxhash64("doc_id", "size", "repeat", F.lit(29)).alias("draw"), "doc_id", "source", "size",
                    "source_size", "target", "whole", "chance")
    rows = rows.select(item.alias("item"))
    settled = [rows.where(F.col("item.chance") == 0)]
    still = rows.where(F.col("item.chance") > 0)
    # each level has as many times fewer blocks as the one before; the last has one per source
    n = max(still.count(), 2)
    depth = max(1, round(math.log(n, block)))
    fan_in = math.ceil(n ** (1 / depth))
    for level in range(depth - 1, -1, -1):
        # large documents come first, so that the one left open tends to be small
        at = F.pmod(F.col("item.draw"), F.lit(fan_in ** level))
        blocks = still.groupBy(F.col("item.source").alias("_source"), at.alias("_block")).agg(
            F.array_sort(F.collect_list("item")).alias("items"))
        after = store(blocks.select(_settle(F.col("items"), level).alias("s")), "mix-level")
        settled.append(after.select(F.explode("s.done").alias("item")))
        still = after.select(F.col("s.open").alias("item"))
    # one document per source is open: the nearer side misses by at most half of it
    settled.append(still.select(F.col("item").withField("chance", F.round("item.chance")).alias("item")))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("item.doc_id", "item.source", "item.size", "item.source_size", "item.target",
                      (F.col("item.whole") + F.col("item.chance")).cast("int").alias("copies"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The mix of all documents: how many words it takes from each."""
    docs = read_table(spark, base, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", words().alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
