"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random direction.
Vectors near a split go to both sides (spill), so close pairs seldom part, and
what one tree misses another finds.  Vectors are compared within leaves only, by
exact cosine, and links are joined into components.

The upper splits are fitted on a sample of fixed size; every vector is put into the
leaves.  Leaves that a large table still crowds are split further where the vectors
are, all at once, until they are small.  Vectors too close to part stay together:
their leaves are cut into blocks, and each two blocks are compared by themselves.
Equal vectors count as one with many copies.  A leaf answers with sums and a few
links per vector, never with all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from logbeam.llm.store import small_side, store
from logbeam.operators.graph import connected_components
from logbeam.sources.tables import read_table

COSINE = 0.98
TREES = 4
SAMPLE = 20000
LEAF = 1024
LEAST = 8  # sample rows in a leaf
BLOCK = 4096


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _direction(tree: int, node: int, width: int) -> np.ndarray:
    d = np.random.default_rng([tree, node, width]).standard_normal(width)
    return d / np.linalg.norm(d)


def grow(sample: np.ndarray, tree: int, leaf: float, spill: float) -> dict[int, float]:
    """Split thresholds by node (children of n are 2n and 2n + 1) until about `leaf` sample rows are left."""
    cuts, todo = {}, [(1, np.arange(len(sample)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= max(leaf, LEAST):
            continue
        along = sample[rows] @ _direction(tree, node, sample.shape[1])
        cut = float(np.median(along))
        sides = rows[along <= cut + spill], rows[along >= cut - spill]
        if max(map(len, sides)) > 0.9 * len(rows):  # these vectors are too close to part
            continue
        cuts[node] = cut
        todo += [(2 * node, sides[0]), (2 * node + 1, sides[1])]
    return cuts


def _leaves(rows: np.ndarray, tree: int, cuts: dict[int, float], spill: float) -> list[tuple[int, np.ndarray]]:
    out, todo = [], [(1, np.arange(len(rows)))]
    while todo:
        node, own = todo.pop()
        if node not in cuts:
            out.append((node, own))
        elif len(own):
            along = rows[own] @ _direction(tree, node, rows.shape[1])
            todo += [(2 * node, own[along <= cuts[node] + spill]), (2 * node + 1, own[along >= cuts[node] - spill])]
    return out


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links within a block or between two: for each vector how many new ones, and the smallest one it is joined to."""
        table = table.sort_by("member")
        n, leaf = len(table), table["leaf"][0].as_py()
        vectors = np.array(table["embedding"].to_pylist(), float)
        norms = np.linalg.norm(vectors, axis=1)
        block, across = table["block"].to_numpy(), table["low"][0] != table["high"][0]
        # pairs that share an earlier leaf are counted there
        before = [[x for x in own if x < leaf] for own in table["leaves"].to_pylist()]
        names = {x: i for i, x in enumerate(sorted({x for own in before for x in own}))}
        met = np.zeros((n, len(names) + 1), np.float32)
        for i, own in enumerate(before):
            met[i, [names[x] for x in own]] = 1
        links, root, copies = np.zeros(n, np.int64), np.arange(n), table["copies"].to_numpy()
        first = changed = True
        while changed:  # until no vector learns of a smaller one
            changed = False
            for a in range(0, n, 1024):
                b = min(a + 1024, n)
                close = (vectors[a:b] @ vectors.T) / (norms[a:b, None] * norms) >= cosine
                if across:  # each block is compared with itself elsewhere
                    close &= block[a:b, None] != block
                close[np.arange(b - a), np.arange(a, b)] = True
                low = np.where(close, root, n).min(1)
                changed |= bool((low < root[a:b]).any())
                root[a:b] = low
                if first:
                    close[np.arange(b - a), np.arange(a, b)] = False
                    links[a:b] = (close & (met[a:b] @ met.T == 0)) @ copies
            first = False
        member = table["member"].to_numpy()
        return pa.table({"member": member, "links": links, "root": member[root]})
    return compare


def _along(spill: float):
    """For each vector of a leaf, how far it lies along the leaf's next direction, in units of the spill."""
    def measure(batches):
        for batch in batches:
            out = np.zeros(batch.num_rows)
            leaf, width = batch.column("leaf").to_numpy(), batch.column("width").to_numpy()
            order = np.lexsort((width, leaf))
            edges = np.flatnonzero((np.diff(leaf[order]) != 0) | (np.diff(width[order]) != 0)) + 1
            for own in np.split(order, edges) if len(order) else []:
                units = _unit(np.array(batch.column("embedding").take(pa.array(own)).to_pylist(), float))
                tree, node = divmod(int(leaf[own[0]]), 1 << 48)
                out[own] = units @ _direction(tree, node, int(width[own[0]])) * np.sqrt(width[own[0]]) / spill
            yield batch.drop_columns(["embedding"]).append_column("along", pa.array(out))
    return measure


def split_crowded(placed: DataFrame, spill: float, most: int = BLOCK) -> DataFrame:
    """Split leaves of more than `most` vectors at their medians until they are small or cannot be parted.

    A round measures all crowded leaves together and moves only their members'
    names; the number of rounds grows with the logarithm of the largest leaf.
    """
    leaf, vector = ["label", "width", "leaf"], ["label", "width", "member", "key"]
    placed = placed.withColumn("key", F.xxhash64("embedding"))  # different vectors may share an id
    rows = store(placed.select(*vector, F.explode("leaves").alias("leaf")), "forest-leaves")
    settled, crowded = [], rows
    while True:
        sizes = crowded.groupBy(*leaf).agg(F.count(F.lit(1)).alias("n"))
        large = store(sizes.where((F.col("n") > most) & (F.col("leaf") % (1 << 48) < 1 << 46)), "forest-large")
        if large.isEmpty():
            break
        large = small_side(large)
        settled.append(crowded.join(large, leaf, "left_anti"))
        inside = crowded.join(large.drop("n"), leaf).join(placed.select(*vector, "embedding"), vector)
        fields = [f for f in inside.schema if f.name != "embedding"] + [StructField("along", DoubleType())]
        inside = store(inside.mapInArrow(_along(spill), StructType(fields)), "forest-along")
        cuts = inside.groupBy(*leaf).agg(F.percentile_approx("along", 0.5).alias("cut"), F.count(F.lit(1)).alias("n"))
        low, high = F.col("along") <= F.col("cut") + 1, F.col("along") >= F.col("cut") - 1
        cut = inside.join(small_side(store(cuts, "forest-cuts")), leaf)
        sides = cut.groupBy(*leaf).agg((F.greatest(F.count_if(low), F.count_if(high)) <= 0.9 * F.first("n")).alias("parts"))
        cut = store(cut.join(small_side(store(sides, "forest-sides")), leaf), "forest-cut")
        settled.append(cut.where(~F.col("parts")).select(*rows.columns))
        below = F.shiftleft(F.shiftright("leaf", 48), 48) + 2 * (F.col("leaf") % (1 << 48))
        halves = F.array_compact(F.array(F.when(low, below), F.when(high, below + 1)))
        crowded = store(cut.where("parts").select(*vector, F.explode(halves).alias("leaf")), "forest-halves")
    if not settled:
        return placed.drop("key")
    for part in settled:
        crowded = crowded.unionByName(part)
    leaves = crowded.groupBy(*vector).agg(F.collect_list("leaf").alias("leaves"))
    return placed.drop("leaves").join(leaves, vector).drop("key")


def deal(placed: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows of `placed` by leaf and pair of blocks (low, high), of about `block` rows each; every two rows of a leaf meet once."""
    leaf = ["label", "width", "leaf"]
    spread = placed.withColumn("leaf", F.explode("leaves"))
    crowded = spread.groupBy(*leaf).agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).where("blocks > 1")
    cut = spread.join(small_side(store(crowded, "forest-crowded")), leaf, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("block", F.pmod(F.xxhash64("embedding"), "blocks"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")


def usable(embedding: str = "embedding") -> Column:
    """True for vectors that have a direction: no null or non-finite component, and not all zero."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(embedding, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, cosine: float = COSINE, trees: int = TREES, sample: int = SAMPLE,
                 block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `vectors` (vec_id, embedding, label).

    Vectors with the same label and length are linked if their cosine is `cosine`
    or more.  Null labels, and vectors that are null, zero or hold null or
    non-finite components, are linked with nothing.  Rows that repeat a vec_id
    count as rows of their own.
    """
    key = ["label", "width", "key_a", "key_b"]
    ok = usable() & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", F.size("embedding").alias("width"), F.when(ok, F.xxhash64("embedding")).alias("key_a"),
                          F.hash("embedding").alias("key_b"), F.when(ok, F.col("embedding")).alias("embedding"))
    distinct = store(rows.where("embedding is not null").groupBy(*key).agg(
        F.min("vec_id").alias("member"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), "forest-vectors")
    total = distinct.count()
    spill = np.sqrt(2 - 2 * cosine)
    draw = F.pmod(F.xxhash64("member", F.lit(3)), F.lit(1 << 30))
    drawn = distinct.where(draw < int((1 << 30) * min(1.0, sample / max(total, 1)))).select("width", "embedding").toPandas()
    forest = {int(width): [grow(_unit(np.stack(own["embedding"]).astype(float)), t, LEAF * len(drawn) / total, spill / np.sqrt(width))
                           for t in range(trees)] for width, own in drawn.groupby("width")}
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches):
        for batch in batches:
            found: list[list[int]] = [[] for _ in range(batch.num_rows)]
            width = batch.column("width").to_numpy()
            for w in np.unique(width):
                own = np.flatnonzero(width == w)
                units = _unit(np.array(batch.column("embedding").take(pa.array(own)).to_pylist(), float))
                for t, cuts in enumerate(shared.value.get(int(w), [{}])):
                    for node, inside in _leaves(units, t, cuts, spill / np.sqrt(w)):
                        for i in own[inside]:
                            found[i].append((t << 48) | node)
            yield batch.append_column("leaves", pa.array(found, pa.list_(pa.int64())))

    placed = distinct.select("label", "width", "member", "copies", "embedding").mapInArrow(place, StructType(
        [f for f in distinct.select("label", "width", "member", "copies", "embedding").schema] + [StructField("leaves", ArrayType(LongType()))]))
    placed = split_crowded(store(placed, "forest-placed"), spill, block)
    found = store(deal(placed, block).groupBy("label", "width", "leaf", "low", "high").applyInArrow(
        _compare(cosine), "member long, links long, root long"), "forest-links")
    parts = connected_components(found.where("member != root").select(F.col("member").alias("src"), F.col("root").alias("dst")))
    sums = found.groupBy("member").agg(F.sum("links").alias("links"))
    known = distinct.join(sums, "member").join(parts.toDF("member", "part"), "member", "left").select(
        *key, (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("part", "member").alias("component_id"))
    out = rows.select("vec_id", *key).join(known, key, "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return link_vectors(read_table(spark, base, "embeddings"))
