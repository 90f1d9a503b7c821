"""Near-duplicate documents by Jaccard similarity of word shingles, with a grouped prefix join.

Two sets this similar must share one of each other's rarest shingles, so only a
short prefix of each set, rarest first, is compared:

1. Count shingles over the corpus in a fixed number of slots.  The counts only
   order shingles, so slots that several shingles share do no harm.
2. Documents with equal prefixes and set sizes form one group.  Prefix shingles
   are dealt to buckets, and groups that meet under a shingle make a list.
3. Groups are expanded to their distinct sets, and pairs are verified on whole
   sets.  First each list is compared with one member only: copies of one text,
   however many, link up without comparing all pairs.  Then pairs of a list that
   are still in different components are compared, so no link is lost.

The answer is exact but for 64-bit hash collisions.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.store import bound_batches, small_side, store
from logbeam.llm.text import mix, powers, runs, split_words
from logbeam.operators.graph import connected_components
from logbeam.sources.tables import read_table

WORDS = 5
SIMILARITY = Fraction(3, 4)
SLOT_BITS = 22
SKETCH_BITS = 1024
_PARTS = 64
_POSTING = np.dtype([("shingle", "<u4"), ("late", "<u1"), ("group", "<i8")])


def shingles(texts: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and offsets that part the texts.

    A text with fewer than `width` words has one shingle of all its words, and a
    text without words has none.
    """
    w = split_words(texts)
    count = np.diff(w.first)
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(w.first[:-1] - ends[:-1], made) + np.arange(ends[-1])
    taken = np.repeat(np.minimum(count, width), made)
    total = taken.astype(np.uint64)
    for j, factor in enumerate(powers(width + 1)[1:]):
        there = taken > j
        total[there] += w.hash[first[there] + j] * factor
    return mix(total), ends


def _slot_counts(batches):
    """Shingle counts of a task by slot, as a few compressed parts."""
    total, waiting, n = np.zeros(1 << SLOT_BITS, np.uint32), [], 0
    for run in runs(batches):
        hashes, _ = shingles(run.column("text"))
        waiting.append((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
        n += len(hashes)
        if n > 1 << 21:
            total += np.bincount(np.concatenate(waiting), minlength=len(total)).astype(np.uint32)
            waiting, n = [], 0
    if waiting:
        total += np.bincount(np.concatenate(waiting), minlength=len(total)).astype(np.uint32)
    packer = zstandard.ZstdCompressor(1)
    for i, part in enumerate(np.split(total, _PARTS)):
        if part.any():
            yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "counts": pa.array([packer.compress(part.tobytes())])})


def _sum_counts(table: pa.Table) -> pa.Table:
    unpack = zstandard.ZstdDecompressor()
    total = np.zeros((1 << SLOT_BITS) // _PARTS, np.int64)
    for packed in table["counts"]:
        total += np.frombuffer(unpack.decompress(packed.as_py()), np.uint32)
    levels = (4 * np.log2(total + 1.0)).astype(np.uint8)
    return pa.table({"part": table["part"].slice(0, 1), "levels": pa.array([levels.tobytes()]), "n": pa.array([int(total.sum())])})


def _frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """A frequency level for each slot (a fixed 4 MB, whatever the corpus), and the number of shingles."""
    parts = docs.select("text").mapInArrow(_slot_counts, "part int, counts binary").groupBy("part").applyInArrow(
        _sum_counts, "part int, levels binary, n long").collect()
    levels = np.zeros((_PARTS, (1 << SLOT_BITS) // _PARTS), np.uint8)
    for r in parts:
        levels[r.part] = np.frombuffer(r.levels, np.uint8)
    return levels.ravel(), sum(r.n for r in parts)


def _prefixes(run: pa.RecordBatch, levels: np.ndarray, similarity: Fraction):
    """For each text: its distinct shingles, and the prefix of them, rarest first."""
    hashes, ends = shingles(run.column("text"))
    order = (levels[hashes >> np.uint64(64 - SLOT_BITS)].astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))
    for a, b in zip(ends[:-1], ends[1:]):
        own, at = np.unique(hashes[a:b], return_index=True)
        n = len(own)
        keep = n - math.ceil(similarity * n) + 1 if n else 0
        rank = order[a:b][at]
        if 1 < keep < n // 2:  # only the smallest need to be in order
            near = np.argpartition(rank, keep)[:keep]
            near = near[np.lexsort((own[near], rank[near]))]
        else:
            near = np.lexsort((own, rank))[:keep]
        yield own, own[near]


def _group(size: int, prefix: np.ndarray) -> int:
    return int(mix(prefix.sum(dtype=np.uint64, keepdims=True) + np.uint64(size))[0].astype(np.int64))


def _sketch(own: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    flips = np.bincount((own >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(flips.astype(bool)).view(np.int64)


def _describe(shared, similarity):
    def describe(batches):
        for run in runs(batches):
            rows = [(len(own), _group(len(own), prefix), int(mix(own).sum(dtype=np.uint64).astype(np.int64)),
                     int(mix(own ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).astype(np.int64)), _sketch(own))
                    for own, prefix in _prefixes(run, shared.value, similarity)]
            *numbers, bits = zip(*rows)
            columns = [*[pa.array(c, pa.int64()) for c in numbers], pa.array(bits, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), *columns], ["doc_id", "n_shingles", "group", "set_a", "set_b", "bits"])
    return describe


def _postings(shared, similarity, buckets):
    def postings(batches):
        for run in runs(batches, limit=1 << 23):
            seen, parts = set(), []
            for small in runs([run]):
                for own, prefix in _prefixes(small, shared.value, similarity):
                    group = _group(len(own), prefix)
                    if len(own) and group not in seen:  # one of each group is enough
                        seen.add(group)
                        rows = np.empty(len(prefix), np.dtype([("bucket", "<i4"), ("posting", _POSTING)]))
                        rows["bucket"] = (prefix >> np.uint64(32)) % np.uint64(buckets)
                        rows["posting"]["shingle"] = prefix & np.uint64(0xFFFFFFFF)
                        rows["posting"]["group"] = group
                        # from here on, a set of the same size or larger can no longer share enough
                        left = len(own) - np.arange(len(prefix))
                        rows["posting"]["late"] = left * (similarity + 1).numerator < 2 * similarity.numerator * len(own)
                        parts.append(rows)
            if parts:
                rows = np.concatenate(parts)
                rows = rows[np.argsort(rows["bucket"], kind="stable")]
                bucket, at = np.unique(rows["bucket"], return_index=True)
                packed = [p.tobytes() for p in np.split(rows["posting"], at[1:])]
                yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket, pa.int32()), "postings": pa.array(packed, pa.binary())})
    return postings


def _meet(table: pa.Table) -> pa.Table:
    """Lists of groups that share a prefix shingle, each distinct list once.

    The first `early` groups of a list can pair with all others; the rest hold the
    shingle too late to pair among themselves.
    """
    rows = np.concatenate([np.frombuffer(p.as_py(), _POSTING) for p in table["postings"]])
    rows = rows[np.lexsort((rows["group"], rows["late"], rows["shingle"]))]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows["shingle"][1:] != rows["shingle"][:-1]) | (rows["group"][1:] != rows["group"][:-1])
    rows = rows[fresh]
    starts = np.flatnonzero(np.concatenate([[True], rows["shingle"][1:] != rows["shingle"][:-1]]))
    sizes = np.diff(np.append(starts, len(rows)))
    early = np.add.reduceat(1 - rows["late"].astype(np.int64), starts)
    chosen = (sizes > 1) & (early > 0)
    lists = {(int(e), rows["group"][a:a + n].tobytes()) for a, n, e in zip(starts[chosen], sizes[chosen], early[chosen])}
    return pa.table({"early": pa.array([e for e, _ in lists], pa.int32()),
                     "groups": pa.array([np.frombuffer(x, np.int64) for _, x in lists], pa.list_(pa.int64()))})


def _may_match(a: str, b: str, similarity: Fraction) -> Column:
    """False if two sets cannot be similar enough, going by sizes and bit sketches.

    Each shingle flips one bit of its set's sketch, so two sets differ in at least
    as many shingles as their sketches do in bits.
    """
    sizes = [F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")]
    apart = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    up, down = similarity.numerator, similarity.denominator
    return (down * F.least(*sizes) >= up * F.greatest(*sizes)) & ((up + down) * apart <= (down - up) * (sizes[0] + sizes[1]))


def _whole_sets(batches):
    for run in runs(batches):
        hashes, ends = shingles(run.column("text"))
        sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        # two bits or more for each shingle, and a power of two, so that sketches of any two sets can be compared
        sketches = [_sketch(own, 1 << max(6, (2 * len(own)).bit_length())).tobytes() for own in sets]
        yield pa.RecordBatch.from_arrays(
            [run.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()), pa.array(sketches, pa.binary()),
             pa.array([own.tobytes() for own in sets], pa.binary())], ["doc_id", "n", "sketch", "shingles"])


def _near(similarity):
    """Drop pairs whose sketches differ in more bits than similar sets can differ in shingles."""
    up, down = similarity.numerator, similarity.denominator

    def near(batches):
        for batch in batches:
            keep = []
            for n_a, a, n_b, b in zip(*(batch.column(c).to_pylist() for c in ("n_a", "sketch_a", "n_b", "sketch_b"))):
                short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
                long = np.bitwise_xor.reduce(long.reshape(-1, len(short)))  # the sketch it would have with fewer bits
                keep.append((up + down) * int(np.bitwise_count(short ^ long).sum()) <= (down - up) * (n_a + n_b))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))
    return near


def _similar(similarity):
    def similar(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = np.concatenate([a, b])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(similarity.denominator * common >= similarity.numerator * (len(a) + len(b) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))
    return similar


def _ends(pairs: DataFrame) -> DataFrame:
    """The documents that occur in stored pairs."""
    return small_side(store(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), "shingle-ends"))


def _verify(pairs: DataFrame, docs: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs (src, dst) of documents whose whole sets are similar enough.

    Long texts often share a rare shingle by chance, the more the larger the corpus.
    Sketches that grow with the set tell most of these pairs, so few whole sets are
    passed on for nothing.
    """
    pairs = store(pairs, "shingle-pairs")
    texts = docs.join(_ends(pairs), "doc_id").select("doc_id", "text")
    sets = store(texts.mapInArrow(_whole_sets, "doc_id long, n long, sketch binary, shingles binary"), "shingle-whole")
    sketches = sets.select("doc_id", "n", "sketch")
    both = pairs.join(sketches.toDF("src", "n_a", "sketch_a"), "src").join(sketches.toDF("dst", "n_b", "sketch_b"), "dst")
    near = store(both.mapInArrow(_near(similarity), "src long, dst long").distinct(), "shingle-near")
    sets = sets.join(_ends(near), "doc_id").select("doc_id", "shingles")
    both = near.join(sets.toDF("src", "set_a"), "src").join(sets.toDF("dst", "set_b"), "dst")
    return store(both.select("src", "dst", "set_a", "set_b").mapInArrow(_similar(similarity), "src long, dst long"), "shingle-links")


def near_duplicates(docs: DataFrame, similarity: Fraction = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text; other columns are ignored).

    Documents with a Jaccard similarity of `similarity` or more are linked;
    component_id is the smallest doc_id that links reach.  Null texts and texts
    without words are linked with nothing.  Equal rows give equal rows.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels, total = _frequencies(docs)
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    buckets = max(256, total // 4_000_000)
    rows = store(docs.mapInArrow(_describe(shared, similarity), (
        "doc_id long, n_shingles long, `group` long, set_a long, set_b long, bits array<long>")), "shingle-sets")
    # one document stands for all with the same set, and one set for its group
    same = ["n_shingles", "set_a", "set_b"]
    sets = store(rows.where("n_shingles > 0").groupBy(*same, "group").agg(
        F.min("doc_id").alias("member"), F.first("bits").alias("bits")), "shingle-members")
    heads = store(sets.groupBy("group").agg(F.min(F.struct("member", "n_shingles", "bits")).alias("head"),
                                            F.count(F.lit(1)).alias("members")), "shingle-groups")
    met = docs.mapInArrow(_postings(shared, similarity, buckets), "bucket int, postings binary").groupBy("bucket").applyInArrow(
        _meet, "early int, groups array<long>")
    lists = store(met.distinct(), "shingle-lists")

    # compare each list's groups with its first, and each group's members with its head
    stars = lists.select(F.element_at("groups", 1).alias("first"),
                         F.explode(F.slice("groups", 2, F.size("groups") - 1)).alias("other")).distinct()
    a, b = heads.select(F.col("group").alias("first"), F.col("head").alias("a")), heads.select(F.col("group").alias("other"), F.col("head").alias("b"))
    across = stars.join(a, "first").join(b, "other").where(_may_match("a", "b", similarity))
    crowded = sets.alias("b").join(heads.where("members > 1").select("group", F.col("head").alias("a")), "group")
    within = crowded.where((F.col("a.member") != F.col("b.member")) & _may_match("a", "b", similarity))
    ends = [F.col("a.member").alias("src"), F.col("b.member").alias("dst")]
    links = _verify(across.select(*ends).unionByName(within.select(*ends)), docs, similarity)
    parts = connected_components(links).toDF("member", "part")

    # what a list still keeps apart is compared pair by pair
    # (two groups with one set each were settled by their heads)
    several = small_side(store(heads.where("members > 1").select("group"), "shingle-several"))
    two = lists.where(F.size("groups") == 2).withColumn("group", F.explode("groups")).join(several, "group", "left_semi")
    unsettled = lists.where(F.size("groups") > 2).unionByName(two.select("early", "groups").distinct())
    longer = unsettled.select(F.xxhash64("groups", "early").alias("list"), "early", F.posexplode("groups").alias("at", "group"))
    longer = longer.select("list", "group", (F.col("at") >= F.col("early")).alias("late"))
    large = heads.where("members > 2").select(F.col("group").alias("list"), "group", F.lit(False).alias("late"))
    listed = longer.unionByName(large).join(sets, "group").join(parts, "member", "left").select(
        "list", "late", "member", "n_shingles", "bits", F.coalesce("part", "member").alias("part"))
    apart = listed.groupBy("list").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("list")
    still = store(listed.join(apart, "list"), "shingle-open")
    a, b = still.alias("a"), still.alias("b")
    rest = a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("a.member") < F.col("b.member")) & (
        F.col("a.part") != F.col("b.part")) & ~(F.col("a.late") & F.col("b.late")) & _may_match("a", "b", similarity))
    more = _verify(rest.select(*ends).distinct(), docs, similarity)
    if more.limit(1).count():
        parts = connected_components(links.unionByName(more)).toDF("member", "part")

    # a component's smallest document is the smallest of its sets' smallest ones
    labelled = sets.join(parts, "member", "left").select(*same, F.coalesce("part", "member").alias("component_id"))
    out = rows.select("doc_id", *same).join(labelled, same, "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Components of near-duplicate documents over the whole corpus."""
    return near_duplicates(read_table(spark, base, "documents"))
