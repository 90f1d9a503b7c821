"""Secret scans that tell live-looking credentials from widely copied examples.

Candidates are found with patterns: assigned values (`password = ...`), access
key ids, long hexadecimal runs and other long opaque strings.  The hash of each
candidate's value is then counted over the whole corpus by distinct repositories
and owners.  A value that many owners hold, or that one owner has copied into very
many repositories, is an example from documentation; any other looks live.  Opaque strings count as secrets
only if they look live; the other kinds are always reported.

Everything runs as DataFrame expressions.  Texts are not shuffled for the scan:
only the few candidates travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.store import small_side, store
from logbeam.sources.tables import read_table

# kind: (pattern, group that holds the value, its least number of characters)
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"[A-Za-z0-9_-]{20,}", 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")
MANY_OWNERS = 3
MANY_REPOSITORIES = 1000
MASK = "[SECRET]"
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _spans(text: Column, kind: str) -> Column:
    """All matches of one kind with their places in code points, left to right."""
    pattern, group, least = PATTERNS[kind]
    rank = list(PATTERNS).index(kind)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # the text is gap, match, gap, match, ..., gap: lengths add up to positions
    found = F.zip_with(whole, value, lambda w, v: F.struct(w.alias("whole"), v.alias("value")))
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda g, m: F.struct(
        F.length(g).alias("gap"), F.length(m.whole).alias("size"), m.value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("out"))

    def add(done, step):
        begin = done.at + step.gap
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + step["size"]).alias("end"),
                        F.lit(kind).alias("kind"), step.value.alias("value"))
        return F.struct((begin + step["size"]).alias("at"), F.concat(done.out, F.array(span)).alias("out"))

    matched = F.filter(steps, lambda s: s["size"].isNotNull())
    spans = F.filter(F.aggregate(matched, start, add, lambda done: done.out), lambda s: F.length(s.value) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(f"cast(array() as {_SPANS})"))


def _looks_random(value: Column) -> Column:
    """Letters and at least four digits, as generated keys have and words have not."""
    return value.rlike("[A-Za-z]") & (F.regexp_count(value, F.lit("[0-9]")) >= 4)


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `candidates`, the spans of all kinds; opaque strings that overlap another kind are left out."""
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[_spans(body, kind) for kind in BASE_KINDS])
    found = docs.withColumn("_base", base).withColumn("_opaque", _spans(body, "opaque"))
    free = F.filter("_opaque", lambda o: _looks_random(o.value) & ~F.exists(
        "_base", lambda b: (b.start < o.end) & (o.start < b.end)))
    return found.withColumn("candidates", F.array_sort(F.concat("_base", free))).drop("_base", "_opaque")


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value hash (column `value_hash`), in how many repositories and with how many owners it occurs.

    A missing owner counts as one owner.  A value that a third of all rows hold
    shrinks to one row per task before it is shuffled.
    """
    each = candidates.select("value_hash", "owner", "repository").distinct()
    by_owner = each.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"),
                                              F.count(F.lit(1)).alias("owners"))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", many_owners: int = MANY_OWNERS,
                 many_repositories: int = MANY_REPOSITORIES) -> DataFrame:
    """One row per row of `docs`: doc_id, text_hash and `spans`, sorted by start and kind.

    A span has start and end (in code points, end exclusive), kind, value, and
    `live`: false if at least `many_owners` owners or `many_repositories` repositories hold the value.  Null and empty
    texts have no spans; other columns of `docs` are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"), body.alias("text"))
    found = store(find_candidates(rows).select("doc_id", "repository", "owner", F.xxhash64("text").alias("text_hash"),
                                               "candidates"), "secret-candidates")
    each = found.select("doc_id", "text_hash", "repository", "owner", F.explode("candidates").alias("span"))
    each = each.withColumn("value_hash", F.sha2("span.value", 256))
    judged = each.join(ownership(each), "value_hash").withColumn(
        "live", (F.col("owners") < many_owners) & (F.col("repositories") < many_repositories))
    judged = judged.where(F.col("live") | F.col("span.kind").isin(*BASE_KINDS))
    # a set, because rows that repeat an id and its text repeat their spans
    spans = judged.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct(
        "span.start", "span.rank", "span.end", "span.kind", "span.value", "live"))).alias("spans")).alias("s")
    all_rows = found.select("doc_id", "text_hash").alias("f")
    same = F.col("f.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("f.text_hash") == F.col("s.text_hash"))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,value:string,live:boolean>>)")
    return all_rows.join(spans, same, "left").select("f.doc_id", "f.text_hash", F.coalesce("s.spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, owner: str = "source", many_owners: int = MANY_OWNERS) -> DataFrame:
    """`docs` with every live-looking secret in `text` replaced by a mark; all rows and columns stay."""
    scanned = scan_secrets(docs, owner=owner, many_owners=many_owners)
    live = scanned.select("doc_id", "text_hash", F.filter("spans", lambda s: s.live).alias("live"))
    # texts stay where they are unless very many hold secrets
    live = small_side(store(live.where(F.size("live") > 0).distinct(), "live-secrets")).alias("m")
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (
        F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("m.text_hash"))
    text = F.col("d.text")

    def cut(done, span):
        ahead = F.concat(done.out, F.substr(text, done.at + 1, span.start - done.at), F.lit(MASK))
        return F.struct(F.greatest(done.at, span.end).alias("at"),
                        F.when(span.start >= done.at, ahead).otherwise(done.out).alias("out"))

    masked = F.aggregate("m.live", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda done: F.concat(done.out, F.substr(text, done.at + 1)))
    columns = [F.coalesce(F.when(F.col("m.live").isNotNull(), masked), text).alias("text") if c == "text"
               else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(live, same, "left").select(*columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document, with counts by kind and by whether they look live."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    scanned = scan_secrets(docs).withColumn("base", F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS)))

    def count(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id", *[count(k) for k in BASE_KINDS], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))
