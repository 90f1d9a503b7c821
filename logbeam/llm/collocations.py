"""Phrases that occur more often than their parts suggest, mined with stripes.

A stripe belongs to a prefix of one to three words and counts the words that
follow it.  Tasks build stripes for a few million words at a time; Spark brings
the stripes of one prefix together, and they are added up word by word.  The
merged stripes hold all that the scores need: an entry is the frequency of a
phrase, and the entries of a phrase's extensions tell whether a longer phrase
makes it superfluous.

A phrase is frequent only if all its parts are.  So words are counted first, then
pairs of frequent words, then triples and quadruples of frequent pairs.  What is
frequent reaches the tasks as a bit table of fixed size: a false hit costs a
needless entry, which its count removes, and no frequent phrase is missed.

Most phrases of a large corpus are rare, and all of them have to be passed on to
be counted.  So they travel in sorted, compressed blocks, one for each group of
prefixes, and common words travel as their ranks by frequency, which take one or
two bytes instead of the eight of a key.  The number of groups follows the size
of the texts, so that a group fits a task.  Stripes of very frequent prefixes are
dealt over all groups by the word that follows.

Words stand for themselves as 64-bit keys, made of the word and its language.
Two of a billion different words share a key with a chance of about 3%.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.llm.store import bound_batches, store
from logbeam.llm.text import Words, mix, runs, split_words, text_bytes
from logbeam.sources.tables import read_table

LONGEST = 4
_FILTER_BITS = 27  # a bit table takes 16 MB
_FLUSH = 1 << 21  # entries that a task gathers before it passes them on; half as many words, which are longer
_GROUP = 1 << 22  # bytes of text for each group of words or prefixes that is added up at once
_COMMON = 1 << 22  # a word above this part of all words has a rank; there are at most as many
_BREAK = np.arange(256, dtype=np.uint8)
_BREAK[list(b".,;:!?\v\f\r")] = 10  # all of these end a piece, as a line feed does
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _pieces(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a batch's texts, each word's key, and the number of its piece."""
    raw, offsets = text_bytes(batch.column("text"))
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_BREAK[raw]))
    words = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    breaks = np.cumsum(words.data == 10)
    piece = text + (breaks[words.start] if len(words.start) else np.zeros(0, np.int64))
    lang = batch.column("lang").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return words, _keys(words.hash, lang[text]), piece


def _keys(hashed: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """Keys of words; the first bit sets them apart from ranks and from 0, which means "no word"."""
    return mix(hashed ^ lang) | np.uint64(1 << 63)


def _hash(rows: np.ndarray) -> np.ndarray:
    """One number for each row of words."""
    code = rows[:, 0].copy()
    for column in rows.T[1:]:
        code = mix(code * _ODD + column)
    return code


def _distinct(rows: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of word keys and how often each occurs."""
    code = _hash(rows)
    order = np.argsort(code)
    code = code[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(code)), bool), code[1:] != code[:-1]]))
    if not len(first):
        return rows, np.zeros(0, np.int64)
    n = np.ones(len(rows), np.int64) if n is None else n
    return rows[order[first]], np.add.reduceat(n[order], first)


def pack(numbers: np.ndarray) -> bytes:
    """Compress rows of 64-bit numbers: bytes of equal weight stand together, and the first column holds steps."""
    steps = numbers.T.copy()
    steps[0, 1:] -= numbers[:-1, 0]
    return pa.compress(np.ascontiguousarray(steps.reshape(-1).view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unpack(block: bytes, rows: int, columns: int) -> np.ndarray:
    """The numbers that `pack` compressed."""
    raw = np.frombuffer(pa.decompress(block, rows * columns * 8, codec="zstd"), np.uint8)
    steps = np.ascontiguousarray(raw.reshape(8, -1).T).view(np.uint64).reshape(columns, rows)
    steps[0] = np.cumsum(steps[0], dtype=np.uint64)
    return steps.T


def _word_rows(words: Words, key: np.ndarray, text: np.ndarray, run: pa.RecordBatch) -> pa.Table:
    """One row per distinct word of a run: key, language and its name, the word itself, occurrences."""
    found, first, n = np.unique(key, return_index=True, return_counts=True)
    length = words.length[first]
    ends = np.concatenate([[0], np.cumsum(length)])
    data = words.data[np.repeat(words.start[first] - ends[:-1], length) + np.arange(ends[-1])]
    spelled = pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
    of = pa.array(text[first])
    return pa.table({"key": found, "lang": run.column("lang").take(of), "name": run.column("name").take(of), "word": spelled, "n": n})


def _word_blocks(kept: list[pa.Table], groups: int) -> Iterator[pa.RecordBatch]:
    """Words by group and language, sorted and compressed, with their occurrences."""
    if not kept:
        return
    table = pa.concat_tables(kept).combine_chunks()
    key, first, at = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
    n = np.zeros(len(key), np.int64)
    np.add.at(n, at, table["n"].to_numpy())
    table = table.take(pa.array(first)).set_column(4, "n", pa.array(n)).append_column("group", pa.array((key % np.uint64(groups)).astype(np.int32)))
    table = table.sort_by([(c, "ascending") for c in ("group", "lang", "word")]).combine_chunks()
    group, lang, n = (table[c].to_numpy() for c in ("group", "lang", "n"))
    starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (lang[1:] != lang[:-1])]))
    ends = np.append(starts, len(n))
    listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table["word"].combine_chunks().cast(pa.string()))
    joined = pc.binary_join(listed, " ")
    spelled = [pa.compress(x.as_buffer(), codec="zstd", asbytes=True) for x in joined]
    counts = [pack(n[a:b, None].view(np.uint64)) for a, b in zip(ends, ends[1:])]
    of = pa.array(starts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(group[starts]), pa.array(lang[starts]), table["name"].combine_chunks().take(of).cast(pa.string()),
         pa.array(np.diff(ends)), pc.binary_length(joined).cast(pa.int64()), pa.array(spelled, pa.binary()), pa.array(counts, pa.binary())],
        ["group", "lang", "name", "rows", "size", "words", "n"])


def count_words(docs: DataFrame, groups: int) -> DataFrame:
    """All words of `docs` by language: key `w1`, `lang`, `word`, `n`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for run in runs(batches, limit=1 << 22):
            words, key, _ = _pieces(run)
            text = np.repeat(np.arange(run.num_rows), np.diff(words.first))
            if len(key):
                kept.append(_word_rows(words, key, text, run))
                size += kept[-1].num_rows
            if size >= _FLUSH // 2:
                yield from _word_blocks(kept, groups)
                kept, size = [], 0
        yield from _word_blocks(kept, groups)

    def add(blocks: pa.Table) -> pa.Table:
        found = []
        for b in blocks.to_pylist():
            text = pa.array([pa.decompress(b["words"], b["size"], codec="zstd", asbytes=True)]).cast(pa.large_string())
            words = pc.split_pattern(text, " ").flatten()
            key = _keys(split_words(words).hash, np.full(len(words), b["lang"], np.int64).view(np.uint64))
            found.append(pa.table({"w1": key.view(np.int64), "lang": pa.repeat(b["name"], len(words)), "word": words.cast(pa.string()),
                                   "n": unpack(b["n"], b["rows"], 1)[:, 0].view(np.int64)}))
        summed = pa.concat_tables(found).group_by(["w1", "lang", "word"], use_threads=False).aggregate([("n", "sum")])
        return summed.rename_columns({"n_sum": "n"}).select(["w1", "lang", "word", "n"])

    blocks = docs.mapInArrow(count, "group int, lang long, name string, rows long, size long, words binary, n binary")
    return blocks.groupBy("group").applyInArrow(add, "w1 long, lang string, word string, n long")


def _slot(columns: list[np.ndarray]) -> np.ndarray:
    """The place of word tuples in a bit table."""
    code = columns[0] % np.uint64(2147483629)
    for column in columns[1:]:
        code = (code * np.uint64(1000003) + column % np.uint64(2147483629)) % np.uint64(2147483629)
    return code % np.uint64(1 << _FILTER_BITS)


def _bits(rows: DataFrame, width: int) -> np.ndarray:
    """A bit table of the word tuples in `rows`; tasks find the places, Spark joins the bits."""
    names = _WORDS[:width]

    def place(batches):
        for batch in batches:
            keys = [batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in names]
            at = _slot(keys).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array((np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64))], ["at", "bit"])

    found = rows.select(*names).mapInArrow(place, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow()
    table = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    table[found["at"].to_numpy()] = found["bit"].to_numpy().view(np.uint64)
    return table


def _has(table: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    at = _slot(columns)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def _ranked(key: np.ndarray, common: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Put their rank, from 1 on, for the keys of common words.  `order` sorts `common`."""
    if not len(common):
        return key
    at = order[np.minimum(np.searchsorted(common, key, sorter=order), len(common) - 1)]
    return np.where(common[at] == key, (at + 1).astype(np.uint64), key)


def _stripes(rows: np.ndarray, n: np.ndarray, groups: int, hot: int) -> pa.RecordBatch:
    """Distinct phrases as stripes, in a compressed block for each group of prefixes.

    Phrases are sorted, so a prefix that is repeated takes next to nothing.
    """
    each = np.arange(len(rows))
    last = (rows != 0).sum(1) - 1
    prefix = rows.copy()
    prefix[each, last] = 0
    split = np.where(prefix[each, last - 1] <= hot, rows[each, last], np.uint64(0))
    group = (mix(_hash(prefix) + split * _ODD) % np.uint64(groups)).astype(np.int32)
    low = np.minimum(rows[:, :2], np.uint64(0xFFFFFFFF))
    order = np.lexsort([low[:, 0] << np.uint64(32) | low[:, 1], group])
    group, table = group[order], np.column_stack([rows, n.view(np.uint64)])[order]
    ends = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(rows)]])
    return pa.RecordBatch.from_arrays(
        [pa.array(group[ends[:-1]]), pa.array(np.diff(ends)), pa.array([pack(table[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())],
        ["group", "rows", "stripes"])


def merge_stripes(docs: DataFrame, widths: tuple[int, ...], known: np.ndarray, common: np.ndarray, hot: int, groups: int, least: int) -> DataFrame:
    """Phrases of the given widths with at least `least` occurrences: columns w1 to w4 (0: no word) and n.

    `known` is the bit table of frequent words if pairs are counted, else of
    frequent pairs.  `common` lists the keys of common words, the most frequent
    first.  The first `hot` of them are so frequent that the stripes of prefixes
    ending in them are split.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, common))

    def build(batches):
        known, common = shared.value
        order = np.argsort(common)
        kept, size = [], 0
        for run in runs(batches, limit=1 << 22):
            _, key, piece = _pieces(run)
            if widths == (2,):
                frequent = _has(known, [key]) if len(key) else np.zeros(0, bool)
                joined = (piece[1:] == piece[:-1]) & frequent[1:] & frequent[:-1]
            else:
                joined = np.zeros(max(len(key) - 1, 0), bool)
                same = np.flatnonzero(piece[1:] == piece[:-1])
                joined[same] = _has(known, [key[same], key[same + 1]])
            key = _ranked(key, common, order)
            for width in widths:
                starts = len(key) - width + 1
                if starts < 1:
                    continue
                whole = np.ones(starts, bool)
                for i in range(width - 1):
                    whole &= joined[i:i + starts]
                at = np.flatnonzero(whole)
                rows = np.zeros((len(at), LONGEST), np.uint64)
                for i in range(width):
                    rows[:, i] = key[at + i]
                kept.append(_distinct(rows))
                size += len(kept[-1][0])
            if size >= _FLUSH:
                yield from _merged(kept, groups, hot)
                kept, size = [], 0
        yield from _merged(kept, groups, hot)

    def add(blocks: pa.Table) -> pa.Table:
        common = np.concatenate([np.zeros(1, np.uint64), shared.value[1]])
        table = np.concatenate([unpack(b["stripes"], b["rows"], LONGEST + 1) for b in blocks.to_pylist()])
        rows, n = _distinct(table[:, :-1], table[:, -1].view(np.int64))
        rows, n = rows[n >= least], n[n >= least]
        rows = np.where(rows < len(common), common[np.where(rows < len(common), rows, 0).astype(np.int64)], rows)
        return pa.table([*(np.ascontiguousarray(c).view(np.int64) for c in rows.T), n], [*_WORDS, "n"])

    built = docs.mapInArrow(build, "group int, rows long, stripes binary")
    return built.groupBy("group").applyInArrow(add, ", ".join(f"{c} long" for c in [*_WORDS, "n"]))


def _merged(kept: list, groups: int, hot: int) -> Iterator[pa.RecordBatch]:
    if sum(len(rows) for rows, _ in kept):
        yield _stripes(*_distinct(np.concatenate([rows for rows, _ in kept]), np.concatenate([n for _, n in kept])), groups, hot)


def _words_from(first: int, last: int) -> list[Column]:
    """Words `first` to `last` of a phrase, moved to the front and filled up with 0."""
    chosen = [F.col(_WORDS[i]) for i in range(first, last)]
    return [(chosen[i] if i < len(chosen) else F.lit(0).cast("long")).alias(c) for i, c in enumerate(_WORDS)]


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The `top` phrases of two to four words per language that hold together best.

    Words are cut at blanks, tabs and the end of a piece (`.,;:!?` and line ends),
    with A-Z lower-cased.  A phrase with `least` occurrences or more is a
    candidate.  Cut in two, it scores floor(2000000 a / (l + r)), from the
    occurrences a of the phrase and l and r of the parts; the worst cut counts,
    the first one of equal ones.  A candidate goes if a longer one that holds it
    occurs at least 80% as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    A null text is empty, a null language is `und`, repeated rows count, and other
    columns do not matter.  Without any candidate the result is empty.
    """
    bound_batches(docs.sparkSession)
    name = F.coalesce(F.col(lang), F.lit("und"))
    texts = docs.select(F.col(text).alias("text"), name.alias("name"), F.xxhash64(name).alias("lang"))
    groups = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _GROUP
    words = store(count_words(texts, groups), "phrase-words")
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))
    every = words.agg(F.sum("n")).first()[0] or 0
    single = words.where(F.col("n") >= least)
    ranks = single.where(F.col("n") > every / _COMMON).select("w1", "n").toArrow().sort_by([("n", "descending"), ("w1", "ascending")])
    common = ranks["w1"].to_numpy().view(np.uint64)
    hot = int((ranks["n"].to_numpy() > every / (4 * groups)).sum())
    pairs = store(merge_stripes(texts, (2,), _bits(single, 1), common, hot, groups, least), "phrase-pairs")
    longer = store(merge_stripes(texts, (3, 4), _bits(pairs, 2), common, hot, groups, least), "phrase-longer")
    phrases = pairs.unionByName(longer)
    return rank_phrases(phrases, single, total, top)


def rank_phrases(phrases: DataFrame, words: DataFrame, total: DataFrame, top: int) -> DataFrame:
    """Score frequent phrases by their parts, drop superfluous ones and rank the rest by language."""
    width = sum(F.when(F.col(c) != 0, 1).otherwise(0) for c in _WORDS)
    sized = phrases.withColumn("width", width)
    # the most frequent extension of each phrase by one word; longer ones are no more frequent
    inside = [sized.where(F.col("width") == k).select(*_words_from(a, a + k - 1), F.col("n").alias("most"))
              for k in range(3, LONGEST + 1) for a in (0, 1)]
    extended = inside[0]
    for part in inside[1:]:
        extended = extended.unionByName(part)
    extended = extended.groupBy(*_WORDS).agg(F.max("most").alias("most"))
    left = sized.join(extended, _WORDS, "left").where(F.col("most").isNull() | (100 * F.col("most") < 80 * F.col("n")))
    counts = phrases.unionByName(words.select("w1", *[F.lit(0).cast("long").alias(c) for c in _WORDS[1:]], "n"))
    cuts = None
    for k in range(2, LONGEST + 1):
        for cut in range(1, k):
            rows = left.where(F.col("width") == k).select(
                F.struct(*_WORDS).alias("phrase"), F.col("n").alias("a"), F.lit(cut).alias("cut"),
                F.struct(*_words_from(0, cut)).alias("first"), F.struct(*_words_from(cut, k)).alias("rest"))
            cuts = rows if cuts is None else cuts.unionByName(rows)
    part = counts.select(F.struct(*_WORDS).alias("part"), "n")
    cuts = cuts.join(part.select(F.col("part").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(part.select(F.col("part").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    worst = (cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
             .select("phrase.*", "a", "worst.l", "worst.r", "worst.score"))
    for c in _WORDS:
        spelled = words.select(F.col("w1").alias(c), F.col("word").alias(f"{c}_word"), *([F.col("lang")] if c == "w1" else []))
        worst = worst.join(spelled, c, "left")
    worst = worst.withColumn("phrase", F.concat_ws(" ", *[f"{c}_word" for c in _WORDS]))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = worst.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of the stored documents, by language."""
    return mine_phrases(read_table(spark, base, "documents"))
