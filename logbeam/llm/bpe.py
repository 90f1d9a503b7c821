"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Spark splits texts into the tokenizer's words.  The frequent distinct words of
the corpus are counted, encoded once each, and shared with all tasks as a table
of bounded size; ids are joined back to the texts by the words' positions.
Words beyond the table are rare; each task encodes those it meets once per run
of texts.  So every text is encoded whole, whatever words it holds.

Decoding looks every id up in the table of the vocabulary's pieces.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from logbeam.llm.store import bound_batches, release_results
from logbeam.sources.tables import read_table

TABLE_WORDS = 1 << 18
# white space as Unicode defines it; the word pattern of byte-level BPE vocabularies
_WHITE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
        rf"| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def load_tokenizer(path: str) -> str:
    """A tokenizer file's content, without truncation and padding."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    return json.dumps(content | {"truncation": None, "padding": None})


def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def special_tokens(content: str) -> list[str]:
    """The added tokens of a tokenizer file, read without building the tokenizer, which takes tens of megabytes."""
    return list(dict.fromkeys(t["content"] for t in json.loads(content).get("added_tokens") or [] if t["content"]))


def split_pieces(text: Column, special: list[str]) -> Column:
    """The words of a text in order; special tokens are words of their own."""
    text = F.coalesce(text, F.lit(""))
    plain = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    if not special:
        return plain
    marks = "|".join("".join(c if c.isalnum() else "\\" + c for c in s) for s in sorted(special, key=len, reverse=True))
    between = F.transform(F.split(text, marks, -1), lambda part: F.regexp_extract_all(part, F.lit(WORD), F.lit(0)))
    found = F.transform(F.regexp_extract_all(text, F.lit(marks), F.lit(0)), lambda s: F.array(s))
    woven = F.flatten(F.flatten(F.zip_with(between, found, lambda words, s: F.array(words, F.coalesce(s, F.array().cast("array<string>"))))))
    return F.when(text.rlike(marks), woven).otherwise(plain)


def _encode_words(tokenizer, words: pa.Array) -> list[np.ndarray]:
    """The ids of each word, a few thousand words at a time because the tokenizer's results are large."""
    return [np.array(e.ids, np.uint32) for a in range(0, len(words), 4096)
            for e in tokenizer.encode_batch(words[a:a + 4096].to_pylist(), add_special_tokens=False)]


def _flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([0, *map(len, parts)])
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint32)), ends


def word_table(pieces: DataFrame, content: str, most: int = TABLE_WORDS) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The most frequent distinct words, their ids in a row, and offsets that part the ids.

    All words are counted, but for those that a task meets only once.  The table
    takes whole levels of frequency, the highest first, while it has at most
    `most` words.
    """
    def count(batches):
        for batch in batches:
            found = batch.column("pieces").flatten().value_counts()
            often = found.filter(pc.greater(found.field(1), 1))
            yield pa.RecordBatch.from_arrays([often.field(0), often.field(1)], ["word", "n"])

    words = pieces.select("pieces").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = words.select("word", F.floor(8 * F.log2("n")).alias("level")).persist()
    try:
        levels, least = sorted(words.groupBy("level").count().collect(), reverse=True), None
        total = 0
        for level, n in levels:
            total += n
            if total > most:
                break
            least = level

        def encode(batches):
            tokenizer = _tokenizer(content)
            for batch in batches:
                ids = [x.tobytes() for x in _encode_words(tokenizer, batch.column("word"))]
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.binary())], ["word", "ids"])

        chosen = words.where(F.col("level") >= least if least is not None else F.lit(False)).select("word")
        table = chosen.mapInArrow(encode, "word string, ids binary").toArrow()
    finally:
        words.unpersist()
    ids = table["ids"].combine_chunks().cast(pa.large_binary())
    if not len(ids):
        return table["word"].combine_chunks(), np.zeros(0, np.uint32), np.zeros(1, np.int64)
    ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1] // 4
    return table["word"].combine_chunks(), np.frombuffer(ids.buffers()[2], np.uint32)[ends[0]:ends[-1]], ends - ends[0]


def encode(docs: DataFrame, content: str, text: str = "text", most: int = TABLE_WORDS) -> DataFrame:
    """`docs` with `text` replaced by `ids`: the token ids as little-endian unsigned 32-bit integers.

    `content` is a tokenizer file's content.  Null and empty texts have no ids.
    Other columns stay, but for one named `ids`, which is replaced.
    """
    bound_batches(docs.sparkSession, "1m")  # lists of words take several times the room of their text
    special = special_tokens(content)
    others = [c for c in docs.columns if c not in (text, "ids")]
    split, own = split_pieces(F.col(text), special), "pieces"
    while own in map(str.lower, docs.columns):
        own += "_"
    pieces = docs.select(*[F.col(f"`{c}`") for c in others], split.alias(own))
    shared = docs.sparkSession.sparkContext.broadcast(word_table(docs.select(split.alias("pieces")), content, most))
    release_results()

    def join(batches):
        tokenizer, (table, table_ids, table_ends) = _tokenizer(content), shared.value
        for batch in batches:
            lists = batch.column(own)
            first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            coded = lists.flatten().dictionary_encode()
            place = pc.index_in(coded.dictionary, value_set=table)
            missing = pc.is_null(place).to_numpy(zero_copy_only=False)
            more, more_ends = _flat(_encode_words(tokenizer, coded.dictionary.filter(pa.array(missing))))
            begin, size = np.zeros(len(missing), np.int64), np.zeros(len(missing), np.int64)
            known = pc.fill_null(place, 0).to_numpy()[~missing]
            begin[~missing], size[~missing] = table_ends[known], table_ends[known + 1] - table_ends[known]
            begin[missing], size[missing] = more_ends[:-1] + len(table_ids), np.diff(more_ends)
            every = np.concatenate([table_ids, more])
            word = coded.indices.to_numpy()
            ends = np.concatenate([[0], np.cumsum(size[word])])
            at = np.repeat(begin[word] - ends[:-1], size[word]) + np.arange(ends[-1])
            data, ends = every[at].astype("<u4"), ends[first] * 4
            ids = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(len(others))], ids.cast(pa.binary())], [*others, "ids"])

    kept = [f for f in docs.schema.fields if f.name in others]
    return pieces.mapInArrow(join, StructType([*kept, StructField("ids", BinaryType())]))


def piece_table(content: str) -> pa.Array:
    """The bytes of every id.  Vocabularies write bytes as printable characters: those
    that print stand for themselves, the others follow from code point 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = _tokenizer(content)
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        pieces[i] = special[i] if i in special else bytes(byte[c] for c in token)
    return pa.array(pieces, pa.large_binary())


def decode(encoded: DataFrame, content: str, out: str = "text") -> DataFrame:
    """`encoded` with the column `ids` turned back into text, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(piece_table(content))
    others = [c for c in encoded.columns if c not in ("ids", out)]

    def join(batches):
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                found = shared.value.take(pa.array(np.frombuffer(ids.as_py() or b"", "<u4")))
                data = found.buffers()[2]
                texts.append(data.to_pybytes().decode("utf-8", "replace") if data is not None else "")
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(texts, pa.string())], [*others, out])

    kept = [f for f in encoded.schema.fields if f.name in others]
    return encoded.select(*[F.col(f"`{c}`") for c in others], "ids").mapInArrow(join, StructType([*kept, StructField(out, StringType())]))


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both let corpora be compared."""
    content = load_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    encoded = encode(docs, content).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                           F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(encoded, content, "decoded").select("doc_id", "n_tokens", "ids_sha256",
                                                      F.sha2("decoded", 256).alias("decoded_sha256"))
