"""Language identification by compression.

Each language has a few dictionaries of its own text.  A text is compressed with
every dictionary, piece by piece, and takes the language whose dictionaries make
it smallest.  If the runner-up is nearly as small, the answer is marked unsure.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.sampling import sample_by_class
from logbeam.llm.store import bound_batches
from logbeam.llm.text import fold
from logbeam.sources.tables import read_table

TEXTS = 600
DICTIONARIES = 3
DICTIONARY_BYTES = 48 * 1024
PIECE = 4096
PIECES = 4  # taken from each text of the sample
NARROW = 0.01


def fit_languages(docs: DataFrame, texts: int = TEXTS) -> dict[str, list[bytes]]:
    """Dictionaries per language from about `texts` rows of each (doc_id, text, lang; null lang is left out).

    Each text gives pieces from all over it, and longer ones where a language has
    fewer texts, so that its dictionaries are filled if its texts suffice.
    """
    usable = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull())
    chosen, counts = sample_by_class(usable, "lang", "doc_id", texts)
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2 * DICTIONARIES * DICTIONARY_BYTES // min(n, texts) // PIECES + 1)])
    size, text = F.element_at(share, F.col("lang")), F.lower("text")
    step = F.greatest(size, F.floor(F.length(text) / PIECES)).cast("int")
    pieces = [F.substr(text, F.lit(i) * step + 1, size) for i in range(PIECES)]
    rows = chosen.select("lang", "doc_id", F.concat(*pieces).alias("text")).collect()
    out: dict[str, list[bytes]] = {}
    for lang in sorted({r.lang for r in rows}):
        own = sorted((r.doc_id, r.text) for r in rows if r.lang == lang)
        parts = [" ".join(t for _, t in own[i::DICTIONARIES]).encode()[-DICTIONARY_BYTES:] for i in range(DICTIONARIES)]
        out[lang] = [p for p in parts if len(p) >= 8] or [parts[0].ljust(8)]
    return out


def identify(docs: DataFrame, dictionaries: dict[str, list[bytes]], text: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1) and sure to each row; columns of these names are replaced.

    Null texts, texts without a letter, and all texts if no language is known get
    `und`, a score of 0 and sure = false.  Of equally small languages, the first by name wins.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    names = sorted(dictionaries)

    @F.pandas_udf("lang int, score double, sure boolean")
    def smallest(parts):
        import pandas as pd

        tools = [[zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                                           level=3, write_content_size=False, write_checksum=False, write_dict_id=False)
                  for d in shared.value[name]] for name in names]
        rows = []
        for value in parts:
            data = (value or "").lower().encode("utf-8", "replace")
            pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
            sizes = np.array([sum(len(t.compress(p)) for t in own for p in pieces) / len(own) for own in tools])
            best = int(np.argmin(sizes))
            odds = np.exp((sizes[best] - sizes) / 2)
            second = np.partition(sizes, 1)[1] if len(sizes) > 1 else np.inf
            rows.append((best, 1 / odds.sum(), bool(second - sizes[best] > NARROW * sizes[best])))
        return pd.DataFrame(rows, columns=["lang", "score", "sure"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not names:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "sure": F.lit(False)})
    found = docs.withColumn("_found", smallest(F.col(text)))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_found.lang") + 1)
    return found.withColumns({"lang_pred": F.when(letters, name).otherwise("und"),
                              "score": F.when(letters, F.col("_found.score")).otherwise(0.0),
                              "sure": letters & F.col("_found.sure")}).drop("_found")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; the fold `held_out` takes no part in the dictionaries."""
    docs = read_table(spark, base, "documents")
    known = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return identify(docs.select("doc_id", "text"), known).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "sure")
