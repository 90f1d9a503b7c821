"""From raw documents to an encoded training mix, stage by stage.

Each stage takes what its predecessor kept and returns a DataFrame, which is
written to the shared job folder and read again by the next one:

1. documents that the quality classifier rejects go;
2. of each group of near-duplicates, the first stored row stays;
3. live-looking secrets are masked in the texts;
4. sources are mixed to target weights: a document stays as often as the mix takes it;
5. texts are encoded into token ids.

Rows are told apart by their place in the stored table, not by doc_id: rows that
repeat an id, or have none, are documents of their own in every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.llm.bpe import encode, load_tokenizer
from logbeam.llm.mixing import mix_sources, words
from logbeam.llm.quality import fit_quality, score_quality
from logbeam.llm.secret_scan import mask_secrets
from logbeam.llm.shingle_join import near_duplicates
from logbeam.llm.store import number_stored, small_side, store
from logbeam.llm.text import fold
from logbeam.sources.tables import read_table

REJECT_BELOW = 0.5
ROW = "_stored_row"


def _all(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of low quality than not."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 4) != 2)
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = score_quality(docs, model, out="_quality")
    return scored.where(F.col("_quality") >= REJECT_BELOW).select(*_all(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates."""
    rows = number_stored(docs, ROW)
    found = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    repeats = store(found.where("doc_id != component_id").select(F.col("doc_id").alias(ROW)), "repeats")
    return rows.join(small_side(repeats), ROW, "left_anti").select(*_all(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking secrets; examples that many sources share stay readable."""
    return mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its target size."""
    rows = number_stored(docs, ROW)
    mixed = mix_sources(rows.select(F.col(ROW).alias("doc_id"), "source", words().alias("size")))
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias(ROW), F.sequence(F.lit(1), "copies").alias("_copies"))
    return rows.join(small_side(store(taken, "taken")), ROW).select(*_all(docs), F.explode("_copies").alias("_copy")).select(*_all(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    content = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode(docs, content).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_to_weights),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
