"""Stages of the corpus pipeline on repeated rows, rows without an id and clashing column names.

All texts are made up for the tests, as are the credentials in them.
"""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logbeam.llm import bpe
from logbeam.llm.mixing import source_targets
from logbeam.llm.store import bound_batches

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, copies string, size string, pieces string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, base = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    words = [a + b for a in "ka lo mi ru te".split() for b in "ban dor fel gis nut".split()]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 60))) for _ in range(60)]
    rows = [(i, t, f"s{i % 3}", "en", len(t), "c", "z", "p") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[6], "s1", "en", 1, "c", "z", "p"), (None, "own text without an id", None, None, 1, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def _texts(df):
    return Counter(r.text for r in df.select("text").collect())


def test_one_row_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _texts(kept) == Counter(set(_texts(docs)))


def test_the_mix_meets_its_targets_with_repeated_and_missing_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns
    before, after = _texts(docs), _texts(mixed)
    assert all(after[t] <= 3 * n for t, n in before.items())
    size = "size(split(text, ' ')) AS size"
    targets = {r.source: r.target for r in source_targets(docs.selectExpr("source", size)).collect()}
    taken = Counter()
    for r in mixed.selectExpr("source", size).collect():
        taken[r.source] += r["size"]
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())


def test_all_stages(spark, folder):
    made = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "n_tokens", "copies", "size"} <= set(made.columns)
    assert made.count() > 0 and made.where("n_tokens IS NULL").count() == 0


def test_workers_get_texts_a_few_megabytes_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    bound_batches(spark)
    texts = spark.range(0, 8, numPartitions=1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 8 << 20 and max(found) < 4 << 20


def test_only_tasks_build_the_tokenizer(spark, folder, monkeypatch):
    build, here = bpe._tokenizer, os.getpid()

    def in_tasks(content):
        assert os.getpid() != here
        return build(content)

    content = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    special = [t.content for t in build(content).get_added_tokens_decoder().values()]
    assert bpe.special_tokens(content) == special
    monkeypatch.setattr(bpe, "_tokenizer", in_tasks)
    encoded = bpe.encode(spark.read.parquet(f"{folder}/documents.parquet"), content)
    assert encoded.where("length(ids) > 0").count() == 64
