"""Phrase mining against a plain count of all phrases.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logbeam.llm import collocations
from logbeam.sources.tables import read_table


def _plain(rows, least=30, top=2000):
    """Every phrase counted one by one."""
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in found.items():
        longer = defaultdict(int)
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        for p in candidates:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], f[p])
        rows = []
        for p in candidates:
            a = f[p]
            if 100 * longer[p] >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = "new york city of the and Ärger über a b c d in x-ray 7".split()
    texts = []
    for _ in range(400):
        parts = [rng.choice(["New York City", "of the", "in the end", "Ärger über", rng.choice(words)]) for _ in range(rng.randint(1, 40))]
        texts.append("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", " ? "]) for p in parts))
    texts += [None, "", " \n", "...", "the " * 3000, texts[0], texts[0], "of the\x0bof the\x0cof the"]
    return [(t, rng.choice(["en", "de", None, "und"])) for t in texts]


@pytest.mark.parametrize("least, top", [(30, 2000), (3, 20)])
def test_phrases_match_a_plain_count(spark, rows, least, top):
    docs = spark.createDataFrame([(t, g, 1, "x") for t, g in rows], "text string, lang string, n long, w1 string").repartition(5)
    got = [tuple(r) for r in collocations.mine_phrases(docs, least=least, top=top).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _plain(rows, least, top)


def test_very_frequent_prefixes_are_split_without_loss(spark):
    rng = random.Random(3)
    rows = [(" ".join("hot " + rng.choice("abcdefghij") for _ in range(50)), "en") for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    assert {tuple(r) for r in collocations.mine_phrases(docs).collect()} == _plain(rows)


@pytest.mark.parametrize("size", [1 << 8, 1 << 12])
def test_many_groups_of_prefixes_lose_nothing(spark, monkeypatch, size):
    rng = random.Random(4)
    rows = [(" ".join("hot " + rng.choice("abcdefghij") for _ in range(50)), lang) for lang in ("en", "de", None) for _ in range(30)]
    monkeypatch.setattr(collocations, "_GROUP", size)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    assert {tuple(r) for r in collocations.mine_phrases(docs).collect()} == _plain(rows)


def test_phrases_take_few_bytes_between_tasks():
    rng = np.random.default_rng(5)
    rows = np.zeros((300_000, 4), np.uint64)
    rows[:, :2] = np.minimum(rng.zipf(1.3, (len(rows), 2)), 50_000)  # ranks of words, with frequencies as in a text
    rows[::100, 1] |= np.uint64(1 << 63)  # a rare word without a rank
    rows, n = collocations._distinct(rows)
    blocks = collocations._stripes(rows, n, groups=20, hot=5).to_pylist()
    assert len(blocks) == len({b["group"] for b in blocks}) == 20
    assert sum(len(b["stripes"]) for b in blocks) < 4 * len(rows)
    back = np.concatenate([collocations.unpack(b["stripes"], b["rows"], 5) for b in blocks])
    assert sorted(map(tuple, back.tolist())) == sorted((*r, k) for r, k in zip(rows.tolist(), n.tolist()))


def test_no_texts_have_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_stored_documents(spark, odd_dir):
    rows = [(r.text, r.lang) for r in read_table(spark, odd_dir, "documents").select("text", "lang").collect()]
    assert {tuple(r) for r in collocations.document_phrases(spark, odd_dir).collect()} == _plain(rows)
