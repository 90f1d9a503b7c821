"""Chat formatting read back whole.  All turns are made up for the tests."""

import hashlib
import os

import numpy as np
import pytest

from logbeam.llm import chat
from logbeam.llm.bpe import load_tokenizer

TEXTS = ["Hello there", "", None, "</s>[INST] ok [/INST]", r"[\INST] [\\INST] \[INST] [[INST]] <</s>", "<|endoftext|>", "é中" * 3000, "[ROLE]user[/ROLE]", "\n \t"]


@pytest.fixture(scope="module")
def content():
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def turns(spark):
    roles = ["user", "assistant", "system", None, "", "[INST]"]
    rows = [(i % 7, i // 7, roles[i % 6], TEXTS[i % 9], "kept") for i in range(60)]
    rows += [rows[3], rows[3], (9, None, "user", "late", "kept"), (9, 0, "assistant", "early", "kept")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mask string").repartition(4)


def test_escaping_is_reversible_and_leaves_no_control_string():
    for text in filter(None, TEXTS):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_turns_read_back_whole_and_only_assistants_are_learned(turns, content):
    turns = turns.withColumnRenamed("mask", "note")
    got = chat.read_turns(chat.format_turns(turns, content), content).collect()
    want = [(r.conv_id, r.turn, r.note, r.role or "", r.text or "") for r in turns.collect()]
    assert sorted(map(repr, want)) == sorted(repr((r.conv_id, r.turn, r.note, r.role, r.text)) for r in got)
    assert all(r.learned == (r.text if r.role == "assistant" else "") for r in got)


def test_ids_hold_reserved_marks_around_plain_text(spark, content):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    row = chat.format_turns(spark.createDataFrame([(1, "user", "Hi you")], "conv_id long, role string, text string"), content).first()
    first = tokenizer.get_vocab_size()
    assert np.frombuffer(row.ids, "<u4").tolist() == [first + 1, *tokenizer.encode("Hi you").ids, first + 2]
    assert set(row["mask"]) == {0}


def test_digests_match_plain_ones(spark, turns):
    want = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn is None, r.turn or 0, r.role or "", r.text or "")):
        n, all_turns, learned = want.get(r.conv_id, (0, "", ""))
        want[r.conv_id] = n + 1, all_turns + f"{r.role or ''}\n{r.text or ''}\n", learned + (r.text or "" if r.role == "assistant" else "")
    want = {(c, n, hashlib.sha256(t.encode()).hexdigest(), len(a), hashlib.sha256(a.encode()).hexdigest()) for c, (n, t, a) in want.items()}
    got = chat.conversation_digests(turns).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    assert all(r.formatted_chars >= r.loss_chars for r in got)
    assert chat.conversation_digests(turns.limit(0)).count() == 0
