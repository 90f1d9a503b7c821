"""Chat conversations as token ids with a loss mask, assembled segment by segment.

Each turn becomes one row of ids: reserved ids, which lie beyond the tokenizer's
vocabulary, mark where it begins and ends, and its text is encoded by itself
between them.  So no text can give a reserved id.  Control strings that occur in
a text are escaped all the same, because the ids may be shown or stored as text.

A conversation is its turns' ids in order.  Turns are formatted independently of
each other, so a long conversation is no burden for one task.

| Role | Form |
|---|---|
| user | `[INST]` text `[/INST]` |
| assistant | text `</s>` |
| any other | `[ROLE]` role `[/ROLE]` text `</s>` |
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from logbeam.llm.bpe import load_tokenizer, piece_table
from logbeam.llm.store import bound_batches
from logbeam.llm.text import runs

CONTROLS = ["</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"]
_END, _USER, _USER_END, _ROLE, _ROLE_END = range(len(CONTROLS))
_CONTROL = re.compile(r"([<\[])(\\*)(%s)" % "|".join(re.escape(c[1:]) for c in CONTROLS))


def escape(text: str) -> str:
    r"""Put a backslash into each control string: `[INST]` becomes `[\INST]`, and `[\INST]` `[\\INST]`."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _encoder(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _encode(tokenizer, texts: pa.Array) -> list[np.ndarray]:
    """The ids of each escaped text; equal texts are encoded once."""
    coded = pc.fill_null(texts, "").dictionary_encode()
    found = tokenizer.encode_batch([escape(t) for t in coded.dictionary.to_pylist()], add_special_tokens=False)
    ids = [np.array(e.ids, np.int64) for e in found]
    return [ids[i] for i in coded.indices.to_pylist()]


def _assemble(roles: pa.Array, role_ids: list[np.ndarray], text_ids: list[np.ndarray], first: int) -> tuple[list[bytes], list[bytes]]:
    """Splice reserved ids between encoded segments; the mask is a running sum of its changes."""
    parts, ends, changes, at = [], [], [], 0
    for role, name, text in zip(roles.to_pylist(), role_ids, text_ids):
        before, after = {"user": ([[first + _USER]], _USER_END), "assistant": ([], _END)}.get(
            role, ([[first + _ROLE], name, [first + _ROLE_END]], _END))
        begin = at + sum(map(len, before))
        if role == "assistant":
            changes += [(begin, 1), (begin + len(text), -1)]
        parts += [*before, text, [first + after]]
        at = begin + len(text) + 1
        ends.append(at)
    ids = np.concatenate(parts).astype("<u4") if parts else np.zeros(0, "<u4")
    change = np.zeros(at + 1, np.int64)
    for place, by in changes:
        change[place] += by
    mask = np.cumsum(change)[:at].astype(np.uint8)
    begins = [0, *ends[:-1]]
    return [ids[a:b].tobytes() for a, b in zip(begins, ends)], [mask[a:b].tobytes() for a, b in zip(begins, ends)]


def format_turns(turns: DataFrame, content: str) -> DataFrame:
    """`turns` with `role` and `text` replaced by `ids` and `mask`.

    `ids` holds unsigned 32-bit integers, lowest byte first; `mask` has one byte per
    id, 1 where a model should learn, which is in the texts of assistants.
    `content` is a tokenizer file's content.  A null role or text is an empty one.
    Other columns stay, but for those named `ids` and `mask`.
    """
    bound_batches(turns.sparkSession)
    others = [c for c in turns.columns if c not in ("role", "text", "ids", "mask")]
    first = _encoder(content).get_vocab_size()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _encoder(content)
        for run in runs(batches):
            ids, mask = _assemble(run.column("role"), _encode(tokenizer, run.column("role")), _encode(tokenizer, run.column("text")), first)
            yield pa.RecordBatch.from_arrays([*[run.column(c) for c in others], pa.array(ids, pa.binary()), pa.array(mask, pa.binary())],
                                             [*others, "ids", "mask"])

    kept = [f for f in turns.schema.fields if f.name in others]
    return turns.select(*[F.col(f"`{c}`") for c in others], "role", "text").mapInArrow(
        build, StructType([*kept, StructField("ids", BinaryType()), StructField("mask", BinaryType())]))


def read_turns(formatted: DataFrame, content: str) -> DataFrame:
    """Read roles and texts back from ids.

    Replaces `ids` and `mask` by `role`, `text`, `learned` (the text under the mask)
    and `formatted_chars` (the length of the turn written as text).
    """
    others = [c for c in formatted.columns if c not in ("ids", "mask", "role", "text", "learned", "formatted_chars")]
    first = _encoder(content).get_vocab_size()
    shared = formatted.sparkSession.sparkContext.broadcast(piece_table(content))

    def spell(ids: np.ndarray) -> str:
        return b"".join(shared.value.take(pa.array(ids)).to_pylist()).decode("utf-8", "replace")

    def read(batches):
        for batch in batches:
            out = []
            for row, mask in zip(batch.column("ids").to_pylist(), batch.column("mask").to_pylist()):
                ids = np.frombuffer(row, "<u4").astype(np.int64)
                marks = np.flatnonzero(ids >= first)
                segments = [spell(s[s < first]) for s in np.split(ids, marks)]
                kind = ids[0] - first
                role = "user" if kind == _USER else unescape(segments[1]) if kind == _ROLE else "assistant"
                learned = spell(ids[np.frombuffer(mask, np.uint8) == 1])
                size = sum(map(len, segments)) + sum(len(CONTROLS[ids[m] - first]) for m in marks)
                out.append((role, unescape(segments[-2]), unescape(learned), size))
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], *[pa.array(c, pa.string()) for c in columns[:3]], pa.array(columns[3], pa.int64())],
                [*others, "role", "text", "learned", "formatted_chars"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema.fields if f.name in others)
    return formatted.select(*[F.col(f"`{c}`") for c in others], "ids", "mask").mapInArrow(
        read, f"{kept}, role string, text string, learned string, formatted_chars long")


def conversation_digests(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format conversations, read them back, and digest what was read, to compare corpora.

    One row per `conv_id`: n_turns; turns_sha256 of role and text, each followed by a
    line feed; loss_chars and loss_sha256 of the text a model learns; and
    formatted_chars.  Turns are taken by `turn`, null last; equal ones by role and
    text.  Repeated rows are turns of their own.

    A digest needs a conversation's turns one after the other.  They pass through a
    task in sorted order and are never held together.
    """
    content = load_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = read_turns(format_turns(turns.select("conv_id", "turn", "role", "text"), content), content)
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")

    def digest(batches):
        done, conv, count = [], None, None
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "learned", "formatted_chars")]):
                if count is None or row[0] != conv:
                    if count:
                        done.append((conv, *count))
                    conv, count = row[0], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                count[0] += 1
                count[1].update(f"{row[1]}\n{row[2]}\n".encode())
                count[2] += len(row[3])
                count[3].update(row[3].encode())
                count[4] += row[4]
            if done:
                yield _digest_rows(done)
                done = []
        if count:
            yield _digest_rows([(conv, *count)])

    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest_rows(done: list[tuple]) -> pa.RecordBatch:
    rows = [(conv, n, turns.hexdigest(), chars, loss.hexdigest(), size) for conv, n, turns, chars, loss, size in done]
    return pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*rows))],
                                      ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
