"""Conversations as training text with a loss mask on the assistant's words.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line
end. In roles and texts every ``<|`` gets a backslash (``<\\|``, and one more
where there are some already), so no text can open or end a turn, and
``unescape`` restores it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(BREAK) + "(.*?)" + re.escape(END) + "\n", re.DOTALL)
LEARNED = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans of the assistant's texts in it."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BREAK}", escape(text)
        if role == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}{END}\n")
        at += len(out[-1])
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def loss_mask(begins: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens that lie inside one of the sorted ``spans``."""
    mask = np.zeros(len(begins), bool)
    for a, b in spans:
        mask[np.searchsorted(begins, a):np.searchsorted(ends, b, "right")] = b > a
    return mask


def loss_text(formatted: str, begins: list[int], ends: list[int], mask: list[bool]) -> str:
    """The text under the mask; tokens that share a character give it once.

    Turns are unescaped one by one: the end of one and the start of the next
    may look like an escape together.
    """
    spans: list[list[int]] = []
    for a, b, learned in zip(begins, ends, mask):
        if learned and spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        elif learned:
            spans.append([a, b])
    return "".join(unescape(formatted[a:b]) for a, b in spans)


FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())),
    ("begins", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])


def format_chats(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation: its text, tokens, their characters, and which tokens count for the loss.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns stand in order of ``turn`` (NULL last), then role and text;
    repeated rows stay. A NULL role or text is empty; rows without
    ``conv_id`` form one conversation. ``tokenizer_file`` is a JSON file of a
    byte-level tokenizer; the turn marks are added to it as tokens of their
    own, so that no token crosses a turn's edge.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer, processors

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.add_special_tokens([START, BREAK, END])
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        for batch in batches:
            for conv, turns in zip(batch.column(0), batch.column(1)):
                text, spans = render([(t["role"], t["text"]) for t in turns.as_py()])
                tokens = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(tokens.offsets, np.int32).reshape(-1, 2)
                mask = loss_mask(offsets[:, 0], offsets[:, 1], spans)
                yield pa.record_batch([
                    pa.array([conv.as_py()], pa.int64()), pa.array([text]), pa.array([tokens.ids], pa.list_(pa.int32())),
                    pa.array([offsets[:, 0]], pa.list_(pa.int32())), pa.array([offsets[:, 1]], pa.list_(pa.int32())),
                    pa.array([mask], pa.list_(pa.bool_()))], schema=FORMATTED)

    empty = F.lit("")
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(run, from_arrow_schema(FORMATTED))


DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read from ``format_chats``' rows.

    Lets a run be compared with its source without moving texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                learned = loss_text(row["formatted"], row["begins"], row["ends"], row["loss"])
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(rows, schema=DIGESTS)

    return formatted.mapInArrow(run, from_arrow_schema(DIGESTS))
