"""Format conversations as training text with a loss mask, and read such text back.

Control strings start with ``<|``. Inside a text, a backslash is put after each ``<`` that begins
one, so no text can end its turn or open another; reading back removes it again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.chat_template import TURN_END, compile_template

TEMPLATE = ("{% for turn in turns %}<|im_start|>{{ turn.role | name }}\n"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | text }}{% endgeneration %}"
            "{% else %}{{ turn.text | text }}{% endif %}<|im_end|>\n{% endfor %}")
PART_CHARS = 1 << 20  # formatted characters of one output row, exceeded by a single longer turn only
PARTS = "conv_id long, part long, text string, loss array<struct<start: long, end: long>>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_name(name: str) -> str:
    """As ``escape``, and on a single line."""
    return escape(name.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def _batched(rows: Iterator[dict], schema: pa.Schema, most: int = 512) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "")
        if len(held) >= most or size >= 4 * PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def formatted(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Parts (conv_id, part, text, loss) of each formatted conversation, in order.

    Turns follow each other by turn, role and text. Null roles and texts are empty; repeated
    turns stay; rows without conv_id form one conversation. A part ends between turns, so that
    no conversation, however long, is held whole. ``loss`` has the spans a model learns to write.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        render = compile_template(template, {"text": escape, "name": escape_name})
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            pieces, loss, size, part = [], [], 0, 0
            for piece in render({"turns": turns}):
                if piece is not TURN_END:
                    if piece[1]:
                        loss.append({"start": size, "end": size + len(piece[0])})
                    pieces.append(piece[0])
                    size += len(piece[0])
                elif size >= PART_CHARS:
                    yield {"conv_id": conv_id, "part": part, "text": "".join(pieces), "loss": loss}
                    pieces, loss, size, part = [], [], 0, part + 1
            if pieces or not part:
                yield {"conv_id": conv_id, "part": part, "text": "".join(pieces), "loss": loss}

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(lambda batches: _batched(parts(batches), schema), PARTS))


def read_back(parts: DataFrame) -> DataFrame:
    """One row per conversation from its formatted parts: counts and digests of turns and learnt text.

    ``parts`` must come from ``formatted``, which leaves each conversation's parts together and in order.
    """
    fields = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row["conv_id"]):
            turns, learnt, n_turns, loss_chars, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in rows:
                size += len(row["text"])
                for role, text in TURN.findall(row["text"]):
                    n_turns += 1
                    turns.update(f"{unescape_name(role)}\n{unescape(text)}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"]:span["end"]])
                    loss_chars += len(text)
                    learnt.update(text.encode())
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": learnt.hexdigest(), "formatted_chars": size}

    return parts.mapInArrow(lambda batches: _batched(digests(batches), schema), fields)
