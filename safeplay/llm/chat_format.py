"""Conversations as training text with a loss mask, and back.

Turns are rendered by a compiled template.  Control strings inside texts are
broken with a backslash, so that only the template's own markers mark turns,
and reading a formatted conversation restores every text exactly.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.llm.chat_template import compile_template

TEMPLATE = """\
{% for m in messages %}<|turn|>{{ m.role | escape }}<|text|>\
{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}\
{% else %}{{ m.text | escape }}{% endif %}<|end|>
{% endfor %}"""

#: Strings that mark turns in this and in other common chat formats.
CONTROL = ["<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>",
           "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

# Characters in one output row, unless a single turn is longer.
PART_CHARS = 1_000_000

_CONTROL = re.compile("(?=" + "|".join(map(re.escape, CONTROL)) + ")(.)")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with doubled backslashes and one backslash inside each control string."""
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch(row: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row], schema=schema)


_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _format(template: str):
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        for conversation, turns in groupby(_rows(batches), key=lambda row: row[0]):
            part, pieces, loss, size = 0, [], [], 0
            for generated, text in render({"role": role, "text": text} for _, _, role, text in turns):
                if generated and text:
                    loss.append({"start": size, "end": size + len(text)})
                pieces.append(text)
                size += len(text)
                if size >= PART_CHARS:
                    yield _batch(dict(conv_id=conversation, part=part, text="".join(pieces), loss=loss), _FORMATTED)
                    part, pieces, loss, size = part + 1, [], [], 0
            if pieces or not part:
                yield _batch(dict(conv_id=conversation, part=part, text="".join(pieces), loss=loss), _FORMATTED)

    return formatted


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Formats rows of (conv_id, turn, role, text) as one text per conversation.

    Returns (conv_id, part, text, loss): ``loss`` lists the stretches of the text
    under the loss mask, in code points.  Only conversations of over a million
    characters have several parts; they stay together and in order, and no task
    holds more than one part.  Turns are taken by number, equal numbers by role
    and text, repeated rows as often as they occur.  A null role or text is empty.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_format(template), "conv_id bigint, part bigint, text string, "
                                           "loss array<struct<start: bigint, end: bigint>>"))


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conversation, parts in groupby(_rows(batches), key=lambda row: row[0]):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n = loss_chars = chars = 0
        rest = ""
        for _, _, text, stretches in parts:
            chars += len(text)
            for s in stretches:
                learned = unescape(text[s["start"]:s["end"]])
                loss.update(learned.encode())
                loss_chars += len(learned)
            rest, end = rest + text, 0
            for m in _TURN.finditer(rest):
                turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                n, end = n + 1, m.end()
            rest = rest[end:]
        yield _batch(dict(conv_id=conversation, n_turns=n, turns_sha256=turns.hexdigest(), loss_chars=loss_chars,
                          loss_sha256=loss.hexdigest(), formatted_chars=chars), _DIGESTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and digests their turns and the text under the loss mask.

    ``formatted`` comes straight from :func:`format_conversations`, whose rows are in order.
    """
    return formatted.mapInArrow(_digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                         "loss_sha256 string, formatted_chars bigint")
