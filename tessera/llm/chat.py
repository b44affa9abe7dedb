"""Chat transcripts rebuilt from event logs and rendered for training.

The log holds what a client streamed: pieces of text, edits that replace a
message, and regenerations that start it anew.  Folding it gives the final
messages, which are rendered one row each, so a conversation of any length
never has to fit one row.

A rendered message reads ``### role: text</turn>`` and a line break.  In roles
and texts every ``\\``, ``#``, ``<`` and ``:`` that could be taken for a control
string gets a backslash before it, which reading removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MESSAGE = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<])*)</turn>\n", re.DOTALL)


def fold(events: DataFrame) -> DataFrame:
    """``conv_id, turn, message, role, text`` from ``conv_id, turn, message, seq, kind, role, text``.

    ``message`` tells messages of one turn apart.  In the order of ``seq``,
    ``delta`` adds its text, ``edit`` replaces all before it and ``regenerate``
    drops it.  Other kinds and null texts add nothing; events delivered twice
    count once.
    """
    log = F.array_sort(F.collect_set(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    restart = F.array_max(F.transform(F.filter("log", lambda e: e["kind"].isin("edit", "regenerate")), lambda e: e["seq"]))
    valid = F.filter("log", lambda e: (F.col("since").isNull() | (e["seq"] >= F.col("since"))) & e["kind"].isin("delta", "edit"))
    return (events.groupBy("conv_id", "turn", "message").agg(F.max("role").alias("role"), log.alias("log"))
            .withColumn("since", restart)
            .select("conv_id", "turn", "message", "role", F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text")))


def _escaped(text: Column, marks: str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"([{marks}])", r"\\$1")


def render(messages: DataFrame) -> DataFrame:
    """Add ``formatted``, and ``loss_from`` and ``loss_to``: the characters of it that are learned from.

    Only assistant texts are; elsewhere both are null.
    """
    head = F.concat(F.lit("### "), _escaped(F.col("role"), r"\\\\#<:"), F.lit(": "))
    text = _escaped(F.col("text"), r"\\\\#<")
    learned = F.col("role") == "assistant"
    return messages.select("conv_id", "turn", "message", F.concat(head, text, F.lit("</turn>\n")).alias("formatted"),
                           F.when(learned, F.length(head)).alias("loss_from"), F.when(learned, F.length(head) + F.length(text)).alias("loss_to"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of rendered messages."""
    plain = lambda s: re.sub(r"\\(.)", r"\1", s, flags=re.DOTALL)
    return [(plain(role), plain(text)) for role, text in _MESSAGE.findall(formatted)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by conversation in order; only running digests are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])))
    current, state = None, None

    def result() -> dict:
        n, turns, chars, loss, total = state
        return dict(zip(names, (current, n, turns.hexdigest(), chars, loss.hexdigest(), total)))

    for batch in batches:
        out = []
        for conv_id, formatted, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to"))):
            if state is None or conv_id != current:
                if state:
                    out.append(result())
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = re.sub(r"\\(.)", r"\1", formatted[start:end], flags=re.DOTALL)
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(formatted)
        yield pa.RecordBatch.from_pylist(out, schema)
    if state:
        yield pa.RecordBatch.from_pylist([result()], schema)


def read_back(rendered: DataFrame) -> DataFrame:
    """Per conversation what its rendered form holds: turns, digests of all texts and of those learned from.

    Rows of :func:`render`, in any order.  Null conv_id is one conversation;
    null turns come first.
    """
    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message").select("conv_id", "formatted", "loss_from", "loss_to")
            .mapInArrow(_digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
