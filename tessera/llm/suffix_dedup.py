"""Passages that occur twice anywhere in a corpus, from merged suffix contexts.

A string of ``length`` bytes that starts at two places is repeated, and every
byte it covers is repeated text.  Sorting all suffixes of a corpus is not
needed to find them:

* Every such string holds an anchor: the 56-byte gram of smallest hash in it,
  so equal strings hold equal anchors at equal offsets.  Anchors seen once in
  the corpus are dropped before any text moves.
* The text around an anchor, read outwards to both sides, is a pair of
  sorted-context columns as in a Burrows-Wheeler transform.  Contexts arriving
  from all shards are merged by refining their interleave one symbol (eight
  bytes) at a time: blocks that still agree are split by the next symbol, and
  the step at which two neighbours part is their common prefix.
* Intervals of the merged order whose common prefixes, left plus right, reach
  ``length`` and that stand for two or more places are the repeated strings.

Equal contexts are counted before the merge, so thousands of copies enter it
as one context with a weight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.textblocks import Texts, pieces, run_hashes

GRAM = 56
MERGE_ROWS = 20_000


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions, gram hashes, and the first and last string start that each anchor stands for."""
    n, span = len(texts.data), length - GRAM + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(n - GRAM + 1)
    gram = run_hashes(texts.data, at, at + GRAM, fold_case=False)
    least = (gram >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: width - span], least[span - width:])
    inside = np.ones(len(least), bool)
    for end in texts.offsets[1:-1]:
        inside[max(0, end - length + 1): end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    chosen = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(starts) != 1)]))
    last = np.concatenate([starts[new[1:] - 1], starts[-1:]])
    return chosen[new], gram[chosen[new]].view(np.int64), starts[new], last


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy(zero_copy_only=False)
            for texts in pieces(batch["text"]):
                at, gram, _, _ = anchors(texts, length)
                own = np.searchsorted(texts.offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[texts.first + own]), pa.array((at - texts.offsets[own]).astype(np.int32)), pa.array(gram)],
                    ["row_key", "at", "gram"])
    return run


def _contexts(length: int, with_bytes: bool):
    """Rows for the anchors flagged in ``flagged``: the text between the first and last string they stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy(zero_copy_only=False)
            flagged = batch["flagged"]
            for texts in pieces(batch["text"]):
                at, gram, first, last = anchors(texts, length)
                mine = flagged.slice(texts.first, len(texts))
                counts = np.diff(mine.offsets.to_numpy())
                wanted = np.repeat(texts.offsets[:-1], counts) + mine.flatten().to_numpy()
                keep = np.isin(at, wanted)
                at, gram, first, last = at[keep], gram[keep], first[keep], last[keep] + length
                own = np.searchsorted(texts.offsets, at, "right") - 1
                context = run_hashes(texts.data, first, last, fold_case=False).view(np.int64)
                columns = {"gram": pa.array(gram), "context": pa.array(context), "before": pa.array((at - first).astype(np.int32))}
                if with_bytes:
                    raw = texts.data.tobytes()
                    columns["bytes"] = pa.array([raw[a:b] for a, b in zip(first.tolist(), last.tolist())], pa.binary())
                else:
                    columns |= {"row_key": pa.array(keys[texts.first + own]), "at": pa.array((at - texts.offsets[own]).astype(np.int32))}
                yield pa.RecordBatch.from_pydict(columns)
    return run


def refine(symbols: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge rows of eight-byte symbols within their groups by refining the interleave.

    ``group`` ascends.  Returns the merged order and, for each place in it, the
    bytes shared with the row before (-1 at the start of a group).
    """
    n, steps = symbols.shape
    order = np.arange(n)
    common = np.full(n, steps * 8, np.int64)
    parted = np.concatenate([[True], group[1:] != group[:-1]])
    common[parted] = -1
    for step in range(steps):
        alone = parted & np.append(parted[1:], True)
        live = np.flatnonzero(~alone)
        if not len(live):
            break
        block = np.cumsum(parted)[live]
        rows = order[live]
        place = np.lexsort((symbols[rows, step], block))
        order[live] = rows = rows[place]
        value = symbols[rows, step]
        apart = np.flatnonzero((block[1:] == block[:-1]) & (value[1:] != value[:-1])) + 1
        differ = (value[apart] ^ value[apart - 1]).astype(">u8").view(np.uint8).reshape(-1, 8)
        common[live[apart]] = step * 8 + (differ != 0).argmax(axis=1)
        parted[live[apart]] = True
    return order, common


def repeated_starts(contexts: list[bytes], before: np.ndarray, weight: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """For each context and offset a: does the string starting ``a`` bytes before the anchor occur twice?"""
    n, reach = len(contexts), length - GRAM + 1
    left = np.zeros((n, -(-reach // 8) * 8), np.uint8)
    right = np.zeros((n, -(-length // 8) * 8), np.uint8)
    size = np.array([len(c) for c in contexts]) - before
    for i, (text, cut) in enumerate(zip(contexts, before.tolist())):
        row = np.frombuffer(text, np.uint8)
        left[i, :cut] = row[:cut][::-1]
        right[i, : min(length, len(row) - cut)] = row[cut: cut + length]
    sides = [refine(side.view(">u8").astype(np.uint64), group) for side in (left, right)]
    found = np.zeros((n, reach), bool)
    places = np.empty((2, n), np.int64)
    for a in range(reach):
        have = np.flatnonzero((before >= a) & (size >= length - a))
        if not len(have):
            continue
        for side, ((order, common), depth) in enumerate(zip(sides, (a, length - a))):
            places[side, order] = np.cumsum(common < depth)
        interval = places[0, have] * (n + 1) + places[1, have]
        by = np.argsort(interval)
        ranked = interval[by]
        cut = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        total = np.add.reduceat(weight[have][by], cut)
        found[have[by], a] = np.repeat(total >= 2, np.diff(np.append(cut, len(by))))
    return found


def _merge(length: int):
    """Rows arrive sorted by gram; whole groups are merged together, about ``MERGE_ROWS`` contexts at a time."""
    def answer(table: pa.Table) -> pa.RecordBatch:
        before, gram = table["before"].to_numpy(), table["gram"].to_numpy()
        found = repeated_starts(table["bytes"].to_pylist(), before, table["weight"].to_numpy(), gram, length)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        _, high = np.nonzero(edge == -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(gram[row]), pa.array(table["context"].to_numpy()[row]), pa.array(before[row]),
             pa.array((1 - high).astype(np.int32)), pa.array((length - low).astype(np.int32))],
            ["gram", "context", "before", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            for at in range(0, batch.num_rows, MERGE_ROWS):
                part = batch.slice(at, MERGE_ROWS)
                waiting.append(part)
                rows += part.num_rows
                gram = part["gram"].to_numpy()
                if rows >= MERGE_ROWS and gram[0] != gram[-1]:
                    cut = int(np.searchsorted(gram, gram[-1]))
                    yield answer(pa.Table.from_batches([*waiting[:-1], part.slice(0, cut)]))
                    waiting, rows = [part.slice(cut)], part.num_rows - cut
        if rows:
            yield answer(pa.Table.from_batches(waiting))
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated spans out of each text."""
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            raw = text.as_buffer().to_pybytes()
            kept, end, runs, at = [], 0, 0, 0
            for span in sorted(spans, key=lambda s: s["from"]):
                if span["from"] > end or not runs:
                    kept.append(raw[at: span["from"]])
                    runs += 1
                end = at = max(end, span["to"])
            left = b"".join([*kept, raw[at:]])
            out.append((len(raw) - len(left), runs, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
        removed, runs, digests, left = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string()),
             pa.array(left, pa.string())], ["row_key", "n_removed", "n_spans", "kept_sha256", "kept"])


def row_key():
    """Names a row by its id and text; repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """The rows of ``docs(doc_id, text)`` that hold repeated strings, without them.

    Returns ``row_key`` (see :func:`row_key`), ``n_removed``, ``n_spans``,
    ``kept_sha256`` (of the bytes left) and the ``kept`` text, one row per distinct key.  Both
    places of a repeat are removed, within one text or across texts; strings
    are judged on the input.  Null texts and texts below ``length`` bytes hold
    none.  Repeated rows repeat each other's text.  Where a cut splits a UTF-8
    character, ``kept`` leaves out its rest.
    """
    keyed = docs.select(row_key().alias("row_key"), "text")
    marks = stored(keyed.mapInArrow(_anchor_rows(length), "row_key bigint, at int, gram bigint"), "anchors")
    again = marks.groupBy("gram").agg(F.count("*").alias("c")).where("c > 1").select("gram")
    flagged = marks.join(again, "gram", "left_semi").groupBy("row_key").agg(F.collect_set("at").alias("flagged"))
    held = stored(keyed.join(flagged, "row_key"), "flagged-texts")

    key = "gram bigint, context bigint, before int"
    contexts = (held.mapInArrow(_contexts(length, True), f"{key}, bytes binary")
                .groupBy("gram", "context", "before").agg(F.count("*").alias("weight"), F.first("bytes").alias("bytes")))
    repeats = stored(contexts.repartition("gram").sortWithinPartitions("gram")
                     .mapInArrow(_merge(length), f"{key}, `from` int, `to` int"), "repeats")
    places = held.mapInArrow(_contexts(length, False), f"{key}, row_key bigint, at int")
    spans = (places.join(repeats, ["gram", "context", "before"])
             .groupBy("row_key").agg(F.collect_set(F.struct((F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to")).alias("to"))).alias("spans")))
    return stored(held.select("row_key", "text").join(spans, "row_key").mapInArrow(
        _cut, "row_key bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string")
        .dropDuplicates(["row_key"]), "cut-texts")


def repeat_report(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of the text without repeated strings."""
    cut = cut_repeats(docs, length).drop("kept").withColumnRenamed("kept_sha256", "cut_sha256")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", row_key().alias("row_key"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                        F.sha2(text.cast("binary"), 256).alias("whole_sha256"))
    return whole.join(cut, "row_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; rows that lose all their words go."""
    cut = cut_repeats(docs, length).select("row_key", "kept")
    rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row")).join(cut, "row_key", "left")
    worded = F.length(F.btrim("kept", F.lit(" \t\n\x0b\f\r"))) > 0
    return rows.where(F.col("kept").isNull() | worded).select(
        *(F.coalesce("kept", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
