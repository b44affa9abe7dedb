"""Logistic regression over hashed word n-grams, trained with follow-the-regularised-leader steps.

A text is the set of its hashed features: words, pairs of neighbours and, if
asked for, pairs with one word between (skip-grams).  Letters and marks are
words of their own, case is folded for A-Z, and a word equal to the one before
counts as one common "again" pair, so repetition itself can be learned.

The labelled sample is bounded and learned in one task.  L1 steps leave few
weights, which are sent to every task; scoring is one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.textblocks import LETTERS_AND_MARKS, Texts, mix, pieces, words


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the labelled rows that are learned from."""

    skip_grams: bool = False
    bits: int = 20
    sample_rows: int = 20_000
    passes: int = 3
    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 1.0
    l2: float = 1.0


def features(texts: Texts, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of every n-gram occurrence."""
    found = words(texts, fold_case=True, kinds=LETTERS_AND_MARKS)
    code, owner = found.hash, np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    shift = np.uint64(64 - settings.bits)
    owners, out = [owner], [code >> shift]
    for gap in (1, 2) if settings.skip_grams else (1,):
        if len(code) > gap:
            pair = mix(code[:-gap] + mix(code[gap:] + np.uint64(gap)))
            if gap == 1:
                pair[code[1:] == code[:-1]] = np.uint64(0x5851F42D4C957F2D)
            inside = owner[gap:] == owner[:-gap]
            owners.append(owner[gap:][inside])
            out.append(pair[inside] >> shift)
    return np.concatenate(owners), np.concatenate(out).astype(np.int64)


def _examples(settings: Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch["text"]):
                owner, feature = features(texts, settings)
                pairs = np.unique((owner << settings.bits) | feature)
                ends = np.searchsorted(pairs >> settings.bits, np.arange(len(texts) + 1))
                held = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((pairs & ((1 << settings.bits) - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch["turn"].slice(texts.first, len(texts)), batch["label"].slice(texts.first, len(texts)), held],
                    ["turn", "label", "features"])
    return run


def learn(examples: list[tuple[float, np.ndarray]], settings: Settings) -> np.ndarray:
    """Weights after all passes; the last one is the bias."""
    size = (1 << settings.bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - settings.l1, 0)
        return -shrunk / ((settings.smoothing + np.sqrt(n[at])) / settings.rate + settings.l2)

    for _ in range(settings.passes):
        for label, held in examples:
            at = np.append(held, size - 1)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            step = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / settings.rate
            z[at] += slope - step * w
            n[at] += slope * slope
    return weights(slice(None))


def _learner(settings: Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(y, x.values.to_numpy()) for b in batches for y, x in zip(b["label"].to_pylist(), b["features"])]
        found = learn(examples, settings)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["feature", "weight"])
    return run


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str, settings: Settings) -> np.ndarray:
    """Weights learned from ``labels(doc_id, <label>)`` outside the held-out third.

    More labelled rows than ``sample_rows`` are thinned by a hash of their id.
    Rows without label are left out; without any rows all weights are zero, and
    every text scores one half.
    """
    turn = F.xxhash64("doc_id", F.lit(label))
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("double").alias("label"), turn.alias("turn")).dropDuplicates(["doc_id"])
    share = min(1.0, settings.sample_rows / max(1, known.count()))
    sample = known.where(F.pmod("turn", F.lit(1_000_000)) < int(share * 1_000_000))
    examples = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .select("turn", "label", "text").mapInArrow(_examples(settings), "turn bigint, label double, features array<int>"))
    found = stored(examples.repartition(1).sortWithinPartitions("turn", "label", F.size("features"))
                   .mapInArrow(_learner(settings), "feature bigint, weight double"), "weights")
    weights = np.zeros((1 << settings.bits) + 1)
    rows = found.toPandas()  # at most 2^bits rows, in practice some thousands
    weights[rows["feature"].to_numpy(np.int64)] = rows["weight"].to_numpy()
    return weights


def _scores(batch: pa.RecordBatch, weight: np.ndarray, settings: Settings) -> np.ndarray:
    total = np.zeros(batch.num_rows)
    for texts in pieces(batch["text"]):
        owner, feature = features(texts, settings)
        telling = weight[feature] != 0
        pairs = np.unique((owner[telling] << settings.bits) | feature[telling])
        total[texts.first: texts.first + len(texts)] = np.bincount(
            pairs >> settings.bits, weight[pairs & ((1 << settings.bits) - 1)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total + weight[-1], -35, 35)))


def score(docs: DataFrame, weights: np.ndarray, settings: Settings) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch, sent.value, settings))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def below(docs: DataFrame, weights: np.ndarray, settings: Settings, limit: float) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, sent.value, settings) < limit))

    return docs.mapInArrow(run, docs.schema)
