"""Documents that hold benchmark items, found by fingerprints of item-sized windows.

A passage matches an item when the weighted Jaccard similarity of their 5-word
shingles reaches the threshold.  A shingle of the item weighs less the more
items have it; one that the item lacks weighs as much as the item's own do on
average, so an edit counts about as much as the text it replaces.  So few words may
differ that one of the item's equal parts stays whole:

1. Each item gives the SimHash of its parts; window sizes follow a short ladder.
2. Each document gives the SimHash of every window of those sizes, all words at
   once from running sums of bits.
3. Fingerprints are cut into ``radius + 1`` blocks.  Two that differ in at most
   ``radius`` bits agree in one block, so looking up each block finds them all.
4. Each hit is lined up with its item and compared exactly.

Tasks prepare the items in blocks of bounded size.  One finished block at a time
is sent to all tasks, and its hits are stored before the next one is read.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.textblocks import Texts, mix, pieces, shingles, words

WIDTH = 5
SIZES = (3, 4, 5, 7, 10, 14, 20, 28)
RADIUS = 3
ITEMS_PER_BLOCK = 20_000
LETTERS_PER_BLOCK = 16_000_000


def window_prints(codes: np.ndarray, size: int, sums: np.ndarray | None = None) -> np.ndarray:
    """SimHash of every run of ``size`` words; ``sums`` are running sums of their bits, modulo 2^16."""
    if sums is None:
        sums = bit_sums(codes)
    votes = sums[size:] - sums[:-size]
    return np.packbits(votes * np.uint16(2) > size, axis=1).view(np.uint64).ravel()


def bit_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(codes) + 1, 64), np.uint16)
    np.cumsum(np.unpackbits(codes.view(np.uint8)).reshape(-1, 64), axis=0, dtype=np.uint16, out=sums[1:])
    return sums


def changes_in_reach(weights: np.ndarray, percent: int, width: int) -> int:
    """How many changed words a copy may have, at the most, of an item whose shingles weigh ``weights``.

    Each changed word spoils up to ``width`` shingles; those of least weight cost the least.
    """
    lost = np.concatenate([[0.0], np.cumsum(np.sort(weights))])
    added = np.arange(len(lost)) * weights.mean()
    near = 100 * (lost[-1] - lost) >= percent * (lost[-1] + added) - 1e-9 * lost[-1]
    return (int(near.sum()) - 1) // width + 1


class Items:
    """One block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str | None], percent: int, shared: list[tuple[np.ndarray, np.ndarray]] | None = None):
        """``shared`` tells for each text which of its shingles other items have too, and how many items have them."""
        self.ids, self.percent = ids, percent
        self.lengths: list[int] = []
        self.shingles: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        parts: dict[int, list[tuple[int, int, int]]] = {}
        for number, text in enumerate(texts):
            found = words(next(pieces(pa.array([text], pa.string()))), fold_case=True)
            n = len(found.hash)
            own, place, times = np.unique(shingles(found, WIDTH)[0], return_inverse=True, return_counts=True)
            weight = np.ones(len(own))
            if shared:
                runs, items = shared[number]
                weight[np.searchsorted(own, runs)] = 1 / items
            self.lengths.append(n)
            self.shingles.append((own, times, weight))
            if n < WIDTH:
                continue
            room = n // (changes_in_reach(weight[place], percent, WIDTH) + 1)
            size = max((s for s in SIZES if s <= room), default=min(SIZES))
            for start in {*range(0, n - size + 1, size), n - size}:
                parts.setdefault(size, []).append((int(window_prints(found.hash[start: start + size], size)[0]), number, start))
        self.parts = {size: tuple(np.array(x, t) for x, t in zip(zip(*rows), (np.uint64, np.int64, np.int64))) for size, rows in parts.items()}

    def near(self, size: int, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows within the radius of an item's part: window, item, start of the part in the item."""
        known, item, start = self.parts[size]
        bits = 64 // (RADIUS + 1)
        for block in range(RADIUS + 1):
            shift, mask = np.uint64(block * bits), np.uint64((1 << bits) - 1)
            key = (known >> shift) & mask
            order = np.argsort(key, kind="stable")
            ends = np.searchsorted(key[order], np.arange((1 << bits) + 1))
            own = ((prints >> shift) & mask).astype(np.int64)
            count = (ends[1:] - ends[:-1])[own]
            window = np.flatnonzero(count)
            if not len(window):
                continue
            count = count[window]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            part = order[np.repeat(ends[own[window]], count) + nth]
            window = np.repeat(window, count)
            close = np.bitwise_count(prints[window] ^ known[part]) <= RADIUS
            yield window[close], item[part[close]], start[part[close]]

    def similarity(self, item: int, passage: np.ndarray) -> float:
        own, times, weight = self.shingles[item]
        runs, count = np.unique(passage, return_counts=True)
        at = np.minimum(np.searchsorted(own, runs), len(own) - 1)
        known = own[at] == runs
        here = np.zeros(len(own), np.int64)
        here[at[known]] = count[known]
        added = count[~known].sum() * (weight @ times) / times.sum()
        return float(weight @ np.minimum(here, times) / (weight @ np.maximum(here, times) + added))

    def matches(self, texts: Texts) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and first word of the passage, by text and item."""
        found = words(texts, fold_case=True)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        if len(found.hash) < WIDTH or not self.parts:
            return best
        joined = np.zeros(len(found.hash), np.uint64)
        for k in range(WIDTH):
            joined[: len(joined) - k] += mix(found.hash[k:] + np.uint64(k + 1))
        runs, sums, tried = mix(joined), bit_sums(found.hash), set()
        for size in self.parts:
            if len(found.hash) < size:
                continue
            for window, item, start in self.near(size, window_prints(found.hash, size, sums)):
                text = np.searchsorted(found.bounds, window, "right") - 1
                for t, i, at in zip(text.tolist(), item.tolist(), (window - start).tolist()):
                    if (t, i, at) in tried:
                        continue
                    tried.add((t, i, at))
                    low, high = max(at, found.bounds[t]), min(at + self.lengths[i], found.bounds[t + 1]) - WIDTH + 1
                    value = self.similarity(i, runs[low:high]) if high > low else 0.0
                    if 100 * value >= self.percent - 1e-9 and value > best.get((t, i), (0.0, 0))[0]:
                        best[t, i] = (value, int(low - found.bounds[t]))
        return best


def item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``item, runs`` from ``item, text``: the hashes of each item's shingles."""
    for batch in batches:
        for texts in pieces(batch["text"]):
            runs, bounds = shingles(words(texts, fold_case=True), WIDTH)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(runs.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["item"].slice(texts.first, len(texts)), lists], ["item", "runs"])


def with_shared(benchmark: DataFrame) -> DataFrame:
    """``item, item_id, text, runs, items``: the different items, their shingles that others have too, and how many items have those."""
    items = stored(benchmark.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    runs = stored(items.select("item", "text").mapInArrow(item_runs, "item bigint, runs array<bigint>")
                  .select("item", F.explode(F.array_distinct("runs")).alias("run")), "item-shingles")
    common = runs.groupBy("run").agg(F.count("item").alias("items")).where("items > 1")
    held = runs.join(common, "run").groupBy("item").agg(F.collect_list(F.struct("run", "items")).alias("held"))
    none = F.array().cast("array<bigint>")
    return items.join(held, "item", "left").select(
        "item", "item_id", "text", F.coalesce("held.run", none).alias("runs"), F.coalesce("held.items", none).alias("items"))


def finish(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Makes the rows of one block into its :class:`Items`, as bytes."""
    def run(rows: pa.Table) -> pa.Table:
        shared = [(np.array(runs, np.int64).view(np.uint64), np.array(items, np.int64))
                  for runs, items in zip(rows["runs"].to_pylist(), rows["items"].to_pylist())]
        items = Items(rows["item_id"].to_pylist(), rows["text"].to_pylist(), percent, shared)
        return pa.table({"block": rows["block"][:1], "ready": pa.array([pickle.dumps(items)], pa.binary())})
    return run


def item_blocks(benchmark: DataFrame, percent: int) -> Iterator[bytes]:
    """The items of ``benchmark(item_id, text)``, ready to be looked up, in blocks of about ``ITEMS_PER_BLOCK`` or less if they are long."""
    items = stored(with_shared(benchmark), "weighed-items")
    count, letters = items.agg(F.count("item"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(-(-count // ITEMS_PER_BLOCK), -(-letters // LETTERS_PER_BLOCK))
    if not blocks:
        return
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)))
    ready = stored(numbered.groupBy("block").applyInArrow(finish(percent), "block bigint, ready binary"), "item-blocks")
    for block in range(blocks):
        for row in ready.where(F.col("block") == block).collect():
            yield bytes(row["ready"])


def leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` for each document and item that it holds.

    Case of A-Z is ignored.  Items of fewer than five words cannot be told
    from ordinary prose and match nothing, nor do null or empty texts.
    """
    spark = docs.sparkSession
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id bigint, similarity double, first_word bigint"
    found = [spark.createDataFrame([], schema)]
    for block in item_blocks(benchmark, percent):
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = pickle.loads(sent.value)
            for batch in batches:
                for texts in pieces(batch["text"]):
                    hits = items.matches(texts)
                    rows = [(texts.first + t, items.ids[i], *value) for (t, i), value in hits.items()]
                    text, item, value, at = zip(*rows) if rows else ((),) * 4
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(text, pa.int64())), pa.array(item, pa.int64()), pa.array(value, pa.float64()),
                         pa.array(at, pa.int64())], ["doc_id", "item_id", "similarity", "first_word"])

        found.append(stored(docs.select("doc_id", "text").mapInArrow(run, schema), "leaks"))
        sent.destroy()
    return reduce(DataFrame.unionByName, found).distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that hold no item, unchanged."""
    digest = F.sha2("text", 256)
    held = leaks(docs.select(digest.alias("doc_id"), "text"), benchmark, percent).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, digest == F.col("_held"), "left_anti")
