"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

Two documents are linked when the Jaccard similarity of their sets of 5-word
shingles reaches the threshold.  The steps:

1. Each document's shingle set gives a fingerprint of the whole set, by which
   copies collapse into one node, and banded MinHash keys.
2. Nodes sharing a band key are candidates.  In a bucket every node is first
   compared with one centre, the node with the smallest share of shingles that
   no other candidate has, so a bucket of m nodes costs m comparisons.
   The comparison reads the signatures batch by batch and stops once the
   posterior probability of reaching the threshold falls below
   ``miss_probability``; survivors are compared on their full sets.
3. Where many nodes of a bucket stay outside its largest component, further
   centres are taken from them, for as long as that joins a tenth of them.
4. In buckets that still hold several components, those outside the largest are
   compared with all others: tasks count the shared shingles of two blocks of
   nodes by matrix products and return one link for each two components that
   have any.  One stray node costs one comparison with each node of its bucket.

A bucket holding a third of all documents is never gathered in a task nor
expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.stored import stored
from tessera.llm.textblocks import mix, pieces, shingles, words

BANDS, ROWS, BATCH = 20, 5, 20
#: Nodes of a bucket that one task holds at a time, twice.
BLOCK = 1000
_CELLS = 1 << 23
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per piece of texts: all distinct shingles side by side, and each text's number of them."""
    for texts in pieces(column):
        runs, bounds = shingles(words(texts, fold_case=True), width)
        own = [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield np.concatenate(own), np.array([len(x) for x in own])


def _signatures(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text with shingles."""
    filled = counts > 0
    starts = (np.cumsum(counts) - counts)[filled]
    out = np.empty((filled.sum(), len(_FACTORS)), np.uint64)
    if len(starts):
        for k, factor in enumerate(_FACTORS):
            out[:, k] = np.minimum.reduceat(runs * factor, starts)
    return out


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for runs, counts in _sets(batch["text"], width):
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs))])
                ends = np.cumsum(counts)
                node = mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)
                signature = _signatures(runs, counts)
                keys = np.empty((len(signature), BANDS), np.uint64)
                for b in range(BANDS):
                    key = np.full(len(signature), b, np.uint64)
                    for r in range(ROWS):
                        key = mix(key + signature[:, b * ROWS + r])
                    keys[:, b] = key
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(counts)), batch["row_key"].slice(at, len(counts)),
                     pa.array(counts.astype(np.int64)), pa.array(node, mask=counts == 0),
                     _lists(keys.view(np.int64).ravel(), np.where(counts > 0, BANDS, 0))],
                    ["doc_id", "row_key", "n_shingles", "node", "keys"])
                at += len(counts)
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for runs, counts in _sets(batch["text"], width):
                signature = (_signatures(runs, counts) >> np.uint64(20)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].slice(at, len(counts)),
                     _lists(signature.ravel(), np.where(counts > 0, len(_FACTORS), 0)),
                     _lists(runs.view(np.int64), counts)], ["node", "signature", "shingles"])
                at += len(counts)
    return run


def least_matches(compared: int, threshold: float, miss_probability: float) -> int:
    """The fewest equal values among ``compared`` that leave a link possible.

    With a uniform prior, the posterior of the similarity after m matches is
    Beta(m + 1, compared - m + 1); its mass above the threshold equals the
    probability of at most m successes in compared + 1 trials.
    """
    mass = 0.0
    for m in range(compared + 1):
        mass += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if mass >= miss_probability:
            return m
    return compared


def _plausible(threshold: float, miss_probability: float) -> Column:
    """Sequential test over signature batches; Spark stops at the first batch that fails."""
    test = F.lit(True)
    for end in range(BATCH, len(_FACTORS) + 1, BATCH):
        equal = F.size(F.filter(F.arrays_zip(F.slice("signature", 1, end).alias("x"), F.slice("signature_b", 1, end).alias("y")),
                                lambda p: p["x"] == p["y"]))
        test = test & (equal >= least_matches(end, threshold, miss_probability))
    return test


def _links(pairs: DataFrame, sets: DataFrame, percent: int, miss_probability: float, purpose: str) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the threshold."""
    marks = sets.select("node", "signature")
    left = stored(pairs.join(marks.withColumnRenamed("node", "a"), "a")
                  .join(marks.toDF("b", "signature_b"), "b")
                  .where(_plausible(percent / 100, miss_probability)).select("a", "b").distinct(), f"{purpose}-plausible")
    full = sets.select("node", "shingles")
    shared = F.size(F.array_intersect("shingles", "shingles_b"))
    return stored(left.join(full.withColumnRenamed("node", "a"), "a").join(full.toDF("b", "shingles_b"), "b")
                  .where(100 * shared >= percent * (F.size("shingles") + F.size("shingles_b") - shared))
                  .select("a", "b").distinct(), f"{purpose}-links")


def _bridges(percent: int):
    """Links between different components among the nodes of a group, one for each two components."""
    def run(table: pa.Table) -> pa.Table:
        nodes, component = table["node"].to_numpy(), table["component"].to_numpy()
        held = table["shingles"].combine_chunks()
        counts = np.diff(held.offsets.to_numpy())
        row = np.repeat(np.arange(len(nodes)), counts)
        _, column, spread = np.unique(held.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = spread[column] > 1
        row, column = row[common], np.unique(column[common], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(nodes), len(nodes)), np.float32)
        width = max(1, _CELLS // len(nodes))
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, (at, at + width))
            part = np.zeros((len(nodes), min(width, int(column[-1]) + 1 - at)), np.float32)
            part[row[low:high], column[low:high] - at] = 1
            shared += part @ part.T
        shared = shared.astype(np.int64)
        linked = 100 * shared >= percent * (counts[:, None] + counts - shared)
        a, b = np.nonzero(linked & (component[:, None] < component))
        _, one = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
        return pa.table({"a": nodes[a[one]], "b": nodes[b[one]]})
    return run


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(node, component)`` after further links ``(a, b)`` between nodes."""
    name = lambda side: groups.toDF(side, f"c{side}")
    between = (links.join(name("a"), "a", "left").join(name("b"), "b", "left")
               .select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")))
    more = components(between).toDF("component", "joined")
    new = more.join(groups.select("node"), F.col("component") == F.col("node"), "left_anti")
    return stored(groups.join(more, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
                  .unionByName(new.select(F.col("component").alias("node"), F.col("joined").alias("component"))), "groups")


def _crowds(buckets: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of buckets with their components; and per bucket with several, its largest component and the sizes of that and of the rest."""
    placed = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("c"))
    crowds = (sizes.groupBy("key").agg(F.max(F.struct("c", "component")).alias("m"), F.sum("c").alias("total"))
              .select("key", F.col("m.component").alias("main"), F.col("m.c").alias("size"), (F.col("total") - F.col("m.c")).alias("rest")))
    return placed, stored(crowds.where("rest > 0"), "crowds")


def _meetings(placed: DataFrame, crowds: DataFrame) -> DataFrame:
    """Which two blocks ``(i, j)`` of a bucket each node is compared in.

    Blocks of the largest component come first and never meet each other, so a
    node of it is sent once for each block of the rest.
    """
    blocks = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    cut = placed.join(crowds.select("key", "main", blocks("size").alias("first"), blocks("rest").alias("others")), "key")
    turn, in_main = F.xxhash64("node"), F.col("component") == F.col("main")
    own = F.when(in_main, F.pmod(turn, "first")).otherwise(F.col("first") + F.pmod(turn, "others")).cast("int")
    other = F.explode(F.sequence(F.when(in_main, F.col("first")).otherwise(0), F.col("first") + F.col("others") - 1))
    return cut.select("key", "node", "component", own.alias("own"), other.alias("other")).select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component")


def grouped(docs: DataFrame, percent: int = 80, width: int = 5, miss_probability: float = 1e-6) -> DataFrame:
    """The answers of :func:`near_duplicates` with each row's ``row_key`` and ``group`` (null without words)."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    marked = stored(keyed.mapInArrow(
        _fingerprints(width), "doc_id bigint, row_key bigint, n_shingles bigint, node bigint, keys array<bigint>"), "fingerprints")
    nodes = marked.where("node is not null").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"))
    keys = stored(nodes.select("node", "row_key", "n", F.explode("keys").alias("key")), "band-keys")
    crowded = keys.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select("key")
    buckets = stored(keys.join(crowded, "key"), "buckets")

    involved = buckets.select("node", "row_key").distinct()
    sets = stored(keyed.join(involved, "row_key").select("node", "text").mapInArrow(
        _full_sets(width), "node bigint, signature array<int>, shingles array<bigint>"), "shingle-sets")
    alone = (sets.select("node", F.explode("shingles").alias("s")).groupBy("s")
             .agg(F.count("*").alias("c"), F.first("node").alias("node")).where("c = 1")
             .groupBy("node").agg(F.count("*").alias("alone")))
    buckets = stored(buckets.drop("row_key").join(alone, "node", "left").fillna(0, ["alone"]), "weighed-buckets")

    centres = buckets.groupBy("key").agg(F.min(F.struct((F.col("alone") / F.col("n")).alias("share"), "node"))["node"].alias("b"))
    stars = buckets.join(centres, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    first = stored(components(_links(stars, sets, percent, miss_probability, "star")), "first-components")

    # What two sets can share at most leaves out the shingles that only one document has.
    least = buckets.groupBy("key").agg(F.min("alone").alias("least"))
    live = stored(buckets.join(least, "key").where(100 * (F.col("n") - F.col("alone")) >= percent * (F.col("n") + F.col("least"))),
                  "live-buckets").drop("least")
    groups, before = first, None
    while True:
        placed, crowds = _crowds(live, groups)
        wide = crowds.where(F.col("rest") > BLOCK)
        apart = wide.agg(F.sum("rest")).first()[0] or 0
        if not apart or before and apart > 0.9 * before:
            break
        before = apart
        open_nodes = placed.join(wide.select("key", "main"), "key")
        centres = (open_nodes.where("component <> main").groupBy("key")
                   .agg(F.min(F.struct((F.col("alone") / F.col("n")).alias("share"), "node", "component")).alias("c"))
                   .select("key", F.col("c.node").alias("b"), F.col("c.component").alias("cb")))
        stars = open_nodes.join(centres, "key").where("component <> cb").select(F.col("node").alias("a"), "b").distinct()
        groups = _joined(groups, _links(stars, sets, percent, miss_probability, "further-star"))

    met = _meetings(placed, crowds)
    late = stored(met.join(sets.select("node", "shingles"), "node").groupBy("key", "i", "j")
                  .applyInArrow(_bridges(percent), "a bigint, b bigint").distinct(), "bridges")
    groups = _joined(groups, late).withColumnRenamed("component", "group")

    named = (marked.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least_id"))
             .join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")))
    smallest = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    answers = named.join(smallest, "group").select("node", "group", "component_id")
    return (marked.join(answers, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_key", "group"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, miss_probability: float = 1e-6) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``percent`` / 100; ``kept`` marks the document that carries it.  Texts are
    compared as words with A-Z lower-cased; a text of fewer than ``width``
    words is one shingle, and a null text or one without words is linked with
    nothing.  Repeated rows are copies of each other and all carry the same
    answer.  A null doc_id gets ``kept`` false unless it is linked with nothing
    but other null ids; then component_id is null and kept true.
    """
    return grouped(docs, percent, width, miss_probability).drop("row_key", "group")


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest doc_id.

    Texts without words are linked with nothing and stay.  Rows that repeat
    both id and text count as one.
    """
    marked = grouped(docs, percent)
    chosen = (marked.where("kept and group is not null").groupBy("group").agg(F.min("row_key").alias("row_key")).select("row_key")
              .unionByName(marked.where("group is null").select("row_key")).distinct())
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    return rows.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
