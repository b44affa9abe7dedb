"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both tokenizers encode a blank followed by the text: a byte-level BPE (A) and a
sentencepiece model (B), which adds that blank itself.  Where a token of each
ends at the same byte, the text is cut; tokens between two cuts form a group
and are linked with each other.

The character offsets that both libraries report cut the tokens coarsely, into
units of text between blanks.  Inside a unit the decoded bytes of the tokens
give exact ends, also for tokens that hold part of a character.  A unit is
aligned once per task, however often texts repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import byte_characters
from tessera.llm.stored import stored
from tessera.llm.units import Memory, Runs, bounds, cut, slices

#: Link counts sent to all tasks at once, at most; the links of all rarer pairs are joined by shuffle.
SENT_PAIRS = 1 << 18
#: Bits of an id in a packed pair.
ID_BITS = 20

LINKS = "array<struct<a:int,b:int,n:int>>"
RESULT = f"struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,links:{LINKS}>"


@dataclass
class Facts:
    """What is known of some units: counts, the groups as text, packed link pairs with their number, and whether the tokens spell the unit."""

    numbers: np.ndarray
    groups: np.ndarray
    links: Runs
    spelt: np.ndarray

    def joined(self, other: Facts) -> Facts:
        return Facts(*(a.joined(b) if isinstance(a, Runs) else np.concatenate([a, b])
                       for a, b in ((getattr(self, f.name), getattr(other, f.name)) for f in fields(Facts))))


class Aligner:
    """Both tokenizers, held by a Python worker."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        byte_of = {c: b for b, c in byte_characters().items()}
        entry = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in entry]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{pieces} has pieces with a blank after other characters")
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        if max(len(self.a_bytes), len(self.b_bytes)) > 1 << ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << ID_BITS} tokens")
        self.lengths = {"a": np.array([len(t) for t in self.a_bytes]), "b": np.array([len(t) for t in self.b_bytes])}
        marked = lambda mark, tokens: np.array([f"{mark}{i}" for i in range(len(tokens))], object)
        self.first = {"a": marked(";", self.a_bytes), "b": marked("|", self.b_bytes)}
        self.later = marked(",", range(max(len(self.a_bytes), len(self.b_bytes))))
        self.memory = Memory(self._learn)

    def _encoded(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: ids of A, the characters at which they end (the blank in front counts), and the same of B."""
        for text, a in zip(texts, self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)):
            b = self.b.encode(text, return_type="offset_mapping")
            ends = lambda spans: np.fromiter(map(itemgetter(1), spans), np.int64, len(spans))
            yield np.array(a.ids, np.int64), ends(a.offsets), np.array(b["ids"], np.int64), ends(b["offsets"]) + 1

    def _learn(self, units: list[str]) -> Facts:
        """Align units, each standing after a blank."""
        # Units that end in white space can't stand before another one, so each gets a text of its own.
        last = [u for u in units if not u or u[-1].isspace()]
        inner = [u for u in units if u and not u[-1].isspace()]
        texts = ([inner] if inner else []) + [["a", u] for u in last]
        sides = {"a": ([], []), "b": ([], [])}
        seen = 0
        for own, (a, a_ends, b, b_ends) in zip(texts, self._encoded([" ".join(own) for own in texts])):
            unit_ends = np.cumsum([len(u) + 1 for u in own])
            for side, ids, ends in (("a", a, a_ends), ("b", b, b_ends)):
                sides[side][0].append(ids)
                sides[side][1].append(seen + np.minimum(np.searchsorted(unit_ends, ends), len(own) - 1))
            seen += len(own)
        spelt, tokens = np.ones(seen, bool), {}
        flat = [u for own in texts for u in own]
        for side, known in (("a", self.a_bytes), ("b", self.b_bytes)):
            ids, unit = (np.concatenate(x) for x in sides[side])
            parts = [known[i] for i in ids.tolist()]
            if b"".join(parts) != "".join(" " + u for u in flat).encode():
                at = np.searchsorted(unit, np.arange(seen + 1)).tolist()
                spelt &= [b"".join(parts[at[i]:at[i + 1]]) == (" " + u).encode() for i, u in enumerate(flat)]
            tokens[side] = ids, unit, self.lengths[side][ids]
        facts = self._aligned(tokens, spelt)
        # Back into the order asked for; the "a" before a last unit is left out.
        place = {u: i for i, u in enumerate(inner)} | {u: len(inner) + 2 * i + 1 for i, u in enumerate(last)}
        rows = np.array([place[u] for u in units])
        return Facts(facts.numbers[rows], facts.groups[rows], Runs(facts.links.counts[rows], *facts.links.pick(rows)), facts.spelt[rows])

    def _aligned(self, tokens: dict, spelt: np.ndarray) -> Facts:
        """Groups and links of all units; those whose tokens don't spell them have none."""
        n, ends, kept = len(spelt), {}, {}
        for side, (ids, unit, lengths) in tokens.items():
            ok = spelt[unit]
            # Bytes of earlier units are the same on both sides, so ends compare across units.
            kept[side], ends[side] = (ids[ok], unit[ok]), np.cumsum(lengths[ok])
        cuts = ends["a"][np.append(ends["b"], -1)[np.searchsorted(ends["b"], ends["a"])] == ends["a"]]
        (a, a_unit), (b, b_unit) = kept["a"], kept["b"]
        a_group, b_group = np.searchsorted(cuts, ends["a"]), np.searchsorted(cuts, ends["b"])
        group_unit = a_unit[np.searchsorted(a_group, np.arange(len(cuts)))] if len(cuts) else np.zeros(0, np.int64)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        numbers = np.stack([np.bincount(a_unit, minlength=n), np.bincount(b_unit, minlength=n), np.bincount(group_unit, minlength=n),
                            np.bincount(group_unit, n_a * n_b, n).astype(np.int64)], axis=1)
        return Facts(numbers, self._notation(a, b, a_group, b_group, a_unit, b_unit, n), self._links(a, b, a_group, b_group, group_unit, n), spelt)

    @staticmethod
    def _links(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, group_unit: np.ndarray, n: int) -> Runs:
        """Distinct id pairs of each unit's groups, packed, with the number of occurrences."""
        def distinct(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            packed, times = np.unique(group << ID_BITS | ids, return_counts=True)
            return packed >> ID_BITS, packed & (1 << ID_BITS) - 1, times

        (ag, a, a_times), (bg, b, b_times) = distinct(a, a_group), distinct(b, b_group)
        partners = Runs(np.bincount(bg, minlength=len(group_unit)), b, b_times)
        b, times = partners.pick(ag)
        counts = partners.counts[ag]
        return Runs(np.bincount(np.repeat(group_unit[ag], counts), minlength=n), np.repeat(a, counts) << ID_BITS | b, np.repeat(a_times, counts) * times)

    def _notation(self, a, b, a_group, b_group, a_unit, b_unit, n: int) -> np.ndarray:
        """``;a1,a2|b1;a3|b2`` for each unit."""
        first = lambda group: np.diff(group, prepend=-1) > 0
        words = np.concatenate([np.where(first(a_group), self.first["a"][a], self.later[a]), np.where(first(b_group), self.first["b"][b], self.later[b])])
        words = words[np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")].tolist()
        at = bounds(np.bincount(a_unit, minlength=n) + np.bincount(b_unit, minlength=n)).tolist()
        return np.array(["".join(words[s:e]) for s, e in zip(at, at[1:])], object)

    def align(self, texts: list[str]) -> pa.StructArray:
        units = [cut(t) if t else [] for t in texts]
        sizes = np.array([len(own) for own in units])
        rows = self.memory.numbers(list(chain.from_iterable(units)))
        text = np.repeat(np.arange(len(texts)), sizes)
        facts = self.memory.facts or self._learn(["a"])
        # A text with a unit that the tokens don't spell has no tokens at all.
        good = np.bincount(text, ~facts.spelt[rows], len(texts)) == 0
        rows, text = rows[good[text]], text[good[text]]
        numbers = np.zeros((len(texts), 4), np.int64)
        np.add.at(numbers, text, facts.numbers[rows])
        at = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        names = facts.groups[rows].tolist()
        groups = pa.array(["".join(names[s:e])[1:] for s, e in zip(at, at[1:])], pa.string())
        pair, times = facts.links.pick(rows)
        key = np.repeat(text, facts.links.counts[rows]) << 2 * ID_BITS | pair
        order = np.argsort(key)
        key, times = key[order], times[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        times, key = (np.add.reduceat(times, starts), key[starts]) if len(starts) else (times, key)
        mask = (1 << ID_BITS) - 1
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (key >> ID_BITS & mask, key & mask, times)], ["a", "b", "n"])
        ends = np.searchsorted(key >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([*(pa.array(c) for c in numbers.T), groups, pa.ListArray.from_arrays(pa.array(ends), links)],
                                          ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align(text: Column | str, byte_level: str, pieces: str) -> Column:
    """``struct<n_a, n_b, n_groups, n_links, groups, links>`` of a text column.

    ``byte_level`` is a tokenizer file of a byte-level BPE, ``pieces`` a
    sentencepiece model; every executor can read both.  ``groups`` writes the
    groups in order as ``a1,a2|b1;a3|b2``, ids of A before those of B.
    ``links`` has each linked pair of ids once, with its number of occurrences.
    Null and empty texts, and those that the tokens of A or B don't spell
    exactly, have no tokens: zeros, '' and no links.
    """
    @F.arrow_udf(RESULT)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = aligner(byte_level, pieces)
        for batch in batches:
            for texts in slices(batch):
                yield both.align(texts)

    return aligned(text)


def link_counts(links: DataFrame) -> DataFrame:
    """``a, b, documents, is_best`` from one row per document and linked pair.

    ``is_best`` marks the pairs of an ``a`` with its highest count, ties included.
    """
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    return counts.withColumn("is_best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def report(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Alignment of every document, and how usual its links are in the corpus.

    ``count_sum`` adds up, over all links, the number of documents that have the
    link's id pair; ``n_best`` counts links to the usual partner of their A id.
    """
    rows = docs.select("doc_id", align("text", byte_level, pieces).alias("t")).select("doc_id", "t.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    # Row numbers hold from here on, because they are written.
    kept = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "alignment")
    links = kept.select("row", F.inline("links"))
    counts = stored(link_counts(links), "link-counts")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    # Pairs in at least this share of all rows: never more than SENT_PAIRS, whatever the corpus.
    often = F.col("documents") * SENT_PAIRS >= total
    looked = links.join(F.broadcast(counts.where(often)), ["a", "b"], "left")
    rare = looked.where("documents is null").select("row", "a", "b", "n").join(counts.where(~often), ["a", "b"])
    sums = (looked.where("documents is not null").unionByName(rare).groupBy("row")
            .agg(F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return kept.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
