"""Byte-level BPE: texts to token ids and back, for vocabularies given as ranked byte strings.

The vocabulary becomes a sentencepiece BPE model: every token is a piece (one
character per byte) whose score is its negative rank, and nothing is
normalised.  The model merges the best scored neighbours first, leftmost on
ties, which is how ranked byte-level vocabularies are defined.  Each match of
the split pattern (a pre-token) is encoded by itself.  Decoding looks up the
bytes of each id.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.units import Memory, Runs, bounds, cut, slices

#: Contractions, then letters, digits and marks with a blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rows decoded at once.
DECODED_ROWS = 500


def byte_characters() -> dict[int, str]:
    """A character for every byte: visible Latin-1 stands for itself, the rest follows from U+0100 on."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


def read_ranks(vocabulary: str) -> list[bytes]:
    """Tokens by id from a file of lines ``<token in base64> <rank>``."""
    with open(vocabulary, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {vocabulary} are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def as_piece_model(tokens: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model; ids stay, the unknown piece comes last."""
    from sentencepiece import sentencepiece_model_pb2 as proto
    letters, model = byte_characters(), proto.ModelProto()
    kinds = proto.ModelProto.SentencePiece
    for rank, token in enumerate(tokens):
        piece = model.pieces.add()
        piece.piece, piece.score, piece.type = token.decode("latin-1").translate(letters), -float(rank), kinds.NORMAL
    unknown = model.pieces.add()
    unknown.piece, unknown.score, unknown.type = "<unk>", 0.0, kinds.UNKNOWN
    model.trainer_spec.model_type, model.trainer_spec.unk_id = proto.TrainerSpec.BPE, len(tokens)
    rules = model.normalizer_spec
    rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


class Codec:
    """Encoder and decoder of one vocabulary, held by a Python worker."""

    def __init__(self, vocabulary: str, split: str):
        import regex
        from sentencepiece import SentencePieceProcessor
        tokens = read_ranks(vocabulary)
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens])
        self.model = SentencePieceProcessor(model_proto=as_piece_model(tokens))
        self.split = regex.compile(split).findall
        self.letters = byte_characters()
        self.memory = Memory(self._learn)

    def _pretoken_ids(self, pretokens: list[str]) -> Runs:
        # Byte 0xFF never stands in UTF-8 and a character outside the model is an unknown piece,
        # so one call maps and one encodes all, each by itself.
        mapped = b"\xff".join(t.encode() for t in pretokens).decode("latin-1").translate(self.letters | {0xFF: "\n"})
        ids = np.array(self.model.encode(mapped, num_threads=1), np.int32)
        ends = np.append(np.flatnonzero(ids == len(self.tokens)), len(ids))
        return Runs(np.diff(ends, prepend=-1) - 1, ids[ids != len(self.tokens)])

    def _learn(self, units: list[str | tuple[str]]) -> Runs:
        """Ids of units after a blank (strings) and at the start of a text (tuples)."""
        pretokens = [self.split(u[0] if isinstance(u, tuple) else " " + u) for u in units]
        number = {p: i for i, p in enumerate({p for own in pretokens for p in own})}
        if not number:
            return Runs(np.zeros(len(units)), np.zeros(0, np.int32))
        found, parts = self._pretoken_ids(list(number)), np.array([len(own) for own in pretokens])
        rows = np.fromiter(map(number.__getitem__, chain.from_iterable(pretokens)), np.int64, parts.sum())
        return Runs(np.diff(bounds(found.counts[rows])[bounds(parts)]), *found.pick(rows))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and how many each text has."""
        units = [cut(text) for text in texts]
        for own in units:
            own[0] = (own[0],)
        rows = self.memory.numbers(list(chain.from_iterable(units)))
        ids, = self.memory.facts.pick(rows)
        return ids, np.diff(bounds(self.memory.facts.counts[rows])[bounds([len(own) for own in units])])

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The bytes of each run ``ids[starts[i]:starts[i + 1]]``."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.tokens):
            raise ValueError(f"ids outside the vocabulary of {len(self.tokens)} tokens")
        data = b"".join(map(self.tokens.__getitem__, ids.tolist()))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(bounds(self.lengths[ids])[starts]), pa.py_buffer(data)])


@lru_cache(maxsize=2)
def codec(vocabulary: str, split: str = SPLIT) -> Codec:
    return Codec(vocabulary, split)


def encode(text: Column | str, vocabulary: str, split: str = SPLIT) -> Column:
    """Token ids (``array<int>``) of a text column; null and empty texts have none.

    ``vocabulary`` is a file that every executor can read.  Strings of special
    tokens are ordinary text.
    """
    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec(vocabulary, split)
        for batch in batches:
            for texts in slices(batch):
                ids, counts = coder.encode(texts)
                yield pa.ListArray.from_arrays(pa.array(bounds(counts), pa.int32()), pa.array(ids))

    return ids_of(text)


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The bytes (``binary``) that token ids stand for; null ids give none.

    Ids cut from a text may end inside a character, so the result is not a string.
    """
    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec(vocabulary)
        for batch in batches:
            for rows in (batch.slice(k, DECODED_ROWS) for k in range(0, len(batch), DECODED_ROWS)):
                counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
                yield coder.decode(rows.flatten().to_numpy(zero_copy_only=False), bounds(counts)).cast(pa.binary())

    return bytes_of(ids)
