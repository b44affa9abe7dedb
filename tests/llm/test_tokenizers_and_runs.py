"""Tokenizer codecs, token alignment and repeated phrases on small made-up texts, against the libraries and brute force."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import alignment, byte_bpe, periodic_runs, units

# Made up: odd blanks, characters of several bytes, control strings of tokenizers, long and empty texts.
ODD = [None, "", " ", "  ", "a ", "a  b\n c", " \n", "\n\n x", "é世😀世界 日本語テキスト", "a▁b", "<|endoftext|> <s> x", "\x00\x1c \x1c  b",
       "　  b\xa0 c", "x" * 5000, "  lead", "don't  stop!!  \t end\t ", "👩‍👩‍👧 ​  zero", "word " * 3000, "don't  stop!!  \t end\t "]
FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, BYTE_LEVEL, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))


def odd_docs(spark, texts=ODD):
    """With columns named like results, and a repeated row without an id."""
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a b", 1, "x"), (None, "a b", 1, "x")], "doc_id bigint, text string, n_a int, runs string")


def test_ids_equal_those_of_the_library(spark):
    import tiktoken
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(RANKS))}, special_tokens={})
    coded = odd_docs(spark).select("doc_id", "text", byte_bpe.encode("text", RANKS).alias("ids"))
    rows = coded.select("*", byte_bpe.decode("ids", RANKS).alias("back")).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        assert r["ids"] == coder.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]) == (r["text"] or "").encode()
    assert coded.where("false").select(byte_bpe.decode("ids", RANKS)).collect() == []


def test_forgotten_units_change_nothing(monkeypatch):
    texts = [f"w{i} and w{i % 7} again" for i in range(300)]
    coder = byte_bpe.Codec(RANKS, byte_bpe.SPLIT)
    want = coder.encode(texts)
    monkeypatch.setattr(units, "REMEMBERED", 5)
    parts = [coder.encode([t]) for t in texts]
    assert np.array_equal(np.concatenate([p[0] for p in parts]), want[0])
    assert [p[1][0] for p in parts] == want[1].tolist()


def aligned_by_hand(texts):
    """Groups from whole texts, token by token, and link counts over all of them."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_coder, b_coder = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a_coder.encode_special_tokens = True
    byte_of = {c: b for b, c in byte_bpe.byte_characters().items()}
    rows, documents = [], Counter()
    for text in texts:
        a, b = a_coder.encode(f" {text or ''}", add_special_tokens=False), b_coder.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(b_coder.id_to_piece(i)[3:5], 16)]) if b_coder.is_byte(i) else b_coder.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, links = [], Counter()
        if text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
            at = [0, 0]
            for cut in sorted(set(ends[0]) & set(ends[1])):
                to = [side.index(cut) + 1 for side in ends]
                group = a.ids[at[0]:to[0]], b[at[1]:to[1]]
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                links.update((x, y) for x in group[0] for y in group[1])
                at = to
        rows.append((";".join(groups), links, (len(a.ids), len(b)) if groups else (0, 0)))
        documents.update(links.keys())
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    return [(g, links, n, sum(k for p, k in links.items() if documents[p] == best[p[0]]), sum(k * documents[p] for p, k in links.items()))
            for g, links, n in rows]


@pytest.mark.parametrize("sent", [1 << 18, 3])
def test_alignment_equals_token_by_token(spark, monkeypatch, sent):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    docs = odd_docs(spark)
    want = aligned_by_hand([*ODD, "a b", "a b"])
    got = {r["doc_id"]: r for r in docs.select("doc_id", alignment.align("text", BYTE_LEVEL, PIECES).alias("t")).select("doc_id", "t.*").collect()}
    report = {r["doc_id"]: r for r in alignment.report(docs, BYTE_LEVEL, PIECES).collect()}
    for i, (groups, links, (n_a, n_b), n_best, count_sum) in enumerate(want[:len(ODD)]):
        row = got[i]
        assert (row["groups"], row["n_a"], row["n_b"], row["n_links"]) == (groups, n_a, n_b, sum(links.values()))
        assert {(x["a"], x["b"]): x["n"] for x in row["links"]} == links
        assert (report[i]["n_best"], report[i]["count_sum"]) == (n_best, count_sum)
    assert alignment.report(docs.where("false"), BYTE_LEVEL, PIECES).collect() == []


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            to = at
            while to < len(words) - period and words[to] == words[to + period]:
                to += 1
            if to > at and to + period - at >= max(6, 4 * period):
                found.setdefault((at, to + period), period)
            at = max(to, at + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repeating_texts(n, seed):
    rng = random.Random(seed)
    for _ in range(n):
        out, length = [], rng.randrange(250)
        while len(out) < length:
            phrase = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(rng.randrange(1, 40))]
            out += (phrase * rng.randrange(1, 9))[:-rng.randrange(1, len(phrase) + 1)]
        yield out


def test_runs_equal_brute_force(spark):
    texts = list(repeating_texts(300, 4))
    docs = odd_docs(spark, [" ".join(t) for t in texts] + ODD)
    got = {r["doc_id"]: r["c"] for r in docs.select("doc_id", periodic_runs.collapse("text").alias("c")).collect()}
    for i, words in enumerate(texts):
        want = runs_by_hand(words)
        assert [tuple(r) for r in got[i]["runs"]] == want
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    long = got[len(texts) + ODD.index("word " * 3000)]
    assert [tuple(r) for r in long["runs"]] == [(0, 3000, 1)] and long["collapsed"] == "word"
    assert got[len(texts)]["collapsed"] == "" and got[len(texts)]["runs"] == []


def test_long_periodic_texts_stay_cheap():
    for words, want in ((np.zeros(300_000), [(0, 300_000, 1)]), (np.arange(300_000) % 70_001, [(0, 300_000, 70_001)]), (np.arange(300_000), [])):
        assert periodic_runs.find_runs(words.astype(np.uint64), np.array([0, len(words)])) == want


def test_report_of_runs(spark):
    text = "x " + "a b " * 4 + "c " * 8
    row, = periodic_runs.report(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 9, 8, 1, 8000)
    none, = periodic_runs.report(spark.createDataFrame([(1, None)], "doc_id bigint, text string")).collect()
    assert (none["n_runs"], none["start"], none["exponent_milli"]) == (0, None, None) and none["runs_sha256"] == none["collapsed_sha256"]
