"""Corpus operators on small made-up rows, against brute force and round trips."""

import collections
import hashlib
import pickle
import random
import re

import numpy as np
import pytest

from tessera.llm import chat, classifiers, components, decontaminate, mixing, near_dedup, quality_rules, suffix_dedup, tokens, warc

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, turn string"


def words(n, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def docs(spark, texts):
    """Rows with a column that clashes with names used inside, an exact repeat, and null ids and sources."""
    rows = [(i, t, None, f"s{i % 3}" if i % 5 else None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made up: copies, near copies, shared passages, odd blanks, very long and empty texts."""
    base, shared = words(300, 1), " ".join(words(70, 2))
    near = [" ".join([*base[:k * 40], "changed", *base[k * 40 + 1:]]) for k in range(5)]
    return [" ".join(base), *near, " ".join(base).upper(), None, "", " \t\n", "one two", "One  two", "a\x0bb c d e",
            "x " * 400, f"{' '.join(words(50, 3))} {shared}", f"{shared} {' '.join(words(60, 4))}", "é世" * 300,
            " ".join(words(20_000, 5)), "line one is here\nline one is here\n\n\nline two", *(" ".join(words(40, 10 + i)) for i in range(6))]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(spark, texts):
    def count(text):
        w, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        seen, covered = collections.Counter(windows), set()
        for i, x in enumerate(windows):
            if seen[x] > 1:
                covered |= set(range(i, i + 8))
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
                len(w) < 20 or 100 * len(covered) > 30 * len(w))

    got = {r["doc_id"]: tuple(r)[1:7] for r in quality_rules.judge(docs(spark, texts)).collect()}
    assert {i: got[i] for i in range(len(texts))} == {i: count(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(spark, texts, percent):
    def runs(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in split(text)]
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs(spark, texts), percent).collect()}
    assert {i: got[i] for i in range(len(texts))} == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    left = near_dedup.one_of_each(docs(spark, texts), percent)
    assert left.columns == docs(spark, texts).columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == sorted({i for i in range(len(texts)) if group[i] == i})


def test_crowded_bucket_of_variants(spark):
    base = words(120, 7)
    rng = random.Random(3)
    made = []
    for k in range(60):
        text = list(base)
        for at in rng.sample(range(120), k % 5):
            text[at] = f"new{k}-{at}"
        made.append(" ".join(text))
    test_near_duplicates_match_all_pairs(spark, made, 85)


def test_further_centres_and_small_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 5)
    test_crowded_bucket_of_variants(spark)


def test_a_stray_node_costs_one_comparison_with_each_of_its_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    for size in (100, 1000):
        buckets = spark.range(size + 1).selectExpr("1L as key", "id as node")
        groups = spark.range(size).selectExpr("id as node", "0L as component")
        met = near_dedup._meetings(*near_dedup._crowds(buckets, groups))
        assert met.count() <= size + size / 10 + 2
        assert met.where(f"node < {size}").count() == size


def test_repeated_strings_match_brute_force(spark, texts):
    frame = docs(spark, texts)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in frame.collect()]
    seen = collections.Counter(raw[i:i + 200] for _, raw in rows for i in range(len(raw) - 199))
    want = []
    for doc_id, raw in rows:
        gone = np.zeros(len(raw) + 2, int)
        for i in range(len(raw) - 199):
            if seen[raw[i:i + 200]] > 1:
                gone[i + 1:i + 201] = 1
        left = bytes(b for b, g in zip(raw, gone[1:-1]) if not g)
        want.append((doc_id, len(raw), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.sha256(left).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.repeat_report(frame).collect()), key=str) == sorted(want, key=str)
    left = suffix_dedup.without_repeats(frame)
    assert left.columns == frame.columns
    assert all(r["text"] is None or split(r["text"]) or r["doc_id"] in (8, 9) for r in left.collect())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_leaks(spark):
    items = [" ".join(words(n, 100 + n)) for n in (14, 30, 59)] + ["too short", None, ""]
    changed = items[2].split()
    changed[30] = "other"
    held = [f"{' '.join(words(90, 7))} {items[0]} tail", items[1].upper(), " ".join(["head", *changed, "tail"]), " ".join(items[1].split()[:12]),
            "too short", None, "", " ".join(words(3000, 8))]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    frame = docs(spark, held)
    got = {(r["doc_id"], r["item_id"]): r["first_word"] for r in decontaminate.leaks(frame, bench).collect()}
    assert got == {(0, 0): 90, (1, 1): 0, (2, 2): 1}
    clean = decontaminate.without_leaks(frame, bench)
    assert clean.columns == frame.columns and {r["doc_id"] for r in clean.collect()} == {None, 3, 4, 5, 6, 7}


def test_edited_copies_of_items_that_share_wording(spark):
    twice, shared = words(59, 1), words(60, 2)
    # Half of these items is wording that ten of them have.
    alike = [" ".join(shared + words(40, 20 + i)) for i in range(10)]
    bench = spark.createDataFrame([(1, " ".join(twice)), (2, " ".join(twice)), *enumerate(alike, 10)], "item_id bigint, text string")
    edited = alike[0].split()
    edited[10] = edited[30] = edited[50] = "other"
    held = [" ".join([*twice[:30], "other", *twice[31:]]), " ".join(edited)]
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontaminate.leaks(docs(spark, held), bench).collect()}
    own, lost = 56 * 0.1 + 40, 15 * 0.1
    assert got == {(0, 1): pytest.approx(50 / 60), (0, 2): pytest.approx(50 / 60), (1, 10): pytest.approx((own - lost) / (own + 15 * own / 96))}


def test_leaks_do_not_depend_on_the_blocks(spark, monkeypatch):
    shared = words(60, 2)
    items = [" ".join(shared + words(40, 20 + i)) for i in range(12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    edited = [" ".join([*x.split()[:80], "other", *x.split()[81:]]) for x in items]
    frame = docs(spark, [*edited, "nothing of the kind " * 9])
    whole = sorted(map(tuple, decontaminate.leaks(frame, bench).collect()))
    assert [x[:2] for x in whole] == [(i, i) for i in range(12)]
    monkeypatch.setattr(decontaminate, "ITEMS_PER_BLOCK", 4)
    assert sorted(map(tuple, decontaminate.leaks(frame, bench).collect())) == whole
    assert {r["doc_id"] for r in decontaminate.without_leaks(frame, bench).collect()} == {12, None}


def test_blocks_of_items_are_sent_finished_and_bounded(spark, monkeypatch):
    bench = spark.createDataFrame([(i, " ".join(words(30, i))) for i in range(40)], "item_id bigint, text string")
    monkeypatch.setattr(decontaminate, "LETTERS_PER_BLOCK", 2000)
    blocks = [pickle.loads(x) for x in decontaminate.item_blocks(bench, 80)]
    assert sorted(i for x in blocks for i in x.ids) == list(range(40)) and max(len(x.ids) for x in blocks) < 40


def test_fingerprints_within_the_radius_are_all_found():
    items = decontaminate.Items([1], [" ".join(words(28, 1))], 80)
    (size, (known, _, _)), = items.parts.items()
    rng = random.Random(1)
    for _ in range(200):
        flips = rng.sample(range(64), rng.randrange(decontaminate.RADIUS + 1))
        changed = known[:1] ^ np.uint64(sum(1 << b for b in flips))
        assert any(len(window) for window, _, _ in items.near(size, changed))


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(words(5 + i % 40, i)), None, "abcd"[min(3, i % 9)] if i % 11 else None, None, "x") for i in range(1500)]
    frame = spark.createDataFrame([*rows, (5000, None, None, "a", None, None), (5001, "", None, "z", None, None)], DOCS)
    got = mixing.mix_report(frame).collect()
    size, target, taken = collections.Counter(), {}, collections.Counter()
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    names = [*sorted(s for s in size if s is not None), None]
    weight, full = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, set()
    while True:
        level = (1.5 * sum(size.values()) - sum(2 * size[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        more = {s for s in names if s not in full and level * weight[s] > 2 * size[s]}
        if not more:
            break
        full |= more
    for s in names:
        assert target[s] == pytest.approx(2 * size[s] if s in full else level * weight[s])
        assert abs(taken[s] - target[s]) <= 100
    mixed = mixing.mix(frame)
    assert mixed.columns == frame.columns and sum(len(split(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert sorted(map(tuple, mixing.mix_report(frame).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_mix_meets_the_target_of_a_large_null_source(spark):
    rows = [(i, " ".join(words(20, i)), None, None if i % 4 else "a", None, "x") for i in range(2000)]
    target, taken = {}, collections.Counter()
    for r in mixing.mix_report(spark.createDataFrame(rows, DOCS)).collect():
        target[r["source"]] = r["target"]
        taken[r["source"]] += r["taken"]
    assert {s: abs(taken[s] - target[s]) <= 40 for s in target} == {None: True, "a": True}


@pytest.mark.parametrize("score, label, least", [(classifiers.quality, "quality", 0.9), (classifiers.toxicity, "toxic", 0.9)])
def test_classifiers_tell_held_out_texts_apart(spark, score, label, least):
    rng = random.Random(4)
    marks = [rng.randrange(2) for _ in range(900)]
    made = [" ".join([*words(30, i), *(["vile", "rotten"] if m else []), *words(10, -i)]) for i, m in enumerate(marks)]
    labels = spark.createDataFrame([*enumerate(marks), (3, None), (None, 1)], f"doc_id bigint, {label} int")
    got = [r for r in score(docs(spark, [*made, None, ""]), labels).collect()]
    assert len(got) == 904 and all(0 <= r["score"] <= 1 for r in got)
    known = [r for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 900]
    assert np.mean([r["predicted"] == marks[r["doc_id"]] for r in known]) >= least


def test_archive_round_trip(spark, scratch):
    # Made-up pages; one holds text that looks like a record of its own.
    html = ["<p>same</p>", "<p>same</p>", None, "", "é" * 5000, "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1", "x" * 70_000]
    rows = [(9 - i, "http://a.example/\r\nb" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archive(pages, f"{scratch}/warc", segment_bytes=1000)
    archive = warc.read_archive(spark, f"{scratch}/warc")
    first = {}
    for page, _, h in sorted(rows):
        first.setdefault((h or "").encode(), page)
    want = [(p, len((h or "").encode()), warc.payload_digest((h or "").encode()), *(("response", None) if first[(h or "").encode()] == p else ("revisit", first[(h or "").encode()])), True)
            for p, _, h in rows]
    assert sorted(map(tuple, warc.archive_report(archive).collect())) == sorted(want)


def test_broken_framing_is_told():
    assert warc.unframe(warc.frame(b"abc" * 9000, 1000)) == (b"abc" * 9000, True)
    assert warc.unframe(b"5\r\nabc") == (b"abc", False)
    assert warc.unframe(b"zz") == (b"", False)


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    odd = [r"\### Assistant: </turn> ok", "#### \\", "</turn>\n### user: hi", "", "é\n"]
    events = []
    for turn, text in enumerate(odd):
        role = "assistant" if turn % 2 else "user"
        events += [(1, turn, 0, 1, "delta", role, "dropped"), (1, turn, 0, 2, "regenerate", role, None), (1, turn, 0, 3, "delta", role, text[:2]),
                   (1, turn, 0, 4, "delta", role, text[2:]), (1, turn, 0, 4, "delta", role, text[2:]), (1, turn, 0, 5, "ping", role, "no")]
    events.append((None, None, 0, 1, "edit", None, "alone"))
    rendered = chat.render(chat.fold(spark.createDataFrame(events, "conv_id bigint, turn int, message int, seq int, kind string, role string, text string")))
    whole = "".join(r["formatted"] for r in rendered.where("conv_id = 1").orderBy("turn").collect())
    assert chat.parse(whole) == [("assistant" if t % 2 else "user", x) for t, x in enumerate(odd)]
    got = {r["conv_id"]: r for r in chat.read_back(rendered).collect()}
    assert got[1]["n_turns"] == 5 and got[1]["formatted_chars"] == len(whole)
    assert got[1]["loss_sha256"] == hashlib.sha256((odd[1] + odd[3]).encode()).hexdigest()
    assert got[None]["turns_sha256"] == hashlib.sha256(b"\nalone\n").hexdigest()


def test_documents_run_on_across_files_and_blocks(spark, scratch):
    rng = np.random.default_rng(5)
    stream = rng.integers(1, 900, 5000).astype("<u2")
    stream[rng.choice(5000, 40, replace=False)] = 7
    stream[[10, 11]] = 7
    for i, part in enumerate(np.split(stream, [900, 901, 3000])):
        part.tofile(f"{scratch}/{i:03}.bin")
    ends = np.flatnonzero(stream == 7)
    starts = np.concatenate([[0], ends + 1])
    want = [(int(a), int(b - a), True) for a, b in zip(starts, ends)]
    if starts[-1] < 5000:
        want.append((int(starts[-1]), int(5000 - starts[-1]), False))
    assert sorted(map(tuple, tokens.document_lengths(spark, scratch, 7, block_tokens=256).collect())) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    for result in (quality_rules.judge(none), near_dedup.near_duplicates(none), near_dedup.one_of_each(none), suffix_dedup.repeat_report(none),
                   suffix_dedup.without_repeats(none), decontaminate.leaks(none, bench), decontaminate.without_leaks(none, bench),
                   mixing.mix_report(none), mixing.mix(none), classifiers.quality(none, labels), classifiers.toxicity(none, labels)):
        assert result.count() == 0
