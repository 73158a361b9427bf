"""Periodic runs and repeated passages against brute force."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from pledgescope.llm.periodic_runs import collapse_runs, periodic_runs, run_digests
from pledgescope.llm.queries import repeated_passages_job
from pledgescope.llm.repeated_passages import SuffixAutomaton, remove_repeated_passages

# All texts are made up for these tests. The extra columns clash with names used inside.
DOCS = "doc_id long, text string, runs int, places int, text_hash string"


def runs_by_hand(words, least, repeats):
    out, n = [], len(words)
    for q in range(1, n // repeats + 1):
        at = 0
        while at + q < n:
            start = at
            while at + q < n and words[at] == words[at + q]:
                at += 1
            length = at + q - start
            smaller = any(all(words[start + j] == words[start + j + p] for j in range(length - p)) for p in range(1, q))
            if length >= max(least, repeats * q) and not smaller:
                out.append((start, length, q))
            at = max(at, start + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_are_those_of_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(400):
        texts = []
        for _ in range(rng.integers(1, 5)):
            text = rng.integers(0, rng.integers(1, 4), rng.integers(0, 60))
            if len(text) > 8:
                start, period = rng.integers(0, len(text)), rng.integers(1, 12)
                text[start:] = np.resize(text[start:start + period], len(text) - start)
            texts.append(text)
        starts = np.cumsum([0, *map(len, texts)])
        least, repeats = int(rng.integers(3, 8)), int(rng.integers(3, 6))
        got = zip(*(x.tolist() for x in periodic_runs(np.concatenate(texts), starts, least, repeats)))
        assert list(got) == [(s + o, n, q) for t, o in zip(texts, starts) for s, n, q in runs_by_hand(t.tolist(), least, repeats)]


def test_too_few_repeats_are_refused():
    with pytest.raises(ValueError):
        periodic_runs(np.zeros(4, np.int64), np.array([0, 4]), min_repeats=2)


def test_collapsed_texts_and_their_digests(spark):
    texts = {1: "a b c c c c c c c d", 2: None, 3: "", 4: " \t ", 5: "x\x0by " * 50 + "Z", 6: "one two"}
    docs = spark.createDataFrame([(i, t, 0, 0, "") for i, t in texts.items()] + [(None, "q " * 9, 0, 0, ""), (6, "one two", 0, 0, "")], DOCS)
    found = collapse_runs(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == 8
    assert rows[1].collapsed == "a b c d" and [tuple(r) for r in rows[1].runs] == [(2, 7, 1)]
    assert rows[5].collapsed == "x y Z" and [tuple(r) for r in rows[5].runs] == [(0, 100, 2)]
    assert all(rows[i].collapsed == "" and rows[i].runs == [] for i in (2, 3, 4)) and rows[None].collapsed == "q"
    told = {r.doc_id: r for r in run_digests(found).collect()}
    assert (told[5].start, told[5].length, told[5].period, told[5].exponent_milli) == (0, 100, 2, 50000)
    assert told[1].runs_sha256 == hashlib.sha256(b"2,7,1\n").hexdigest()
    assert told[2].n_runs == 0 and told[2].length is None and told[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert collapse_runs(docs.limit(0)).count() == 0


def without_repeats(texts, window):
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        kept = np.ones(len(words), bool)
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                kept[i:i + window] = False
        out.append((len(words), int((~kept).sum()), " ".join(w for w, k in zip(words, kept) if k)))
    return out


@pytest.mark.parametrize("crowd", [1000, 4])
def test_repeated_passages_are_those_of_brute_force(spark, crowd):
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(list("abcdefgh")[:rng.integers(1, 9)], rng.integers(0, 60))) for _ in range(150)]
    shared = " ".join(f"w{i}" for i in range(16))
    texts += [f"{a} {b} {shared} {b} {a}" for a in "xyz" for b in range(4)] + [texts[3]] * 5 + [None, "", " \n ", "A a"]
    docs = spark.createDataFrame([(i, t, 0, 0, "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs, window=12, crowd=crowd).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats(texts, 12)


def test_repeated_passages_of_a_folder(spark, tmp_out):
    passage = " ".join(f"word{i}" for i in range(35))
    texts = [f"one {passage} two", f"three {passage}", " ".join(passage.split()[1:]), None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    rows = sorted(repeated_passages_job(spark, tmp_out).collect())
    want = [(37, 35, "one two"), (36, 35, "three"), (34, 0, texts[2]), (0, 0, "")]
    assert [tuple(r) for r in rows] == [(i, n, m, hashlib.sha256(t.encode()).hexdigest()) for i, (n, m, t) in enumerate(want)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_matching_statistics_name_the_longest_sequence_found_elsewhere():
    automaton = SuffixAutomaton()
    states = automaton.add("a b c a b d".split(), 1) + automaton.add("x a b c".split(), 1)
    assert automaton.matching(np.array(states)).tolist() == [1, 2, 3, 1, 2, 0, 0, 1, 2, 3]
