"""Text operators against brute force, exact round trips and held-out accuracy."""

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pledgescope.llm.bpe import WordBpe
from pledgescope.llm.language_model import CONTEXTS, pair_chances, score_texts, seat
from pledgescope.llm.quality import learn_quality, quality
from pledgescope.llm.simhash import fingerprints, near_duplicates
from pledgescope.llm.toxicity import learn_toxicity, maximal_segments, toxicity
from tests.llm.plain_sampler import average_chances

DOCS = "doc_id long, text string, n_members int, component long"


def made_up_text(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def simhash_by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    texts = [None, "", " \t\n", "One", "one TWO", "a b c", "a b c a b c d", "ä Ö x\x0by " * 50, "word " * 3000]
    got = fingerprints(pa.array(texts, pa.string()))
    assert [int(x) for x in got] == [simhash_by_hand(t) for t in texts]


def test_near_duplicates_find_every_close_pair(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = made_up_text(rng, words, 300)
    rows = [(i, made_up_text(rng, words, 40)) for i in range(60)]
    for i in range(60, 140):  # one large group of near copies
        changed = base.split()
        changed[rng.randrange(300)] = rng.choice(words)
        rows.append((i, " ".join(changed)))
    rows += [(i, base) for i in range(140, 200)] + [(200, None), (201, ""), (202, "x"), (None, "x"), (202, "y z")]
    docs = spark.createDataFrame([(a, b, 1, 9) for a, b in rows], DOCS)
    got = {(r.doc_id, r.fingerprint & (2 ** 64 - 1)): r.component for r in near_duplicates(docs, block_rows=32).collect()}
    prints = [(a, simhash_by_hand(b)) for a, b in rows]
    group = {i: i for i, _ in prints if i is not None}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, fa in prints:
        for b, fb in prints:
            if a is not None and b is not None and (fa ^ fb).bit_count() <= 3:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    assert len(got) == len(set(prints))
    for i, f in prints:
        assert got[i, f] == root(202 if i is None else i)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_maximal_segments_against_the_definition():
    rng = np.random.default_rng(3)

    def by_hand(scores, offset=0):  # the best segment, then the same on both sides of it
        best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores))
                    for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, a, b = best
        return by_hand(scores[:a], offset) + [(a + offset, b + offset, total)] + by_hand(scores[b:], offset + b)

    for _ in range(60):
        scores = rng.normal(-0.2, 1, rng.integers(0, 14))
        got = maximal_segments(scores)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in by_hand(list(scores))]
        assert np.allclose([s for *_, s in got], [s for *_, s in by_hand(list(scores))])


@pytest.fixture(scope="module")
def labelled(spark):
    # Made up for the test: "gronk" and "blarg" stand for abuse, shouting for bad quality.
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(500)]
    rows, labels = [], []
    for i in range(500):
        text, toxic, good = made_up_text(rng, words, rng.randint(20, 200)), int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            cut = text.split()
            for _ in range(4):
                cut.insert(rng.randrange(len(cut)), rng.choice(["gronk", "Blarg!"]))
            text = " ".join(cut)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), 1, 9))
        labels.append((i, good, toxic))
    rows += [(500, None, 1, 9), (501, "", 1, 9), (None, "x", 1, 9), (502, "long " * 50_000, 1, 9)]
    labels += [(500, None, None), (None, 1, 1), (1, 0, 1), (600, 1, 1)]
    return (spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_toxicity_and_quality_on_held_out_texts(spark, labelled):
    docs, labels = labelled
    train = labels.where("doc_id % 3 != 0 OR doc_id IS NULL")
    toxic, good = learn_toxicity(docs, train), learn_quality(docs, train)
    got = docs.select("doc_id", toxicity(F.col("text"), toxic).alias("t"), quality(F.col("text"), good).alias("q")).collect()
    held = [r for r in got if r.doc_id is not None and r.doc_id < 500 and r.doc_id % 3 == 0]
    assert np.mean([(r.t.score >= 0.5) == (r.doc_id % 4 == 0) for r in held]) > 0.95
    assert np.mean([(r.q >= 0.5) == (r.doc_id % 5 != 0) for r in held]) > 0.95
    assert all(0 <= r.t.score <= 1 and 0 <= r.q <= 1 for r in got) and len(got) == docs.count()
    assert all(not r.t.passages for r in got if r.doc_id in (500, 501))
    empty = learn_toxicity(docs, labels.limit(0)), learn_quality(docs, labels.limit(0))
    assert docs.select(toxicity(F.col("text"), empty[0]).alias("t"), quality(F.col("text"), empty[1])).count() == docs.count()


def test_language_model_scores(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bdfg" for b in "aeiou"]
    rows = []
    for i in range(300):  # every word ends in the vowel that opens the next one's row
        text, last = [], "a"
        for _ in range(rng.randint(1, 60)):
            text.append(rng.choice("bdfg") + "aeiou"[("aeiou".index(last) + 1) % 5])
            last = text[-1][-1]
        rows.append((i, " ".join(text)))
    rows += [(300, None), (301, "Never seen"), (None, "ba"), (0, "ba")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    got = score_texts(docs, train, common_share=0.05).collect()
    assert len(got) == len(rows)
    seen = [t for i, t in rows if i is not None and zlib.crc32(str(i).encode()) % 7 != 2]
    counts = {}
    for token in [w for t in seen for w in [*(t or "").lower().split(), "\n"]]:
        counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    texts = {(i, len((t or "").split()) + 1): t for i, t in rows}
    for r in got:
        tokens = [*(texts[r.doc_id, r.n_tokens] or "").lower().split(), "\n"]
        assert r.train_tokens == total and r.n_known == sum(t in counts for t in tokens)
        assert math.isclose(r.base_score, sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens),
                            rel_tol=1e-9)
    held = [r for r in got if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert score_texts(docs, F.lit(False)).count() == len(rows)
    assert score_texts(docs.limit(0), train).count() == 0


def test_chances_agree_with_a_plain_sampler(spark):
    rng = np.random.default_rng(0)
    counts = {}
    # Words before are multiples of 32, so that they share two endings.
    for pair in zip((rng.zipf(1.4, 4000) % 60 * 32).tolist(), (rng.zipf(1.4, 4000) % 40).tolist()):
        counts[pair] = counts.get(pair, 0) + 1
    before = {p for p, _ in counts}
    grid = [(p, w) for p in before for w in [*{w for _, w in counts}, 999]]
    plain = average_chances(counts, grid, CONTEXTS, burn_in=10, samples=40, seed=3)
    pairs = spark.createDataFrame([(p, w, counts.get((p, w), 0), 1) for p, w in grid], "prev long, word long, n long, uses long")
    got = {(r.prev, r.word): r.chance for r in pair_chances(pairs, 1, 3, seed=1).collect()}
    # Three plain sweeps are about 0.06 away from many.
    assert sum(abs(got[g] - plain[g]) for g in grid) / len(before) < 0.09
    assert abs(np.mean([math.log10(got[g] / plain[g]) for g in grid])) < 0.03


def test_predictive_probabilities_add_up_to_one(spark):
    rng = np.random.default_rng(0)
    counts = {}
    for prev, word, n in zip(rng.zipf(1.5, 900) % 200, rng.zipf(1.5, 900) % 200, rng.zipf(1.6, 900).clip(1, 5000)):
        counts[int(prev), int(word)] = int(n)
    known = {w for _, w in counts}
    # Every known word and one unknown word after every word, and after one that training never saw.
    grid = [(p, w, counts.get((p, w), 0), 1) for p in [*{p for p, _ in counts}, 777] for w in [*known, 999]]
    pairs = spark.createDataFrame(grid, "prev long, word long, n long, uses long")
    got = pair_chances(pairs, 1, 2, seed=1).collect()
    assert len(got) == len(grid) and all(r.chance > 0 for r in got)
    sums = {}
    for r in got:
        sums[r.prev] = sums.get(r.prev, 0) + r.chance
    assert len({p % CONTEXTS for p in sums}) > 30 and np.allclose(list(sums.values()), 1)
    n = rng.zipf(1.6, 900).clip(1, 5000)
    tables = seat(n, rng.random(900), 0.7, rng)
    assert (tables <= n).all() and (tables >= 1).all()


def test_the_whole_word_before_counts(spark):
    # Both openers end in the same letters; only the whole word tells what follows.
    rows = [(i, "stone river" if i % 2 else "phone letter") for i in range(200)]
    rows += [(1000, "stone river"), (1001, "stone letter"), (1002, "phone letter"), (1003, "phone river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert got[1000] > got[1001] + 1 and got[1002] > got[1003] + 1


def test_unknown_words_score_lowest(spark):
    known = ["aa", "bb", "cc", "dd", "ee"]
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, known, 12)) for i in range(50)]
    asked = [(1000 + i, f"aa {w} zz") for i, w in enumerate([*known, "qq"])]
    docs = spark.createDataFrame(rows + asked, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert all(score < 0 for score in got.values())
    assert got[1005] < min(got[1000 + i] for i in range(5))


def test_encoder_agrees_with_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours, library = WordBpe(path), Tokenizer.from_file(path)
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzABCXYZ'!?.,;0123456789 \n\t" + "éèñüßÄÖÀ÷×ΣσıİǅŁ́  \x00\x1c\x85漢字😀"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", "<|endoftext|>", "x<|startoftext|>y <|EndOfText|>", "aaaa aaa aaaaa", "they're we'll I'D",
              "x" * 5000, "naïve café " * 2000]
    encoded = ours.encode(pa.array(texts, pa.string()))
    want = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert encoded.to_pylist() == [w.ids for w in want]
    assert ours.decode(encoded).to_pylist() == [library.decode(w.ids, skip_special_tokens=False) for w in want]
    assert ours.encode(pa.array([], pa.string())).to_pylist() == []
