"""The jobs on whole tables, held against plain versions of what they return."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pledgescope.llm import queries as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return {r.vec_id: np.array(r.embedding, float) for r in rows}


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def test_urls(spark, folder):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    got = {r.page_id: r for r in Q.judge_urls_job(spark, folder).collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        rest = (page.url or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = lower(host)
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        row = got[page.page_id]
        assert (row.host, row.path, row.rule) == (host, path, best and best[0] + best[1])
        assert row.verdict == best[2] if best else row.verdict in ("allow", "block")


def test_vector_duplicates_and_neighbours(spark, folder, vectors):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r.vec_id: r for r in Q.vector_duplicates_job(spark, folder).collect()}
    assert [got[i].n_links for i in ids] == links.tolist()
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    found, hits = defaultdict(list), []
    for r in Q.nearest_vectors_job(spark, folder).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id]), rel=1e-12)
        found[r.query_id].append(r.vec_id)
    for i in ids[ids % 100 == 0]:
        apart = np.linalg.norm(x - vectors[i], axis=1)
        hits.append(len(set([j for j in ids[np.lexsort((ids, apart))] if j != i][:10]) & set(found[i])))
        assert len(set(found[i])) == 10
    assert np.mean(hits) >= 9


def test_text_fingerprints(spark, folder, texts):
    got = {r.doc_id: r for r in Q.text_duplicates_job(spark, folder).collect()}
    prints = {}
    for key, text in texts.items():
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[key].fingerprint == f"{prints[key]:016x}"
    for a, one in prints.items():
        near = [b for b, two in prints.items() if (one ^ two).bit_count() <= 3]
        assert len({got[b].component_id for b in near}) == 1 and got[a].component_id <= min(near)


def test_language_scores(spark, folder, texts):
    tokens = {k: [*WORD.findall(lower(t)), "\n"] for k, t in texts.items()}
    seen = Counter(w for k, ws in tokens.items() if fold(k, 7) != 2 for w in ws)
    n, v = sum(seen.values()), len(seen)
    rows = Q.language_scores_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 7) == 2, len(own), sum(w in seen for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in own), rel=1e-9)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) and all(r.score < 0 for r in rows)


def test_shards(spark, folder, texts):
    rows = Q.shard_documents_job(spark, folder).collect()
    slots = defaultdict(list)
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("job, label, folds, out, threshold, bad_found", [
    (Q.toxicity_job, "toxic", 5, 0, 0.5, 0.7), (Q.quality_job, "quality", 4, 2, 0.7, 0.9)])
def test_scores_learned_from_labels(spark, job, label, folds, out, threshold, bad_found):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = job(spark, folder).collect()
    right = defaultdict(list)
    for r in rows:
        assert r.held_out == (fold(r.doc_id, folds) == out) and 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
        if r.held_out and labels.get(r.doc_id) is not None:
            right[labels[r.doc_id]].append(r.predicted == labels[r.doc_id])
    bad = 1 if label == "toxic" else 0
    assert np.mean(right[bad]) >= bad_found and np.mean(right[1 - bad]) >= 0.98


def test_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(Q.vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in Q.encode_documents_job(spark, folder).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
        assert r.decoded_sha256 == digest(tokenizer.decode(ids, skip_special_tokens=False))
