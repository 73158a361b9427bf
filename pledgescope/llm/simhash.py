"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgescope.llm.components import connected_components
from pledgescope.llm.groups import by_group, paired_blocks, whole_groups
from pledgescope.llm.words import split_words
from pledgescope.plans.common import publish

BITS = 64
SEED = 42
# Groups up to this size are compared for all groups of a batch at once.
SMALL_GROUP = 12


def _fingerprint(hashes: np.ndarray) -> int:
    """Majority of each bit over the hashes; a tie gives 0."""
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """64-bit SimHash of every text, from XXH64 (seed 42) of its word shingles.

    Words are lower-cased (A-Z) and joined by one space; repeated shingles count
    each time. A text with fewer words is one shingle, one without words has
    fingerprint 0.
    """
    words, starts = split_words(texts)
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        if a == b:
            continue
        joined = " ".join(words[a:b].to_pylist()).encode()
        last = max(b - shingle, a)
        froms = (begin[a:last + 1] - begin[a]).tolist()
        tos = (begin[min(a + shingle, b):b + 1] - begin[a] - 1).tolist()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, froms, tos)),
                                 repeat(SEED)), np.uint64, len(froms))
        out[i] = _fingerprint(hashes)
    return out


def segment_bounds(max_distance: int) -> list[int]:
    """Bit positions that cut a fingerprint into ``max_distance + 1`` segments."""
    n = max_distance + 1
    return [BITS * i // n for i in range(n + 1)]


def _bits(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)


def ring_keys(values: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Keys of which close fingerprints share at least one.

    Of ``max_distance + 1`` segments on a ring, some segment starts a chain whose
    first n members differ in at most ``n * max_distance / (max_distance + 1)`` bits,
    for every n: none in the first, at most one in the first two. So the first
    segment is equal, and so is one half of the second: each start gives two keys.
    """
    cuts = segment_bounds(max_distance)
    n, keys = max_distance + 1, []
    for start in range(n):
        first = _bits(values, cuts[start], cuts[start + 1])
        low, high = cuts[(start + 1) % n], cuts[(start + 1) % n + 1]
        for a, b in (((low, (low + high) // 2), ((low + high) // 2, high)) if n > 1 else ((low, low),)):
            keys.append((first << np.uint64(b - a)) | _bits(values, a, b) if b > a else first)
    return keys


def ring_close(one: np.ndarray, two: np.ndarray, start: np.ndarray, max_distance: int) -> np.ndarray:
    """Pairs within ``max_distance`` bits whose chain from segment ``start`` keeps its budgets.

    The chain grows one segment at a time and drops a pair as soon as its
    differences pass the proportional budget; only the rest is checked in full.
    """
    cuts, n = np.array(segment_bounds(max_distance)), max_distance + 1
    left = np.arange(len(one))
    apart = one ^ two
    so_far = np.zeros(len(one), np.int64)
    for members in range(1, n):
        at = (start[left] + members - 1) % n
        width = (cuts[at + 1] - cuts[at]).astype(np.uint64)
        segment = (apart[left] >> cuts[at].astype(np.uint64)) & ((np.uint64(1) << width) - np.uint64(1))
        so_far = so_far + np.bitwise_count(segment)
        fits = so_far <= members * max_distance // n
        left, so_far = left[fits], so_far[fits]
    return left[np.bitwise_count(apart[left]) <= max_distance]


def _forest(values: np.ndarray, start: int, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all connected fingerprints of one group, at most one for each."""
    waiting, frontier = np.arange(1, len(values)), [0]
    while len(waiting) or frontier:
        if not frontier:
            frontier, waiting = [int(waiting[0])], waiting[1:]
        here = frontier.pop()
        if not len(waiting):
            break
        near = ring_close(np.full(len(waiting), values[here]), values[waiting],
                          np.full(len(waiting), start), max_distance)
        if len(near):
            found = waiting[near]
            yield np.full(len(found), here), found
            frontier.extend(found.tolist())
            waiting = np.delete(waiting, near)


def _links(table: pa.Table, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the groups of a table, enough to connect what belongs together."""
    group = table["group_id"].to_numpy()
    value = table["fingerprint"].to_numpy().view(np.uint64)
    node = table["node"].to_numpy()
    start = table["key_number"].to_numpy().astype(np.int64) // 2
    own, other = table["block"].to_numpy(), table["other"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    sizes = np.diff(edges)
    lows, highs = [], []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, SMALL_GROUP):
        a = np.flatnonzero(small[:-step] & (group[:-step] == group[step:])
                           & ((own == other)[:-step] | (own[:-step] != own[step:])))
        if not len(a):
            break
        close = a[ring_close(value[a], value[a + step], start[a], max_distance)]
        lows.append(node[close])
        highs.append(node[close + step])
    for at in np.flatnonzero(sizes > SMALL_GROUP):
        rows = slice(edges[at], edges[at + 1])
        for a, b in _forest(value[rows], int(start[edges[at]]), max_distance):
            lows.append(node[rows][a])
            highs.append(node[rows][b])
    if not lows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(lows), np.concatenate(highs)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 3, block_rows: int = 1024) -> DataFrame:
    """Fingerprint and component of every document.

    Documents link when their fingerprints differ in at most ``max_distance`` bits.
    Returns one row per input row: ``key``, ``fingerprint`` (long, the 64 bits) and
    ``component`` (smallest key that links lead to, its own included). NULL texts
    count as empty; rows that share a key are one node. Rows with a NULL key take
    part under the smallest key of their fingerprint (NULL if it has none).

    Equal fingerprints are one class, so copies never meet. Classes meet only in
    groups that share a ring key, in blocks of ``block_rows``, and a group reports a
    spanning set of links rather than all of them.
    """
    spark = docs.sparkSession

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column("text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "fingerprint"])

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for number, keys in enumerate(ring_keys(values, max_distance)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("fingerprint"),
                     pa.array(np.full(len(keys), number, np.int32)), pa.array(keys.view(np.int64))],
                    ["node", "fingerprint", "key_number", "ring_key"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            a, b = _links(table, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    marked = publish(spark, docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
                     .mapInArrow(mark, "id long, fingerprint long"), "fingerprints", None)
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node IS NOT NULL")
    classes = publish(spark, classes, "fingerprint-classes", None)
    members = classes.mapInArrow(keyed, "node long, fingerprint long, key_number int, ring_key long")
    grouped = by_group(paired_blocks(members, ["key_number", "ring_key"], F.xxhash64("fingerprint"), block_rows)
                       .select("group_id", "node", "fingerprint", "key_number", "block", "other"))
    # Rows that share a key join the classes of all their texts.
    shared = (marked.where("id IS NOT NULL").join(classes, "fingerprint")
              .where("id != node").groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b"),
                                                     F.count("*").alias("n")).where("a != b").select("a", "b"))
    links = grouped.mapInArrow(link, "a long, b long").union(shared)
    found = connected_components(links)
    labelled = (classes.join(found, classes.node == found.node, "left")
                .select("fingerprint", F.coalesce("component", classes.node).alias("component")))
    return (marked.join(labelled, "fingerprint", "left")
            .select(F.col("id").alias(key), "fingerprint", "component"))
