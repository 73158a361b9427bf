"""Near-duplicate vectors by random-hyperplane signs and exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgescope.llm.components import connected_components
from pledgescope.llm.groups import by_group, paired_blocks, smallest_reachable, whole_groups
from pledgescope.llm.vectors import matrix, usable_vectors
from pledgescope.plans.common import publish

SKETCH = [f"sketch{i}" for i in range(4)]  # columns of 64 hyperplane signs each


def tables_for(rows: int, threshold: float, recall: float, cell_rows: int) -> tuple[int, int]:
    """Sign bits per table and number of tables.

    Bits grow with the logarithm of ``rows``, so that unrelated vectors share a cell
    with about ``cell_rows`` others at any size. Tables are as many as a pair
    exactly at ``threshold`` needs to meet in one of them with probability ``recall``.
    """
    bits = max(1, round(math.log2(max(rows, 1) / cell_rows)))
    meet = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** bits
    return bits, 1 if meet >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def sketch_limit(threshold: float) -> int:
    """Signs of a sketch that may differ between vectors at ``threshold``: five standard
    deviations above the mean, which fewer than one such pair in 100,000 exceeds."""
    bits, apart = 64 * len(SKETCH), math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    return math.ceil(bits * apart + 5 * math.sqrt(bits * apart * (1 - apart)))


def _has_partner(group: pa.Table, limit: int, chunk: int = 512) -> np.ndarray:
    """Members of one group whose sketch differs from another member's in at most ``limit`` signs."""
    sketch = [group[c].to_numpy() for c in SKETCH]
    n = len(sketch[0])
    found = np.zeros(n, bool)
    for start in range(0, n, chunk):
        apart = sum(np.bitwise_count(s[start:start + chunk, None] ^ s).astype(np.int16) for s in sketch)
        own = np.arange(len(apart))
        apart[own, own + start] = limit + 1
        found[start:start + chunk] = (apart <= limit).any(axis=1)
    return found


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table in whole_groups(batches):
        ids = table["group_id"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]]))
        yield from (table.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]))


def _compare(group: pa.Table, threshold: float, chunk: int = 512):
    """Links that each member of one group gains here, and the member each is connected to."""
    unit = matrix(group["vector"], len(group["vector"][0]))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes = matrix(group["codes"], len(group["codes"][0]))[:, :group["table"][0].as_py()]
    weight, own = group["copies"].to_numpy(), group["block"].to_numpy()
    within = group["block"][0] == group["other"][0]
    links, lows, highs = np.zeros(len(unit), np.int64), [], []
    for start in range(0, len(unit), chunk):
        a, b = np.nonzero(unit[start:start + chunk] @ unit.T >= threshold)
        a += start
        # Each pair once, and only in the first table in which it meets.
        fresh = (a < b) if within else (a < b) & (own[a] != own[b])
        a, b = a[fresh], b[fresh]
        fresh = ~(codes[a] == codes[b]).any(axis=1)
        a, b = a[fresh], b[fresh]
        np.add.at(links, a, weight[b])
        np.add.at(links, b, weight[a])
        lows.append(a)
        highs.append(b)
    return links, smallest_reachable(len(unit), np.concatenate(lows), np.concatenate(highs))


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           threshold: float = 0.9, recall: float = 0.99, cell_rows: int = 512,
                           block_rows: int = 1024, seed: int = 7) -> DataFrame:
    """Number of near duplicates and component of every vector.

    Two vectors link when they share all hyperplane signs in one of several tables
    and their cosine, in double precision, is at least ``threshold``. Returns one
    row per input row: ``key``, ``n_links`` (other rows linked directly) and
    ``component`` (smallest key that links lead to, its own included). Vectors that
    are NULL, empty, zero or not finite link with nothing, all others only with
    vectors of their own length.

    Equal vectors are one class with a count, so copies never meet. Classes meet in
    blocks of ``block_rows``, first as sketches of 256 more signs. Only those with a
    partner whose sketch is close enough (``sketch_limit``) meet again as whole vectors;
    there a block adds up its links and reports a spanning set of them, never all pairs.
    """
    spark = rows.sparkSession
    same = F.struct(F.size("vector"), F.xxhash64("vector"), F.xxhash64(F.lit(seed), "vector"))
    usable = usable_vectors(rows, key, vector).withColumn("same", same)
    classes = publish(spark, usable.groupBy("same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vector-classes", None)
    bits, tables = tables_for(classes.count(), threshold, recall, cell_rows)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        powers = (1 << np.arange(bits)).astype(np.int64)
        for batch in batches:
            for length in pc.unique(batch.column("length")).to_pylist():
                if length not in planes:
                    planes[length] = np.random.default_rng(seed).standard_normal((length, tables * bits + 64 * len(SKETCH)))
                part = batch.filter(pc.equal(batch.column("length"), length))
                signs = matrix(part.column("vector"), length) @ planes[length] > 0
                codes = (signs[:, :tables * bits].reshape(-1, tables, bits) @ powers).astype(np.int32)
                sketch = np.packbits(signs[:, tables * bits:], axis=1).view(np.int64)
                listed = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * tables, codes.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, listed, *map(pa.array, sketch.T)],
                                                 [*part.schema.names, "codes", *SKETCH])

    limit = sketch_limit(threshold)

    def sift(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            yield from group.select(["class_id", "table"]).filter(pa.array(_has_partner(group, limit))).to_batches()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            links, to = _compare(group, threshold)
            hit = np.flatnonzero((links > 0) | (to != np.arange(len(to))))
            node = group["node"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [group["class_id"].combine_chunks().take(pa.array(hit)), pa.array(node[hit]),
                 pa.array(node[to[hit]]), pa.array(links[hit])], ["class_id", "a", "b", "links"])

    coded = (classes.withColumn("class_id", F.xxhash64("same"))
             .select("class_id", "node", "copies", F.size("vector").alias("length"), "vector")
             .mapInArrow(code, f"class_id long, node long, copies long, length int, vector {dict(classes.dtypes)['vector']}, "
                               "codes array<int>, " + ", ".join(f"{c} long" for c in SKETCH)))

    def cells(members: DataFrame) -> DataFrame:
        return by_group(paired_blocks(members, ["length", "table", "code"], F.xxhash64("class_id"), block_rows).drop("length", "code"))

    sketches = coded.select("class_id", "length", *SKETCH, F.posexplode("codes").alias("table", "code"))
    # Stored, so that a short list is copied to the vectors instead of shuffling them.
    near = publish(spark, cells(sketches).mapInArrow(sift, "class_id long, table int").distinct(), "vector-partners", None)
    members = coded.drop(*SKETCH).join(near, "class_id").withColumn("code", F.col("codes")[F.col("table")])
    met = cells(members)
    met = publish(spark, met.mapInArrow(compare, "class_id long, a long, b long, links long"),
                  "vector-links", None)
    components = connected_components(met.select("a", "b"))
    counts = met.groupBy("class_id").agg(F.sum("links").alias("links"))
    labelled = (classes.select("same", F.col("node").alias("first"), "copies", F.xxhash64("same").alias("class_id"))
                .join(counts, "class_id", "left")
                .join(components, F.col("first") == F.col("node"), "left"))
    labelled = labelled.select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                               F.coalesce("component", "first").alias("component"))
    everything = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).withColumn("same", same)
    return (everything.join(labelled, "same", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
