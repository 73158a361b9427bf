"""Passages that occur more than once in a corpus, found with suffix automata of its shards."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgescope.llm.groups import by_group, whole_groups
from pledgescope.llm.words import coded_words, split_words, text_slices
from pledgescope.plans.common import publish

GRAM = 8
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class SuffixAutomaton:
    """Automaton of all word sequences within a shard's pieces."""

    def __init__(self) -> None:
        self.go: list[dict[str, int]] = [{}]
        self.link, self.length, self.met = [-1], [0], [0]

    def _state(self, go: dict[str, int], link: int, length: int) -> int:
        self.go.append(go)
        self.link.append(link)
        self.length.append(length)
        self.met.append(0)
        return len(self.go) - 1

    def _split(self, at: int, word: str) -> int:
        """The state that ``word`` leads to from ``at``, cut so that nothing longer shares it."""
        to = self.go[at][word]
        if self.length[to] == self.length[at] + 1:
            return to
        copy = self._state(self.go[to].copy(), self.link[to], self.length[at] + 1)
        self.link[to] = copy
        while at >= 0 and self.go[at].get(word) == to:
            self.go[at][word] = copy
            at = self.link[at]
        return copy

    def add(self, words: list[str], times: int) -> list[int]:
        """Take in a piece that occurs ``times`` times; the state after each of its words."""
        go, link, last, states = self.go, self.link, 0, []
        for word in words:
            if word in go[last]:
                last = self._split(last, word)
            else:
                new, at = self._state({}, 0, self.length[last] + 1), last
                while at >= 0 and word not in go[at]:
                    go[at][word] = new
                    at = link[at]
                if at >= 0:
                    link[new] = self._split(at, word)
                last = new
            self.met[last] += times
            states.append(last)
        return states

    def matching(self, states: np.ndarray) -> np.ndarray:
        """Length of the longest sequence that ends at each state's place and at some other place too."""
        link, length = np.array(self.link), np.array(self.length)
        # A state hangs below one whose sequences occur in more places than its own.
        shared = np.array(self.met) > 1
        shared[link[1:]] = True
        return np.where(shared[states], length[states], length[link[states]])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _gram_hashes(words: np.ndarray, gram: int) -> np.ndarray:
    """Hash of every ``gram`` consecutive words from a running sum of their hashes."""
    n = len(words)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[:1] = down[:1] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(up, dtype=np.uint64), dtype=np.uint64)])
    return _mix((total[gram:] - total[:-gram]) * np.cumprod(down, dtype=np.uint64)[:n - gram + 1])


def anchors(texts: pa.Array, window: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The anchor of every ``window`` of consecutive words: its ``gram`` with the smallest hash.

    Equal windows have equal anchors in equal places. Windows that share one occurrence of
    their anchor are neighbours and come as one row: ``(text, first window, windows, anchor)``.
    """
    words, starts = split_words(texts, lower=False)
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    code, distinct = coded_words(words)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    least = _gram_hashes(hashed[code], gram)
    at, span, wanted = np.arange(len(least)), 1, window - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        left = least[:-step] <= least[step:]
        least, at = np.where(left, least[:-step], least[step:]), np.where(left, at[:-step], at[step:])
        span += step
    text = np.repeat(np.arange(len(texts)), np.diff(starts))[:len(at)]
    whole = np.flatnonzero(np.arange(len(at)) + window <= starts[text + 1])
    text, at, least = text[whole], at[whole], least[whole]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])])) if len(at) else at
    return text[new], whole[new] - starts[text[new]], np.diff(np.append(new, len(at))), least[new].view(np.int64)


def _pieces(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """The words under each place of a text: ``(row, first, group, piece)``.

    Where a group would be large, every window is a piece and forms a group with its equals.
    """
    words, starts = split_words(batch.column("text"), lower=False)
    places = batch.column("places")
    for row, listed in enumerate(places.to_pylist()):
        own = words[starts[row]:starts[row + 1]].to_pylist()
        for place in listed:
            first, n = place["first"], place["windows"]
            if not place["crowded"]:
                yield row, first, place["anchor"], " ".join(own[first:first + n + window - 1])
                continue
            for at in range(first, first + n):
                piece = " ".join(own[at:at + window])
                yield row, at, xxhash.xxh64_intdigest(piece) - (1 << 63), piece


def _repeated(table: pa.Table, window: int) -> Iterator[tuple[int, int, int]]:
    """Stretches of the pieces of some groups that occur elsewhere too: ``(piece, from, to)``."""
    group, times = table["group_id"].to_numpy(), table["times"].to_numpy()
    pieces = table["piece"].to_pylist()
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    alone = np.repeat(np.diff(edges) == 1, np.diff(edges))
    for at in np.flatnonzero(alone & (times > 1)):  # Nothing to compare with: all of it repeats.
        yield at, 0, pieces[at].count(" ") + 1
    automaton = SuffixAutomaton()
    met = [(at, automaton.add(pieces[at].split(" "), int(times[at]))) for at in np.flatnonzero(~alone)]
    if not met:
        return
    longest = automaton.matching(np.concatenate([states for _, states in met]))
    start = 0
    for at, states in met:
        own = longest[start:start + len(states)]
        start += len(states)
        ends = np.flatnonzero(own >= window)
        if len(ends):
            froms = ends + 1 - own[ends]
            new = np.flatnonzero(np.concatenate([[True], froms[1:] > ends[:-1] + 1]))
            for a, b in zip(new, np.append(new[1:], len(ends))):
                yield at, int(froms[a:b].min()), int(ends[b - 1]) + 1


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35,
                             crowd: int = 1000) -> DataFrame:
    """Every text without the words that lie in a passage occurring elsewhere.

    A word goes if some ``window`` consecutive words around it also start at any other place,
    of the same text or another; all is judged on the texts as they came. Returns one row
    per input row: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined
    by one space. NULL counts as an empty text. Texts below ``window`` words stay whole.

    Equal windows share an anchor, the 8 words in them with the smallest hash. Texts are
    cut to the pieces around anchors that occur twice, and a piece goes to the shard of
    its anchor. Each shard builds a suffix automaton of its different pieces; the matching
    statistics of a piece, the longest sequence up to each word that occurs elsewhere, give
    the stretches to remove. Around an anchor with more than ``crowd`` occurrences every
    window is a piece of its own, gathered with its equals before the shuffle, so no shard
    outgrows a task, however common a passage is.
    """
    spark = docs.sparkSession
    same = ["text_hash", "text_bytes"]
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select(
        "id", "text", F.xxhash64("text").alias(same[0]), F.octet_length("text").alias(same[1]))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                row, first, windows, anchor = anchors(part.column("text"), window)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(row)) for c in same), pa.array(first.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(anchor)], [*same, "first", "windows", "anchor"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                seen, out = set(), [[], [], [], [], []]
                for row, first, group, piece in _pieces(part, window):
                    number = xxhash.xxh64_intdigest(piece, 1) - (1 << 63)
                    # A piece's words are sent once, with its first occurrence here.
                    words = None if (group, number) in seen else piece
                    seen.add((group, number))
                    for column, value in zip(out, (row, first, group, number, words)):
                        column.append(value)
                row = pa.array(out[0], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(row) for c in same), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int64()),
                     pa.array(out[3], pa.int64()), pa.array(out[4], pa.string())],
                    [*same, "first", "group_id", "piece_id", "piece"])

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 4096):
            at, start, end = np.array(list(_repeated(table, window)), np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [*(table[c].combine_chunks().take(pa.array(at)) for c in ("group_id", "piece_id")),
                 pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["group_id", "piece_id", "start", "end"])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, starts = split_words(part.column("text"), lower=False)
                spans = part.column("spans")
                owner = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
                edges, flat = np.zeros(len(words) + 1, np.int64), spans.flatten()
                np.add.at(edges, starts[owner] + flat.field(0).to_numpy(), 1)
                np.add.at(edges, starts[owner] + flat.field(1).to_numpy(), -1)
                kept = np.cumsum(edges[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[starts]
                joined = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(left.astype(np.int32)), words.filter(pa.array(kept)).cast(pa.string())), " ")
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(starts)), pa.array(np.diff(starts) - np.diff(left)), joined],
                    ["id", "n_words", "n_removed", "kept"])

    marks = publish(spark, rows.select("text", *same).mapInArrow(
        mark, "text_hash long, text_bytes int, first int, windows int, anchor long"), "anchors", None)
    twice = marks.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    places = (marks.join(twice, "anchor").groupBy(*same, "first", "windows", "anchor").agg(F.max("n").alias("n"))
              .groupBy(*same).agg(F.collect_list(F.struct(
                  "first", "windows", "anchor", (F.col("n") > crowd).alias("crowded"))).alias("places")))
    pieces = publish(spark, rows.join(places, same).select("text", "places", *same).mapInArrow(
        cut, "text_hash long, text_bytes int, first int, group_id long, piece_id long, piece string"), "pieces", None)
    shards = by_group(pieces.groupBy("group_id", "piece_id").agg(F.count("*").alias("times"), F.max("piece").alias("piece")))
    found = shards.mapInArrow(match, "group_id long, piece_id long, start int, end int")
    spans = (pieces.drop("piece").join(found, ["group_id", "piece_id"])
             .select(*same, (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
             .distinct().groupBy(*same).agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (rows.join(spans, same, "left").select("id", "text", "spans")
            .mapInArrow(remove, f"id {dict(rows.dtypes)['id']}, n_words long, n_removed long, kept string")
            .select(F.col("id").alias(key), "n_words", "n_removed", "kept"))
