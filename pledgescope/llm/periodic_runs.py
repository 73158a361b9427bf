"""Words that repeat in a fixed rhythm, found by a dictionary of basic factors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgescope.llm.words import coded_words, sha256, split_words, text_slices

RUNS = "array<struct<start: long, length: long, period: long>>"


def periodic_runs(code: np.ndarray, starts: np.ndarray, min_length: int = 6,
                  min_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in texts given as word numbers: ``(first, length, period)``, by first word.

    ``starts`` holds the first position of each text and the end of the last. A run is
    a stretch of one text in which words ``period`` apart are equal, for no smaller
    period, and which no neighbouring word extends. It spans at least ``min_length``
    words and ``min_repeats`` (3 or more) periods.

    The dictionary names every factor of 1, 2, 4, ... words so that equal factors share
    a name; a factor of twice the length is a pair of names. Where a factor of ``size``
    words comes again at most ``size`` words later, both lie within twice its length,
    and its occurrences there form an arithmetic progression, whose step is the period.
    Neighbouring positions with the same step belong to one run. Steps up to half of
    ``size`` were already found with shorter factors, so no run comes twice. Only
    factors that occur more than once in their text are carried on to the next length.
    """
    if min_repeats < 3:
        raise ValueError("runs need at least three repeats")
    n = len(code)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    name = text * (int(code.max(initial=0)) + 1) + code
    at, size, found = np.arange(n), 1, []
    while len(at):
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        step = np.zeros(len(at), np.int64)
        step[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]
        near = np.flatnonzero((step > size // 2) & (step <= size))
        if len(near):
            joined = (at[near[1:]] == at[near[:-1]] + 1) & (step[near[1:]] == step[near[:-1]])
            cuts = np.flatnonzero(np.concatenate([[True], ~joined, [True]]))
            period = step[near[cuts[:-1]]]
            first = at[near[cuts[:-1]]]
            found.append((first, at[near[cuts[1:] - 1]] + size + period - first, period))
        # The names of the factors that recur, by position; pairs of them name the next length.
        number = np.zeros(len(at), np.int64)
        number[order] = np.cumsum(np.concatenate([[1], ~same]))
        recurs = np.zeros(len(at), bool)
        recurs[order[1:][same]] = recurs[order[:-1][same]] = True
        here, held = at[recurs], number[recurs]
        second = np.searchsorted(here, here + size)
        paired = second < len(here)
        paired[paired] = here[second[paired]] == here[paired] + size
        at = here[paired]
        name = held[paired] * (len(number) + 1) + held[second[paired]]
        size *= 2
    first, length, period = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    long = length >= np.maximum(min_length, min_repeats * period)
    order = np.lexsort((period[long], first[long]))
    return first[long][order], length[long][order], period[long][order]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 6,
                  min_repeats: int = 4) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Returns one row per input row: ``key``, ``runs`` (word number of the first word from
    0, length and period in words; by start, then period) and ``collapsed``, the words
    that are left, joined by one space. A word goes if any run holds it after that run's
    first period. A NULL or empty text has no runs and an empty ``collapsed``.

    Texts are searched whole and apart from each other; many short ones go through the
    same array operations together.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, starts = split_words(part.column("text"), lower=False)
                first, length, period = periodic_runs(coded_words(words)[0], starts, min_length, min_repeats)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first + period, 1)
                np.add.at(edges, first + length, -1)
                kept = np.cumsum(edges[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[starts].astype(np.int32)
                collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept)).cast(pa.string())), " ")
                owner = np.searchsorted(starts, first, side="right") - 1
                runs = pa.StructArray.from_arrays([pa.array(first - starts[owner]), pa.array(length), pa.array(period)],
                                                  ["start", "length", "period"])
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(cuts, runs), collapsed], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return (rows.mapInArrow(search, f"id {dict(rows.dtypes)['id']}, runs {RUNS}, collapsed string")
            .select(F.col("id").alias(key), "runs", "collapsed"))


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The number of runs per text, its longest run, and digests of all runs and of what is left.

    Of equally long runs the one that starts first is named, then that of the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                      r["period"].cast("string")))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    rows = found.select(key, "runs", "collapsed", longest.alias("top"))
    length, period = F.col("top.length"), -F.col("top.shorter")
    return rows.select(key, F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"),
                       length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
                       sha256(text).alias("runs_sha256"), sha256(F.col("collapsed")).alias("collapsed_sha256"))
