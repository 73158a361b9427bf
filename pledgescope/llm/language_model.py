"""Language-model scores of texts from a hierarchical Pitman-Yor model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pledgescope.llm.words import coded_words, split_words
from pledgescope.plans.common import publish, write_table
from pledgescope.session import output_path
from pledgescope.sources.tables import file_system

CONTEXTS = 64  # a power of two
END = "\n"  # no word holds white space
BASE_CONCENTRATION = 1.0


def _hashed(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values.to_pylist()), np.uint64, len(values)).view(np.int64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts: ``(code, before, word_ids, starts)``.

    ``code`` and ``before`` (the token before) point into ``word_ids``, 64-bit hashes
    of the distinct words. The lowest bits of a hash number the restaurant of the
    word's last two letters, which tell languages and word forms apart even after a
    rare word. Each text ends with one end token, which also comes before its first
    word. ``starts`` gives the first token of each text.
    """
    words, at = split_words(texts)
    code, distinct = coded_words(words)
    distinct = pa.concat_arrays([distinct.cast(pa.large_string()), pa.array([END], pa.large_string())])
    code = np.insert(code, at[1:], len(distinct) - 1)
    suffix, endings = coded_words(pc.utf8_slice_codeunits(distinct, -2))
    ending = (_hashed(endings) & (CONTEXTS - 1))[suffix]
    before = np.concatenate([[len(distinct) - 1], code[:-1]]) if len(code) else code
    return code, before, (_hashed(distinct) & -CONTEXTS) | ending, at + np.arange(len(at))


def _pair_ids(prev: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair of words."""
    return prev * np.int64(0x1E3779B97F4A7C15) + word


def seat(customers: np.ndarray, new_mass: np.ndarray, discount: float, rng: np.random.Generator,
         growth: np.ndarray | float = 0.0) -> np.ndarray:
    """Tables taken by groups of customers who all want the same dish.

    Everyone but a group's first opens a new table with odds ``new_mass`` against
    ``seated - discount * tables``; every open table of the group adds ``growth`` to these
    odds. Beyond eight customers an eighth of those seated come in at once, so that the
    steps grow with the logarithm of a group.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    left = np.flatnonzero(customers > 1)
    size, mass, more = customers[left], new_mass[left], np.broadcast_to(growth, customers.shape)[left]
    seated, open_ = np.ones(len(left), np.int64), np.ones(len(left), np.int64)
    while len(left):
        arrive = np.minimum(np.maximum(1, seated // 8), size - seated)
        odds = mass + more * open_
        open_ = open_ + rng.binomial(arrive, odds / (odds + seated - discount * open_))
        seated = seated + arrive
        done = seated >= size
        tables[left[done]] = open_[done]
        left, size, mass, more, seated, open_ = (x[~done] for x in (left, size, mass, more, seated, open_))
    return tables


def seated(rows: DataFrame, discount: float, seed: list[int]) -> DataFrame:
    """Add ``tables``: what the ``customers`` of each row take, with odds ``mass`` and ``growth`` for new tables."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rng = np.random.default_rng([*seed, batch.column("word")[0].as_py() & (2 ** 63 - 1)])
                customers, mass, growth = (batch.column(c).to_numpy() for c in ("customers", "mass", "growth"))
                rest = batch.drop_columns(["mass", "growth"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(seat(customers, mass, discount, rng, growth))],
                                                 [*rest.schema.names, "tables"])

    kept = [f for f in rows.schema.fields if f.name not in ("mass", "growth")]
    return rows.mapInArrow(run, StructType([*kept, StructField("tables", LongType())]))


class Renewed:
    """A stored table that each sweep replaces; what it replaces is removed."""

    def __init__(self, name: str):
        self.name, self.path = name, None

    def by(self, rows: DataFrame) -> DataFrame:
        spark, old = rows.sparkSession, self.path
        self.path = output_path(spark, self.name)
        new = write_table(rows, self.path)
        if old:
            fs, p = file_system(spark, old)
            fs.delete(p, True)
        return new


def discount_of(rows: DataFrame, count: str) -> float:
    """Discount that the numbers of dishes ordered once and twice suggest."""
    once, twice = rows.agg(F.count_if(F.col(count) == 1), F.count_if(F.col(count) == 2)).first()
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def count_pairs(texts: DataFrame) -> DataFrame:
    """Every ``word`` with the word before it (``prev``): ``n`` times in training texts, ``uses`` times in all."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, before, ids, starts = tokens(batch.column("text"))
            train = np.repeat(batch.column("train").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(starts))
            pair, uses = np.unique((before * len(ids) + code) * 2 + train, return_counts=True)
            before, code = np.divmod(pair // 2, len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[before], ids[code], uses * (pair % 2), uses)],
                                             ["prev", "word", "n", "uses"])

    # Counted per batch already, and dealt by both words, so a frequent word is spread over all tasks.
    counted = texts.select("train", "text").mapInArrow(count, "prev long, word long, n long, uses long")
    return (counted.repartition("prev", "word").groupBy("prev", "word")
            .agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def _left_tables(customers: Column, tables: Column, own: Column) -> Column:
    """Tables that ``customers`` hold once ``own`` of them have left, in proportion and at least one."""
    rest = customers - own
    return F.when(rest > 0, F.greatest(F.lit(1.0), tables * rest / customers)).otherwise(F.lit(0.0))


def pair_chances(pairs: DataFrame, burn_in: int, samples: int, seed: int) -> DataFrame:
    """Add to stored ``pairs`` the ``chance`` of ``word`` after ``prev``, and ``word_n``, its count in training.

    Every word before has a restaurant of its own. Its parent is the restaurant of
    the word's ending, and the parent of those is one root over all words, whose base
    is uniform over the known words and one unknown word. The tables of a restaurant
    are the customers of its parent.

    In each Gibbs sweep the customers of every dish leave, their tables leave the parent,
    and they are seated again given what everybody else holds; level by level, from the
    words up. A dish with one customer always holds one table. So a sweep touches only
    repeated pairs, and the dishes of endings that can have several customers; the others
    are counted once for all.
    """
    spark, base = pairs.sparkSession, BASE_CONCENTRATION
    context, once = F.col("prev").bitwiseAND(F.lit(CONTEXTS - 1)).alias("context"), F.count_if(F.col("n") == 1).alias("once")
    discount = discount_of(pairs, "n")
    before = publish(spark, pairs.groupBy("prev").agg(F.sum("n").alias("total"), once, F.count_if(F.col("n") > 0).alias("held")),
                     "words-before", None)
    dishes = publish(spark, pairs.groupBy("word", context).agg(
        F.sum("n").alias("n"), once, F.count_if(F.col("n") > 1).alias("repeated")), "ending-dishes", None)
    upper = discount_of(dishes.select((F.col("once") + F.col("repeated")).alias("n")), "n")
    moving = (F.col("repeated") > 0) | (F.col("once") > 1)
    # A row for each of the 64 endings.
    still = {r.context: r.n for r in dishes.where(~moving).groupBy("context").agg(F.sum("once").alias("n")).collect()}
    known = dishes.where("n > 0").select("word").distinct().count()
    # Before the first sweep every dish has one table in each restaurant.
    repeated = pairs.where("n > 1").select("prev", "word", "uses", F.col("n").alias("customers"),
                                           F.lit(0).cast("long").alias("taken"), F.lit(1).cast("long").alias("tables"))
    endings = dishes.where(moving).select("word", "context", "once", (F.col("once") + F.col("repeated")).alias("customers"),
                                          F.lit(1).cast("long").alias("tables"))
    words = dishes.groupBy("word").agg(F.sum("n").alias("word_n"), F.sum(F.when(moving, 0).otherwise(F.col("once"))).alias("still"))
    words = words.join(endings.groupBy("word").agg(F.sum("tables").alias("more")), "word", "left").select(
        "word", "word_n", "still", (F.col("still") + F.coalesce("more", F.lit(0))).alias("customers")).withColumn(
        "tables", F.least("customers", F.lit(1).cast("long")))
    store = {name: Renewed(name) for name in ("pair-tables", "word-escapes", "ending-tables", "word-tables", "ending-state")}
    words, escapes, roots = store["word-tables"].by(words), before, {}

    def state_of(endings: DataFrame, words: DataFrame, sweep: int) -> tuple[DataFrame, Column]:
        """Endings with what the next sweep and the chances need, and a word's chance at the root."""
        customers, tables = words.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0))).first()
        root_mass = (base + upper * tables) / (known + 1)
        root = (F.col("customers") - upper * F.col("tables") + root_mass) / (base + customers)
        held = {r.context: (r.c, r.t) for r in endings.groupBy("context").agg(F.sum("customers").alias("c"), F.sum("tables").alias("t")).collect()}
        rows = [(i, float(base + held.get(i, (0, 0))[0] + still.get(i, 0)), float(base + upper * (held.get(i, (0, 0))[1] + still.get(i, 0))))
                for i in range(CONTEXTS)]
        sums = spark.createDataFrame(rows, "context long, seats double, open double")
        roots[sweep] = (sums, float(customers), root_mass)
        joined = (endings.join(F.broadcast(sums), "context")
                  .join(words.select("word", root.alias("root"), F.col("customers").alias("word_customers"), F.col("tables").alias("word_tables")), "word"))
        if sweep > burn_in:
            joined = joined.withColumn(f"chance{sweep}", (F.col("customers") - upper * F.col("tables") + F.col("open") * F.col("root")) / F.col("seats"))
        return store["ending-state"].by(joined), root

    state, root = state_of(endings, words, 0)
    for sweep in range(1, burn_in + samples + 1):
        own, c, t = F.col("tables"), F.col("c"), F.col("t")
        parent = (c - own - upper * _left_tables(c, t, own) + F.col("lent")) / (F.col("seats") - own)
        met = (repeated.join(escapes.select("prev", "held"), "prev").withColumn("context", context)
               .join(state.select("word", "context", F.col("customers").alias("c"), F.col("tables").alias("t"),
                                  (F.col("open") * F.col("root")).alias("lent"), "seats"), ["word", "context"])
               .select("prev", "word", "uses", "customers", "taken", ((base + discount * (F.col("held") - own)) * parent).alias("mass"),
                       (discount * parent).alias("growth")))
        repeated = store["pair-tables"].by(seated(met, discount, [seed, sweep, 0]).withColumn(
            "taken", F.col("taken") + (F.col("tables") if sweep > burn_in else F.lit(0))))
        more = F.sum("tables").alias("more")
        escapes = escapes.drop("held").join(repeated.groupBy("prev").agg(more), "prev", "left").withColumn(
            "held", F.col("once") + F.coalesce("more", F.lit(0))).drop("more")
        if sweep > burn_in:
            escapes = escapes.withColumn(f"escape{sweep}", (base + discount * F.col("held")) / (base + F.col("total")))
        escapes = store["word-escapes"].by(escapes)
        # The endings' own tables leave the root before their customers sit down again.
        _, all_words, root_mass = roots[sweep - 1]
        w = F.col("word_customers")
        above = (w - own - upper * _left_tables(w, F.col("word_tables"), own) + root_mass) / (base + all_words - own)
        kept = [x for x in state.columns if x.startswith("chance")]
        moved = (state.join(repeated.withColumn("context", context).groupBy("word", "context").agg(more), ["word", "context"], "left")
                 .select("word", "context", "once", (F.col("once") + F.coalesce("more", F.lit(0))).alias("customers"), *kept,
                         ((F.col("open") - upper * own) * above).alias("mass"), (upper * above).alias("growth")))
        endings = store["ending-tables"].by(seated(moved, upper, [seed, sweep, 1]))
        root_open = base / (known + 1)
        # At the root, what a dish holds itself is left out of the odds as well.
        everyone = words.agg(F.coalesce(F.sum("tables"), F.lit(0))).first()[0]
        words = (words.join(endings.groupBy("word").agg(more), "word", "left")
                 .select("word", "word_n", "still", (F.col("still") + F.coalesce("more", F.lit(0))).alias("customers"),
                         *[x for x in words.columns if x.startswith("root")],
                         (root_open + upper * (everyone - F.col("tables")) / (known + 1)).alias("mass"), F.lit(upper / (known + 1)).alias("growth")))
        words = store["word-tables"].by(seated(words, upper, [seed, sweep, 2]))
        state, root = state_of(endings, words, sweep)
        if sweep > burn_in:
            words = store["word-tables"].by(words.withColumn(f"root{sweep}", root))
    kept = range(burn_in + 1, burn_in + samples + 1)
    lone = dishes.where(~moving).join(words.select("word", "word_n", *[f"root{s}" for s in kept]), "word")
    for s in kept:
        sums = roots[s][0].select("context", F.col("seats").alias(f"seats{s}"), F.col("open").alias(f"open{s}"))
        lone = lone.join(F.broadcast(sums), "context").withColumn(
            f"chance{s}", ((1 - upper) * F.col("once") + F.col(f"open{s}") * F.col(f"root{s}")) / F.col(f"seats{s}"))
    chances = [f"chance{s}" for s in kept]
    every = lone.select("word", "context", "word_n", *chances).union(
        state.join(words.select("word", "word_n"), "word").select("word", "context", "word_n", *chances))
    backed_off = sum((F.col(f"escape{s}") * F.col(f"chance{s}") for s in kept), F.lit(0.0)) / samples
    seats = pairs.where("n < 2").select("prev", "word", context, "uses", "n", F.col("n").cast("double").alias("held")).union(
        repeated.select("prev", "word", context, "uses", "customers", F.col("taken") / samples))
    return (seats.join(escapes.select("prev", "total", *[f"escape{s}" for s in kept]), "prev").join(every, ["word", "context"])
            .select("prev", "word", "uses", "word_n", (backed_off + (F.col("n") - discount * F.col("held"))
                                                       / (base + F.col("total"))).alias("chance")))


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", burn_in: int = 1,
                samples: int = 3, common_share: float = 1e-5, seed: int = 11) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``train`` is true.

    The chance of a word depends on the whole word before it, and backs off to that
    word's ending and then to all words (``pair_chances``). The probabilities of
    ``samples`` Gibbs sweeps after ``burn_in`` are averaged.

    Word pairs that make up at least ``common_share`` of all tokens, of which there
    can be only ``1 / common_share``, are copied to every task. All others meet the
    model in a join by pair, in which no pair is frequent.

    Returns one row per input row: ``key``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (add-one unigram model), ``score`` and
    ``perplexity`` (per token). A NULL text is an empty one: a single end token. If there is
    nothing to train on, every word is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    pairs = publish(spark, count_pairs(rows), "word-pairs", None)
    n_tokens, n_uses = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("uses"), F.lit(0))).first()
    n_words = pairs.where("n > 0").select("word").distinct().count()
    model = pair_chances(pairs, burn_in, samples, seed).select(
        "prev", "word", "uses", (F.col("word_n") > 0).cast("long").alias("is_known"),
        F.log10((F.col("word_n") + 1) / F.lit(float(n_tokens + n_words + 1))).alias("word_base"),
        F.log10("chance").alias("word_score"))
    common = max(1, common_share * n_uses)
    head = model.where(F.col("uses") >= common).toArrow().combine_chunks()
    ids = _pair_ids(head["prev"].to_numpy(), head["word"].to_numpy())
    order = np.argsort(ids)
    head_score = spark.sparkContext.broadcast(
        (ids[order], *(head[c].to_numpy()[order] for c in ("is_known", "word_base", "word_score"))))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_ids, *values = head_score.value
        for batch in batches:
            code, before, ids, starts = tokens(batch.column("text"))
            prev, word = ids[before], ids[code]
            pair = _pair_ids(prev, word)
            place = np.searchsorted(common_ids, pair)
            hit = place < len(common_ids)
            hit[hit] = common_ids[place[hit]] == pair[hit]
            lengths = np.diff(starts)
            n = len(lengths)
            doc = np.repeat(np.arange(n), lengths)
            known, base, scored = (np.bincount(doc[hit], v[place[hit]], n).astype(v.dtype) for v in values)
            row = batch.column("row").to_numpy()
            names = ["id", "train", "row", "prev", "word", "tokens", "known", "base", "score"]
            labels = [batch.column("id"), batch.column("train")]
            # One row for the text with all its common pairs, under a pair of its own.
            yield pa.RecordBatch.from_arrays(
                [*labels, *(pa.array(x) for x in (row, row, row, lengths, known, base, scored))], names)
            rare = np.flatnonzero(~hit)
            for start in range(0, len(rare), 500_000):
                part = rare[start:start + 500_000]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.nulls(len(part), c.type) for c in labels), pa.array(row[doc[part]]), pa.array(prev[part]),
                     pa.array(word[part]), *(pa.nulls(len(part), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                    names)

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    # The key travels with its text, as row numbers may differ in a second pass over the input.
    parts = numbered.mapInArrow(
        score, f"id {dict(rows.dtypes)['id']}, train boolean, row long, prev long, word long, tokens long, known long, "
               "base double, score double")
    summed = (parts.join(model.where(F.col("uses") < common), ["prev", "word"], "left").groupBy("row").agg(
        F.max("id").alias("id"), F.max("train").alias("train"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", "is_known")).alias("n_known"), F.sum(F.coalesce("base", "word_base")).alias("base_score"),
        F.sum(F.coalesce("score", "word_score")).alias("score")))
    return summed.select(F.col("id").alias(key), (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
