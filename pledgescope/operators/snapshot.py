"""Snapshot upkeep: merge later scrapes, audit repeats, creators' track records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.functions.metrics import successful
from pledgescope.sources.snapshot import SCRAPE_COLUMNS


def latest_records(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``campaign_id`` with ``columns`` of its latest sighting
    (greatest ``scraped_at``); rows tied on it are copies."""
    rest = [c for c in columns if c != "campaign_id"]
    picked = df.groupBy("campaign_id").agg(F.max_by(F.struct(*rest), F.col("scraped_at")).alias("r"))
    return picked.select("campaign_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def latest_sightings(*sources: DataFrame) -> DataFrame:
    """One row per ``campaign_id``: the row with the greatest ``scraped_at``;
    between sources a later argument wins a tie.

    ``max_by`` is aggregated partially in every task before the shuffle, so a
    campaign sighted very often costs one partial row per task.
    """
    rest = [c for c in SCRAPE_COLUMNS if c != "campaign_id"]
    picked = _tagged(sources, SCRAPE_COLUMNS).groupBy("campaign_id").agg(
        F.max_by(F.struct(*rest), F.struct("scraped_at", "_src")).alias("r"))
    return picked.select("campaign_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def _tagged(sources: tuple[DataFrame, ...], columns: list[str]) -> DataFrame:
    """All sources together, each row with its source's number as ``_src``."""
    tagged = [source.select(*columns, F.lit(i).alias("_src")) for i, source in enumerate(sources)]
    return reduce(DataFrame.unionByName, tagged)


def refresh_counts(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Update rows inserted (new campaign), replacing a held sighting, or ignored
    when ``latest_sightings`` merges both tables. Reads ids and times only."""
    ids = _tagged((snapshot, updates), ["campaign_id", "scraped_at"]).groupBy("campaign_id").agg(
        F.max_by("_src", F.struct("scraped_at", "_src")).alias("kept"), F.min("_src").alias("first"),
        F.sum("_src").alias("updates"))
    counts = ids.agg(F.count_if((F.col("kept") == 1) & (F.col("first") == 1)).alias("inserted"),
                     F.count_if((F.col("kept") == 1) & (F.col("first") == 0)).alias("replaced"),
                     F.coalesce(F.sum("updates"), F.lit(0)).alias("update_rows"))
    return counts.selectExpr("stack(3, 'inserted', inserted, 'replaced', replaced, 'ignored', "
                             "update_rows - inserted - replaced) AS (outcome, rows)")


def duplicate_campaign_audit(df: DataFrame) -> DataFrame:
    """Ids delivered in two or more rows, with row and distinct-version counts
    (all columns compared, NULL equal to NULL) and first/last sighting.

    Versions are told apart by a 64-bit hash, so only three numbers of a row are shuffled."""
    version = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    versions = df.groupBy("campaign_id", "scraped_at", version.alias("version")).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("campaign_id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("scraped_at").alias("first_scraped_at"), F.max("scraped_at").alias("last_scraped_at"))
            .filter(F.col("rows") >= 2)
            .select("campaign_id", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"),
                    "first_scraped_at", "last_scraped_at"))


def funding_progress(*sources: DataFrame) -> DataFrame:
    """Per campaign and day with a sighting, its last record of that day and the
    gains since its previous such day.

    Between ``sources`` a later argument wins a tie. Days are reduced to one row
    before the campaign's rows meet, so frequent sightings stay spread."""
    sightings = _tagged(sources, ["campaign_id", "scraped_at", "state", "pledged", "backer_count"])
    days = sightings.groupBy("campaign_id", F.to_date("scraped_at").alias("day")).agg(
        F.max_by(F.struct("state", "pledged", "backer_count"), F.struct("scraped_at", "_src")).alias("r"))
    before = Window.partitionBy("campaign_id").orderBy("day")
    return days.select("campaign_id", "day", "r.*").select(
        "*", (F.col("pledged") - F.lag("pledged").over(before)).alias("pledged_gain"),
        (F.col("backer_count") - F.lag("backer_count").over(before)).alias("backers_gain"))


def newly_finished(records: DataFrame, history: DataFrame) -> DataFrame:
    """Successful and failed campaigns of ``records`` (one row per campaign) that
    ``history`` lacks, as history rows with their creators' track record.

    Texts and media counts are NULL, as scrapes don't carry them."""
    finished = records.filter(F.lower("state").isin("successful", "failed")).join(history, "campaign_id", "left_anti")
    seconds = (F.col("deadline_at") - F.col("launched_at")).cast("interval second").cast("decimal(20,6)")
    values = {
        "state": successful(), "raw_category": F.col("category"), "raw_subcategory": F.col("subcategory"),
        "raw_country": F.col("country"), "funding_goal": F.col("goal"),
        "campaign_duration": F.floor((seconds + 43200) / 86400), "previous_projects_count": F.col("previous_count"),
        "previous_success_rate": F.col("previous_success_rate"), "previous_pledged": F.col("previous_mean_pledged"),
        "previous_funding_goal": F.col("previous_mean_goal"), "campaign_id": F.col("campaign_id")}
    return finished.join(creator_history(records).drop("creator"), "campaign_id").select(
        *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in history.dtypes])


def _amounts(column: str, name: str) -> list[Column]:
    """An amount for summing, whether it counts, and whether it is NaN (kept apart, as
    a sum that holds NaN can't give it back)."""
    value = F.col(column)
    return [F.when(value.isNotNull() & ~F.isnan(value), value).otherwise(F.lit(0.0)).alias(name),
            value.isNotNull().cast("int").alias(name + "n"), F.isnan(value).cast("int").alias(name + "x")]


def _mean(name: str) -> Column:
    mean = F.coalesce(F.try_divide(F.col(name), F.col(name + "n")), F.lit(0.0)).cast("double")
    return F.when(F.col(name + "x") > 0, F.lit(float("nan"))).otherwise(mean)


def _amounts_of_others(own: DataFrame, ended: DataFrame) -> DataFrame:
    """Sums of the amounts that count for records which end before they launch, without their own.

    A large or infinite own amount can't be taken out of a sum again, so the others are
    added up: by whole days, and one by one on the days of the record's end and launch.
    """
    own = own.select(F.col("campaign_id").alias("own"), "creator", "launched_at", "deadline_at")
    ended = ended.withColumn("day", F.to_date("t"))
    apart = (F.col("day") == F.to_date("deadline_at")) | (F.col("day") == F.to_date("launched_at"))
    days = ended.groupBy("creator", "day").agg(F.sum("p").alias("p"), F.sum("g").alias("g"))
    whole = days.join(own, "creator").filter((F.col("day") < F.to_date("launched_at")) & ~apart).select("own", "p", "g")
    near = own.select("*", F.explode(F.array_distinct(F.array(F.to_date("deadline_at"), F.to_date("launched_at")))).alias("day"))
    single = ended.join(near, ["creator", "day"]).filter(
        (F.col("t") < F.col("launched_at")) & (F.col("campaign_id") != F.col("own"))).select("own", "p", "g")
    return whole.union(single).groupBy(F.col("own").alias("campaign_id")).agg(
        F.sum("p").alias("others_p"), F.sum("g").alias("others_g"))


def creator_history(records: DataFrame) -> DataFrame:
    """Per campaign, the creator's campaigns that ended strictly before it launched.

    Built as a prefix sum over a time-ordered stream of "ended" and "launched"
    events per creator, in two levels so a creator with a large share of all
    campaigns is never one task: totals per (creator, day) give each day's
    offset, and a window inside each (creator, day) adds the events before it.
    """
    measures = ["n", "s", "p", "pn", "px", "g", "gn", "gx"]
    ended = records.filter(F.col("creator").isNotNull() & F.col("deadline_at").isNotNull()).select(
        "creator", F.col("deadline_at").alias("t"), F.lit(1).alias("kind"),
        F.col("campaign_id"),
        F.lit(1).alias("n"), F.when(successful(), 1).otherwise(0).alias("s"),
        *_amounts("pledged", "p"), *_amounts("goal", "g"))
    launched = records.filter(F.col("creator").isNotNull() & F.col("launched_at").isNotNull()).select(
        "creator", F.col("launched_at").alias("t"), F.lit(0).alias("kind"), "campaign_id",
        *[F.lit(0.0 if c in ("p", "g") else 0).alias(c) for c in measures])
    events = ended.unionByName(launched).withColumn("day", F.to_date("t"))
    day_totals = events.groupBy("creator", "day").agg(*[F.sum(m).alias(m) for m in measures])
    before_day = Window.partitionBy("creator").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_totals.select("creator", "day", *[F.coalesce(F.sum(m).over(before_day), F.lit(0)).alias(f"o_{m}")
                                                     for m in measures])
    # Within a day, launches sort before ends at the same instant: only ends
    # strictly earlier than a launch count towards it.
    in_day = Window.partitionBy("creator", "day").orderBy("t", "kind", "campaign_id") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    local = events.select("creator", "day", "kind", "campaign_id", "t",
                          *[F.coalesce(F.sum(m).over(in_day), F.lit(0)).alias(f"l_{m}") for m in measures])
    starts = local.filter(F.col("kind") == 0).join(offsets, ["creator", "day"])
    tot = {m: F.col(f"o_{m}") + F.col(f"l_{m}") for m in measures}
    counted = starts.select("campaign_id", *[tot[m].alias(m) for m in measures])
    # A record whose own deadline precedes its launch must not count itself.
    self_hit = F.when(F.col("creator").isNotNull() & (F.col("deadline_at") < F.col("launched_at")), 1).otherwise(0)
    out = records.join(counted, "campaign_id", "left").join(
        _amounts_of_others(records.filter(self_hit == 1), ended), "campaign_id", "left")
    fix = {
        "n": F.coalesce(F.col("n"), F.lit(0)) - self_hit,
        "s": F.coalesce(F.col("s"), F.lit(0)) - self_hit * F.coalesce(successful().cast("int"), F.lit(0)),
    }
    for amount, name in (("pledged", "p"), ("goal", "g")):
        _, *counts = _amounts(amount, name)
        fix[name] = F.coalesce(F.when(self_hit == 1, F.col(f"others_{name}")).otherwise(F.col(name)), F.lit(0.0))
        for own, m in zip(counts, (name + "n", name + "x")):
            fix[m] = F.coalesce(F.col(m), F.lit(0)) - self_hit * own
    fixed = out.select("campaign_id", "creator", *[fix[m].alias(m) for m in measures])
    return fixed.select(
        "campaign_id", "creator",
        F.col("n").cast("bigint").alias("previous_count"),
        F.col("s").cast("bigint").alias("previous_successes"),
        F.coalesce(F.try_divide(F.col("s"), F.col("n")), F.lit(0.0)).cast("double").alias("previous_success_rate"),
        _mean("p").alias("previous_mean_pledged"), _mean("g").alias("previous_mean_goal"))
