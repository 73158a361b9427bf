"""Creators' track records kept current from a stream of scrape records.

Campaigns are stored in buckets by their creator, beside the track records worked out
from them. A batch reads and writes the buckets of the creators it concerns and no others:

* ``campaigns`` and ``records``: ``batch_id=<n>/bucket=<b>``, the bucket as batch n left it;
* ``owners``: in which bucket a campaign is, by a hash of its id; only new campaigns and
  those that change hands add to it;
* ``commits``: which buckets a batch has replaced, written last.

A batch that is repeated after a restart starts from what earlier batches committed and
writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.operators.snapshot import creator_history, latest_sightings
from pledgescope.sources.snapshot import SCRAPE_COLUMNS, SCRAPE_SCHEMA
from pledgescope.sources.tables import read_written
from pledgescope.streaming.jobs import file_stream, run_to_end

BUCKETS = 64
SEED = -1  # the batch that stands for the starting snapshot
_CAMPAIGNS = ", ".join(f"{name} {kind}" for name, kind in SCRAPE_SCHEMA)
_RECORDS = ("campaign_id bigint, creator string, previous_count bigint, previous_successes bigint, "
            "previous_success_rate double, previous_mean_pledged double, previous_mean_goal double")
_PLACE = ", batch_id bigint, bucket int"


def _bucket(buckets: int) -> Column:
    """A campaign's bucket: by creator, or by its own id if it has none."""
    return F.pmod(F.xxhash64(F.coalesce("creator", F.col("campaign_id").cast("string"))), F.lit(buckets)).cast("int")


def _id_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("campaign_id"), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, root: str, name: str, batch_id: int, by: str | None = "bucket") -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(by) if by else writer).parquet(f"{root}/{name}/batch_id={batch_id}")


def committed(spark: SparkSession, table_root: str, before: int | None = None) -> dict[int, int]:
    """For each bucket the last batch that replaced it (before batch ``before``, if given)."""
    commits = read_written(spark, f"{table_root.rstrip('/')}/commits", "bucket int, batch_id bigint")
    if before is not None:
        commits = commits.filter(F.col("batch_id") < before)
    # One row for each bucket.
    return {r.bucket: r.batch_id for r in commits.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()}


def _read(spark: SparkSession, root: str, name: str, schema: str, versions: dict[int, int]) -> DataFrame:
    """The given buckets, each as its batch left it; Spark opens no other folder."""
    wanted = F.lit(False)
    for batch in sorted(set(versions.values())):
        own = [b for b, v in versions.items() if v == batch]
        wanted = wanted | ((F.col("batch_id") == batch) & F.col("bucket").isin(own))
    return read_written(spark, f"{root}/{name}", schema + _PLACE).filter(wanted).drop("batch_id")


def _store(campaigns: DataFrame, root: str, batch_id: int, buckets: list[int]) -> DataFrame:
    """Write these buckets' campaigns (with ``bucket``) and read them back."""
    _write(campaigns.repartition("bucket"), root, "campaigns", batch_id)
    return _read(campaigns.sparkSession, root, "campaigns", _CAMPAIGNS, dict.fromkeys(buckets, batch_id))


def _commit(stored: DataFrame, root: str, batch_id: int, buckets: list[int]) -> None:
    """Write the track records of these buckets' stored campaigns, then commit them."""
    records = creator_history(stored).join(stored.select("campaign_id", "bucket"), "campaign_id")
    _write(records.repartition("bucket"), root, "records", batch_id)
    _write(stored.sparkSession.createDataFrame([(b,) for b in buckets], "bucket int").coalesce(1), root, "commits", batch_id, by=None)


def init_track_records(snapshot: DataFrame, table_root: str, buckets: int = BUCKETS) -> None:
    """Make the table from ``snapshot``; it counts once its last part, the commit, stands."""
    root, every = table_root.rstrip("/"), list(range(buckets))
    stored = _store(latest_sightings(snapshot).select(*SCRAPE_COLUMNS, _bucket(buckets).alias("bucket")), root, SEED, every)
    _write(stored.select("campaign_id", F.col("bucket").alias("held_in"), _id_bucket(buckets).alias("id_bucket"))
           .repartition("id_bucket"), root, "owners", SEED, by="id_bucket")
    _commit(stored, root, SEED, every)


def apply_batch(arrived: DataFrame, table_root: str, batch_id: int) -> list[int]:
    """Bring the table up to date with a batch of scrape records; the buckets that it replaced."""
    spark, root = arrived.sparkSession, table_root.rstrip("/")
    versions = committed(spark, root, before=batch_id)
    buckets = len(versions)
    new = latest_sightings(arrived).select(*SCRAPE_COLUMNS, _bucket(buckets).alias("bucket"), _id_bucket(buckets).alias("id_bucket")).checkpoint()
    # At most a number for each bucket comes back from these collects.
    ids = [r[0] for r in new.select("id_bucket").distinct().collect()]
    owners = (read_written(spark, f"{root}/owners", "campaign_id bigint, held_in int, batch_id bigint, id_bucket int")
              .filter(F.col("id_bucket").isin(ids) & (F.col("batch_id") < batch_id)).join(new.select("campaign_id"), "campaign_id", "left_semi")
              .groupBy("campaign_id").agg(F.max_by("held_in", "batch_id").alias("held_in")))
    placed = new.join(owners, "campaign_id", "left").select("campaign_id", "bucket", "held_in", "id_bucket").checkpoint()
    concerned = [r[0] for r in placed.select(F.explode(F.array("bucket", "held_in")).alias("b")).filter("b IS NOT NULL").distinct().collect()]
    held = _read(spark, root, "campaigns", _CAMPAIGNS, {b: versions[b] for b in concerned}).select(*SCRAPE_COLUMNS)
    # Only the campaigns of the batch are merged; the others stay as they are.
    ids, arrives = new.select(F.col("campaign_id").alias("new_id")), F.col("campaign_id").eqNullSafe(F.col("new_id"))
    met = held.join(ids, arrives, "left_semi").checkpoint()
    merged = latest_sightings(met, new).select(*SCRAPE_COLUMNS, _bucket(buckets).alias("bucket")).checkpoint()
    # Late and repeated records change nothing.
    changed = (merged.select(*SCRAPE_COLUMNS).subtract(met)
               .select("campaign_id").join(placed, "campaign_id")
               .join(merged.select("campaign_id", F.col("bucket").alias("now")), "campaign_id").checkpoint())
    replaced = sorted(r[0] for r in changed.select(F.explode(F.array("now", "held_in")).alias("b")).filter("b IS NOT NULL").distinct().collect())
    if replaced:
        moved = changed.filter(~F.col("now").eqNullSafe(F.col("held_in")))
        _write(moved.select("campaign_id", F.col("now").alias("held_in"), "id_bucket").coalesce(1), root, "owners", batch_id, by="id_bucket")
        others = held.join(ids, arrives, "left_anti").withColumn("bucket", _bucket(buckets))
        _commit(_store(others.union(merged).filter(F.col("bucket").isin(replaced)), root, batch_id, replaced), root, batch_id, replaced)
    return replaced


def read_track_records(spark: SparkSession, table_root: str) -> DataFrame:
    """Current track records, one row per campaign."""
    return _read(spark, table_root.rstrip("/"), "records", _RECORDS, committed(spark, table_root)).drop("bucket")


def stream_creator_history(spark: SparkSession, snapshot: DataFrame, source: str, table_root: str,
                           checkpoint: str, max_files: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Seed the table from ``snapshot`` if new, stream every file of ``source`` into it,
    return the track records."""
    if not committed(spark, table_root):
        init_track_records(snapshot, table_root, buckets)

    def batch(df: DataFrame, batch_id: int) -> None:
        apply_batch(df, table_root, batch_id)

    run_to_end(file_stream(spark, source, max_files).writeStream.foreachBatch(batch)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_track_records(spark, table_root)
