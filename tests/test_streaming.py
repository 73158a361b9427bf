import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pledgescope.operators import snapshot as snap_ops
from pledgescope.plans.snapshot import REFRESHED_CREATOR_HISTORY_SQL
from pledgescope.sources.snapshot import SCRAPE_COLUMNS
from pledgescope.streaming import jobs, track_records
from pledgescope.streaming.track_records import (apply_batch, committed, init_track_records, read_track_records,
                                                 stream_creator_history)
from tests.frames import assert_same_rows


def _split(spark, src, name, out_dir, parts):
    """Copy a table into ``parts`` files named ``<name>-<i>.parquet`` (arrival order is by hash)."""
    df = spark.read.parquet(src)
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts)) == i).coalesce(1) \
          .write.parquet(os.path.join(out_dir, f"part{i}"))
    files = []
    for i in range(parts):
        d = os.path.join(out_dir, f"part{i}")
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        files.append((os.path.join(d, f), os.path.join(out_dir, f"{name}-{i}.parquet")))
    return files


def test_snapshot_stream_equals_batch_refresh(spark, sf001, tmp_out):
    files = _split(spark, f"{sf001}/project_updates.parquet", "project_updates", tmp_out, 3)
    src = os.path.join(tmp_out, "src")
    os.makedirs(src)
    for i, (f, _) in enumerate(files):
        os.link(f, os.path.join(src, f"project_updates-{i}.parquet"))
    projects = spark.read.parquet(f"{sf001}/projects.parquet")
    got = jobs.stream_refresh_snapshot(spark, projects, src, os.path.join(tmp_out, "t"),
                                       os.path.join(tmp_out, "ck"), max_files=1)
    merged = snap_ops.latest_sightings(projects, spark.read.parquet(f"{sf001}/project_updates.parquet"))
    assert_same_rows(got, merged.select(*SCRAPE_COLUMNS).toArrow())


def test_folded_change_sets_keep_the_snapshot(spark, sf001, tmp_out):
    projects, updates = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("projects", "project_updates"))
    root, source = f"{tmp_out}/table", f"{tmp_out}/updates"
    for part in updates.randomSplit([1.0, 1.0], seed=1):
        part.repartition(3).write.mode("append").parquet(source)
        got = jobs.stream_refresh_snapshot(spark, projects, source, root, f"{tmp_out}/ck", max_files=1, fold_after=2)
    assert spark.read.parquet(f"{root}/bases").count() == 4  # the seed and three folds over six batches
    assert_same_rows(got, snap_ops.latest_sightings(projects, updates).select(*SCRAPE_COLUMNS).toArrow())


def test_track_records_follow_updates_in_any_split(spark, duck, sf001, tmp_out):
    projects, updates = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("projects", "project_updates"))
    root, source = f"{tmp_out}/table", f"{tmp_out}/updates"
    for part in updates.randomSplit([1.0, 1.0], seed=3):
        # Every record arrives twice.
        part.union(part).repartition(2).write.mode("append").parquet(source)
        got = stream_creator_history(spark, projects, source, root, f"{tmp_out}/ck", max_files=1, buckets=8)
    assert_same_rows(got, duck.sql(REFRESHED_CREATOR_HISTORY_SQL).to_arrow_table())


def test_a_campaign_changing_hands_renews_both_creators(spark, tmp_out):
    # Made-up records: campaign 1 moves from Ada to Bo, a late record changes nothing.
    blank = {c: None for c in SCRAPE_COLUMNS}
    day = lambda n: dt.datetime(2024, 1, n)

    def record(number, creator, start, end, seen, state="successful"):
        return {**blank, "campaign_id": number, "creator": creator, "launched_at": day(start), "deadline_at": day(end),
                "scraped_at": day(seen), "state": state, "pledged": 10.0 * number, "goal": 5.0}

    schema = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/projects.parquet").select(*SCRAPE_COLUMNS).schema
    table = lambda rows: spark.createDataFrame([tuple(r[c] for c in SCRAPE_COLUMNS) for r in rows], schema)
    held = [record(1, "Ada", 1, 2, 20), record(2, "Ada", 3, 4, 20), record(3, "Bo", 3, 4, 20), record(4, "Cy", 3, 4, 20)]
    table([record(1, "Bo", 1, 2, 21), record(4, "Ada", 3, 4, 5)]).coalesce(1).write.parquet(f"{tmp_out}/updates")
    got = stream_creator_history(spark, table(held), f"{tmp_out}/updates", f"{tmp_out}/t", f"{tmp_out}/ck")
    assert {r.campaign_id: (r.creator, r.previous_count, r.previous_mean_pledged) for r in got.collect()} == {
        1: ("Bo", 0, 0.0), 2: ("Ada", 0, 0.0), 3: ("Bo", 1, 10.0), 4: ("Cy", 0, 0.0)}
    # The late record of campaign 4 renews nobody; a repeated batch writes the same again.
    versions = committed(spark, f"{tmp_out}/t")
    buckets = {r.creator: r.bucket for r in spark.read.parquet(f"{tmp_out}/t/campaigns/batch_id=-1").collect()}
    assert {b for b, batch in versions.items() if batch == 0} == {buckets["Ada"], buckets["Bo"]} and buckets["Cy"] not in (buckets["Ada"], buckets["Bo"])
    before = sorted(map(tuple, got.collect()))
    assert apply_batch(spark.read.parquet(f"{tmp_out}/updates"), f"{tmp_out}/t", 0) == sorted({buckets["Ada"], buckets["Bo"]})
    assert sorted(map(tuple, read_track_records(spark, f"{tmp_out}/t").collect())) == before


def test_a_batch_merges_only_the_campaigns_that_it_brings(spark, sf001, tmp_out, monkeypatch):
    projects, merged = spark.read.parquet(f"{sf001}/projects.parquet"), []
    init_track_records(projects, tmp_out, buckets=2)
    latest = track_records.latest_sightings

    def watched(*sources):
        merged.extend(s.count() for s in sources[:-1])
        return latest(*sources)

    monkeypatch.setattr(track_records, "latest_sightings", watched)
    one = projects.filter("campaign_id IS NOT NULL").orderBy("campaign_id").limit(1)
    apply_batch(one.withColumn("pledged", F.lit(7.5)).withColumn("scraped_at", F.expr("scraped_at + INTERVAL 99 DAYS")), tmp_out, 0)
    assert merged == [1]
    assert read_track_records(spark, tmp_out).count() == projects.select("campaign_id").distinct().count()


def test_a_batch_of_one_creator_reads_and_writes_that_creators_bucket_only(spark, sf001, tmp_out):
    projects = spark.read.parquet(f"{sf001}/projects.parquet")
    init_track_records(projects, tmp_out, buckets=16)
    one = projects.filter("creator IS NOT NULL AND creator <> 'Hollowmere Toyworks'").orderBy("campaign_id").limit(1)
    own = spark.read.parquet(f"{tmp_out}/campaigns/batch_id=-1").join(one.select("campaign_id"), "campaign_id").first().bucket
    # Without the other buckets' files, reading them would fail or lose their campaigns.
    hidden = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for b in set(range(16)) - {own}:
        os.rename(f"{tmp_out}/campaigns/batch_id=-1/bucket={b}", f"{hidden}/{b}")
    later = one.withColumns({"scraped_at": F.col("scraped_at") + F.expr("INTERVAL 900 DAYS"), "pledged": F.lit(123456.0)})
    assert apply_batch(later, tmp_out, 0) == [own]
    assert read_track_records(spark, tmp_out).count() == projects.select("campaign_id").distinct().count()
    assert apply_batch(later, tmp_out, 1) == []


def test_a_table_of_one_file_streams_like_a_folder(spark, tmp_out):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001/drafts.parquet"
    assert os.path.isfile(source)
    spark.read.parquet(source).repartition(2).write.parquet(f"{tmp_out}/drafts.parquet")
    for i, path in enumerate((source, f"{tmp_out}/drafts.parquet")):
        query = (jobs.file_stream(spark, path).writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", f"{tmp_out}/ck{i}").start(f"{tmp_out}/out{i}"))
        query.awaitTermination()
        assert spark.read.parquet(f"{tmp_out}/out{i}").count() == spark.read.parquet(source).count()
