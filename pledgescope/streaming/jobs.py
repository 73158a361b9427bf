"""Streaming jobs: validate drafts as they arrive, keep the newest usable reply
per draft, and upsert later scrape records into the snapshot."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.operators import drafts as drafts_ops
from pledgescope.operators.snapshot import latest_sightings
from pledgescope.sources.responses import decode_responses
from pledgescope.sources.snapshot import SCRAPE_COLUMNS
from pledgescope.sources.tables import read_written

# Change sets that may wait before they are folded into the base.
FOLD_AFTER = 20


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _write_base(rows: DataFrame, table_root: str, through: int) -> None:
    root, name = table_root.rstrip("/"), f"base-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{root}/{name}")
    (rows.sparkSession.createDataFrame([(name, through)], "base string, through bigint")
     .coalesce(1).write.mode("append").parquet(f"{root}/bases"))


def _base(spark: SparkSession, table_root: str) -> tuple[str, int] | None:
    """Folder of the newest complete base and the last batch it holds, if the table has one."""
    root = table_root.rstrip("/")
    newest = (read_written(spark, f"{root}/bases", "base string, through bigint")
              .orderBy(F.desc("through"), "base").first())
    return newest and (f"{root}/{newest.base}", newest.through)


def file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of part files, as a stream of its files."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A plain path must be a folder here; a pattern that fits only this name may be a file too.
    folder, _, name = source.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Drafts
# ---------------------------------------------------------------------------
def validate_draft_stream(drafts: DataFrame, taxonomy: DataFrame, out_root: str, checkpoint: str):
    """Start a query that validates each arriving draft alone: valid drafts are
    appended to ``<out_root>/valid``, invalid ones with reasons to
    ``<out_root>/quarantine``. Runs until the available input is processed."""
    root = out_root.rstrip("/")

    def batch(df: DataFrame, batch_id: int) -> None:
        checked = drafts_ops.validate_drafts(df, taxonomy).persist()
        _write_batch(checked.filter("is_valid"), f"{root}/valid", batch_id)
        _write_batch(checked.filter("NOT is_valid"), f"{root}/quarantine", batch_id)
        checked.unpersist()

    return (drafts.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_validated_drafts(spark: SparkSession, out_root: str) -> DataFrame:
    root = out_root.rstrip("/")
    schema = "submission_id bigint, missing_fields array<string>, invalid_fields array<string>, is_valid boolean"
    return read_written(spark, f"{root}/valid", schema).unionByName(
        read_written(spark, f"{root}/quarantine", schema))


def stream_validate_drafts(spark: SparkSession, source: str, taxonomy: DataFrame, out_root: str,
                           checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Validate every file of the draft table ``source`` as a stream and return
    the valid and quarantined drafts together."""
    run_to_end(validate_draft_stream(file_stream(spark, source, max_files), taxonomy, out_root, checkpoint))
    return read_validated_drafts(spark, out_root)


# ---------------------------------------------------------------------------
# Scorer replies
# ---------------------------------------------------------------------------
_REPLY_FIELDS = ["response_id", "received_at", "success_probability", "predicted_outcome"]


def latest_reply_stream(replies: DataFrame, out_root: str, checkpoint: str, fold_after: int = FOLD_AFTER):
    """Keyed upsert of the newest usable reply per draft. A streaming
    aggregation holds the current best reply per ``submission_id`` in the
    checkpointed state store; each micro-batch emits the keys it changed.

    After every ``fold_after`` batches the changes are folded into a new base, so that
    reads never merge more than that. A batch repeated after a restart changes nothing."""
    usable = decode_responses(replies).filter(F.col("error").isNull())
    best = usable.groupBy("submission_id").agg(
        F.max_by(F.struct(*_REPLY_FIELDS), F.struct("received_at", "response_id")).alias("r"))
    root = out_root.rstrip("/")

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(df.select("submission_id", *[F.col(f"r.{c}").alias(c) for c in _REPLY_FIELDS]),
                     f"{root}/changes", batch_id)
        base = _base(df.sparkSession, root)
        if batch_id - (base[1] if base else -1) >= fold_after:
            _write_base(read_latest_replies(df.sparkSession, root), root, batch_id)

    return (best.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_latest_replies(spark: SparkSession, out_root: str) -> DataFrame:
    """The keyed table: per draft, the newest reply of the base and the changes after it."""
    fields = ("submission_id bigint, response_id bigint, received_at timestamp_ntz, "
              "success_probability double, predicted_outcome string")
    root = out_root.rstrip("/")
    replies, base = read_written(spark, f"{root}/changes", f"{fields}, batch_id bigint"), _base(spark, root)
    if base:
        path, through = base
        replies = replies.filter(F.col("batch_id") > through).drop("batch_id").unionByName(spark.read.schema(fields).parquet(path))
    picked = replies.groupBy("submission_id").agg(
        F.max_by(F.struct(*_REPLY_FIELDS), F.struct("received_at", "response_id")).alias("r"))
    return picked.select("submission_id", *[F.col(f"r.{c}").alias(c) for c in _REPLY_FIELDS])


def stream_latest_replies(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          max_files: int | None = None, fold_after: int = FOLD_AFTER) -> DataFrame:
    """Stream every file of the reply table ``source`` into the keyed table and return it."""
    run_to_end(latest_reply_stream(file_stream(spark, source, max_files), out_root, checkpoint, fold_after))
    return read_latest_replies(spark, out_root)


# ---------------------------------------------------------------------------
# Snapshot upserts
# ---------------------------------------------------------------------------
def init_snapshot_table(snapshot: DataFrame, table_root: str, through: int = -1) -> None:
    """Make ``snapshot`` (one row per campaign, its latest sighting) the table's base.

    It stands for all change sets up to batch ``through``. The base goes to a folder of
    its own; the table names it only once it is complete, so that a stop on the way
    leaves nothing that counts."""
    _write_base(latest_sightings(snapshot).select(*SCRAPE_COLUMNS), table_root, through)


def snapshot_upsert_stream(updates: DataFrame, table_root: str, checkpoint: str, fold_after: int = FOLD_AFTER):
    """Upsert each micro-batch of scrape records: the batch is reduced to its
    latest sighting per campaign and stored as that batch's change set; the
    table is the base plus the change sets after it, resolved by latest sighting.

    After every ``fold_after`` batches the stream folds them into a new base, so that
    reads never merge more than that. A batch repeated after a restart changes nothing."""
    root = table_root.rstrip("/")

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(latest_sightings(df).select(*SCRAPE_COLUMNS), f"{root}/changes", batch_id)
        if batch_id - _base(df.sparkSession, root)[1] >= fold_after:
            init_snapshot_table(read_snapshot_table(df.sparkSession, root), root, through=batch_id)

    return (updates.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _base_and_changes(spark: SparkSession, table_root: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the newest base, and those of the change sets after it with their ``batch_id``."""
    path, through = _base(spark, table_root)
    base = spark.read.parquet(path)
    fields = ", ".join(f"{name} {kind}" for name, kind in base.dtypes)
    changes = read_written(spark, f"{table_root.rstrip('/')}/changes", f"{fields}, batch_id bigint")
    return base, changes.filter(F.col("batch_id") > through)


def read_snapshot_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Current snapshot: per campaign the latest sighting over the base and the
    change sets after it, a change winning a tie with the base."""
    base, changes = _base_and_changes(spark, table_root)
    return latest_sightings(base, changes).select(*SCRAPE_COLUMNS)


def stream_refresh_snapshot(spark: SparkSession, snapshot: DataFrame, source: str, table_root: str,
                            checkpoint: str, max_files: int | None = None,
                            fold_after: int = FOLD_AFTER) -> DataFrame:
    """Seed the table from ``snapshot`` if new, stream every file of ``source`` into it, return it."""
    if not _base(spark, table_root):
        init_snapshot_table(snapshot, table_root)
    run_to_end(snapshot_upsert_stream(file_stream(spark, source, max_files), table_root, checkpoint, fold_after))
    return read_snapshot_table(spark, table_root)
