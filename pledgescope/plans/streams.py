"""Streaming jobs over the table folder: each runs its stream to the end of the
available input (restartable from its checkpoint) and returns the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgescope.session import output_path
from pledgescope.sources.tables import read_table, table_path
from pledgescope.streaming import jobs
from pledgescope.streaming.track_records import stream_creator_history


def stream_validate_drafts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drafts validated as a stream: valid ones appended onward, invalid ones quarantined."""
    root = output_path(spark, "draft_stream", out_dir)
    return jobs.stream_validate_drafts(spark, table_path(data_dir, "drafts"), read_table(spark, data_dir, "taxonomy"),
                                       root, root + "/_checkpoint")


def latest_response_per_draft_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newest usable scorer reply per draft, kept by a streaming keyed upsert."""
    root = output_path(spark, "reply_stream", out_dir)
    return jobs.stream_latest_replies(spark, table_path(data_dir, "score_responses"), root, root + "/_checkpoint")


def stream_refresh_snapshot_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot table upserted from a stream of later scrape records."""
    root = output_path(spark, "snapshot_stream", out_dir)
    return jobs.stream_refresh_snapshot(spark, read_table(spark, data_dir, "projects"),
                                        table_path(data_dir, "project_updates"), root, root + "/_checkpoint")


def stream_creator_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Creators' track records kept current by a stream of later scrape records."""
    root = output_path(spark, "creator_stream", out_dir)
    return stream_creator_history(spark, read_table(spark, data_dir, "projects"),
                                  table_path(data_dir, "project_updates"), root, root + "/_checkpoint")
