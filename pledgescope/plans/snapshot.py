"""Snapshot jobs: load and refresh the campaign snapshot, audit repeats,
creators' track records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgescope.operators import campaign_checks
from pledgescope.operators import snapshot as ops
from pledgescope.plans.common import publish, write_table
from pledgescope.session import output_path
from pledgescope.sources.snapshot import SCRAPE_COLUMNS
from pledgescope.sources.tables import read_table

REFRESH_SNAPSHOT_SQL = f"""
SELECT {', '.join(SCRAPE_COLUMNS)} FROM (
  SELECT *, 0 AS src FROM projects UNION ALL SELECT *, 1 AS src FROM project_updates)
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY scraped_at DESC, src DESC) = 1
"""

DUPLICATE_CAMPAIGN_AUDIT_SQL = """
WITH v AS (SELECT campaign_id, count(*) AS versions FROM (SELECT DISTINCT * FROM projects) GROUP BY campaign_id),
r AS (SELECT campaign_id, count(*) AS rows, min(scraped_at) AS f, max(scraped_at) AS l FROM projects
      GROUP BY campaign_id HAVING count(*) >= 2)
SELECT r.campaign_id, r.rows::BIGINT AS rows, v.versions::BIGINT AS versions, r.f AS first_scraped_at,
       r.l AS last_scraped_at
FROM r JOIN v USING (campaign_id)
"""

CREATOR_HISTORY_SQL = """
WITH rec AS (SELECT * FROM projects
             QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY scraped_at DESC) = 1)
SELECT a.campaign_id, a.creator, count(b.campaign_id)::BIGINT AS previous_count,
  count(b.campaign_id) FILTER (WHERE lower(b.state) = 'successful')::BIGINT AS previous_successes,
  CASE WHEN count(b.campaign_id) = 0 THEN 0.0
       ELSE (count(b.campaign_id) FILTER (WHERE lower(b.state) = 'successful'))::DOUBLE / count(b.campaign_id) END
       AS previous_success_rate,
  coalesce(avg(b.pledged), 0.0) AS previous_mean_pledged, coalesce(avg(b.goal), 0.0) AS previous_mean_goal
FROM rec a LEFT JOIN rec b
  ON a.creator = b.creator AND b.deadline_at < a.launched_at AND b.campaign_id <> a.campaign_id
GROUP BY a.campaign_id, a.creator
"""


FUNDING_PROGRESS_SQL = """
WITH s AS (SELECT *, 0 AS src FROM projects UNION ALL SELECT *, 1 AS src FROM project_updates),
d AS (SELECT campaign_id, scraped_at::DATE AS day, state, pledged, backer_count FROM s
      QUALIFY row_number() OVER (PARTITION BY campaign_id, scraped_at::DATE ORDER BY scraped_at DESC, src DESC) = 1)
SELECT *, pledged - lag(pledged) OVER w AS pledged_gain, backer_count - lag(backer_count) OVER w AS backers_gain
FROM d WINDOW w AS (PARTITION BY campaign_id ORDER BY day)
"""

REFRESHED_CREATOR_HISTORY_SQL = f"""
WITH m AS ({REFRESH_SNAPSHOT_SQL}), c AS ({CREATOR_HISTORY_SQL.replace('projects', 'm')}) SELECT * FROM c
"""

REFRESH_HISTORY_SQL = f"""
WITH m AS ({REFRESH_SNAPSHOT_SQL}), c AS ({CREATOR_HISTORY_SQL.replace('projects', 'm')})
SELECT * FROM history
UNION ALL BY NAME
SELECT campaign_id, (lower(state) = 'successful')::INT AS state, category AS raw_category,
  subcategory AS raw_subcategory, country AS raw_country, goal AS funding_goal,
  floor((epoch_us(deadline_at) - epoch_us(launched_at)) / 86400e6 + 0.5)::INT AS campaign_duration,
  previous_count::INT AS previous_projects_count, previous_success_rate,
  previous_mean_pledged AS previous_pledged, previous_mean_goal AS previous_funding_goal
FROM m JOIN c USING (campaign_id)
WHERE lower(state) IN ('successful', 'failed') AND campaign_id NOT IN (SELECT campaign_id FROM history)
"""

VALIDATE_CAMPAIGNS_SQL = """
WITH c AS (SELECT facet, value FROM facet_values WHERE NOT starts_with(value, 'All ')),
p AS (SELECT DISTINCT campaign_id, scraped_at, [
  CASE WHEN category IS NULL OR category NOT IN (SELECT value FROM c WHERE facet = 'categories') THEN 'category' END,
  CASE WHEN country IS NULL OR country = '' THEN 'country' END,
  CASE WHEN state IS NULL OR lower(state) NOT IN (SELECT lower(value) FROM c WHERE facet = 'states') THEN 'state' END,
  CASE WHEN pledged IS NULL OR isnan(pledged) OR pledged < 0 THEN 'pledged' END,
  CASE WHEN goal IS NULL OR isnan(goal) OR goal < 1 THEN 'goal' END,
  CASE WHEN raised_pct IS NULL OR isnan(raised_pct) OR raised_pct < 0 THEN 'raised_pct' END,
  CASE WHEN launched_at IS NULL THEN 'launched_at' END,
  CASE WHEN deadline_at IS NULL OR deadline_at < launched_at THEN 'deadline_at' END,
  CASE WHEN link IS NULL OR NOT regexp_matches(link, '^https?://') THEN 'link' END] AS found FROM projects)
SELECT campaign_id, scraped_at, list_filter(found, lambda x: x IS NOT NULL) AS problems FROM p
"""


def validate_campaigns_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every record of the snapshot before it is published; copies of a record count once.

    Records with problems go to the table ``campaign_quarantine`` with all their columns and
    the reasons, and the number of records per problem to ``campaign_problems``."""
    checked = campaign_checks.validate_campaigns(read_table(spark, data_dir, "projects"), read_table(spark, data_dir, "facet_values"))
    failed = publish(spark, checked.filter(F.size("problems") > 0).dropDuplicates(["campaign_id", "scraped_at"]),
                     "campaign_quarantine", out_dir)
    publish(spark, campaign_checks.problem_counts(failed), "campaign_problems", out_dir)
    return checked.select("campaign_id", "scraped_at", "problems").distinct()


def refresh_snapshot_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge later scrape records into the snapshot (latest sighting wins, an
    update wins a tie), write it clustered by ``campaign_id`` and write counts of
    inserted, replaced and ignored update rows beside it."""
    snapshot, updates = read_table(spark, data_dir, "projects"), read_table(spark, data_dir, "project_updates")
    path = output_path(spark, "snapshot", out_dir)
    # The merge leaves each campaign in one task; sorting there clusters the files.
    result = write_table(ops.latest_sightings(snapshot, updates).sortWithinPartitions("campaign_id"), path)
    write_table(ops.refresh_counts(snapshot, updates).coalesce(1), path + "_counts")
    return result


def funding_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day funding of each campaign over all its scrape records."""
    return ops.funding_progress(read_table(spark, data_dir, "projects"), read_table(spark, data_dir, "project_updates"))


def refresh_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history store with the campaigns that have finished since, written as a table."""
    history = read_table(spark, data_dir, "history")
    records = refresh_snapshot_job(spark, data_dir, out_dir)
    return publish(spark, history.unionByName(ops.newly_finished(records, history)), "history", out_dir)


def duplicate_campaign_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign ids the scrape delivered more than once."""
    return ops.duplicate_campaign_audit(read_table(spark, data_dir, "projects").select(*SCRAPE_COLUMNS))


def creator_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's creator track record from campaigns that ended before it launched."""
    needed = ["campaign_id", "creator", "state", "pledged", "goal", "launched_at", "deadline_at"]
    records = ops.latest_records(read_table(spark, data_dir, "projects"), needed + ["scraped_at"])
    # The records feed three branches; checkpointing them once (to the shared
    # checkpoint folder) keeps the scan and dedupe from running three times.
    return ops.creator_history(records.select(*needed).checkpoint(eager=True))
