"""The campaign snapshot: schema checks and the projection every job uses."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Campaign columns and their Spark types, in output order.
CAMPAIGN_SCHEMA = [
    ("campaign_id", "bigint"),
    ("project_name", "string"),
    ("creator", "string"),
    ("category", "string"),
    ("subcategory", "string"),
    ("country", "string"),
    ("state", "string"),
    ("pledged", "double"),
    ("goal", "double"),
    ("raised_pct", "double"),
    ("launched_at", "timestamp_ntz"),
    ("deadline_at", "timestamp_ntz"),
    ("backer_count", "bigint"),
    ("popularity", "double"),
    ("link", "string"),
]
CAMPAIGN_COLUMNS = [name for name, _ in CAMPAIGN_SCHEMA]

# A scrape record carries two more columns: the stale display label and the
# time of the sighting.
SCRAPE_SCHEMA = CAMPAIGN_SCHEMA + [("pledged_label", "string"), ("scraped_at", "timestamp_ntz")]
SCRAPE_COLUMNS = [name for name, _ in SCRAPE_SCHEMA]

# Without these the Insights metrics cannot be computed at all.
REQUIRED_COLUMNS = ("category", "state", "pledged", "goal", "deadline_at")


class SnapshotSchemaError(ValueError):
    """The snapshot's columns cannot support the campaign projection."""


def check_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    names = df.columns
    if not names:
        raise SnapshotSchemaError("the snapshot has no columns")
    dupes = sorted(n for n, c in Counter(names).items() if c > 1)
    if dupes:
        raise SnapshotSchemaError(f"duplicate column names: {dupes}")
    missing = [c for c in required if c not in names]
    if missing:
        raise SnapshotSchemaError(f"required columns missing: {missing}")


def _typed(name: str, have: str, want: str) -> Column:
    """A column of a raw snapshot as ``want``: dates may come as text, NULL if it isn't
    one, and deadlines as microseconds since 1970-01-01 UTC."""
    if want == "timestamp_ntz" and have in ("bigint", "int"):
        return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, CAST({name} / 1000000BD AS DECIMAL(18,6)))")
    return F.col(name).try_cast(want) if have == "string" else F.col(name).cast(want)


def conform_campaigns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a raw snapshot to the campaign columns.

    Fails on duplicate names or a missing required column; other missing
    columns become typed NULLs. Values are copied unchanged, or read as the
    campaign type where a raw file has another; ``keep`` names
    extra input columns (such as ``scraped_at``) to carry along.
    """
    check_columns(raw)
    types = dict(raw.dtypes)
    if all(types.get(n) == t for n, t in CAMPAIGN_SCHEMA):
        return raw.select(*CAMPAIGN_COLUMNS, *[n for n in keep if n in types])
    present = set(raw.columns)
    cols = [_typed(n, types[n], t).alias(n) if n in present else F.lit(None).cast(t).alias(n)
            for n, t in CAMPAIGN_SCHEMA]
    cols += [F.col(n) for n in keep if n in present]
    return raw.select(*cols)
