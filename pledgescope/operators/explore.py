"""Explore: search, facet and range filters, sorting and paging.

Paging never sorts the whole table through one task. A page near either end
is a per-task top-k (``TakeOrderedAndProject``) in the given or the reversed
order; a page deep in the middle uses positions computed with a range
partitioned sort plus per-partition offsets (``with_positions``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.functions.formatting import fixed_decimals
from pledgescope.functions.periods import launched_window
from pledgescope.operators.catalog import subcategories_for
from pledgescope.sources.catalog import not_sentinel

PAGE_SIZE = 10
# Pages whose rows lie within this many rows of either end of the sorted
# result are served by a bounded top-k, which sends at most so many rows of each
# task to one task; deeper pages use global positions.
TOP_K_LIMIT = 1_000

# Explore's sort orders: (column, descending). NULLs sort last in all of them;
# an unknown name falls back to popularity.
SORT_ORDERS = {
    "popularity": ("popularity", True),
    "newest": ("launched_at", True),
    "oldest": ("launched_at", False),
    "mostfunded": ("pledged", True),
    "mostbacked": ("backer_count", True),
    "enddate": ("deadline_at", True),
}


@dataclass(frozen=True)
class SortKey:
    column: str
    descending: bool
    nulls_last: bool = True

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()

    def reversed(self) -> "SortKey":
        return SortKey(self.column, not self.descending, not self.nulls_last)


def sort_keys(df: DataFrame, order: str | None) -> list[SortKey]:
    """Sort keys for an Explore order, plus ascending id (and sighting) tie-breaks."""
    column, desc = SORT_ORDERS.get(order or "popularity", SORT_ORDERS["popularity"])
    keys = [SortKey(column, desc), SortKey("campaign_id", False)]
    if "scraped_at" in df.columns:
        keys.append(SortKey("scraped_at", False))
    return keys


def search(df: DataFrame, pattern: str | None) -> DataFrame:
    """Unanchored regex on name, creator, category or subcategory, case-insensitive
    for all Unicode letters. The pattern is trimmed; empty means no filter. A NULL
    column does not block a match in another."""
    text = (pattern or "").strip()
    if not text:
        return df
    rx = "(?iU)" + text
    hit = None
    for c in ("project_name", "creator", "category", "subcategory"):
        term = F.coalesce(F.col(c).rlike(rx), F.lit(False))
        hit = term if hit is None else hit | term
    return df.filter(hit)


def filter_in(df: DataFrame, column: str, values: Iterable[str] | None, lower: bool = False) -> DataFrame:
    """Membership filter; ``None`` or empty means no filter. With ``lower`` both
    sides are lower-cased (no trimming)."""
    vals = list(values or [])
    if not vals:
        return df
    if lower:
        return df.filter(F.lower(F.col(column)).isin([v.lower() for v in vals]))
    return df.filter(F.col(column).isin(vals))


def filter_range(df: DataFrame, column: str, bounds: tuple[float, float] | None) -> DataFrame:
    """Closed range; a NULL value fails. ``None`` means no filter."""
    if bounds is None:
        return df
    lo, hi = bounds
    return df.filter(F.col(column).between(F.lit(float(lo)), F.lit(float(hi))))


def clamp_range(requested: tuple | None, bounds: tuple[float, float]) -> tuple[float, float]:
    """Clamp a requested range into catalog bounds; unset or malformed becomes the
    bounds, and ``lo > hi`` sets ``lo = hi``."""
    blo, bhi = float(bounds[0]), float(bounds[1])
    try:
        lo, hi = (float(requested[0]), float(requested[1])) if requested is not None else (blo, bhi)
    except (TypeError, ValueError, IndexError):
        lo, hi = blo, bhi
    if math.isnan(lo) or math.isnan(hi):
        lo, hi = blo, bhi
    lo, hi = min(max(lo, blo), bhi), min(max(hi, blo), bhi)
    if lo > hi:
        lo = hi
    return lo, hi


@dataclass
class ExploreRequest:
    """One Explore request. ``None`` in a facet means "All"."""

    search: str | None = None
    categories: list[str] | None = None
    subcategories: list[str] | None = None
    countries: list[str] | None = None
    states: list[str] | None = None
    pledged: tuple | None = None
    goal: tuple | None = None
    raised: tuple | None = None
    launched_months: int | None = None
    as_of: str | None = None
    sort: str = "popularity"
    page: int = 1
    page_size: int = PAGE_SIZE


def within_categories(req: ExploreRequest, taxonomy: DataFrame) -> ExploreRequest:
    """The request without chosen subcategories that lie outside its chosen
    categories; if none is left, all subcategories count."""
    if not req.categories or not req.subcategories:
        return req
    # At most the chosen names come back.
    kept = subcategories_for(taxonomy, req.categories).filter(F.col("subcategory").isin(req.subcategories)).collect()
    return replace(req, subcategories=[r.subcategory for r in kept] or None)


def apply_filters(df: DataFrame, req: ExploreRequest, bounds: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """All Explore filters combined with AND. With ``bounds`` every range is
    clamped into the catalog bounds and always applied (so NULL amounts drop)."""
    ranges = {"pledged": req.pledged, "goal": req.goal, "raised_pct": req.raised}
    if bounds is not None:
        key = {"pledged": "pledged", "goal": "goal", "raised_pct": "raised"}
        ranges = {c: clamp_range(r, bounds[key[c]]) for c, r in ranges.items()}
    out = search(df, req.search)
    out = filter_in(out, "category", req.categories)
    out = filter_in(out, "subcategory", req.subcategories)
    out = filter_in(out, "country", req.countries)
    out = filter_in(out, "state", req.states, lower=True)
    for column, rng in ranges.items():
        out = filter_range(out, column, rng)
    if req.launched_months:
        out = out.filter(launched_window(req.as_of, req.launched_months))
    return out


# Catalog list of options -> the snapshot column and the request's field it filters.
FACETS = {"categories": "category", "subcategories": "subcategory", "countries": "country", "states": "state"}


def facet_counts(df: DataFrame, facet_values: DataFrame, req: ExploreRequest,
                 bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """For every filter option, how many campaigns ``req`` would match with that option chosen.

    An option is counted under the request's search, ranges, period and selections in the
    other facets; a selection in its own facet is ignored. States compare lower-cased.
    All facets are counted in one pass over ``df``.
    """
    def chosen(facet: str) -> Column:
        values = getattr(req, facet)
        if not values:
            return F.lit(True)
        if facet == "states":
            return F.lower("state").isin([v.lower() for v in values])
        return F.col(FACETS[facet]).isin(values)

    def option(facet: Column, value: Column) -> Column:
        return F.when(facet == "states", F.lower(value)).otherwise(value)

    open_request = replace(req, categories=None, subcategories=None, countries=None, states=None)
    cells = []
    for facet, column in FACETS.items():
        others = F.lit(True)
        for other in FACETS:
            if other != facet:
                others = others & F.coalesce(chosen(other), F.lit(False))
        cells.append(F.when(others, F.struct(F.lit(facet).alias("facet"), option(F.lit(facet), F.col(column)).alias("option"))))
    counts = (apply_filters(df, open_request, bounds).select(F.explode(F.array(*cells)).alias("o"))
              .filter("o.option IS NOT NULL").groupBy("o.facet", "o.option").agg(F.count(F.lit(1)).alias("campaigns")))
    options = (facet_values.filter(F.col("facet").isin(list(FACETS)) & not_sentinel("value"))
               .select("facet", "value", option(F.col("facet"), F.col("value")).alias("option")))
    return (options.join(counts, ["facet", "option"], "left")
            .select("facet", "value", F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns")))


def pages_of(rows: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """The ids of listed rows (``position``, ``campaign_id``), a row for each page."""
    page = (F.floor((F.col("position") - 1) / size) + 1).cast("bigint")
    return (rows.groupBy(page.alias("page"))
            .agg(F.min("position").alias("first_position"), F.max("position").alias("last_position"),
                 F.sort_array(F.collect_list(F.struct("position", "campaign_id"))).alias("rows"))
            .select("page", "first_position", "last_position", F.col("rows.campaign_id").alias("campaign_ids")))


def file_ranges(listing: DataFrame) -> DataFrame:
    """``(file, first, last)``: the positions in each file of a written listing."""
    return (listing.groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.min("position").alias("first"), F.max("position").alias("last")))


def count_matches(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row: matching ``rows`` and ``pages = max(1, ceil(rows / page_size))``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(page_size))).cast("bigint").alias("pages"))


def with_positions(df: DataFrame, keys: list[SortKey]) -> DataFrame:
    """``df`` with a 1-based ``position`` in sort order, computed without a
    single-partition window.

    The sort range-partitions the rows; each row records its partition and its
    index inside it, the result is checkpointed to the shared checkpoint folder
    (freezing that layout), and a prefix sum over per-partition counts (one row
    per partition, so a bounded broadcast) turns local indexes into positions.
    """
    tagged = (df.orderBy(*[k.expr() for k in keys])
                .select("*", F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_mono"))
                .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    out = tagged.join(F.broadcast(offsets), "_part").select(
        "*", (F.col("_before") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias("position"))
    return out.drop("_part", "_mono", "_first", "_before")


def _top_with_positions(df: DataFrame, keys: list[SortKey], start: int, count: int) -> DataFrame:
    """Rows at positions ``start+1 .. start+count`` by a bounded top-k."""
    order = [k.expr() for k in keys]
    top = df.orderBy(*order).offset(start).limit(count) if start else df.orderBy(*order).limit(count)
    return top.select("*", (F.row_number().over(Window.orderBy(*order)) + F.lit(start))
                      .cast("bigint").alias("position"))


def rows_at(df: DataFrame, keys: list[SortKey], first: int, last: int, total: int) -> DataFrame:
    """Rows at 1-based positions ``first..last`` of ``df`` sorted by ``keys``."""
    if last < first:
        return _top_with_positions(df, keys, 0, 1).limit(0)
    if last <= TOP_K_LIMIT:
        return _top_with_positions(df, keys, first - 1, last - first + 1)
    tail = total - first + 1
    if tail <= TOP_K_LIMIT:
        rev = [k.reversed() for k in keys]
        top = df.orderBy(*[k.expr() for k in rev]).limit(tail)
        ranked = top.select("*", (F.lit(total + 1) - F.row_number().over(
            Window.orderBy(*[k.expr() for k in rev]))).cast("bigint").alias("position"))
        return ranked.filter(F.col("position") <= last)
    ranked = with_positions(df, keys)
    return ranked.filter(F.col("position").between(first, last))


def paginate(df: DataFrame, keys: list[SortKey], page: int, size: int = PAGE_SIZE) -> DataFrame:
    """One page of the sorted rows with ``position``. The page is clamped to
    ``[1, pages]``, so a page past the end returns the last page."""
    total = df.count()
    pages = max(1, math.ceil(total / size))
    page = min(max(int(page), 1), pages)
    first = (page - 1) * size + 1
    last = min(page * size, total)
    return rows_at(df, keys, first, last, total)


def first_page_all_sorts(df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """The first page under each of the six sort orders as
    ``(sort_order, position, campaign_id)``; six bounded top-k plans."""
    parts = []
    for name in SORT_ORDERS:
        keys = sort_keys(df, name)
        page = _top_with_positions(df.select("campaign_id", *{k.column for k in keys} - {"campaign_id"}),
                                   keys, 0, size)
        parts.append(page.select(F.lit(name).alias("sort_order"), F.col("position").cast("int").alias("position"),
                                 "campaign_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def listing_report(df: DataFrame) -> DataFrame:
    """Display strings of the Explore table for every row.

    Pledged is truncated toward zero with thousands separators; dates are
    ``yyyy-MM-dd``; popularity has six decimals; long links are cut to 57
    characters plus ``...``; the state slug is lower-case with hyphens.
    """
    na = F.lit("N/A")
    whole = F.col("pledged").try_cast("bigint")
    link = F.when(F.col("link").isNull() | (F.col("link") == ""), F.lit("#")).otherwise(F.col("link"))
    pop = F.col("popularity")
    pop_text = (F.when(pop.isNull(), na)
                .when(F.isnan(pop), F.lit("nan"))
                .when(pop == float("inf"), F.lit("inf"))
                .when(pop == float("-inf"), F.lit("-inf"))
                .otherwise(fixed_decimals(pop, 6)))
    return df.select(
        "campaign_id",
        F.coalesce(F.col("project_name"), na).alias("name_text"),
        F.when(F.col("pledged").isNull() | whole.isNull(), na)
         .otherwise(F.concat(F.lit("$"), F.format_number(whole, 0))).alias("pledged_text"),
        F.coalesce(F.date_format("launched_at", "yyyy-MM-dd"), na).alias("launched_text"),
        F.coalesce(F.date_format("deadline_at", "yyyy-MM-dd"), na).alias("deadline_text"),
        pop_text.alias("popularity_text"),
        F.when(F.length(link) >= 60, F.concat(F.substring(link, 1, 57), F.lit("..."))).otherwise(link)
         .alias("link_text"),
        F.coalesce(F.replace(F.lower(F.col("state")), F.lit(" "), F.lit("-")), F.lit("unknown")).alias("state_slug"),
    )
