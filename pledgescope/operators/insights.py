"""Insights: period KPIs, trends, goal histogram and leaderboards.

Every metric is an aggregate that Spark splits into a partial aggregation per
task and a final merge, so a category or country holding a large share of the
rows costs one partial row per task, never a hot shuffle partition. Periods
are conditional aggregates over one scan instead of one scan per period.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgescope.functions.joins import broadcast_if_small
from pledgescope.functions.metrics import (
    decided_rate_sql, headline_rate_sql, kpi_change_sql, metric_aggs, trend_change_sql)
from pledgescope.functions.periods import Periods, started_or_ended_window

# Goal histogram bins: label, lower bound (inclusive), in display order.
GOAL_BINS = [
    ("<$1k", None),
    ("$1k-$10k", 1_000.0),
    ("$10k-$100k", 10_000.0),
    ("$100k-$1m", 100_000.0),
    (">$1m", 1_000_000.0),
]


def filter_categories(df: DataFrame, categories: Iterable[str] | None) -> DataFrame:
    """Case-sensitive category membership; ``None`` or empty means no filter."""
    cats = list(categories or [])
    return df.filter(F.col("category").isin(cats)) if cats else df


def valid_selection(categories: Iterable[str] | None, catalog: DataFrame) -> list[str]:
    """The chosen categories that ``catalog`` lists; empty, meaning all, if none of them is.

    Reads at most one row per chosen category."""
    cats = list(categories or [])
    if not cats:
        return []
    listed = {r.category for r in catalog.filter(F.col("category").isin(cats)).select("category").distinct().collect()}
    return [c for c in cats if c in listed]


def known_categories(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose category is in ``catalog`` (column ``category``); all rows
    when the catalog is empty. A NULL category never matches."""
    if catalog.limit(1).count() == 0:
        return df
    return df.join(broadcast_if_small(catalog.select("category").distinct()), "category", "left_semi")


def tag_periods(df: DataFrame, periods: Periods) -> DataFrame:
    """Rows whose deadline lies in the current or previous period, with ``period``."""
    return (df.filter(periods.in_either("deadline_at"))
              .withColumn("period", F.when(periods.is_current("deadline_at"), F.lit("current"))
                                     .otherwise(F.lit("previous"))))


def overall_metrics(df: DataFrame) -> DataFrame:
    """One row of campaigns, pledged, successful and failed over all of ``df``."""
    return df.agg(*metric_aggs())


def grouped_metrics(df: DataFrame, by: str = "category") -> DataFrame:
    """The metrics per non-NULL ``by`` value, with the decided-campaign rate."""
    return (df.filter(F.col(by).isNotNull())
              .groupBy(by).agg(*metric_aggs())
              .withColumn("success_rate", F.expr(decided_rate_sql("successful_campaigns", "failed_campaigns"))))


def period_aggs(periods: Periods) -> list[Column]:
    """The metrics of the current (``c_``) and the previous (``p_``) period."""
    return [*metric_aggs(periods.sql("current"), "c_"), *metric_aggs(periods.sql("previous"), "p_")]


def kpi_rows(totals: DataFrame, all_time: bool = False, keys: Iterable[str] = ()) -> DataFrame:
    """Four KPI rows ``(metric, current, previous, change)`` for each row of ``period_aggs`` totals.

    The headline success rate divides by all campaigns and changes in points.
    ``keys`` are columns to carry along.
    """
    cols = [e for side in ("c_", "p_") for e in (
        f"CAST({side}total_campaigns AS DOUBLE) AS {side}n", f"CAST({side}total_pledged AS DOUBLE) AS {side}p",
        f"CAST({side}successful_campaigns AS DOUBLE) AS {side}s",
        f"{headline_rate_sql(side + 'successful_campaigns', side + 'total_campaigns')} AS {side}r")]
    null = "CAST(NULL AS DOUBLE)"
    if all_time:
        previous = {"n": "0D", "p": null, "s": "0D", "r": null}
        change = {k: null for k in "npsr"}
    else:
        previous = {k: f"p_{k}" for k in "npsr"}
        change = {k: kpi_change_sql(f"c_{k}", f"p_{k}") for k in "nps"}
        change["r"] = "CAST(c_r - p_r AS DOUBLE)"
    rows = ", ".join(f"struct('{name}' AS metric, c_{k} AS current, {previous[k]} AS previous, {change[k]} AS change)"
                     for name, k in (("total_campaigns", "n"), ("total_pledged", "p"),
                                     ("successful_campaigns", "s"), ("success_rate", "r")))
    return totals.selectExpr(*keys, *cols).selectExpr(*keys, f"inline(array({rows}))")


def kpi_summary(df: DataFrame, periods: Periods) -> DataFrame:
    """Four KPI rows ``(metric, current, previous, change)``.

    One global aggregate computes both periods, so the result has four rows
    even when no campaign falls in either period.
    """
    return kpi_rows(df.filter(periods.in_either("deadline_at")).agg(*period_aggs(periods)), periods.all_time)


def bin_counts(where: str) -> list[Column]:
    """Goals above 0 among rows that meet ``where``, counted per left-closed bin."""
    counts = []
    for i, (_, lo) in enumerate(GOAL_BINS):
        hi = GOAL_BINS[i + 1][1] if i + 1 < len(GOAL_BINS) else None
        cond = f"({where}) AND goal > 0" + (f" AND goal >= {lo}D" if lo is not None else "") \
            + (f" AND goal < {hi}D" if hi is not None else "")
        counts.append(F.expr(f"count_if({cond})").alias(f"b{i}"))
    return counts


def bin_rows(totals: DataFrame) -> DataFrame:
    """The counts of ``bin_counts`` as five rows."""
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("bin"), F.lit(i + 1).alias("bin_order"),
                 F.col(f"b{i}").alias("campaigns"))
        for i, (label, _) in enumerate(GOAL_BINS)])).alias("r")).select("r.*")


def goal_distribution(df: DataFrame, periods: Periods) -> DataFrame:
    """Current-period goals above 0 in five left-closed bins; always five rows."""
    return bin_rows(df.filter(periods.is_current("deadline_at") & (F.col("goal") > 0))
                      .agg(*bin_counts(periods.sql("current"))))


def drill_down(df: DataFrame, categories: Iterable[str] | None) -> tuple[DataFrame, str]:
    """Group key for trend panels: the subcategory when exactly one category is
    chosen (its self-named subcategory dropped), else the category."""
    cats = list(categories or [])
    if len(cats) == 1:
        parent = cats[0]
        keyed = (df.filter(F.col("category") == parent)
                   .withColumn("name", F.col("subcategory"))
                   .filter(F.col("name").isNotNull() & (F.col("name") != parent)))
        return keyed, "subcategory"
    keyed = filter_categories(df, cats).withColumn("name", F.col("category"))
    return keyed.filter(F.col("name").isNotNull()), "category"


def _long(df: DataFrame, value_sql: dict[str, str], value_name: str) -> DataFrame:
    """One row per (metric, name) from wide per-name columns, NULL values dropped."""
    items = ", ".join(f"struct('{m}' AS metric, name, CAST({e} AS DOUBLE) AS {value_name})"
                      for m, e in value_sql.items())
    return df.selectExpr(f"inline(array({items}))").filter(F.col(value_name).isNotNull())


def trend_values(df: DataFrame, categories: Iterable[str] | None = None,
                 catalog: DataFrame | None = None) -> DataFrame:
    """All-time trend panel: ``(metric, name, value)`` per group.

    With no category chosen the groups are catalog categories only.
    """
    cats = list(categories or [])
    if not cats and catalog is not None:
        df = known_categories(df, catalog)
    keyed, _ = drill_down(df, cats)
    return value_rows(keyed.groupBy("name").agg(*metric_aggs(prefix="c_")))


def value_rows(totals: DataFrame) -> DataFrame:
    """``(metric, name, value)`` from the current (``c_``) metrics of each ``name``."""
    return _long(totals, {
        "total_campaigns": "c_total_campaigns",
        "total_pledged": "c_total_pledged",
        "successful_campaigns": "c_successful_campaigns",
        "success_rate": decided_rate_sql("c_successful_campaigns", "c_failed_campaigns"),
    }, "value")


def align_periods(df: DataFrame, periods: Periods, categories: Iterable[str] | None = None) -> DataFrame:
    """Per group, current and previous metrics side by side.

    One grouped aggregation computes both periods; a side with no rows is NULL
    in all four columns (never zero), so a group new in one period is not
    mistaken for a -100% change.
    """
    keyed, _ = drill_down(df.filter(periods.in_either("deadline_at")), categories)
    return side_by_side(keyed.groupBy("name").agg(*period_aggs(periods)))


def side_by_side(totals: DataFrame) -> DataFrame:
    """Current and previous metrics of each ``name``; a period without campaigns is NULL."""
    cols = ["name"]
    for side, out in (("c_", "cur_"), ("p_", "prev_")):
        present = f"{side}total_campaigns > 0"
        cols += [
            f"CASE WHEN {present} THEN {side}total_campaigns END AS {out}campaigns",
            f"CASE WHEN {present} THEN {side}total_pledged END AS {out}pledged",
            f"CASE WHEN {present} THEN {side}successful_campaigns END AS {out}successful",
            f"CASE WHEN {present} THEN {decided_rate_sql(side + 'successful_campaigns', side + 'failed_campaigns')}"
            f" END AS {out}success_rate",
        ]
    return totals.selectExpr(*cols)


def trend_changes(df: DataFrame, periods: Periods, categories: Iterable[str] | None = None) -> DataFrame:
    """Period trend panel: ``(metric, name, change)``; groups missing from a
    period and NULL changes give no row."""
    return change_rows(align_periods(df, periods, categories))


def change_rows(aligned: DataFrame) -> DataFrame:
    """``(metric, name, change)`` of the names with campaigns in both periods."""
    both = aligned.filter(F.col("cur_campaigns").isNotNull() & F.col("prev_campaigns").isNotNull())
    return _long(both, {
        "total_campaigns": trend_change_sql("cur_campaigns", "prev_campaigns"),
        "total_pledged": trend_change_sql("cur_pledged", "prev_pledged"),
        "successful_campaigns": trend_change_sql("cur_successful", "prev_successful"),
        "success_rate": "cur_success_rate - prev_success_rate",
    }, "change")


def funding_per_backer(df: DataFrame, periods: Periods, categories: Iterable[str] | None = None,
                       catalog: DataFrame | None = None) -> DataFrame:
    """Current-period ``sum(pledged) / sum(backers)`` per group (a ratio of sums)."""
    cats = list(categories or [])
    rows = df.filter(periods.is_current("deadline_at") & (F.col("backer_count") > 0)
                     & F.col("pledged").isNotNull())
    if not cats and catalog is not None:
        rows = known_categories(rows, catalog)
    keyed, _ = drill_down(rows, cats)
    keyed = keyed.filter(F.col("name") != "")
    return (keyed.groupBy("name")
                 .agg(F.sum("pledged").alias("p"), F.sum("backer_count").alias("b"))
                 .select("name", (F.col("p") / F.col("b")).alias("pledged_per_backer")))


def top_locations(df: DataFrame, periods: Periods, n: int = 5) -> DataFrame:
    """Countries with the most current-period campaigns; NULL and empty skipped."""
    counts = (df.filter(periods.is_current("deadline_at") & F.col("country").isNotNull()
                        & (F.col("country") != ""))
                .groupBy(F.col("country").alias("location")).agg(F.count(F.lit(1)).alias("campaigns")))
    return busiest(counts, n)


def busiest(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` locations with the most campaigns, ranked; ties by name."""
    top = counts.orderBy(F.desc("campaigns"), F.asc("location")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("campaigns"), F.asc("location")))
                      .cast("int").alias("rank"), "location", "campaigns")


def tie_breakers(df: DataFrame) -> list[Column]:
    """Stable ascending tie-break keys: campaign id, then sighting time if present."""
    keys = [F.asc("campaign_id")]
    if "scraped_at" in df.columns:
        keys.append(F.asc("scraped_at"))
    return keys


def top_funded(df: DataFrame, as_of, months: int | None, categories: Iterable[str] | None = None,
               n: int = 5) -> DataFrame:
    """Best-funded campaigns that started or ended in the period (``None``: ever), any state.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``n`` rows per task: no global sort.
    """
    cats = list(categories or [])
    rows = filter_categories(df, cats).filter(F.col("pledged").isNotNull())
    if months is not None:
        rows = rows.filter(started_or_ended_window(as_of, months))
    group = F.col("subcategory") if len(cats) == 1 else F.col("category")
    order = [F.desc("pledged")] + tie_breakers(df)
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "campaign_id", "project_name", "creator", "pledged",
        group.alias("group_name"), "country", "link")


def rank_trend_values(values: DataFrame, n: int = 5) -> DataFrame:
    """Top and bottom ``n`` names per metric of the all-time trend panel."""
    out = []
    for direction, key in (("top", F.desc("value")), ("bottom", F.asc("value"))):
        w = Window.partitionBy("metric").orderBy(key, F.asc("name"))
        out.append(values.withColumn("rank", F.row_number().over(w).cast("int"))
                         .filter(F.col("rank") <= n)
                         .select(F.lit(direction).alias("direction"), "metric", "rank", "name", "value"))
    return out[0].unionByName(out[1])


def rank_trend_changes(changes: DataFrame, n: int = 5) -> DataFrame:
    """Growth (change > 0, largest first) and decline (change < 0, most
    negative first) leaders per metric; zero is in neither."""
    out = []
    for direction, cond, key in (("growth", F.col("change") > 0, F.desc("change")),
                                 ("decline", F.col("change") < 0, F.asc("change"))):
        w = Window.partitionBy("metric").orderBy(key, F.asc("name"))
        out.append(changes.filter(cond).withColumn("rank", F.row_number().over(w).cast("int"))
                          .filter(F.col("rank") <= n)
                          .select(F.lit(direction).alias("direction"), "metric", "rank", "name", "change"))
    return out[0].unionByName(out[1])


def kpi_grid(df: DataFrame, catalog: DataFrame, as_of, months=(1, 6, 12)) -> DataFrame:
    """KPI cards for every selection: ``'ALL'`` and each catalog category, for
    each period in ``months`` plus all time (``months=0``).

    One grouped aggregation by category computes every period at once; the
    ``'ALL'`` selection sums those per-category partials, so the snapshot is
    read once whatever the number of selections.
    """
    periods = {m: Periods.of(as_of, m) for m in months}
    aggs = list(metric_aggs(prefix="a_"))
    for m, p in periods.items():
        aggs += metric_aggs(p.sql("current"), f"c{m}_")
        aggs += metric_aggs(p.sql("previous"), f"p{m}_")
    per_cat = df.groupBy("category").agg(*aggs)
    value_cols = [c for c in per_cat.columns if c != "category"]
    # Every category counts for itself and for 'ALL'; both sums come from the same few rows.
    both = F.array(F.lit("ALL"), F.when(F.col("category") != "ALL", F.col("category")))
    sums = (per_cat.select(F.explode(both).alias("selection"), *value_cols)
            .groupBy("selection").agg(*[F.sum(c).alias(c) for c in value_cols]))
    selections = (df.sparkSession.createDataFrame([("ALL",)], "selection string")
                  .union(catalog.select("category")).distinct())
    sel = (selections.join(sums, "selection", "left")
           .select("selection", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in value_cols]))

    def rows(cur: str, prev: str | None) -> list[tuple[str, str, str, str]]:
        n, p, s = (f"CAST({cur}total_campaigns AS DOUBLE)", f"CAST({cur}total_pledged AS DOUBLE)",
                   f"CAST({cur}successful_campaigns AS DOUBLE)")
        r = headline_rate_sql(s, n)
        null = "CAST(NULL AS DOUBLE)"
        if prev is None:
            return [("total_campaigns", n, "0D", null), ("total_pledged", p, null, null),
                    ("successful_campaigns", s, "0D", null), ("success_rate", r, null, null)]
        pn, pp, ps = (f"CAST({prev}total_campaigns AS DOUBLE)", f"CAST({prev}total_pledged AS DOUBLE)",
                      f"CAST({prev}successful_campaigns AS DOUBLE)")
        pr = headline_rate_sql(ps, pn)
        return [("total_campaigns", n, pn, kpi_change_sql(n, pn)), ("total_pledged", p, pp, kpi_change_sql(p, pp)),
                ("successful_campaigns", s, ps, kpi_change_sql(s, ps)),
                ("success_rate", r, pr, f"CAST(({r}) - ({pr}) AS DOUBLE)")]

    structs = []
    for m in [0, *periods]:
        spec = rows("a_", None) if m == 0 else rows(f"c{m}_", f"p{m}_")
        for metric, cur, prev, change in spec:
            structs.append(f"struct({m} AS months, '{metric}' AS metric, {cur} AS current, "
                           f"CAST({prev} AS DOUBLE) AS previous, CAST({change} AS DOUBLE) AS change)")
    return sel.selectExpr("selection", f"inline(array({', '.join(structs)}))")


def group_totals(df: DataFrame, periods: Periods, key: str) -> DataFrame:
    """Everything the Insights panels add up, per ``name`` (column ``key``) and country.

    As many rows as there are names times countries, whatever the size of ``df``.
    """
    current = periods.sql("current")
    backed = f"({current}) AND backer_count > 0 AND pledged IS NOT NULL"
    return (df.filter(periods.in_either("deadline_at")).groupBy(F.col(key).alias("name"), "country")
            .agg(*period_aggs(periods), *bin_counts(current),
                 F.expr(f"sum(CASE WHEN {backed} THEN pledged END)").alias("backed_pledged"),
                 F.expr(f"sum(CASE WHEN {backed} THEN backer_count END)").alias("backers")))


def insights_bundle(df: DataFrame, catalog: DataFrame, as_of, months: int | None = 12,
                    categories: Iterable[str] | None = None, n: int = 5) -> DataFrame:
    """One Insights request as a single long table.

    Columns: ``panel`` (kpis, goal_histogram, trends, top_locations,
    funding_per_backer, top_funded), ``rank``, ``key`` (group, bin, location or
    campaign id), ``label``, ``metric``, ``value``, ``previous``, ``change``.
    Every panel starts from the same category-filtered snapshot; all-time mode
    (``months=None``) shows trend values instead of changes and has no date
    filter in any panel. Chosen categories that the catalog lacks are ignored.

    The snapshot is read twice: once for the totals per group and country, kept
    in the checkpoint folder and added up by five panels, and once for top_funded.
    """
    cats = valid_selection(categories, catalog)
    periods = Periods.of(as_of, months)
    key = "subcategory" if len(cats) == 1 else "category"
    totals = group_totals(filter_categories(df, cats), periods, key).checkpoint(eager=True)
    measures = [c for c in totals.columns if c not in ("name", "country")]

    def sums(*by: str) -> DataFrame:
        return totals.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])

    names = sums("name").filter(F.col("name").isNotNull())
    if len(cats) == 1:
        names = names.filter(F.col("name") != cats[0])
    listed = names if cats else (known_categories(names.withColumnRenamed("name", "category"), catalog)
                                 .withColumnRenamed("category", "name"))

    def shape(frame: DataFrame, panel: str, **columns: str) -> DataFrame:
        types = {"rank": "int", "key": "string", "label": "string", "metric": "string",
                 "value": "double", "previous": "double", "change": "double"}
        return frame.selectExpr(f"'{panel}' AS panel", *[f"CAST({columns.get(c, 'NULL')} AS {t}) AS {c}"
                                                         for c, t in types.items()])

    kpis = shape(kpi_rows(sums(), periods.all_time), "kpis", metric="metric", value="current",
                 previous="previous", change="change")
    goals = shape(bin_rows(sums()), "goal_histogram", rank="bin_order", key="bin", metric="'campaigns'",
                  value="campaigns")
    if periods.all_time:
        trends = shape(value_rows(listed), "trends", key="name", metric="metric", value="value")
    else:
        trends = shape(change_rows(side_by_side(names)), "trends", key="name", metric="metric", change="change")
    places = (sums("country").filter("country != '' AND c_total_campaigns > 0")
              .select(F.col("country").alias("location"), F.col("c_total_campaigns").alias("campaigns")))
    locations = shape(busiest(places, n), "top_locations", rank="rank", key="location", metric="'campaigns'",
                      value="campaigns")
    per_backer = shape(listed.filter("name != '' AND backers > 0"), "funding_per_backer", key="name",
                       metric="'pledged_per_backer'", value="backed_pledged / backers")
    funded = shape(top_funded(df, as_of, months, cats, n), "top_funded", rank="rank", key="campaign_id",
                   label="project_name", metric="'pledged'", value="pledged")
    return (kpis.unionByName(goals).unionByName(trends).unionByName(locations)
                .unionByName(per_backer).unionByName(funded))
