"""Display labels for dashboard cards, trend bars and tables, and cleaning of
generated explanation reports. All built-in expressions: no Python per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgescope.functions.formatting import to_fixed

# White space stripped from generated reports: Python's str.isspace() set.
WHITESPACE_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                    r"\x{202f}\x{205f}\x{3000}]")


def compact_number(col: Column, money: bool) -> Column:
    """K/M/B with one decimal from 1e3/1e6/1e9; smaller values as integers with
    separators. Money gets ``$`` (``-$`` when negative)."""
    a = F.abs(col)
    body = (F.when(a >= 1e9, F.concat(to_fixed(a / 1e9, 1), F.lit("B")))
             .when(a >= 1e6, F.concat(to_fixed(a / 1e6, 1), F.lit("M")))
             .when(a >= 1e3, F.concat(to_fixed(a / 1e3, 1), F.lit("K")))
             .otherwise(F.format_number(F.round(a, 0), 0)))
    if money:
        body = F.concat(F.when(col < 0, F.lit("-$")).otherwise(F.lit("$")), body)
    else:
        body = F.concat(F.when(col < 0, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(col.isNull() | F.isnan(col), F.lit("N/A")).otherwise(body)


def _signed(change: Column, suffix: str) -> Column:
    digits = F.when(F.abs(change) < 0.01, F.lit("0")).otherwise(to_fixed(change, 1))
    return F.concat(F.when(change >= 0, F.lit("+")).otherwise(F.lit("")), digits, F.lit(suffix))


def kpi_report(kpis: DataFrame) -> DataFrame:
    """Card labels of ``(metric, current, previous, change)`` rows."""
    cur, ch, metric = F.col("current"), F.col("change"), F.col("metric")
    rate = F.when(F.abs(cur) < 0.01, F.lit("0.0%")).otherwise(F.concat(to_fixed(cur, 1), F.lit("%")))
    value = (F.when(cur.isNull() | F.isnan(cur), F.lit("N/A"))
              .when(metric == "total_pledged", compact_number(cur, True))
              .when(metric == "success_rate", rate)
              .otherwise(compact_number(cur, False)))
    change = F.when(ch.isNull(), F.lit("vs Prev")).otherwise(
        F.when(metric == "success_rate", _signed(ch, " pts")).otherwise(_signed(ch, "%")))
    direction = (F.when(ch.isNull() | (F.abs(ch) < 0.01), F.lit("neutral"))
                  .when(ch > 0, F.lit("up")).otherwise(F.lit("down")))
    return kpis.select("metric", value.alias("value_text"), change.alias("change_text"),
                       direction.alias("direction"))


def trend_report(changes: DataFrame) -> DataFrame:
    """Bar labels of ``(metric, name, change)`` rows."""
    ch = F.col("change")
    label = (F.when(F.col("metric") == "success_rate", _signed(ch, " pts"))
              .when(ch > 10000, F.lit(">+10k%"))
              .when(ch < -10000, F.lit("< -10k%"))
              .otherwise(_signed(ch, "%")))
    return changes.select("metric", "name", label.alias("label"))


def top_funded_report(top: DataFrame) -> DataFrame:
    """Table cells of the top-funded panel."""
    na = F.lit("N/A")
    link = F.col("link")
    link_text = (F.when(link.isNull(), na)
                  .when(link.startswith("http://") | link.startswith("https://"), link)
                  .otherwise(F.lit("Invalid Link")))
    return top.select("rank", F.coalesce("project_name", na).alias("project_name"),
                      F.coalesce("creator", na).alias("creator"),
                      compact_number(F.col("pledged"), True).alias("pledged_text"),
                      F.coalesce("group_name", na).alias("group_name"), F.coalesce("country", na).alias("country"),
                      link_text.alias("link_text"))


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def clean_explanations(reports: DataFrame) -> DataFrame:
    """Strip one leading code fence (``html`` or plain) and one trailing fence,
    trimming white space around each step; flag text not starting with ``<``."""
    s = _strip(F.col("raw_text"))
    s = (F.when(s.startswith("```html"), _strip(F.substring(s, 8, 1 << 30)))
          .when(s.startswith("```"), _strip(F.substring(s, 4, 1 << 30)))
          .otherwise(s))
    staged = reports.withColumn("_s", s)
    end = F.col("_s")
    cleaned = F.when(end.endswith("```"), _strip(F.substring(end, F.lit(1), F.length(end) - 3))).otherwise(end)
    return (staged.withColumn("cleaned", cleaned)
                  .select("report_id", "submission_id", "cleaned",
                          F.coalesce(F.col("cleaned").startswith("<"), F.lit(False)).alias("looks_html"),
                          "raw_text"))
