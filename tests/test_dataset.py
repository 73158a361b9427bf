"""The filter file and the data set built from scraped files. All rows are made up."""

import gzip
import json
import os

from pledgescope.plans.catalog import load_facet_file_job, published_bounds
from pledgescope.plans.dataset import build_dataset_job
from pledgescope.plans.insights import known_categories_job, kpi_summary_job
from pledgescope.sources.facet_file import DEFAULT_BOUNDS, read_facet_file


def written(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_filter_file_becomes_catalog_rows(spark, tmp_out):
    path = written(tmp_out, "filters.json", json.dumps({
        "categories": ["All Categories", "Games"], "states": ["All States", " Live "], "date_ranges": ["All Time", "Last Month"],
        "category_subcategory_map": {"All Categories": ["Dice"], "Games": ["Games", "Dice"]},
        "min_max_values": {"goal": {"min": 3, "max": 9}}}, indent=2))
    rows = [tuple(r) for r in load_facet_file_job(spark, path, out_dir=tmp_out).collect()]
    assert sorted(r[:5] for r in rows if r[0] != "bound") == sorted([
        ("list", "categories", "Games", None, 1), ("list", "states", " Live ", None, 1), ("list", "date_ranges", "All Time", None, 0),
        ("list", "date_ranges", "Last Month", None, 1), ("pair", "taxonomy", "Games", "Games", 0), ("pair", "taxonomy", "Dice", "Games", 1)])
    bounds = {**DEFAULT_BOUNDS, "goal": (3.0, 9.0)}
    assert {r[2]: r[5:] for r in rows if r[0] == "bound"} == bounds == published_bounds(spark, f"{tmp_out}/catalog")


def test_an_unreadable_filter_file_leaves_the_default_bounds(spark, tmp_out):
    for i, text in enumerate(['{"categories": ["Games"', "", "[]"]):
        rows = read_facet_file(spark, written(tmp_out, f"bad{i}.json", text)).collect()
        assert {r.value: (r.lo, r.hi) for r in rows} == DEFAULT_BOUNDS


def scraped(campaign, seen, **more):
    return json.dumps({"campaign_id": campaign, "scraped_at": seen, "category": {"parent_name": "Games", "name": "Dice"},
                       "creator": {"name": "Ada"}, "location": {"country": "Arvenia"}, **more})


def test_data_set_of_scraped_files(spark, tmp_out):
    day = 86_400_000_000
    source = os.path.join(tmp_out, "raw")
    os.makedirs(source)
    files = {"a.json.gz": [scraped(1, day, pledged=5.5), scraped(2, 3 * day), scraped(1, 2 * day)[:-9], "not json"],
             "b.json.gz": [scraped(1, day, pledged=7.0, launched_at=1), scraped(2, day, state="live"), scraped(None, 9 * day)]}
    for name, lines in files.items():
        with gzip.open(os.path.join(source, name), "wt", encoding="utf-8") as f:
            f.write("\n".join(lines))
    rows = {r.campaign_id: r for r in build_dataset_job(spark, source, out_dir=tmp_out).collect()}
    assert set(rows) == {1, 2} and rows[1].pledged == 7.0 and rows[1].launched_at.microsecond == 1 and rows[2].state is None
    assert (rows[1].creator, rows[1].category, rows[1].subcategory, rows[1].country) == ("Ada", "Games", "Dice", "Arvenia")
    bad = spark.read.parquet(f"{tmp_out}/dataset/unreadable_lines").collect()
    assert len(bad) == 2 and all(r.file.endswith("a.json.gz") for r in bad)
    facets = read_facet_file(spark, f"{tmp_out}/dataset/filter_metadata.json")
    assert {r.value for r in facets.filter("kind = 'list' AND facet <> 'date_ranges'").collect()} == {"Games", "Dice", "Arvenia"}
    assert [(r.parent, r.value) for r in facets.filter("kind = 'pair'").collect()] == [("Games", "Dice")]
    assert any(n.startswith("campaigns_1970-01-04T") for n in os.listdir(f"{tmp_out}/dataset"))


def test_dashboards_read_a_dated_snapshot_and_its_filter_file(spark, tmp_out):
    source = os.path.join(tmp_out, "raw")
    os.makedirs(source)
    day = 86_400_000_000
    # Sightings on 1970-07-01; one campaign ended the month before, one the day after.
    lines = [scraped(i, 181 * day, deadline_at=end * day, state="successful", pledged=2.0) for i, end in ((1, 170), (2, 182))]
    with open(os.path.join(source, "a.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    build_dataset_job(spark, source, out_dir=tmp_out)
    folder = f"{tmp_out}/dataset"
    kpis = {r.metric: r.current for r in kpi_summary_job(spark, folder, months=1).collect()}
    assert kpis["total_campaigns"] == 1.0
    assert {r.metric: r.current for r in kpi_summary_job(spark, folder, "1970-07-10", 1).collect()}["total_campaigns"] == 2.0
    assert known_categories_job(spark, folder).count() == 2
