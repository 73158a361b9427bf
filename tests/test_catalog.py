import pytest

from pledgescope.plans import catalog as P
from tests.frames import assert_same_rows

CASES = [
    (P.range_bounds_job, P.RANGE_BOUNDS_SQL),
    (P.load_facet_catalog_job, P.LOAD_FACET_CATALOG_SQL),
    (P.subcategories_for_job, P.SUBCATEGORIES_FOR_SQL),
    (P.resolve_parent_category_job, P.RESOLVE_PARENT_CATEGORY_SQL),
    (P.reconcile_subcategories_job, P.RECONCILE_SUBCATEGORIES_SQL),
    (P.selectable_subcategories_job, P.SELECTABLE_SUBCATEGORIES_SQL),
    (P.catalog_drift_report_job, P.CATALOG_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck.sql(sql))


@pytest.mark.parametrize("job,sql", [
    (P.facet_values_from_data_job, P.FACET_VALUES_FROM_DATA_SQL),
    (P.build_taxonomy_job, P.BUILD_TAXONOMY_SQL),
    (P.publish_facet_catalog_job, P.PUBLISH_FACET_CATALOG_SQL),
], ids=["facet_values_from_data", "build_taxonomy", "publish_facet_catalog"])
def test_written_tables_match_sql(spark, duck, sf001, tmp_out, job, sql):
    assert_same_rows(job(spark, sf001, out_dir=tmp_out), duck.sql(sql))


def test_publish_keeps_previous_until_commit(spark, sf001, tmp_out):
    root = f"{tmp_out}/catalog"
    first = P.publish_facet_catalog(spark, P.campaigns(spark, sf001), root)
    assert P.latest_catalog_version(spark, root) == first
    # An uncommitted newer version (as after a crash) is ignored by readers.
    P.write_table(spark.range(1), f"{root}/v-999999999999999-dead/values")
    assert P.latest_catalog_version(spark, root) == first


def test_shared_subcategory_does_not_multiply(spark, sf001):
    parents = P.resolve_parent_category_job(spark, sf001)
    assert parents.count() == parents.select("subcategory").distinct().count()
    festivals = parents.filter("subcategory = 'Festivals'").collect()[0]
    assert festivals.parents > 1
