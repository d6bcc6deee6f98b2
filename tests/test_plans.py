"""Physical plans: the API ingests stay in the JVM and parse each body once."""

import pytest

from mietwerk.plans import api_ingest, catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["ingest_flat_api", "ingest_sectioned_api"])
def test_api_ingest_has_no_python_and_one_detail_parse(spark, small, name):
    site = catalog.FLAT if name == "ingest_flat_api" else catalog.SECT
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = _plan(getattr(api_ingest, name)(catalog.api_run(spark, small, site)))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(kind,detail)" in plan and f"EqualTo(site,{site})" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in plan
    detail_schema = ("StructField(offer_id,StringType,true), StructField(offer_title,StringType,true), "
                     "StructField(category" if name == "ingest_flat_api" else "StructField(sections")
    assert plan.count("from_json(" + detail_schema) == 1


def test_scan_prunes_columns_and_pushes_filters(spark, small):
    plan = _plan(catalog.known_counts(spark, small))
    assert "ReadSchema: struct<site:string>" in plan
    plan = _plan(catalog.crawl_frontier(spark, small))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,list)]" in plan
