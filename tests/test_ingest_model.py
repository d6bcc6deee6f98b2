"""The API ingest jobs against the brute-force model, on whole small tables."""

import math

import pytest

import model
from mietwerk.plans import api_ingest, catalog
from mietwerk.sources import tables


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _inputs(spark, root):
    caps = _rows(tables.api_captures(spark, root))
    for c in caps:
        c["fetched_at"] = c["fetched_at"].timestamp() if c["fetched_at"] is not None else None
    return caps, _rows(tables.rentals(spark, root)), _rows(tables.gazetteer(spark, root))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    return root, model.ingest(*_inputs(spark, root))


def test_frontier_matches_model(spark, case):
    root, (_, front, _, _) = case
    got = {(r.site, r.url): (r.offer_id, r.parent_url, r.listings) for r in catalog.crawl_frontier(spark, root).collect()}
    want = {k: (v["offer_id"], v["parent_url"], v["listings"]) for k, v in front.items()}
    assert got == want


def test_reasons_match_model(spark, case):
    root, (_, _, reasons, _) = case
    got = {(r.site, r.url): r.reason for r in catalog.split_rejects(spark, root).collect()}
    assert got == reasons


def test_accepted_rows_match_model(spark, case):
    root, (_, _, _, accepted) = case
    got = {(r["site"], r["url"]): r for r in _rows(catalog.ingest_all_api_sources(spark, root))}
    assert set(got) == set(accepted)
    for k, want in accepted.items():
        row = got[k]
        bad = {c: (row[c], want[c]) for c in want if not _same(row[c], want[c])}
        assert not bad, (k, bad)


def test_flat_and_sectioned_split(spark, small):
    run = catalog.api_run(spark, small)
    flat = api_ingest.ingest_flat_api(run).collect()
    sect = api_ingest.ingest_sectioned_api(run).collect()
    assert flat and sect
    assert {r.site for r in flat} == {"wg-gesucht"}
    assert {r.site for r in sect} == {"immoscout"}
    assert all(r.pets_allowed == 0 and r.heizungskosten is None and r.image is None for r in flat)


def test_outcomes_cover_every_offer_key(spark, case):
    root, (entries, _, _, accepted) = case
    out = catalog.ingest_outcomes(spark, root).collect()
    keys = {(e["site"], e["url"] if e["url"] is not None else ("raw", e["raw"])) for e in entries}
    for site in ("wg-gesucht", "immoscout"):
        assert sum(r.n for r in out if r.site == site) == len({k for k in keys if k[0] == site})
        got_acc = sum(r.n for r in out if r.site == site and r.outcome == "accepted")
        assert got_acc == len([k for k in accepted if k[0] == site])


def test_second_ingest_appends_nothing(spark, small, scratch):
    import os

    from mietwerk.sinks import writers

    store = os.path.join(scratch, "rentals")
    writers.initialise_store(tables.rentals(spark, small), store)
    rows = api_ingest.ingest_all_api_sources(catalog.api_run(spark, small))
    first = writers.append_rentals(spark, rows, store)
    second = writers.append_rentals(spark, rows, store)
    assert first > 0 and second == 0
    after = tables.scan_rentals(spark, store)
    assert after.count() == tables.rentals(spark, small).count() + first
    assert after.select("id").distinct().count() == after.count()


def test_daily_runs_match_a_loop_over_days(spark, small):
    import datetime

    caps, rentals, gaz = _inputs(spark, small)

    def day(c):
        return datetime.datetime.fromtimestamp(c["fetched_at"], datetime.timezone.utc).date()

    days = sorted({day(c) for c in caps if c["fetched_at"] is not None})
    stored = list(rentals)
    want = {}
    for d in days:
        today = [c for c in caps if c["fetched_at"] is not None and day(c) == d]
        _, _, _, accepted = model.ingest(today, stored, gaz)
        for k, row in accepted.items():
            want[k] = d
            stored.append({"site": row["site"], "offer_id": row["offer_id"]})
    got = {(r.site, r.url): r.run_day for r in catalog.daily_incremental_ingest(spark, small).collect()}
    assert got == want


def test_daily_rows_are_written_once_per_day_and_not_per_task(spark, tmp_path):
    from mietwerk.plans import daily

    rows = spark.range(240).repartition(8).selectExpr("id", "date_add(date '2024-01-01', cast(id % 3 as int)) as run_day")
    daily.store_daily_runs(rows, str(tmp_path / "rentals"))
    assert len(list((tmp_path / "rentals").rglob("*.parquet"))) == 3
    assert spark.read.parquet(str(tmp_path / "rentals")).groupBy("run_day").count().select("count").distinct().first()[0] == 80
