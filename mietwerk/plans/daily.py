"""Replay of the crawl as one ingest run per UTC day, computed in one pass.

Each day's run sees only that day's captures: a list entry and a detail
capture pair only within one day, and "first seen" is per day.  That is
expressed by keying every per-URL step on (day, URL): the day is prefixed to
the URL of each entry and detail capture, so the ordinary frontier,
first-seen and assessment operators run for all days at once, in one plan
with no loop over days.  List entries and candidates are written once, since
several steps read them and would otherwise parse the bodies again.

What a day's run stores depends on earlier runs only through "already
stored" ids: a candidate accepted on day d is stored unless its listed id is
in the stored table or equals the id of a row accepted on an earlier day.
An offer rejected on one day is thus stored on a later day once a capture
passes, and never twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.functions.literals import utc_day
from mietwerk.operators import listings
from mietwerk.operators.groups import staged
from mietwerk.plans import api_ingest

_SEP = "\u0001"


def _with_day(url, day):
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(_SEP), url)


def daily_runs(captures: DataFrame, stored: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """All rows stored by the per-day runs: the 34 columns plus ``run_day``."""
    dated = captures.where(F.col("fetched_at").isNotNull()).withColumn("day", utc_day("fetched_at"))
    api = dated.where(F.col("site").isin(list(schemas.API_SITES)))
    lists = api.where(F.col("kind") == "list")
    entries = (
        listings.list_entries(lists.drop("day"))
        .join(lists.select("capture_id", "day").dropDuplicates(["capture_id"]), "capture_id")
        .withColumn("url", F.when(F.col("url").isNotNull(), _with_day(F.col("url"), F.col("day"))))
        .drop("day")
    )
    entries = staged(entries, "daily_entries")
    details = api.where(F.col("kind") == "detail").withColumn(
        "url", _with_day(F.col("url"), F.col("day"))).drop("day")
    run = api_ingest.ApiRun(details, stored, gazetteer, staged_entries=entries)
    accepted = api_ingest.accepted_rows(api_ingest.assess_all(run))
    listed = run.frontier().select("site", "url", F.col("offer_id").alias("listed_id"))
    cand = (
        accepted.join(listed, ["site", "url"])
        .withColumn("run_day", F.to_date(F.substring_index(F.col("url"), _SEP, 1)))
        .withColumn("url", F.substring_index(F.col("url"), _SEP, -1))
    )
    cand = staged(cand, "daily_candidates")
    first_day = cand.groupBy("site", F.col("offer_id").alias("listed_id")).agg(
        F.min("run_day").alias("first_day"))
    kept = (
        cand.join(first_day, ["site", "listed_id"], "left")
        .where(F.col("first_day").isNull() | (F.col("first_day") >= F.col("run_day")))
    )
    one_per_url = kept.groupBy("site", "url").agg(F.min("run_day").alias("run_day"))
    return (
        kept.join(one_per_url, ["site", "url", "run_day"], "left_semi")
        .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RENTAL_SCHEMA.fields], "run_day")
    )


def store_daily_runs(rows: DataFrame, target: str) -> None:
    """Append the runs' rows partitioned by run day (one partition per run).

    Rows of a day are brought together first, large days in several parts, so the
    number of files follows from days and rows and not from days times tasks.
    """
    rows.hint("rebalance", F.col("run_day")).write.mode("append").partitionBy("run_day").parquet(target)



