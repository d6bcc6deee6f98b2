"""Streaming ingest of API captures with exactly-once stored results.

Captures arrive as files in any order and any split.  An offer may be
listed in one micro-batch and captured in a later one, and a late capture
with an earlier fetch time can replace the first-seen capture of a URL that
is already stored.  "Seen before" never expires, so a watermark cannot
bound the state.  The stream therefore keeps its own durable state as
tables, all hash-bucketed by offer key:

* ``log/entries`` - decoded list entries, one partition per (batch, bucket);
* ``log/details`` - detail captures, one partition per (batch, bucket);
* ``out/...``     - results (stored rows, rejects, frontier, outcome counts),
  one partition per bucket.

Each micro-batch (``foreachBatch``) first writes its own log partitions
(dynamic partition overwrite, so a replayed batch rewrites the same files),
then recomputes only the buckets it touched from the whole log and replaces
those result partitions.  Every write is idempotent, so a batch replayed
after a failure or restart never stores a row twice, and the final result
equals the batch job over the whole input.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk import schemas
from mietwerk.operators import listings
from mietwerk.plans import api_ingest
from mietwerk.sinks.writers import path_exists

BUCKETS = 16
OUTPUTS = ("stored", "rejects", "frontier", "outcomes")


def offer_bucket(site: Column, url: Column, raw_id: Column | None = None, buckets: int = BUCKETS) -> Column:
    """Bucket of an offer key: site plus detail URL, or plus the raw id without one."""
    key = url if raw_id is None else F.coalesce(url, F.concat(F.lit("raw:"), raw_id))
    return F.pmod(F.xxhash64(site, key), F.lit(buckets)).cast("int")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A streaming file source needs a folder or a glob; turn a single file into a glob."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_capture_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.API_CAPTURE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(spark, path))


class CaptureStreamState:
    """The durable state and results of one streaming ingest, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame, gazetteer: DataFrame,
                 outputs: Sequence[str] = OUTPUTS, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.stored = stored
        self.gazetteer = gazetteer
        self.outputs = tuple(outputs)
        self.buckets = buckets
        self._batch = -1
        self._schemas: dict = {}

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _write_log(self, df: DataFrame, name: str, batch_id: int) -> None:
        df = df.withColumn("batch", F.lit(batch_id))
        self._schemas[name] = df.schema  # a folder without any row yet cannot tell it
        (df.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket")
         .parquet(self.path("log", name)))

    def _read_log(self, name: str, buckets: list[int]) -> DataFrame:
        if not path_exists(self.spark, self.path("log", name)):
            return None
        return self.spark.read.schema(self._schemas[name]).parquet(self.path("log", name)).where(F.col("bucket").isin(buckets)).drop("batch")

    def _replace(self, df: DataFrame, name: str) -> None:
        """Write a new version of the touched buckets' results, tagged with this batch.

        A bucket's current version is the last batch published for it, so a
        bucket whose new result is empty correctly reads as empty, and one whose
        new version is still being written reads as before.
        """
        (df.withColumn("batch", F.lit(self._batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket")
         .parquet(self.path("out", name)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body: log the batch, then recompute the buckets it touched."""
        api = batch.where(F.col("site").isin(list(schemas.API_SITES)))
        entries = listings.list_entries(api).withColumn(
            "bucket", offer_bucket(F.col("site"), F.col("url"), F.col("raw_id"), self.buckets))
        details = api.where(F.col("kind") == "detail").withColumn(
            "bucket", offer_bucket(F.col("site"), F.col("url"), None, self.buckets))
        self._batch = batch_id
        self._write_log(entries, "entries", batch_id)
        self._write_log(details, "details", batch_id)
        touched = sorted(r.bucket for r in self._log_versions().where(F.col("batch") == batch_id).collect())
        if touched:
            self.recompute(touched)
            self._publish(touched, batch_id)

    def _publish(self, buckets: list[int], batch_id: int) -> None:
        """Make this batch the current version of its buckets, after all its results are written."""
        (self.spark.createDataFrame([(b,) for b in buckets], "bucket int").withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path("published")))

    def _log_versions(self) -> DataFrame:
        """``(bucket, batch)`` of every logged partition; at most buckets x batches rows."""
        parts = []
        for name in ("entries", "details"):
            p = self.path("log", name)
            if path_exists(self.spark, p):
                parts.append(self.spark.read.schema("bucket int, batch int").parquet(p).select("bucket", "batch").distinct())
        if not parts:
            return self.spark.createDataFrame([], "bucket int, batch int")
        out = parts[0]
        for d in parts[1:]:
            out = out.union(d)
        return out.distinct()

    def recompute(self, buckets: list[int]) -> None:
        entries = self._read_log("entries", buckets)
        details = self._read_log("details", buckets)
        if entries is None or details is None:
            return
        entries = entries.dropDuplicates(["capture_id", "pos"])
        run = api_ingest.ApiRun(details.drop("bucket"), self.stored, self.gazetteer,
                                staged_entries=entries.drop("bucket"))
        bucket = offer_bucket(F.col("site"), F.col("url"), None, self.buckets)
        if "stored" in self.outputs or "rejects" in self.outputs:
            assessed = api_ingest.assess_all(run).withColumn("bucket", bucket).persist()
            try:
                if "stored" in self.outputs:
                    self._replace(api_ingest.accepted_rows(assessed).withColumn("bucket", bucket), "stored")
                if "rejects" in self.outputs:
                    self._replace(assessed.where(F.col("reason").isNotNull())
                                  .select("site", "url", "reason", "bucket"), "rejects")
            finally:
                assessed.unpersist()
        if "frontier" in self.outputs:
            self._replace(run.frontier().withColumn("bucket", bucket), "frontier")
        if "outcomes" in self.outputs:
            keyed = run.entries().withColumn(
                "bucket", offer_bucket(F.col("site"), F.col("url"), F.col("raw_id"), self.buckets))
            keyed_run = api_ingest.ApiRun(run.captures, run.stored, run.gazetteer, staged_entries=keyed)
            self._replace(api_ingest.ingest_outcomes(keyed_run, group_by=("bucket",)), "outcomes")

    def result(self, name: str, schema) -> DataFrame:
        """The current version of every bucket of result ``name``."""
        p = self.path("out", name)
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        if not path_exists(self.spark, self.path("published")):
            return self.spark.createDataFrame([], schema)
        latest = self.spark.read.schema("bucket int, batch int").parquet(self.path("published")).groupBy("bucket").agg(F.max("batch").alias("batch"))
        written = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.IntegerType())])
        return self.spark.read.schema(written).parquet(p).join(F.broadcast(latest), ["bucket", "batch"], "left_semi")


def run_capture_stream(
    spark: SparkSession,
    captures_path: str,
    state: CaptureStreamState,
    checkpoint: str,
    max_files: int | None = None,
):
    """Process every capture file present now (``availableNow``), then stop."""
    stream = read_capture_stream(spark, captures_path, max_files)
    q = (stream.writeStream.foreachBatch(state.process)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def stored_rows(state: CaptureStreamState) -> DataFrame:
    return state.result("stored", schemas.RENTAL_SCHEMA).select(*schemas.RENTAL_COLUMNS)


def frontier_rows(state: CaptureStreamState) -> DataFrame:
    schema = T.StructType([T.StructField("site", T.StringType()), T.StructField("url", T.StringType()),
                           T.StructField("offer_id", T.LongType()), T.StructField("parent_url", T.StringType()),
                           T.StructField("listings", T.LongType())])
    return state.result("frontier", schema).select("site", "url", "offer_id", "parent_url", "listings")


def outcome_counts(state: CaptureStreamState) -> DataFrame:
    schema = T.StructType([T.StructField("site", T.StringType()), T.StructField("outcome", T.StringType()),
                           T.StructField("n", T.LongType())])
    out = state.result("outcomes", schema)
    return out.groupBy("site", "outcome").agg(F.sum("n").cast("bigint").alias("n"))
