"""Writers for the stored table, the per-run feeds and snapshots.

All writes go through Spark's file commit protocol, so a failed or retried
task never leaves partial files in the output.  Writers never delete a path
they were given: the stored table is only appended to, feeds go to a new
run-stamped folder, and snapshots replace only their own run's partitions.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mietwerk import schemas
from mietwerk.functions.literals import run_stamp
from mietwerk.sources.tables import scan_rentals


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def stamp_of(spark: SparkSession, run_ts: datetime) -> str:
    """``yyMMdd_HHmm`` of ``run_ts``, in UTC."""
    return spark.range(1).select(run_stamp(F.lit(run_ts)).alias("s")).first()["s"]


def append_rentals(spark: SparkSession, rows: DataFrame, target: str) -> int:
    """Append rows whose ``(site, offer_id)`` is not yet stored; returns rows written.

    The target is read once, anti-joined on both keys, and the new rows get ids
    above the largest stored id (unique per row, no global sort needed).  A
    replay of the same rows therefore appends nothing.  Written partitioned by
    ``site`` in append mode; stored rows are never rewritten.
    """
    new = rows
    base = 0
    if path_exists(spark, target):
        stored = scan_rentals(spark, target)
        new = new.join(stored.select("site", "offer_id").distinct(), ["site", "offer_id"], "left_anti")
        top = stored.agg(F.max("id").alias("m")).first()["m"]
        base = (top if top is not None else 0) + 1
    out = new.select(
        (F.monotonically_increasing_id() + F.lit(base)).alias("id"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RENTAL_SCHEMA.fields],
    ).persist()
    try:
        n = out.count()
        if n:
            out.write.mode("append").partitionBy("site").parquet(target)
    finally:
        out.unpersist()
    return n


def initialise_store(stored: DataFrame, target: str) -> None:
    """Create a stored table at a new path from existing stored rows."""
    stored.select(*schemas.STORED_COLUMNS).write.mode("errorifexists").partitionBy("site").parquet(target)


def write_rejects(rejects: DataFrame, target: str) -> None:
    """Append ``site, url, reason`` rows to a rejects table partitioned by site."""
    rejects.select("site", "url", "reason").write.mode("append").partitionBy("site").parquet(target)


def write_json_feed(spark: SparkSession, rows: DataFrame, root: str, run_ts: datetime) -> str | None:
    """Write a UTF-8 JSON Lines feed under ``root/<run stamp>``; nothing when empty.

    Null members are written as ``null`` so every object has all fields.
    Returns the folder, or None when there were no rows.
    """
    if rows.isEmpty():
        return None
    path = os.path.join(root, stamp_of(spark, run_ts))
    (rows.write.mode("errorifexists").option("ignoreNullFields", False)
     .option("encoding", "UTF-8").json(path))
    return path


def read_json_feed(spark: SparkSession, path: str | None, schema) -> DataFrame:
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def write_csv_feed(spark: SparkSession, rows: DataFrame, root: str, run_ts: datetime) -> str | None:
    """Write a CSV feed with a header under ``root/<run stamp>``; nothing when empty.

    Values holding commas, quotes or line breaks are quoted and quotes are
    doubled, so multi-line texts survive a read with ``multiLine``.
    """
    if rows.isEmpty():
        return None
    path = os.path.join(root, stamp_of(spark, run_ts))
    (rows.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))
    return path


def read_csv_feed(spark: SparkSession, path: str | None, schema) -> DataFrame:
    if path is None:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("encoding", "UTF-8").csv(path))


def write_run_snapshot(spark: SparkSession, rows: DataFrame, root: str, run_ts: datetime) -> str:
    """Save one run's rows under ``root``, partitioned by run and site.

    Repeating a run replaces all its rows, also those of sites that now have
    none; other runs stay.
    """
    stamp = stamp_of(spark, run_ts)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("site")
     .parquet(os.path.join(root, f"run={stamp}")))
    return stamp


def read_run_snapshot(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType(list(schemas.RENTAL_SCHEMA.fields) + [T.StructField("run", T.StringType())])
    return spark.read.schema(schema).parquet(root).select(*schemas.RENTAL_COLUMNS, "run")


def write_lines(lines: DataFrame, path: str, column: str = "line", overwrite: bool = False) -> None:
    """Write one value per line as text; ``overwrite`` replaces an existing output."""
    lines.select(F.col(column).cast("string")).write.mode("overwrite" if overwrite else "errorifexists").text(path)
