"""Readers for the capture tables, the stored table and the lookup tables.

Every reader declares its schema; nothing is inferred from the data, so a
column that drifts in type fails the read instead of changing a result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mietwerk import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def api_captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_captures", schemas.API_CAPTURE_SCHEMA)


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_captures", schemas.PAGE_CAPTURE_SCHEMA)


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gazetteer", schemas.GAZETTEER_SCHEMA)


def searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "searches", schemas.SEARCH_SCHEMA)


def scan_rentals(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet copy of the stored table with its declared 35 columns.

    NaN coordinates stay NaN and repeated offers stay repeated.  The directory
    may be partitioned by ``site``; columns come back in stored order.
    """
    return spark.read.schema(schemas.STORED_SCHEMA).parquet(path).select(*schemas.STORED_COLUMNS)


def rentals(spark: SparkSession, root: str) -> DataFrame:
    return scan_rentals(spark, table_path(root, "rentals"))


def scan_rentals_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the stored table from a database, split into parallel ranges of ``id``.

    The id bounds come from one ``min``/``max`` query so that the ranges cover
    the table evenly; Spark issues ``num_partitions`` range queries, one per task.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props)
        .first()
    )
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds is not None else (None, None)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=max(1, num_partitions), properties=props,
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED_SCHEMA.fields])


def scan_captures(spark: SparkSession, api_path: str, page_path: str) -> DataFrame:
    """One capture table from the API and HTML capture files, with a declared schema.

    ``body`` is the JSON body of an API capture or the HTML of a page capture;
    ``fetched_at`` is an instant (UTC).  Rows are neither parsed nor filtered,
    so repeated rows stay repeated and null bodies stay null.
    """
    api = spark.read.schema(schemas.API_CAPTURE_SCHEMA).parquet(api_path)
    pages = (
        spark.read.schema(schemas.PAGE_CAPTURE_SCHEMA).parquet(page_path)
        .withColumnRenamed("html", "body")
    )
    return api.unionByName(pages)
