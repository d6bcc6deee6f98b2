"""Captured responses as a crawler saves them, read into the capture table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk import schemas

# Instants carry their offset, so the session's time zone has no part in reading them.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MANIFEST_SCHEMA = T.StructType([f for f in schemas.CAPTURE_SCHEMA.fields if f.name != "body"] + [T.StructField("file", T.StringType())])


def read_json_responses(spark: SparkSession, path: str) -> DataFrame:
    """API captures from JSON Lines files with one record per response, whose ``body`` is the text as received."""
    return spark.read.schema(schemas.CAPTURE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).option("encoding", "UTF-8").option("mode", "FAILFAST").json(path)


def read_page_responses(spark: SparkSession, manifest: str, pages: str) -> DataFrame:
    """HTML captures: one row per manifest entry, with the whole content of the file it names.

    ``manifest`` holds JSON Lines of :data:`MANIFEST_SCHEMA`; ``pages`` is a folder, or a pattern of folders,
    with one UTF-8 file per page.  An entry that names no file has a null body.  Spark
    leaves out empty files, so one whose file isn't found is an empty page.
    Several entries may name one file.
    """
    entries = spark.read.schema(MANIFEST_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).option("encoding", "UTF-8").option("mode", "FAILFAST").json(manifest)
    # The content of a binary column is cast as it is: line breaks and white space stay.
    files = spark.read.format("binaryFile").load(pages).select(F.element_at(F.split("path", "/"), -1).alias("file"), F.col("content").cast("string").alias("body"))
    body = F.when(F.col("file").isNotNull(), F.coalesce("body", F.lit("")))
    return entries.join(files, "file", "left").withColumn("body", body).select(*[f.name for f in schemas.CAPTURE_SCHEMA.fields])


def import_response_files(spark: SparkSession, responses: str, manifest: str, pages: str) -> DataFrame:
    """One capture table from saved API responses and saved pages; repeated entries stay repeated."""
    return read_json_responses(spark, responses).unionByName(read_page_responses(spark, manifest, pages))
