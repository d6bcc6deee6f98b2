"""Bucketed tables, whole rows and samples, which several operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk.operators.groups import components, staged
from mietwerk.session import fresh_dir

__all__ = ["bucketed", "components", "hashed_share", "shuffle_width", "staged", "whole_rows", "with_doc"]


def shuffle_width(spark: SparkSession) -> int:
    """The configured number of shuffle partitions: the knob that grows with the input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` written once in buckets of ``key``; later joins on ``key`` leave it where it is."""
    spark = df.sparkSession
    n = shuffle_width(spark)
    table = f"{name}_{uuid.uuid4().hex}"
    (df.repartition(n, key).write.bucketBy(n, key).option("path", fresh_dir(spark, name))
       .format("parquet").saveAsTable(table))
    return spark.table(table)


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each input row as one column ``doc``, so that added columns cannot clash with its own."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))


def with_doc(docs: DataFrame, fields: str) -> T.StructType:
    """The schema ``doc`` and ``fields``."""
    schema = T.StructType().add("doc", docs.schema)
    for f in T.StructType.fromDDL(fields).fields:
        schema = schema.add(f)
    return schema


def hashed_share(docs: DataFrame, group: str, quota: int) -> DataFrame:
    """About ``quota`` rows of each value of ``group``, picked by a hash of the text; all rows of smaller groups.

    Only the size of each group reaches the driver.
    """
    sizes = dict(docs.groupBy(group).count().collect())
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(group) == F.lit(value), F.lit(min(1.0, quota / n))).otherwise(share)
    return docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
