"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICES_PER_OCTAVE = 64


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``keys``, ``n`` and the exact median of the positive column ``value`` in each group.

    The median of an even number of values is the mean of the two in the middle.
    A first count over narrow slices of the value range tells which slice holds
    the middle of a group; only the distinct values of that slice are then put in order.
    So the largest group never sits in one task.
    """
    slices = F.floor(F.log2("value") * _SLICES_PER_OCTAVE)
    counts = rows.groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n")).withColumn("slice", slices)
    group = Window.partitionBy(*keys)
    sizes = (
        counts.groupBy(*keys, "slice").agg(F.sum("n").alias("held"))
        .withColumn("total", F.sum("held").over(group))
        .withColumn("before", F.sum("held").over(group.orderBy("slice")) - F.col("held"))
        .where("before <= floor(total / 2) and before + held > floor((total - 1) / 2)")
    )
    up_to = F.sum("n").over(Window.partitionBy(*keys, "slice").orderBy("value")) + F.col("before")
    placed = counts.join(sizes, [*keys, "slice"]).withColumn("end", up_to).withColumn("start", F.col("end") - F.col("n"))

    def at(rank: str) -> Column:
        return F.max(F.expr(f"case when start <= {rank} and end > {rank} then value end"))

    middle = (at("floor((total - 1) / 2)") + at("floor(total / 2)")) / 2
    return placed.groupBy(*keys).agg(F.max("total").alias("n"), middle.alias(name))
