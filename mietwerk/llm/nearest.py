"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard transforms with random signs turn every unit vector; its bucket in
a table is the signed axis it then lies nearest to.  A query looks into the
buckets of its few nearest axes in every table, and all vectors found there are
ranked by their cosine with the original query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mietwerk.llm.staging import staged
from mietwerk.llm.vectors import cosines, matrix, unit, usable

_BLOCK = 20_000


def axis_nearness(x: np.ndarray, table: int) -> np.ndarray:
    """Nearness of unit vectors to the signed axes after the table's pseudo-rotation."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for turn in signs:
        x, reach = x * turn, 1
        while reach < width:
            pairs = x.reshape(len(x), -1, 2, reach)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            reach *= 2
    return np.concatenate([x, -x], 1)


def _hashed(rows: DataFrame, size: int, tables: int, probes: int) -> DataFrame:
    """Each row once for every table and probe, with the ``bucket`` it looks into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x = unit(matrix(b.column(1), size))
            for t in range(tables):
                near = axis_nearness(x, t)
                axes = np.argsort(-near, 1, kind="stable")[:, :probes] if probes > 1 else near.argmax(1)[:, None]
                row = pa.array(np.repeat(np.arange(len(x)), axes.shape[1]))
                yield pa.RecordBatch.from_arrays([b.column(0).take(row), b.column(1).take(row), pa.array(t * near.shape[1] + axes.ravel(), pa.int32())],
                                                 ["id", "vector", "bucket"])

    kind = {c: t for c, t in rows.dtypes}
    return rows.select("id", "vector").mapInArrow(run, f"id {kind['id']}, vector {kind['vector']}, bucket int")


def _with_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` with the number of blocks of their bucket, from ``blocks``.

    The buckets are few and are broadcast.  Left to itself Spark would send the hashed
    queries through the driver, as it takes them for no larger than the queries.
    """
    return rows.join(F.broadcast(blocks), "bucket")


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` best rows of each query, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def _ranker(size: int, k: int):
    def rank(queries: pa.Table, found: pa.Table) -> pa.Table:
        """The ``k`` nearest vectors of one block of a bucket to each query that looks into it."""
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(found):
            q, x = matrix(queries.column("vector"), size), matrix(found.column("vector"), size)
            owner = queries.column("id").to_numpy()
            lists = found.column("id").combine_chunks()
            ids, at = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            x_unit, parts = unit(x), []
            for i in range(0, len(q), 512):
                near = unit(q[i:i + 512]) @ x_unit.T
                most = min(k + 4, near.shape[1])  # some more: products differ from the final measure in the last digits
                top = np.argpartition(-near, most - 1, 1)[:, :most]
                row, col = np.repeat(np.arange(len(top)), most) + i, top.ravel()
                score = cosines(q[row], x[col])
                n = at[col + 1] - at[col]
                place = np.repeat(at[col] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                one = [np.repeat(owner[row], n), ids[place], np.repeat(score, n)]
                one = [a[one[0] != one[1]] for a in one]
                keep = _best(*one, k)
                parts.append([a[keep] for a in one])
            out = [np.concatenate(a) for a in zip(*parts, strict=True)]
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})
    return rank


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 12, probes: int = 12) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by cosine.

    Both tables need ``vec_id`` and ``embedding``; a query is not its own
    neighbour.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.  Vectors that are null or
    zero, hold null or non-finite components, or differ in length from most take
    no part.  Equal vectors are searched once, by the smallest ids that could
    still be an answer.  A query that finds fewer than ``k`` rows is compared with
    all buckets of one table, and so with every vector.
    """
    good, size = usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))
    if not size:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = usable(queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))[0].where(F.size("embedding") == size)
    asked = staged(asked.distinct().select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), "nearest_queries")
    first = Window.partitionBy("embedding").orderBy("vec_id")
    index = staged(good.distinct().withColumn("turn", F.row_number().over(first)).where(F.col("turn") <= k + 1)
                   .groupBy(F.col("embedding").alias("vector")).agg(F.collect_list("vec_id").alias("id")), "nearest_index")

    def search(some: DataFrame, tables: int, probes: int) -> DataFrame:
        rows = _hashed(index, size, tables, 1)
        # Large buckets are split into blocks, and their queries look into each.
        blocks = rows.groupBy("bucket").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
        held = _with_blocks(rows, blocks).withColumn("block", F.pmod(F.xxhash64("vector"), "blocks").cast("int"))
        looking = _with_blocks(_hashed(some, size, tables, probes), blocks.toDF("bucket", "parts")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        found = looking.groupBy("bucket", "block").cogroup(held.groupBy("bucket", "block")).applyInArrow(_ranker(size, k), "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    result = staged(search(asked, tables, probes), "nearest_found")
    full = result.where(F.col("rank") == k).select("query_id")
    short = asked.join(full, asked.id == full.query_id, "left_anti")
    if short.isEmpty():
        return result
    return result.join(full, "query_id", "left_semi").union(search(short, 1, 2 * (1 << max(0, size - 1).bit_length())))
