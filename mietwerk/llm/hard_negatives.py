"""Hard negatives for contrastive training by slot-decomposed selection.

A positive asks for the best rows of other labels whose score lies between two
shares of its own, so an anchor's positives ask for overlapping windows.  Their
upper limits cut the scores into slots that do not overlap.  Every task keeps the
best rows of each slot, and the best rows under one upper limit are those of
its slot followed by those of the slots below it: one search answers all windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mietwerk.llm.staging import shuffle_width, staged
from mietwerk.llm.vectors import matrix

_ANCHORS = 2048
_ROWS = 32_768
_CHUNK = 1024
_LARGEST = 1 << 56


def products(anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Inner products of whole-number vectors, exact, and a bound that none of them passes."""
    bound = max(1.0, np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max())
    if bound < 2**23:
        return anchors.astype(np.float32) @ rows.astype(np.float32).T, 2**23
    if bound < 2**52:
        return anchors @ rows.T, 2**52
    whole = anchors.astype(np.int64).astype(object) @ rows.astype(np.int64).astype(object).T
    return np.clip(whole, -_LARGEST, _LARGEST).astype(np.int64), _LARGEST


def _first(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each owner, by owner; ties to the smaller id."""
    order = np.lexsort((ids, -score, owner))
    ranked = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def slots(positives: list[list[int]], low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score of each slot of each anchor, for positive scores in descending order.

    A slot ends where the next one begins, and holds no score that is too low for all its windows.
    """
    width = max([1, *map(len, positives)])
    least, most = np.full((len(positives), width), _LARGEST), np.full((len(positives), width), -_LARGEST)
    for i, scores in enumerate(positives):
        if scores:
            p = np.array(scores, np.int64)
            most[i, :len(p)] = high * p // 100
            least[i, :len(p)] = np.maximum(-(-low * p // 100), np.append(most[i, 1:len(p)] + 1, -_LARGEST))
    return least, most


def _searcher(size: int, k: int, low: int, high: int, same: bool):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """The ``k`` best rows of a shard for each slot of the anchors of a block."""
        owner, score, found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        slot, who = owner, owner
        if len(anchors) and len(rows):
            q, who, q_label = matrix(anchors.column("vector"), size), anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
            x, ids, label = matrix(rows.column("vector"), size), rows.column("id").to_numpy(), rows.column("label").to_numpy()
            if same:  # one slot that holds every score
                least, most = np.full((len(q), 1), -_LARGEST), np.full((len(q), 1), _LARGEST)
            else:
                least, most = slots(anchors.column("positives").to_pylist(), low, high)
            width = least.shape[1]
            for i in range(0, len(x), _CHUNK):
                s, bound = products(q, x[i:i + _CHUNK])
                fits = (q_label[:, None] == label[i:i + _CHUNK]) == same
                if same:
                    fits &= who[:, None] != ids[i:i + _CHUNK]
                parts = [(owner, score, found)]
                for j in range(width):
                    lowest, highest = (np.clip(v[:, j:j + 1], -bound - 1, bound + 1).astype(s.dtype) for v in (least, most))
                    a, c = np.nonzero(fits & (s >= lowest) & (s <= highest))
                    parts.append((a * width + j, s[a, c].astype(np.int64), ids[i + c]))
                owner, score, found = (np.concatenate(p) for p in zip(*parts, strict=True))
                keep = _first(owner, score, found, k)
                owner, score, found = owner[keep], score[keep], found[keep]
                # A full slot takes only what reaches its last row.
                last = np.flatnonzero(np.append(owner[1:] != owner[:-1], True)) if len(owner) else owner
                full = last[np.diff(last, prepend=-1) == k]
                least[owner[full] // width, owner[full] % width] = score[full]
            slot, who = owner % width, who[owner // width]
        return pa.table({"anchor_id": pa.array(who[:len(found)], pa.int64()), "slot": pa.array(slot, pa.int32()),
                         "id": pa.array(found, pa.int64()), "score": pa.array(score, pa.int64())})
    return search


def _rows(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """(id, label, vector) of the rows that take part, and the length of their vectors."""
    v = F.col("embedding")
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    good = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding")
            .where("id is not null and label is not null").where(v.isNotNull() & F.forall(v, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))))
    rows = staged(good.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("id", "row.*"), "hard_negative_rows")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (rows.where(F.size("vector") == size[0]), size[0]) if size else (rows, 0)


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels in a window below the positive's score.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  ``anchors`` holds the ``vec_id`` of rows to search for.  Components are
    multiplied by ``scale`` and rounded down, and a score is the inner product of
    two such vectors.  An anchor's positives are the ``positives`` other rows of
    its label with the highest scores.  Negatives have another label and a score
    of ``low`` to ``high`` per cent of the positive's.  Equal scores go to the
    smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null label, id or vector, or with null or non-finite components,
    take no part, nor do vectors of another length than most.  Of rows that
    share an id, the one with the smallest label and vector counts.  An anchor without
    positives, or a window without rows, gives no row; so does an empty table.
    Scores beyond 2**56 count as 2**56.
    """
    spark = vectors.sparkSession
    rows, size = _rows(vectors, scale)
    asked = staged(rows.join(anchors.select(F.col("vec_id").cast("long").alias("id")), "id", "left_semi"), "hard_negative_anchors")
    blocks, shards = -(-max(1, asked.count()) // _ANCHORS), max(shuffle_width(spark), -(-rows.count() // _ROWS))
    block, shard = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(shards)).alias("shard")
    # Every block of anchors meets every shard of rows; both are small.
    dealt = rows.select("*", shard, _each(blocks).alias("block"))

    def search(some: DataFrame, k: int, same: bool) -> DataFrame:
        some = some.select("*", block, _each(shards).alias("shard"))
        best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
        return (some.groupBy("block", "shard").cogroup(dealt.groupBy("block", "shard"))
                .applyInArrow(_searcher(size, k, low, high, same), "anchor_id long, slot int, id long, score long")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    near = search(asked, positives, True)
    chosen = staged(near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(F.col("rank"), F.col("id"), F.col("score")))).alias("near")), "hard_negative_positives")
    limits = chosen.select(F.col("anchor_id").alias("id"), F.col("near.score").alias("positives"))
    found = (search(asked.join(limits, "id"), negatives, False)
             .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "slot"))).alias("found")))
    window = F.expr(f"slice(filter(found, x -> x.slot >= slot), 1, {negatives})")
    return (chosen.join(found, "anchor_id").select("anchor_id", "found", F.posexplode("near").alias("slot", "positive"))
            .select("anchor_id", "positive", F.posexplode(window).alias("place", "negative"))
            .select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), (-F.col("negative.below")).alias("negative_score"))
            .where(f"{low} * positive_score <= 100 * negative_score"))
