"""Near-duplicate embeddings by iterative quantisation.

A rotation learnt on a bounded sample (Gong and Lazebnik 2011) turns vectors into
balanced binary codes.  Tables over parts of the code bring together vectors that
agree in one part; pairs within a Hamming radius are then ranked by the cosine of
the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.staging import components, shuffle_width, staged
from mietwerk.llm.vectors import cosines, matrix, unit, usable

_BLOCK = 4096
_DEALT = 20_000
_ROWS = 256


def learn_codes(x: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection to ``bits`` signs) that keeps codes balanced and close to the unit vectors ``x``.

    One rotation gives as many bits as the vectors have directions; longer codes
    take several rotations, each learnt from another start.
    """
    mean = x.mean(0)
    _, _, axes = np.linalg.svd(x - mean, full_matrices=False)
    v, random, turns = (x - mean) @ axes.T, np.random.default_rng(0), []
    for _ in range(-(-bits // len(axes))):
        turn, _ = np.linalg.qr(random.normal(size=(len(axes),) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(v @ turn > 0, 1.0, -1.0).T @ v)
            turn = (left @ right).T
        turns.append(axes.T @ turn)
    return mean, np.concatenate(turns, 1)[:, :bits]


def code_shape(rows: int, least: float, recall: float = 0.97) -> tuple[int, int, int]:
    """(bits of a part, parts, Hamming radius) for the largest label's ``rows`` and links of a cosine of ``least``.

    Vectors at that cosine differ in a bit with the chance of their angle over
    pi.  Parts grow with the rows, so that a bucket keeps about 64 of them; there
    are enough parts for ``recall`` of such pairs to agree in one, and the radius
    lies 3.5 standard deviations above the expected distance.
    """
    apart = min(max(np.arccos(min(max(least, -1.0), 1.0)) / np.pi, 1e-3), 0.5)
    part = min(30, max(8, int(np.ceil(np.log2(max(rows, 1) / 64)))))
    parts = max(1, int(np.ceil(np.log(1 - recall) / np.log(1 - (1 - apart) ** part))))
    bits = part * parts
    return part, parts, int(np.ceil(bits * apart + 3.5 * np.sqrt(bits * apart * (1 - apart))))


def _coder(size: int, model, part: int):
    def code(batches):
        mean, turn = model.value
        for b in batches:
            if not b.num_rows:
                continue
            bits = (unit(matrix(b.column(3), size)) - mean) @ turn > 0
            packed = np.packbits(bits, axis=1)
            for t in range(bits.shape[1] // part):
                key = bits[:, t * part:(t + 1) * part] @ (1 << np.arange(part))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), b.column(1), b.column(2), b.column(3), pa.array([t] * len(key), pa.int32()), pa.array(key, pa.int32()),
                     pa.array([r.tobytes() for r in packed], pa.binary())], ["label", "id", "copies", "vector", "part", "key", "code"])
    return code


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each row's component under links (a, b)."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _linker(size: int, part: int, radius: int, least: float):
    def link(rows: pa.Table) -> pa.Table:
        """Links within each block of a bucket: for each vector the rows it links to and one member of its component."""
        rows = rows.sort_by([(c, "ascending") for c in ("label", "part", "key", "low", "high")])
        keys = np.stack([rows.column(c).to_numpy().astype(np.int64) for c in ("label", "part", "key", "low", "high")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        ids, copies, block = (rows.column(c).to_numpy() for c in ("id", "copies", "block"))
        code = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
        bits = np.unpackbits(code, axis=1)
        x = matrix(rows.column("vector"), size)
        out = []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if high - low < 2:
                continue
            _, t, _, i, j = keys[low]
            own, signs = unit(x[low:high]), bits[low:high].astype(np.float32) * 2 - 1
            earlier = bits[low:high, :t * part].reshape(high - low, t, part) @ (1 << np.arange(part))
            left = np.flatnonzero(block[low:high] == i)
            right = np.flatnonzero(block[low:high] == j)
            n = high - low
            links, root = np.zeros(n), np.arange(n)
            for s in range(0, len(left), _ROWS):  # all vectors of a block may be alike, so pairs are counted and dropped bit by bit
                some = left[s:s + _ROWS]
                apart = (bits.shape[1] - signs[some] @ signs[right].T) / 2
                near = own[some] @ own[right].T
                a, b = np.nonzero((apart <= radius) & (near >= least - 1e-9))
                near, a, b = near[a, b], some[a], right[b]
                new = a < b if i == j else np.ones(len(a), bool)
                for k in range(int(t)):  # a pair counts in the first table that brings it together
                    new &= earlier[a, k] != earlier[b, k]
                close = np.flatnonzero(new & (near <= least + 1e-9))  # products differ from the final measure in the last digits
                new[close] = cosines(x[low + a[close]], x[low + b[close]]) >= least
                a, b = a[new], b[new]
                if len(a):
                    links += np.bincount(a, copies[low:high][b], n) + np.bincount(b, copies[low:high][a], n)
                    root = _roots(n, np.append(a, np.arange(n)), np.append(b, root))
            hit = np.flatnonzero(links)
            out.append((ids[low:high][hit], links[hit].astype(np.int64), ids[low:high][root[hit]]))
        cols = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"id": pa.array(cols[0], pa.int64()), "links": pa.array(cols[1], pa.int64()), "other": pa.array(cols[2], pa.int64())})
    return link


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, sample: int = 20_000) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of at least ``least``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Returns ``doc``
    (the input row), ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` reachable) and ``kept`` (the row is that one).  Rows
    with a null label or a vector without direction (null, zero, null or
    non-finite components, or another length than most) link with nothing.
    Equal vectors of a label are compared once and counted as often as they
    occur.  The codes are learnt from about ``sample`` different vectors; every
    vector is coded and compared.  An empty table gives an empty result.
    """
    packed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"),
                            F.struct(*[vectors[c] for c in vectors.columns]).alias("doc"))
    good, size = usable(packed.where("label is not null").select("vec_id", "embedding", "label"))
    if not size:
        return packed.select("doc", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    heads = staged(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector_heads")
    sizes = heads.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    part, parts, radius = code_shape(sizes[1], least)
    share = min(1.0, sample / sizes[0])
    seen = heads.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_003)) <= share * 1_000_003).select("embedding").toArrow()
    spark = vectors.sparkSession
    model = spark.sparkContext.broadcast(learn_codes(unit(matrix(seen.column(0), size)), part * parts))

    kind = dict(heads.dtypes)["embedding"]
    coded = staged(heads.select("label", "id", "copies", "embedding").mapInArrow(
        _coder(size, model, part), f"label long, id long, copies long, vector {kind}, part int, key int, code binary"), "vector_codes")
    bucket = ["label", "part", "key"]
    # A large bucket is cut into blocks, and each pair of blocks is compared on its own.
    blocks = coded.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / _BLOCK).cast("int"))
    rows = blocks.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    deals = max(4 * shuffle_width(spark), -(-rows // _DEALT))  # a task holds one deal at a time, whatever the number of vectors
    dealt = (coded.join(blocks.drop("n"), bucket).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
             .withColumn("deal", F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(deals))))
    links = staged(dealt.groupBy("deal").applyInArrow(_linker(size, part, radius, least), "id long, links long, other long"), "vector_links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(links.selectExpr("id as a", "other as b"), "vector_components")
    known = (heads.join(counts, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("root")))
    known = known.withColumnsRenamed({"label": "k_label", "embedding": "k_embedding"})
    return (packed.join(known, (F.col("label") == F.col("k_label")) & (F.col("embedding") == F.col("k_embedding")), "left")
            .select("doc", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("doc.vec_id") == F.col("component_id")))
