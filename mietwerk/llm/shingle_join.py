"""Near-duplicate documents by an exact Jaccard join on word shingles.

Similar sets share a token among the first few of each, whatever order all
tokens are put in.  Two orders are used, both with rare shingles first and with
different ties; a pair must share a prefix token under both before its texts
are compared.  Rarity comes from counts of all shingles in a fixed number of
slots: any order gives right results, a good one gives few candidates.

A group of n similar documents has up to n*n/2 links, of which n-1 say all that
its component needs.  So each document is first compared with one likely hub;
only pairs that those links leave in different components are listed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.recurrence import PLACE, places, recurring
from mietwerk.llm.staging import bucketed, components, staged
from mietwerk.llm.words import mix, split_words, text_slices, tidy, window_hashes

_SLOTS = 1 << 20
_CHUNK = 1 << 12


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(index, sorted distinct shingle hashes) of each text, A-Z lower-cased."""
    for i, data, at in text_slices(texts):
        words = split_words(data, at, lower=True)
        h = window_hashes(words.hashes, size)
        for d, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            if high - low >= size:
                yield i + d, np.unique(h[low:high - size + 1])
            else:  # too short for a shingle: the whole sequence is one
                yield i + d, window_hashes(words.hashes[low:high], high - low) if high > low else np.zeros(0, np.uint64)


def _profile(size: int):
    """Set size and fingerprint of each document, and counts of shingles by slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int64)

        def rows(row, n, mark, slot, packed) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(n, pa.int64()), pa.array(mark, pa.int64()),
                                               pa.array(slot, pa.int32()), pa.array(packed, pa.binary())], ["row", "n", "mark", "slot", "counts"])

        for b in batches:
            n, mark, held, waiting = [], [], [], 0
            for _, s in shingle_sets(b.column(1), size):
                n.append(len(s))
                mark.append(int(np.add.reduce(mix(s)).astype(np.int64)))
                held.append(s)
                waiting += len(s)
                if waiting > 1 << 20:
                    counts += np.bincount((np.concatenate(held) >> np.uint64(44)).astype(np.int64), minlength=_SLOTS)
                    held, waiting = [], 0
            if held:
                counts += np.bincount((np.concatenate(held) >> np.uint64(44)).astype(np.int64), minlength=_SLOTS)
            yield rows(b.column(0), n, mark, [None] * len(n), [None] * len(n))
        parts = [(i, c.astype("<u4").tobytes()) for i, c in enumerate(counts.reshape(-1, _CHUNK)) if c.any()]
        if parts:
            slot, packed = zip(*parts, strict=True)
            yield rows([None] * len(slot), [None] * len(slot), [None] * len(slot), slot, packed)
    return run


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the slot counts of this partition."""
    total: dict[int, np.ndarray] = {}
    for b in batches:
        for slot, packed in zip(b.column(0).to_pylist(), b.column(1), strict=True):
            total[slot] = total.get(slot, 0) + np.frombuffer(packed.as_py(), "<u4").astype(np.int64)
    if total:
        # Powers of two are all that the orders need.
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([np.log2(c + 1).astype(np.uint8).tobytes() for c in total.values()], pa.binary())],
                                         ["slot", "rarity"])


def _prefixes(size: int, percent: int, rarity, second: bool):
    """The first tokens of each set, as many as a partner at the threshold cannot miss."""
    def find(b: pa.RecordBatch) -> Iterator[np.ndarray]:
        rows, held, waiting = b.column(0).to_numpy(), [], 0
        table = np.frombuffer(rarity.value, np.uint8)
        for i, s in shingle_sets(b.column(1), size):
            n = len(s)
            if not n:
                continue
            ties = mix(s ^ np.uint64(0x5851F42D4C957F2D)) if second else s
            order = (table[(s >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (ties >> np.uint64(8))
            first = np.sort(order)[:n - (percent * n + 99) // 100 + 1]
            held.append(places(mix(first), np.full(len(first), rows[i]), np.arange(len(first)), np.full(len(first), n)))
            waiting += len(first)
            if waiting > 1 << 19:
                yield np.concatenate(held)
                held, waiting = [], 0
        if held:
            yield np.concatenate(held)
    return find


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared prefix tokens as lists; ``fresh`` counts the tokens before the first shared one."""
    for b in batches:
        found = [np.frombuffer(p, PLACE) for p in b.column(1).to_pylist()]
        at = pa.array(np.concatenate(([0], np.cumsum([len(f) for f in found]))), pa.int32())
        flat = np.concatenate(found) if found else np.zeros(0, PLACE)
        yield pa.RecordBatch.from_arrays(
            [b.column(0), pa.array([int(f["b"][0]) for f in found], pa.int32()), pa.array([int(f["a"].min()) for f in found], pa.int32()),
             pa.ListArray.from_arrays(at, pa.array(flat["key"].astype(np.int64))), pa.ListArray.from_arrays(at, pa.array(flat["a"]))],
            ["row", "n", "fresh", "tokens", "at"])


def _compare(size: int, percent: int):
    """The pairs whose shingle sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for b in batches:
            a, c, linked = b.column(0).to_pylist(), b.column(1).to_pylist(), []
            texts = b.column(3)
            for i, s in shingle_sets(b.column(2), size):
                if c[i] != hub:
                    hub, hub_set = c[i], next(shingle_sets(texts.slice(i, 1), size))[1]
                both = len(np.intersect1d(s, hub_set, assume_unique=True))
                linked.append(100 * both >= percent * (len(s) + len(hub_set) - both))
            keep = np.array(linked, bool)
            yield pa.RecordBatch.from_arrays([pa.array(np.array(a)[keep], pa.int64()), pa.array(np.array(c)[keep], pa.int64())], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The component of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``.  A document's set is its distinct
    shingles of ``size`` words (A-Z lower-cased); fewer words are one shingle,
    and a null or empty text has none and is linked with nothing.  Documents
    link when their Jaccard similarity is at least ``percent`` in a hundred.
    Returns ``doc`` (the input row), ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable by links) and ``kept``, which is true for one
    row of each component.  Rows that repeat an id are documents of their own.
    """
    packed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    table = bucketed(packed, "row", "shingle_join")
    texts = table.select("row", F.coalesce("doc.text", F.lit("")).alias("text"))
    profile = staged(texts.mapInArrow(tidy(_profile(size)), "row long, n long, mark long, slot int, counts binary"), "shingle_profile")

    # A fixed megabyte, whatever the input.
    slots = (profile.where("slot is not null").select("slot", "counts").repartition("slot").mapInArrow(_total, "slot int, rarity binary").collect())
    rarity = bytearray(_SLOTS)
    for slot, part in slots:
        rarity[slot * _CHUNK:(slot + 1) * _CHUNK] = part
    shared = docs.sparkSession.sparkContext.broadcast(bytes(rarity))

    # Equal sets are one document from here on.
    sets = profile.where("row is not null").select("row", "n", "mark")
    first = sets.where("n > 0").groupBy("n", "mark").agg(F.min("row").alias("head"))
    heads = staged(sets.join(first, ["n", "mark"], "left").select("row", "n", F.coalesce("head", "row").alias("head")), "shingle_heads")
    single = texts.join(heads.where("row = head and n > 0").select("row"), "row", "left_semi")

    shape = "row long, n int, fresh int, tokens array<long>, at array<int>"
    one = staged(recurring(single, _prefixes(size, percent, shared, False), keys=True).mapInArrow(_unpack, shape), "shingle_prefixes")
    some = texts.join(one.select("row"), "row", "left_semi")
    two = recurring(some, _prefixes(size, percent, shared, True), keys=True).mapInArrow(_unpack, shape)
    drawn = staged(one.join(two.select("row", F.col("tokens").alias("second")), "row"), "shingle_candidates")
    held = drawn.select("row", "n", "fresh", F.explode(F.arrays_zip("tokens", "at")).alias("t")).select("row", "n", "fresh", F.col("t.tokens").alias("token"), F.col("t.at").alias("at"))

    def alike(n: str, m: str) -> str:
        return f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m})"

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """Pairs (a, b) that share a prefix token under the second order too and whose sets are similar."""
        near = (pairs.join(drawn.selectExpr("row as a", "second as a_second"), "a").join(drawn.selectExpr("row as b", "second as b_second"), "b")
                .where("arrays_overlap(a_second, b_second)").select("a", "b"))
        with_text = near.join(texts.selectExpr("row as a", "text as a_text"), "a").join(texts.selectExpr("row as b", "text as b_text"), "b")
        return staged(with_text.select("a", "b", "a_text", "b_text").mapInArrow(tidy(_compare(size, percent)), "a long, b long"), name)

    # The hub of a token is its document with the fewest shingles of its own.
    hubs = held.groupBy("token").agg(F.min(F.struct("fresh", "row", "n")).alias("hub"))
    likely = (held.join(hubs, "token").where("row <> hub.row").where(alike("n", "hub.n"))
              .groupBy("row", F.col("hub.row").alias("hub")).count()
              .groupBy("row").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")))
    links = linked(likely.selectExpr("row as a", "hub as b"), "shingle_hubs")
    roots = components(links, "shingle_components")

    placed = held.join(roots, F.col("row") == F.col("node"), "left").select("row", "n", "token", "at", F.coalesce("root", "row").alias("root"))
    split = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("token")
    placed = staged(placed.join(split, "token"), "shingle_open")
    x, y = placed.alias("x"), placed.alias("y")
    # After the first shared token, the smaller rest bounds what two sets can still share.
    enough = f"{100 + percent} * (1 + least(x.n - x.at - 1, y.n - y.at - 1)) >= {percent} * (x.n + y.n)"
    rest = (x.join(y, F.expr(f"x.token = y.token and x.root < y.root and {alike('x.n', 'y.n')} and {enough}"))
            .selectExpr("x.row as a", "y.row as b").distinct())
    links = links.union(linked(rest, "shingle_rest"))
    roots = components(links, "shingle_components")

    joined = heads.join(roots, F.col("head") == F.col("node"), "left").select("row", "n", F.coalesce("root", "head").alias("root"))
    first = table.select("row", "doc.doc_id").join(joined, "row").groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    return table.join(joined.join(first, "root"), "row").select(
        "doc", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))
