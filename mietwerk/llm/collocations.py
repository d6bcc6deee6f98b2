"""Phrase collocations by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, again and again.  Phrases of
all lengths are counted in the same scans: a longer phrase joins in as soon as
both phrases it is made of, without its last and without its first word, have been
met often enough, and it leaves after one full cycle, when every shard has been
counted once.  So most counts end soon after the first pass over the corpus.

When a phrase may join in is kept in a table of fixed size, by slots that phrases
share.  A shared slot may let a phrase in early, which costs some counting and
changes no count.

The table of counts also tells one slice of the corpus in which each phrase stands, so that
its parts are looked up in that slice only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mietwerk.llm.staging import staged
from mietwerk.llm.words import Words, mix, split_words, text_slices, tidy

_SLOT_BITS = 23
_NEVER = 255
_CHUNK = 1 << 18
# Signs and line ends that no phrase spans, and the white space between words.
_BREAKS = b".,;:!?\n\v\f\r"
_BETWEEN = b" \t"

_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(_BREAKS)] = True
_APART = _IS_BREAK.copy()
_APART[list(_BETWEEN)] = True


@lru_cache(maxsize=4096)
def _language_key(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def _pieces(langs: list[str], texts: pa.Array) -> Iterator[tuple[int, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """(first text, bytes, words, word keys, place of each word in the keys) of runs of texts.

    Keys differ between languages; a key of 0 stands between pieces and after each text.
    """
    for i, data, at in text_slices(texts):
        words = split_words(data, at, lower=True, space=_APART)
        of = np.repeat(np.arange(len(at) - 1), np.diff(words.first))
        lang = np.array([_language_key(x) for x in langs[i:i + len(at) - 1]], np.uint64)
        breaks = np.concatenate(([0], np.cumsum(_IS_BREAK[data])))[words.start]
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (breaks[1:] != breaks[:-1])
        place = np.arange(len(of)) + np.cumsum(new) - 1
        keys = np.zeros(place[-1] + 2 if len(place) else 0, np.uint64)
        keys[place] = _sized(mix(words.hashes ^ lang[of]), 1)
        yield i, data, words, keys, place


def _sized(keys: np.ndarray, size: int) -> np.ndarray:
    """Hashes with the number of words, less one, in their low three bits."""
    return (keys | np.uint64(7)) ^ np.uint64(8 - size)


def phrase_keys(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Keys of the phrases of 1, 2, ... words that begin at each place; 0 where none does."""
    keys = [words]
    for size in range(2, longest + 1):
        a, b = keys[-1][:-1], keys[-1][1:]
        joined = _sized(mix(a * np.uint64(0x9E3779B97F4A7C15) + b), size)
        joined[(a == 0) | (b == 0)] = 0
        keys.append(joined)
    return keys


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two slots for each key, from different bits of it; what is noted for a key stands in both."""
    mask = np.uint64((1 << _SLOT_BITS) - 1)
    return (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), (keys >> np.uint64(3) & mask).astype(np.int64) + (1 << _SLOT_BITS)


def _slots_of(rows: DataFrame) -> np.ndarray:
    """Marks the slots that the column ``key`` of ``rows`` falls into.  Spark puts the bits together; two megabytes reach the driver."""
    first = F.shiftrightunsigned("key", 64 - _SLOT_BITS)
    second = F.shiftrightunsigned("key", 3).bitwiseAND((1 << _SLOT_BITS) - 1) + (1 << _SLOT_BITS)
    slots = rows.select(F.explode(F.array(first + 1, second + 1)).alias("slot"))
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    hit = np.zeros(2 << _SLOT_BITS, bool)
    for part, bits in parts:
        hit[(part - 1) * 8 * len(bits):part * 8 * len(bits)] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return hit


def _marked(keys: np.ndarray, marks: np.ndarray, place: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """Places of the keys whose slots are both marked, with keys that were marked together with a ``place``."""
    first, second = _slots(keys ^ place)
    return np.flatnonzero((keys != 0) & marks[first] & marks[second])


def _reader(shards: int):
    """The words of each text as keys, in the slice that its task has read and the shard of that slice."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for b in batches:
            langs = b.column(0).to_pylist()
            for i, _, words, keys, place in _pieces(langs, b.column(1)):
                n = np.diff(words.first)
                ends = np.concatenate(([0], place + 2))[words.first]  # a text's words and the 0 behind them
                rows = len(n)
                packed = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(keys)])
                yield pa.RecordBatch.from_arrays([pa.array([part % shards] * rows, pa.int32()), pa.array([part] * rows, pa.int32()), b.column(0)[i:i + rows], pa.array(n), packed],
                                                 ["shard", "slice", "lang", "n", "words"])
    return read


def _streams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of many texts, one after the other, and the row that each is from."""
    held, waiting = [], 0
    for k, raw in enumerate(words, 1):
        held.append(np.frombuffer(raw.as_buffer(), np.uint64))
        waiting += len(held[-1])
        if waiting >= _CHUNK or k == len(words):
            yield np.concatenate(held), np.repeat(np.arange(k - len(held), k), [len(x) for x in held])
            held, waiting = [], 0


def _counter(turn: int, shards: int, longest: int, begins):
    """Counts of the phrases that take part in scan ``turn``, with the scan at which each began and a slice that has it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.frombuffer(begins.value, np.uint8)
        for b in batches:
            part = b.column(1).to_numpy()
            for words, row in _streams(b.column(0)):
                keys, begin = phrase_keys(words, longest), np.zeros(len(words), np.uint8)
                for size, key in enumerate(keys):
                    if size:
                        first, second = _slots(keys[size - 1])
                        known = np.maximum(begin, np.maximum(slots[first], slots[second]))
                        begin = np.maximum(known[:-1], known[1:])
                    live = np.flatnonzero((key != 0) & (begin != _NEVER) & (begin.astype(np.int16) > turn - shards))
                    found, first, n = np.unique(key[live], return_index=True, return_counts=True)
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(begin[live[first]].astype(np.int32)), pa.array(n), pa.array(part[row[live[first]]])], ["key", "begin", "n", "slice"])
    return count


class _Once:
    """Tells keys that a task has not met yet.  A slot remembers its last key only, so a few come twice."""

    def __init__(self) -> None:
        self.last = np.zeros(1 << _SLOT_BITS - 3, np.uint64)

    def new(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys not seen before, each once, and where they stand in ``keys``."""
        slot = (keys >> np.uint64(64 - _SLOT_BITS + 3)).astype(np.int64)
        fresh = np.flatnonzero(self.last[slot] != keys)
        found, first = np.unique(keys[fresh], return_index=True)
        self.last[slot[fresh[first]]] = found
        return found, fresh[first]


def _parter(longest: int, wanted):
    """Phrases wanted from their slice, with their language and the keys of their first and last 1, 2, ... words."""
    names = ["key", "tongue", *[f"{end}{k}" for k in range(1, longest) for end in ("first", "last")]]

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, once = np.frombuffer(wanted.value, bool), _Once()
        for b in batches:
            tongue, place = b.column(1).to_numpy(), b.column(2).to_numpy().view(np.uint64)
            for words, row in _streams(b.column(0)):
                keys, here = phrase_keys(words, longest), place[row]
                for size in range(2, longest + 1):
                    key = keys[size - 1]
                    live = _marked(key, known, here[:len(key)])
                    new, at = once.new(key[live])
                    at = live[at]
                    none = np.zeros(len(at), np.uint64)
                    parts = [p for k in range(1, longest) for p in ((keys[k - 1][at], keys[k - 1][at + size - k]) if k < size else (none, none))]
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (new, tongue[row[at]], *parts)], names)
    return part, names


def _speller(longest: int, wanted):
    """The words of wanted phrases."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, once = np.frombuffer(wanted.value, bool), _Once()
        for b in batches:
            for _, data, words, one, place in _pieces(b.column(0).to_pylist(), b.column(1)):
                word_at = np.zeros(len(one), np.int64)
                word_at[place] = np.arange(len(place))
                for size, key in enumerate(phrase_keys(one, longest)[1:], 2):
                    live = _marked(key, known)
                    new, at = once.new(key[live])
                    begin = word_at[live[at]]
                    spans = [data[a:z].tobytes().lower().decode().replace("\t", " ").split(" ") for a, z in
                             zip(words.start[begin].tolist(), words.end[begin + size - 1].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), pa.array([" ".join(filter(None, span)) for span in spans], pa.string())], ["key", "phrase"])
    return spell


def _frequent(words: DataFrame, least: int, longest: int, shards: int) -> DataFrame:
    """(key, a, slice) of every phrase of up to ``longest`` words that occurs ``least`` times: its count and a slice that has it."""
    sc = words.sparkSession.sparkContext
    begins = np.full(2 << _SLOT_BITS, _NEVER, np.uint8)
    counts, turn, last = None, 0, 0
    while turn < last + shards:
        shared = sc.broadcast(begins.tobytes())
        found = (words.where(F.col("shard") == turn % shards).select("words", "slice")
                 .mapInArrow(tidy(_counter(turn, shards, longest, shared)), "key long, begin int, n long, slice int"))
        both = found if counts is None else found.union(counts)
        total = both.groupBy("key", "begin").agg(F.sum("n").alias("n"), F.min("slice").alias("slice"))
        turn += 1
        # After its full cycle a phrase is frequent or done with.
        counts = staged(total.where((F.col("n") >= least) | (F.col("begin") + shards > turn)), "phrase_counts")
        reached = _slots_of(counts.where((F.col("n") >= least) & (F.col("key").bitwiseAND(7) < longest - 1)))
        new = reached & (begins == _NEVER)
        if new.any():
            begins[new], last = turn, turn
        shared.unpersist()
    return counts.select("key", F.col("n").alias("a"), "slice")


def _parts(phrases: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """``phrases`` with their language and the keys of their parts, each from its own slice; a few others come along."""
    place = F.xxhash64("slice")
    part, names = _parter(longest, words.sparkSession.sparkContext.broadcast(_slots_of(phrases.select(F.col("key").bitwiseXOR(place).alias("key"))).tobytes()))
    return words.select("words", F.xxhash64("lang").alias("tongue"), place.alias("place")).mapInArrow(tidy(part), ", ".join(f"{n} long" for n in names))


def _with_parts(frequent: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """``frequent`` phrases of two and more words with the keys of their parts."""
    phrases = frequent.where(F.col("key").bitwiseAND(7) > 0)
    rows = _parts(phrases, words, longest)
    return staged(phrases.drop("slice").join(rows.groupBy("key").agg(*[F.any_value(n).alias(n) for n in rows.columns[1:]]), "key"), "phrases")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, most: int = 2000, shards: int = 2) -> DataFrame:
    """The phrases of each language whose words go together most.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored, a null text is
    empty and a null language is ``und``.  A-Z are lower-cased.  Phrases are 2 to
    ``longest`` (at most 8) words within a piece of text that has no ``.,;:!?`` or line end,
    and occur ``least`` times or more; every occurrence counts, also in repeated rows.  Cut
    after ``k`` words, a phrase met ``a`` times scores ``floor(2000000 * a / (l + r))``,
    with ``l`` and ``r`` the counts of its two parts; its lowest score counts.  Phrases
    that nearly always (80 %) stand in a longer one are left out.  Returns the first ``most``
    of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``.  An empty table gives no rows.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    words = staged(texts.mapInArrow(tidy(_reader(shards)), "shard int, slice int, lang string, n long, words binary"), "phrase_words")
    frequent = _frequent(words, least, longest, shards)

    phrases = _with_parts(frequent, words, longest)
    size = F.col("key").bitwiseAND(7) + 1
    last = F.array(*[F.col(f"last{k}") for k in range(1, longest)])
    cuts = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"first{k}").alias("first"), F.get(last, (size - k - 1).cast("int")).alias("rest")) for k in range(1, longest)]))
    left, right = (frequent.select(F.col("key").alias(part), F.col("a").alias(n)) for part, n in (("first", "l"), ("rest", "r")))
    scored = (phrases.select("key", "a", size.alias("size"), cuts.alias("cut")).where("cut.k < size").select("key", "a", "cut.*").join(left, "first").join(right, "rest")
              .withColumn("score", F.expr("cast(2000000 as decimal(38, 0)) * a div (l + r)"))
              .groupBy("key").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # A phrase in a much longer one also stands in one that is a word longer, and that is at least as frequent.
    first = F.array(*[F.col(f"first{k}") for k in range(1, longest)])
    inside = F.explode(F.array(*[F.get(end, (size - 2).cast("int")) for end in (first, last)]))
    longer = phrases.where(size > 2).select(inside.alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    order = Window.partitionBy("tongue").orderBy(F.desc("cut.score"), F.desc("a"))
    # Words are looked up only for phrases that may be among the first; ties beyond them are still in.
    best = staged(phrases.select("key", "tongue", "a").join(longer, "key", "left").where("longer is null or cast(100 as decimal(38, 0)) * longer < cast(80 as decimal(38, 0)) * a")
                  .join(scored, "key").withColumn("rank", F.rank().over(order)).where(F.col("rank") <= most).drop("rank", "longer"), "phrases_ranked")
    spelt = texts.mapInArrow(tidy(_speller(longest, sc.broadcast(_slots_of(best).tobytes()))), "key long, phrase string").groupBy("key").agg(F.min("phrase").alias("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).withColumn("tongue", F.xxhash64("lang"))
    return (best.join(spelt, "key").withColumn("rank", F.row_number().over(order.orderBy(F.desc("cut.score"), F.desc("a"), "phrase")).cast("long"))
            .where(F.col("rank") <= most).join(totals, "tongue").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
