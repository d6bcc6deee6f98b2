"""Which 64-bit keys of a corpus occur at more than one place.

Map tasks send their keys as packed arrays, dealt out by key range, and a key
that a task has met twice is known to recur: the task sends it once for the
others to see, and its own places need no answer.  So a key that a third of all
documents hold reaches its range only once from each slice of input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mietwerk.llm.staging import shuffle_width
from mietwerk.llm.words import mix, tidy

#: A place: the row that holds the key, and two numbers of the caller's own.
PLACE = np.dtype([("key", "<u8"), ("row", "<i8"), ("a", "<i4"), ("b", "<i4")])
_PACKED = "range int, known boolean, places binary"
_ANSWERS = "owner int, places binary"
_FOUND = "row long, places binary"
_DEALT = 1 << 18
# A range is worked through in blocks of keys, so that a fraction of it is unpacked at a time.
_BLOCKS = 4


def places(key: np.ndarray, row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty(len(key), PLACE)
    out["key"], out["row"], out["a"], out["b"] = key, row, a, b
    return out


def _pack(some: np.ndarray) -> bytes:
    """Places byte plane by byte plane, so that equal high bytes compress away."""
    planes = np.ascontiguousarray(some.view(np.uint8).reshape(len(some), -1).T)
    return len(some).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], n * PLACE.itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(PLACE.itemsize, n).T).reshape(-1).view(PLACE)


def _deal(found: np.ndarray, ranges: int, turn: int) -> Iterator[tuple[int, bool, bytes]]:
    """Rows for the reducers: places to be answered by key range, places already known anywhere."""
    found = found[np.argsort(found["key"], kind="stable")]
    key = found["key"]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    several = ~first
    several[:-1] |= ~first[1:]
    if several.any():
        yield turn % ranges, True, _pack(found[several])
    sent = found[first]
    sent["row"][several[first]] = -1  # asks for no answer
    cuts = np.searchsorted(sent["key"], (np.arange(1, ranges, dtype=np.float64) * (2.0**64 / ranges)).astype(np.uint64))
    told = several[first]
    for r, (part, twice) in enumerate(zip(np.split(sent, cuts), np.split(told, cuts), strict=True)):
        if len(part):
            part["a"][twice] = 0
            yield r, False, _pack(part)


def _answerer(ranges: int, keys: bool):
    def answer(rows: pa.Table) -> pa.Table:
        """Places in one range whose key came from elsewhere too, dealt out by document."""
        packed = list(zip(rows.column("known").to_pylist(), rows.column("places").to_pylist(), strict=True))
        low = rows.column("range")[0].as_py()
        cuts = ((low + np.arange(1, _BLOCKS) / _BLOCKS) * (2.0**64 / ranges)).astype(np.uint64)  # between the blocks
        answers = [np.zeros(0, PLACE)]
        for block in range(_BLOCKS):
            parts = [answers[0]]
            for p in (_unpack(p) for known, p in packed if not known):  # in the order of their keys
                at = [0, *np.searchsorted(p["key"], cuts).tolist(), len(p)]
                parts.append(p[at[block]:at[block + 1]].copy())
            asked = np.concatenate(parts)
            key = np.sort(asked["key"])
            again = np.unique(key[1:][key[1:] == key[:-1]])
            answers.append(asked[(asked["row"] >= 0) & np.isin(asked["key"], again)])
        found = np.concatenate([*answers, *(_unpack(p) for known, p in packed if known)])
        if not keys:
            found["key"] = 0
        owner = (mix(found["row"].astype(np.uint64)) % np.uint64(ranges)).astype(np.int32)
        order = np.lexsort((found["a"], found["row"], owner))
        found, owner = found[order], owner[order]
        parts = [(r, _pack(p)) for r, p in enumerate(np.split(found, np.searchsorted(owner, np.arange(1, ranges)))) if len(p)]
        pa.default_memory_pool().release_unused()
        return pa.table({"owner": pa.array([r for r, _ in parts], pa.int32()), "places": pa.array([p for _, p in parts], pa.binary())})
    return answer


def _by_row(rows: pa.Table) -> pa.Table:
    """One row for each document."""
    found = np.concatenate([_unpack(p) for p in rows.column("places").to_pylist()])
    found = found[np.lexsort((found["a"], found["row"]))]
    row = found["row"]
    at = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
    raw, size = found.tobytes(), PLACE.itemsize
    places = [raw[i * size:j * size] for i, j in zip(at.tolist(), [*at[1:].tolist(), len(row)], strict=True)]
    return pa.table({"row": pa.array(row[at], pa.int64()), "places": pa.array(places, pa.binary())})


def recurring(source: DataFrame, find: Callable[[pa.RecordBatch], Iterator[np.ndarray]], keys: bool = False) -> DataFrame:
    """(row, places): for each document its places whose key occurs at another place too.

    ``find`` gives arrays of :data:`PLACE` for a batch, each key once for each
    place; ``places`` holds such an array.  The keys come back only if asked for.
    """
    ranges = shuffle_width(source.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, held, waiting = TaskContext.get().partitionId(), [], 0

        def deal() -> pa.RecordBatch:
            r, known, packed = zip(*_deal(np.concatenate(held), ranges, turn), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(r, pa.int32()), pa.array(known), pa.array(packed, pa.binary())], ["range", "known", "places"])

        for b in batches:
            for found in find(b):
                held.append(found)
                waiting += len(found)
                if waiting >= _DEALT:
                    yield deal()
                    turn, held, waiting = turn + 1, [], 0
        if waiting:
            yield deal()

    answers = source.mapInArrow(tidy(run), _PACKED).groupBy("range").applyInArrow(_answerer(ranges, keys), _ANSWERS)
    return answers.groupBy("owner").applyInArrow(_by_row, _FOUND)
