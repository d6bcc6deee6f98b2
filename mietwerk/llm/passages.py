"""Removal of passages that occur more than once in a corpus, by level-wise doubling.

A window is ``length`` consecutive words.  Comparing the hashes of all windows
would shuffle the whole corpus several times over, so shorter windows come
first: about a quarter, then half of the length.  At each level a full window is
stood for by the short window inside it with the smallest hash.  Equal windows
have equal stand-ins, so a window whose stand-in occurs nowhere else is settled;
only the others are looked at again at twice the length, and at last whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mietwerk.llm.recurrence import PLACE, places, recurring
from mietwerk.llm.staging import bucketed, staged
from mietwerk.llm.words import split_words, text_slices, tidy, window_hashes


def levels(length: int) -> list[int]:
    """Window lengths from about a quarter of ``length``, each at most twice the one before."""
    return sorted({max(1, -(-length // 4)), max(1, -(-length // 2)), length})


def _smallest_at(h: np.ndarray, width: int) -> np.ndarray:
    """For each start, the index of the first smallest of ``width`` values."""
    at, reach = np.arange(len(h)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:len(at) - step], at[step:]
        at = np.where(h[left] <= h[right], left, right)
        reach += step
    return at


def _find(size: int, length: int, again: bool):
    """Stand-ins of ``size`` words for the windows that are still in question."""
    def find(b: pa.RecordBatch) -> Iterator[np.ndarray]:
        rows = b.column(0).to_numpy()
        open_at = b.column(2).to_pylist() if again else None
        for i, data, at in text_slices(b.column(1)):
            words = split_words(data, at, lower=False)
            count = len(words.hashes) - length + 1
            if count < 1:
                continue
            n = np.diff(words.first)
            live = np.zeros(len(words.hashes) + 1, np.int32)
            if again:
                for d in range(len(n)):
                    found = np.frombuffer(open_at[i + d], PLACE)
                    np.add.at(live, found["a"] + words.first[d], 1)
                    np.add.at(live, found["a"] + found["b"] + words.first[d], -1)
            else:
                inside = n >= length
                live[words.first[:-1][inside]] += 1
                live[(words.first[:-1] + n - length + 1)[inside]] -= 1
            starts = np.flatnonzero(np.cumsum(live)[:count] > 0)
            if not len(starts):
                continue
            h = window_hashes(words.hashes, size)
            stand = _smallest_at(h, length - size + 1)[starts]
            doc = np.searchsorted(words.first, starts, "right") - 1
            new = np.ones(len(starts), bool)  # one place for each run of windows with the same stand-in
            new[1:] = stand[1:] != stand[:-1]
            lead = np.flatnonzero(new)
            last = np.append(lead[1:], len(starts)) - 1
            yield places(h[stand[lead]], rows[i + doc[lead]], starts[lead] - words.first[doc[lead]], starts[last] - starts[lead] + 1)
    return find


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Every document without the words of windows that also start anywhere else.

    ``docs`` needs a ``text`` column.  Words are runs of bytes other than space
    and 0x09-0x0D, compared as they are.  Returns ``doc`` (the input row, so that
    no column name can clash), ``n_words``, ``n_removed`` and ``kept`` (the
    words left, joined by one space).  Null and empty texts have no words;
    repeated rows repeat each other's passages, so all their windows go; texts
    of fewer than ``length`` words stay whole.  Windows are judged on the
    input, so no copy of a repeated passage is left.
    """
    packed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    table = bucketed(packed, "row", "passages")
    found = None
    for size in levels(length):
        text = F.coalesce(F.col("doc.text"), F.lit("")).alias("text")
        source = table.select("row", text) if found is None else table.join(found, "row").select("row", text, "places")
        found = staged(recurring(source, _find(size, length, found is not None)), "repeated")
    table = table.join(found, "row", "left").select("doc", "places")
    doc_type = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(0).field("text")
            n_words, n_removed, kept = [], [], []
            for i, found_here in enumerate(b.column(1).to_pylist()):
                words = (texts[i].as_py() or "").encode().split()
                gone = 0
                n_words.append(len(words))
                if found_here:
                    spans = np.frombuffer(found_here, PLACE)
                    cover = np.zeros(len(words) + 1, np.int32)
                    np.add.at(cover, spans["a"], 1)
                    np.add.at(cover, spans["a"] + spans["b"] + length - 1, -1)
                    left = np.cumsum(cover)[:-1] == 0
                    gone = len(words) - int(left.sum())
                    words = list(compress(words, left.tolist()))
                n_removed.append(gone)
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc", "n_words", "n_removed", "kept"])

    out = T.StructType().add("doc", doc_type).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return table.mapInArrow(tidy(keep), out)
