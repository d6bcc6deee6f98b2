"""Packing of documents into fixed-length training sequences: concatenate and cut.

All documents are laid end to end and cut every ``width`` tokens, so only the
last sequence has padding.  Two passes over a written token table do it: the
first sums the tokens of each partition, and prefix sums of those totals say
where each partition begins in the whole; the second cuts every document at the
sequence borders and gives one record for each piece.  No token is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.staging import staged
from mietwerk.llm.tokens import word_tokenizer
from mietwerk.llm.words import tidy

_TOKENS = "doc_id long, part int, begins long, n_tokens long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_GROUP_BYTES = 4 << 20


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of every document, each closed by ``end_id``, as 16-bit ids.

    ``part`` is the task's partition and ``begins`` the number of tokens of
    earlier documents in it.  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, begins = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for b in batches:
            keys, texts = b.column(0), b.column(1)
            size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            i = 0
            while i < len(keys):
                j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + _GROUP_BYTES, "right")))
                ids, n = words.encode(texts[i:j])
                ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
                at = np.concatenate(([0], np.cumsum(n)))
                packed = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer((2 * at).astype(np.int32)), pa.py_buffer(ids.astype("<u2"))])
                yield pa.RecordBatch.from_arrays(
                    [keys[i:j], pa.array([part] * (j - i), pa.int32()), pa.array(begins + at[:-1]), pa.array(n), packed],
                    ["doc_id", "part", "begins", "n_tokens", "ids"])
                begins += int(at[-1])
                i = j

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tidy(run), _TOKENS)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, width: int = 4096) -> DataFrame:
    """One row for each piece of a document in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and
    repeated or null ids are packed like any other row.  ``tokenizer`` is the
    path of a tokenizer file with ids below 65,536.  Returns ``doc_id``,
    ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens`` (with ``end_id``), ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (little-endian unsigned 32-bit ids).  Sequences are
    full but for the last one.  An empty table gives no rows.
    """
    tokens = staged(tokenize(docs, tokenizer, end_id), "tokens")
    # One row for each partition of the input, never for each document.
    totals = sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = dict(zip([p for p, _ in totals], accumulate([0, *(n for _, n in totals)]), strict=False))
    shared = docs.sparkSession.sparkContext.broadcast(before)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            part, begins, n = (b.column(i).to_numpy() for i in (1, 2, 3))
            begin = begins + np.array([shared.value[p] for p in part])
            first, last = begin // width, (begin + n - 1) // width
            pieces = last - first + 1
            row = np.repeat(np.arange(len(n)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row]
            low = np.maximum(begin[row], sequence * width)
            high = np.minimum((begin + n)[row], (sequence + 1) * width)
            start = low - begin[row]
            raw = b.column(4).to_pylist()
            ids = [np.frombuffer(raw[r], "<u2", h, 2 * s).astype("<u4").tobytes()
                   for r, s, h in zip(row.tolist(), start.tolist(), (high - low).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(row)), pa.array(start), pa.array(high - low), pa.array(n[row]),
                 pa.array(sequence), pa.array(low - sequence * width), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return tokens.mapInArrow(tidy(cut), _PIECES)
