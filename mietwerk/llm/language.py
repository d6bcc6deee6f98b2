"""Language identification by a string kernel with landmarks.

The kernel of two texts is the cosine of their presence vectors over byte
n-grams of one to three bytes, blended in one hashed space.  A Nyström map
through landmark texts makes kernel ridge regression a small linear problem, one
against the rest for each language; whole texts are scored in batches, by a
matrix product with the landmarks and one with the regression weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.staging import hashed_share, whole_rows, with_doc
from mietwerk.llm.words import text_slices, tidy

UNKNOWN = "und"
_BITS = 13
_GROUP = 256
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32


def presence(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(index of the first text, unit presence vectors) of groups of texts, over all their n-grams."""
    for i, data, at in text_slices(texts):
        for j in range(0, len(at) - 1, _GROUP):
            ends = at[j:j + _GROUP + 1]
            raw = _LOWER[data[ends[0]:ends[-1]]]
            n = len(ends) - 1
            doc = np.repeat(np.arange(n, dtype=np.int64) << _BITS, np.diff(ends))
            seen = np.zeros(n << _BITS, np.float32)
            code = raw
            for size in (1, 2, 3):
                if size > 1:
                    code = code[:-1] | (raw[size - 1:] << np.uint32(8 * (size - 1)))
                whole = doc[:len(code)] == doc[size - 1:]
                slot = ((code + np.uint32(size << 24)) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
                seen[(doc[:len(code)] + slot)[whole]] = 1
                if len(code) < 2:
                    break
            seen = seen.reshape(n, -1)
            yield i + j, seen / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmark vectors, regression weights for each language and the languages."""

    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.landmarks) @ self.weights


def _moments(labelled: DataFrame, marks: np.ndarray, root: np.ndarray) -> dict[str, tuple[int, np.ndarray]]:
    """How many texts each language has, and the sum and second moments of their mapped vectors, over all rows."""
    shared, width = labelled.sparkSession.sparkContext.broadcast((np.ascontiguousarray(marks.T), root.astype(np.float32))), root.shape[1]
    schema = pa.schema([("lang", pa.string()), ("task", pa.int32()), ("n", pa.int64()), ("sums", pa.binary())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks, turn = shared.value
        count: dict[str, int] = {}
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            lang = b.column(1).dictionary_encode()
            names, which = lang.dictionary.to_pylist(), lang.indices.to_numpy()
            for i, v in presence(b.column(0)):
                z, own = (v @ landmarks) @ turn, which[i:i + len(v)]
                for k in np.unique(own).tolist():
                    some, name = z[own == k].astype(float), names[k]
                    count[name] = count.get(name, 0) + len(some)
                    total = sums.setdefault(name, np.zeros((width + 1, width)))
                    total[0] += some.sum(0)
                    total[1:] += some.T @ some
        task = TaskContext.get().partitionId()
        for name, total in sums.items():
            yield pa.RecordBatch.from_pylist([{"lang": name, "task": task, "n": count[name], "sums": total.tobytes()}], schema=schema)

    def merge(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in rows.column("sums"))
        return pa.table([rows.column("lang")[:1], rows.column("task")[:1], pa.array([sum(rows.column("n").to_pylist())]), pa.array([total.tobytes()], pa.binary())], schema=schema)

    fields = "lang string, task int, n long, sums binary"
    found = labelled.select("text", "lang").mapInArrow(add, fields)
    # In two steps, so that no group holds the sums of all tasks.
    found = found.groupBy("lang", F.col("task") % 32).applyInArrow(lambda rows: merge(rows), fields).groupBy("lang").applyInArrow(lambda rows: merge(rows), fields)
    return {r["lang"]: (r["n"], np.frombuffer(r["sums"]).reshape(-1, width)) for r in found.collect()}


def fit_languages(labelled: DataFrame, quota: int = 400, landmarks: int = 160, ridge: float = 1e-2) -> LanguageModel:
    """A model of the values of ``lang`` in ``labelled`` (columns ``text`` and ``lang``).

    The regression learns from every text that has a language.  Only the
    landmarks, which span the space it works in, are single texts: they are taken
    in turn from about ``quota`` texts of each language, picked by a hash of the
    text.  Without any labelled text the model knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", F.col("lang").cast("string").alias("lang"))
    rows = hashed_share(labelled, "lang", quota).toArrow()
    if not len(rows):
        return LanguageModel(np.zeros((1 << _BITS, 0), np.float32), np.zeros((0, 0), np.float32), [])
    order = np.argsort(rows.column("lang").to_numpy(), kind="stable")
    lang = rows.column("lang").to_numpy()[order]
    turn = np.arange(len(lang)) - np.searchsorted(lang, lang)
    chosen = rows.column("text").take(pa.array(order[np.argsort(turn, kind="stable")[:landmarks]]))
    marks = np.concatenate([v for _, v in presence(chosen)])
    value, vector = np.linalg.eigh((marks @ marks.T).astype(float))
    good = value > 1e-6 * value[-1]
    root = vector[:, good] / np.sqrt(value[good])
    moments = _moments(labelled, marks, root)
    names = sorted(moments)
    # Every language weighs the same, however many texts it has.
    square = sum(total[1:] / n for n, total in moments.values())
    mean = np.stack([moments[x][1][0] / moments[x][0] for x in names])
    solved = np.linalg.solve(square + ridge * np.eye(len(square)) / landmarks, mean.T @ (2 * np.eye(len(names)) - 1))
    return LanguageModel(np.ascontiguousarray(marks.T), (root @ solved).astype(np.float32), names)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text.

    ``docs`` needs ``text``.  Returns ``doc`` (the input row), ``lang_pred`` and
    ``score`` (0 to 1).  A null text, one without any letter, and every text
    under a model without languages give ``und`` with score 0.  No other column
    is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for b in batches:
            texts = b.column(0).field("text")
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if known.languages:
                for i, v in presence(texts):
                    s = known.scores(v)
                    best[i:i + len(s)] = s.argmax(1)
                    score[i:i + len(s)] = np.clip((s.max(1) + 1) / 2, 0, 1)
            lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
            names = [known.languages[k] if ok and k >= 0 else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))], ["doc", "lang_pred", "score"])

    return whole_rows(docs).mapInArrow(tidy(run), with_doc(docs, "lang_pred string, score double"))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text`` and ``lang``) without texts in none of the languages that it has labels for.

    A text goes if it has no letter or scores far lower than labelled texts of
    like length do under a model that has not seen them: the limit is a quarter
    of the way from 0.5, which speaks neither for nor against a language, to their
    first percentile.  Where that is below 0.55, as for very short texts, there is no
    limit.  The model learns from all labelled texts; for the limits one half of
    them is scored by a model of the other.  Without any label all texts with a
    letter stay.
    """
    def length(text):
        return F.floor(F.log(4.0, F.length(text) + 1))

    model = fit_languages(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    labelled = docs.where("lang is not null and text is not null").select("text", "lang", length("text").alias("size"))
    half = F.xxhash64("text", F.lit(1)) % 2 == 0
    held_out = identify_languages(labelled.where(~half), fit_languages(labelled.where(half)))
    usual = held_out.where(F.col("lang_pred") != UNKNOWN).groupBy("doc.size").agg(F.percentile_approx("score", 0.01, 1000).alias("low"))
    least = F.lit(0.0)
    for size, low in usual.where("low >= 0.55").collect():
        least = F.when(length("doc.text") == size, 0.5 + (low - 0.5) / 4).otherwise(least)
    return identify_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("doc.*")


def fold(count: int):
    """The fold of a document: its id's checksum modulo ``count``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count
