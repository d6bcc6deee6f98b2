"""Toxicity scores from confirmed toxic texts and unlabelled ones.

A linear classifier over words and word beginnings is trained with the
non-negative positive-unlabelled risk (Kiryo et al. 2017): unlabelled texts count
as clean, less the part that the class prior says is toxic, and that difference
is not allowed below zero.  So no text has to be confirmed clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.staging import hashed_share, whole_rows, with_doc
from mietwerk.llm.words import split_words, text_slices, tidy

_BITS = 20
_BEGINNINGS = (4, 5)


def word_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, text, feature) of runs of whole texts, each feature once for a text."""
    for i, data, at in text_slices(texts):
        words = split_words(data, at, lower=True)
        doc = np.repeat(np.arange(len(at) - 1), np.diff(words.first)).astype(np.int64) << _BITS
        shift = np.uint64(64 - _BITS)
        found = [doc | (h >> shift).astype(np.int64) for h in (words.hashes, *map(words.prefix_hashes, _BEGINNINGS))]
        both = np.unique(np.concatenate(found))
        yield i, both >> _BITS, both & ((1 << _BITS) - 1)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, doc: np.ndarray, feature: np.ndarray, count: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.bincount(doc, self.weights[feature], count) + self.bias, -60, 60)))


def _collected(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    rows = texts.select("text").distinct().toArrow().column(0)
    docs, features = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for i, d, f in word_features(rows):
        docs.append((d + i).astype(np.int32))
        features.append(f.astype(np.int32))
    return np.concatenate(docs), np.concatenate(features), len(rows)


def fit_toxicity(confirmed: DataFrame, unlabelled: DataFrame, prior: float, quota: int = 2500, steps: int = 150) -> ToxicityModel:
    """A classifier from texts known to be toxic and texts of any kind.

    Both tables need ``text``; about ``quota`` texts of the first and twice as
    many of the second are learnt from, picked by a hash of the text.  ``prior``
    is the share of toxic texts among the unlabelled.  Without confirmed or
    unlabelled texts every score is the prior.
    """
    one = F.lit(1).alias("kind")
    pd, pf, n_p = _collected(hashed_share(confirmed.where("text is not null").select("text", one), "kind", quota))
    ud, uf, n_u = _collected(hashed_share(unlabelled.where("text is not null").select("text", one), "kind", 2 * quota))
    prior = min(max(prior, 1e-3), 0.999)
    bias = float(np.log(prior / (1 - prior)))
    weights = np.zeros(1 << _BITS)
    if not n_p or not n_u:
        return ToxicityModel(weights, bias)
    # Only features that toxic texts hold clearly more often than texts of any kind; rare ones, which
    # a few copies of one text can bring along, need more evidence, but no least share of the texts.
    in_p, in_u = np.bincount(pf, minlength=1 << _BITS), np.bincount(uf, minlength=1 << _BITS)
    usual = n_p * (in_p + in_u) / (n_p + n_u)
    evidence = np.where(in_p >= n_p / 50, 3.5, 4.0)
    used = np.flatnonzero((in_p >= 3) & (in_p - usual >= evidence * np.sqrt(np.maximum(usual, 1e-9))))
    if not len(used):
        return ToxicityModel(weights, bias)
    place = np.full(1 << _BITS, -1)
    place[used] = np.arange(len(used))
    pd, pf = pd[place[pf] >= 0], place[pf[place[pf] >= 0]]
    ud, uf = ud[place[uf] >= 0], place[uf[place[uf] >= 0]]
    w = np.zeros(len(used) + 1)
    w[-1] = bias
    slow, fast = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(pd, w[pf], n_p) + w[-1], -60, 60)))
        u = 1 / (1 + np.exp(-np.clip(np.bincount(ud, w[uf], n_u) + w[-1], -60, 60)))
        # Slopes of the logistic losses: toxic taken as toxic, as clean, and unlabelled as clean.
        toxic, as_clean, clean = prior * (p - 1) / n_p, prior * p / n_p, u / n_u
        rest = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean()
        rest += prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        if rest >= 0:
            on_p, on_u = toxic - as_clean, clean
        else:  # the clean risk went below zero: step back from fitting it
            on_p, on_u = as_clean, -clean
        grad = np.bincount(pf, on_p[pd], len(used)) + np.bincount(uf, on_u[ud], len(used))
        grad = np.append(grad + 1e-4 * w[:-1], on_p.sum() + on_u.sum())
        slow = 0.9 * slow + 0.1 * grad
        fast = 0.99 * fast + 0.01 * grad**2
        w -= 0.05 * (slow / (1 - 0.9**t)) / (np.sqrt(fast / (1 - 0.99**t)) + 1e-8)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc`` (the input row) and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    Only ``text`` is looked at.  Null and empty texts get the score of a text
    without any word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(0).field("text")
            score = np.zeros(len(texts))
            at = [i for i, _, _ in text_slices(texts)] + [len(texts)]
            for (i, d, f), j in zip(word_features(texts), at[1:], strict=True):
                score[i:j] = shared.value.scores(d, f, j - i)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(score)], ["doc", "score"])

    return whole_rows(docs).mapInArrow(tidy(run), with_doc(docs, "score double"))
