"""Text probabilities against brute force, and the attention model against plain loops.  All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mietwerk.llm import language_model
from mietwerk.llm.attention import RUN, Classes, Model, rows_of
from mietwerk.llm.language_model import score_texts


@pytest.fixture(scope="module")
def model():
    classes, m = Classes.of(np.arange(60.0) ** 2, 20, 16), Model.new(20, 4, width=8, seed=3)
    m.p["near"] += np.linspace(0, 1, 2 * RUN, dtype=np.float32)
    return m, classes


def plain(m, classes, ids):
    """log10 probability of every id, one by one."""
    p = {k: v.astype(float) for k, v in m.p.items()}
    x, out = [1, *classes.inputs[ids[:-1]]], []
    for i, target in enumerate(classes.outputs[ids]):
        seen = range(max(0, (i // RUN - 1) * RUN), i + 1)
        q = p["embed"][x[i]] @ p["query"] / math.sqrt(8)
        a = np.exp([q @ (p["embed"][x[j]] @ p["key"]) + p["near"][i - j] for j in seen])
        h = p["embed"][x[i]] + sum(w * (p["embed"][x[j]] @ p["value"]) for w, j in zip(a / a.sum(), seen, strict=True)) @ p["out"]
        group, member = h @ p["group"] + p["group_bias"], h @ p["member"][target // 4] + p["member_bias"][target // 4]
        out.append(math.log10(np.exp(group)[target // 4] / np.exp(group).sum() * np.exp(member)[target % 4] / np.exp(member).sum()))
    return np.array(out)


def test_windows_score_each_token_once(model):
    m, classes = model
    r = np.random.default_rng(1)
    texts = [r.integers(0, 60, n) for n in (1, 5, RUN, RUN + 1, 3 * RUN + 7)]
    x, y, previous, place = rows_of(np.concatenate(texts), np.array([len(t) for t in texts]), classes)
    got = m.log10(x, y, previous, batch=2).ravel()[place]
    assert len(place) == len(set(place.tolist())) == (y >= 0).sum()
    np.testing.assert_allclose(got, np.concatenate([plain(m, classes, t) for t in texts]), atol=2e-5)


def test_next_token_chances_add_up(model):
    m, classes = model
    texts = [np.array([7, 11, last]) for last in range(60)]
    x, y, previous, place = rows_of(np.concatenate(texts), np.full(60, 3), classes)
    last = m.log10(x, y, previous).ravel()[place][2::3] + classes.share
    assert abs((10.0**last).sum() - 1) < 1e-4


def test_gradient_is_the_slope_of_the_loss(model):
    m, classes = model
    ids = np.random.default_rng(2).integers(0, 60, 70)
    x, y, previous, _ = rows_of(ids, np.array([70]), classes)
    _, g = m.gradient(x[1:], y[1:], x[previous[1:]])
    for name, at in (("embed", (5, 2)), ("query", (1, 2)), ("key", (3, 1)), ("value", (0, 4)), ("out", (2, 2)), ("near", (3,)), ("group", (1, 1)), ("member", (2, 3, 1)), ("member_bias", (1, 2))):
        loss = []
        for step in (0.02, -0.02):
            other = m.unpack(m.pack())
            other.p[name][at] += step
            loss.append(other.gradient(x[1:], y[1:], x[previous[1:]])[0])
        assert abs((loss[0] - loss[1]) / 0.04 - g[name][at]) < 2e-3


def test_scores_of_texts(spark, monkeypatch):
    r = random.Random(8)
    words = [f"{a}{b}" for a in "strong small green cold warm".split() for b in ("", "er", "est")]
    rows = [(-1, None), (-2, ""), (-3, " \t"), (-4, "Unseen ÄÖ words"), (-5, "warm " * 9000), (-5, "warm " * 9000)]
    rows += [(i, " ".join(words[(i + k * k) % len(words)].title() for k in range(r.randint(1, 80)))) for i in range(300)]
    docs = spark.createDataFrame([(*x, 1.0, 2) for x in rows], "doc_id long, text string, score double, n_tokens int").repartition(4)
    count, split = Counter(), {}
    for i, text in rows:
        split[i] = [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]
        if math.fmod(i, 3) != 0 and i != -4:
            count.update(split[i])
    total, distinct = sum(count.values()), len(count)
    monkeypatch.setattr("mietwerk.llm.language_model._MOST_KNOWN", 10)  # so that some counts are joined
    got = score_texts(docs, F.expr("doc_id % 3 <> 0 and doc_id <> -4"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert len(got) == len(rows)
    for x in got:
        w = split[x.doc["doc_id"]]
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(w), sum(v in count for v in w), total)
        assert math.isclose(x.base_score, sum(math.log10((count[v] + 1) / (total + distinct + 1)) for v in w), abs_tol=1e-6 * len(w))
        assert x.score < 0
    held = [x for x in got if x.doc["doc_id"] >= 0 and x.doc["doc_id"] % 3 == 0]
    assert sum(x.score for x in held) > sum(x.base_score for x in held)  # words follow each other in order here


def test_empty_tables(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    none, one = spark.createDataFrame([], "text string"), spark.createDataFrame([("a b",)], "text string")
    assert score_texts(none, F.lit(True), file).count() == 0
    row = score_texts(one, F.lit(None).cast("boolean"), file).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0


def test_model_learns_from_every_text(spark, monkeypatch):
    ids = [np.array([3, 4, 5] * (10 + i % 50), "<u2") for i in range(2000)]
    counts = np.bincount(np.concatenate(ids), minlength=1 << 16)
    texts = spark.createDataFrame([(bytearray(x.tobytes()),) for x in ids], "ids binary").repartition(3)
    tokens, merged = [], language_model._merged

    def noted(learnt):
        tokens.append(learnt.agg(F.sum("tokens")).first()[0])
        return merged(learnt)

    monkeypatch.setattr(language_model, "_merged", noted)
    language_model.train(texts, counts, share=0.01, least=1000, each=20_000)
    assert tokens[0] < tokens[-1] == counts.sum()
