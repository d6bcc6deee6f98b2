"""Phrase counts and hard negatives against brute force.  All rows are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mietwerk.llm import collocations as module
from mietwerk.llm.collocations import collocations
from mietwerk.llm.hard_negatives import hard_negatives, products


def expected_collocations(rows, least, longest, most):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            w = re.findall(rb"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    out = set()
    for lang, count in counts.items():
        ranked = []
        for p, a in count.items():
            if len(p) < 2 or a < least:
                continue
            if any(len(q) > len(p) and b >= least and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in count.items()):
                continue
            score, _, left, right = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, b" ".join(p), left, right))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most]):
            out.add((lang, i + 1, p.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_brute_force(spark, shards):
    r = random.Random(5)
    rows = [("en", None), (None, ""), ("en", " \t.,!"), (None, "Ä b, a\tb  c"), ("de", "x" * 9000)]
    for _ in range(60):
        words = [r.choice("aA bB c d e éÉ".split()) for _ in range(r.randint(1, 60))]
        rows.append((r.choice(["en", "en", "de", None]), "".join(w + r.choice([" ", " ", "  ", "\t", ". ", "\n"]) for w in words)))
    rows += rows[-3:] * 4
    docs = spark.createDataFrame([(lang, text, 1, "n") for lang, text in rows], "lang string, text string, key int, phrase string").repartition(5)
    got = collocations(docs, least=4, longest=4, most=40, shards=shards).collect()
    assert {tuple(x) for x in got} == expected_collocations(rows, 4, 4, 40)
    assert len(got) == len(set(got)) > 40


def expected_negatives(rows, anchors, positives, negatives, low, high, scale):
    rows = [(i, label, [int(np.floor(scale * float(x))) for x in v]) for i, label, v in rows]
    out = set()
    for a, label, v in rows:
        if a in anchors:
            ranked = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, m) for i, m, w in rows if i != a)
            for p, i, _ in [x for x in ranked if x[2] == label][:positives]:
                fit = [x for x in ranked if x[2] != label and low * -p <= 100 * -x[0] <= high * -p][:negatives]
                out |= {(a, i, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(fit)}
    return out


def test_parts_of_a_phrase_are_looked_up_in_one_slice(spark, monkeypatch):
    seen, parts = [], module._parts
    monkeypatch.setattr(module, "_parts", lambda *given: seen.append(parts(*given)) or seen[0])
    docs = spark.range(0, 640, 1, 16).select(F.lit("en").alias("lang"), F.lit("six words made for a test").alias("text"))
    assert collocations(docs).count() == 3
    assert seen[0].count() == 5 + 4 + 3


@pytest.mark.parametrize("size", [1.0, 1e4, 2e5])
def test_hard_negatives_equal_brute_force(spark, size):
    r = random.Random(4)
    good = [(i, i % 3 % 2, [r.gauss(0.5, 1) * size for _ in range(5)]) for i in range(200)]
    good += [(i + 200, label, v) for i, label, v in good[:60]] + [(500, 0, [0.0] * 5), (501, 7, [1.0] * 5)]
    odd = [(600, None, [1.0] * 5), (601, 1, None), (602, 1, [1.0, None, 1.0, 1.0, 1.0]), (603, 1, [float("nan")] * 5),
           (604, 0, [float("inf")] * 5), (605, 0, [1.0]), (606, 0, []), good[3]]
    vectors = spark.createDataFrame([(*x, 1) for x in good + odd], "vec_id long, label int, embedding array<double>, slot int")
    anchors = vectors.where("vec_id % 20 = 0 or vec_id > 499")
    got = hard_negatives(vectors, anchors, positives=4, negatives=3).collect()
    assert {tuple(x) for x in got} == expected_negatives(good, {*range(0, 500, 20), 500, 501}, 4, 3, 30, 90, 256)
    assert len(got) == len(set(got)) > 50


def test_products_are_exact_at_any_size():
    x = np.floor(np.random.default_rng(1).normal(0, 1, (20, 8)) * 1000)
    for scale in (1, 3_001, 90_000_001):
        score, bound = products(x * scale, x * scale)
        wanted = [[int(sum(int(a * scale) * int(b * scale) for a, b in zip(v, w, strict=True))) for w in x] for v in x]
        assert [[int(s) for s in row] for row in score] == [[max(-bound, min(bound, w)) for w in row] for row in wanted]


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(none, none).count() == 0
