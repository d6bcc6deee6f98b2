"""Text operators against brute force, exact round trips and odd rows.  All texts are made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mietwerk.llm.language import fit_languages, identify_languages, in_known_languages, presence
from mietwerk.llm.licenses import find_licenses
from mietwerk.llm.merge_dropout import decode_ids, encode_with_dropout, piece_model
from mietwerk.llm.packing import pack_documents
from mietwerk.llm.passages import remove_repeated_passages
from mietwerk.llm.shingle_join import near_duplicates
from mietwerk.llm.toxicity import fit_toxicity, score_toxicity
from mietwerk.llm.words import split_words, text_slices

# Names that operators use themselves must not clash with columns of the input.
SCHEMA = "doc_id long, text string, row int, doc string, kept string, n_words int, score int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "y", 2, 3) for i, t in rows], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(-1, None), (-2, ""), (-3, "a b"), (-4, "A  b"), (-5, "a b c"), (-6, "a" * 50_000), (-7, " \n\t ")]
    for _ in range(6):
        base = [r.choice(words) for _ in range(r.choice([8, 40, 120, 130]))]
        for _ in range(r.choice([1, 5, 40])):
            text = list(base)
            for _ in range(r.randint(0, 5)):
                text[r.randrange(len(text))] = r.choice(words)
            rows.append((len(rows), "\n".join(text)))
    return rows


def components(rows, size, percent):
    sets, root = {}, {}
    for i, t in rows:
        w = [x.lower() for x in re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())]
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
        root[i] = i
    ids = sorted(sets)
    for _ in range(len(ids)):
        before = dict(root)
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {i: (len(sets[i]), root[i]) for i in ids}


def test_near_duplicates_equal_brute_force(spark, corpus):
    got = near_duplicates(table(spark, corpus), 4, 85).select("doc.doc_id", "n_shingles", "component_id", "kept").collect()
    assert {r[0]: (r[1], r[2]) for r in got} == components(corpus, 4, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_keep_one(spark):
    got = near_duplicates(table(spark, [(5, "a b c d e f")] * 3 + [(4, "a b c d e f")])).collect()
    assert [r.component_id for r in got] == [4] * 4 and sum(r.kept for r in got) == 1


@pytest.mark.parametrize("length", [1, 5])
def test_repeated_passages_equal_brute_force(spark, length):
    r = random.Random(length)
    rows = [(i % 30, " ".join(r.choice("ab") for _ in range(r.randint(0, 40)))) for i in range(40)] + [(99, "a b " * 100), (98, None), (97, " \n ")]
    words = [(i, (t or "").split()) for i, t in rows]
    count = Counter(tuple(w[p:p + length]) for _, w in words for p in range(len(w) - length + 1))
    expected = []
    for i, w in words:
        left = [True] * len(w)
        for p in range(len(w) - length + 1):
            if count[tuple(w[p:p + length])] > 1:
                left[p:p + length] = [False] * length
        expected.append((i, len(w), left.count(False), " ".join(x for x, k in zip(w, left) if k)))
    got = remove_repeated_passages(table(spark, rows), length).select("doc.doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_packing_covers_every_token_once(spark, corpus):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    rows = corpus + [(500, "It's 12.5, isn't it?! İ. Σας <|endoftext|> <|EndOfText|>"), (501, "é̊ ①, x.\x0by")]
    pieces = pack_documents(table(spark, rows).repartition(3), file, end_id=2, width=64).collect()
    own = Tokenizer.from_file(file)
    for i, t in rows:
        ids = own.encode(t or "", add_special_tokens=False).ids + [2]
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist() == ids
        assert [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        assert {p.doc_tokens for p in mine} == {len(ids)}
    order = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at = [p.sequence_id * 64 + p.offset for p in order]
    assert at == np.cumsum([0, *(p.length for p in order)])[:-1].tolist()
    assert all(p.offset + p.length <= 64 for p in order)


def test_merge_dropout_is_lossless_and_plain_without_dropout(spark, corpus):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer("piece_bpe_32k.model")
    rows = corpus + [(600, "  two  spaces ▁ and 日本 😀\n\tx ")]
    for dropout in (0.0, 0.3):
        got = decode_ids(encode_with_dropout(table(spark, rows), file, dropout, seed=3), file).select("doc.doc_id", "ids", "decoded").collect()
        assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t in rows}
        own = SentencePieceProcessor(model_file=file)
        same = [r.ids == own.encode(r.decoded) for r in got if r.doc_id != 600]
        assert all(same) if not dropout else not all(same)


def test_merge_dropout_is_drawn_for_every_occurrence(spark):
    file = tokenizer("piece_bpe_32k.model")
    word, m = "international", piece_model(file)
    rows = table(spark, [(i, " ".join([word] * 100)) for i in range(20)])
    got = [r.ids for r in encode_with_dropout(rows, file, 0.3, seed=3).select("ids").collect()]
    assert len(set(map(tuple, got))) == 20
    for ids in got:
        starts = [k for k, i in enumerate(ids) if m.raw[i].startswith(b" ")] + [len(ids)]
        assert len({tuple(ids[a:b]) for a, b in zip(starts, starts[1:])}) > 10
    assert sorted(got) == sorted(r.ids for r in encode_with_dropout(rows.repartition(7), file, 0.3, seed=3).select("ids").collect())


def test_memo_changes_no_segmentation(monkeypatch):
    m, r = piece_model(tokenizer("piece_bpe_32k.model")), random.Random(2)
    texts = [" ".join("".join(r.choice("theaingor日") for _ in range(r.randint(1, 12))) for _ in range(50)) for _ in range(40)]
    with_memo = m.encode(texts, np.arange(40), 0.2, 5)
    monkeypatch.setattr(m, "_known", lambda words: np.full(len(words), -1))
    for a, b in zip(with_memo, m.encode(texts, np.arange(40), 0.2, 5), strict=True):
        assert a.tolist() == b.tolist()


def test_agenda_and_rows_merge_alike():
    m, r = piece_model(tokenizer("piece_bpe_32k.model")), random.Random(1)
    for skip in (0, 2**62):
        for k in range(300):
            ids = [m.ids[r.choice("theaingor")] for _ in range(r.randint(1, 30))]
            rows = m.merge_rows(np.array([ids], np.int32), np.array([k], np.uint64), np.uint64(skip))[0]
            assert np.frombuffer(rows, "<u2").tolist() == m.merge_agenda(ids, k, np.uint64(skip))


def test_languages_of_held_out_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 1
    model = fit_languages(docs.where(odd))
    got = identify_languages(docs.where(~odd), model).select(F.avg((F.col("doc.lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert got > 0.95
    rows = identify_languages(table(spark, [(1, None), (2, ""), (3, "12 !?")]), model).collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    none = fit_languages(docs.where("false"))
    assert identify_languages(table(spark, [(1, "some words")]), none).first().lang_pred == "und"


def test_languages_are_learnt_from_all_texts(spark):
    r = random.Random(7)
    rows = [(" ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(6)), lang)
            for lang, letters, n in (("a", "abcdefgh", 150), ("b", "efghijkl", 90), ("c", "cdefghijk", 60)) for _ in range(n)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string").repartition(5), quota=10, landmarks=20)
    x = np.concatenate([v for _, v in presence(pa.array([t for t, _ in rows]))]).astype(float)
    marks, lang = model.landmarks.T.astype(float), np.array([k for _, k in rows])
    value, vector = np.linalg.eigh(marks @ marks.T)
    root = vector / np.sqrt(value)
    z, target = x @ marks.T @ root, np.where(lang[:, None] == np.array(model.languages), 1.0, -1.0)
    weight = np.array([1 / (lang == k).sum() for k in lang])[:, None]
    solved = np.linalg.solve((z * weight).T @ z + 1e-2 * np.eye(len(marks)) / 20, (z * weight).T @ target)
    assert model.languages == ["a", "b", "c"]
    np.testing.assert_allclose(model.scores(x.astype(np.float32)), z @ solved, atol=1e-3)


def test_texts_in_no_known_language_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    r = random.Random(4)
    junk = [(-i, " ".join("".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(3, 9))) for _ in range(200)), None) for i in range(1, 21)]
    both = docs.union(spark.createDataFrame([*junk, (-99, "12 !?", None)], docs.schema))
    kept = [x.doc_id for x in in_known_languages(both).select("doc_id").collect()]
    assert min(kept) >= 0 and len(kept) >= 0.99 * docs.count()
    unlabelled = both.withColumn("lang", F.lit(None).cast("string"))
    assert in_known_languages(unlabelled).count() == both.count() - 1


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark):
    r = random.Random(5)
    plain = [" ".join(f"w{r.randrange(400)}" for _ in range(60)) for _ in range(900)]
    bad = [p + f" nastyword{r.randrange(3)}" if i % 5 == 0 else p for i, p in enumerate(plain)]  # an invented insult
    rows = spark.createDataFrame(list(enumerate(bad)), "doc_id long, text string")
    model = fit_toxicity(rows.where("doc_id % 5 = 0 and doc_id < 450"), rows.where("doc_id < 450"), prior=0.2)
    got = score_toxicity(rows.where("doc_id >= 450"), model).select("doc.doc_id", "score").collect()
    assert np.mean([(s >= 0.3) == (i % 5 == 0) for i, s in got]) > 0.95
    odd = score_toxicity(table(spark, [(1, None), (2, ""), (3, "x" * 100_000)]), model).collect()
    assert all(0 <= x.score < 0.3 for x in odd)


def test_words_merged_together_have_the_ids_of_words_merged_alone():
    model, r = piece_model(tokenizer("piece_bpe_32k.model")), random.Random(8)
    words = ["".join(r.choice("aaabeehinorst é語☃") for _ in range(r.randrange(1, 41))) for _ in range(600)]
    key, points = np.arange(600).astype(np.uint64), [model.by_point[[min(ord(c), len(model.by_point) - 1) for c in w]] for w in words]
    for skip in (np.uint64(0), np.uint64(2**62)):
        ids, n = model._cut(words, key, skip)
        alone = [model.merge_agenda(p.tolist(), int(k), skip) for p, k in zip(points, key, strict=True)]
        alone = [model._with_bytes(w, np.array(a).astype("<u2").tolist()) if p.min() < 0 else a for w, a, p in zip(words, alone, points, strict=True)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == [list(a) for a in alone]


def test_toxic_words_in_one_text_of_a_hundred_are_learnt(spark):
    r = random.Random(6)
    plain = [" ".join(f"w{r.randrange(400)}" for _ in range(30)) for _ in range(6000)]
    toxic = [p + (" rareinsult" if i % 100 == 0 else " usualinsult") for i, p in enumerate(plain[:2400])]  # invented insults
    model = fit_toxicity(table(spark, enumerate(toxic)), table(spark, enumerate(plain[2400:] + toxic[:300])), prior=0.1)
    got = score_toxicity(table(spark, [(1, plain[0]), (2, plain[0] + " rareinsult"), (3, plain[0] + " usualinsult")]), model).select("doc.doc_id", "score")
    score = dict(got.collect())
    assert score[1] < 0.3 <= score[3] and score[2] > 2 * score[1]


def test_license_phrases_and_notices(spark):
    rows = [(1, None), (2, ""), (3, "x CC-BY y\nAll Rights  reserved cc by"), (4, "a\nLicensed under the Apache License, Version 2.0.\nb"),
            (5, "the license of apache"), (6, "é all rights reservedé")]
    got = {r.doc.doc_id: tuple(r)[1:] for r in find_licenses(table(spark, rows)).collect()}
    assert got[1] == got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[3] == (9, 3, 1, 7, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert got[4][4:] == ("", "apache-2.0", 1.0)
    assert got[5][1:] == (0, None, None, "", "", 0.0) and got[6][1] == 0


def test_wrapped_license_notices(spark):
    rows = [(1, "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"),
            (2, "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are\n# met:"),
            (3, "x\n/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"),
            (4, "released today\n" + "some other words " * 5 + "under\n" + "and more of them " * 5 + "the mit\nlicense"),
            (5, "released " + "some other words " * 200 + "under the " + "and more of it " * 50 + "mit license"),
            (6, "some other words " * 20_000 + "released under the MIT license")]
    got = {r.doc.doc_id: (r.labels, r.score) for r in find_licenses(table(spark, rows)).collect()}
    assert got == {1: ("mit-text", 1.0), 2: ("bsd", 1.0), 3: ("mpl-2.0", 1.0), 4: ("", 0.0), 5: ("", 0.0), 6: ("mit", 1.0)}


def test_empty_tables(spark):
    none = table(spark, [(1, "x")]).where("false")
    file, pieces = tokenizer("word_bpe_49k.json"), tokenizer("piece_bpe_32k.model")
    model = fit_toxicity(none, none, 0.1)
    for df in (near_duplicates(none), remove_repeated_passages(none), pack_documents(none, file), find_licenses(none), score_toxicity(none, model),
               identify_languages(none, fit_languages(none.withColumn("lang", F.lit("en")))), decode_ids(encode_with_dropout(none, pieces), pieces)):
        assert df.count() == 0


def test_crc_of_ids_is_unsigned(spark):
    ids = np.array([1, 2, 3], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)


def test_hashing_words_takes_little_memory_however_long_the_column():
    texts = pa.array(["one and the same text of nine words here "] * 100_000)
    tracemalloc.start()
    try:
        n = sum(len(split_words(data, at, lower=True).hashes) for _, data, at in text_slices(texts))
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()
    assert n == 900_000
