"""Licence phrases and notices in texts, with DataFrame functions alone.

Fixed phrases are looked up word by word.  Notices are found by an exact
set-similarity join of text blocks with templates: template words are put in
order of their frequency in the whole corpus, rarest first, and a block can hold
enough of a template only if it has one of the first few of them.  Blocks are the
words around each of those first few, whatever lines they stand on.  Their length
and what a block shares with the template from the match on bound the rest, before
runs of the template's length are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.staging import staged

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences that public licences ask or recommend to put into a work.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2.0",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl-notice": "this work is licensed under the gnu general public license version 3",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v. 2.0",
    "cc-by-nc": "licensed under cc by-nc 4.0",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4.0 international license",
}

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    # No capital outside A-Z becomes a letter of a phrase on its own.
    return F.array_remove(F.split(F.lower(text), _GAP), "")


def _at(words: Column, i: Column, phrase: str) -> Column:
    match = F.lit(True)
    for k, w in enumerate(phrase.split()):
        match = match & (F.get(words, i + k) == w)
    return F.coalesce(match, F.lit(False))


def _starts(phrase: str):
    return lambda i: _at(F.col("words"), i, phrase)


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, percent: int = 80) -> DataFrame:
    """Licence phrases and notices of every document.

    ``docs`` needs ``text``.  Returns ``doc`` (the input row without its text),
    ``n_words``, ``n_base`` (places where the words of a phrase stand together),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``base_labels``, ``labels`` (those of notices too; sorted, joined by
    commas) and ``score``: 1 for a phrase, else the largest share of a notice
    found in one place.  A text has a notice if a run of as many words as the notice
    has holds at least ``percent`` in a hundred of its different words.  Null and
    empty texts have no words; repeated rows stay, and an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    rest = [docs[c] for c in docs.columns if c != "text"]
    read = docs.select(F.struct(*rest).alias("doc") if rest else F.lit(None).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))

    templates = spark.createDataFrame(list(notices.items()), "label string, notice string").select("label", F.array_distinct(_words(F.col("notice"))).alias("words"), F.size(_words(F.col("notice"))).alias("length"))
    known = sorted({w for r in templates.select("words").collect() for w in r[0]})
    counted = (read.select(F.explode(F.array_intersect(F.lit(known), _words(F.col("text")))).alias("word")).groupBy("word").count())
    # One row for each different word of the templates.
    often = dict(counted.collect())
    ordered = []
    widest = 1
    for label, words, length in templates.collect():
        widest = max(widest, length)
        words = sorted(words, key=lambda w: (often.get(w, 0), w))
        need = -(-percent * len(words) // 100)
        ordered += [(label, words, length, need, w, i) for i, w in enumerate(words[:len(words) - need + 1])]
    prefixes = spark.createDataFrame(ordered, "label string, notice array<string>, length int, need int, word string, at int")
    rare = F.lit(sorted({r[4] for r in ordered}) or [""])

    base = read.select("doc", _words(F.col("text")).alias("words"))
    heads = F.lit(sorted({p.split()[0] for p in PHRASES}))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                      lambda i: F.array_contains(heads, F.get("words", i)) & F.greatest(*[_at(F.col("words"), i, p) for p in PHRASES]))
    places = F.when(F.arrays_overlap("words", heads), places).otherwise(F.array().cast("array<int>"))
    drawn_at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(rare, F.get("words", i)))
    around = F.transform(drawn_at, lambda i: F.struct(F.get("words", i).alias("word"), F.slice(
        "words", F.greatest(i - widest + 2, F.lit(1)), F.least(i, F.lit(widest - 1)) + widest).alias("words")))
    marked = base.select("doc", "words", F.size("words").alias("n_words"), places.alias("places"),
                         F.when(F.arrays_overlap("words", rare), around).alias("around"))
    labels = F.array_compact(F.array(*[F.when(F.exists("places", _starts(p)), F.lit(v)) for p, v in PHRASES.items()]))
    marked = staged(marked.select(F.monotonically_increasing_id().alias("row"), "doc", F.col("n_words").cast("long").alias("n_words"), "places",
                                  F.when(F.size("places") > 0, labels).otherwise(F.array().cast("array<string>")).alias("base"), "around"), "license_blocks")

    drawn = marked.select("row", F.explode("around").alias("near")).select("row", "near.words", "near.word")
    near = drawn.join(F.broadcast(prefixes), "word").where("size(words) >= need")
    # A notice is also drawn by the first of its words that the run has, so words before the match need not count.
    near = near.where(F.size(F.array_intersect("words", F.expr("slice(notice, at + 1, size(notice))"))) >= F.col("need"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.size(F.array_intersect(F.slice("words", i, F.col("length")), F.col("notice"))))
    near = near.select("row", "label", "need", F.size("notice").alias("size"), F.array_max(runs).alias("both")).where("both >= need")
    found = near.groupBy("row").agg(F.collect_set("label").alias("more"), F.max(F.col("both") / F.col("size")).alias("share"))
    every = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return marked.join(found, "row", "left").select(
        "doc", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"), F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
