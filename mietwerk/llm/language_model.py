"""Log probabilities of whole texts by a small attention model and by word counts.

Both learn from all training texts.  The attention model finds its first parameters
on a share of them, from which the last round goes through every text.  In each round
all learners start from the same parameters, and their average is where the next
round starts from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.attention import Classes, Model, rows_of
from mietwerk.llm.staging import staged, with_doc
from mietwerk.llm.tokens import word_tokenizer
from mietwerk.llm.words import split_words, text_slices

_INPUTS, _GROUPS = 2048, 24
_GROUP_BYTES = 1 << 20
_MOST_KNOWN = 1 << 19
_MOST_HELD = 1 << 20
_MERGED = 32
_RATES, _LAST_RATE = (1e-2, 5e-3), 2e-3


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of about a megabyte."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + _GROUP_BYTES, "right")))
        yield i, j
        i = j


def _reader(tokenizer: str, end_id: int):
    """Token ids of each text; counts of the words (by hash) and tokens of training texts, and of these texts as word ``null``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, texts, shape = np.zeros(1 << 16, np.int64), 0, None
        words, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def rows(**columns: pa.Array) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in shape], schema=shape)

        def counts(word: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return rows(word=pa.array([word] * len(keys), pa.bool_()), key=pa.array(keys.astype(np.int64)), n=pa.array(n))

        for b in batches:
            shape = pa.schema([("doc", b.column(0).type), ("row", pa.int64()), ("learn", pa.bool_()), ("ids", pa.binary()), ("word", pa.bool_()), ("key", pa.int64()), ("n", pa.int64())])
            text, learn = b.column(0).field("text"), b.column(2).to_numpy(zero_copy_only=False)
            texts += int(learn.sum())
            for i, j in _groups(text):
                ids, size = word_tokenizer(tokenizer).encode(text[i:j])
                ids, size = np.insert(ids, np.cumsum(size), end_id).astype("<u2"), size + 1
                at = np.concatenate(([0], 2 * np.cumsum(size))).astype(np.int32)
                yield rows(doc=b.column(0)[i:j], row=b.column(1)[i:j], learn=b.column(2)[i:j],
                           ids=pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(at), pa.py_buffer(ids)]))
                tokens += np.bincount(ids[np.repeat(learn[i:j], size)], minlength=len(tokens))
                met = text[i:j].filter(b.column(2)[i:j])
                hashes = [split_words(data, ends, lower=True).hashes for _, data, ends in text_slices(met)]
                if hashes:
                    new, n = np.unique(np.concatenate(hashes), return_counts=True)
                    words, which = np.unique(np.concatenate((words, new)), return_inverse=True)
                    times = np.bincount(which, np.concatenate((times, n)), len(words)).astype(np.int64)
                if len(words) > _MOST_HELD:
                    yield counts(True, words, times)
                    words, times = words[:0], times[:0]
        if shape is not None:
            met = np.flatnonzero(tokens)
            yield counts(True, words, times)
            yield counts(False, met, tokens[met])
            yield rows(word=pa.array([True]), n=pa.array([texts]))
    return read


def _joined(ids: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts, one after the other, and how many each has."""
    size = pc.binary_length(ids).to_numpy() // 2
    return np.frombuffer(b"".join(ids.to_pylist()), "<u2").astype(np.int64), size.astype(np.int64)


def _average(rows: pa.Table) -> pa.Table:
    """One row for several learners: parameters weighted by tokens."""
    n = np.array(rows.column("tokens").to_pylist(), float)
    mean = sum(w * np.frombuffer(m, np.float32) for w, m in zip(n / n.sum(), rows.column("model").to_pylist(), strict=True))
    return pa.table({"learner": rows.column("learner")[:1], "tokens": pa.array([int(n.sum())]), "model": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})


_LEARNT = "learner long, tokens long, model binary"


def _merged(learnt: DataFrame) -> bytes | None:
    """The average of all learners, taken in steps, so that no group holds many models and the driver gets one."""
    for groups in (_MERGED**2, _MERGED, 1):
        learnt = learnt.groupBy((F.col("learner") % groups).alias("of")).applyInArrow(_average, _LEARNT)
    best = learnt.first()
    return best["model"] if best else None


def train(texts: DataFrame, counts: np.ndarray, share: float = 0.01, least: int = 1_000_000, each: int = 500_000) -> tuple[Model, Classes]:
    """A model trained on all ``texts`` (``ids``).

    ``counts`` are the token counts of all texts.  The first rounds use ``share`` of the
    tokens, but ``least`` tokens where there are as many, and give each learner about
    ``each`` tokens.  In the last round each task learns from all texts it holds.
    """
    classes, model = Classes.of(counts, _INPUTS, _GROUPS**2), Model.new(_INPUTS, _GROUPS)
    total = int(counts.sum())
    if not total:
        return model, classes
    wanted = min(total, max(least, int(share * total)))
    learners = -(-wanted // each)
    sample = staged(texts.where(F.rand(1) <= wanted / total).select("ids", F.floor(F.rand(2) * learners).alias("learner")), "language_model_sample")

    def learner(start: bytes, turn: int, rate: float):
        def learn(rows: pa.Table) -> pa.Table:
            own = model.unpack(start)
            ids, n = _joined(rows.column("ids"))
            own.train(*rows_of(ids, n, classes)[:3], rate=rate, seed=turn)
            return pa.table({"learner": rows.column("learner")[:1], "tokens": pa.array([len(ids)]), "model": pa.array([own.pack()], pa.binary())})
        return learn

    def learn_all(start: bytes, rate: float):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, tokens = model.unpack(start), 0
            for b in batches:
                size = np.cumsum(pc.binary_length(b.column(0)).to_numpy()) // 2
                at = [0, *np.flatnonzero(np.diff(size // each)) + 1, len(size)]
                for i, j in zip(at[:-1], at[1:], strict=True):
                    if j > i:
                        ids, n = _joined(b.column(0)[i:j])
                        own.train(*rows_of(ids, n, classes)[:3], rate=rate, seed=tokens)
                        tokens += len(ids)
            if tokens:
                yield pa.RecordBatch.from_pydict({"learner": pa.array([TaskContext.get().partitionId()], pa.int64()), "tokens": pa.array([tokens]), "model": pa.array([own.pack()], pa.binary())})
        return learn

    for turn, rate in enumerate(_RATES):
        best = _merged(sample.groupBy("learner").applyInArrow(learner(model.pack(), turn, rate), _LEARNT))
        model = model.unpack(best) if best else model
    best = _merged(texts.select("ids").mapInArrow(learn_all(model.pack(), _LAST_RATE), _LEARNT))
    return (model.unpack(best) if best else model), classes


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, classes, known, logs = shared.value
        for b in batches:
            for i, j in _groups(b.column(0).field("text")):
                texts = b.column(0).field("text")[i:j]
                ids, n = _joined(b.column(2)[i:j])
                x, y, previous, place = rows_of(ids, n, classes)
                own = model.log10(x, y, previous).ravel()[place] + classes.share[ids]
                words, found, base, rest, at = [], [], [], [], [0]
                for _, data, ends in text_slices(texts):
                    w = split_words(data, ends, lower=True)
                    of, size = np.repeat(np.arange(len(ends) - 1), np.diff(w.first)), len(ends) - 1
                    near = np.minimum(np.searchsorted(known, w.hashes), len(known) - 1)
                    met = known[near] == w.hashes
                    words.append(np.diff(w.first))
                    found.append(np.bincount(of[met], minlength=size))
                    base.append(np.bincount(of[met], logs[near[met]], size).astype(float))
                    rest.append(w.hashes[~met])
                    at.extend((at[-1] + np.cumsum(np.bincount(of[~met], minlength=size))).tolist())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0)[i:j], b.column(1)[i:j], pa.array(np.concatenate(words) + 1), pa.array(np.concatenate(found)), pa.array(np.concatenate(base)),
                     pa.array(np.add.reduceat(own, np.cumsum(n) - n)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(rest).view(np.int64)))],
                    ["doc", "row", "n_tokens", "found", "base", "score", "rest"])
    return score


def score_texts(docs: DataFrame, learn: Column, tokenizer: str, end_id: int = 2) -> DataFrame:
    """log10 probabilities of every whole text of ``docs``, learnt from the rows for which ``learn`` is true.

    ``docs`` needs ``text``; a null text is empty.  ``tokenizer`` is the path of a
    word-level tokenizer file; ``end_id`` closes each text.  Returns ``doc`` (the input
    row), ``n_tokens`` (words and one end), ``n_known`` (those that training texts have),
    ``train_tokens``, ``base_score`` (by word counts with one added to each, A-Z
    lower-cased) and ``score`` (by the attention model).  Equal texts have equal scores.  Without
    training texts ``base_score`` is 0 and ``score`` that of an untrained model.

    Counts of the half million most frequent words at most are broadcast; those of rarer words are joined.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"))
    read = staged(rows.mapInArrow(_reader(tokenizer, end_id), with_doc(docs, "row long, learn boolean, ids binary, word boolean, key long, n long")), "language_model_tokens")
    counts = staged(read.where("word is not null").groupBy("word", "key").agg(F.sum("n").alias("n")), "language_model_counts")
    tokens = np.zeros(1 << 16)
    for key, n in counts.where("not word").select("key", "n").collect():  # no more than there are token ids
        tokens[key] = n
    model, classes = train(read.where("learn"), tokens)

    words = counts.where("word and key is not null").select("key", "n")
    ends = counts.where("word and key is null").agg(F.sum("n")).first()[0] or 0
    levels = sorted(words.groupBy((F.length(F.bin("n")) - 1).alias("level")).agg(F.count("*"), F.sum("n")).collect(), reverse=True)
    total, distinct = ends + sum(n for _, _, n in levels), (ends > 0) + sum(k for _, k, _ in levels)
    least, held = 1 << 62, 0
    for level, k, _ in levels:
        held += k
        if held > _MOST_KNOWN:
            break
        least = 1 << level
    frequent = words.where(F.col("n") >= least).toArrow()
    known = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(known)
    logs = np.log10(frequent.column("n").to_numpy()[order] + 1.0)
    shared = spark.sparkContext.broadcast((model, classes, np.append(known[order], np.uint64(2**64 - 1)), np.append(logs, 0.0)))

    scored = staged(read.where("row is not null").select("doc", "row", "ids").mapInArrow(_scorer(shared), with_doc(docs, "row long, n_tokens long, found long, base double, score double, rest array<long>")), "language_model_scores")
    rare = (scored.select("row", F.explode("rest").alias("key")).join(words.where(F.col("n") < least), "key")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    base = (F.col("base") + F.coalesce("logs", F.lit(0.0)) + (np.log10(ends + 1.0) if ends else 0.0)
            - F.col("n_tokens") * float(np.log10(total + distinct + 1.0)))
    return scored.join(rare, "row", "left").select(
        "doc", "n_tokens", (F.col("found") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score")
