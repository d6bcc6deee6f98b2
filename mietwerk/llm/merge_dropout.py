"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Encoding merges, again and again, the neighbours whose joined piece has the best
score.  Under dropout each candidate merge may be skipped, which a keyed hash of
the seed, the row, the word's place in the text, the place in the word and the
pair decides: so a run can be repeated, and every occurrence of a word is cut on
its own.  No white space is dropped or added, so decoding gives back the text exactly.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mietwerk.llm.staging import whole_rows, with_doc
from mietwerk.llm.words import mix, tidy

_SPACE = "▁"
_NEVER = np.int32(2**31 - 1)
_WIDE = 40
_COLUMN_BITS = 6
_SLOT_BITS = 19
_SLICE = 1 << 17
_MOST_WORDS = 250_000
_GROUP_BYTES = 1 << 20


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``start``, one run after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _candidate(pair: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What a key is mixed with to decide on the merge of a pair at a place in a word."""
    return mix(pair.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(40)))


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model for each file in a Python worker."""
    return PieceModel(path)


class PieceModel:
    """Pieces, their order of merging and the merges that lead to each."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {names[i]: i for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [b""] * n
        for i in plain:
            self.raw[i] = names[i].replace(_SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([b])
        self.raw_bytes, self.raw_size = np.frombuffer(b"".join(self.raw), np.uint8), np.array([len(r) for r in self.raw])
        self.raw_at = np.cumsum(self.raw_size) - self.raw_size
        turn = {i: k for k, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
        merges = {}
        for name, i in self.ids.items():
            for cut in range(1, len(name)):
                a, b = self.ids.get(name[:cut]), self.ids.get(name[cut:])
                if a is not None and b is not None:
                    merges[a * n + b] = (turn[i], i)
        self.pairs = np.array(sorted(merges), np.int64)
        self.turns = np.array([merges[p][0] for p in self.pairs.tolist()], np.int32)
        self.joined = np.array([i for _, i in sorted((turn[i], i) for i in plain)], np.int32)
        self.merges = merges
        self._place_pairs()
        # Ids of characters; a space mark in the text itself must not come back as a space.
        self.by_point = np.full(max(ord(c) for c in self.ids if len(c) == 1) + 2, -1, np.int32)
        for c, i in self.ids.items():
            if len(c) == 1 and c != _SPACE:
                self.by_point[ord(c)] = i
        self.by_point[ord(" ")] = self.ids[_SPACE]
        # No piece has a space after another character, and what is in no piece merges with nothing.
        alone = "".join(c for c in "\n\r\t" if not any(c in name for name in self.ids))
        self.chunk = re.compile(f"[{alone}]| *[^ {alone}]+| +" if alone else " *[^ ]+| +")
        self._forget()

    def _forget(self) -> None:
        """Empties the memo: for each word its ids without dropout and the merges that lead to them."""
        self.memo: dict[str, int] = {}
        self.memo_ids, self.id_at = np.zeros(0, "<u2"), np.zeros(1, np.int64)
        self.memo_merges, self.merge_at = np.zeros(0, np.uint64), np.zeros(1, np.int64)

    def _place_pairs(self) -> None:
        """Gives each pair a slot of its own: the one its hash names, or the next free one."""
        self.slots = np.full((1 << _SLOT_BITS) + len(self.pairs) + 1, -1, np.int32)
        at, slot = np.arange(len(self.pairs)), self._slot(self.pairs)
        while len(at):
            free = np.flatnonzero(self.slots[slot] < 0)
            self.slots[slot[free]] = at[free]
            left = self.slots[slot] != at
            at, slot = at[left], slot[left] + 1

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def _find(self, pair: np.ndarray) -> np.ndarray:
        """Where each pair stands in ``pairs``; -1 if no piece joins it."""
        slot = self._slot(pair)
        at = self.slots[slot]
        other = np.flatnonzero((at >= 0) & (self.pairs[at] != pair))
        while len(other):
            slot[other] += 1
            at[other] = self.slots[slot[other]]
            other = other[(at[other] >= 0) & (self.pairs[at[other]] != pair[other])]
        return at

    def turn(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, key: np.ndarray, skip: np.uint64) -> np.ndarray:
        """When each pair would be merged; never if no piece joins it or the keyed hash skips it."""
        pair = left.astype(np.int64) * self.size + right
        at = self._find(pair)
        found = np.flatnonzero((at >= 0) & (left >= 0) & (right >= 0))
        if skip:
            found = found[mix(key[found] ^ _candidate(pair[found], place[found])) >= skip]
        out = np.full(len(pair), _NEVER)
        out[found] = self.turns[at[found]]
        return out

    def merge_rows(self, symbols: np.ndarray, key: np.ndarray, skip: np.uint64, made: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Merges words of equal length, one in each row, all at the same time; gives the ids, word after word, and how many each has.

        ``made`` gets (rows, candidates) of the merges.
        """
        n, width = symbols.shape
        # Symbols lie column by column and know their neighbours; the last one stands for no neighbour.
        none = n * width
        flat = np.append(symbols.T.ravel(), np.int32(-1))
        after, before = np.arange(n, none + n + 1), np.arange(-n, none - n + 1)
        after[none - n:], before[:n] = none, none
        gone = np.zeros(none + 1, bool)

        def agenda(left: np.ndarray, right: np.ndarray, row: np.ndarray) -> np.ndarray:
            """The turn of each pair, with its column in the low bits, so that the first of equal pairs is merged."""
            column = left // n
            when = self.turn(flat[left], flat[right], column, key[row], skip)
            return np.where(when == _NEVER, _NEVER, when << _COLUMN_BITS | column).astype(np.int32)

        turns = np.full(none + 1, _NEVER)
        turns[:none - n] = agenda(np.arange(none - n), np.arange(n, none), np.tile(np.arange(n), width - 1))
        while True:
            best = turns[:none].reshape(width, n).min(0)
            rows = np.flatnonzero(best != _NEVER)
            if not len(rows):
                break
            best = best[rows]
            i = (best & (1 << _COLUMN_BITS) - 1).astype(np.int64) * n + rows
            j = after[i]
            if made is not None:
                made.append((rows, _candidate(flat[i].astype(np.int64) * self.size + flat[j], i // n)))
            flat[i], gone[j], turns[j] = self.joined[best >> _COLUMN_BITS], True, _NEVER
            k, h = after[j], before[i]
            after[i], before[k] = k, i
            left = np.concatenate((i, h))
            turns[left] = agenda(left, np.concatenate((k, i)), np.concatenate((rows, rows)))
        kept = ~gone[:none].reshape(width, n).T
        return flat[:none].reshape(width, n).T[kept].astype("<u2"), kept.sum(1)

    def merge_agenda(self, symbols: list[int], key: int, skip: np.uint64) -> list[int]:
        """Merges one word of any length with an agenda of candidate merges."""
        n = len(symbols)
        symbols, after, before = list(symbols), [*range(1, n), -1], [-1, *range(n - 1)]
        agenda: list[tuple[int, int, int, int]] = []
        one = np.array([key], np.uint64)

        def propose(i: int) -> None:
            j = after[i]
            if j >= 0 and symbols[i] * self.size + symbols[j] in self.merges and symbols[i] >= 0 and symbols[j] >= 0:
                when = int(self.turn(np.array([symbols[i]]), np.array([symbols[j]]), np.array([i]), one, skip)[0])
                if when != _NEVER:
                    heapq.heappush(agenda, (when, i, symbols[i], symbols[j]))

        for i in range(n - 1):
            propose(i)
        gone = [False] * n
        while agenda:
            when, i, a, b = heapq.heappop(agenda)
            j = after[i]
            if gone[i] or j < 0 or symbols[i] != a or symbols[j] != b:
                continue
            symbols[i], gone[j], after[i] = int(self.joined[when]), True, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            propose(i)
            if before[i] >= 0:
                propose(before[i])
        return [s for s, g in zip(symbols, gone, strict=True) if not g]

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float = 0.1, seed: int = 0) -> list[np.ndarray]:
        """Ids of each text; equal texts with different ``keys`` are cut differently."""
        skip = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        cut = [self.chunk.findall(" " + t) if t else [] for t in texts]  # the model puts a space before every text
        words, count = list(chain.from_iterable(cut)), np.array([len(c) for c in cut], np.int64)
        key = mix(np.repeat(mix(keys.astype(np.uint64) + mix(np.array([seed & 0xFFFFFFFFFFFFFFFF], np.uint64))), count) + _runs(np.zeros_like(count), count).astype(np.uint64))
        at = self._known(words)
        own = at < 0
        if skip:
            # A word keeps its plain ids unless one of the merges that lead to them is skipped.
            short = np.flatnonzero(~own)
            size = self.merge_at[at[short] + 1] - self.merge_at[at[short]]
            skipped = mix(np.repeat(key[short], size) ^ self.memo_merges[_runs(self.merge_at[at[short]], size)]) < skip
            own[np.repeat(short, size)[skipped]] = True
        new = np.flatnonzero(own)
        ids, n = self._cut([words[i] for i in new.tolist()], key[new], skip)
        at[new] = len(self.memo) + np.arange(len(new))
        start = np.concatenate((self.id_at, self.id_at[-1] + np.cumsum(n)))
        size = start[at + 1] - start[at]
        flat = np.concatenate((self.memo_ids, ids))[_runs(start[at], size)].astype(np.int32)
        return np.split(flat, np.concatenate(([0], np.cumsum(size)))[np.cumsum(count)[:-1]]) if texts else []

    def _known(self, words: list[str]) -> np.ndarray:
        """Where each word stands in the memo, which learns new ones; -1 for long words."""
        at = np.fromiter(map(self.memo.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(at < 0)
        new = {x for x in map(words.__getitem__, unknown.tolist()) if len(x) <= _WIDE}
        if len(self.memo) + len(new) > _MOST_WORDS:
            self._forget()
            unknown, new = np.arange(len(words)), {x for x in words if len(x) <= _WIDE}
        if new:
            made: list = []
            ids, n = self._cut(list(new), np.zeros(len(new), np.uint64), np.uint64(0), made)
            row, merges = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *made, strict=True))
            self.memo.update(zip(new, range(len(self.memo), len(self.memo) + len(new)), strict=True))
            self.memo_ids = np.concatenate((self.memo_ids, ids))
            self.id_at = np.concatenate((self.id_at, self.id_at[-1] + np.cumsum(n)))
            self.memo_merges = np.concatenate((self.memo_merges, merges[np.argsort(row, kind="stable")]))
            self.merge_at = np.concatenate((self.merge_at, self.merge_at[-1] + np.cumsum(np.bincount(row, minlength=len(new)))))
            at[unknown] = np.fromiter(map(self.memo.get, map(words.__getitem__, unknown.tolist()), repeat(-1)), np.int64, len(unknown))
        return at

    def _cut(self, words: list[str], key: np.ndarray, skip: np.uint64, made: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, as 16-bit numbers, and how many each has; words of equal length are merged together."""
        if not words:
            return np.zeros(0, "<u2"), np.zeros(0, np.int64)
        size = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        ids = self.by_point[np.minimum(points, len(self.by_point) - 1)]
        at = np.cumsum(size) - size
        out: list[np.ndarray] = []
        start, count, end = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0

        def keep(some: np.ndarray, merged: np.ndarray, n: np.ndarray) -> None:
            nonlocal end
            start[some], count[some] = end + np.cumsum(n) - n, n
            out.append(merged)
            end += len(merged)

        for k in np.flatnonzero(size > _WIDE).tolist():
            merged = np.array(self.merge_agenda(ids[at[k]:at[k] + size[k]].tolist(), int(key[k]), skip), np.int32).astype("<u2")
            keep(np.array([k]), merged, np.array([len(merged)]))
        for width in np.unique(size[size <= _WIDE]).tolist():
            group = np.flatnonzero(size == width)
            mine: list | None = None if made is None else []
            keep(group, *self.merge_rows(ids[at[group][:, None] + np.arange(width)], key[group], skip, mine))
            if made is not None:
                made += [(group[rows], candidates) for rows, candidates in mine]
        strange = np.flatnonzero(np.minimum.reduceat(ids, at) < 0)
        if len(strange):
            merged = np.concatenate(out)
            spelt = [self._with_bytes(words[k], merged[start[k]:start[k] + count[k]].tolist()) for k in strange.tolist()]
            keep(strange, np.concatenate(spelt), np.array([len(x) for x in spelt]))
        return np.concatenate(out)[_runs(start, count)], count

    def _with_bytes(self, word: str, merged: list[int]) -> np.ndarray:
        """Ids of a word in which characters without a piece stand as their bytes."""
        out, i = [], 0
        for s in merged:
            if s < self.size:
                out.append(s)
                i += len(self.raw[s].decode())
            else:
                out += [self.byte_ids[b] for b in word[i].encode()]
                i += 1
        return np.array(out, "<u2")

    def decode(self, ids: np.ndarray) -> str:
        parts = (ids[i:i + _SLICE] for i in range(0, len(ids), _SLICE))
        return b"".join(self.raw_bytes[_runs(self.raw_at[p], self.raw_size[p])].tobytes() for p in parts).decode("utf-8", "replace")[1:]


def encode_with_dropout(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``doc`` (the input row) and ``ids`` (array of int) of every whole text.

    ``docs`` needs ``text`` and ``model`` is the path of a SentencePiece BPE
    model with byte pieces.  ``dropout`` is the share of candidate merges that are
    skipped; with 0 the ids are the model's own.  Equal texts are cut differently
    if their rows differ in any column (maps aside).  Null and empty texts have no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for b in batches:
            texts, keys = b.column(0).field("text"), b.column(1).to_numpy()
            size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            i = 0
            while i < len(texts):
                j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + _GROUP_BYTES, "right")))
                ids = pieces.encode([t or "" for t in texts[i:j].to_pylist()], keys[i:j], dropout, seed)
                at = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
                yield pa.RecordBatch.from_arrays([b.column(0)[i:j], pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))], ["doc", "ids"])
                i = j
        pieces._forget()  # Spark keeps idle workers, and their memory, for later tasks

    hashed = [F.col("doc")[f.name] for f in docs.schema if "map<" not in f.dataType.simpleString()]
    return whole_rows(docs).select("doc", F.xxhash64(*hashed).alias("key")).mapInArrow(tidy(run), with_doc(docs, "ids array<int>"))


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc`` and ``ids``) with the text that the ids stand for as ``decoded``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for b in batches:
            at, flat = b.column(1).offsets.to_numpy(), b.column(1).values.to_numpy()
            texts = [pieces.decode(flat[i:j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], ["doc", "ids", "decoded"])

    schema = encoded.select("doc", "ids").schema
    return encoded.select("doc", "ids").mapInArrow(tidy(run), schema.add("decoded", "string"))
