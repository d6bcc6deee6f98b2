"""Token ids of whole texts by a public BPE tokenizer, with a memo of words.

Most words of a corpus recur, so each Python worker remembers the ids of words
under their hash and calls the tokenizer only for new ones.  Cutting a text at
white space, and between a Latin letter or digit and a following ``.`` or ``,``,
never changes the ids for tokenizers that drop white space and end tokens there.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from mietwerk.llm.words import Words, runs, split_words, text_slices

_SLOT_BITS = 19
_MOST_IDS = 1 << 22
_RUN = 128

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True


def _latin_letters(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of the letters A-Z, a-z, À-Ö, Ø-ö and ø-ÿ: no normalization turns them into a letter and a mark."""
    letter = _ASCII_LETTER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    tail = data[lead + 1]
    lead = lead[(tail != 0x97) & (tail != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    return letter


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and memo for each file in a Python worker."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts to unsigned 16-bit ids.

    The memo has a fixed number of slots, in which a new word replaces an old
    one; it takes some 20 MB and may outlive a task.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        self.specials = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.closes = np.zeros(1 << 16, bool)
        self.closes[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Empties the memo."""
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.start, self.size = np.zeros(1 << _SLOT_BITS, np.int32), np.zeros(1 << _SLOT_BITS, np.int32)
        self.ids, self.used = np.zeros(_MOST_IDS, np.uint16), 0

    def _plain_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, one after the other, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint16, int(size.sum())), size

    def _new_ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start, size) of the words at these bytes; plain ones go in runs, in which closing tokens end the words."""
        at, size = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        ids, kept = np.zeros(0, np.uint16), np.flatnonzero(plain)
        if len(kept):
            length = end[kept] - start[kept] + 1
            joined = data[np.minimum(runs(start[kept], length), len(data) - 1)]
            stop = np.cumsum(length)
            joined[stop - 1] = ord(" ")
            cuts = [0, *stop[_RUN - 1:-1:_RUN].tolist(), int(stop[-1])]
            raw = joined.tobytes()
            ids, _ = self._plain_ids([raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a])
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(kept):
                at[kept], size[kept] = np.concatenate(([0], ends[:-1])), np.diff(ends, prepend=0)
            else:  # this tokenizer doesn't mark where words end
                ids, kept = ids[:0], kept[:0]
        rest = np.ones(len(start), bool)
        rest[kept] = False
        rest = np.flatnonzero(rest)
        if len(rest):
            more, count = self._plain_ids([data[a:b].tobytes().decode() for a, b in zip(start[rest].tolist(), end[rest].tolist(), strict=True)])
            at[rest], size[rest] = len(ids) + np.cumsum(count) - count, count
            ids = np.concatenate((ids, more))
        return ids, at, size

    def _word_ids(self, data: np.ndarray, words: Words, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        slot = (words.hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        known = self.keys[slot] == words.hashes
        at, size = self.start[slot].astype(np.int64), self.size[slot].astype(np.int64)
        missing = np.flatnonzero(~known)
        if not len(missing):
            return self.ids[runs(at, size)], size
        new, first, which = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
        first = missing[first]
        start, end = words.start[first], words.end[first]
        others = np.concatenate(([0], np.cumsum(~letters)))
        ids, new_at, new_size = self._new_ids(data, start, end, others[end] == others[start])
        if self.used + len(ids) > len(self.ids):
            keep = self.ids[runs(at[known], size[known])]
            at[known] = np.cumsum(size[known]) - size[known]
            self.forget()
        else:
            keep = self.ids[:self.used]
        at[missing], size[missing] = len(keep) + new_at[which], new_size[which]
        flat = np.concatenate((keep, ids))[runs(at, size)]
        if self.used + len(ids) <= len(self.ids):
            slot = slot[first]
            self.keys[slot], self.start[slot], self.size[slot] = new, self.used + new_at, new_size
            self.ids[self.used:self.used + len(ids)] = ids
            self.used += len(ids)
        return flat, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has; null texts are empty."""
        flat, count = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
        for i, data, at in text_slices(texts):
            lower = data.tobytes().lower()
            if any(s in lower for s in self.specials):
                ids, size = self._plain_ids([t or "" for t in texts[i:i + len(at) - 1].to_pylist()])
            elif not len(data):
                ids, size = flat[0], np.zeros(len(at) - 1, np.int64)
            else:
                letters = _latin_letters(data)
                stops = np.flatnonzero((letters | _DIGIT[data])[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))) + 1
                words = split_words(data, at, lower=False, more=stops)
                ids, each = self._word_ids(data, words, letters)
                before = np.concatenate(([0], np.cumsum(each)))
                size = np.diff(before[words.first])
            flat.append(ids)
            count.append(size)
        return np.concatenate(flat), np.concatenate(count)
