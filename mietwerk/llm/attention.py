"""A small causal self-attention model over token classes, in numpy.

Each frequent token is a class of its own; rarer ones share classes by
frequency, and a token's share of its class comes from corpus counts.  The model
gives the class of the next token from the class of the last one and from what
one attention layer gathers from the tokens before it: first the group that the
class is in, then its place there, so that no step compares all classes.

Texts are cut into runs of :data:`RUN` tokens.  A run attends to itself and to the run
before it, so windows of two runs overlap by half and every token is scored once,
with at least that much context where the text has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

RUN = 16
_PAD, _BEGIN = 0, 1
# Scores are held within these limits, so that no exponential overflows.
_STEEPEST = np.float32(40)
_DISTANCE = RUN + np.arange(RUN)[:, None] - np.arange(2 * RUN)
_AHEAD = _DISTANCE < 0


@dataclass
class Classes:
    """How tokens enter and leave the model: input class, output class and log10 of the share in it."""

    inputs: np.ndarray
    outputs: np.ndarray
    share: np.ndarray

    @staticmethod
    def of(counts: np.ndarray, n_inputs: int, n_outputs: int, single: float = 0.75) -> Classes:
        """Classes for tokens with these counts; ``single`` of the output classes hold one token."""
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(counts), np.int64)
        place[order] = np.arange(len(counts))
        alone = int(single * n_outputs)
        tail = np.cumsum(counts[order[alone:]] + 1.0)
        spread = np.empty(len(counts), np.int64)
        spread[order[:alone]] = np.arange(min(alone, len(counts)))
        spread[order[alone:]] = alone + np.minimum((tail / tail[-1:] * (n_outputs - alone)).astype(np.int64), n_outputs - alone - 1)
        whole = np.bincount(spread, counts + 1.0, n_outputs)
        return Classes((_BEGIN + 1 + np.minimum(place, n_inputs - _BEGIN - 2)).astype(np.int32), spread.astype(np.int32),
                       np.log10((counts + 1.0) / whole[spread]))


def rows_of(ids: np.ndarray, size: np.ndarray, classes: Classes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(input classes, output classes, previous run, place) of texts laid end to end, in runs.

    Row 0 is empty and stands before every text; an output class of -1 is padding.  ``place`` says
    where in the runs each token's own prediction stands.
    """
    rows = -(-size // RUN)
    first = np.cumsum(rows) - rows + 1
    begin = np.cumsum(size) - size
    place = np.repeat(first * RUN - begin, size) + np.arange(len(ids))
    x, y = np.zeros((int(rows.sum()) + 1) * RUN, np.int32), np.full((int(rows.sum()) + 1) * RUN, -1, np.int32)
    y[place] = classes.outputs[ids]
    x[place[1:]] = classes.inputs[ids[:-1]]
    x[first[size > 0] * RUN] = _BEGIN
    previous = np.arange(len(x) // RUN) - 1
    previous[first[size > 0]] = 0
    previous[0] = 0
    return x.reshape(-1, RUN), y.reshape(-1, RUN), previous, place


def _flat(m: np.ndarray) -> np.ndarray:
    """The vectors of all runs one below the other, so that one product does for all of them."""
    return m.reshape(-1, m.shape[-1])


def _sums(m: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; a product with ones is faster than adding up short rows."""
    return (_flat(m) @ np.ones(m.shape[-1], m.dtype)).reshape(*m.shape[:-1], 1)


def _by_class(y: np.ndarray) -> np.ndarray:
    """Places of the tokens in order of their classes, without padding (-1).  There are few classes, and 16 bits sort faster."""
    return np.argsort(y.ravel().astype(np.uint16), kind="stable")[:np.count_nonzero(y >= 0)]


@dataclass
class Model:
    """Parameters by name; all are float32."""

    p: dict[str, np.ndarray]

    @staticmethod
    def new(n_inputs: int, n_groups: int, width: int = 16, seed: int = 0) -> Model:
        """Random parameters for ``n_groups`` groups of as many output classes each."""
        r = np.random.default_rng(seed)
        shapes = {"embed": (n_inputs, width), "query": (width, width), "key": (width, width), "value": (width, width), "out": (width, width),
                  "group": (width, n_groups), "member": (n_groups, width, n_groups)}
        zeros = {"near": (2 * RUN,), "group_bias": (n_groups,), "member_bias": (n_groups, n_groups)}
        return Model({k: r.normal(0, 0.3 if k == "embed" else width**-0.5, s).astype(np.float32) for k, s in shapes.items()}
                     | {k: np.zeros(s, np.float32) for k, s in zeros.items()})

    def pack(self) -> bytes:
        return b"".join(v.tobytes() for v in self.p.values())

    def unpack(self, raw: bytes) -> Model:
        """A model of this shape with the packed parameters."""
        out, at = {}, 0
        for k, v in self.p.items():
            out[k] = np.frombuffer(raw, np.float32, v.size, at).reshape(v.shape).copy()
            at += v.nbytes
        return Model(out)

    def _attend(self, q: np.ndarray, k: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Weights of the tokens of two runs for each token of the second; of runs that are ``first`` in their text, only that one counts."""
        a = q @ k.transpose(0, 2, 1)
        np.clip(a, -_STEEPEST, _STEEPEST, out=a)
        a += np.where(_AHEAD, np.float32(-1e9), self.p["near"][np.maximum(_DISTANCE, 0)])
        a[first, :, :RUN] = -1e9
        np.exp(a, out=a)
        a /= _sums(a)
        return a

    def _by_group(self, group: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Where the rows of each group stand, when sorted by group."""
        at = np.searchsorted(group, np.arange(len(self.p["group_bias"]) + 1)).tolist()
        return ((g, slice(a, b)) for g, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a)

    def _chances(self, h: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log probability of each class, and weights of all groups and of all places in its group.  ``y`` is in order."""
        p, n = self.p, len(self.p["group_bias"])
        group, member = y // n, y % n
        z, w = h @ p["group"] + p["group_bias"], np.empty((len(h), n), np.float32)
        for g, rows in self._by_group(group):
            w[rows] = h[rows] @ p["member"][g] + p["member_bias"][g]
        log = np.zeros(len(h), np.float32)
        for some, chosen in ((z, group), (w, member)):
            np.clip(some, -_STEEPEST, _STEEPEST, out=some)
            log += some[np.arange(len(h)), chosen]
            np.exp(some, out=some)
            log -= np.log(_sums(some)[:, 0])
        return log, z, w

    def log10(self, x: np.ndarray, y: np.ndarray, previous: np.ndarray, batch: int = 128) -> np.ndarray:
        """log10 probability of each output class in runs made by :func:`rows_of`; 0 for padding."""
        p, scale = self.p, np.float32(self.p["query"].shape[0] ** -0.5)
        q, k, v = p["embed"] @ p["query"] * scale, p["embed"] @ p["key"], p["embed"] @ p["value"] @ p["out"]
        result = np.zeros(y.shape, np.float32)
        for i in range(1, len(x), batch):
            own, target = x[i:i + batch], y[i:i + batch]
            both = np.concatenate((x[previous[i:i + batch]], own), 1)
            h = p["embed"][own] + self._attend(q[own], k[both], previous[i:i + batch] == 0) @ v[both]
            flat, order = target.ravel(), _by_class(target)
            part = np.zeros(target.shape, np.float32)
            part.ravel()[order] = self._chances(h.reshape(-1, h.shape[2])[order], flat[order])[0] * np.float32(1 / np.log(10))
            result[i:i + batch] = part
        return result

    def gradient(self, x: np.ndarray, y: np.ndarray, before: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of runs ``x`` that follow the runs ``before``, and its gradient."""
        p, d = self.p, np.float32(self.p["query"].shape[0] ** -0.5)
        both = np.concatenate((before, x), 1)
        e = p["embed"][both]
        every, own = _flat(e), _flat(e[:, RUN:])
        q, k, v = (own @ (p["query"] * d)).reshape(*x.shape, -1), (every @ p["key"]).reshape(e.shape), (every @ p["value"]).reshape(e.shape)
        a = self._attend(q, k, before[:, 0] == _PAD)
        c = _flat(a @ v)
        h = own + c @ p["out"]
        order = _by_class(y)
        seen, chosen, n = h[order], y.ravel()[order], len(p["group_bias"])
        log, z, w = self._chances(seen, chosen)
        g = {"member": np.zeros_like(p["member"]), "member_bias": np.zeros_like(p["member_bias"])}
        for some, at in ((z, chosen // n), (w, chosen % n)):
            some /= _sums(some)
            some[np.arange(len(some)), at] -= 1
            some /= len(some)
        back = z @ p["group"].T
        for i, rows in self._by_group(chosen // n):
            back[rows] += w[rows] @ p["member"][i].T
            g["member"][i], g["member_bias"][i] = seen[rows].T @ w[rows], w[rows].sum(0)
        g["group"], g["group_bias"] = seen.T @ z, z.sum(0)
        dh = np.zeros_like(h)
        dh[order] = back
        g["out"] = c.T @ dh
        dc = (dh @ p["out"].T).reshape(q.shape)
        da = dc @ v.transpose(0, 2, 1)
        da -= _sums(da * a)
        da *= a
        g["near"] = np.bincount(np.maximum(_DISTANCE, 0).ravel(), da.sum(0).ravel(), 2 * RUN).astype(np.float32)
        dq, dk, dv = _flat(da @ k) * d, _flat(da.transpose(0, 2, 1) @ q), _flat(a.transpose(0, 2, 1) @ dc)
        g["query"], g["key"], g["value"] = own.T @ dq, every.T @ dk, every.T @ dv
        de = (dk @ p["key"].T + dv @ p["value"].T).reshape(e.shape)
        de[:, RUN:] += (dh + dq @ p["query"].T).reshape(q.shape)
        # The vectors of equal classes are added up side by side.
        order = _by_class(both)
        met = both.ravel()[order]
        first = np.flatnonzero(np.diff(met, prepend=-1))
        g["embed"] = np.zeros_like(p["embed"])
        g["embed"][met[first]] = np.add.reduceat(_flat(de)[order], first)
        g["embed"][_PAD] = 0
        return -float(log.mean()), g

    def train(self, x: np.ndarray, y: np.ndarray, previous: np.ndarray, rate: float, batch: int = 128, seed: int = 0) -> float:
        """One pass of Adam over all runs in random order; returns the mean loss."""
        m, s = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        order, losses = np.random.default_rng(seed).permutation(np.arange(1, len(x))), []
        for t, i in enumerate(range(0, len(order), batch), 1):
            r = order[i:i + batch]
            loss, g = self.gradient(x[r], y[r], x[previous[r]])
            losses.append(loss)
            for k, v in g.items():
                m[k] += 0.1 * (v - m[k])
                s[k] += 0.01 * (v * v - s[k])
                self.p[k] -= np.float32(rate) * (m[k] / (1 - 0.9**t)) / (np.sqrt(s[k] / (1 - 0.99**t)) + np.float32(1e-7))
        return float(np.mean(losses)) if losses else 0.0
