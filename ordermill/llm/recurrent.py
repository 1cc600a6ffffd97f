"""A small gated recurrent network over word classes, trained with truncated backpropagation in numpy.

Tasks train copies of the network on their own texts, and the copies' weights
are averaged after each round.  Rounds grow, so the copies meet often while the
weights still change a lot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = 16
TRAIN_WINDOW = 12
# The network learns longer texts in pieces of this many tokens, so that one text alone doesn't keep a task waiting.
TRAIN_PIECE = 240
# Every class counts as seen this often after each other, in its usual share.
PAIR_PRIOR = 20
# In each round a task learns from about this many tokens, or more where that would take over MOST_TASKS.
TASK_TOKENS = 1_000_000
MOST_TASKS = 1_000
# Each text is in one round: its share of all texts, how many are read side by side, and the learning rate.
# Few at a time give many early steps; many at a time make the long rounds fast.
ROUNDS = ((1, 16, 0.02), (3, 32, 0.02), (12, 128, 0.02), (32, 256, 0.01))
# A task holds texts of about this many tokens at once and trains on texts of similar length side by side.
HELD_TOKENS = 4_000_000
# Texts are scored side by side, in windows of this many tokens.
SCORE_WINDOW = 16
SCORE_LANES = 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x * 0.5)
    x += 1
    x *= 0.5
    return x


class Lanes:
    """Texts read side by side, window by window; the longest comes first."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        self.classes = np.concatenate(texts)
        self.sizes = np.array([len(t) for t in texts])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Previous class, class and presence of each token of the texts that reach into the window."""
        for start in range(0, int(self.sizes[0]), width):
            lanes = int(np.searchsorted(-self.sizes, -start, "left"))
            place = np.arange(start, min(start + width, int(self.sizes[0])))
            at = self.begins[:lanes, None] + place
            before = np.take(self.classes, at - 1, mode="clip").astype(np.int64)
            if start == 0:
                before[:, 0] = 0
            yield before, np.take(self.classes, at, mode="clip").astype(np.int64), place < self.sizes[:lanes, None]


def _step(given: np.ndarray, recurrent: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Both gates, recurrent part of the candidate, candidate and next state, from inputs and weights by gate."""
    r = np.matmul(h, recurrent)
    gates = _sigmoid(given[:2] + r[:2])
    candidate = np.tanh(given[2] + gates[1] * r[2])
    return gates, r[2], candidate, candidate + gates[0] * (h - candidate)


class Room:
    """Arrays kept for reuse.  Asking the system for fresh memory at every step would take longer than the step."""

    def __init__(self) -> None:
        self.held: dict[str, np.ndarray] = {}

    def __call__(self, name: str, kind: np.dtype, *shape: int) -> np.ndarray:
        """An array of ``shape`` with whatever the last use of ``name`` left in it; zeros at first."""
        size = prod(shape)
        if name not in self.held or self.held[name].size < size or self.held[name].dtype != kind:
            self.held[name] = np.zeros(size, kind)
        return self.held[name][:size].reshape(shape)


@dataclass
class Network:
    """Gate inputs per class, recurrent weights, and the class softmax over the hidden state."""

    inputs: np.ndarray  # classes x 3 hidden
    recurrent: np.ndarray  # hidden x 3 hidden
    output: np.ndarray  # hidden x classes
    bias: np.ndarray  # classes
    follows: np.ndarray  # classes x classes: log of how much likelier a class is right after another; counted, not trained

    @classmethod
    def start(cls, frequencies: np.ndarray, pairs: np.ndarray | None = None) -> Network:
        """Small random weights; at first a class is as likely as its frequency after the class before it says.

        ``pairs`` counts each class (column) after each other (row).  Without it only the frequencies count.
        """
        rng, classes = np.random.default_rng(1), len(frequencies)
        small = lambda *shape: rng.normal(scale=0.2, size=shape).astype(np.float32)
        share = frequencies / frequencies.sum()
        pairs = np.zeros((classes, classes)) if pairs is None else pairs
        follows = np.log((pairs / share + PAIR_PRIOR) / (pairs.sum(axis=1, keepdims=True) + PAIR_PRIOR))
        return cls(small(classes, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN), small(HIDDEN, classes) * 0.1,
                   np.log(share).astype(np.float32), follows.astype(np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def with_weights(self, flat: np.ndarray) -> Network:
        """A network of the same shape whose weights are ``flat`` one after the other."""
        ends = np.cumsum([w.size for w in self.weights()])
        return Network(*(part.reshape(w.shape) for part, w in zip(np.split(flat, ends[:-1]), self.weights())), self.follows)

    def by_gate(self) -> tuple[np.ndarray, np.ndarray]:
        """Input and recurrent weights of update gate, reset gate and candidate apart, each in one piece of memory."""
        return tuple(np.ascontiguousarray(w.reshape(len(w), 3, HIDDEN).transpose(1, 0, 2)) for w in (self.inputs, self.recurrent))

    def after_class(self) -> np.ndarray:
        """What each class (column) starts from, before the state has its say, right after each other (row)."""
        return self.follows + self.bias

    def log_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each text's classes; the state runs on from window to window."""
        total, room = np.zeros(len(texts)), Room()
        (inputs, recurrent), after_class = self.by_gate(), self.after_class()
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for at in range(0, len(order), SCORE_LANES):
            lanes = order[at:at + SCORE_LANES]
            h = np.zeros((len(lanes), HIDDEN), np.float32)
            for before, now, there in Lanes([texts[i] for i in lanes]).windows(SCORE_WINDOW):
                lanes = lanes[:len(now)]
                h, states = h[:len(lanes)], room("states", np.float32, now.shape[1], len(lanes), HIDDEN)
                given = np.take(inputs, before.T, axis=1, out=room("given", np.float32, 3, *now.shape[::-1], HIDDEN), mode="clip")
                for t in range(now.shape[1]):
                    h = states[t] = _step(given[:, t], recurrent, h)[-1]
                logits = np.matmul(states.reshape(-1, HIDDEN), self.output, out=room("logits", np.float32, now.size, len(self.bias)))
                logits += np.take(after_class, before.T.ravel(), axis=0, out=room("shift", np.float32, *logits.shape), mode="clip")
                own = logits[np.arange(len(logits)), now.T.ravel()]
                np.exp(logits, out=logits)
                found = own - np.log(logits @ np.ones(logits.shape[1], np.float32))
                total[lanes] += (found.reshape(now.shape[::-1]) * there.T).sum(axis=0, dtype=float)
        return total

    def gradients(self, before: np.ndarray, now: np.ndarray, there: np.ndarray, h: np.ndarray, room: Room) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window, going back no further than its start, and the last state."""
        # Time comes first, so that every step works on memory in one piece.
        before, now, there = (np.ascontiguousarray(x.T) for x in (before, now, there))
        (width, lanes), n = now.shape, HIDDEN
        kind, classes, steps = h.dtype, len(self.inputs), []
        inputs, recurrent = self.by_gate()
        given = np.take(inputs, before, axis=1, out=room("given", kind, 3, width, lanes, n), mode="clip")
        states = room("states", kind, width + 1, lanes, n)
        states[0] = h
        for t in range(width):
            steps.append(_step(given[:, t], recurrent, states[t]))
            states[t + 1] = steps[t][-1]
        after, tokens = states[1:].reshape(-1, n), np.arange(width * lanes)
        p = np.matmul(after, self.output, out=room("p", kind, width * lanes, classes))
        p += np.take(self.after_class(), before.ravel(), axis=0, out=room("shift", kind, width * lanes, classes), mode="clip")
        np.exp(p, out=p)
        share = (there.ravel() / max(there.sum(), 1)).astype(kind)
        p *= (share / (p @ np.ones(classes, kind)))[:, None]
        p.reshape(-1)[tokens * classes + now.ravel()] -= share
        d_after = (p @ self.output.T).reshape(width, lanes, n)
        # Losses by gate, before and after the recurrent weights; the two differ in the candidate alone.
        d_given, d_part = room("d_given", kind, 3, width, lanes, n), room("d_part", kind, width, lanes, n)
        back = np.ascontiguousarray(recurrent.transpose(0, 2, 1))
        dh = np.zeros_like(h)
        for t in reversed(range(width)):
            (update, reset), part, candidate, _ = steps[t]
            dh += d_after[t]
            slope = dh * update
            d_candidate = (dh - slope) * (1 - candidate * candidate)
            d_given[2, t] = d_candidate
            np.multiply(d_candidate, reset, out=d_part[t])
            np.multiply(slope * (1 - update), states[t] - candidate, out=d_given[0, t])
            np.multiply(d_part[t] * (1 - reset), part, out=d_given[1, t])
            dh = slope
            dh += d_given[0, t] @ back[0]
            dh += d_given[1, t] @ back[1]
            dh += d_part[t] @ back[2]
        is_class = room("is_class", kind, width * lanes, classes)
        is_class[tokens, before.ravel()] = 1
        d_inputs = np.hstack([is_class.T @ d.reshape(-1, n) for d in d_given])
        is_class[tokens, before.ravel()] = 0
        d_recurrent = np.hstack([states[:-1].reshape(-1, n).T @ d.reshape(-1, n) for d in (*d_given[:2], d_part)])
        return [d_inputs, d_recurrent, after.T @ p, np.ones(len(p), kind) @ p], states[-1].copy()


def class_pairs(texts: DataFrame, classes: int) -> np.ndarray:
    """How often each class (column) comes right after each other (row) in the column ``classes``; texts begin after class 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(classes * classes, np.int64)
        for rows in batches:
            for text in rows.column(0):
                now = np.frombuffer(text.as_buffer(), np.uint8).astype(np.int64)
                pairs += np.bincount(np.concatenate(([0], now[:-1])) * classes + now, minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    pairs = np.zeros(classes * classes)
    for row in texts.select("classes").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row.pair] = row.n
    return pairs.reshape(classes, classes)


def _held(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """``texts`` in lists of about ``HELD_TOKENS`` tokens."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= HELD_TOKENS:
            yield held
            held, size = [], 0
    if held:
        yield held


def fit(net: Network, texts: Iterable[np.ndarray], lanes: int, rate: float) -> int:
    """Train ``net`` in place by one pass over texts given as class numbers, ``lanes`` at a time, and count their tokens."""
    weights = net.weights()
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    rng, room, step, tokens = np.random.default_rng(2), Room(), 0, 0
    for held in _held(texts):
        tokens += sum(map(len, held))
        held = [text[at:at + TRAIN_PIECE] for text in held for at in range(0, len(text), TRAIN_PIECE)]
        held.sort(key=len, reverse=True)
        groups = [held[at:at + lanes] for at in range(0, len(held), lanes)]
        for g in rng.permutation(len(groups)):
            h = np.zeros((len(groups[g]), HIDDEN), np.float32)
            for before, now, there in Lanes(groups[g]).windows(TRAIN_WINDOW):
                grads, h = net.gradients(before, now, there, h[:len(now)], room)
                step += 1
                pace = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step) * len(now) / lanes
                for w, g_w, m, v in zip(weights, grads, first, second):
                    g_w = np.clip(g_w, -1, 1)
                    m += 0.1 * (g_w - m)
                    v += 0.001 * (g_w**2 - v)
                    w -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return tokens


def train(texts: DataFrame, frequencies: np.ndarray) -> Network:
    """Fit a network to all ``texts``: rows of ``key``, a hash that deals them out, and ``classes``, a byte per token.

    ``frequencies`` counts the tokens of each class.
    """
    net = Network.start(frequencies + 1.0, class_pairs(texts, len(frequencies)))
    whole, end = sum(share for share, _, _ in ROUNDS), 0
    for share, lanes, rate in ROUNDS:
        start, end = end, end + share
        tasks = max(int(min(-(-frequencies.sum() * share // (whole * TASK_TOKENS)), MOST_TASKS)), 1)
        held = texts.sparkSession.sparkContext.broadcast(net)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Network(*(w.copy() for w in held.value.weights()), held.value.follows)
            tokens = fit(own, (np.frombuffer(t.as_buffer(), np.uint8) for b in batches for t in b.column(1)), lanes, rate)
            if tokens:
                flat = np.concatenate([w.ravel() for w in own.weights()]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([flat.tobytes()])], ["tokens", "weights"])

        part = texts.where(F.pmod("key", F.lit(whole)).between(start, end - 1)).select("key", "classes")
        copies = part.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(run, "tokens long, weights binary").collect()
        if copies:
            mean = np.average([np.frombuffer(c.weights, np.float32) for c in copies], axis=0, weights=[c.tokens for c in copies])
            net = net.with_weights(mean.astype(np.float32))
    return net
