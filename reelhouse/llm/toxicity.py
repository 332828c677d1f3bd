"""Toxic texts, found by a small recurrent network over words and their letters.

Each word enters as the toxic share of labelled texts that hold it, the shares
of its letter sequences (so that unseen forms of a known stem still show), and
a learned vector for frequent words. Gated recurrent units read a window of
words in both directions, attention pools what they found, and a logistic unit
scores the window. Windows overlap by half and cover the whole text; a text
scores as its most toxic window.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import text_parts, written
from reelhouse.llm.sampling import labelled_sample

WORDS = re.compile(r"[^\W\d_]+")
WINDOW, STEP = 32, 16
#: Units in each direction; learned numbers of a frequent word.
UNITS, LEARNED = 12, 5
#: Labelled texts that must hold a word for it to get a vector of its own.
FREQUENT = 8
#: Weight of the prior, in texts, when the toxic share of a word is estimated.
PRIOR = 4.0
#: Distinct words kept by a task before it starts its cache anew.
CACHED = 120_000


def letter_parts(word: str) -> set[str]:
    """Sequences of four and five letters, with a mark at either end of the word."""
    w = f"<{word[:40]}>"
    return {w[i:i + n] for n in (4, 5) for i in range(len(w) - n + 1)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Evidence:
    """How many labelled texts, and toxic ones, hold each word or letter sequence."""

    base: float
    held: Counter = field(default_factory=Counter)
    toxic: Counter = field(default_factory=Counter)

    def add(self, parts: set[str], toxic: int) -> None:
        self.held.update(parts)
        if toxic:
            self.toxic.update(parts)

    def of(self, part: str, own: int | None = None) -> float:
        """Log odds over the base rate; ``own`` is the label of a text to leave out."""
        left = own is not None
        return log_odds(self.held.get(part, 0) - left, self.toxic.get(part, 0) - (own or 0), self.base)


@cache
def log_odds(texts: int, toxic: int, base: float) -> float:
    """Log odds of the toxic share over those of the base rate, drawn towards it when texts are few."""
    p = (toxic + PRIOR * base) / (texts + PRIOR)
    return math.log(p / (1 - p)) - math.log(base / (1 - base))


class Network:
    """Bidirectional gated recurrent units with attention, and their training."""

    def __init__(self, words: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        inputs = 3 + LEARNED
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.w = {"E": 0.1 * draw(words + 1, LEARNED), "A": draw(2 * UNITS, 8), "a": draw(8, 1)[:, 0],
                  "o": draw(2 * UNITS, 1)[:, 0], "c": np.full(1, -1, np.float32)}
        for d in "fb":
            self.w |= {f"W{d}": draw(inputs, 3 * UNITS), f"U{d}": draw(UNITS, 3 * UNITS), f"b{d}": np.zeros(3 * UNITS, np.float32)}
        self.moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.w.items()}
        self.steps = 0

    def gates(self, ids: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, for both directions."""
        x = np.concatenate([shares, self.w["E"][ids]], axis=-1)
        return np.stack([x @ self.w[f"W{d}"] + self.w[f"b{d}"] for d in "fb"])

    def run(self, gates: Iterator[np.ndarray] | np.ndarray, real: np.ndarray, keep: bool = False):
        """Probability of each window from its words' gates, given as (direction, place, window, gate)."""
        places, n = real.shape
        states = np.zeros((places, n, 2 * UNITS), np.float32)
        kept = []
        for d, name in enumerate("fb"):
            h, u = np.zeros((n, UNITS), np.float32), self.w[f"U{name}"]
            for t in range(places) if d == 0 else range(places - 1, -1, -1):
                x, back = gates[d][t], h @ u
                rz = sigmoid(x[:, :2 * UNITS] + back[:, :2 * UNITS])
                r, z = rz[:, :UNITS], rz[:, UNITS:]
                new = np.tanh(x[:, 2 * UNITS:] + r * back[:, 2 * UNITS:])
                m = real[t][:, None] * (1 - z)
                if keep:
                    kept.append((d, t, h, r, z, new, back[:, 2 * UNITS:]))
                h = h + m * (new - h)
                states[t, :, d * UNITS:(d + 1) * UNITS] = h
        seen = np.tanh(states @ self.w["A"])
        weight = np.exp(seen @ self.w["a"]) * real
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        p = sigmoid(pooled @ self.w["o"] + self.w["c"])
        return (p, states, seen, weight, pooled, kept) if keep else p

    def train(self, ids: np.ndarray, shares: np.ndarray, real: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step on some windows, by back-propagation through time."""
        gates = self.gates(ids, shares)
        p, states, seen, weight, pooled, kept = self.run(gates, real, keep=True)
        g = {k: np.zeros_like(v) for k, v in self.w.items()}
        out = (p - labels) / len(labels)
        g["o"], g["c"] = pooled.T @ out, out.sum(keepdims=True)
        d_pooled = out[:, None] * self.w["o"]
        d_states = weight[:, :, None] * d_pooled
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["a"] = np.einsum("tnk,tn->k", seen, d_score)
        d_seen = d_score[:, :, None] * self.w["a"] * (1 - seen ** 2)
        g["A"] = np.einsum("tnh,tnk->hk", states, d_seen)
        d_states = d_states + d_seen @ self.w["A"].T
        d_gates, d_h = np.zeros_like(gates), None
        for d, t, h, r, z, new, back in reversed(kept):
            first = t == (real.shape[0] - 1 if d == 0 else 0)
            d_h = d_states[t, :, d * UNITS:(d + 1) * UNITS] + (0 if first else d_h)
            u, on = self.w[f"U{'fb'[d]}"], real[t][:, None]
            d_new = d_h * on * (1 - z) * (1 - new ** 2)
            d_z = -d_h * on * (new - h) * z * (1 - z)
            d_r = d_new * back * r * (1 - r)
            d_gates[d, t] = np.concatenate([d_r, d_z, d_new], axis=1)
            d_back = np.concatenate([d_r, d_z, d_new * r], axis=1)
            g[f"U{'fb'[d]}"] += h.T @ d_back
            d_h = d_h * (1 - on * (1 - z)) + d_back @ u.T
        x = np.concatenate([shares, self.w["E"][ids]], axis=-1)
        for d, name in enumerate("fb"):
            g[f"W{name}"] = np.einsum("tni,tng->ig", x, d_gates[d])
            g[f"b{name}"] = d_gates[d].sum(axis=(0, 1))
        d_x = sum(d_gates[d] @ self.w[f"W{name}"].T for d, name in enumerate("fb"))
        np.add.at(g["E"], ids, d_x[:, :, 3:])
        g["E"][0] = 0
        self.steps += 1
        for k, (m, v) in self.moments.items():
            m += 0.1 * (g[k] - m)
            v += 0.01 * (g[k] ** 2 - v)
            self.w[k] -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-8)


def window_starts(n: int) -> range:
    """Where the windows of a text of ``n`` words begin."""
    return range(0, max(1, n - STEP), STEP)


def calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities, by logistic regression on smoothed labels."""
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    wanted = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.stack([logits, np.ones(len(logits))], axis=1), np.array([0.5, 0.0])
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        w = w - np.clip(np.linalg.solve(slope, x.T @ (p - wanted)), -1, 1)
    return max(0.05, float(w[0])), float(w[1])


class ToxicityModel:
    """Evidence from labelled texts, the network trained on them, and its calibration.

    Every fourth text is kept from training and fits the calibration of whole texts' scores.
    """

    def __init__(self, rows: list[tuple[str, int]], base: float, rounds: int = 40, seed: int = 7):
        texts = [(WORDS.findall(t.lower()), y) for i, (t, y) in enumerate(rows) if i % 4]
        self.base = min(0.99, max(0.001, base))
        self.network, self.scale, self.silent = None, (1.0, 0.0), 0.0
        self.words, self.parts, self.number = Evidence(self.base), Evidence(self.base), {}
        if len({y for _, y in texts}) < 2:
            return
        for words, y in texts:
            own = set(words)
            self.words.add(own, y)
            self.parts.add({p for w in own for p in letter_parts(w)}, y)
        self.number = {w: i for i, w in enumerate((w for w, n in self.words.held.items() if n >= FREQUENT), 1)}
        ids, shares, real, labels = [], [], [], []
        for words, y in texts:  # of each text, the windows with the most evidence
            known = {w: self._shares(w, letter_parts(w), y) for w in set(words)}
            own = np.array([known[w] for w in words], np.float32).reshape(-1, 3)
            total = np.concatenate([[0], np.cumsum(np.maximum(own[:, :2], 0).sum(axis=1))])
            starts = np.array(window_starts(len(words)))
            sums = total[np.minimum(starts + WINDOW, len(words))] - total[starts]
            best = int(starts[sums.argmax()])
            span = words[best:best + WINDOW]
            pad = WINDOW - len(span)
            ids.append([self.number.get(w, 0) for w in span] + [0] * pad)
            shares.append(np.pad(own[best:best + WINDOW], ((0, pad), (0, 0))))
            real.append([1.0] * len(span) + [0.0] * pad)
            labels.append(y)
        ids, real = np.array(ids).T, np.array(real, np.float32).T
        shares, labels = np.stack(shares, axis=1), np.array(labels, np.float32)
        self.network, rng = Network(len(self.number), seed), np.random.default_rng(seed)
        size = min(128, len(labels))
        steps = max(100, min(200, rounds * len(labels) // size))
        for i in range(steps):
            pick = rng.integers(0, len(labels), size)
            self.network.train(ids[:, pick], shares[:, pick], real[:, pick], labels[pick], 0.01 * (1 - i / steps) + 0.0005)
        self._forget_rare()
        kept = rows[::4]
        p = np.clip(self.scorer()([t for t, _ in kept]), 1e-6, 1 - 1e-6).astype(np.float64)
        self.scale = calibration(np.log(p / (1 - p)), np.array([y for _, y in kept]))

    def _forget_rare(self) -> None:
        """Drop counts that change no share by much, so that the model stays small."""
        for e in (self.words, self.parts):
            neutral = e.of("")
            keep = {p for p, n in e.held.items() if n > 1 and abs(e.of(p) - neutral) > 0.3}
            e.held, e.toxic = Counter({p: e.held[p] for p in keep}), Counter({p: e.toxic[p] for p in keep if p in e.toxic})

    def _shares(self, word: str, parts: set[str], own: int | None = None) -> tuple[float, float, float]:
        found = [self.parts.of(p, own) for p in parts] or [0.0]
        return self.words.of(word, own), max(found), sum(found) / len(found)

    def scorer(self):
        """A function from a list of texts to their scores, which remembers words."""
        if self.network is None:
            return lambda texts: np.full(len(texts), self.base)
        at: dict[str, int] = {}
        logs = {p: self.parts.of(p) for p in self.parts.held}
        own_logs = {w: self.words.of(w) for w in self.words.held}
        table = np.zeros((2, 0, 3 * UNITS), np.float32)

        def score(texts: list[str]) -> np.ndarray:
            nonlocal table
            split = [WORDS.findall(t.lower()) for t in texts]
            if len(at) > CACHED:
                at.clear()
                table = table[:, :0]
            new = list(set().union(*split) - at.keys())
            if new:
                shares = np.zeros((len(new), 3), np.float32)
                for i, w in enumerate(new):
                    parts = letter_parts(w)
                    found = [logs[p] for p in parts if p in logs]
                    most = max(found if found and len(found) == len(parts) else [*found, 0.0])
                    shares[i] = own_logs.get(w, 0.0), most, sum(found) / max(1, len(parts))
                at.update(zip(new, range(len(at), len(at) + len(new))))
                ids = np.array([self.number.get(w, 0) for w in new])
                table = np.concatenate([table, self.network.gates(ids, shares)], axis=1)
            best = np.zeros(len(texts), np.float32)
            words = np.fromiter((i for s in split for i in map(at.__getitem__, s)), np.int64)
            sizes = np.array([len(s) for s in split])
            begin = np.cumsum(sizes) - sizes
            windows = [(k, b + s, b + n) for k, (b, n) in enumerate(zip(begin.tolist(), sizes.tolist())) if n for s in window_starts(n)]
            for i in range(0, len(windows), 2048):
                text, start, end = np.array(windows[i:i + 2048]).T
                places = start + np.arange(WINDOW)[:, None]
                real = (places < end).astype(np.float32)
                own = words[np.minimum(places, len(words) - 1)]
                np.maximum.at(best, text, self.network.run([table[0][own], table[1][own]], real))
            p = np.clip(best, 1e-6, 1 - 1e-6).astype(np.float64)
            return np.where(sizes > 0, sigmoid(self.scale[0] * np.log(p / (1 - p)) + self.scale[1]), self.silent)

        return score


def strongest_part(text: str, evidence: dict[str, float], chars: int) -> str:
    """The part of at most ``chars`` characters, from the start of a word on, that holds most evidence."""
    text = text.lower()
    known = [(m.start(), m.end(), evidence[m[0]]) for m in WORDS.finditer(text) if m[0] in evidence]
    best, start, total, first = 0.0, 0, 0.0, 0
    for _, end, value in known:
        total += value
        while end - known[first][0] > chars and total > 0 and known[first][1] < end:
            total -= known[first][2]
            first += 1
        if total > best:
            best, start = total, known[first][0]
    return text[max(0, min(start - chars // 4, len(text) - chars)):][:chars] if best else text[:chars]


def _bounded(texts: DataFrame, chars: int) -> DataFrame:
    """``texts`` (doc, text, label, place) with no text longer than ``chars``: long ones give their most telling part.

    What tells is how often the sampled documents that hold a word are toxic. It is
    counted over their whole texts, in Spark, and only words that several of them hold are sent around.
    """
    texts = written(texts, "labelled-texts")
    if texts.where(F.char_length("text") > chars).isEmpty():
        return texts
    base = min(0.99, max(0.001, texts.agg(F.avg("label")).first()[0]))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("\\p{L}+"), F.lit(0)))
    counts = texts.select("label", F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    odds = {r["word"]: log_odds(r["n"], r["toxic"], base) for r in counts.where("n >= 3 and toxic > 0").collect()}
    evidence = texts.sparkSession.sparkContext.broadcast({w: v for w, v in odds.items() if v > 0.3})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, part in text_parts(b.column(1)):
                short = [t if len(t) <= chars else strongest_part(t, evidence.value, chars) for t in part]
                yield b.slice(i, len(part)).set_column(1, "text", pa.array(short))

    return texts.select("doc", "text", "label", "place").mapInArrow(cut, texts.select("doc", "text", "label", "place").schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", doc_id: str = "doc_id",
                 each: int = 700, chars: int = 10_000, rounds: int = 40) -> ToxicityModel:
    """Train on at most ``each`` documents of either label (1 is toxic), and of long texts on the most telling ``chars`` characters.

    ``labels`` has the same ids as ``docs``. Rows without text, id or label are
    left out. Without documents of both labels every text scores their share of toxic ones, and
    so does, with them, a text without words, where the sample's own wordless texts count as well.
    """
    rows = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
    chosen = [(r["doc"], int(r["label"]), r["place"]) for r in labelled_sample(rows, label, doc_id, each, [F.col(doc_id).alias("doc")])]
    if not chosen:
        return ToxicityModel([], 0.0)
    kind = labels.schema[doc_id].dataType.simpleString()
    ids = docs.sparkSession.createDataFrame(chosen, f"doc {kind}, label int, place long")
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where("text is not null")
    found = sorted(_bounded(texts.join(F.broadcast(ids), "doc"), chars).collect(), key=lambda r: (r["place"], r["text"]))
    toxic = sum(r["label"] for r in found)
    model = ToxicityModel([(r["text"], r["label"]) for r in found], toxic / max(1, len(found)), rounds)
    counts = {int(r[0]): r[1] for r in rows.groupBy(label).count().collect()}
    if 0 < toxic < len(found):  # from the even mix of the sample to that of all labels
        shift = math.log(counts[1] / counts[0]) - math.log(toxic / (len(found) - toxic))
        model.scale = (model.scale[0], model.scale[1] + shift)
        silent = [r["label"] for r in found if not WORDS.search(r["text"])]
        model.silent = (sum(silent) + counts[1] / (counts[0] + counts[1])) / (len(silent) + 1)
    return model


def _scored(model: ToxicityModel, text: int, use, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``use(rows, scores)`` for slices of bounded size; column ``text`` has the texts."""
    score = model.scorer()
    for b in batches:
        for i, texts in text_parts(b.column(text)):
            yield use(b.slice(i, len(texts)), score(texts).astype(np.float64))


def toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id and score from 0 to 1; texts without words (or null) all score what labelled ones of their kind suggest."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row = lambda b, p: pa.RecordBatch.from_arrays([b.column(0), pa.array(p)], ["doc", "score"])
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(lambda batches: _scored(shared.value, 1, row, batches),
                           f"doc {rows.schema['doc'].dataType.simpleString()}, score double").withColumnRenamed("doc", doc_id)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``limit``; one without words has nothing toxic and stays."""
    model = copy(model)
    model.silent = 0.0
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = lambda b, p: b.filter(pa.array(p < limit))
    at = docs.columns.index(text)
    return docs.mapInArrow(lambda batches: _scored(shared.value, at, keep, batches), docs.schema)
