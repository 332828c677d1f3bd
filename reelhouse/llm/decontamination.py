"""Benchmark texts found in a corpus, copied or paraphrased, by latent semantic retrieval.

Benchmark items are cut into passages of up to 24 words and weighted by TF-IDF,
with document counts from the whole corpus. A randomised singular value
decomposition, whose products run on the cluster, gives the latent space of these
passages. Every window of every document is compared with all of them in that space.
Where the cosine is high enough the words are compared in order: a longest
common subsequence that covers most of the item is a copy; one that covers half
is a paraphrase if the item's answer is there too.

The words around an item shorter than a window can hide it from the cosine. A
copy of it holds at least one of its few rarest words, though, so the item is
also laid over the text wherever one of these stands.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import text_parts

WORDS = re.compile(r"\w+")
#: Words of a passage at most and of a window, and words from one window to the next.
PASSAGE, STEP = 24, 6
#: Dimensions of the latent space, and more that the decomposition draws to be exact in these.
RANK, EXTRA = 256, 16
#: Benchmark items searched for in one pass over the corpus.
BLOCK = 250


@dataclass
class Item:
    """A benchmark item: its number, its words, and those of its answer, as term numbers."""

    name: object
    words: list[int]
    answer: list[int]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of ``a`` at a time."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if m := places.get(x):
            hit = row & m
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def last_sentence(text: str) -> str:
    """What stands after the last end of a sentence but one."""
    parts = [p for p in re.split(r"[.!?\n]+", text) if WORDS.search(p)]
    return parts[-1] if parts else ""


def document_counts(docs: DataFrame, terms: dict[str, int], text: str) -> tuple[np.ndarray, int]:
    """In how many texts each term stands, and the number of texts."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, found = shared.value, np.zeros(len(shared.value) + 1, np.int64)
        for b in batches:
            for _, texts in text_parts(b.column(0)):
                found[0] += len(texts)
                for t in texts:
                    own = list(map(terms.__getitem__, terms.keys() & set(WORDS.findall(t.lower()))))
                    found[own] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "n"])

    rows = docs.select(F.col(text)).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(len(terms) + 1, np.int64)
    for term, n in rows.collect():
        found[term] = n
    return found, int(found[0])


def latent_space(passages: DataFrame, weight: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Right singular vectors (term by dimension) of the passages' TF-IDF matrix.

    ``passages`` has an array of term numbers, ``terms``, a row. The matrix A is never built: tasks
    multiply their rows with a random block M and return their part of
    A'(A M); two such products find the range, a third the vectors in it.
    """
    def product(block: np.ndarray) -> np.ndarray:
        shared = passages.sparkSession.sparkContext.broadcast((weight.astype(np.float32), block.astype(np.float32)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weight, block = shared.value
            total = np.zeros(block.shape, np.float64)
            for b in batches:
                for terms in b.column(0).to_pylist():
                    own, counts = np.unique(terms, return_counts=True)
                    x = counts * weight[own]
                    x = x / max(1e-9, float(np.sqrt(x @ x)))
                    total[own] += np.outer(x, x @ block[own])
            held = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(list(total[held]), pa.list_(pa.float64()))], ["term", "part"])

        out = np.zeros(block.shape)
        parts = passages.select("terms").mapInArrow(run, "term long, part array<double>")
        sums = F.array(*[F.sum(F.col("part")[i]) for i in range(block.shape[1])])
        for term, part in parts.groupBy("term").agg(sums).collect():
            out[term] = part
        return out

    wide = min(rank + EXTRA, len(weight))
    base = np.linalg.qr(product(np.random.default_rng(3).normal(size=(len(weight), wide))))[0]
    base = np.linalg.qr(product(base))[0]
    values, vectors = np.linalg.eigh(base.T @ product(base))
    keep = np.argsort(-values)[:rank]
    return base @ vectors[:, keep[values[keep] > 1e-9]]


class Search:
    """Finds items in the words of a document."""

    def __init__(self, items: list[Item], weight: np.ndarray, space: np.ndarray, rare: float,
                 cosine: float, copied: float, paraphrased: float):
        self.items, self.cosine, self.copied, self.paraphrased = items, cosine, copied, paraphrased
        self.squares = weight.astype(np.float64) ** 2
        self.squares[0] = rare ** 2  # all words that no item has
        self.terms = (weight[:, None] * space).astype(np.float32)
        self.of = [(k, start) for k, item in enumerate(items) for start, _ in cut(len(item.words))]
        rows = [self.terms[items[k].words[s:s + n]].sum(axis=0) for k, item in enumerate(items) for s, n in cut(len(item.words))]
        self.passages = np.array(rows, np.float32)
        self.passages /= np.maximum(np.linalg.norm(self.passages, axis=1, keepdims=True), 1e-9)
        self.most = np.zeros(len(weight))
        for i in range(0, len(weight), 4096):
            self.most[i:i + 4096] = (self.terms[i:i + 4096] @ self.passages.T).max(axis=1, initial=0)
        self.most[0] = 0
        self.short = [self.anchors(k) for k, item in enumerate(items) if len(item.words) < PASSAGE]
        self.anchor = np.zeros(len(weight), bool)
        for _, rare, _ in self.short:
            self.anchor[rare] = True

    def least(self, n: int) -> int:
        """Words that a copy of ``n`` words has at least."""
        return math.ceil(self.copied * n - 1e-9)

    def anchors(self, k: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Item, words and their places, so many of the rarest that no copy of the item can lack them all."""
        words = np.array(self.items[k].words)
        spared = len(words) - self.least(len(words))
        places = np.argsort(-self.squares[words], kind="stable")[:spared + 1]
        return k, words[places], places

    def laid(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float, float]]:
        """Document, item, covered share and cosine where a window of a short item's own length is a copy of it."""
        at = np.flatnonzero(self.anchor[ids])
        at = at[np.argsort(ids[at], kind="stable")]
        terms = ids[at]
        passage = {k: p for p, (k, _) in enumerate(self.of)}
        for k, rare, places in self.short:
            words, n = self.items[k].words, len(self.items[k].words)
            low, high = np.searchsorted(terms, rare), np.searchsorted(terms, rare, "right")
            starts = np.unique(np.concatenate([at[a:b] - p for a, b, p in zip(low, high, places)]))
            if not len(starts):
                continue
            cells = starts[:, None] + np.arange(n)
            held = np.isin(ids[cells.clip(0, len(ids) - 1)], words).sum(axis=1)
            for start in starts[held >= self.least(n)].tolist():
                middle = start + n // 2
                doc = int(np.searchsorted(ends, min(max(middle, 0), len(ids) - 1), "right"))
                span = ids[max(int(ends[doc - 1]) if doc else 0, start):min(int(ends[doc]), start + n)]
                share = common_subsequence(words, span.tolist()) / n
                if share >= self.copied:
                    size = max(1e-9, float(np.sqrt(self.squares[span].sum())))
                    yield doc, k, share, float(self.terms[span].sum(axis=0) @ self.passages[passage[k]]) / size

    def windows(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Start, passage and cosine of windows near a passage; documents end at ``ends`` in ``ids``.

        No window's cosine exceeds the sum of what its words can add to any
        passage, which takes one addition a word; only those where that sum
        is enough are compared.
        """
        starts = np.concatenate([np.arange(a, max(a + 1, b - PASSAGE + STEP), STEP) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()) if b > a] or [[]]).astype(np.int64)
        if not len(starts):
            return
        stops = np.minimum(starts + PASSAGE, ends[np.searchsorted(ends, starts, "right")])
        sums = lambda x: (total := np.concatenate([[0], np.cumsum(x[ids])]))[stops] - total[starts]
        size = np.sqrt(np.maximum(sums(self.squares), 1e-9))
        near = np.flatnonzero(sums(self.most) >= self.cosine * size)
        for i in range(0, len(near), 4096):
            at = near[i:i + 4096]
            places = starts[at, None] + np.arange(PASSAGE)
            own = np.where(places < stops[at, None], ids[np.minimum(places, len(ids) - 1)], 0)
            found = np.zeros((len(at), self.terms.shape[1]), np.float32)
            for k in range(PASSAGE):
                found += self.terms[own[:, k]]
            cosines = found @ self.passages.T / size[at, None]
            for w, p in zip(*np.nonzero(cosines >= self.cosine)):
                yield int(starts[at[w]]), int(p), float(cosines[w, p])

    def find(self, ids: np.ndarray, ends: np.ndarray) -> dict[tuple[int, int], tuple[float, float]]:
        """For each document and item that match: the covered share of the item and the best cosine."""
        best: dict[tuple[int, int], tuple[float, float]] = {}
        tried: dict[tuple[int, int], int] = {}
        for start, p, cosine in self.windows(ids, ends):
            k, offset = self.of[p]
            item, doc = self.items[k], int(np.searchsorted(ends, start, "right"))
            spare = PASSAGE // 2 + len(item.words) // 4
            begin = start - offset
            if abs(tried.get((doc, k), -10 ** 9) - begin) < STEP // 2:
                continue
            tried[doc, k] = begin
            span = ids[max(int(ends[doc - 1]) if doc else 0, begin - spare):min(int(ends[doc]), begin + len(item.words) + spare)].tolist()
            share = common_subsequence(item.words, span) / len(item.words)
            if share < self.copied and (share < self.paraphrased or not item.answer or
                                        2 * common_subsequence(item.answer, span) < len(item.answer)):
                continue
            best[doc, k] = max(best.get((doc, k), (0.0, 0.0)), (share, cosine))
        for doc, k, share, cosine in self.laid(ids, ends) if self.short and len(ids) else ():
            best[doc, k] = max(best.get((doc, k), (0.0, 0.0)), (share, cosine))
        return best


def cut(n: int) -> list[tuple[int, int]]:
    """Start and length of the even passages of ``n`` words."""
    parts = max(1, math.ceil(n / PASSAGE))
    edges = [n * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]


def leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
          item_text: str = "text", answer: str | None = None, cosine: float = 0.35, copied: float = 0.75, paraphrased: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, coverage (share of the item's words found in order) and cosine.

    All windows of all texts are searched; documents stay where they are read.
    ``copied`` is the coverage that suffices by itself, ``paraphrased`` the one
    that does when half of the answer's words stand there too. The answer is
    column ``answer``, or an item's last sentence. The benchmark is the query
    set: it is read in blocks of 250 items, each searched for in one pass, so
    what tasks are sent has a fixed bound. Null texts and items without words match
    nothing; equal items each give a row, and so do repeated documents.
    """
    spark = docs.sparkSession
    last = answer or item_text
    rows = [(r[0], r[1], r[2] if answer else last_sentence(r[1])) for r in
            benchmark.select(item_id, F.col(item_text), F.col(last)).where(F.col(item_text).isNotNull()).toLocalIterator()]
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kinds = f"doc {source.schema['doc'].dataType.simpleString()}, item {benchmark.schema[item_id].dataType.simpleString()}, coverage double, cosine double"
    found = spark.createDataFrame([], kinds)
    for i in range(0, len(rows), BLOCK):
        found = found.union(_search(source, rows[i:i + BLOCK], cosine, copied, paraphrased, kinds))
    return found.withColumnsRenamed({"doc": doc_id, "item": item_id})


def _search(docs: DataFrame, rows: list[tuple], cosine: float, copied: float, paraphrased: float, kinds: str) -> DataFrame:
    """The leaks of one block of items."""
    terms: dict[str, int] = {}
    number = lambda t: [terms.setdefault(w, len(terms) + 1) for w in WORDS.findall((t or "").lower())]
    items = [Item(name, words, number(reply)) for name, t, reply in rows if (words := number(t))]
    if not items:
        return docs.sparkSession.createDataFrame([], kinds)
    counts, total = document_counts(docs, terms, "text")
    weight = np.log((total + 1) / (counts + 0.5)).clip(0.01)
    weight[0] = 0
    passages = [([*item.words[s:s + n]],) for item in items for s, n in cut(len(item.words))]
    space = latent_space(docs.sparkSession.createDataFrame(passages, "terms array<int>"), weight)
    search = Search(items, weight, space, float(np.quantile(weight[1:], 0.75)), cosine, copied, paraphrased)
    shared = docs.sparkSession.sparkContext.broadcast((terms, search))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, search = shared.value
        for b in batches:
            for i, texts in text_parts(b.column(1)):
                words = [WORDS.findall(t.lower()) for t in texts]
                ids = np.fromiter(map(terms.get, chain.from_iterable(words), repeat(0)), np.int64)
                best = search.find(ids, np.cumsum([len(w) for w in words]))
                if best:
                    at = pa.array([i + d for d, _ in best])
                    yield pa.RecordBatch.from_arrays([
                        b.column(0).take(at), pa.array([search.items[k].name for _, k in best]),
                        pa.array([s for s, _ in best.values()]), pa.array([c for _, c in best.values()])], ["doc", "item", "coverage", "cosine"])

    return docs.mapInArrow(run, kinds)
