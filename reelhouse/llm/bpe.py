"""Byte-level BPE written out in full: text to token ids and back.

A word is short, so its merges are found by scanning. The encoder holds the
borders of the word's parts and, beside them, the rank of merging each part
with the next; it takes the smallest rank, deletes the border between the two,
and looks up the two neighbouring ranks again. Words of one length are encoded
together, one row of an array each. Distinct words are encoded once while they
stay in a cache of bounded size. Long words, where scanning would take
quadratic time, keep the same parts in a linked list with a heap of ranks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import text_parts

#: How byte-level vocabularies split text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes from which a word is encoded with a heap.
LONG = 64
#: Distinct words kept by a task before it starts its cache anew.
CACHED = 150_000
NONE = np.int64(2 ** 31)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable bytes stand for themselves and the others, in order, for the
    code points from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        import regex

        spec = json.loads(vocabulary)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = special
        self.tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            self.tokens[i] = token.encode() if token in special else as_bytes(token)
        for token, i in special.items():
            self.tokens[i] = token.encode()
        self.byte_id = np.zeros(256, np.int64)
        for c, b in letters.items():
            self.byte_id[b] = vocab[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        pairs = sorted((a << 32 | b, rank, new) for (a, b), (rank, new) in self.merges.items())
        self.pairs, self.ranks, self.made = (np.array(x, np.int64) for x in zip(*pairs))
        self.words = regex.compile(PATTERN)
        self.parts = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.cache: dict[str, str] = {}

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Position among the sorted pairs and rank of merging ids ``a`` and ``b``; 2^31 for pairs that don't merge."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)

    def encode_short(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of words of one length.

        Row by row, ``ids`` holds the parts and ``ranks`` the rank of merging
        each with the next, both contiguous: deleting a border moves what
        follows it one place to the left.
        """
        n, size = len(words), len(words[0])
        ids = self.byte_id[np.frombuffer(b"".join(words), np.uint8).reshape(n, size)]
        ranks = np.full((n, size), NONE)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        out: list[list[int]] = [[]] * n
        rows = np.arange(n)
        for left in range(size, 0, -1):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            done = least == NONE
            for r, found in zip(rows[done].tolist(), ids[done, :left].tolist()):
                out[r] = found
            if done.all():
                break
            rows, ids, ranks, at, least = (x[~done] for x in (rows, ids, ranks, at, least))
            here, cells = np.arange(len(rows)), np.arange(left - 1)
            new = self.made_by_rank[least]
            move = cells + (cells > at[:, None])
            ids, ranks = np.take_along_axis(ids, move, 1), np.take_along_axis(ranks, cells + (cells >= at[:, None]), 1)
            ids[here, at] = new
            ranks[:, -1] = NONE
            right = at < left - 2
            ranks[here[right], at[right]] = self.rank(new[right], ids[here[right], at[right] + 1])
            before = at > 0
            ranks[here[before], at[before] - 1] = self.rank(ids[here[before], at[before] - 1], new[before])
        return out

    @property
    def made_by_rank(self) -> np.ndarray:
        """The token that each merge makes, by rank."""
        if not hasattr(self, "_made"):
            self._made = np.zeros(len(self.ranks), np.int64)
            self._made[self.ranks] = self.made
        return self._made

    def encode_long(self, word: bytes) -> list[int]:
        """Token ids of one word of any length, in time that grows with n log n."""
        ids = self.byte_id[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.merges[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j >= len(ids) or ids[j] != pair[1]:
                continue  # one of the two has been merged since
            ids[i], ids[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(heap, (self.merges[ids[a], ids[b]][0], a, (ids[a], ids[b])))
        return [x for x in ids if x >= 0]

    def learn(self, words: Iterable[str]) -> None:
        """Put words into the cache, as their decimal ids joined by commas."""
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for w in words:
            b = w.encode("utf-8", "replace")
            by_size.setdefault(min(len(b), LONG), []).append((w, b))
        for size, own in by_size.items():
            found = map(self.encode_long, (b for _, b in own)) if size == LONG else (
                x for i in range(0, len(own), 20_000) for x in self.encode_short([b for _, b in own[i:i + 20_000]]))
            for (w, _), ids in zip(own, found):
                self.cache[w] = ",".join(map(str, ids))

    def encode_all(self, texts: list[str]) -> list[str]:
        """Each text's ids in decimal, joined by commas; special tokens in a text become their ids."""
        split = []
        for text in texts:
            words, end = [], 0
            for m in self.parts.finditer(text) if self.parts else ():
                words += self.words.findall(text[end:m.start()]) + [m[0]]
                end = m.end()
            split.append(words + self.words.findall(text[end:]) if end else self.words.findall(text))
        if len(self.cache) > CACHED:
            self.cache.clear()
        self.cache.update((t, str(i)) for t, i in self.special.items())
        self.learn(set().union(*split) - self.cache.keys())
        return [",".join(map(self.cache.__getitem__, words)) for words in split]

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        found = self.encode_all([text])[0]
        return list(map(int, found.split(","))) if found else []

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[int, Codec] = {}


def codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary, kept by the Python worker from one task to the next."""
    key = hash(vocabulary)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def round_trip(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
               with_ids: bool = False) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``with_ids`` adds the ids themselves, as an array of ints. A null text counts as empty and has no tokens. Rows stay where they are
    read; nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    digest = lambda b: hashlib.sha256(b).hexdigest()
    names = ["doc", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for b in batches:
            for i, texts in text_parts(b.column(1)):
                found = own.encode_all(texts)
                ids = [list(map(int, x.split(","))) if x else [] for x in found]
                columns = [b.column(0).slice(i, len(texts)), pa.array(map(len, ids), pa.int64()), pa.array([digest(x.encode()) for x in found]),
                           pa.array([digest(own.decode(x).encode()) for x in ids])]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)
        own.cache.clear()

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, n_tokens long, "
                                "ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids).withColumnRenamed("doc", doc_id)
