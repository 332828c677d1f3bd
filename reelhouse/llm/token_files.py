"""Token ids in compressed binary files that give any range of ids without decoding the rest.

Each file is a shard of consecutive documents, compressed with Re-Pair: the id
pairs that occur most often are replaced by new symbols, again and again. The
file holds, little-endian, after the magic bytes and five counts: the rules (two
symbols for each new one), the number of ids that each rule stands for, the
symbols that remain, the position in ids of every 1024th of them, and
the documents' numbers and starts.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.files import Writer, read_stream, write_files

MAGIC = b"REPAIR01"
#: Symbols are 16 bits: those above the vocabulary are rules.
SYMBOLS = 1 << 16
#: Ids of a shard, but for a single longer document.
SHARD = 4_000_000
STRIDE = 1024
#: A rule stands for no more ids than this.
LONGEST = 1024
#: Distinct words kept by a task before it starts its cache anew.
CACHED = 300_000


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i] ... starts[i] + sizes[i] - 1`` of all i, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Texts to ids with the tokenizers library, each distinct word once.

    For vocabularies that lower-case, drop white space and split into
    contractions, runs of letters, single digits and runs of other characters,
    given as the text of their JSON file. Texts in ASCII and Latin-1 are split
    all at once as arrays of bytes, and the library's BPE model encodes each
    distinct word. All other texts go through the library as a whole.
    """

    PLAIN = re.compile(r"[\t-\r -~¡-¬®-ÿ]*")
    BLANK, LETTER, DIGIT, OTHER = range(4)
    #: The kind of each character of Latin-1.
    KINDS = np.array([0 if c.isspace() else 1 if c.isalpha() else 2 if c.isnumeric() else 3 for c in map(chr, range(256))], np.uint8)
    #: What makes one word with an apostrophe before it.
    CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        from reelhouse.llm.bpe import byte_letters

        self.whole = Tokenizer.from_str(vocabulary)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.model = self.whole.model
        self.letters = {b: c for c, b in byte_letters().items()}
        self._begin()

    def _begin(self) -> None:
        self.at: dict[bytes, int] = {}
        self.starts, self.sizes, self.flat = array("q"), array("q"), array("I")

    def _learn(self, word: bytes) -> None:
        """Encode a word in Latin-1; white space has no ids."""
        mapped = "" if word.isspace() else word.decode() if word.isascii() else \
            "".join(map(self.letters.__getitem__, word.decode("latin-1").encode()))
        ids = [t.id for t in self.model.tokenize(mapped)] if mapped else []
        self.at[word] = len(self.sizes)
        self.starts.append(len(self.flat))
        self.sizes.append(len(ids))
        self.flat.extend(ids)

    def split(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words and blanks of all texts in order, and the number of them up to the end of each text."""
        data = np.frombuffer("\n".join([*texts, "\n\n"]).lower().encode("latin-1"), np.uint8)
        kind = self.KINDS[data]
        begins = np.ones(len(data), bool)
        begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == self.DIGIT)
        quotes = np.flatnonzero(begins[:-2] & (data[:-2] == ord("'")))
        for end in self.CONTRACTIONS:
            found = quotes[np.all([data[quotes + i] == c for i, c in enumerate(end, 1)], axis=0)]
            begins[found + 1] = False
            begins[found + 1 + len(end)] = True
        starts = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        ends = np.cumsum([len(t) + 1 for t in texts])
        return words.dictionary_encode(), np.searchsorted(starts, ends - 1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and the number of each text's."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.at) > CACHED:
            self._begin()
        plain = [bool(self.PLAIN.fullmatch(t)) and "<|" not in t for t in texts]
        words, ends = self.split([t if p else "" for t, p in zip(texts, plain)])
        distinct = words.dictionary.to_pylist()
        for word in distinct:
            if word not in self.at:
                self._learn(word)
        at = np.fromiter(map(self.at.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        sizes = np.frombuffer(self.sizes, np.int64)[at]
        ids = np.frombuffer(self.flat, np.uint32)[ragged(np.frombuffer(self.starts, np.int64)[at], sizes)] \
            if sizes.any() else np.zeros(0, np.uint32)
        stops = np.concatenate([[0], np.cumsum(sizes)])[ends]
        counts = np.diff(stops, prepend=0)
        others = np.flatnonzero(~np.array(plain))
        if len(others):
            found = [e.ids for e in self.whole.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)]
            counts[others] = [len(x) for x in found]
            ids = np.insert(ids, np.repeat(stops[others], counts[others]), list(chain.from_iterable(found)))
        return ids, counts


_encoders: dict[int, WordEncoder] = {}


def encoder_of(vocabulary: str) -> WordEncoder:
    """The encoder of a vocabulary, kept by the Python worker from one task to the next."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def symbol_kind(ids: int) -> str:
    """The number type of symbols for a vocabulary of so many ids."""
    return "<u2" if ids <= SYMBOLS else "<u4"


def compress(ids: np.ndarray, symbols: int, least: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the symbols that remain, the rules, and the number of ids each rule stands for.

    Every round counts the pairs that stand side by side and replaces the most
    frequent, at least ``least`` times found, all at once; where two of them
    overlap the left one wins. Pairs are first counted by hash, so only
    those of frequent hashes are sorted. Symbols have 16 bits, or 32 if the vocabulary needs more.
    """
    x, first, kind = ids.astype(np.uint32), symbols, symbol_kind(symbols)
    whole, half, factor, most = (np.uint32, 16, 2654435769, SYMBOLS) if kind == "<u2" else (np.uint64, 32, 11400714819323198485, symbols + SYMBOLS)
    length = np.ones(most, np.int64)
    rules = []
    while symbols < most and len(x) > 1:
        pair = x[:-1].astype(whole, copy=False) << whole(half) | x[1:]
        bucket = pair * whole(factor) >> whole(2 * half - 20)
        often = np.bincount(bucket, minlength=1 << 20) >= least
        at = np.flatnonzero(often[bucket])
        found, which, counts = np.unique(pair[at], return_inverse=True, return_counts=True)
        wanted = (counts >= least) & (length[found >> whole(half)] + length[found & whole(2 ** half - 1)] <= LONGEST)
        ranked = np.flatnonzero(wanted)[np.argsort(-counts[wanted], kind="stable")]
        ranked = ranked[: min(most - symbols, max(256, len(ranked) // 4))]
        if not len(ranked):
            break
        new = np.zeros(len(found), np.uint32)
        new[ranked] = np.arange(symbols, symbols + len(ranked))
        a, b = found[ranked] >> whole(half), found[ranked] & whole(2 ** half - 1)
        length[symbols:symbols + len(ranked)] = length[a] + length[b]
        rules.append(np.stack([a, b], axis=1))
        symbols += len(ranked)
        name = new[which]
        at, name = at[name > 0], name[name > 0]
        begins = np.concatenate([[True], np.diff(at) != 1])
        run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        take = (np.arange(len(at)) - run) % 2 == 0
        x[at[take]] = name[take]
        stay = np.ones(len(x), bool)
        stay[at[take] + 1] = False
        x = x[stay]
    rules = np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32)
    return x.astype(kind), rules.astype(kind), length[first:first + len(rules)].astype(np.uint32)


class Shard:
    """A file of this format in memory, from which ranges of ids are decoded."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a file of token ids")
        first, rules, left, docs, total = np.frombuffer(data, "<i8", 5, 8).tolist()
        at = 48

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        kind = symbol_kind(first)
        self.rules, self.lengths = take(kind, 2 * rules).reshape(-1, 2), take("<u4", rules)
        self.left, self.marks = take(kind, left), take("<i8", -(-left // STRIDE))
        self.docs, self.starts, self.total = take("<i8", docs), take("<i8", docs), total
        self.sizes = np.concatenate([np.ones(first, np.int64), self.lengths.astype(np.int64)])
        self.at = np.cumsum(self.sizes) - self.sizes
        flat = np.zeros(int(self.sizes.sum()), np.uint32)
        flat[:first] = np.arange(first)
        for i, (a, b) in enumerate(self.rules.tolist(), first):
            start, half = self.at[i], self.sizes[a]
            flat[start:start + half] = flat[self.at[a]:self.at[a] + half]
            flat[start + half:start + self.sizes[i]] = flat[self.at[b]:self.at[b] + self.sizes[b]]
        self.flat = flat

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, counted from the start of the file."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        a = int(np.searchsorted(self.marks, start, "right")) - 1
        b = int(np.searchsorted(self.marks, stop, "left"))
        part = self.left[a * STRIDE:b * STRIDE]
        ids = self.flat[ragged(self.at[part], self.sizes[part])]
        return ids[start - self.marks[a]:stop - self.marks[a]]


def pack(ids: np.ndarray, docs: np.ndarray, counts: np.ndarray, symbols: int) -> bytes:
    """A file's bytes for some documents' ids."""
    left, rules, lengths = compress(ids, symbols)
    kind = symbol_kind(symbols)
    sizes = np.concatenate([np.ones(symbols, np.int64), lengths])[left]
    head = np.array([symbols, len(rules), len(left), len(docs), len(ids)], "<i8")
    starts = np.cumsum(counts) - counts
    marks = (np.cumsum(sizes) - sizes)[::STRIDE]
    return MAGIC + b"".join(x.astype(to).tobytes() for x, to in (
        (head, "<i8"), (rules, kind), (lengths, "<u4"), (left, kind), (marks, "<i8"), (docs, "<i8"), (starts, "<i8")))


def write_tokens(docs: DataFrame, vocabulary: str, end: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every text's ids, each followed by the id ``end``, in ascending document id.

    Returns the files: file, start (ids of all files before it) and n_tokens.
    Ids are range-partitioned, so the files of all tasks follow one another. A
    null text has only the end id. Rows with equal ids stay side by side; a null id comes first and
    is written as the smallest long.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        symbols = encoder.whole.get_vocab_size(with_added_tokens=True)
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids, names, counts = (np.concatenate(x) for x in zip(*held))
            out = Writer(folder, ".ids")
            out.write(pack(ids, names, counts, symbols))
            out.close()
            held.clear()
            return pa.RecordBatch.from_pylist([{"file": out.uri, "part": part, "first": first, "n_tokens": len(ids)}])

        first = 0
        for b in batches:
            part = b.column(2)[0].as_py() if len(b) else 0
            names, texts = b.column(0).to_numpy(), [t or "" for t in b.column(1).to_pylist()]
            i = 0
            while i < len(texts):
                j, size = i, 0
                while j < len(texts) and size < 2_000_000:
                    size, j = size + len(texts[j]), j + 1
                ids, counts = encoder.encode(texts[i:j])
                ends = np.cumsum(counts)
                held.append((np.insert(ids, ends, end), names[i:j], counts + 1))
                i = j
                if sum(len(x[0]) for x in held) >= SHARD:
                    yield flush()
                    first += 1
        if held:
            yield flush()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-2 ** 63)).alias("doc"), F.col(text).alias("text")) \
        .repartitionByRange(n, "doc").sortWithinPartitions("doc").withColumn("part", F.spark_partition_id())
    files = write_files(rows, "token-ids", write, "file string, part long, first long, n_tokens long")
    before = W.orderBy("part", "first").rowsBetween(W.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("file", "start", "n_tokens")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read such files back: doc_id, start, n_tokens and the ids' ids_crc32 for every document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for file, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                with read_stream(file) as source:
                    shard = Shard(source.read())
                stops = np.append(shard.starts[1:], shard.total)
                crc = [zlib.crc32(shard.ids(i, j).astype("<u4").tobytes()) for i, j in zip(shard.starts.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.docs, mask=shard.docs == -2 ** 63), pa.array(shard.starts + start),
                    pa.array(stops - shard.starts), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = files.count()
    return files.select("file", "start").repartition(max(1, n)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
