"""Near-duplicate groups by SimHash, found through a covering code.

Fingerprints within a few bits of each other are found without comparing all
pairs. 62 of the 64 bits form two halves of 31. When two fingerprints differ
in at most four bits, one half differs in at most two, so some point lies
within one bit of both halves. The Hamming code of length 31 is perfect: every
point has a codeword, its anchor, within one bit. Each fingerprint therefore
goes to every anchor within two bits of either half, 16 for each, and any two
that should meet do so at one of 2^27 anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import written
from reelhouse.operators.graph import link_components

HALF = 31
#: The farthest that two fingerprints may be for the anchors to bring them together.
MOST_BITS = 4
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 15


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a
    shingle holds are one shingle; no words (or null) give 0. A bit is set when
    over half of the shingles' XXH64 values (seed 42) have it set.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        last = min(n, i + CHUNK)
        pieces = map(joined.__getitem__, map(slice, starts[i:last].tolist(), ends[min(shingle, len(words)) - 1:][i:last].tolist()))
        hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in pieces], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int("".join("1" if 2 * c > n else "0" for c in counts), 2)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """Each row's id as ``doc`` and its fingerprint as the signed long ``fp``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc", "fp"])

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, fp long")


def anchor_steps() -> tuple[np.ndarray, np.ndarray]:
    """What turns a 31-bit point into each codeword within two bits, by the point's syndrome.

    The syndrome is the exclusive or of the positions (1 to 31) of the set
    bits. Codewords are the points whose syndrome is 0, so a step flips one
    position equal to the syndrome or two that combine to it. Returns the steps
    and the syndrome of every 16-bit value, for its lower and upper place.
    """
    steps = np.zeros((32, 16), np.int64)
    for s in range(1, 32):
        pairs = [(i, i ^ s) for i in range(1, 32) if i < i ^ s]
        steps[s] = [1 << s - 1] + [1 << i - 1 | 1 << j - 1 for i, j in pairs]
    syndromes = np.zeros((2, 1 << 16), np.int64)
    for bit in range(16):
        is_set = np.arange(1 << 16) >> bit & 1
        syndromes[0] ^= is_set * (bit + 1)
        syndromes[1] ^= is_set * ((bit + 17) % 32)
    return steps, syndromes


def anchors(fps: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index into ``fps`` and anchor, for each anchor that a fingerprint goes to."""
    steps, syndromes = tables
    at, keys = [], []
    for half in (0, 1):
        x = fps >> half * HALF & (1 << HALF) - 1
        s = syndromes[0][x & 0xFFFF] ^ syndromes[1][x >> 16]
        near = (x[:, None] ^ steps[s]) | half << HALF
        use = np.ones(near.shape, bool)
        use[s == 0, 1:] = False  # a codeword has no other within two bits
        at.append(np.nonzero(use)[0])
        keys.append(near[use])
    return np.concatenate(at), np.concatenate(keys)


def links_in_runs(keys: np.ndarray, fps: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``bits`` of each other in each run of equal keys.

    Short runs are compared at every offset at once. Long ones are searched
    from member to member, each against those not reached yet, which joins the
    same groups with fewer comparisons and at most one link a member.
    """
    apart = lambda x, y: np.bitwise_count((x ^ y).view(np.uint64))
    a, b = [], []
    borders = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(borders)
    short = np.repeat(sizes <= 16, sizes)
    for lag in range(1, 16):
        i = np.flatnonzero((keys[lag:] == keys[:-lag]) & short[lag:])
        if not len(i):
            break
        near = i[apart(fps[i], fps[i + lag]) <= bits]
        a.append(fps[near])
        b.append(fps[near + lag])
    for k in np.flatnonzero(sizes > 16):
        left = np.unique(fps[borders[k]:borders[k + 1]])
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                x = queue.pop()
                near = apart(left, x) <= bits
                if near.any():
                    a.append(np.full(near.sum(), x))
                    b.append(left[near])
                    queue.extend(left[near])
                    left = left[~near]
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    both = np.stack([np.concatenate(a), np.concatenate(b)])
    both = np.unique(np.sort(both, axis=0), axis=1)
    both = both[:, both[0] != both[1]]
    return both[0], both[1]


def _whole_runs(batches: Iterator[pa.RecordBatch], run: Callable) -> Iterator[pa.RecordBatch]:
    """Call ``run(keys, fps)`` on sorted rows, so that equal keys are never parted between calls."""
    keys, fps = [], []
    for b in batches:
        k, v = b.column(0).to_numpy(), b.column(1).to_numpy()
        if not len(k):
            continue
        cut = int(np.searchsorted(k, k[-1]))
        if keys and (cut or keys[-1][-1] != k[0]):
            yield run(np.concatenate([*keys, k[:cut]]), np.concatenate([*fps, v[:cut]]))
            keys, fps = [], []
        elif cut:
            yield run(k[:cut], v[:cut])
        keys.append(k[cut:])
        fps.append(v[cut:])
    if keys:
        yield run(np.concatenate(keys), np.concatenate(fps))


def near_links(distinct: DataFrame, bits: int, crowd: int = 50_000) -> DataFrame:
    """Links a, b that join all fingerprints ``fp`` within ``bits`` of each other, directly or through others.

    An anchor that over ``crowd`` fingerprints share is dealt to more tasks:
    its members form blocks and each pair of blocks is compared by itself, so
    memory stays bounded and no link is lost.
    """
    if bits > MOST_BITS:
        raise ValueError(f"anchors bring fingerprints together up to {MOST_BITS} bits apart")
    tables = anchor_steps()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = b.column(0).to_numpy()
            at, keys = anchors(fps, tables)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fps[at])], ["anchor", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linked = lambda k, v: pa.RecordBatch.from_arrays([*map(pa.array, links_in_runs(k, v, bits))], ["a", "b"])
        yield from _whole_runs(batches, linked)

    dealt = distinct.select("fp").mapInArrow(deal, "anchor long, fp long")
    crowded = written(dealt.groupBy("anchor").count().where(F.col("count") > crowd), "crowded-anchors")
    if crowded.isEmpty():
        meet = dealt.withColumn("pair", F.lit(0).cast("long"))
    else:
        blocks = F.ceil(2 * F.col("count") / crowd)
        block = F.pmod(F.xxhash64("fp"), blocks)
        pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                            lambda j: F.least(block, j) * blocks + F.greatest(block, j))
        meet = dealt.join(crowded, "anchor", "left").select(
            "anchor", "fp", F.explode(F.when(F.col("count").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("pair"))
    key = F.when(F.col("pair") == 0, F.col("anchor")).otherwise(
        F.xxhash64("anchor", "pair").bitwiseOR(F.lit(1 << 62)))
    n = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return meet.select(key.alias("key"), "fp").repartition(n, "key").sortWithinPartitions("key") \
        .mapInArrow(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle: int = 4, bits: int = 4) -> DataFrame:
    """Each row's id, fingerprint (16 hexadecimal digits) and component_id.

    Rows whose fingerprints differ in at most ``bits`` bits are linked, and a
    component is everything that links reach; its id is the smallest document
    id in it. Only distinct fingerprints are compared, so exact copies, even
    a third of all rows, cost one comparison. Texts without words share the
    fingerprint 0. Repeated ids give a row each; a null id stays null and is
    no component's name unless it is alone.
    """
    prints = written(fingerprints(docs, doc_id, text, shingle), "simhash")
    distinct = prints.groupBy("fp").agg(F.min("doc").alias("first"))
    roots = link_components(near_links(distinct, bits), "a", "b")
    named = distinct.join(roots, distinct["fp"] == roots["node"], "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        F.col("doc").alias(doc_id), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
