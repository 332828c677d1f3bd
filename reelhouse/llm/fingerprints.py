"""Document fingerprints that don't depend on the order of paragraphs.

Each paragraph is hashed to a wide vector and a document's fingerprint is the
sum of those vectors, every lane modulo a power of two. Equal sets of
paragraphs (with repeats) give equal sums in any order, and a paragraph can be
added to or taken from a fingerprint without the rest of the text.

A vector is an array of 65 longs:

* four lanes modulo 2^62, each an independent hash of the whole paragraph.
  They tell different texts apart;
* the number of phrases, modulo 2^62;
* 120 lanes modulo 2^30, packed two to a long with a guard bit above each.
  Every phrase of the paragraph adds a hashed bit to each lane. Texts that
  share phrases have correlated lanes, which makes fingerprints comparable.

All of it is column expressions, evaluated row by row without a shuffle.
Null counts as the empty text, which has one empty paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE, LONGS, LANE = 2 ** 62 - 1, 60, 31
KEPT = sum((2 ** 30 - 1) << LANE * i for i in range(2))
GUARDS = sum(2 ** 30 << LANE * i for i in range(2))
#: Phrases are first counted in lanes of 15 bits, four to a long, which hold the sums of so many.
SHORT, RUN = 15, 2 ** 15 - 1
ONES = sum(1 << SHORT * i for i in range(4))
#: Phrases end at the blank after a punctuation mark or after a word ending in one of a few letters.
PHRASE_END = r"\n|(?<=[.,;:!?)|ghky。，]) +"


def fingerprint(text: Column) -> Column:
    """The vector of a text, as an array of longs."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "\n"), lambda p: F.struct(
        *[F.xxhash64(F.lit(i), p).bitwiseAND(F.lit(WIDE)).alias(f"w{i}") for i in range(4)]))
    wide = _summed(paragraphs, [f"w{i}" for i in range(4)], lambda p, name: p[name], WIDE)
    phrases = F.transform(F.split(F.lower(text), PHRASE_END), lambda p: F.xxhash64(p))
    once = lambda values, use: F.flatten(F.transform(F.array(values), use))  # evaluates ``values`` a single time
    counts = once(phrases, lambda hashes: F.concat(
        F.array(F.size(hashes).cast("long")), _counted(hashes), once(F.transform(hashes, lambda h: F.xxhash64(h)), _counted)))
    return F.concat(wide, counts)


def _counted(hashes: Column) -> Column:
    """60 lanes, two to a long, that count the set bits of some hashes."""
    names = [f"b{i}" for i in range(15)]
    bit = lambda h, name: F.shiftrightunsigned(h, int(name[1:])).bitwiseAND(F.lit(ONES))
    lane = lambda c, i: F.shiftrightunsigned(c, SHORT * i).bitwiseAND(F.lit(RUN))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / RUN).cast("int")),
                       lambda i: _summed(F.slice(hashes, i * RUN + 1, F.lit(RUN)), names, bit))
    spread = lambda sums: F.flatten(F.transform(sums, lambda c: F.array(*[
        lane(c, i) + F.shiftleft(lane(c, i + 1), LANE) for i in (0, 2)])))
    return F.aggregate(runs, F.array_repeat(F.lit(0).cast("long"), LONGS // 2), lambda acc, sums: F.zip_with(
        acc, spread(sums), lambda x, y: (x + y).bitwiseAND(F.lit(KEPT))))


def _summed(values: Column, names: list[str], part, mask: int | None = None) -> Column:
    """Sums of ``part(value, name)`` for each name, kept under the mask, if any, after every step."""
    zero = F.struct(*[F.lit(0).cast("long").alias(n) for n in names])
    kept = lambda x: x if mask is None else x.bitwiseAND(F.lit(mask))
    return F.aggregate(values, zero,
                       lambda acc, x: F.struct(*[kept(acc[n] + part(x, n)).alias(n) for n in names]),
                       lambda acc: F.array(*[acc[n] for n in names]))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, i: F.when(
        i < 5, (x["a"] + x["b"]).bitwiseAND(F.lit(WIDE))).otherwise((x["a"] + x["b"]).bitwiseAND(F.lit(KEPT))))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint ``a`` without the paragraphs that ``b`` was made of."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, i: F.when(
        i < 5, (x["a"] - x["b"]).bitwiseAND(F.lit(WIDE))).otherwise(
            (x["a"].bitwiseOR(F.lit(GUARDS)) - x["b"]).bitwiseAND(F.lit(KEPT))))


def lanes(vector: Column) -> Column:
    """The 120 phrase lanes as signed numbers around zero."""
    return F.flatten(F.transform(F.slice(vector, 6, LONGS), lambda c: F.array(*[
        (2 * F.shiftright(c, LANE * i).bitwiseAND(F.lit(2 ** 30 - 1)) - vector[4] + 2 ** 29)
        .bitwiseAND(F.lit(2 ** 30 - 1)) - 2 ** 29 for i in range(2)])))


def likeness(a: Column, b: Column, lanes_a: Column, lanes_b: Column) -> Column:
    """0 to 1: about the share of phrases in common; 1 for equal fingerprints.

    The cosine of the lanes, which estimates that of the two texts' phrase
    counts with a standard error near 0.09. Pass each vector's :func:`lanes`.
    """
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda s, v: s + v)
    size = F.sqrt(dot(lanes_a, lanes_a) * dot(lanes_b, lanes_b))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(lanes_a, lanes_b) / size)))


def as_text(vector: Column) -> Column:
    """A fingerprint as 1,040 hexadecimal digits."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
