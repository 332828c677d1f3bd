"""Personal data and secrets replaced by made-up values of the same kind and form.

The same value gets the same replacement everywhere, and different values get
different ones, so texts stay coherent and countable:

* Numbers, addresses and secrets go through a keyed permutation of all strings
  of their form: digits stay digits, letters stay letters of their case and
  script, check digits stay right. No two values can meet, and none stays as
  it was.
* Names after a title or an introduction are made of syllables, with an ending for
  the title's gender and letters of the name's script. Their words are replaced
  wherever else they stand in the same text, so that nobody stays known by a later mention. They come from a keyed hash, so all
  names of the corpus are checked for collisions first, and made longer until
  there is none.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import written

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
#: Where numbers may be; :data:`NUMBERS` then tells their kind.
DIGITS = re.compile(r"\d[\d ().-]{5,}\d")
NUMBERS = re.compile(r"""(?<!\w)(?:
    (?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))
  | (?P<card>\d{4}(?:[ -]?\d{4}){3}(?!\w)|\d{13,19})
  | (?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})
  | (?P<ssn>\d{3}-\d{2}-\d{4}))(?!\w)""", re.X)
LABELLED_PHONE = re.compile(r"\b(?:[Tt]el(?:efon|éfono)?|[Tt]él(?:éphone)?|[Pp]hone|[Mm]obile?|[Ff]ax)\b[.:]*\s*(\d[\d /-]{4,}\d)(?!\w)")
IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
IPV6 = re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:])")
STREETS = ("Street", "Road", "Avenue", "Lane", "Drive", "straße", "strasse", "gasse", "allee")
STREET = re.compile(rf"\b(\d{{1,4}}) ([A-Z][a-z]+) (?:{'|'.join(STREETS[:5])})\b|\b([A-ZÄÖÜ][a-zäöü]+)(?:{'|'.join(STREETS[5:])}) (\d{{1,4}})\b")
SECRET = re.compile(r"""(?:password|passwd|secret|token|api[_-]?key)["']?(?:\s*[=:]\s*["']?|\s+is\s+["']?(?=[^\s"',;]*\d))([^\s"',;]{6,})
  |\bAKIA([0-9A-Z]{16})\b|\bBearer\s+([\w.~+/=-]{16,})""", re.I | re.X)
HINTS = ("assw", "ASSW", "ecret", "ECRET", "oken", "OKEN", "key", "KEY", "Key", "AKIA", "earer")
MEN, WOMEN = ("Mr", "Herr", "Señor", "Monsieur", "Господин"), ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа")
#: What stands before a name without telling a gender.
OTHERS = ("Dr", "Prof", "y name is", "ein Name ist", "e llamo", "e m'appelle", "еня зовут")
NAME = re.compile(rf"(?:\b(?P<title>{'|'.join(WOMEN + MEN)})|\b\w?(?:{'|'.join(OTHERS)}))\b\.? (?P<name>[^\W\d_a-z][^\W\d_]+(?:[ -][^\W\d_a-z][^\W\d_]+)?)")
WORD = re.compile(r"[^\W\d_]+")
#: Kinds of whole names, and what a first name alone is called then.
NAMES = {"woman": "her first name", "man": "his first name", "person": "first name"}
#: Letters that replace one another.
SETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ")
SYLLABLES = {"latin": ("bdfgklmnprstvz", "aeiou", "a", "o"), "cyrillic": ("бвгдзклмнпрст", "аеиоу", "а", "ов")}


def names_in(text: str) -> list[tuple[int, int, str]]:
    """Names that a title or an introduction stands before."""
    if not any(t in text for t in WOMEN + MEN + OTHERS):
        return []
    return [(*m.span("name"), "person" if not m["title"] else "woman" if m["title"] in WOMEN else "man") for m in NAME.finditer(text)]


def mentions(text: str, names: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Every place in the text where a word of these names stands by itself."""
    known: dict[str, str] = {}
    for start, end, kind in names:
        for word, part in name_words(text[start:end], kind):
            known.setdefault(word, "family" if part == "family" else NAMES[part])
    return [(*m.span(), known[m[0]]) for m in WORD.finditer(text) if m[0] in known] if known else []


def _iban(text: str, start: int, end: int) -> int:
    """Where the account number ends, going back over words behind it until its check digits are right; 0 if never."""
    while end > start + 14:
        code = text[start:end].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return end
        end = text.rfind(" ", start, end)
    return 0


def _is_ipv6(value: str) -> bool:
    try:
        return any(c.isdigit() for c in value) and ipaddress.IPv6Address(value).packed[:14] != bytes(14)  # no "a::b" of program code
    except ValueError:
        return False


def spans(text: str) -> list[tuple[int, int, str]]:
    """Where personal data and secrets stand, and their kinds; overlaps go to the first and longest."""
    found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    for area in DIGITS.finditer(text):
        at, end = max(0, area.start() - 2), area.end() + 1  # with the character after it, which shows where a number ends
        while m := NUMBERS.search(text, at, end):
            if m.lastgroup == "card" and not _is_card(m[0]):  # a year or the like may stand before the card's groups
                later = NUMBERS.match(text, m.start() + 5, end)
                m = later if later and later.lastgroup == "card" and _is_card(later[0]) else m
            if m.lastgroup != "card" or len(m[0]) > 15 or _is_card(m[0]):  # shorter numbers are often those of orders
                found.append((m.start(), m.end(), m.lastgroup))
            at = m.end()
    found += [(*m.span(1), "phone") for m in LABELLED_PHONE.finditer(text)]
    found += [(m.start(), end, "iban") for m in IBAN.finditer(text) if (end := _iban(text, *m.span()))]
    if any(w in text for w in STREETS):
        found += [(*m.span(g), "address") for m in STREET.finditer(text) for g in range(1, 5) if m[g]]
    if text.count(":") > 1:
        found += [(*m.span(), "ip") for m in IPV6.finditer(text) if _is_ipv6(m[0])]
    if any(h in text for h in HINTS):
        found += [(*m.span(m.lastindex), "secret") for m in SECRET.finditer(text)]
    names = names_in(text)
    found += names + mentions(text, names)
    out: list[tuple[int, int, str]] = []
    for s in sorted(found, key=lambda s: (s[0], -s[1])):
        if not out or s[0] >= out[-1][1]:
            out.append(s)
    return out


def permuted(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0 ... size - 1 in which no number stays in place.

    Unbalanced Feistel rounds scramble a number; it is unscrambled, moved on
    by one and scrambled again, so the permutation is a single cycle.
    """
    half = 1 << size.bit_length() // 2
    if size < 4 or half * half < size:
        half *= 2

    def mix(n: int, k: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{k}:{n}".encode(), key=key, digest_size=24).digest(), "big")

    def rounds(x: int, forward: bool) -> int:
        while True:
            a, b = divmod(x, half)
            for k in range(8) if forward else range(7, -1, -1):
                if k % 2:
                    a = (a + (1 if forward else -1) * mix(b, k)) % half
                else:
                    b = (b + (1 if forward else -1) * mix(a, k)) % half
            x = a * half + b
            if x < size:  # else outside: go on until inside again
                return x

    return rounds((rounds(value, False) + 1) % size, True)


def replaced(text: str, key: bytes, kind: str) -> str:
    """``text`` with its letters and digits permuted among all strings of its form."""
    sets = [next((s for s in SETS if c in s), "") for c in text]
    if kind == "secret" and re.fullmatch("[0-9a-f]{12,}", text):
        sets = ["0123456789abcdef"] * len(text)
    value, size = 0, 1
    for c, s in zip(text, sets):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    if size == 1:
        return text
    form = "".join(s[0] if s else c for c, s in zip(text, sets))
    value = permuted(value, size, hashlib.blake2b(f"{kind}|{form}".encode(), key=key, digest_size=32).digest())
    out = []
    for c, s in zip(reversed(text), reversed(sets)):
        if s:
            value, i = divmod(value, len(s))
            c = s[i]
        out.append(c)
    return "".join(reversed(out))


def _luhn(digits: str) -> int:
    """The check digit that belongs after some digits."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _is_card(number: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    digits = re.sub(r"\D", "", number)
    return int(digits[-1]) == _luhn(digits[:-1])


def _name(word: str, kind: str, key: bytes, more: int) -> str:
    """A name of ``more`` syllables beyond three, for one word of a name."""
    first, second, she, he = SYLLABLES["cyrillic" if word[0] in SETS[4] else "latin"]
    n = int.from_bytes(hashlib.blake2b(word.lower().encode(), key=key, digest_size=32).digest(), "big")
    out = ""
    for _ in range(3 + more):
        n, i = divmod(n, len(first) * len(second))
        out += first[i // len(second)] + second[i % len(second)]
    return (out + first[n % len(first)] + {"woman": she, "man": he}.get(kind, second[0])).capitalize()


def name_words(value: str, kind: str) -> list[tuple[str, str]]:
    """The words of a name and their kinds; only a first name shows a gender."""
    words = re.split("[ -]", value)
    return [(w, kind if i == 0 and len(words) > 1 else "family") for i, w in enumerate(words)]


def surrogate(value: str, kind: str, key: bytes, more: int = 0) -> str:
    """The replacement of one value; spelling variants of a value keep their form and agree otherwise."""
    if kind in NAMES.values() or kind == "family":
        return _name(value, next((k for k, first in NAMES.items() if first == kind), kind), key, more)
    if kind in NAMES:
        made = [_name(w, k, key, more) for w, k in name_words(value, kind)]
        return re.search("[ -]|$", value)[0].join(made)
    if kind == "email":
        return replaced(value.lower().rpartition(".")[0], key, kind) + "." + value.lower().rpartition(".")[2]
    if kind in ("secret", "address"):
        return replaced(value, key, kind)
    if kind == "iban":
        code = value.replace(" ", "")
        account = replaced(code[4:], key, kind)
        check = 98 - int("".join(str(int(c, 36)) for c in account + code[:2] + "00")) % 97
        new = iter(f"{code[:2]}{check:02}{account}")
        return "".join(c if c == " " else next(new) for c in value)
    if kind == "ip" and ":" in value:
        return str(ipaddress.IPv6Address(permuted(int(ipaddress.IPv6Address(value)), 1 << 128, key)))
    if kind == "ip":
        n = 0
        for part in value.split("."):
            n = n * 256 + int(part)
        return ".".join(str(permuted(n, 1 << 32, key) >> s & 255) for s in (24, 16, 8, 0))
    digits = re.sub(r"\D", "", value)
    if kind == "card":
        off = (int(digits[-1]) - _luhn(digits[:-1])) % 10
        new = replaced(digits[:-1], key, kind)
        new += str((_luhn(new) + off) % 10)
    else:
        own = digits[-10:]
        new = digits[:-10] + replaced(own, key, kind)
    left = iter(new)
    return "".join(next(left) if c.isdigit() else c for c in value)


def syllables_needed(docs: DataFrame, key: bytes, text: str = "text") -> int:
    """How much longer names must be made for all names of the corpus to stay distinct.

    Replacements may not meet each other, nor any real name. Each attempt is
    counted over the distinct names on the cluster.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = {(w.lower(), w, k) for t in b.column(0).to_pylist() if t for start, end, kind in names_in(t) for w, k in name_words(t[start:end], kind)}
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in range(3)], ["word", "form", "kind"])

    found = docs.select(F.col(text)).mapInArrow(names, "word string, form string, kind string") \
        .groupBy("word", "kind").agg(F.min("form").alias("form"))
    found = written(found, "names")
    for more in range(20):
        def made(batches: Iterator[pa.RecordBatch], more: int = more) -> Iterator[pa.RecordBatch]:
            for b in batches:
                new = [_name(f, k, key, more).lower() for f, k in zip(b.column(2).to_pylist(), b.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(new, pa.string())], ["word", "new"])

        new = found.mapInArrow(made, "word string, new string")
        meet = new.groupBy("new").agg(F.count_distinct("word").alias("n")).where("n > 1").select("new")
        real = new.select("new").join(found.select(F.col("word").alias("new")), "new", "left_semi")
        if meet.union(real).isEmpty():
            return more
    raise ValueError("names collide at any length")


def with_surrogates(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, its text with surrogates, and ``replaced``: kind, start and length of each in the new text.

    Everything else in a text stays as it is; null stays null. ``key`` decides
    all replacements: keep it secret, and keep it to get the same ones again.
    """
    more = syllables_needed(docs, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
        for b in batches:
            texts, marks = [], []
            for t in b.column(1).to_pylist():
                out, end, size, own = [], 0, 0, []
                for start, stop, kind in spans(t or ""):
                    new = surrogate(t[start:stop], kind, key, more)
                    out += [t[end:start], new]
                    own.append({"kind": kind, "start": size + start - end, "length": len(new)})
                    size, end = size + start - end + len(new), stop
                texts.append(t if not out else "".join([*out, t[end:]]))
                marks.append(own)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.string()), pa.array(marks, kinds)], ["doc", "text", "replaced"])

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, text string, "
                                "replaced array<struct<kind:string,start:int,length:int>>").withColumnRenamed("doc", doc_id)
