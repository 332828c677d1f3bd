"""The language of a text by cross-parsing: how few phrases of a language's known text it takes.

A text is cut, from its start, into the longest pieces that occur anywhere in
some labelled text of a language. In its own language the pieces are long and
few. The suffix automaton of the labelled text finds every longest match in one
walk. With n phrases of a known text of N letters a text costs about
n * log2(N) bits; the language where a letter costs least wins.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import text_parts
from reelhouse.llm.sampling import labelled_sample

#: Letters that are walked side by side begin anew at the root after so many.
PIECE = 512
#: The most frequent letters have a symbol each. Rarer ones are written as several digits of base 16, so that
#: scripts with thousands of letters are told apart too. Only letters that no known text has count as one.
LETTERS = 60
BLANK, OTHER, END = 0, 1, 2
DIGIT = END + 1 + LETTERS


def suffix_automaton(text: list[int], letters: int) -> np.ndarray:
    """The automaton of all substrings as a table: state by letter to the next state, -1 for none."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new, p = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(steps[q].copy())
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(steps), letters), -1, np.int32)
    for state, own in enumerate(steps):
        table[state, list(own)] = list(own.values())
    return table


def width(letters: int) -> int:
    """How many symbols an alphabet takes."""
    return END + 1 + letters if letters <= LETTERS else DIGIT + 16


def sizes_in_symbols(numbers: np.ndarray, letters: int) -> np.ndarray:
    """How many symbols each letter takes, given its number in an alphabet of so many letters."""
    digits = max(1, -(-max(0, letters - LETTERS - 1).bit_length() // 4))
    return np.where(numbers >= DIGIT, digits, 1)


def symbols(numbers: np.ndarray, letters: int) -> np.ndarray:
    """Letters as symbols, given their numbers in an alphabet of so many letters."""
    if letters <= LETTERS + 16:
        return numbers
    sizes = sizes_in_symbols(numbers, letters)
    out = np.repeat(numbers, sizes)
    place = np.arange(len(out)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.where(out >= DIGIT, DIGIT + ((out.astype(np.int32) - DIGIT) >> 4 * place & 15), out)


@dataclass
class LanguageModel:
    """Automata of all languages in one table.

    A cell holds twice the next state, plus one where a phrase ends and the
    next begins with that letter.
    """

    languages: list[str]
    alphabet: str
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, str]) -> LanguageModel:
        """From some labelled text of each language."""
        plain = {lang: normalised(t) for lang, t in texts.items()}
        alphabet = "".join(c for c, _ in Counter(c for t in plain.values() for c in t if c != " ").most_common())
        number = {" ": BLANK} | {c: i for i, c in enumerate(alphabet, END + 1)}
        known = [symbols(np.array([number[c] for c in t], np.int32), len(alphabet)) for t in plain.values()]
        tables, roots, start = [], [], 0
        for t in known:
            own = suffix_automaton(t.tolist(), width(len(alphabet)))
            again = np.maximum(own[0], 0)  # a letter that the language never has keeps to the root
            cells = np.where(own >= 0, (own + start) * 2, (again + start) * 2 + 1)
            cells[:, END] = start * 2
            tables.append(cells.astype(np.int32))
            roots.append(start)
            start += len(own)
        return cls(list(texts), alphabet, np.concatenate(tables).reshape(-1), np.array(roots, np.int32),
                   np.log2([max(2, len(t)) for t in known]))

    def numbers(self) -> np.ndarray:
        """The number of each code point's letter: blank for what is no letter."""
        found = np.zeros(0x110000, np.uint8 if len(self.alphabet) + END < 256 else np.int32)
        for i in range(0x110000):
            if unicodedata.category(chr(i))[0] == "L":
                found[i] = OTHER
        for i, c in enumerate(self.alphabet, END + 1):
            found[ord(c)] = i
            if found[ord(c.upper()[0])] == OTHER:
                found[ord(c.upper()[0])] = i
        return found

    def phrases(self, letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Phrases that each text takes in each language; texts stand one after another as symbols."""
        pieces = -(-sizes // PIECE)
        text = np.repeat(np.arange(len(sizes)), pieces)
        first = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + first * PIECE
        length = np.minimum(PIECE, np.repeat(sizes, pieces) - first * PIECE)
        order = np.argsort(-length, kind="stable")
        starts, length, text = starts[order], length[order], text[order]
        wide, across = len(self.languages), width(len(self.alphabet))
        state = np.repeat(self.roots[:, None], len(text), axis=1)
        # A phrase that goes on over the border of two pieces is counted in the first only.
        found = np.repeat((first[order] == 0).astype(np.int32)[None], wide, axis=0)
        for i in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -i, "left"))
            cell = self.table[state[:, :n] * across + letters[starts[:n] + i]]
            found[:, :n] += cell & 1
            state[:, :n] = cell >> 1
        return np.stack([np.bincount(text, found[k], len(sizes)) for k in range(wide)], axis=1)


def normalised(text: str) -> str:
    """Lower-case letters, with one blank for anything between them."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def fit_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
                  letters: int = 40_000, docs: int = 150) -> LanguageModel | None:
    """Learn every language that has a label, from at most ``letters`` characters of ``docs`` texts each.

    A long text gives a part that begins anywhere in it, by a hash of its key.
    Rows without text or label are left out; None when nothing is left.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    size = 4 * letters // docs
    later = F.greatest(F.char_length(text) - size, F.lit(0)) + 1
    part = F.substring(F.col(text), F.pmod(F.xxhash64(F.lit("part"), key), later).cast("int") + 1, F.lit(size)).alias("part")
    texts: dict[str, str] = {}
    for r in labelled_sample(rows, lang, key, docs, [part]):
        texts[r["label"]] = (texts.get(r["label"], "") + " " + r["part"][: 2 * letters // docs])[:letters]
    texts = {k: t for k, t in sorted(texts.items()) if normalised(t)}
    return LanguageModel.fit(texts) if texts else None


def languages(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, lang_pred and score.

    Whole texts are read, in pieces that walk the automata side by side. A text
    that is null or has no letter, and any text without a model, is ``und``
    with score 0. The score is the winner's share of 2^(-bits / 8) over all
    languages, near 1 when the second best is far behind.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.numbers() if model else None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, numbers = shared.value
        for b in batches:
            for i, texts in text_parts(b.column(1), 2_000_000):
                n = len(texts)
                names, scores = ["und"] * n, np.zeros(n)
                if model:
                    raw = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
                    own = numbers[raw]
                    text_of = np.repeat(np.arange(n), [len(t) + 1 for t in texts])
                    keep = (own != BLANK) | np.concatenate([[False], own[:-1] != BLANK])
                    own, text_of = own[keep], text_of[keep]
                    if len(model.alphabet) > LETTERS + 16:
                        text_of = np.repeat(text_of, sizes_in_symbols(own, len(model.alphabet)))
                        own = symbols(own, len(model.alphabet))
                    sizes = np.bincount(text_of, minlength=n)
                    has = np.bincount(text_of, own != BLANK, n) > 0
                    bits = model.phrases(own, sizes) * model.bits
                    shares = 2.0 ** ((bits.min(axis=1, keepdims=True) - bits) / 8)
                    scores = np.where(has, 1 / shares.sum(axis=1), 0.0)
                    names = [model.languages[k] if h else "und" for k, h in zip(bits.argmin(axis=1).tolist(), has.tolist())]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(i, n), pa.array(names), pa.array(scores, pa.float64())],
                                                 ["doc", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double") \
        .withColumnRenamed("doc", doc_id)
