"""Spelling variants: words one edit apart, grouped under the form that is far more frequent.

Comparing all words with all others is hopeless, but one edit leaves most of a
word as it was. Each word is cut into two chunks. If one letter is inserted,
deleted or replaced, one chunk stays whole, at its old place or one place
further. So the shorter word of a pair contributes its chunks, the longer one
contributes the grams that stand within one place of where a chunk may be, and
words are joined where the two are equal.

A chunk such as a common ending would still bring many words together. What is
left of the word is therefore cut in two again, and one of these pieces stays
whole as well; chunk and piece together are what is joined. Candidates are
then checked letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import ascii_lower, written

#: Letters of words: A-Z, a-z and the code points 192 to 255.
RUN = "[A-Za-zÀ-ÿ]+"


def word_runs(text: Column) -> Column:
    """The longest runs of letters of a text, in order, with A-Z lower-cased; none for a null text."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(RUN), F.lit(0))


def _intact(word: str, missing: int, longer: int) -> Column:
    """What stays whole of a word if an edit hits its quarter ``missing`` (0 to 3), as a hash.

    That is the chunk without the edit, and the piece of the other chunk
    without it. For the word that an inserted letter makes ``longer`` by one,
    quarters are those of the shorter word, and what follows the edit stands
    one place further.
    """
    length = f"(char_length({word}) - {longer})"
    start, end = (f"({length} * {q} div 4)" for q in (missing, missing + 1))
    return F.expr(f"xxhash64({missing}, {length}, substring({word}, 1, cast({start} as int)), "
                  f"substring({word}, cast({end} as int) + 1 + {longer}))")


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each once: a, n_a, b, n_b; b is longer, or as long and greater.

    ``counts`` holds different words and their numbers (word, n). An edit
    that could stand at several places (one more ``l`` in ``hello``) counts at the
    last of them, so a pair that meets in several quarters is returned for one.

    Words compress so well that millions of them are a small file. Going by its size, Spark would
    copy all their grams through the driver to every executor; the hint has them sorted and merged instead.
    """
    chunks = F.array(*[F.struct(F.lit(q).alias("quarter"), _intact("word", q, 0).alias("intact")) for q in range(4)])
    grams = F.array(*[F.struct(F.lit(longer).alias("longer"), _intact("word", q, longer).alias("intact"))
                      for q in range(4) for longer in (0, 1)])
    a = counts.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.inline(chunks))
    b = counts.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.inline(grams))
    upto = "cast(char_length(a) * (quarter + 1) div 4 as int)"
    return a.join(b.hint("merge"), "intact").where("char_length(b) = char_length(a) + longer and (longer = 1 or a < b)") \
        .where(f"quarter = 3 or substring(a, 1, {upto}) != substring(b, 1, {upto})") \
        .where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b")


def spelling_variants(words: DataFrame, word: str = "word", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Different words with their more frequent form: word, n, n_near, form, form_n, root.

    ``words`` has a row for every occurrence; other columns are ignored. Words of fewer than
    ``shortest`` code points, or found fewer than ``least`` times, are left
    out, and so are nulls. ``n_near`` is the number of words one edit away.
    The most frequent of them (of equally frequent ones the first in
    code-point order) is the word's ``form`` if it is at least ``ratio``
    times as frequent, with its count ``form_n``; else both are null. ``root`` is the
    end of the chain of forms, and the word itself where there is none. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or chains of forms could be circles")
    found = words.select(F.col(word).alias("word")).where(F.char_length("word") >= shortest) \
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = written(found, "word-counts")
    ends = near_words(counts).select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))))
    best = ends.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= ratio * F.col("n")
    linked = written(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.col1")).alias("form_n")), "word-forms")
    return linked.join(_roots(linked).hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(linked: DataFrame) -> DataFrame:
    """The end of each word's chain of forms (word, root), for words that have a form.

    Every round doubles the links that are followed at once. Counts grow at
    least twofold with each link, so six rounds reach the end of any chain.
    Links are merged, not broadcast, as in ``near_words``.
    """
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return roots
