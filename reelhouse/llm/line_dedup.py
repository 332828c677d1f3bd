"""Dropping lines that many documents repeat, decided without moving text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.columns import BLANKS, ascii_lower, written

#: Lines to a word of a bitmap, so that a word is never negative.
WORD = 62


def line_key(line: Column) -> Column:
    """What lines are compared by: outer ASCII blanks stripped, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _split_lines(found: DataFrame) -> DataFrame:
    """Lines whose copies lie in several ranges, with their documents counted over all: line, all_docs, last_doc.

    Such a line is the first or last of a range, so there are fewer of them than ranges.
    """
    ends = found.groupBy("range").agg(F.array_distinct(F.array(F.min("line"), F.max("line"))).alias("ends"))
    split = ends.select(F.explode("ends").alias("line")).groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    docs = found.join(F.broadcast(split), "line", "left_semi").groupBy("line", "doc").agg(F.lit(1).alias("one"))
    return docs.groupBy("line").agg(F.count("*").alias("all_docs"), F.max("doc").alias("last_doc"))


def drop_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per document that loses lines: doc_id, body, n_dropped, dropped.

    A line whose key has at least ``min_chars`` characters and stands in at
    least ``min_docs`` documents stays only in the one with the largest id.
    ``dropped`` is a compressed bitmap: a map from the number of a group of 62
    lines to the bits of those dropped; a group that loses nothing has no
    entry. ``body`` is the hash of the text, so that rows which repeat an id
    with other texts keep bitmaps of their own.

    128-bit hashes of lines, not lines, are dealt out by ranges of hash and
    document and sorted by hash, document and position, largest document first. Each task streams
    over the copies of a line: the first is the one that stays, and every
    first occurrence in a document counts one more. A range may end within a line's
    copies, at most once, so a line that stands everywhere is split over tasks, and what is
    broadcast to join its parts has no more rows than there are ranges.
    Documents without an id keep all lines.
    """
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), line_key)
    hashes = F.transform(lines, lambda k: F.when(F.char_length(k) >= min_chars, F.struct(
        F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))
    found = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"), F.posexplode(hashes)) \
        .where("col is not null and doc is not null").select("doc", "body", "pos", F.col("col").alias("line"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = written(found.repartitionByRange(ranges, "line", F.desc("doc")).withColumn("range", F.spark_partition_id()), "lines")

    copies = W.partitionBy("range", "line").orderBy(F.desc("doc"), "pos")
    is_first = ~F.lag("doc").over(copies).eqNullSafe(F.col("doc"))
    all_copies = W.partitionBy("range", "line")
    streamed = found.withColumn("first", is_first.cast("int")).withColumns({"docs": F.sum("first").over(all_copies), "keeper": F.max("doc").over(all_copies)})
    split = _split_lines(found)
    lost = streamed.join(F.broadcast(split), "line", "left") \
        .where((F.coalesce("all_docs", "docs") >= min_docs) & (F.col("doc") != F.coalesce("last_doc", "keeper")))
    words = lost.groupBy("doc", "body", F.floor(F.col("pos") / WORD).cast("int").alias("word")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD})")).alias("bits"))
    return words.groupBy("doc", "body").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")) \
        .withColumnRenamed("doc", doc_id)


def kept_text(text: Column, dropped: Column) -> Column:
    """``text`` without the lines that a bitmap of :func:`drop_bitmaps` marks; null bitmaps drop nothing."""
    lines = F.split(text, "\n")
    words = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / WORD).cast("int")),
                        lambda w: F.coalesce(dropped[w], F.lit(0).cast("long")))
    gone = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.lit(WORD - 1)), lambda i: F.call_function("getbit", w, i) == 1)))
    pairs = F.filter(F.arrays_zip(lines.alias("line"), F.slice(gone, 1, F.size(lines)).alias("gone")), lambda x: ~x["gone"])
    return F.when(dropped.isNull(), text).otherwise(F.array_join(F.transform(pairs, lambda x: x["line"]), "\n"))


def with_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` as struct ``row``, with n_lines, n_dropped and the text that stays as ``kept``.

    Null and empty texts have one empty line, which stays; the kept text of a null is empty.
    """
    maps = drop_bitmaps(docs, doc_id, text, **limits).withColumnRenamed(doc_id, "doc")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"))
    body = F.coalesce(F.col("row")[text], F.lit(""))
    return rows.join(maps, ["doc", "body"], "left").select(
        "row", F.size(F.split(body, "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), kept_text(body, F.col("dropped")).alias("kept"))


def drop_common_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with the same columns and rows, their texts without the repeated lines; null texts stay null."""
    done = with_bitmaps(docs, doc_id, text, **limits)
    new = F.when(F.col("row")[text].isNotNull(), F.col("kept")).alias(text)
    return done.select(*[new if c == text else F.col("row")[c].alias(c) for c in docs.columns])
