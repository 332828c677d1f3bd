"""The text operators applied to whole corpora: one function of (spark, folder of tables) for each.

A corpus folder holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), each
a Parquet dataset ``<name>.parquet``. Vocabulary files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, decontamination, fingerprints, language, line_dedup, pii, simhash, token_files, toxicity, warc
from reelhouse.llm.columns import with_next

#: Key of the surrogates when none is given. Pass a secret one for data that leaves the house.
EXAMPLE_KEY = b"surrogates-example-key"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; tasks get the text and need no file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document's CRC-32 puts it into the part that classifiers never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a half-edited copy, to see how fingerprints follow edits.

    In the copy the last half of the characters gives way to the start of the
    next document. near_edited and near_next are the likeness of a document's
    fingerprint to the copy's and to the next document's.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("vector", fingerprints.fingerprint(F.col("text")))
    pairs = with_next(docs, "doc_id").withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.expr("cast(n_chars div 2 as int)")
    pairs = pairs.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
                                                F.substring(F.col("next.text"), F.lit(1), half)))
    pairs = pairs.select("doc_id", "n_chars", "vector", F.col("next.vector").alias("next"), F.sha2("edited", 256).alias("edited_sha256"),
                         fingerprints.fingerprint(F.col("edited")).alias("edited"))
    pairs = pairs.select("*", *[fingerprints.lanes(F.col(c)).alias(f"{c}_lanes") for c in ("vector", "next", "edited")])
    near = lambda c: fingerprints.likeness(F.col("vector"), F.col(c), F.col("vector_lanes"), F.col(f"{c}_lanes"))
    return pairs.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("vector")).alias("fingerprint"),
                        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
                        near("edited").alias("near_edited"), near("next").alias("near_next"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out("doc_id", 5, 0)))
    found = language.languages(docs, model)
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def store_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to compressed files and list them as read back from there."""
    words = vocabulary("word_bpe_49k.json", tokenizers)
    return token_files.read_tokens(token_files.write_tokens(table(spark, folder, "documents"), words, end=2))


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, as digests."""
    return bpe.round_trip(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json", tokenizers))


def score_toxicity(spark: SparkSession, folder: str, limit: float = 0.3) -> DataFrame:
    """How toxic every document is; a quarter of the documents is held out from learning."""
    docs, held = table(spark, folder, "documents"), held_out("doc_id", 4, 2)
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held))
    return toxicity.toxicity(docs, model).select("doc_id", held.alias("held_out"), "score",
                                                 (F.col("score") >= limit).cast("int").alias("predicted"))


def replace_personal_data(spark: SparkSession, folder: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return pii.with_surrogates(table(spark, folder, "documents"), key)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when lines of 40 characters or more that five documents share stay in one only."""
    found = line_dedup.with_bitmaps(table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of documents within four bits, directly or through others."""
    return simhash.near_copies(table(spark, folder, "documents"), shingle=4, bits=4)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads once, and list the records read back from there."""
    archives = warc.write_archives(table(spark, folder, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
