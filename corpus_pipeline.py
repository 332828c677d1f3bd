"""Clean a corpus for language-model training and turn it into token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
what a stage returns to the session's shared folder and gives it to the next.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, decontamination, line_dedup, simhash, toxicity
from reelhouse.llm.columns import written
from reelhouse.llm.queries import table, vocabulary


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` that no two rows share, in the order of doc_id; rows without an id come last.

    Ids may be missing or repeated. The keys are written once, so that every
    reader sees the same ones, also when a task runs again.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    return written(docs.withColumn("key", key), "keyed")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model trained on the labelled ones finds toxic."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep long lines that five or more documents share in one of them only."""
    kept = line_dedup.drop_common_lines(with_key(docs), "key").drop("key")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    docs = with_key(docs)
    first = simhash.near_copies(docs, "key", shingle=4, bits=4).where("key = component_id").select("key")
    return docs.join(first, "key", "left_semi").drop("key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    docs = with_key(docs)
    found = decontamination.leaks(docs, table(spark, folder, "benchmark"), "key")
    return docs.join(written(found.select("key").distinct(), "leaks"), "key", "left_anti").drop("key")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text that they decode to."""
    return bpe.round_trip(docs, vocabulary("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
