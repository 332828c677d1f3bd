"""The tree of shared beginnings of conversations, to compute each beginning once.

A node is a sequence of turns with which conversations begin; its parent lacks
the last turn, and the root has none. Conversations that say the same in all
turns are first collapsed into one sequence with a weight, so a much-copied
conversation costs no more than any other. Sequences with which none goes on are
the leaves. Every other figure is a sum over the beginnings of the
different sequences.

A beginning is known by 128 bits: the hashes of its turns, each with its place,
combined by exclusive or. Those of all beginnings come from one running pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.columns import written

#: Runs of anything but the six ASCII white-space characters.
WORD = "[^\\x20\\x09-\\x0D]+"
#: Conversation ids that one row of an end list spans.
SPAN = 4096
ROOT = "named_struct('a', 0L, 'b', 0L)"


def numbered(conversations: DataFrame) -> DataFrame:
    """conv_id, place, role, text: turns in order of ``turn``, nulls first, equal ones by role and text, from place 1.

    A null role or text is empty.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select("conv_id", F.row_number().over(order).alias("place"), "role", "text")


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every turn of every conversation: conv_id, depth, words, its own hashes a and b, and x and y of all turns up to it."""
    hashes = [F.xxhash64(F.lit(seed), "role", "text").alias(name) for name, seed in (("a", 1), ("b", 2))]
    hashed = turns.select("conv_id", "place", *hashes, F.regexp_count("text", F.lit(WORD)).alias("words"))
    order = W.partitionBy("conv_id").orderBy("place", "a", "b")
    placed = hashed.withColumn("depth", F.row_number().over(order)).withColumns({c: F.xxhash64("depth", c) for c in "ab"})
    so_far = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, 0)
    return placed.select("conv_id", "depth", "words", "a", "b", F.bit_xor("a").over(so_far).alias("x"), F.bit_xor("b").over(so_far).alias("y"))


def conversation_tree(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree of beginnings, and the lists of conversations that end at them.

    ``turns`` has a row (conv_id, place, role, text) for each turn, as :func:`numbered` returns
    them; ``place`` may be any number that puts a conversation's turns in order. Other columns are ignored. ``ids`` holds the conv_id of all conversations, for those without a turn,
    which end at the root; by default there are none. Rows with a null conv_id belong to no conversation.

    The first table has a row for each node: ``node`` (its hash); ``conv_id``, the smallest of the
    conversations that begin with it, whose turn number ``depth`` is the node's last one;
    ``parent_conv_id``, the parent's conv_id, null for the root; ``n_convs`` that begin with it;
    ``n_children``; ``n_leaves`` below it or itself; ``saved_words``: words that need no
    second reading in it and all nodes below. The second table has the
    conversations that end at a node, ascending, in lists of bounded length: ``node``, ``block``, ``conv_ids``.
    Without conversations both are empty.
    """
    begun = written(_beginnings(turns.where("conv_id is not null")), "beginnings")
    ends = begun.groupBy("conv_id").agg(F.struct(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).alias("node"))
    ids = (turns if ids is None else ids).select("conv_id").where("conv_id is not null").distinct()
    whole = written(ids.join(ends, "conv_id", "left").select("conv_id", F.coalesce("node", F.expr(ROOT)).alias("node")), "whole-conversations")
    lists = whole.groupBy("node", F.expr(f"conv_id div {SPAN}").alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))

    sequences = whole.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    steps = begun.join(sequences.select("conv_id", "weight"), "conv_id").select(
        "conv_id", "depth", "weight", "words", F.expr("named_struct('a', x, 'b', y)").alias("node"),
        F.expr("named_struct('a', x ^ a, 'b', y ^ b)").alias("parent"))
    top = sequences.select("conv_id", F.lit(0).alias("depth"), "weight", F.lit(0).alias("words"), F.expr(ROOT).alias("node"),
                           F.expr(f"if(true, null, {ROOT})").alias("parent"))
    steps = written(steps.union(top), "sequences")

    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                      F.sum("weight").alias("n_convs"), F.first("words").alias("words"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "nodes")

    leaves = sequences.join(nodes.where("n_children > 0").select("node"), "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # A node's saving is booked with its smallest conversation. All that is booked with a sequence lies
    # below each of its beginnings, but for what stands before the beginning itself.
    saving = (F.col("n_convs") - 1) * F.col("words")
    booked = nodes.groupBy("conv_id").agg(F.sum(saving).alias("booked"))
    below = steps.join(booked, "conv_id", "left").join(leaves, "conv_id", "left").groupBy("node").agg(
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(F.coalesce("booked", F.lit(0))).alias("booked"))
    before = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    placed = nodes.withColumn("before", F.coalesce(F.sum(saving).over(before), F.lit(0)))
    summed = placed.join(below, "node").join(_parents(nodes), "node", "left")
    return summed.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                         (F.col("booked") - F.col("before")).alias("saved_words")), lists


def _parents(nodes: DataFrame) -> DataFrame:
    """The parent's conv_id of every node but the root (node, parent_conv_id).

    Fewer than a thousand nodes can have more than a thousandth of all nodes as children; these are
    broadcast, so that no task gets all children of one parent.
    """
    child = nodes.where("parent is not null").select("node", "parent")
    parent = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.col("n_children") * 1000 > nodes.count()
    many = F.broadcast(parent.where(crowded).drop("n_children"))
    others = child.join(many, "parent", "left_anti").join(parent.where(~crowded).drop("n_children"), "parent")
    return child.join(many, "parent").unionByName(others).drop("parent")


def list_digests(lists: DataFrame) -> DataFrame:
    """SHA-256 of each node's list of conversations, in decimal and joined by commas (node, ends_sha256).

    The lists of a node are read one after another, never joined.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for b in batches:
            done = []
            for a, c, ids in zip(b["a"], b["b"], b["conv_ids"]):
                if (a, c) != now:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = (a, c), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    rows = lists.select("node.a", "node.b", "block", "conv_ids").repartition("a", "b").sortWithinPartitions("a", "b", "block")
    return rows.drop("block").mapInPandas(run, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")
