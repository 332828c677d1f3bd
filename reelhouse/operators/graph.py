"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per node of ``links``; component is its smallest member.

    Alternates two star steps. The first points every larger neighbour of a
    node at the smallest node around it, the second does the same for smaller
    neighbours, so long chains halve again and again instead of passing one
    label a step. It runs until nothing changes, however long the chains are.
    Neighbour minima are combined before the shuffle and joins carry a plain
    equality, so a node with very many links is split by adaptive execution.

    Links with a null end are ignored; a node linked only to itself is its own
    component; no links give no rows.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    stars = cut_lineage(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        stars = cut_lineage(_small_star(_large_star(stars)))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots).distinct()


def connected_components(entities: DataFrame, memberships: DataFrame, entity: str = "id",
                         token: str = "token") -> DataFrame:
    """Smallest entity id of each entity's component: ``entity, component``.

    Entities are linked when they share a token (an address, a normalised
    e-mail). Each is linked to the smallest entity that holds its token, never
    to all others, so a token held by a million accounts adds a million links.
    Entities without a token are components of their own.
    """
    held = memberships.select(F.col(entity).alias("e"), F.col(token).alias("t")) \
        .where("e is not null and t is not null")
    links = held.join(held.groupBy("t").agg(F.min("e").alias("first")), "t").where("e != first")
    found = link_components(links, "e", "first").withColumnRenamed("node", "e")
    return entities.select(F.col(entity).alias("e")).distinct().join(found, "e", "left") \
        .select(F.col("e").alias(entity), F.coalesce("component", "e").alias("component"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and them."""
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(low, "u").where("v >= u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()
