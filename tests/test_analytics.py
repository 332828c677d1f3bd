"""Approximate summaries within their allowed error, samples, and households."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

SCALES = ["sf0.01", "odd"]


def _households_by_brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, address, email in rows:
        find(cid)
        key = (email or "").strip().lower()
        for token in (("a", address), ("e", key) if key else None):
            if token is None or token[1] is None:
                continue
            if token in owners:
                a, b = find(owners[token]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                owners[token] = cid
    groups = defaultdict(list)
    for cid, _, _ in rows:
        groups[find(cid)].append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_households_follow_chains(spark):
    # Made-up accounts: 1-2 share an address, 2-3 share an e-mail (case and
    # spaces differ), 4 is alone, 5 has no e-mail and an address of its own.
    df = spark.createDataFrame(
        [(1, 10, "a@x.test"), (2, 10, " B@x.test"), (3, 30, "b@x.TEST "), (4, 40, "d@x.test"), (5, 50, None),
         (6, 60, "")],
        "customer_id bigint, address_id bigint, email string")
    from reelhouse.functions.columns import email_key
    from reelhouse.operators.graph import connected_components
    tokens = df.select("customer_id", F.explode(F.array(
        F.concat(F.lit("a:"), F.col("address_id").cast("string")),
        F.concat(F.lit("e:"), email_key("email")))).alias("token"))
    got = dict(connected_components(df, tokens, entity="customer_id").collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}
