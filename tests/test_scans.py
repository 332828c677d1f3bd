"""Running values and overlapping rentals against plain versions, also for one key with nearly all rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from reelhouse.operators.scans import running
from reelhouse.plans.audits import overlapping_rentals


def test_running_values_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(1 if i % 5 else rng.choice([None, 2, 3, 4]), i, rng.choice([None, rng.randint(-9, 9)])) for i in range(4000)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "k int, i int, v int")
    values = {"total": ("sum", "v"), "top": ("max", "v"), "previous": ("last", "v")}
    got = {r.i: (r.total, r.top, r.previous) for r in running(df, "k", ["i"], values).collect()}
    later = {r.i: (r.total, r.top, r.previous) for r in running(df, "k", ["i"], values, backward=True).collect()}
    for found, seen_rows in ((got, rows), (later, rows[::-1])):
        want, seen = {}, defaultdict(list)
        for k, i, v in seen_rows:
            known = [x for x in seen[k] if x is not None and k is not None]
            want[i] = (sum(known), max(known, default=None), known[-1] if known else None)
            seen[k].append(v)
        assert found == want
    assert running(df.limit(0), "k", ["i"], values).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_overlapping_rentals_equal_all_pairs_compared(spark, seed):
    rng = random.Random(seed)
    at = lambda minute: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    rows = []
    for i in range(1500):
        start = rng.randrange(900)
        back = None if rng.random() < 0.003 else at(start + rng.choice([-5, 0, 1, 2, 5, rng.randrange(60)]))
        rows.append((i, rng.choice([7] * 20 + [8, 9, None]), at(start), back))
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "rental_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    want = set()
    for i, copy, start, _ in rows:
        out = [s for j, c, s, back in rows if c is not None and c == copy and (s, j) < (start, i) and (back is None or back > start)]
        if out:
            want.add((i, copy, start, len(out), min(out)))
    got = [tuple(r) for r in overlapping_rentals(df).collect()]
    assert set(got) == want and len(got) == len(want)
