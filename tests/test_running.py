"""Running tables: merges touch only their buckets, replays and stopped merges change nothing."""

import os
import random

from reelhouse.sources.running import bucket_folders, merge_rows, read_running

DDL = "id long, name string, at int, bucket string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "own") for r in rows], DDL).withColumnRenamed("bucket", "pail")


def test_merges_equal_a_plain_upsert_and_touch_only_their_buckets(spark, scratch):
    rng, want, path = random.Random(3), {}, f"{scratch}/t"
    schema = frame(spark, []).schema
    assert read_running(spark, path, schema).count() == 0
    for batch in range(5):
        rows = [(rng.choice([None, *range(200)]), f"{batch}-{i}", rng.choice([None, rng.randrange(10**6)])) for i in range(300 if batch == 0 else 12)]
        rows = list({r[0]: r for r in rows}.values())
        before = bucket_folders(spark, path)
        touched = merge_rows(frame(spark, rows), path, ["id"], ["at"], batch=f"b{batch}", buckets=32)
        after = bucket_folders(spark, path)
        assert sum(before.get(b) != folder for b, folder in after.items()) == touched <= len(rows)
        for r in rows:
            if r[0] not in want or (r[2] is not None, r[2] or 0) >= (want[r[0]][2] is not None, want[r[0]][2] or 0):
                want[r[0]] = r
        assert {r.id: tuple(r)[:3] for r in read_running(spark, path, schema).collect()} == want
    assert merge_rows(frame(spark, rows), path, ["id"], ["at"], batch="b4", buckets=32) == 0 == merge_rows(frame(spark, []), path, ["id"], buckets=32)
    assert bucket_folders(spark, path) == after


def test_readers_keep_their_rows_while_a_merge_is_under_way(spark, scratch):
    path, schema = f"{scratch}/t", frame(spark, []).schema
    merge_rows(frame(spark, [(1, "old", 1)]), path, ["id"])
    opened = read_running(spark, path, schema)
    # What a merge leaves that stopped before its log entry: data that nothing names.
    frame(spark, [(1, "half", 9)]).write.parquet(f"{path}/data/2-stopped/bucket=0")
    assert [r.name for r in read_running(spark, path, schema).collect()] == ["old"]
    merge_rows(frame(spark, [(1, "new", None)]), path, ["id"])
    assert [r.name for r in opened.collect()] == ["old"] and [r.name for r in read_running(spark, path, schema).collect()] == ["new"]
    assert len([f for f in os.listdir(f"{path}/log") if f.endswith(".parquet")]) == 2
