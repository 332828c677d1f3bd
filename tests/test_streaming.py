"""Streaming jobs: final results against reference SQL, and exactly-once restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import assert_one_of, assert_same, duck

EXACT = ["stream_rentals_to_lake", "stream_payments_dedup", "stream_hourly_store_revenue",
         "stream_rental_payment_match", "stream_staff_sessions", "stream_store_open_rentals"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_stream_final_result_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, root), duck(root), getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_customer_upsert_keeps_newest_version(spark, scale):
    root = data_dir(scale)
    sql = jobs.STREAM_CUSTOMER_UPSERT_SQL.replace("row_number()", "rank()")
    assert_one_of(jobs.stream_customer_upsert(spark, root), duck(root), sql, "customer_id")


def _split(spark, src_root, table, landing, parts, key):
    """Write one source table as ``parts`` files, by ranges of ``key``."""
    df = spark.read.parquet(f"{src_root}/{table}.parquet")
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    paths = []
    for k in range(parts):
        part = df.where((F.col(key) >= lo + k * step) & (F.col(key) < lo + (k + 1) * step))
        if table == "payments":
            part = part.unionByName(df.where(F.col(key) < lo + step).limit(20))   # copies arriving again later
        out = f"{landing}/stage-{k}"
        part.coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def _land(stage, landing, table, k):
    """Copy the k-th staged file into the landing folder under the table's name."""
    import glob
    import shutil
    (part,) = glob.glob(f"{stage}/part-*.parquet")
    shutil.copy(part, f"{landing}/{table}-{k}.parquet")


@pytest.mark.parametrize("table,job,key", [
    ("rentals", jobs.stream_rentals_to_lake, "rental_id"),
    ("payments", jobs.stream_payments_dedup, "payment_id"),
])
def test_restart_resumes_exactly_once(spark, scratch, table, job, key):
    src = data_dir("sf0.001")
    stages = _split(spark, src, table, scratch, 3, key)
    import os
    os.makedirs(f"{scratch}/in", exist_ok=True)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _land(stages[0], f"{scratch}/in", table, 0)
    job(spark, f"{scratch}/in", out=out, checkpoint=ckpt)
    job(spark, f"{scratch}/in", out=out, checkpoint=ckpt)          # restart with nothing new
    for k in (1, 2):
        _land(stages[k], f"{scratch}/in", table, k)
    result = job(spark, f"{scratch}/in", out=out, checkpoint=ckpt)  # restart after more files
    sql = jobs.STREAM_RENTALS_TO_LAKE_SQL if table == "rentals" else jobs.STREAM_PAYMENTS_DEDUP_SQL
    assert_same(result, duck(src), sql)


def test_overdue_alerts_fire_only_for_late_copies(spark):
    root = data_dir("sf0.001")
    alerts = jobs.stream_overdue_alerts(spark, root)
    late = alerts.where(F.col("return_date").isNotNull() & (F.col("return_date") <= F.col("due")))
    assert late.count() == 0
    ids = [r["rental_id"] for r in alerts.collect()]
    assert len(ids) == len(set(ids)) and ids
    con = duck(root)
    last = con.execute("SELECT max(rental_date) FROM rentals").fetchone()[0]
    clock = last - dt.timedelta(days=1)
    want = {r[0] for r in con.execute(f"""
        SELECT r.rental_id FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id
        JOIN films f ON i.film_id = f.film_id
        WHERE r.rental_date IS NOT NULL AND r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) < TIMESTAMP '{clock}'
          AND (r.return_date IS NULL OR r.return_date > r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)))
    """).fetchall()}
    assert want <= set(ids)


def test_rentals_without_a_date_go_to_quarantine(spark, scratch):
    # Made-up rentals: one has no rental_date.
    ddl = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
           "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz")
    rows = [(1, dt.datetime(2024, 3, 5, 0, 0), 10, 100, None, 1, dt.datetime(2024, 3, 5, 0, 0)),
            (2, None, 11, 101, None, 1, dt.datetime(2024, 3, 5, 1, 0)),
            (3, dt.datetime(2024, 3, 5, 23, 59, 59, 999999), 12, 102, None, 2, dt.datetime(2024, 3, 6))]
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{scratch}/stage")
    import glob
    import os
    import shutil
    os.makedirs(f"{scratch}/in")
    shutil.copy(glob.glob(f"{scratch}/stage/part-*.parquet")[0], f"{scratch}/in/rentals-0.parquet")
    landed = jobs.stream_rentals_to_lake(spark, f"{scratch}/in", out=f"{scratch}/out", checkpoint=f"{scratch}/ck")
    assert sorted((r["rental_id"], r["rental_day"]) for r in landed.collect()) == [
        (1, dt.date(2024, 3, 5)), (3, dt.date(2024, 3, 5))]
    held = spark.read.parquet(f"{scratch}/out/quarantine")
    assert [r["rental_id"] for r in held.collect()] == [2]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    src = data_dir("sf0.001")
    spark.read.parquet(f"{src}/payments.parquet").repartition(3).write.parquet(f"{scratch}/in/payments.parquet")
    assert_same(jobs.stream_payments_dedup(spark, f"{scratch}/in"), duck(src), jobs.STREAM_PAYMENTS_DEDUP_SQL)


def test_staff_sessions_end_after_more_than_thirty_minutes(spark, scratch):
    # Made-up rentals: gaps of exactly 30 minutes, then of one microsecond more.
    start, half = dt.datetime(2024, 3, 5, 9), dt.timedelta(minutes=30)
    times = [start, start + half, start + 2 * half + dt.timedelta(microseconds=1)]
    rows = [(i, t, 10, 100, None, 1, t) for i, t in enumerate(times)]
    ddl = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
           "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz")
    spark.createDataFrame(rows, ddl).write.parquet(f"{scratch}/in/rentals.parquet")
    assert jobs.stream_staff_sessions(spark, f"{scratch}/in").count() == 2
