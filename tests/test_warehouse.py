"""Warehouse publishing: reruns change nothing, other days stay, ranges equal days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import jobs, warehouse
from reelhouse.plans.audits import SchemaMismatch
from reelhouse.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of

DAYS = [dt.date(2024, 5, 23), dt.date(2024, 5, 24), dt.date(2024, 5, 25)]


def contents(spark, database):
    return {name: rows_of(spark.table(f"{database}.{name}")) for name in warehouse.WAREHOUSE_TABLES}


@pytest.fixture(scope="module")
def tables(spark):
    return Tables.from_folder(spark, data_dir("sf0.01"))


def test_rerun_and_interrupted_run_leave_one_clean_build(spark, tables, scratch):
    clean, rerun = "wh_clean", "wh_rerun"
    for db in (clean, rerun):
        warehouse.build_warehouse_day(spark, tables, db, DAYS[0], f"{scratch}/{db}")
    warehouse.build_warehouse_day(spark, tables, clean, DAYS[1], f"{scratch}/{clean}")
    # An interrupted build of the next day: three tables written, a fourth half done.
    warehouse.build_warehouse_day(spark, tables, rerun, DAYS[1], f"{scratch}/{rerun}",
                                  only=["dim_movie", "dim_customer", "dim_date"])
    half = warehouse.day_models(spark, tables, DAYS[1])["dim_staff"]
    warehouse.append(spark, half, f"{rerun}.dim_staff")
    warehouse.build_warehouse_day(spark, tables, rerun, DAYS[1], f"{scratch}/{rerun}")
    assert contents(spark, rerun) == contents(spark, clean)
    warehouse.build_warehouse_day(spark, tables, rerun, DAYS[1], f"{scratch}/{rerun}")
    assert contents(spark, rerun) == contents(spark, clean)


def test_range_backfill_equals_daily_builds(spark, tables, scratch):
    days_db, range_db = "wh_days", "wh_range"
    for day in DAYS:
        warehouse.build_warehouse_day(spark, tables, days_db, day, f"{scratch}/{days_db}")
    report = warehouse.build_warehouse_range(spark, tables, range_db, DAYS[0], DAYS[-1], f"{scratch}/{range_db}")
    assert contents(spark, range_db) == contents(spark, days_db)
    again = warehouse.build_warehouse_range(spark, tables, range_db, DAYS[0], DAYS[-1], f"{scratch}/{range_db}")
    assert rows_of(again) == rows_of(report)
    assert contents(spark, range_db) == contents(spark, days_db)


def test_a_time_of_day_is_refused(spark, tables, scratch):
    with pytest.raises(TypeError):
        warehouse.build_warehouse_day(spark, tables, "wh_bad", dt.datetime(2024, 5, 24, 6), f"{scratch}/bad")


def test_report_counts_come_from_the_writes(spark, tables, scratch):
    report = dict(warehouse.build_warehouse_day(spark, tables, "wh_counts", DAYS[1], f"{scratch}/c").collect())
    assert report["dim_date"] == (DAYS[1] - dt.date(1750, 1, 1)).days + 1
    for name in ("dim_customer", "sales"):
        assert report[name] == spark.table(f"wh_counts.{name}").count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_original_layout_matches_its_sql_and_a_rerun_changes_nothing(spark, scratch, scale):
    root, name = data_dir(scale), f"wh_original_{scale.replace('.', '_')}"
    first = jobs.build_warehouse_original_layout(spark, root, DAYS[1], name, f"{scratch}/{name}")
    assert_same(first, duck(root), jobs.BUILD_WAREHOUSE_ORIGINAL_LAYOUT_SQL)
    before = contents(spark, name)
    # A made-up partition of the day, as if a source row had since changed once more.
    stale = spark.table(f"{name}.dim_customer").limit(1).withColumn("last_update", F.lit("2024-05-24 23:59:59.123456").cast("timestamp_ntz"))
    warehouse.append(spark, stale, f"{name}.dim_customer")
    other = stale.withColumn("last_update", F.lit("2024-05-23 08:00:00").cast("timestamp_ntz"))
    kept = rows_of(other)
    warehouse.append(spark, other, f"{name}.dim_customer")
    jobs.build_warehouse_original_layout(spark, root, DAYS[1], name, f"{scratch}/{name}")
    before["dim_customer"] += kept
    assert contents(spark, name) == before


WRITING_JOBS = [jobs.dim_customer, jobs.dim_staff, jobs.dim_store, jobs.build_warehouse_day, jobs.build_warehouse_range,
                jobs.build_warehouse_original_layout, jobs.ingest_all_sources]


@pytest.mark.parametrize("change", ["lost", "added", "retyped"])
def test_jobs_that_write_stop_at_changed_sources(spark, scratch, sf0001, change):
    for path in sorted(p for p in os.listdir(sf0001) if p.endswith(".parquet")):
        if path != "addresses.parquet":
            os.symlink(f"{sf0001}/{path}", f"{scratch}/{path}")
    addresses = spark.read.parquet(f"{sf0001}/addresses.parquet")
    changed = {"lost": addresses.drop("district"), "added": addresses.withColumn("region", F.lit("x")),
               "retyped": addresses.withColumn("address_id", F.col("address_id").cast("int"))}[change]
    changed.write.parquet(f"{scratch}/addresses.parquet")
    for job in WRITING_JOBS:
        with pytest.raises(SchemaMismatch):
            job(spark, scratch, **({"lake_root": f"{scratch}/out"} if job is jobs.ingest_all_sources else {"database": "wh_never", "location": f"{scratch}/out"}))
    with pytest.raises(SchemaMismatch):
        jobs.load_and_build_day(spark, Tables.from_folder(spark, scratch), f"{scratch}/out", "wh_never", DAYS[0])
    assert not os.path.exists(f"{scratch}/out") and not spark.catalog.databaseExists("wh_never")
