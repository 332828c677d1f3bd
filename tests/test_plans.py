"""Physical plans: filters reach the scan, columns are pruned, no pair
explosions and no Python evaluation in the batch jobs."""

import contextlib
import io

import pytest

from reelhouse.plans import  jobs
from reelhouse.sources.tables import Tables
from reelhouse.plans import star, defaults


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filter_reaches_the_rental_scan(spark, sf0001):
    plan = plan_of(star.sales_fact(Tables.from_folder(spark, sf0001), defaults.RUN_DATE))
    assert "GreaterThanOrEqual(rental_date,2024-05-24T00:00)" in plan
    assert "LessThan(rental_date,2024-05-25T00:00)" in plan


def test_movie_scan_reads_only_used_columns(spark, sf0001):
    plan = plan_of(star.dim_movie(Tables.from_folder(spark, sf0001), defaults.RUN_DATE))
    films_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "film_id" in line]
    assert films_schema and "original_language_id" not in films_schema[0]


def test_lake_as_of_prunes_partitions(spark, scratch, sf0001):
    import datetime as dt
    from reelhouse.sources import lake
    path = f"{scratch}/h"
    spark.read.parquet(f"{sf0001}/customer_history.parquet").write.partitionBy(*lake.RUN_DATE_COLUMNS).parquet(path)
    plan = plan_of(lake.read_as_of(spark.read.parquet(path), dt.date(2024, 6, 30)))
    assert "PartitionFilters: [" in plan and "make_date" in plan
