"""Dimensional models and the sales fact against reference SQL, at sf0.01."""

import pytest

from reelhouse.plans import jobs
from tests.oracle import assert_same, duck

CASES = [
    ("location", jobs.location, jobs.LOCATION_SQL),
    ("dim_date", jobs.calendar, jobs.DIM_DATE_SQL),
    ("dim_customer", jobs.dim_customer, jobs.DIM_CUSTOMER_SQL),
    ("dim_staff", jobs.dim_staff, jobs.DIM_STAFF_SQL),
    ("dim_store", jobs.dim_store, jobs.DIM_STORE_SQL),
    ("dim_movie", jobs.dim_movie, jobs.DIM_MOVIE_SQL),
    ("dim_movie_compat", jobs.dim_movie_compat, jobs.DIM_MOVIE_COMPAT_SQL),
    ("sales_fact", jobs.sales_fact, jobs.SALES_FACT_SQL),
    ("sales_fact_compat", jobs.sales_fact_compat, jobs.SALES_FACT_COMPAT_SQL),
    ("sales_fact_range", jobs.sales_fact_range, jobs.SALES_FACT_RANGE_SQL),
    ("fact_restatement", jobs.fact_restatement, jobs.FACT_RESTATEMENT_SQL),
    ("dangling_date_keys", jobs.dangling_date_keys, jobs.DANGLING_DATE_KEYS_SQL),
    ("export_dimensions_delimited", jobs.export_dimensions_delimited, jobs.EXPORT_DIMENSIONS_DELIMITED_SQL),
    ("ingest_full_load", jobs.ingest_full_load, jobs.INGEST_FULL_LOAD_SQL),
    ("ingest_all_sources", jobs.ingest_all_sources, jobs.INGEST_ALL_SOURCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)
