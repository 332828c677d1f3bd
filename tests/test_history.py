"""Customer history jobs against reference SQL, at sf0.01 and on odd rows."""

import datetime as dt

import pytest

from reelhouse.plans import history
from tests.conftest import data_dir
from tests.oracle import assert_one_of, assert_same, duck

EXACT = ["lake_high_water_marks", "lake_read_as_of", "lake_batch_audit", "lake_source_drift"]
# Jobs that pick one of several rows tied on every ordering column.
TIED = {"latest_version_per_key": "customer_id", "dimension_validity_ranges": ["customer_id", "valid_from"],
        "point_in_time_customer_rentals": "rental_id", "upsert_current_customers": "customer_id"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_history_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(getattr(history, name)(spark, root), duck(root), getattr(history, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TIED))
def test_history_job_picks_a_tied_candidate(spark, name, scale):
    root = data_dir(scale)
    sql = getattr(history, name.upper() + "_SQL").replace("row_number()", "rank()")
    assert_one_of(getattr(history, name)(spark, root), duck(root), sql, TIED[name])


def test_high_water_marks_before_run_date(spark):
    root = data_dir("sf0.01")
    got = history.lake_high_water_marks(spark, root, before_run_date=dt.date(2024, 6, 1)).collect()[0]
    want = duck(root).execute(
        "SELECT max(CAST(last_update AS DATE)), max(customer_id), count(*) FROM customer_history "
        "WHERE make_date(exec_year, exec_month, exec_day) < DATE '2024-06-01'").fetchone()
    assert tuple(got) == want
    empty = history.lake_high_water_marks(spark, root, before_run_date=dt.date(2000, 1, 1)).collect()[0]
    assert tuple(empty) == (None, None, 0)


def test_drift_knows_ties_nulls_deletions_and_an_empty_lake(spark):
    ddl = "customer_id long, name string, last_update timestamp_ntz"
    at = lambda day: dt.datetime(2024, 1, day)
    source = spark.createDataFrame([(1, None, at(2)), (2, "Ann", at(2)), (3, "new", at(9)), (4, "same", None), (6, "x", at(1))], ddl)
    lake_rows = [(1, None, at(2), 5), (1, "old", at(2), 4), (2, "ann", at(2), 5), (2, "Ann ", at(2), 5), (2, "ann", at(2), 5),
                 (4, "same", None, 5), (5, "gone", at(3), 5), (6, "x", at(2), 5), (6, "y", at(1), 6)]
    lake = spark.createDataFrame([(*r[:3], 2024, 1, r[3]) for r in lake_rows], ddl + ", exec_year int, exec_month int, exec_day int")
    got = {r.customer_id: tuple(r)[1:] for r in history.source_drift(source, lake).collect()}
    assert got == {2: ("changed", ["name"], False), 3: ("missing", [], True), 5: ("deleted", [], False), 6: ("changed", ["last_update"], False)}
    empty = history.source_drift(source, lake.where("false")).collect()
    assert {(r.customer_id, r.status, r.next_load) for r in empty} == {(i, "missing", True) for i in (1, 2, 3, 4, 6)}
