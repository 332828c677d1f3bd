"""Incremental ingestion over four runs, by id, by date and by date with lookback.

The source rows are made up for the test: ids with change times that make
the strategies disagree (a row changed late on an already loaded day, an
update to an old id, a same-day rerun and a day without changes).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.columns import run_date
from reelhouse.plans import ingest as ingest_module
from reelhouse.plans.ingest import BY_DATE, BY_ID, ingest
from reelhouse.sources import lake
from reelhouse.sources.manifest import compare_manifest, manifest_entries

DDL = "id bigint, last_update timestamp_ntz"


def ts(s):
    return dt.datetime.fromisoformat(s)


# Source state before each run: (run date, rows as (id, last_update)).
RUNS = [
    (dt.date(2024, 3, 5), [(1, ts("2024-03-04 10:00")), (2, ts("2024-03-05 08:00"))]),
    (dt.date(2024, 3, 6), [(1, ts("2024-03-06 06:00")), (2, ts("2024-03-05 08:00")),
                           (3, ts("2024-03-05 20:00")), (4, ts("2024-03-06 07:00"))]),
    (dt.date(2024, 3, 6), [(1, ts("2024-03-06 06:00")), (2, ts("2024-03-05 08:00")),
                           (3, ts("2024-03-05 20:00")), (4, ts("2024-03-06 07:00")),
                           (5, ts("2024-03-06 09:00"))]),
    (dt.date(2024, 3, 7), [(1, ts("2024-03-06 06:00")), (2, ts("2024-03-05 08:00")),
                           (3, ts("2024-03-05 20:00")), (4, ts("2024-03-06 07:00")),
                           (5, ts("2024-03-06 09:00"))]),
]

EXPECTED = {
    "by_id": [[1, 2], [3, 4], [3, 4, 5], None],
    "by_date": [[1, 2], [1, 4], [1, 4, 5], None],
    "lookback": [[1, 2], [1, 2, 3, 4], [1, 2, 3, 4, 5], [1, 4, 5]],
}


def ids_on(spark, path, day):
    table = lake.open_lake_table(spark, path)
    if table is None:
        return []
    return sorted(r["id"] for r in table.where(run_date() == F.lit(day)).collect())


@pytest.mark.parametrize("mode", sorted(EXPECTED))
def test_four_runs(spark, scratch, mode):
    path = f"{scratch}/t"
    strategy = BY_ID if mode == "by_id" else BY_DATE
    column = "id" if mode == "by_id" else "last_update"
    lookback = 1 if mode == "lookback" else 0
    for (day, rows), want in zip(RUNS, EXPECTED[mode]):
        result = ingest(spark, spark.createDataFrame(rows, DDL), path, day,
                        strategy=strategy, column=column, lookback_days=lookback)
        if want is None:
            assert not result.wrote and ids_on(spark, path, day) == []
        else:
            assert result.rows_written == len(want)
            assert ids_on(spark, path, day) == want
        assert ids_on(spark, path, dt.date(2024, 3, 5)) == [1, 2]


def test_unknown_strategy_fails_before_writing(spark, scratch):
    path = f"{scratch}/t"
    with pytest.raises(ValueError):
        ingest(spark, spark.createDataFrame(RUNS[0][1], DDL), path, RUNS[0][0], strategy="by_magic")
    assert lake.open_lake_table(spark, path) is None


def test_older_run_date_is_refused(spark, scratch):
    path = f"{scratch}/t"
    ingest(spark, spark.createDataFrame(RUNS[1][1], DDL), path, dt.date(2024, 3, 6))
    with pytest.raises(ValueError):
        ingest(spark, spark.createDataFrame(RUNS[1][1], DDL), path, dt.date(2024, 3, 5))
    assert ids_on(spark, path, dt.date(2024, 3, 6)) == [1, 2, 3, 4]


def test_time_of_day_is_refused(spark, scratch):
    with pytest.raises(TypeError):
        ingest(spark, spark.createDataFrame(RUNS[0][1], DDL), f"{scratch}/t", dt.datetime(2024, 3, 5, 1))


def test_empty_first_load_writes_nothing(spark, scratch):
    path = f"{scratch}/t"
    result = ingest(spark, spark.createDataFrame([], DDL), path, dt.date(2024, 3, 5))
    assert not result.wrote and lake.open_lake_table(spark, path) is None


def test_id_deltas_add_up_to_the_full_table(spark, scratch):
    path = f"{scratch}/t"
    rows = [(i, ts("2024-03-01 00:00") + dt.timedelta(hours=i)) for i in range(1, 41)]
    for k, day in enumerate([dt.date(2024, 3, d) for d in range(1, 5)], start=1):
        visible = [r for r in rows if r[0] <= 10 * k]
        ingest(spark, spark.createDataFrame(visible, DDL), path, day, strategy=BY_ID, column="id")
    got = sorted(r["id"] for r in spark.read.parquet(path).collect())
    assert got == list(range(1, 41))


def test_rerun_without_rows_removes_the_days_earlier_batch(spark, scratch):
    path = f"{scratch}/t"
    ingest(spark, spark.createDataFrame(RUNS[0][1], DDL), path, dt.date(2024, 3, 5))
    ingest(spark, spark.createDataFrame(RUNS[1][1], DDL), path, dt.date(2024, 3, 6))
    ingest(spark, spark.createDataFrame(RUNS[0][1], DDL), path, dt.date(2024, 3, 6))   # nothing new any more
    assert ids_on(spark, path, dt.date(2024, 3, 6)) == []
    assert ids_on(spark, path, dt.date(2024, 3, 5)) == [1, 2]


def test_full_load_refuses_an_older_run_date(spark, scratch):
    path = f"{scratch}/t"
    ingest(spark, spark.createDataFrame(RUNS[1][1], DDL), path, dt.date(2024, 3, 6), strategy="full")
    with pytest.raises(ValueError):
        ingest(spark, spark.createDataFrame(RUNS[0][1], DDL), path, dt.date(2024, 3, 5), strategy="full")
    assert ids_on(spark, path, dt.date(2024, 3, 6)) == [1, 2, 3, 4]


def test_loads_take_their_mark_from_the_manifest_unless_an_entry_is_lost_or_stale(spark, scratch, monkeypatch):
    path, read = f"{scratch}/t", []
    real = ingest_module.high_water_mark

    def counted(df, column, strategy):
        read.append(sorted({r[0] for r in df.select(run_date()).distinct().collect()}))
        return real(df, column, strategy)

    monkeypatch.setattr(ingest_module, "high_water_mark", counted)
    days = [dt.date(2024, 3, d) for d in range(1, 6)]
    load = lambda n, day, **how: ingest(spark, spark.createDataFrame([(i, ts("2024-03-01") + dt.timedelta(days=i)) for i in range(n)], DDL), path, day, **how)
    assert load(3, days[0]).mark is None and load(5, days[1]).mark == dt.date(2024, 3, 3)
    assert load(6, days[2], strategy=BY_ID, column="id").mark == 4 and read == []
    # Made-up damage: a batch appended to from outside, and a batch whose load stopped before its entry.
    extra = spark.createDataFrame([(90, ts("2024-03-30"))], DDL)
    extra.write.mode("append").parquet(f"{path}/exec_year=2024/exec_month=3/exec_day=1")
    lake.write_batch(spark.createDataFrame([(70, ts("2024-04-02"))], DDL), path, days[3])
    assert load(95, days[4], strategy=BY_ID, column="id").mark == 90 and read == [[days[0], days[3]]]
    found = {r.run_date: r for r in compare_manifest(manifest_entries(spark, path, "last_update", "id"), spark.read.parquet(path), id_column="id").collect()}
    assert {d: r.status for d, r in found.items()} == dict(zip(days, ["stale", "ok", "ok", "no_entry", "ok"]))
    assert (found[days[0]].recorded_rows, found[days[0]].lake_rows, found[days[0]].lake_mark_id) == (3, 4, 90)
