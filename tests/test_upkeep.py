"""Restated dimensions, erased customers, changing source columns and the streamed sales fact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import upkeep, warehouse
from reelhouse.sources import lake
from reelhouse.sources.evolution import NoWiderType, ingest_evolving, read_evolved
from reelhouse.sources.replacement import finish_replacements, prepare_replacement
from reelhouse.sources.tables import Tables
from reelhouse.streaming import jobs as streams
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of

DAY, NEXT = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def moment(day, hour=9):
    return dt.datetime(day.year, day.month, day.day, hour)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lookup_changes_match_their_sql(spark, scale):
    found = upkeep.lookup_changes(Tables.from_folder(spark, data_dir(scale)), upkeep.LOOKUP_FIRST, upkeep.LOOKUP_LAST)
    assert_same(found, duck(data_dir(scale)), upkeep.DIMENSIONS_AFTER_LOOKUP_CHANGES_SQL)


def small_tables(spark, city="Old Town", city_changed=DAY):
    """Two made-up customers, of whom the first shares an address with the only member of staff."""
    def make(name, *rows):
        return spark.createDataFrame(rows, Tables.from_folder(spark, data_dir("sf0.001"))[name].schema)
    return Tables.from_frames({
        "countries": make("countries", (1, "Land", moment(DAY))), "cities": make("cities", (1, city, 1, moment(city_changed))),
        "addresses": make("addresses", *[(i, f"Road {i}", None, "North", 1, "1000", "555", moment(DAY)) for i in (1, 2)]),
        "customers": make("customers", (1, 1, "Ann", "Made", "a@x.test", 1, 0, DAY, moment(DAY)), (2, 1, "Bob", "Up", "b@x.test", 2, 0, DAY, moment(NEXT))),
        "staff": make("staff", (1, "Cy", "Boss", None, 1, 1, True, "cy", moment(DAY))), "stores": make("stores", (1, 1, 1, moment(DAY))),
        "languages": make("languages"), "films": make("films"), "inventory": make("inventory"), "rentals": make("rentals"), "payments": make("payments")})


def test_restated_rows_join_those_of_the_daily_build_once(spark, scratch):
    before = small_tables(spark)
    for day in (DAY, NEXT):
        warehouse.build_warehouse_day(spark, before, "wh_restated", day, f"{scratch}/wh")
    built = rows_of(spark.table("wh_restated.dim_customer"))
    after = small_tables(spark, "New Town", NEXT)
    found = upkeep.restate_dimensions(spark, after, "wh_restated", NEXT, NEXT)
    assert {(r["table_name"], r["entity_id"], tuple(r["changed_tables"])) for r in found.collect()} == {
        ("dim_customer", 1, ("cities",)), ("dim_staff", 1, ("cities",)), ("dim_store", 1, ("cities",))}
    held = rows_of(spark.table("wh_restated.dim_customer"))
    (added,) = (held - built).elements()
    assert not built - held and added[0] == 1 and "New Town" in added and added[-1] == NEXT
    upkeep.restate_dimensions(spark, after, "wh_restated", NEXT, NEXT)
    assert rows_of(spark.table("wh_restated.dim_customer")) == held


def test_erasure_spares_shared_addresses_and_every_row(spark, scratch):
    tables = small_tables(spark)
    for name in ("customers", "addresses"):
        for day in (DAY, NEXT):
            lake.write_batch(tables[name], f"{scratch}/{name}", day)
    warehouse.build_warehouse_day(spark, tables, "wh_erased", NEXT, f"{scratch}/wh")
    report = {tuple(r) for r in upkeep.erase_customers(spark, tables, scratch, database="wh_erased").collect()}
    assert report == {("customers", 1, 2), ("customers", 2, 2), ("addresses", 2, 2)}
    customers, addresses = (spark.read.parquet(f"{scratch}/{name}") for name in ("customers", "addresses"))
    assert customers.count() == addresses.count() == 4 and customers.where("last_name is not null or email is not null or address_id is not null").isEmpty()
    assert {(r["address_id"], r["phone"]) for r in addresses.collect()} == {(1, "555"), (2, None)}
    assert [(r["customer_id"], r["last_name"], r["city"]) for r in spark.table("wh_erased.dim_customer").collect()] == [(2, None, None)]
    assert {tuple(r) for r in upkeep.erase_customers(spark, tables, scratch).collect()} >= {("customers", 1, 2), ("customers", 2, 2)}


def test_a_replacement_stopped_halfway_is_finished_from_its_copy(spark, scratch):
    rows = spark.range(6).select("id", (F.col("id") % 3).cast("int").alias("part"))
    rows.where("part > 0").write.partitionBy("part").parquet(f"{scratch}/t")  # partition 0 was removed when the job stopped
    prepare_replacement(rows.where("part = 0"), f"{scratch}/t", ["part"])
    assert finish_replacements(spark, f"{scratch}/t") == 1 and finish_replacements(spark, f"{scratch}/t") == 0
    assert rows_of(spark.read.parquet(f"{scratch}/t")) == rows_of(rows)


def test_changed_columns_are_reported_and_read_as_one_table(spark, scratch):
    path = f"{scratch}/t"
    ingest_evolving(spark, spark.sql("SELECT 1L AS id, 2S AS n, 1.50BD AS price, 'x' AS gone"), path, DAY, strategy="full")
    _, changes = ingest_evolving(spark, spark.sql("SELECT 12345.678BD AS price, 100000 AS N, 2L AS id, date'2024-01-01' AS more"), path, NEXT, strategy="full")
    assert {tuple(r)[:2] for r in changes.collect()} == {("n", "widened"), ("price", "widened"), ("gone", "lost"), ("more", "added")}
    held = read_evolved(spark, path)
    assert [f.dataType.simpleString() for f in held.schema.fields[:5]] == ["bigint", "int", "decimal(8,3)", "string", "date"]
    assert [(r["id"], r["n"], float(r["price"]), r["gone"]) for r in held.orderBy("id").collect()] == [(1, 2, 1.5, "x"), (2, 100000, 12345.678, None)]
    with pytest.raises(NoWiderType):
        ingest_evolving(spark, spark.sql("SELECT 'three' AS id"), path, dt.date(2024, 5, 3), strategy="full")
    assert rows_of(read_evolved(spark, path)) == rows_of(held)


def test_late_and_early_payments_reach_the_streamed_fact(spark, scratch):
    source = {name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("rentals", "payments", "inventory")}
    source["inventory"].write.parquet(f"{scratch}/inventory.parquet")

    def land(name, k, part):
        source[name].where(F.pmod("rental_id", F.lit(2)) == part).coalesce(1).write.parquet(f"{scratch}/{name}-{k}.parquet")

    def run():
        return streams.stream_sales_fact(spark, scratch, f"{scratch}/out", f"{scratch}/checkpoint")

    land("rentals", 1, 0)
    land("payments", 1, 1)  # before their rentals
    first = run()
    assert first.count() == source["rentals"].where("rental_id % 2 = 0").count() and first.where("amount is not null").isEmpty()
    land("rentals", 2, 1)
    land("payments", 2, 0)  # after their rentals
    source["payments"].limit(50).write.parquet(f"{scratch}/payments-3.parquet")  # copies
    final = run()
    assert_same(final, duck(data_dir("sf0.001")), streams.STREAM_SALES_FACT_SQL)
    held = rows_of(final)
    assert rows_of(run()) == held
