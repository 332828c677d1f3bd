"""Upkeep of what was published before: restated dimension rows and erased personal data.

The daily build publishes a dimension row on the day its own source row changes. A
customer whose city is renamed keeps the old name until then;
:func:`restate_dimensions` publishes such rows again. :func:`erase_customers`
removes the personal data of closed accounts from all lake batches and from the customer dimension.
"""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import falls_on
from reelhouse.operators.quality import union_all
from reelhouse.plans import star, warehouse
from reelhouse.plans.audits import require_declared_schemas
from reelhouse.plans.jobs import MODEL_SOURCES, new_warehouse
from reelhouse.session import written
from reelhouse.sources import lake
from reelhouse.sources.replacement import finish_replacements, replace_partitions
from reelhouse.sources.tables import Tables

LOOKUP_FIRST, LOOKUP_LAST = dt.date(2024, 1, 1), dt.date(2024, 3, 31)

# Each dimension: its source table, the id there, the id in the dimension, its model.
DIMENSIONS = {
    "dim_customer": ("customers", "customer_id", "customer_id", star.dim_customer),
    "dim_staff": ("staff", "staff_id", "staff_id", star.dim_staff),
    "dim_store": ("stores", "store_id", "store_id", star.dim_store),
    "dim_movie": ("films", "film_id", "movie_id", star.dim_movie),
}


# -- dimension rows that only their lookups changed -----------------------------

def _change(table: str, updated: str = "last_update"):
    """The day a looked-up row changed, with its table's name."""
    return F.struct(F.to_date(updated).alias("run_date"), F.lit(table).alias("table"))


def _address_changes(tables: Mapping[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Changes within the days of every address, its city and its country, and whether the chain is complete.

    Addresses without any change are left out, so that few are joined to the customers.
    """
    cities = tables["cities"].select("city_id", "country_id", F.lit(True).alias("_city"), _change("cities").alias("city_change"))
    countries = tables["countries"].select("country_id", F.lit(True).alias("_country"), _change("countries").alias("country_change"))
    chain = (tables["addresses"].select("address_id", "city_id", _change("addresses").alias("address_change"))
             .join(cities, "city_id", "left").join(countries, "country_id", "left"))
    changes = F.filter(F.array("address_change", "city_change", "country_change"), lambda c: c["run_date"].between(F.lit(first), F.lit(last)))
    return chain.select("address_id", changes.alias("changes"), (F.col("_city") & F.col("_country")).alias("complete")).where(F.size("changes") > 0)


def lookup_changes(tables: Mapping[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Dimension rows whose looked-up rows changed on a day of ``[first, last]`` when their own row did not.

    One row per day and entity: ``run_date, table_name, entity_id, changed_tables``.
    Stores without a manager or a complete location are absent, as in the dimension.
    """
    addresses = _address_changes(tables, first, last)
    own = F.to_date("last_update").alias("own_day")
    found = []
    for name in ("dim_customer", "dim_staff"):
        table, key, _, _ = DIMENSIONS[name]
        rows = tables[table].select(F.col(key).alias("entity_id"), "address_id", own).join(addresses, "address_id")
        found.append((name, rows.select("entity_id", "own_day", "changes")))
    managers = tables["staff"].select(F.col("staff_id").alias("manager_staff_id"), _change("staff").alias("manager_change"))
    stores = (tables["stores"].select(F.col("store_id").alias("entity_id"), "manager_staff_id", "address_id", own)
              .join(managers, "manager_staff_id").join(star.location(tables).select("address_id"), "address_id")
              .join(addresses.where("complete").select("address_id", "changes"), "address_id", "left"))
    found.append(("dim_store", stores.select("entity_id", "own_day", F.concat(
        F.array("manager_change"), F.coalesce("changes", F.array().cast("array<struct<run_date:date,table:string>>"))).alias("changes"))))
    languages = tables["languages"].where(falls_on("last_update", first, last)).select("language_id", F.array(_change("languages")).alias("changes"))
    films = tables["films"].select(F.col("film_id").alias("entity_id"), "language_id", own).join(languages, "language_id")
    found.append(("dim_movie", films.select("entity_id", "own_day", "changes")))

    every = union_all([rows.withColumn("table_name", F.lit(name)) for name, rows in found])
    days = every.select("table_name", "entity_id", "own_day", F.explode("changes").alias("c")).where(
        F.col("c.run_date").between(F.lit(first), F.lit(last)) & ~F.col("c.run_date").eqNullSafe(F.col("own_day")))
    return days.groupBy(F.col("c.run_date").alias("run_date"), "table_name", "entity_id").agg(
        F.array_sort(F.collect_set("c.table")).alias("changed_tables"))


def restate_dimensions(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, first: dt.date, last: dt.date) -> DataFrame:
    """Add the present values of the rows found by :func:`lookup_changes` to the dimensions, under the day of the change.

    Run it after the daily builds of those days. Rows that a partition already has
    for an entity stay, so those of the daily build are kept, and a rerun, also of
    a stopped run, adds only what is missing. Returns the changes found.
    """
    found = written(lookup_changes(tables, first, last), "lookup-changes")
    for name, (source, key, entity, model) in DIMENSIONS.items():
        day, target = warehouse.WAREHOUSE_TABLES[name][0], f"{database}.{name}"
        wanted = found.where(F.col("table_name") == name).select(F.col("run_date").alias(day), F.col("entity_id").alias(entity))
        chosen = tables[source].join(wanted.select(F.col(entity).alias(key)), key, "left_semi")
        present = model(ChainMap({source: chosen}, tables), None)
        warehouse.create_table(spark, target, present.schema, [day])
        held = spark.table(target).where(F.col(day).between(F.lit(first), F.lit(last))).select(day, entity)
        rows = present.drop(day).join(wanted.join(held, [day, entity], "left_anti"), entity)
        # The rows still to add are settled before the table they are compared with is written.
        warehouse.append(spark, written(rows, "restated").hint("rebalance", day), target)
    return found


def dimensions_after_lookup_changes(spark: SparkSession, root: str, first: dt.date = LOOKUP_FIRST, last: dt.date = LOOKUP_LAST,
                                    database: str | None = None, location: str | None = None) -> DataFrame:
    """Restate dimension rows whose address, city, country, manager or language changed when they did not."""
    require_declared_schemas(spark, root, sorted({t for name in DIMENSIONS for t in MODEL_SOURCES[name]}))
    if database is None:
        database, location = new_warehouse(spark, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))
    return restate_dimensions(spark, Tables.from_folder(spark, root), database, first, last)


# -- erasing personal data --------------------------------------------------------

ADDRESS_DATA = ("address", "address2", "district", "postal_code", "phone")
CUSTOMER_DATA = ("first_name", "last_name", "email", "address_id")


def private_addresses(erased: DataFrame, customers: DataFrame, history: DataFrame, *others: DataFrame) -> DataFrame:
    """Ids of addresses that erased customers have or had and nobody else: no kept customer, and none of ``others``."""
    holders = customers.select("customer_id", "address_id").union(history.select("customer_id", "address_id"))
    marked = holders.join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left").select("address_id", F.col("_erased").isNull().alias("kept"))
    for other in others:
        marked = marked.union(other.select("address_id", F.lit(True)))
    return marked.where("address_id is not null").groupBy("address_id").agg(F.bool_or("kept").alias("kept")).where("not kept").select("address_id")


def blank(spark: SparkSession, path: str, ids: DataFrame, columns, partition_by=lake.RUN_DATE_COLUMNS) -> DataFrame:
    """Set ``columns`` to NULL in all rows whose key is in ``ids``; returns the number of rows of each such key.

    Only partitions with such rows are rewritten, and each keeps its number of
    rows. Rows that are blank already are written again only if their
    partition holds others that aren't.
    """
    (key,) = ids.columns
    finish_replacements(spark, path)
    table = lake.open_lake_table(spark, path)
    if table is None:
        return ids.select(key, F.lit(0).cast("long").alias("erased_rows")).limit(0)
    filled = F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()
    partition = F.concat_ws("/", *partition_by)
    touched = [r[0] for r in table.where(filled).join(ids, key, "left_semi").select(partition).distinct().collect()]  # at most one a day
    if touched:
        rows = table.where(partition.isin(touched))
        rows = rows.join(ids.withColumn("_erased", F.lit(True)), key, "left")
        replace_partitions(rows.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in columns}).select(*table.columns),
                           path, partition_by)
    return spark.read.parquet(path).join(ids, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("erased_rows"))


def erase_customers(spark: SparkSession, tables: Mapping[str, DataFrame], lake_root: str, erased: DataFrame | None = None,
                    history: str = "customers", database: str | None = None) -> DataFrame:
    """Erase customers' personal data from every lake batch, with the addresses that nobody else uses.

    ``tables`` are the present customers, staff and stores, ``erased`` the
    customer ids; by default those of accounts that are not active. ``history``
    names the lake's customer table, ``database`` a warehouse whose customer
    dimension is erased too. Returns ``table_name, id, erased_rows``.

    Addresses go first: they are found through the customers' rows, which still
    name them if the job stops in between. It can then simply run again.
    """
    if erased is None:
        erased = tables["customers"].where("active = 0").select("customer_id")
    erased = written(erased.where("customer_id is not null").distinct(), "erased-customers")
    finish_replacements(spark, f"{lake_root}/{history}")
    lake_rows = spark.read.parquet(f"{lake_root}/{history}")
    addresses = written(private_addresses(erased, tables["customers"], lake_rows, tables["staff"], tables["stores"]), "erased-addresses")
    counts = {"addresses": blank(spark, f"{lake_root}/addresses", addresses, ADDRESS_DATA),
              history: blank(spark, f"{lake_root}/{history}", erased, CUSTOMER_DATA)}
    if database is not None:
        target = f"{database}.dim_customer"
        place = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'Location'").first()["data_type"]
        blank(spark, place, erased, ("first_name", "last_name", "email", *star.LOCATION_COLUMNS), warehouse.WAREHOUSE_TABLES["dim_customer"])
        spark.catalog.refreshTable(target)
    return union_all([rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("id"), "erased_rows") for name, rows in counts.items()])


# -- reference SQL (DuckDB, over views named like the source tables) ------------

_DAYS = f"BETWEEN DATE '{LOOKUP_FIRST.isoformat()}' AND DATE '{LOOKUP_LAST.isoformat()}'"


def _located(name: str, entity: str, source: str, joins: str = "") -> str:
    return " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, e.{entity} AS entity_id, e.last_update AS own, {row}.last_update AS changed, '{table}' AS t
FROM {source} e {joins} JOIN addresses a ON e.address_id = a.address_id {more}""" for row, table, more in (
        ("a", "addresses", ""), ("c", "cities", "JOIN cities c ON a.city_id = c.city_id"),
        ("k", "countries", "JOIN cities c ON a.city_id = c.city_id JOIN countries k ON c.country_id = k.country_id")))


_COMPLETE = """(SELECT s.* FROM stores s JOIN staff m ON s.manager_staff_id = m.staff_id JOIN addresses x ON s.address_id = x.address_id
JOIN cities y ON x.city_id = y.city_id JOIN countries z ON y.country_id = z.country_id)"""

DIMENSIONS_AFTER_LOOKUP_CHANGES_SQL = f"""
SELECT CAST(changed AS DATE) AS run_date, table_name, entity_id, list_sort(list(DISTINCT t)) AS changed_tables FROM (
{_located('dim_customer', 'customer_id', 'customers')} UNION ALL {_located('dim_staff', 'staff_id', 'staff')}
UNION ALL {_located('dim_store', 'store_id', _COMPLETE)}
UNION ALL SELECT 'dim_store', s.store_id, s.last_update, m.last_update, 'staff' FROM {_COMPLETE} s JOIN staff m ON s.manager_staff_id = m.staff_id
UNION ALL SELECT 'dim_movie', f.film_id, f.last_update, g.last_update, 'languages' FROM films f JOIN languages g ON f.language_id = g.language_id)
WHERE CAST(changed AS DATE) {_DAYS} AND CAST(own AS DATE) IS DISTINCT FROM CAST(changed AS DATE)
GROUP BY ALL
"""
