"""Job entry points of the daily pipeline: model, publish, ingest, export.

Every job takes the Spark session and the folder holding the source tables
(one Parquet dataset per table), plus keyword parameters with defaults from
:mod:`reelhouse.plans.defaults`. Jobs that write put their lake or warehouse
under a new folder in the session's shared checkpoint folder unless given
a location, and return the published rows read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import falls_on
from reelhouse.plans import defaults, star, warehouse
from reelhouse.plans.audits import require_declared_schemas, require_schemas
from reelhouse.plans.ingest import DAILY_LOADS, FULL, Load, ingest, ingest_all, ingest_changes, lake_tables
from reelhouse.session import work_folder
from reelhouse.sources import delimited
from reelhouse.sources.tables import SOURCE_TABLES, Tables, read_source


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.from_folder(spark, root)


LOCATED = ("addresses", "cities", "countries")
# Source tables that each published model is made from.
MODEL_SOURCES: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customers", *LOCATED), "dim_staff": ("staff", *LOCATED), "dim_store": ("stores", "staff", *LOCATED),
    "dim_movie": ("films", "languages"), "sales": ("rentals", "inventory", "payments"),
}


def _checked(spark: SparkSession, root: str, names=SOURCE_TABLES) -> Tables:
    """The source tables for a job that writes; stops it if one of ``names`` differs from its declaration."""
    require_declared_schemas(spark, root, names)
    return _tables(spark, root)


def new_warehouse(spark: SparkSession, location: str | None = None) -> tuple[str, str]:
    """Name and location of a fresh warehouse database."""
    location = location or work_folder(spark, "warehouse")
    return f"warehouse_{uuid.uuid4().hex[:10]}", location


# -- the models ------------------------------------------------------------

def location(spark: SparkSession, root: str) -> DataFrame:
    """Flattened postal location of every address with a known city and country."""
    return star.location(_tables(spark, root))


def _publish_dimension(spark, root, name, model, run_date, database, location):
    df = model(_checked(spark, root, MODEL_SOURCES[name]), run_date)
    if database is None:
        database, location = new_warehouse(spark, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))
    target = f"{database}.{name}"
    part = warehouse.WAREHOUSE_TABLES[name]
    warehouse.create_table(spark, target, df.schema, part)
    spec = warehouse._day_partition(name, run_date)
    warehouse.publish_partition(spark, df, target, spec)
    cond = F.lit(True)
    for k, v in spec.items():
        cond = cond & (F.col(k) == F.lit(v))
    return spark.table(target).where(cond).select(*df.columns)


def dim_customer(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
                 database: str | None = None, location: str | None = None) -> DataFrame:
    """Customer dimension for the run date, published to its warehouse partition."""
    return _publish_dimension(spark, root, "dim_customer", star.dim_customer, run_date, database, location)


def dim_staff(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
              database: str | None = None, location: str | None = None) -> DataFrame:
    """Staff dimension for the run date, published to its warehouse partition."""
    return _publish_dimension(spark, root, "dim_staff", star.dim_staff, run_date, database, location)


def dim_store(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
              database: str | None = None, location: str | None = None) -> DataFrame:
    """Store dimension for the run date, published to its warehouse partition."""
    return _publish_dimension(spark, root, "dim_store", star.dim_store, run_date, database, location)


def dim_movie(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
              database: str | None = None, location: str | None = None) -> DataFrame:
    """Movie dimension for the run date, published to its warehouse partition."""
    return _publish_dimension(spark, root, "dim_movie", star.dim_movie, run_date, database, location)


def sales_fact(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
               database: str | None = None, location: str | None = None) -> DataFrame:
    """Sales fact of the run date's rentals, published to that day's partition."""
    return _publish_dimension(spark, root, "sales", star.sales_fact, run_date, database, location)


def dim_movie_compat(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """Movie dimension in the legacy layout: float prices and rating, legacy default."""
    return star.dim_movie(_tables(spark, root), run_date, compat=True)


def sales_fact_compat(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """Sales fact in the legacy layout, amounts truncated to whole numbers."""
    return star.sales_fact(_tables(spark, root), run_date, compat=True)


def calendar(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """Calendar dimension from 1750-01-01 to the run date."""
    return star.calendar(spark, run_date)


def sales_fact_range(spark: SparkSession, root: str, first: dt.date = defaults.PERIOD_FIRST,
                     last: dt.date = defaults.PERIOD_LAST, database: str | None = None,
                     location: str | None = None) -> DataFrame:
    """Sales fact backfill over rental days ``[first, last]``.

    The fact is computed once for the whole range and published with
    dynamic partition overwrite; range days left without rows are dropped.
    """
    df = star.sales_fact(_checked(spark, root, MODEL_SOURCES["sales"]), first, last)
    if database is None:
        database, location = new_warehouse(spark, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))
    target = f"{database}.sales"
    warehouse.create_table(spark, target, df.schema, warehouse.WAREHOUSE_TABLES["sales"])
    warehouse.publish_range(spark, df, target, warehouse.WAREHOUSE_TABLES["sales"],
                            warehouse._range_filter("sales", first, last))
    day = F.make_date("rental_year", "rental_month", "rental_day")
    return spark.table(target).where(day.between(F.lit(first), F.lit(last))).select(*df.columns)


# -- restatement and calendar checks ---------------------------------------

def restated_days(tables, arrival_day: dt.date) -> DataFrame:
    """Rental days before ``arrival_day`` that gained a payment on that day."""
    arrived = tables["payments"].where(falls_on("payment_date", arrival_day)).select("rental_id")
    return (tables["rentals"].where(F.col("rental_date") < F.lit(arrival_day))
            .join(arrived, "rental_id", "left_semi")
            .select(F.to_date("rental_date").alias("day")).distinct())


def fact_restatement(spark: SparkSession, root: str, arrival_day: dt.date = defaults.ARRIVAL_DAY,
                     database: str | None = None, location: str | None = None) -> DataFrame:
    """Restate the sales of earlier rental days that gained payments on ``arrival_day``.

    The affected days are a bounded list (at most one per calendar day), so
    they are collected and used as a partition-pruning filter. The complete
    fact of those days, with every payment known now, replaces exactly their
    partitions of the sales table.
    """
    tables = _checked(spark, root, MODEL_SOURCES["sales"])
    days = sorted(r["day"] for r in restated_days(tables, arrival_day).collect())
    # The first and last day reach the scan as a range; the list of days does not.
    rentals = tables["rentals"].where(falls_on("rental_date", days[0], days[-1]) & F.to_date("rental_date").isin(days)) if days else \
        tables["rentals"].where(F.lit(False))
    df = star.sales_for_rentals(tables, rentals)
    if database is None:
        database, location = new_warehouse(spark, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`" + (f" LOCATION '{location}'" if location else ""))
    target = f"{database}.sales"
    partition_by = warehouse.WAREHOUSE_TABLES["sales"]
    warehouse.create_table(spark, target, df.schema, partition_by)
    wanted = {(str(d.year), str(d.month), str(d.day)) for d in days}
    warehouse.publish_range(spark, df, target, partition_by,
                            lambda spec: tuple(spec[p] for p in partition_by) in wanted)
    day = F.make_date("rental_year", "rental_month", "rental_day")
    return spark.table(target).where(day.isin(days) if days else F.lit(False)).select(*df.columns)


KEY_COLUMNS = ("rental_date_id", "return_date_id", "payment_date_id")


def dangling_keys(fact: DataFrame, calendar_last: dt.date,
                  calendar_first: dt.date = star.CALENDAR_START) -> DataFrame:
    """Date keys of the fact that a calendar ``[first, last]`` lacks.

    The calendar is a gap-free run of days, so a key is missing exactly when
    it lies outside the run's first and last keys: a range test, no join.
    """
    lo = int(calendar_first.strftime("%Y%m%d"))
    hi = int(calendar_last.strftime("%Y%m%d"))
    keys = fact.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key")) for c in KEY_COLUMNS
    ])).alias("k")).select("k.key_column", "k.key")
    missing = keys.where(F.col("key").isNotNull() & ~F.col("key").between(lo, hi))
    counted = missing.groupBy("key_column").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("key").alias("keys"))
    all_columns = fact.sparkSession.createDataFrame([(c,) for c in KEY_COLUMNS], "key_column string")
    return (all_columns.join(counted, "key_column", "left")
            .select("key_column", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("keys", F.lit(0)).alias("keys")))


def dangling_date_keys(spark: SparkSession, root: str, first: dt.date = defaults.PERIOD_FIRST,
                       last: dt.date = defaults.PERIOD_LAST, calendar_last: dt.date | None = None) -> DataFrame:
    """Fact date keys past the calendar's end (returns and payments after the run date)."""
    fact = star.sales_fact(_tables(spark, root), first, last)
    return dangling_keys(fact, calendar_last or last)


# -- the warehouse -----------------------------------------------------------

def build_warehouse_day(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
                        database: str | None = None, location: str | None = None,
                        lake_root: str | None = None) -> DataFrame:
    """Daily build from the lake: ingest the sources, then publish six tables.

    With ``lake_root`` given the build reads that lake as it stood on the run
    date; otherwise the sources are first loaded into a new lake.
    """
    if lake_root is None:
        require_declared_schemas(spark, root, SOURCE_TABLES)
        lake_root = work_folder(spark, "lake")
        ingest_all(spark, root, lake_root, run_date)
    tables = lake_tables(spark, lake_root, as_of=run_date)
    if database is None:
        database, location = new_warehouse(spark, location)
    return warehouse.build_warehouse_day(spark, tables, database, run_date, location)


def build_warehouse_range(spark: SparkSession, root: str, first: dt.date = defaults.BACKFILL_FIRST,
                          last: dt.date = defaults.BACKFILL_LAST, database: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Backfill the warehouse for every run date in ``[first, last]`` in one job."""
    tables = _checked(spark, root)
    if database is None:
        database, location = new_warehouse(spark, location)
    return warehouse.build_warehouse_range(spark, tables, database, first, last, location)


def build_warehouse_original_layout(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
                                    database: str | None = None, location: str | None = None) -> DataFrame:
    """Publish one day in the layout that consumers of the former warehouse read; what its columns hold, read back."""
    tables = _checked(spark, root)
    if database is None:
        database, location = new_warehouse(spark, location)
    warehouse.build_original_day(spark, tables, database, run_date, location)
    return warehouse.column_contents(spark, database, warehouse.ORIGINAL_TABLES)


# -- the lake ----------------------------------------------------------------

def ingest_full_load(spark: SparkSession, root: str, table: str = "rentals",
                     run_date: dt.date = defaults.RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """First load of one source table into the lake; returns the lake table read back.

    A source whose columns or types differ from its declaration stops the job before it writes.
    """
    require_declared_schemas(spark, root, [table])
    lake_root = lake_root or work_folder(spark, "lake")
    path = f"{lake_root}/{table}"
    result = ingest(spark, read_source(spark, root, table), path, run_date, strategy=FULL, table=table)
    if not result.wrote:
        return read_source(spark, root, table).limit(0).withColumns(
            {c: F.lit(None).cast("int") for c in ("exec_year", "exec_month", "exec_day")})
    return spark.read.parquet(path)


def ingest_all_sources(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
                       lake_root: str | None = None) -> DataFrame:
    """Load all eleven source tables into an empty lake; rows written per table."""
    require_declared_schemas(spark, root, SOURCE_TABLES)
    return ingest_all(spark, root, lake_root or work_folder(spark, "lake"), run_date)


def load_and_build_day(spark: SparkSession, sources: Mapping[str, DataFrame], lake_root: str, database: str,
                       run_date: dt.date, location: str | None = None,
                       loads: Mapping[str, Load] = DAILY_LOADS) -> DataFrame:
    """The daily operation: load what changed into the lake, then build the day's warehouse from it.

    ``sources`` are the source tables from files or a database. Returns
    ``run_date, layer, table_name, rows_written`` for every lake and warehouse
    table. Running the newest day again changes nothing. A source whose
    columns or types differ from their declaration stops the job before it writes.
    """
    stored = sources.stored_schema if isinstance(sources, Tables) else lambda name: sources[name].schema
    require_schemas({name: stored(name) for name in loads})
    loaded = ingest_changes(spark, sources, lake_root, run_date, loads)
    built = warehouse.build_warehouse_day(spark, lake_tables(spark, lake_root, as_of=run_date), database, run_date, location)
    rows = [loaded.withColumn("layer", F.lit("lake")), built.withColumn("layer", F.lit("warehouse"))]
    return rows[0].unionByName(rows[1]).select(F.lit(run_date).alias("run_date"), "layer", "table_name",
                                               F.col("rows_written").cast("long").alias("rows_written"))


# -- delimited export ----------------------------------------------------------

def export_dimensions_delimited(spark: SparkSession, root: str, run_date: dt.date = defaults.RUN_DATE,
                                out: str | None = None) -> DataFrame:
    """Write the run date's movie dimension as quoted CSV; return it read back."""
    df = star.dim_movie(_tables(spark, root), run_date)
    out = out or work_folder(spark, "export") + "/dim_movie"
    delimited.write_csv(df, out)
    return delimited.read_csv(spark, out, df.schema)


# -- reference SQL (DuckDB, over views named like the source tables) --------
# Each states what the job of the same name returns for its default
# parameters; tests compare the job's rows with it.

_D = f"DATE '{defaults.RUN_DATE.isoformat()}'"
_P1 = f"DATE '{defaults.PERIOD_FIRST.isoformat()}'"
_P2 = f"DATE '{defaults.PERIOD_LAST.isoformat()}'"

LOCATION_SQL = """
SELECT a.address_id, a.address, a.address2, a.district, c.city, k.country
FROM addresses a JOIN cities c ON a.city_id = c.city_id JOIN countries k ON c.country_id = k.country_id
"""

DIM_CUSTOMER_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.email, CAST(c.active AS BOOLEAN) AS active,
       l.address, l.address2, l.district, l.city, l.country, c.last_update, CAST(c.last_update AS DATE) AS update_date
FROM customers c LEFT JOIN ({LOCATION_SQL}) l ON c.address_id = l.address_id
WHERE CAST(c.last_update AS DATE) = {_D}
"""

DIM_STAFF_SQL = f"""
SELECT s.staff_id, s.first_name, s.last_name, s.email, s.active,
       l.address, l.address2, l.district, l.city, l.country, s.last_update, CAST(s.last_update AS DATE) AS update_date
FROM staff s LEFT JOIN ({LOCATION_SQL}) l ON s.address_id = l.address_id
WHERE CAST(s.last_update AS DATE) = {_D}
"""

DIM_STORE_SQL = f"""
SELECT st.store_id, m.first_name AS manager_first_name, m.last_name AS manager_last_name, st.last_update,
       l.address, l.address2, l.district, l.city, l.country, CAST(st.last_update AS DATE) AS update_date
FROM stores st JOIN staff m ON st.manager_staff_id = m.staff_id JOIN ({LOCATION_SQL}) l ON st.address_id = l.address_id
WHERE CAST(st.last_update AS DATE) = {_D}
"""

DIM_MOVIE_SQL = f"""
SELECT f.film_id AS movie_id, f.title, f.description, coalesce(g.name, 'unknown') AS language,
       coalesce(CAST(f.release_year AS INTEGER), -1) AS release_year, CAST(f.rental_duration AS INTEGER) AS rental_duration,
       f.rental_rate, coalesce(CAST(f.length AS INTEGER), -1) AS length, f.replacement_cost, f.rating,
       CAST(f.last_update AS DATE) AS last_update,
       coalesce(array_to_string(list_filter(f.special_features, lambda x: x IS NOT NULL), ', '), '') AS special_features,
       f.fulltext
FROM films f LEFT JOIN languages g ON f.language_id = g.language_id
WHERE CAST(f.last_update AS DATE) = {_D}
"""

DIM_MOVIE_COMPAT_SQL = f"""
SELECT f.film_id AS movie_id, f.title, f.description, coalesce(g.name, 'unknow') AS language,
       coalesce(CAST(f.release_year AS INTEGER), -1) AS release_year, CAST(f.rental_duration AS INTEGER) AS rental_duration,
       CAST(f.rental_rate AS FLOAT) AS rental_rate, coalesce(CAST(f.length AS INTEGER), -1) AS length,
       CAST(f.replacement_cost AS FLOAT) AS replacement_cost, TRY_CAST(f.rating AS FLOAT) AS rating,
       CAST(f.last_update AS DATE) AS last_update,
       coalesce(array_to_string(list_filter(f.special_features, lambda x: x IS NOT NULL), ', '), '') AS special_features,
       f.fulltext
FROM films f LEFT JOIN languages g ON f.language_id = g.language_id
WHERE CAST(f.last_update AS DATE) = {_D}
"""


def _sales_sql(day_filter: str, amount: str = "p.amount") -> str:
    return f"""
SELECT r.rental_id AS sale_id, i.film_id AS movie_id, r.customer_id, i.store_id, r.staff_id,
       CAST(year(r.rental_date) AS INTEGER) AS rental_year, CAST(month(r.rental_date) AS INTEGER) AS rental_month,
       CAST(day(r.rental_date) AS INTEGER) AS rental_day,
       CAST(year(r.rental_date) * 10000 + month(r.rental_date) * 100 + day(r.rental_date) AS INTEGER) AS rental_date_id,
       CAST(year(r.return_date) * 10000 + month(r.return_date) * 100 + day(r.return_date) AS INTEGER) AS return_date_id,
       CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100 + day(p.payment_date) AS INTEGER) AS payment_date_id,
       {amount} AS amount
FROM rentals r
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payments) p ON p.rental_id = r.rental_id
WHERE {day_filter}
"""


SALES_FACT_SQL = _sales_sql(f"CAST(r.rental_date AS DATE) = {_D}")
SALES_FACT_COMPAT_SQL = _sales_sql(f"CAST(r.rental_date AS DATE) = {_D}", "CAST(trunc(p.amount) AS INTEGER)")
SALES_FACT_RANGE_SQL = _sales_sql(f"CAST(r.rental_date AS DATE) BETWEEN {_P1} AND {_P2}")

FACT_RESTATEMENT_SQL = _sales_sql(f"""CAST(r.rental_date AS DATE) IN (
    SELECT CAST(r2.rental_date AS DATE) FROM rentals r2 JOIN payments p2 ON p2.rental_id = r2.rental_id
    WHERE CAST(p2.payment_date AS DATE) = DATE '{defaults.ARRIVAL_DAY.isoformat()}'
      AND CAST(r2.rental_date AS DATE) < DATE '{defaults.ARRIVAL_DAY.isoformat()}')""")

DANGLING_DATE_KEYS_SQL = f"""
WITH fact AS ({SALES_FACT_RANGE_SQL}),
keys AS (
  SELECT 'rental_date_id' AS key_column, rental_date_id AS k FROM fact
  UNION ALL SELECT 'return_date_id', return_date_id FROM fact
  UNION ALL SELECT 'payment_date_id', payment_date_id FROM fact),
cols AS (SELECT * FROM (VALUES ('rental_date_id'), ('return_date_id'), ('payment_date_id')) t(key_column))
SELECT cols.key_column,
       count(keys.k) AS rows, count(DISTINCT keys.k) AS keys
FROM cols LEFT JOIN keys ON cols.key_column = keys.key_column
  AND keys.k IS NOT NULL
  AND (keys.k < 17500101 OR keys.k > {int(defaults.PERIOD_LAST.strftime('%Y%m%d'))})
GROUP BY cols.key_column
"""

EXPORT_DIMENSIONS_DELIMITED_SQL = DIM_MOVIE_SQL

INGEST_FULL_LOAD_SQL = f"""
SELECT *, {defaults.RUN_DATE.year} AS exec_year, {defaults.RUN_DATE.month} AS exec_month,
       {defaults.RUN_DATE.day} AS exec_day FROM rentals
"""

INGEST_ALL_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}"
    for t in ("countries", "languages", "cities", "addresses", "customers", "stores",
              "staff", "films", "inventory", "rentals", "payments"))

DIM_DATE_SQL = f"""
SELECT d AS date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year
FROM (SELECT CAST(unnest(generate_series(DATE '1750-01-01', {_D}, INTERVAL 1 DAY)) AS DATE) AS d)
"""

# Columns and types of the former warehouse's tables.
ORIGINAL_COLUMNS = {
    "dim_movie": {"movie_id": "bigint", "title": "string", "description": "string", "language": "string", "release_year": "int",
                  "rental_duration": "int", "rental_rate": "float", "length": "int", "replacement_cost": "float", "rating": "float",
                  "special_features": "string", "fulltext": "string", "last_update": "date"},
    "dim_customer": {"customer_id": "bigint", "first_name": "string", "last_name": "string", "email": "string", "active": "boolean",
                     "address": "string", "address2": "string", "district": "string", "city": "string", "country": "string",
                     "last_update": "timestamp_ntz"},
    "dim_date": {"date": "date", "date_id": "int", "year": "int", "month": "int", "day": "int", "quarter": "int", "day_of_week": "int",
                 "day_of_month": "int", "day_of_year": "int"},
    "dim_staff": {"staff_id": "bigint", "first_name": "string", "last_name": "string", "email": "string", "active": "boolean",
                  "address": "string", "address2": "string", "district": "string", "city": "string", "country": "string",
                  "last_update": "timestamp_ntz"},
    "dim_store": {"store_id": "bigint", "manager_first_name": "string", "manager_last_name": "string", "address": "string",
                  "address2": "string", "district": "string", "city": "string", "country": "string", "last_update": "timestamp_ntz"},
    "sales": {"sale_id": "bigint", "movie_id": "bigint", "customer_id": "bigint", "store_id": "bigint", "staff_id": "bigint",
              "rental_date_id": "int", "return_date_id": "int", "payment_date_id": "int", "amount": "int",
              "rental_year": "int", "rental_month": "int", "rental_day": "int"},
}

_ORIGINAL_MODELS = {"dim_movie": DIM_MOVIE_COMPAT_SQL, "dim_customer": DIM_CUSTOMER_SQL, "dim_staff": DIM_STAFF_SQL, "dim_store": DIM_STORE_SQL,
                    "dim_date": f"SELECT * REPLACE (year AS month, year AS day) FROM ({DIM_DATE_SQL})", "sales": SALES_FACT_COMPAT_SQL}

BUILD_WAREHOUSE_ORIGINAL_LAYOUT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS column_type, "
    f"{column in warehouse.ORIGINAL_TABLES[table]} AS is_partition, count({column}) AS filled, count(DISTINCT {column}) AS distinct_values "
    f"FROM ({_ORIGINAL_MODELS[table]})"
    for table, columns in ORIGINAL_COLUMNS.items() for column, kind in columns.items())
