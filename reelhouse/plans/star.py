"""The rental star schema: five dimensions and the sales fact.

Each model is a function from source DataFrames to one DataFrame. The day
filter on the driving table runs before any join, so it is pushed into the
Parquet scan, and every lookup is narrowed to the columns the model needs.
Models take a day range ``[first, last]``; a daily build passes one day, and
dimensions of all rows that the driving table has take None.

``compat=True`` reproduces the legacy warehouse layout's values where
those were lossy: 32-bit float prices, rating parsed as a float, the
misspelled language default, and amounts truncated to whole numbers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import (
    as_flag, date_key, falls_on, join_array, with_default,
)

# Default language name for a film whose language is unknown; the second
# value is the legacy layout's spelling, kept for compatibility.
UNKNOWN_LANGUAGE = "unknown"
UNKNOWN_LANGUAGE_COMPAT = "unknow"

# First day of the calendar dimension.
CALENDAR_START = dt.date(1750, 1, 1)

LOCATION_COLUMNS = ("address", "address2", "district", "city", "country")


def location(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flattened postal location per address.

    An address whose city, or whose city's country, is null or unknown is
    absent. Keys are unique in all three tables, so address_id stays unique.
    """
    addresses = tables["addresses"].select("address_id", "address", "address2", "district", "city_id")
    cities = tables["cities"].select("city_id", "city", "country_id")
    countries = tables["countries"].select("country_id", "country")
    return (addresses.join(cities, "city_id")
            .join(countries, "country_id")
            .select("address_id", *LOCATION_COLUMNS))


def _changed(df: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """The rows last changed on the day(s); all rows without a first day."""
    return df if first is None else df.where(falls_on("last_update", first, last))


def _with_location(df: DataFrame, tables, how: str = "left") -> DataFrame:
    return df.join(location(tables), "address_id", how)


def dim_customer(tables, first: dt.date | None, last: dt.date | None = None, compat: bool = False) -> DataFrame:
    """Customers changed on the day(s), with their location and an active flag.

    A customer without a location row gets all five location columns NULL.
    ``update_date`` is the change day, the table's partition column.
    """
    changed = _changed(tables["customers"], first, last).select(
        "customer_id", "first_name", "last_name", "email", "address_id", "active", "last_update")
    out = _with_location(changed, tables).select(
        "customer_id", "first_name", "last_name", "email",
        as_flag("active").alias("active"), *LOCATION_COLUMNS, "last_update")
    return out if compat else out.withColumn("update_date", F.to_date("last_update"))


def dim_staff(tables, first: dt.date | None, last: dt.date | None = None, compat: bool = False) -> DataFrame:
    """Staff members changed on the day(s), with their location."""
    changed = _changed(tables["staff"], first, last).select(
        "staff_id", "first_name", "last_name", "email", "address_id", "active", "last_update")
    out = _with_location(changed, tables).select(
        "staff_id", "first_name", "last_name", "email",
        as_flag("active").alias("active"), *LOCATION_COLUMNS, "last_update")
    return out if compat else out.withColumn("update_date", F.to_date("last_update"))


def dim_store(tables, first: dt.date | None, last: dt.date | None = None, compat: bool = False) -> DataFrame:
    """Stores changed on the day(s) that have both a manager and a location.

    The store's own address gives the location, not the manager's.
    """
    changed = _changed(tables["stores"], first, last).select(
        "store_id", "manager_staff_id", "address_id", "last_update")
    managers = tables["staff"].select(
        F.col("staff_id").alias("manager_staff_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"))
    out = (changed.join(managers, "manager_staff_id")
           .join(location(tables), "address_id")
           .select("store_id", "manager_first_name", "manager_last_name", "last_update", *LOCATION_COLUMNS))
    return out if compat else out.withColumn("update_date", F.to_date("last_update"))


def dim_movie(tables, first: dt.date | None, last: dt.date | None = None, compat: bool = False) -> DataFrame:
    """Films changed on the day(s), with language name, defaults and flat features.

    ``last_update`` becomes the change day and is the partition column.
    """
    films = _changed(tables["films"], first, last)
    languages = tables["languages"].select("language_id", F.col("name").alias("_language"))
    joined = films.join(languages, "language_id", "left")
    default = UNKNOWN_LANGUAGE_COMPAT if compat else UNKNOWN_LANGUAGE
    if compat:
        rate = F.col("rental_rate").cast("float")
        cost = F.col("replacement_cost").cast("float")
        rating = F.expr("try_cast(rating AS FLOAT)")
    else:
        rate = F.col("rental_rate").cast("decimal(4,2)")
        cost = F.col("replacement_cost").cast("decimal(5,2)")
        rating = F.col("rating")
    return joined.select(
        F.col("film_id").alias("movie_id"),
        "title",
        "description",
        with_default("_language", default).alias("language"),
        with_default(F.col("release_year").cast("int"), -1).alias("release_year"),
        F.col("rental_duration").cast("int").alias("rental_duration"),
        rate.alias("rental_rate"),
        with_default(F.col("length").cast("int"), -1).alias("length"),
        cost.alias("replacement_cost"),
        rating.alias("rating"),
        F.to_date("last_update").alias("last_update"),
        join_array("special_features").alias("special_features"),
        "fulltext",
    )


def calendar(spark: SparkSession, last: dt.date, first: dt.date = CALENDAR_START,
             compat: bool = False) -> DataFrame:
    """One row per day from ``first`` to ``last`` with its key and date parts.

    ``compat=True`` repeats the legacy layout's defect of storing the year in the
    month and day columns.
    """
    days = (last - first).days + 1
    base = spark.range(max(days, 0)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    d = F.col("date")
    month = F.year(d) if compat else F.month(d)
    day = F.year(d) if compat else F.dayofmonth(d)
    return base.select(
        d,
        date_key(d).alias("date_id"),
        F.year(d).alias("year"),
        month.alias("month"),
        day.alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
    )


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment: rows read twice repeat exactly, key included."""
    return payments.dropDuplicates(["payment_id"])


def sales_fact(tables, first: dt.date, last: dt.date | None = None, compat: bool = False) -> DataFrame:
    """Rentals made on the day(s), one row per distinct payment of each.

    An unpaid rental gives one row with NULL payment columns. Customer and
    staff come from the rental, movie and store through inventory (NULL when
    unmatched).
    """
    rentals = tables["rentals"].where(falls_on("rental_date", first, last))
    return sales_for_rentals(tables, rentals, compat)


def sales_for_rentals(tables, rentals: DataFrame, compat: bool = False) -> DataFrame:
    """Sales fact rows of a chosen set of rentals.

    Payments are first narrowed to those rentals with a semi-join, then
    de-duplicated on (rental_id, payment_id): that key is co-partitioned
    with the join on rental_id, so narrowing, de-duplication and the final
    join share one shuffle of the payments.
    """
    rentals = rentals.select(
        "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id")
    inventory = tables["inventory"].select("inventory_id", "film_id", "store_id")
    payments = (tables["payments"].select("payment_id", "rental_id", "amount", "payment_date")
                .join(rentals.select("rental_id"), "rental_id", "left_semi"))
    paid = payments.dropDuplicates(["rental_id", "payment_id"]).drop("payment_id")
    return sales_columns(rentals.join(inventory, "inventory_id", "left").join(paid, "rental_id", "left"), compat)


def sales_columns(joined: DataFrame, compat: bool = False) -> DataFrame:
    """The sales fact's columns from rentals joined to their copies and payments."""
    amount = F.col("amount").cast("int") if compat else F.col("amount").cast("decimal(5,2)")
    return joined.select(
        F.col("rental_id").alias("sale_id"),
        F.col("film_id").alias("movie_id"),
        "customer_id",
        "store_id",
        "staff_id",
        F.year("rental_date").alias("rental_year"),
        F.month("rental_date").alias("rental_month"),
        F.dayofmonth("rental_date").alias("rental_day"),
        date_key("rental_date").alias("rental_date_id"),
        date_key("return_date").alias("return_date_id"),
        date_key("payment_date").alias("payment_date_id"),
        amount.alias("amount"),
    )
