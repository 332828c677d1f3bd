"""Business reports over the rental chain's source tables.

Each report is a function of the Spark session and the source folder, with
keyword parameters defaulting to :mod:`reelhouse.plans.defaults`. The plans
share three habits that keep them balanced at scale:

* payments read twice are removed once, on ``payment_id``, before use;
* large tables are aggregated to the grain of the smaller side *before* a
  join, so a hot key (the house account holds about a tenth of rentals and
  payments) meets the join as one pre-aggregated row, not millions;
* ranking and running windows are partitioned by bounded groups (a store's
  films, a store's days in one year), never by an unbounded key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import (
    falls_on, hours_between, micros_between, month_start, strip_edges, wall_clock, week_start,
)
from reelhouse.operators.ranking import rank_within
from reelhouse.operators.windows import previous_in_key
from reelhouse.plans import defaults, star
from reelhouse.sources.tables import Tables

_MICROS_PER_DAY = 86_400_000_000
MONEY = "decimal(15,2)"


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.from_folder(spark, root)


def _payments(tables) -> DataFrame:
    return star.distinct_payments(tables["payments"])


def _rental_store(tables) -> DataFrame:
    """rental_id with the store and film of its inventory copy (NULL if unmatched)."""
    inventory = tables["inventory"].select("inventory_id", "store_id", "film_id")
    return (tables["rentals"].select("rental_id", "inventory_id")
            .join(inventory, "inventory_id", "left").drop("inventory_id"))


def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)


# -- revenue ------------------------------------------------------------------

def daily_store_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, rentals and payments per store and rental day of a sales fact."""
    return fact.groupBy("store_id", "rental_date_id").agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.countDistinct("sale_id").alias("rentals"),
        F.count("amount").alias("payments"))


def store_daily_revenue(spark: SparkSession, root: str, first: dt.date = defaults.PERIOD_FIRST,
                        last: dt.date = defaults.PERIOD_LAST) -> DataFrame:
    """What each store earned on each rental day of ``[first, last]``."""
    return daily_store_revenue(star.sales_fact(_tables(spark, root), first, last))


def monthly_revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by store and payment month, with per-store subtotals and a total.

    One ``ROLLUP`` aggregation; ``grouping()`` tells a subtotal from a NULL
    store. Payments are reduced to (rental, month) sums before they meet the
    rental-to-store lookup.
    """
    tables = _tables(spark, root)
    per_rental = (_payments(tables)
                  .groupBy("rental_id", month_start("payment_date").alias("month"))
                  .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    stores = _rental_store(tables).select("rental_id", "store_id")
    joined = per_rental.join(stores, "rental_id", "left")
    rolled = joined.rollup("store_id", "month").agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.sum("n").alias("payments"),
        F.grouping("store_id").alias("_gs"), F.grouping("month").alias("_gm"))
    level = (F.when((F.col("_gs") == 1) & (F.col("_gm") == 1), "total")
             .when(F.col("_gm") == 1, "store").otherwise("store_month"))
    return rolled.select(level.alias("level"), "store_id", "month", "revenue", "payments")


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, payments and paying customers by the payer's country and city.

    Payments are summed per customer first, so the house account's many
    payments reach the location join as a single row.
    """
    tables = _tables(spark, root)
    per_customer = _payments(tables).groupBy("customer_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    homes = tables["customers"].select("customer_id", "address_id")
    places = star.location(tables).select("address_id", "country", "city")
    located = (per_customer.join(homes, "customer_id", "left")
               .join(places, "address_id", "left"))
    return located.groupBy("country", "city").agg(
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.sum("n").alias("payments"),
        F.count("customer_id").alias("customers"))


def running_revenue_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per store with a running year-to-date total.

    The running window is partitioned by store and year: at most 366 rows
    per group, whatever the data size.
    """
    tables = _tables(spark, root)
    per_rental_day = (_payments(tables)
                      .groupBy("rental_id", F.to_date("payment_date").alias("day"))
                      .agg(F.sum("amount").alias("amount")))
    stores = _rental_store(tables).select("rental_id", "store_id").where(F.col("store_id").isNotNull())
    daily = (per_rental_day.join(stores, "rental_id")
             .groupBy("store_id", "day").agg(F.sum("amount").cast(MONEY).alias("revenue")))
    ytd = (Window.partitionBy("store_id", F.year("day")).orderBy("day")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("store_id", "day", "revenue",
                        F.sum("revenue").over(ytd).cast("decimal(25,2)").alias("ytd_revenue"))


def revenue_by_rating_language(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and revenue by normalised film rating and language."""
    tables = _tables(spark, root)
    films = tables["films"].select(
        "film_id", "language_id", F.upper(strip_edges("rating")).alias("rating"))
    languages = tables["languages"].select("language_id", F.rtrim("name").alias("language"))
    catalogue = (films.join(languages, "language_id", "left")
                 .select("film_id", "rating", F.coalesce("language", F.lit(star.UNKNOWN_LANGUAGE)).alias("language")))
    paid = _payments(tables).groupBy("rental_id").agg(F.sum("amount").alias("amount"))
    per_film = (_rental_store(tables).where(F.col("film_id").isNotNull())
                .join(paid, "rental_id", "left")
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals"), F.sum("amount").alias("amount")))
    return (per_film.join(catalogue, "film_id")
            .groupBy("rating", "language")
            .agg(F.sum("rentals").alias("rentals"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue")))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per month: rentals paid and unpaid, money for them, and orphan payments."""
    tables = _tables(spark, root)
    payments = _payments(tables)
    per_rental = payments.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.sum("amount").alias("amount"))
    rentals = tables["rentals"].select("rental_id", month_start("rental_date").alias("month"))
    rental_side = (rentals.join(per_rental, "rental_id", "left")
                   .groupBy("month").agg(
                       F.count(F.lit(1)).alias("rentals"),
                       F.count("amount").alias("paid_rentals"),
                       F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount_for_rentals")))
    orphan_side = (payments.join(tables["rentals"].select("rental_id"), "rental_id", "left_anti")
                   .groupBy(month_start("payment_date").alias("month"))
                   .agg(F.count(F.lit(1)).alias("orphan_payments")))
    both = rental_side.join(orphan_side, "month", "full")
    return both.select(
        "month",
        F.coalesce("rentals", F.lit(0)).alias("rentals"),
        F.coalesce("paid_rentals", F.lit(0)).alias("paid_rentals"),
        (F.coalesce("rentals", F.lit(0)) - F.coalesce("paid_rentals", F.lit(0))).alias("unpaid_rentals"),
        F.coalesce("amount_for_rentals", _zero_money()).alias("amount_for_rentals"),
        F.coalesce("orphan_payments", F.lit(0)).alias("orphan_payments"))


def payment_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Payments and money by whole days between rental and payment (floored)."""
    tables = _tables(spark, root)
    rentals = tables["rentals"].where(F.col("rental_date").isNotNull()).select("rental_id", "rental_date")
    lagged = _payments(tables).join(rentals, "rental_id").select(
        F.floor(micros_between("payment_date", "rental_date") / F.lit(_MICROS_PER_DAY)).cast("int").alias("lag_days"),
        "amount")
    return lagged.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount"))


# -- customers and staff ---------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer account: rentals, first and last rental, payments and total paid."""
    tables = _tables(spark, root)
    rentals = tables["rentals"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental"))
    paid = _payments(tables).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_paid"))
    out = (tables["customers"].select("customer_id")
           .join(rentals, "customer_id", "left").join(paid, "customer_id", "left"))
    return out.select(
        "customer_id", F.coalesce("rentals", F.lit(0)).alias("rentals"), "first_rental", "last_rental",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("total_paid", F.lit(0)).cast(MONEY).alias("total_paid"))


def customer_spend_rank_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by total spend within their home store (1, 1, 3 on ties)."""
    tables = _tables(spark, root)
    spend = _payments(tables).groupBy("customer_id").agg(F.sum("amount").alias("spend"))
    scored = (tables["customers"].select("customer_id", "store_id")
              .join(spend, "customer_id", "left")
              .select("customer_id", "store_id", F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend")))
    return rank_within(scored, "store_id", "spend", "spend_rank").select(
        "customer_id", "store_id", "spend", "spend_rank")


def staff_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Payments taken and rentals handled per staff member and month."""
    tables = _tables(spark, root)
    taken = _payments(tables).groupBy("staff_id", month_start("payment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    handled = tables["rentals"].where(F.col("rental_date").isNotNull()).groupBy(
        "staff_id", month_start("rental_date").alias("month")).agg(F.count(F.lit(1)).alias("rentals"))
    staff = tables["staff"].select("staff_id", "store_id")
    both = taken.join(handled, ["staff_id", "month"], "full").join(staff, "staff_id", "left")
    return both.select(
        "staff_id", "month", "store_id",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"),
        F.coalesce("rentals", F.lit(0)).alias("rentals"))


def customer_rental_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours since each customer's previous rental, per rental.

    Uses the previous-row operator, which spreads the house account's rentals
    over sorted ranges instead of giving them all to one task.
    """
    rentals = _tables(spark, root)["rentals"].where(F.col("rental_date").isNotNull()).select(
        "rental_id", "customer_id", "rental_date")
    linked = previous_in_key(rentals, "customer_id", ["rental_date", "rental_id"], ["rental_date", "rental_id"])
    return linked.select(
        "rental_id", "customer_id", "rental_date",
        F.col("previous_rental_id"),
        hours_between("rental_date", "previous_rental_date").alias("gap_hours"))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers whose first rental fell in a month, how many rented in each later month."""
    rentals = _tables(spark, root)["rentals"].where(F.col("rental_date").isNotNull())
    active_months = rentals.select("customer_id", month_start("rental_date").alias("month")).distinct()
    cohorts = active_months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active_months.join(cohorts, "customer_id")
               .select("cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"),
                       "customer_id"))
    active = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    return (active.join(sizes, "cohort")
            .select("cohort", "month_offset", "active", "cohort_size",
                    (F.col("active") / F.col("cohort_size")).cast("double").alias("retention")))


# -- films and inventory -------------------------------------------------------------

def top_films_per_store(spark: SparkSession, root: str, first: dt.date = defaults.PERIOD_FIRST,
                        last: dt.date = defaults.PERIOD_LAST, k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each store over rental days ``[first, last]``.

    Counts are aggregated per (store, film) before ranking, so each ranking
    group holds at most one store's catalogue.
    """
    tables = _tables(spark, root)
    rentals = tables["rentals"].where(falls_on("rental_date", first, last)).select("inventory_id")
    inventory = tables["inventory"].select("inventory_id", "store_id", "film_id")
    counts = rentals.join(inventory, "inventory_id").groupBy("store_id", "film_id").agg(
        F.count(F.lit(1)).alias("rentals"))
    order = Window.partitionBy("store_id").orderBy(F.col("rentals").desc(), F.col("film_id").asc())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("store_id", "film_id", "rentals", F.col("rank").cast("int").alias("rank")))


def film_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rentals per film with the change from the film's previous calendar week."""
    tables = _tables(spark, root)
    rentals = tables["rentals"].where(F.col("rental_date").isNotNull()).select(
        "inventory_id", week_start("rental_date").alias("week"))
    inventory = tables["inventory"].select("inventory_id", "film_id")
    weekly = rentals.join(inventory, "inventory_id").groupBy("film_id", "week").agg(
        F.count(F.lit(1)).alias("rentals"))
    before = weekly.select("film_id", F.date_add("week", 7).alias("week"), F.col("rentals").alias("previous"))
    out = weekly.join(before, ["film_id", "week"], "left")
    prev = F.coalesce("previous", F.lit(0))
    return out.select("film_id", "week", "rentals", prev.alias("previous"),
                      (F.col("rentals") - prev).alias("change"))


def _returned_rentals(tables) -> DataFrame:
    rentals = tables["rentals"].where(
        F.col("rental_date").isNotNull() & F.col("return_date").isNotNull()
        & (F.col("return_date") >= F.col("rental_date")))
    return rentals.select("rental_id", "inventory_id", hours_between("return_date", "rental_date").alias("hours"))


def rental_duration_by_film(spark: SparkSession, root: str) -> DataFrame:
    """Actual rental length per film against its allowed rental duration."""
    tables = _tables(spark, root)
    inventory = tables["inventory"].select("inventory_id", "film_id")
    films = tables["films"].select("film_id", F.col("rental_duration").cast("int").alias("allowed_days"))
    rows = _returned_rentals(tables).join(inventory, "inventory_id").join(films, "film_id")
    late = (F.col("hours") > F.col("allowed_days") * 24).cast("double")
    return rows.groupBy("film_id", "allowed_days").agg(
        F.count(F.lit(1)).alias("returned_rentals"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
        F.avg(late).alias("late_share"),
    ).select("film_id", "returned_rentals", "avg_hours", "max_hours", "allowed_days", "late_share")


def special_feature_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Films carrying each special feature and rentals of those films."""
    tables = _tables(spark, root)
    features = tables["films"].select(
        "film_id", F.explode(F.array_distinct(F.filter("special_features", lambda x: x.isNotNull()))).alias("feature"))
    per_film = (_rental_store(tables).where(F.col("film_id").isNotNull())
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals")))
    return (features.join(per_film, "film_id", "left")
            .groupBy("feature").agg(F.count(F.lit(1)).alias("films"),
                                    F.coalesce(F.sum("rentals"), F.lit(0)).alias("rentals")))


def search_tokens(fulltext: F.Column) -> F.Column:
    """Tokens of a ``'token':positions`` search document, in entry order."""
    return F.regexp_extract_all(fulltext, F.lit("'([^']*)':"), 1)


def fulltext_search(spark: SparkSession, root: str, words=defaults.SEARCH_WORDS) -> DataFrame:
    """Films whose search document holds every query word, ranked by hits."""
    wanted = sorted({w.lower() for w in words})
    if not wanted:
        raise ValueError("give at least one search word")
    films = _tables(spark, root)["films"].select("film_id", "title", search_tokens(F.col("fulltext")).alias("t"))
    matches_all = F.lit(True)
    for w in wanted:
        matches_all = matches_all & F.array_contains("t", w)
    hits = F.size(F.filter("t", lambda x: x.isin(wanted))).cast("int")
    return films.where(matches_all).select("film_id", "title", hits.alias("hits")).orderBy(
        F.col("hits").desc(), "film_id")


def overdue_rentals(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Rentals kept past their film's allowed duration, as of a point in time."""
    tables = _tables(spark, root)
    at = wall_clock(as_of)
    rentals = tables["rentals"].where(F.col("rental_date").isNotNull() & (F.col("rental_date") <= at))
    inventory = tables["inventory"].select("inventory_id", "film_id")
    films = tables["films"].select("film_id", "rental_duration")
    rows = rentals.join(inventory, "inventory_id").join(films, "film_id").select(
        "rental_id", "customer_id", "return_date",
        F.timestamp_add("DAY", F.col("rental_duration").cast("int"), F.col("rental_date")).alias("due"))
    returned = F.col("return_date").isNotNull() & (F.col("return_date") <= at)
    end = F.when(returned, F.col("return_date")).otherwise(at)
    overdue = (returned & (F.col("return_date") > F.col("due"))) | (~returned & (F.col("due") < at))
    return rows.where(overdue).select(
        "rental_id", "customer_id", "due", returned.alias("returned"),
        F.floor(micros_between(end, "due") / F.lit(_MICROS_PER_DAY)).cast("int").alias("days_overdue"))


def outstanding_rentals(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Copies out with customers at a point in time, per store."""
    tables = _tables(spark, root)
    at = wall_clock(as_of)
    out = tables["rentals"].where(
        (F.col("rental_date") <= at) & (F.col("return_date").isNull() | (F.col("return_date") > at)))
    inventory = tables["inventory"].select("inventory_id", "store_id")
    return (out.join(inventory, "inventory_id", "left").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("out_rentals"),
        F.countDistinct("inventory_id").alias("out_copies"),
        F.min("rental_date").alias("oldest_out")))


def inventory_utilization_daily(spark: SparkSession, root: str, first: dt.date = defaults.PERIOD_FIRST,
                                last: dt.date = defaults.PERIOD_LAST) -> DataFrame:
    """Share of each store's copies rented on each day of ``[first, last]``.

    The store-by-day grid is generated per store with ``sequence`` (no join
    to build it), then meets the per-(store, day) distinct copy counts.
    """
    tables = _tables(spark, root)
    inventory = tables["inventory"].select("inventory_id", "store_id")
    copies = inventory.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("copies"))
    grid = copies.select("store_id", "copies",
                         F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    rented = (tables["rentals"].where(falls_on("rental_date", first, last))
              .select("inventory_id", F.to_date("rental_date").alias("day"))
              .join(inventory, "inventory_id")
              .groupBy("store_id", "day").agg(F.countDistinct("inventory_id").alias("rented_copies")))
    out = grid.join(rented, ["store_id", "day"], "left")
    n = F.coalesce("rented_copies", F.lit(0))
    return out.select("store_id", "day", "copies", n.alias("rented_copies"),
                      (n / F.col("copies")).cast("double").alias("utilization"))


# -- reference SQL (DuckDB) ------------------------------------------------------

_P1 = f"DATE '{defaults.PERIOD_FIRST.isoformat()}'"
_P2 = f"DATE '{defaults.PERIOD_LAST.isoformat()}'"
_AS_OF = f"TIMESTAMP '{defaults.AS_OF.isoformat(sep=' ')}'"
_PAY = "(SELECT DISTINCT * FROM payments)"

STORE_DAILY_REVENUE_SQL = f"""
WITH fact AS (
  SELECT r.rental_id AS sale_id, i.store_id,
         CAST(year(r.rental_date) * 10000 + month(r.rental_date) * 100 + day(r.rental_date) AS INTEGER) AS rental_date_id,
         p.amount
  FROM rentals r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN {_PAY} p ON p.rental_id = r.rental_id
  WHERE CAST(r.rental_date AS DATE) BETWEEN {_P1} AND {_P2})
SELECT store_id, rental_date_id, sum(amount) AS revenue, count(DISTINCT sale_id) AS rentals, count(amount) AS payments
FROM fact GROUP BY store_id, rental_date_id
"""

MONTHLY_REVENUE_ROLLUP_SQL = f"""
WITH p AS (
  SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.amount
  FROM {_PAY} p LEFT JOIN rentals r ON p.rental_id = r.rental_id LEFT JOIN inventory i ON r.inventory_id = i.inventory_id)
SELECT CASE WHEN grouping(store_id) = 1 AND grouping(month) = 1 THEN 'total'
            WHEN grouping(month) = 1 THEN 'store' ELSE 'store_month' END AS level,
       store_id, month, sum(amount) AS revenue, count(*) AS payments
FROM p GROUP BY ROLLUP (store_id, month)
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT l.country, l.city, sum(p.amount) AS revenue, count(*) AS payments, count(DISTINCT p.customer_id) AS customers
FROM {_PAY} p LEFT JOIN customers c ON p.customer_id = c.customer_id
LEFT JOIN (SELECT a.address_id, ci.city, k.country FROM addresses a JOIN cities ci ON a.city_id = ci.city_id
           JOIN countries k ON ci.country_id = k.country_id) l ON c.address_id = l.address_id
GROUP BY l.country, l.city
"""

RUNNING_REVENUE_PER_STORE_SQL = f"""
WITH d AS (
  SELECT i.store_id, CAST(p.payment_date AS DATE) AS day, sum(p.amount) AS revenue
  FROM {_PAY} p JOIN rentals r ON p.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE i.store_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, day, revenue,
       sum(revenue) OVER (PARTITION BY store_id, year(day) ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM d
"""

REVENUE_BY_RATING_LANGUAGE_SQL = f"""
WITH rf AS (
  SELECT r.rental_id, upper(regexp_replace(f.rating, '^\\s+|\\s+$', '', 'g')) AS rating,
         coalesce(rtrim(g.name), 'unknown') AS language
  FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
  LEFT JOIN languages g ON f.language_id = g.language_id),
pr AS (SELECT rental_id, sum(amount) AS amount FROM {_PAY} GROUP BY rental_id)
SELECT rating, language, count(*) AS rentals, coalesce(sum(pr.amount), 0) AS revenue
FROM rf LEFT JOIN pr ON rf.rental_id = pr.rental_id GROUP BY rating, language
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH pr AS (SELECT rental_id, sum(amount) AS amount FROM {_PAY} WHERE rental_id IS NOT NULL GROUP BY rental_id),
rs AS (
  SELECT CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*) AS rentals,
         count(pr.rental_id) AS paid_rentals, coalesce(sum(pr.amount), 0) AS amount_for_rentals
  FROM rentals r LEFT JOIN pr ON r.rental_id = pr.rental_id GROUP BY 1),
os AS (
  SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, count(*) AS orphan_payments
  FROM {_PAY} p WHERE p.rental_id IS NULL OR p.rental_id NOT IN (SELECT rental_id FROM rentals) GROUP BY 1)
SELECT coalesce(rs.month, os.month) AS month, coalesce(rentals, 0) AS rentals, coalesce(paid_rentals, 0) AS paid_rentals,
       coalesce(rentals, 0) - coalesce(paid_rentals, 0) AS unpaid_rentals,
       coalesce(amount_for_rentals, 0) AS amount_for_rentals, coalesce(orphan_payments, 0) AS orphan_payments
FROM rs FULL JOIN os ON rs.month = os.month
"""

PAYMENT_LAG_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(date_diff('microsecond', r.rental_date, p.payment_date) / 86400000000.0) AS INTEGER) AS lag_days,
       count(*) AS payments, sum(p.amount) AS amount
FROM {_PAY} p JOIN rentals r ON p.rental_id = r.rental_id WHERE r.rental_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT c.customer_id, coalesce(r.rentals, 0) AS rentals, r.first_rental, r.last_rental,
       coalesce(p.payments, 0) AS payments, coalesce(p.total_paid, 0) AS total_paid
FROM customers c
LEFT JOIN (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental, max(rental_date) AS last_rental
           FROM rentals GROUP BY 1) r ON c.customer_id = r.customer_id
LEFT JOIN (SELECT customer_id, count(*) AS payments, sum(amount) AS total_paid FROM {_PAY} GROUP BY 1) p
  ON c.customer_id = p.customer_id
"""

CUSTOMER_SPEND_RANK_PER_STORE_SQL = f"""
WITH s AS (
  SELECT c.customer_id, c.store_id, coalesce(p.spend, 0) AS spend
  FROM customers c LEFT JOIN (SELECT customer_id, sum(amount) AS spend FROM {_PAY} GROUP BY 1) p
  ON c.customer_id = p.customer_id)
SELECT customer_id, store_id, spend, CAST(rank() OVER (PARTITION BY store_id ORDER BY spend DESC) AS INTEGER) AS spend_rank
FROM s
"""

STAFF_MONTHLY_PERFORMANCE_SQL = f"""
WITH p AS (SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
                  sum(amount) AS amount FROM {_PAY} GROUP BY 1, 2),
r AS (SELECT staff_id, CAST(date_trunc('month', rental_date) AS DATE) AS month, count(*) AS rentals
      FROM rentals WHERE rental_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT coalesce(p.staff_id, r.staff_id) AS staff_id, coalesce(p.month, r.month) AS month,
             coalesce(payments, 0) AS payments, coalesce(amount, 0) AS amount, coalesce(rentals, 0) AS rentals
      FROM p FULL JOIN r ON p.staff_id = r.staff_id AND p.month = r.month)
SELECT b.staff_id, b.month, s.store_id, b.payments, b.amount, b.rentals
FROM b LEFT JOIN staff s ON b.staff_id = s.staff_id
"""

CUSTOMER_RENTAL_GAPS_SQL = """
SELECT rental_id, customer_id, rental_date,
       lag(rental_id) OVER w AS previous_rental_id,
       date_diff('microsecond', lag(rental_date) OVER w, rental_date) / 3600000000.0 AS gap_hours
FROM rentals WHERE rental_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month
           FROM rentals WHERE rental_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS month_offset, count(*) AS active
      FROM m JOIN c ON m.customer_id = c.customer_id GROUP BY 1, 2)
SELECT a.cohort, a.month_offset, a.active, s.cohort_size, a.active / s.cohort_size AS retention
FROM a JOIN s ON a.cohort = s.cohort
"""

TOP_FILMS_PER_STORE_SQL = f"""
WITH c AS (
  SELECT i.store_id, i.film_id, count(*) AS rentals
  FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE CAST(r.rental_date AS DATE) BETWEEN {_P1} AND {_P2} GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rentals DESC, film_id) AS rank FROM c)
SELECT store_id, film_id, rentals, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 10
"""

FILM_WEEKLY_TREND_SQL = """
WITH w AS (
  SELECT i.film_id, CAST(date_trunc('week', r.rental_date) AS DATE) AS week, count(*) AS rentals
  FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id WHERE r.rental_date IS NOT NULL GROUP BY 1, 2)
SELECT w.film_id, w.week, w.rentals, coalesce(p.rentals, 0) AS previous, w.rentals - coalesce(p.rentals, 0) AS change
FROM w LEFT JOIN w p ON p.film_id = w.film_id AND p.week = w.week - INTERVAL 7 DAY
"""

RENTAL_DURATION_BY_FILM_SQL = """
WITH r AS (
  SELECT i.film_id, CAST(f.rental_duration AS INTEGER) AS allowed_days,
         date_diff('microsecond', r.rental_date, r.return_date) / 3600000000.0 AS hours
  FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
  WHERE r.rental_date IS NOT NULL AND r.return_date IS NOT NULL AND r.return_date >= r.rental_date)
SELECT film_id, count(*) AS returned_rentals, avg(hours) AS avg_hours, max(hours) AS max_hours, allowed_days,
       avg(CASE WHEN hours > 24 * allowed_days THEN 1.0 ELSE 0.0 END) AS late_share
FROM r GROUP BY film_id, allowed_days
"""

SPECIAL_FEATURE_RENTALS_SQL = """
WITH ff AS (SELECT DISTINCT film_id, unnest(special_features) AS feature FROM films),
fr AS (SELECT i.film_id, count(*) AS rentals FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1)
SELECT feature, count(*) AS films, coalesce(sum(fr.rentals), 0) AS rentals
FROM ff LEFT JOIN fr ON ff.film_id = fr.film_id WHERE feature IS NOT NULL GROUP BY feature
"""

_WORDS = ", ".join(f"'{w.lower()}'" for w in sorted({w.lower() for w in defaults.SEARCH_WORDS}))
FULLTEXT_SEARCH_SQL = f"""
WITH t AS (SELECT film_id, title, regexp_extract_all(fulltext, '''([^'']*)'':', 1) AS tokens FROM films)
SELECT film_id, title, CAST(len(list_filter(tokens, lambda x: x IN ({_WORDS}))) AS INTEGER) AS hits
FROM t WHERE {" AND ".join(f"list_contains(tokens, {w})" for w in _WORDS.split(", "))}
"""

OVERDUE_RENTALS_SQL = f"""
WITH r AS (
  SELECT r.rental_id, r.customer_id, r.return_date,
         r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) AS due,
         (r.return_date IS NOT NULL AND r.return_date <= {_AS_OF}) AS returned
  FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON i.film_id = f.film_id
  WHERE r.rental_date IS NOT NULL AND r.rental_date <= {_AS_OF})
SELECT rental_id, customer_id, due, returned,
       CAST(floor(date_diff('microsecond', due, CASE WHEN returned THEN return_date ELSE {_AS_OF} END) / 86400000000.0) AS INTEGER) AS days_overdue
FROM r WHERE (returned AND return_date > due) OR (NOT returned AND due < {_AS_OF})
"""

OUTSTANDING_RENTALS_SQL = f"""
SELECT i.store_id, count(*) AS out_rentals, count(DISTINCT r.inventory_id) AS out_copies, min(r.rental_date) AS oldest_out
FROM rentals r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE r.rental_date <= {_AS_OF} AND (r.return_date IS NULL OR r.return_date > {_AS_OF})
GROUP BY i.store_id
"""

INVENTORY_UTILIZATION_DAILY_SQL = f"""
WITH c AS (SELECT store_id, count(*) AS copies FROM inventory WHERE store_id IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series({_P1}, {_P2}, INTERVAL 1 DAY)) AS DATE) AS day),
u AS (SELECT i.store_id, CAST(r.rental_date AS DATE) AS day, count(DISTINCT r.inventory_id) AS rented_copies
      FROM rentals r JOIN inventory i ON r.inventory_id = i.inventory_id
      WHERE CAST(r.rental_date AS DATE) BETWEEN {_P1} AND {_P2} GROUP BY 1, 2)
SELECT c.store_id, d.day, c.copies, coalesce(u.rented_copies, 0) AS rented_copies,
       coalesce(u.rented_copies, 0) / c.copies AS utilization
FROM c CROSS JOIN d LEFT JOIN u ON u.store_id = c.store_id AND u.day = d.day
"""
