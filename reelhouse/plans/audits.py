"""Audits and validation of the source tables, before any job trusts them.

Inner joins drop rows silently, payments arrive twice, e-mails and titles
repeat under different spellings, and stores point at managers elsewhere.
These jobs count, tag and set such rows aside instead of losing them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.columns import email_key, title_key
from reelhouse.operators.quality import (
    column_profile, first_failing, key_match_counts, schema_check_rows, union_all,
)
from reelhouse.operators.scans import running
from reelhouse.plans import star
from reelhouse.session import work_folder
from reelhouse.sources.tables import (
    SOURCE_TABLES, Tables, declared_columns, declared_schema, read_source, read_source_as_stored,
)

log = logging.getLogger("reelhouse.audits")

# References between source tables: child table, child column, parent
# table, parent key.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("addresses", "city_id", "cities", "city_id"),
    ("cities", "country_id", "countries", "country_id"),
    ("customers", "address_id", "addresses", "address_id"),
    ("staff", "address_id", "addresses", "address_id"),
    ("stores", "address_id", "addresses", "address_id"),
    ("stores", "manager_staff_id", "staff", "staff_id"),
    ("films", "language_id", "languages", "language_id"),
    ("inventory", "film_id", "films", "film_id"),
    ("rentals", "inventory_id", "inventory", "inventory_id"),
    ("rentals", "customer_id", "customers", "customer_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
)

PROFILED_TABLES = SOURCE_TABLES + ("customer_history",)


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables.from_folder(spark, root)


def unmatched_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL keys and dangling keys for every reference between sources."""
    tables = _tables(spark, root)
    parts = [key_match_counts(tables[child], col, tables[parent], pcol).select(
        F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
        F.lit(parent).alias("parent_table"), "rows", "null_keys", "unmatched")
        for child, col, parent, pcol in REFERENCES]
    return union_all(parts)


def deduplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment_id; copies read twice are identical, so any is kept."""
    return star.distinct_payments(read_source(spark, root, "payments"))


def tag_payments(tables) -> DataFrame:
    """Distinct payments with the first failing check as ``reason``."""
    payments = star.distinct_payments(tables["payments"])
    rentals = tables["rentals"].select("rental_id", F.col("rental_date").alias("_rental_date"),
                                       F.lit(True).alias("_known"))
    joined = payments.join(rentals, "rental_id", "left")
    reason = first_failing([
        ("no_rental", F.col("rental_id").isNull()),
        ("unknown_rental", F.col("_known").isNull()),
        ("before_rental", F.col("payment_date") < F.col("_rental_date")),
    ])
    return joined.select(*payments.columns, reason.alias("reason"))


def tag_rentals(tables) -> DataFrame:
    """Rentals with the first failing check as ``reason``."""
    rentals = tables["rentals"]
    copies = tables["inventory"].select("inventory_id", F.lit(True).alias("_copy"))
    people = tables["customers"].select("customer_id", F.lit(True).alias("_person"))
    joined = rentals.join(copies, "inventory_id", "left").join(people, "customer_id", "left")
    reason = first_failing([
        ("no_inventory", F.col("inventory_id").isNull()),
        ("unknown_inventory", F.col("_copy").isNull()),
        ("unknown_customer", F.col("_person").isNull()),
        ("returned_before_rented", F.col("return_date") < F.col("rental_date")),
    ])
    return joined.select(*rentals.columns, reason.alias("reason"))


def write_quarantine(df: DataFrame, out: str) -> DataFrame:
    """Write tagged rows once, split into ``outcome=clean`` and ``outcome=quarantined``.

    Each outcome folder is a table of its own. Returns the count per reason,
    read back from what was written.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    df.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    written = df.sparkSession.read.parquet(out)
    return written.groupBy("outcome", "reason").agg(F.count(F.lit(1)).alias("rows"))


def _quarantine(spark, tagged, name, out):
    out = out or work_folder(spark, name)
    counts = write_quarantine(tagged, out)
    for row in counts.collect():
        log.info("%s: %s %s = %d rows", name, row["outcome"], row["reason"], row["rows"])
    return spark.read.parquet(out).drop("outcome").select(*tagged.columns)


def quarantine_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tag distinct payments as clean or quarantined, and write both sets."""
    return _quarantine(spark, tag_payments(_tables(spark, root)), "quarantine_payments", out)


def quarantine_rentals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tag rentals as clean or quarantined, and write both sets."""
    return _quarantine(spark, tag_rentals(_tables(spark, root)), "quarantine_rentals", out)


CHECK_SCHEMA = "table_name string, column_name string, expected_type string, found_type string, ok boolean"


def source_schema_check(spark: SparkSession, root: str, names=PROFILED_TABLES) -> DataFrame:
    """Declared against found column names and types of source tables, all twelve by default.

    Reads only the Parquet footers, never the data.
    """
    rows = []
    for name in names:
        rows += schema_check_rows(name, declared_schema(name), read_source_as_stored(spark, root, name).schema)
    return spark.createDataFrame(rows, CHECK_SCHEMA)


class SchemaMismatch(ValueError):
    """A source table does not have its declared columns and types."""


def require_schemas(found: Mapping[str, StructType]) -> None:
    """Stop a job before any write when a table's columns or types differ from their declaration."""
    bad = [r for name, schema in found.items() for r in schema_check_rows(name, declared_schema(name), schema) if not r[4]]
    if bad:
        raise SchemaMismatch("; ".join(f"{table}.{column}: expected {want}, found {got}" for table, column, want, got, _ in bad))


def require_declared_schemas(spark: SparkSession, root: str, names=PROFILED_TABLES) -> None:
    """Stop before any write when a source table in a folder differs from its declaration."""
    require_schemas({name: read_source_as_stored(spark, root, name).schema for name in names})


def source_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of every source table."""
    return union_all([column_profile(read_source(spark, root, n), n) for n in PROFILED_TABLES])


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Normalised e-mail addresses shared by two or more customer accounts."""
    customers = read_source(spark, root, "customers").select("customer_id", email_key("email").alias("email_key"))
    return (customers.where(F.col("email_key").isNotNull()).groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("accounts") >= 2))


def film_title_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Normalised titles carried by two or more films, with their ids and years."""
    films = read_source(spark, root, "films").select("film_id", "release_year", title_key("title").alias("title_key"))
    return (films.groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("films"), F.array_sort(F.collect_list("film_id")).alias("film_ids"),
                 F.array_sort(F.collect_set("release_year")).alias("years"))
            .where(F.col("films") >= 2))


def store_manager_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose manager is missing, unknown, attached elsewhere or inactive."""
    tables = _tables(spark, root)
    managers = tables["staff"].select(F.col("staff_id").alias("manager_staff_id"),
                                      F.col("store_id").alias("manager_store_id"),
                                      F.col("active").alias("_active"), F.lit(True).alias("_exists"))
    joined = tables["stores"].join(managers, "manager_staff_id", "left")
    problem = first_failing([
        ("no_manager", F.col("manager_staff_id").isNull()),
        ("unknown_manager", F.col("_exists").isNull()),
        ("manager_elsewhere", F.col("manager_store_id").isNull() | (F.col("manager_store_id") != F.col("store_id"))),
        ("manager_inactive", ~F.col("_active")),
    ])
    return (joined.select("store_id", "manager_staff_id", "manager_store_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def payment_customer_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments by a customer other than the renter, per renting customer."""
    tables = _tables(spark, root)
    renters = tables["rentals"].select("rental_id", F.col("customer_id").alias("renter"))
    odd = (star.distinct_payments(tables["payments"]).join(renters, "rental_id")
           .where(F.col("customer_id") != F.col("renter")))
    return odd.groupBy(F.col("renter").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"),
        F.countDistinct("customer_id").alias("payers"))


# Return time of a copy that never came back, later than any real one.
NEVER = "TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'"


def overlapping_rentals(rentals: DataFrame) -> DataFrame:
    """Rentals of a copy that was still out: how many earlier ones, and since when the first of them.

    Returns ``rental_id, inventory_id, rental_date, still_out, out_since``. A copy's earlier rentals are those
    with a smaller (rental_date, rental_id); one is still out without a return, or with one after the
    rental in question. Rentals without a copy or a date are ignored.

    No two rentals of a copy are paired. Each rental becomes events on the
    copy's time line: its start counts one more copy out, its return one less.
    The first rental still out is, at any time, one that comes back later than
    all before it. It takes over when the last of those is back, or at
    its own start if that is later, so it is known from the latest return so far.
    """
    back = F.coalesce("return_date", F.expr(NEVER))
    rented = rentals.where("inventory_id is not null and rental_date is not null").select(
        "inventory_id", "rental_id", "rental_date", F.when(back > F.col("rental_date"), back).alias("back"))
    known = running(rented, "inventory_id", ["rental_date", "rental_id"], {"all_back": ("max", "back")})

    takes_over = F.col("back") > F.coalesce("all_back", F.col("rental_date"))
    waits = F.col("all_back") >= F.col("rental_date")
    start = F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("is_start"), F.when(F.col("back").isNotNull(), 1).otherwise(0).alias("out"),
                     F.when(takes_over & ~F.coalesce(waits, F.lit(False)), F.col("rental_date")).alias("since"))
    end = F.struct(F.col("back").alias("at"), F.lit(0).alias("is_start"), F.lit(-1).alias("out"), F.lit(None).cast("timestamp_ntz").alias("since"))
    turn = F.struct(F.col("all_back").alias("at"), F.lit(0).alias("is_start"), F.lit(0).alias("out"), F.col("rental_date").alias("since"))
    events = F.filter(F.array(start, F.when(F.col("back") < F.expr(NEVER), end), F.when(takes_over & waits, turn)), lambda e: e.isNotNull())
    line = running(known.select("inventory_id", "rental_id", F.inline(events)), "inventory_id", ["at", "is_start", "rental_id"],
                   {"still_out": ("sum", "out"), "out_since": ("last", "since")})
    return line.where("is_start = 1 and still_out > 0").select(
        "rental_id", "inventory_id", F.col("at").alias("rental_date"), F.col("still_out").cast("long").alias("still_out"), "out_since")


def copies_rented_while_out(spark: SparkSession, root: str) -> DataFrame:
    """Rentals of copies that an earlier customer had not returned: missed returns or wrongly entered copies."""
    return overlapping_rentals(read_source(spark, root, "rentals"))


# -- reference SQL (DuckDB) ----------------------------------------------------

COPIES_RENTED_WHILE_OUT_SQL = """
SELECT r.rental_id, r.inventory_id, r.rental_date, count(*) AS still_out, min(e.rental_date) AS out_since
FROM rentals r JOIN rentals e ON e.inventory_id = r.inventory_id
 AND (e.rental_date < r.rental_date OR e.rental_date = r.rental_date AND e.rental_id < r.rental_id)
 AND (e.return_date IS NULL OR e.return_date > r.rental_date)
GROUP BY r.rental_id, r.inventory_id, r.rental_date
"""

UNMATCHED_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, count(*) AS rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_keys, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)) AS unmatched "
    f"FROM {c}"
    for c, col, p, pcol in REFERENCES)

DEDUPLICATE_PAYMENTS_SQL = "SELECT DISTINCT * FROM payments"

QUARANTINE_PAYMENTS_SQL = """
SELECT p.*, CASE WHEN p.rental_id IS NULL THEN 'no_rental'
                 WHEN r.rental_id IS NULL THEN 'unknown_rental'
                 WHEN p.payment_date < r.rental_date THEN 'before_rental' END AS reason
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN rentals r ON p.rental_id = r.rental_id
"""

QUARANTINE_RENTALS_SQL = """
SELECT r.*, CASE WHEN r.inventory_id IS NULL THEN 'no_inventory'
                 WHEN i.inventory_id IS NULL THEN 'unknown_inventory'
                 WHEN c.customer_id IS NULL THEN 'unknown_customer'
                 WHEN r.return_date < r.rental_date THEN 'returned_before_rented' END AS reason
FROM rentals r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN customers c ON r.customer_id = c.customer_id
"""


def _profile_sql() -> str:
    parts = []
    for name in PROFILED_TABLES:
        for c in declared_columns(name):
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {name}")
    return " UNION ALL ".join(parts)


SOURCE_TABLE_PROFILE_SQL = _profile_sql()

DUPLICATE_CUSTOMER_EMAILS_SQL = """
WITH k AS (SELECT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key FROM customers)
SELECT email_key, count(*) AS accounts, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(*) >= 2
"""

FILM_TITLE_DUPLICATES_SQL = """
WITH k AS (SELECT film_id, release_year, upper(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS title_key FROM films)
SELECT title_key, count(*) AS films, list_sort(list(film_id)) AS film_ids,
       list_sort(list(DISTINCT release_year) FILTER (WHERE release_year IS NOT NULL)) AS years
FROM k GROUP BY title_key HAVING count(*) >= 2
"""

STORE_MANAGER_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT s.store_id, s.manager_staff_id, m.store_id AS manager_store_id,
         CASE WHEN s.manager_staff_id IS NULL THEN 'no_manager'
              WHEN m.staff_id IS NULL THEN 'unknown_manager'
              WHEN m.store_id IS NULL OR m.store_id <> s.store_id THEN 'manager_elsewhere'
              WHEN m.active = false THEN 'manager_inactive' END AS problem
  FROM stores s LEFT JOIN staff m ON s.manager_staff_id = m.staff_id) WHERE problem IS NOT NULL
"""

PAYMENT_CUSTOMER_MISMATCH_SQL = """
SELECT r.customer_id, count(*) AS payments, sum(p.amount) AS amount, count(DISTINCT p.customer_id) AS payers
FROM (SELECT DISTINCT * FROM payments) p JOIN rentals r ON p.rental_id = r.rental_id
WHERE p.customer_id <> r.customer_id GROUP BY r.customer_id
"""

