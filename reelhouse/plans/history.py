"""Jobs over the customer lake table and its version history.

``customer_history`` holds every ingested version of every customer, one
batch per run date, including batches appended twice and versions that
arrived days late. These jobs read it as of a date, find the current
version, build a type-2 dimension with validity ranges, look up the version
valid at each rental, and merge fresh source rows into a current table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import run_date as run_date_col
from reelhouse.operators.versions import as_of_join, latest_by, validity_ranges
from reelhouse.plans import defaults
from reelhouse.session import cut_lineage, work_folder
from reelhouse.sources import lake
from reelhouse.sources.tables import read_source

log = logging.getLogger("reelhouse.history")

CUSTOMER_COLUMNS = ("customer_id", "store_id", "first_name", "last_name", "email", "address_id",
                    "active", "create_date", "last_update")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "customer_history")


def high_water_marks(history: DataFrame, before_run_date: dt.date | None = None) -> DataFrame:
    """One row: latest last_update day, largest customer_id and rows counted."""
    counted = lake.restrict_run_dates(history, before=before_run_date)
    return counted.agg(
        F.max(F.to_date("last_update")).alias("mark_date"),
        F.max("customer_id").alias("mark_id"),
        F.count(F.lit(1)).alias("rows"))


def lake_high_water_marks(spark: SparkSession, root: str, before_run_date: dt.date | None = None) -> DataFrame:
    """The marks an incremental load of the customer lake table would use."""
    return high_water_marks(_history(spark, root), before_run_date)


def lake_read_as_of(spark: SparkSession, root: str, as_of: dt.date = defaults.LAKE_AS_OF) -> DataFrame:
    """The customer lake table as it stood on ``as_of``, without run-date columns."""
    return lake.read_as_of(_history(spark, root), as_of)


def latest_version_per_key(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Newest ingested version of each customer (optionally as of a run date)."""
    return lake.latest_versions(_history(spark, root), "customer_id", "last_update", as_of)


def batch_audit(history: DataFrame) -> DataFrame:
    """Per run date: rows, customers, exact repeats, late versions, newest change."""
    batch = history.withColumn("run_date", run_date_col())
    stats = batch.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.when(F.to_date("last_update") < F.date_sub("run_date", 1), 1)).alias("late_rows"),
        F.max("last_update").alias("max_last_update"))
    distinct_rows = batch.distinct().groupBy("run_date").agg(F.count(F.lit(1)).alias("_distinct"))
    return stats.join(distinct_rows, "run_date").select(
        "run_date", "rows", "customers", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "late_rows", "max_last_update")


def lake_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of every ingested batch of the customer lake table."""
    return batch_audit(_history(spark, root))


def customer_versions(history: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, last_update); the latest run date wins."""
    return latest_by(history, ["customer_id", "last_update"], list(lake.RUN_DATE_COLUMNS)) \
        .drop(*lake.RUN_DATE_COLUMNS)


def dimension_validity_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 customer dimension: each version with its validity interval."""
    versions = customer_versions(_history(spark, root))
    return validity_ranges(versions, "customer_id", "last_update").select(
        *CUSTOMER_COLUMNS, "valid_from", "valid_to", "is_current")


def point_in_time_customer_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Each rental with the customer version valid when it happened."""
    rentals = read_source(spark, root, "rentals").select("rental_id", "customer_id", "rental_date")
    versions = customer_versions(_history(spark, root)).select(
        "customer_id", "last_update", "address_id", "active", "email")
    joined = as_of_join(rentals, versions, "customer_id", "rental_date", "last_update",
                        ["address_id", "active", "email"])
    return joined.select("rental_id", "customer_id", "rental_date",
                         F.col("last_update_matched").alias("version_last_update"),
                         "address_id", "active", "email")


def merge_current(current: DataFrame, incoming: DataFrame, key: str = "customer_id",
                  updated: str = "last_update") -> DataFrame:
    """Upsert ``incoming`` into ``current`` by key, keeping the newer version.

    An incoming row wins when its ``updated`` is not NULL and not older than
    the current row's; keys only in ``incoming`` are inserted and keys only
    in ``current`` stay. Both sides hold one row per key, so the full outer
    join is one-to-one.
    """
    cols = incoming.columns
    cur = current.select(*[F.col(c).alias(f"_c_{c}") for c in cols])
    new = incoming.select(*[F.col(c).alias(f"_n_{c}") for c in cols])
    both = cur.join(new, F.col(f"_c_{key}") == F.col(f"_n_{key}"), "full")
    take_new = F.col(f"_c_{key}").isNull() | (
        F.col(f"_n_{key}").isNotNull() & F.col(f"_n_{updated}").isNotNull()
        & (F.col(f"_c_{updated}").isNull() | (F.col(f"_n_{updated}") >= F.col(f"_c_{updated}"))))
    return both.select(*[F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(f"_c_{c}")).alias(c) for c in cols])


def upsert_current_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the source's customer rows into the lake's current customer table.

    The merged table is written to ``out`` (a new folder by default) and
    returned as read back; merging the same input again gives the same table.
    """
    current = lake.latest_versions(_history(spark, root), "customer_id")
    incoming = read_source(spark, root, "customers").select(*CUSTOMER_COLUMNS)
    merged = merge_current(current.select(*CUSTOMER_COLUMNS), incoming)
    out = out or work_folder(spark, "current_customers")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def deduplicate_lake_table(spark: SparkSession, path: str) -> tuple[int, int]:
    """Rewrite a lake table without whole-row repeats, keeping every batch.

    The distinct rows are checkpointed to the shared checkpoint folder first,
    which cuts the plan's link to ``path`` so the table can be replaced in
    place; every run-date partition holds rows afterwards and is replaced.
    Returns (rows before, rows after); rerunning changes nothing.
    """
    table = spark.read.parquet(path)
    before = table.count()
    distinct = cut_lineage(table.distinct())
    after = lake.rewrite_partitions(distinct, path).rows_written
    log.info("deduplicated %s: %d rows before, %d after", path, before, after)
    return before, after


def source_drift(source: DataFrame, history: DataFrame, key: str = "customer_id", updated: str = "last_update") -> DataFrame:
    """Rows in which a source table differs from its current state in the lake.

    The current state of a key is its lake rows with the greatest ``updated`` and, of these, the latest
    run date; there may be several. One row per key that differs: ``key, status, changed_columns,
    next_load``. status is ``missing`` (not in the lake), ``deleted`` (only there) or ``changed``; a column
    is changed if no current lake row holds the source's value, where NULL equals NULL. next_load tells
    whether the next load by date will fetch the source row.

    Each comparison is one flag per column, combined before the shuffle, so
    repeated lake rows cost nothing. NULL keys are left out.
    """
    columns = source.columns
    version = F.struct(updated, *lake.RUN_DATE_COLUMNS)
    rows = history.where(F.col(key).isNotNull()).withColumn("_version", version)
    newest = rows.groupBy(key).agg(F.max("_version").alias("_newest"))
    current = rows.join(newest, key).where(F.col("_version").eqNullSafe(F.col("_newest")))
    ours = source.where(F.col(key).isNotNull()).select(F.col(key), F.struct(*columns).alias("_ours"))
    both = ours.join(current.select(key, F.struct(*columns).alias("_lake")), key, "full")
    same = {c: F.bool_or(F.col("_ours")[c].eqNullSafe(F.col("_lake")[c])) for c in columns}
    found = both.groupBy(key).agg(
        F.bool_or(F.col("_ours").isNotNull()).alias("_source"), F.bool_or(F.col("_lake").isNotNull()).alias("_known"),
        F.max(F.to_date(F.col("_ours")[updated])).alias("_day"),
        F.filter(F.array(*[F.when(~is_same, F.lit(c)) for c, is_same in same.items()]), lambda c: c.isNotNull()).alias("_changed"))
    mark = history.agg(F.max(F.to_date(updated)), F.count(F.lit(1))).first()
    fetched = F.lit(True) if not mark[1] else F.coalesce(F.col("_day") > F.lit(mark[0]).cast("date"), F.lit(mark[0] is None))
    status = F.when(~F.col("_known"), "missing").when(~F.col("_source"), "deleted").when(F.size("_changed") > 0, "changed")
    changed = F.when(F.col("_known") & F.col("_source"), F.col("_changed")).otherwise(F.array().cast("array<string>"))
    return found.select(key, status.alias("status"), changed.alias("changed_columns"),
                        (F.col("_source") & fetched).alias("next_load")).where("status is not null")


def lake_source_drift(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose source row differs from the lake: changes that loads missed, and deletions they can't see."""
    return source_drift(read_source(spark, root, "customers"), _history(spark, root))


# -- reference SQL (DuckDB) --------------------------------------------------

_SAME = {c: f"bool_or(s.{c} IS NOT DISTINCT FROM l.{c})" for c in CUSTOMER_COLUMNS}

LAKE_SOURCE_DRIFT_SQL = f"""
WITH r AS (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY last_update DESC NULLS LAST,
                                  exec_year DESC, exec_month DESC, exec_day DESC) AS place FROM customer_history),
mark AS (SELECT max(CAST(last_update AS DATE)) AS day FROM customer_history),
d AS (
  SELECT coalesce(s.customer_id, l.customer_id) AS customer_id, bool_or(s.customer_id IS NOT NULL) AS ours,
         bool_or(l.customer_id IS NOT NULL) AS known, max(CAST(s.last_update AS DATE)) AS day,
         list_filter([{", ".join(f"CASE WHEN NOT {same} THEN '{c}' END" for c, same in _SAME.items())}], lambda c: c IS NOT NULL) AS changed
  FROM customers s FULL JOIN (SELECT * FROM r WHERE place = 1) l ON s.customer_id = l.customer_id GROUP BY 1)
SELECT customer_id, CASE WHEN NOT known THEN 'missing' WHEN NOT ours THEN 'deleted' ELSE 'changed' END AS status,
       CASE WHEN known AND ours THEN changed ELSE [] END AS changed_columns, ours AND coalesce(d.day > mark.day, false) AS next_load
FROM d, mark WHERE NOT known OR NOT ours OR len(changed) > 0
"""

LAKE_HIGH_WATER_MARKS_SQL = """
SELECT max(CAST(last_update AS DATE)) AS mark_date, max(customer_id) AS mark_id, count(*) AS rows
FROM customer_history
"""

LAKE_READ_AS_OF_SQL = f"""
SELECT customer_id, store_id, first_name, last_name, email, address_id, active, create_date, last_update
FROM customer_history WHERE make_date(exec_year, exec_month, exec_day) <= DATE '{defaults.LAKE_AS_OF.isoformat()}'
"""

LATEST_VERSION_PER_KEY_SQL = """
SELECT customer_id, store_id, first_name, last_name, email, address_id, active, create_date, last_update
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY last_update DESC NULLS LAST, exec_year DESC, exec_month DESC, exec_day DESC) AS rn
      FROM customer_history) WHERE rn = 1
"""

LAKE_BATCH_AUDIT_SQL = """
WITH b AS (SELECT *, make_date(exec_year, exec_month, exec_day) AS run_date FROM customer_history)
SELECT run_date, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM b b2 WHERE b2.run_date = b.run_date)) AS repeated_rows,
       count(*) FILTER (WHERE CAST(last_update AS DATE) < run_date - INTERVAL 1 DAY) AS late_rows,
       max(last_update) AS max_last_update
FROM b GROUP BY run_date
"""

_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT customer_id, store_id, first_name, last_name, email, address_id, active, create_date, last_update,
         row_number() OVER (PARTITION BY customer_id, last_update
                            ORDER BY exec_year DESC, exec_month DESC, exec_day DESC) AS rn
  FROM customer_history) WHERE rn = 1
"""

DIMENSION_VALIDITY_RANGES_SQL = f"""
WITH c AS ({_VERSIONS_SQL}),
v AS (SELECT customer_id, last_update,
             lead(last_update) OVER (PARTITION BY customer_id ORDER BY last_update) AS valid_to
      FROM (SELECT DISTINCT customer_id, last_update FROM c))
SELECT c.*, c.last_update AS valid_from, v.valid_to, v.valid_to IS NULL AS is_current
FROM c JOIN v ON c.customer_id = v.customer_id AND c.last_update = v.last_update
"""

POINT_IN_TIME_CUSTOMER_RENTALS_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
m AS (
  SELECT r.rental_id, max(v.last_update) AS version_last_update
  FROM rentals r JOIN v ON v.customer_id = r.customer_id AND v.last_update <= r.rental_date GROUP BY r.rental_id)
SELECT r.rental_id, r.customer_id, r.rental_date, m.version_last_update, v.address_id, v.active, v.email
FROM rentals r LEFT JOIN m ON m.rental_id = r.rental_id
LEFT JOIN v ON v.customer_id = r.customer_id AND v.last_update = m.version_last_update
"""

UPSERT_CURRENT_CUSTOMERS_SQL = f"""
WITH cur AS ({LATEST_VERSION_PER_KEY_SQL}),
j AS (
  SELECT c AS cr, n AS nr,
         c.customer_id IS NULL OR (n.customer_id IS NOT NULL AND n.last_update IS NOT NULL
                                   AND (c.last_update IS NULL OR n.last_update >= c.last_update)) AS take_new
  FROM cur c FULL JOIN customers n ON c.customer_id = n.customer_id)
SELECT s.* FROM (SELECT CASE WHEN take_new THEN nr ELSE cr END AS s FROM j)
"""
