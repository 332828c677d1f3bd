"""Structured Streaming jobs over arriving rental, payment and customer files.

Sources are file streams with the declared schemas (never inferred). Every
job keeps its progress and state in a checkpoint folder, so a stopped job
restarted on the same checkpoint resumes where it stopped: file sinks commit
each micro-batch exactly once, and jobs whose result is a running table merge
what changed into the buckets of that table that it belongs to, where a
replayed batch changes nothing. Sessions and overdue alerts, in which one row can undo
others, are rewritten whole from checkpointed state on every trigger.

Each job function takes the session and the folder the files land in, runs
until it has consumed everything available (``availableNow``), and returns
its result as read back from the sink. A deployment calls the same builders
with a continuous trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import minutes_between
from reelhouse.plans.star import sales_columns, sales_for_rentals
from reelhouse.session import work_folder
from reelhouse.sources.lake import RUN_DATE_COLUMNS, open_lake_table
from reelhouse.sources.replacement import finish_replacements, replace_partitions
from reelhouse.sources.running import merge_rows, read_running
from reelhouse.sources.tables import declared_schema, read_source

SESSION_GAP = "30 minutes"
# Tasks that share the rows of one rental day in a micro-batch.
FILES_PER_DAY = 4


def file_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of one table under ``folder`` with its declared schema.

    The table may be single files named after it or folders of part files.
    """
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def run_available(writer, checkpoint: str):
    """Start a query that consumes all available input, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _overwrite_each_trigger(path: str):
    """foreachBatch sink that replaces ``path`` with the batch (complete mode).

    In complete mode each batch is the whole result table computed from
    checkpointed state, so writing it again on a replay gives the same table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _merged(changes: DataFrame, out: str, checkpoint: str, key: list[str], order: tuple[str, ...] = (), mode: str = "update") -> DataFrame:
    """Merge a stream of changed rows into the running table at ``out``; return the table after all input."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_rows(batch, out, key, order, batch=f"{checkpoint}#{batch_id}")
        finally:
            batch.unpersist()

    run_available(changes.writeStream.outputMode(mode).foreachBatch(write), checkpoint)
    return read_running(changes.sparkSession, out, changes.schema)


def _folders(spark, name, out, checkpoint):
    base = work_folder(spark, name)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


# -- landing rentals in the lake ----------------------------------------------

def land_rentals(rentals: DataFrame, lake_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Land rental rows in a lake partitioned by rental day; NULL days go to quarantine.

    Two queries over the same source, each with its own checkpoint and an
    exactly-once file sink: every input row ends up once in exactly one place.
    Each micro-batch is dealt by day and one of a few shares of it first, so a
    day gets few files while a busy day is still written by several tasks.
    """
    dated = (rentals.where(F.col("rental_date").isNotNull())
             .withColumn("rental_day", F.to_date("rental_date"))
             .repartition("rental_day", F.pmod(F.xxhash64("rental_id"), F.lit(FILES_PER_DAY))))
    run_available(dated.writeStream.format("parquet").outputMode("append")
                  .option("path", lake_path).partitionBy("rental_day"), f"{checkpoint}/lake")
    undated = rentals.where(F.col("rental_date").isNull())
    run_available(undated.writeStream.format("parquet").outputMode("append")
                  .option("path", quarantine_path), f"{checkpoint}/quarantine")


def stream_rentals_to_lake(spark: SparkSession, root: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Arriving rentals landed in the lake by rental day, resuming exactly once."""
    out, checkpoint = _folders(spark, "stream_rentals_lake", out, checkpoint)
    land_rentals(file_stream(spark, root, "rentals"), f"{out}/rentals", f"{out}/quarantine", checkpoint)
    return spark.read.parquet(f"{out}/rentals")


# -- payments -------------------------------------------------------------------

def stream_payments_dedup(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Each payment emitted once, however far apart its copies arrive.

    The seen payment ids live in checkpointed state (use the RocksDB state
    store for large histories); the file sink commits each batch once.
    """
    out, checkpoint = _folders(spark, "stream_payments_dedup", out, checkpoint)
    distinct = file_stream(spark, root, "payments").dropDuplicates(["payment_id"])
    run_available(distinct.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out)


def _rental_stores(spark: SparkSession, root: str) -> DataFrame:
    inventory = read_source(spark, root, "inventory").select("inventory_id", "store_id")
    return (read_source(spark, root, "rentals").select("rental_id", "inventory_id")
            .join(inventory, "inventory_id", "left").select("rental_id", "store_id"))


def hourly_store_revenue(payments: DataFrame, rental_stores: DataFrame) -> DataFrame:
    """Distinct payments per store and hour of payment_date, as a streaming aggregate."""
    distinct = payments.dropDuplicates(["payment_id"])
    located = distinct.join(rental_stores, "rental_id", "left")
    return (located.groupBy(F.window("payment_date", "1 hour"), "store_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("revenue"))
            .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                    "store_id", "payments", "revenue"))


def stream_hourly_store_revenue(spark: SparkSession, root: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Hourly revenue per store over the payment stream; late payments still count."""
    out, checkpoint = _folders(spark, "stream_hourly_revenue", out, checkpoint)
    result = hourly_store_revenue(file_stream(spark, root, "payments"), _rental_stores(spark, root))
    return _merged(result, out, checkpoint, ["window_start", "store_id"])


# -- customers ------------------------------------------------------------------

CUSTOMER_COLUMNS = ("customer_id", "store_id", "first_name", "last_name", "email", "address_id",
                    "active", "create_date", "last_update")


def stream_customer_upsert(spark: SparkSession, root: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Current customer table maintained from the stream of ingested versions.

    The greatest (last_update, run date) wins whatever order batches arrive
    in, so an older version arriving late never overwrites a newer one. The stream itself keeps no state.
    """
    out, checkpoint = _folders(spark, "stream_customer_upsert", out, checkpoint)
    versions = file_stream(spark, root, "customer_history").where("customer_id is not null")
    return _merged(versions, out, checkpoint, ["customer_id"], ("last_update", *RUN_DATE_COLUMNS), mode="append").select(*CUSTOMER_COLUMNS)


# -- joins and sessions ---------------------------------------------------------

def match_rentals_payments(rentals: DataFrame, payments: DataFrame, within: str = "30 minutes",
                           lateness: str | None = None) -> DataFrame:
    """Stream-stream join of rentals to payments taken within ``within`` after them.

    Without ``lateness`` the join keeps all rows in state and is exact over
    the whole streams; with it, watermarks bound the state and rows later
    than ``lateness`` are dropped.
    """
    r = rentals.select("rental_id", "rental_date")
    p = payments.select(F.col("rental_id").alias("paid_rental_id"), "payment_id", "payment_date", "amount")
    if lateness:
        r = r.withWatermark("rental_date", lateness)
        p = p.withWatermark("payment_date", lateness)
    cond = ((F.col("paid_rental_id") == F.col("rental_id"))
            & (F.col("payment_date") >= F.col("rental_date"))
            & (F.col("payment_date") <= F.col("rental_date") + F.expr(f"INTERVAL {within}")))
    joined = r.join(p, cond).dropDuplicates(["payment_id"])
    return joined.select("rental_id", "payment_id", "rental_date", "payment_date", "amount",
                         minutes_between("payment_date", "rental_date").alias("minutes"))


def stream_rental_payment_match(spark: SparkSession, root: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Rentals matched to the payments taken within thirty minutes after them."""
    out, checkpoint = _folders(spark, "stream_rental_payment_match", out, checkpoint)
    result = match_rentals_payments(file_stream(spark, root, "rentals"), file_stream(spark, root, "payments"))
    run_available(result.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.parquet(out)


def staff_sessions(rentals: DataFrame) -> DataFrame:
    """Sessions per staff member: rentals no more than 30 minutes apart."""
    dated = rentals.where(F.col("rental_date").isNotNull())
    grouped = dated.groupBy("staff_id", F.session_window("rental_date", SESSION_GAP)).agg(
        F.min("rental_date").alias("session_start"), F.max("rental_date").alias("_last"),
        F.count(F.lit(1)).alias("rentals"))
    return grouped.select("staff_id", "session_start",
                          (F.col("_last") + F.expr(f"INTERVAL {SESSION_GAP}")).alias("session_end"), "rentals")


def stream_staff_sessions(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Working sessions per staff member from the rental stream."""
    out, checkpoint = _folders(spark, "stream_staff_sessions", out, checkpoint)
    result = staff_sessions(file_stream(spark, root, "rentals"))
    run_available(result.writeStream.outputMode("complete").foreachBatch(_overwrite_each_trigger(out)), checkpoint)
    return spark.read.parquet(out)


def open_rentals_per_store(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Running count of copies out per store from rental (+1) and return (-1) events."""
    events = rentals.select("inventory_id", F.explode(F.array(
        F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("delta")),
        F.when(F.col("return_date").isNotNull(),
               F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("delta"))),
    )).alias("e")).where(F.col("e").isNotNull()).select("inventory_id", "e.at", "e.delta")
    located = events.join(inventory.select("inventory_id", "store_id").where(F.col("store_id").isNotNull()),
                          "inventory_id")
    return located.groupBy("store_id").agg(F.sum("delta").cast("long").alias("open_rentals"),
                                            F.max("at").alias("last_event"))


def stream_store_open_rentals(spark: SparkSession, root: str, out: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Copies currently out per store, kept up to date by the rental stream."""
    out, checkpoint = _folders(spark, "stream_open_rentals", out, checkpoint)
    result = open_rentals_per_store(file_stream(spark, root, "rentals"), read_source(spark, root, "inventory"))
    return _merged(result, out, checkpoint, ["store_id"])


# -- overdue alerts ---------------------------------------------------------------

def newest_rentals(rentals: DataFrame) -> DataFrame:
    """The newest row of each rental seen so far, and when it changed.

    Rows may arrive in any order and any time late: state holds one row a
    rental and drops none (use the RocksDB state store for large histories).
    """
    changed = F.greatest("last_update", "rental_date")
    row = F.struct("customer_id", "inventory_id", "rental_date", "return_date", changed.alias("changed"))
    return (rentals.where(F.col("rental_date").isNotNull()).groupBy("rental_id")
            .agg(F.max_by(row, F.struct(changed, "return_date")).alias("r")).select("rental_id", "r.*"))


def overdue_at_clock(newest: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Rentals whose copy wasn't back by its due time, as far as the stream's clock has come.

    The clock is the latest change among all rows, so a rental entered long
    after its due time is overdue at once, and one returned in time never is.
    """
    clock = newest.agg(F.max("changed").alias("clock"))
    copies = inventory.select("inventory_id", "film_id", "store_id")
    days = films.select("film_id", F.col("rental_duration").cast("int").alias("days"))
    due = F.timestamp_add("DAY", F.col("days"), F.col("rental_date"))
    return (newest.join(copies, "inventory_id").join(days, "film_id").withColumn("due", due).join(F.broadcast(clock))
            .where((F.col("due") < F.col("clock")) & (F.col("return_date").isNull() | (F.col("return_date") > F.col("due"))))
            .select("rental_id", "customer_id", "store_id", "due", "return_date"))


def stream_overdue_alerts(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Alerts for copies not back within their film's rental duration, as time passes on the rental stream."""
    out, checkpoint = _folders(spark, "stream_overdue_alerts", out, checkpoint)
    inventory, films = read_source(spark, root, "inventory"), read_source(spark, root, "films")

    def write(batch: DataFrame, batch_id: int) -> None:
        overdue_at_clock(batch, inventory, films).write.mode("overwrite").parquet(out)

    newest = newest_rentals(file_stream(spark, root, "rentals"))
    run_available(newest.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(out)


# -- the sales fact ---------------------------------------------------------------

def rentals_with_payments(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Every rental seen so far with all its distinct payments, whichever came first.

    State holds one row a rental id (use the RocksDB state store for large
    histories). Payments wait there, however long, until their rental arrives.
    """
    rental = F.struct("rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update")
    paid = F.struct("payment_id", "payment_date", "amount")
    events = (rentals.select("rental_id", rental.alias("rental")).unionByName(payments.select("rental_id", paid.alias("payment")), allowMissingColumns=True)
              .where(F.col("rental_id").isNotNull()))
    version = F.when(F.col("rental").isNotNull(), F.struct("rental.last_update", "rental.return_date"))
    state = events.groupBy("rental_id").agg(F.max_by("rental", version).alias("rental"), F.collect_set("payment").alias("payments"))
    return state.where(F.col("rental.rental_date").isNotNull())


def publish_sales(changed: DataFrame, inventory: DataFrame, path: str) -> None:
    """Replace the sales of the changed rentals in the fact at ``path``, which is partitioned by rental day.

    ``changed`` has each rental once with all its payments, so publishing it again
    gives the same table. Only the days of these rentals are rewritten. A rental's day never changes.
    """
    spark, days = changed.sparkSession, ("rental_year", "rental_month", "rental_day")
    copies = inventory.select("inventory_id", "film_id", "store_id")
    pairs = changed.select("rental_id", "rental.*", F.explode_outer("payments").alias("p")).select("*", "p.*").dropDuplicates(["rental_id", "payment_id"])
    sales = sales_columns(pairs.join(copies, "inventory_id", "left"))
    finish_replacements(spark, path)
    held = open_lake_table(spark, path)
    if held is not None:
        day = F.make_date(*days)
        touched = [r[0] for r in changed.select(F.to_date("rental.rental_date")).distinct().collect()]
        kept = held.where(day.isin(touched)).join(changed.select(F.col("rental_id").alias("sale_id")), "sale_id", "left_anti")
        sales = sales.unionByName(kept)
    replace_partitions(sales, path, days)


def stream_sales_fact(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales fact kept current from arriving rentals and payments; a late payment reaches its earlier rental day."""
    out, checkpoint = _folders(spark, "stream_sales_fact", out, checkpoint)
    inventory = read_source(spark, root, "inventory")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                publish_sales(batch, inventory, out)
        finally:
            batch.unpersist()

    changed = rentals_with_payments(*(file_stream(spark, root, name, max_files_per_trigger) for name in ("rentals", "payments")))
    run_available(changed.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    tables = {name: spark.createDataFrame([], declared_schema(name)) for name in ("rentals", "payments", "inventory")}
    schema = sales_for_rentals(tables, tables["rentals"]).schema
    return spark.read.schema(schema).parquet(out).select(*schema.names)


# -- reference SQL (DuckDB): each stream's final result over its whole input --

STREAM_RENTALS_TO_LAKE_SQL = """
SELECT *, CAST(rental_date AS DATE) AS rental_day FROM rentals WHERE rental_date IS NOT NULL
"""

STREAM_PAYMENTS_DEDUP_SQL = "SELECT DISTINCT * FROM payments"

STREAM_HOURLY_STORE_REVENUE_SQL = """
SELECT date_trunc('hour', p.payment_date) AS window_start, i.store_id, count(*) AS payments, sum(p.amount) AS revenue
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN rentals r ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
"""

STREAM_CUSTOMER_UPSERT_SQL = """
SELECT customer_id, store_id, first_name, last_name, email, address_id, active, create_date, last_update
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY last_update DESC NULLS LAST, exec_year DESC, exec_month DESC, exec_day DESC) AS rn
      FROM customer_history) WHERE rn = 1
"""

STREAM_RENTAL_PAYMENT_MATCH_SQL = """
SELECT r.rental_id, p.payment_id, r.rental_date, p.payment_date, p.amount,
       date_diff('microsecond', r.rental_date, p.payment_date) / 60000000.0 AS minutes
FROM rentals r JOIN (SELECT DISTINCT * FROM payments) p ON p.rental_id = r.rental_id
 AND p.payment_date >= r.rental_date AND p.payment_date <= r.rental_date + INTERVAL 30 MINUTE
"""

STREAM_STAFF_SESSIONS_SQL = """
WITH g AS (
  SELECT staff_id, rental_date,
         CASE WHEN lag(rental_date) OVER w IS NULL
                OR rental_date - lag(rental_date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM rentals WHERE rental_date IS NOT NULL WINDOW w AS (PARTITION BY staff_id ORDER BY rental_date)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY staff_id ORDER BY rental_date, starts DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT staff_id, min(rental_date) AS session_start, max(rental_date) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS rentals
FROM s GROUP BY staff_id, session
"""

STREAM_STORE_OPEN_RENTALS_SQL = """
WITH e AS (SELECT inventory_id, rental_date AS at, 1 AS delta FROM rentals
           UNION ALL SELECT inventory_id, return_date, -1 FROM rentals WHERE return_date IS NOT NULL)
SELECT i.store_id, sum(e.delta) AS open_rentals, max(e.at) AS last_event
FROM e JOIN inventory i ON e.inventory_id = i.inventory_id WHERE i.store_id IS NOT NULL GROUP BY i.store_id
"""

STREAM_SALES_FACT_SQL = """
SELECT r.rental_id AS sale_id, i.film_id AS movie_id, r.customer_id, i.store_id, r.staff_id,
       year(r.rental_date) AS rental_year, month(r.rental_date) AS rental_month, day(r.rental_date) AS rental_day,
       CAST(strftime(r.rental_date, '%Y%m%d') AS INTEGER) AS rental_date_id, CAST(strftime(r.return_date, '%Y%m%d') AS INTEGER) AS return_date_id,
       CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS payment_date_id, p.amount
FROM rentals r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN (SELECT DISTINCT ON (payment_id) * FROM payments) p ON p.rental_id = r.rental_id
WHERE r.rental_date IS NOT NULL
"""
