"""Audits and validation against reference SQL, at sf0.01 and on odd rows."""

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import audits
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

NAMES = ["unmatched_key_audit", "deduplicate_payments", "quarantine_payments", "quarantine_rentals",
         "source_table_profile", "duplicate_customer_emails", "film_title_duplicates",
         "store_manager_consistency", "payment_customer_mismatch", "copies_rented_while_out"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_audit_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(getattr(audits, name)(spark, root), duck(root), getattr(audits, name.upper() + "_SQL"))


def test_schema_check_passes_on_declared_tables(spark, sf001):
    rows = audits.source_schema_check(spark, sf001).collect()
    assert rows and all(r["ok"] for r in rows)
    audits.require_declared_schemas(spark, sf001)


def test_schema_check_reports_missing_changed_and_extra_columns(spark, sf001, scratch):
    root = scratch
    for name in audits.PROFILED_TABLES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "stores":
            df = df.drop("address_id").withColumn("store_id", F.col("store_id").cast("int")) \
                   .withColumn("Extra", F.lit(1))
        df.write.parquet(f"{root}/{name}.parquet")
    bad = {(r["column_name"], r["expected_type"], r["found_type"])
           for r in audits.source_schema_check(spark, root).collect() if not r["ok"]}
    assert bad == {("address_id", "bigint", None), ("store_id", "bigint", "int"), ("Extra", None, "int")}
    with pytest.raises(audits.SchemaMismatch):
        audits.require_declared_schemas(spark, root)


def test_quarantine_writes_both_outcomes(spark, sf001, scratch):
    out = f"{scratch}/q"
    audits.quarantine_rentals(spark, sf001, out=out)
    clean = spark.read.parquet(f"{out}/outcome=clean")
    held = spark.read.parquet(f"{out}/outcome=quarantined")
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert held.where(F.col("reason").isNull()).count() == 0
    assert clean.count() + held.count() == spark.read.parquet(f"{sf001}/rentals.parquet").count()
