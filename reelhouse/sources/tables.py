"""Source tables of the rental chain's operational database.

The declared schemas below are the agreement between the operational database
and every job: names and Spark types, in source column order. Sources are read
from a folder holding one Parquet dataset per table, ``<root>/<name>.parquet``,
or from the lake (see :mod:`reelhouse.sources.lake`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column names and types of the eleven source tables and the online rentals, in source order.
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "countries": {"country_id": "BIGINT", "country": "STRING", "last_update": "TIMESTAMP_NTZ"},
    "languages": {"language_id": "BIGINT", "name": "STRING", "last_update": "TIMESTAMP_NTZ"},
    "cities": {"city_id": "BIGINT", "city": "STRING", "country_id": "BIGINT", "last_update": "TIMESTAMP_NTZ"},
    "addresses": {"address_id": "BIGINT", "address": "STRING", "address2": "STRING", "district": "STRING", "city_id": "BIGINT",
                  "postal_code": "STRING", "phone": "STRING", "last_update": "TIMESTAMP_NTZ"},
    "customers": {"customer_id": "BIGINT", "store_id": "BIGINT", "first_name": "STRING", "last_name": "STRING",
                  "email": "STRING", "address_id": "BIGINT", "active": "INT", "create_date": "DATE",
                  "last_update": "TIMESTAMP_NTZ"},
    "stores": {"store_id": "BIGINT", "manager_staff_id": "BIGINT", "address_id": "BIGINT", "last_update": "TIMESTAMP_NTZ"},
    "staff": {"staff_id": "BIGINT", "first_name": "STRING", "last_name": "STRING", "email": "STRING", "address_id": "BIGINT",
              "store_id": "BIGINT", "active": "BOOLEAN", "username": "STRING", "last_update": "TIMESTAMP_NTZ"},
    "films": {"film_id": "BIGINT", "title": "STRING", "description": "STRING", "release_year": "INT", "language_id": "BIGINT",
              "original_language_id": "BIGINT", "rental_duration": "SMALLINT", "rental_rate": "DECIMAL(4,2)",
              "length": "SMALLINT", "replacement_cost": "DECIMAL(5,2)", "rating": "STRING",
              "special_features": "ARRAY<STRING>", "fulltext": "STRING", "last_update": "TIMESTAMP_NTZ"},
    "inventory": {"inventory_id": "BIGINT", "film_id": "BIGINT", "store_id": "BIGINT", "last_update": "TIMESTAMP_NTZ"},
    "rentals": {"rental_id": "BIGINT", "rental_date": "TIMESTAMP_NTZ", "inventory_id": "BIGINT", "customer_id": "BIGINT",
                "return_date": "TIMESTAMP_NTZ", "staff_id": "BIGINT", "last_update": "TIMESTAMP_NTZ"},
    "payments": {"payment_id": "BIGINT", "customer_id": "BIGINT", "staff_id": "BIGINT", "rental_id": "BIGINT",
                 "amount": "DECIMAL(5,2)", "payment_date": "TIMESTAMP_NTZ"},
    "online_rentals": {"online_rental_id": "BIGINT", "customer_id": "BIGINT", "film_id": "BIGINT",
                       "rented_at": "TIMESTAMP_NTZ"},
}
# The customer lake table adds the run date of each batch.
SOURCE_COLUMNS["customer_history"] = SOURCE_COLUMNS["customers"] | {"exec_year": "INT", "exec_month": "INT", "exec_day": "INT"}

# The eleven tables the daily build reads, in load order.
SOURCE_TABLES: tuple[str, ...] = (
    "countries", "languages", "cities", "addresses", "customers", "stores",
    "staff", "films", "inventory", "rentals", "payments",
)

# Business key of each source table; payments repeat exact copies of a key.
PRIMARY_KEYS: dict[str, str] = {
    "countries": "country_id", "languages": "language_id", "cities": "city_id",
    "addresses": "address_id", "customers": "customer_id", "stores": "store_id",
    "staff": "staff_id", "films": "film_id", "inventory": "inventory_id",
    "rentals": "rental_id", "payments": "payment_id",
}


def declared_ddl(name: str) -> str:
    return ", ".join(f"{column} {kind}" for column, kind in SOURCE_COLUMNS[name].items())


def declared_schema(name: str) -> StructType:
    """Declared schema of a source table as a ``StructType``."""
    return StructType.fromDDL(declared_ddl(name))


def declared_columns(name: str) -> list[str]:
    """Declared column names of a source table, in order; needs no session."""
    return list(SOURCE_COLUMNS[name])


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table stored as ``<root>/<name>.parquet``.

    Declared tables are read with their declared schema, so no job is spent
    inferring it from file footers and a job sees the columns it was written
    for; :func:`read_source_as_stored` reads the files' own schema.
    """
    reader = spark.read
    if name in SOURCE_COLUMNS:
        reader = reader.schema(declared_ddl(name))
    return reader.parquet(source_path(root, name))


def read_source_as_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with the schema stored in its files."""
    return spark.read.parquet(source_path(root, name))


class Tables(Mapping):
    """Lazily opened named DataFrames: ``tables["rentals"]``.

    Built from a folder of Parquet sources, or from explicit DataFrames (for
    example the lake's current versions). Opening is lazy, so a job pays only
    for the tables it references; Catalyst prunes the columns it never uses.
    """

    def __init__(self, loader, names=SOURCE_TABLES + ("customer_history",), stored_schema=None):
        self._loader = loader
        self._stored_schema = stored_schema
        self._names = tuple(names)
        self._open: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(lambda name: read_source(spark, root, name),
                   stored_schema=lambda name: read_source_as_stored(spark, root, name).schema)

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> "Tables":
        frames = dict(frames)
        return cls(frames.__getitem__, names=frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = self._loader(name)
        return self._open[name]

    def stored_schema(self, name: str) -> StructType:
        """The schema that a table has where it comes from, which reading may have replaced by the declared one."""
        return self._stored_schema(name) if self._stored_schema else self[name].schema

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
