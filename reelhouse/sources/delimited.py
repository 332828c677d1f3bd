"""Delimited text export that survives commas, quotes and line breaks.

Files are UTF-8 CSV with a header line. A field holding the delimiter, a
quote or a line break is enclosed in double quotes with inner quotes
doubled; NULL is an empty unquoted field and the empty string is ``""``.
White space is written as is. The reader applies the same rules with a
declared schema, so a round trip returns the rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Stands for a quoted empty field while reading, so that it stays apart from
# an unquoted empty field (NULL); the NUL character never occurs in text.
_QUOTED_EMPTY = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as quoted CSV files with a header under ``path``."""
    df.write.mode(mode).options(**_COMMON).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with a declared schema.

    An unquoted empty field reads as NULL and a quoted one (``""``) as the
    empty string.
    """
    raw = (spark.read.options(**_COMMON)
           .option("multiLine", "true")
           .option("mode", "FAILFAST")
           .option("emptyValue", _QUOTED_EMPTY)
           .schema(schema)
           .csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])
