"""Column expressions and table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.session import work_folder

#: The six ASCII white-space characters: space and \\x09 to \\x0D.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_parts(texts: pa.Array, size: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of a batch's texts as Python strings, each with its first row; nulls become empty texts.

    Only one run of about ``size`` bytes is unpacked at a time, so a task's
    memory doesn't grow with the batch. A longer text is a run with few others.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    borders = np.flatnonzero(np.diff(ends // size)) + 1
    for i, j in zip([0, *borders.tolist()], [*borders.tolist(), len(texts)]):
        if i < j:
            yield i, [t or "" for t in texts.slice(i, j - i).to_pylist()]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the session's shared folder, read back.

    Cuts lineage and keeps a costly result for several readers; a lost
    executor loses none of it.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_next(df: DataFrame, key: str, name: str = "next") -> DataFrame:
    """``df`` with the following row by ascending ``key`` as struct ``name``; the first follows the last.

    Rows are dealt into blocks of neighbouring keys, a few for each shuffle
    partition, whose borders are real keys found with a quantile sketch. The
    row at a border also goes to the block before it, as the follower of that
    block's last row, so no window covers the whole table. Rows with equal
    keys follow one another in a fixed order of their contents. A null key has no next row and is
    none. An empty table stays empty.
    """
    n = 3 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(n)]
    found = df.agg(F.min(key), F.percentile_approx(key, shares, max(10_000, 20 * n))).first()
    borders = sorted({found[0], *(found[1] or [])} - {None})
    if not borders:
        return df.withColumn(name, F.struct(*df.columns)).where("false")
    wide = int(len(borders) ** 0.5) + 1
    groups = [borders[i:i + wide] for i in range(0, len(borders), wide)]
    at_most = lambda values: F.size(F.filter(values, lambda b: b <= F.col("row")[key])) - 1
    rows = df.select(F.struct("*").alias("row")).withColumn(
        "group", F.greatest(at_most(F.array(*[F.lit(g[0]) for g in groups])), F.lit(0)))
    group = F.array(*[F.array(*map(F.lit, g)) for g in groups])[F.col("group")]
    rows = rows.withColumn("place", at_most(group))
    block = F.col("group") * wide + F.col("place")
    is_border = F.col("row")[key] == group[F.greatest("place", F.lit(0))]
    last = len(borders) - 1
    before = F.struct(F.when(block == 0, last).otherwise(block - 1).alias("block"), F.lit(1).alias("guest"))
    own = F.struct(block.alias("block"), F.lit(0).alias("guest"))
    dealt = rows.select("row", F.explode(F.when(is_border, F.array(own, before)).otherwise(F.array(own)))
                        .alias("to")).select("row", "to.*")
    order = W.partitionBy("block").orderBy("guest", F.col("row")[key], F.xxhash64("row"))
    follows = dealt.withColumn(name, F.when(F.col("row")[key].isNotNull(), F.lead("row").over(order)))
    return follows.where("guest = 0").select("row.*", name)
