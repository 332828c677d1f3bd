"""Quoted CSV export: a round trip returns every value unchanged."""

import datetime as dt
from decimal import Decimal

from reelhouse.sources import delimited


def test_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up rows holding delimiters, quotes, line breaks, padding, empty and NULL text.
    ddl = "id bigint, title string, note string, price decimal(4,2), day date"
    rows = [
        (1, 'Say "hi", then leave', "line one\nline two", Decimal("4.99"), dt.date(2024, 3, 5)),
        (2, "", None, None, None),
        (3, "  padded  ", "Trailers, Commentaries", Decimal("0.00"), dt.date(1750, 1, 1)),
        (4, "back\\slash", "a\r\nb", Decimal("-1.50"), dt.date(2024, 2, 29)),
        (5, "English             ", '""', Decimal("99.99"), dt.date(2025, 12, 31)),
    ]
    df = spark.createDataFrame(rows, ddl)
    delimited.write_csv(df.repartition(3), f"{scratch}/out")
    back = delimited.read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(p.replace("file:", "")).read() for p in back.inputFiles())
    assert text.count("id,title,note,price,day") == len(back.inputFiles())
