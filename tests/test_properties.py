"""Properties of the day-range models, over random ranges of the sf0.001 history."""

import datetime as dt
from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.plans import star
from reelhouse.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import rows_of

START = dt.date(2024, 1, 1)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offset=st.integers(0, 700), length=st.integers(1, 4))
def test_a_range_equals_the_union_of_its_days(spark, offset, length):
    tables = Tables.from_folder(spark, data_dir("sf0.001"))
    first = START + dt.timedelta(days=offset)
    last = first + dt.timedelta(days=length - 1)
    days = [first + dt.timedelta(days=i) for i in range(length)]
    for model in (star.sales_fact, star.dim_customer, star.dim_movie):
        whole = model(tables, first, last)
        parts = reduce(lambda a, b: a.unionByName(b), [model(tables, d) for d in days])
        assert rows_of(whole) == rows_of(parts)
