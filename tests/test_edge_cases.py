"""Hand-built edge cases for the star-schema models, in both output modes.

All rows are made up for the test. The run date is 2024-03-05: rows sit on
midnight and on the day's last microsecond, keys point nowhere, numbers and
names are missing, and one rental has two payments.
"""

import datetime as dt
from decimal import Decimal

import pytest

from reelhouse.plans import star
from reelhouse.sources.tables import Tables

D = dt.date(2024, 3, 5)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    return Tables.from_frames({
        "countries": df([(1, "Norland", None)], "country_id bigint, country string, last_update timestamp_ntz"),
        "cities": df([(10, "Alba", 1, None), (11, "Ghost", 9, None)],
                     "city_id bigint, city string, country_id bigint, last_update timestamp_ntz"),
        "addresses": df([(100, "1 Elm St", None, "North", 10), (101, "2 Oak St, rear", "Flat 2", "South", 10),
                         (102, "3 Ash St", None, "East", 11), (103, "4 Fir St", None, "West", 99)],
                        "address_id bigint, address string, address2 string, district string, city_id bigint"),
        "customers": df([(1, "Ada", "Ames", None, 100, 1, ts("2024-03-05 00:00:00")),
                         (2, "Bo", "Berg", None, 102, 0, ts("2024-03-05 23:59:59.999999")),
                         (3, "Cy", "Cole", None, 101, None, ts("2024-03-05 12:00:00")),
                         (4, "Di", "Dunn", None, 100, 1, ts("2024-03-06 00:00:00")),
                         (5, "Ed", "Eck", None, 100, 1, None)],
                        "customer_id bigint, first_name string, last_name string, email string, "
                        "address_id bigint, active int, last_update timestamp_ntz"),
        "staff": df([(1, "Eli", "Eng", None, 100, 1, True, ts("2024-03-05 09:00:00")),
                     (2, "Fay", "Fox", None, 103, 1, False, ts("2024-03-05 10:00:00")),
                     (3, "Gil", "Gray", None, 101, 2, True, ts("2024-03-04 10:00:00"))],
                    "staff_id bigint, first_name string, last_name string, email string, address_id bigint, "
                    "store_id bigint, active boolean, last_update timestamp_ntz"),
        "stores": df([(1, 3, 100, ts("2024-03-05 08:00:00")), (2, 9, 100, ts("2024-03-05 08:00:00")),
                      (3, 1, 102, ts("2024-03-05 08:00:00")), (4, 1, 101, ts("2024-03-04 08:00:00"))],
                     "store_id bigint, manager_staff_id bigint, address_id bigint, last_update timestamp_ntz"),
        "languages": df([(1, "English", None)], "language_id bigint, name string, last_update timestamp_ntz"),
        "films": df([
            (1, "Alpha", None, 2006, 1, 3, Decimal("4.99"), 86, Decimal("20.99"), "PG-13",
             ["Trailers", "Commentaries"], "'alpha':1", ts("2024-03-05 07:00:00")),
            (2, "Beta", None, None, 9, 3, Decimal("0.99"), None, Decimal("9.99"), "4.5", None, "'beta':1",
             ts("2024-03-05 07:00:00")),
            (3, "Gamma", None, 1999, 1, 3, Decimal("2.99"), 120, Decimal("9.99"), None, ["Trailers", None],
             "'gamma':1", ts("2024-03-05 07:00:00")),
            (4, "Delta", None, 2001, 1, 3, Decimal("2.99"), 95, Decimal("9.99"), "G", [], "'delta':1",
             ts("2024-03-04 07:00:00"))],
            "film_id bigint, title string, description string, release_year int, language_id bigint, "
            "rental_duration smallint, rental_rate decimal(4,2), length smallint, replacement_cost decimal(5,2), "
            "rating string, special_features array<string>, fulltext string, last_update timestamp_ntz"),
        "inventory": df([(1000, 1, 1), (1001, 2, 1)], "inventory_id bigint, film_id bigint, store_id bigint"),
        "rentals": df([(1, ts("2024-03-05 10:00:00"), 1000, 1, ts("2024-03-08 10:00:00"), 1),
                       (2, ts("2024-03-05 11:00:00"), 1000, 2, None, 1),
                       (3, ts("2024-03-05 12:00:00"), 9999, 3, ts("2024-03-06 09:00:00"), 2),
                       (4, ts("2024-03-04 12:00:00"), 1000, 1, ts("2024-03-05 09:00:00"), 1)],
                      "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
                      "return_date timestamp_ntz, staff_id bigint"),
        "payments": df([(1, 1, 4, 2, Decimal("4.99"), ts("2024-03-05 10:01:00")),
                        (1, 1, 4, 2, Decimal("4.99"), ts("2024-03-05 10:01:00")),
                        (2, 1, 1, 1, Decimal("0.99"), ts("2024-03-08 10:01:00")),
                        (3, 3, 3, 2, Decimal("-1.50"), ts("2024-03-06 09:01:00")),
                        (4, 4, 1, 1, Decimal("2.99"), ts("2024-03-05 09:01:00")),
                        (5, 77, 1, 1, Decimal("9.99"), ts("2024-03-05 09:02:00"))],
                       "payment_id bigint, rental_id bigint, customer_id bigint, staff_id bigint, "
                       "amount decimal(5,2), payment_date timestamp_ntz"),
    })


def pick(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_location_drops_addresses_without_city_or_country(tables):
    assert pick(star.location(tables), "address_id", "address", "city", "country") == [
        (100, "1 Elm St", "Alba", "Norland"), (101, "2 Oak St, rear", "Alba", "Norland")]


@pytest.mark.parametrize("compat", [False, True])
def test_dim_customer_midnight_bounds_and_broken_location(tables, compat):
    out = star.dim_customer(tables, D, compat=compat)
    assert pick(out, "customer_id", "active", "address", "city") == [
        (1, True, "1 Elm St", "Alba"), (2, False, None, None), (3, None, "2 Oak St, rear", "Alba")]
    assert ("update_date" in out.columns) != compat


def test_dim_customer_range_covers_both_days(tables):
    out = star.dim_customer(tables, D, D + dt.timedelta(days=1))
    assert pick(out, "customer_id", "update_date") == [
        (1, D), (2, D), (3, D), (4, D + dt.timedelta(days=1))]


def test_dim_staff(tables):
    assert pick(star.dim_staff(tables, D), "staff_id", "active", "address") == [
        (1, True, "1 Elm St"), (2, False, None)]


def test_dim_store_uses_store_address_and_needs_manager_and_location(tables):
    assert pick(star.dim_store(tables, D), "store_id", "manager_first_name", "manager_last_name", "address") == [
        (1, "Gil", "Gray", "1 Elm St")]


def test_dim_movie_default_mode(tables):
    out = star.dim_movie(tables, D)
    assert pick(out, "movie_id", "language", "release_year", "length", "rating", "special_features",
                "last_update", "rental_rate") == [
        (1, "English", 2006, 86, "PG-13", "Trailers, Commentaries", D, Decimal("4.99")),
        (2, "unknown", -1, -1, "4.5", "", D, Decimal("0.99")),
        (3, "English", 1999, 120, None, "Trailers", D, Decimal("2.99"))]


def test_dim_movie_compat_mode(tables):
    out = star.dim_movie(tables, D, compat=True)
    rows = pick(out, "movie_id", "language", "rating", "rental_rate")
    assert [(r[0], r[1], r[2]) for r in rows] == [(1, "English", None), (2, "unknow", 4.5), (3, "English", None)]
    assert rows[0][3] == pytest.approx(4.99, rel=1e-6)
    assert dict(out.dtypes)["rental_rate"] == "float"


def test_sales_fact_grain_sides_and_repeated_payment(tables):
    out = star.sales_fact(tables, D)
    assert pick(out, "sale_id", "movie_id", "customer_id", "store_id", "staff_id", "rental_date_id",
                "return_date_id", "payment_date_id", "amount") == [
        (1, 1, 1, 1, 1, 20240305, 20240308, 20240305, Decimal("4.99")),
        (1, 1, 1, 1, 1, 20240305, 20240308, 20240308, Decimal("0.99")),
        (2, 1, 2, 1, 1, 20240305, None, None, None),
        (3, None, 3, None, 2, 20240305, 20240306, 20240306, Decimal("-1.50"))]


def test_sales_fact_compat_truncates_amount(tables):
    out = star.sales_fact(tables, D, compat=True)
    assert sorted((r["sale_id"], r["amount"]) for r in out.collect() if r["amount"] is not None) == [
        (1, 0), (1, 4), (3, -1)]


@pytest.mark.parametrize("compat", [False, True])
def test_calendar(spark, compat):
    cal = star.calendar(spark, D, compat=compat)
    assert cal.count() == 100_141 - (dt.date(2024, 3, 5) - D).days
    rows = {r["date"]: r for r in cal.where("date IN ('1750-01-01', '1900-03-01', '2024-02-29', '2024-03-03', "
                                           "'2024-03-05')").collect()}
    assert (rows[dt.date(2024, 2, 29)]["date_id"], rows[dt.date(2024, 2, 29)]["day_of_year"]) == (20240229, 60)
    assert rows[dt.date(1750, 1, 1)]["day_of_week"] == 5
    assert rows[dt.date(2024, 3, 3)]["day_of_week"] == 1
    r = rows[D]
    assert (r["month"], r["day"]) == ((2024, 2024) if compat else (3, 5))
