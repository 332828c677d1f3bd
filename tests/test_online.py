"""Recommendations and churn scores of online customers, held to what came later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import defaults, online
from reelhouse.session import written
from reelhouse.sources.tables import read_source
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommendations_beat_the_popular_list(spark, scale):
    root = data_dir(scale)
    rented, later, films = online.films_known(spark, root, defaults.ONLINE_SPLIT)
    lists = online.film_recommendations_holdout(spark, root)
    assert lists.columns == ["customer_id", "rank", "film_id"]
    assert lists.join(rented, ["customer_id", "film_id"]).count() == 0 == lists.join(films, "film_id", "left_anti").count()
    catalogue = films.distinct().count()
    wanted = rented.groupBy("customer_id").agg(F.least(F.lit(10), catalogue - F.countDistinct("film_id")).alias("wanted"))
    per = lists.groupBy("customer_id").agg(F.countDistinct("film_id").alias("films"), F.count("*").alias("n"), F.max("rank").alias("last"))
    assert wanted.where("wanted > 0").join(per, "customer_id", "full").where("not (films <=> wanted and n <=> wanted and last <=> wanted)").count() == 0
    (ours, tested), (popular, _) = online.hit_rate(lists, rented, later), online.hit_rate(online.popular_films(rented, films), rented, later)
    assert tested >= 100 and ours >= 1.5 * popular


def test_popular_list_equals_a_plain_count(spark):
    rows = [(1, 1), (1, 2), (2, 1), (2, 1), (3, 3), (3, 2), (2 ** 40, 4)]
    rented = spark.createDataFrame(rows, "customer_id long, film_id long")
    films = spark.createDataFrame([(f,) for f in (1, 2, 3, 4, 5)], "film_id long")
    got = sorted(map(tuple, online.popular_films(rented, films, k=2).collect()))
    assert got == [(1, 1, 3), (1, 2, 4), (2, 1, 2), (2, 2, 3), (3, 1, 1), (3, 2, 4), (2 ** 40, 1, 1), (2 ** 40, 2, 2)]
    later = spark.createDataFrame([(1, 3), (2, 5), (3, 3), (9, 1)], "customer_id long, film_id long")
    assert online.hit_rate(online.popular_films(rented, films, k=2), rented, later) == (0.5, 2)


def test_only_the_near_places_of_lists_are_broadcast(spark):
    def table(*columns):
        return written(spark.range(50).selectExpr(*columns), "small_file")

    broadcasts = lambda df: df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")
    seen = table("id as customer_id", "id as film_id")
    members, scores = table("id as customer_id", "0 as taste", "1L as n"), table("0 as taste", "id as film_id", "1.0D as score")
    lists = online.first_unseen(members, scores, seen, 10)
    assert broadcasts(lists) == 1 and lists.count() == 500
    later = table("id as customer_id", "id div 2 as film_id")
    hits = online.list_hits(written(lists, "lists"), seen, later)
    assert broadcasts(hits) == 0 and hits.count() == 49


def test_later_rentals_change_no_score_and_no_list(spark, sf001):
    split = dt.datetime(2025, 3, 1)
    rentals = read_source(spark, sf001, "online_rentals")
    known = rentals.where(F.col("rented_at") < F.lit("2025-03-01").cast("timestamp_ntz"))
    assert {tuple(r) for r in online.churn_scores(rentals, split).collect()} == {tuple(r) for r in online.churn_scores(known, split).collect()}


def test_too_little_history_gives_even_scores_and_no_lists(spark):
    at = dt.datetime(2025, 9, 30)
    rentals = spark.createDataFrame([(1, 5, 7, at)], "online_rental_id long, customer_id long, film_id long, rented_at timestamp_ntz")
    assert [tuple(r) for r in online.churn_scores(rentals, dt.datetime(2025, 10, 1)).collect()] == [(5, 0.5)]
    films = spark.createDataFrame([(7,), (8,)], "film_id long")
    assert [tuple(r) for r in online.recommend_films(rentals, films).collect()] == [(5, 1, 8)]
    assert online.recommend_films(rentals.where("false"), films).count() == 0
