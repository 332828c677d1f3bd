"""Online rentals: which films a customer will like, and who is about to leave.

Both models learn from rentals before a given moment only and are tested on
what happened after it; the jobs log how well they did.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import wall_clock
from reelhouse.operators.scans import running
from reelhouse.plans import defaults
from reelhouse.plans.models import SEED, binned_auc
from reelhouse.session import written
from reelhouse.sources.tables import read_source

log = logging.getLogger("reelhouse.online")

# -- films a customer will like ------------------------------------------------

#: Places of each ranked list that are broadcast; few customers look further.
NEAR_PLACES = 1000


def _mean_taste(seen: DataFrame, tastes: DataFrame, by: str, of: str, size: int) -> DataFrame:
    """The mean of the tastes that are linked to each ``of`` through ``by``, and their number ``n``."""
    return seen.join(tastes.drop("n"), by).groupBy(of).agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"t{i}").alias(f"t{i}") for i in range(size)])


def _apart(tastes: DataFrame, size: int) -> DataFrame:
    """The same tastes turned and stretched so that their ``size`` numbers are uncorrelated."""
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = tastes.agg(*[F.sum(F.col("n") * F.col(f"t{i}") * F.col(f"t{j}")) for i, j in pairs]).first()
    gram = np.zeros((size, size))
    for (i, j), v in zip(pairs, sums):
        gram[i, j] = gram[j, i] = v or 0.0
    values, vectors = np.linalg.eigh(gram)
    turn = vectors * np.where(values > 1e-9 * max(values.max(), 1e-300), 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0)
    mixed = [sum((F.col(f"t{i}") * float(turn[i, j]) for i in range(size)), F.lit(0.0)).alias(f"t{j}") for j in range(size)]
    return tastes.select("film_id", "n", *mixed)


def taste_groups(seen: DataFrame, groups: int = 16, size: int = 16, rounds: int = 4) -> DataFrame:
    """Put customers who rent the same films into one group: ``customer_id, taste, n`` (films rented).

    ``seen`` has one row per customer and film. A customer's taste is the mean
    of their films' and a film's the mean of its customers'. Starting from
    chance and kept uncorrelated, the numbers settle within a few rounds
    on what divides the customers most. Each round is two joins and two combined sums;
    nobody is compared with anybody. With fewer different tastes than ``groups``, all customers are one group.
    """
    sign = lambda i: F.when(F.xxhash64(F.lit(i), "film_id") > 0, 1.0).otherwise(-1.0)
    films = seen.select("film_id").distinct().select("film_id", F.lit(1).alias("n"), *[sign(i).alias(f"t{i}") for i in range(size)])
    for _ in range(rounds):
        customers = _mean_taste(seen, films, "film_id", "customer_id", size)
        films = _apart(written(_mean_taste(seen, customers, "customer_id", "film_id", size), "film_tastes"), size)
    tastes = _mean_taste(seen, films, "film_id", "customer_id", size)
    length = F.sqrt(sum((F.col(f"t{i}") * F.col(f"t{i}") for i in range(size)), F.lit(0.0)))
    tastes = written(tastes.select("customer_id", "n", *[(F.col(f"t{i}") / F.greatest(length, F.lit(1e-12))).alias(f"t{i}") for i in range(size)]),
                     "customer_tastes")
    if tastes.select([f"t{i}" for i in range(size)]).distinct().limit(groups).count() < groups:
        return tastes.select("customer_id", F.lit(0).alias("taste"), "n")
    model = Pipeline(stages=[VectorAssembler(inputCols=[f"t{i}" for i in range(size)], outputCol="_taste"),
                             KMeans(k=groups, featuresCol="_taste", predictionCol="taste", seed=SEED)]).fit(tastes)
    return written(model.transform(tastes).select("customer_id", "taste", "n"), "taste_groups")


def first_unseen(members: DataFrame, scores: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Each customer's ``k`` best films that they haven't rented: ``customer_id, rank, film_id``.

    ``scores`` holds ``taste, film_id, score`` for the whole catalogue; equal scores go by film_id. A customer
    who rented n films looks at the first n + ``k`` places of their group's
    list, which hold ``k`` new ones if the catalogue does.

    Only the near places are broadcast. Everything else grows with customers or films, and its files
    compress so well that Spark would take it for small, so it is merged.
    """
    lists = written(running(scores.select("taste", "film_id", (-F.col("score")).alias("worse"), F.lit(1).alias("one")), "taste",
                            ["worse", "film_id"], {"better": ("sum", "one")})
                    .select("taste", "film_id", (F.col("better") + 1).alias("place")), "film_lists")
    looked = members.select("customer_id", "taste", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + k)).alias("place"))
    near, far = F.col("place") <= NEAR_PLACES, F.col("place") > NEAR_PLACES
    offered = looked.where(near).join(F.broadcast(lists.where(near)), ["taste", "place"]).unionByName(
        looked.where(far).join(lists.where(far).hint("merge"), ["taste", "place"]))
    new = offered.join(seen.hint("merge"), ["customer_id", "film_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return new.select("customer_id", rank.alias("rank"), "film_id").where(F.col("rank") <= k)


def recommend_films(rented: DataFrame, films: DataFrame, k: int = 10, groups: int = 16) -> DataFrame:
    """``k`` films for every customer, learned from what customers of the same taste rented.

    ``rented`` has a row (customer_id, film_id) per rental. A film's score is the share of the taste group that
    rented it, where a small group leans on the share of all customers.
    """
    seen = written(rented.select("customer_id", "film_id").dropna().distinct(), "seen_films")
    members = taste_groups(seen, groups)
    sizes = members.groupBy("taste").agg(F.count(F.lit(1)).alias("_size"))
    everyone = members.count()
    overall = seen.groupBy("film_id").agg((F.count(F.lit(1)) / F.lit(max(everyone, 1))).alias("_share"))
    own = seen.join(members.hint("merge"), "customer_id").groupBy("taste", "film_id").agg(F.count(F.lit(1)).alias("_own"))
    catalogue = films.select("film_id").distinct().join(overall, "film_id", "left").withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    share = (F.coalesce("_own", F.lit(0)) + 10 * F.coalesce("_share", F.lit(0.0))) / (F.col("_size") + 10)
    scores = catalogue.join(sizes, "taste").join(own, ["taste", "film_id"], "left").select("taste", "film_id", share.alias("score"))
    return first_unseen(members, scores, seen, k)


def popular_films(rented: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """The same list for everyone: films by number of rentals, without what the customer has rented."""
    seen = rented.select("customer_id", "film_id").distinct()
    members = seen.groupBy("customer_id").agg(F.lit(0).alias("taste"), F.count(F.lit(1)).alias("n"))
    counts = rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("_n"))
    scores = films.select("film_id").distinct().join(counts, "film_id", "left").select(
        F.lit(0).alias("taste"), "film_id", F.coalesce("_n", F.lit(0)).alias("score"))
    return first_unseen(members, scores, seen, k)


def list_hits(lists: DataFrame, rented: DataFrame, later: DataFrame) -> DataFrame:
    """Each tested customer, and whether they later rented a film on their list: ``customer_id, hit`` (1 or 0).

    Tested are customers known from ``rented`` who later rent a film that is new to them.
    Lists are merged with rentals: ten films for everybody are a small file, but too many rows to broadcast.
    """
    known = rented.select("customer_id").distinct()
    new = later.select("customer_id", "film_id").distinct().join(known.hint("merge"), "customer_id", "left_semi") \
        .join(rented.hint("merge"), ["customer_id", "film_id"], "left_anti")
    listed = lists.select("customer_id", "film_id", F.lit(1).alias("_hit"))
    return new.join(listed.hint("merge"), ["customer_id", "film_id"], "left") \
        .groupBy("customer_id").agg(F.max(F.coalesce("_hit", F.lit(0))).alias("hit"))


def hit_rate(lists: DataFrame, rented: DataFrame, later: DataFrame) -> tuple[float | None, int]:
    """Share of tested customers who later rented a film on their list, and their number."""
    share, tested = list_hits(lists, rented, later).agg(F.avg("hit"), F.count(F.lit(1))).first()
    return share, tested


def films_known(spark: SparkSession, root: str, split: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rentals of known films before ``split``, those of the following month, and the films."""
    films = read_source(spark, root, "films").select("film_id")
    rented = read_source(spark, root, "online_rentals").join(films, "film_id", "left_semi")
    at = wall_clock(split)
    month = rented.where((F.col("rented_at") >= at) & (F.col("rented_at") < at + F.expr("INTERVAL 1 MONTH")))
    return rented.where(F.col("rented_at") < at), month, films


def film_recommendations_holdout(spark: SparkSession, root: str, split: dt.datetime = defaults.ONLINE_SPLIT, k: int = 10) -> DataFrame:
    """Ten new films for every online customer from rentals before ``split``.

    Logs how many customers found a new film of the following month on their list, and on that of the most popular films.
    """
    rented, later, films = films_known(spark, root, split)
    lists = written(recommend_films(rented, films, k), "recommendations")
    (ours, tested), (popular, _) = hit_rate(lists, rented, later), hit_rate(popular_films(rented, films, k), rented, later)
    log.info("recommendations: hit rate %s, popular list %s, %d customers tested", ours, popular, tested)
    return lists


# -- who is about to leave --------------------------------------------------------

SPAN_DAYS = 90
RECENT_DAYS = (7, 14, 30, 60, 90, 180)
HABITS = ["quiet_days", "known_days", "rentals", "mean_gap", "quiet_gaps", "pace", *[f"last_{d}" for d in RECENT_DAYS]]


def rental_habits(rentals: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """How customers active in the 90 days before each cut-off rented until then, and whether they ``stayed`` after it.

    One pass and one combined aggregation for all cut-offs. ``pace`` compares the last 30 days with the last 90.
    """
    days = F.timestamp_diff("MICROSECOND", F.col("rented_at"), F.col("cutoff")) / 86_400_000_000
    near = rentals.where("customer_id is not null").select("customer_id", "rented_at", F.explode(F.array(*map(wall_clock, cutoffs))).alias("cutoff")) \
        .select("customer_id", "cutoff", days.alias("ago")).where(F.col("ago") > -SPAN_DAYS)
    past, ago = F.col("ago") > 0, F.col("ago")
    count = lambda condition: F.count(F.when(condition, 1)).cast("double")
    found = near.groupBy("customer_id", "cutoff").agg(
        F.min(F.when(past, ago)).alias("quiet_days"), F.max(F.when(past, ago)).alias("known_days"), count(past).alias("rentals"),
        *[count(past & (ago <= d)).alias(f"last_{d}") for d in RECENT_DAYS], (count(~past) > 0).alias("stayed"))
    gap = (F.col("known_days") - F.col("quiet_days") + 30) / F.col("rentals")
    return found.where("last_90 > 0").withColumn("mean_gap", gap).withColumns(
        {"quiet_gaps": F.col("quiet_days") / F.col("mean_gap"), "pace": F.col("last_30") / F.col("last_90")})


def churn_scores(rentals: DataFrame, cutoff: dt.datetime, periods: int = 4) -> DataFrame:
    """``customer_id, churn_score`` for active customers, learned from ``periods`` earlier cut-offs, 90 days apart.

    The outcomes learned from end by ``cutoff``. If in all of them everybody stayed, or everybody
    left, there is nothing to tell customers apart by and all get that share; without any, one half.
    """
    before = rentals.where(F.col("rented_at") < wall_clock(cutoff))
    earlier = [cutoff - dt.timedelta(days=SPAN_DAYS * i) for i in range(1, periods + 1)]
    train = written(rental_habits(before, earlier).withColumn("churned", (~F.col("stayed")).cast("double")), "churn_training")
    share = train.agg(F.avg("churned")).first()[0]
    now = rental_habits(before, [cutoff])
    if share in (None, 0.0, 1.0):
        return now.select("customer_id", F.lit(0.5 if share is None else share).alias("churn_score"))
    model = Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="_habits"),
                             GBTClassifier(featuresCol="_habits", labelCol="churned", maxIter=20, maxDepth=3, stepSize=0.2, seed=SEED)]).fit(train)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("churn_score"))


def churn_prediction_holdout(spark: SparkSession, root: str, cutoff: dt.datetime = defaults.CHURN_CUTOFF) -> DataFrame:
    """How likely each active online customer is to rent nothing for 90 days after ``cutoff``, and whether it came so.

    Logs the area under the ROC curve of the scores.
    """
    rentals = read_source(spark, root, "online_rentals")
    at = wall_clock(cutoff)
    later = rentals.where((F.col("rented_at") >= at) & (F.col("rented_at") < at + F.expr(f"INTERVAL {SPAN_DAYS} DAYS")))
    stayed = later.select("customer_id", F.lit(False).alias("churned")).distinct()
    scored = written(churn_scores(rentals, cutoff).join(stayed, "customer_id", "left")
                     .select("customer_id", "churn_score", F.coalesce("churned", F.lit(True)).alias("churned")), "churn_scores")
    if scored.select("churned").distinct().count() == 2:
        log.info("churn: area under the ROC curve %.3f", binned_auc(scored.withColumn("churned", F.col("churned").cast("int")), "churn_score", "churned"))
    return scored
