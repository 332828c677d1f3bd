"""Reports against reference SQL at sf0.01 and on the odd-rows table set."""

import pytest

from reelhouse.plans import reports
from tests.oracle import assert_same, duck

NAMES = [
    "store_daily_revenue", "monthly_revenue_rollup", "revenue_by_country", "running_revenue_per_store",
    "revenue_by_rating_language", "payment_reconciliation", "payment_lag_distribution",
    "customer_lifetime_value", "customer_spend_rank_per_store", "staff_monthly_performance",
    "customer_rental_gaps", "monthly_cohort_retention", "top_films_per_store", "film_weekly_trend",
    "rental_duration_by_film", "special_feature_rentals", "fulltext_search", "overdue_rentals",
    "outstanding_rentals", "inventory_utilization_daily",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, sf001, name):
    job = getattr(reports, name)
    assert_same(job(spark, sf001), duck(sf001), getattr(reports, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_report_on_odd_rows(spark, odd, name):
    job = getattr(reports, name)
    assert_same(job(spark, odd), duck(odd), getattr(reports, name.upper() + "_SQL"))
