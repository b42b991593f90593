"""Approximate queries against exact brute-force answers and their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from larkspur.plans import analytics, marts


def test_distinct_customers_within_bounds(spark, odd_dir):
    fact = marts.fact_from_feeds(spark, odd_dir)
    approx = analytics.approx_distinct_customers_daily(fact)
    exact = fact.groupBy(F.col("requested_date").alias("date"), "city").agg(
        F.countDistinct("customer_id").alias("exact"))
    rows = approx.join(exact, [approx["date"].eqNullSafe(exact["date"]), approx["city"].eqNullSafe(exact["city"])],
                       "full_outer").select("customers_approx", "exact").collect()
    assert all(r.customers_approx is not None and r.exact is not None for r in rows)
    err = [abs(r.customers_approx - r.exact) / max(r.exact, 1) for r in rows]
    assert all(r.customers_approx == 0 for r in rows if r.exact == 0)
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(err)
    assert max(err) <= 0.15


def test_quantiles_within_rank_tolerance(spark, odd_dir):
    fact = marts.fact_from_feeds(spark, odd_dir)
    approx = {r.city: r for r in analytics.approx_assign_minutes_quantiles(fact).collect()}
    values: dict = {}
    for r in fact.filter("minutes_to_assign IS NOT NULL").select("city", "minutes_to_assign").collect():
        values.setdefault(r.city, []).append(r.minutes_to_assign)
    assert set(values) == set(approx)
    for city, vs in values.items():
        n = len(vs)
        assert approx[city].n == n
        for q, got in ((0.5, approx[city].p50), (0.9, approx[city].p90), (0.99, approx[city].p99)):
            target = math.ceil(q * n)
            at_most = sum(v <= got for v in vs)
            below = sum(v < got for v in vs)
            assert at_most >= target - 0.01 * n and below <= target + 0.01 * n, (city, q)
