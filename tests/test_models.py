"""Held-out accuracy of the demand forecast and calibration of the risk scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larkspur.plans import marts, models
from larkspur.plans.staging import staged_customers, staged_workers


def test_demand_model_beats_the_trailing_level_on_held_out_weeks(spark, small_dir):
    metrics = marts.metrics_from_feeds(spark, small_dir)
    last = metrics.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=56)
    feats = models._features(models.daily_series(metrics, end=last)).filter("level IS NOT NULL")
    model = models.fit_demand_model(feats.filter(F.col("date") <= F.lit(cut)))
    held = model.transform(feats.filter(F.col("date") > F.lit(cut)))
    err = held.agg(
        F.avg(F.abs(F.col("prediction") - F.col("bookings"))).alias("model"),
        F.avg(F.abs(F.col("level") - F.col("bookings"))).alias("naive"),
    ).first()
    assert err.model < err.naive


def test_forecast_covers_every_city_for_a_week(spark, small_dir):
    out = models.build_demand_forecast_by_city(spark, small_dir)
    per_city = {r.city: r.n for r in out.groupBy("city").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_city and set(per_city.values()) == {7}
    assert out.filter("bookings_forecast < 0").count() == 0


def test_risk_scores_are_calibrated_on_held_out_bookings(spark, small_dir):
    fact = marts.fact_from_feeds(spark, small_dir)
    x = models.risk_features(fact, marts.dim_customer(staged_customers(spark, small_dir)),
                             marts.dim_worker(staged_workers(spark, small_dir))).filter("finished")
    fold = F.abs(F.xxhash64("booking_id")) % 5 == 0
    model = models.fit_risk_model(x.filter(~fold))
    held = models.cancel_probability(model, x.filter(fold))
    p, y = F.col("cancel_probability"), F.col("is_canceled").cast("double")
    base = x.filter(~fold).agg(F.avg("is_canceled")).first()[0]
    ll = lambda q: -F.avg(y * F.log(q) + (1 - y) * F.log(1 - q))
    r = held.agg(F.avg(p).alias("mean_p"), F.avg(y).alias("rate"), ll(p).alias("model"),
                 ll(F.lit(base)).alias("constant")).first()
    assert abs(r.mean_p - r.rate) < 0.05
    assert r.model <= r.constant * 1.02
    pending = models.build_cancellation_risk_scores(spark, small_dir)
    assert pending.filter("cancel_probability < 0 OR cancel_probability > 1").count() == 0


def test_demand_profile_matches_a_direct_count(spark, small_dir):
    metrics = marts.metrics_from_feeds(spark, small_dir).filter("city IS NOT NULL").collect()
    last = max(r.date for r in metrics)
    totals: dict = {}
    first: dict = {}
    for r in metrics:
        totals[(r.city, r.date)] = totals.get((r.city, r.date), 0) + r.bookings_total
        first[r.city] = min(first.get(r.city, r.date), r.date)
    want: dict = {}
    for city, start in first.items():
        d = start
        while d <= last:
            wd = (d.isoweekday() % 7) + 1
            want.setdefault((city, wd), []).append(totals.get((city, d), 0))
            d += dt.timedelta(days=1)
    got = {(r.city, r.weekday): (r.days, r.mean_bookings) for r in models.build_city_demand_profile(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, vs in want.items():
        assert got[k][0] == len(vs) and abs(got[k][1] - sum(vs) / len(vs)) < 1e-9
