"""Predictive reports: next week's demand per city, and cancellation risk of pending
bookings.  Both train with Spark ML on features built by DataFrame plans, so training
and scoring are distributed like the rest of the work."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.plans import marts
from larkspur.plans.staging import raw_weather, staged_bookings, staged_customers, staged_workers, stg_weather
from larkspur.sources.tables import Warehouse

LEVEL_DAYS = 28
HORIZON_DAYS = 7
WEATHER = ("precipitation", "temp_max", "windspeed_max")
WEEKDAYS = tuple(range(1, 8))


# ---------------------------------------------------------------- demand forecast


def daily_series(metrics: DataFrame, end: dt.date | None = None) -> DataFrame:
    """One row per city and calendar day from its first booking day to ``end`` (default:
    its last booking day); days without bookings count 0.  Rows are bounded by cities
    times days."""
    m = metrics.filter(F.col("city").isNotNull() & F.col("date").isNotNull())
    span = m.groupBy("city").agg(F.min("date").alias("_a"), F.max("date").alias("_b"))
    stop = F.lit(end) if end is not None else F.col("_b")
    days = span.select("city", F.explode(F.sequence("_a", stop)).alias("date"))
    daily = m.groupBy("city", "date").agg(
        F.sum("bookings_total").alias("bookings"), *[F.avg(c).alias(c) for c in WEATHER]
    )
    return days.join(daily, ["city", "date"], "left").select(
        "city", "date", F.coalesce("bookings", F.lit(0)).cast("double").alias("bookings"), *WEATHER
    )


def _features(series: DataFrame) -> DataFrame:
    """Trailing level (mean of the previous 28 days), weekday and weather, each scaled
    by the level so that one model serves cities of any size."""
    w = Window.partitionBy("city").orderBy("date")
    level = F.avg("bookings").over(w.rowsBetween(-LEVEL_DAYS, -1))
    recent = {c: F.avg(c).over(w.rowsBetween(-LEVEL_DAYS, -1)) for c in WEATHER}
    x = series.withColumn("level", level)
    for c in WEATHER:
        x = x.withColumn(c, F.coalesce(F.col(c), recent[c], F.lit(0.0)))
    return _scaled(x)


def _scaled(x: DataFrame) -> DataFrame:
    wd = F.dayofweek("date")
    cols = [F.when(wd == d, F.col("level")).otherwise(0.0).alias(f"_wd{d}") for d in WEEKDAYS]
    cols += [(F.col(c) * F.col("level")).alias(f"_w_{c}") for c in WEATHER]
    return x.select("*", *cols)


FEATURES = [f"_wd{d}" for d in WEEKDAYS] + [f"_w_{c}" for c in WEATHER]


def fit_demand_model(train: DataFrame):
    """Linear model of daily bookings on level-scaled weekday and weather terms."""
    data = train.filter(F.col("level").isNotNull())
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="bookings", regParam=0.01, fitIntercept=False)
    return Pipeline(stages=[assembler, lr]).fit(data)


def demand_forecast(metrics: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast bookings for each city for the ``horizon`` days after the last day with
    data.  The level is the mean of the last 28 days; weather is unknown ahead, so the
    last 28 days' mean weather stands in for it."""
    last = metrics.agg(F.max("date")).first()[0]
    series = daily_series(metrics, end=last)
    model = fit_demand_model(_features(series))
    recent = series.filter(F.col("date") > F.lit(last - dt.timedelta(days=LEVEL_DAYS)))
    state = recent.groupBy("city").agg(F.avg("bookings").alias("level"), *[F.avg(c).alias(c) for c in WEATHER])
    ahead = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)))
    future = state.select("city", "level", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in WEATHER],
                          F.explode(ahead).alias("date"))
    scored = model.transform(_scaled(future))
    return scored.select(
        "city", F.col("date").alias("forecast_date"), F.date_format("date", "EEEE").alias("weekday"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("bookings_forecast"),
        F.col("level").alias("level_28d"),
    )


def build_demand_forecast_by_city(spark: SparkSession, landing: str) -> DataFrame:
    return demand_forecast(marts.build_metrics_daily(spark, landing))


# ---------------------------------------------------------------- cancellation risk

CATEGORICAL = ("channel", "city", "worker_type")
NUMERIC = ("price", "request_hour", "request_weekday", "assign_minutes", "assigned",
           "customer_prior_cancel_rate", "customer_prior_bookings", "customer_tenure_days", "worker_active")


def risk_features(fact: DataFrame, customers: DataFrame, workers: DataFrame) -> DataFrame:
    """Per booking: channel, city, price, request time, assignment delay, the worker's
    type and activity, the customer's tenure and cancellation record on finished
    bookings (leaving the booking itself out).

    Customer history is aggregated per customer before joining back, so the corporate
    customer behind a tenth of all bookings reaches the join as one row.
    """
    finished = (F.col("is_completed") == 1) | (F.col("is_canceled") == 1)
    hist = fact.filter(finished & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("is_canceled").alias("_c")
    )
    joined = customers.select("customer_id", F.col("created_at").alias("_joined"))
    x = fact.join(hist.join(joined, "customer_id", "full"), "customer_id", "left").join(workers.select("worker_id", "worker_type", F.col("is_active").alias("_active")), "worker_id", "left")
    own_n = F.when(finished, 1).otherwise(0)
    own_c = F.col("is_canceled")
    prior_n = F.when(F.col("_n").isNotNull(), F.greatest(F.col("_n") - own_n, F.lit(0))).otherwise(F.lit(0))
    prior_c = F.when(F.col("_c").isNotNull(), F.greatest(F.col("_c") - own_c, F.lit(0))).otherwise(F.lit(0))
    return x.select(
        "booking_id", "customer_id", "city", "channel", "status", "requested_at", "is_canceled",
        finished.alias("finished"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"_cat_{c}") for c in CATEGORICAL],
        F.coalesce(F.col("price").cast("double"), F.lit(0.0)).alias("price"),
        F.hour("requested_at").cast("double").alias("request_hour"),
        F.dayofweek("requested_at").cast("double").alias("request_weekday"),
        F.coalesce(F.col("minutes_to_assign").cast("double"), F.lit(0.0)).alias("assign_minutes"),
        F.col("assigned_at").isNotNull().cast("double").alias("assigned"),
        F.when(prior_n > 0, prior_c / prior_n).otherwise(F.lit(0.0)).alias("customer_prior_cancel_rate"),
        F.log1p(prior_n.cast("double")).alias("customer_prior_bookings"),
        F.coalesce(F.datediff(F.to_date("requested_at"), F.to_date("_joined")).cast("double"), F.lit(0.0)).alias(
            "customer_tenure_days"),
        F.coalesce(F.col("_active").cast("double"), F.lit(0.0)).alias("worker_active"),
    )


def fit_risk_model(train: DataFrame):
    idx = StringIndexer(inputCols=[f"_cat_{c}" for c in CATEGORICAL], outputCols=[f"_idx_{c}" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"_idx_{c}" for c in CATEGORICAL], outputCols=[f"_oh_{c}" for c in CATEGORICAL])
    vec = VectorAssembler(inputCols=[f"_oh_{c}" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, standardization=True)
    data = train.withColumn("label", F.col("is_canceled").cast("double"))
    return Pipeline(stages=[idx, ohe, vec, lr]).fit(data)


def cancel_probability(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("cancel_probability", vector_to_array("probability")[1])


def cancellation_risk_scores(fact: DataFrame, customers: DataFrame, workers: DataFrame) -> DataFrame:
    """Chance that each pending booking ends canceled, from a logistic model trained on
    finished bookings labelled by their final status.

    Training reads the features several times and scoring once more, so they are stored first.
    """
    x = Warehouse.fresh(fact.sparkSession).replace(risk_features(fact, customers, workers), "marts.cancellation_features")
    model = fit_risk_model(x.filter("finished"))
    pending = x.filter(F.col("status") == "pending")
    scored = cancel_probability(model, pending)
    p = F.col("cancel_probability")
    return scored.select(
        "booking_id", "customer_id", "city", "channel", "requested_at", p,
        F.when(p >= 0.5, "high").when(p >= 0.25, "medium").otherwise("low").alias("risk_band"),
    )


def build_cancellation_risk_scores(spark: SparkSession, landing: str) -> DataFrame:
    fact = marts.fact_from_feeds(spark, landing)
    return cancellation_risk_scores(
        fact, marts.dim_customer(staged_customers(spark, landing)), marts.dim_worker(staged_workers(spark, landing))
    )


# ---------------------------------------------------------------- demand profile


def city_demand_profile(metrics: DataFrame) -> DataFrame:
    """Per city and weekday: calendar days observed, mean daily bookings (days without
    bookings count 0) and the index against the city's mean day (1.0 = an average day).
    The weekday shape behind both the anomaly scores and the forecast."""
    last = metrics.agg(F.max("date")).first()[0]
    series = daily_series(metrics, end=last)
    per = series.groupBy("city", F.dayofweek("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("bookings").alias("mean_bookings")
    )
    overall = series.groupBy("city").agg(F.avg("bookings").alias("_city_mean"))
    return per.join(overall, "city").select(
        "city", F.col("weekday").cast("int"),
        F.element_at(F.array(*[F.lit(d) for d in ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday",
                                                    "Friday", "Saturday")]), F.col("weekday")).alias("weekday_name"),
        "days", "mean_bookings",
        F.when(F.col("_city_mean") > 0, F.col("mean_bookings") / F.col("_city_mean")).alias("weekday_index"),
    )


def build_city_demand_profile(spark: SparkSession, landing: str) -> DataFrame:
    return city_demand_profile(marts.build_metrics_daily(spark, landing))
