"""Reports over the marts: customers, workers, cohorts, weather and approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions import month_start, percent, trim_spaces
from larkspur.operators.asof import match_versions
from larkspur.plans import marts
from larkspur.plans.staging import raw_weather, staged_customers, staged_workers, stg_weather


def customer_booking_summary(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer: bookings, completions, cancellations, completed spend, first and
    last request.  Customers without bookings show zeros; fact customers missing from
    the dimension get a row with NULL name and city.

    The fact is aggregated per customer before the join, so even a customer behind a
    large share of all bookings reaches the join as one row (partial aggregation runs
    before the shuffle).
    """
    spend = F.when((F.col("is_completed") == 1) & F.col("price").isNotNull(), F.col("price"))
    per = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("is_completed").cast("bigint").alias("completed"),
        F.sum("is_canceled").cast("bigint").alias("canceled"),
        F.sum(spend).alias("_spend"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    d = dim.select("customer_id", "full_name", "city")
    j = d.join(per, "customer_id", "full_outer")
    return j.select(
        "customer_id", "full_name", "city",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
        F.coalesce("canceled", F.lit(0)).cast("bigint").alias("canceled"),
        F.coalesce("_spend", F.lit(0)).cast("decimal(20,2)").alias("completed_spend"),
        "first_requested_at", "last_requested_at",
    )


def build_customer_booking_summary(spark: SparkSession, landing: str) -> DataFrame:
    dim = marts.dim_customer(staged_customers(spark, landing))
    return customer_booking_summary(dim, marts.fact_from_feeds(spark, landing))


def worker_performance(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per dimension worker: jobs, completions, cancellations, mean minutes to complete
    and completion rate; workers without bookings show zeros."""
    per = fact.filter(F.col("worker_id").isNotNull()).groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("is_completed").cast("bigint").alias("completed"),
        F.sum("is_canceled").cast("bigint").alias("canceled"),
        F.avg("minutes_to_complete").alias("avg_minutes_to_complete"),
    )
    j = dim.select("worker_id", "worker_type", "city", "is_active").join(per, "worker_id", "left")
    jobs = F.coalesce("jobs", F.lit(0)).cast("bigint")
    done = F.coalesce("completed", F.lit(0)).cast("bigint")
    return j.select(
        "worker_id", "worker_type", "city", "is_active", jobs.alias("jobs"), done.alias("completed"),
        F.coalesce("canceled", F.lit(0)).cast("bigint").alias("canceled"),
        "avg_minutes_to_complete", percent(done, jobs).alias("completion_rate_pct"),
    )


def build_worker_performance(spark: SparkSession, landing: str) -> DataFrame:
    dim = marts.dim_worker(staged_workers(spark, landing))
    return worker_performance(dim, marts.fact_from_feeds(spark, landing))


def top_customers_by_city(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most bookings per city (ties: completions, then id).

    Counts are aggregated per (city, customer) first; the ranking window then sees one
    row per pair and Spark keeps only the top ``k`` per partition before its exchange.
    """
    per = fact.filter(F.col("customer_id").isNotNull() & F.col("city").isNotNull()).groupBy(
        "city", "customer_id"
    ).agg(F.count(F.lit(1)).alias("bookings"), F.sum("is_completed").cast("bigint").alias("completed"))
    w = Window.partitionBy("city").orderBy(F.desc("bookings"), F.desc("completed"), F.asc("customer_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("city", F.col("rank").cast("int"), "customer_id", "bookings", "completed")
    )


def build_top_customers_by_city(spark: SparkSession, landing: str) -> DataFrame:
    return top_customers_by_city(marts.fact_from_feeds(spark, landing))


def customer_cohort_activity(fact: DataFrame) -> DataFrame:
    """Monthly cohorts by month of first booking, with activity in each later month.

    Bookings are first reduced to one row per (customer, month); the cohort of each
    customer is a window over those few rows, so no customer's bookings are gathered.
    """
    per_month = fact.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", month_start("requested_date").alias("activity_month")
    ).agg(F.count(F.lit(1)).alias("bookings"))
    cohort = per_month.withColumn(
        "cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id"))
    )
    sizes = cohort.filter(F.col("activity_month") == F.col("cohort_month")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    act = cohort.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("bookings").cast("bigint").alias("bookings")
    )
    return act.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers", "bookings", "cohort_size",
    )


def build_customer_cohort_activity(spark: SparkSession, landing: str) -> DataFrame:
    return customer_cohort_activity(marts.fact_from_feeds(spark, landing))


def worker_history_changes(history: DataFrame) -> DataFrame:
    """Per worker id: versions, and how often city, type and activity changed between
    consecutive versions (NULL against a value counts, NULL against NULL does not)."""
    w = Window.partitionBy("worker_id").orderBy("valid_from")
    changed = lambda c: (~F.col(c).eqNullSafe(F.lag(c).over(w))) & F.lag(F.lit(1)).over(w).isNotNull()
    x = history.select(
        "worker_id", "valid_from",
        changed("city").alias("_city"), changed("worker_type").alias("_type"), changed("is_active").alias("_act"),
    )
    return x.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_city").alias("city_changes"),
        F.count_if("_type").alias("type_changes"),
        F.count_if("_act").alias("active_changes"),
        F.min("valid_from").alias("first_valid_from"),
    )


def build_worker_history_changes(spark: SparkSession, landing: str) -> DataFrame:
    return worker_history_changes(marts.dim_worker_history(marts.worker_snapshot(spark, landing)))


def _corr(y: str, x: str) -> F.Column:
    """Pearson correlation over rows where x is not NULL; NULL below 3 rows or with
    zero variance on either side."""
    yy = F.when(F.col(x).isNotNull(), F.col(y).cast("double"))
    xx = F.col(x)
    n = F.count(xx)
    var_x = F.var_pop(xx)
    var_y = F.var_pop(yy)
    # all aggregates are computed before the condition, and F.corr divides by the variances
    return F.when((n >= 3) & (var_x > 0) & (var_y > 0), F.covar_pop(yy, xx) / (F.sqrt(var_x) * F.sqrt(var_y)))


def weather_booking_correlation(metrics: DataFrame) -> DataFrame:
    """Per city: days with weather and how daily volume correlates with rain, heat, wind."""
    any_w = F.col("precipitation").isNotNull() | F.col("temp_max").isNotNull() | F.col("windspeed_max").isNotNull()
    return metrics.filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.count_if(any_w).alias("days_with_weather"),
        _corr("bookings_total", "precipitation").alias("corr_precipitation"),
        _corr("bookings_total", "temp_max").alias("corr_temp_max"),
        _corr("bookings_total", "windspeed_max").alias("corr_windspeed_max"),
    )


def build_weather_booking_correlation(spark: SparkSession, landing: str) -> DataFrame:
    return weather_booking_correlation(marts.metrics_from_feeds(spark, landing))


def bookings_with_worker_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each booking with the worker version valid at its request time (as-of join on the
    trimmed history id); NULL worker columns when none is valid."""
    m = match_versions(
        fact.select("booking_id", "worker_id", "requested_at"),
        history.select("worker_id", "worker_type", "city", "is_active", "valid_from", "valid_to"),
        F.col("worker_id"),
        trim_spaces("worker_id"),
        "requested_at",
        prefer=[F.col("_v_worker_type").asc_nulls_last(), F.col("_v_city").asc_nulls_last(),
                F.col("_v_is_active").asc_nulls_last()],
    )
    return m.select(
        "booking_id", "worker_id", "requested_at",
        F.col("_v_worker_type").alias("worker_type"), F.col("_v_city").alias("worker_city"),
        F.col("_v_is_active").alias("worker_active"), F.col("_v_valid_from").alias("version_from"),
    )


def build_bookings_with_worker_as_of(spark: SparkSession, landing: str) -> DataFrame:
    history = marts.dim_worker_history(marts.worker_snapshot(spark, landing))
    return bookings_with_worker_as_of(marts.fact_from_feeds(spark, landing), history)


def anomalies_with_weather(metrics: DataFrame) -> DataFrame:
    """Flagged city-days with their metrics and that day's weather.

    The scores are computed on the metric rows themselves, so each flagged row keeps its
    own metrics and weather without a join back.
    """
    return marts.scored_metrics(metrics).filter("is_anomaly").select(
        "date", "city", "bookings_total", "ma30", "zscore", "fill_rate_pct",
        "temp_max", "temp_min", "precipitation", "windspeed_max",
    )


def build_anomalies_with_weather(spark: SparkSession, landing: str) -> DataFrame:
    return anomalies_with_weather(marts.metrics_from_feeds(spark, landing))


def approx_distinct_customers_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per request date and city.

    The sketch is merged across partitions, so a hot customer costs nothing extra.
    """
    return booking_groups(fact).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_approx")
    ).withColumnRenamed("requested_date", "date")


def booking_groups(fact: DataFrame):
    return fact.groupBy("requested_date", "city")


def build_approx_distinct_customers_daily(spark: SparkSession, landing: str) -> DataFrame:
    return approx_distinct_customers_daily(marts.fact_from_feeds(spark, landing))


def approx_assign_minutes_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of minutes to assign per city (Greenwald-Khanna
    sketches merged across partitions; rank error at most 1/accuracy of n)."""
    x = fact.filter(F.col("minutes_to_assign").isNotNull())
    q = F.percentile_approx("minutes_to_assign", [0.5, 0.9, 0.99], accuracy)
    return x.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "city", "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def build_approx_assign_minutes_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    return approx_assign_minutes_quantiles(marts.fact_from_feeds(spark, landing))


# ---------------------------------------------------------------- oracle SQL

from larkspur.plans.marts import FACT_BOOKINGS_SQL, METRICS_DAILY_SQL, _pct_sql
from larkspur.plans.staging import STG_CUSTOMERS_SQL, STG_WORKERS_SQL

CUSTOMER_BOOKING_SUMMARY_SQL = f"""
WITH f AS ({FACT_BOOKINGS_SQL}), d AS ({STG_CUSTOMERS_SQL}),
per AS (
  SELECT customer_id, count(*) AS bookings, CAST(sum(is_completed) AS BIGINT) AS completed,
    CAST(sum(is_canceled) AS BIGINT) AS canceled,
    sum(CASE WHEN is_completed = 1 THEN price END) AS spend,
    min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
  FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT d.customer_id, d.full_name, d.city, coalesce(p.bookings, 0) AS bookings,
  coalesce(p.completed, 0) AS completed, coalesce(p.canceled, 0) AS canceled,
  CAST(coalesce(p.spend, 0) AS DECIMAL(20,2)) AS completed_spend, p.first_requested_at, p.last_requested_at
FROM d LEFT JOIN per p ON d.customer_id = p.customer_id
UNION ALL
SELECT p.customer_id, NULL, NULL, p.bookings, p.completed, p.canceled, CAST(coalesce(p.spend, 0) AS DECIMAL(20,2)),
  p.first_requested_at, p.last_requested_at
FROM per p WHERE p.customer_id NOT IN (SELECT customer_id FROM d WHERE customer_id IS NOT NULL)"""

WORKER_PERFORMANCE_SQL = f"""
WITH f AS ({FACT_BOOKINGS_SQL}), d AS ({STG_WORKERS_SQL}),
per AS (
  SELECT worker_id, count(*) AS jobs, sum(is_completed) AS completed, sum(is_canceled) AS canceled,
    avg(minutes_to_complete) AS avg_minutes_to_complete
  FROM f WHERE worker_id IS NOT NULL GROUP BY worker_id)
SELECT d.worker_id, d.worker_type, d.city, d.is_active, coalesce(p.jobs, 0) AS jobs,
  CAST(coalesce(p.completed, 0) AS BIGINT) AS completed, CAST(coalesce(p.canceled, 0) AS BIGINT) AS canceled,
  p.avg_minutes_to_complete,
  {_pct_sql('coalesce(p.completed, 0)', 'coalesce(p.jobs, 0)')} AS completion_rate_pct
FROM d LEFT JOIN per p ON d.worker_id = p.worker_id"""

TOP_CUSTOMERS_BY_CITY_SQL = f"""
SELECT city, CAST(rank AS INTEGER) AS rank, customer_id, bookings, completed FROM (
  SELECT city, customer_id, count(*) AS bookings, CAST(sum(is_completed) AS BIGINT) AS completed,
    row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, sum(is_completed) DESC, customer_id ASC) AS rank
  FROM ({FACT_BOOKINGS_SQL}) WHERE customer_id IS NOT NULL AND city IS NOT NULL
  GROUP BY city, customer_id) WHERE rank <= 10"""

CUSTOMER_COHORT_ACTIVITY_SQL = f"""
WITH f AS (SELECT customer_id, CAST(date_trunc('month', requested_date) AS DATE) AS m
           FROM ({FACT_BOOKINGS_SQL}) WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM f GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, f.m AS activity_month,
  CAST(date_diff('month', c.cohort_month, f.m) AS INTEGER) AS months_since,
  count(DISTINCT f.customer_id) AS active_customers, count(*) AS bookings, s.cohort_size
FROM f JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, f.m, s.cohort_size"""

WEATHER_BOOKING_CORRELATION_SQL = f"""
WITH m AS ({METRICS_DAILY_SQL}),
c AS (
  SELECT city,
    count(*) FILTER (WHERE precipitation IS NOT NULL OR temp_max IS NOT NULL OR windspeed_max IS NOT NULL) AS days_with_weather,
    count(precipitation) AS n_p, var_pop(precipitation) AS vx_p, var_pop(CASE WHEN precipitation IS NOT NULL THEN bookings_total END) AS vy_p,
    corr(bookings_total, precipitation) AS c_p,
    count(temp_max) AS n_t, var_pop(temp_max) AS vx_t, var_pop(CASE WHEN temp_max IS NOT NULL THEN bookings_total END) AS vy_t,
    corr(bookings_total, temp_max) AS c_t,
    count(windspeed_max) AS n_w, var_pop(windspeed_max) AS vx_w, var_pop(CASE WHEN windspeed_max IS NOT NULL THEN bookings_total END) AS vy_w,
    corr(bookings_total, windspeed_max) AS c_w
  FROM m WHERE city IS NOT NULL GROUP BY city)
SELECT city, days_with_weather,
  CASE WHEN n_p >= 3 AND vx_p > 0 AND vy_p > 0 THEN c_p END AS corr_precipitation,
  CASE WHEN n_t >= 3 AND vx_t > 0 AND vy_t > 0 THEN c_t END AS corr_temp_max,
  CASE WHEN n_w >= 3 AND vx_w > 0 AND vy_w > 0 THEN c_w END AS corr_windspeed_max
FROM c"""

ANOMALIES_WITH_WEATHER_SQL = f"""
WITH m AS ({METRICS_DAILY_SQL}),
s AS (
  SELECT *, avg(bookings_total) OVER w AS ma30, stddev_samp(bookings_total) OVER w AS sd30
  FROM m WINDOW w AS (PARTITION BY city ORDER BY date ASC NULLS LAST ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT date, city, bookings_total, ma30, (bookings_total - ma30) / sd30 AS zscore, fill_rate_pct,
  temp_max, temp_min, precipitation, windspeed_max
FROM s WHERE sd30 IS NOT NULL AND sd30 <> 0 AND abs((bookings_total - ma30) / sd30) >= 3"""

from larkspur.plans.marts import DIM_WORKER_HISTORY_SQL

WORKER_HISTORY_CHANGES_SQL = f"""
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY valid_from) AS n,
    lag(city) OVER (PARTITION BY worker_id ORDER BY valid_from) AS p_city,
    lag(worker_type) OVER (PARTITION BY worker_id ORDER BY valid_from) AS p_type,
    lag(is_active) OVER (PARTITION BY worker_id ORDER BY valid_from) AS p_active
  FROM ({DIM_WORKER_HISTORY_SQL}))
SELECT worker_id, count(*) AS versions,
  count(*) FILTER (WHERE n > 1 AND city IS DISTINCT FROM p_city) AS city_changes,
  count(*) FILTER (WHERE n > 1 AND worker_type IS DISTINCT FROM p_type) AS type_changes,
  count(*) FILTER (WHERE n > 1 AND is_active IS DISTINCT FROM p_active) AS active_changes,
  min(valid_from) AS first_valid_from
FROM h GROUP BY worker_id"""

BOOKINGS_WITH_WORKER_AS_OF_SQL = f"""
SELECT booking_id, worker_id, requested_at, worker_type, worker_city, worker_active, version_from FROM (
  SELECT f.booking_id, f.worker_id, f.requested_at, h.worker_type, h.city AS worker_city,
    h.is_active AS worker_active, h.valid_from AS version_from,
    row_number() OVER (PARTITION BY f.booking_id
      ORDER BY h.valid_from DESC NULLS LAST, h.worker_type ASC NULLS LAST, h.city ASC NULLS LAST,
               h.is_active ASC NULLS LAST) AS rn
  FROM ({FACT_BOOKINGS_SQL}) f
  LEFT JOIN ({DIM_WORKER_HISTORY_SQL}) h
    ON trim(h.worker_id, ' ') = f.worker_id AND h.valid_from <= f.requested_at
       AND (h.valid_to IS NULL OR f.requested_at < h.valid_to))
WHERE rn = 1"""
