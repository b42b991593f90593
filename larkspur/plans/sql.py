"""Oracle SQL (DuckDB dialect) for the raw tables, used to test the Spark plans.

Each constant is one SELECT over the landed feeds registered as views under their names
(``customer_feed``, ``worker_feed``, ``booking_feed``, ``weather_payloads``).
"""

from __future__ import annotations

from collections.abc import Sequence

from larkspur.schemas import BOOKING_COLUMNS, CUSTOMER_COLUMNS, WORKER_COLUMNS


def _csv(cols: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in cols)


def replay_sql(feed: str, columns: Sequence[str], key: str, version: str | None = "updated_at",
               guarded: bool = True, where: str = "TRUE", updates: Sequence[str] | None = None) -> str:
    """Stored rows after applying the loads of ``feed`` in order (closed form per key);
    ``updates`` limits the columns an update sets."""
    tie = [c for c in columns if c not in (key, version)]
    order = ", ".join(([f"{version} DESC NULLS LAST"] if version else []) + [f"{c} ASC NULLS LAST" for c in tie])
    if guarded and version:
        later = f"rn = 1 AND load_no > first_load AND {version} IS NOT NULL"
        best_order = f"{version} DESC, load_no DESC"
        take = f"b.{key} IS NOT NULL AND i.{version} IS NOT NULL AND b.{version} >= i.{version}"
    else:
        later = "rn = 1 AND load_no > first_load"
        best_order = "load_no DESC"
        take = f"b.{key} IS NOT NULL"
    upd = set(updates) if updates is not None else set(columns) - {key}
    picks = ", ".join(
        f"CASE WHEN {take} THEN b.{c} ELSE i.{c} END AS {c}" if c in upd else f"i.{c}" for c in columns
    )
    return f"""
SELECT {_csv(columns)} FROM (
  WITH f AS (SELECT {_csv(columns)}, load_no FROM {feed} WHERE {where}),
  k AS (
    SELECT *, min(load_no) OVER (PARTITION BY {key}) AS first_load,
           row_number() OVER (PARTITION BY {key}, load_no ORDER BY {order}) AS rn
    FROM f WHERE {key} IS NOT NULL),
  best AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {best_order}) AS r2
      FROM k WHERE {later}) WHERE r2 = 1)
  SELECT {picks} FROM k i LEFT JOIN best b ON i.{key} = b.{key}
  WHERE i.load_no = i.first_load
  UNION ALL
  SELECT {_csv(columns)} FROM f WHERE {key} IS NULL
)"""


RAW_CUSTOMERS_SQL = replay_sql("customer_feed", CUSTOMER_COLUMNS, "customer_id")
RAW_WORKERS_SQL = replay_sql("worker_feed", WORKER_COLUMNS, "worker_id")
RAW_BOOKINGS_SQL = replay_sql("booking_feed", BOOKING_COLUMNS, "booking_id")
RAW_BOOKINGS_UNVERSIONED_SQL = replay_sql("booking_feed", BOOKING_COLUMNS, "booking_id", guarded=False)

# Weather: triage and decode with DuckDB's JSON functions, then the latest fetch per day.
WEATHER_DAYS_SQL = """
WITH p AS (
  SELECT fetch_id, city, fetched_at, payload,
         CASE WHEN payload IS NULL OR NOT coalesce(json_valid(payload), FALSE) THEN NULL
              ELSE json_extract(payload, '$.daily') END AS daily
  FROM weather_payloads),
t AS (
  SELECT *,
    CASE
      WHEN payload IS NULL OR NOT coalesce(json_valid(payload), FALSE) THEN 'error'
      WHEN daily IS NULL OR json_type(daily) <> 'OBJECT' OR json_extract(daily, '$.time') IS NULL
           OR json_type(json_extract(daily, '$.time')) = 'NULL' THEN 'empty'
      WHEN json_type(json_extract(daily, '$.temperature_2m_max')) IS DISTINCT FROM 'ARRAY'
        OR json_type(json_extract(daily, '$.temperature_2m_min')) IS DISTINCT FROM 'ARRAY'
        OR json_type(json_extract(daily, '$.precipitation_sum')) IS DISTINCT FROM 'ARRAY'
        OR json_type(json_extract(daily, '$.windspeed_10m_max')) IS DISTINCT FROM 'ARRAY'
        OR json_array_length(json_extract(daily, '$.temperature_2m_max')) <> json_array_length(json_extract(daily, '$.time'))
        OR json_array_length(json_extract(daily, '$.temperature_2m_min')) <> json_array_length(json_extract(daily, '$.time'))
        OR json_array_length(json_extract(daily, '$.precipitation_sum')) <> json_array_length(json_extract(daily, '$.time'))
        OR json_array_length(json_extract(daily, '$.windspeed_10m_max')) <> json_array_length(json_extract(daily, '$.time'))
        THEN 'error'
      WHEN json_array_length(json_extract(daily, '$.time')) = 0 THEN 'empty'
      ELSE 'ok' END AS outcome
  FROM p)
SELECT fetch_id, city, fetched_at, outcome,
       CAST(CASE WHEN outcome = 'ok' THEN json_array_length(json_extract(daily, '$.time')) ELSE 0 END AS INTEGER) AS day_rows,
       daily
FROM t"""

TRIAGE_WEATHER_SQL = f"SELECT fetch_id, city, fetched_at, outcome, day_rows FROM ({WEATHER_DAYS_SQL})"

DECODE_WEATHER_SQL = f"""
SELECT fetch_id, CAST(i AS INTEGER) AS position, city,
  CASE WHEN regexp_full_match(json_extract_string(daily, '$.time[' || i || ']'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(json_extract_string(daily, '$.time[' || i || ']') AS DATE) END AS date,
  CAST(json_extract(daily, '$.temperature_2m_max[' || i || ']') AS DOUBLE) AS temp_max,
  CAST(json_extract(daily, '$.temperature_2m_min[' || i || ']') AS DOUBLE) AS temp_min,
  CAST(json_extract(daily, '$.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation,
  CAST(json_extract(daily, '$.windspeed_10m_max[' || i || ']') AS DOUBLE) AS windspeed_max,
  fetched_at AS updated_at
FROM ({WEATHER_DAYS_SQL}) w, range(0, w.day_rows) AS r(i)
WHERE outcome = 'ok'"""

RAW_WEATHER_SQL = f"""
WITH d AS ({DECODE_WEATHER_SQL})
SELECT city, date, temp_max, temp_min, precipitation, windspeed_max, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY updated_at DESC, fetch_id DESC, position DESC) AS rn
  FROM d WHERE date IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT city, date, temp_max, temp_min, precipitation, windspeed_max, updated_at FROM d WHERE date IS NULL"""


def latest_sql(source: str, columns: Sequence[str], key_expr: str, key: str, version: str = "updated_at") -> str:
    """One row per ``key_expr``: greatest version, NULL last, ties by the rest ascending."""
    tie = [c for c in columns if c not in (key, version)]
    order = ", ".join([f"{version} DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in tie])
    return f"""
SELECT {_csv(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM (SELECT * REPLACE ({key_expr} AS {key}) FROM ({source}))) WHERE rn = 1"""


def history_sql(feed: str, columns: Sequence[str], key: str, version: str = "updated_at") -> str:
    """Type-2 history after a snapshot following every load, from the feed in one pass:
    the snapshot's source after load L is the first-load winner unless a later winner's
    version (the greatest so far, latest load on ties) reaches every first-load copy."""
    rest = [c for c in columns if c != key]
    tie = [c for c in columns if c not in (key, version)]
    order = ", ".join([f"{version} DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in tie])
    struct = ", ".join(f"{c} := {c}" for c in rest)
    pick = ", ".join(
        f"CASE WHEN best IS NOT NULL AND vmax IS NOT NULL AND vmax <= best.{version} THEN best.{c} ELSE init.{c} END AS {c}"
        for c in rest
    )
    return f"""
SELECT {_csv(columns)}, valid_from, valid_to FROM (
  WITH f AS (SELECT {_csv(columns)}, load_no FROM {feed} WHERE {key} IS NOT NULL),
  k AS (
    SELECT *, min(load_no) OVER (PARTITION BY {key}) AS first_load,
           row_number() OVER (PARTITION BY {key}, load_no ORDER BY {order}) AS rn
    FROM f),
  vm AS (SELECT {key}, max({version}) AS vmax FROM k WHERE load_no = first_load GROUP BY {key}),
  w AS (
    SELECT *,
      arg_max(struct_pack({struct}),
              CASE WHEN load_no > first_load AND {version} IS NOT NULL
                   THEN epoch_us({version}) * 1000 + load_no END)
        OVER (PARTITION BY {key} ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best,
      first_value(struct_pack({struct})) OVER (PARTITION BY {key} ORDER BY load_no) AS init
    FROM k WHERE rn = 1),
  src AS (SELECT w.{key}, w.load_no, {pick} FROM w JOIN vm USING ({key})),
  opened AS (
    SELECT *, lag({version}) OVER (PARTITION BY {key} ORDER BY load_no) AS prev,
              row_number() OVER (PARTITION BY {key} ORDER BY load_no) AS n
    FROM src)
  SELECT {_csv(columns)}, {version} AS valid_from,
         lead({version}) OVER (PARTITION BY {key} ORDER BY load_no) AS valid_to
  FROM opened WHERE n = 1 OR (prev IS NOT NULL AND {version} > prev)
)"""


WORKER_SNAPSHOT_SQL = history_sql("worker_feed", WORKER_COLUMNS, "worker_id")
