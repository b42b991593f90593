"""Table layouts, keys and the declared data checks.

Raw tables are fixed: their schemas never evolve.  Every column is nullable so that the
data checks can see bad rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CUSTOMER_COLUMNS = ("customer_id", "full_name", "email", "phone", "city", "created_at", "updated_at")
WORKER_COLUMNS = ("worker_id", "worker_name", "worker_type", "city", "is_active", "created_at", "updated_at")
BOOKING_COLUMNS = (
    "booking_id", "customer_id", "worker_id", "city", "channel", "status", "price",
    "requested_at", "assigned_at", "completed_at", "canceled_at", "updated_at",
)
WEATHER_COLUMNS = ("city", "date", "temp_max", "temp_min", "precipitation", "windspeed_max", "updated_at")
WEATHER_MEASURES = ("temp_max", "temp_min", "precipitation", "windspeed_max")

CUSTOMERS_DDL = (
    "customer_id STRING, full_name STRING, email STRING, phone STRING, city STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
WORKERS_DDL = (
    "worker_id STRING, worker_name STRING, worker_type STRING, city STRING, is_active BOOLEAN, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
BOOKINGS_DDL = (
    "booking_id STRING, customer_id STRING, worker_id STRING, city STRING, channel STRING, "
    "status STRING, price DECIMAL(10,2), requested_at TIMESTAMP_NTZ, assigned_at TIMESTAMP_NTZ, "
    "completed_at TIMESTAMP_NTZ, canceled_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
WEATHER_DDL = (
    "city STRING, date DATE, temp_max DOUBLE, temp_min DOUBLE, precipitation DOUBLE, "
    "windspeed_max DOUBLE, updated_at TIMESTAMP_NTZ"
)
WATERMARKS_DDL = "source_name STRING, last_updated_at TIMESTAMP_NTZ"


def struct_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


@dataclass(frozen=True)
class RawTable:
    """A keyed raw table fed by weekly loads of one landed feed.

    Only a table with ``free_text`` may have line ends inside its CSV fields; files of the
    others are read by many tasks at once.
    """

    name: str
    feed: str
    ddl: str
    keys: tuple[str, ...]
    version: str = "updated_at"
    free_text: bool = True

    @property
    def schema(self) -> T.StructType:
        return struct_of(self.ddl)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)


RAW_CUSTOMERS = RawTable("raw.customers", "customer_feed", CUSTOMERS_DDL, ("customer_id",))
RAW_WORKERS = RawTable("raw.workers", "worker_feed", WORKERS_DDL, ("worker_id",))
RAW_BOOKINGS = RawTable("raw.bookings", "booking_feed", BOOKINGS_DDL, ("booking_id",), free_text=False)
RAW_WEATHER = RawTable("raw.weather", "weather_payloads", WEATHER_DDL, ("city", "date"))
CSV_TABLES = (RAW_CUSTOMERS, RAW_WORKERS, RAW_BOOKINGS)
RAW_TABLES = CSV_TABLES + (RAW_WEATHER,)

NAMESPACES = ("raw", "staging", "marts", "ops")


@dataclass(frozen=True)
class Check:
    """One declared data check: not_null, unique or relationships."""

    table: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None


# The 22 declared checks, in declaration order: raw sources first, then the marts.
DECLARED_CHECKS = (
    Check("raw.customers", "customer_id", "not_null"),
    Check("raw.customers", "customer_id", "unique"),
    Check("raw.workers", "worker_id", "not_null"),
    Check("raw.workers", "worker_id", "unique"),
    Check("raw.bookings", "booking_id", "not_null"),
    Check("raw.bookings", "booking_id", "unique"),
    Check("raw.bookings", "updated_at", "not_null"),
    Check("dim_customer", "customer_id", "not_null"),
    Check("dim_customer", "customer_id", "unique"),
    Check("dim_worker", "worker_id", "not_null"),
    Check("dim_worker", "worker_id", "unique"),
    Check("fact_bookings", "booking_id", "not_null"),
    Check("fact_bookings", "booking_id", "unique"),
    Check("fact_bookings", "customer_id", "relationships", "dim_customer", "customer_id"),
    Check("fact_bookings", "worker_id", "relationships", "dim_worker", "worker_id"),
    Check("fact_bookings", "requested_date", "not_null"),
    Check("metrics_daily", "date", "not_null"),
    Check("metrics_daily", "city", "not_null"),
    Check("dim_worker_history", "worker_id", "not_null"),
    Check("dim_worker_history", "valid_from", "not_null"),
    Check("dim_worker_current", "worker_id", "not_null"),
    Check("dim_worker_current", "worker_id", "unique"),
)
