"""larkspur: booking analytics on Spark.

Turns the raw weekly feeds of a home-service booking business (customer, worker and
booking CSV exports, JSON weather payloads) into checked analytical tables:
version-guarded upserts, cleaned staging views, a booking fact, type-2 worker history,
daily city metrics joined to weather, trailing z-score anomalies and declarative data
checks.  Everything is expressed as DataFrame transformations so that Catalyst plans
the work and it scales out with the cluster.
"""

__all__ = ["schemas", "session"]
