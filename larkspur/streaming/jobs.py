"""Structured Streaming jobs over landed feeds read as file streams.

Every job reads its source with an explicit schema and takes each micro-batch with
``foreachBatch``.  The stream's checkpoint records which files were taken; the ledger
records which loads or payloads were applied, so a micro-batch replayed after a stop
never applies anything twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions import trim_spaces
from larkspur.operators.history import snapshot_step
from larkspur.operators.merge import upsert
from larkspur.operators.timeline import FROM, TO, expand_loads
from larkspur.plans import marts
from larkspur.plans.staging import stg_bookings
from larkspur.plans.weekly import staged_timeline
from larkspur.schemas import BOOKING_COLUMNS, RAW_BOOKINGS, RAW_WEATHER, RAW_WORKERS, RawTable, struct_of
from larkspur.sources.feeds import LANDED, LOAD
from larkspur.sources.tables import Warehouse
from larkspur.sources.weather import OK, decode_payloads, triage_payloads
from larkspur.streaming.ledger import Ledger
from larkspur.streaming.loader import OutOfOrderLoad, ResumableLoader

PAYLOAD_DDL = "fetch_id BIGINT, city STRING, fetched_at TIMESTAMP_NTZ, payload STRING"


def feed_schema(table: RawTable):
    return struct_of(f"{table.ddl}, {LOAD} INT, {LANDED} TIMESTAMP_NTZ")


def read_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).format("parquet").load(source)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _apply_landed_loads(wh: Warehouse, table: RawTable, source: str, checkpoint: str, ledger: Ledger,
                        loader: ResumableLoader, apply: Callable[[int, DataFrame], None]) -> None:
    """Take all files landed in ``source`` and apply their loads in ascending order.

    A load may come in any number of files, and a micro-batch may hold any of them.  So
    arriving rows are only stored at first; once every landed file is taken, ``apply`` gets
    each load with all of its rows.  A run that was stopped in between applies the loads of
    the stored rows again, so ``apply`` must skip what it has recorded.  The files of a load
    must be landed before a run starts: rows for a load of an earlier run, or an older one,
    raise an error and are never skipped.  This also holds for a run that was stopped: the
    ledger notes which arrivals each load was applied with.
    """
    arrived, settled = f"arrivals.{table.name}", f"settled.{table.name}"

    def keep(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in ledger.applied(arrived):
            folder = wh.new_folder(arrived)
            batch.write.parquet(folder)
            ledger.record(arrived, batch_id, folder)

    schema = feed_schema(table)
    _run(read_stream(wh.spark, source, schema), keep, checkpoint)
    # the batches up to a settled one are applied; its note is the last load among them
    last_batch = max(ledger.applied(settled), default=-1)
    new = sorted(b for b in ledger.applied(arrived) if b > last_batch)
    if not new:
        return
    rows = wh.spark.read.schema(schema).parquet(*[ledger.folder_of(arrived, b) for b in new])
    loads = sorted(int(r[0]) for r in rows.select(LOAD).distinct().collect())
    last_load = int(ledger.folder_of(settled, last_batch)) if last_batch >= 0 else None
    if loads and last_load is not None and loads[0] <= last_load:
        raise OutOfOrderLoad(f"rows of load {loads[0]} arrived after load {last_load} was applied")
    applied = ledger.applied(table.name)
    loader.prepare(rows)
    taken = {n: f"taken.{table.name}.{n}" for n in loads}
    ledger.record_all([(taken[n], new[-1], "") for n in loads if n not in applied and new[-1] not in ledger.applied(taken[n])])
    for n in loads:
        if n in applied:
            seen = max(ledger.applied(taken[n]), default=-1)
            later = [ledger.folder_of(arrived, b) for b in new if b > seen]
            if later and not wh.spark.read.schema(schema).parquet(*later).filter(F.col(LOAD) == n).isEmpty():
                raise OutOfOrderLoad(f"more rows of load {n} arrived after it was applied")
        apply(n, rows.filter(F.col(LOAD) == n))
    if loads:
        ledger.record(settled, new[-1], str(loads[-1]))


def stream_booking_upserts(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str, ledger: Ledger) -> DataFrame:
    """Keep raw bookings current from the booking feed read as a stream."""
    loader = ResumableLoader(wh, RAW_BOOKINGS, ledger)

    _apply_landed_loads(wh, RAW_BOOKINGS, source, checkpoint, ledger, loader, loader.apply)
    return wh.table(RAW_BOOKINGS.name)


def stream_worker_history(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str, ledger: Ledger) -> DataFrame:
    """Raw workers and their type-2 history from the worker feed read as a stream: each
    load is applied and then snapshot, both exactly once."""
    loader = ResumableLoader(wh, RAW_WORKERS, ledger)
    name = "staging.workers_snapshot"
    snap_ddl = f"{RAW_WORKERS.ddl}, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    snaps = ResumableLoader(
        wh, RawTable(name, "", snap_ddl, ("worker_id",)), ledger,
        step=lambda stored, raw: snapshot_step(stored, raw, ["worker_id"]),
    )

    def apply(n: int, rows: DataFrame) -> None:
        loader.apply(n, rows)
        snaps.apply(n, spark.read.schema(RAW_WORKERS.schema).parquet(ledger.folder_of(RAW_WORKERS.name, n)))

    _apply_landed_loads(wh, RAW_WORKERS, source, checkpoint, ledger, loader, apply)
    return wh.table(name)


WEATHER_STATE = "ops.weather_days"
WEATHER_STATE_DDL = f"{RAW_WEATHER.ddl}, fetch_id BIGINT, position INT"
TRIAGE_LOG = "ops.weather_triage"


def stream_weather_payloads(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str, ledger: Ledger) -> DataFrame:
    """Decode payloads as they arrive and keep raw weather current.

    The stored day rows keep their fetch id, and an incoming day replaces a stored one
    only when its (fetched_at, fetch_id) is greater, so arrival order never matters.
    Applied fetch ids are recorded, so a replayed micro-batch adds nothing twice.
    """
    wh.ensure_table(WEATHER_STATE, WEATHER_STATE_DDL)
    wh.ensure_table(TRIAGE_LOG, "fetch_id BIGINT, city STRING, fetched_at TIMESTAMP_NTZ, outcome STRING, day_rows INT")
    state = RawTable(WEATHER_STATE, "", WEATHER_STATE_DDL, ("city", "date"), "_version")

    def merge(stored: DataFrame, days: DataFrame) -> DataFrame:
        version = F.struct(F.col("updated_at"), F.col("fetch_id"))
        dated = days.filter(F.col("date").isNotNull())
        w = Window.partitionBy("city", "date").orderBy(F.desc("updated_at"), F.desc("fetch_id"), F.desc("position"))
        best = dated.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r").withColumn("_version", version)
        s = stored.withColumn("_version", version)
        kept_null = s.filter(F.col("date").isNull())
        merged = upsert(s.filter(F.col("date").isNotNull()), best, ["city", "date"], "_version")
        return merged.unionByName(kept_null).unionByName(
            days.filter(F.col("date").isNull()).withColumn("_version", version)
        ).drop("_version")

    loader = ResumableLoader(wh, state, ledger, step=merge)

    def handle(batch: DataFrame, batch_id: int) -> None:
        logged = wh.table(TRIAGE_LOG).select("fetch_id")
        fresh = triage_payloads(batch).join(logged, "fetch_id", "left_anti")
        log = fresh.select("fetch_id", "city", "fetched_at", "outcome", "day_rows").checkpoint(eager=True)
        days = decode_payloads(batch.join(log.filter(F.col("outcome") == OK).select("fetch_id"), "fetch_id", "left_semi"))
        rows = days.select(
            "city", "date", "temp_max", "temp_min", "precipitation", "windspeed_max",
            F.col("fetched_at").alias("updated_at"), "fetch_id", "position",
        )
        loader.apply(batch_id, rows)
        wh.replace(wh.table(TRIAGE_LOG).unionByName(log), TRIAGE_LOG)

    _run(read_stream(spark, source, struct_of(PAYLOAD_DDL)), handle, checkpoint)
    return wh.table(WEATHER_STATE).select(*RAW_WEATHER.columns)


TOTALS_STATE = "ops.daily_totals_state"
TOTALS_SUMS = ("bookings_total", "bookings_completed", "bookings_canceled",
               "_n_assign", "_s_assign", "_n_complete", "_s_complete")


def _contributions(fact: DataFrame, sign: int, *also: Column) -> DataFrame:
    m_a, m_c = F.col("minutes_to_assign"), F.col("minutes_to_complete")
    s = F.lit(sign)
    return fact.select(
        F.col("requested_date").alias("date"), "city",
        s.alias("bookings_total"), (s * F.col("is_completed")).alias("bookings_completed"),
        (s * F.col("is_canceled")).alias("bookings_canceled"),
        (s * F.when(m_a.isNotNull(), 1).otherwise(0)).alias("_n_assign"),
        (s * F.coalesce(m_a, F.lit(0))).alias("_s_assign"),
        (s * F.when(m_c.isNotNull(), 1).otherwise(0)).alias("_n_complete"),
        (s * F.coalesce(m_c, F.lit(0))).alias("_s_complete"),
        *also,
    )


def totals_view(state: DataFrame, *also: str) -> DataFrame:
    """Daily totals from the running sums, dropping groups that no longer have rows."""
    return state.filter(F.col("bookings_total") > 0).select(
        "date", "city", "bookings_total", "bookings_completed", "bookings_canceled",
        F.when(F.col("_n_assign") > 0, F.col("_s_assign") / F.col("_n_assign")).alias("avg_minutes_to_assign"),
        F.when(F.col("_n_complete") > 0, F.col("_s_complete") / F.col("_n_complete")).alias("avg_minutes_to_complete"),
        *also,
    )


def _staged_in(wh: Warehouse, folder: str | None, ids: DataFrame) -> DataFrame:
    """Staged bookings of the given trimmed ids in a stored raw-bookings folder."""
    if folder is None:
        raw = wh.spark.createDataFrame([], RAW_BOOKINGS.ddl)
    else:
        raw = wh.spark.read.schema(RAW_BOOKINGS.schema).parquet(folder)
    return stg_bookings(raw.join(ids, trim_spaces(raw["booking_id"]).eqNullSafe(ids["_id"]), "left_semi"))


def load_deltas(states: DataFrame, totals: DataFrame, first: int) -> DataFrame:
    """What each load (``_at``) changes in the daily sums; only city-days that it changes have a row.

    ``states`` are raw bookings with the range of loads in which they hold, from load ``first`` on, and
    ``totals`` the sums before that load.
    """
    fact = marts.fact_bookings(staged_timeline(states, trim_spaces("booking_id")), keep=(FROM, TO))
    begun = _contributions(fact, 1, F.col(FROM).alias("_at"))
    ended = _contributions(fact.filter(F.col(TO).isNotNull()), -1, F.col(TO).alias("_at"))
    # the states at ``first`` are the whole table, so what was counted before is taken off there
    before = totals.select("date", "city", *((-F.col(c)).alias(c) for c in TOTALS_SUMS), F.lit(first).alias("_at"))
    sums = begun.unionByName(ended).unionByName(before).groupBy("_at", "date", "city").agg(*(F.sum(c).alias(c) for c in TOTALS_SUMS))
    return sums.filter(" or ".join(f"{c} <> 0" for c in TOTALS_SUMS))


def sums_after_each_load(stored: DataFrame, deltas: DataFrame, loads: Sequence[int]) -> DataFrame:
    """The daily sums as they stand after each of ``loads``, from those ``stored`` before and each load's changes."""
    steps = stored.withColumn("_at", F.lit(loads[0])).unionByName(deltas)
    steps = steps.groupBy("date", "city", "_at").agg(*(F.sum(c).alias(c) for c in TOTALS_SUMS))
    w = Window.partitionBy("date", "city").orderBy("_at")
    so_far = [F.sum(c).over(w).cast("bigint").alias(c) for c in TOTALS_SUMS]
    return expand_loads(steps.select("date", "city", *so_far, F.col("_at").alias(FROM), F.lead("_at").over(w).alias(TO)), loads, LOAD)


def stream_daily_totals(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str, ledger: Ledger,
                        on_load=None, on_sums=None) -> DataFrame:
    """Maintain daily city totals while booking loads stream in.

    A booking that moves from pending to completed, or to another day or city, moves its
    counts.  What each landed load changes, and the daily sums after it, are found in one pass over the
    bookings; load by load the raw bookings and the sums are then brought up to date.  ``on_sums`` gets
    the sums after each of these loads, ``on_load`` each load and its changes.  After a stop between these two writes the
    load's changes follow from the ledger's folders before and after it: only the trimmed ids
    that it touches are staged again, their previous rows subtracted and the new ones added.
    """
    loader = ResumableLoader(wh, RAW_BOOKINGS, ledger)
    state_ddl = "date DATE, city STRING, " + ", ".join(f"{c} BIGINT" for c in TOTALS_SUMS)
    state_loader = ResumableLoader(
        wh, RawTable(TOTALS_STATE, "", state_ddl, ("date", "city"), None), ledger,
        step=lambda stored, delta: stored.unionByName(delta).groupBy("date", "city").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in TOTALS_SUMS]
        ),
    )

    deltas: list[DataFrame] = []

    def redone(n: int, rows: DataFrame) -> DataFrame:
        ids = rows.select(trim_spaces("booking_id").alias("_id")).distinct()
        old = _staged_in(wh, ledger.folder_before(RAW_BOOKINGS.name, n), ids)
        new = _staged_in(wh, ledger.folder_of(RAW_BOOKINGS.name, n), ids)
        return _contributions(marts.fact_bookings(old), -1).unionByName(
            _contributions(marts.fact_bookings(new), 1)
        )

    def apply(n: int, rows: DataFrame) -> None:
        states = loader.prepared_states(n)
        if states is not None and not deltas:
            folder = wh.new_folder("ops.daily_totals_changes")
            load_deltas(states, wh.table(TOTALS_STATE), n).coalesce(1).write.parquet(folder)
            deltas.append(wh.spark.read.parquet(folder))
            loads = [m for m in loader.prepared_loads() if m >= n]
            sums = state_loader.prepare_tables(sums_after_each_load(wh.table(TOTALS_STATE), deltas[0], loads))
            if on_sums is not None:
                on_sums(sums)
        loader.apply(n, rows)
        delta = redone(n, rows) if states is None else deltas[0].filter(F.col("_at") == n).drop("_at")
        state_loader.apply(n, delta)
        if on_load is not None:
            on_load(n, delta)

    _apply_landed_loads(wh, RAW_BOOKINGS, source, checkpoint, ledger, loader, apply)
    return totals_view(wh.table(TOTALS_STATE))


ANOMALIES_DDL = ("date DATE, city STRING, bookings_total BIGINT, ma30 DOUBLE, sd30 DOUBLE, zscore DOUBLE, "
                 "is_anomaly BOOLEAN")


def stream_anomaly_flags(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str, ledger: Ledger) -> DataFrame:
    """Re-score city-days as booking loads stream in.

    Totals are maintained as in ``stream_daily_totals``.  Every load's city-days are scored on the
    totals after it (one row per city-day, so a late booking re-scores the later rows of its city),
    for all landed loads in one pass, and ``marts.anomalies_daily`` shows them load by load.  After a
    stop inside a load, only the cities whose totals it changed are re-scored; others keep their rows.
    """
    wh.ensure_raw_tables()
    weather = wh.table(RAW_WEATHER.name)
    anomalies = RawTable("marts.anomalies_daily", "", ANOMALIES_DDL, ("date", "city"))

    # recorded like any load, so a stop before this write is made up for by the next run
    scores = ResumableLoader(wh, anomalies, ledger)

    def score_all(sums: DataFrame) -> None:
        metrics = marts.metrics_daily_from_totals(totals_view(sums, LOAD), weather, keep=(LOAD,))
        scores.prepare_tables(marts.scored_metrics(metrics, by=(LOAD, "city")).select(*marts.ANOMALY_COLUMNS, LOAD))

    def rescore(n: int, delta: DataFrame) -> None:
        if scores.prepared_table(n) is not None:
            scores.apply(n, delta)
            return
        cities = delta.select(F.col("city").alias("_c")).distinct()

        def replace_cities(stored: DataFrame, scored: DataFrame) -> DataFrame:
            return stored.join(cities, stored["city"].eqNullSafe(cities["_c"]), "left_anti").unionByName(scored)

        totals = totals_view(wh.table(TOTALS_STATE))
        touched = totals.join(cities, totals["city"].eqNullSafe(cities["_c"]), "left_semi")
        scores.step = replace_cities
        scores.apply(n, marts.anomalies_daily(marts.metrics_daily_from_totals(touched, weather)))

    stream_daily_totals(spark, wh, source, checkpoint, ledger, on_load=rescore, on_sums=score_all)
    return wh.table("marts.anomalies_daily")
