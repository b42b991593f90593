"""A durable record of applied batches and the table folder each one produced.

Each applied batch appends one small Parquet file.  Spark commits a write by moving its
files into place at job commit, so a write that dies half-way leaves no visible row.
The current state of a table is the folder of its latest recorded batch, which makes a
load that was written but never recorded simply invisible.

The records are read once when the ledger is opened and kept in memory afterwards; one
job at a time writes a ledger.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_DDL = "table_name STRING, batch_id BIGINT, folder STRING, applied_at TIMESTAMP_NTZ"


class Ledger:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._records: dict[str, dict[int, str]] | None = None

    def rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_DDL).parquet(self.folder)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LEDGER_DDL)
            raise

    def _load(self) -> dict[str, dict[int, str]]:
        if self._records is None:
            records: dict[str, dict[int, str]] = {}
            for r in self.rows().select("table_name", "batch_id", "folder").collect():
                records.setdefault(r[0], {})[int(r[1])] = r[2]
            self._records = records
        return self._records

    def applied(self, table: str) -> set[int]:
        """Batch ids already applied to ``table`` (one small row per batch)."""
        return set(self._load().get(table, {}))

    def latest_folder(self, table: str) -> str | None:
        done = self._load().get(table, {})
        return done[max(done)] if done else None

    def folder_before(self, table: str, batch_id: int) -> str | None:
        """Folder of the latest recorded batch below ``batch_id`` (None if there is none)."""
        done = self._load().get(table, {})
        earlier = [b for b in done if b < batch_id]
        return done[max(earlier)] if earlier else None

    def folder_of(self, table: str, batch_id: int) -> str | None:
        return self._load().get(table, {}).get(batch_id)

    def record(self, table: str, batch_id: int, folder: str) -> None:
        self.record_all([(table, batch_id, folder)])

    def record_all(self, batches: list[tuple[str, int, str]]) -> None:
        """Record several batches (table, batch id, folder) with one write: all of them or none."""
        if not batches:
            return
        now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")
        # literals need no Python worker, whose start took longer than the rest of a record
        rows = F.array(*(
            F.struct(F.lit(table).alias("table_name"), F.lit(int(batch_id)).cast("long").alias("batch_id"), F.lit(folder).alias("folder"), now.alias("applied_at"))
            for table, batch_id, folder in batches))
        self.spark.range(1, numPartitions=1).select(F.inline(rows)).write.mode("append").parquet(self.folder)
        for table, batch_id, folder in batches:
            self._load().setdefault(table, {})[int(batch_id)] = folder
