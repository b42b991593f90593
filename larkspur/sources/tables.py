"""Catalog tables stored as Parquet folders, replaced without a visible gap.

A table is a catalog entry pointing at one immutable folder.  Replacing it writes the new
rows to a fresh folder and then re-points the catalog entry, so a job may rebuild a table
from its own rows, a failed write leaves the old table in place, and readers never see a
half-written table.  Superseded folders are kept until the job that made them removes them.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larkspur.schemas import NAMESPACES, RAW_TABLES, WATERMARKS_DDL
from larkspur.session import new_run_folder, shared_root


def _plain(path: str) -> str:
    """A folder path without its ``file:`` scheme, for comparing locations."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def _only_folder(parts: str) -> str | None:
    """The folder that holds everything under a path pattern like ``table/{a}/*``; None if there are more."""
    root, _, choice = parts.partition("{")
    choice, _, rest = choice.partition("}")
    return root + choice if rest == "/*" and "," not in choice else None


#: Catalog tables also read the files in the folders below their own.
NESTED = "'recursiveFileLookup' = 'true'"


class ForeignTable(RuntimeError):
    """Raised when a catalog name is taken by a table stored outside the warehouse."""


class Warehouse:
    """Namespaces ``raw``, ``staging``, ``marts`` and ``ops`` rooted in one folder.

    The default root is the same for every job that shares ``spark.checkpoint.dir``, so a
    later job sees the tables of an earlier one.  Only that warehouse uses the plain catalog
    names; one with a root of its own has namespaces of its own (``raw_1c291ca3`` and so on).
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/larkspur/warehouse").rstrip("/")
        self._suffix = f"_{zlib.crc32(_plain(self.root).encode()):08x}" if root else ""
        self._owned: set[str] = set()
        self._made: set[str] = set()
        #: Table folders of a warehouse that the catalog does not know.
        self._folders: dict[str, str] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """A warehouse without tables, in a folder of its own, for a report built from scratch.

        Its tables are known to this object alone, so a report leaves the catalog as it was.
        """
        warehouse = cls(spark, new_run_folder(spark, "warehouse"))
        warehouse._folders = {}
        return warehouse

    def location(self, name: str) -> str:
        db, table = self._split(name)
        return f"{self.root}/{db}/{table}"

    @staticmethod
    def _split(name: str) -> tuple[str, str]:
        if "." not in name:
            return "marts", name
        db, table = name.split(".", 1)
        return db, table

    def qualified(self, name: str) -> str:
        db, table = self._split(name)
        return f"{db}{self._suffix}.{table}"

    def ensure_namespaces(self) -> None:
        for db in NAMESPACES if self._folders is None else ():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{self._suffix}")

    def exists(self, name: str) -> bool:
        """Whether ``name`` is a table of this warehouse.

        A catalog entry that points to another root belongs to somebody else: it is never
        replaced, and using its name raises an error.
        """
        q = self.qualified(name)
        if self._folders is not None:
            return q in self._folders
        if q in self._owned:
            return True
        if not self.spark.catalog.tableExists(q):
            return False
        folder = self.current_folder(name)
        if not _plain(folder).startswith(_plain(self.root) + "/"):
            raise ForeignTable(f"{q} is stored in {folder}, outside {self.root}")
        self._owned.add(q)
        return True

    def ensure_table(self, name: str, ddl: str) -> None:
        """Create an empty table with a fixed schema if absent; existing data is kept."""
        self.ensure_namespaces()
        if self.exists(name):
            return
        folder = self.new_folder(name)
        if self._folders is not None:
            self.spark.createDataFrame([], ddl).write.parquet(folder)
            self._folders[self.qualified(name)] = folder
            return
        q = self.qualified(name)
        self.spark.sql(f"CREATE TABLE {q} ({ddl}) USING parquet OPTIONS ({NESTED}) LOCATION '{folder}'")
        self._owned.add(q)

    def ensure_raw_tables(self) -> None:
        """The four raw tables and the watermarks table, each only if absent."""
        for t in RAW_TABLES:
            self.ensure_table(t.name, t.ddl)
        self.ensure_table("ops.ingestion_watermarks", WATERMARKS_DDL)

    def new_folder(self, name: str) -> str:
        folder = f"{self.location(name)}/v-{uuid.uuid4().hex[:16]}"
        self._made.add(folder)
        return folder

    def remove_copy(self, name: str, folder: str) -> None:
        """Remove rows of table ``name`` that this object stored itself; the current ones always stay."""
        made = {_plain(f): f for f in self._made}.get(_plain(folder))
        if made is None or _plain(self.current_folder(name)) == _plain(made):
            raise ValueError(f"{folder} is in use or was not made here")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made.remove(made)

    def remove_parts(self, folder: str, parts: str = "") -> None:
        """Remove a folder that this object made, or only the folders inside it that match ``parts``."""
        if folder not in self._made:
            raise ValueError(f"{folder} was not made here")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{parts}".rstrip("/"))
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        for found in files.globStatus(path) or ():
            files.delete(found.getPath(), True)

    def has_part(self, folder: str, part: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{part}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def move_part(self, folder: str, part: str, to: str, name: str) -> None:
        """Move a part of a folder that this object made, if there is one, into another such folder."""
        if not {folder, to} <= self._made:
            raise ValueError(f"{folder} or {to} was not made here")
        if not self.has_part(folder, part):
            return
        old, new = (self.spark._jvm.org.apache.hadoop.fs.Path(p) for p in (f"{folder}/{part}", f"{to}/{name}"))
        files = old.getFileSystem(self.spark._jsc.hadoopConfiguration())
        files.mkdirs(new.getParent())
        if files.exists(new) or not files.rename(old, new):
            raise OSError(f"{folder}/{part} could not be moved to {to}/{name}")

    def point_parts(self, name: str, parts: str, *, last: bool) -> None:
        """Make ``name`` read the folders that match the path pattern ``parts``.

        A catalog entry needs one folder.  If the ``last`` state is spread over more, it is stored in full there.
        """
        if self._folders is not None:
            self._folders[self.qualified(name)] = parts
        elif last and (folder := _only_folder(parts)):
            self.ensure_namespaces()
            if self.exists(name):  # a table of an earlier job may lack the option
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET SERDEPROPERTIES ({NESTED})")
            self.point(name, folder)
        elif last:
            self.replace(self.spark.read.parquet(parts), name)

    def replace(
        self,
        df: DataFrame,
        name: str,
        *,
        sort_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Replace table ``name`` in full by ``df`` and return the stored table.

        With ``sort_by`` the rows are range-partitioned and sorted on those columns before
        writing, so each file covers a narrow, mostly disjoint range and Parquet
        statistics let filters on them skip files.
        """
        self.ensure_namespaces()
        folder = self.new_folder(name)
        out = df
        if sort_by:
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").parquet(folder)
        self.point(name, folder)
        return self.table(name)

    def point(self, name: str, folder: str) -> None:
        """Make catalog entry ``name`` read the Parquet rows in ``folder``."""
        q = self.qualified(name)
        if self._folders is not None:
            self._folders[q] = folder
            return
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{folder}'")
            self.spark.sql(f"REFRESH TABLE {q}")
        else:
            self.spark.sql(f"CREATE TABLE {q} USING parquet OPTIONS ({NESTED}) LOCATION '{folder}'")
        self._owned.add(q)

    def table(self, name: str) -> DataFrame:
        if self._folders is not None:
            return self.spark.read.parquet(self._folders[self.qualified(name)])
        return self.spark.table(self.qualified(name))

    def current_folder(self, name: str) -> str:
        if self._folders is not None:
            return self._folders[self.qualified(name)]
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").filter(
            "col_name = 'Location'"
        ).collect()
        return rows[0]["data_type"]

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a staging model as a session view: no rows are stored."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
