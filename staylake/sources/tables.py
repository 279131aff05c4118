"""Layered Parquet tables in the session catalog.

Each layer (``landing``, ``bronze``, ``silver``, ``gold``) is a catalog
database and each model a Parquet table in it.  Replacing a table writes the
new content to a fresh version folder and then points the catalog entry at
it: readers never see a half-written table, a job that dies mid-write leaves
the previous version in place, and nothing is deleted.  Old versions stay on
storage for rollback until the operator's retention policy removes them.

A table may be stored in parts: partitions of a column that readers do not see.
Each part can then be replaced on its own, again by writing a fresh folder and
pointing the partition at it, and the other parts stay as they are.

Landing tables are append-only and may gain columns: a new column is added to
the table and earlier rows read it as NULL.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylake.session import shared_root


# Catalog changes (create, drop, repoint) from concurrent writers in one
# process are serialised; the data writes themselves run in parallel.
_CATALOG_LOCK = threading.RLock()


# The partition column of tables stored in parts, and the part that holds a
# table which was stored without.
PART = "stored_part"
WHOLE = "whole"

# Stored tables are kept for long and read often: smaller files are worth the time.
COMPRESSION = "zstd"


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def version_id(kind: str = "v") -> str:
    """Name of a fresh version folder: ``v`` for a whole table, ``p`` for some
    of its parts."""
    return time.strftime(f"{kind}%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    """Catalog databases of Parquet tables under one shared root folder.

    ``namespace`` prefixes the database names, so separate deployments (or
    test runs) can share a session without touching each other's tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = ""):
        self.spark = spark
        self.root = (root or f"{shared_root(spark)}/warehouse").rstrip("/")
        self.namespace = namespace

    # -- names -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def _ensure_database(self, layer: str) -> None:
        with _CATALOG_LOCK:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                f"LOCATION {_quoted(f'{self.root}/{self.database(layer)}')}"
            )

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table is there, in this session's catalog or, written
        by an earlier session, only in the warehouse folder.  A table found
        there is entered in the catalog."""
        if self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            return True
        versions = self._recorded_versions(layer, name)
        if not versions:
            return False
        # Start from the last version of the whole table and follow the parts
        # that were replaced since.
        first = max(i for i, version in enumerate(versions) if not version.startswith("p"))
        folders = [self._folder(layer, name, version) for version in versions[first:]]
        parts = self._part_folders(folders[0]) or ({WHOLE: folders[0]} if len(folders) > 1 else {})
        for folder in folders[1:]:
            parts |= self._part_folders(folder)
        some = next(iter(parts.values()), folders[0])
        schema = self.spark.read.option("mergeSchema", "true").parquet(some).schema
        self._ensure_database(layer)
        with _CATALOG_LOCK:
            self._create(layer, name, folders[0], schema, parts)
        return True

    def _folder(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{self.database(layer)}/{name}/{version}"

    # -- versions ------------------------------------------------------------
    # The catalog may forget tables when a session ends, so each change of
    # version also leaves an empty file beside the data, named by a running
    # number and the version.
    def _version_files(self, layer: str, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.database(layer)}/{name}/_versions")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return files, path, sorted(n for n in names if "." in n and n[0].isdigit())

    def _recorded_versions(self, layer: str, name: str) -> list[str]:
        return [n.partition(".")[2] for n in self._version_files(layer, name)[2]]

    def _part_folders(self, folder: str) -> dict[str, str]:
        """Part name -> folder, for the parts written to a version folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        listed = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in listed]
        return {n.partition("=")[2]: f"{folder}/{n}" for n in names if n.startswith(f"{PART}=")}

    def _record_version(self, layer: str, name: str, version: str) -> None:
        files, path, names = self._version_files(layer, name)
        number = int(names[-1].partition(".")[0]) + 1 if names else 1
        files.create(self.spark._jvm.org.apache.hadoop.fs.Path(path, f"{number:012d}.{version}"), False).close()

    # -- reads -------------------------------------------------------------
    def table(self, layer: str, name: str) -> DataFrame:
        """The current version of a table."""
        return self.spark.table(self.qualified(layer, name)).drop(PART)

    def parts(self, layer: str, name: str, names: Iterable[str]) -> DataFrame:
        """The named parts of a table; the others are not read."""
        return self.spark.table(self.qualified(layer, name)).where(F.col(PART).isin(*names)).drop(PART)

    def part_names(self, layer: str, name: str) -> set[str]:
        """Names of a table's parts; none if it is stored without."""
        if PART not in self.spark.table(self.qualified(layer, name)).columns:
            return set()
        return {r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(layer, name)}").collect()}

    def stored(self, layer: str, name: str) -> DataFrame:
        """The current version of a table that an earlier run, perhaps in
        another session, has stored; an error if there is none."""
        if not self.exists(layer, name):
            raise LookupError(f"{self.qualified(layer, name)} is not stored under {self.root}; build the models first")
        return self.table(layer, name)

    # -- replace -----------------------------------------------------------
    def replace(self, df: DataFrame, layer: str, name: str, part: Column | None = None) -> DataFrame:
        """Write ``df`` as the new content of ``layer.name`` and return the
        stored table (a fresh scan, so later plans start from the files
        rather than from ``df``'s lineage).  With ``part``, the name of each
        row's part, the table is stored in parts."""
        self._ensure_database(layer)
        version = version_id()
        folder = self._folder(layer, name, version)
        self._write(df, folder, part)
        with _CATALOG_LOCK:
            self._record_version(layer, name, version)
            self._point(layer, name, folder, df.schema, self._part_folders(folder) if part is not None else {})
            return self.table(layer, name)

    def replace_parts(self, df: DataFrame, layer: str, name: str, part: Column | str) -> DataFrame:
        """Write ``df`` as the new content of the parts that its rows name;
        all other parts of ``layer.name`` stay as they are.  A text as ``part``
        names the one part of all rows, which need no shuffle then.

        Writing the same parts again gives the same table, so a failed job can
        simply be repeated.  A table stored without parts becomes the part
        :data:`WHOLE` first, without being copied."""
        version = version_id("p")
        folder = self._folder(layer, name, version)
        self._write(df, folder, part)
        with _CATALOG_LOCK:
            written = self._part_folders(folder)
            if not written:
                return self.table(layer, name)
            stored = self.part_names(layer, name)
            if not stored:
                whole = self._folder(layer, name, self._recorded_versions(layer, name)[-1])
                self._point(layer, name, whole, self.table(layer, name).schema, {WHOLE: whole})
            self._record_version(layer, name, version)
            self._add_parts(layer, name, {p: f for p, f in written.items() if p not in stored})
            for changed in written.keys() & stored:
                self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} PARTITION ({PART}={_quoted(changed)}) SET LOCATION {_quoted(written[changed])}")
            self.spark.catalog.refreshTable(f"{self.database(layer)}.{name}")
            return self.table(layer, name)

    def put_parts(self, df: DataFrame, layer: str, name: str, part: Column) -> DataFrame:
        """:meth:`replace_parts`, or the first parts of a new table."""
        put = self.replace_parts if self.exists(layer, name) else self.replace
        return put(df, layer, name, part)

    def _write(self, df: DataFrame, folder: str, part: Column | str | None) -> None:
        if part is None:
            df.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
        elif isinstance(part, str):
            df.withColumn(PART, F.lit(part)).write.partitionBy(PART).parquet(folder, compression=COMPRESSION)
        else:
            # Rows of a part meet in few files; large parts are split again.
            df.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(folder, compression=COMPRESSION)

    def _point(self, layer: str, name: str, path: str, schema: StructType, parts: Mapping[str, str] = {}) -> None:
        qualified = self.qualified(layer, name)
        if self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            kind = self.spark.catalog.getTable(f"{self.database(layer)}.{name}").tableType
            if kind != "EXTERNAL":
                raise RuntimeError(f"{qualified} is a {kind} table; refusing to replace it")
            # Dropping an external table removes only the catalog entry.
            self.spark.sql(f"DROP TABLE {qualified}")
        self._create(layer, name, path, schema, parts)

    def _create(self, layer: str, name: str, path: str, schema: StructType, parts: Mapping[str, str] = {}) -> None:
        columns, partitioned = schema.toDDL(), ""
        if parts:
            columns, partitioned = f"{columns}, {PART} STRING", f"PARTITIONED BY ({PART})"
        self.spark.sql(f"CREATE TABLE {self.qualified(layer, name)} ({columns}) USING parquet OPTIONS (compression '{COMPRESSION}') {partitioned} LOCATION {_quoted(path)}")
        self._add_parts(layer, name, parts)

    def _add_parts(self, layer: str, name: str, parts: Mapping[str, str]) -> None:
        if parts:
            added = " ".join(f"PARTITION ({PART}={_quoted(p)}) LOCATION {_quoted(folder)}" for p, folder in parts.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} ADD {added}")

    # -- append ------------------------------------------------------------
    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append ``df`` to ``layer.name``, creating the table on first load.

        Columns are matched by name.  A column the table lacks is added to it
        (earlier rows read NULL); a column ``df`` lacks is written as NULL.
        """
        self._ensure_database(layer)
        qualified = self.qualified(layer, name)
        with _CATALOG_LOCK:
            if not self.exists(layer, name):
                self._record_version(layer, name, "data")
                self._create(layer, name, f"{self.root}/{self.database(layer)}/{name}/data", df.schema)
            known = {f.name for f in self.table(layer, name).schema.fields}
            added = [f for f in df.schema.fields if f.name not in known]
            if added:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
                self.spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({cols})")
        target = self.table(layer, name).schema
        incoming = set(df.columns)
        aligned = df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in incoming else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields
            ]
        )
        aligned.write.insertInto(f"{self.database(layer)}.{name}")
        self.spark.catalog.refreshTable(f"{self.database(layer)}.{name}")
        return self.table(layer, name)


def row_counts(tables: Mapping[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per table: its name and row count.

    Each count is a separate global aggregate (partial counts per task, one
    final row), and the per-table rows are unioned.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_column), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
