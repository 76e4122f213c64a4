"""Keyed tables stored as versioned Parquet snapshots under one root folder.

Plain Parquet has no MERGE, and Spark cannot overwrite a path it is reading in
the same job. Every change of a table therefore writes a complete new snapshot
folder ``<root>/<table>/v00000001``, ``v00000002`` and so on. A snapshot becomes
visible only when a ``_COMMITTED`` marker is written into it, after Spark has
committed the whole write and, for keyed tables, after the written key
columns have been read back and found non-null and unique (or only
non-null, when the load's plan keeps one row per key by construction). A reader takes the
highest version holding the marker, so a failed, half-written or rejected
load is never visible and the previous snapshot stays current. The input plan
is computed once: the check reads only the key columns of the written files.
Earlier snapshots are kept, which lets a team look back at any load; pruning
them is a separate housekeeping task.

One writer per table is assumed, as with the run log's run ids.

Key columns are recorded in the snapshot's schema metadata (``primary_key``),
so a copy of the table carries its key along with its column types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_META = "primary_key"
COMMIT_MARKER = "_COMMITTED"


class LoadKeyError(ValueError):
    """A key violation found before a snapshot becomes visible."""


class NullKeyError(LoadKeyError):
    pass


class DuplicateKeyError(LoadKeyError):
    pass


class KeyConflictError(DuplicateKeyError):
    """A key of the batch is already present in the table."""


def key_problems(df: DataFrame, key: list[str]) -> tuple[int, int]:
    """Number of rows with a null key part, and of keys occurring more than once."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    per_key = df.groupBy(*key).agg(F.count("*").alias("_n"), F.max(any_null).alias("_null"))
    row = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("repeats")).first()
    return int(row["nulls"]), int(row["repeats"])


def null_key_rows(df: DataFrame, key: list[str]) -> int:
    """Number of rows with a null key part; a filtered scan, no shuffle."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return df.where(any_null).count()


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def with_key(schema: T.StructType, key: list[str]) -> T.StructType:
    """Copy of ``schema`` whose key columns carry ``primary_key`` metadata."""
    return T.StructType([
        T.StructField(f.name, f.dataType, f.nullable,
                      {**(f.metadata or {}), KEY_META: f.name in key})
        for f in schema.fields
    ])


def key_of(schema: T.StructType) -> list[str]:
    """Key columns recorded in a schema's metadata, in column order."""
    return [f.name for f in schema.fields if (f.metadata or {}).get(KEY_META)]


class Warehouse:
    """A folder of keyed tables, each a series of committed snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _snapshot_folders(self, name: str) -> list[tuple[int, bool]]:
        """(number, committed) of every snapshot folder of a table."""
        fs, base = _fs_and_path(self.spark, self.table_path(name))
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            folder = status.getPath()
            label = folder.getName()
            if status.isDirectory() and label.startswith("v") and label[1:].isdigit():
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    folder, COMMIT_MARKER)
                found.append((int(label[1:]), bool(fs.exists(marker))))
        return sorted(found)

    def versions(self, name: str) -> list[int]:
        """Committed snapshot numbers of a table, oldest first."""
        return [n for n, committed in self._snapshot_folders(name) if committed]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def snapshot_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/v{version:08d}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The current (or a given) snapshot of a table."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed snapshot in {self.root}")
        chosen = versions[-1] if version is None else version
        if chosen not in versions:
            raise FileNotFoundError(f"table {name!r} has no committed version {chosen}")
        return self.spark.read.parquet(self.snapshot_path(name, chosen))

    def key(self, name: str) -> list[str]:
        return key_of(self.read(name).schema)

    def commit(self, name: str, df: DataFrame, key: list[str] | None = None,
               duplicate_error: type[DuplicateKeyError] = DuplicateKeyError,
               unique_keys: bool = False) -> int:
        """Write ``df`` as the next snapshot of ``name`` and return its number.

        With a key, the written snapshot must have no null key part and no
        repeated key; otherwise the new folder is removed and the error is
        raised, and the table keeps its previous snapshot. ``unique_keys``
        says the plan itself keeps one row per key (a newest-row-per-key
        merge), so only null key parts are looked for, by a filtered scan
        instead of a shuffle of every key.
        """
        if key is not None:
            df = df.select(*[df[c].alias(c, metadata={KEY_META: c in key}) for c in df.columns])
        folders = self._snapshot_folders(name)
        version = (folders[-1][0] + 1) if folders else 1
        path = self.snapshot_path(name, version)
        df.write.mode("errorifexists").parquet(path)
        if key:
            written = self.spark.read.parquet(path).select(*key)
            if unique_keys:
                nulls, repeats = null_key_rows(written, key), 0
            else:
                nulls, repeats = key_problems(written, key)
            if nulls or repeats:
                self._discard(path)
                if nulls:
                    raise NullKeyError(f"{nulls} rows of {name!r} have a null key part of {key}")
                raise duplicate_error(f"{repeats} keys of {key} occur more than once in {name!r}")
        self._mark(path)
        return version

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows, whose keys the caller has checked, to the current snapshot.

        They are written with the table's columns and key marks: Spark may read the
        schema of a snapshot from any of its files.
        """
        version = self.versions(name)[-1]
        fields = self.read(name, version).schema.fields
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in fields])
        rows.write.mode("append").parquet(self.snapshot_path(name, version))
        return version

    def pending_path(self, name: str) -> str:
        """Folder for rows that wait to be merged into a table's next snapshot.

        It is named for the current snapshot: rows of a stopped run are still there for the
        next one, and the merge that takes them also begins a new folder.
        """
        return f"{self.table_path(name)}_pending/after-{max(self.versions(name), default=0):08d}"

    def pending(self, name: str) -> DataFrame | None:
        """All waiting rows of a table; none if nothing waits."""
        path = self.pending_path(name)
        fs, folder = _fs_and_path(self.spark, path)
        return self.spark.read.parquet(f"{path}/*") if fs.exists(folder) else None

    def _mark(self, path: str) -> None:
        fs, hpath = _fs_and_path(self.spark, f"{path}/{COMMIT_MARKER}")
        fs.create(hpath, False).close()

    def _discard(self, path: str) -> None:
        """Remove a snapshot folder this warehouse has just written and rejected."""
        fs, hpath = _fs_and_path(self.spark, path)
        fs.delete(hpath, True)
