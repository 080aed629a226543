"""Keyed Parquet tables with replace-after-write versions.

Parquet has no MERGE, and a path cannot be overwritten while it is being read. A
table is therefore a folder of immutable versions plus a small manifest: a merge
writes the complete new version to its own folder, and only after that write has
succeeded is a manifest row appended that makes it current. A failed or killed
write leaves the previous version current. Readers and writers use only Spark's
data source API, so the folder can live on any shared file system.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _manifest(self) -> str:
        return f"{self.root}/_manifest"

    def _current(self) -> tuple[int, str] | None:
        try:
            m = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest)
        except Exception as exc:  # the manifest folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        row = m.orderBy(F.desc("version")).select("version", "path").first()
        return None if row is None else (row["version"], row["path"])

    def exists(self) -> bool:
        return self._current() is not None

    def note(self) -> str | None:
        """The note recorded with the current version."""
        try:
            m = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        row = m.orderBy(F.desc("version")).select("note").first()
        return None if row is None else row["note"]

    def read(self) -> DataFrame:
        cur = self._current()
        if cur is None:
            if self.schema is None:
                raise FileNotFoundError(f"no version of table {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(cur[1])

    def replace(self, df: DataFrame, note: str = "") -> DataFrame:
        """Write ``df`` as the next version, then make it current; returns the stored rows."""
        cur = self._current()
        version = 0 if cur is None else cur[0] + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(version, path, note)], _MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._manifest)
        return self.spark.read.parquet(path)

    def ensure(self) -> None:
        """Declare the table with an empty first version if it has none."""
        if not self.exists():
            if self.schema is None:
                raise ValueError("a schema is needed to declare an empty table")
            self.replace(self.spark.createDataFrame([], self.schema), note="declared")


def upsert_by_key(stored: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Every new row plus every stored row whose key is not among the new rows."""
    kept = stored.join(new.select(*key).distinct(), key, "left_anti")
    return new.unionByName(kept.select(*new.columns))


def finished_runs(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that each finished run of a restartable job has written, by the run's name.

    A folder counts only once it is recorded here, so what a stopped run left is never read.
    """
    try:
        rows = spark.read.schema("run string, path string").parquet(f"{root}/finished").collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["run"]: r["path"] for r in rows}


def record_finished(spark: SparkSession, root: str, runs: list[str], path: str) -> None:
    """Record runs whose rows have all been written to ``path``."""
    rows = spark.createDataFrame([(run, path) for run in runs], "run string, path string")
    rows.coalesce(1).write.mode("append").parquet(f"{root}/finished")
