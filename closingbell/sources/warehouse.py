"""Versioned table store for the published tables.

Each publish writes every table into a fresh version directory and only then
appends one manifest record per table part.  Readers resolve the newest
version from the manifest, so a half-written publish is never visible and a
table is never overwritten while it is being read.  Old versions are kept.

A table may consist of several parts (one folder per month); a new version
can reuse parts of an older one, so an incremental update rewrites only the
months that changed.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("part", T.StringType()),
    ]
)


def new_version() -> str:
    """Sortable, unique version id: milliseconds since the epoch plus a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Published tables under ``root``.

    With ``private=True`` the store is used by one writer only: the parts it
    wrote are remembered in memory and read back without a manifest, and the
    caller records them in a shared store when everything is written.
    """

    def __init__(self, spark: SparkSession, root: str, private: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: dict[str, list[tuple[str, str, str]]] | None = {} if private else None
        self._lock = threading.Lock()

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Nothing was published yet.
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def current_version(self, table: str | None = None) -> str | None:
        """The newest version of one table, or of all."""
        records = self.manifest() if table is None else self.manifest().where(F.col("table") == table)
        row = records.agg(F.max("version").alias("v")).first()
        return None if row is None else row["v"]

    def _parts(self, table: str, version: str | None = None) -> list[tuple[str, str, str]]:
        if version is None and self._own is not None and table in self._own:
            return self._own[table]
        m = self.manifest().filter(F.col("table") == table)
        if version is None:
            version = m.agg(F.max("version")).first()[0]
            if version is None:
                raise KeyError(f"table {table!r} was never published under {self.root}")
        rows = m.filter(F.col("version") == version).select("path", "format", "part").collect()
        return [(r["path"], r["format"], r["part"]) for r in rows]

    def read(self, table: str, version: str | None = None) -> DataFrame:
        parts = self._parts(table, version)
        fmt = parts[0][1]
        paths = sorted(p for p, _, _ in parts)
        if fmt == "csv":
            return self.spark.read.option("header", True).csv(paths)
        return self.spark.read.parquet(*paths)

    def part_paths(self, table: str) -> dict[str, str]:
        return {part: path for path, _, part in self._parts(table)}

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        version: str | None = None,
        reuse: Mapping[str, Mapping[str, str]] | None = None,
        month_parts: Sequence[str] = (),
        fmt: str = "parquet",
        orders: Mapping[str, Sequence[Column]] | None = None,
    ) -> str:
        """Write all ``tables`` as one new version, then record it.

        ``month_parts`` names tables written as one folder per month of their
        ``date`` column; ``reuse`` maps such a table to older month parts that
        the new version keeps unchanged.  ``orders`` sorts tables on write.
        """
        version = version or new_version()
        records: list[tuple[str, str, str, str, str]] = []
        for name, df in tables.items():
            base = f"{self.root}/{name}/v={version}"
            if orders and name in orders:
                df = df.orderBy(*orders[name])
            if name in month_parts:
                months = df.withColumn("month", F.date_format("date", "yyyy-MM"))
                months.write.mode("errorifexists").partitionBy("month").parquet(base)
                kept = dict((reuse or {}).get(name, {}))
                kept.update(self._written_months(base))
                if not kept:
                    # Nothing in any month: keep an empty part so the schema survives.
                    df.limit(0).write.mode("errorifexists").parquet(f"{base}/empty")
                    kept = {"": f"{base}/empty"}
                records += [(version, name, p, "parquet", m) for m, p in kept.items()]
            else:
                self._write(df, base, fmt)
                records.append((version, name, base, fmt, ""))
        if self._own is None:
            self.record(records)
        else:
            with self._lock:
                for v, name, path, fmt_, part in records:
                    self._own.setdefault(name, [])
                    self._own[name] = [r for r in self._own[name] if r[2] != part] + [(path, fmt_, part)]
        return version

    def _written_months(self, base: str) -> dict[str, str]:
        """Month folders just written under ``base`` (reads directory metadata only)."""
        try:
            rows = self.spark.read.parquet(base).select("month").distinct().collect()
        except AnalysisException as error:
            if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):  # nothing was written
                return {}
            raise
        months = sorted(str(r[0]) for r in rows if r[0] is not None)
        return {m: f"{base}/month={m}" for m in months}

    def record(self, records: Sequence[tuple[str, str, str, str, str]]) -> None:
        """Append manifest records; the tables they name become the current version."""
        self.spark.createDataFrame(list(records), MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(
            self.manifest_path
        )

    def own_records(self, version: str) -> list[tuple[str, str, str, str, str]]:
        """Records of the parts a private store wrote (it keeps no manifest of its own)."""
        return [(version, name, path, fmt, part) for name, parts in (self._own or {}).items()
                for path, fmt, part in parts]

    @staticmethod
    def _write(df: DataFrame, path: str, fmt: str) -> None:
        w = df.write.mode("errorifexists")
        if fmt == "csv":
            (
                w.option("header", True)
                .option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path)
            )
        else:
            w.parquet(path)
