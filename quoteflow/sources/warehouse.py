"""Path-based Parquet tables: append-only raw tables and versioned model tables.

Layout under a warehouse root::

    <root>/<schema>/<table>/load_batch=<id>/part-*.parquet     raw tables
    <root>/<schema>/<table>/version=000007/part-*.parquet       model tables

**Raw tables** are append-only.  Each load writes its own ``load_batch``
folder.  Plain appends get a new folder every time; a run that may be
restarted names its load, and a named load that is already committed is not
written again.  A raw table's schema is
the union of its loads' schemas, in the order columns first appeared.
Rows are taken back by a folder that replaces those they lie in: it names
them in ``_replaces.json``, and readers skip them from its commit on.

**Model tables** are replaced as a whole.  Each new state is written to a
new ``version`` folder; Spark's commit protocol writes ``_SUCCESS`` only once
every task has committed, and readers take the newest version that has
one.  A failed or interrupted write therefore never replaces the stored
table, and a job can read the current version while it writes the next.
Old versions are left in place for time travel; removing them is a
retention decision for the operator.

A model table may be **kept by load period**: history lies in one folder per
month of its loads, and each later load date in a folder of its own.  A
version folder then holds only the periods written anew, and ``_periods.json``
names the folder of every period, those of earlier versions included.  An
update thus writes no more than the periods it changes.  A version may be
removed once no later one names it.

Both layouts assume one writer per table at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "load_batch"
LOAD_PERIOD = "load_period"
#: Ids of raw folders that replace others begin so.
REWRITTEN = "rewritten-"
#: The period of rows without a load time; it sorts before all others.
NO_PERIOD = "0000-00"
_VERSION = re.compile(r"^version=(\d+)$")


class TableExistsError(RuntimeError):
    """A table that should be new already exists."""


class SchemaMismatchError(ValueError):
    """A batch's columns differ from the table's."""


class Warehouse:
    """Tables stored as Parquet folders under one root path (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- paths -------------------------------------------------------------
    def path(self, table: str) -> str:
        """Folder of ``schema.table`` (or of a bare table name)."""
        return f"{self.root}/" + "/".join(table.split("."))

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def _read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text, "utf-8"))
        out.close()

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def ensure_schema(self, schema: str) -> None:
        """Create the folder of a schema if it is missing."""
        fs, p = self._fs(f"{self.root}/{schema}")
        if not fs.exists(p):
            fs.mkdirs(p)

    # -- raw tables --------------------------------------------------------
    def raw_batches(self, table: str) -> list[str]:
        """Committed load batches of a raw table, without those that a later folder replaces."""
        base = self.path(table)
        out = set()
        for name in self._children(base):
            if name.startswith(f"{BATCH_COLUMN}=") and self._exists(f"{base}/{name}/_SUCCESS"):
                out.add(name.split("=", 1)[1])
        replaced = {b for new in out if new.startswith(REWRITTEN)
                    for b in json.loads(self._read_text(f"{base}/{BATCH_COLUMN}={new}/_replaces.json"))}
        return sorted(out - replaced)

    def raw_exists(self, table: str) -> bool:
        return bool(self.raw_batches(table))

    def raw_columns(self, table: str) -> list[str]:
        return [c for c in self.read_raw(table).columns]

    def write_raw_batch(self, table: str, batch: DataFrame, batch_id: str) -> None:
        """Write one load of a raw table, at most once per batch id.

        A load whose folder is already committed is left as it is, so loading
        the same batch again never doubles its rows; an uncommitted folder
        (an interrupted attempt at this load) is written over.
        """
        target = f"{self.path(table)}/{BATCH_COLUMN}={batch_id}"
        if self._exists(f"{target}/_SUCCESS"):
            return
        batch.write.mode("overwrite").parquet(target)

    def read_raw(self, table: str, batches: Sequence[str] | None = None) -> DataFrame:
        """All committed loads of a raw table (or the given ones), without the batch column."""
        base = self.path(table)
        chosen = self.raw_batches(table) if batches is None else list(batches)
        if not chosen:
            raise FileNotFoundError(f"raw table {table} has no loads at {base}")
        paths = [f"{base}/{BATCH_COLUMN}={b}" for b in chosen]
        df = (self.spark.read.option("basePath", base).option("mergeSchema", "true")
              .parquet(*paths))
        return df.drop(BATCH_COLUMN)

    def remove_raw(self, table: str, unwanted: Column) -> None:
        """Take the rows for which ``unwanted`` is true out of a raw table.

        Only folders that hold such rows are written again.  They are replaced
        all at once, when the new folder is complete, and stay in place for
        their owner to delete.
        """
        base = self.path(table)
        touched = sorted(r[0] for r in self.read_raw(table).where(unwanted).select(
            F.regexp_extract("_metadata.file_path", f"{BATCH_COLUMN}=([^/]+)", 1)).distinct().collect())
        if not touched:
            return
        target = f"{base}/{BATCH_COLUMN}={new_load_id(REWRITTEN.rstrip('-'))}"
        (self.read_raw(table, touched).where(~F.coalesce(unwanted, F.lit(False)))
         .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target))
        self._write_text(f"{target}/_replaces.json", json.dumps(touched))
        self._write_text(f"{target}/_SUCCESS", "")

    # -- versioned model tables ---------------------------------------------
    def versions(self, table: str) -> list[int]:
        base = self.path(table)
        out = []
        for name in self._children(base):
            m = _VERSION.match(name)
            if m and self._exists(f"{base}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The current (or a given) committed version of a model table."""
        versions = self.versions(table)
        if not versions:
            raise FileNotFoundError(f"table {table} has no committed version")
        v = versions[-1] if version is None else version
        if self._exists(f"{self.path(table)}/version={v:06d}/_periods.json"):
            return self.read_periods(table, v, self.periods(table, v))
        return self.spark.read.parquet(f"{self.path(table)}/version={v:06d}")

    def _next_version(self, table: str) -> int:
        known = [int(m.group(1)) for m in map(_VERSION.match, self._children(self.path(table))) if m]
        return max(known, default=0) + 1

    def publish(self, table: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it read back.

        ``version`` pins the version number for a write that may be retried
        (a resumed run, a replayed streaming micro-batch): if that version is
        already committed it was computed from the same inputs and is kept;
        an uncommitted folder left by an interrupted attempt is written over.
        """
        target = f"{self.path(table)}/version={version or self._next_version(table):06d}"
        if not self._exists(f"{target}/_SUCCESS"):
            df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    # -- model tables kept by load period -------------------------------------
    def periods(self, table: str, version: int) -> dict[str, str]:
        """The folder of every load period of a version: months (``2024-05``) and single dates (``2024-05-01``)."""
        return json.loads(self._read_text(f"{self.path(table)}/version={version:06d}/_periods.json"))["folders"]

    def read_periods(self, table: str, version: int, periods: Iterable[str]) -> DataFrame:
        """The rows of some load periods of a version; no other file is listed or read."""
        base = self.path(table)
        stored = json.loads(self._read_text(f"{base}/version={version:06d}/_periods.json"))
        schema = StructType.fromJson(stored["schema"])
        paths = [f"{base}/{stored['folders'][p]}" for p in periods if p in stored["folders"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish_by_period(self, table: str, df: DataFrame, version: int | None = None, *,
                          kept: Mapping[str, str] | None = None, gathered: bool = False) -> DataFrame:
        """Write ``df`` by load period as the next version; return that version.

        A column ``load_period`` of ``df`` names each row's period; without one
        it is the month of ``load_timestamp``.  ``kept`` names the folders of
        periods that stay as they are.  The version counts only once its list
        of folders is complete; ``version`` pins its number as in ``publish``.
        Rows are brought together by period first, unless they are ``gathered``:
        read from a table kept by period, and not shuffled since.
        """
        version = version or self._next_version(table)
        target = f"{self.path(table)}/version={version:06d}"
        if not self._exists(f"{target}/_SUCCESS"):
            rows = df if LOAD_PERIOD in df.columns else df.withColumn(LOAD_PERIOD, load_month())
            ((rows if gathered else rows.hint("rebalance", LOAD_PERIOD))
             .write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
             .partitionBy(LOAD_PERIOD).parquet(target))
            folders = dict(kept or {})
            for name in self._children(target):
                if name.startswith(f"{LOAD_PERIOD}="):
                    period = name.split("=", 1)[1]
                    folders[period if period not in folders else f"{period}.{version}"] = f"version={version:06d}/{name}"
            self._write_text(f"{target}/_periods.json", json.dumps(
                {"schema": df.drop(LOAD_PERIOD).schema.jsonValue(), "folders": folders}))
            self._write_text(f"{target}/_SUCCESS", "")
        return self.read(table, version)


def load_month() -> Column:
    """The month of a row's load, as the name of its period."""
    return F.coalesce(F.date_format("load_timestamp", "yyyy-MM"), F.lit(NO_PERIOD))


def load_date() -> Column:
    """The date of a row's load, as the name of its period."""
    return F.coalesce(F.date_format("load_timestamp", "yyyy-MM-dd"), F.lit(NO_PERIOD))


def stored_period() -> Column:
    """The load period of a row read from a table that is kept by load period."""
    return F.regexp_extract("_metadata.file_path", f"{LOAD_PERIOD}=([^/]+)", 1)


def same_columns(expected: Sequence[str], actual: Sequence[str]) -> bool:
    return list(expected) == list(actual)


def check_columns(expected: Sequence[str], actual: Sequence[str], what: str) -> None:
    """Raise when a batch's column names or order differ from the table's."""
    if not same_columns(expected, actual):
        raise SchemaMismatchError(
            f"{what}: columns {list(actual)} do not match {list(expected)}")


def batch_id_for(load_time) -> str:
    """Folder-safe id of a load, derived from its load time (UTC)."""
    return load_time.strftime("%Y%m%dT%H%M%S%fZ")


def new_load_id(label: str) -> str:
    """An id that no other load has, beginning with a readable label."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def stamp(df: DataFrame, load_time) -> DataFrame:
    """Add one load time to every row of a batch."""
    return df.withColumn("load_timestamp", F.lit(load_time).cast("timestamp"))
