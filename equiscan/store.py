"""Stored tables that change for all readers at once.

Spark writes each new content to a folder of its own, one Parquet folder a month where
rows have a date::

    <root>/<table>/write=<id>/month=2026-04/...

A small numbered file then names the folders that make up every table.  Readers go by
the newest such file, so they see the whole old or the whole new content, of one table
or of several that change together.  A load replaces the months that it touches and
keeps the folders of all others.  Marks, such as the last micro-batch of a stream, are
kept in the same file, so that a repeated step is recognised.

A store has one writer at a time.  A write that fails, or whose keys repeat, leaves
everything as it was.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan.operators.spreading import spread, tasks_for
from equiscan.schemas import TABLE_KEYS, conform_to_schema

DUP_FLAG = "_dup_key"
MONTH = "month"
VERSIONS = "_versions"
#: Folders that the store replaced stay this long for readers of the earlier content.
KEEP_SECONDS = 86_400


class PublishError(RuntimeError):
    """New content failed its checks, or another writer published first."""


def month_of(date: Column | str) -> Column:
    """The name of the folder that holds a date's rows."""
    return F.date_format(date, "yyyy-MM")


@dataclass
class TableWrite:
    """New content of a table.

    With ``by_month`` rows are stored by the month of that date column.  ``months`` are the
    months to replace (all if None); with ``append`` nothing is replaced.  ``keys`` must be
    unique, also against stored rows for an append.  ``sort_by`` orders the rows of each
    file.  ``refers_to`` names, per column, the table that must hold each of its values.
    """

    df: DataFrame
    keys: list[str] | None = None
    by_month: str | None = None
    months: list[str] | None = None
    append: bool = False
    sort_by: list[str] | None = None
    refers_to: dict[str, str] | None = None


class TableStore:
    """A folder of tables and the file that names their current content."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, float] = {}

    # ------------------------------------------------------------ files
    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._path(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _drop(self, folder: str) -> None:
        fs, path = self._path(folder)
        fs.delete(path, True)
        self._made.pop(folder, None)

    def catalog(self) -> dict:
        """The current version: its number, the tables with their folders, and the marks."""
        numbers = [name for name in self._names(VERSIONS) if name.startswith("v")]
        if not numbers:
            return {"version": 0, "tables": {}, "marks": {}}
        fs, path = self._path(f"{VERSIONS}/{numbers[-1]}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark._jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\\A").next())
        finally:
            stream.close()

    def _commit(self, base: dict, tables: dict[str, dict], marks: dict | None = None) -> int:
        version = base["version"] + 1
        body = json.dumps({"version": version, "tables": base["tables"] | tables,
                           "marks": base["marks"] | (marks or {})})
        name = f"{VERSIONS}/v{version:019d}.json"
        fs, part = self._path(f"{VERSIONS}/.{uuid.uuid4().hex}")
        out = fs.create(part)
        out.write(bytearray(body.encode()))
        out.close()
        final = self._path(name)[1]
        if fs.exists(final) or not fs.rename(part, final):
            fs.delete(part, False)
            raise PublishError(f"version {version} was published by another writer")
        self.drop_superseded(KEEP_SECONDS)
        return version

    # ------------------------------------------------------------ reading
    def tables(self) -> list[str]:
        return sorted(self.catalog()["tables"])

    def has(self, name: str) -> bool:
        return name in self.catalog()["tables"]

    def mark(self, name: str, default=None):
        return self.catalog()["marks"].get(name, default)

    def read(self, name: str, months: list[str] | None = None, since: str | None = None,
             catalog: dict | None = None) -> DataFrame:
        """The stored rows of ``name``, or those of some ``months`` or of all ``since`` a month.

        Spark prunes the other months' folders.  An earlier ``catalog`` gives the rows of
        that time, while their folders are kept.
        """
        tables = (catalog or self.catalog())["tables"]
        if name not in tables:
            raise KeyError(f"no table {name!r} in {self.root}")
        return self._rows(name, tables[name], months, since)

    def _rows(self, name: str, entry: dict, months: list[str] | None = None, since: str | None = None) -> DataFrame:
        schema = T.StructType.fromJson(entry["schema"])
        paths = [f"{self.root}/{folder}/{part}".rstrip("/")
                 for folder, parts in entry["folders"].items() for part in parts or [""]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema, T.StructField(MONTH, T.StringType())]) if entry.get("by_month") else schema
        rows = self.spark.read.schema(stored).option("basePath", f"{self.root}/{name}").parquet(*paths)
        if months is not None:
            rows = rows.where(F.col(MONTH).isin(months))
        if since is not None:
            rows = rows.where(F.col(MONTH) >= since)
        return rows.select(*schema.names)

    # ------------------------------------------------------------ writing
    def _write(self, name: str, w: TableWrite) -> dict:
        """Write new rows to a folder of their own and check their keys."""
        folder = f"{name}/write={time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"
        rows, repeats = w.df, Observation()
        if flagged := DUP_FLAG in rows.columns:
            rows = rows.observe(repeats, F.count_if(DUP_FLAG).alias("rows")).drop(DUP_FLAG)
        entry = {"schema": json.loads(rows.schema.json()), "folders": {folder: []}, "by_month": w.by_month,
                 "keys": w.keys, "sort_by": w.sort_by}
        order = w.sort_by or []
        if w.by_month:
            # Months of any size end up in files of about the same size.
            rows = rows.withColumn(MONTH, month_of(w.by_month)).hint("rebalance", MONTH)
            order = [MONTH, *order]
        writer = (rows.sortWithinPartitions(*order) if order else rows).write
        self._made[folder] = time.time()
        try:
            (writer.partitionBy(MONTH) if w.by_month else writer).parquet(f"{self.root}/{folder}")
            if w.by_month:
                entry["folders"][folder] = [part for part in self._names(folder) if part.startswith(MONTH)]
                if not entry["folders"][folder]:
                    entry["folders"] = {}
            others = [key for key in TABLE_KEYS.get(name, []) if set(key) <= set(rows.columns)]
            for key in {tuple(key) for key in ([w.keys, *others] if w.keys else [])}:
                if not (flagged and list(key) == w.keys) and self._repeats(self._rows(name, entry), key):
                    raise PublishError(f"{name}: {key} is not unique")
            if flagged and entry["folders"] and repeats.get["rows"]:
                raise PublishError(f"{name}: {w.keys} is not unique")
        except Exception:
            self._drop(folder)
            raise
        return entry

    @staticmethod
    def _repeats(rows: DataFrame, key: tuple[str, ...]) -> bool:
        return not spread(rows, tasks_for(rows), *key).groupBy(*key).count().where("count > 1").isEmpty()

    def publish(self, tables: dict[str, DataFrame | TableWrite], keys: dict[str, list[str]] | None = None,
                marks: dict | None = None) -> int:
        """Write new content of some tables and switch readers to all of it at once."""
        base, changes, made = self.catalog(), {}, []
        try:
            for name, spec in tables.items():
                w = spec if isinstance(spec, TableWrite) else TableWrite(spec)
                w.keys = w.keys or (keys or {}).get(name)
                entry = changes[name] = self._write(name, w)
                made += entry["folders"]
                old = base["tables"].get(name, {})
                entry["keys"] = w.keys or old.get("keys")
                if w.append or w.months is not None:
                    gone = {f"{MONTH}={month}" for month in w.months or []}
                    for folder, parts in old.get("folders", {}).items():
                        stay = [part for part in parts if part not in gone]
                        if stay or not parts:
                            entry["folders"][folder] = stay
            for name, spec in tables.items():
                for column, target in (getattr(spec, "refers_to", None) or {}).items():
                    known = self._rows(target, (base["tables"] | changes)[target]).select(column)
                    if not self._rows(name, changes[name]).join(known, column, "left_anti").isEmpty():
                        raise PublishError(f"{name}: {column} without a row in {target}")
            return self._commit(base, changes, marks)
        except Exception:
            for folder in made:
                self._drop(folder)
            raise

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows to a stored table without touching the others.

        Columns that the table lacks are dropped, and an empty frame changes nothing.  Rows
        that repeat a key are refused; only the months of the new rows are read for that.
        """
        entry = self.catalog()["tables"][name]
        rows = conform_to_schema(df, T.StructType.fromJson(entry["schema"]))
        if rows.isEmpty():
            return self.catalog()["version"]
        keys = entry["keys"] or (TABLE_KEYS.get(name) or [None])[0]
        by_month = entry.get("by_month")
        if keys:
            months = None
            if by_month and by_month in keys:
                months = [r[0] for r in rows.select(month_of(by_month)).distinct().collect()]
            stored = self.read(name, months)
            if not spread(stored, tasks_for(stored), *keys).join(rows.select(*keys), keys, "left_semi").isEmpty():
                raise PublishError(f"{name}: a row with the same {keys} is stored")
        return self.publish({name: TableWrite(rows, keys, by_month, append=True, sort_by=entry.get("sort_by"))})

    def create_empty(self, name: str, schema: T.StructType, by_month: str | None = None) -> int:
        """Publish ``name`` without rows."""
        return self._commit(self.catalog(), {name: {
            "schema": json.loads(schema.json()), "folders": {}, "by_month": by_month, "keys": None}})

    def drop_superseded(self, min_age: float) -> list[str]:
        """Remove folders that this object wrote at least ``min_age`` seconds ago and no table uses."""
        used = {folder for entry in self.catalog()["tables"].values() for folder in entry["folders"]}
        old = [folder for folder, made in self._made.items()
               if folder not in used and time.time() - made >= min_age]
        for folder in old:
            self._drop(folder)
        return old
