"""The store: six tables as one immutable bundle of DataFrames.

A write never changes a table in place.  Operators return a new ``Store``, and
``save_store`` writes what changed into a new snapshot folder.  Tables are kept in
buckets of ``BUCKET_ROWS`` consecutive ids, one folder each.  A change that names its
rows (``Store.change``) rewrites only the buckets that hold them, so its cost
follows the change and not the store.  The snapshot's completion marker lists where
every bucket lies.  Last, a numbered file under ``_commits`` makes the snapshot the
current one, and ``load_store`` on the same folder opens it.

Columns that the schemas require are written as required, and a NULL in one of
them fails the write before anything is committed.
"""

from __future__ import annotations

import concurrent.futures
import functools
import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.schema import STORE_SCHEMAS, STORE_TABLES

SNAPSHOT_MARKER = "_SNAPSHOT_COMPLETE"
COMMITS = "_commits"
#: Upload ids the store already holds; passed on from snapshot to snapshot.
LEDGER = "applied_uploads"
BUCKET_ROWS = 1 << 20
#: The bucket number of a table's rows that lie in a folder without buckets.
REST = -1


class Change(NamedTuple):
    """Rows with new ids, whole rows that take the place of stored ones, and ids of rows that go."""

    added: DataFrame | None = None
    changed: DataFrame | None = None
    gone: DataFrame | None = None

    def rows(self) -> DataFrame | None:
        return _union([df for df in (self.added, self.changed) if df is not None])

    def replaced(self) -> DataFrame | None:
        """Ids of the stored rows that don't stay as they are."""
        return _union([df.select("id") for df in (self.changed, self.gone) if df is not None])


def _union(parts: list[DataFrame]) -> DataFrame | None:
    return functools.reduce(DataFrame.unionByName, parts) if parts else None


class Store:
    """The six tables; each is read from storage only when first used.

    ``files`` says where tables lie as they were read, ``changes`` what has changed in
    some of them since, and ``opened`` from which folder and commit the store was read.
    """

    def __init__(
        self,
        files: dict | None = None,
        opened: tuple[str, int] | None = None,
        changes: dict[str, Change] | None = None,
        **tables,
    ):
        missing = set(STORE_TABLES) - set(tables)
        if missing:
            raise TypeError(f"missing tables: {sorted(missing)}")
        self._tables = dict(tables)
        self.files = dict(files or {})
        self.opened = opened
        self.changes = dict(changes or {})

    def table(self, name: str) -> DataFrame:
        value = self._tables[name]
        if callable(value):
            value = self._tables[name] = value()
        return value

    people = property(lambda self: self.table("people"))
    people_emails = property(lambda self: self.table("people_emails"))
    courses = property(lambda self: self.table("courses"))
    batches = property(lambda self: self.table("batches"))
    enrollments = property(lambda self: self.table("enrollments"))
    certifications = property(lambda self: self.table("certifications"))

    def replace(self, **tables: DataFrame) -> "Store":
        """The store with whole tables exchanged."""
        merged = dict(self._tables)
        merged.update({k: conform(k, v) for k, v in tables.items()})
        kept = lambda held: {k: v for k, v in held.items() if k not in tables}
        return Store(kept(self.files), self.opened, kept(self.changes), **merged)

    def change(self, **changes: Change) -> "Store":
        """The store with some rows of some tables added, exchanged or removed."""
        tables, files = dict(self._tables), dict(self.files)
        for name, change in changes.items():
            tables[name] = functools.partial(_changed, self, name, change)
            if name in self.changes:  # a second change before a save: the table is written whole
                files.pop(name, None)
        return Store(files, self.opened, self.changes | changes, **tables)

    def near(self, name: str, ids: DataFrame) -> DataFrame:
        """The part of a table that can hold the given ids, read from their buckets only."""
        spark, layout = ids.sparkSession, self.files.get(name, {})
        if name in self.changes or not layout.get("buckets"):
            return self.table(name)
        return _read(spark, name, _some(layout, _touched(spark, name, layout, ids)))

    def tables(self):
        return {name: self.table(name) for name in STORE_TABLES}


def _changed(store: Store, name: str, change: Change) -> DataFrame:
    table, replaced = store.table(name), change.replaced()
    if replaced is not None:
        table = table.join(replaced, "id", "left_anti")
    return _union([table] + [conform(name, df) for df in (change.added, change.changed) if df is not None])


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select a table's columns by name, in stored order and stored types."""
    schema = STORE_SCHEMAS[name]
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _hadoop(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _create(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that must not exist yet."""
    fs, hpath = _hadoop(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text, "utf-8"))
    out.close()


def _text(spark: SparkSession, path: str) -> str:
    fs, hpath = _hadoop(spark, path)
    source = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def latest_commit(spark: SparkSession, root: str) -> int:
    """Number of the newest commit in a store folder; 0 if it has none."""
    fs, folder = _hadoop(spark, f"{root}/{COMMITS}")
    if not fs.exists(folder):
        return 0
    return max((int(f.getPath().getName()) for f in fs.listStatus(folder)), default=0)


def _bucket(layout: dict) -> Column:
    """The bucket of a row by its id."""
    number = F.floor(F.col("id") / layout["rows"])
    return F.when(F.col("id") <= layout["top"], F.lit(REST)).otherwise(number) if layout.get("rest") else number


def _read(spark: SparkSession, name: str, layout: dict) -> DataFrame:
    parts = [conform(name, spark.read.parquet(layout["rest"]))] if layout.get("rest") else []
    if layout.get("buckets"):
        parts.append(spark.read.schema(STORE_SCHEMAS[name]).parquet(*layout["buckets"].values()))
    return _union(parts) if parts else spark.createDataFrame([], STORE_SCHEMAS[name])


def _with_top(spark: SparkSession, name: str, layout: dict) -> dict:
    """A layout that can tell rows without buckets from others: by the largest id among them."""
    if layout.get("rest") and "top" not in layout:
        top = _read(spark, name, {"rest": layout["rest"]}).agg(F.max("id")).first()[0]
        layout.update(top=int(top or 0))
    layout.setdefault("rows", BUCKET_ROWS)
    return layout


def _touched(spark: SparkSession, name: str, layout: dict, ids: DataFrame) -> set[int]:
    """Numbers of the buckets that the ids belong to."""
    layout = _with_top(spark, name, layout)
    found = {r["b"] for r in ids.select(_bucket(layout).alias("b")).distinct().collect()}
    # Once rows without buckets are rewritten, the last of them share a bucket with the first later ones.
    return found | {layout["top"] // layout["rows"]} if REST in found else found


def _some(layout: dict, numbers: set[int]) -> dict:
    buckets = {k: path for k, path in layout.get("buckets", {}).items() if int(k) in numbers}
    return {"rest": layout.get("rest") if REST in numbers else None, "buckets": buckets, "rows": layout["rows"]}


def load_store(spark: SparkSession, root: str) -> Store:
    """Open a store folder at its newest commit, a single snapshot, or a plain folder of ``<table>.parquet``."""
    root = root.rstrip("/")
    number = latest_commit(spark, root)
    snapshot = f"{root}/{_text(spark, f'{root}/{COMMITS}/{number:010d}')}" if number else root
    if number or is_complete(spark, snapshot):
        files = json.loads(_text(spark, f"{snapshot}/{SNAPSHOT_MARKER}"))
    else:
        fs, hpath = _hadoop(spark, root)
        base = fs.makeQualified(hpath).toString()
        files = {name: {"rest": f"{base}/{name}.parquet"} for name in STORE_TABLES}
    tables = {name: functools.partial(_read, spark, name, files[name]) for name in STORE_TABLES}
    return Store(files, (root, number), **tables)


def empty_store(spark: SparkSession) -> Store:
    return Store(**{name: spark.createDataFrame([], STORE_SCHEMAS[name]) for name in STORE_TABLES})


def _required(name: str, df: DataFrame) -> DataFrame:
    """The table with its required columns marked as such; evaluation fails where one holds NULL."""
    columns = []
    for field in STORE_SCHEMAS[name]:
        column = F.col(field.name)
        if not field.nullable:
            message = F.lit(f"{name}.{field.name} must not be NULL")
            checked = F.when(column.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(column)
            # The second value is never reached; it tells Spark that the column has no NULL.
            column = F.coalesce(checked, F.lit("" if field.dataType.simpleString() == "string" else 0).cast(field.dataType))
        columns.append(column.alias(field.name))
    return df.select(*columns)


def _write(name: str, df: DataFrame, rows: int, path: str) -> dict[str, str]:
    """Write rows in buckets, each sorted by id; returns the folder of every bucket."""
    bucketed = _required(name, conform(name, df)).withColumn("bucket", F.floor(F.col("id") / rows))
    bucketed.repartition("bucket").sortWithinPartitions("bucket", "id").write.partitionBy("bucket").parquet(path)
    fs, folder = _hadoop(df.sparkSession, path)
    folders = [f.getPath().toString() for f in fs.listStatus(folder) if f.isDirectory()]
    return {x.rsplit("=", 1)[1]: x for x in folders}


def _write_change(spark: SparkSession, name: str, layout: dict, change: Change, path: str) -> dict:
    """Write the buckets that a change touches; returns the table's new layout."""
    ids = _union([df.select("id") for df in change if df is not None])
    touched = _touched(spark, name, layout, ids)
    if not touched:
        return layout
    old, replaced = _read(spark, name, _some(layout, touched)), change.replaced()
    stay = old if replaced is None else old.join(replaced, "id", "left_anti")
    rows = change.rows()
    written = _write(name, stay if rows is None else stay.unionByName(conform(name, rows)), layout["rows"], path)
    kept = {k: v for k, v in layout.get("buckets", {}).items() if int(k) not in touched}
    out = {"rows": layout["rows"], "buckets": kept | written}
    if layout.get("rest") and REST not in touched:
        out |= {"rest": layout["rest"], "top": layout["top"]}
    return out


def save_store(
    store: Store, root: str, notes: dict[str, DataFrame] | None = None, copy: bool = False, bucket_rows: int = BUCKET_ROWS
) -> str:
    """Make ``store`` the current content of the folder ``root``; returns the new snapshot's path.

    Only tables that changed since they were read are written, and of these only the
    buckets with changed rows where the store knows them; with ``copy`` all of them.
    ``notes`` are further tables that belong to the snapshot, such as the ledger
    of applied uploads.  ``bucket_rows`` holds for tables that are written whole.

    A stop before the last step leaves the earlier store current.  If another job
    has committed to ``root`` since the store was read from there, the commit
    fails and nothing of the other job's work is lost.
    """
    spark = store.people.sparkSession
    root = root.rstrip("/")
    number = 1 + (store.opened[1] if store.opened and store.opened[0] == root else latest_commit(spark, root))
    folder = f"snapshot-{uuid.uuid4().hex}"
    fs, hpath = _hadoop(spark, f"{root}/{folder}")
    path = fs.makeQualified(hpath).toString()
    files = {} if copy else {k: v for k, v in store.files.items() if k in (*STORE_TABLES, LEDGER)}
    layouts = dict(files)

    def write(name: str) -> dict:
        target = f"{path}/{name}.parquet"
        if name in layouts:
            return _write_change(spark, name, dict(layouts[name]), store.changes[name], target)
        return {"rows": bucket_rows, "buckets": _write(name, store.table(name), bucket_rows, target)}

    # Tables and notes are independent jobs; submitting them together lets small
    # ones share the cluster instead of waiting for each other.
    due = [name for name in STORE_TABLES if name not in files or name in store.changes]
    notes = notes or {}
    with concurrent.futures.ThreadPoolExecutor(max_workers=len(due) + len(notes) + 1) as pool:
        noted = [pool.submit(lambda n, df: df.write.parquet(f"{path}/{n}.parquet"), name, df) for name, df in notes.items()]
        files |= dict(zip(due, pool.map(write, due)))
        for done in noted:
            done.result()
    files |= {name: f"{path}/{name}.parquet" for name in notes}
    if copy and LEDGER in store.files:
        files.setdefault(LEDGER, store.files[LEDGER])
    _create(spark, f"{path}/{SNAPSHOT_MARKER}", json.dumps(files))
    _create(spark, f"{root}/{COMMITS}/{number:010d}", folder)
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, marker = _hadoop(spark, f"{path}/{SNAPSHOT_MARKER}")
    return bool(fs.exists(marker))


def load_snapshot(spark: SparkSession, path: str) -> Store:
    """Open one finished snapshot, current or not."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} is not a complete snapshot")
    return load_store(spark, path)
