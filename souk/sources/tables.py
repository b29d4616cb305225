"""Reading sources and reading or replacing stored tables.

Stored tables lie side by side under a root folder and are addressed by path, ``root/name``.
Every write goes once into a new folder below the table. Small numbered files under
``root/_versions`` name the folders that make up each table of the root; writing the next
such file publishes all its changes at once. Readers take the newest one and never write,
so they see whole tables that belong together, also while a job replaces them, and every
earlier version stays readable. One process at a time may write under a root.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions import pack_ids, unpack_ids
from souk.sources import files
from souk.sources.records import read_records
from souk.sources.schemas import DECLARED

DEFAULT_FORMAT = "parquet"

# CSV layout shared by the CSV source reader and the CSV sink: a header row, fields
# quoted where needed, NULL as an empty unquoted field and an empty string as "".
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_CSV_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Private-use code point that stands for a quoted empty string while parsing CSV.
_EMPTY_MARK = "\ue000"


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def compare_schema(found: T.StructType, declared: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Rows (column, expected type, found type, status) over declared and found columns.

    Status is 'ok', 'missing' (declared, absent), 'extra' (found, undeclared; allowed)
    or 'mismatch' (types differ). Declared columns come first, in declared order.
    """
    found_types = {f.name: f.dataType.simpleString() for f in found.fields}
    declared_types = {f.name: f.dataType.simpleString() for f in declared.fields}
    rows = []
    for name, expected in declared_types.items():
        got = found_types.get(name)
        status = "missing" if got is None else ("ok" if got == expected else "mismatch")
        rows.append((name, expected, got, status))
    for name, got in found_types.items():
        if name not in declared_types:
            rows.append((name, None, got, "extra"))
    return rows


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    bad = [r for r in compare_schema(found, declared) if r[3] in ("missing", "mismatch")]
    if bad:
        detail = ", ".join(f"{c} expected {e} found {g}" for c, e, g, _ in bad)
        raise SchemaMismatch(f"source {table} does not match its declared schema: {detail}")


def read_source(spark: SparkSession, source_dir: str, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read one raw table and validate it against its declared schema.

    Extra columns pass through; a missing declared column or a column of another type
    stops the read, so nothing is landed from a source that changed shape.
    """
    path = source_path(source_dir, table) if fmt == "parquet" else f"{source_dir.rstrip('/')}/{table}"
    df = spark.read.format(fmt).load(path)
    if table in DECLARED:
        check_schema(df.schema, DECLARED[table], table)
    return df


def read_csv_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a folder of header CSV files with the table's declared schema, never inferred.

    A record that does not parse raises (FAILFAST) instead of becoming NULLs, and the
    header must name the declared columns in order. Quoted fields may span lines, and large
    files are still read by many tasks (:mod:`souk.sources.records`).
    """
    schema = DECLARED[table]
    options = {**_CSV_COMMON, "mode": "FAILFAST", "multiLine": "true", "emptyValue": _EMPTY_MARK}
    record = F.from_csv("record", F.lit(schema.toDDL()), options)
    raw = read_records(spark, folder, schema.names).select(record.alias("r")).select("r.*")
    # An unquoted empty field is NULL; a quoted one ("") arrives as the marker and is
    # turned back into the empty string.
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a table as header CSV files that :func:`read_csv_source` reads back exactly."""
    df.write.mode("overwrite").options(**_CSV_COMMON, emptyValue='""', lineSep="\n").csv(folder)


def stamp_load_time(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add ``ingestion_time``: one value for every row of this load.

    ``current_timestamp()`` is fixed once per query, so all rows share it; a given
    ``ingested_at`` makes the load repeatable.
    """
    stamp: Column = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumn("ingestion_time", stamp)


def align_to_schema(df: DataFrame, old: T.StructType, widen: bool) -> DataFrame:
    """Shape ``df`` like a stored table's schema before replacing it.

    Old columns keep their order and type; those the new rows lack become NULL. With
    ``widen`` the new columns follow in their own order; a column whose type clashes
    with the stored one is an error either way.
    """
    new_types = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in old.fields:
        if field.name in new_types:
            if new_types[field.name] != field.dataType:
                raise SchemaMismatch(
                    f"column {field.name} is {new_types[field.name].simpleString()}, "
                    f"stored as {field.dataType.simpleString()}"
                )
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    old_names = {f.name for f in old.fields}
    added = [name for name in df.columns if name not in old_names]
    if added and not widen:
        return df
    return df.select(*cols, *[F.col(name) for name in added])


# ---------------------------------------------------------------- versions

_VERSIONS = "_versions"
_FOLDER = "stored"  # folders of a table are named stored=<id>, which Spark reads as a column
_publishing = threading.Lock()
_newest: dict[str, int] = {}  # root -> a version number that exists, to start searching from


def _split(path: str) -> tuple[str, str]:
    root, _, name = path.rstrip("/").rpartition("/")
    return root, name


def _version_file(root: str, number: int) -> str:
    return f"{root}/{_VERSIONS}/{number:012d}.json"


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest version under ``root``; 0 if nothing was published yet.

    Versions are numbered without gaps, so the newest is found by a few look-ups.
    """
    root = root.rstrip("/")
    there = lambda number: files.exists(spark, _version_file(root, number))
    low, step = _newest.get(root, 0), 1
    if low and not there(low):
        low = 0  # the folder was removed since
    while there(low + step):
        low, step = low + step, step * 2
    while step > 1:
        step //= 2
        if there(low + step):
            low += step
    _newest[root] = low
    return low


def _tables_of(spark: SparkSession, root: str, number: int | None = None) -> dict[str, dict]:
    """Table name -> its entry in a version, the newest by default."""
    newest = latest_version(spark, root) if number is None else number
    while newest:
        try:
            return json.loads(files.read_text(spark, _version_file(root, newest)))
        except json.JSONDecodeError:  # being written: not published yet
            if number is not None:
                raise
            newest -= 1
    return {}


def _load(spark: SparkSession, path: str, entry: dict, hidden: bool = False) -> DataFrame:
    schema = T.StructType.fromJson(entry["schema"])
    columns = schema.names if hidden else [c for c in schema.names if c not in entry["hidden"]]
    if not entry["folders"]:
        return spark.createDataFrame([], schema).select(*columns)
    reader = spark.read.format(entry["format"]).schema(schema)
    if entry["partition_by"]:
        reader = reader.option("basePath", path)
    return reader.load([f"{path}/{folder}" for folder in entry["folders"]]).select(*columns)


def _by_partition(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows moved so that tasks write few partitions each, and large partitions are split among tasks."""
    return unpack_ids(pack_ids(df).hint("rebalance", *by))


class Release:
    """Changes to the tables of one root that readers see together, once published.

    Reads through the release see its own changes, and otherwise the version that was the
    newest when it began.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._before = _tables_of(spark, self.root)
        self.changed: dict[str, dict] = {}

    def entry(self, name: str) -> dict | None:
        return self.changed.get(name) or self._before.get(name)

    def read(self, name: str, hidden: bool = False) -> DataFrame:
        """The rows of a table; with ``hidden``, also those for bookkeeping."""
        entry = self.entry(name)
        if entry is None:
            raise FileNotFoundError(f"no stored table {name} under {self.root}")
        return _load(self.spark, f"{self.root}/{name}", entry, hidden)

    def read_folder(self, name: str, number: int) -> DataFrame:
        """The rows that one write added to a table grown by :meth:`append`, counted from 0."""
        entry = self.entry(name)
        return _load(self.spark, f"{self.root}/{name}", entry | {"folders": [entry["folders"][number]]})

    def _write(self, name: str, df: DataFrame, fmt: str, partition_by: list[str]) -> list[str]:
        """Write ``df`` once into a new folder of the table; its folders, one for each partition."""
        folder = f"{_FOLDER}={uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{folder}"
        writer = df.write.format(fmt)
        if fmt == "parquet":  # most of the bytes are hexadecimal ids, which Spark's default codec leaves as long as they are
            writer = writer.option("compression", "zstd")
        try:
            (writer.partitionBy(*partition_by) if partition_by else writer).save(path)
        except Exception:
            files.remove_own(self.spark, path)
            raise
        found = [folder]
        for _ in partition_by:
            found = [f"{f}/{n}" for f in found for n in files.list_names(self.spark, f"{self.root}/{name}/{f}") if "=" in n]
        return found

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        widen: bool = False,
        partition_by: list[str] | None = None,
        hidden: Mapping[str, Column] | None = None,
        fmt: str = DEFAULT_FORMAT,
        in_place: bool = False,
    ) -> None:
        """Replace all rows of a table.

        With ``widen`` the stored columns stay first and new ones follow. ``hidden`` adds
        columns for bookkeeping or partitioning that are no part of the table's rows.
        With ``in_place`` each task writes the rows that it has into their partitions. That moves
        no row, but makes more and smaller files, so it suits tasks with many rows each.
        """
        old = self.entry(name)
        if old is not None and widen:
            stored = T.StructType.fromJson(old["schema"])
            df = align_to_schema(df, T.StructType([f for f in stored if f.name not in old["hidden"]]), widen=True)
        if hidden:
            df = df.withColumns(dict(hidden))
        if partition_by and not in_place:
            df = _by_partition(df, partition_by)
        self.changed[name] = {
            "schema": df.schema.jsonValue(),
            "format": fmt,
            "partition_by": partition_by or [],
            "hidden": list(hidden or {}),
            "folders": self._write(name, df, fmt, partition_by or []),
        }

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table, which is created if need be; stored rows are not read."""
        old = self.entry(name)
        if old is None:
            return self.overwrite(name, df)
        rows = align_to_schema(df, T.StructType.fromJson(old["schema"]), widen=False)
        self.changed[name] = old | {"folders": old["folders"] + self._write(name, rows, old["format"], old["partition_by"])}

    def replace_partitions(self, name: str, df: DataFrame, touched: list[tuple] | None = None) -> None:
        """Replace the partitions with the values ``touched`` (whole numbers or None) by ``df``,
        which has rows for no others; all others keep their folders. Without ``touched`` all
        partitions are replaced, by rows written where they are."""
        old = self.entry(name)
        by = old["partition_by"]
        rows = df.select(*T.StructType.fromJson(old["schema"]).names)
        new = self._write(name, rows if touched is None else _by_partition(rows, by), old["format"], by)
        if touched is None:
            self.changed[name] = old | {"folders": new}
            return
        value = lambda x: "__HIVE_DEFAULT_PARTITION__" if x is None else x
        gone = {"/".join(f"{c}={value(x)}" for c, x in zip(by, row)) for row in touched}
        kept = [f for f in old["folders"] if f.split("/", 1)[1] not in gone]
        self.changed[name] = old | {"folders": kept + new}

    def publish(self) -> int:
        """Show all changes to readers at once; returns the new version's number."""
        with _publishing:
            while True:
                tables = _tables_of(self.spark, self.root) | self.changed
                number = latest_version(self.spark, self.root) + 1
                if files.create_text(self.spark, _version_file(self.root, number), json.dumps(tables)):
                    self._before, self.changed = tables, {}
                    return number


def restore_version(spark: SparkSession, root: str, number: int, keep: Sequence[str] = ()) -> int:
    """Publish the tables of an earlier version again, as a new version; no row is copied or read.

    Tables in ``keep``, and those that the earlier version did not have, stay as they are."""
    release = Release(spark, root)
    found = _tables_of(spark, root.rstrip("/"), number)
    release.changed = {name: entry for name, entry in found.items() if name not in keep}
    return release.publish()


def has_table(spark: SparkSession, path: str) -> bool:
    root, name = _split(path)
    return name in _tables_of(spark, root)


def read_table(spark: SparkSession, path: str, version: int | None = None, hidden: bool = False) -> DataFrame:
    """The published rows of a stored table, now or as of an earlier ``version`` of its root."""
    root, name = _split(path)
    entry = _tables_of(spark, root, version).get(name)
    if entry is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return _load(spark, path.rstrip("/"), entry, hidden)


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns that the stored table at ``path`` is partitioned by."""
    root, name = _split(path)
    return _tables_of(spark, root)[name]["partition_by"]


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, widen: bool = False, partition_by: list[str] | None = None) -> str:
    """Replace all rows of the stored table at ``path`` with ``df``; reruns never append.

    A ``df`` that fails, or that reads the table it replaces, leaves the stored rows as they
    are until its own are written. See :meth:`Release.overwrite` for ``widen``.
    """
    root, name = _split(path)
    release = Release(df.sparkSession, root)
    release.overwrite(name, df, widen, partition_by, fmt=fmt)
    release.publish()
    return path
