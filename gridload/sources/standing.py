"""Standing target tables that one run after another merges into.

A table is split into parts: calendar months, or hash buckets of its key. A run
writes only the parts that its changes touch, always to a new folder, and then
publishes them: one small file records, for every table of the run, which folder
now holds each part. Until that file exists readers see the tables as they were, so
a run that fails at any point leaves them whole. One run at a time may publish.

A table split into months has a second one beside it that keeps the month of every
key, in buckets of the key. It tells where a changed row was so far, so the table
itself is read only in the months that a run touches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridload.sources.sinks import materialize, write_table
from gridload.sources.tables import read_if_present

BUCKET, VERSION = "key_bucket", "table_version"
ACTION, INSERT, UPDATE = "merge_action", "INSERT", "UPDATE"
ROWS_PER_BUCKET = 1_000_000
PUBLISHED = "commit long, name string, schema string, part_column string, buckets int, parts map<string,string>"

Combine = Callable[[DataFrame | None, DataFrame], "DataFrame | Merged"]


@dataclass(frozen=True)
class Merged:
    """New rows of some parts, and the stored rows of these parts that stay as they are."""

    rows: DataFrame
    kept: DataFrame | None = None


@dataclass(frozen=True)
class Snapshot:
    """One state of a table: its columns, and the version that holds each part.

    A state that a merge made also tells how many rows it added and changed, and
    the state of the table that keeps the months of its keys."""

    name: str
    schema: StructType
    part_column: str
    buckets: int
    parts: dict[str, str]
    inserted: int = field(default=0, compare=False)
    updated: int = field(default=0, compare=False)
    places: Snapshot | None = field(default=None, compare=False)


class StandingTables:
    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.root, self.rows_per_bucket = spark, root.rstrip("/"), rows_per_bucket

    def current(self, name: str) -> Snapshot | None:
        """The last published state of a table, None before the first."""
        log = read_if_present(self.spark, f"{self.root}/published", PUBLISHED)
        if log is None:
            return None
        last = log.where(F.col("name") == name).agg(F.max_by(F.struct("*"), "commit").alias("last")).first()["last"]
        return last and Snapshot(name, StructType.fromJson(json.loads(last.schema)), last.part_column, last.buckets,
                                 last.parts)

    def read(self, name: str) -> DataFrame | None:
        """The rows of a table as last published, None before the first time."""
        found = self.current(name)
        return found and self.rows(found)

    def rows(self, table: Snapshot, parts: list[str] | None = None) -> DataFrame:
        """The rows of one state of a table, or of some of its parts. Only the
        folders that hold those parts are read."""
        held: dict[str, list[str]] = {}
        for part, version in table.parts.items():
            if parts is None or part in parts:
                held.setdefault(version, []).append(part)
        if not held:
            return self.spark.createDataFrame([], table.schema)
        stored = [f for f in table.schema.fields if f.name != table.part_column]
        folders = [StructField(c, StringType()) for c in (VERSION, table.part_column)]
        base = f"{self.root}/{table.name}"
        found = self.spark.read.schema(StructType(stored + folders)).option("basePath", base).parquet(
            *[f"{base}/{VERSION}={version}" for version in held])
        wanted = reduce(lambda a, b: a | b, [(F.col(VERSION) == version) & F.col(table.part_column).isin(names)
                                             for version, names in held.items()])
        return found.where(wanted).select(*table.schema.names)

    def places(self, name: str) -> DataFrame | None:
        """Key, month and further kept columns of every row of a table split into months."""
        return self.read(f"{name}_places")

    def merge(self, name: str, changes: DataFrame, key: str, combine: Combine, month: str | None = None,
              placed_by: tuple[str, ...] = (), touch: DataFrame | None = None) -> Snapshot:
        """Merge ``changes`` into a table, without publishing the result yet.

        ``combine(stored, changes)`` returns the new rows of the touched parts;
        ``stored`` is None for a new table. Stored rows that it returns apart, as those
        kept, are written from where they lie, without a shuffle. Where it marks them in the column
        ``ACTION``, the rows inserted and updated are counted while they are written.
        With ``month`` (a text column) the parts are months: those of the changes, and
        those that held a changed key so far; columns in ``placed_by`` are kept with the
        months. Otherwise they are buckets of the key, split anew when the table has
        outgrown them; buckets of the keys in ``touch`` are worked on too. ``changes``
        is read several times, so pass written rows.
        """
        old = self.current(name)
        buckets, touched = 0, None
        if month:
            if old:
                held = self.places(name).select(key, month).join(changes.select(key).distinct(), key, "left_semi")
                touched = _values(changes.select(month).union(held.select(month)))
        else:
            total = changes.count() + (self.rows(old).count() if old else 0)
            buckets = max(1, -(-total // self.rows_per_bucket))
            if old and buckets <= 2 * old.buckets:
                buckets = old.buckets
                keys = changes.select(key) if touch is None else changes.select(key).union(touch.select(key))
                touched = _values(keys.select(_bucket(key, buckets)))
        if old and touched == []:
            return old
        merged = combine(old and self.rows(old, touched), changes)
        new = self._write(name, merged, key, month or BUCKET, buckets)
        places = self._place(name, new, old and changes, [key, month, *placed_by]) if month else None
        kept = {part: version for part, version in old.parts.items() if part not in touched} if touched is not None else {}
        return replace(new, parts=kept | new.parts, places=places)

    def _place(self, name: str, written: Snapshot, changes: DataFrame | None, columns: list[str]) -> Snapshot:
        """Keep where the rows just written are: all of them, or those among ``changes``."""
        key, rows = columns[0], self.rows(written).select(*columns)
        if changes is not None:
            rows = materialize(rows.join(changes.select(key).distinct(), key, "left_semi"), "places")
        return self.merge(f"{name}_places", rows, key, lambda stored, new: new if stored is None else
                          stored.join(new.select(key), key, "left_anti").unionByName(new))

    def replace(self, name: str, rows: DataFrame, key: str) -> Snapshot:
        """A new state of a small table, holding just ``rows``; not published yet."""
        return self._write(name, rows, key, BUCKET, 1)

    def _write(self, name: str, merged: DataFrame | Merged, key: str, part_column: str, buckets: int) -> Snapshot:
        version, seen = uuid.uuid4().hex, Observation()
        rows, kept = (merged.rows, merged.kept) if isinstance(merged, Merged) else (merged, None)

        def count(dealt: DataFrame) -> DataFrame:
            # Counted in the writing tasks, so that work redone after a loss counts once.
            return dealt.observe(seen, *[F.count_if(F.col(ACTION) == action).alias(action) for action in (INSERT, UPDATE)]).drop(ACTION)

        def place(some: DataFrame) -> DataFrame:
            return some.withColumn(BUCKET, _bucket(key, buckets)) if part_column == BUCKET else some

        def finish(dealt: DataFrame) -> DataFrame:
            dealt = count(dealt) if counted else dealt
            return dealt if kept is None else dealt.unionByName(place(kept))

        placed = place(rows)
        path = f"{self.root}/{name}/{VERSION}={version}"
        counted = ACTION in rows.columns
        write_table(placed, path, partition_by=[part_column], spread_key=key, last=finish)
        found = seen.get if counted else {}
        schema = StructType([StructField(f.name, f.dataType) for f in rows.drop(ACTION).schema.fields])
        folders = self.spark.read.schema(StructType([*placed.drop(part_column, ACTION).schema.fields,
                                                     StructField(part_column, StringType())])).parquet(path)
        return Snapshot(name, schema, part_column, buckets, {part: version for part in _values(folders.select(part_column))},
                        found.get(INSERT, 0), found.get(UPDATE, 0))

    def publish(self, *tables: Snapshot) -> None:
        """Make new states of tables current, all at once."""
        tables = [*tables, *[t.places for t in tables if t.places]]
        path = f"{self.root}/published"
        log = read_if_present(self.spark, path, PUBLISHED)
        commit = 1 if log is None else log.agg(F.max("commit")).first()[0] + 1
        rows = [(commit, t.name, t.schema.json(), t.part_column, t.buckets, t.parts) for t in tables]
        self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(path)


def _bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string").alias(BUCKET)


def _values(parts: DataFrame) -> list[str]:
    """The distinct names of parts: months, or as many buckets as a table has."""
    return [row[0] for row in parts.distinct().collect()]
