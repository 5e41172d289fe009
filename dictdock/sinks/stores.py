"""Parquet tables that can be reloaded safely.

Every load is written to a new directory, ``load=<number>``, and is committed once recorded in the table's small index
file. Nothing is rewritten in place, so a load's cost is proportional to its input, a failed load is never visible, and
a DataFrame that was read earlier keeps its snapshot of the table. A table supports only one writer at a time.

A keyed table is split into hash buckets as it grows, so that a load of a few keys reads only their buckets.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce
from itertools import count
from uuid import uuid4

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from dictdock.functions.columns import named
from dictdock.operators.skew import last_per_key, skew_safe_join
from dictdock.storage import exists, resolve_filesystem, qualify_path
from dictdock.workspace import run_with_observation

LOAD_COLUMN = "load"
LOADS_PER_COMPACTION = 50
BUCKET_ROWS = 250_000

_BUCKET_COLUMN = "key_bucket"
_INDEX_FILE = "_index.json"


class LoadTable:
    """A table that each load either appends to or fully overwrites.

    A load may add new columns or omit existing ones; missing columns are read as null. With ``bucket_by``,
    rows are bucketed by the hash of those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.uri = qualify_path(spark, path)
        self.partition_by = list(partition_by)
        self.bucket_by = list(bucket_by)
        self._filesystem, self._root = resolve_filesystem(self.uri)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> int:
        """Append rows and return the load number. Replaying a stream's latest ``batch_id`` is idempotent.

        If given, ``notes`` replaces the table's custom metadata in the same commit.
        """
        index = self._index()
        if batch_id is not None and index["batch"][:1] == [batch_id]:
            return index["batch"][1]
        return self._load(rows, index | ({"notes": notes} if notes else {}), batch_id)

    def overwrite(self, rows: DataFrame, buckets: int = 1) -> int:
        """Overwrite the table with ``rows``, set its bucket count to ``buckets``, and return the load number."""
        return self._load(
            rows, self._index() | {"runs": [], "sizes": [], "buckets": buckets}, None
        )

    def overwrite_recent(self, rows: DataFrame) -> int:
        """Replace every load except the oldest with ``rows`` and return the load number."""
        index = self._index()
        return self._load(
            rows,
            index | {"runs": [index["runs"][0][:1] * 2], "sizes": index["sizes"][:1]},
            None,
        )

    def retire(self, loads: Sequence[int]) -> None:
        """Remove ``loads`` from the index without deleting their files."""
        index = self._index()
        row_counts = [
            row_count
            for number, row_count in zip(self.loads(), index["sizes"])
            if number not in loads
        ]
        load_ranges = reduce(
            _append_load_to_ranges,
            (number for number in self.loads() if number not in loads),
            [],
        )
        self._save(index | {"runs": load_ranges, "sizes": row_counts})

    def notes(self) -> dict:
        """Return the custom table metadata recorded by loads."""
        return self._index()["notes"]

    def bucketing(self) -> tuple[int, list[int]]:
        """Return the bucket count and, if the table has ``bucket_by``, the row count of each active load."""
        index = self._index()
        return index["buckets"], index["sizes"]

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._index()["runs"])

    def next_load(self) -> int:
        """Return the next load number. The numbers of failed loads are not reused."""
        load_ranges = self._index()["runs"]
        return next(
            number
            for number in count(load_ranges[-1][1] + 1 if load_ranges else 1)
            if not exists(self._folder(number))
        )

    def loads(self) -> list[int]:
        """Return the numbers of the active (committed and not retired) loads."""
        return [
            number
            for first, last in self._index()["runs"]
            for number in range(first, last + 1)
        ]

    def read(
        self,
        with_load: bool = False,
        loads: Sequence[int] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, or only the given ``loads``, optionally including each row's load number.

        With ``near``, buckets are pruned: only those that its keys hash to are listed and read.
        """
        index = self._index()
        if not index["runs"]:
            raise FileNotFoundError(f"No completed load in {self.uri}")
        schema = StructType.fromJson(index["schema"]).add(LOAD_COLUMN, "integer")
        folders = [
            self._folder(number)
            for number in (self.loads() if loads is None else loads)
        ]
        if near is not None and index["buckets"] > 1:
            matching_buckets = (
                near.select(self._bucket(schema, index["buckets"])).distinct().collect()
            )
            folders = [
                f"{folder}/{_BUCKET_COLUMN}={bucket}"
                for folder in folders
                for (bucket,) in matching_buckets
            ]
            file_infos = self._filesystem.get_file_info(
                [resolve_filesystem(folder)[1] for folder in folders]
            )
            folders = [
                folder
                for folder, info in zip(folders, file_infos)
                if info.type != FileType.NotFound
            ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.uri)
            .parquet(*folders)
        )
        return df.select(*map(named, schema.names if with_load else schema.names[:-1]))

    def retired_folders(self) -> list[str]:
        """Return the directories of superseded and failed loads, which a retention job may delete."""
        entries = self._filesystem.get_file_info(
            FileSelector(self._root, allow_not_found=True)
        )
        matches = (
            re.fullmatch(rf"{LOAD_COLUMN}=(\d+)", entry.base_name) for entry in entries
        )
        active_loads = self.loads()
        retired_loads = sorted(
            {int(match[1]) for match in matches if match} - set(active_loads)
        )
        return [
            self._folder(number)
            for number in retired_loads
            if active_loads and number < active_loads[-1]
        ]

    def _load(self, rows: DataFrame, index: dict, batch_id: int | None) -> int:
        number = self.next_load()
        load_ranges = index["runs"]
        row_counts = index["sizes"]
        schema = (
            _merge_schemas(StructType.fromJson(index["schema"]), rows.schema)
            if load_ranges
            else rows.schema
        )
        partition_columns = self.partition_by
        if index["buckets"] > 1:
            rows = rows.withColumn(
                _BUCKET_COLUMN, self._bucket(schema, index["buckets"])
            ).hint("rebalance", _BUCKET_COLUMN)
            partition_columns = [_BUCKET_COLUMN, *partition_columns]

        def write(df: DataFrame) -> None:
            df.write.partitionBy(*partition_columns).parquet(self._folder(number))

        if self.bucket_by:
            row_counts = [
                *row_counts,
                run_with_observation(rows, write, F.count("*"))[1],
            ]
        else:
            write(rows)
        batch = index["batch"] if batch_id is None else [batch_id, number]
        updates = {
            "runs": _append_load_to_ranges(load_ranges, number),
            "batch": batch,
            "schema": schema.jsonValue(),
            "sizes": row_counts,
        }
        self._save(index | updates)
        return number

    def _save(self, index: dict) -> None:
        temp_path = f"{self._root}/_{uuid4().hex}"
        with self._filesystem.open_output_stream(temp_path) as file:
            file.write(json.dumps(index).encode())
        self._filesystem.move(temp_path, f"{self._root}/{_INDEX_FILE}")

    def _bucket(self, schema: StructType, buckets: int) -> Column:
        """Return the bucket ID expression. Hashes are type-sensitive, so keys are cast to their stored types."""
        keys = (named(name).try_cast(schema[name].dataType) for name in self.bucket_by)
        return pmod(xxhash64(*keys), lit(buckets))

    def _folder(self, number: int) -> str:
        return f"{self.uri}/{LOAD_COLUMN}={number}"

    def _index(self) -> dict:
        """Read the index: inclusive ranges of active loads, the latest micro-batch and its load, and the layout."""
        defaults = {"runs": [], "batch": [], "notes": {}, "buckets": 1, "sizes": []}
        try:
            with self._filesystem.open_input_stream(
                f"{self._root}/{_INDEX_FILE}"
            ) as file:
                return defaults | json.loads(file.read())
        except FileNotFoundError:
            return defaults


def _append_load_to_ranges(runs: list[list[int]], number: int) -> list[list[int]]:
    return (
        [*runs[:-1], [runs[-1][0], number]]
        if runs and runs[-1][1] == number - 1
        else [*runs, [number, number]]
    )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Type changes are rejected, as written files fix a column's type."""
    old_types, new_types = (
        {field.name.lower(): field.dataType.simpleString() for field in schema}
        for schema in (existing, incoming)
    )
    for name in sorted(old_types.keys() & new_types.keys()):
        if old_types[name] != new_types[name]:
            raise ValueError(
                f"{name} is stored as {old_types[name]}, not {new_types[name]}"
            )
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in old_types),
        ]
    )


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads the written table."""
    table = LoadTable(rows.sparkSession, path, partition_by)
    table.overwrite(rows)
    return table.read()


class UpsertTable:
    """A table deduplicated by key, keeping the row with the highest ``rank`` and breaking ties by latest load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        rank: Sequence[str] = (),
    ):
        self.log = LoadTable(spark, path, bucket_by=keys)
        self.keys, self.rank = list(keys), list(rank)

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows with new keys and update rows with existing keys."""
        self.log.append(rows)
        (buckets, (base_count, *delta_counts)), loads = (
            self.log.bucketing(),
            self.log.loads(),
        )
        compaction_due = len(loads) >= LOADS_PER_COMPACTION
        if base_count + sum(delta_counts) > buckets * BUCKET_ROWS or (
            compaction_due and 4 * sum(delta_counts) > base_count
        ):
            self.compact()
        elif compaction_due:
            # Compact only the small recent loads to avoid rewriting a large table.
            self.log.overwrite_recent(
                self._ranked(self.log.read(with_load=True, loads=loads[1:]))
            )

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self.log.exists()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key. With ``keys``, filter to those keys and read only their buckets."""
        df = self.log.read(with_load=True, near=keys)
        return self._ranked(
            df
            if keys is None
            else skew_safe_join(df, keys.select(*self.keys), self.keys, "left_semi")
        )

    def newer(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is new or is stored with a lower rank. Only their buckets are read."""
        if not self.exists():
            return rows
        rank = struct(*self.rank) if self.rank else lit(0)
        stored_df = self.log.read(near=rows).select(*self.keys, rank.alias("_stored"))
        return skew_safe_join(
            rows, stored_df, self.keys, "left_anti", rank <= col("_stored")
        )

    def compact(self) -> None:
        """Compact all loads into one, with buckets at most half full, to keep reads cheap."""
        _, row_counts = self.log.bucketing()
        self.log.overwrite(self.read(), buckets=2 * sum(row_counts) // BUCKET_ROWS + 1)

    def _ranked(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, [*self.rank, LOAD_COLUMN]).drop(
            LOAD_COLUMN
        )


class ReplaceTable:
    """A table with multiple rows per key, in which a load replaces all rows for the keys it contains.

    ``versions`` maps each key to the load that holds its current rows. It is written last, so a key's rows
    are replaced atomically, even if there are no new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        rank: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.rows = LoadTable(spark, f"{path}/rows", partition_by)
        self.versions = UpsertTable(spark, f"{path}/versions", keys, rank)

    def replace(
        self,
        rows: DataFrame,
        versions: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Replace the rows for the keys in ``versions`` (one row per key, with its rank), by default those in ``rows``.

        A version that ranks below the stored one is ignored, and reloading a version is idempotent.
        """
        load_number = self.rows.append(rows, notes=notes)
        if versions is None:
            versions = self.rows.read(loads=[load_number]).select(*self.keys).distinct()
        self.versions.upsert(versions.withColumn("rows_load", lit(load_number)))

    def read(
        self, keys: DataFrame | None = None, versions: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows for all keys, or only for ``keys``. Other loads are pruned before file listing.

        If ``versions`` is given instead, return the rows of those versions, including superseded ones, with their load
        numbers. The versions may have been read at any time since the last compaction.
        """
        key_loads_df = self._current(keys, versions)
        return self._rows_of(
            key_loads_df,
            _collect_load_numbers(key_loads_df),
            with_load=versions is not None,
        )

    def compact(self) -> None:
        """Retire loads that hold superseded rows or never took effect, after copying their current rows to a new load.

        Loads with only current rows are not rewritten. Reads return the same result after each step.
        """
        key_loads_df = self._current()
        join_keys = [*self.keys, LOAD_COLUMN]
        stored_df = self.rows.read(with_load=True).select(*join_keys).distinct()
        stale_loads = _collect_load_numbers(
            skew_safe_join(stored_df, key_loads_df, join_keys, "left_anti")
        )
        if stale_loads or self.rows.next_load() > self.rows.loads()[-1] + 1:
            self.replace(
                self._rows_of(key_loads_df, stale_loads),
                self.versions.read().where(col("rows_load").isin(stale_loads)),
            )
            self.rows.retire(stale_loads)
        if len(self.versions.log.loads()) > 1:
            self.versions.compact()

    def retired_folders(self) -> list[str]:
        """Return the directories no longer needed by any read or load, which a retention job may delete."""
        return self.rows.retired_folders() + self.versions.log.retired_folders()

    def compact_to(self, path: str) -> "ReplaceTable":
        """Copy the current rows to a new table as a single load."""
        target = ReplaceTable(
            self.rows.spark, path, self.keys, self.versions.rank, self.rows.partition_by
        )
        target.replace(self.read(), self.versions.read(), self.rows.notes())
        return target

    def _current(
        self, keys: DataFrame | None = None, versions: DataFrame | None = None
    ) -> DataFrame:
        versions = self.versions.read(keys) if versions is None else versions
        return versions.select(*self.keys, col("rows_load").alias(LOAD_COLUMN))

    def _rows_of(
        self, key_loads_df: DataFrame, loads: Sequence[int], with_load: bool = False
    ) -> DataFrame:
        df = skew_safe_join(
            self.rows.read(with_load=True, loads=loads),
            key_loads_df,
            [*self.keys, LOAD_COLUMN],
            "left_semi",
        )
        return df if with_load else df.drop(LOAD_COLUMN)


def _collect_load_numbers(rows: DataFrame) -> list[int]:
    return sorted(number for (number,) in rows.select(LOAD_COLUMN).distinct().collect())
