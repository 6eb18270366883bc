"""Versioned tables under one root directory, backed by immutable data files and a commit log.

Each write goes to a new directory and then becomes visible through a small commit file::

    <root>/<table>/20240701T020000-1f3a9c0e/part-*.parquet
    <root>/<table>/_commits/00000002_<load id>.json

As a result, a failed job leaves the previous version intact, a job can read the table it is
overwriting, and retried loads can be detected. Spark's ``overwrite`` mode offers none of these
guarantees. The latest commit lists all active directories, so readers need only that commit. Nothing
is ever deleted; see :meth:`TableStore.superseded` for retention. Each table must have one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from wardlight.operators.dedup import row_hash, first_per_key
from wardlight.session import run_concurrently
from wardlight.sources.buckets import BUCKET_KEY, read_buckets, write_buckets
from wardlight.sources.filesystem import Location
from wardlight.sources.formats import read_files, write_files

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_DESTINATION_COLUMN = "saved_as"
_VERSION = "_version"


def validate_name(name: str) -> str:
    """Return ``name`` if it is a valid path segment, otherwise raise ``ValueError``."""
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'"
        )
    return name


@dataclass(frozen=True)
class _Commit:
    """A table snapshot after a write. ``folders`` lists all active directories, with the newest last.

    A table with ``keys`` is bucketed by a struct of its ``lookup`` columns, which makes comparisons null-safe.
    A table originally bucketed by a hash of those columns keeps that layout.
    """

    folders: Sequence[str]
    file_format: str
    schema: dict
    keys: Sequence[str] = ()
    lookup: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    buckets: int = 0

    @property
    def packed(self) -> Sequence[str]:
        """The columns stored only as fields of the ``BUCKET_KEY`` struct."""
        has_struct_key = self.keys and isinstance(
            StructType.fromJson(self.schema)[BUCKET_KEY].dataType, StructType
        )
        return self.lookup if has_struct_key else ()

    def bucket_key(self, df: DataFrame) -> Column:
        return struct(*self.lookup) if self.packed else row_hash(df, self.lookup)


@dataclass(frozen=True)
class TableStore:
    """Saves and loads tables by name.

    Attributes:
        spark: The session used to read the tables.
        root: Root directory of the store.
        file_format: Format for new writes, ``parquet`` or ``csv``. Tables in either format can be loaded.
        max_folders: A table is compacted into one directory when it has more active directories than this.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    max_folders: int = 200

    def writing(self, file_format: str) -> TableStore:
        """Return a store over the same tables that uses ``file_format`` for new writes."""
        return replace(self, file_format=file_format)

    def within(self, folder: str) -> TableStore:
        """Return a separate store rooted at a subdirectory of this one."""
        return replace(self, root=f"{self.root}/{validate_name(folder)}")

    def exists(self, name: str) -> bool:
        return bool(self._commit_files(name))

    def load_ids(self, name: str) -> set[str]:
        """Return the ids of all loads committed to the table."""
        return set(self._commit_files_by_load(name))

    def has_load(self, name: str, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed to the table."""
        return validate_name(load_id) in self.load_ids(name)

    def has_other_writes(self, name: str, load_id: str) -> bool:
        """Return whether the table has any commit other than the one for ``load_id``."""
        return len(self._commit_files(name)) > (
            1 if self.has_load(name, load_id) else 0
        )

    def save(
        self,
        name: str,
        df: DataFrame,
        load_id: str = "",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back from storage."""
        commit = _Commit(
            [self._write(name, df, partition_by)],
            self.file_format,
            df.schema.jsonValue(),
        )
        return self._read(self._publish(name, load_id, commit))

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save independent tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.save, name, df) for name, df in tables.items()},
        )

    def save_divided(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        load_id: str = "",
    ) -> dict[str, DataFrame]:
        """Route each row to exactly one of several tables in a single pass, and return the rows written to each.

        Args:
            destination: Expression giving the name of each row's target table.
            columns_by_table: The columns of each table. All data files go under the first table's directory.
            load_id: If given, rows are appended as in :meth:`append`. Otherwise the tables are overwritten.
        """
        parent_dir = self._write(
            next(iter(columns_by_table)),
            df.withColumn(_DESTINATION_COLUMN, destination),
            [_DESTINATION_COLUMN],
        )
        saved_dfs = {}
        publish = self._extend if load_id else self._publish
        for name, columns in columns_by_table.items():
            partition_dir = f"{parent_dir}/{_DESTINATION_COLUMN}={name}"
            Location(self.spark, f"{self.root}/{partition_dir}").ensure_folder()
            schema = StructType([df.schema[column] for column in columns]).jsonValue()
            saved_dfs[name] = self._written(
                publish(
                    name, load_id, _Commit([partition_dir], self.file_format, schema)
                )
            )
        return saved_dfs

    def append(self, name: str, df: DataFrame, load_id: str) -> None:
        """Append ``df`` to the table. No-op if ``load_id`` is already committed."""
        if not self.has_load(name, load_id):
            self._extend(
                name,
                load_id,
                _Commit(
                    [self._write(name, df)], self.file_format, df.schema.jsonValue()
                ),
            )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        load_id: str,
        lookup: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        grouped: bool = False,
    ) -> None:
        """Upsert ``df`` into the table on ``keys``. No-op if ``load_id`` is already committed.

        ``df`` must be unique on ``keys``, treating nulls as equal. Only ``df`` is shuffled and written. The
        table is bucketed Parquet, with the bucket count set by ``spark.sql.shuffle.partitions`` at its first load.

        Args:
            lookup: The key columns that :meth:`matching` joins on. Defaults to all of ``keys``.
            sort_by: Columns to sort each file by, enabling data skipping for filters on them.
            grouped: Whether ``df`` is already hash-partitioned by the lookup keys, so the first load can skip
                its shuffle. If set incorrectly, the data is the same but is spread over more files.
        """
        if self.has_load(name, load_id):
            return
        commit_files = self._commit_files(name)
        lookup = lookup or keys
        latest_commit = self._commit(name, commit_files[-1]) if commit_files else None
        num_buckets = (
            latest_commit.buckets
            if latest_commit
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        if not num_buckets:
            raise ValueError(
                f"Table {name!r} was not saved by key, so it cannot take an upsert"
            )
        bucket_key = latest_commit.bucket_key(df) if latest_commit else struct(*lookup)
        df = df.withColumns({BUCKET_KEY: bucket_key, _VERSION: lit(len(commit_files))})
        commit = _Commit(
            [self._new_folder(name)],
            "parquet",
            df.schema.jsonValue(),
            keys,
            lookup,
            sort_by,
            num_buckets,
        )
        needs_shuffle = latest_commit is not None or not grouped
        write_buckets(
            df.drop(*commit.packed),
            *self._absolute(commit),
            num_buckets,
            sort_by,
            needs_shuffle,
        )
        self._extend(name, load_id, commit)

    def load(self, name: str) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._read(self._latest(name))

    def matching(
        self, name: str, lookup_df: DataFrame, predicate: Column | str = "true"
    ) -> DataFrame:
        """Return the rows of an upserted table whose lookup keys match a row in ``lookup_df``.

        Only ``lookup_df`` is shuffled, to match the table's bucketing, regardless of size.

        Args:
            predicate: A filter to prune the scan. It must hold for every version of the matching rows.
        """
        commit = self._latest(name)
        keys_df = lookup_df.select(commit.bucket_key(lookup_df).alias(BUCKET_KEY))
        return self._read(
            commit,
            lambda df: df.where(predicate).join(keys_df, BUCKET_KEY, "left_semi"),
        )

    def names(self) -> list[str]:
        """Return the names of all saved tables."""
        entries = Location(self.spark, self.root).names()
        return [
            name
            for name in entries
            if _VALID_NAME_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def create_views(self, names: Iterable[str]) -> None:
        """Register the given tables as Spark SQL temporary views with the same names."""
        for name in names:
            self.load(name).createOrReplaceTempView(name)

    def folders(self, name: str) -> list[str]:
        """Return the table's active data directories."""
        return self._paths(self._latest(name)) if self.exists(name) else []

    def superseded(self, name: str) -> list[str]:
        """Return the directories used only by earlier table versions, which a retention policy may expire."""
        active_paths = set(self.folders(name))
        committed_paths = (
            self._paths(self._commit(name, file))[-1]
            for file in self._commit_files(name)
        )
        return [path for path in committed_paths if path not in active_paths]

    def _new_folder(self, name: str) -> str:
        return f"{validate_name(name)}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().time_low:08x}"

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        output_dir = self._new_folder(name)
        write_files(df, f"{self.root}/{output_dir}", self.file_format, partition_by)
        return output_dir

    def _publish(self, name: str, load_id: str, commit: _Commit) -> _Commit:
        """Publish and return ``commit``, or return the existing commit if ``load_id`` is already committed."""
        if load_id and (
            existing_file := self._commit_files_by_load(name).get(
                validate_name(load_id)
            )
        ):
            return self._commit(name, existing_file)
        commit_file = f"{len(self._commit_files(name)) + 1:08d}_{load_id}.json"
        Location(self.spark, f"{self._commit_folder(name)}/{commit_file}").publish_text(
            json.dumps(asdict(commit))
        )
        return commit

    def _extend(self, name: str, load_id: str, commit: _Commit) -> _Commit:
        """Publish a commit that adds to the table's active directories, compacting if needed."""
        if self.exists(name):
            commit = replace(
                commit, folders=[*self._latest(name).folders, *commit.folders]
            )
        published_commit = self._publish(name, load_id, commit)
        if published_commit is commit and len(commit.folders) > self.max_folders:
            self._compact(name, commit)
        return published_commit

    def _compact(self, name: str, commit: _Commit) -> None:
        """Compact the table into a single directory."""
        df = self._newest(commit)
        compacted_commit = replace(commit, folders=[self._new_folder(name)])
        if commit.keys:
            write_buckets(
                df.drop(*commit.packed),
                self._absolute(compacted_commit)[-1],
                commit.buckets,
                commit.sort_by,
            )
        else:
            write_files(df, self._paths(compacted_commit)[-1], commit.file_format)
        self._publish(name, "", compacted_commit)

    def _newest(
        self, commit: _Commit, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the stored rows. For a keyed table, apply ``filter_fn`` and then keep the latest version per key."""
        schema = StructType.fromJson(commit.schema)
        if not commit.keys or (len(commit.folders) == 1 and not filter_fn):
            return read_files(
                self.spark, self._paths(commit), commit.file_format, schema
            )
        df = read_buckets(self.spark, self._absolute(commit), schema, commit.buckets)
        df = filter_fn(df) if filter_fn else df
        dedup_keys = [
            BUCKET_KEY,
            *(key for key in commit.keys if key not in commit.packed),
        ]
        return (
            first_per_key(df, dedup_keys, [desc(_VERSION)])
            if commit.folders[1:]
            else df
        )

    def _read(
        self, commit: _Commit, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        df = self._newest(commit, filter_fn)
        unpacked_columns = {name: col(BUCKET_KEY)[name] for name in commit.packed}
        return (
            df.withColumns(unpacked_columns).drop(BUCKET_KEY, _VERSION)
            if commit.keys
            else df
        )

    def _written(self, commit: _Commit) -> DataFrame:
        return self._read(replace(commit, folders=commit.folders[-1:]))

    def _paths(self, commit: _Commit) -> list[str]:
        return [f"{self.root}/{folder}" for folder in commit.folders]

    def _absolute(self, commit: _Commit) -> list[str]:
        return replace(
            self, root=Location(self.spark, self.root).qualified_name()
        )._paths(commit)

    def _commit_folder(self, name: str) -> str:
        return f"{self.root}/{validate_name(name)}/_commits"

    def _commit_files(self, name: str) -> list[str]:
        return Location(self.spark, self._commit_folder(name)).names()

    def _commit_files_by_load(self, name: str) -> dict[str, str]:
        load_file_pairs = (
            (file.partition("_")[2].removesuffix(".json"), file)
            for file in self._commit_files(name)
        )
        return {load_id: file for load_id, file in load_file_pairs if load_id}

    def _commit(self, name: str, commit_file: str) -> _Commit:
        metadata = json.loads(
            Location(
                self.spark, f"{self._commit_folder(name)}/{commit_file}"
            ).read_text()
        )
        return _Commit(
            **{field.name: metadata[field.name] for field in fields(_Commit)}
        )

    def _latest(self, name: str) -> _Commit:
        if not (commit_files := self._commit_files(name)):
            raise FileNotFoundError(
                f"No table {name!r} has been saved under {self.root}"
            )
        return self._commit(name, commit_files[-1])
