"""Parquet tables with atomic commits.

Spark's built-in append and overwrite can leave partial output. Here every write goes to a new
folder, which becomes visible only once a numbered JSON commit file references it::

    <table>/_commits/0000000002.json
    <table>/data/commit=0000000002-5f0c1e9a/day_kst=2024-02-26/part-....parquet

An interrupted job leaves an orphaned folder that readers ignore. Replaced folders are omitted
from the new commit but stay on disk, so in-flight reads are unaffected.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import lru_cache
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takerflow.operators.joins import lookup_join
from takerflow.sources.files import FileStore

log = logging.getLogger(__name__)

COMMIT = "commit"
MAX_COMMITS = 10**10
MAX_CACHED_LISTINGS = 100_000

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]
Progress = Mapping[str, object]


class CommittedTable:
    """A snapshot of a table taken when it is opened, plus the commits made through this instance.

    A table supports one writer at a time. A writer with a stale snapshot fails with
    ``FileExistsError`` on its next commit instead of overwriting another writer's changes.

    Every write can record ``progress``, such as a batch number, in the same commit as its rows.
    This lets a restarted job determine exactly which work has been committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileStore(spark, path)
        # Written folders are immutable, so their listings can be cached.
        self._leaves_of = lru_cache(MAX_CACHED_LISTINGS)(self._list_leaves)
        # Streams produce many commits. Versions are contiguous, so binary search for the latest.
        num_commits = bisect_left(
            range(MAX_COMMITS),
            True,
            key=lambda n: not self._files.exists(_commit_file(n)),
        )
        if not num_commits:
            raise FileNotFoundError(f"no table at {path}")
        self._state = json.loads(self._files.read_text(_commit_file(num_commits - 1)))

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Check whether a table exists at ``path``."""
        return FileStore(spark, path).exists(_commit_file(0))

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ) -> Self:
        """Open the table at ``path``, creating an empty one if it does not exist."""
        if not cls.exists(spark, path):
            state = {
                "version": 0,
                "schema": schema.jsonValue(),
                "partition_by": list(partition_by),
                "keys": list(keys),
                "folders": [],
                "progress": {},
            }
            FileStore(spark, path).publish_text(_commit_file(0), json.dumps(state))
        return cls(spark, path)

    @property
    def version(self) -> int:
        """The latest commit version, which is 0 until the first write."""
        return self._state["version"]

    @property
    def schema(self) -> StructType:
        """The table schema, including partition columns."""
        return StructType.fromJson(self._state["schema"])

    @property
    def partition_by(self) -> list[str]:
        """The partition column names."""
        return self._state["partition_by"]

    @property
    def keys(self) -> list[str]:
        """The key columns used to match existing rows."""
        return self._state["keys"]

    @property
    def progress(self) -> Progress:
        """The latest committed value of each progress entry."""
        return self._state["progress"]

    def partitions(self) -> dict[Partition, list[int]]:
        """Map each non-empty partition to the commit versions that wrote its rows."""
        commits = defaultdict(list)
        for folder in self._leaves(self._state["folders"]):
            commits[_parse_partition_values(folder)].append(
                _parse_commit_version(folder)
            )
        return dict(commits)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        values = df.select(*self.partition_by).distinct().collect()
        return {tuple(map(str, partition)) for partition in values}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or scan only the files of the given partitions."""
        return self._scan(partitions).drop(COMMIT)

    def append(
        self, df: DataFrame, progress: Progress | None = None, rebalance: bool = True
    ) -> None:
        """Append rows. ``rebalance`` is unnecessary if each task holds only a few partitions."""
        self._commit([*self._state["folders"], self._write(df, rebalance)], progress)

    def append_unseen(self, df: DataFrame) -> None:
        """Append only rows whose keys are not yet in the table, making reruns idempotent."""
        if self.version:
            df = lookup_join(
                df, self.read().select(*self.keys).distinct(), self.keys, "left_anti"
            )
        self.append(df)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        progress: Progress | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table or, if ``partitions`` is given, only those and the ones in ``df``."""
        new_folder = self._write(df, rebalance)
        retained_folders = []
        if partitions is not None:
            replaced_partitions = {
                *partitions,
                *map(_parse_partition_values, self._leaves([new_folder])),
            }
            retained_folders = self._folders_in(
                self.partitions().keys() - replaced_partitions
            )
        self._commit([*retained_folders, new_folder], progress)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced or failed writes. Delete them only while no job runs."""
        orphaned = set(self._list_leaves("data")) - set(
            self._leaves(self._state["folders"])
        )
        return [f"{self.path}/{folder}" for folder in sorted(orphaned)]

    def _list_leaves(self, folder: str) -> list[str]:
        """List the leaf partition folders at or under ``folder``."""
        remaining_depth = 1 + len(self.partition_by) - folder.count("/")
        return (
            self._files.glob(folder + "/*=*" * remaining_depth)
            if remaining_depth
            else [folder]
        )

    def _leaves(self, folders: Sequence[str]) -> list[str]:
        return [leaf for folder in folders for leaf in self._leaves_of(folder)]

    def _folders_in(self, partitions: Collection[Partition]) -> list[str]:
        leaves = self._leaves(self._state["folders"])
        return [leaf for leaf in leaves if _parse_partition_values(leaf) in partitions]

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        """Like ``read``, but include a ``commit`` column with the version that wrote each row."""
        folders = (
            self._state["folders"]
            if partitions is None
            else self._folders_in(partitions)
        )
        schema = self.schema.add(COMMIT, "string")
        if folders:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.path}/data"
            )
            df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        else:
            df = self.spark.createDataFrame([], schema).limit(0)
        commit_version = F.substring_index(COMMIT, "-", 1).cast("bigint")
        return df.select(*self.schema.names, commit_version.alias(COMMIT))

    def _write(self, df: DataFrame, rebalance: bool = True) -> str:
        """Stage ``df`` in a new, uncommitted folder and return its relative path."""
        folder = f"data/{COMMIT}={self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        df = df.select(*self.schema.names)
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        if rebalance and self.partition_by and aqe_enabled:
            # Even out file sizes: AQE splits large partitions and coalesces small ones.
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def _commit(self, folders: list[str], progress: Progress | None) -> None:
        state = self._state | {
            "version": self.version + 1,
            "folders": folders,
            "progress": {**self.progress, **(progress or {})},
        }
        self._files.publish_text(_commit_file(state["version"]), json.dumps(state))
        self._state = state
        log.info("committed version %d of %s", self.version, self.path)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = CommittedTable.open_or_create(
        df.sparkSession, path, df.schema, partition_by
    )
    table.replace(df)
    return table.read()


def insert_missing_rows(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Insert the rows whose keys are not yet in the table at ``path``."""
    table = CommittedTable.open_or_create(
        df.sparkSession, path, df.schema, partition_by, keys
    )
    table.append_unseen(df)


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_commit_version(folder: str) -> int:
    """Parse the version from ``data/commit=<version>-<tag>/...``."""
    return int(folder.partition("=")[2].partition("-")[0])


def _parse_partition_values(folder: str) -> Partition:
    """Parse the partition values from ``data/commit=.../a=<value>/b=<value>``."""
    return tuple(unquote(part.partition("=")[2]) for part in folder.split("/")[2:])
