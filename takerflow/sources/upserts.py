"""Merge-on-read tables with one current row per key, updated by incremental upserts."""

from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.schemas import DAY
from takerflow.sources.committed import COMMIT, CommittedTable, Partition, Progress

WITHDRAWN = "withdrawn"
UPSERTS_PER_FOLD = 16


class UpsertTable(CommittedTable):
    """A keyed table partitioned by ``day_kst``, which must be derivable from the key.

    An upsert appends the changed rows, and a read returns the latest committed row for each key,
    so write cost scales with the changes rather than the table size. Changed partitions are
    periodically compacted to one row per key, after which they are read without a shuffle.

    If the table has a boolean ``withdrawn`` column, a row with it set to true is a tombstone that
    deletes its key.
    """

    @classmethod
    def like(cls, df: DataFrame, path: str, keys: Sequence[str]) -> Self:
        """Open the table at ``path``, or create an empty one with the schema of ``df``."""
        return cls.open_or_create(df.sparkSession, path, df.schema, [DAY], keys)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current row for each key, excluding internal columns."""
        return self.read_with_day(partitions).drop(DAY)

    def read_with_day(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like ``read``, but include ``day_kst`` for partition pruning."""
        days = set(self.partitions() if partitions is None else partitions)
        uncompacted = self._unfolded()
        df = (
            super()
            .read(days - uncompacted)
            .unionByName(self._last(self._scan(days & uncompacted)))
        )
        return self._standing(df).drop(WITHDRAWN)

    def read_matching(self, changes: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read the current rows matching ``changes`` on ``join_keys``, a subset of the table key."""
        history = self._scan(self.partitions_of(changes) if self.version else ())
        matched = history.join(
            changes.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )
        return self._standing(self._last(matched)).drop(WITHDRAWN)

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Insert or update rows by key. ``df`` must have at most one row per key."""
        self.append(df, progress)
        if self.version % UPSERTS_PER_FOLD == 0:
            self.fold()

    def fold(self) -> None:
        """Compact partitions written by multiple commits, keeping only their current rows."""
        days = self._unfolded()
        self.replace(self._standing(self._last(self._scan(days))), days)

    def _unfolded(self) -> set[Partition]:
        return {day for day, commits in self.partitions().items() if len(commits) > 1}

    def _last(self, history: DataFrame) -> DataFrame:
        value_cols = (
            name for name in self.schema.names if name not in (*self.keys, DAY)
        )
        latest_values = (F.max_by(name, COMMIT).alias(name) for name in value_cols)
        return history.groupBy(*self.keys, DAY).agg(*latest_values)

    def _standing(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(WITHDRAWN)) if WITHDRAWN in df.columns else df
