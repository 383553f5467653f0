"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, max_by, struct

from starcart.operators.joins import filter_by_keys, lookup_join
from starcart.sources import files

IS_DELETED = "is_deleted"
_MERGE_NO = "_merge_no"
# A folder is compacted only when newer folders total at least this fraction of its size.
_COMPACTION_THRESHOLD = 0.25


class _MergeRange(NamedTuple):
    """Inclusive range of merge numbers stored in a folder. Merge 0 is the initial load."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A table with its initial load in ``base/`` and one ``changes/`` folder per merge range.

    A merge writes only its own batch and commits with a single rename, so an interrupted merge has
    no effect. Reads apply the latest change for each key to the base. Compaction is size-tiered:
    it combines the newest folders and includes an older one only once they reach a threshold
    fraction of its size. The base is included last. Each row is therefore rewritten a logarithmic
    number of times, and the changes to deduplicate on read remain a small part of the table.

    Concurrent writers are not supported.

    Attributes:
        keys: merge key columns. Matching is null-safe.
        version: SQL expressions that order changes to the same key. If set, merge order does not
            matter. Otherwise, the latest merge wins.
        max_folders: compaction runs when the number of change folders exceeds this limit.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    max_folders: int = 32

    def create(self, df: DataFrame) -> None:
        """Create or replace the table from ``df``, which may contain duplicate keys."""
        with files.staged(self.spark, self.folder) as staging_path:
            df.write.parquet(files.join(staging_path, "base"))

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``, replacing all rows per key or deleting them if ``is_deleted`` is true.

        Merging the same batch is idempotent. Without ``version``, a batch must have one row
        per key.
        """
        active_ranges = self._live_spans()
        merge_no = _next_merge_number(active_ranges)
        self._commit(self._numbered(changes, merge_no), _MergeRange(merge_no, merge_no))
        if sum(r.last > 0 for r in active_ranges) >= self.max_folders:
            self.compact()

    def read(self, pending: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally with uncommitted ``pending`` changes applied."""
        active_ranges = self._live_spans()
        if not active_ranges and pending is None:
            raise FileNotFoundError(f"there is no table at {self.folder}")
        return _drop_tombstones(self._combined(active_ranges, pending))

    def read_changed(self, pending: DataFrame) -> DataFrame:
        """Like ``read``, but may omit the initial load to avoid scanning it."""
        return _drop_tombstones(
            self._combined([r for r in self._live_spans() if r.last], pending)
        )

    def compact(self) -> None:
        """Compact the newest folders into one.

        The input folders remain available to in-flight readers until the next compaction
        archives them.
        """
        active_ranges = self._live_spans()
        sizes = [files.total_size(self.spark, self._path(r)) for r in active_ranges]
        start = len(active_ranges) - 1
        while (
            start > 0 and sum(sizes[start:]) >= _COMPACTION_THRESHOLD * sizes[start - 1]
        ):
            start -= 1
        if len(active_ranges[start:]) < 2:
            return
        compacted_df = self._combined(active_ranges[start:])
        # Tombstones are only needed to mask older rows or to override late-arriving updates.
        if start == 0 and not self.version:
            compacted_df = compacted_df.filter(~col(IS_DELETED).eqNullSafe(True))
        superseded = set(self._spans()) - set(active_ranges)
        self._commit(
            compacted_df,
            _MergeRange(
                active_ranges[start].first if start else 0, active_ranges[-1].last
            ),
        )
        for merge_range in superseded:
            files.archive(self.spark, self._path(merge_range))

    def _path(self, merge_range: _MergeRange) -> str:
        if merge_range.last == 0:
            return files.join(self.folder, "base")
        return files.join(
            self.folder, "changes", f"{merge_range.first:010d}-{merge_range.last:010d}"
        )

    def _spans(self) -> list[_MergeRange]:
        folder_names = files.list_subfolders(
            self.spark, files.join(self.folder, "changes")
        )
        base_ranges = (
            [_MergeRange(0, 0)]
            if files.exists(self.spark, self._path(_MergeRange(0, 0)))
            else []
        )
        return base_ranges + [
            _MergeRange(*map(int, name.split("-"))) for name in folder_names
        ]

    def _live_spans(self) -> list[_MergeRange]:
        """Return the merge ranges not superseded by compaction, oldest first."""
        active_ranges = []
        for merge_range in sorted(self._spans(), key=lambda r: (r.first, -r.last)):
            if not active_ranges or merge_range.last > active_ranges[-1].last:
                active_ranges.append(merge_range)
        return active_ranges

    def _numbered(self, changes: DataFrame, merge_no: int) -> DataFrame:
        if IS_DELETED not in changes.columns:
            changes = changes.withColumn(IS_DELETED, lit(False))
        changes = changes.withColumn(_MERGE_NO, lit(merge_no).cast("bigint"))
        return self._latest_per_key(changes) if self.version else changes

    def _rank(self) -> Column:
        return struct(*map(expr, self.version), _MERGE_NO)

    def _latest_per_key(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self.keys]
        latest = max_by(struct(*value_columns), self._rank())
        return (
            changes.groupBy(*self.keys)
            .agg(latest.alias("row"))
            .select(*self.keys, "row.*")
        )

    def _combined(
        self, ranges: list[_MergeRange], pending: DataFrame | None = None
    ) -> DataFrame:
        """Merge consecutive ranges and an optional pending batch, retaining tombstones."""
        change_paths = [self._path(r) for r in ranges if r.first > 0]
        changes = self.spark.read.parquet(*change_paths) if change_paths else None
        if pending is not None:
            batch_df = self._numbered(pending, _next_merge_number(ranges))
            changes = batch_df if changes is None else changes.unionByName(batch_df)
        if len(change_paths) + (pending is not None) > 1:
            changes = self._latest_per_key(changes)
        if len(change_paths) == len(ranges):
            return changes

        base_df = self.spark.read.parquet(self._path(ranges[0]))
        if changes is None:
            return base_df
        if self.version and _MERGE_NO in base_df.columns:
            changes = self._unbeaten(changes, base_df.filter(isnotnull(_MERGE_NO)))
        unchanged_df = filter_by_keys(base_df, changes, self.keys, keep=False)
        return unchanged_df.unionByName(changes, allowMissingColumns=True)

    def _unbeaten(self, changes: DataFrame, compacted_df: DataFrame) -> DataFrame:
        """Drop changes superseded by a version already compacted into the base."""
        join_key = struct(*self.keys).alias("_key")
        base_versions = compacted_df.select(join_key, self._rank().alias("_rival"))
        is_newer = coalesce(self._rank() > col("_rival"), lit(True))
        return lookup_join(changes.select("*", join_key), base_versions, "_key").filter(
            is_newer
        )[changes.columns]

    def _commit(self, changes: DataFrame, merge_range: _MergeRange) -> None:
        with files.staged(
            self.spark, self._path(merge_range), replace=False
        ) as staging_path:
            changes.write.parquet(staging_path)


def _next_merge_number(active_ranges: list[_MergeRange]) -> int:
    return active_ranges[-1].last + 1 if active_ranges else 1


def _drop_tombstones(df: DataFrame) -> DataFrame:
    if IS_DELETED not in df.columns:
        return df
    return df.filter(~col(IS_DELETED).eqNullSafe(True)).drop(IS_DELETED, _MERGE_NO)
