"""Merge-on-read upserts and deletes that avoid rewriting the table for every change."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from innledger.operators.grouping import newest
from innledger.operators.joins import skew_join
from innledger.sources.tables import Version
from innledger.sources.warehouse import Warehouse


class KeyedTable:
    """A table with one row per key. Changes are appended to a log, and reads keep the latest change per key.

    Files are bucketed by the first key column, and an upsert opens only the affected buckets.
    A bucket is compacted once it accumulates `max_changes` changes. Applying a change twice in a row
    is idempotent, so a stream can safely replay its last batch after a restart.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.log = warehouse.table(
            path, f"{schema}, is_deleted BOOLEAN, change_no BIGINT", bucket_by=keys[0]
        )
        self.keys = keys
        self.max_changes = max_changes
        self._before_upsert = Version()

    def upsert(
        self, updates_df: DataFrame, delete_if: str = "false", **metadata
    ) -> None:
        """Upsert `updates_df` (one row per key), deleting the keys of rows where `delete_if` is true."""
        current_version = self.log.version()
        if buckets_to_compact := current_version.crowded_buckets(self.max_changes):
            compacted_df = self._last_changes(
                current_version, buckets_to_compact
            ).where("NOT is_deleted")
            current_version = self.log.replace_folders(
                current_version.folders_in(buckets_to_compact), compacted_df
            )
        changes_df = updates_df.selectExpr(
            "*",
            f"{delete_if} AS is_deleted",
            f"{current_version.number + 1} AS change_no",
        )
        self.log.append(changes_df, **metadata)
        self._before_upsert = current_version

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching `among` on the leading key columns."""
        buckets = None if among is None else self.log.buckets_of(among)
        changes_df = self._last_changes(self.log.version(), buckets, among)
        return changes_df.where("NOT is_deleted").drop("is_deleted", "change_no")

    def touched_groups(self, *group_columns: str) -> DataFrame:
        """Return the latest rows, including tombstones, for key prefixes affected by this instance's last upsert."""
        current_version = self.log.version()
        affected_groups_df = self.log.added_since(self._before_upsert).select(
            *group_columns
        )
        buckets = current_version.buckets_changed_since(self._before_upsert)
        return self._last_changes(
            current_version,
            buckets,
            affected_groups_df if self._before_upsert.folders else None,
        )

    def _last_changes(
        self,
        version: Version,
        buckets: Collection[int] | None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        changes_df = self.log.read(version, buckets=buckets)
        if among is not None:
            changes_df = skew_join(
                changes_df,
                among.distinct(),
                among.columns,
                "left_semi",
                match_nulls=True,
            )
        return (
            newest(changes_df, self.keys, ["change_no"])
            if version.number > 1
            else changes_df
        )
