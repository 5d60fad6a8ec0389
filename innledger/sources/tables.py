"""Versioned Parquet tables with atomic writes.

Spark's built-in overwrite deletes existing files first, so an interrupted write loses data, and it cannot
target a table that the same job reads. Here each write goes to a new folder under `data/`, then commits a
small manifest under `versions/` listing the table's folders. Files are never modified or deleted:
an interrupted job leaves the previous version intact, and readers keep seeing the version they opened.
"""

import logging
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from innledger.errors import NotReadyError
from innledger.functions.periods import month_start
from innledger.sources.folders import Folder, CommitLog

log = logging.getLogger(__name__)

_MONTH_COLUMN = "month"
_BUCKET_COLUMN = "bucket"
# Bucket count for new tables. It is fixed once a table is created.
BUCKETS_SETTING = "spark.innledger.buckets"
DEFAULT_BUCKETS = 8


@dataclass(frozen=True)
class Version:
    """A snapshot of a table. Version 0 means the table does not exist yet.

    `notes` holds metadata that jobs commit with their data, so a restarted job can skip completed work.
    It carries over to subsequent versions.
    """

    number: int = 0
    schema: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def months_changed_since(self, base_version: "Version") -> set[date]:
        """Return the month partitions that were added, overwritten or emptied since `base_version`."""
        return {
            _parse_partition_month(folder)
            for folder in set(self.folders) ^ set(base_version.folders)
        }

    def buckets_changed_since(self, base_version: "Version") -> set[int | None]:
        """Return the buckets written to since `base_version`."""
        return {
            _parse_partition_bucket(folder)
            for folder in set(self.folders) - set(base_version.folders)
        }

    def folders_in(self, buckets: Collection[int | None]) -> list[str]:
        """List the folders in the given buckets, oldest first. A bucket of None selects unbucketed folders."""
        return [
            folder
            for folder in self.folders
            if _parse_partition_bucket(folder) in buckets
        ]

    def crowded_buckets(self, threshold: int) -> set[int | None]:
        """Return buckets with at least `threshold` folders, or all buckets if any qualify and unbucketed data exists."""
        folder_counts = Counter(map(_parse_partition_bucket, self.folders))
        buckets_to_compact = {
            bucket for bucket, count in folder_counts.items() if count >= threshold
        }
        return (
            set(folder_counts)
            if buckets_to_compact and None in folder_counts
            else buckets_to_compact
        )


@dataclass
class Table:
    """A versioned table that supports one writer at a time.

    If `schema` is set, rows are cast to it on write and a missing table reads as empty. Files are
    partitioned by the month of the `month_of` date column, or otherwise by the hash of the `bucket_by`
    column. `sort_by` sorts rows across files, so lookups can skip most files using Parquet
    statistics.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    month_of: str | None = None
    bucket_by: str | None = None
    sort_by: Sequence[str] = ()

    @cached_property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/versions")

    @cached_property
    def _buckets(self) -> int:
        return self.version().notes.get("buckets") or int(
            self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )

    @property
    def _bucket(self) -> str:
        return f"pmod(xxhash64({self.bucket_by}), {self._buckets})"

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the current version."""
        number = self._journal.last_number() if number is None else number
        return (
            Version(**self._journal.read(number))
            if number
            else Version(schema=self.schema)
        )

    def read(
        self,
        version: Version | None = None,
        months: Collection[date] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a version (current by default), pruning partitions to `months` or `buckets` if given."""
        version = version or self.version()
        if version.schema is None:
            raise NotReadyError(f"the table {self.path} has not been written yet")
        folders = (
            version.folders if buckets is None else version.folders_in({*buckets, None})
        )
        folders = [
            folder
            for folder in folders
            if months is None or _parse_partition_month(folder) in months
        ]
        return self._scan(version.schema, folders)

    def read_with_hidden(self, version: Version) -> DataFrame:
        """Read a version, including the columns hidden by `replace_showing`."""
        return self._scan(
            version.notes.get("stored_schema", version.schema), version.folders
        )

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the buckets that `rows` hash to."""
        return {
            bucket for (bucket,) in rows.selectExpr(self._bucket).distinct().collect()
        }

    def create(self) -> Version:
        """Create an empty table with the declared schema if it does not exist."""
        current = self.version()
        return current if current.number else self._commit(current, self.schema, [], {})

    def replace(self, rows: DataFrame, **notes) -> Version:
        """Overwrite the table. `rows` may be derived from this same table."""
        current = self.version()
        return self._commit(current, *self._write(rows), notes)

    def replace_showing(
        self, rows: DataFrame, visible_columns: Collection[str], **notes
    ) -> Version:
        """Overwrite the table, exposing only `visible_columns`. Other columns are stored in the same files but hidden."""
        current = self.version()
        schema, folders = self._write(rows)
        visible_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in rows.dtypes if name in visible_columns
        )
        return self._commit(
            current, visible_schema, folders, {**notes, "stored_schema": schema}
        )

    def rebuilt(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read back the new version."""
        return self.read(self.replace(rows))

    def append(self, rows: DataFrame, **notes) -> Version:
        """Append rows without modifying existing data."""
        return self.replace_folders((), rows, **notes)

    def replace_folders(
        self, replaced_folders: Collection[str], rows: DataFrame, **notes
    ) -> Version:
        """Replace the given folders with `rows`. Skip the commit if there are no folder changes and no notes."""
        current, replaced_folders = self.version(), set(replaced_folders)
        schema, new_folders = self._write(rows)
        if not (new_folders or replaced_folders or notes):
            return current
        retained_folders = [
            folder for folder in current.folders if folder not in replaced_folders
        ]
        return self._commit(current, schema, retained_folders + new_folders, notes)

    def merge_appends(self, threshold: int) -> None:
        """Compact each bucket with at least `threshold` folders, skipping its oldest folder (usually most of the data)."""
        current = self.version()
        to_compact = [
            folder
            for bucket in current.crowded_buckets(threshold)
            for folder in current.folders_in({bucket})[1:]
        ]
        if to_compact:
            self.replace_folders(to_compact, self._scan(current.schema, to_compact))

    def replace_months(
        self,
        rows: DataFrame,
        months: Collection[date],
        audit: Callable[[DataFrame], None] | None = None,
        **notes,
    ) -> Version:
        """Overwrite the `months` partitions with `rows`; a month with no new rows is emptied.

        `audit` runs on the written rows before the commit. If it raises, the table is unchanged.
        """
        current = self.version()
        schema, new_folders = self._write(rows)
        unexpected_months = {
            _parse_partition_month(folder) for folder in new_folders
        } - set(months)
        if unexpected_months:
            raise ValueError(
                f"rows lie outside the months being replaced: {sorted(map(str, unexpected_months))}"
            )
        if audit:
            audit(self._scan(schema, new_folders))
        retained_folders = [
            folder
            for folder in current.folders
            if _parse_partition_month(folder) not in months
        ]
        return self._commit(current, schema, retained_folders + new_folders, notes)

    def added_since(self, base_version: Version) -> DataFrame:
        """Read the rows in the current version that were written after `base_version`."""
        current = self.version()
        base_folders = set(base_version.folders)
        return self._scan(
            current.schema,
            [folder for folder in current.folders if folder not in base_folders],
        )

    def unused_folders(self, keep_from: int) -> list[str]:
        """List the data folders not referenced by version `keep_from` or any later version.

        These belong to older versions, interrupted jobs, or a write that is still in progress.
        """
        retained_versions = [
            self.version(number)
            for number in range(max(keep_from, 1), self._journal.last_number() + 1)
        ]
        referenced_folders = {
            folder.split("/")[0]
            for version in retained_versions
            for folder in version.folders
        }
        data_folder = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names("*")
            if name not in referenced_folders
        ]

    def _scan(self, schema: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            # LIMIT 0 marks the relation as empty, so the optimizer can eliminate downstream joins.
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Write rows to a new, uncommitted folder and return their schema and folders."""
        if self.schema:
            column_types = {
                column.name: column.dataType.simpleString()
                for column in StructType.fromDDL(self.schema)
            }
            rows = rows.selectExpr(
                *(
                    f"CAST({name} AS {dtype}) AS {name}"
                    for name, dtype in column_types.items()
                )
            )
        schema = self.schema or ", ".join(
            f"{name} {dtype}" for name, dtype in rows.dtypes
        )
        if self.sort_by:
            # Break ties by input partition ID to avoid skew; rows with equal keys would otherwise go to one task.
            rows = rows.selectExpr("*", "spark_partition_id() AS task_no").orderBy(
                *self.sort_by, "task_no"
            )
            rows = rows.drop("task_no")
        write_id = uuid.uuid4().hex
        start_time = time.perf_counter()
        output_path = f"{self.path}/data/{write_id}"
        if self.month_of or self.bucket_by:
            column = _MONTH_COLUMN if self.month_of else _BUCKET_COLUMN
            partition_expr = (
                month_start(self.month_of) if self.month_of else self._bucket
            )
            rows.selectExpr("*", f"{partition_expr} AS {column}").write.partitionBy(
                column
            ).parquet(output_path)
            folders = [
                f"{write_id}/{partition}"
                for partition in Folder(self.spark, output_path).names(f"{column}=*")
            ]
        else:
            rows.write.parquet(output_path)
            folders = [write_id]
        log.info("wrote %s in %.2f s", self.path, time.perf_counter() - start_time)
        return schema, folders

    def _commit(
        self, current: Version, schema: str, folders: list[str], notes: dict
    ) -> Version:
        layout = {"buckets": self._buckets} if self.bucket_by else {}
        version = Version(
            current.number + 1, schema, folders, {**current.notes, **notes, **layout}
        )
        self._journal.add(version.number, asdict(version))
        return version


def _parse_partition_bucket(folder: str) -> int | None:
    _, separator, bucket_id = folder.partition(f"/{_BUCKET_COLUMN}=")
    return int(bucket_id) if separator else None


def _parse_partition_month(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
