"""Warehouse folder layout and input table reader."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from innledger.errors import NotReadyError
from innledger.parallelism import run_in_parallel
from innledger.scratch import create_scratch_folder
from innledger.sources.folders import Folder, CommitLog
from innledger.sources.schemas import FEEDS, SCHEMAS, Feed
from innledger.sources.tables import Table

# Fact tables are sorted by quarter first. The remaining keys split a large quarter across multiple files.
GOLD_SORT_ORDERS = {
    "dim_company": ("company_sk", "effective_from"),
    "dim_accommodation": ("accommodation_sk", "effective_from"),
    "dim_feature": ("feature_sk",),
    "dim_geography": ("geo_sk",),
    "dim_calendar_quarter": ("quarter_sk",),
    "bridge_accommodation_feature": ("accommodation_sk", "feature_sk"),
    "fact_company_quarter": ("quarter_sk", "company_sk"),
    "fact_accommodation_snapshot": (
        "quarter_sk",
        "company_sk",
        "accommodation_sk",
        "geo_sk",
    ),
}


@dataclass(frozen=True)
class Release:
    """The table versions and inputs of one complete layer build."""

    number: int
    versions: dict[str, int]
    inputs: dict


@dataclass
class Layer:
    """A group of tables rebuilt together. Readers see the latest release, never a build in progress."""

    spark: SparkSession
    path: str
    sort_orders: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @cached_property
    def _releases(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/releases")

    def table(self, name: str) -> Table:
        """Return the named table in this layer."""
        return Table(
            self.spark, f"{self.path}/{name}", sort_by=self.sort_orders.get(name, ())
        )

    def store(self, **models: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables in parallel and read them back."""

        def rebuild_table(name: str) -> DataFrame:
            return self.table(name).rebuilt(models[name]())

        return dict(
            zip(
                models,
                run_in_parallel(
                    self.spark, *(partial(rebuild_table, name) for name in models)
                ),
                strict=True,
            )
        )

    def last_release(self) -> Release | None:
        """Return the latest release, or None if the layer has never been fully built."""
        number = self._releases.last_number()
        return self.release_no(number) if number else None

    def release_no(self, number: int) -> Release:
        """Return the release with the given number."""
        return Release(**self._releases.read(number))

    def is_built_from(self, inputs: dict) -> bool:
        """Return whether the latest release was built from exactly these inputs."""
        release = self.last_release()
        return release is not None and release.inputs == inputs

    def release(self, table_names: Sequence[str], inputs: dict) -> Release:
        """Publish the current versions of the given tables as a complete, consistent release."""
        versions = {name: self.table(name).version().number for name in table_names}
        release = Release(self._releases.last_number() + 1, versions, inputs)
        self._releases.add(release.number, asdict(release))
        return release

    def ready(self) -> Release:
        """Return the latest release, or raise `NotReadyError` if there is none."""
        release = self.last_release()
        if release is None:
            raise NotReadyError(f"{self.path} has not been built in full yet")
        return release

    def read(
        self, release: Release | None = None, table_names: Sequence[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read the tables in a release (latest by default), restricted to `table_names` if given."""
        dataframes = {}
        for name, version_number in (release or self.ready()).versions.items():
            if table_names is None or name in table_names:
                table = self.table(name)
                dataframes[name] = table.read(table.version(version_number))
        return dataframes


class Warehouse:
    """All stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.housing_raw = self.table(
            "bronze/housing_raw", SCHEMAS["housing_raw"], month_of="period_date"
        )
        self.tax_raw = self.table(
            "bronze/tax_raw", SCHEMAS["tax_raw"], month_of="period_quarter"
        )
        self.tax_mirror = self.table(
            "mirror/tax_mirror", SCHEMAS["tax_mirror"], bucket_by="record_hash"
        )
        self.company_snapshot = self.table(
            "history/company_snapshot", SCHEMAS["company_snapshot"]
        )
        self.accommodation_snapshot = self.table(
            "history/accommodation_snapshot", SCHEMAS["accommodation_snapshot"]
        )
        self.silver = Layer(spark, f"{self.root}/silver")
        self.gold = Layer(spark, f"{self.root}/gold", GOLD_SORT_ORDERS)
        self.versioned = Layer(spark, f"{self.root}/versioned", GOLD_SORT_ORDERS)
        self.latest = Layer(spark, f"{self.root}/latest")
        # Stored outside gold so that storage permissions can expose it to readers without gold access.
        self.dim_company_limited = self.table("published/dim_company_limited")
        # Tables that cannot be rebuilt from other tables.
        self.base_tables = {
            "housing_raw": self.housing_raw,
            "tax_raw": self.tax_raw,
            "tax_mirror": self.tax_mirror,
            "company_snapshot": self.company_snapshot,
            "accommodation_snapshot": self.accommodation_snapshot,
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, scoped to the application's lifetime."""
        return cls(spark, create_scratch_folder(spark))

    def table(self, path: str, schema: str | None = None, **layout) -> Table:
        """Return the table at a path relative to the warehouse root."""
        return Table(self.spark, f"{self.root}/{path}", schema, **layout)

    def bronze(self, feed: Feed) -> Table:
        """Return the bronze table for a feed."""
        return self.base_tables[feed.table]

    def bronze_versions(self) -> dict[str, int]:
        """Return the current version number of each bronze table."""
        return {feed.table: self.bronze(feed).version().number for feed in FEEDS}

    def read_bronze(self, versions: Mapping[str, int]) -> list[DataFrame]:
        """Read the bronze register and tax tables at the given versions."""
        return [
            self.bronze(feed).read(self.bronze(feed).version(versions[feed.table]))
            for feed in FEEDS
        ]

    def adopt(self, data_dir: str, *table_names: str) -> None:
        """Import base tables from a data folder, skipping any that already exist."""

        def import_table(name: str) -> None:
            if not self.base_tables[name].version().number:
                self.base_tables[name].replace(
                    read_input(self.spark, data_dir, name), adopted_from=str(data_dir)
                )

        run_in_parallel(
            self.spark, *(partial(import_table, name) for name in table_names)
        )

    def unused_folders(self) -> list[str]:
        """List the data folders that a retention job may delete, provided no job is writing.

        Each table retains its last two versions and every version from the released one onward. Silver
        uses the release that gold was built from, because audits read the two layers together.
        """
        gold_release = self.gold.last_release()
        unused_paths = []
        for layer_name in Folder(self.spark, self.root).names("*"):
            layer = Layer(self.spark, f"{self.root}/{layer_name}")
            is_gold_input = gold_release is not None and layer.path == self.silver.path
            release = (
                layer.release_no(gold_release.inputs["silver"])
                if is_gold_input
                else layer.last_release()
            )
            for name in Folder(self.spark, layer.path).names("*"):
                previous_version = layer.table(name).version().number - 1
                released_version = (
                    release.versions.get(name, previous_version)
                    if release
                    else previous_version
                )
                unused_paths += layer.table(name).unused_folders(
                    keep_from=min(previous_version, released_version)
                )
        return unused_paths


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    `data_dir` either contains `<name>.parquet` (a file or a folder) or is a warehouse root.
    """
    folder = Folder(spark, data_dir)
    if not folder.holds(f"{name}.parquet") and folder.holds("bronze"):
        base_tables = Warehouse(spark, data_dir).base_tables
        if name in base_tables:
            return base_tables[name].read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.path}/{name}.parquet")
