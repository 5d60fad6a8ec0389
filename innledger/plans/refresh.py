"""End-to-end warehouse refresh in one job, from pending downloads to published gold."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.analytics.questions import turnover_per_bed_by_type
from innledger.errors import NotReadyError
from innledger.parallelism import run_in_parallel
from innledger.plans.gold import build_gold
from innledger.plans.latest import build_latest
from innledger.plans.loads import RunResult, check_latest_period, load_waiting
from innledger.plans.mirror import mirror_all_quarters
from innledger.plans.publish import publish
from innledger.plans.silver import build_silver
from innledger.plans.snapshots import DEFAULT_RUN_AT
from innledger.scratch import freeing_shuffles
from innledger.sources.schemas import FEEDS
from innledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse, downloads_dir: str, run_at: datetime
) -> list[RunResult]:
    """Load both feeds, update the mirror, rebuild silver and gold, and publish; return the load results.

    Failed runs are logged and returned without stopping the refresh. If a feed has no successful run, its
    latest stored period is validated instead; if that fails, `NotReadyError` is raised before silver is built.
    Safe to rerun after an interruption: every stage commits atomically and skips completed work.
    """
    spark = warehouse.spark
    load_tasks = (
        partial(load_waiting, warehouse, downloads_dir, feed) for feed in FEEDS
    )
    with freeing_shuffles(spark):
        runs = [
            run
            for feed_runs in run_in_parallel(spark, *load_tasks)
            for run in feed_runs
        ]
        run_in_parallel(
            spark,
            partial(mirror_all_quarters, warehouse),
            partial(_build_silver_if_loaded, warehouse, runs),
        )
        run_in_parallel(
            spark,
            partial(build_gold, warehouse, run_at),
            partial(build_latest, warehouse),
        )
    publish(warehouse)
    return runs


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the warehouse end to end, and return turnover per bed by type from the rebuilt gold layer.

    Returns an empty DataFrame if a feed fails validation and blocks the silver build.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(data_dir, *warehouse.base_tables)
    try:
        refresh(warehouse, data_dir, DEFAULT_RUN_AT)
    except NotReadyError as exc:
        log.error(exc)
        return spark.createDataFrame(
            [],
            "type STRING, quarter_sk INT, turnover_per_bed DOUBLE, beds_total BIGINT",
        )
    return turnover_per_bed_by_type(spark, warehouse.root)


def _build_silver_if_loaded(warehouse: Warehouse, runs: Sequence[RunResult]) -> None:
    loaded_feeds = {run.source for run in runs if run.status != "failed"}
    errors_by_feed = {
        feed.name: check_latest_period(warehouse, feed)
        for feed in FEEDS
        if feed.name not in loaded_feeds
    }
    if blocking_feeds := [
        f"{name} ({error})" for name, error in errors_by_feed.items() if error
    ]:
        raise NotReadyError(
            f"silver waits for a checked load of: {', '.join(blocking_feeds)}"
        )
    build_silver(warehouse)
