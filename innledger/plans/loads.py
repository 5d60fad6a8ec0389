"""Load deliveries into bronze. Each run overwrites its period and is validated before it is committed.

Both feeds are first decoded into delivery rows. Each row has `run_at` and either a record (`raw_json`,
the feed's origin columns and `rows_read`) or input counts (`inputs_cnt`, `bad_inputs_cnt`, no `raw_json`).
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.errors import LoadError
from innledger.functions.numbers import to_exact_int
from innledger.functions.payload import content_hash
from innledger.functions.periods import utc_date
from innledger.functions.sql import is_in, literal
from innledger.operators.fields import with_json_fields
from innledger.operators.grouping import aggregate, sum_exprs, union_all
from innledger.parallelism import run_in_parallel
from innledger.scratch import materialize
from innledger.sources.register_files import build_register_deliveries
from innledger.sources.schemas import HOUSING, TAX, Feed
from innledger.sources.tables import Table, Version
from innledger.sources.tax_extracts import (
    LOAD_MODES,
    read_file_deliveries,
    build_tax_deliveries,
)
from innledger.sources.vocabulary import (
    CAPACITY_KEYS,
    CODE_KEY,
    HOUSING_TEXT_KEYS,
    MEASURE_KEYS,
    QUARTER_NUMERALS,
    TAX_TEXT_KEYS,
    YEAR_KEY,
)
from innledger.sources.warehouse import Warehouse, read_input

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("rows_read", "inputs_cnt", "bad_inputs_cnt")
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class RunResult:
    """The result of one run: 'loaded', 'superseded' by a later run for the same period, or 'failed'."""

    source: str
    run_at: datetime
    period: date
    inputs_cnt: int
    bad_inputs_cnt: int
    status: str
    rows_read: int | None
    rows_inserted: int | None
    duplicates_dropped: int | None
    fingerprint: int | None

    def receipt(self) -> dict:
        """Return the load metadata stored in bronze to detect an already loaded run after a restart."""
        return {
            "run_at": self.run_at.isoformat(),
            "rows": self.rows_inserted,
            "fingerprint": self.fingerprint,
        }


def deduplicate_records(feed: Feed, deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate each run's records by content hash, keeping one extra row per run for its input counts."""
    return aggregate(
        deliveries_df,
        [f"{content_hash('raw_json')} AS record_hash", "run_at"],
        f"min(struct({', '.join(feed.origin)}, raw_json)) AS record",
        *sum_exprs(*_COUNT_COLUMNS),
    )


def build_run_report(feed: Feed, records_df: DataFrame) -> DataFrame:
    """Compute each run's status and counts from `deduplicate_records` output, with the fields of `RunResult`."""
    run_stats_df = aggregate(
        records_df,
        ["run_at"],
        *sum_exprs(*_COUNT_COLUMNS),
        "count(record_hash) AS rows_inserted",
        "sum(bad_inputs_cnt) = 0 AND count(record_hash) > 0 AS sound",
        "bit_xor(xxhash64(record)) FILTER (WHERE record_hash IS NOT NULL) AS fingerprint",
    )
    return run_stats_df.selectExpr(
        f"{literal(feed.name)} AS source",
        "run_at",
        f"{_period_expr(feed)} AS period",
        "inputs_cnt",
        "bad_inputs_cnt",
        f"""CASE WHEN NOT sound THEN 'failed'
            WHEN run_at < max(if(sound, run_at, NULL)) OVER (PARTITION BY {_period_expr(feed)}) THEN 'superseded'
            ELSE 'loaded' END AS status""",
        "if(sound, rows_read, NULL) AS rows_read",
        "if(sound, rows_inserted, NULL) AS rows_inserted",
        "if(sound, rows_read - rows_inserted, NULL) AS duplicates_dropped",
        "fingerprint",
    )


def prepare_housing(files_df: DataFrame) -> DataFrame:
    """Decode register files into deduplicated records for `load_runs`."""
    return materialize(
        deduplicate_records(HOUSING, build_register_deliveries(files_df))
    )


def prepare_tax(pages_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Decode the extracts linked from tax pages into deduplicated records for `load_runs`."""
    return materialize(
        deduplicate_records(TAX, build_tax_deliveries(pages_df, files_df))
    )


def load_runs(
    warehouse: Warehouse, feed: Feed, records_df: DataFrame
) -> list[RunResult]:
    """Load prepared runs into bronze and return their results in chronological order.

    Equivalent to loading the runs sequentially, but only the latest valid run per period is written,
    with all periods in one job. Already loaded runs are skipped and runs older than the stored one
    are marked superseded, so a restart neither loses nor duplicates rows.
    """
    table = warehouse.bronze(feed)
    load_metadata = table.create().notes.get("loads", {})
    runs = [
        _mark_if_superseded(run, load_metadata)
        for run in _collect_runs(build_run_report(feed, records_df))
    ]
    pending_runs = [
        run
        for run in runs
        if run.status == "loaded"
        and load_metadata.get(str(run.period)) != run.receipt()
    ]
    if pending_runs:
        pending_filter = is_in("run_at", (run.run_at for run in pending_runs))
        incoming_df = records_df.where(
            f"record_hash IS NOT NULL AND {pending_filter}"
        ).selectExpr(
            f"{_period_expr(feed)} AS {feed.period}",
            "record.*",
            f"{literal(feed.source_file)} AS source_file",
            "record_hash",
            "run_at AS ingested_at",
        )
        expected_counts = {run.period: run.rows_inserted for run in pending_runs}
        # Partitions are monthly, so preserve rows with other dates in the overwritten months.
        retained_df = table.read(months=expected_counts).where(
            f"NOT {is_in(feed.period, expected_counts)}"
        )
        table.replace_months(
            union_all([incoming_df, retained_df]),
            expected_counts,
            audit=partial(check_written, feed, expected_counts),
            loads={
                **load_metadata,
                **{str(run.period): run.receipt() for run in pending_runs},
            },
        )
    for run in runs:
        _log_outcome(run)
    return runs


def check_written(feed: Feed, expected: Mapping[date, int], written: DataFrame) -> None:
    """Raise `LoadError` if an expected period is empty, has the wrong row count or has duplicate hashes."""
    counts_df = aggregate(
        written, [feed.period], "count(*)", "count(DISTINCT record_hash)"
    )
    actual_counts = {
        period: (row_count, hash_count)
        for period, row_count, hash_count in counts_df.collect()
    }
    for period, expected_count in expected.items():
        row_count, hash_count = actual_counts.get(period, (0, 0))
        if not 0 < row_count == hash_count == expected_count:
            raise LoadError(
                f"{feed.table} {period}: wrote {expected_count} rows, found {row_count} with {hash_count} distinct hashes"
            )


def list_validated_periods(table: Table) -> list[date]:
    """List the periods of a bronze table that have a validated load."""
    return sorted(map(date.fromisoformat, table.version().notes.get("loads", {})))


def read_validated_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's bronze rows for the periods returned by `list_validated_periods`."""
    table = warehouse.bronze(feed)
    periods = list_validated_periods(table)
    return table.read(months=periods).where(is_in(feed.period, periods))


def check_latest_period(warehouse: Warehouse, feed: Feed) -> str | None:
    """Return an error message if a feed has no stored period or its latest has duplicate hashes, else None."""
    table = warehouse.bronze(feed)
    latest_month_df = table.read(
        months=sorted(table.version().months_changed_since(Version()))[-1:]
    )
    duplicate_count_expr = "count(record_hash) - count(DISTINCT record_hash) AS repeats"
    latest = (
        aggregate(latest_month_df, [feed.period], duplicate_count_expr)
        .orderBy(F.desc(feed.period))
        .first()
    )
    if latest is None:
        return "no period is stored"
    return (
        f"{latest[feed.period]} has {latest.repeats} repeated hashes"
        if latest.repeats
        else None
    )


def load_housing_run(
    warehouse: Warehouse, files_df: DataFrame, run_at: datetime
) -> int:
    """Load the register files of one run into its month and return the row count.

    Raises `LoadError` if the run fails, and returns 0 if a later run is already loaded for that month.
    """
    records_df = prepare_housing(files_df.where(f"run_at = {literal(run_at)}"))
    return _get_loaded_row_count(load_runs(warehouse, HOUSING, records_df), run_at)


def load_tax_run(
    warehouse: Warehouse,
    pages_df: DataFrame,
    files_df: DataFrame,
    run_at: datetime,
    which: str | None = None,
) -> int:
    """Load the tax pages of one run into its quarter. Returns and raises like `load_housing_run`.

    `which` overrides the load mode ('latest', 'historical' or 'both'); by default each page's own mode applies.
    """
    pages_df = pages_df.where(f"run_at = {literal(run_at)}")
    if which is not None:
        pages_df = pages_df.withColumn("which", F.lit(_validate_load_mode(which)))
    return _get_loaded_row_count(
        load_runs(warehouse, TAX, prepare_tax(pages_df, files_df)), run_at
    )


def load_tax_files(
    warehouse: Warehouse,
    paths: Sequence[str],
    run_at: datetime,
    which: str = "both",
    source_urls: DataFrame | None = None,
) -> int:
    """Load plain CSV extracts as one run (see `read_file_deliveries`). Returns and raises like `load_housing_run`."""
    deliveries_df = read_file_deliveries(
        warehouse.spark, paths, run_at, _validate_load_mode(which), source_urls
    )
    return _get_loaded_row_count(
        load_runs(warehouse, TAX, materialize(deduplicate_records(TAX, deliveries_df))),
        run_at,
    )


def load_waiting(
    warehouse: Warehouse, downloads_dir: str, feed: Feed
) -> list[RunResult]:
    """Load all of a feed's pending runs from a data directory; a failed run does not stop the others."""
    return load_runs(
        warehouse, feed, _prepare_pending_runs(warehouse.spark, downloads_dir, feed)
    )


def housing_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending register files into a copy of bronze and return the rows of the loaded months."""
    bronze_df = _load_into_copy(spark, data_dir, HOUSING)
    text_fields = {"registry_code": CODE_KEY, "name": HOUSING_TEXT_KEYS["name"]}
    return with_json_fields(
        bronze_df, text_fields, {"beds": CAPACITY_KEYS["beds_total"]}
    ).drop("parsable")


def tax_quarterly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending tax extracts into a copy of bronze and return the rows of the loaded quarters."""
    return with_tax_summary(_load_into_copy(spark, data_dir, TAX)).drop("name")


def with_tax_summary(bronze_df: DataFrame) -> DataFrame:
    """Add `registry_code`, `name`, `year` and annual `turnover_eur`, parsed from each bronze tax payload."""
    turnover_fields = {
        f"turnover_{quarter}": MEASURE_KEYS["turnover_eur", quarter]
        for quarter in QUARTER_NUMERALS
    }
    text_fields = {
        "registry_code": TAX_TEXT_KEYS["registry_code"],
        "name": TAX_TEXT_KEYS["company_name"],
    }
    return with_json_fields(
        bronze_df, text_fields, {"year": YEAR_KEY, **turnover_fields}
    ).selectExpr(
        *bronze_df.columns,
        *text_fields,
        f"{to_exact_int('year')} AS year",
        f"{' + '.join(f'coalesce({column}, 0)' for column in turnover_fields)} AS turnover_eur",
    )


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all pending loads and report each run's status, rows read and duplicates dropped."""
    read = partial(read_input, spark, data_dir)
    deliveries_by_feed = {
        HOUSING: build_register_deliveries(read("housing_files")),
        TAX: build_tax_deliveries(read("tax_pages"), read("tax_files")),
    }
    report_dfs = (
        build_run_report(feed, deduplicate_records(feed, df))
        for feed, df in deliveries_by_feed.items()
    )
    return union_all(report_dfs).drop("fingerprint")


def _validate_load_mode(which: str) -> str:
    if which not in LOAD_MODES:
        raise ValueError(f"which must be one of {LOAD_MODES}, not {which!r}")
    return which


def _prepare_pending_runs(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    if feed is HOUSING:
        return prepare_housing(read_input(spark, data_dir, "housing_files"))
    return prepare_tax(
        read_input(spark, data_dir, "tax_pages"),
        read_input(spark, data_dir, "tax_files"),
    )


def _load_into_copy(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    records_df, _ = run_in_parallel(
        spark,
        partial(_prepare_pending_runs, spark, data_dir, feed),
        partial(warehouse.adopt, data_dir, feed.table),
    )
    load_runs(warehouse, feed, records_df)
    return read_validated_rows(warehouse, feed)


def _period_expr(feed: Feed) -> str:
    return f"trunc({utc_date('run_at')}, {literal(feed.unit)})"


def _collect_runs(report_df: DataFrame) -> list[RunResult]:
    """Collect one result per run, using epoch microseconds to avoid conversion to the local time zone."""
    rows = report_df.withColumn("run_at", F.unix_micros("run_at")).collect()
    runs = (
        RunResult(
            **{**row.asDict(), "run_at": _EPOCH + timedelta(microseconds=row.run_at)}
        )
        for row in rows
    )
    return sorted(runs, key=lambda run: run.run_at)


def _mark_if_superseded(run: RunResult, load_metadata: Mapping[str, dict]) -> RunResult:
    stored_load = load_metadata.get(str(run.period))
    is_outdated = (
        run.status == "loaded"
        and stored_load
        and datetime.fromisoformat(stored_load["run_at"]) > run.run_at
    )
    return replace(run, status="superseded") if is_outdated else run


def _format_failure(run: RunResult) -> str:
    reason = (
        f"{run.bad_inputs_cnt} of {run.inputs_cnt} inputs are unusable"
        if run.bad_inputs_cnt
        else "no records"
    )
    return f"{run.source} run {run.run_at} failed: {reason}"


def _log_outcome(run: RunResult) -> None:
    if run.status == "failed":
        log.warning(_format_failure(run))
    else:
        message = "%s run %s %s: %d rows for %s, %d repeated records dropped"
        log.info(
            message,
            run.source,
            run.run_at,
            run.status,
            run.rows_inserted,
            run.period,
            run.duplicates_dropped,
        )


def _get_loaded_row_count(runs: Sequence[RunResult], run_at: datetime) -> int:
    if not runs:
        raise LoadError(f"there is no run at {run_at}, or it has nothing to read")
    if runs[0].status == "failed":
        raise LoadError(_format_failure(runs[0]))
    return runs[0].rows_inserted if runs[0].status == "loaded" else 0
