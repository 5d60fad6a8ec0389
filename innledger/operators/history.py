"""Type 2 slowly changing dimensions (SCD2): history merges and point-in-time lookups."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from innledger.functions.sql import literal, projection
from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import skew_join


def merge_scd2_history(
    history: DataFrame,
    source: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_at: datetime,
) -> DataFrame:
    """Merge the `source` snapshot, which must have one row per non-null key, into `history`.

    An open version (null `valid_to`) stays open if the source has its key with the same values in
    `tracked_cols`, and is closed at `run_at` otherwise. Source rows with no matching open version are
    inserted as new versions. The merge is idempotent and never deletes rows.

    Joining on both the key and the tracked columns distributes a key's conflicting versions across
    partitions. Closed versions are not shuffled.
    """
    join_keys = [key, *tracked_cols]
    run_at_sql = literal(run_at)
    open_versions = history.where("valid_to IS NULL")
    source_states = source.selectExpr(*join_keys, "true AS confirmed")
    updated = skew_join(
        open_versions, source_states, join_keys, "left", match_nulls=True
    ).selectExpr(
        *projection(history.columns, {"valid_to": f"if(confirmed, NULL, {run_at_sql})"})
    )
    open_states = open_versions.selectExpr(*join_keys).distinct()
    inserted = skew_join(
        source, open_states, join_keys, "left_anti", match_nulls=True
    ).selectExpr(
        *projection(
            history.columns, {"valid_from": run_at_sql, "valid_to": "timestamp(NULL)"}
        )
    )
    return union_all([history.where("valid_to IS NOT NULL"), updated, inserted])


def version_as_of(
    lookups: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each lookup row to its key's version in effect at `as_of_col`, falling back to the earliest version.

    `lookups` must be distinct, with few rows per key (e.g. one per quarter). A key may have any number of
    `versions`, each valid over [`effective_from`, `effective_to`). If several are in effect, the latest
    start is chosen, then the greatest `value_cols`. Returns one row per lookup with `in_force`,
    `effective_from` and `value_cols`; the last two are null for an unknown key.
    """
    is_effective = f"(effective_from <= {as_of_col} AND {as_of_col} < effective_to)"
    intervals = versions.selectExpr(key, "effective_from", "effective_to", *value_cols)
    candidates = skew_join(intervals, lookups, [key]).selectExpr(
        *lookups.columns,
        f"""struct(
            {is_effective} AS in_force,
            unix_micros(effective_from) * if({is_effective}, 1, -1) AS preference,
            effective_from, {", ".join(value_cols)}) AS version""",
    )
    best_matches = aggregate(
        union_all([candidates, lookups]), lookups.columns, "max(version) AS version"
    )
    return best_matches.selectExpr(
        *lookups.columns,
        "coalesce(version.in_force, false) AS in_force",
        *(f"version.{column}" for column in ("effective_from", *value_cols)),
    )
