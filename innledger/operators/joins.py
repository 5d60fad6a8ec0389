"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.operators.grouping import aggregate
from innledger.parallelism import get_partition_count

# Maximum number of keys to salt, which bounds the broadcast size. The remaining keys are joined
# unsalted; each is less frequent than the salted keys, so it has under 1/4096 of the rows.
MAX_SALTED_KEYS = 4096


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join (inner, left, left_semi or left_anti) so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    step relies on the join's partitioning. Neither holds next to an aggregation on the same keys,
    as is the case for most lookups. Adding the keys' hash to the condition forces dedicated shuffles
    for the join. A side that is small at runtime is still broadcast.

    Returns the left columns followed by the non-key right columns.
    """
    equality_op = "<=>" if match_nulls else "="
    left_hash, right_hash = (
        f"xxhash64({', '.join(f'{side}.{key}' for key in keys)})" for side in "lr"
    )
    condition = " AND ".join(
        [
            f"{left_hash} = {right_hash}",
            *(f"l.{key} {equality_op} r.{key}" for key in keys),
        ]
    )
    joined = left.alias("l").join(right.alias("r"), F.expr(condition), how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.selectExpr(
        "l.*", *(f"r.{column}" for column in right.columns if column not in keys)
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 1000
) -> DataFrame:
    """Inner join with salting for many-to-many keys, whose output is skewed even when the input is small.

    AQE only considers input sizes. This join salts the left rows of each hot key into groups of about
    `rows_per_salt` and replicates the key's right rows for every salt value. `left` is read twice, so
    materialize it if it is expensive to compute.
    """
    salt_counts = aggregate(
        left, keys, f"int(ceil(count(*) / {rows_per_salt})) AS salts"
    )
    hot_keys = F.broadcast(
        salt_counts.where("salts > 1")
        .orderBy(F.desc("salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    salted_left = left.join(hot_keys, list(keys), "left").selectExpr(
        *left.columns,
        f"pmod(hash({', '.join(left.columns)}), coalesce(salts, 1)) AS salt",
    )
    replicated_right = right.join(hot_keys, list(keys), "left").selectExpr(
        *right.columns, "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    # An explicit partition count prevents AQE from coalescing the small salted partitions.
    salted_left = salted_left.repartition(
        get_partition_count(left.sparkSession), *keys, "salt"
    )
    return salted_left.join(replicated_right, [*keys, "salt"]).drop("salt")
