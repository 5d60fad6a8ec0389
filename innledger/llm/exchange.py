"""Exchange clustering (Kneser and Ney, 1993) over a distributed table of bigram counts.

In each iteration, every task removes each of its units from its class and finds the class that maximises
the bigram likelihood, with the neighbours' classes fixed at their values from the previous iteration
(as in Uszkoreit and Brants, 2008). Tasks output only one class per unit and the class bigram counts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from innledger.llm import arrays
from innledger.llm.parcels import Batches, bucketed, coalesce_batches
from innledger.operators.grouping import aggregate
from innledger.parallelism import get_partition_count
from innledger.scratch import materialize_and_free_shuffle

_CELL_BATCH_SIZE = 2**20
# Per-unit overhead added to the neighbour count when sizing blocks, since each unit gets a row of class counts.
_CELLS_PER_UNIT = 256
_TOKENS_PER_BUCKET = 2**19
_AGGREGATION_BUFFER_BYTES = 24 * 2**20


def aggregate_context_counts(
    df: DataFrame,
    to_sequences: Callable[[Batches], Iterator[np.ndarray]],
    n_units: int,
    n_tokens: int,
) -> DataFrame:
    """Return compressed blocks of units and their neighbour counts, with left neighbour IDs offset by `n_units`.

    `to_sequences` converts `df` to the unit IDs of whole texts, each terminated by unit 0, `n_tokens` in total.
    """
    n_buckets = max(
        ceil(n_tokens / _TOKENS_PER_BUCKET), get_partition_count(df.sparkSession)
    )
    width = 2 * n_units

    def count_pairs(batches: Batches) -> Batches:
        for sequence in to_sequences(batches):
            # Rolling moves the last text's terminator to the front, as the boundary before the first text.
            left = np.roll(sequence, 1).astype(np.int64)
            right = sequence.astype(np.int64)
            pair_keys = np.concatenate(
                [left * width + right, right * width + left + n_units]
            )
            pairs, counts = np.unique(pair_keys, return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": (pairs // width % n_buckets).astype(np.int32),
                    "pair": pairs,
                    "n": counts,
                }
            )

    def merge_counts(_: int, batches: Batches) -> Batches:
        pairs = counts = np.zeros(0, np.int64)
        for records in coalesce_batches(batches, _AGGREGATION_BUFFER_BYTES):
            pairs = np.append(pairs, records["pair"].to_numpy())
            counts = np.append(counts, records["n"].to_numpy())
            order = np.argsort(pairs)
            run_starts = arrays.find_run_starts(pairs[order])
            pairs = pairs[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
        units, neighbours = np.divmod(pairs, width)
        run_starts = arrays.find_run_starts(units)
        offsets = np.append(run_starts, len(pairs))
        sizes = np.diff(offsets)
        for unit_slice in arrays.slice_by_size(
            sizes + _CELLS_PER_UNIT, _CELL_BATCH_SIZE
        ):
            cells = slice(offsets[unit_slice.start], offsets[unit_slice.stop])
            deltas = np.diff(neighbours[cells], prepend=0).astype(np.uint32)
            block = {
                "units": units[run_starts[unit_slice]],
                "sizes": sizes[unit_slice],
                "gaps": deltas,
                "n": counts[cells],
            }
            yield pa.record_batch(
                {
                    name: [arrays.compress_integers(values)]
                    for name, values in block.items()
                }
            )

    return materialize_and_free_shuffle(
        bucketed(
            df,
            count_pairs,
            merge_counts,
            n_buckets,
            "units BINARY, sizes BINARY, gaps BINARY, n BINARY",
        )
    )


def exchange_clusters(
    contexts_df: DataFrame, n_units: int, n_classes: int, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class (one byte for up to 256 classes) and the class bigram counts.

    Class 0 is reserved for unit 0, the text boundary. Stops early when the likelihood no longer improves.
    """
    broadcast = contexts_df.sparkSession.sparkContext.broadcast
    initial_classes = np.resize(
        np.arange(1, n_classes, dtype=np.min_scalar_type(n_classes - 1)), n_units - 1
    )
    classes = broadcast(np.insert(initial_classes, 0, 0))
    counts = _count_class_bigrams(contexts_df, classes, n_classes)
    for _ in range(max_iterations):
        reassignments = contexts_df.mapInArrow(
            partial(_find_reassignments, classes=classes, counts=counts),
            "unit BIGINT, best BIGINT",
        )
        reassignments = reassignments.toArrow()
        new_classes = classes.value.copy()
        new_classes[reassignments["unit"].to_numpy()] = reassignments["best"].to_numpy()
        new_classes = broadcast(new_classes)
        new_counts = _count_class_bigrams(contexts_df, new_classes, n_classes)
        if log_likelihood(new_counts) <= log_likelihood(counts):
            break
        classes, counts = new_classes, new_counts
    return classes.value, counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of a class bigram model's training log-likelihood."""
    return (
        _x_log_x(counts).sum()
        - _x_log_x(counts.sum(axis=0)).sum()
        - _x_log_x(counts.sum(axis=1)).sum()
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_neighbour_classes(
    batches: Batches, classes: np.ndarray, n_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unit IDs and one row per unit: its right neighbour counts by class, then its left neighbour counts."""
    width = 2 * n_classes
    columns = np.tile(classes.astype(np.min_scalar_type(width - 1)), 2)
    columns[len(classes) :] += n_classes
    for block in (block for batch in batches for block in batch.to_pylist()):
        units, sizes, deltas, counts = map(arrays.inflated, block.values())
        cells = (
            np.repeat(np.arange(len(units)) * width, sizes)
            + columns[np.cumsum(deltas) & (2**32 - 1)]
        )
        yield units, np.bincount(cells, counts, len(units) * width).reshape(
            len(units), width
        )


def _count_class_bigrams(
    contexts_df: DataFrame, classes: Broadcast, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((n_classes, n_classes))
        for units, neighbour_counts in _count_neighbour_classes(
            batches, classes.value, n_classes
        ):
            np.add.at(counts, classes.value[units], neighbour_counts[:, :n_classes])
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    totals = aggregate(
        contexts_df.mapInArrow(count_partition, "cell BIGINT, n DOUBLE"),
        ["cell"],
        "sum(n) AS n",
    ).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), n_classes**2
    ).reshape(n_classes, n_classes)


def _find_reassignments(
    batches: Batches, classes: Broadcast, counts: np.ndarray
) -> Batches:
    """Yield the units whose best class differs from their current class."""
    class_contexts = np.hstack([counts, counts.T])
    class_sizes = counts.sum(axis=1)
    for units, neighbour_counts in _count_neighbour_classes(
        batches, classes.value, len(counts)
    ):
        current_classes = classes.value[units]
        gains = -2 * _compute_gains(
            class_sizes, neighbour_counts.sum(axis=1) / 2, current_classes
        )
        for class_totals, unit_counts in zip(
            class_contexts.T, neighbour_counts.T, strict=True
        ):
            gains += _compute_gains(class_totals, unit_counts, current_classes)
        best_classes = 1 + gains[:, 1:].argmax(axis=1)
        yield pa.record_batch({"unit": units, "best": best_classes}).filter(
            (best_classes != current_classes) & (current_classes > 0)
        )


def _compute_gains(
    class_totals: np.ndarray, unit_counts: np.ndarray, current_classes: np.ndarray
) -> np.ndarray:
    """Return, per unit and class, the difference in x log x of the class total with and without the unit."""
    unique_counts, inverse = np.unique(unit_counts, return_inverse=True)
    gains = (_x_log_x(class_totals + unique_counts[:, None]) - _x_log_x(class_totals))[
        inverse
    ]
    gains[np.arange(len(current_classes)), current_classes] = _x_log_x(class_totals)[
        current_classes
    ] - _x_log_x(class_totals[current_classes] - unit_counts)
    return gains
