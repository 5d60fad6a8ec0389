"""Expand column values into rows with a Python decoder, for formats Spark cannot read natively."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 128


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def unpack(
    df: DataFrame, column: str, decode: Callable[[Any], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Replace `column` with the fields in `schema_ddl`, emitting one row per dict that `decode` yields.

    The other columns are repeated in Arrow without conversion to Python objects. Output is streamed in
    small batches, so a value's decoded rows never have to fit in memory at once.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    decoded_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(decoded_schema)
    output_cols = [field.name for field in (*passthrough_fields, *decoded_schema)]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([column])
            records = (
                (i, record)
                for i, value in enumerate(batch[column])
                for record in decode(value.as_py())
            )
            while chunk := list(islice(records, _ROWS_PER_BATCH)):
                repeated = passthrough.take([i for i, _ in chunk])
                decoded = pa.RecordBatch.from_pylist(
                    [record for _, record in chunk], arrow_schema
                )
                yield pa.RecordBatch.from_arrays(
                    [*repeated.columns, *decoded.columns], output_cols
                )

    return df.mapInArrow(
        decode_batches, StructType([*passthrough_fields, *decoded_schema])
    )
