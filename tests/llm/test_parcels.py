import pyarrow as pa
import pytest

from innledger.llm.arrays import rebatch_by_group
from innledger.llm.parcels import bucketed
from tests.support.plans import get_executed_plan


@pytest.mark.parametrize(
    "fan_out, max_sharers, shuffles", [(4, 1, 3), (4, 3, 2), (4, 64, 1), (1024, 64, 1)]
)
def test_routes_each_record_to_its_bucket_exactly_once(
    spark, fan_out, max_sharers, shuffles
):
    def collect_bucket_ids(bucket, batches):
        ids = sorted(value for batch in batches for value in batch["id"].to_pylist())
        yield pa.record_batch({"bucket": [bucket], "ids": [ids]})

    records_df = spark.range(1000, numPartitions=5).selectExpr(
        "id", "int(id % 37) AS bucket"
    )
    result_df = bucketed(
        records_df,
        iter,
        collect_bucket_ids,
        37,
        "bucket BIGINT, ids ARRAY<BIGINT>",
        fan_out,
        max_sharers,
    )
    assert get_executed_plan(result_df).count("Exchange") == shuffles
    assert sorted(map(tuple, result_df.collect())) == [
        (bucket, list(range(bucket, 1000, 37))) for bucket in range(37)
    ]


def test_groups_are_never_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4, 4],
    ]
