"""Test the cost of assigning sequential IDs to a batch in a session tuned for much larger tables."""

from namesake.operators.numbering import add_sequential_ids
from tests.support import capture_job_metrics, override_conf


def test_sample_size_does_not_scale_with_shuffle_partitions(spark):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "sha2(string(id), 512) AS text"
    )
    with override_conf(
        spark, {"spark.sql.shuffle.partitions": "600"}
    ), capture_job_metrics(spark) as metrics:
        numbered_df = add_sequential_ids(df, ["text"], "number", start=5)
    assert [number for _, number in sorted(numbered_df.collect())] == list(
        range(5, 40_005)
    )
    assert metrics["result_bytes"] < 1_000_000
