"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from namesake.llm.tasks import arrow_batch_limit


def test_batch_byte_limit_applies_only_inside_context_manager(spark):
    def get_batch_row_counts(text_bytes: int) -> list[int]:
        texts_df = spark.range(100, numPartitions=1).selectExpr(
            f"repeat('x', {text_bytes}) AS text"
        )
        counts_df = texts_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return [row.n for row in counts_df.collect()]

    with arrow_batch_limit(spark, 10_000):
        assert get_batch_row_counts(1000) == [10] * 10
        assert get_batch_row_counts(20_000) == [1] * 100
    assert get_batch_row_counts(1000) == [100]
