"""Join a corpus with an index or an operator's decisions while minimizing how much of the corpus is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from namesake.llm.bloom import MOST_USEFUL_KEYS, BlockedBloomFilter
from namesake.operators.joins import balanced_lookup, fits_broadcast
from namesake.runtime import checkpoint_to_parquet


def probe_index(
    probes: DataFrame, index: DataFrame, on: str, salt_by: Sequence[str]
) -> DataFrame:
    """Inner-join narrow ``probes`` (e.g. one per corpus word) with a materialized ``index`` that few of them match.

    The index is broadcast if its row count allows. Otherwise a Bloom filter of its keys is broadcast, and only the
    probes that pass it are checkpointed, checked for hot keys and shuffled. Either way, the probes are computed once.
    """
    index_count = index.count()
    if not fits_broadcast(index_count):
        probes = checkpoint_to_parquet(
            BlockedBloomFilter.of(index, on).possible_hits(probes, on)
        )
    return balanced_lookup(probes, index, on, "inner", salt_by, index_count)


def join_decisions(
    rows: DataFrame,
    decisions: DataFrame,
    on: str,
    how: str = "left",
    salt_by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Join wide ``rows`` with narrow, materialized ``decisions`` on a null-safe key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The decisions are broadcast if their ``size``
    (by default, their row count) allows. Otherwise a Bloom filter of their keys is broadcast, and only the rows that
    pass it are shuffled. The remaining rows bypass the shuffle at the cost of a second scan. All rows are shuffled
    only when there are enough keys to saturate the filter.
    """
    decision_count = decisions.count()
    size = decision_count if size is None else size
    if fits_broadcast(size) or decision_count > MOST_USEFUL_KEYS:
        return balanced_lookup(rows, decisions, on, how, salt_by, size)
    bloom_filter = BlockedBloomFilter.of(decisions, on)
    joined = balanced_lookup(
        bloom_filter.possible_hits(rows, on), decisions, on, how, salt_by, size
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom_filter.misses(rows, on), allowMissingColumns=True)
