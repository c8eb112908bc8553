"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from namesake.functions.hashing import row_hash
from namesake.runtime import checkpoint

# Row limit for explicit broadcasts. Assumes narrow rows of only a few numbers or codes.
BROADCAST_ROWS = 1_000_000
# Maximum number of keys broadcast directly to filter a table. Larger key sets use a Bloom filter.
FEW_KEYS = 10_000
# Bloom filter sizing: one byte per key, for a false positive rate of about 1 in 30.
_KEYS_PER_WORD, _BITS_PER_KEY = 8, 4
# Target rows per salt. Scaled up when the hot keys would otherwise need more than _MOST_SALTS salts in total.
ROWS_PER_SALT = 2000
_MOST_SALTS = 100_000
_TILES_PER_TASK = 100
_LEFT, _RIGHT = 1, 2


def find_hot_keys(
    rows: DataFrame, on: str | Sequence[str], counted_in: str | None = None
) -> DataFrame | None:
    """Return the hash and salt count of each ``on`` key that needs more than one salt, or None if there are none.

    If ``rows`` is already grouped by ``on``, ``counted_in`` names its count column. Each hot key holds more than
    ``1 / _MOST_SALTS`` of the counted rows, so the result has fewer than ``_MOST_SALTS`` rows and is safe to broadcast.
    """
    key_hash = row_hash(_as_column_list(on)).alias("_hot_key")
    counts = (
        rows.select(key_hash, col(counted_in).alias("count"))
        if counted_in
        else rows.groupBy(key_hash).count()
    )
    frequent_keys = counts.filter(f"count > {ROWS_PER_SALT}")
    total_rows = frequent_keys.agg(F.sum("count")).first()[0]
    if total_rows is None:
        return None
    rows_per_salt = max(ROWS_PER_SALT, total_rows / _MOST_SALTS)
    num_salts = ceil(F.max("count") / rows_per_salt).cast("int").alias("_salts")
    return broadcast(
        checkpoint(
            frequent_keys.filter(col("count") > rows_per_salt)
            .groupBy("_hot_key")
            .agg(num_salts)
        )
    )


def _add_salt(
    rows: DataFrame, on: Sequence[str], hot: DataFrame, salt_by: Sequence[str] | None
) -> DataFrame:
    """Add ``_salt`` by hashing the ``salt_by`` columns. Without them, replicate each row for every salt of its key."""
    joined = rows.join(hot, row_hash(on) == col("_hot_key"), "left")
    num_salts = coalesce("_salts", lit(1))
    salt = (
        pmod(F.hash(*salt_by), num_salts)
        if salt_by
        else explode(sequence(lit(0), num_salts - 1))
    )
    return joined.withColumn("_salt", salt).drop("_hot_key", "_salts")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
    salt_by: Sequence[str] = (),
    strategy: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table`` on the join keys ``on``, using null-safe equality.

    Rows with ``hot`` keys are salted by ``salt_by`` (all columns by default), and the matching ``table`` row is
    replicated for every salt. Any other skew is left to adaptive query execution (AQE). A null-safe condition makes
    Spark reshuffle both sides, even one just grouped by the join keys, and that plan lets AQE split skewed partitions.
    ``strategy`` is a join hint. If ``tasks`` is set, the join uses at least that many partitions regardless of the
    session's shuffle partitions, and null keys do not match.
    """
    keys = _as_column_list(on)
    if hot is not None:
        rows = _add_salt(rows, keys, hot, salt_by or rows.columns)
        table = _add_salt(table, keys, hot, None)
        keys.append("_salt")
    key_aliases = {name: f"_{name}_of_table" for name in keys}
    condition = expr(
        " AND ".join(
            f"{name} {'=' if tasks else '<=>'} {alias}"
            for name, alias in key_aliases.items()
        )
    )
    table = table.withColumnsRenamed(key_aliases)
    if tasks:
        rows = rows.repartition(tasks, *keys)
        table = table.repartition(tasks, *key_aliases.values())
    return rows.join(table.hint(strategy) if strategy else table, condition, how).drop(
        "_salt", *key_aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Scan the key columns of ``rows`` for hot keys, then run :func:`lookup_join` with those keys salted."""
    return lookup_join(rows, table, on, how, find_hot_keys(rows, on))


def _as_column_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def fits_broadcast(count: int) -> bool:
    """Return whether ``count`` narrow rows or array elements are within the broadcast limit."""
    return count <= BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, count: int | None = None) -> DataFrame:
    """Hint a narrow, checkpointed table for a broadcast join if its row count allows, else for a sort-merge join."""
    count = table.count() if count is None else count
    return broadcast(table) if fits_broadcast(count) else table.hint("merge")


def suffix_columns(rows: DataFrame, suffix: int | str) -> DataFrame:
    return rows.toDF(*(f"{name}{suffix}" for name in rows.columns))


def balanced_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
    count: int | None = None,
    counted_in: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` against a narrow, materialised table, broadcasting it if it is small enough.

    ``count`` is the table's size in rows or array elements. If it is too large, both sides are shuffled, and if
    ``salt_by`` is set, hot keys are detected and salted by those columns. If ``table`` already has per-key row counts,
    pass that column as ``counted_in`` to avoid recounting.
    """
    if not fits_broadcast(table.count() if count is None else count):
        hot = (
            find_hot_keys(table if counted_in else rows, on, counted_in)
            if salt_by
            else None
        )
        return lookup_join(rows, table, on, how, hot, salt_by, "merge", tasks)
    if any(rows.schema[name].nullable for name in _as_column_list(on)):
        return lookup_join(rows, broadcast(table), on, how)
    # A join on a single numeric key is several times faster without the null-safe condition.
    joined = rows.join(broadcast(table), _as_column_list(on), how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def lookup_pair_columns(
    pairs: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``table`` to both keys of each pair, ``<on>1`` and ``<on>2``, suffixing its columns with 1 and 2.

    Hot key detection scans ``pairs`` an extra time, so it should be checkpointed or cheap to recompute.
    """
    hot_keys = find_hot_keys(
        pairs.select(explode(array(f"{on}1", f"{on}2")).alias(on)), on
    )
    for side in (1, 2):
        pairs = lookup_join(
            pairs,
            suffix_columns(table, side),
            f"{on}{side}",
            how,
            hot_keys,
            [f"{on}{3 - side}"],
            tasks=tasks,
        )
    return pairs


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str], count: int | None = None
) -> DataFrame:
    """Filter out, at scan time, rows of ``table`` that cannot match a small ``batch`` on the join keys ``on``.

    This avoids shuffling all of a large table in the subsequent join. Above :data:`FEW_KEYS` keys, a Bloom filter is
    used and some false positives remain. For a very large batch, ``table`` is returned unfiltered.
    """
    prefilter = _build_prefilter(batch, on, count)
    return table if prefilter is None else table.join(*prefilter, "left_semi")


def split_by_prefilter(
    table: DataFrame, batch: DataFrame, on: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split a cheap-to-scan ``table`` into the rows that :func:`prefilter_by_keys` keeps and those it drops."""
    prefilter = _build_prefilter(batch, on, count)
    if prefilter is None:
        return table, table.limit(0)
    return table.join(*prefilter, "left_semi"), table.join(*prefilter, "left_anti")


def _build_prefilter(
    batch: DataFrame, on: Sequence[str], count: int | None
) -> tuple[DataFrame, Column] | None:
    """Return a broadcast table and a join condition that match every key in ``batch``, or None if it is too large."""
    count = batch.count() if count is None else count
    num_words = math.ceil(count / _KEYS_PER_WORD)
    if not fits_broadcast(num_words):
        return None
    batch_hashes = batch.select(row_hash(on).alias("_wanted"))
    key_hash = row_hash(on)
    if is_small_key_set(count):
        return broadcast(batch_hashes), key_hash == col("_wanted")
    bits = bit_or(_bloom_filter_mask(col("_wanted"))).alias("_bits")
    bloom_filter = batch_hashes.groupBy(
        pmod("_wanted", lit(num_words)).alias("_word")
    ).agg(bits)
    all_bits_set = bitwise_not("_bits").bitwiseAND(_bloom_filter_mask(key_hash)) == 0
    return (
        broadcast(bloom_filter),
        (pmod(key_hash, lit(num_words)) == col("_word")) & all_bits_set,
    )


def _bloom_filter_mask(key_hash: Column) -> Column:
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def is_small_key_set(num_keys: int) -> bool:
    """Return whether ``num_keys`` keys of any width are safe to broadcast, even in every streaming micro-batch."""
    return num_keys <= FEW_KEYS and fits_broadcast(num_keys)


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, on: str, salt_by: Sequence[str], count: int
) -> DataFrame:
    """Return exactly the ``rows`` matching ``count`` materialised ``keys``. Only small key sets reach the driver."""
    if is_small_key_set(count):
        return balanced_lookup(rows, keys, on, "left_semi", count=count)
    candidates = prefilter_by_keys(rows, keys, [on], count)
    return lookup_join(
        candidates,
        keys,
        on,
        "left_semi",
        find_hot_keys(candidates, on),
        salt_by,
        "merge",
    )


def find_unprocessed_rows(rows: DataFrame, processed: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose unique id ``key`` is not in ``processed``.

    New rows nearly always have ids above the high-water mark. When a checksum of the older ids confirms this, a filter
    replaces the anti join and avoids its shuffle.
    """
    aggregates = F.max(key), F.count("*"), bit_xor(xxhash64(key))
    max_id, *checksum = processed.agg(*aggregates).first()
    if max_id is None:
        return rows
    if rows.filter(col(key) <= max_id).agg(*aggregates).first() == (max_id, *checksum):
        return rows.filter(col(key) > max_id)
    return rows.join(processed.select(key), key, "left_anti")


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that blocks predicate pushdown, so later filters do not recompute them."""
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


class SkewedBuckets(NamedTuple):
    buckets: DataFrame
    """Each skewed ``bucket`` with its left and right stripe counts, ``stripes1`` and ``stripes2``."""
    tiles: int


def find_skewed_buckets(
    left: DataFrame, right: DataFrame, stripe_rows: int
) -> SkewedBuckets | None:
    """Return the buckets with more than ``stripe_rows`` rows on either side, or None if there are none."""
    sides = left.selectExpr("bucket", "1 AS side").union(
        right.selectExpr("bucket", "2")
    )
    stripe_counts = (
        expr(f"ceil(count_if(side = {side}) / {stripe_rows}) AS stripes{side}")
        for side in (1, 2)
    )
    skewed_buckets = checkpoint(
        sides.groupBy("bucket")
        .agg(*stripe_counts)
        .filter("stripes1 > 1 OR stripes2 > 1")
    )
    count, num_tiles = skewed_buckets.selectExpr(
        "count(*)", "sum(stripes1 * stripes2)"
    ).first()
    return (
        SkewedBuckets(broadcast_if_small(skewed_buckets, count), num_tiles)
        if count
        else None
    )


def _replicate_to_tiles(
    rows: DataFrame, side: int, skewed_buckets: DataFrame
) -> DataFrame:
    """Hash each row to one stripe on its own side and replicate it for every stripe on the other side."""
    own_stripes = f"coalesce(stripes{side}, 1)"
    other_stripes = f"coalesce(stripes{3 - side}, 1)"
    tiles = (
        lookup_join(rows, skewed_buckets, "bucket")
        .filter(f"{other_stripes} > 0")
        .selectExpr(
            "*",
            f"pmod(xxhash64(id), {own_stripes}) AS stripe{side}",
            f"explode(sequence(0, {other_stripes} - 1)) AS stripe{3 - side}",
        )
    )
    return tiles.withColumn("bucket", xxhash64("bucket", "stripe1", "stripe2")).select(
        *rows.columns
    )


def bucket_join(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    tasks: int,
    skew: SkewedBuckets | None = None,
) -> DataFrame:
    """Join many-to-many on a 64-bit ``bucket`` and ``condition``, suffixing left columns with 1 and right with 2.

    AQE detects skew by input size, so it misses small buckets that produce very many matches. This join instead uses
    a fixed number of ``tasks``, splits each skewed bucket into stripes by row ``id``, and makes every pair of stripes
    (a tile) a separate bucket.
    """
    if skew is not None:
        left = _replicate_to_tiles(left, 1, skew.buckets)
        right = _replicate_to_tiles(right, 2, skew.buckets)
        tasks += skew.tiles // _TILES_PER_TASK
    return _sort_merge_join(
        left.repartition(tasks, "bucket"), right.repartition(tasks, "bucket"), condition
    )


def bucket_self_join(
    rows: DataFrame,
    left_filter: str,
    condition: Column,
    tasks: int,
    skew: SkewedBuckets | None = None,
) -> DataFrame:
    """Run :func:`bucket_join` between the ``rows`` that satisfy the SQL predicate ``left_filter`` and all ``rows``.

    If both sides use the same columns, they reuse one shuffle, in which rows outside skewed buckets appear only once.
    """
    default_roles = f"IF({left_filter}, {_LEFT | _RIGHT}, {_RIGHT})"
    if skew is None:
        with_roles = rows.selectExpr("*", f"{default_roles} AS roles")
    else:
        tile_template = "struct(xxhash64(bucket, {}, {}) AS tile, {} AS roles)"
        left_tile = tile_template.format("pmod(xxhash64(id), stripes1)", "other", _LEFT)
        right_tile = tile_template.format(
            "other", "pmod(xxhash64(id), stripes2)", _RIGHT
        )
        tiles_expr = f"""inline(CASE WHEN stripes1 IS NULL THEN array(struct(bucket AS tile, {default_roles} AS roles))
            WHEN stripes1 > 0 THEN concat(
                transform(sequence(0, stripes1 - 1), other -> {right_tile}),
                IF({left_filter}, transform(sequence(0, stripes2 - 1), other -> {left_tile}), array())) END)"""
        with_roles = (
            lookup_join(rows, skew.buckets, "bucket")
            .selectExpr("*", tiles_expr)
            .withColumn("bucket", col("tile"))
        )
        tasks += skew.tiles // _TILES_PER_TASK
    partitioned = with_roles.select(*rows.columns, "roles").repartition(tasks, "bucket")
    # Use one predicate for both sides: a single-side filter would be pushed below the shuffle and prevent its reuse.
    roles_match = expr(f"least(roles1 & {_LEFT}, roles2 & {_RIGHT}) > 0")
    return _sort_merge_join(partitioned, partitioned, roles_match & condition)


def _sort_merge_join(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    return suffix_columns(left, 1).join(
        suffix_columns(right, 2).hint("merge"), expr("bucket1 = bucket2") & condition
    )
