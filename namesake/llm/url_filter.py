"""Classify URLs against a blocklist and allow/block rules of any size.

Every entry has a lookup key: the canonical URL for a page, or the host and path for a rule. Each URL is expanded into
the few keys it could match. A blocked Bloom filter discards nearly all non-matching keys map-side, so only candidate
matches are shuffled to an exact hash join with the entries, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    left,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from namesake.llm import urls
from namesake.llm.bloom import BlockedBloomFilter
from namesake.llm.decisions import join_decisions
from namesake.llm.rows import pack_rows, unpack_rows
from namesake.operators.joins import find_hot_keys, lookup_join
from namesake.runtime import single_row_df, checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"
# Prefix for page keys. Hosts and paths cannot contain this character, so page keys never collide with rule keys.
_PAGE_MARKER = "#"
# Bytes of rule text that count as one row when deciding whether to broadcast.
_BYTES_PER_ENTRY = 64


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Convert hand-written rules to a DataFrame for :func:`classify_urls`."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return single_row_df(spark).select(
        inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame | None = None,
    rules: DataFrame | None = None,
    bits_per_key: float = 16,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns to every row of ``pages``.

    ``blocklist`` lists individual pages by ``url``, which need not be canonical. ``rules`` has the columns of
    :class:`Rule`. The longest matching rule wins; ties go to block rules, then to the lexicographically last rule.
    If no rule matches, a page is blocked if it is on the blocklist and allowed otherwise.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Entries without a host and rules
    without a verdict are ignored, a null rule path is treated as empty, and entries are deduplicated. Duplicate pages
    are all returned. URLs may have any length, empty input gives empty output, and other columns pass through.
    """
    entries = checkpoint_to_parquet(
        _build_lookup_entries(pages.sparkSession, blocklist, rules)
    )
    bloom = BlockedBloomFilter.of(entries, "key", bits_per_key)
    url = col(url_column)
    url_key = struct(
        xxhash64(url).alias("first"), xxhash64(lit(1), url).alias("second")
    )
    packed = pack_rows(
        pages,
        id=id_column,
        url_key=url_key,
        host=urls.host(url),
        path=urls.path(url),
        url=url,
    )

    probes = packed.select("url_key", explode(_keys(entries)).alias("key"))
    candidates = checkpoint_to_parquet(bloom.possible_hits(probes, "key").distinct())
    hits = lookup_join(
        candidates,
        entries,
        "key",
        "inner",
        find_hot_keys(candidates, "key"),
        strategy="shuffle_hash",
    )

    is_page = col("key").startswith(_PAGE_MARKER)
    precedence = when(
        ~is_page, struct(F.length("key").alias("length"), "blocks", "key")
    )
    best_matches = hits.groupBy("url_key").agg(
        F.max(precedence).alias("best"), F.max(is_page).alias("listed")
    )
    decisions = checkpoint_to_parquet(
        best_matches.selectExpr("url_key", "best.key AS rule", "best.blocks", "listed")
    )
    size_estimate = decisions.agg(
        F.count("*") + coalesce(F.sum(octet_length("rule")), lit(0)) / _BYTES_PER_ENTRY
    ).first()[0]
    classified = join_decisions(
        packed.drop("url"), decisions, "url_key", salt_by=["id"], size=size_estimate
    )
    verdict = when(coalesce("blocks", "listed"), BLOCK).otherwise(ALLOW)
    is_listed = coalesce("listed", lit(False))
    return unpack_rows(
        classified,
        host="host",
        path="path",
        rule="rule",
        verdict=verdict,
        listed=is_listed,
    )


def _build_lookup_entries(
    spark: SparkSession, blocklist: DataFrame | None, rules: DataFrame | None
) -> DataFrame:
    """Build the lookup table: ``key`` and ``blocks``, plus the host ``labels`` count and ``path_length`` for rules."""
    rules = build_rule_table(spark, []) if rules is None else rules
    host = urls.host(concat(lit("://"), "host"))
    path = coalesce("path", lit(""))
    entries = rules.filter(
        (host != "") & col("verdict").isin(ALLOW, BLOCK) & path.rlike(r"^(/|\z)")
    ).select(
        concat(host, path).alias("key"),
        (col("verdict") == BLOCK).alias("blocks"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    if blocklist is not None:
        key = concat(lit(_PAGE_MARKER), urls.canonicalize_url("url"))
        page_entries = blocklist.filter(urls.host("url") != "").select(
            key.alias("key"), lit(True).alias("blocks")
        )
        entries = entries.unionByName(page_entries, allowMissingColumns=True)
    return entries.groupBy("key", "labels", "path_length").agg(
        F.max("blocks").alias("blocks")
    )


def _keys(entries: DataFrame) -> Column:
    """Build a URL's lookup keys: its page key, and each host suffix and path prefix of a length that rules use."""
    rule_lengths = entries.agg(
        sort_array(collect_set("labels")), sort_array(collect_set("path_length"))
    ).first()
    label_counts, path_lengths = (
        lit(values).cast("array<int>") for values in rule_lengths
    )
    host, path = col("host"), col("path")
    domains = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )

    def build_domain_keys(domain: Column) -> Column:
        prefix_lengths = F.filter(path_lengths, lambda length: length <= F.length(path))
        return transform(
            prefix_lengths, lambda length: concat(domain, left(path, length))
        )

    rule_keys = flatten(transform(array_distinct(domains), build_domain_keys))
    return array_append(
        rule_keys, concat(lit(_PAGE_MARKER), urls.canonicalize_url("url"))
    )
