"""Generate the join keys (signatures) used to find candidate pairs of similar rows.

This extends prefix filtering (Chaudhuri et al. 2006, Bayardo et al. 2007) to a weighted sum of Dice coefficients:

1. Tokens are sorted by ascending frequency within their block. Tokens that occur in no other row are ignored.
2. A similar pair shares a token in every field, so it has a *signature*: its first shared token in each field.
   Rows are joined on signatures, so a frequent token only produces a candidate pair if the other fields also overlap.
3. If a token is the first shared one, no gram containing an earlier token is shared. The number of remaining grams,
   the token's *reach*, gives an upper bound on the score. Signatures that cannot meet the threshold are pruned,
   which removes most of those made of frequent tokens.
4. A rare token produces so few candidates that it serves as a signature on its own, a *sole key*. A row is then
   shuffled once for that token instead of once per token of its other fields. Likewise, a small block is the sole
   key of all its rows.

Grams are shuffled as 64-bit hashes. The probability of a hash collision within a compared pair is about 1e-17.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    lit,
    struct,
    when,
)

from namesake.functions.grams import gram_set
from namesake.operators.joins import (
    balanced_lookup,
    with_columns_no_pushdown,
    lookup_join,
)
from namesake.operators.scoring import Scoring
from namesake.runtime import checkpoint

# Serialise to JSON first: hashing the struct directly skips nulls, so (CA, null) would collide with (null, CA).
BLOCK_HASH = "xxhash64(to_json(struct(block)))"

# A rank packs a frequency level into its high bits and part of the token's hash into its low bits.
_LEVELS_PER_DOUBLING, _HASH_BITS = 3, 56
_FLOAT_TOLERANCE = 1e-9


def min_rank_for_frequency(frequency: int) -> int:
    """Return the lowest possible rank of a token that occurs at least ``frequency`` times."""
    return int(_LEVELS_PER_DOUBLING * math.log2(frequency)) << _HASH_BITS


def min_frequency_for_rank(rank: str, levels_up: int = 0) -> str:
    """Return SQL for a lower bound on a token's frequency given its ``rank``. ``levels_up=1`` gives an upper bound."""
    return f"pow(2, (shiftright({rank}, {_HASH_BITS}) + {levels_up}) / {_LEVELS_PER_DOUBLING})"


def rank_tokens(
    rows: DataFrame,
    names: Sequence[str],
    tasks: int,
    is_probe: Column | None = None,
    may_skew: bool = True,
    many_probes: bool = False,
) -> DataFrame:
    """Replace the token columns ``names`` with the ranked arrays used for signatures, and drop rows that cannot match.

    ``side`` and ``id`` identify a row. A token is shareable if it occurs at least twice or, given ``is_probe``, if it
    occurs in a probe row. Its *rank* is a single number that identifies the token and sorts by its counted frequency.
    A gram's *anchor* is the lowest rank among its tokens.

    ``<field>_keys`` holds the sorted ranks, and ``_grams`` and ``_anchors`` are sorted by anchor. All three exclude
    what is not shareable, while ``_size`` counts all grams. Without ``is_probe``, or with ``many_probes``, frequencies
    are counted over all rows, and ``block_rank`` ranks the block as a token that occurs once in each of its rows.
    Otherwise frequencies are counted over the probe rows only.

    Frequent tokens are spread across tasks to avoid skew. Set ``may_skew`` to false when there are too few rows for
    any token to overload a task.
    """
    # Carry each row's remaining columns with its tokens to avoid a join when the tokens are regrouped.
    if is_probe is None or many_probes:
        # Most rows share a token, so attach the remaining columns only once, to the block token.
        tokens = _explode_tokens(
            rows, names, carries_rest=f"field = {len(names)}", with_block=True
        )
        probe_flag = lit(True) if is_probe is None else is_probe
        token_counts = tokens.groupBy("token").agg(
            count_if(probe_flag).alias("count"), count("*").alias("places")
        )
        token_counts = token_counts.filter("count > 0 AND places > 1").withColumn(
            "count", col("places")
        )
        token_filter = "rank IS NOT NULL OR rest IS NOT NULL"
    else:
        # Few rows share a token with a probe. Attaching the remaining columns to every token of the first field
        # lets the other rows be filtered out before the shuffle.
        tokens = _explode_tokens(rows, names, carries_rest="field = 0")
        token_counts = tokens.filter(is_probe).groupBy("token").count()
        token_filter = "rank IS NOT NULL"
    level_expr = f"bigint({_LEVELS_PER_DOUBLING} * log2(count))"
    rank_expr = f"shiftleft({level_expr}, {_HASH_BITS}) | shiftrightunsigned(token, {64 - _HASH_BITS}) AS rank"
    vocabulary = token_counts.selectExpr("*", rank_expr).drop("count")
    if may_skew:
        count_col = "places" if "places" in vocabulary.columns else None
        vocabulary = checkpoint(vocabulary)
        ranked = balanced_lookup(
            tokens,
            vocabulary,
            "token",
            salt_by=["id"],
            counted_in=count_col,
            tasks=tasks,
        )
    else:
        ranked = lookup_join(tokens, vocabulary, "token")
    agg_sql = "sort_array(collect_list(IF(field = {} AND rank IS NOT NULL, struct(place, rank, token), NULL))) AS {}"
    shared_tokens = (
        expr(agg_sql.format(index, name)) for index, name in enumerate(names)
    )
    block_rank = expr(f"max(IF(field = {len(names)}, rank, NULL)) AS block_rank")
    grouped = (
        ranked.filter(token_filter)
        .repartition(tasks, "id")
        .groupBy("id", "side")
        .agg(get(collect_list("rest"), 0).alias("rest"), block_rank, *shared_tokens)
        .filter(" AND ".join(f"size({name}) > 0" for name in names))
        .selectExpr(
            "side",
            "id",
            "block_rank",
            "rest.*",
            *(f"{_anchored_grams(name)} AS {name}" for name in names),
        )
    )
    templates = (
        "{0}.gram AS {0}_grams",
        "{0}.anchor AS {0}_anchors",
        "array_distinct({0}.anchor) AS {0}_keys",
    )
    return grouped.selectExpr(
        "*", *(template.format(name) for name in names for template in templates)
    ).drop(*names)


def _explode_tokens(
    rows: DataFrame, names: Sequence[str], carries_rest: str, with_block: bool = False
) -> DataFrame:
    """Explode to one row per token, attaching the remaining columns as ``rest`` where ``carries_rest`` is true."""
    fields = [*names, "array('')"] if with_block else names
    other_cols = [name for name in rows.columns if name not in ("side", "id", *names)]
    payload = struct(
        *other_cols, *(_gram_count(name).alias(f"{name}_size") for name in names)
    )
    return (
        rows.select(
            "side",
            "id",
            expr(f"{BLOCK_HASH} AS block_hash"),
            payload.alias("rest"),
            *names,
        )
        .selectExpr("*", f"posexplode(array({', '.join(fields)})) AS (field, words)")
        .selectExpr("*", "posexplode(words) AS (place, word)")
        .selectExpr(
            "side",
            "id",
            "field",
            "place",
            "xxhash64(block_hash, field, word) AS token",
            f"IF({carries_rest}, rest, NULL) AS rest",
        )
    )


def _gram_count(tokens: str) -> Column:
    """Count distinct grams. If all tokens are distinct, so are all bigrams, and the gram set need not be built."""
    size = F.size(tokens)
    all_distinct = (size > 0) & (F.size(array_distinct(tokens)) == size)
    return when(all_distinct, 2 * size - 1).otherwise(F.size(gram_set(tokens)))


def _anchored_grams(tokens: str) -> str:
    """Return SQL for a sorted array with the ``anchor`` and ``gram`` of each unigram and bigram in ``tokens``."""
    unigrams = f"transform({tokens}, a -> struct(a.rank AS anchor, a.token AS gram))"
    gram = "struct(least(a.rank, b.rank) AS anchor, xxhash64(a.token, b.token) AS gram)"
    bigrams = f"zip_with({tokens}, slice({tokens}, 2, size({tokens})), (a, b) -> IF(b.place = a.place + 1, {gram}, NULL))"
    return f"sort_array(concat({unigrams}, array_compact({bigrams})))"


def mask_tokens_below_rank(
    ranked: DataFrame, names: Sequence[str], limit: str
) -> DataFrame:
    """Treat tokens ranked below the column ``limit`` as unshared, removing them from the ranked arrays."""
    offsets = {
        f"{name}_masked": expr(f"size(filter({name}_anchors, rank -> rank < {limit}))")
        for name in names
    }
    sliced = {
        f"{name}_{suffix}": expr(
            f"slice({name}_{suffix}, {name}_masked + 1, size({name}_{suffix}))"
        )
        for name in names
        for suffix in ("grams", "anchors")
    }
    keys = {f"{name}_keys": array_distinct(f"{name}_anchors") for name in names}
    return (
        with_columns_no_pushdown(ranked, **offsets)
        .withColumns(sliced)
        .withColumns(keys)
        .drop(*offsets)
    )


def per_field_coefficients(
    scoring: Scoring, key_fields: Sequence[str], template: str
) -> list[Column]:
    """Return the SQL ``template`` applied to each of ``key_fields``, and the maximum coefficient, 1, for the others."""
    return [
        expr(template.format(name)) if name in key_fields else lit(1.0)
        for name in scoring.names
    ]


def generate_signatures(
    ranked: DataFrame, scoring: Scoring, key_fields: Sequence[str], common_rank: int
) -> DataFrame:
    """Emit a row for each combination of one token per key field that could be the signature of an accepted pair.

    Each row has the token's rank as ``<field>_key``, its ``_reach``, and only the ``_grams`` within that reach.
    ``earlier`` lists the row's tokens ranked before the selected ones: a pair that shares one of those has a different
    signature.

    ``sole_key`` is the block if it ranks below ``common_rank``, or else the first selected token that does. Of all
    combinations with that key, only the one with the largest reach is kept. ``signature`` is the join key, and
    ``rarest`` is the lowest rank it was built from.
    """
    df = ranked.selectExpr(
        "*",
        f"IF(block_rank < {common_rank}, block_rank, NULL) AS sole_key",
        "true AS is_widest",
    )
    for name in key_fields:
        key = f"{name}_key"
        prev_anchor = f"get({name}_anchors, {name}_skipped - 1)"
        df = (
            df.selectExpr("*", f"posexplode({name}_anchors) AS ({name}_skipped, {key})")
            .filter(f"{key} IS DISTINCT FROM {prev_anchor}")
            .filter(
                f"IF(sole_key IS NULL, is_widest OR {key} >= {common_rank}, {name}_skipped = 0)"
            )
            .withColumns(
                {
                    "sole_key": expr(
                        f"coalesce(sole_key, IF({key} < {common_rank}, {key}, NULL))"
                    ),
                    "is_widest": expr(
                        f"is_widest AND coalesce({prev_anchor} < {common_rank}, true)"
                    ),
                }
            )
        )
    key_cols = ", ".join(f"{name}_key" for name in key_fields)
    field_templates = (
        "{0}_key",
        "least({0}_size, size({0}_anchors) - {0}_skipped) AS {0}_reach",
        "slice({0}_grams, {0}_skipped + 1, size({0}_grams)) AS {0}_grams",
    )
    prefix_template = "slice({0}_keys, 1, int(array_position({0}_keys, {0}_key)) - 1)"
    array_cols = {
        f"{name}_{suffix}"
        for name in scoring.names
        for suffix in ("keys", "anchors", "grams")
    }
    df = df.selectExpr(
        *(name for name in ranked.columns if name not in array_cols),
        *(template.format(name) for name in key_fields for template in field_templates),
        f"concat({', '.join(map(prefix_template.format, key_fields))}) AS earlier",
        "sole_key",
        f"coalesce(sole_key, xxhash64({key_cols})) AS signature",
        f"coalesce(sole_key, array_min(array({key_cols}))) AS rarest",
    )
    can_match = scoring.accepts(
        per_field_coefficients(
            scoring, key_fields, "2D * {0}_reach / ({0}_size + {0}_reach)"
        )
    )
    return df.filter(can_match).withColumn(
        "is_strong", _is_strong_signature(scoring, key_fields)
    )


def _is_strong_signature(scoring: Scoring, key_fields: Sequence[str]) -> Column:
    """Return whether a signature could still produce a match against a row of the same size.

    Dice is the harmonic mean of the two rows' overlap ratios (shared grams over total grams), so it is at most their
    arithmetic mean. The signature of an accepted pair is therefore strong in at least one of its rows.
    """
    overlap_ratios = per_field_coefficients(scoring, key_fields, "{0}_reach / {0}_size")
    if scoring.threshold > sum(field.weight * field.floor for field in scoring.fields):
        return scoring.score(overlap_ratios) >= scoring.threshold - _FLOAT_TOLERANCE
    return overlap_ratios[-1] >= scoring.fields[-1].floor - _FLOAT_TOLERANCE
