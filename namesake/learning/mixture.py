"""Unsupervised match probabilities: the Fellegi-Sunter (1969) model, fitted by expectation-maximisation.

Each pair is reduced to a comparison *pattern*, its level of agreement in each field. Spark counts the patterns of all
candidate pairs, and the fit needs only those few hundred counts.

Candidates are selected for similarity, so on their own they would overstate agreement among non-matches. The fit
therefore also includes all other pairs in each block as non-matches. Their total is known, and their pattern
distribution is estimated by pairing each row with another pseudo-random row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    expr,
    get,
    lead,
    least,
    lit,
    lower,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from namesake.functions.grams import dice, gram_set
from namesake.functions.tokens import contact_tokens, postal_code, extract_tokens
from namesake.operators.blocking import compute_block_sizes
from namesake.operators.joins import balanced_lookup, with_columns_no_pushdown
from namesake.operators.rules import COUNTRY_RULE, MatchRule
from namesake.runtime import checkpoint

FIELDS = ("name", "address", "postal", "contact")
LEVELS = ("missing", "different", "slight", "close", "equal")
# Minimum Dice coefficients for the levels "slight", "close" and "equal".
_LEVEL_THRESHOLDS = (0.1, 0.45, 0.9)
_LEVEL_COLUMNS = [f"{field}_level" for field in FIELDS]
_MISSING_LEVEL = LEVELS.index("missing")
_SMOOTHING = 0.5
_ROWS_PER_BUCKET = 10_000
_MOST_STEPS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class MixtureModel:
    """A fitted model and the candidate pairs it was fitted to."""

    patterns: pd.DataFrame
    """One row per pattern, with its levels, ``<field>_weight`` (the match weight, in bits) and ``probability``."""
    candidates: DataFrame

    @classmethod
    def fit(cls, applicants: DataFrame, rule: MatchRule = COUNTRY_RULE) -> MixtureModel:
        """Fit to the pairs of a flat applicant table that share a block and meet the field minimums of ``rule``."""
        profiles = rule.profile_with_details(
            applicants,
            postal=array_distinct(extract_tokens(lower(postal_code()), "a-z0-9")),
            contact=gram_set(contact_tokens()),
        )
        candidates = checkpoint(
            _with_comparison_levels(profiles.row_pairs(0)).select(
                "id1", "id2", *_LEVEL_COLUMNS
            )
        )
        block_sizes = checkpoint(compute_block_sizes(applicants, rule))
        grams = profiles.rows.withColumns(
            {name: gram_set(name) for name in rule.scoring.names}
        )
        dice_columns = {
            f"{name}_dice": dice(f"{name}1", f"{name}2") for name in rule.scoring.names
        }
        non_matches = with_columns_no_pushdown(
            _sample_random_pairs(grams, block_sizes), **dice_columns
        ).where(~rule.scoring.passes_floors())
        # A block of n rows yields about n sampled pairs out of n^2/2, so each is weighted in proportion to n.
        candidate_counts = _count_patterns(candidates, "1")
        non_match_counts = _count_patterns(
            _with_comparison_levels(non_matches), "block_rows1"
        )
        total_pairs = block_sizes.agg(
            expr("double(coalesce(sum(CAST(pair_count AS DECIMAL(28))), 0))")
        ).first()[0]
        non_match_counts["count"] *= (
            total_pairs - candidate_counts["count"].sum()
        ) / max(non_match_counts["count"].sum(), 1.0)
        return cls(fit_patterns(candidate_counts, non_match_counts), candidates)

    @property
    def pairs(self) -> DataFrame:
        """Every candidate pair with its comparison level names, per-field match weights and match probability."""
        arrow_patterns = pa.Table.from_pandas(self.patterns, preserve_index=False)
        patterns = self.candidates.sparkSession.createDataFrame(arrow_patterns)
        level_names = lit(list(LEVELS))
        # Safe to broadcast: there is at most one pattern per combination of levels.
        return self.candidates.join(broadcast(patterns), _LEVEL_COLUMNS).select(
            col("id1").alias("applicantid1"),
            col("id2").alias("applicantid2"),
            *(get(level_names, level).alias(level) for level in _LEVEL_COLUMNS),
            *(f"{field}_weight" for field in FIELDS),
            "probability",
        )


def _sample_random_pairs(df: DataFrame, block_sizes: DataFrame) -> DataFrame:
    """Pair each row with the next in its block by hash order. Large blocks are bucketed to keep windows small."""
    df = balanced_lookup(
        df,
        block_sizes.selectExpr("block", "applicant_count AS block_rows"),
        "block",
        salt_by=["id"],
    )
    bucket = pmod(
        xxhash64("id", lit("hand")), ceil(col("block_rows") / _ROWS_PER_BUCKET)
    )
    window = Window.partitionBy("block", bucket).orderBy(xxhash64("id"))
    paired = df.withColumn("next", lead(struct(*df.columns)).over(window)).where(
        "next IS NOT NULL"
    )
    pair_columns = (
        f"{prefix}{name} AS {name}{side}"
        for side, prefix in ((1, ""), (2, "next."))
        for name in df.columns
    )
    return paired.selectExpr(*pair_columns)


def _with_comparison_levels(pairs: DataFrame) -> DataFrame:
    """Add comparison levels to pairs that have ``name_dice``, ``address_dice`` and the other fields' n-grams."""
    for name in ("postal", "contact"):
        both_present = least(size(f"{name}1"), size(f"{name}2")) > 0
        pairs = pairs.withColumn(
            f"{name}_dice", when(both_present, dice(f"{name}1", f"{name}2"))
        )
    return pairs.withColumns(
        {f"{field}_level": _level(col(f"{field}_dice")) for field in FIELDS}
    )


def _level(coefficient: Column) -> Column:
    level = when(coefficient.isNull(), _MISSING_LEVEL)
    for level_index, threshold in enumerate(
        _LEVEL_THRESHOLDS, start=LEVELS.index("different")
    ):
        level = level.when(coefficient < threshold, level_index)
    return level.otherwise(LEVELS.index("equal"))


def _count_patterns(pairs: DataFrame, weight: str) -> pd.DataFrame:
    totals = pairs.groupBy(*_LEVEL_COLUMNS).agg(
        expr(f"sum(CAST({weight} AS DECIMAL(28)))")
    )
    counts = pd.DataFrame(sorted(totals.collect()), columns=[*_LEVEL_COLUMNS, "count"])
    return counts.astype({**dict.fromkeys(_LEVEL_COLUMNS, "int32"), "count": "float64"})


def fit_patterns(
    candidate_counts: pd.DataFrame, non_match_counts: pd.DataFrame
) -> pd.DataFrame:
    """Estimate each candidate pattern's weights and probability from pattern counts of candidates and non-matches."""
    patterns = pd.concat([candidate_counts, non_match_counts], ignore_index=True)
    levels = patterns[_LEVEL_COLUMNS].to_numpy()
    counts = patterns["count"].to_numpy()
    is_candidate = np.arange(len(patterns)) < len(candidate_counts)
    name, address = levels[:, 0], levels[:, 1]
    probability = is_candidate * np.where(
        np.minimum(name, address) >= LEVELS.index("close"), 0.95, 0.05
    )
    for _ in range(_MOST_STEPS):
        matches, non_matches = counts * probability, counts * (1 - probability)
        weights = {
            # The postal code is part of the address, so its weight is conditioned on the address level.
            f"{field}_weight": _compute_match_weights(
                levels[:, index],
                address if field == "postal" else 0 * address,
                matches,
                non_matches,
            )
            for index, field in enumerate(FIELDS)
        }
        log_odds = sum(weights.values()) + np.log2(
            (matches.sum() + _SMOOTHING) / (non_matches.sum() + _SMOOTHING)
        )
        previous = probability
        probability = is_candidate / (1 + 2.0**-log_odds)
        if np.allclose(previous, probability, rtol=0, atol=_TOLERANCE):
            break
    return patterns[_LEVEL_COLUMNS].assign(**weights, probability=probability)[
        is_candidate
    ]


def _compute_match_weights(
    level: np.ndarray,
    parent_level: np.ndarray,
    matches: np.ndarray,
    non_matches: np.ndarray,
) -> np.ndarray:
    """Return log2(m / u) for each pattern's ``level``, conditioned on ``parent_level``. Missing levels get weight 0."""
    present = level != _MISSING_LEVEL

    def estimate_probabilities(counts: np.ndarray) -> np.ndarray:
        table = np.zeros((len(LEVELS), len(LEVELS)))
        table[parent_level[present], level[present]] = _SMOOTHING
        np.add.at(table, (parent_level, level), counts * present)
        return np.divide(
            table[parent_level, level],
            table.sum(axis=1)[parent_level],
            out=np.ones(len(level)),
            where=present,
        )

    return np.log2(
        estimate_probabilities(matches) / estimate_probabilities(non_matches)
    )
