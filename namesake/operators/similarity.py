"""An exact join of rows whose gram sets are similar in one or several fields.

The input is a table of *profiles*: a unique ``id``, a non-null ``block`` (only rows of one block are compared),
one token array per field, and any further columns. It is read several times, so it should be cheap or
checkpointed. The result has ``block``, ``<field>_dice`` for each field, ``score``, and ``id`` and the further
columns of both rows, with the suffixes 1 and 2.

Pairs are never enumerated within a block. Rows meet on their :mod:`~namesake.operators.signatures`, and a pair is
scored where it meets on its own signature and nowhere else, so candidates are neither shuffled nor made distinct.
Crowded signatures are cut into tiles.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    when,
    xxhash64,
)

from namesake.operators.joins import (
    SkewedBuckets,
    broadcast_if_small,
    bucket_join,
    bucket_self_join,
    find_skewed_buckets,
    find_hot_keys,
    lookup_join,
    suffix_columns,
)
from namesake.operators.scoring import Scoring
from namesake.operators.signatures import (
    min_rank_for_frequency,
    per_field_coefficients,
    rank_tokens,
    generate_signatures,
)
from namesake.runtime import checkpoint, compute_task_count

# The tokens of this many profiles take some tens of megabytes.
PROFILES_PER_TASK = 100_000
# So do this many signatures. A profile has more of them the larger its block is, since more of its tokens are shared.
SIGNATURES_PER_TASK = 400_000
# Signatures grow wider with the tokens that their row shares. This many grams take 32 MB, as both sides read them.
GRAMS_PER_TASK = 2_000_000
# Rows per side of a tile; a task compares at most about the square of this for one key.
STRIPE_ROWS = 1000
# A row has about as many signatures as the product of its fields' lengths. Longer rows than this meet on one field.
SHORT_ROW_TOKENS = 64
# Comparing fewer rows than this with each other is cheaper than telling them apart by a second token.
COMMON_TOKEN_FREQUENCY = 32
# Above this share of probes among the rows, most stored rows have a token of one.
_LARGE_PROBE_FRACTION = 0.1

_PROBE, _STORED = 0, 1
_PAIR_ORDER_CONDITION = "side1 < side2 OR (side1 = side2 AND id1 < id2)"
_DICE = "2D * size(array_intersect({0}_grams1, {0}_grams2)) / ({0}_size1 + {0}_size2)"
_DICE_BOUND = "2D * least({0}_reach1, {0}_reach2) / ({0}_size1 + {0}_size2)"


class SpanningLinks(NamedTuple):
    """Enough of the accepted pairs to connect the rows exactly as all of them do."""

    pairs: DataFrame
    spokes: DataFrame | None
    """``id`` and ``hub`` of the rows that match a hub. Only pairs of two spokes of one hub can be missing."""


class _JoinSides(NamedTuple):
    """Signatures over the ``keyed`` fields, each with the ``bucket`` in which it meets those of the other side."""

    left: DataFrame
    right: DataFrame
    keyed: Sequence[str]
    mirrored: bool = False
    """Whether ``left`` is just the strong part of ``right``."""


class SimilarityJoin:
    """Ranked profiles, ready to be paired. Create one with :meth:`within` or :meth:`between`.

    Attributes:
        ranked: the stored result of :func:`~namesake.operators.signatures.rank_tokens`.
        carried: its columns that a pair has of both its rows.
    """

    @classmethod
    def within(
        cls, profiles: DataFrame, scoring: Scoring, stripe_rows: int = STRIPE_ROWS
    ) -> SimilarityJoin:
        """Pair ``profiles`` with each other, the smaller id first."""
        return cls(profiles, None, scoring, True, stripe_rows)

    @classmethod
    def between(
        cls,
        probes: DataFrame,
        stored: DataFrame,
        scoring: Scoring,
        among_probes: bool = False,
        stripe_rows: int = STRIPE_ROWS,
    ) -> SimilarityJoin:
        """Pair ``probes`` (suffix 1) with ``stored`` profiles (suffix 2), and with each other if ``among_probes``.

        Stored profiles are never compared with each other, and their tokens that no probe has are dropped at once.
        """
        return cls(probes, stored, scoring, among_probes, stripe_rows)

    def __init__(
        self,
        probes: DataFrame,
        stored: DataFrame | None,
        scoring: Scoring,
        among_probes: bool,
        stripe_rows: int,
    ) -> None:
        self._scoring = scoring
        self._stripe_rows = stripe_rows
        names = scoring.names
        self.carried = [
            name for name in probes.columns if name not in ("block", *names)
        ]
        rows = probes.withColumn("side", lit(_PROBE))
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("side", lit(_STORED)))
        count, probe_count = rows.agg(
            F.count("*"), count_if(col("side") == _PROBE)
        ).first()
        tasks = compute_task_count(rows.sparkSession, count, PROFILES_PER_TASK)
        self._any_stored = probe_count < count or not among_probes
        self._partner_sides = _partner_sides(self._any_stored, among_probes)

        # A bucket has no more rows than its rarest token has uses, but of few probes only their own uses are counted.
        # It takes this many for more comparisons than a tile has, among themselves or with all other rows.
        may_skew = count > PROFILES_PER_TASK
        many_probes = probe_count >= count * _LARGE_PROBE_FRACTION
        crowding_uses = (
            stripe_rows
            if many_probes
            else min(stripe_rows, 1 + stripe_rows**2 // (count + 1))
        )
        self._crowding_rank = min_rank_for_frequency(crowding_uses)
        self._common_rank = min_rank_for_frequency(
            min(COMMON_TOKEN_FREQUENCY, stripe_rows)
        )

        is_long = (
            " + ".join(f"size({name})" for name in names)
            + f" > {SHORT_ROW_TOKENS} AS is_long"
        )
        is_probe = col("side") == _PROBE if self._any_stored else None
        rows = rows.selectExpr("*", is_long)
        self.ranked = checkpoint(
            rank_tokens(rows, names, tasks, is_probe, may_skew, many_probes)
        )
        # Where even a sole key may be crowded, one field is enough for that.
        fields = " OR " if self._crowding_rank < self._common_rank else " AND "
        may_crowd = fields.join(
            f"element_at({name}_keys, -1) >= {self._crowding_rank}" for name in names
        )
        choices = " * ".join(f"double(size({name}_keys))" for name in names)
        most_signatures = f"sum(IF(is_long, size({names[0]}_keys), {choices}))"
        grams = " + ".join(f"size({name}_grams)" for name in names)
        most_grams = f"sum(IF(is_long, 0, {choices} * ({grams})))"
        summary = self.ranked.selectExpr(
            "any(is_long)", f"any({may_crowd})", most_signatures, most_grams
        )
        self._any_long, self._may_crowd, signature_count, gram_count = summary.first()
        self._tasks = max(
            compute_task_count(
                rows.sparkSession, int(signature_count or 0), SIGNATURES_PER_TASK
            ),
            compute_task_count(rows.sparkSession, int(gram_count or 0), GRAMS_PER_TASK),
        )

    def at(self, threshold: float) -> SimilarityJoin:
        """The same join at another threshold. Ranks do not depend on it, so they are not computed again."""
        other = copy.copy(self)
        other._scoring = self._scoring.at(threshold)
        return other

    def among(self, ranked: DataFrame, carried: Sequence[str]) -> SimilarityJoin:
        """The same join of some of the :attr:`ranked` rows, which may have gained columns and lost tokens."""
        other = copy.copy(self)
        other.ranked, other.carried = ranked, list(carried)
        return other

    def spread(self, factor: int) -> SimilarityJoin:
        """The same join in ``factor`` times as many tasks."""
        other = copy.copy(self)
        other._tasks = self._tasks * factor
        return other

    def pairs(self) -> DataFrame:
        """Every accepted pair, once."""
        sides = self._short_sides(self.ranked)
        return self._pairs(sides, self._crowds(sides))

    def backbone(self) -> SpanningLinks:
        """The accepted pairs, but for most of those inside a crowd of near copies. Ids must be unique across sides.

        The plainest row of each crowded signature is its hub. Two rows that match the hub are connected through it,
        so they are not compared there. A crowd then costs as much as its rows do, not as its pairs.
        """
        sides = self._short_sides(self.ranked)
        crowds = self._crowds(sides)
        if crowds is None:
            return SpanningLinks(self._pairs(sides, None), None)
        hubs, spokes = self._hubs_and_spokes(sides, crowds)
        own_hubs = spokes.groupBy("id").agg(collect_list("hub").alias("hubs"))
        sides = self._short_sides(checkpoint(lookup_join(self.ranked, own_hubs, "id")))
        sides = _exclude_intra_hub_pairs(sides, hubs, "array_contains(hubs, hub)")
        return SpanningLinks(self._pairs(sides, self._crowds(sides)), spokes)

    def pairs_across(self, group: str) -> DataFrame:
        """The accepted pairs whose rows differ in the non-null column ``group``.

        The rows of the largest group of a crowded signature are not compared with each other, so a crowd that is one
        group costs as much as its rows do.
        """
        sides = self._short_sides(self.ranked)
        crowds = self._crowds(sides)
        if crowds is not None:
            crowded = lookup_join(
                self._common_only(sides)[0], crowds.buckets, "bucket", "left_semi"
            )
            sizes = crowded.groupBy("bucket", group).count()
            largest = checkpoint(
                sizes.groupBy("bucket").agg(max_by(group, "count").alias("hub"))
            )
            sides = _exclude_intra_hub_pairs(
                sides, broadcast_if_small(largest), f"{group} = hub"
            )
            crowds = self._crowds(sides)
        return self._pairs(sides, crowds).filter(f"{group}1 != {group}2")

    def _hubs_and_spokes(
        self, sides: _JoinSides, crowds: SkewedBuckets
    ) -> tuple[DataFrame, DataFrame]:
        left, right = self._common_only(sides)
        size = " + ".join(f"{name}_size" for name in sides.keyed)
        plainest = expr(f"min(struct({size}, id, side)) AS row")
        hubs = (
            lookup_join(left, crowds.buckets, "bucket", "left_semi")
            .groupBy("bucket")
            .agg(plainest)
        )
        hubs = broadcast_if_small(
            checkpoint(
                hubs.selectExpr("bucket", "row.id AS hub", "row.side AS hub_side")
            )
        )
        # A hub is nobody's spoke, so none of its own pairs, on which the others rely, is ever left out.
        others = right.join(hubs.selectExpr("hub AS id"), "id", "left_anti")
        beside_hub = lookup_join(others, hubs, "bucket").filter("hub IS NOT NULL")
        candidates = beside_hub.selectExpr(
            "side AS side1", "id AS id1", "hub_side AS side2", "hub AS id2"
        )
        return hubs, checkpoint(
            self._accepted(self._with_grams(candidates)).selectExpr(
                "id1 AS id", "id2 AS hub"
            )
        )

    def _pairs(self, short: _JoinSides, crowds: SkewedBuckets | None) -> DataFrame:
        # The blocks are equal. Naming both leaves the sides with the same columns, so that they can share a shuffle.
        block = f"IF({_PAIR_ORDER_CONDITION}, block1, block2) AS block"
        columns = (
            block,
            *_ordered_pair_exprs(*self.carried),
            *self._scoring.dice_columns,
            "score",
        )
        on_own_signature = self._meet(short, crowds).filter(
            "NOT arrays_overlap(earlier1, earlier2)"
        )
        pairs = self._accepted(on_own_signature).selectExpr(*columns)
        if not self._any_long:
            return pairs
        return pairs.union(
            self._accepted(self._with_grams(self._long_row_candidates())).selectExpr(
                *columns
            )
        )

    def _short_sides(self, ranked: DataFrame) -> _JoinSides:
        short = generate_signatures(
            ranked.filter("NOT is_long"),
            self._scoring,
            self._scoring.names,
            self._common_rank,
        )
        if self._any_stored:
            # Few probes have a sole key, so they can always lead, and stored rows need not be on both sides.
            short = short.withColumn(
                "is_strong", expr(f"IF(sole_key IS NULL, is_strong, side = {_PROBE})")
            )
        return self._sides(short, short, self._scoring.names)._replace(
            mirrored=not self._any_stored
        )

    def _long_row_candidates(self) -> DataFrame:
        """The ids of the candidates with a long row. They meet on the first field alone, and without their grams."""
        keyed = self._scoring.names[:1]
        every = generate_signatures(
            self.ranked, self._scoring, keyed, self._common_rank
        )
        long = every.filter("is_long")
        short = every.filter("NOT is_long")
        first, second = (
            self._meet(sides, self._crowds(sides)).selectExpr(
                *_ordered_pair_exprs("side", "id")
            )
            for sides in (
                self._sides(long, every, keyed),
                self._sides(short, long, keyed),
            )
        )
        return first.union(second)

    def _sides(
        self, leading: DataFrame, following: DataFrame, keyed: Sequence[str]
    ) -> _JoinSides:
        """The strong ones of the ``leading`` signatures against all of the ``following`` ones."""
        left = leading.filter("is_strong").withColumn(
            "bucket", xxhash64("signature", "side")
        )
        right = following.withColumn("partner_side", explode(self._partner_sides))
        return _JoinSides(
            left,
            right.withColumn("bucket", xxhash64("signature", "partner_side")),
            keyed,
        )

    def _common_only(self, sides: _JoinSides) -> tuple[DataFrame, DataFrame]:
        common = f"rarest >= {self._crowding_rank}"
        return sides.left.filter(common), sides.right.filter(common)

    def _crowds(self, sides: _JoinSides) -> SkewedBuckets | None:
        return (
            find_skewed_buckets(*self._common_only(sides), self._stripe_rows)
            if self._may_crowd
            else None
        )

    def _meet(self, sides: _JoinSides, crowds: SkewedBuckets | None) -> DataFrame:
        """Join the sides, keeping a pair in one direction only, and only if the bound on its score passes."""
        hopeful = self._scoring.accepts(
            per_field_coefficients(self._scoring, sides.keyed, _DICE_BOUND)
        )
        one_direction = expr(f"is_strong1 != is_strong2 OR {_PAIR_ORDER_CONDITION}")
        if sides.mirrored:
            return bucket_self_join(
                sides.right, "is_strong", one_direction & hopeful, self._tasks, crowds
            )
        return bucket_join(
            sides.left, sides.right, one_direction & hopeful, self._tasks, crowds
        )

    def _with_grams(self, ids: DataFrame) -> DataFrame:
        candidates = checkpoint(ids.distinct())
        hubs = find_hot_keys(
            candidates.select("side1", "id1").union(candidates.select("side2", "id2")),
            ["side1", "id1"],
        )
        for end in (1, 2):
            rows = suffix_columns(self.ranked, end)
            key = [f"side{end}", f"id{end}"]
            candidates = lookup_join(
                candidates,
                rows,
                key,
                hot=hubs,
                salt_by=[f"id{3 - end}"],
                strategy="merge",
            )
        return candidates

    def _accepted(self, candidates: DataFrame) -> DataFrame:
        return self._scoring.keep_accepted(
            candidates,
            per_field_coefficients(self._scoring, self._scoring.names, _DICE),
        )


def _exclude_intra_hub_pairs(
    sides: _JoinSides, hubs: DataFrame, belongs: str
) -> _JoinSides:
    """Sides on which two rows do not meet if both satisfy ``belongs`` for the ``hub`` of their bucket.

    On the left such rows move to a second bucket, which on the right has only the other rows.
    """
    second = "xxhash64(bucket)"
    on_left = expr(f"IF({belongs}, {second}, bucket)")
    on_right = expr(
        f"explode(IF(hub IS NULL OR {belongs}, array(bucket), array(bucket, {second})))"
    )
    left = lookup_join(sides.left, hubs, "bucket").withColumn("bucket", on_left)
    return _JoinSides(
        left,
        lookup_join(sides.right, hubs, "bucket").withColumn("bucket", on_right),
        sides.keyed,
    )


def _partner_sides(any_stored: bool, among_probes: bool) -> Column:
    """The sides whose strong signatures a signature has to be found by."""
    if not any_stored:
        return lit([_PROBE])
    # A strong signature of a probe finds the stored rows itself.
    by_probes = lit([_PROBE] if among_probes else [])
    of_probes = when(col("is_strong"), by_probes).otherwise(
        concat(by_probes, lit([_STORED]))
    )
    return when(col("side") == _PROBE, of_probes).otherwise(lit([_PROBE]))


def _ordered_pair_exprs(*columns: str) -> list[str]:
    """SQL for ``columns`` of both rows, swapped where needed to put the probe or else the smaller id first."""
    return [
        f"IF({_PAIR_ORDER_CONDITION}, {name}{end}, {name}{3 - end}) AS {name}{end}"
        for name in columns
        for end in (1, 2)
    ]
