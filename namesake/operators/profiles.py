"""Deduplicate rows into profiles so that each distinct profile is matched only once.

Rows with identical tokens in the same block match each other and the same set of other rows. The similarity join
and the graph algorithms therefore process one row per profile, and their cost does not depend on the number of
duplicates. Profiles only need to be expanded back to their members for results that list row-level pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    create_map,
    explode,
    expr,
    lit,
    min_by,
    size,
    xxhash64,
)

from namesake.functions.grams import gram_set
from namesake.operators.joins import (
    BROADCAST_ROWS,
    find_hot_keys,
    lookup_join,
    suffix_columns,
)
from namesake.operators.scoring import Scoring
from namesake.operators.similarity import SpanningLinks, SimilarityJoin
from namesake.runtime import (
    checkpoint,
    run_concurrently,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)

# Target number of a profile's members per salted join key (stripe).
MEMBERS_PER_STRIPE = 128
# This many pairs take tens of megabytes, even with the detail columns of both sides.
PAIRS_PER_TASK = 400_000
_MARKER_COLUMNS = ("_first_mark", "_second_mark")


@dataclass(frozen=True)
class Profiles:
    """Tokenised rows and the scoring configuration used to compare them.

    ``rows`` has a unique ``id``, a ``block`` and a token array for each field. Rows that are equal in every column
    except ``id`` and ``details`` share a profile. The ``details`` columns are carried through to both sides of each
    row pair, which avoids shuffling the pairs to look them up.
    """

    rows: DataFrame
    scoring: Scoring
    details: tuple[str, ...] = ()
    keeps_members: bool = False

    def __post_init__(self) -> None:
        if not self.scoring.accepts_equal_rows:
            raise ValueError("These limits would reject even a pair of equal rows.")

    def keeping_members(self) -> Profiles:
        """Return a copy that checkpoints :attr:`members`, so that repeated reads do not tokenise the rows again."""
        return replace(self, keeps_members=True)

    @cached_property
    def _columns(self) -> list[str]:
        return [name for name in self.rows.columns if name not in ("id", *self.details)]

    @cached_property
    def distinct(self) -> DataFrame:
        """One row per profile that has tokens in every field, with its minimum ``id`` and row count (``copies``)."""
        first_row_aggs = F.min("id").alias("id"), *(
            min_by(name, "id").alias(name) for name in self.details
        )
        grouped = self.rows.groupBy(*self._columns).agg(
            *first_row_aggs, F.count("*").alias("copies")
        )
        # Filter after the checkpoint. Otherwise the predicate is pushed down to the scan and tokenises every row twice.
        return checkpoint(grouped).filter(self._has_tokens)

    def beside_repeats(
        self, find_pairs: Callable[[], DataFrame]
    ) -> tuple[DataFrame, DuplicateMembers]:
        """Run ``find_pairs`` and build :class:`DuplicateMembers` concurrently, and return both results."""
        pairs, dupes = run_concurrently(
            self.distinct.sparkSession,
            find_pairs,
            lambda: DuplicateMembers(self.members),
        )
        return pairs, dupes

    @cached_property
    def join(self) -> SimilarityJoin:
        """The similarity self-join of the :attr:`distinct` profiles, cached so that tokens are ranked only once."""
        return SimilarityJoin.within(self.distinct, self.scoring)

    @property
    def without_tokens(self) -> DataFrame:
        """The rows that have no tokens in at least one field."""
        return self.rows.filter(~self._has_tokens)

    @property
    def _has_tokens(self) -> Column:
        return expr(" AND ".join(f"size({name}) > 0" for name in self.scoring.names))

    @cached_property
    def members(self) -> DataFrame:
        """The mapping from each row's id (``member``) to the ``id`` and ``copies`` of its profile.

        A row with an empty token field matches nothing, not even its duplicates, and forms a singleton profile.
        """
        rows = self._marked(self.rows.withColumnRenamed("id", "member"))
        duplicates = self._marked(
            self.distinct.filter("copies > 1").drop(*self.details)
        )
        members = lookup_join(
            rows, duplicates, self._identity, hot=self._hot_profiles
        ).selectExpr(
            "member",
            "coalesce(id, member) AS id",
            "coalesce(copies, 1) AS copies",
            *self.details,
        )
        return checkpoint_to_parquet(members) if self.keeps_members else members

    def _marked(self, df: DataFrame) -> DataFrame:
        """Replace the token columns with a 128-bit hash, which is several times smaller."""
        hash_inputs = [col for name in self.scoring.names for col in (size(name), name)]
        hash_columns = {
            hash_name: xxhash64(lit(hash_name), *hash_inputs)
            for hash_name in _MARKER_COLUMNS
        }
        return df.withColumns(hash_columns).drop(*self.scoring.names)

    @cached_property
    def _identity(self) -> list[str]:
        return [
            *_MARKER_COLUMNS,
            *(name for name in self._columns if name not in self.scoring.names),
        ]

    @cached_property
    def _hot_profiles(self) -> DataFrame | None:
        # Duplicates compress so well that AQE, which detects skew by size in bytes, would miss their partition.
        return find_hot_keys(self._marked(self.distinct), self._identity, "copies")

    def to_members(self, profile_values: DataFrame, how: str = "left") -> DataFrame:
        """Join :attr:`members` to ``profile_values`` on the profile ``id``."""
        hot_keys = (
            None
            if self._hot_profiles is None
            else find_hot_keys(self.distinct, "id", "copies")
        )
        return lookup_join(self.members, profile_values, "id", how, hot_keys)

    def grams(self, distinct: bool = False) -> DataFrame:
        """Explode rows, or profiles if ``distinct``, into ``id``, ``block``, ``gram_kind`` (the field) and ``gram``."""
        gram_map = create_map(
            *(col for name in self.scoring.names for col in (lit(name), gram_set(name)))
        )
        rows = self.distinct if distinct else self.rows
        field_grams = rows.select(
            "id", "block", explode(gram_map).alias("gram_kind", "grams")
        )
        return field_grams.select(
            "id", "block", "gram_kind", explode("grams").alias("gram")
        )

    def links(self, threshold: float | None = None) -> DataFrame:
        """Return the accepted pairs of different profiles, optionally overriding the scoring threshold."""
        return (self.join if threshold is None else self.join.at(threshold)).pairs()

    def backbone(self) -> SpanningLinks:
        """Return a subset of :meth:`links` that yields the same connected components."""
        return self.join.backbone()

    def with_self_pairs(
        self, links: DataFrame, profiles: DataFrame | None = None
    ) -> DataFrame:
        """Add a self-pair (``id1 = id2``) for each profile with duplicates, representing the pairs among its members.

        ``profiles`` is the DataFrame that ``links`` was computed from. It defaults to :attr:`distinct`.
        """
        duplicates = (self.distinct if profiles is None else profiles).filter(
            "copies > 1"
        )
        self_pairs = duplicates.selectExpr(
            "block",
            *(
                f"{name} AS {name}{side}"
                for name in duplicates.columns
                for side in (1, 2)
            ),
            *(f"1D AS {name}" for name in self.scoring.dice_columns),
            f"{self.scoring.top_score}D AS score",
        )
        return links.union(self_pairs.select(*links.columns))

    def pairs(self, threshold: float | None = None) -> DataFrame:
        """Return all accepted pairs at the profile level, including self-pairs."""
        return self.with_self_pairs(self.links(threshold))

    def row_pairs(self, threshold: float | None = None) -> DataFrame:
        """Return all accepted pairs at the row level, with ``id1 < id2``."""
        pairs, duplicates = self.beside_repeats(partial(self.pairs, threshold))
        return duplicates.expand_both(pairs)

    def label_rows(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Propagate profile labels to rows as ``id`` and ``label_col``. A missing label defaults to the profile id."""
        labelled = self.to_members(labels.select("id", label_col))
        return labelled.selectExpr(
            "member AS id", f"coalesce({label_col}, id) AS {label_col}"
        )


def count_unordered_pairs(count: str) -> Column:
    """Compute n(n-1)/2 for the column ``count``, halving the even factor first to avoid intermediate overflow."""
    return expr(
        f"IF({count} % 2 = 0, ({count} DIV 2) * ({count} - 1), {count} * (({count} - 1) DIV 2))"
    )


class DuplicateMembers:
    """The members of profiles with duplicates, used to expand either side of a profile pair into rows.

    A small member table is broadcast, so the pairs are not shuffled. Otherwise each profile's members are salted into
    stripes and its pairs are replicated to every stripe, so that no single task writes all pairs of a large profile.
    Pairs can far outnumber rows, so they are checkpointed first and their count determines the number of partitions.
    Any additional member columns override the corresponding profile columns.
    """

    def __init__(
        self, members: DataFrame, stripe_rows: int = MEMBERS_PER_STRIPE
    ) -> None:
        self._stripe_rows = stripe_rows
        salt = f"pmod(xxhash64(member), ceil(copies / {stripe_rows})) AS stripe"
        self._details = [
            name for name in members.columns if name not in ("id", "member", "copies")
        ]
        detail_cols = (f"{name} AS own_{name}" for name in self._details)
        self._members = checkpoint(
            members.filter("copies > 1").selectExpr(
                "id", "member", "copies", salt, *detail_cols
            )
        )
        member_count, max_copies = self._members.agg(
            F.count("*"), F.max("copies")
        ).first()
        self._few = member_count <= BROADCAST_ROWS and (max_copies or 0) <= stripe_rows

    def expand(self, pairs: DataFrame, side: int) -> DataFrame:
        """Expand each pair into one row per ``member<side>`` of the profile ``id<side>``."""
        members = suffix_columns(self._members.drop("copies"), side)
        join_keys = [f"id{side}", f"stripe{side}"]
        if self._few:
            expanded = pairs.join(broadcast(members), join_keys[0], "left")
        else:
            pairs = checkpoint_to_parquet(pairs)
            num_stripes = f"ceil(copies{side} / {self._stripe_rows})"
            singletons = pairs.filter(f"copies{side} = 1")
            duplicates = pairs.filter(f"copies{side} > 1")
            salted_count = duplicates.selectExpr(
                f"coalesce(sum({num_stripes}), 0)"
            ).first()[0]
            num_tasks = max(
                get_shuffle_partitions(pairs.sparkSession),
                math.ceil(salted_count / PAIRS_PER_TASK),
            )
            salted = duplicates.selectExpr(
                "*", f"explode(sequence(0, {num_stripes} - 1)) AS stripe{side}"
            )
            joined = salted.repartition(num_tasks, *join_keys).join(
                members.repartition(num_tasks, *join_keys), join_keys
            )
            expanded = joined.unionByName(singletons, allowMissingColumns=True)
        overrides = {
            f"{col}{side}": expr(
                f"IF(member{side} IS NULL, {col}{side}, own_{col}{side})"
            )
            for col in self._details
        }
        expanded = expanded.withColumns(
            {**overrides, f"member{side}": coalesce(f"member{side}", f"id{side}")}
        )
        return expanded.drop(*(f"own_{name}" for name in overrides))

    def expand_both(self, pairs: DataFrame) -> DataFrame:
        """Expand profile pairs into member pairs, with ``id1 < id2``."""
        ordered_cols = {
            f"{name}{side}": f"IF(member1 < member2, {source}{side}, {source}{3 - side}) AS {name}{side}"
            for name, source in (("id", "member"), *zip(self._details, self._details))
            for side in (1, 2)
        }
        other_cols = [
            name
            for name in pairs.columns
            if name not in (*ordered_cols, "copies1", "copies2")
        ]
        expanded = self.expand(self.expand(pairs, 1), 2).filter(
            "id1 != id2 OR member1 < member2"
        )
        return expanded.selectExpr(*ordered_cols.values(), *other_cols)
