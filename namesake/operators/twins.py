"""Collapse near-duplicate profiles into equivalence classes that are matched as single rows.

A *masked* token matches nothing and only counts towards the size of its row. Profiles that are equal once their rare
tokens are masked are *equivalent*: they all have the same score against any other row, and every pair of them has the
same score. An *equivalence class* therefore needs one comparison per neighbour plus one within the class, regardless
of its size. Reports that only count or rank pairs, or traverse links, operate on these classes.

Classes are built from the ranked profiles of the similarity join. Ranking drops tokens that are unique within their
block, which does not affect scores, and sorts n-grams rarest first, so masking just removes a prefix. Shared tokens
are also masked when that merges a large cluster. The few pairs that share a masked token score higher than their
classes, so they are scored individually as *corrections*. A profile outside any cluster is a singleton class.
All results remain exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from namesake.functions.grams import dice_from_counts
from namesake.graph.blocks import symmetrize_edges
from namesake.graph.paths import shortest_path_tree
from namesake.operators.joins import (
    balanced_lookup,
    bucket_join,
    with_columns_no_pushdown,
    find_skewed_buckets,
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    lookup_pair_columns,
    prefilter_by_keys,
    salted_lookup_join,
)
from namesake.operators.numbering import top_n_per_group
from namesake.operators.profiles import (
    Profiles,
    DuplicateMembers,
    count_unordered_pairs,
)
from namesake.operators.scoring import Scoring
from namesake.operators.signatures import (
    min_rank_for_frequency,
    min_frequency_for_rank,
    mask_tokens_below_rank,
    per_field_coefficients,
)
from namesake.operators.similarity import (
    PROFILES_PER_TASK,
    SIGNATURES_PER_TASK,
    STRIPE_ROWS,
    SimilarityJoin,
)
from namesake.runtime import checkpoint, compute_task_count, checkpoint_to_parquet

# Minimum number of comparisons saved per profile to form a class. A correction costs two comparisons.
LEAST_SAVING = 32
# Dice coefficient of two members of a class, which share all of their unmasked n-grams.
_INTRA_CLASS_DICE = "size(array_distinct({0}_grams)) / {0}_size"
_BOTH_SINGLETONS = "twins1 = 1 AND twins2 = 1"


@dataclass(frozen=True)
class EquivalenceClasses:
    """Equivalence classes of the ``distinct`` profiles. Profiles that differ in an extra column never share a class.

    If ``ranking``, a self-join of these profiles, is given, its token ranks are reused and its carried columns are
    the extra columns.
    """

    distinct: DataFrame
    scoring: Scoring
    ranking: SimilarityJoin | None = None

    @classmethod
    def of(cls, profiles: Profiles, threshold: float) -> EquivalenceClasses:
        """Build the classes of ``profiles`` at any ``threshold``, reusing the token ranks of their other searches."""
        return cls(profiles.distinct, profiles.scoring.at(threshold), profiles.join)

    def apart_by(self, labels: DataFrame, **defaults: Column) -> EquivalenceClasses:
        """Split the classes by materialized ``labels``, joined on ``id``. Missing labels are null or ``defaults``."""
        label_columns = [name for name in labels.columns if name != "id"]
        filled_labels = {
            name: coalesce(name, value) for name, value in defaults.items()
        }
        labelled = checkpoint_to_parquet(
            balanced_lookup(self._join.ranked, labels, "id").withColumns(filled_labels)
        )
        return EquivalenceClasses(
            self.distinct,
            self.scoring,
            self._join.among(labelled, [*self._join.carried, *label_columns]),
        )

    @cached_property
    def _join(self) -> SimilarityJoin:
        return (self.ranking or SimilarityJoin.within(self.distinct, self.scoring)).at(
            self.scoring.threshold
        )

    @cached_property
    def _shared_columns(self) -> list[str]:
        return [name for name in self._join.carried if name not in ("id", "copies")]

    @property
    def _keys(self) -> str:
        return f"concat({', '.join(f'{name}_keys' for name in self.scoring.names)})"

    def _trials(self) -> DataFrame:
        """Return each candidate ``limit`` (lowest unmasked rank) that may be worth its ``cost``, with its ``shape``.

        The shape is a 128-bit hash of everything the members of a class have in common. Every member contains the
        token at the limit, so that token's frequency bounds the class size. A profile therefore has few candidates,
        and none unless every field has a frequent token.
        """
        fields = self.scoring.names
        min_limit = min_rank_for_frequency(LEAST_SAVING)
        max_limit = f"array_min(array({', '.join(f'element_at({name}_keys, -1)' for name in fields)}))"
        eligible = self._join.ranked.filter(f"{max_limit} >= {min_limit}").selectExpr(
            "*", f"sort_array({self._keys}) AS keys"
        )
        max_class_size = min_frequency_for_rank("limit", levels_up=1)
        last_masked_frequency = min_frequency_for_rank("get(keys, skipped - 1)")
        candidates = eligible.selectExpr(
            "*", "posexplode(keys) AS (skipped, limit)"
        ).filter(
            f"limit BETWEEN {min_limit} AND {max_limit} AND (skipped = 0 OR {max_class_size} > 2 * {last_masked_frequency})"
        )
        cost = expr(
            f"aggregate(slice(keys, 1, skipped), 0D, (pairs, key) -> pairs + {min_frequency_for_rank('key')} - 1)"
        )
        viable = with_columns_no_pushdown(candidates, cost=cost).filter(
            f"{max_class_size} - 2 * cost >= {LEAST_SAVING}"
        )
        masked = mask_tokens_below_rank(viable, fields, "limit")
        members_match = self.scoring.accepts(
            per_field_coefficients(self.scoring, fields, _INTRA_CLASS_DICE)
        )
        gram_columns = [
            f"{name}_{suffix}" for name in fields for suffix in ("size", "grams")
        ]
        shared_json = to_json(struct("block", *self._shared_columns))
        class_hash = struct(
            *(
                xxhash64(lit(seed), shared_json, *gram_columns).alias(seed)
                for seed in ("first", "second")
            )
        )
        valid = masked.filter(members_match | expr("skipped = 0"))
        return valid.select("id", "copies", "limit", "cost", class_hash.alias("shape"))

    @cached_property
    def _crowded(self) -> DataFrame:
        """Profiles in non-singleton classes, with their ``limit``, ``class`` and class-level counts.

        The counts are of profiles (``twins``), rows and exact-duplicate pairs. Each profile uses the limit that
        maximizes its class size minus the cost of corrections.
        """
        candidates = checkpoint(self._trials())
        class_sizes = checkpoint(
            candidates.groupBy("shape").count().filter(f"count >= {LEAST_SAVING}")
        )
        savings = balanced_lookup(
            candidates, class_sizes, "shape", "inner", ["id"]
        ).selectExpr("*", "count - 2 * cost AS saving")
        best_candidate = expr("max(struct(saving, limit, shape, copies)) AS best")
        assignments = checkpoint(
            savings.filter(f"saving >= {LEAST_SAVING}")
            .groupBy("id")
            .agg(best_candidate)
            .select("id", "best.*")
        )
        classes = assignments.groupBy("shape").agg(
            F.min("id").alias("class"),
            F.count("*").alias("twins"),
            F.sum("copies").alias("rows"),
            F.sum(count_unordered_pairs("copies")).alias("equal_pairs"),
        )
        classes = checkpoint(classes.filter("twins > 1"))
        profiles = assignments.select("id", "limit", "shape")
        hot_keys = find_hot_keys(classes, "shape", "twins")
        return checkpoint_to_parquet(
            lookup_join(profiles, classes, "shape", "inner", hot_keys).drop("shape")
        )

    @cached_property
    def _crowded_count(self) -> int:
        return self._crowded.count()

    @cached_property
    def _masked(self) -> DataFrame:
        """Ranked rows of the :attr:`_crowded` profiles after masking, with the masked keys in ``hidden``."""
        ranked = prefilter_by_keys(
            self._join.ranked, self._crowded, ["id"], self._crowded_count
        )
        member_rows = balanced_lookup(
            ranked, self._crowded, "id", "inner", count=self._crowded_count
        )
        member_rows = member_rows.selectExpr(
            "*", f"filter({self._keys}, key -> key < limit) AS hidden"
        )
        return checkpoint_to_parquet(
            mask_tokens_below_rank(member_rows, self.scoring.names, "limit")
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """The masked, ranked row of each class's first profile, with its counts of members (``twins``) and ``rows``."""
        singletons = self._join.ranked.withColumns(
            {"twins": lit(1).cast("long"), "rows": col("copies")}
        )
        if not self._crowded_count:
            return singletons
        singletons = balanced_lookup(
            singletons,
            self._crowded.select("id"),
            "id",
            "left_anti",
            count=self._crowded_count,
        )
        classes = singletons.union(
            self._masked.filter("id = class").select(*singletons.columns)
        )
        return (
            classes
            if fits_broadcast(self._crowded_count)
            else checkpoint_to_parquet(classes)
        )

    @cached_property
    def members(self) -> DataFrame:
        """Mapping from each profile in a non-singleton class (``member``) to its class ``id`` and size (``copies``)."""
        return self._crowded.selectExpr(
            "id AS member", "class AS id", "twins AS copies"
        )

    @cached_property
    def _corrections(self) -> DataFrame | None:
        """Matching pairs of profiles that share a masked token, or ``None`` if there cannot be any.

        ``class_score`` is the score of their classes if those match too, in which case the rows are already counted.
        """
        if (
            not self._crowded_count
            or (
                masked_keys := self._masked.selectExpr(
                    "id", "explode(hidden) AS bucket"
                )
            ).isEmpty()
        ):
            return None
        fields = self.scoring.names
        ranked = self._join.ranked
        all_keys = ranked.selectExpr("id", f"explode({self._keys}) AS bucket")
        lookup_keys = masked_keys.select("bucket").distinct()
        postings = checkpoint(
            balanced_lookup(
                all_keys, checkpoint(lookup_keys), "bucket", "left_semi", salt_by=["id"]
            )
        )
        posting_count = postings.count()
        skewed = find_skewed_buckets(masked_keys, postings, STRIPE_ROWS)
        num_tasks = compute_task_count(
            ranked.sparkSession, posting_count, SIGNATURES_PER_TASK
        )
        candidates = bucket_join(
            masked_keys, postings, expr("id1 != id2"), num_tasks, skewed
        )
        pair_ids = checkpoint(
            candidates.selectExpr(
                "least(id1, id2) AS id1", "greatest(id1, id2) AS id2"
            ).distinct()
        )
        unmasked_grams = self._masked.selectExpr(
            "id", *(f"{name}_grams AS {name}_kept" for name in fields)
        )
        filled_grams = {
            f"{name}_kept": coalesce(f"{name}_kept", f"{name}_grams") for name in fields
        }
        profiles = checkpoint_to_parquet(
            prefilter_by_keys(ranked, postings, ["id"], posting_count)
            .join(unmasked_grams, "id", "left")
            .withColumns(filled_grams)
        )
        masked_dice_by_name = {f"masked_{name}": _dice(name, "kept") for name in fields}
        # These pairs can far outnumber the profiles, and each is shuffled with the n-grams of one profile.
        pairs = lookup_pair_columns(
            pair_ids,
            profiles,
            "id",
            tasks=compute_task_count(
                ranked.sparkSession, pair_ids.count(), PROFILES_PER_TASK
            ),
        )
        scored_pairs = with_columns_no_pushdown(pairs, **masked_dice_by_name)
        masked_dice = list(map(col, masked_dice_by_name))
        return checkpoint_to_parquet(
            self.scoring.keep_accepted(
                scored_pairs, [_dice(name, "grams") for name in fields]
            ).select(
                col("block1").alias("block"),
                *(
                    f"{name}{suffix}"
                    for name in ("id", *self._shared_columns)
                    for suffix in (1, 2)
                ),
                "score",
                when(
                    self.scoring.accepts(masked_dice), self.scoring.score(masked_dice)
                ).alias("class_score"),
                expr("copies1 * copies2 AS rows"),
            )
        )

    def links(self, across: str | None = None) -> DataFrame:
        """Return the matching class pairs and the corrections, each with the number of row ``pairs`` it contributes.

        A class is paired with itself if its members match each other. Corrections have a null ``twins1``. If ``across``
        names one of the extra columns, only classes and profiles that differ in that column are paired.
        """
        scoring = self.scoring
        carried = ["id", "twins", "rows", *self._shared_columns]
        join = self._join.among(self._classes, carried)
        links = (join.pairs_across(across) if across else join.pairs()).withColumn(
            "pairs", expr("rows1 * rows2")
        )
        if self._crowded_count and not across:
            coefficients = per_field_coefficients(
                scoring, scoring.names, _INTRA_CLASS_DICE
            )
            intra_class_links = scoring.keep_accepted(
                self._masked.filter("id = class"), coefficients
            ).withColumns(
                {
                    **{
                        f"{name}{suffix}": col(name)
                        for name in carried
                        for suffix in (1, 2)
                    },
                    "pairs": count_unordered_pairs("rows") - col("equal_pairs"),
                }
            )
            links = links.union(intra_class_links.select(*links.columns))
        if self._corrections is None:
            return links
        corrections = self._corrections.filter(
            f"{across}1 != {across}2" if across else "true"
        )
        correction_links = corrections.withColumn(
            "pairs", expr("IF(class_score IS NULL, rows, 0)")
        ).drop("class_score", "rows")
        return links.unionByName(correction_links, allowMissingColumns=True)

    def scores(self, links: DataFrame) -> DataFrame:
        """Return ``block``, ``score`` and ``pairs`` for the row pairs in ``links`` and those among exact duplicates."""
        duplicates = self.distinct.filter("copies > 1")
        duplicate_scores = duplicates.select(
            "block", lit(self.scoring.top_score), count_unordered_pairs("copies")
        )
        scores = (
            _filter_class_links(links)
            .select("block", "score", "pairs")
            .union(duplicate_scores)
        )
        if self._corrections is None:
            return scores
        adjustments = self._corrections.selectExpr(
            "block", "stack(2, score, rows, class_score, -rows)"
        )
        return (
            scores.union(adjustments)
            .groupBy("block", "score")
            .agg(F.sum("pairs").alias("pairs"))
            .filter("pairs > 0")
        )

    def best_neighbours(self, links: DataFrame, count: int) -> DataFrame:
        """Return each profile's top ``count`` matches as ``id``, ``neighbour``, ``score``. Smaller ids win ties."""
        # Keep one extra per class, since the top matches may include the profile itself.
        by_score = [desc("score"), "neighbour"]
        top_classes = checkpoint(
            top_n_per_group(
                _to_directed_links(links), ["id1"], [desc("score"), "id"], count + 1
            )
        )
        top_neighbours = top_n_per_group(
            _redirect_to_hubs(top_classes, self._firsts(count + 1)),
            ["id1"],
            by_score,
            count + 1,
        )
        scores = (
            self._from_members(top_neighbours)
            .groupBy("id", "neighbour")
            .agg(F.max("score").alias("score"))
        )
        return top_n_per_group(scores, ["id"], by_score, count).drop("place")

    def thinned(self, links: DataFrame, count: int) -> DataFrame:
        """Return the corrections and the links ``id1 < id2`` with an endpoint among the first ``count`` of its class.

        A count of 1 preserves connectivity. With 2, a returned link that was on a cycle is still on one.
        """
        return self._through(links, self._firsts(count))

    def path_tree(self, links: DataFrame) -> DataFrame:
        """Return the :func:`~namesake.graph.paths.shortest_path_tree` of all links between profiles.

        Shortest paths only leave a class through the member closest to the root. That is its first member, unless
        corrections bring another one closer. Such members are added as hubs with all their links until convergence.
        """
        hubs = self._firsts(1)
        while True:
            tree = shortest_path_tree(checkpoint_to_parquet(self._through(links, hubs)))
            if self._corrections is None:
                return tree
            tree = checkpoint_to_parquet(tree)
            member_hops = self.members.join(
                tree.selectExpr("id AS member", "hops"), "member", "left"
            )
            closest_members = member_hops.groupBy("id").agg(
                expr("min_by(member, struct(coalesce(hops, 0), member)) AS member")
            )
            new_hubs = checkpoint_to_parquet(closest_members.subtract(hubs))
            if new_hubs.isEmpty():
                return tree
            hubs = checkpoint_to_parquet(hubs.union(new_hubs))

    def _firsts(self, count: int) -> DataFrame:
        return top_n_per_group(self.members, ["id"], ["member"], count).select(
            "id", "member"
        )

    def _through(self, links: DataFrame, hubs: DataFrame) -> DataFrame:
        """Expand class links to profile links via ``hubs``. Links between singletons need no correction or change."""
        singleton_links = links.filter(_BOTH_SINGLETONS).select(
            "block", "id1", "id2", "score"
        )
        if not self._crowded_count:
            return singleton_links
        endpoints = least("id", "neighbour").alias("id1"), greatest(
            "id", "neighbour"
        ).alias("id2")
        edges = self._from_members(
            _redirect_to_hubs(
                _to_directed_links(links.filter(f"NOT ({_BOTH_SINGLETONS})")), hubs
            )
        )
        return singleton_links.union(
            edges.groupBy("block", *endpoints).agg(F.max("score").alias("score"))
        )

    def _from_members(self, class_edges: DataFrame) -> DataFrame:
        """Return an edge from each member of class ``id1`` to ``neighbour``, plus corrections in both directions."""
        edges = (
            DuplicateMembers(self.members)
            .expand(class_edges, 1)
            .selectExpr("member1 AS id", "neighbour", "block", "score")
        )
        edges = edges.filter("id != neighbour")
        return (
            edges
            if self._corrections is None
            else edges.union(symmetrize_edges(self._corrections, "block", "score"))
        )


def _dice(field: str, grams_suffix: str) -> Column:
    intersection_size = size(
        array_intersect(f"{field}_{grams_suffix}1", f"{field}_{grams_suffix}2")
    )
    return dice_from_counts(
        intersection_size, col(f"{field}_size1"), col(f"{field}_size2")
    )


def _filter_class_links(links: DataFrame) -> DataFrame:
    return links.filter("twins1 IS NOT NULL")


def _to_directed_links(links: DataFrame) -> DataFrame:
    """Return a directed link from each class ``id1``, of size ``copies1``, to each linked class ``id``."""
    directions = (
        f"struct(id{suffix} AS id1, twins{suffix} AS copies1, id{3 - suffix} AS id)"
        for suffix in (1, 2)
    )
    both_directions = (
        f"inline(slice(array({', '.join(directions)}), 1, IF(id1 = id2, 1, 2)))"
    )
    return _filter_class_links(links).selectExpr(both_directions, "block", "score")


def _redirect_to_hubs(directed_links: DataFrame, hubs: DataFrame) -> DataFrame:
    return salted_lookup_join(directed_links, hubs, "id").withColumn(
        "neighbour", coalesce("member", "id")
    )
