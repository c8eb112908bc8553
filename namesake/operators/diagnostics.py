"""Entity resolution diagnostics: summary statistics, cluster cohesion and candidates for manual review."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from namesake.graph.bridges import find_bridges
from namesake.graph.components import connected_components
from namesake.operators.blocking import compute_block_sizes
from namesake.operators.companies import MatchGraph
from namesake.operators.joins import lookup_join, lookup_pair_columns
from namesake.operators.profiles import count_unordered_pairs
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.operators.twins import EquivalenceClasses
from namesake.runtime import checkpoint, run_concurrently


def summarize_resolution(
    applicants: DataFrame, scores: DataFrame, labels: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return resolution metrics as a single row. ``scores`` holds each ``score`` and its number of ``pairs``."""
    is_link = rule.scoring.passes_threshold(col("score"))
    metric_dfs = [
        compute_block_sizes(applicants, rule).selectExpr(
            "applicant_count", "1 AS zone_count", "pair_count"
        ),
        scores.select(
            col("pairs").alias("similarity_count"),
            when(is_link, col("pairs")).alias("edge_count"),
        ),
        labels.filter("applicantid = uapplicantid").selectExpr("1 AS component_count"),
    ]
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns)
    )


def compute_resolution_counts(
    applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Compute resolution metrics, counting pairs of duplicate or equivalent profiles without materializing them."""
    profiles = rule.profile(applicants)
    classes = EquivalenceClasses.of(profiles, 0)
    scores, labels = run_concurrently(
        applicants.sparkSession,
        lambda: classes.scores(classes.links()),
        lambda: MatchGraph.connecting(profiles).labels,
    )
    return summarize_resolution(applicants, scores, labels, rule)


def sweep_thresholds(
    applicants: DataFrame,
    threshold_pcts: Sequence[int] = (50, 60, 70, 80, 90, 100),
    rule: MatchRule = GRAPH_RULE,
) -> DataFrame:
    """Count links and companies at each threshold. Pairs are scored once and all graphs are processed together."""
    profiles = rule.profile(applicants)
    thresholds = explode(lit(list(threshold_pcts))).alias("graph")
    is_link = rule.scoring.passes_threshold(col("score"), col("graph") / 100)
    classes = EquivalenceClasses(
        profiles.distinct, rule.scoring.at(min(threshold_pcts) / 100)
    )
    links = checkpoint(classes.links())
    self_loops = profiles.distinct.filter("copies > 1").select(
        "block", "id", "id", lit(rule.scoring.top_score)
    )
    edges = (
        checkpoint(classes.thinned(links, 1).union(self_loops))
        .select("*", thresholds)
        .filter(is_link)
    )
    pair_counts = classes.scores(links).select("*", thresholds).filter(is_link)
    members = connected_components(edges).join(
        profiles.distinct.select("id", "copies"), "id", "left"
    )
    component_sizes = members.groupBy("graph", "component").agg(
        F.sum("copies").alias("size")
    )
    component_stats = component_sizes.groupBy("graph").agg(
        count("*").alias("merged_components"),
        F.max("size").alias("largest_component"),
        F.sum("size").alias("members"),
    )
    return (
        applicants.agg(count("*").alias("applicants"))
        .select("applicants", thresholds)
        .join(
            pair_counts.groupBy("graph").agg(F.sum("pairs").alias("edge_count")),
            "graph",
            "left",
        )
        .join(component_stats, "graph", "left")
        .fillna(0)
        .selectExpr(
            "graph AS threshold_pct",
            "edge_count",
            "applicants - members + merged_components AS component_count",
            "merged_components",
            "greatest(largest_component, least(applicants, 1)) AS largest_component",
        )
    )


def find_near_misses(
    applicants: DataFrame,
    requests: DataFrame,
    min_score: float = 0.5,
    rule: MatchRule = GRAPH_RULE,
) -> DataFrame:
    """Find company pairs with applicants scoring at least ``min_score``, with their best pair and request count."""
    graph = MatchGraph.connecting(rule.profile(applicants))
    classes = EquivalenceClasses.of(graph.profiles, min_score).apart_by(
        graph.components, component=col("id")
    )
    pairs = classes.links(across="component")
    company_pair = (
        least("component1", "component2").alias("uapplicantid1"),
        greatest("component1", "component2").alias("uapplicantid2"),
    )
    # A class id is its smallest member id, so a pair of class ids is also the smallest applicant pair between them.
    best_pair = expr("min(struct(-score AS cost, id1, id2)) AS best")
    near_misses = checkpoint(
        pairs.groupBy(*company_pair).agg(F.sum("pairs").alias("pair_count"), best_pair)
    )
    per_applicant = (
        requests.groupBy("applicantid").count().join(graph.labels, "applicantid")
    )
    request_counts = checkpoint(
        per_applicant.groupBy("uapplicantid").agg(F.sum("count").alias("requests"))
    )
    return lookup_pair_columns(
        near_misses, request_counts, "uapplicantid", "left"
    ).selectExpr(
        "uapplicantid1",
        "uapplicantid2",
        "pair_count",
        "-best.cost AS best_value",
        "best.id1 AS applicantid1",
        "best.id2 AS applicantid2",
        "coalesce(requests1, 0) + coalesce(requests2, 0) AS request_count",
    )


def compute_cohesion(applicants: DataFrame, rule: MatchRule = GRAPH_RULE) -> DataFrame:
    """Compute link count, density, link strength and unscored pair count for each company with multiple applicants."""
    profiles = rule.profile(applicants)
    graph = MatchGraph.connecting(profiles)
    # Low-scoring pairs only matter within a company, so use the company id as the blocking key.
    members = lookup_join(profiles.distinct, graph.components, "id").filter(
        "component IS NOT NULL OR copies > 1"
    )
    members = checkpoint(
        members.withColumn("block", coalesce("component", "id")).drop("component")
    )
    classes = EquivalenceClasses(members, rule.scoring.at(0))
    pairs = classes.scores(classes.links()).withColumn(
        "is_link", rule.scoring.passes_threshold(col("score"))
    )
    score_stats = pairs.groupBy("block").agg(
        expr("sum(pairs) AS scored_pairs"),
        expr("sum(pairs) FILTER (WHERE is_link) AS edge_count"),
        expr("min(score) FILTER (WHERE is_link) AS weakest_edge"),
        expr("sum(score * pairs) FILTER (WHERE is_link) AS edge_sum"),
    )
    sizes = members.groupBy("block").agg(F.sum("copies").alias("member_count"))
    return (
        sizes.withColumn("all_pairs", count_unordered_pairs("member_count"))
        .join(score_stats, "block")
        .selectExpr(
            "block AS uapplicantid",
            "member_count",
            "edge_count",
            "edge_count / all_pairs AS density",
            "weakest_edge",
            "edge_sum / edge_count AS mean_edge",
            "all_pairs - scored_pairs AS unrelated_pairs",
        )
    )


def find_merge_paths(applicants: DataFrame, rule: MatchRule = GRAPH_RULE) -> DataFrame:
    """Find each applicant's shortest-path distance and next hop to its company's root (smallest ``applicantid``).

    Duplicates have the same distance as their profile, except that duplicates of the root are one hop from it.
    """
    profiles = rule.profile(applicants)
    classes = EquivalenceClasses(profiles.distinct, rule.scoring)
    paths = profiles.to_members(classes.path_tree(checkpoint(classes.links())))
    is_root_duplicate = expr("component IS NULL AND member != id")
    return paths.select(
        col("member").alias("applicantid"),
        coalesce("component", "id").alias("uapplicantid"),
        coalesce("hops", is_root_duplicate.cast("int")).alias("hops"),
        when(is_root_duplicate, col("id"))
        .otherwise(col("via"))
        .alias("via_applicantid"),
        when(is_root_duplicate, rule.scoring.top_score)
        .otherwise(col("score"))
        .alias("via_value"),
    )


def find_bridge_matches(graph: MatchGraph) -> DataFrame:
    """Find the links whose removal would split a company into two parts of at least two applicants each."""
    profiles = graph.profiles.distinct
    candidates = checkpoint(
        find_bridges(graph.links, profiles.selectExpr("id", "copies AS weight"))
    )
    # A link to a profile with duplicates represents several applicant links that lie on a cycle, so it is no bridge.
    bridges = lookup_pair_columns(
        candidates, profiles.filter("copies > 1").select("id"), "id", "left_anti"
    )
    return bridges.filter(least("side1", "side2") >= 2).toDF(
        "applicantid1",
        "applicantid2",
        "value",
        "uapplicantid",
        "side1_count",
        "side2_count",
    )
