"""Queries for pairwise applicant similarity and the cost of candidate generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesake.indexes.records import RecordIndex
from namesake.operators import blocking, matching
from namesake.operators.minhash import find_approximate_links
from namesake.operators.profiles import DuplicateMembers
from namesake.operators.rules import COUNTRY_RULE, GRAPH_RULE, GREEDY_RULE
from namesake.sources.stores import Export
from namesake.sources.warehouse import Warehouse
from namesake.tables import APPLICANT, FLAT_APPLICANT, SIMILARITY


def zone_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the applicants and possible pairs in each zone (a block keyed by state and country)."""
    return blocking.compute_block_sizes(Export(spark, folder).read(APPLICANT)).select(
        "block.*", "applicant_count", "pair_count"
    )


def zone_gram_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidate pairs generated by each name or address n-gram shared within a zone."""
    gram_counts = blocking.count_block_gram_pairs(Export(spark, folder).read(APPLICANT))
    return gram_counts.select(
        "block.*", "gram_kind", "gram", "applicant_count", "pair_count"
    )


def approx_hot_grams(spark: SparkSession, folder: str) -> DataFrame:
    """Find n-grams in at least 0.5% of applicants. They carry little signal but generate most candidate pairs."""
    return blocking.find_frequent_grams(Export(spark, folder).read(APPLICANT))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate similarity score quantiles per country, to check whether one threshold suits all countries."""
    return blocking.score_quantiles(Export(spark, folder).read(APPLICANT))


def applicant_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the similarity table: same-zone pairs above the minimum score on both name and address."""
    target = Warehouse.scratch(spark)
    target.overwrite(
        SIMILARITY,
        matching.build_similarity_table(Export(spark, folder).read(APPLICANT)),
    )
    return target.read(SIMILARITY)


def legacy_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy similarity table, which keeps empty tokens and scores NaN when both rows lack a field."""
    return matching.build_legacy_similarity_table(Export(spark, folder).read(APPLICANT))


def similarity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the pairs that meet the match threshold. This is much cheaper than computing all similarities."""
    return matching.score_pairs(
        Export(spark, folder).read(APPLICANT), GRAPH_RULE
    ).withColumnRenamed("score", "value")


def approx_similarity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs that meet the match threshold using MinHash. Scores are exact, but a few pairs may be missed."""
    profiles = GRAPH_RULE.profile(Export(spark, folder).read(APPLICANT))
    pairs = DuplicateMembers(profiles.members).expand_both(
        profiles.with_self_pairs(find_approximate_links(profiles))
    )
    return pairs.selectExpr(*matching.APPLICANT_ID_EXPRS, "score AS value")


def zone_gate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score pairs of flat rows with the greedy deduplication rule, blocking on country and state."""
    return matching.score_pairs(
        Export(spark, folder).read(FLAT_APPLICANT), GREEDY_RULE.at(0)
    )


def country_gate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score pairs of flat rows, blocking on country and, for US rows only, on state."""
    return matching.score_pairs(
        Export(spark, folder).read(FLAT_APPLICANT), COUNTRY_RULE.at(0)
    )


def contact_aware_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country-blocked scores, boosted for pairs with similar contact names."""
    return matching.compute_contact_aware_scores(
        Export(spark, folder).read(FLAT_APPLICANT)
    )


def find_similar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of all rows similar to each flat row, including the row itself."""
    return matching.collect_similar_ids(Export(spark, folder).read(FLAT_APPLICANT))


def lookup_similar_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full records scoring above 0.5 against each flat row, favouring recall for manual review."""
    flat_applicants = Export(spark, folder).read(FLAT_APPLICANT)
    matches = (
        RecordIndex(Warehouse.scratch(spark))
        .build(flat_applicants)
        .look_up(flat_applicants.select("applicantid"), threshold=0.5)
    )
    address_columns = (
        "street1",
        "street2",
        "city",
        "state",
        "zipcode",
        "postalcode",
        "countrycode",
    )
    return matches.select(
        "probe_id", "score", "applicantid", "applicant", "contact", *address_columns
    )


def top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three matches for each applicant as suggestions for manual review."""
    return matching.find_top_matches(Export(spark, folder).read(APPLICANT))


def cross_zone_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicates that blocking misses because their state or country is missing or incorrect."""
    return matching.find_cross_zone_matches(Export(spark, folder).read(APPLICANT))


def rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs matched by exactly one of the graph and greedy rules, for review before switching rules."""
    return matching.find_rule_disagreements(Export(spark, folder).read(APPLICANT))


def rarity_weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore similar pairs with IDF weights so that common n-grams contribute less."""
    return matching.compute_idf_weighted_scores(Export(spark, folder).read(APPLICANT))
