"""Find and score similar applicants and contacts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count_distinct,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from namesake.functions.grams import dice, gram_set
from namesake.functions.tokens import contact_tokens
from namesake.operators.joins import (
    balanced_lookup,
    find_hot_keys,
    lookup_join,
    lookup_pair_columns,
    prefilter_by_keys,
    semi_join_keys,
    salted_lookup_join,
)
from namesake.operators.numbering import top_n_per_group
from namesake.operators.profiles import Profiles, DuplicateMembers
from namesake.operators.rules import (
    COUNTRY_RULE,
    GRAPH_RULE,
    GREEDY_RULE,
    LEGACY_GRAPH_RULE,
    MATCH_THRESHOLD,
    SIMILARITY_TYPE,
    MatchRule,
    no_blocking,
    same_zone,
)
from namesake.operators.scoring import Field, Scoring
from namesake.operators.similarity import SimilarityJoin
from namesake.operators.twins import EquivalenceClasses
from namesake.runtime import checkpoint, run_concurrently, checkpoint_to_parquet

# The weights of name, address and contact when the contact person is taken into account.
CONTACT_AWARE_SCORING = Scoring(
    (Field("name", 0.45), Field("address", 0.45), Field("contact", 0.1))
)
CONTACT_NAME_SCORING = Scoring(
    (Field("contact"),), threshold=0.7, threshold_inclusive=False
)

APPLICANT_ID_EXPRS = ("id1 AS applicantid1", "id2 AS applicantid2")

_WEIGHTED_DICE = """2 * aggregate(
    zip_with({0}_held1, {0}_holders1, (gram, holders) -> IF(array_contains({0}_held2, gram), {1}, 0D)),
    0D,
    (total, weight) -> total + weight
) / ({0}_total1 + {0}_total2)"""

Ids = DataFrame | Iterable[int] | int
"""A single id, an iterable of ids, or a DataFrame with ids in its first column."""


def score_pairs(applicants: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each pair ``applicantid1 < applicantid2`` that ``rule`` accepts, with Dice coefficients and ``score``.

    Use ``rule.at(0)`` to get all pairs that share a blocking key and meet the per-field minimums.
    """
    return (
        rule.profile(applicants)
        .row_pairs()
        .selectExpr(*APPLICANT_ID_EXPRS, "name_dice", "address_dice", "score")
    )


def build_similarity_table(
    applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Build the similarity table from all pairs that meet the per-field minimums, ignoring the score threshold."""
    return to_similarity_schema(rule.profile(applicants).row_pairs(0))


def to_similarity_schema(pairs: DataFrame) -> DataFrame:
    """Project scored row pairs onto the similarity table schema."""
    return pairs.selectExpr(
        *APPLICANT_ID_EXPRS, f"'{SIMILARITY_TYPE}' AS stype", "score AS value"
    )


def build_legacy_similarity_table(
    applicants: DataFrame, rule: MatchRule = LEGACY_GRAPH_RULE
) -> DataFrame:
    """Reproduce the legacy similarity table, including its tokenisation and NaN values.

    If a field has no tokens in either row, its coefficient is 0/0, which passes any per-field minimum. If the other
    field also passes, the pair is included with the value NaN. Such a pair never counts as a link.
    """
    profiles = rule.profile(applicants)
    field_names = rule.scoring.names
    is_empty = {name: size(name) == 0 for name in field_names}
    # Block on which fields are empty, and fill those fields with a placeholder token so that they match.
    filled = {
        name: when(is_empty[name], array(lit(""))).otherwise(col(name))
        for name in field_names
    }
    rows = profiles.without_tokens.withColumns(
        {"block": struct("block", *is_empty.values()), **filled}
    )
    nan_pairs = (
        Profiles(checkpoint(rows), rule.scoring)
        .row_pairs(0)
        .withColumn("score", lit(math.nan))
    )
    return to_similarity_schema(profiles.row_pairs(0)).union(
        to_similarity_schema(nan_pairs)
    )


def compare_pairs(
    pairs: DataFrame, applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Add ``same_block``, ``name_dice`` and ``address_dice`` to the given applicant pairs (``id1``, ``id2``)."""
    grams = rule.profile(applicants).rows.withColumns(
        {name: gram_set(name) for name in ("name", "address")}
    )
    joined = lookup_pair_columns(pairs, grams, "id")
    coefficients = (
        dice(f"{name}1", f"{name}2").alias(f"{name}_dice")
        for name in ("name", "address")
    )
    return joined.select(
        *pairs.columns, expr("block1 = block2 AS same_block"), *coefficients
    )


def compute_contact_aware_scores(
    flat_df: DataFrame, rule: MatchRule = COUNTRY_RULE
) -> DataFrame:
    """Score the pairs that meet the per-field minimums. ``contact`` similarity can raise a score but never lower it."""
    pairs = rule.profile_with_details(
        flat_df, contact=gram_set(contact_tokens())
    ).row_pairs(0)
    return pairs.withColumn("contact_dice", dice("contact1", "contact2")).select(
        *map(expr, APPLICANT_ID_EXPRS),
        col("score").alias("base_score"),
        "contact_dice",
        greatest("score", CONTACT_AWARE_SCORING.score()).alias("score"),
    )


def collect_similar_ids(
    applicants: DataFrame, rule: MatchRule = COUNTRY_RULE
) -> DataFrame:
    """Collect the sorted ids of each row's matches, including its own id if it has tokens.

    Each array is built once per profile and must fit in one row. :func:`score_pairs` returns the matches as pairs.
    """
    profiles = rule.profile(applicants)
    links, duplicates = profiles.beside_repeats(profiles.links)
    reverse_edge = (
        "struct(id2 AS id1, copies2 AS copies1, id1 AS id2, copies1 AS copies2)"
    )
    links = links.selectExpr(
        f"inline(array(struct(id1, copies1, id2, copies2), {reverse_edge}))"
    )
    neighbours = duplicates.expand(
        links.union(profiles.distinct.select("id", "copies", "id", "copies")), 2
    )
    ids_by_profile = neighbours.groupBy("id1", "copies1").agg(
        sort_array(collect_list("member2")).alias("similar_ids")
    )
    ids_by_applicant = duplicates.expand(ids_by_profile, 1).selectExpr(
        "member1 AS applicantid", "similar_ids"
    )
    all_rows = ids_by_applicant.union(
        profiles.without_tokens.selectExpr("id", "array()")
    )
    return all_rows.withColumn("similar_count", size("similar_ids").cast("long"))


def find_top_matches(
    applicants: DataFrame, count: int = 3, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Return each applicant's top ``count`` matches among the pairs that meet the per-field minimums.

    Self-matches are excluded and ties go to the smaller id. Only the lowest-id members of the applicant's own profile
    and of its top ``count`` neighbours need to be considered.
    """
    profiles = rule.profile(applicants)
    classes = EquivalenceClasses(profiles.distinct, rule.scoring.at(0))
    neighbours = classes.best_neighbours(classes.links(), count)
    self_pairs = profiles.distinct.filter("copies > 1").select(
        "id", "id", lit(rule.scoring.top_score)
    )
    first_members = top_n_per_group(
        profiles.members.filter("copies > 1"), ["id"], ["member"], count + 1
    )
    candidates = (
        salted_lookup_join(
            checkpoint(neighbours.union(self_pairs)),
            first_members.selectExpr("id AS neighbour", "member"),
            "neighbour",
        )
        .groupBy("id")
        .agg(
            expr(
                "sort_array(collect_list(struct(-score AS cost, coalesce(member, neighbour) AS id))) AS shortlist"
            )
        )
    )
    top_n_expr = f"posexplode(slice(filter(shortlist, other -> other.id != member), 1, {count})) AS (place, other)"
    return (
        profiles.to_members(candidates, "inner")
        .selectExpr("member", top_n_expr)
        .selectExpr(
            "member AS applicantid",
            "place + 1 AS match_rank",
            "other.id AS matchid",
            "-other.cost AS value",
        )
    )


def find_all_matches(
    probes: DataFrame,
    applicants: DataFrame,
    rule: MatchRule = COUNTRY_RULE,
    among_probes: bool = False,
) -> DataFrame:
    """Return ``probeid``, ``applicantid`` and ``score`` for every match between ``probes`` and ``applicants``.

    ``probes`` has the applicant schema and may be a subset of ``applicants``. With ``among_probes``, probes also match
    themselves and each other, and ids must be non-null and unique across both tables.
    """
    probe_profiles = rule.profile(probes)
    stored_profiles = rule.profile(applicants)
    if among_probes:
        probe_profiles = probe_profiles.keeping_members()
        pairs = _symmetric_pairs(probe_profiles, stored_profiles)
        target_members = probe_profiles.members.union(stored_profiles.members)
    else:
        pairs = SimilarityJoin.between(
            probe_profiles.distinct, stored_profiles.distinct, rule.scoring
        ).pairs()
        target_members = stored_profiles.members
    pairs = DuplicateMembers(target_members).expand(
        DuplicateMembers(probe_profiles.members).expand(pairs, 1), 2
    )
    return pairs.selectExpr("member1 AS probeid", "member2 AS applicantid", "score")


def _symmetric_pairs(probe_profiles: Profiles, stored_profiles: Profiles) -> DataFrame:
    """Pair each probe profile with itself and its matches in both inputs. Probe-probe pairs are scored only once."""
    sides = (
        profiles.distinct.withColumn("is_probe", lit(profiles is probe_profiles))
        for profiles in (probe_profiles, stored_profiles)
    )
    # A probe is ranked once but read by both sides of the join, so it counts twice towards the size of a task.
    links = (
        SimilarityJoin.between(*sides, probe_profiles.scoring, among_probes=True)
        .spread(2)
        .pairs()
    )
    forward_edge = "struct(id1, copies1, id2, copies2)"
    reverse_edge = (
        "struct(id2 AS id1, copies2 AS copies1, id1 AS id2, copies1 AS copies2)"
    )
    directed = links.selectExpr(
        f"inline(IF(is_probe2, array({forward_edge}, {reverse_edge}), array({forward_edge})))",
        "score",
    )
    return directed.union(
        probe_profiles.distinct.select(
            "id", "copies", "id", "copies", lit(probe_profiles.scoring.top_score)
        )
    )


def to_id_df(spark: SparkSession, ids: Ids) -> DataFrame:
    if not isinstance(ids, DataFrame):
        ids = spark.createDataFrame(
            pa.table(
                {"id": pa.array([ids] if isinstance(ids, int) else ids, pa.int64())}
            )
        )
    return ids.select(ids[0].alias("applicantid"))


def lookup_similar(
    applicants: DataFrame,
    ids: Ids,
    threshold: float = MATCH_THRESHOLD,
    rule: MatchRule = COUNTRY_RULE,
) -> DataFrame:
    """Return ``probe_id``, ``score`` and the full applicant row for each match of ``ids`` above ``threshold``.

    Matches come from :func:`find_all_matches`. A row with tokens matches itself. Unknown ids are ignored and repeated
    ids are deduplicated. Rows outside the probes' blocks are filtered out at scan time; a
    :class:`~namesake.indexes.records.RecordIndex` avoids reading them at all.
    """
    if threshold < 0:
        raise ValueError("Every pair of rows scores above a negative threshold.")
    probes = checkpoint(
        balanced_lookup(
            applicants,
            to_id_df(applicants.sparkSession, ids),
            "applicantid",
            "left_semi",
        )
    )
    if threshold >= rule.scoring.top_score:
        return probes.limit(0).selectExpr("applicantid AS probe_id", "1D AS score", "*")
    candidates = _filter_to_blocks(applicants, probes.select(rule.gate()), rule)
    among_probes = _should_exclude_probes(probes, candidates)
    targets = _exclude_probes(candidates, probes) if among_probes else candidates
    matches = checkpoint(
        find_all_matches(probes, targets, rule.at(threshold), among_probes)
    )
    matched_rows = salted_lookup_join(matches, candidates, "applicantid", "inner")
    return matched_rows.selectExpr("probeid AS probe_id", "score", *applicants.columns)


def _should_exclude_probes(probes: DataFrame, applicants: DataFrame) -> bool:
    """Return whether probe ids are unique and excluding the probes from ``applicants`` shuffles fewer rows overall."""
    count = probes.count()
    return (
        2 * count > applicants.count()
        and probes.agg(count_distinct("applicantid")).first()[0] == count
    )


def _exclude_probes(applicants: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the ``applicants`` not in ``probes``, shuffling little more than the ids of the excluded rows."""
    ids = checkpoint(
        lookup_join(
            applicants.select("applicantid"),
            probes.select("applicantid"),
            "applicantid",
            "left_anti",
        )
    )
    count = ids.count()
    return (
        checkpoint(semi_join_keys(applicants, ids, "applicantid", (), count))
        if count
        else applicants.limit(0)
    )


def _filter_to_blocks(
    applicants: DataFrame, blocks: DataFrame, rule: MatchRule
) -> DataFrame:
    block_keys = checkpoint(blocks.toDF("_block").distinct())
    return prefilter_by_keys(
        applicants.withColumn("_block", rule.gate()), block_keys, ["_block"]
    ).drop("_block")


def make_scan_fetcher(
    applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> Callable[[DataFrame, Scoring], DataFrame]:
    """Return a fetcher that profiles all ``applicants`` in the probes' blocks, for one-off searches with no index."""
    return lambda probes, _: rule.profile(
        _filter_to_blocks(applicants, probes.select("block"), rule)
    ).distinct


def find_best_matches(
    probes: DataFrame,
    key: str,
    fetch_candidates: Callable[[DataFrame, Scoring], DataFrame],
    rule: MatchRule = GRAPH_RULE,
) -> DataFrame:
    """Return, per probe ``key``, the number of stored ``matches`` and the best match's ``applicantid`` and ``value``.

    ``fetch_candidates`` returns the stored profiles that may match the given ones, and must use the same ``rule``.
    Ties go to the smaller id. ``applicantid`` and ``value`` are null if there is no match.
    """
    probe_profiles = rule.profile(probes.withColumn("applicantid", col(key)))
    candidates = fetch_candidates(probe_profiles.distinct, rule.scoring)
    pairs = SimilarityJoin.between(
        probe_profiles.distinct, candidates, rule.scoring
    ).pairs()
    best_matches = pairs.groupBy(col("id1").alias("id")).agg(
        F.sum("copies2").alias("matches"),
        expr("min_by(id2, struct(-score, id2)) AS applicantid"),
        F.max("score").alias("value"),
    )
    return probe_profiles.to_members(best_matches).selectExpr(
        f"member AS {key}", "coalesce(matches, 0) AS matches", "applicantid", "value"
    )


def find_cross_zone_matches(
    applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Return the pairs that would match without zone blocking, labelled by whether state, country or both differ."""
    profiles = rule.within(no_blocking).profile(applicants, zone=same_zone())
    differs_in = """
        CASE WHEN zone1.countrycode <=> zone2.countrycode THEN 'state'
             WHEN zone1.state <=> zone2.state THEN 'country'
             ELSE 'both' END AS differs_in"""
    pairs = DuplicateMembers(profiles.members).expand_both(
        profiles.links().filter("zone1 != zone2")
    )
    return pairs.selectExpr(*APPLICANT_ID_EXPRS, "score AS value", differs_in)


def find_rule_disagreements(applicants: DataFrame) -> DataFrame:
    """Return the pairs matched by exactly one of the graph and greedy rules, with the score under each rule."""
    rules = {"graph": GRAPH_RULE, "greedy": GREEDY_RULE}
    # Deduplicate on the tokens of both rules, so that profile ids are shared and the rules' pairs can be compared.
    tokens_by_rule = array(
        *(
            struct(
                rule.name_tokens().alias("name"), rule.address_tokens().alias("address")
            )
            for rule in rules.values()
        )
    )
    rows = applicants.select(
        col("applicantid").alias("id"),
        same_zone().alias("block"),
        tokens_by_rule.alias("readings"),
    )
    profiles = Profiles(rows, Scoring((Field("readings"),)))
    jobs = (
        partial(_matched_id_pairs, profiles.distinct, *indexed_rule)
        for indexed_rule in enumerate(rules.values())
    )
    matched = DataFrame.union(*run_concurrently(applicants.sparkSession, *jobs))
    rule_counts = matched.groupBy("id1", "id2").agg(
        F.count("*").alias("rules"), F.min("reading").alias("reading")
    )
    disagreements = checkpoint(rule_counts.filter("rules = 1"))
    pair_profiles = prefilter_by_keys(
        profiles.distinct,
        disagreements.selectExpr("explode(array(id1, id2)) AS id"),
        ["id"],
    )
    pairs = lookup_pair_columns(disagreements, pair_profiles.drop("block"), "id")
    for rule_index, (label, rule) in enumerate(rules.items()):
        left, right = (col(f"readings{side}")[rule_index] for side in (1, 2))
        coefficients = [
            dice(gram_set(left[name]), gram_set(right[name]))
            for name in rule.scoring.names
        ]
        score = when(
            rule.scoring.passes_floors(coefficients), rule.scoring.score(coefficients)
        ).otherwise(0.0)
        pairs = pairs.withColumn(f"{label}_score", score)
    pairs = DuplicateMembers(profiles.members).expand_both(
        pairs.withColumn("matched_by", lit(list(rules))[col("reading")])
    )
    return pairs.selectExpr(
        *APPLICANT_ID_EXPRS, "graph_score", "greedy_score", "matched_by"
    )


def _matched_id_pairs(profiles: DataFrame, reading: int, rule: MatchRule) -> DataFrame:
    """Return the profile id pairs that ``rule`` matches, including self-pairs for profiles with duplicates.

    ``reading`` is the index of the rule's tokens in the ``readings`` array.
    """
    fields = (f"readings[{reading}].{name} AS {name}" for name in rule.scoring.names)
    tokenised = profiles.selectExpr("id", "block", "copies", *fields).filter(
        "size(name) > 0 AND size(address) > 0"
    )
    links = (
        SimilarityJoin.within(tokenised.drop("copies"), rule.scoring)
        .pairs()
        .select("id1", "id2")
    )
    return links.union(tokenised.filter("copies > 1").select("id", "id")).withColumn(
        "reading", lit(reading)
    )


def find_similar_contacts(
    contacts: DataFrame, labels: DataFrame, scoring: Scoring = CONTACT_NAME_SCORING
) -> DataFrame:
    """Return pairs of contacts with similar names within the same company."""
    rows = salted_lookup_join(contacts, labels, "applicantid", "inner").select(
        col("contactid").alias("id"),
        col("uapplicantid").alias("block"),
        contact_tokens().alias("contact"),
    )
    return (
        Profiles(checkpoint(rows), scoring)
        .row_pairs()
        .selectExpr(
            "id1 AS contactid1",
            "id2 AS contactid2",
            "block AS uapplicantid",
            "contact_dice AS dice",
        )
    )


def compute_idf_weighted_scores(
    applicants: DataFrame, rule: MatchRule = GRAPH_RULE
) -> DataFrame:
    """Rescore the pairs that meet the per-field minimums using IDF weights, ln(1 + applicants / document frequency)."""
    profiles = rule.profile(applicants)
    field_names = rule.scoring.names
    idf_expr = f"ln(1 + {applicants.count()}D / holders)"
    frequencies = _gram_document_frequencies(profiles)
    # An n-gram unique to one applicant is never shared, so only its contribution to the total is needed in the join.
    summary_templates = (
        "aggregate({0}_listed.holders, 0D, (total, holders) -> total + {1}) AS {0}_total",
        "filter({0}_listed, entry -> entry.holders > 1).gram AS {0}_held",
        "filter({0}_listed.holders, holders -> holders > 1) AS {0}_holders",
    )
    summaries = frequencies.selectExpr(
        "id",
        *(
            template.format(name, idf_expr)
            for name in field_names
            for template in summary_templates
        ),
    )
    weighted = checkpoint_to_parquet(
        profiles.distinct.join(summaries.hint("merge"), "id")
    )
    pairs = profiles.with_self_pairs(
        SimilarityJoin.within(weighted, rule.scoring.at(0)).pairs(), weighted
    )
    coefficients = [expr(_WEIGHTED_DICE.format(name, idf_expr)) for name in field_names]
    pairs = DuplicateMembers(profiles.members).expand_both(
        pairs.withColumn("weighted_value", rule.scoring.score(coefficients))
    )
    return pairs.selectExpr(*APPLICANT_ID_EXPRS, "score AS value", "weighted_value")


def _gram_document_frequencies(profiles: Profiles) -> DataFrame:
    """Return ``<field>_listed`` per profile: sorted ``gram`` hashes with their document frequency, ``holders``.

    N-grams are counted across all blocks, so a second hash widens the grouping key to 96 bits to avoid collisions.
    """
    gram_key = {"gram": xxhash64("gram_kind", "gram"), "second_hash": F.hash("gram")}
    counts = profiles.grams().withColumns(gram_key).groupBy(*gram_key).count()
    shared_grams = checkpoint(counts.filter("count > 1"))
    field_index = array_position(lit(profiles.scoring.names), col("gram_kind")).alias(
        "field"
    )
    grams = (
        profiles.grams(distinct=True)
        .withColumns(gram_key)
        .select("id", field_index, *gram_key)
    )
    agg_template = "sort_array(collect_list(IF(field = {}, struct(gram, coalesce(count, 1) AS holders), NULL))) AS {}_listed"
    aggregates = (
        expr(agg_template.format(*indexed_field))
        for indexed_field in enumerate(profiles.scoring.names, start=1)
    )
    with_counts = lookup_join(
        grams,
        shared_grams,
        list(gram_key),
        hot=find_hot_keys(shared_grams, list(gram_key), "count"),
        salt_by=["id"],
    )
    return with_counts.repartition("id").groupBy("id").agg(*aggregates)
