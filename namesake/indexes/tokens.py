"""An inverted index of stored applicants, used to match new applicants without re-tokenising the stored ones.

Every token of the stored profiles is indexed, so a probe can use prefix filtering: it looks up its tokens rarest
first, and stops once a profile sharing only the remaining tokens could not be accepted. Frequent tokens are therefore
rarely looked up, and no match is lost. Each table read is pruned to the partitions of the requested keys.
A batch that is large relative to the index would fetch much of it, so it falls back to a full scan of the profiles.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)

from namesake.functions.grams import gram_set
from namesake.operators.joins import (
    is_small_key_set,
    balanced_lookup,
    prefilter_by_keys,
    salted_lookup_join,
    split_by_prefilter,
)
from namesake.operators.profiles import Profiles
from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.operators.scoring import Scoring
from namesake.operators.signatures import per_field_coefficients
from namesake.runtime import checkpoint, checkpoint_to_parquet
from namesake.sources.layout import Manifest
from namesake.sources.stores import append_all, overwrite_all
from namesake.sources.warehouse import Warehouse
from namesake.sources.withdrawals import (
    to_changelog,
    net_entry_count,
    build_replacement_changelog,
)
from namesake.tables import APPLICANT, WITHDRAWN, Table

# Above this ratio of probes to stored profiles, token lookups cost more than matching against a full scan.
FULL_SCAN_RATIO = 0.25

_TOKEN_HASH_SQL = "xxhash64(block, '{0}', word)"
_HASH_COLUMNS = ("first_mark", "second_mark")


class _Tables(NamedTuple):
    vocabulary: Table
    postings: Table
    profiles: Table
    copies: Table


@dataclass(frozen=True)
class TokenIndex:
    """The index ``name`` in a warehouse. Within a run, reads see the pre-run snapshot and it is appended to once."""

    warehouse: Warehouse
    name: str
    rule: MatchRule = GRAPH_RULE

    @property
    def tables(self) -> _Tables:
        """The index tables, namespaced by the rule's blocking key and tokenisers but not by its thresholds."""
        rule_functions = (
            self.rule.gate,
            self.rule.name_tokens,
            self.rule.address_tokens,
        )
        prefix = f"{self.name}_index_{zlib.crc32(' '.join(func.__qualname__ for func in rule_functions).encode()):08x}"
        profile_columns = (
            "profileid",
            "block",
            "name_tokens",
            "address_tokens",
            "copies",
            WITHDRAWN,
        )
        return _Tables(
            Table(f"{prefix}_vocabulary", ("token", "uses"), partitioned_by="token"),
            Table(
                f"{prefix}_postings",
                ("token", "profileid", WITHDRAWN),
                partitioned_by="token",
            ),
            Table(f"{prefix}_profiles", profile_columns, partitioned_by="profileid"),
            Table(
                f"{prefix}_copies",
                ("applicantid", "profileid", "copies", WITHDRAWN),
                partitioned_by="profileid",
            ),
        )

    def build(self, profiles: Profiles) -> TokenIndex:
        """Overwrite the index with ``profiles``, which must have been built with the index's rule."""
        overwrite_all(self.warehouse, self._contents(profiles))
        return self

    def add(self, profiles: Profiles, instead_of: DataFrame | None = None) -> None:
        """Append ``profiles`` to the index, and delete stored applicants whose ``applicantid`` is in ``instead_of``.

        Small appends are compacted, so a lookup reads few directories.
        """
        append_all(
            replace(self.warehouse, folds=True), self._contents(profiles, instead_of)
        )

    def catch_up(self, table: Table) -> TokenIndex:
        """Sync the index with the current applicants in ``table``. Only new and changed rows are tokenised."""
        if self.follows(table):
            return self
        applicants = replace(table, columns=APPLICANT.columns)
        writer = self.following(table)
        changes = self.warehouse.pending_changes(applicants, self.tables)
        if changes is None:
            writer.build(self.rule.profile(self.warehouse.read(applicants)))
        else:
            writer.add(
                self.rule.profile(changes.filter(~col(WITHDRAWN))),
                instead_of=changes.filter(WITHDRAWN),
            )
        return self

    def following(self, table: Table) -> TokenIndex:
        """Return this index configured for a single write that syncs it with the current version of ``table``."""
        return replace(self, warehouse=self.warehouse.following(table))

    def follows(self, table: Table) -> bool:
        """Return whether a sync with ``table`` has completed and no job has written to ``table`` since."""
        return self.warehouse.followed_version(*self.tables) == self.warehouse.version(
            table
        )

    def split_known(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into exact matches (``key``, ``applicantid``, ``value``) and rows that still need a search.

        A stored profile with identical tokens always has the top score. Finding those requires a full profile scan,
        so it is skipped when ``df`` is too small to touch most partitions. ``df`` should be checkpointed.
        """
        scoring, count = self.rule.scoring, df.count()
        top_score = lit(scoring.top_score).alias("value")
        layout = Manifest.for_rows(
            self.warehouse.count_standing(self.tables.profiles), filtered=False
        )
        # A profile that differs only in a zero-weight field would tie with the exact match.
        if count < 2 ** layout.range_bits or any(
            field.weight == 0 for field in scoring.fields
        ):
            return (
                df.limit(0).select(
                    key, lit(None).cast("long").alias("applicantid"), top_score
                ),
                df,
            )
        exact_matches = self._spelled_alike(
            self.rule.profile(df.withColumn("applicantid", col(key))).rows, count
        )
        match_if_unique = expr(
            "IF(count(*) = 1, min(applicantid), NULL) AS applicantid"
        )
        matches_by_key = checkpoint(
            exact_matches.groupBy(col("id").alias(key)).agg(match_if_unique)
        )
        # One prefilter splits both tables without a shuffle. Its few false positives are searched with the unmatched.
        unmatched = matches_by_key.filter("applicantid IS NULL")
        unmatched_count = unmatched.count()
        _, matched = split_by_prefilter(
            matches_by_key, unmatched, [key], unmatched_count
        )
        return matched.select("*", top_score), prefilter_by_keys(
            df, unmatched, [key], unmatched_count
        )

    def _spelled_alike(self, probes: DataFrame, count: int) -> DataFrame:
        """Return each probe's ``id`` with the lowest ``applicantid`` that has the same block and tokens.

        Profiles with a repeated word are excluded to rule out ties: only then can different token sequences have the
        same n-grams, as "a b a" and "b a b" do.
        """
        names = self.rule.scoring.names
        probes = checkpoint(
            _with_encoded_block_key(probes).select("id", *_hash_profile(names))
        )
        stored = self.warehouse.read_standing(self.tables.profiles).toDF(
            "id", "block", *names, "copies"
        )
        unambiguous = stored.filter(
            " AND ".join(
                f"size(array_distinct({name})) = size({name})" for name in names
            )
        )
        candidates = prefilter_by_keys(
            unambiguous.select("id", *_hash_profile(names)),
            probes,
            _HASH_COLUMNS,
            count,
        )
        return salted_lookup_join(
            probes,
            candidates.groupBy(*_HASH_COLUMNS).agg(F.min("id").alias("applicantid")),
            _HASH_COLUMNS,
        )

    def near(self, probes: DataFrame, scoring: Scoring) -> DataFrame:
        """Return a superset of the stored profiles that match any of the distinct ``probes`` under ``scoring``."""
        table = self.tables.profiles
        stored_count = self.warehouse.count_standing(table)
        count = probes.count()
        use_full_scan = stored_count == 0 or (
            count > stored_count * FULL_SCAN_RATIO and not is_small_key_set(count)
        )
        candidates = (
            self.warehouse.read_standing(table)
            if use_full_scan
            else self._look_up(probes, scoring)
        )
        block = from_json("block", probes.select("block").schema)["block"]
        return checkpoint(
            candidates.withColumn("block", block).toDF(
                "id", "block", *scoring.names, "copies"
            )
        )

    def _look_up(self, probes: DataFrame, scoring: Scoring) -> DataFrame:
        tables = self.tables
        encoded_probes = _with_encoded_block_key(probes)
        tokens = checkpoint(_build_postings(encoded_probes, scoring, "id"))
        token_counts = (
            self.warehouse.read_matching(tables.vocabulary, tokens)
            .groupBy("token")
            .agg(F.sum("uses").alias("uses"))
        )
        prefix_tokens = _select_prefix_tokens(
            encoded_probes,
            salted_lookup_join(
                tokens, token_counts.filter("uses > 0"), "token", "inner"
            ),
            scoring,
        )
        return self.warehouse.read_matching(
            tables.profiles,
            self.warehouse.read_matching(tables.postings, prefix_tokens),
        )

    def members(self, profiles: DataFrame) -> DataFrame:
        """Return ``member``, ``id`` and ``copies`` for the applicants that share one of the stored ``profiles``."""
        shared_profile_ids = profiles.filter("copies > 1").selectExpr("id AS profileid")
        return self.warehouse.read_matching(
            self.tables.copies, shared_profile_ids
        ).toDF("member", "id", "copies")

    def _contents(
        self, profiles: Profiles, instead_of: DataFrame | None = None
    ) -> dict[Table, DataFrame]:
        columns = ("id AS profileid", "block", *profiles.scoring.names, "copies")
        distinct = to_changelog(
            _with_encoded_block_key(profiles.distinct).selectExpr(*columns)
        )
        members = to_changelog(
            profiles.members.filter("copies > 1").select("member", "id", "copies")
        )
        if instead_of is not None:
            distinct, members = map(
                DataFrame.union, (distinct, members), self._withdrawing(instead_of)
            )
        postings = _build_postings(distinct, profiles.scoring, "profileid", WITHDRAWN)
        contents = (
            postings.groupBy("token").agg(net_entry_count()),
            postings,
            distinct,
            members,
        )
        return {
            table: df.toDF(*table.columns) for table, df in zip(self.tables, contents)
        }

    def _withdrawing(self, applicants: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Build the profile and member changelogs that delete ``applicants``, using only the stored tokens.

        A profile that still has members is re-keyed to the smallest remaining applicant id.
        """
        tables = self.tables
        deleted_ids = checkpoint_to_parquet(applicants.select("applicantid").distinct())
        deleted_members = balanced_lookup(
            self.warehouse.read_before_run(tables.copies),
            deleted_ids,
            "applicantid",
            "left_semi",
        )
        profiles = checkpoint_to_parquet(
            self.warehouse.read_matching(
                tables.profiles, deleted_members.select("profileid").union(deleted_ids)
            )
        )
        members = checkpoint_to_parquet(
            self.warehouse.read_matching(tables.copies, profiles.filter("copies > 1"))
        )
        singletons = profiles.filter("copies = 1").selectExpr(
            "profileid AS applicantid", "profileid"
        )
        remaining = (
            members.drop("copies")
            .union(singletons)
            .join(deleted_ids, "applicantid", "left_anti")
        )
        aggregations = F.min("applicantid").alias("heir"), F.count("*").alias("staying")
        id_mapping = checkpoint_to_parquet(
            remaining.groupBy("profileid").agg(*aggregations)
        )

        def remap_profile_ids(df: DataFrame) -> DataFrame:
            joined = salted_lookup_join(df, id_mapping, "profileid", "inner")
            return joined.withColumns(
                {"profileid": col("heir"), "copies": col("staying")}
            )

        return build_replacement_changelog(
            profiles, remap_profile_ids(profiles)
        ), build_replacement_changelog(
            members, remap_profile_ids(remaining).filter("copies > 1")
        )


def encode_block_key(block: Column) -> Column:
    """Encode a blocking key of any type as a JSON string, keeping null distinct from every other value."""
    return to_json(struct(block.alias("block")))


def _with_encoded_block_key(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("block", encode_block_key(col("block")))


def _hash_profile(field_names: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash, as two columns, of the encoded block key and the tokens in ``field_names``."""
    hash_inputs = [column for name in field_names for column in (size(name), name)]
    return [
        xxhash64(lit(hash_column), "block", *hash_inputs).alias(hash_column)
        for hash_column in _HASH_COLUMNS
    ]


def _build_postings(
    profiles: DataFrame, scoring: Scoring, *passthrough_columns: str
) -> DataFrame:
    """Return one hashed ``token`` per distinct (block, field, word) of each profile, with ``passthrough_columns``."""
    map_entries = ", ".join(
        f"'{name}', array_distinct({name})" for name in scoring.names
    )
    words = profiles.selectExpr(
        "block", *passthrough_columns, f"explode(map({map_entries})) AS (field, words)"
    )
    token = xxhash64("block", "field", "word").alias("token")
    return words.withColumn("word", explode("words")).select(
        token, *passthrough_columns
    )


def _select_prefix_tokens(
    probes: DataFrame, stored_tokens: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return each ``token`` that could be the rarest one a probe shares with an accepted match (prefix filtering).

    Such a pair shares no n-gram containing a rarer or unindexed token, so the other n-grams bound its overlap.
    """
    rarest_first = expr("sort_array(collect_list(struct(uses, token))).token AS known")
    df = probes.join(stored_tokens.groupBy("id").agg(rarest_first), "id")
    for name in scoring.names:
        bigram_ranks = f"zip_with({name}, slice({name}, 2, size({name})), (a, b) -> least(a, coalesce(b, 0)))"
        df = (
            df.withColumn(f"{name}_size", size(gram_set(name)))
            .withColumn(
                name,
                expr(
                    f"transform({name}, word -> array_position(known, {_TOKEN_HASH_SQL.format(name)}))"
                ),
            )
            .withColumn(f"{name}_anchors", expr(f"concat({name}, {bigram_ranks})"))
        )
    max_overlap = "least({0}_size, size(filter({0}_anchors, rank -> rank > skipped)))"
    upper_bounds = per_field_coefficients(
        scoring, scoring.names, f"2D * {max_overlap} / ({{0}}_size + {max_overlap})"
    )
    return (
        df.selectExpr("*", "posexplode(known) AS (skipped, token)")
        .filter(scoring.accepts(upper_bounds))
        .select("token")
    )
