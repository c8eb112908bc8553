"""Match rules that determine whether two applicants are the same company."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from namesake.functions import tokens
from namesake.operators.profiles import Profiles
from namesake.operators.scoring import Field, Scoring
from namesake.tables import ZONE_COLUMNS

# Name and address are weighted equally, each must pass a floor of 0.1, and the match threshold is 0.7.
NAME_AND_ADDRESS_FIELDS = (
    Field("name", weight=0.5, floor=0.1),
    Field("address", weight=0.5, floor=0.1),
)
MATCH_THRESHOLD = 0.7
# The name of this score in the similarity table.
SIMILARITY_TYPE = "NameAddressNGramsMeanDice"


def same_zone() -> Column:
    """Return a blocking key of state and country. Nulls compare as equal."""
    return struct(*ZONE_COLUMNS)


def same_country() -> Column:
    """Return a blocking key of country, plus state for US applicants."""
    return struct(
        when(F.col("countrycode") == "US", F.col("state")).alias("state"), "countrycode"
    )


def no_blocking() -> Column:
    """Return a blocking key that puts all applicants in a single block."""
    # Spark optimises a join on a literal into a filter. This expression also has a single value but stays a join key.
    return F.col("applicantid").isNull()


@dataclass(frozen=True)
class MatchRule:
    """The blocking key (``gate``), tokenisers and scoring configuration used to match applicants."""

    gate: Callable[[], Column]
    name_tokens: Callable[[], Column]
    address_tokens: Callable[[], Column]
    scoring: Scoring

    def at(self, threshold: float) -> MatchRule:
        return replace(self, scoring=self.scoring.at(threshold))

    def within(self, blocking_key: Callable[[], Column]) -> MatchRule:
        return replace(self, gate=blocking_key)

    def profile(self, applicants: DataFrame, **extra_cols: Column) -> Profiles:
        """Build profiles from ``applicantid`` and the applicant columns. Pairs will include ``extra_cols``."""
        rows = applicants.select(
            F.col("applicantid").alias("id"),
            self.gate().alias("block"),
            self.name_tokens().alias("name"),
            self.address_tokens().alias("address"),
            *(col.alias(name) for name, col in extra_cols.items()),
        )
        return Profiles(rows, self.scoring)

    def profile_with_details(
        self, applicants: DataFrame, **details: Column
    ) -> Profiles:
        """Like :meth:`profile`, but rows that differ only in ``details`` still share a profile."""
        return replace(self.profile(applicants, **details), details=tuple(details))


# Builds the applicant graph whose connected components are companies. Punctuation is significant.
GRAPH_RULE = MatchRule(
    same_zone,
    tokens.name_tokens,
    tokens.address_tokens,
    Scoring(
        NAME_AND_ADDRESS_FIELDS,
        MATCH_THRESHOLD,
        threshold_inclusive=True,
        floors_inclusive=False,
    ),
)
# Assigns entries to cluster leaders in greedy deduplication. Punctuation in addresses is ignored.
GREEDY_RULE = MatchRule(
    same_zone,
    tokens.unicode_name_tokens,
    tokens.plain_address_tokens,
    Scoring(
        NAME_AND_ADDRESS_FIELDS,
        MATCH_THRESHOLD,
        threshold_inclusive=False,
        floors_inclusive=True,
    ),
)
# Used for similarity lookups. Outside the US, the state is too unreliable to use as a blocking key.
COUNTRY_RULE = GREEDY_RULE.within(same_country)

# The same rules with the looser legacy tokenisers, for reproducing older stored results.
LEGACY_GRAPH_RULE = replace(
    GRAPH_RULE,
    name_tokens=tokens.legacy_graph_name_tokens,
    address_tokens=tokens.legacy_graph_address_tokens,
)
LEGACY_GREEDY_RULE = replace(
    GREEDY_RULE,
    name_tokens=tokens.legacy_name_tokens,
    address_tokens=tokens.legacy_address_tokens,
)
