"""Records stored with their tokens and partitioned by block, so that a lookup reads only the blocks that it needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from namesake.indexes.tokens import encode_block_key
from namesake.operators.matching import Ids, to_id_df, lookup_similar
from namesake.operators.rules import COUNTRY_RULE, MATCH_THRESHOLD, MatchRule
from namesake.sources.stores import overwrite_all
from namesake.sources.warehouse import Warehouse
from namesake.sources.withdrawals import to_changelog
from namesake.tables import FLAT_APPLICANT, WITHDRAWN, Table

# The lookup rule, reading its blocking key and tokens from precomputed columns.
_STORED_RULE = MatchRule(
    lambda: col("block"),
    lambda: col("name_tokens"),
    lambda: col("address_tokens"),
    COUNTRY_RULE.scoring,
)


@dataclass(frozen=True)
class RecordIndex:
    """A copy of an applicant ``table`` in a warehouse, partitioned by block for :meth:`look_up`."""

    warehouse: Warehouse
    table: Table = FLAT_APPLICANT

    @property
    def records(self) -> Table:
        columns = (
            "block",
            "name_tokens",
            "address_tokens",
            *self.table.columns,
            WITHDRAWN,
        )
        return Table(f"{self.table.name}_by_block", columns, partitioned_by="block")

    @property
    def directory(self) -> Table:
        """The lookup table that maps each applicant id to its block."""
        return Table(
            f"{self.table.name}_blocks",
            ("applicantid", "block", WITHDRAWN),
            partitioned_by="applicantid",
        )

    def build(self, df: DataFrame) -> RecordIndex:
        """Overwrite the index with the rows of ``df``, which may come from any source."""
        overwrite_all(self.warehouse, self._contents(to_changelog(df)))
        return self

    def catch_up(self) -> RecordIndex:
        """Sync the index with the current warehouse table. Only inserted and updated rows are tokenised."""
        self.warehouse.keep_derived(
            self.table, (self.records, self.directory), self._contents
        )
        return self

    def blocks_of(self, ids: Ids) -> DataFrame:
        """Return the stored records that share a block with any of ``ids``. All other partitions are pruned."""
        id_blocks = self.warehouse.read_matching(
            self.directory, to_id_df(self.warehouse.spark, ids)
        )
        return self.warehouse.read_matching(self.records, id_blocks)

    def look_up(self, ids: Ids, threshold: float = MATCH_THRESHOLD) -> DataFrame:
        """Return the result of :func:`~namesake.operators.matching.lookup_similar`, without tokenising any row."""
        if not self.warehouse.exists(self.records):
            raise ValueError(
                f"{self.warehouse.root} holds no index of {self.table.name}."
            )
        ids = to_id_df(self.warehouse.spark, ids)
        matches = lookup_similar(self.blocks_of(ids), ids, threshold, _STORED_RULE)
        return matches.select("probe_id", "score", *self.table.columns)

    def _contents(self, df: DataFrame) -> dict[Table, DataFrame]:
        token_columns = {
            "name_tokens": COUNTRY_RULE.name_tokens(),
            "address_tokens": COUNTRY_RULE.address_tokens(),
        }
        # Build the block key expression per table: two threads write the tables and must not share a JSON writer.
        return {
            table: df.withColumns(
                {"block": encode_block_key(COUNTRY_RULE.gate()), **token_columns}
            )
            for table in (self.records, self.directory)
        }
