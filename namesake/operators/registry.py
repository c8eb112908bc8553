"""Validate, deduplicate and denormalise the three normalised registry tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr

from namesake.operators.joins import find_hot_keys, lookup_join
from namesake.runtime import checkpoint
from namesake.sources.stores import Source
from namesake.tables import CONTACT, REGISTRY, REQUEST, WIDE_COLUMNS, Table


@dataclass(frozen=True)
class Registry:
    applicants: DataFrame
    contacts: DataFrame
    requests: DataFrame

    @classmethod
    def read(cls, source: Source) -> Registry:
        return cls(*map(source.read, REGISTRY))

    def rows(self, table: Table) -> DataFrame:
        return getattr(self, table.export_name)

    def follow(
        self, table: Table, df: DataFrame, key: str, parent_df: DataFrame
    ) -> DataFrame:
        """Left-join ``df``, derived from ``table``, to ``parent_df`` on the foreign ``key``, salting hot keys."""
        return lookup_join(df, parent_df, key, hot=find_hot_keys(self.rows(table), key))

    def mark_dangling(
        self, table: Table, df: DataFrame, key: str, parent_df: DataFrame
    ) -> DataFrame:
        """Add a ``dangling_<key>`` flag that is true where a non-null foreign key has no match in ``parent_df``."""
        joined = self.follow(
            table, df, key, parent_df.selectExpr(key, "true AS known").distinct()
        )
        return joined.withColumn(
            f"dangling_{key}", expr(f"{key} IS NOT NULL AND known IS NULL")
        ).drop("known")


def build_wide_table(registry: Registry) -> DataFrame:
    """Left-join each request to its applicant and contact, leaving nulls where a foreign key has no match."""
    wide_df = registry.follow(
        REQUEST, registry.requests, "applicantid", registry.applicants
    )
    wide_df = registry.follow(
        REQUEST, wide_df, "contactid", registry.contacts.select("contactid", "contact")
    )
    return wide_df.select("requestid", "applicantid", "contactid", *WIDE_COLUMNS)


def _count_table_violations(registry: Registry, table: Table) -> DataFrame:
    checks = {(name, "not_null"): f"{name} IS NULL" for name in table.not_null}
    checks |= {
        (name, "max_length"): f"length({name}) > {length}"
        for name, length in table.lengths.items()
    }
    flag_cols = {check: "_".join(check) for check in checks}
    # Reduce string columns to boolean flags before any shuffle.
    flag_exprs = (
        f"{condition} AS {flag_cols[check]}" for check, condition in checks.items()
    )
    df = registry.rows(table).selectExpr(
        table.id, *(parent.id for parent in table.parents), *flag_exprs
    )
    for parent in table.parents:
        df = registry.mark_dangling(table, df, parent.id, registry.rows(parent))
        flag_cols[parent.id, "foreign_key"] = f"dangling_{parent.id}"
    flag_counts = (count_if(flag).alias(flag) for flag in flag_cols.values())
    counts_by_id = df.groupBy(table.id).agg(count("*").alias("copies"), *flag_counts)
    count_exprs = {
        **flag_cols,
        (table.id, "primary_key"): f"IF({table.id} IS NULL OR copies > 1, copies, 0)",
    }
    results = ", ".join(
        f"struct('{name}' AS column_name, '{check}' AS check_name, coalesce(sum({count_expr}), 0) AS violations)"
        for (name, check), count_expr in count_exprs.items()
    )
    totals = counts_by_id.selectExpr(
        f"array({results}) AS results", "coalesce(sum(copies), 0) AS checked_rows"
    )
    return totals.selectExpr(
        f"'{table.export_name}' AS table_name", "inline(results)", "checked_rows"
    )


def build_constraint_report(registry: Registry) -> DataFrame:
    """Count the rows that violate each declared primary key, foreign key, not-null and length constraint."""
    return reduce(
        DataFrame.union,
        (_count_table_violations(registry, table) for table in REGISTRY),
    )


def find_broken_references(registry: Registry) -> DataFrame:
    """Return rows with a dangling foreign key, and requests whose contact belongs to another applicant."""
    contact_owners = registry.contacts.selectExpr(
        "contactid", "applicantid AS owner", "true AS contact_exists"
    )
    requests = registry.mark_dangling(
        REQUEST, registry.requests, "applicantid", registry.applicants
    )
    requests = registry.follow(REQUEST, requests, "contactid", contact_owners)
    contacts = registry.mark_dangling(
        CONTACT, registry.contacts, "applicantid", registry.applicants
    )
    unknown_applicant = "'unknown_applicant', applicantid, dangling_applicantid"
    unknown_contact = (
        "'unknown_contact', contactid, contactid IS NOT NULL AND contact_exists IS NULL"
    )
    foreign_contact = "'foreign_contact', contactid, owner != applicantid"

    def find_violations(table: Table, df: DataFrame, *checks: str) -> DataFrame:
        stack_expr = f"stack({len(checks)}, {', '.join(checks)}) AS (problem, referenced_id, found)"
        unpivoted = df.selectExpr(
            f"'{table.export_name}' AS table_name", f"{table.id} AS row_id", stack_expr
        )
        return unpivoted.filter("found").drop("found")

    return find_violations(CONTACT, contacts, unknown_applicant).union(
        find_violations(
            REQUEST, requests, unknown_applicant, unknown_contact, foreign_contact
        )
    )


def find_overlong_values(registry: Registry) -> DataFrame:
    """Return every string value that exceeds its column's maximum length."""

    def unpivot_strings(table: Table) -> DataFrame:
        values = ", ".join(
            f"'{name}', {length}, length({name}), {name}"
            for name, length in table.lengths.items()
        )
        return registry.rows(table).selectExpr(
            f"'{table.export_name}' AS table_name",
            f"{table.id} AS row_id",
            f"stack({len(table.lengths)}, {values}) AS (column_name, allowed_length, actual_length, full_text)",
        )

    return reduce(DataFrame.union, map(unpivot_strings, REGISTRY)).filter(
        "actual_length > allowed_length"
    )


def check_loadable(registry: Registry) -> Registry:
    """Add a ``reasons`` column to each table, listing why a database with the declared schema would reject the row.

    Rejections cascade: a row that references a rejected row is also rejected.
    """
    validated: dict[Table, DataFrame] = {}
    for table in REGISTRY:
        df = registry.rows(table)
        reasons = [
            f"IF(length({name}) > {length}, 'too_long:{name}', '')"
            for name, length in table.lengths.items()
        ]
        reasons += [
            f"IF({name} IS NULL, 'missing:{name}', '')" for name in table.required
        ]
        for parent in table.parents:
            df = registry.mark_dangling(
                table, df, parent.id, validated[parent].filter("size(reasons) = 0")
            )
            reasons.append(f"IF(dangling_{parent.id}, 'not_loaded:{parent.id}', '')")
        reasons_expr = (
            f"sort_array(array_remove(array({', '.join(reasons)}), '')) AS reasons"
        )
        validated[table] = checkpoint(df.selectExpr(*table.columns, reasons_expr))
    return Registry(*validated.values())


def deduplicate_registry(registry: Registry) -> Registry:
    """Deduplicate each table, keeping the minimum id and the row count (``copies``), and remap the foreign keys.

    Parent tables are processed first, because remapping foreign keys can create new duplicates in child tables.
    """
    deduplicated: dict[Table, DataFrame] = {}
    id_mappings: dict[Table, DataFrame] = {}
    for table in REGISTRY:
        df = registry.rows(table)
        value_cols = table.columns[1:]
        for parent in table.parents:
            joined = registry.follow(table, df, parent.id, id_mappings[parent])
            df = joined.withColumn(parent.id, coalesce("successor", parent.id)).drop(
                "successor"
            )
        min_id = F.min(table.id).alias(table.id)
        row_count = count("*").alias("copies")
        deduplicated[table] = checkpoint(df.groupBy(*value_cols).agg(min_id, row_count))
        if table is not REQUEST:
            duplicates = (
                deduplicated[table]
                .filter("copies > 1")
                .withColumnRenamed(table.id, "successor")
            )
            mapped = lookup_join(
                df,
                duplicates,
                value_cols,
                "inner",
                find_hot_keys(duplicates, value_cols, "copies"),
            )
            id_mappings[table] = mapped.select(table.id, "successor")
    return Registry(*deduplicated.values())
