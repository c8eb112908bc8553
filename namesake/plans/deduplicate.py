"""Deduplicate the flat applicant table into companies and their contacts."""

from __future__ import annotations

from namesake.operators.greedy import GreedyClustering
from namesake.operators.rules import GREEDY_RULE, LEGACY_GREEDY_RULE, MATCH_THRESHOLD
from namesake.sources.stores import Source, Store, overwrite_all
from namesake.tables import APPLICANT_COLUMNS, FLAT_APPLICANT, Table

COMPANY_MAP = Table(
    "company_map", ("applicantid", "contactid", "companyid"), key=("applicantid",)
)
COMPANY = Table(
    "company",
    ("companyid", *APPLICANT_COLUMNS, "entry_count", "row_count"),
    key=("companyid",),
)
COMPANY_CONTACT = Table(
    "company_contact", ("contactid", "contact", "companyid"), key=("contactid",)
)


def deduplicate_companies(
    source: Source,
    target: Store,
    threshold: float = MATCH_THRESHOLD,
    legacy: bool = False,
) -> None:
    """Overwrite the company and contact tables, and the mapping from each flat row to its company and contact.

    Entries that score above ``threshold`` against a cluster leader are assigned to its cluster. With ``legacy``, empty
    tokens are counted and nulls are treated as the string ``None``, for compatibility with older stored results.
    """
    rule, null_contact = (LEGACY_GREEDY_RULE, "None") if legacy else (GREEDY_RULE, None)
    clustering = GreedyClustering(
        source.read(FLAT_APPLICANT), rule.at(threshold), null_contact
    )
    overwrite_all(
        target,
        {
            COMPANY_MAP: clustering.mapping,
            COMPANY: clustering.companies,
            COMPANY_CONTACT: clustering.contacts,
        },
    )
