"""Test jobs whose input batch is large relative to the stored data."""

from namesake.indexes.tokens import TokenIndex
from namesake.operators.rules import GRAPH_RULE
from namesake.sources.warehouse import Warehouse
from namesake.tables import APPLICANT
from tests.samples import applicant
from tests.support import to_multiset, make_df

ROWS = [applicant(key, f"N{key} M{key}", f"S{key} T{key}") for key in range(40)]


def test_large_batch_scans_active_profiles_without_index_lookup(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("namesake.operators.joins.FEW_KEYS", 5)
    applicants_df = make_df(spark, APPLICANT, ROWS)
    index = TokenIndex(warehouse, "applicant").build(
        GRAPH_RULE.profile(applicants_df.filter("applicantid < 30"))
    )
    index.add(
        GRAPH_RULE.profile(applicants_df.filter("applicantid >= 30")),
        instead_of=applicants_df.filter("applicantid = 3"),
    )
    queried_tables = []
    original_read_matching = Warehouse.read_matching
    monkeypatch.setattr(
        Warehouse,
        "read_matching",
        lambda *args: queried_tables.append(args[1]) or original_read_matching(*args),
    )

    def get_candidate_ids(num_probes: int):
        profiles = GRAPH_RULE.profile(
            applicants_df.filter(f"applicantid < {num_probes}")
        )
        return to_multiset(
            index.near(profiles.distinct, GRAPH_RULE.scoring).select("id")
        )

    assert get_candidate_ids(20) == to_multiset((key,) for key in range(40) if key != 3)
    assert not queried_tables
    assert get_candidate_ids(6) == to_multiset((key,) for key in range(6) if key != 3)
    assert index.tables.postings in queried_tables
