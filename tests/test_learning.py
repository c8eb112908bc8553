"""Evaluate the trained models against review labels not used in training."""

import itertools
import math

import pandas as pd
import pytest
from namesake.learning.mixture import FIELDS, MixtureModel, fit_patterns
from namesake.tables import APPLICANT, CONTACT, FLAT_APPLICANT, PAIR_REVIEWS
from tests import brute_force
from tests.support import make_df, override_conf, read_exported_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read_latest_reviews(folder: str) -> dict[tuple[int, int], dict]:
    applicant_ids = {
        row["applicantid"] for row in read_exported_rows(folder, APPLICANT)
    }
    latest_reviews = {}
    for review in sorted(
        read_exported_rows(folder, PAIR_REVIEWS),
        key=lambda row: (row["reviewed_at"], row["reviewid"]),
    ):
        pair = {review["applicantid1"], review["applicantid2"]}
        if review["same_company"] is not None and len(pair & applicant_ids) == 2:
            latest_reviews[min(pair), max(pair)] = review
    return latest_reviews


def read_holdout_labels(folder: str) -> dict[tuple[int, int], bool]:
    return {
        pair: review["same_company"]
        for pair, review in read_latest_reviews(folder).items()
        if review["reviewid"] % 5 == 0
    }


def test_mixture_model_is_independent_of_shuffle_partition_count(spark, export):
    def fit_probabilities() -> dict:
        return {
            row[:2]: row.probability
            for row in MixtureModel.fit(export.read(FLAT_APPLICANT)).pairs.collect()
        }

    baseline = fit_probabilities()
    with override_conf(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert fit_probabilities() == baseline


def test_mixture_model_recovers_true_probabilities_from_synthetic_counts():
    match_level_probs = {1: 0.1, 4: 0.9}
    non_match_level_probs = {1: 0.98, 4: 0.02}
    rows = []
    for levels in itertools.product((1, 4), repeat=len(FIELDS)):
        is_candidate = levels[:2] != (1, 1)
        match_count = 1e5 * math.prod(map(match_level_probs.get, levels)) * is_candidate
        non_match_count = 1e8 * math.prod(map(non_match_level_probs.get, levels))
        rows.append(
            (
                *levels,
                match_count + non_match_count,
                match_count / (match_count + non_match_count),
                is_candidate,
            )
        )
    counts_pdf = pd.DataFrame(
        rows,
        columns=[
            *(f"{field}_level" for field in FIELDS),
            "count",
            "truth",
            "is_candidate",
        ],
    )
    candidates_pdf = counts_pdf[counts_pdf.is_candidate]
    fitted_pdf = fit_patterns(candidates_pdf, counts_pdf[~counts_pdf.is_candidate])
    assert list(fitted_pdf.probability) == pytest.approx(
        list(candidates_pdf.truth), abs=0.05
    )


def test_mixture_model_outperforms_rule_baseline_on_unseen_labels(spark, folder):
    contact_by_applicant_id = {
        row["applicantid"]: row["contact"]
        for row in read_exported_rows(folder, CONTACT)
    }
    applicants = [
        {**row, "contact": contact_by_applicant_id.get(row["applicantid"])}
        for row in read_exported_rows(folder, APPLICANT)
    ]
    probabilities = {
        row[:2]: row.probability
        for row in MixtureModel.fit(
            make_df(spark, FLAT_APPLICANT, applicants)
        ).pairs.collect()
    }
    rule_scores = brute_force.COUNTRY.scores(applicants)
    assert probabilities.keys() == rule_scores.keys()
    labels = {
        pair: review["same_company"]
        for pair, review in read_latest_reviews(folder).items()
        if pair in probabilities
    }
    model_errors = sum(
        (probabilities[pair] >= 0.5) != is_match for pair, is_match in labels.items()
    )
    assert model_errors < sum(
        (rule_scores[pair] > 0.7) != is_match for pair, is_match in labels.items()
    )
