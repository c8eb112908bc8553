"""Tests for personal data (PII) detection. All addresses, numbers, keys and names are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from namesake.llm import queries
from namesake.llm.personal_data import (
    classify,
    find_personal_data,
    train_classifiers,
    label_candidates,
)
from namesake.llm.weak_labels import fit_label_model, fit_logistic
from tests.llm.corpus import read_input_table, texts


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in value if digit.isdigit()]


def is_valid_card_number(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def collect_spans(
    spark, documents: list[str | None], certain: bool
) -> list[list[tuple]]:
    spans_by_doc_id = dict(
        find_personal_data(texts(spark, enumerate(documents))).collect()
    )
    return [
        [span[:3] for span in spans_by_doc_id[doc_id] if span.certain == certain]
        for doc_id in range(len(documents))
    ]


def test_certain_spans_match_reference_regexes(spark):
    fragments = [*"a_@. -+(1😀\n", "@b.c", "+1", "25", "256", "1.2.3", "4111 ", "1111"]
    rng = random.Random(1)
    documents = [
        None,
        "",
        "😀é a@b.c_d@e.f x@y",
        "+4111 1111 1111 1111@x.y 0001.2.3.4.5.6.7.8 99999999999.1.1.1 300.1.1.1.1",
        "4111111111111112 +30569309025904 +1 (555) 010-0199. ",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    expected = list(map(reference_spans, documents))
    assert {
        span[0] for spans in expected[5:] for span in spans
    } == REFERENCE_DETECTORS.keys()
    assert collect_spans(spark, documents, certain=True) == expected


def test_handles_very_long_runs_and_many_spans(spark):
    documents = [
        "a" * 500_000 + " x@y.z",
        "1 " * 200_000 + "7" * 200_000,
        "a@" + "b." * 100_000 + "c",
    ]
    documents.append("é 1.2.3.4," * 20_000)
    ip_spans = [("ip", 10 * i + 2, 10 * i + 9) for i in range(20_000)]
    assert collect_spans(spark, documents, certain=True) == [
        [("email", 500_001, 500_006)],
        [],
        [("email", 0, 200_003)],
        ip_spans,
    ]


def test_classifier_detects_weakly_labeled_spans_and_ignores_hard_negatives(spark):
    cases = {
        "Please call us on {} today.": ("local_phone", "(212) 555-0{:03}"),
        "Her SSN is {}.": ("national_id", "219-09-7{:03}"),
        "He lives at {} with a cat.": ("address", "{} Maple Street"),
        "It was signed by {} in person.": ("person", "Laura Schmidt"),
        'Set api_key = "{}" first.': ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b{:03}"),
        "My credit card is {}, I think.": ("card", "4539 1488 0343 6468"),
        "Fixed in commit {} today.": (None, "3c2b1a09f8e7d6c5b4a39281706f5{:03}"),
        "Order number {} has shipped.": (None, "100 555 0{:03}"),
        "They sold {} units.": (None, "310422{:03}"),
        "We flew to {} by night.": (None, "New Zealand"),
        "Nothing. {} follow here.": (None, "Plain Words"),
    }
    documents, expected = [], []
    for i in range(1, 31):
        for sentence, (kind, value_template) in cases.items():
            value = value_template.format(i)
            start = sentence.index("{")
            documents.append(sentence.format(value))
            expected.append([(kind, start, start + len(value))] if kind else [])
    assert collect_spans(
        spark, [*documents, "Call +1 (212) 555-0100."], certain=False
    ) == [*expected, []]


def test_expectation_maximisation_recovers_labeler_accuracy():
    rng = np.random.default_rng(3)
    is_positive_labeler = np.array([True, True, True, False])
    true_rates = np.array([0.95, 0.9, 0.6, 0.05])
    false_rates = np.array([0.02, 0.05, 0.5, 0.7])
    true_labels = rng.random(100_000) < 0.3
    votes = rng.random((len(true_labels), 4)) < np.where(
        true_labels[:, None], true_rates, false_rates
    )
    patterns, pattern_indices, counts = np.unique(
        votes.astype(float), axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(patterns, counts, is_positive_labeler)
    assert [model.prevalence, *model.true_rates, *model.false_rates] == pytest.approx(
        [0.3, *true_rates, *false_rates], abs=0.02
    )
    intercept, *weights = fit_logistic(patterns, counts, model.labels)
    predicted = (patterns @ weights + intercept > 0)[pattern_indices]
    majority_vote = votes @ np.where(is_positive_labeler, 1, -1) > 0
    assert (
        (predicted != true_labels).mean()
        < 0.03
        < 0.1
        < (majority_vote != true_labels).mean()
    )


def test_classifiers_generalise_to_unseen_corpus(spark):
    classifiers = train_classifiers(
        label_candidates(texts(spark, enumerate(["call 212-555-0100"] * 20)))
    )
    unseen_df = label_candidates(texts(spark, [(1, "phone 646-555-0199")]))
    [span] = unseen_df.select(classify(col("candidates"), classifiers)).first()[0]
    assert span[:3] == ("local_phone", 6, 18) and span.probability > 0.9


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    result_rows = find_personal_data(
        texts(spark, [(None, "a@b.c"), (1, None), (1, None)])
    ).collect()
    assert sorted(((row.doc_id, len(row.spans)) for row in result_rows), key=str) == [
        (1, 0),
        (1, 0),
        (None, 1),
    ]
    assert find_personal_data(texts(spark, [])).collect() == []


def test_report_matches_reference_and_detects_secrets(spark, data_dir):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(
            spark, str(data_dir / "sf0.01")
        ).collect()
    }
    secret_spans, classifier_spans = set(), set()
    for document in read_input_table(data_dir / "sf0.01", "documents"):
        spans = reference_spans(document["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        row = rows_by_doc_id.pop(document["doc_id"])
        assert row[1:-1] == (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if span in serialised_spans.split(",")
            )
            == serialised_spans
        )
        classifier_spans |= {
            (row.doc_id, span)
            for span in row.spans.split(",")
            if span not in serialised_spans.split(",")
        }
        token_matches = re.finditer(r'(?i)token = "(\w{40})"', document["text"])
        secret_spans |= {
            (row.doc_id, "secret:{}:{}".format(*match.span(1)))
            for match in token_matches
        }
    assert not rows_by_doc_id
    assert len(secret_spans & classifier_spans) >= 0.9 * len(secret_spans) > 0 and len(
        classifier_spans - secret_spans
    ) <= 0.2 * len(classifier_spans)
