"""Detect personal data (PII) in text using weak supervision, without labelled examples.

Patterns generate candidate spans (:mod:`~namesake.llm.spans`). Regex, gazetteer and context labeling functions vote
on each candidate (:mod:`~namesake.llm.labelers`). For each kind of span, expectation-maximisation estimates labeling
function reliabilities and probabilistic labels from the corpus-wide votes, and a logistic classifier is trained on
those labels (:mod:`~namesake.llm.weak_labels`). The classifier is then applied as a column expression. Texts are read
once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    exp,
    getbit,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from namesake.llm.labelers import LABELING_FUNCTIONS, SPAN_FEATURES, encode_evidence
from namesake.llm.rows import let
from namesake.llm.spans import SPAN_KINDS, find_candidates, prefix_scan
from namesake.llm.weak_labels import LabelModel, fit_label_model, fit_logistic
from namesake.runtime import checkpoint_to_parquet

_EVIDENCE_BITS = len(LABELING_FUNCTIONS) + len(SPAN_FEATURES)


class SpanClassifier(NamedTuple):
    label_model: LabelModel
    weights: np.ndarray
    """The intercept, followed by one weight per evidence bit."""


def find_personal_data(
    documents: DataFrame,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and personal data ``spans``, using classifiers trained on the input documents.

    Each span has a ``kind``, a zero-based ``start`` and exclusive ``end`` in code points, the classifier's
    ``probability``, and a ``certain`` flag. Email addresses are certain, as are IP addresses, card numbers and
    international phone numbers that pass validation. Certain spans are always reported, even if they overlap. Those
    that fail validation, along with local phone numbers, national ids, street addresses, names and secrets, are
    reported if they score above ``min_probability`` and do not start inside a certain span. Spans are sorted by
    start, then by kind in the order listed here.

    Null and empty texts have no spans. Ids are passed through, so they may be null or duplicated. Texts of any length
    are searched in full, empty input gives empty output, and other columns are ignored.
    """
    candidates_df = checkpoint_to_parquet(
        label_candidates(documents, id_column, text_column)
    )
    spans = classify(
        col("candidates"), train_classifiers(candidates_df), min_probability
    )
    return candidates_df.select(col("id").alias(id_column), spans.alias("spans"))


def label_candidates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's ``id`` and ``candidates`` with their evidence bitmasks. The output contains no text."""

    def with_evidence(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "kind", "end", "certain")
        )
        return struct(*fields, encode_evidence(span).alias("evidence"))

    candidates = sort_array(transform(find_candidates(col(text_column)), with_evidence))
    return documents.select(col(id_column).alias("id"), candidates.alias("candidates"))


def train_classifiers(candidates_df: DataFrame) -> dict[str, SpanClassifier]:
    """Train one classifier per span kind on the full output of :func:`label_candidates`.

    Only the count per evidence pattern is collected to the driver: at most 2 ** 16 rows per kind, typically hundreds.
    """
    counts_df = (
        candidates_df.select(inline("candidates")).groupBy("kind", "evidence").count()
    )
    kinds, patterns, counts = (
        np.array(sorted(counts_df.collect()), np.int64).reshape(-1, 3).T
    )
    features = (patterns[:, None] >> np.arange(_EVIDENCE_BITS) & 1).astype(np.float64)
    is_positive = np.array([labeler.in_favour for labeler in LABELING_FUNCTIONS])
    classifiers = {}
    for kind_index, kind in enumerate(SPAN_KINDS):
        kind_mask = kinds == kind_index
        label_model = fit_label_model(
            features[kind_mask, : len(LABELING_FUNCTIONS)],
            counts[kind_mask],
            is_positive,
        )
        classifiers[kind.name] = SpanClassifier(
            label_model,
            fit_logistic(features[kind_mask], counts[kind_mask], label_model.labels),
        )
    return classifiers


def classify(
    candidates: Column,
    classifiers: Mapping[str, SpanClassifier],
    min_probability: float = 0.5,
) -> Column:
    """Score ``candidates`` and return the spans described in :func:`find_personal_data`.

    The classifiers may have been trained on a different corpus.
    """
    kind_names = lit([kind.name for kind in SPAN_KINDS])
    weights = lit([classifiers[kind.name].weights.tolist() for kind in SPAN_KINDS])

    def predict_probability(span: Column) -> Column:
        kind_weights = weights[span["kind"]]
        logit = kind_weights[0] + sum(
            kind_weights[bit + 1] * getbit(span["evidence"], lit(bit))
            for bit in range(_EVIDENCE_BITS)
        )
        return 1 / (1 + exp(-logit))

    def to_output_span(
        span: Column, max_certain_end: Column, probability: Column
    ) -> Column:
        is_accepted = (probability > min_probability) & (
            span["start"] >= max_certain_end
        )
        start, end, certain = (
            span[name].alias(name) for name in ("start", "end", "certain")
        )
        output_span = struct(
            kind_names[span["kind"]].alias("kind"),
            start,
            end,
            probability.alias("probability"),
            certain,
        )
        return when(span["certain"] | is_accepted, output_span)

    certain_ends = transform(
        candidates, lambda span: when(span["certain"], span["end"]).otherwise(0)
    )
    running_max_ends = prefix_scan(certain_ends, size(candidates), greatest)
    return array_compact(
        zip_with(
            candidates,
            running_max_ends,
            lambda span, max_certain_end: let(
                predict_probability(span),
                lambda probability: to_output_span(span, max_certain_end, probability),
            ),
        )
    )
