"""Queries that produce the tokens and n-grams used for matching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, posexplode, size, sort_array

from namesake.functions import tokens
from namesake.functions.grams import gram_set, ngrams
from namesake.operators.joins import with_columns_no_pushdown
from namesake.plans import profile
from namesake.sources.stores import Export
from namesake.tables import APPLICANT, CONTACT, FLAT_APPLICANT, REQUEST

log = logging.getLogger(__name__)


def profile_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's name n-grams, address n-grams, state and country, logging the first few as a preview."""
    profiles_df = profile.profile_applicants(Export(spark, folder))
    for row in profile.preview_profiles(profiles_df):
        log.info("%s", row)
    return profiles_df


def company_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize companies for greedy deduplication, stripping legal suffixes from names and punctuation from addresses."""
    return (
        Export(spark, folder)
        .read(FLAT_APPLICANT)
        .select(
            "applicantid",
            tokens.unicode_name_tokens().alias("name_tokens"),
            tokens.postal_code().alias("postal"),
            tokens.plain_address_tokens().alias("address_tokens"),
        )
    )


def contact_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize contact names, stripping punctuation and any trailing title."""
    return (
        Export(spark, folder)
        .read(CONTACT)
        .select("contactid", tokens.contact_tokens().alias("tokens"))
    )


def legacy_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return legacy tokens, including empty ones, to explain differences between older stored and current results."""
    return (
        Export(spark, folder)
        .read(FLAT_APPLICANT)
        .select(
            "applicantid",
            tokens.legacy_name_tokens().alias("name_tokens"),
            tokens.legacy_address_tokens().alias("address_tokens"),
            tokens.legacy_words(col("street1")).alias("street_tokens"),
        )
    )


def ordered_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant name's word bigrams in order, keeping duplicates. A one-word name yields a unigram."""
    words_df = (
        Export(spark, folder)
        .read(APPLICANT)
        .select("applicantid", tokens.words("applicant").alias("words"))
    )
    ngrams_df = words_df.select(
        "applicantid", posexplode(ngrams("words", 2, partial=True))
    )
    return ngrams_df.selectExpr("applicantid", "pos + 1 AS gram_no", "col AS gram")


def distinct_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct word unigrams, bigrams and trigrams of each device name, with a count for each size."""
    ngram_sizes = {"unigrams": 1, "bigrams": 2, "trigrams": 3}
    words_df = (
        Export(spark, folder)
        .read(REQUEST)
        .select("requestid", tokens.words("devicename").alias("words"))
    )
    ngrams_df = with_columns_no_pushdown(
        words_df, **{name: gram_set("words", [n]) for name, n in ngram_sizes.items()}
    )
    count_cols = (size(name).alias(name) for name in ngram_sizes)
    return ngrams_df.select(
        "requestid", sort_array(concat(*ngram_sizes)).alias("grams"), *count_cols
    )
