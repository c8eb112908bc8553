"""Test shuffles during surrogate key assignment. All companies and people in the test data are fictional."""

from pyspark.sql.functions import expr

from namesake.operators import keys
from namesake.tables import APPLICANT, CONTACT, FLAT_APPLICANT
from tests.samples import applicant
from tests.support import to_multiset, make_df


def records(spark, rows):
    return make_df(spark, FLAT_APPLICANT, rows).withColumnRenamed("applicantid", "seen")


def test_strings_differing_only_in_invalid_utf8_get_distinct_keys(spark):
    # The synthetic state values are deliberately corrupt: each is a single byte that is not valid UTF-8.
    invalid_state = expr("CAST(IF(seen = 1, X'FE', X'FF') AS STRING)")
    df = records(spark, [applicant(1, "ACME"), applicant(2, "ACME")]).withColumn(
        "state", invalid_state
    )
    assert to_multiset(keys.assign_keys(df, "seen").attach(df)) == to_multiset(
        [(1, 1, 1), (2, 2, 2)]
    )
