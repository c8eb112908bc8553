"""Test sequential ID generation, surrogate key assignment and the underlying joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, spark_partition_id

from namesake.operators.cleaning import clean_column_name, deduplicate_records
from namesake.operators.joins import (
    find_hot_keys,
    lookup_join,
    lookup_pair_columns,
    prefilter_by_keys,
    salted_lookup_join,
)
from namesake.operators.keys import get_or_create
from namesake.operators.numbering import add_sequential_ids
from namesake.operators.registry import Registry, build_constraint_report
from namesake.tables import APPLICANT, CONTACT, RAW_SUBMISSIONS, REQUEST
from tests.samples import applicant, make_raw_record
from tests.support import to_multiset, get_final_plan, make_df, override_conf


def test_sequential_ids_are_contiguous_across_partitions(spark):
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_sequential_ids(
            spark.range(1000, numPartitions=7), [desc("id")], "number", start=-3
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {value: 996 - value for value in range(1000)}


def test_get_or_create_reuses_min_existing_id_and_continues_sequence(spark):
    existing_df = make_df(
        spark, "id long, name string", [(7, None), (4, None), (9, "unused")]
    )
    records_df = make_df(
        spark,
        "name string, seen long",
        [("b", 5), ("", 3), (None, 8), ("b", 1), ("z", None), ("a", None)],
    )
    assert to_multiset(
        get_or_create(records_df, existing_df, ["name"], "id", "seen")
    ) == to_multiset(
        [
            (4, None, 8, False),
            (10, "b", 1, True),
            (11, "", 3, True),
            (12, "a", None, True),
            (13, "z", None, True),
        ]
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_uses_aqe_skew_join_between_aggregations(spark, hot_key):
    columns = f"IF(id % 3 = 0, {hot_key}, id) AS key", "xxhash64(id) AS payload"
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(*columns)
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with override_conf(spark, low_threshold_conf):
        joined_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("payload"), F.max("count"))
        )
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_join_distributes_hot_key_across_all_partitions(spark, hot_key):
    skewed_df = spark.range(90_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_conf(spark, shuffle_join_conf):
        joined_df = salted_lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ).withColumn("task", spark_partition_id())
        distribution = (
            joined_df.groupBy("count").agg(count("*"), count_distinct("task")).collect()
        )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(distribution) == [
        (1, 60_000, num_partitions),
        (30_000, 30_000, num_partitions),
    ]


def test_prefilter_by_keys_retains_all_potential_matches(spark):
    df = make_df(spark, "a string, b string", [("x", None), (None, "x"), ("y", "y")])
    assert prefilter_by_keys(df, df.filter("a = 'x'"), ["a", "b"]).collect() == [
        ("x", None)
    ]


def test_missing_raw_column_raises(spark):
    with pytest.raises(ValueError, match="sspindicator"):
        deduplicate_records(RAW_SUBMISSIONS.empty(spark).drop("sspindicator"))


def test_null_markers_are_configurable(spark):
    raw_df = make_df(
        spark, RAW_SUBMISSIONS, [make_raw_record("it's\\", country_code="NA")]
    )
    assert deduplicate_records(raw_df, markers=["it's\\"]).select(
        "knumber", "country_code"
    ).collect() == [(None, "NA")]


def test_clean_column_name():
    expected = {
        "COUNTRY_CODE": "countrycode",
        "Zip": "zipcode",
        "T_YPE": "devicetype",
        "ZIP_4": "zip4",
    }
    assert {name: clean_column_name(name) for name in expected} == expected


def test_null_and_duplicate_ids_violate_primary_key(spark):
    applicants_df = make_df(
        spark,
        APPLICANT,
        [applicant(*row) for row in ((1, "A"), (1, None), (None, "B"), (2, ""))],
    )
    contacts_df = make_df(spark, CONTACT, [(1, None, 1), (2, None, 3), (3, None, None)])
    report = build_constraint_report(
        Registry(applicants_df, contacts_df, REQUEST.empty(spark))
    ).collect()
    assert len(report) == 27
    assert to_multiset(row for row in report if row.violations) == to_multiset(
        [
            ("applicants", "applicantid", "primary_key", 3, 4),
            ("applicants", "applicant", "not_null", 1, 4),
            ("contacts", "applicantid", "foreign_key", 1, 3),
        ]
    )


def test_find_hot_keys_salts_every_hot_key_and_caps_total_salts(spark, monkeypatch):
    key_counts_df = spark.range(500).selectExpr(
        "id AS key", "IF(id = 0, 1000000, 10 * id + 1000) AS rows"
    )
    assert find_hot_keys(key_counts_df, "key", "rows").selectExpr(
        "count(*)", "max(_salts)"
    ).first() == (400, 500)
    monkeypatch.setattr("namesake.operators.joins._MOST_SALTS", 100)
    assert find_hot_keys(key_counts_df, "key", "rows").selectExpr(
        "count(*)", "max(_salts)"
    ).first() == (1, 39)


def test_lookup_pair_columns_distributes_hot_key_across_all_partitions(spark):
    pairs_df = spark.range(90_000).selectExpr(
        "id AS id1", "IF(id % 3 = 0, 0, id) AS id2"
    )
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_conf(spark, no_aqe_or_broadcast_conf):
        joined_df = lookup_pair_columns(
            pairs_df, spark.range(90_000).selectExpr("id", "-id AS value"), "id"
        )
        hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter(
            "id2 = 0 AND value1 = -id1"
        )
        partition_sizes = [
            row["count"] for row in hot_key_df.groupBy("task").count().collect()
        ]
    assert len(partition_sizes) == 3 and sum(partition_sizes) == 30_000
