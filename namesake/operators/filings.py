"""Reports on resolved companies and their filings. Rows are aggregated before joining where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count_distinct,
    datediff,
    desc,
    expr,
    max_by,
    median,
    sort_array,
    struct,
    when,
    year,
)

from namesake.operators.joins import lookup_join, salted_lookup_join
from namesake.operators.numbering import top_n_per_group
from namesake.runtime import checkpoint
from namesake.tables import APPLICANT_COLUMNS


def collect_company_members(resolved_applicants: DataFrame) -> DataFrame:
    """Collect each company's applicant ids and distinct names into sorted arrays.

    The arrays must fit in a single row. For very large companies, query ``resolved_applicants`` directly.
    """
    return resolved_applicants.groupBy("uapplicantid").agg(
        F.count("*").alias("member_count"),
        sort_array(collect_list("applicantid")).alias("member_ids"),
        sort_array(collect_set("applicant")).alias("member_names"),
    )


def summarize_requests(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute request, submission and product counts, decision date range and median review time per company."""
    review_days = datediff("decisiondate", "datereceived")
    labels = checkpoint(labels)
    request_columns = (
        "requestid",
        "applicantid",
        "knumber",
        "productcode",
        "decisiondate",
    )
    with_review_days = requests.select(
        *request_columns, when(review_days >= 0, review_days).alias("days")
    )
    labelled = salted_lookup_join(with_review_days, labels, "applicantid", "inner")
    all_companies = labels.filter("applicantid = uapplicantid")
    return (
        labelled.unionByName(all_companies, allowMissingColumns=True)
        .groupBy("uapplicantid")
        .agg(
            F.count("requestid").alias("request_count"),
            count_distinct("knumber").alias("knumber_count"),
            count_distinct("productcode").alias("productcode_count"),
            F.min("decisiondate").alias("first_decision"),
            F.max("decisiondate").alias("last_decision"),
            # The exact median keeps one counter per distinct value, so its memory does not scale with the request count.
            median("days").alias("median_review_days"),
        )
    )


def build_alias_history(
    requests: DataFrame, resolved_applicants: DataFrame
) -> DataFrame:
    """Return the request count, decision date range and ``is_current`` flag for each name a company has filed under."""
    per_applicant = requests.groupBy("applicantid").agg(
        F.count("*").alias("requests"),
        F.min("decisiondate").alias("first"),
        F.max("decisiondate").alias("last"),
    )
    per_name = (
        per_applicant.join(resolved_applicants, "applicantid")
        .groupBy("uapplicantid", "applicant")
        .agg(
            F.sum("requests").alias("request_count"),
            F.min("first").alias("first_decision"),
            F.max("last").alias("last_decision"),
        )
    )
    aliases = checkpoint(per_name)
    recency_key = "struct(last_decision IS NULL, -unix_date(last_decision), -request_count, applicant)"
    current_names = aliases.groupBy("uapplicantid").agg(
        expr(f"min_by(applicant, {recency_key}) AS current")
    )
    with_current_name = salted_lookup_join(aliases, current_names, "uapplicantid")
    return with_current_name.selectExpr(
        *aliases.columns, "applicant = current AS is_current"
    )


def select_preferred_spellings(
    requests: DataFrame, resolved_applicants: DataFrame
) -> DataFrame:
    """Select each company's applicant with the most requests, breaking ties by latest decision, then smallest id."""
    usage = requests.groupBy("applicantid").agg(
        F.count("*").alias("request_count"), F.max("decisiondate").alias("last")
    )
    spellings = resolved_applicants.join(usage, "applicantid", "left").fillna(
        {"request_count": 0}
    )
    spelling = struct("applicantid", *APPLICANT_COLUMNS, "request_count")
    most_used = max_by(
        spelling, expr("struct(request_count, last, ~applicantid)")
    ).alias("spelling")
    return (
        spellings.groupBy("uapplicantid")
        .agg(most_used)
        .select("uapplicantid", "spelling.*")
    )


def rank_top_companies(
    requests: DataFrame, applicants: DataFrame, labels: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` companies by submissions per review committee and decision year, with their shares."""
    group_keys = ["reviewadvisecomm", "decision_year"]
    decided = requests.filter("decisiondate IS NOT NULL").withColumn(
        "decision_year", year("decisiondate")
    )
    decided = decided.select("requestid", "applicantid", "knumber", *group_keys)
    per_company = salted_lookup_join(decided, labels, "applicantid", "inner").groupBy(
        *group_keys, "uapplicantid"
    )
    submission_counts = checkpoint(
        per_company.agg(count_distinct("knumber").alias("submissions"))
    )
    top_companies = top_n_per_group(
        submission_counts, group_keys, [desc("submissions"), "uapplicantid"], count
    )
    totals = submission_counts.groupBy(*group_keys).agg(
        F.sum("submissions").alias("total")
    )
    company_names = applicants.selectExpr(
        "applicantid AS uapplicantid", "applicant AS company"
    )
    return (
        lookup_join(top_companies, totals, group_keys, "inner")
        .join(company_names, "uapplicantid")
        .selectExpr(
            *group_keys,
            "place AS company_rank",
            "uapplicantid",
            "company",
            "submissions",
            "submissions / total AS share",
        )
    )
