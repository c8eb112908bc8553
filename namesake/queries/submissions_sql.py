"""DuckDB SQL for the queries on raw records."""

from namesake.queries.common_sql import (
    APPLICANT,
    CLEANED,
    NULL_MARKERS,
    RAW,
    REQUEST,
    WIDE,
    for_each_column,
    names,
    null_safe_equals,
    build_query,
    trim_whitespace,
)

CLEAN_SUBMISSIONS = build_query(CLEANED, "SELECT * FROM cleaned")

REJECT_SUBMISSIONS = build_query(
    CLEANED, "SELECT raw.*, reasons FROM checked WHERE len(reasons) > 0"
)

SUBMISSION_COLUMN_PROFILE = for_each_column(
    f"""SELECT '@' AS column_name, count(*) - count(@) AS null_rows, count(*) FILTER (@ IN {NULL_MARKERS}) AS marker_rows,
        count(*) FILTER (@ <> '' AND {trim_whitespace("@")} = '') AS blank_rows, count(DISTINCT @) AS distinct_values,
        max(length(@))::INT AS max_length
    FROM raw_submissions""",
    RAW,
    " UNION ALL ",
)

_CONFLICTING_COLUMNS_SQL = for_each_column(
    "CASE WHEN count(DISTINCT [@]) > 1 THEN '@' END", sorted(names(WIDE))
)
CONFLICTING_SUBMISSIONS = build_query(
    CLEANED,
    f"""
    SELECT knumber, count(*) AS records, count(DISTINCT row({WIDE})) AS versions,
        list_filter([{_CONFLICTING_COLUMNS_SQL}], lambda name: name IS NOT NULL) AS differing_columns
    FROM cleaned WHERE knumber IS NOT NULL GROUP BY knumber HAVING count(*) > 1""",
)

_NORMALIZED_CTES = f"""{CLEANED},
    new_applicants AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY min(decisiondate) NULLS LAST, {for_each_column("@ NULLS LAST", APPLICANT)})
            AS applicantid, {APPLICANT}
        FROM cleaned GROUP BY {APPLICANT}),
    keyed AS (SELECT c.*, applicantid FROM cleaned c JOIN new_applicants a ON {null_safe_equals("c", "a", APPLICANT)}),
    new_contacts AS (
        SELECT row_number() OVER (ORDER BY min(decisiondate) NULLS LAST, applicantid, contact NULLS LAST) AS contactid,
            contact, applicantid
        FROM keyed GROUP BY contact, applicantid)"""

NORMALIZE_APPLICANTS = build_query(_NORMALIZED_CTES, "SELECT * FROM new_applicants")

NORMALIZE_CONTACTS = build_query(_NORMALIZED_CTES, "SELECT * FROM new_contacts")

NORMALIZE_REQUESTS = build_query(
    _NORMALIZED_CTES,
    f"""
    SELECT row_number() OVER (ORDER BY {for_each_column("@ NULLS LAST", f"decisiondate, knumber, contactid, {REQUEST}")})
        AS requestid, {REQUEST}, k.applicantid, contactid
    FROM keyed k JOIN new_contacts c ON {null_safe_equals("k", "c", "applicantid, contact")}""",
)
