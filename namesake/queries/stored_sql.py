"""DuckDB SQL for the queries on the stored tables."""

from namesake.queries import common_sql as sql
from namesake.queries.common_sql import (
    APPLICANT,
    MAX_LENGTHS,
    LENGTH_LIMITS,
    REQUEST,
    WIDE,
    for_each_column,
    null_safe_equals,
    build_query,
)

_PRIMARY_KEYS = {
    "applicants": "applicantid",
    "contacts": "contactid",
    "requests": "requestid",
}


def _foreign_key_violation_sql(column: str, parent_table: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table})"


def _primary_key_violation_sql(table: str, key: str) -> str:
    return f"{key} IS NULL OR {key} IN (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1)"


def _within_length_limits_sql(table: str) -> str:
    return " AND ".join(
        f"coalesce(length({column}), 0) <= {max_length}"
        for column, max_length in MAX_LENGTHS[table].items()
    )


REBUILD_WIDE_TABLE = f"""
    SELECT requestid, r.applicantid, r.contactid, {WIDE}
    FROM requests r LEFT JOIN applicants a ON a.applicantid = r.applicantid
        LEFT JOIN contacts c ON c.contactid = r.contactid"""

_CHECKS = [
    *(
        (table, key, "primary_key", _primary_key_violation_sql(table, key))
        for table, key in _PRIMARY_KEYS.items()
    ),
    ("applicants", "applicant", "not_null", "applicant IS NULL"),
    *(
        ("requests", column, "not_null", f"{column} IS NULL")
        for column in ("knumber", "decision", "reviewadvisecomm")
    ),
    (
        "contacts",
        "applicantid",
        "foreign_key",
        _foreign_key_violation_sql("applicantid", "applicants"),
    ),
    (
        "requests",
        "applicantid",
        "foreign_key",
        _foreign_key_violation_sql("applicantid", "applicants"),
    ),
    (
        "requests",
        "contactid",
        "foreign_key",
        _foreign_key_violation_sql("contactid", "contacts"),
    ),
    *(
        (table, column, "max_length", f"length({column}) > {max_length}")
        for table, column, max_length in LENGTH_LIMITS
    ),
]
CONSTRAINT_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
        (SELECT count(*) FROM {table} WHERE {violation_sql}) AS violations, (SELECT count(*) FROM {table}) AS checked_rows"""
    for table, column, check_name, violation_sql in _CHECKS
)

BROKEN_REFERENCES = f"""
    SELECT 'contacts' AS table_name, contactid AS row_id, 'unknown_applicant' AS problem, applicantid AS referenced_id
    FROM contacts WHERE {_foreign_key_violation_sql("applicantid", "applicants")}
    UNION ALL
    SELECT 'requests', requestid, 'unknown_applicant', applicantid
    FROM requests WHERE {_foreign_key_violation_sql("applicantid", "applicants")}
    UNION ALL
    SELECT 'requests', requestid, 'unknown_contact', contactid FROM requests WHERE {_foreign_key_violation_sql("contactid", "contacts")}
    UNION ALL
    SELECT 'requests', requestid, 'foreign_contact', contactid
    FROM requests r JOIN contacts c USING (contactid) WHERE r.applicantid <> c.applicantid"""

OVERLONG_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {_PRIMARY_KEYS[table]} AS row_id, '{column}' AS column_name, {max_length} AS allowed_length,
        length({column})::INT AS actual_length, {column} AS full_text
    FROM {table} WHERE length({column}) > {max_length}"""
    for table, column, max_length in LENGTH_LIMITS
)

COLLAPSE_REPEATED_LOADS = build_query(
    f"a AS (SELECT applicantid AS old, min(applicantid) OVER (PARTITION BY {APPLICANT}) AS new FROM applicants)",
    """c AS (
        SELECT contactid AS old, min(contactid) OVER (PARTITION BY contact, coalesce(a.new, applicantid)) AS new
        FROM contacts LEFT JOIN a ON a.old = applicantid)""",
    f"""repointed AS (
        SELECT requestid, {REQUEST},
            coalesce(a.new, applicantid) AS applicantid, coalesce(c.new, contactid) AS contactid
        FROM requests LEFT JOIN a ON a.old = applicantid LEFT JOIN c ON c.old = contactid)""",
    f"""SELECT min(requestid) AS requestid, knumber, applicantid, contactid, count(*) AS copies
    FROM repointed GROUP BY {REQUEST}, applicantid, contactid""",
)

DATABASE_APPEND_AND_SCAN = build_query(
    f"a AS (FROM applicants WHERE {_within_length_limits_sql('applicants')})",
    f"c AS (FROM contacts WHERE {_within_length_limits_sql('contacts')} AND NOT ({_foreign_key_violation_sql('applicantid', 'a')}))",
    f"""r AS (FROM requests WHERE {_within_length_limits_sql('requests')}
        AND NOT ({_foreign_key_violation_sql('applicantid', 'a')}) AND NOT ({_foreign_key_violation_sql('contactid', 'c')}))""",
    """SELECT r.*, applicant, contact
    FROM r LEFT JOIN a ON a.applicantid = r.applicantid LEFT JOIN c ON c.contactid = r.contactid""",
)

_FLAT_LENGTH_CHECKS = ", ".join(
    f"CASE WHEN length({column}) > {max_length} THEN 'too_long:{column}' END"
    for column, max_length in (
        MAX_LENGTHS["applicants"] | MAX_LENGTHS["contacts"]
    ).items()
)
MIGRATE_FLAT_APPLICANTS = build_query(
    f"""cleaned AS (
        SELECT applicantid AS flat_applicantid,
            {for_each_column(sql.clean_text("f.@") + " AS @", "applicant, contact, street1, street2, city")},
            {for_each_column(sql.trim_whitespace("f.@") + " AS @", "state, countrycode, zipcode, postalcode")}
        FROM flat_applicants f)""",
    f"""checked AS MATERIALIZED (
        SELECT *, list_sort(list_distinct([CASE WHEN applicant IS NULL THEN 'missing:applicant' END, {_FLAT_LENGTH_CHECKS}]))
            AS reasons
        FROM cleaned)""",
    "valid AS (FROM checked WHERE len(reasons) = 0)",
    sql.keys(
        "applicant_keys",
        "valid",
        "applicants",
        APPLICANT,
        "applicantid",
        "flat_applicantid",
    ),
    f"keyed AS (SELECT r.*, applicantid FROM valid r JOIN applicant_keys k ON {null_safe_equals('r', 'k', APPLICANT)})",
    sql.keys(
        "contact_keys",
        "keyed",
        "contacts",
        "contact, applicantid",
        "contactid",
        "flat_applicantid",
    ),
    f"""everyone AS (
        SELECT applicantid, {APPLICANT} FROM applicants
        UNION ALL SELECT applicantid, {APPLICANT} FROM applicant_keys WHERE is_new)""",
    sql.profiles("profiles", "everyone", sql.GRAPH_TOKENS),
    sql.scores(
        "pairs", "profiles", "profiles", f"{sql.SAME_ZONE} AND a.id < b.id", "> 0.1"
    ),
    sql.components(
        "labels",
        "SELECT applicantid FROM everyone",
        "FROM pairs WHERE score >= 0.7::DOUBLE",
    ),
    f"""SELECT flat_applicantid, r.applicantid, contactid, label AS uapplicantid, reasons
    FROM keyed r JOIN contact_keys k ON {null_safe_equals("r", "k", "contact, applicantid")} JOIN labels ON id = r.applicantid
    UNION ALL SELECT flat_applicantid, NULL, NULL, NULL, reasons FROM checked WHERE len(reasons) > 0""",
)

LINK_FLAT_APPLICANTS = build_query(
    sql.LABELS,
    sql.profiles("probes", "flat_applicants", sql.GRAPH_TOKENS),
    sql.scores("compared", "probes", "profiles", sql.SAME_ZONE, "> 0.1"),
    """best AS (
        SELECT id1, count(DISTINCT label) AS companies, first(label ORDER BY score DESC, id2) AS company,
            first(id2 ORDER BY score DESC, id2) AS partner, max(score) AS value
        FROM compared JOIN labels ON id = id2 WHERE score >= 0.7::DOUBLE GROUP BY id1)""",
    """SELECT f.applicantid AS flat_applicantid, coalesce(companies, 0) AS company_count, company AS uapplicantid,
        partner AS applicantid, value
    FROM flat_applicants f LEFT JOIN best ON id1 = f.applicantid""",
)

PRUNE_REGISTRY = build_query(
    sql.LABELS,
    "kept_requests AS (FROM requests WHERE decisiondate IS NULL OR decisiondate >= DATE '1986-01-01')",
    "kept_contacts AS (FROM contacts SEMI JOIN kept_requests USING (contactid))",
    """kept AS (
        SELECT applicantid FROM applicants SEMI JOIN (
            SELECT applicantid FROM kept_requests UNION SELECT applicantid FROM kept_contacts) USING (applicantid))""",
    "kept_pairs AS MATERIALIZED (FROM pairs WHERE id1 IN (FROM kept) AND id2 IN (FROM kept))",
    sql.components(
        "relabelled", "FROM kept", "FROM kept_pairs WHERE score >= 0.7::DOUBLE"
    ),
    """SELECT a.id AS applicantid, b.id IS NULL AS removed, a.label AS old_uapplicantid, b.label AS uapplicantid,
        (SELECT count(*) FROM kept_contacts c WHERE c.applicantid = a.id) AS contact_rows,
        (SELECT count(*) FROM kept_requests r WHERE r.applicantid = a.id) AS request_rows,
        (SELECT count(*) FROM kept_pairs WHERE a.id IN (id1, id2)) AS similarity_rows
    FROM labels a LEFT JOIN relabelled b ON b.id = a.id""",
)

PRUNED_COMPANY_MOVES = f"""
    SELECT old_uapplicantid, uapplicantid, CASE WHEN removed THEN 'removed' ELSE 'split' END AS move,
        count(*) AS applicants
    FROM ({PRUNE_REGISTRY}) WHERE old_uapplicantid IS DISTINCT FROM uapplicantid GROUP BY ALL"""

_NORMALIZE_TEXT_SQL = "nullif(lower({}), '')".format
REPAIR_APPLICANT_ZONES = build_query(
    sql.LABELS,
    f"""placed AS (
        SELECT *, {_NORMALIZE_TEXT_SQL(sql.trim_whitespace("city"))} AS place_city,
            coalesce({_NORMALIZE_TEXT_SQL(sql.trim_whitespace("zipcode"))}, {_NORMALIZE_TEXT_SQL(sql.trim_whitespace("postalcode"))}) AS place_code
        FROM applicants)""",
    """winners AS (
        SELECT place_city, place_code, state, countrycode FROM placed
        GROUP BY place_city, place_code, state, countrycode
        QUALIFY 100 * count(*) >= 66 * sum(count(*)) OVER (PARTITION BY place_city, place_code))""",
    """repaired AS MATERIALIZED (
        SELECT p.* REPLACE (coalesce(w.state, p.state) AS state, coalesce(w.countrycode, p.countrycode) AS countrycode)
        FROM placed p LEFT JOIN winners w ON w.place_city = p.place_city AND w.place_code = p.place_code
            AND (p.state IS NULL OR w.state IS NOT NULL) AND (p.countrycode IS NULL OR w.countrycode IS NOT NULL))""",
    sql.profiles("new_profiles", "repaired", sql.GRAPH_TOKENS),
    sql.scores(
        "new_pairs",
        "new_profiles",
        "new_profiles",
        f"{sql.SAME_ZONE} AND a.id < b.id",
        "> 0.1",
    ),
    sql.components(
        "relabelled",
        "SELECT applicantid FROM repaired",
        "FROM new_pairs WHERE score >= 0.7::DOUBLE",
    ),
    """SELECT a.applicantid, a.state AS old_state, a.countrycode AS old_countrycode, l.label AS old_uapplicantid,
        b.state, b.countrycode, m.label AS uapplicantid,
        (SELECT count(*) FROM new_pairs WHERE a.applicantid IN (id1, id2)) AS similarity_rows,
        (SELECT count(*) FROM requests r WHERE r.applicantid = a.applicantid) AS request_rows
    FROM applicants a JOIN repaired b USING (applicantid)
        JOIN labels l ON l.id = a.applicantid JOIN relabelled m ON m.id = a.applicantid""",
)
