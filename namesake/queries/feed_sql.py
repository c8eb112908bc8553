"""DuckDB SQL for the update feed queries."""

from namesake.queries import common_sql as sql
from namesake.queries.common_sql import (
    ACCEPTED,
    APPLICANT,
    REQUEST,
    for_each_column,
    keys,
    names,
    null_safe_equals,
    build_query,
)

_KEYED_CTES = f"""{ACCEPTED}, {keys("applicant_keys", "accepted", "applicants", APPLICANT, "applicantid")},
    with_applicant AS (SELECT r.*, applicantid FROM accepted r JOIN applicant_keys k ON {null_safe_equals("r", "k", APPLICANT)}),
    {keys("contact_keys", "with_applicant", "contacts", "contact, applicantid", "contactid")},
    keyed AS (
        SELECT r.*, contactid FROM with_applicant r JOIN contact_keys k ON {null_safe_equals("r", "k", "contact, applicantid")})"""
_NEXT_REQUEST_ID = "(SELECT coalesce(max(requestid), 0) FROM requests) + row_number() OVER (ORDER BY feedid)"
_QUALIFY_LATEST = "QUALIFY feedid = max(feedid) OVER (PARTITION BY knumber)"
_VALUE_COLUMNS = f"{REQUEST}, applicantid, contactid"

ASSIGN_APPLICANT_KEYS = build_query(_KEYED_CTES, "SELECT * FROM applicant_keys")

ASSIGN_CONTACT_KEYS = build_query(_KEYED_CTES, "SELECT * FROM contact_keys")

APPEND_FEED_REQUESTS = build_query(
    _KEYED_CTES,
    f"SELECT {_NEXT_REQUEST_ID} AS requestid, feedid, {_VALUE_COLUMNS} FROM keyed",
)

UPSERT_REQUESTS = build_query(
    _KEYED_CTES,
    f"latest AS (FROM keyed {_QUALIFY_LATEST})",
    f"""
    SELECT requestid, {_VALUE_COLUMNS}, 'kept' AS outcome FROM requests ANTI JOIN latest USING (knumber)
    UNION ALL
    SELECT requestid, {for_each_column("l.@", _VALUE_COLUMNS)}, CASE WHEN {null_safe_equals("r", "l", _VALUE_COLUMNS)} THEN 'kept' ELSE 'updated' END
    FROM requests r JOIN latest l ON l.knumber = r.knumber
    UNION ALL
    SELECT {_NEXT_REQUEST_ID}, {_VALUE_COLUMNS}, 'inserted' FROM latest ANTI JOIN requests USING (knumber)""",
)

FEED_CHANGE_REPORT = build_query(
    ACCEPTED,
    f"latest AS MATERIALIZED (FROM accepted {_QUALIFY_LATEST})",
    for_each_column(
        """SELECT requestid, '@' AS column_name, knumber, feedid, r.@::VARCHAR AS old_value, l.@::VARCHAR AS new_value
    FROM requests r JOIN latest l USING (knumber) WHERE r.@ IS DISTINCT FROM l.@""",
        names(REQUEST)[1:],
        " UNION ALL ",
    ),
)

INSERT_FEED_RECORDS = build_query(
    ACCEPTED,
    keys(
        "flat_keys",
        "accepted",
        "flat_applicants",
        f"{APPLICANT}, contact",
        "applicantid",
    ),
    f"""SELECT feedid, {REQUEST}, applicantid, is_new AND feedid = first_feedid AS created
    FROM accepted r JOIN flat_keys k ON {null_safe_equals("r", "k", f"{APPLICANT}, contact")}""",
)

# CTEs that match each accepted feed record to stored applicants; id1 is the record's feedid.
FEED_MATCHES = f"""{ACCEPTED}, {sql.PROFILES},
    {sql.profiles("probes", "(SELECT feedid AS applicantid, * FROM accepted)", sql.GRAPH_TOKENS)},
    {sql.scores("compared", "probes", "profiles", sql.SAME_ZONE, "> 0.1")},
    best AS (
        SELECT id1, count(*) AS matches, first(id2 ORDER BY score DESC, id2) AS applicantid, max(score) AS value
        FROM compared WHERE score >= 0.7::DOUBLE GROUP BY id1)"""

MATCH_FEED_APPLICANTS = build_query(
    FEED_MATCHES,
    f"""
    SELECT first_feedid, applicant, coalesce(matches, 0) AS matches, applicantid, value
    FROM (SELECT min(feedid) AS first_feedid, applicant FROM accepted GROUP BY {APPLICANT})
        LEFT JOIN best ON id1 = first_feedid""",
)

INCREMENTAL_RESOLUTION = build_query(
    _KEYED_CTES,
    sql.LABELS,
    f"""everyone AS (
        SELECT applicantid, {APPLICANT} FROM applicants
        UNION ALL SELECT applicantid, {APPLICANT} FROM applicant_keys WHERE is_new)""",
    sql.profiles("all_profiles", "everyone", sql.GRAPH_TOKENS),
    sql.scores(
        "all_pairs",
        "all_profiles",
        "all_profiles",
        f"{sql.SAME_ZONE} AND a.id < b.id",
        "> 0.1",
    ),
    sql.components(
        "relabelled",
        "SELECT applicantid FROM everyone",
        "FROM all_pairs WHERE score >= 0.7::DOUBLE",
    ),
    """SELECT id AS applicantid, labels.label AS old_uapplicantid, relabelled.label AS uapplicantid
    FROM relabelled LEFT JOIN labels USING (id)""",
)

_SELECT_PUBLISHED = f"SELECT requestid, {REQUEST}, contactid, l.applicantid"
_CHANGED_COLUMNS = for_each_column(
    "CASE WHEN a.@ IS DISTINCT FROM b.@ THEN '@' END",
    f"{REQUEST}, contactid, applicantid, uapplicantid",
)

PUBLISH_FEED_CHANGES = build_query(
    f"both_labels AS MATERIALIZED ({INCREMENTAL_RESOLUTION})",
    f"merged AS MATERIALIZED ({UPSERT_REQUESTS})",
    f"""earlier AS (
        {_SELECT_PUBLISHED}, old_uapplicantid AS uapplicantid
        FROM requests r LEFT JOIN both_labels l ON l.applicantid = r.applicantid AND old_uapplicantid IS NOT NULL)""",
    f"later AS ({_SELECT_PUBLISHED}, uapplicantid FROM merged r LEFT JOIN both_labels l ON l.applicantid = r.applicantid)",
    f"""SELECT b.requestid, b.knumber, CASE WHEN a.requestid IS NULL THEN 'inserted' ELSE 'updated' END AS change,
        list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL) AS changed_columns,
        a.uapplicantid AS old_uapplicantid, b.uapplicantid
    FROM later b LEFT JOIN earlier a ON a.requestid = b.requestid WHERE len(changed_columns) > 0""",
)
