"""DuckDB SQL for the company resolution queries."""

from namesake.queries import common_sql as sql
from namesake.queries.common_sql import LABELS, PAIRS, REQUEST, build_query

_SIZES_CTE = "sizes AS (SELECT label, count(*) AS size FROM labels GROUP BY label)"
_LABELLED_PAIRS_CTE = """labelled AS (
    SELECT p.*, a.label AS label1, b.label AS label2
    FROM pairs p JOIN labels a ON a.id = id1 JOIN labels b ON b.id = id2)"""

RESOLVE_APPLICANTS = build_query(
    LABELS,
    f"""
    SELECT requestid, {REQUEST}, contactid, id AS applicantid, label AS uapplicantid
    FROM requests r LEFT JOIN labels ON id = r.applicantid""",
)

APPLICANT_COMPONENTS = build_query(
    LABELS,
    f"""
    SELECT applicantid, {sql.APPLICANT}, label AS uapplicantid FROM applicants JOIN labels ON id = applicantid""",
)

CANONICAL_APPLICANTS = build_query(
    LABELS,
    f"""
    SELECT applicantid AS uapplicantid, {sql.APPLICANT}
    FROM applicants WHERE applicantid IN (SELECT label FROM labels)""",
)

PREFERRED_SPELLINGS = build_query(
    LABELS,
    f"""
    SELECT label AS uapplicantid, applicantid, {sql.APPLICANT}, count(requestid) AS request_count
    FROM applicants LEFT JOIN requests USING (applicantid) JOIN labels ON id = applicantid
    GROUP BY label, applicantid, {sql.APPLICANT}
    QUALIFY row_number() OVER (
        PARTITION BY label ORDER BY count(requestid) DESC, max(decisiondate) DESC NULLS LAST, applicantid) = 1""",
)

COMPONENT_MEMBERS = build_query(
    LABELS,
    """
    SELECT label AS uapplicantid, count(*) AS member_count, list(id ORDER BY id) AS member_ids,
        list_sort(list(DISTINCT applicant)) AS member_names
    FROM applicants JOIN labels ON id = applicantid GROUP BY label""",
)

RESOLUTION_COUNTS = build_query(
    LABELS,
    "zones AS (SELECT count(*) AS n FROM applicants GROUP BY state, countrycode)",
    """
    SELECT (SELECT count(*) FROM applicants) AS applicant_count, (SELECT count(*) FROM zones) AS zone_count,
        (SELECT coalesce(sum(n * (n - 1) // 2), 0)::BIGINT FROM zones) AS pair_count,
        (SELECT count(*) FROM pairs) AS similarity_count, (SELECT count(*) FROM edges) AS edge_count,
        (SELECT count(DISTINCT label) FROM labels) AS component_count""",
)

RESOLVE_CONTACTS = build_query(
    LABELS,
    """
    SELECT contactid, contact, id AS applicantid, label AS uapplicantid,
        CASE WHEN contact IS NOT NULL AND label IS NOT NULL
            THEN min(contactid) OVER (PARTITION BY contact, label) END AS ucontactid
    FROM contacts c LEFT JOIN labels ON id = c.applicantid""",
)

SIMILAR_CONTACTS = build_query(
    LABELS,
    f"""people AS MATERIALIZED (
        SELECT contactid, label, {sql.grams("tokens")} AS grams
        FROM (SELECT *, {sql.CONTACT_TOKENS} AS tokens FROM contacts JOIN labels ON id = applicantid))""",
    f"""SELECT a.contactid AS contactid1, b.contactid AS contactid2, a.label AS uapplicantid,
        {sql.dice("a.grams", "b.grams")} AS dice
    FROM people a JOIN people b ON a.label = b.label AND a.contactid < b.contactid WHERE dice > 0.7::DOUBLE""",
)

_THRESHOLD_PERCENTS = (50, 60, 70, 80, 90, 100)
THRESHOLD_SWEEP = build_query(
    PAIRS,
    *(
        f"links{percent} AS (FROM pairs WHERE score >= {percent}::DOUBLE / 100)"
        for percent in _THRESHOLD_PERCENTS
    ),
    *(
        sql.components(
            f"labels{percent}", "SELECT id FROM profiles", f"FROM links{percent}"
        )
        for percent in _THRESHOLD_PERCENTS
    ),
    " UNION ALL ".join(
        f"""SELECT {percent} AS threshold_pct, (SELECT count(*) FROM links{percent}) AS edge_count,
            count(*) AS component_count, count(*) FILTER (size > 1) AS merged_components,
            coalesce(max(size), 0) AS largest_component
        FROM (SELECT count(*) AS size FROM labels{percent} GROUP BY label)"""
        for percent in _THRESHOLD_PERCENTS
    ),
)

NEAR_MISS_REVIEW = build_query(
    LABELS,
    _LABELLED_PAIRS_CTE,
    """misses AS (
        SELECT least(label1, label2) AS uapplicantid1, greatest(label1, label2) AS uapplicantid2,
            count(*) AS pair_count, max(score) AS best_value, first(id1 ORDER BY score DESC, id1, id2) AS applicantid1,
            first(id2 ORDER BY score DESC, id1, id2) AS applicantid2
        FROM labelled WHERE score >= 0.5 AND label1 <> label2 GROUP BY ALL)""",
    """filed AS (
        SELECT label, count(requestid) AS requests
        FROM labels LEFT JOIN requests ON applicantid = id GROUP BY label)""",
    """SELECT misses.*, a.requests + b.requests AS request_count
    FROM misses JOIN filed a ON a.label = uapplicantid1 JOIN filed b ON b.label = uapplicantid2""",
)

COMPONENT_COHESION = build_query(
    LABELS,
    _SIZES_CTE,
    _LABELLED_PAIRS_CTE,
    """
    SELECT label AS uapplicantid, size AS member_count, count(link) AS edge_count,
        count(link) / (size * (size - 1) // 2) AS density, min(link) AS weakest_edge, avg(link) AS mean_edge,
        size * (size - 1) // 2 - count(*) AS unrelated_pairs
    FROM (SELECT *, CASE WHEN score >= 0.7::DOUBLE THEN score END AS link FROM labelled)
        JOIN sizes ON label1 = label AND label2 = label
    GROUP BY label, size""",
)

MERGE_PATHS = build_query(
    LABELS,
    _SIZES_CTE,
    "arcs AS MATERIALIZED (SELECT id1, id2, score FROM edges UNION ALL SELECT id2, id1, score FROM edges)",
    """walks(id, hops, size) AS (
        SELECT label, 0, size FROM sizes
        UNION SELECT id2, hops + 1, size FROM walks JOIN arcs ON id1 = id WHERE hops + 1 < size)""",
    "distances AS MATERIALIZED (SELECT id, min(hops) AS hops FROM walks GROUP BY id)",
    """steps AS (
        SELECT id1 AS id, min(id2) AS via_applicantid, arg_min(score, id2) AS via_value
        FROM arcs JOIN distances far ON far.id = id1 JOIN distances near ON near.id = id2
        WHERE near.hops = far.hops - 1 GROUP BY id1)""",
    """SELECT id AS applicantid, label AS uapplicantid, hops, via_applicantid, via_value
    FROM labels JOIN distances USING (id) LEFT JOIN steps USING (id)""",
)

BRIDGE_MATCHES = build_query(
    LABELS,
    _SIZES_CTE,
    """around(cut1, cut2, id) AS (
        SELECT id1, id2, id1 FROM edges
        UNION SELECT cut1, cut2, id2 FROM around JOIN labels_arcs ON id1 = id WHERE NOT (id1 = cut1 AND id2 = cut2))""",
    "sides AS (SELECT cut1 AS id1, cut2 AS id2, count(*) AS side FROM around GROUP BY ALL)",
    """SELECT id1 AS applicantid1, id2 AS applicantid2, score AS value, label AS uapplicantid,
        side AS side1_count, size - side AS side2_count
    FROM edges JOIN sides USING (id1, id2) JOIN labels ON id = id1 JOIN sizes USING (label)
    WHERE side >= 2 AND size - side >= 2""",
)

COMPANY_REQUEST_SUMMARY = build_query(
    LABELS,
    """
    SELECT label AS uapplicantid, count(requestid) AS request_count, count(DISTINCT knumber) AS knumber_count,
        count(DISTINCT productcode) AS productcode_count,
        min(decisiondate) AS first_decision, max(decisiondate) AS last_decision,
        median((decisiondate - datereceived)::DOUBLE) FILTER (decisiondate >= datereceived) AS median_review_days
    FROM labels LEFT JOIN requests ON applicantid = id GROUP BY label""",
)

COMPANY_ALIAS_HISTORY = build_query(
    LABELS,
    """
    SELECT label AS uapplicantid, applicant, count(*) AS request_count,
        min(decisiondate) AS first_decision, max(decisiondate) AS last_decision,
        row_number() OVER (
            PARTITION BY label ORDER BY max(decisiondate) DESC NULLS LAST, count(*) DESC, applicant) = 1 AS is_current
    FROM requests JOIN applicants USING (applicantid) JOIN labels ON id = applicantid GROUP BY label, applicant""",
)

TOP_COMPANIES_PER_COMMITTEE = build_query(
    LABELS,
    """filed AS (
        SELECT reviewadvisecomm, year(decisiondate)::INT AS decision_year, label, count(DISTINCT knumber) AS submissions
        FROM requests JOIN labels ON id = applicantid WHERE decisiondate IS NOT NULL GROUP BY ALL)""",
    """SELECT reviewadvisecomm, decision_year,
        row_number() OVER (
            PARTITION BY reviewadvisecomm, decision_year ORDER BY submissions DESC, label)::INT AS company_rank,
        label AS uapplicantid, applicant AS company, submissions,
        submissions / sum(submissions) OVER (PARTITION BY reviewadvisecomm, decision_year) AS share
    FROM filed JOIN applicants ON applicantid = label QUALIFY company_rank <= 5""",
)
