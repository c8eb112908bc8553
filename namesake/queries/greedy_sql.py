"""DuckDB SQL for the greedy leader clustering queries. A recursive CTE processes the entries sequentially."""

from namesake.queries import common_sql as sql
from namesake.queries.common_sql import APPLICANT, build_query


def _greedy_ctes(token_exprs: tuple[str, str], contact_expr: str = "contact") -> str:
    return f"""
    entries AS MATERIALIZED (
        SELECT min(applicantid) AS applicantid, {APPLICANT}, count(*) AS row_count FROM flat_applicants GROUP BY ALL),
    {sql.profiles("flat", "entries", token_exprs)},
    {sql.scores("compared", "flat", "flat", f"{sql.SAME_ZONE} AND a.id < b.id", ">= 0.1")},
    links AS (FROM compared WHERE score > 0.7::DOUBLE),
    queue AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY id2) AS step, id2, list(id1) AS earlier FROM links GROUP BY id2),
    walk(step, taken) AS (
        SELECT 0::BIGINT, []::BIGINT[]
        UNION ALL
        SELECT queue.step, CASE WHEN list_has_all(taken, earlier) THEN taken ELSE list_append(taken, id2) END
        FROM walk JOIN queue ON queue.step = walk.step + 1),
    followers AS (SELECT unnest(taken) AS id1 FROM walk WHERE step = (SELECT count(*) FROM queue)),
    led AS MATERIALIZED (
        SELECT entries.*, coalesce(leader, applicantid) AS companyid
        FROM entries LEFT JOIN (SELECT id2, min(id1) AS leader FROM links ANTI JOIN followers USING (id1) GROUP BY id2)
            ON id2 = applicantid),
    named AS (
        SELECT f.applicantid, regexp_replace({contact_expr}, '[{sql.SPACE}]+', ' ', 'g') AS contact, companyid
        FROM flat_applicants f JOIN led ON {sql.null_safe_equals("f", "led", APPLICANT)})"""


_GREEDY_CTES = _greedy_ctes(sql.GREEDY_TOKENS)
_SELECT_COMPANY_MAP = "SELECT applicantid, min(applicantid) OVER (PARTITION BY companyid, contact) AS contactid, companyid FROM named"

DEDUPLICATE_COMPANIES = build_query(_GREEDY_CTES, _SELECT_COMPANY_MAP)

LEGACY_COMPANY_MAP = build_query(
    _greedy_ctes(sql.LEGACY_TOKENS, "coalesce(contact, 'None')"), _SELECT_COMPANY_MAP
)

UNIQUE_COMPANIES = build_query(
    _GREEDY_CTES,
    f"""
    SELECT companyid, {APPLICANT}, count(*) OVER company AS entry_count,
        (sum(led.row_count) OVER company)::BIGINT AS row_count
    FROM led WINDOW company AS (PARTITION BY companyid) QUALIFY applicantid = companyid""",
)

COMPANY_CONTACTS = build_query(
    _GREEDY_CTES,
    """
    SELECT min(applicantid) AS contactid, contact, companyid FROM named GROUP BY ALL""",
)

LEADERS_VERSUS_COMPONENTS = build_query(
    _GREEDY_CTES,
    sql.components("labels", "SELECT id FROM flat", "FROM links"),
    """
    SELECT label AS componentid, sum(size)::BIGINT AS entry_count, list(companyid ORDER BY companyid) AS leader_ids,
        max(size) AS largest_company
    FROM (SELECT label, companyid, count(*) AS size FROM led JOIN labels ON id = applicantid GROUP BY ALL)
    GROUP BY label HAVING count(*) > 1""",
)
