"""DuckDB SQL for the queries that use manual match reviews."""

from namesake.queries import common_sql as sql
from namesake.queries.common_sql import LABELS, PAIRS, build_query

VERDICTS = """verdicts AS MATERIALIZED (
    SELECT least(applicantid1, applicantid2) AS id1, greatest(applicantid1, applicantid2) AS id2, same_company, reviewid
    FROM pair_reviews
    WHERE same_company IS NOT NULL AND applicantid1 <> applicantid2
        AND applicantid1 IN (SELECT applicantid FROM applicants)
        AND applicantid2 IN (SELECT applicantid FROM applicants)
    QUALIFY row_number() OVER (PARTITION BY id1, id2 ORDER BY reviewed_at DESC, reviewid DESC) = 1)"""
_CONFUSION_COUNTS = """count(*) FILTER (predicted AND same_company) AS true_pos,
    count(*) FILTER (predicted AND NOT same_company) AS false_pos,
    count(*) FILTER (NOT predicted AND same_company) AS false_neg"""

EVALUATE_RESOLUTION = build_query(
    LABELS,
    VERDICTS,
    f"""cases AS (
        SELECT same_company, unnest(['zone', 'similarity', 'edge', 'component']) AS stage,
            unnest([
                {sql.SAME_ZONE}, score IS NOT NULL, coalesce(score >= 0.7::DOUBLE, false), x.label = y.label
            ]) AS predicted
        FROM verdicts LEFT JOIN pairs USING (id1, id2)
            JOIN profiles a ON a.id = id1 JOIN profiles b ON b.id = id2
            JOIN labels x ON x.id = id1 JOIN labels y ON y.id = id2)""",
    f"""SELECT stage, {_CONFUSION_COUNTS}, count(*) FILTER (NOT predicted AND NOT same_company) AS true_neg,
        true_pos / nullif(true_pos + false_pos, 0) AS pair_precision,
        true_pos / nullif(true_pos + false_neg, 0) AS pair_recall
    FROM (SELECT unnest(['zone', 'similarity', 'edge', 'component']) AS stage) LEFT JOIN cases USING (stage)
    GROUP BY stage""",
)

TUNE_MATCH_RULE = build_query(
    PAIRS,
    VERDICTS,
    "grid AS (SELECT w::INT AS w, unnest(range(40, 91, 5))::INT AS t FROM range(30, 71, 10) weights(w))",
    """cases AS (
        SELECT w, t, same_company,
            coalesce(w * name_dice + (100 - w) * address_dice >= t - 0.000001::DOUBLE, false) AS predicted
        FROM grid LEFT JOIN (FROM verdicts LEFT JOIN pairs USING (id1, id2)) ON true)""",
    f"""scored AS (
        SELECT w AS name_weight_pct, t AS threshold_pct, {_CONFUSION_COUNTS},
            coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1
        FROM cases GROUP BY w, t)""",
    "SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct DESC, name_weight_pct) = 1 AS is_best FROM scored",
)

RESOLUTION_WITH_REVIEWS = build_query(
    LABELS,
    VERDICTS,
    "denied AS (SELECT id1, id2 FROM verdicts WHERE NOT same_company)",
    sql.components(
        "reviewed",
        "SELECT applicantid FROM applicants",
        "(SELECT id1, id2 FROM edges EXCEPT FROM denied) UNION SELECT id1, id2 FROM verdicts WHERE same_company",
    ),
    """torn AS (
        SELECT a.label FROM denied JOIN reviewed a ON a.id = id1 JOIN reviewed b ON b.id = id2
        WHERE b.label = a.label)""",
    """SELECT id AS applicantid, reviewed.label AS uapplicantid, labels.label AS automatic_uapplicantid,
        reviewed.label IN (FROM torn) AS contradicted
    FROM reviewed JOIN labels USING (id)""",
)
