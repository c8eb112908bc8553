"""DuckDB SQL for the pairwise similarity queries."""

from namesake.queries import common_sql as sql
from namesake.queries.common_sql import PAIRS, PROFILES, SAME_ZONE, build_query

_ID_COLUMNS = "id1 AS applicantid1, id2 AS applicantid2"
_FLAT_PROFILES = sql.profiles("flat", "flat_applicants", sql.GREEDY_TOKENS)
_COUNTRY_PAIRS = f"{_FLAT_PROFILES}, {sql.scores('in_country', 'flat', 'flat', f'{sql.SAME_COUNTRY} AND a.id <= b.id', '>= 0.1')}"
_EXPLODED_GRAMS = """held AS (
    SELECT id, state, countrycode, 'name' AS gram_kind, unnest(name) AS gram FROM profiles
    UNION ALL SELECT id, state, countrycode, 'address', unnest(address) FROM profiles)"""
_COUNT_COLUMNS = (
    "count(*) AS applicant_count, count(*) * (count(*) - 1) // 2 AS pair_count"
)

ZONE_SIZES = f"SELECT state, countrycode, {_COUNT_COLUMNS} FROM applicants GROUP BY ALL"

ZONE_GRAM_LOAD = build_query(
    PROFILES,
    _EXPLODED_GRAMS,
    f"SELECT state, countrycode, gram_kind, gram, {_COUNT_COLUMNS} FROM held GROUP BY ALL HAVING count(*) > 1",
)

_SELECT_SIMILARITIES = f"SELECT {_ID_COLUMNS}, 'NameAddressNGramsMeanDice' AS stype, score AS value FROM pairs"

APPLICANT_SIMILARITY = build_query(PAIRS, _SELECT_SIMILARITIES)

_JAVA_TOKENS = (
    sql.strip_suffix(sql.java_split("lower(applicant)")),
    sql.for_each_column(
        sql.java_split("lower(@)"), ["street1", "street2", "city", sql.POSTAL], " || "
    ),
)
LEGACY_SIMILARITY = build_query(
    sql.profiles("loose", "applicants", _JAVA_TOKENS),
    sql.scores("pairs", "loose", "loose", f"{SAME_ZONE} AND a.id < b.id", "> 0.1"),
    f"""{_SELECT_SIMILARITIES} UNION ALL
    SELECT a.id, b.id, 'NameAddressNGramsMeanDice', 'NaN'::DOUBLE
    FROM loose a JOIN loose b ON {SAME_ZONE} AND a.id < b.id
    WHERE ({sql.for_each_column("len(a.@) + len(b.@) = 0", "name, address", " OR ")})
        AND {sql.for_each_column(f"(len(a.@) + len(b.@) = 0 OR {sql.dice('a.@', 'b.@')} > 0.1)", "name, address", " AND ")}""",
)

SIMILARITY_EDGES = build_query(
    PAIRS, f"SELECT {_ID_COLUMNS}, name_dice, address_dice, score AS value FROM edges"
)

ZONE_GATE_SCORES = build_query(
    _FLAT_PROFILES,
    sql.scores("in_zone", "flat", "flat", f"{SAME_ZONE} AND a.id < b.id", ">= 0.1"),
    f"SELECT {_ID_COLUMNS}, name_dice, address_dice, score FROM in_zone",
)

COUNTRY_GATE_SCORES = build_query(
    _COUNTRY_PAIRS,
    f"SELECT {_ID_COLUMNS}, name_dice, address_dice, score FROM in_country WHERE id1 < id2",
)

CONTACT_AWARE_SCORES = build_query(
    _COUNTRY_PAIRS,
    f"split AS (SELECT applicantid AS id, {sql.CONTACT_TOKENS} AS tokens FROM flat_applicants)",
    f"people AS (SELECT id, {sql.grams('tokens')} AS grams FROM split)",
    f"""compared AS (
        SELECT p.*, {sql.dice("a.grams", "b.grams")} AS contact_dice
        FROM in_country p JOIN people a ON a.id = id1 JOIN people b ON b.id = id2 WHERE id1 < id2)""",
    f"""SELECT {_ID_COLUMNS}, compared.score AS base_score, contact_dice,
        greatest(
            compared.score, 0.45::DOUBLE * name_dice + 0.45::DOUBLE * address_dice + 0.1::DOUBLE * contact_dice
        ) AS score
    FROM compared""",
)

FIND_SIMILAR_ROWS = build_query(
    _COUNTRY_PAIRS,
    "strong AS (SELECT id1, id2 FROM in_country WHERE score > 0.7::DOUBLE)",
    "both_ways AS (FROM strong UNION SELECT id2, id1 FROM strong)",
    "lists AS (SELECT id1, list(id2 ORDER BY id2) AS ids FROM both_ways GROUP BY id1)",
    """SELECT applicantid, coalesce(ids, []) AS similar_ids, coalesce(len(ids), 0) AS similar_count
    FROM flat_applicants LEFT JOIN lists ON id1 = applicantid""",
)

LOOKUP_SIMILAR_RECORDS = build_query(
    _COUNTRY_PAIRS,
    "strong AS (SELECT id1, id2, score FROM in_country WHERE score > 0.5::DOUBLE)",
    """SELECT id1 AS probe_id, score, applicantid, applicant, contact, street1, street2, city, state, zipcode,
        postalcode, countrycode
    FROM (FROM strong UNION SELECT id2, id1, score FROM strong) JOIN flat_applicants ON id2 = applicantid""",
)

TOP_MATCHES = build_query(
    PAIRS,
    """
    SELECT id1 AS applicantid, row_number() OVER (PARTITION BY id1 ORDER BY score DESC, id2)::INT AS match_rank,
        id2 AS matchid, score AS value
    FROM (SELECT id1, id2, score FROM pairs UNION ALL SELECT id2, id1, score FROM pairs) QUALIFY match_rank <= 3""",
)

CROSS_ZONE_MATCHES = build_query(
    PROFILES,
    sql.scores(
        "across",
        "profiles",
        "profiles",
        f"a.id < b.id AND NOT ({SAME_ZONE}) AND list_has_any(a.name, b.name)",
        "> 0",
    ),
    f"""SELECT {_ID_COLUMNS}, score AS value,
        CASE WHEN a.state IS NOT DISTINCT FROM b.state THEN 'country'
             WHEN a.countrycode IS NOT DISTINCT FROM b.countrycode THEN 'state' ELSE 'both' END AS differs_in
    FROM across JOIN profiles a ON a.id = id1 JOIN profiles b ON b.id = id2 WHERE score >= 0.7::DOUBLE""",
)

RULE_DISAGREEMENTS = build_query(
    PAIRS,
    sql.profiles("plain", "applicants", sql.GREEDY_TOKENS),
    sql.scores("greedy", "plain", "plain", f"{SAME_ZONE} AND a.id < b.id", ">= 0.1"),
    f"""compared AS (
        SELECT {_ID_COLUMNS}, coalesce(pairs.score, 0) AS graph_score, coalesce(greedy.score, 0) AS greedy_score
        FROM pairs FULL JOIN greedy USING (id1, id2))""",
    """SELECT *, CASE WHEN graph_score >= 0.7::DOUBLE THEN 'graph' ELSE 'greedy' END AS matched_by
    FROM compared WHERE (graph_score >= 0.7::DOUBLE) <> (greedy_score > 0.7::DOUBLE)""",
)

RARITY_WEIGHTED_SCORES = build_query(
    PAIRS,
    _EXPLODED_GRAMS,
    """weighted AS MATERIALIZED (
        SELECT *, ln(1 + (SELECT count(*) FROM applicants) / count(*) OVER (PARTITION BY gram_kind, gram)) AS weight
        FROM held)""",
    "totals AS (SELECT id, gram_kind, sum(weight) AS total FROM weighted GROUP BY ALL)",
    """shared AS (
        SELECT id1, id2, score, a.gram_kind, sum(a.weight) AS weight
        FROM pairs JOIN weighted a ON a.id = id1
            JOIN weighted b ON b.id = id2 AND b.gram_kind = a.gram_kind AND b.gram = a.gram
        GROUP BY ALL)""",
    f"""SELECT {_ID_COLUMNS}, score AS value, sum(weight / (a.total + b.total)) AS weighted_value
    FROM shared s JOIN totals a ON a.id = id1 AND a.gram_kind = s.gram_kind
        JOIN totals b ON b.id = id2 AND b.gram_kind = s.gram_kind
    GROUP BY ALL""",
)
