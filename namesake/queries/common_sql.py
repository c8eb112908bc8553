"""Shared DuckDB SQL fragments. They favour readability over performance and use all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterable

RAW = """knumber applicant contact street1 street2 city state country_code zip postal_code datereceived decisiondate
    decision reviewadvisecomm productcode stateorsumm classadvisecomm sspindicator type thirdparty expeditedreview
    devicename""".split()
APPLICANT = "applicant, street1, street2, city, state, countrycode, zipcode, postalcode"
REQUEST = """knumber, datereceived, decisiondate, decision, reviewadvisecomm, productcode, stateorsumm,
    classadvisecomm, devicetype, thirdparty, expeditedreview, devicename"""
WIDE = f"knumber, applicant, contact, {APPLICANT.partition(', ')[2]}, {REQUEST.partition(', ')[2]}"
MAX_LENGTHS = {
    "applicants": {
        "applicant": 128,
        "street1": 128,
        "street2": 128,
        "city": 128,
        "zipcode": 16,
        "postalcode": 16,
        "state": 2,
        "countrycode": 2,
    },
    "contacts": {"contact": 64},
    "requests": {
        "devicename": 512,
        "knumber": 16,
        "devicetype": 11,
        "stateorsumm": 9,
        "decision": 4,
        "productcode": 3,
        "reviewadvisecomm": 2,
        "classadvisecomm": 2,
    },
}
LENGTH_LIMITS = [
    (table, column, limit)
    for table, limits in MAX_LENGTHS.items()
    for column, limit in limits.items()
]
NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
ASCII_SPACE = r"\t-\r "
SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def names(columns: str) -> list[str]:
    return [name.strip() for name in columns.split(",")]


def for_each_column(
    template: str, columns: str | Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with the column name, and join with ``separator``."""
    columns = names(columns) if isinstance(columns, str) else columns
    return separator.join(template.replace("@", name) for name in columns)


def null_safe_equals(left: str, right: str, columns: str) -> str:
    return for_each_column(f"{left}.@ IS NOT DISTINCT FROM {right}.@", columns, " AND ")


def build_query(*parts: str) -> str:
    """Build a statement from common table expressions (CTEs) followed by the final query."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def clean_text(column: str) -> str:
    return f"upper(replace(trim(regexp_replace({column}, '[{SPACE}]+', ' ', 'g'), ' '), 'ß', 'SS'))"


def _parse_date(column: str) -> str:
    text = trim_whitespace(column)
    return f"""CASE
        WHEN regexp_full_match({text}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') THEN try_strptime({text}, '%Y-%m-%d')
        END::DATE"""


def validation_ctes(table: str, *extra_columns: str) -> str:
    """Build CTEs that deduplicate, clean and validate a raw ``table``.

    The final CTE, ``checked``, has the cleaned columns plus ``raw``, ``reasons`` and the unmodified ``extra_columns``.
    """
    reasons = [
        for_each_column(
            "CASE WHEN @ IS NULL THEN 'missing:@' END",
            "knumber, applicant, decision, reviewadvisecomm",
        ),
        for_each_column(
            f"CASE WHEN @ IS NULL AND {trim_whitespace('raw.@')} <> '' THEN 'bad_date:@' END",
            "datereceived, decisiondate",
        ),
        *(
            f"CASE WHEN length({column}) > {limit} THEN 'too_long:{column}' END"
            for _, column, limit in LENGTH_LIMITS
        ),
    ]
    return f"""
    unmarked AS (
        SELECT DISTINCT {for_each_column("@, ", extra_columns, "")} {for_each_column(f"CASE WHEN @ NOT IN {NULL_MARKERS} THEN @ END AS @", RAW)}
        FROM {table}),
    typed AS (
        SELECT {for_each_column("@, ", extra_columns, "")} struct_pack({for_each_column("@ := r.@", RAW)}) AS raw, knumber,
            {for_each_column(clean_text("r.@") + " AS @", "applicant, contact, street1, street2, city, devicename")},
            {for_each_column(trim_whitespace("r.@") + " AS @", "decision, reviewadvisecomm, productcode, stateorsumm, classadvisecomm")},
            {trim_whitespace("r.state")} AS state, {trim_whitespace("country_code")} AS countrycode,
            {trim_whitespace("zip")} AS zipcode, {trim_whitespace("postal_code")} AS postalcode,
            {for_each_column(_parse_date("r.@") + " AS @", "datereceived, decisiondate")}, {clean_text("type")} AS devicetype,
            {for_each_column("CASE r.@ WHEN 'Y' THEN true WHEN 'N' THEN false END AS @", "thirdparty, expeditedreview")}
        FROM unmarked r),
    checked AS MATERIALIZED (
        SELECT *, list_sort(list_filter([{", ".join(reasons)}], lambda reason: reason IS NOT NULL)) AS reasons
        FROM typed)"""


def keys(
    cte_name: str,
    records: str,
    existing: str,
    columns: str,
    key: str,
    order_by: str = "feedid",
) -> str:
    """Build a CTE that maps each distinct value of ``columns`` to its existing or next available surrogate ``key``.

    New keys are assigned in order of each value's minimum ``order_by``.
    """
    return f"""{cte_name} AS MATERIALIZED (
        SELECT coalesce(known, (SELECT coalesce(max({key}), 0) FROM {existing})
                + row_number() OVER (PARTITION BY known IS NULL ORDER BY first_{order_by})) AS {key},
            {columns}, first_{order_by}, known IS NULL AS is_new
        FROM (SELECT {for_each_column("r.@", columns)}, min({order_by}) AS first_{order_by}, min(s.{key}) AS known
              FROM {records} r LEFT JOIN {existing} s ON {null_safe_equals("r", "s", columns)} GROUP BY ALL))"""


CLEANED = (
    f"{validation_ctes('raw_submissions')}, cleaned AS (SELECT {WIDE} FROM checked)"
)
ACCEPTED = f"""{validation_ctes('feed_submissions', 'feedid', 'arrived_at')},
    accepted AS (SELECT feedid, arrived_at, {WIDE} FROM checked WHERE len(reasons) = 0)"""

POSTAL = (
    "CASE WHEN countrycode = 'US' THEN substring(zipcode, 1, 5) ELSE postalcode END"
)
ADDRESS_LINE = f"lower(concat_ws(' ', street1, street2, city, {POSTAL}))"


def runs(text: str, char_class: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[{char_class}]+')"


def java_split(text: str) -> str:
    return f"""CASE WHEN {text} IS NULL OR regexp_full_match({text}, '[{ASCII_SPACE}]+') THEN []
        ELSE regexp_split_to_array(regexp_replace({text}, '[{ASCII_SPACE}]+$', ''), '[{ASCII_SPACE}]+') END"""


def strip_suffix(
    tokens: str, suffixes: str = "'corp', 'inc', 'llc', 'co', 'ltd', 'gmbh'"
) -> str:
    return f"CASE WHEN replace(({tokens})[-1], '.', '') IN ({suffixes}) THEN array_pop_back({tokens}) ELSE {tokens} END"


def ngrams(tokens: str, n: int) -> str:
    gram = f"array_to_string(({tokens})[i:i + {n} - 1], ' ')"
    return f"list_transform(range(1, len({tokens}) - {n} + 2), lambda i: {gram})"


def grams(tokens: str) -> str:
    return f"list_sort(list_distinct(list_concat({tokens}, {ngrams(tokens, 2)})))"


def dice(left: str, right: str) -> str:
    return f"(2::DOUBLE * len(list_intersect({left}, {right})) / greatest(len({left}) + len({right}), 1))"


GRAPH_TOKENS = (
    strip_suffix(runs("lower(applicant)", f"^{ASCII_SPACE}")),
    runs(ADDRESS_LINE, f"^{ASCII_SPACE}"),
)
GREEDY_TOKENS = (
    strip_suffix(runs("lower(applicant)", f"^{SPACE}")),
    runs(ADDRESS_LINE, "a-z0-9"),
)
LEGACY_TOKENS = (
    strip_suffix(
        f"regexp_split_to_array(coalesce(lower(applicant), 'none'), '[{SPACE}]+')"
    ),
    f"regexp_split_to_array({ADDRESS_LINE}, '[^a-z0-9]+')",
)
CONTACT_TOKENS = strip_suffix(
    runs(f"regexp_replace(lower(contact), '[^a-z{SPACE}-]', '', 'g')", f"^{SPACE}"),
    "'phd', 'md', 'dds', 'jr', 'ii', 'iii'",
)
SAME_ZONE = null_safe_equals("a", "b", "state, countrycode")
SAME_COUNTRY = f"{null_safe_equals('a', 'b', 'countrycode')} AND (a.countrycode IS DISTINCT FROM 'US' OR {null_safe_equals('a', 'b', 'state')})"


def profiles(cte_name: str, table: str, tokens: tuple[str, str]) -> str:
    """Build a CTE with the ``id``, zone columns, and ``name`` and ``address`` n-gram sets of each row in ``table``."""
    return f"""{cte_name} AS MATERIALIZED (
        SELECT id, state, countrycode, {grams("name_tokens")} AS name, {grams("address_tokens")} AS address
        FROM (SELECT applicantid AS id, state, countrycode, {tokens[0]} AS name_tokens, {tokens[1]} AS address_tokens
              FROM {table}))"""


def scores(
    cte_name: str, left: str, right: str, join_condition: str, dice_filter: str
) -> str:
    """Build a CTE that scores pairs of profiles, aliased ``a`` and ``b``, joined on ``join_condition``.

    Both Dice coefficients must satisfy ``dice_filter``, a comparison such as ``> 0.1``.
    """
    return f"""{cte_name} AS MATERIALIZED (
        SELECT *, 0.5::DOUBLE * name_dice + 0.5::DOUBLE * address_dice AS score
        FROM (SELECT a.id AS id1, b.id AS id2,
                  {dice("a.name", "b.name")} AS name_dice, {dice("a.address", "b.address")} AS address_dice
              FROM {left} a JOIN {right} b ON {join_condition})
        WHERE name_dice {dice_filter}::DOUBLE AND address_dice {dice_filter}::DOUBLE)"""


def components(cte_name: str, ids_query: str, edges_query: str) -> str:
    """Build CTEs that compute connected components. Each id's ``label`` is the smallest id reachable from it."""
    return f"""
    {cte_name}_arcs AS MATERIALIZED (SELECT id1, id2 FROM ({edges_query}) UNION SELECT id2, id1 FROM ({edges_query})),
    {cte_name}_reach(id, label) AS (
        SELECT id, id FROM ({ids_query}) ids(id)
        UNION SELECT id2, label FROM {cte_name}_reach JOIN {cte_name}_arcs ON id1 = id WHERE label < id2),
    {cte_name} AS MATERIALIZED (SELECT id, min(label) AS label FROM {cte_name}_reach GROUP BY id)"""


PROFILES = profiles("profiles", "applicants", GRAPH_TOKENS)
PAIRS = f"""{PROFILES}, {scores("pairs", "profiles", "profiles", f"{SAME_ZONE} AND a.id < b.id", "> 0.1")},
    edges AS (SELECT * FROM pairs WHERE score >= 0.7::DOUBLE)"""
LABELS = f"""{PAIRS}, {components("labels", "SELECT applicantid FROM applicants", "FROM edges")}"""
