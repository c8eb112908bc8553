"""DuckDB SQL for the queries on tokens and n-grams."""

from namesake.queries import common_sql as sql
from namesake.queries.common_sql import ASCII_SPACE, ngrams, runs, build_query

PROFILE_APPLICANTS = build_query(
    sql.PROFILES,
    "SELECT id AS applicantid, name AS name_grams, address AS address_grams, state, countrycode FROM profiles",
)

COMPANY_TOKENS = f"""
    SELECT applicantid, {sql.GREEDY_TOKENS[0]} AS name_tokens, {sql.POSTAL} AS postal,
        {sql.GREEDY_TOKENS[1]} AS address_tokens
    FROM flat_applicants"""

CONTACT_TOKENS = f"SELECT contactid, {sql.CONTACT_TOKENS} AS tokens FROM contacts"

LEGACY_TOKENS = f"""
    SELECT applicantid, {sql.LEGACY_TOKENS[0]} AS name_tokens, {sql.LEGACY_TOKENS[1]} AS address_tokens,
        {sql.java_split("street1")} AS street_tokens
    FROM flat_applicants"""

ORDERED_NGRAMS = build_query(
    f"split AS (SELECT applicantid, {runs('applicant', f'^{ASCII_SPACE}')} AS words FROM applicants)",
    f"listed AS (SELECT applicantid, if(len(words) = 1, words, {ngrams('words', 2)}) AS grams FROM split)",
    "SELECT applicantid, generate_subscripts(grams, 1)::INT AS gram_no, unnest(grams) AS gram FROM listed",
)

DISTINCT_NGRAMS = build_query(
    f"split AS (SELECT requestid, {runs('devicename', f'^{ASCII_SPACE}')} AS words FROM requests)",
    f"""sets AS (
        SELECT requestid, list_distinct(words) AS ones, list_distinct({ngrams("words", 2)}) AS twos,
            list_distinct({ngrams("words", 3)}) AS threes
        FROM split)""",
    """SELECT requestid, list_sort(ones || twos || threes) AS grams,
        len(ones)::INT AS unigrams, len(twos)::INT AS bigrams, len(threes)::INT AS trigrams
    FROM sets""",
)
