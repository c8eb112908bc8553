"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(regexp_replace(upper(replace(text, 'ß', 'ss')),
    '[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}'
    || '\x{20000}-\x{3FFFF}]', ' \0 ', 'g'), '[\p{L}\p{M}\p{N}]+')"""

BENCHMARK_LEAKS = f"""
    WITH items AS (
        SELECT item_id, {_WORDS_SQL} AS words,
            least(len(words), 5) AS width
        FROM benchmark WHERE width > 0),
    texts AS (
        SELECT doc_id, {_WORDS_SQL} AS words
        FROM documents),
    wanted AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM (
            SELECT DISTINCT item_id,
                unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
            FROM items)),
    present AS (
        SELECT DISTINCT doc_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
        FROM texts, (SELECT DISTINCT width FROM items))
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM present JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, size HAVING containment >= 0.8::DOUBLE"""

TEXTS_WITHOUT_BOILERPLATE = r"""
    WITH paged AS (SELECT *, dense_rank() OVER (ORDER BY source, text) AS page FROM documents),
    lines AS (
        SELECT doc_id, source, page, place, line,
            regexp_replace(line, '^[ \t\r\v\f]+|[ \t\r\v\f]+$', '', 'g') AS trimmed
        FROM paged, unnest(string_split(text, chr(10))) WITH ORDINALITY AS numbered(line, place)),
    near_copies AS (
        SELECT page FROM (
            SELECT page, length(trimmed) AS chars, count(*) OVER (PARTITION BY source, trimmed) > 1 AS shared
            FROM (SELECT DISTINCT source, page, trimmed FROM lines))
        GROUP BY page HAVING 100 * sum(chars) FILTER (shared) >= greatest(100 * 200, 80 * sum(chars))),
    merged AS (
        SELECT DISTINCT page, voice, count(DISTINCT voice) OVER (PARTITION BY source) AS pages
        FROM (SELECT *, IF(page IN (FROM near_copies), 0, page) AS voice FROM paged)),
    judged AS (
        SELECT *, count(DISTINCT voice) OVER (PARTITION BY source, trimmed) AS holders,
            trimmed <> '' AND holders >= 3 AND holders / pages > 0.01::DOUBLE AS repeated
        FROM lines JOIN merged USING (page)),
    rebuilt AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT repeated), '') AS text,
            count(*) FILTER (repeated) AS removed
        FROM judged GROUP BY doc_id)
    SELECT doc_id, source, rebuilt.text, coalesce(removed, 0)::INT AS lines_removed
    FROM documents LEFT JOIN rebuilt USING (doc_id)"""

TEXTS_WITHOUT_REPEATS = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size
        FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
    judged AS (
        SELECT *, size = 20 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeated
        FROM windows),
    covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM (SELECT doc_id FROM texts) LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

BEST_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]'
        )), '[^ \t]+') AS words FROM documents),
    counts AS (
        SELECT lang, phrase, count(*) AS f FROM (
            SELECT lang, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
            FROM pieces, range(1, 5) AS widths(width))
        GROUP BY ALL HAVING f >= 30),
    inside AS (
        SELECT lang, f, unnest([phrase[i:i + width - 1] FOR i IN range(1, len(phrase) - width + 2)]) AS part
        FROM counts, range(2, 4) AS widths(width) WHERE width < len(phrase)),
    cuts AS (
        SELECT *, unnest(range(1, len(phrase))) AS k FROM counts c
        WHERE NOT EXISTS (FROM inside i WHERE i.lang = c.lang AND part = phrase AND 100 * i.f >= 80 * c.f)),
    scored AS (
        SELECT c.lang, array_to_string(c.phrase, ' ') AS phrase, c.f AS a, x.f AS l, y.f AS r,
            (2000000::HUGEINT * a // (l + r))::BIGINT AS score
        FROM cuts c
            JOIN counts x ON x.lang = c.lang AND x.phrase = c.phrase[:k]
            JOIN counts y ON y.lang = c.lang AND y.phrase = c.phrase[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000"""
