"""Tests for removing boilerplate lines that repeat across a host's pages."""

import random
from collections import Counter

import pyarrow.parquet as pq

from namesake.llm import queries, queries_sql, urls
from namesake.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset, make_df

PAGE_SCHEMA = "doc_id long, host string, text string"
RESULT_COLUMNS = ("doc_id", "host", "text", "lines_removed")


def reference_boilerplate(pages: set[str], max_ratio: float) -> set[str]:
    line_sets = [set(map(str.strip, page.split("\n"))) - {""} for page in pages]
    page_counts = Counter(line for lines in line_sets for line in lines)

    def is_near_duplicate(lines: set[str]) -> bool:
        return 5 * sum(len(line) for line in lines if page_counts[line] > 1) >= max(
            5 * 200, 4 * sum(map(len, lines))
        )

    near_duplicates = list(filter(is_near_duplicate, line_sets))
    deduped_pages = [lines for lines in line_sets if not is_near_duplicate(lines)] + [
        set().union(*near_duplicates)
    ] * bool(near_duplicates)
    deduped_counts = Counter(line for lines in deduped_pages for line in lines)
    return {
        line
        for line, count in deduped_counts.items()
        if count >= 3 and count / len(deduped_pages) > max_ratio
    }


def test_near_duplicates_and_footers_match_reference(spark, either_join):
    rng = random.Random(8)
    footers = [" ".join(random_words(-seed, 4)) for seed in range(1, 12)]
    articles = [
        [" ".join(random_words(rng.random(), rng.randint(2, 40))) for _ in range(5)]
        for _ in range(80)
    ]
    rows = []
    for doc_id in range(150):
        lines = [
            *articles[min(rng.randrange(80), rng.randrange(80))],
            "",
            f" {rng.choice(footers)}",
        ]
        lines[rng.randrange(6)] += f" edition {doc_id}"
        rows.append((doc_id, rng.choice("ab"), "\n".join(lines)))
    boilerplate_by_host = {
        host: reference_boilerplate({row[2] for row in rows if row[1] == host}, 0.07)
        for host in "ab"
    }
    expected = (
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if line.strip() not in boilerplate_by_host[host]
            ),
        )
        for doc_id, host, text in rows
    )
    assert all(boilerplate_by_host.values())
    assert to_multiset(
        remove_boilerplate(make_df(spark, PAGE_SCHEMA, rows), "host", 0.07).select(
            "doc_id", "text"
        )
    ) == to_multiset(expected)


def test_removes_line_only_from_hosts_where_it_exceeds_max_ratio(spark, either_join):
    cases_by_host = {
        "a": [
            ("menu\nhalf\n\n1", "half\n\n1", 1),
            ("2\n menu\r\n\nhalf\nmenu", "2\n\nhalf", 2),
            ("menu", "", 1),
        ],
        "b": [
            ("menu\nx", "menu\nx", 0),
            ("y\ny\ny\ny", "y\ny\ny\ny", 0),
            ("menu", "menu", 0),
        ],
    }
    rows, expected = [], []
    for host, pages in cases_by_host.items():
        for doc_id, (before, *after) in enumerate([*pages, (None, None, 0)]):
            rows.append((doc_id, host, before))
            expected.append((doc_id, host, *after))
    result_df = remove_boilerplate(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows), "Lines_Removed"),
        "host",
        0.5,
        min_pages=2,
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(expected)
    assert_conflicting_columns_preserved(result_df)


def test_removes_low_frequency_footers_from_large_host(spark, either_join):
    footers = ["imprint"] * 20 + ["Impressum"] * 15 + ["aviso legal"] * 10
    rows = [
        (doc_id, "a", f"page {doc_id}\n{footer}")
        for doc_id, footer in enumerate(footers)
    ]
    expected = [(doc_id, "a", f"page {doc_id}", 1) for doc_id in range(45)]
    unchanged_rows = [
        (doc_id, "a", f"page {doc_id}" + "\na quotation" * (doc_id < 50))
        for doc_id in range(45, 500)
    ]
    result_df = remove_boilerplate(
        make_df(spark, PAGE_SCHEMA, rows + unchanged_rows), "host"
    )
    assert to_multiset(result_df) == to_multiset(
        [*expected, *((*row, 0) for row in unchanged_rows)]
    )


def test_duplicate_pages_lose_only_lines_shared_with_other_pages(spark, either_join):
    bodies = ["a story\nits end"] * 30 + ["second", "third"]
    rows = [(doc_id, "a", f"{body}\nfoot") for doc_id, body in enumerate(bodies)]
    result_df = remove_boilerplate(make_df(spark, PAGE_SCHEMA, rows), "host")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, "a", body, 1) for doc_id, body in enumerate(bodies)
    )


def test_duplicate_pages_do_not_affect_footer_detection(spark, tmp_path):
    footer_rows = [(doc_id, "a", f"page {doc_id}\nfoot") for doc_id in range(3)]
    unchanged_rows = [
        (doc_id, "a", ("copy", "", None)[doc_id % 3]) for doc_id in range(3, 1000)
    ]
    unchanged_rows += [
        (1000, "b", "page 0\nfoot"),
        (1001, "b", "page 0\nfoot"),
        (1002, "b", "page 1\nfoot"),
    ]
    documents_df = make_df(
        spark, "doc_id long, source string, text string", footer_rows + unchanged_rows
    )
    pq.write_table(documents_df.toArrow(), tmp_path / "documents.parquet")
    result_df = queries.texts_without_boilerplate(spark, str(tmp_path))
    expected = [(doc_id, "a", f"page {doc_id}", 1) for doc_id in range(3)]
    assert to_multiset(result_df) == to_multiset(
        [*expected, *((*row, 0) for row in unchanged_rows)]
    )
    assert_matches_sql(result_df, queries_sql.TEXTS_WITHOUT_BOILERPLATE, str(tmp_path))


def test_handles_edge_case_rows(spark, either_join):
    long_page_lines = [f"line {i}" for i in range(100_000)]
    rows = [
        (None, None, "foot\na"),
        (None, None, "foot\na"),
        (1, None, "\nfoot\n".join(long_page_lines)),
        (2, None, ""),
    ]
    rows += [(3, "", "foot"), (4, "tiny", "only\npage")]
    expected = [
        *[(None, None, "a", 1)] * 2,
        (1, None, "\n".join(long_page_lines), 99_999),
        *((*row, 0) for row in rows[3:]),
    ]
    # The duplicate row counts once, so this is the third page with the footer.
    rows.append((5, None, "foot\nb"))
    expected.append((5, None, "b", 1))
    assert to_multiset(
        remove_boilerplate(make_df(spark, PAGE_SCHEMA, rows), "host")
    ) == to_multiset(expected)
    assert remove_boilerplate(make_df(spark, PAGE_SCHEMA, []), "host").collect() == []


def test_groups_pages_by_url_host(spark):
    page_urls = ["http://a.io/1", "https://A.IO/2", "http://a.io?3", "http://b.io/"]
    pages_df = make_df(
        spark,
        "page_id long, url string, body string",
        [(1, url, f"menu\n{url}") for url in page_urls],
    )
    with_host_df = pages_df.withColumn("site", urls.host("url"))
    result_df = remove_boilerplate(
        with_host_df, "site", id_column="page_id", text_column="body"
    )
    assert to_multiset(result_df.select("body")) == to_multiset(
        zip([*page_urls[:3], "menu\nhttp://b.io/"])
    )


def test_report_matches_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    result_df = queries.texts_without_boilerplate(spark, input_dir)
    assert result_df.filter("lines_removed > 0").count() > 50
    assert_matches_sql(result_df, queries_sql.TEXTS_WITHOUT_BOILERPLATE, input_dir)
