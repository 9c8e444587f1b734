from __future__ import annotations

from unittest.mock import patch

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, rows
from touchline.llm import queries, sql, url_filter
from touchline.llm.url_filter import build_trie, filter_urls, longest_match
from touchline.sources.tables import create_control_table

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("xy/", max_size=4).map("/{}".format)
RULES = st.lists(st.tuples(HOSTS, PATHS), max_size=8)


@settings(max_examples=500, deadline=None, database=None)
@given(RULES, RULES, HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(allow_rules, block_rules, host, path):
    matches = [
        (len(host_suffix + path_prefix), is_blocked, host_suffix + path_prefix)
        for rules, is_blocked in ((allow_rules, False), (block_rules, True))
        for host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    trie = build_trie(map("".join, allow_rules), map("".join, block_rules))
    assert longest_match(trie, host, path) == (max(matches)[:0:-1] if matches else None)


def test_verdicts_for_typical_and_edge_case_urls(spark):
    expected = [
        (
            "http://WWW.Example.ORG/en/12?q=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2#top", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("x://Ä.com/de/a\nb://c", "Ä.com", "/de/a\nb://c", "com/de/", "block"),
        (
            "x://a.com/de/" + "y/" * 100_000,
            "a.com",
            "/de/" + "y/" * 100_000,
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_control_table(spark, [row[:1] for row in expected], "url string"),
        "host",
        "rule",
    )
    verdicts_df = filter_urls(pages_df, queries.ALLOWED_URLS, queries.BLOCKED_URLS)
    assert_same_rows(
        rows(verdicts_df, "url", "host", "path", "rule", "verdict"), expected
    )
    assert set(
        rows(filter_urls(pages_df, [], [], default="block"), "rule", "verdict")
    ) == {(None, "block")}
    assert filter_urls(pages_df.limit(0), [], ["com"]).isEmpty()


def test_rejects_rule_list_too_large_to_broadcast():
    with patch.object(url_filter, "MAX_TRIE_NODES", 5), pytest.raises(
        ValueError, match="broadcast"
    ):
        build_trie([], [f"site{i}.example/" for i in range(5)])


def test_url_verdicts_matches_reference_sql_without_shuffle(spark, larger_sample_dir):
    verdicts_df = queries.url_verdicts(spark, larger_sample_dir)
    assert "Exchange" not in physical_plan(verdicts_df) and "html" not in physical_plan(
        verdicts_df
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_sample_dir}/pages.parquet").create_view(
            "pages"
        )
        assert_same_rows(
            verdicts_df.collect(), connection.sql(sql.URL_VERDICTS_SQL).fetchall()
        )
