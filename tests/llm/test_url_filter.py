import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sql_rows, write_tables
from tests.support import assert_rows
from trialtide.llm import job_sql, jobs
from trialtide.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules

HOSTS = st.text("ab.", max_size=5)
PATHS = st.text("ab/", max_size=5)


@settings(max_examples=500)
@given(
    st.lists(st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_brute_force(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if (not rule.host or f".{host}".endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    assert RuleTrie(rules).match(host, path) == max(
        matching_rules, key=Rule.precedence, default=None
    )


def test_trie_prefers_block_on_tie_and_enforces_size_limit():
    rules = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "ORG", "/"), Rule(ALLOW, "org", "/")]
    assert RuleTrie(rules).match("a.org", "/x").verdict == BLOCK
    with pytest.raises(ValueError, match="max_characters"):
        RuleTrie(rules, max_characters=10)


def test_rules_handle_edge_case_urls(table):
    long_path = "/es/" + "a/" * 100_000
    cases = [
        (
            "HTTP://A.Example.ORG/en/12?x=/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("x://example.org/en/2#/es/", "example.org", "/en/2", "org/", ALLOW),
        ("x://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("x://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        ("x://example.org?/es/", "example.org", "", None, ALLOW),
        ("x://É.com:80/de/", "É.com:80", "/de/", None, ALLOW),
        *[("\n://a.com/de/\nb://c", "a.com", "/de/\nb://c", "com/de/", BLOCK)] * 2,
        *((url, "", "", None, ALLOW) for url in (None, "", "a.com/de/")),
    ]
    pages = table([(case[0], "clash") for case in cases], "url string, host string")
    assert_rows(apply_url_rules(pages, RuleTrie(jobs.URL_RULES)), cases)


def test_job_matches_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, job_sql.PAGE_URL_VERDICTS_SQL)
    assert_rows(jobs.judge_page_urls(spark, sample_dir), expected)


def test_empty_input(spark, tmp_path):
    assert jobs.judge_page_urls(spark, write_tables(tmp_path)).collect() == []
