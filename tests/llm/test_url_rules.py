"""Test the glob automaton against regular expressions and URL verdicts against reference SQL. All URLs are synthetic."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df, run_sql, with_extra_columns, words, write_pages
from weekwatch.llm import queries
from weekwatch.llm.globs import GlobAutomaton
from weekwatch.llm.url_rules import ALLOW, BLOCK, UrlRule, apply_url_rules

WILDCARD_REGEXES = {"?": "[^/]", "*": "[^/]*", "**": ".*"}
PATTERNS = st.lists(
    st.sampled_from(["a", "b", "/", "é", "?", "*", "**", "\\*"]), max_size=6
).map("".join)


def reference_match(pattern: str, text: str) -> bool:
    tokens = re.findall(r"\\.|\*\*?|.", pattern)
    return bool(
        re.fullmatch(
            "".join(
                WILDCARD_REGEXES.get(token, re.escape(token[-1])) for token in tokens
            ),
            text,
            re.DOTALL,
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 130),
    st.lists(PATTERNS, max_size=30),
    st.lists(st.text("ab/é*🙂\n", max_size=7), max_size=20),
)
def test_finds_first_matching_pattern_across_bitset_words(padding, patterns, texts):
    patterns = ["x" * (padding + 1), *patterns]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if reference_match(pattern, text)),
            -1,
        )
        for text in texts
    ]
    assert (
        GlobAutomaton.compile(patterns)
        .first_matches(pa.array(texts, pa.string()))
        .tolist()
        == expected
    )


def test_glob_rules_site_rules_and_tie_breaking(spark):
    rules = [
        UrlRule.glob(BLOCK, "*/**.exe"),
        UrlRule.site(ALLOW, "Docs.test"),
        UrlRule.site(ALLOW, "a.test/*x"),
        UrlRule.site(BLOCK, "test/*xyz"),
    ]
    expected = [
        ("http://docs.test", "Docs.test", ALLOW),
        ("http://w.DOCS.test/a/b.exe", "Docs.test", ALLOW),
        ("http://mydocs.test/a/b.exe?x", "*/**.exe", BLOCK),
        ("http://a.test/*xyz", "test/*xyz", BLOCK),
        ("http://a.test/axyz", None, BLOCK),
        (None, None, BLOCK),
    ]
    pages = with_extra_columns(
        make_df(spark, [row[:1] for row in expected], "url string"), "row decision host"
    )
    assert_same_rows(
        apply_url_rules(pages, rules, default=BLOCK).select("url", "rule", "verdict"),
        expected,
    )
    assert apply_url_rules(pages, []).filter(
        "verdict = 'allow' AND decision = 'own decision'"
    ).count() == len(expected)
    assert apply_url_rules(pages.limit(0), rules).collect() == []


def test_large_rule_set_matches_reference_lookup(spark):
    rng = random.Random(0)
    paths = ["/", "/a", "/a/b", "/c"]
    hosts = [
        f"{word}{n}.{rng.choice(['test', 'blogs.test'])}"
        for n, word in enumerate(words(rng, 50_000))
    ]
    site_verdicts = {
        host + path: rng.choice([ALLOW, BLOCK])
        for host in hosts
        for path in rng.sample(paths, 2)
    }
    site_verdicts |= {"blogs.test/a": BLOCK}
    glob_verdicts = {
        f"*/**.a-file-type-with-a-long-name-{n}": BLOCK for n in range(600)
    }
    rules = [
        *map(UrlRule.site, site_verdicts.values(), site_verdicts),
        *map(UrlRule.glob, glob_verdicts.values(), glob_verdicts),
    ]
    verdicts = site_verdicts | glob_verdicts
    expected = []
    for _ in range(3_000):
        host = rng.choice(["", "", "www.", "not"]) + rng.choice(hosts)
        path = rng.choice(
            [
                *paths,
                "",
                "/a/bc",
                f"/x.a-file-type-with-a-long-name-{rng.randrange(900)}",
            ]
        )
        domains = (host.split(".", depth)[-1] for depth in range(4))
        candidates = {domain + path[:end] for domain in domains for end in range(6)} | {
            f"*/**{path[2:]}"
        }
        rule = min(
            verdicts.keys() & candidates,
            key=lambda name: (-len(name), verdicts[name] == ALLOW, name),
            default=None,
        )
        expected.append(
            (f"https://{host}{path}?q", host, path, rule, verdicts.get(rule, ALLOW))
        )
    assert_same_rows(
        apply_url_rules(
            make_df(spark, [row[:1] for row in expected], "url string"), rules
        ),
        expected,
    )


def test_url_verdicts_matches_sql_on_edge_cases(spark, tmp_path):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://ORG?/",
        "x://notorg/",
        "x://a.org:80/es/",
    ]
    urls += [
        "x://a.net/b.org/",
        "x://Ä.Example.ORG/es/#a",
        "x://example.org/en/12?a://b",
        "x://example.org/ES/",
    ]
    urls += [
        "x://a\n.com/de/\n",
        "x://myexample.org/es/",
        f"x://{'a.' * 5000}com/de/{'b' * 10**6}",
        "x://org/",
    ]
    write_pages(
        tmp_path, [(index % 9 or None, url, "") for index, url in enumerate(urls)]
    )
    assert_same_rows(
        queries.url_verdicts(spark, str(tmp_path)),
        run_sql(queries.URL_VERDICTS_SQL, tmp_path),
    )


def test_url_verdicts_matches_sql_on_small_dataset(spark, small_dir):
    assert_same_rows(
        queries.url_verdicts(spark, small_dir),
        run_sql(queries.URL_VERDICTS_SQL, small_dir),
    )
