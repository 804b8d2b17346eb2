import random
from collections import Counter

import pytest

from shelfmill.llm.queries import URL_RULES
from shelfmill.llm.url_filter import ALLOW, BLOCK, UrlRule, build_trie, apply_url_rules
from shelfmill.operators.frames import create_literal_df
from tests.llm.samples import with_clashing_columns


def run_url_filter(spark, urls, rules, **options):
    result_df = apply_url_rules(
        with_clashing_columns(create_literal_df(spark, zip(urls), "url string")),
        rules,
        **options,
    )
    return list(
        map(tuple, result_df.select("host", "path", "rule", "verdict").collect())
    )


def test_url_edge_cases(spark):
    long_path = "/fr/" + "x/" * 100_000
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "http://example.com?x=/en/": ("example.com", "", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "a://É.EXAMPLE.com/en/b://c#d": (
            "É.example.com",
            "/en/b://c",
            "example.com/en/",
            BLOCK,
        ),
        "://m.www.example.com/en/\n": (
            "m.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            ALLOW,
        ),
        f"http://net{long_path}": ("net", long_path, "net/fr/", BLOCK),
    }
    assert Counter(run_url_filter(spark, [*expected] * 2, URL_RULES)) == Counter(
        [*expected.values()] * 2
    )


def test_random_rules_match_brute_force(spark):
    rng = random.Random(9)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "".join(
            f"/{rng.choice(['', 'x', 'xy'])}" for _ in range(rng.randrange(4))
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path())
        for _ in range(60)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1000)]
    for host, path, rule, verdict in run_url_filter(spark, urls, rules, default=BLOCK):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        best = max(
            matches,
            key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            default=None,
        )
        assert (rule, verdict) == (
            (best.host + best.path, best.verdict) if best else (None, BLOCK)
        )


def test_rules_are_case_sensitive_only_in_path(spark):
    results = run_url_filter(
        spark, ["http://a.org/X", "http://a.org/x"], [UrlRule(BLOCK, "A.org", "/X")]
    )
    assert [row[2:] for row in results] == [("a.org/X", BLOCK), (None, ALLOW)]


def test_many_rules_under_same_parent_path(spark):
    rules = [
        UrlRule([ALLOW, BLOCK][n % 2], "a.org", f"/user{n}") for n in range(20_000)
    ]
    paths = ["/user", "/user7", "/user123x/y", "/user199980", "/user20000"]
    results = run_url_filter(spark, [f"http://a.org{path}" for path in paths], rules)
    assert [row[2:] for row in results] == [
        (None, ALLOW),
        ("a.org/user7", BLOCK),
        ("a.org/user123", BLOCK),
        ("a.org/user19998", ALLOW),
        ("a.org/user2000", ALLOW),
    ]


def test_empty_table(spark):
    assert run_url_filter(spark, [], URL_RULES) == []


def test_rejects_malformed_rules():
    with pytest.raises(ValueError, match="not a valid rule"):
        build_trie([UrlRule(BLOCK, "example.com", "no-slash")])
