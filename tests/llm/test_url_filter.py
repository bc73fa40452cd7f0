"""Test the indexed URL filter against brute-force matching of every rule on every URL. All URLs are synthetic."""

import random
import re

import pytest

from pagemill.llm.queries import SITE_RULES, url_verdicts
from pagemill.llm.url_filter import (
    UNWANTED_PATTERNS,
    index_rules,
    classify_urls,
    create_rules_df,
)
from pagemill.session import sql_settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import read_rows, with_conflicting_columns, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://net/",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/a",
    "http://example.net/EN/a",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://user@example.com/de/",
    "http://a.example/?next=http://example.com/de/",
    "a\n://b\n.org/fr/\n#",
    "http://\u212a.İ.example.com/de/" + "x/" * 200_000,
    "http://casino.example.net/en/",
    "http://occasino.example/casinos",
]


def split_url(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    return host.encode().lower().decode(), path


def matches_rule(kind, rule, url):
    host, path = split_url(url)
    if kind == "site":
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )
    start_anchor, body, end_anchor = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", rule).groups()
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    regex = re.compile(
        "(?ais)"
        + "".join(wildcards.get(char) or re.escape(char) for char in body)
        + r"\Z" * len(end_anchor)
    )
    if start_anchor == "||":
        label_offsets = [
            url.find("://") + 3 + dot.start() for dot in re.finditer(r"\.", f".{host}")
        ]
        return "://" in url and any(
            regex.match(url, offset) for offset in label_offsets
        )
    return bool(regex.match(url) if start_anchor else regex.search(url))


def winner(rules, url):
    matching_rules = [
        rule for rule in rules if url is not None and matches_rule(*rule[:2], url)
    ]
    return max(
        matching_rules,
        key=lambda r: (r[0], len(r[1]), r[2] == "allow", r[1]),
        default=(None, None, "allow"),
    )


def make_urls_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_indexed_filter_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)
    words = ["a", "ab", "b", "ad", "ads", "x1", "Net"]

    def join_random_words(separators, max_words):
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, max_words))
        )[:-1]

    urls = [
        f"http://{join_random_words('..-', 3)}/{join_random_words('//?=.#', 4)}"
        for _ in range(600)
    ] + EDGE_CASE_URLS
    rules = [
        ("site", f"{join_random_words('.', 2).lower()}/{join_random_words('/', 2)}")
        for _ in range(25)
    ]
    rules += [
        (
            "pattern",
            rng.choice(["", "||", "^", "|http://"])
            + join_random_words("*^./", 4)
            + rng.choice("b^|."),
        )
        for _ in range(120)
    ]
    rules = [(*rule, rng.choice(["allow", "block"])) for rule in rules]
    expected = [
        (page_id, url, *split_url(url), *winner(rules, url))
        for page_id, url in enumerate(urls)
    ]
    assert len({row[5] for row in expected}) > 40
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_same_rows(
            classify_urls(make_urls_df(spark, urls), create_rules_df(spark, rules)),
            expected,
        )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    urls_df = make_urls_df(
        spark,
        [
            "http://example.net/en/a",
            "http://example.net/de/",
            "http://example.org/en/a",
        ],
    )
    expected_tokens = {
        "example.org/en/": "org",
        "example.net/xy": "net",
        "/en/*zz/de^": "de",
        "banner": "",
        "||a*.en.": "en",
    }
    rules = [
        ("site" if rule.startswith("example") else "pattern", rule, "block")
        for rule in expected_tokens
    ]
    assert (
        dict(
            collect_rows(
                index_rules(create_rules_df(spark, rules), urls_df).select(
                    "rule", "token"
                )
            )
        )
        == expected_tokens
    )


def test_query_reports_site_rule_and_falls_back_to_pattern(spark, datasets, tmp_path):
    urls = EDGE_CASE_URLS + [
        row["url"] for row in read_rows(datasets["sample"], "pages")
    ]
    rules = [("site", *rule) for rule in SITE_RULES.items()] + [
        ("pattern", r, "block") for r in UNWANTED_PATTERNS
    ]
    expected = [
        (
            page_id,
            *split_url(url),
            rule if kind == "site" else None,
            verdict,
            rule if kind == "pattern" else None,
        )
        for page_id, url in enumerate(urls)
        for kind, rule, verdict in [winner(rules, url)]
    ]
    assert_same_rows(
        url_verdicts(spark, write_corpus(tmp_path, pages=enumerate(urls))), expected
    )


def test_handles_edge_case_rows_and_rules_and_empty_input(spark):
    urls_df = spark.createDataFrame([(None, "x://a/")] * 2, "page_id long, url string")
    urls_df = with_conflicting_columns(urls_df, "token", "rule", "host", "key")
    tied_rules = [
        ("site", "a/", "block"),
        ("site", "a/", "allow"),
        ("site", "a/", "allow"),
    ]
    rules_df = create_rules_df(
        spark,
        [
            *tied_rules,
            ("pattern", "", "block"),
            ("site", None, "block"),
            (None, "a", None),
        ],
    )
    assert_same_rows(
        classify_urls(urls_df, rules_df),
        [(None, "x://a/", "a", "/", "site", "a/", "allow")],
    )
    assert_same_rows(
        classify_urls(urls_df, rules_df.limit(0), default="block").select(
            "rule", "verdict"
        ),
        [(None, "block")],
    )
    assert classify_urls(urls_df.limit(0), rules_df).collect() == []
    with pytest.raises(Exception, match="unknown kind or verdict"):
        classify_urls(urls_df, create_rules_df(spark, [("site", "a/", "maybe")]))
