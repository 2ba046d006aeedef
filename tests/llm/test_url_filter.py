"""Compare the URL filter's range join with brute-force rule matching. All URLs are synthetic."""

import random
import re

from fare_engine.llm.url_filter import BLOCK, apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_extra_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/no/scheme",
    "://",
    "http://a.org",
    "http://a.org?q=/a/#/b",
    "HTTP://B.A.ORG/A",
    "http://É.a.org/é\n🛫",
    "http://a.org:8080/a",
    "http://.a.org./",
    "x://ba.org/a/http://a.com/a",
    "http://a.org/" + "a/" * 50_000,
]


def pages(spark, urls):
    return table(spark, enumerate(urls), "page_id bigint, url string")


def rules(spark, rows):
    return table(spark, rows, "host string, path string, verdict string")


def expected_verdict(url: str | None, all_rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in all_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_nested_and_conflicting_rules_over_many_ranges(spark):
    rng = random.Random(7)

    def generate_host() -> str:
        labels = rng.choices(["a", "b", "ba", "a-b"], k=rng.randint(0, 3))
        return ".".join([*labels, rng.choice(["org", "com"])])

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/a", "/ab", "/é"], k=rng.randint(0, 3)))

    all_rules = [
        (generate_host(), generate_path() or "/", rng.choice(["allow", BLOCK]))
        for _ in range(150)
    ] + [("a.org", "", BLOCK)]
    urls = [
        *(f"https://{generate_host()}{generate_path()}" for _ in range(600)),
        *["http://a.org/a"] * 300,
        *EDGE_CASE_URLS,
    ]
    result_df = apply_url_rules(
        with_extra_columns(pages(spark, urls), "host", "key", "depth"),
        rules(spark, all_rules),
    )
    assert_same_rows(
        result_df.select("page_id", "key", "host", "path", "rule", "verdict"),
        [
            (page_id, "key", *expected_verdict(url, all_rules))
            for page_id, url in enumerate(urls)
        ],
    )


def test_incomplete_rules_are_ignored_and_the_default_applies(spark):
    edge_case_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("com", "/", None),
        ("com", "/?", "allow"),
    ]
    edge_case_rules.append(("A.Org", None, "allow"))
    result_df = apply_url_rules(
        pages(spark, ["http://a.org", "http://a.com/?", None]),
        rules(spark, edge_case_rules),
        default=BLOCK,
    )
    assert_same_rows(
        result_df.drop("url", "host", "path"),
        [(0, "a.org", "allow"), (1, None, BLOCK), (2, None, BLOCK)],
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(pages(spark, ["http://a.org/"]), rules(spark, []))
        .first()
        .verdict
        == "allow"
    )
    assert (
        apply_url_rules(pages(spark, []), rules(spark, [("org", "/", BLOCK)])).collect()
        == []
    )
