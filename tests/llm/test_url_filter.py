import random
import re

from tests.llm.support import add_conflicting_columns
from tests.support import frame, sort_rows, rows, settings
from vigilake.llm.url_filter import apply_url_rules

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_filter(pages, rules):
    for page_id, url in pages:
        url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (url_match[1].encode().lower().decode(), url_match[2])
            if url_match
            else ("", "")
        )
        matching_rules = [
            (len(domain + prefix), domain.count("."), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[
            2:
        ]


def test_nested_rules_across_many_partitions_match_brute_force(as_if_large):
    rng = random.Random(11)

    def make_host(labels, max_labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, max_labels)))

    def make_path(max_segments):
        return "".join(
            rng.choices(
                ["/", "/a", "/ab", "/😀", "/\uffff"], k=rng.randint(0, max_segments)
            )
        )

    verdicts = rng.choices(["allow", "block"], k=120)
    rules = [
        (make_host(["a", "ab", "a-b"], 3), make_path(2), verdict)
        for verdict in verdicts
    ]
    labels, suffixes = ["a", "AB", "a-b", "b", "É", "", "a:80"], [
        "",
        "?x=/a",
        "#/a",
        "\n",
    ]
    urls = [
        f"http://{make_host(labels, 5)}{make_path(4)}{rng.choice(suffixes)}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a.a/a",
        "://",
        "x://a://ab/",
        f"ftp://{'a.' * 20_000}ab{'/a' * 20_000}",
    ]
    pages = [
        *enumerate(urls + ["http://a.ab/a"] * 800),
        *[(None, "http://a/a")] * 2,
        (0, urls[0]),
    ]
    with settings({"spark.sql.shuffle.partitions": "13"}):
        actual = rows(
            apply_url_rules(
                add_conflicting_columns(frame(pages, PAGES_SCHEMA), "host"),
                frame(rules, RULES_SCHEMA),
            )
        )
    assert actual == sort_rows(reference_url_filter(pages, rules))


def test_rules_with_mixed_case_or_null_fields():
    rules = [
        ("Shop.Example", None, "allow"),
        (None, "/", "allow"),
        ("example", "/", None),
    ]
    pages_df = frame(
        [(1, "https://www.shop.example"), (2, "https://myshop.example/")], PAGES_SCHEMA
    )
    assert rows(
        apply_url_rules(pages_df, frame(rules, RULES_SCHEMA), "block"),
        "page_id",
        "rule",
        "verdict",
    ) == [
        (1, "shop.example", "allow"),
        (2, None, "block"),
    ]


def test_empty_tables():
    assert (
        rows(
            apply_url_rules(
                frame([], PAGES_SCHEMA), frame([("a", "/", "block")], RULES_SCHEMA)
            )
        )
        == []
    )
    result_df = apply_url_rules(
        frame([(1, "http://a/b")], PAGES_SCHEMA), frame([], RULES_SCHEMA)
    )
    assert rows(result_df) == [(1, "a", "/b", None, "allow")]
