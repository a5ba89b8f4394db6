"""Tests for URL parsing, rule matching and the URL classifier. All URLs are synthetic."""

from collections import Counter

import pytest

from chatlake.llm.queries import URL_RULES
from chatlake.llm.url_filter import UrlClassifier, classify_urls
from tests.llm.corpora import (
    count_row_values,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "url string, blocked boolean"
PAGE_SCHEMA = "page_id long, url string"


def make_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    """Generate (url, blocked) rows. A quarter have a spam keyword in the host, and another quarter in the path."""
    rows = []
    for seed in seeds:
        site, page = generate_text(seed, 2).replace(".", "").split()
        host_keyword = "casino" * (seed % 4 == 0)
        path_keyword = "pills" * (seed % 4 == 1)
        rows.append(
            (
                f"https://{site}{host_keyword}.example.net/{path_keyword}{page}",
                seed % 4 < 2,
            )
        )
    return rows


@pytest.fixture(scope="module")
def classifier(spark) -> UrlClassifier:
    rows = [
        *make_labelled_urls(range(200)),
        (None, True),
        ("https://example.net", None),
    ]
    return UrlClassifier.fit(
        with_clashing_columns(spark.createDataFrame(rows, LABEL_SCHEMA)),
        features=1 << 14,
    )


def test_held_out_accuracy(spark, classifier):
    rows = make_labelled_urls(range(1000, 1200))
    pages = spark.createDataFrame(
        [(page_id, url) for page_id, (url, _) in enumerate(rows)], PAGE_SCHEMA
    )
    classified_df = classify_urls(pages, classifier)
    assert (
        sum(
            (row.verdict == "block") == rows[row.page_id][1]
            for row in classified_df.collect()
        )
        >= 196
    )
    assert "Exchange" not in get_physical_plan(
        classified_df
    ) and "EvalPython" not in get_physical_plan(classified_df)


def test_parses_edge_case_urls_and_applies_rules(spark, classifier):
    long_path = "/" + "ka" * 100_000
    cases = [
        (
            "https://Casino.EXAMPLE.org/en/2?a=/#",
            "casino.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        (
            "http://example.org/en/17#x",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        (
            "http://a.b.example.org/es/",
            "a.b.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "x://com/de/\nhttp://b.org/",
            "com",
            "/de/\nhttp://b.org/",
            "com/de/",
            "block",
        ),
        (
            "http://casino.example.com/fr/1",
            "casino.example.com",
            "/fr/1",
            "com/fr/",
            "allow",
        ),
        ("http://casino.example.org?/", "casino.example.org", "", None, "block"),
        ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
        (f"http://example.org{long_path}", "example.org", long_path, "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame([(None, case[0]) for case in cases], PAGE_SCHEMA)
    )
    classified_df = classify_urls(pages, classifier, URL_RULES)
    assert count_row_values(
        classified_df, "host", "path", "rule", "verdict"
    ) == Counter(case[1:] for case in cases)


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([("http://example.net/", True)], "block")]
)
def test_insufficient_labels_yield_constant_classifier(spark, labels, verdict):
    model = UrlClassifier.fit(spark.createDataFrame(labels, LABEL_SCHEMA))
    assert (
        classify_urls(
            spark.createDataFrame([(1, "http://a.example/")], PAGE_SCHEMA), model
        )
        .first()
        .verdict
        == verdict
    )


def test_empty_table(spark, classifier):
    assert (
        classify_urls(
            spark.createDataFrame([], PAGE_SCHEMA), classifier, URL_RULES
        ).collect()
        == []
    )
