"""Tests for URL rules and the template tree, using synthetic URLs."""

import pyarrow as pa
from pyspark.sql.functions import col

from pricemill.llm.queries import URL_RULES
from pricemill.llm.urls import (
    UrlRule,
    TemplateTreeConfig,
    classify_urls,
    looks_like_junk,
)
from tests.builders import collect_tuples
from tests.llm.corpus import table

PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "bad": pa.bool_()})


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/x" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://M.Example.COM/en/A?b=/c#d",
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/\n://y", "net", "/fr/\n://y", "net/fr/", "block"),
        ("x://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (f"x://a.net/es{long_path}", "a.net", f"/es{long_path}", "net/es/", "block"),
    ]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(None, None), (None, None), *((i, case[0]) for i, case in enumerate(cases))],
    )
    classified_df = classify_urls(
        pages, col("bad"), URL_RULES, TemplateTreeConfig(max_depth=2)
    )
    assert [row[1:5] for row in collect_tuples(classified_df)] == [
        case[1:] for case in [cases[0], cases[0], *cases]
    ]


def test_blocks_all_bad_templates_and_merges_similar_branches(spark, either_join):
    slugs = [a + b for a in "ghijk" for b in "lmnopq"]
    rows = [
        (f"x://a.org/tag/{slug}/{i}", True if i % 2 else None)
        for i, slug in enumerate(slugs)
    ]
    rows += [
        (f"x://a.org/{slug}/{'f' * 15}{i}.html", i == 0) for i, slug in enumerate(slugs)
    ]
    rows += [
        (f"x://b.org/{section}/{slug}", slug == "gl")
        for slug in slugs
        for section in ("tag", "news")
    ]
    rows += [("x://once.org/spam", True), ("x://a.org/tag/saved/1", True)]
    pages = table(spark, PAGES_SCHEMA, ((i, *row) for i, row in enumerate(rows)))
    classified_df = classify_urls(
        pages, col("bad"), [UrlRule("allow", "a.org", "/tag/saved")]
    )
    assert collect_tuples(
        classified_df.groupBy("host", "template", "verdict").count()
    ) == [
        ("a.org", "/*/{id}.html", "allow", 30),
        ("a.org", "/tag/*/{n}", "allow", 1),
        ("a.org", "/tag/*/{n}", "block", 30),
        ("b.org", "/*/*", "allow", 60),
        ("once.org", "/spam", "allow", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, PAGES_SCHEMA, []), col("bad")).isEmpty()


def test_pages_are_labelled_by_visible_text(spark):
    words = "plain words " * 20
    pages = [None, f"<script>{'{};' * 99}</script><p>{words}alphabets"]
    pages += [
        f"<p>{words}{'&amp;!' * 30}",
        f"<style>{words}",
        f"{words}<b>Casino</b>",
        "<" * 10**5,
    ]
    labels_df = spark.createDataFrame(
        [(html,) for html in pages], "html string"
    ).select(looks_like_junk("html"))
    assert [label for (label,) in labels_df.collect()] == [
        None,
        False,
        True,
        True,
        True,
        True,
    ]
