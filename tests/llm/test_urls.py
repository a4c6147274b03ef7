"""The hosts and pages in these tests are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerward.llm.jobs import URL_RULES
from ledgerward.llm.urls import fit_templates, classify_urls, looks_like_junk
from ledgerward.session import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, to_tuples
from tests.llm.corpora import generate_text, with_conflicting_columns

LABEL_SCHEMA = "url string, is_junk boolean"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


@pytest.fixture(scope="module")
def tree(spark):
    labelled_urls = [(None, True), ("http://shop.test/tag/1", None)]
    for i in range(60):
        slug = "-".join(generate_text(i, 3).split())
        labelled_urls += [
            (f"http://shop.test/{section}/{slug}", i == 0)
            for section in ("news", "help")
        ]
        labelled_urls += [
            (f"http://shop.test/tag/{i}", True),
            (f"http://other.test/tag/{i}", False),
        ]
        labelled_urls += [
            (f"http://blog.test/{slug}/{leaf}", leaf == "print")
            for leaf in ("view", "print")
        ]
    labelled_urls += [("http://thin.test/a", True)] * 2
    return fit_templates(
        with_conflicting_columns(create_local_df(spark, labelled_urls, LABEL_SCHEMA))
    )


def test_templates_generalise_and_are_blocked_by_junk_rate(spark, tree):
    cases = {
        "http://shop.test/tag/98765?x=1": ("shop.test/tag/*", "block"),
        "http://shop.test/news/never-seen": ("shop.test/{help,...}/*", "allow"),
        "http://other.test/tag/5": ("other.test/*/*", "allow"),
        "http://blog.test/never-seen/print": ("blog.test/*/print", "block"),
        "http://blog.test/never-seen/view": ("blog.test/*/view", "allow"),
        "http://blog.test/a/b/c/d": ("blog.test/*/*", "allow"),
        "http://thin.test/a": ("thin.test/*", "allow"),
        "http://new.test": ("new.test", "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(cases)), tree, {}
    ).orderBy("page_id")
    assert (
        dict(zip(cases, to_tuples(classified_df.select("template", "verdict"))))
        == cases
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(classified_df))
    overridden_df = classify_urls(
        make_pages_df(spark, [(1, "http://shop.test/tag/1")]),
        tree,
        {"test/tag/": "allow"},
    )
    assert overridden_df.first().verdict == "allow"


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    long_path = "/en" * 20_000
    cases = {
        "https://WWW.Example.com/en/a?b/c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/#x": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        f"x://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://É.net/fr/\n://x/": ("É.net", "/fr/\n://x/", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://a.com?/": ("a.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_tree = fit_templates(create_local_df(spark, [], LABEL_SCHEMA))
    classified_df = classify_urls(
        make_pages_df(spark, [(None, url) for url in cases] * 2), empty_tree, URL_RULES
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        list(cases.values()) * 2,
    )


def test_flags_thin_content_and_noisy_pages_as_junk(spark):
    text = generate_text(1, 100)
    cases = {
        f"<p CLASS='{'A' * 900}'>{text} &amp; more</p>": False,
        f"<script>{text}</SCRIPT><p>Hello</p>": True,
        f"<p>{text.upper()}</p>": True,
        "<" * 50_000 + "<style" * 9000: False,
        "": True,
        None: None,
    }
    labels_df = create_local_df(spark, zip(cases), "html string").select(
        looks_like_junk(F.col("html"))
    )
    assert [label for (label,) in labels_df.collect()] == list(cases.values())
