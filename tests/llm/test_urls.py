"""Tests for URL rules and the path template tree, using synthetic sites."""

from collections import Counter

from tests.llm.support import bag, create_partitioned_df, generate_text
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.urls import fit_templates, classify_urls, label_pages


def pages(spark, urls):
    return create_partitioned_df(
        spark, list(enumerate(urls)), "page_id BIGINT, url STRING"
    )


def fit_template_tree(spark, records):
    return fit_templates(
        create_partitioned_df(spark, records, "url STRING, unwanted BOOLEAN")
    )


def test_longest_matching_rule_takes_precedence(spark):
    www, long_path = "www.example.com", "/a" * 20_000
    expected = {
        "https://WWW.Example.com/en/1?a=/b": (www, "/en/1", f"{www}/en/", "allow"),
        "http://a.example.com/en/#x": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/\nx://y": ("net", "/fr/\nx://y", "net/fr/", "block"),
        "http://Ä.net:80/es/": ("Ä.net:80", "/es/", None, "allow"),
        f"://x.org{long_path}": ("x.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tree = fit_template_tree(spark, [])
    classified_df = classify_urls(pages(spark, [*expected] * 2), URL_RULES, tree)
    assert bag(classified_df, "host", "path", "rule", "verdict") == Counter(
        [*expected.values()] * 2
    )
    assert classify_urls(pages(spark, []), [], tree).isEmpty()


def test_templates_classify_unseen_urls(spark):
    labelled = [("http://a.org/news/1", None), ("http://tiny.org/ads/1", True)]
    for n in range(40):
        slug = generate_text(n, 3).replace(" ", "-")
        labelled += [
            (f"http://a.org/{segment}/{slug}", True) for segment in ("tag", "search")
        ]
        labelled += [
            (f"http://a.org/{segment}/{n}.html", n == 7) for segment in ("news", "blog")
        ]
        labelled += [
            (f"http://b.org/{slug}/login", True),
            (f"http://b.org/{slug}/about", False),
        ]
        labelled += [
            (f"http://c.org/tag/{slug}", False),
            (f"http://d.org/{n:032x}", n < 20),
        ]
    expected = {
        "http://a.org/tag/unseen": ("/search|.../*", "block"),
        "http://a.org/news/999.html": ("/blog|.../{n}.html", "allow"),
        "http://a.org/tag": ("/search|...", "allow"),
        "http://b.org/stranger/login": ("/*/login", "block"),
        "http://b.org/stranger/about": ("/*/about", "allow"),
        "http://c.org/tag/unseen": ("/tag/*", "allow"),
        f"http://d.org/{'f' * 32}": ("/{id}", "allow"),
        "http://tiny.org/ads/1": ("/*/*", "allow"),
        "http://unknown.org/tag/a/b": ("/*/*/*", "allow"),
    }
    classified_df = classify_urls(
        pages(spark, expected), [], fit_template_tree(spark, labelled)
    )
    actual = sorted(classified_df.select("page_id", "template", "verdict").collect())
    assert [tuple(row[1:]) for row in actual] == list(expected.values())


def test_blocked_and_thin_content_pages_are_labelled_unwanted(spark):
    full_html = f"<p>{generate_text(1, 50)}</p>"
    thin_html = f"<script>{generate_text(1, 60)}</script>{generate_text(1, 49)}"
    expected = [
        ("http://a.net/en/", full_html, False),
        ("http://a.net/es/", full_html, True),
        ("http://b.net/en/", thin_html, True),
        ("http://c.net/en/", None, None),
        ("http://c.net/fr/", None, True),
    ]
    crawl_df = create_partitioned_df(
        spark, [row[:2] for row in expected], "url STRING, html STRING"
    )
    labels = bag(label_pages(crawl_df, URL_RULES), "url", "unwanted")
    assert labels == Counter((url, unwanted) for url, _, unwanted in expected)
