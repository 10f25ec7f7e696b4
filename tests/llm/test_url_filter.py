"""Tests for URL rule matching and block propagation through redirects and canonical links."""

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import to_sorted_tuples
from wirewatch.llm.queries import URL_RULES
from wirewatch.llm.url_filter import RULE_SCHEMA, extract_aliases, filter_urls
from wirewatch.sources.tables import create_local_dataframe

# All URLs and pages in this file are synthetic test data.


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def canonical(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://a.example.com/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://M.WWW.Example.COM/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://net/es/": ("example.com", "", None, "allow"),
        "http://É.example.net/fr/é\n": ("É.example.net", "/fr/é\n", "net/fr/", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        ("block", None, "/"),
    ]
    rules = create_local_dataframe(
        spark, [*URL_RULES, *URL_RULES, *extra_rules], RULE_SCHEMA
    )
    rows = [(n or None, url, None) for n, url in enumerate(cases) for _ in range(2)]
    expected = [
        (n or None, *result)
        for n, result in enumerate(cases.values())
        for _ in range(2)
    ]
    result_df = filter_urls(pages(spark, rows), rules)
    assert (
        to_sorted_tuples(result_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_blocks_propagate_to_aliases_and_stop_at_allowed_urls(spark):
    blocked_url = "example.net/es/1"
    cases = [
        (
            "http://a.test/",
            canonical(f"https://{blocked_url}#top"),
            "block",
            blocked_url,
        ),
        ("https://B.test", canonical("//a.test"), "block", blocked_url),
        ("http://c.test/x", None, "block", blocked_url),
        ("http://c.test/x?other", None, "allow", None),
        ("http://example.com/ok", canonical("http://a.test/"), "allow", None),
        ("http://d.test/", canonical("http://example.com/ok"), "allow", None),
        ("http://example.net/fr/", canonical("http://e.test/"), "block", None),
        ("http://e.test/", canonical("/"), "block", "example.net/fr/"),
        ("http://f.test/", canonical("http://g.test/"), "allow", None),
        ("http://g.test/", canonical("http://f.test/"), "allow", None),
        (None, canonical("http://a.test/"), "allow", None),
    ]
    redirects = [
        ("http://c.test/x", "http://hop.test/"),
        ("http://hop.test/", "http://b.test/"),
    ]
    result_df = filter_urls(
        pages(spark, [(n, *case[:2]) for n, case in enumerate(cases)]),
        create_local_dataframe(spark, URL_RULES, RULE_SCHEMA),
        create_local_dataframe(
            spark,
            [*redirects, (None, "http://a.test/")],
            "origin string, location string",
        ),
    )
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert (
        to_sorted_tuples(result_df, "page_id", "verdict", "blocked_alias") == expected
    )


def test_extracts_aliases_from_full_html(spark):
    cases = {
        "<LINK href=../up?a=1&amp;b=2 REL='alternate Canonical'>": "http://s.test/up?a=1&b=2",
        """<meta http-equiv="Refresh" content="0; URL='next'">""": "http://s.test/dir/next",
        '<base href="http://t.test/b/">' + canonical("c"): "http://t.test/b/c",
        "<p>words " * 300_000 + canonical("/late"): "http://s.test/late",
        f"<!-- {canonical('/no')} --><script>'{canonical('/no')}'</script>": None,
        '<meta http-equiv="refresh" content="30"><link rel="icon" href="/i">': None,
        canonical("http://[broken"): None,
    }
    pages_df = pages(spark, [(1, "http://s.test/dir/page", html) for html in cases])
    targets = [
        target for (target,) in to_sorted_tuples(extract_aliases(pages_df), "target")
    ]
    assert targets == sorted(filter(None, cases.values()))


def test_empty_tables(spark):
    empty_rules = create_local_dataframe(spark, [], RULE_SCHEMA)
    assert filter_urls(pages(spark, []), empty_rules).collect() == []
    (page,) = filter_urls(
        pages(spark, [(1, "http://net/es/", "")]), empty_rules
    ).collect()
    assert (page.rule, page.verdict) == (None, "allow")
