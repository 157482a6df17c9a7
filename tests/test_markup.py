"""Tests for the HTML parsing and URL helpers. All markup, valid or malformed, is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.functions.markup import HtmlPage, parse_selector
from shelfspark.functions.text import WHITESPACE
from shelfspark.functions.urls import is_absolute, resolve_url
from tests.brute_force import TreeBuilder

HTML_FRAGMENTS = [
    *(
        "<ul>",
        "<UL class='x y'>",
        "</ul>",
        "<li>",
        "<li class=x>",
        "</LI >",
        "<a>",
        '<a href="1>2" class="y">',
        "</a>",
    ),
    *(
        "<a/>",
        "<a href=b/>",
        "<br>",
        "<b>",
        "</b>",
        "</nothing>",
        "<!-- <a> -->",
        "<script>'<a>'</script>",
    ),
    *("<!DOCTYPE html>", "text", " a b ", "&amp;", "&#163;", "&nbsp;", "1 < 2 "),
]


def select_texts(body: str, css: str) -> list[str]:
    page = HtmlPage(body)
    return [
        page.text(element, WHITESPACE) for element in page.select(parse_selector(css))
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25),
    st.sampled_from(["ul li a", "ul.x.y a", ".x .y", "li li", "a"]),
)
def test_select_matches_reference_tree_parser(fragments, css):
    body = "".join(fragments)
    assert select_texts(body, css) == [
        node.text() for node in TreeBuilder(body).root.find(css)
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.text("<>/!-=\"' &#;[?abp1\n"))
def test_arbitrary_input_does_not_raise(body):
    page = HtmlPage(body)
    for element in page.select(parse_selector("a")):
        resolve_url("https://shop.example/", page.attribute(element, "b"))
        page.text(element, WHITESPACE)


@pytest.mark.parametrize(
    "ending", ["<", "<b", '<b title="x>y', "</", "</a", "<!-- x > y", "<script>x"]
)
def test_truncated_markup_is_dropped(ending):
    assert select_texts(f"<a>kept{ending}", "a") == [
        "kept<" if ending == "<" else "kept"
    ]


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<!--",
        "<script ",
        "</b>",
        "<a =",
        "<b>",
        "&#1",
        "1",
        "<script/>",
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.monotonic()
    select_texts("<a>&#" + piece * 100_000, "a")
    assert time.monotonic() - start_time < 5


def test_attributes():
    page = HtmlPage(
        """<A data-title='no' TITLE = 'It&#39;s "x"' href=a/b?c=d&amp;e empty>"""
    )
    values = [page.attribute(0, name) for name in ("title", "href", "empty", "absent")]
    assert values == ['It\'s "x"', "a/b?c=d&e", "", None]


@pytest.mark.parametrize("css", ["", "a > b", "#id", "a[href]", "a."])
def test_unsupported_selectors_are_rejected(css):
    with pytest.raises(ValueError):
        parse_selector(css)


@pytest.mark.parametrize(
    ("href", "expected"),
    [
        ("g:h", "g:h"),
        ("g", "http://a/b/c/g"),
        ("./g/", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("?", "http://a/b/c/d;p?"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("/./g/.", "http://a/g/"),
        ("..g", "http://a/b/c/..g"),
        ("g//é?y/../x", "http://a/b/c/g//é?y/../x"),
        ("https://[x/y/../z", "https://[x/z"),
        ("", "http://a/b/c/d;p?q#f"),
        (None, "http://a/b/c/d;p?q#f"),
    ],
)
def test_resolve_url_follows_rfc_3986(href, expected):
    assert resolve_url("http://a/b/c/d;p?q#f", href) == expected


def test_only_urls_with_a_scheme_are_absolute():
    assert [is_absolute(url) for url in ("https://a", "//a", "/a:b", "", None)] == [
        True,
        False,
        False,
        False,
        False,
    ]
