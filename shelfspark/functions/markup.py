"""A lenient HTML parser for selecting elements from a stored page.

Spark's XPath functions reject the unclosed tags common in real pages, so this parser runs inside tasks instead.
It accepts any text: comments, scripts and styles are skipped, an unclosed element ends with its parent or at the end
of the input, and a truncated final tag is dropped.
"""

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

# One (tag, classes) pair per descendant step; an empty tag matches any element.
Selector = list[tuple[str, frozenset[str]]]

# The HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</script(?=[\s/>])[^>]*+>?|\Z)
      | style(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</style(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>
      | /?[a-z].*
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_SELECTOR_STEP_RE = re.compile(r"[\w-]*(\.[\w-]+)*")


def parse_selector(text: str) -> Selector:
    """A CSS selector made of tags, classes and descendant steps, such as 'ul.breadcrumb li a'."""
    steps = text.split()
    if not steps or not all(_SELECTOR_STEP_RE.fullmatch(step) for step in steps):
        raise ValueError(
            f"a selector may only hold tags, classes and descendant steps: {text!r}"
        )
    return [
        (tag.lower(), frozenset(classes))
        for tag, *classes in (step.split(".") for step in steps)
    ]


class HtmlPage:
    """A parsed HTML page. Elements are identified by their start tag's index, so they sort in document order."""

    def __init__(self, body: str):
        parts = _MARKUP_RE.split(body)
        self._texts = parts[0::4]
        self._attribute_texts = parts[3::4]
        tags = [tag and tag.lower() for tag in parts[2::4]]
        self._attributes: dict[str, dict[str, str]] = {}
        self._by_tag = by_tag = defaultdict(list)
        self._ends = ends = [len(tags)] * len(tags)

        stack: list[int] = []
        open_by_tag = defaultdict(list)
        for index, (slash, tag, attribute_text) in enumerate(
            zip(parts[1::4], tags, self._attribute_texts)
        ):
            if slash:
                # An end tag closes the innermost matching open element, if any, along with its open descendants.
                start_index = open_by_tag[tag][-1] if open_by_tag[tag] else index
                while stack and stack[-1] >= start_index:
                    element = stack.pop()
                    open_by_tag[tags[element]].pop()
                    ends[element] = index
            elif tag:
                by_tag[tag].append(index)
                if tag in _VOID_TAGS or (
                    attribute_text[-1:] == "/" and _is_self_closing(attribute_text)
                ):
                    ends[index] = index
                else:
                    stack.append(index)
                    open_by_tag[tag].append(index)

    def select(self, selector: Selector) -> list[int]:
        """Return the matching elements in document order."""
        matches = None
        for tag, classes in selector:
            found = (
                self._by_tag[tag]
                if tag
                else sorted(e for group in self._by_tag.values() for e in group)
            )
            if matches is not None:
                found = self._below(matches, found)
            matches = (
                [
                    element
                    for element in found
                    if classes.issubset(self.classes(element))
                ]
                if classes
                else found
            )
        return matches

    def first_within(self, parent: int, elements: list[int]) -> int | None:
        """Return the first descendant of `parent` among the sorted `elements`, or None."""
        index = bisect_right(elements, parent)
        return (
            elements[index]
            if index < len(elements) and elements[index] < self._ends[parent]
            else None
        )

    def attribute(self, element: int | None, name: str) -> str | None:
        if element is None:
            return None
        text = self._attribute_texts[element]
        if text not in self._attributes:
            self._attributes[text] = {
                key.lower(): _unescape_html(double or single or unquoted)
                for key, double, single, unquoted in _ATTRIBUTE_RE.findall(text)
            }
        return self._attributes[text].get(name)

    def classes(self, element: int | None) -> list[str]:
        return (self.attribute(element, "class") or "").split()

    def text(self, element: int | None, trim_chars: str) -> str | None:
        """Concatenate the element's text nodes without a separator, stripping `trim_chars` from each."""
        if element is None:
            return None
        return "".join(
            [
                _unescape_html(node).strip(trim_chars)
                for node in self._texts[element + 1 : self._ends[element] + 1]
            ]
        )

    def _below(self, parents: list[int], elements: list[int]) -> list[int]:
        descendants, subtree_end = [], 0
        for parent in parents:
            if parent >= subtree_end:
                subtree_end = self._ends[parent]
                descendants += elements[
                    bisect_right(elements, parent) : bisect_left(elements, subtree_end)
                ]
        return descendants


def _is_self_closing(attribute_text: str) -> bool:
    """Check that a start tag's trailing slash is not part of an unquoted attribute value."""
    return not any(
        match.end(4) == len(attribute_text)
        for match in _ATTRIBUTE_RE.finditer(attribute_text)
    )


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for a numeric entity with thousands of digits.
        return text
