"""Extract raw strings from shop page HTML. This is the only per-row step that runs in Python.

Spark's XML functions reject unclosed tags and a regular expression cannot handle nesting, so an
Arrow UDF locates the elements. Cleaning, casting and validation stay in Spark.
"""

import re
import sys
from bisect import bisect
from collections.abc import Callable
from functools import lru_cache
from html import entities, unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# CSS descendant selectors for each field of a shop page.
LINK_SELECTORS = {"products": "article.product_pod h3 a", "next": "li.next a"}
PRODUCT_SELECTORS = {
    "title": "div.product_main h1",
    "breadcrumb": "ul.breadcrumb li a",
    "rating": "p.star-rating",
    "rows": "table.table.table-striped tr",
    "labels": "table.table.table-striped tr th",
    "values": "table.table.table-striped tr td",
}

# Matches a comment, a script or style with its content, a tag, a truncated tag, or a declaration.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?=[sS])(?i:(script|style)(?=[\s/>]) (?:[^<]+|<(?!/\1[\s/>]))*+ [^>]*>?)
           | (/?[a-zA-Z][^\s/>]*+) (?:>|((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))*+)>)
           | /?[a-zA-Z].*
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|\w++(?:;|(?!=)))", re.ASCII)
_WORD = re.compile(r"\S+", re.ASCII)

# Structural tags, each mapped to the open elements that its start tag implicitly closes.
# All other tags only separate text nodes.
_BLOCKS = (
    "article aside div footer form h1 h2 h3 h4 header main nav ol p section table ul"
)
_IMPLICITLY_CLOSED_TAGS = {
    **dict.fromkeys(_BLOCKS.split(), {"p"}),
    **dict.fromkeys(("thead", "tbody", "tfoot", "tr"), {"a", "p", "td", "th", "tr"}),
    **dict.fromkeys(("td", "th"), {"a", "p", "td", "th"}),
    "li": {"a", "p", "li"},
    "a": {"a"},
}
_END_TAGS = {f"/{tag}": tag for tag in _IMPLICITLY_CLOSED_TAGS}

_LINKS_TYPE = pa.struct(
    {"product_hrefs": pa.list_(pa.string()), "next_href": pa.string()}
)
_PRODUCT_TEXTS_TYPE = pa.struct(
    {
        "title": pa.string(),
        "breadcrumb": pa.list_(pa.string()),
        "rating_classes": pa.list_(pa.string()),
        "labels": pa.map_(pa.string(), pa.string()),
    }
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_links(html: str) -> Column:
    """Extract a struct of ``product_hrefs``, in page order, and ``next_href`` (null if empty)."""
    return _make_page_udf(LINK_SELECTORS, _read_links, _LINKS_TYPE)(html)


def extract_product_texts(html: str) -> Column:
    """Extract a struct of a page's ``title``, ``breadcrumb``, ``rating_classes`` and ``labels``.

    The title and the rating classes are null if the corresponding element is missing.
    """
    return _make_page_udf(PRODUCT_SELECTORS, _read_product_texts, _PRODUCT_TEXTS_TYPE)(
        html
    )


class _SelectorMatcher(dict):
    """Finds the elements matching CSS selectors, each as a slice of tag positions.

    Each selector step is assigned a bit. The dict caches the bitmask of steps each tag matches.
    """

    def __init__(self, selectors: dict[str, str]):
        self._steps: dict[str, list[tuple[int, list[str]]]] = {}
        self._first_steps, self._last_step, bit = 0, {}, 1
        for name, selector in selectors.items():
            self._first_steps |= bit
            for tag, *classes in (step.split(".") for step in selector.split()):
                self._steps.setdefault(tag, []).append((bit, classes))
                self._last_step[name], bit = bit, bit << 1
        # Pages from the same template share a tag sequence, so most calls are cache hits.
        self.locate = lru_cache(maxsize=1_024)(self._locate)

    def __missing__(self, token: tuple[str | None, str | None]) -> tuple[str, int]:
        tag = (token[0] or "").lower()
        attributes = token[1]
        step_mask = 0
        for bit, classes in self._steps.get(tag, ()):
            if not classes or set(classes).issubset(_get_classes(attributes)):
                step_mask |= bit
        return self.setdefault(token, (tag, step_mask))

    def _locate(
        self, tag_sequence: tuple[tuple[str, int], ...]
    ) -> dict[str, list[slice]]:
        matches, ends = {}, {}
        # Each stack entry includes a bitmask of the steps that the element's descendants may match.
        stack = [("", -1, self._first_steps)]
        # Start positions of open elements by tag, so an unmatched end tag needs no stack scan.
        open_positions = {tag: [-1] for tag in _IMPLICITLY_CLOSED_TAGS}

        def close_innermost(pos: int) -> None:
            ends[open_positions[stack.pop()[0]].pop()] = pos

        for pos, (tag, step_mask) in enumerate(tag_sequence):
            if tag in _IMPLICITLY_CLOSED_TAGS:
                while stack[-1][0] in _IMPLICITLY_CLOSED_TAGS[tag]:
                    close_innermost(pos)
                allowed_mask = stack[-1][2]
                matches[pos] = allowed_mask & step_mask
                stack.append((tag, pos, allowed_mask | matches[pos] << 1))
                open_positions[tag].append(pos)
            elif closed_tag := _END_TAGS.get(tag):
                start_pos = open_positions[closed_tag][-1]
                # An end tag cannot close an element outside its enclosing table.
                if start_pos >= max(open_positions["table"][-1], 0):
                    while stack[-1][1] >= start_pos:
                        close_innermost(pos)
        return {
            name: [
                slice(pos, ends.get(pos))
                for pos, mask in matches.items()
                if mask & last_step
            ]
            for name, last_step in self._last_step.items()
        }


class _ParsedPage:
    """A tokenised HTML page, with the ``elements`` matched by each selector."""

    def __init__(self, html: str, matcher: _SelectorMatcher):
        parts = _MARKUP.split(html)
        tag_names = parts[2::4]
        self._attributes = parts[3::4]
        self._text_after = parts[4::4]
        tag_sequence = tuple(map(matcher.__getitem__, zip(tag_names, self._attributes)))
        self.elements = matcher.locate(tag_sequence)

    def text(self, element: slice) -> str:
        return "".join(
            [unescape(text_node).strip() for text_node in self._text_after[element]]
        )

    def href(self, element: slice) -> str | None:
        return _get_attribute(self._attributes[element.start], "href")

    def classes(self, element: slice) -> list[str]:
        return _get_classes(self._attributes[element.start])


def _find_first_descendant(ancestor: slice, elements: list[slice]) -> slice | None:
    index = bisect(elements, ancestor)
    is_descendant = index < len(elements) and elements[index].start < (
        ancestor.stop or sys.maxsize
    )
    return elements[index] if is_descendant else None


def _get_attribute(attributes: str | None, attribute_name: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes or ""):
        if name.lower() == attribute_name:
            return _ATTRIBUTE_ENTITY.sub(_decode_entity, "".join(value_groups))
    return None


def _get_classes(attributes: str | None) -> list[str]:
    return _WORD.findall(_get_attribute(attributes, "class") or "")


def _decode_entity(match: re.Match) -> str:
    """Decode only complete HTML entities, preserving query parameters such as ``&copy=1``."""
    is_entity = match[1].startswith("#") or match[1] in entities.html5
    return unescape(match[0]) if is_entity else match[0]


def _read_links(page: _ParsedPage) -> dict:
    hrefs = map(page.href, page.elements["products"])
    return {
        "product_hrefs": [href for href in hrefs if href is not None],
        "next_href": next(map(page.href, page.elements["next"]), None) or None,
    }


def _read_product_texts(page: _ParsedPage) -> dict:
    elems = page.elements
    rows = (
        (
            _find_first_descendant(row, elems["labels"]),
            _find_first_descendant(row, elems["values"]),
        )
        for row in elems["rows"]
    )
    return {
        "title": next(map(page.text, elems["title"]), None),
        "breadcrumb": list(map(page.text, elems["breadcrumb"])),
        "rating_classes": next(map(page.classes, elems["rating"]), None),
        "labels": {
            page.text(label): page.text(value)
            for label, value in rows
            if label and value
        },
    }


def _make_page_udf(
    selectors: dict[str, str],
    extract: Callable[[_ParsedPage], dict],
    dtype: pa.DataType,
) -> Callable[[str], Column]:
    @F.arrow_udf(from_arrow_type(dtype))
    def read_pages(bodies: pa.Array) -> pa.Array:
        matcher = _SelectorMatcher(selectors)
        return pa.array(
            [extract(_ParsedPage(body.as_py() or "", matcher)) for body in bodies],
            dtype,
        )

    # Prevent the optimiser from inlining the UDF into filters, which would parse each page twice.
    return read_pages.asNondeterministic()
