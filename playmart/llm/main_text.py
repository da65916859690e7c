"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Main content has many characters per tag and little link text. Each element gets a density score and the sum of its
children's scores. The element with the highest sum is the primary content node, and the minimum density on the path
from that node to the body is the threshold for including additional content.

Density alone would rank a long advert or comment above a short article, so text that the markup identifies
as boilerplate is counted as link text and excluded from the output.
"""

import math
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.html_tree import HEADING_TAGS, Element, HtmlTree

# Tags, and keywords in role, class and id attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion disqus foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes with these prefixes describe a wrapper or topic rather than boilerplate, e.g. `has-sidebar`, `tag-social`.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A block within the content is a menu if it has multiple links that make up at least this fraction of its text.
_MENU_LINK_DENSITY = 0.75


def with_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add the `extract_main_text` result for each page as `output_col`, replacing any column of that name.

    Rows are processed independently, so there is no shuffle and duplicate rows get the same text. Null HTML yields an
    empty string, and invalid UTF-8 becomes replacement characters. There is no limit on page length or nesting depth.
    Other columns pass through unchanged, including nulls, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py() or "") for html in html_batch], pa.string()
        )

    return pages.withColumn(output_col, extract_text_udf(F.make_valid_utf8(html_col)))


def extract_main_text(html: str) -> str:
    """Return the content blocks in document order, separated by blank lines, or an empty string if there are none.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Ties for the
    highest density sum go to the outermost element, then to the first in document order.
    """
    tree = HtmlTree(html)
    is_content = _ElementDensities(tree).content()
    blocks = (
        " ".join(
            "".join(
                text for element, text in text_nodes if is_content[element.index]
            ).split()
        )
        for is_text, text_nodes in groupby(tree.flow, bool)
        if is_text
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a factor that falls to 0 as the share of link characters and tags grows."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1) + 1)
        / math.log(base)
    )


def _find_boilerplate_markers(element: Element) -> set[str]:
    """Return the boilerplate markers found in the element's own tag and attributes."""
    markers = {element.tag} & _BOILERPLATE_TAGS
    for name, *values in _ATTRIBUTE_PATTERN.findall(element.attributes):
        name, value = name.lower(), "".join(values)
        # Skip heading IDs, which are usually generated from the heading text.
        if (
            name in ("class", "role")
            or name == "id"
            and element.tag not in HEADING_TAGS
        ):
            names = " ".join(
                part
                for part in value.split()
                if not part.startswith(_MODIFIER_PREFIXES)
            )
            markers |= _BOILERPLATE_WORDS.intersection(
                map(str.lower, _NAME_WORD_PATTERN.findall(names))
            )
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            markers.add("hidden")
    return markers


class _ElementDensities:
    """Per-element counts and text densities for a page, stored in lists indexed by `Element.index`."""

    def __init__(self, tree: HtmlTree):
        self._elements = elements = tree.elements
        self._chars, self._link_chars, self._tags, self._link_tags = (
            [0] * len(elements) for _ in range(4)
        )
        self._has_headline = [False] * len(elements)
        for element, text in filter(None, tree.flow):
            self._chars[element.index] += len(text.strip())
        for element in reversed(elements[1:]):
            idx = element.index
            parent_idx = element.parent.index
            self._chars[parent_idx] += self._chars[idx]
            self._tags[parent_idx] += self._tags[idx] + 1
            self._has_headline[parent_idx] |= (
                self._has_headline[idx] or element.tag == "h1"
            )

        self._is_furniture = self._find_furniture()
        for element in reversed(elements[1:]):
            idx = element.index
            parent_idx = element.parent.index
            is_link = (
                self._is_furniture[idx]
                or element.tag == "a"
                and "href" in element.attributes.lower()
            )
            if is_link:
                self._link_chars[idx] = self._chars[idx]
            self._link_chars[parent_idx] += self._link_chars[idx]
            self._link_tags[parent_idx] += self._link_tags[idx] + is_link

        link_ratio = max(self._link_chars[0], 1) / max(self._chars[0], 1)
        element_counts = zip(self._chars, self._tags, self._link_chars, self._link_tags)
        self._density = [
            composite_density(*counts, link_ratio) for counts in element_counts
        ]

    def _find_furniture(self) -> list[bool]:
        """Return a mask of elements that are marked as boilerplate or nested inside boilerplate.

        Markers are ignored on content wrappers: elements that contain `main`, or contain an `h1` together with
        its `article` or most of the page text. A header inside an article is treated as part of that article.
        """
        elements = self._elements
        is_wrapper, in_article, is_boilerplate = (
            [False] * len(elements) for _ in range(3)
        )
        for element in reversed(elements[1:]):
            idx = element.index
            is_large = element.tag != "header" and 2 * self._chars[idx] > self._chars[0]
            is_wrapper[idx] |= (
                element.tag == "main"
                or self._has_headline[idx]
                and (element.tag == "article" or is_large)
            )
            is_wrapper[element.parent.index] |= is_wrapper[idx]
        for element in elements[1:]:
            idx = element.index
            parent_idx = element.parent.index
            in_article[idx] = in_article[parent_idx] or element.tag == "article"
            if is_boilerplate[parent_idx]:
                is_boilerplate[idx] = True
            elif not is_wrapper[idx] and (
                element.attributes or element.tag in _BOILERPLATE_TAGS
            ):
                markers = _find_boilerplate_markers(element)
                is_boilerplate[idx] = bool(
                    markers - {"header"} if in_article[idx] else markers
                )
        return is_boilerplate

    def _densest_subtrees(self) -> list[Element]:
        """Return the element with the highest density sum in each element's subtree.

        A leaf block (one with no nested blocks) is scored as a unit, using its own density as its sum.
        """
        elements, density = self._elements, self._density
        density_sums = [0.0] * len(elements)
        has_blocks = [False] * len(elements)
        densest = [None] * len(elements)
        for element in reversed(elements):
            idx = element.index
            if not has_blocks[idx]:
                density_sums[idx] = density[idx] if element.block is element else 0.0
            if (
                densest[idx] is None
                or density_sums[idx] >= density_sums[densest[idx].index]
            ):
                densest[idx] = element
            if element.parent:
                parent_idx = element.parent.index
                density_sums[parent_idx] += density[idx]
                has_blocks[parent_idx] |= (
                    has_blocks[idx] or element.block is element and density[idx] > 0
                )
                if (
                    densest[parent_idx] is None
                    or density_sums[densest[idx].index]
                    >= density_sums[densest[parent_idx].index]
                ):
                    densest[parent_idx] = densest[idx]
        return densest

    def content(self) -> list[bool]:
        """Return a mask of elements whose own text is main content.

        Traverse top-down from the body, including the densest subtree of each element that meets the threshold and
        any `h1` whose parent is on the path to the primary content node. If that node is inside an `article` or
        contains an `h1`, the article or node is considered complete and no other subtrees are added.
        """
        elements = self._elements
        density = self._density
        densest = self._densest_subtrees()
        path = [densest[0]]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(density[element.index] for element in path)

        article = next((element for element in path if element.tag == "article"), None)
        is_content = [False] * len(elements)
        is_reachable = [False] * len(elements)
        is_content[(article or densest[0]).index] = density[0] > 0
        is_reachable[0] = (
            density[0] > 0 and not article and not self._has_headline[densest[0].index]
        )
        path_elements = set(path)
        for element in elements[1:]:
            idx = element.index
            parent_idx = element.parent.index
            is_reachable[idx] = is_reachable[parent_idx] and density[idx] >= threshold
            if (
                is_reachable[idx]
                or element.tag == "h1"
                and is_reachable[parent_idx]
                and element.parent in path_elements
            ):
                is_content[densest[idx].index] = True
            is_noise = (
                self._is_furniture[idx]
                or density[idx] < threshold
                and self._is_menu(element)
            )
            is_content[idx] = (
                is_content[idx] or is_content[parent_idx]
            ) and not is_noise
        return is_content

    def _is_menu(self, element: Element) -> bool:
        idx = element.index
        is_link_heavy = (
            self._link_tags[idx] > 1
            and self._link_chars[idx] >= _MENU_LINK_DENSITY * self._chars[idx]
        )
        return is_link_heavy and element.block is element
