"""Extract a page's article text, given the subtrees that recur across its site.

Recurring subtrees are handled first, which detects the site template regardless of markup. Markup heuristics then
handle what remains: reader comments, other page-specific boilerplate, and boilerplate on sites with too few pages.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from waxtally.llm.html_tree import HEADING_TAGS, Element, ParsedPage

BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt li ol p pre table tbody td th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("div ol section table ul".split())
# Keywords in class names and ids that indicate comments, any boilerplate, and layout only, respectively.
COMMENT_WORDS = frozenset("comment comments replies".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe".split()
)
LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container inner item left links list main page panel posts reader right "
    "section site slot top user widget wrap wrapper".split()
)
# A byline is a name and optional date, not a sentence. These tags and keywords distinguish it from a subheading.
BYLINE_MARKERS = frozenset("a address author byline cite time user username".split())
BYLINE_PATTERN = re.compile(r".{0,59}[^.!?…。！？\"”]")
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class AttributeHints(NamedTuple):
    """Classification hints parsed from an element's attributes.

    `words` holds every word in its class names and id. `named` holds the boilerplate keywords from names made up only
    of boilerplate and layout keywords: 'cookie-banner' qualifies, but 'has-sidebar' and 'social-impact' do not.
    """

    words: frozenset[str]
    named: frozenset[str]
    role: str
    is_hidden: bool


EMPTY_HINTS = AttributeHints(frozenset(), frozenset(), "", False)


def extract_article_text(page: ParsedPage, template: Mapping[int, bool]) -> str:
    """Return the article text, one block per line. `template` maps recurring subtrees to whether they are site-wide."""
    content = _PageContent(page)
    if template:
        content.delete(content.template_elements(template))
    content.delete(content.furniture())
    content.delete(content.comment_threads())
    lines, line_offsets = content.lines()
    spans = [
        (line_offsets[root.start], line_offsets[root.end]) for root in content.stories()
    ]
    return "\n".join(
        line for start, end in spans or [(0, None)] for line in lines[start:end]
    )


class _PageContent:
    """Mutable page text from which elements are removed in successive passes."""

    def __init__(self, page: ParsedPage):
        self._parts = list(page.parts)
        self._elements = page.elements
        self._marks = {element: _marks(element.attributes) for element in page.elements}
        self.delete(
            [element for element in page.elements if self._marks[element].is_hidden]
        )

    def delete(self, elements: list[Element]) -> None:
        cleared_end = 0
        for element in sorted(elements, key=lambda e: e.start):
            for i in range(max(element.start, cleared_end), element.end):
                self._parts[i] = self._parts[i] and ""
            cleared_end = max(cleared_end, element.end)
        self._before = list(
            accumulate(
                (len(part.strip()) if part else 0 for part in self._parts), initial=0
            )
        )
        self._elements = [element for element in self._elements if self._chars(element)]

    def template_elements(self, template: Mapping[int, bool]) -> list[Element]:
        """Return the subtrees to remove: site-wide ones, and other recurring ones that are not article content.

        Content can recur because articles get republished. An element counts as content if it contains a headline, is
        plain prose, wraps paragraphs that make up most of the text, or has the same markup as a non-recurring sibling.
        A marked-up article keeps even its site-wide parts if they make up most of it; otherwise a site of
        near-duplicate pages would yield no text.
        """
        recurring = [
            element for element in self._elements if element.subtree in template
        ]
        unique_leaf_keys = {
            (e.parent, e.tag, e.attributes)
            for e in self._elements
            if e.subtree not in template and e.is_leaf
        }
        h1_chars = self._sums_upward(lambda e: e.tag == "h1")
        main_root = max(
            self.stories(),
            key=lambda e: (e in h1_chars, e.subtree not in template, self._chars(e)),
            default=None,
        )
        site_wide_chars = self._sums_upward(
            lambda e: template.get(e.subtree, False)
        ).get(None, 0)
        total_chars = (
            self._chars(main_root) if main_root else self._before[-1] - site_wide_chars
        )
        in_main_root = self._within([main_root])

        def is_content(e: Element) -> bool:
            is_plain = e.tag in PROSE_TAGS and not self._marks[e].words
            is_body = (
                not (e.is_leaf or template[e.subtree])
                and 2 * self._chars(e) > total_chars
            )
            return (
                e in h1_chars
                or is_plain
                or is_body
                or (e.is_leaf and (e.parent, e.tag, e.attributes) in unique_leaf_keys)
            )

        content = set(filter(is_content, recurring))
        republished = (
            in_main_root
            if 2 * self._sums_upward(content.__contains__).get(main_root, 0)
            > total_chars
            else ()
        )
        # A line that appears twice on the page may be template in one place and article content in the other.
        subtree_counts = Counter(element.subtree for element in content)
        retained = {
            e
            for e in content
            if e in republished
            or not template[e.subtree]
            or subtree_counts[e.subtree] > 1
        }
        retained.update(self._sums_upward(lambda e: e is main_root))
        return [element for element in recurring if element not in retained]

    def stories(self) -> list[Element]:
        """Return the content roots in page order: the articles, falling back to the main element if there is one.

        Only the articles nested in the least boilerplate are selected. The main element is used instead if they are a
        small part of it and have no headline. Otherwise, headlines in the main element are returned with the articles.
        """
        penalties: dict[Element, int] = {}
        for e in reversed(self._elements):
            has_boilerplate_hint = self._is_furniture_tag(e) or bool(
                self._marks[e].named
            )
            penalties[e] = (
                penalties.get(e.parent, 0)
                + has_boilerplate_hint
                + bool(self._marks[e].named & COMMENT_WORDS)
            )
        headlines = [e for e in self._elements if e.tag == "h1"]
        articles = [e for e in self._elements if e.tag == "article"]
        main = max(filter(self._is_main, self._elements), key=self._chars, default=None)
        min_penalty = min(
            (penalties[e] for e in self._elements if e.tag in ("article", "p")),
            default=0,
        )
        h1_chars = self._sums_upward(lambda e: e.tag == "h1")
        articles = [e for e in articles if penalties[e] <= min_penalty] or [
            e for e in articles if e in h1_chars
        ]
        is_minor = main and 2 * sum(map(self._chars, articles)) <= self._chars(main)
        if not articles or (is_minor and h1_chars.keys().isdisjoint(articles)):
            return [main] if main else []
        selected = {*articles, *self._within([main]).intersection(headlines)}
        in_selected = self._within(selected)
        return sorted(
            (element for element in selected if element.parent not in in_selected),
            key=lambda e: e.start,
        )

    def furniture(self) -> list[Element]:
        """Return boilerplate elements, identified by tag or role, or by class and id keywords combined with structure.

        Elements that contain a content root, or a headline and most of the text, are excluded.
        """
        content_roots = set(self.stories())
        in_content = self._within(content_roots)
        content_chars = self._sums_upward(content_roots.__contains__)
        in_article = self._within(
            root for root in content_roots if root.tag == "article"
        )
        h1_chars = self._sums_upward(lambda e: e.tag == "h1")
        heading_chars = self._sums_upward(lambda e: e.tag in HEADING_TAGS)
        prose_chars = self._sums_upward(lambda e: e.tag in PROSE_TAGS)
        link_chars = self._sums_upward(
            lambda e: e.tag == "a" and e.block.tag not in HEADING_TAGS
        )

        def is_boilerplate(e: Element) -> bool:
            hints, chars = self._marks[e], self._chars(e)
            has_most_text = 2 * chars > self._before[-1]
            if (
                e in content_chars
                or e.tag in ("html", "body")
                or (e in h1_chars and has_most_text and e.tag != "header")
            ):
                return False
            if self._is_furniture_tag(e):
                return not (
                    e.tag == "header" and e in in_content and e in heading_chars
                )
            if e.block is not e:
                return False
            if hints.words & BOILERPLATE_WORDS and 2 * link_chars.get(
                e, 0
            ) > chars - heading_chars.get(e, 0):
                return True
            if (
                e not in in_article
                and e.tag in CONTAINER_TAGS
                and link_chars.get(e, 0) > 0.8 * chars
            ):
                return True
            if hints.named & COMMENT_WORDS:
                return e.tag not in HEADING_TAGS
            # Trust a boilerplate class or id if the block has no prose tags, or is a smaller block outside an article.
            is_peripheral = (
                e not in in_article
                and not has_most_text
                and e.tag != "section"
                and e.tag not in HEADING_TAGS
            )
            return bool(hints.named) and (e not in prose_chars or is_peripheral)

        return list(filter(is_boilerplate, self._elements))

    def comment_threads(self) -> list[Element]:
        """Return similar sibling posts that start with a byline, and headings among them, if no content follows.

        Inside an article, only nested articles count as posts, since an article may itself end with a list of links.
        """
        byline_elements = [
            e
            for e in self._elements
            if e.tag in BYLINE_MARKERS or self._marks[e].words & BYLINE_MARKERS
        ]
        if len(byline_elements) < 2:
            return []
        lines, line_offsets = self.lines()
        byline_indices = {line_offsets[e.start] for e in byline_elements}
        heading_chars = self._sums_upward(lambda e: e.tag in HEADING_TAGS)
        in_article = self._within(e for e in self._elements if e.tag == "article")

        def is_post(e: Element) -> bool:
            first_line = line_offsets[e.start]
            is_container = e.tag == "article" or (
                e.tag in ("div", "li") and e not in in_article
            )
            has_byline = (
                first_line in byline_indices
                and line_offsets[e.end] > first_line + 1
                and BYLINE_PATTERN.fullmatch(lines[first_line])
            )
            return is_container and e not in heading_chars and bool(has_byline)

        candidates = list(filter(is_post, self._elements))
        sibling_counts = Counter((e.parent, e.tag) for e in candidates)
        posts = {e for e in candidates if sibling_counts[e.parent, e.tag] > 1}
        thread = []
        end = max((root.end for root in self.stories()), default=len(self._parts))
        for e in reversed(self._elements):
            if (e in posts or e.tag in HEADING_TAGS) and self._before[
                e.end
            ] == self._before[end]:
                thread.append(e)
                end = e.start
        return thread if self._before[end] and posts.intersection(thread) else []

    def lines(self) -> tuple[list[str], list[int]]:
        """Return the remaining lines and, for each page part, the number of lines that end before it."""
        lines, line_offsets, fragments = [], [0], []
        for part in self._parts:
            if part is not None:
                fragments.append(part)
            elif fragments:
                lines += filter(None, [" ".join("".join(fragments).split())])
                fragments.clear()
            line_offsets.append(len(lines))
        return lines, line_offsets

    def _chars(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.start]

    def _is_main(self, element: Element) -> bool:
        return element.tag == "main" or (
            self._marks[element].role == "main" and element.block is element
        )

    def _is_furniture_tag(self, element: Element) -> bool:
        return (
            element.tag in BOILERPLATE_TAGS
            or self._marks[element].role in BOILERPLATE_ROLES
        )

    def _sums_upward(
        self, predicate: Callable[[Element], bool]
    ) -> dict[Element | None, int]:
        """Count the characters in matching elements at or below each element. The None key holds the page total."""
        char_counts: dict[Element | None, int] = {}
        for element in self._elements:
            if predicate(element):
                char_counts[element] = self._chars(element)
            if element in char_counts:
                char_counts[element.parent] = (
                    char_counts.get(element.parent, 0) + char_counts[element]
                )
        return char_counts

    def _within(self, roots: Iterable[Element | None]) -> set[Element]:
        """Return the given elements and all their descendants."""
        descendants = set(filter(None, roots))
        for element in reversed(self._elements):
            if element.parent in descendants:
                descendants.add(element)
        return descendants


def _marks(attributes: str) -> AttributeHints:
    if not attributes:
        return EMPTY_HINTS
    values = {
        name: quoted.strip("\"'")
        for name, quoted in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    word_sets = [
        set(re.findall("[a-z]+", name))
        for key in ("class", "id")
        for name in values.get(key, "").split()
    ]
    keyword_sets = (
        words & BOILERPLATE_WORDS
        for words in word_sets
        if words - LAYOUT_WORDS <= BOILERPLATE_WORDS
    )
    is_hidden = (
        "hidden" in values
        or HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    return AttributeHints(
        frozenset().union(*word_sets),
        frozenset().union(*keyword_sets),
        values.get("role", ""),
        is_hidden,
    )
