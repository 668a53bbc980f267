"""Extract the main text of web pages by scoring their element trees.

Paragraphs are scored by length and comma count, and their scores propagate to ancestors with a weight that decays at
each level. An element's score is discounted by its link density. The highest-scoring container is selected, along with
any siblings that appear to belong to the same article.
"""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import repartition_small_scan
from kerbsight.llm.html_tree import HEADINGS, Element, Page

# Tags, ARIA roles and class/id words that indicate boilerplate, followed by words that indicate article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

_PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "li", "dd", "dt", "blockquote", "figcaption"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"ul", "ol", "dl"}
# A class such as "has-sidebar" or "category-social" describes the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_HINT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10


def _class_and_id_words(element: Element) -> set[str]:
    names = (
        " ".join(element.attributes.get(name, "") for name in ("class", "id"))
        if element.attributes
        else ""
    )
    return (
        set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", names)))
        if names.strip()
        else set()
    )


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articlebody"
    )


def _is_boilerplate(element: Element) -> bool:
    """Return whether an element's tag, role or visibility marks it as definite boilerplate."""
    attrs = element.attributes
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return (
        element.tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or bool(is_hidden)
    )


def _sum_subtrees(page: Page, values: list) -> list:
    for element in reversed(page.elements[1:]):
        values[element.parent] += values[element.number]
    return values


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    for element in page.elements:
        flags[element.number] |= flags[element.parent]
    return flags


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag each element that is part of boilerplate such as a menu, advert or form.

    Whole-page wrappers can also be forms or have boilerplate class/id words. They are exempt if they contain the
    ``main`` element, or most of the text along with the title or, for a form, several paragraphs. Class/id words are
    ignored in code blocks, where they only control syntax highlighting.
    """
    text_lengths = [0] * len(page.elements)
    for block in page.blocks:
        for idx, text in block.pieces:
            text_lengths[idx] += len(text)
    text_lengths = _sum_subtrees(page, text_lengths)
    main_counts, title_counts, paragraph_counts = (
        _sum_subtrees(page, [element.tag == tag for element in page.elements])
        for tag in ("main", "h1", "p")
    )
    in_code_block = _propagate_to_descendants(
        page, [element.tag in ("pre", "code") for element in page.elements]
    )
    in_article = _propagate_to_descendants(
        page, [_is_article(element) for element in page.elements]
    )

    def is_likely_boilerplate(element: Element) -> bool:
        idx = element.number
        is_form = element.tag == "form"
        is_content_header = element.tag in HEADINGS or (
            in_article[idx] and title_counts[idx]
        )
        if element.tag == "header":
            return not is_content_header
        words = (
            set()
            if in_code_block[idx]
            else _class_and_id_words(element) & _BOILERPLATE_WORDS
        )
        is_page_wrapper = 2 * text_lengths[idx] > text_lengths[0] and (
            title_counts[idx] or (is_form and paragraph_counts[idx] > 1)
        )
        return bool(
            is_form or words - {"header" if is_content_header else ""}
        ) and not (main_counts[idx] or is_page_wrapper)

    return _propagate_to_descendants(
        page,
        [
            _is_boilerplate(element) or is_likely_boilerplate(element)
            for element in page.elements
        ],
    )


class _ScoredPage:
    """A page's non-boilerplate paragraphs and the scores they contribute to their ancestors."""

    def __init__(self, page: Page):
        self.elements = page.elements
        self.paragraphs = []
        self.points = defaultdict(float)
        in_boilerplate = _flag_boilerplate(page)
        in_link = _propagate_to_descendants(
            page,
            [
                element.tag == "a" and "href" in element.attributes
                for element in page.elements
            ],
        )
        text_lengths = [0] * len(page.elements)
        link_lengths = [0] * len(page.elements)
        for block in page.blocks:
            fragments = [
                (idx, text) for idx, text in block.pieces if not in_boilerplate[idx]
            ]
            if text := " ".join("".join(text for _, text in fragments).split()):
                self.paragraphs.append((block.owner, text))
                text_lengths[block.owner] += len(text)
                link_lengths[block.owner] += sum(
                    len(" ".join(text.split()))
                    for idx, text in fragments
                    if in_link[idx]
                )
                comma_count = text.count(",") + text.count("，")
                self._pass_up(
                    page.elements[block.owner],
                    1 + comma_count + min(len(text) / 100, 3),
                )
        self.sizes = _sum_subtrees(page, text_lengths)
        self.linked = _sum_subtrees(page, link_lengths)

    def _pass_up(self, owner: Element, score: float) -> None:
        idx = owner.parent if owner.tag in _PARAGRAPH_TAGS else owner.number
        for weight in _ANCESTOR_WEIGHTS:
            self.points[idx] += weight * score
            if idx == 0:
                break
            idx = self.elements[idx].parent

    def link_density(self, element: Element) -> float:
        """Return the fraction of an element's text that is inside links."""
        return self.linked[element.number] / max(self.sizes[element.number], 1)

    def score(self, element: Element) -> float:
        """Return an element's score, including a bonus for content hints in the markup, discounted by link density."""
        has_content_hint = element.tag == "main" or not _class_and_id_words(
            element
        ).isdisjoint(_ARTICLE_WORDS)
        bonus = (
            _ARTICLE_HINT_BONUS * (2 if _is_article(element) else has_content_hint)
            if element.number in self.points
            else 0
        )
        return (self.points.get(element.number, 0) + bonus) * (
            1 - self.link_density(element)
        )

    def best_container(self) -> tuple[Element, bool]:
        """Return the best container and whether an enclosing article was found.

        The highest-scoring element is expanded to its enclosing article, if any, and to wrappers with no other text.
        """
        best = ancestor = max(
            (self.elements[idx] for idx in sorted(self.points)), key=self.score
        )
        while ancestor.number and not _is_article(ancestor):
            ancestor = self.elements[ancestor.parent]
        best = ancestor if ancestor.number else best
        while best.number and self.sizes[best.parent] == self.sizes[best.number]:
            best = self.elements[best.parent]
        return best, ancestor.number > 0

    def kept(self) -> list[bool]:
        """Flag each element that is in the best container or a related sibling, excluding link lists."""
        best, has_article = self.best_container()
        if not has_article and best.tag in _PROSE_TAGS | {"table"}:
            best = self.elements[best.parent]
        score_threshold = max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * self.score(best)
        )

        def is_related_sibling(sibling: Element) -> bool:
            css_class = sibling.attributes.get("class")
            matches_best = (
                sibling.tag == best.tag
                and css_class == best.attributes.get("class")
                and (css_class or best.tag == "section")
            )
            is_prose = (
                not has_article
                and (matches_best or sibling.tag in _PROSE_TAGS)
                and self.link_density(sibling) < 0.25
            )
            return bool(is_prose) or self.score(sibling) >= score_threshold

        is_content = [best.number == 0]
        for element in self.elements[1:]:
            is_candidate = is_content[element.parent] or (
                element.parent == best.parent and is_related_sibling(element)
            )
            is_link_list = (
                element.tag in ("ul", "ol", "div") and self.link_density(element) > 0.8
            )
            is_content.append(element is best or (is_candidate and not is_link_list))
        return is_content


def main_text(html: str) -> str:
    """Return a page's article text as whitespace-normalized blocks in document order, separated by blank lines."""
    page = _ScoredPage(Page(html))
    is_content = page.kept() if page.paragraphs else []
    return "\n\n".join(text for owner, text in page.paragraphs if is_content[owner])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text`` (see :func:`main_text`) and ``n_chars``, its length in code points.

    Rows are processed independently, so duplicates are preserved and nulls in other columns pass through. Existing
    ``text`` and ``n_chars`` columns are overwritten. Null or empty HTML, or a page without an article, yields an empty
    string. Ties between containers are broken by document order. Pages are never truncated, and empty input returns
    no rows.
    """

    @F.arrow_udf("string")
    def article_text(html: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py() or "") for page in html), pa.string())

    extracted = repartition_small_scan(pages).withColumn(
        "text", article_text(F.expr("make_valid_utf8(string(html))"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long")).drop("html")
