"""Apply a host's template to a page and select the slots that contain the article."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from spanmill.llm.html_tokens import CONTAINER_TAGS, Block, Element, Page

# Text in repeated records, such as teasers and comments, is a weaker signal of the article's location.
_REPEATED_RECORD_WEIGHT = 0.1
# Descend into a child if its weight is at least this multiple of the parent's remaining weight. The threshold is much
# lower for <article> and <main> elements.
_DOMINANCE, _DECLARED_DOMINANCE = 2.0, 0.25
# A parent with more than this fraction of its weight in its own paragraphs is treated as the article.
_OWN_TEXT_SHARE = 0.1
_MENU_LINK_SHARE = 0.7


class Template:
    """A host's nested token classes, indexed for token lookup. With no classes, all text is treated as slot content."""

    def __init__(self, classes: Sequence[Mapping]) -> None:
        self.tokens = {
            token for token_class in classes for token in token_class["tokens"]
        }
        self.slot_sizes = {
            slot["token"]: slot["n_chars"]
            for token_class in classes
            for slot in token_class["slot_sizes"]
        }
        # A record is a repeating class with more than one element, including all the classes nested in it.
        record_ids = {
            token_class["class_id"]
            for token_class in classes
            if token_class["repeats"] and len(token_class["tokens"]) > 2
        }
        while (
            nested_ids := {
                token_class["class_id"]
                for token_class in classes
                if token_class["parent_id"] in record_ids
            }
            - record_ids
        ):
            record_ids |= nested_ids
        self.record_tokens = {
            token
            for token_class in classes
            if token_class["class_id"] in record_ids
            for token in token_class["tokens"]
        }


def extract_prose_blocks(page: Page) -> list[Block]:
    """Return the page's blocks, excluding link lists and elements whose markup identifies them as boilerplate."""
    root = page.elements[0]
    excluded: set[Element] = set()
    for element in page.elements[1:]:
        has_most_prose = 2 * _prose_length(element) > _prose_length(root)
        # Wrappers can look like boilerplate: sites use names such as "with-sidebar", or wrap the whole page in a form.
        wraps_article = element.has_headline and has_most_prose
        is_list = (
            element.tag in ("ul", "ol", "div", "section", "td")
            and not element.has_headline
        )
        is_menu = (
            is_list
            and element.n_link_chars > _MENU_LINK_SHARE * element.n_chars
            and not has_most_prose
        )
        if (
            element.parent in excluded
            or is_menu
            or (element.looks_like_furniture and not wraps_article)
        ):
            excluded.add(element)
    return [block for block in page.blocks if block.element not in excluded]


def extract_article_blocks(page: Page, template: Template) -> list[Block]:
    """Return the main region's blocks without template text, prepending the headline if it precedes the region."""
    slots = [
        block
        for block in extract_prose_blocks(page)
        if block.token not in template.tokens or block.element.tag == "h1"
    ]
    region = {
        _find_main_region(
            page.elements[0], _compute_element_weights(page, slots, template)
        )
    }
    for element in page.elements:
        if element.parent in region:
            region.add(element)

    article = [block for block in slots if block.element in region]
    if article and not any(block.element.tag == "h1" for block in article):
        headlines = [
            block
            for block in slots[: slots.index(article[0])]
            if block.element.tag == "h1"
        ]
        return [block for block in headlines if block.token not in template.tokens][
            -1:
        ] + article
    return article


def _prose_length(element: Element) -> int:
    return element.n_chars - element.n_link_chars


def _compute_element_weights(
    page: Page, slots: Sequence[Block], template: Template
) -> Counter[Element]:
    """Weight elements by subtree prose length. Template slots use their typical size so short articles are found."""
    n_blocks = Counter(block.element.role for block in slots)
    weights: Counter[Element] = Counter()
    for block in slots:
        role = block.element.role
        size = (
            template.slot_sizes.get(role, 0) / n_blocks[role]
            if role in template.tokens
            else block.n_prose_chars
        )
        weights[block.element] += size * (
            _REPEATED_RECORD_WEIGHT if role in template.record_tokens else 1
        )
    for element in reversed(page.elements[1:]):
        if element in weights:
            weights[element.parent] += weights[element]
    return weights


def _find_main_region(region: Element, weights: Counter[Element]) -> Element:
    """Find the article's container by descending the tree while one child container clearly dominates."""
    while region.tag != "article":
        containers = [
            child
            for child in region.children
            if child.tag in CONTAINER_TAGS and weights[child]
        ]
        if not containers:
            break
        best = max(
            containers, key=lambda child: weights[child] / _dominance_threshold(child)
        )
        if weights[best] < _dominance_threshold(best) * (
            weights[region] - weights[best]
        ):
            break
        structural_children = [
            child
            for child in region.children
            if child.tag in CONTAINER_TAGS or child.has_headline
        ]
        has_own_text = (
            weights[region] - sum(weights[child] for child in structural_children)
            > _OWN_TEXT_SHARE * weights[region]
        )
        has_same_role_sibling = any(
            child is not best and child.role == best.role for child in containers
        )
        if (has_own_text or has_same_role_sibling) and not (
            best.tag in ("article", "main") and best.has_headline
        ):
            break
        region = best
    return region


def _dominance_threshold(element: Element) -> float:
    return _DECLARED_DOMINANCE if element.tag in ("article", "main") else _DOMINANCE
