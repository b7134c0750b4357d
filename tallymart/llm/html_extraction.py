"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decreasing
weights. An element's score is then discounted by its link density. The article consists of the top-scoring element
and any siblings that look like a continuation of it.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.page_tree import (
    PARAGRAPH_TAGS,
    Block,
    Element,
    ElementKind,
    parse_html,
)
from tallymart.llm.runtime import ship_package, to_utf8_bytes

# The fraction of a paragraph's score added to its container, to the container's parent, and so on.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 5
# A tagline or notice scores up to SMALL_PRINT_POINTS. A headline's container gets a bonus for each point above that.
SMALL_PRINT_POINTS, HEADLINE_BONUS = 5, 3
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY = 0.33
MENU_LINK_DENSITY = 0.5
COMMAS = ",，、،"
# Matches comment section headings in English, German, French and Spanish.
COMMENT_HEADING = re.compile(
    r"(\d+ )?(readers?'? )?(comments?|replies|responses|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the article extracted from the `html` column, and `n_chars`, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace is collapsed, and blocks are joined in document order.

    Null or empty HTML, or a page without an article, yields an empty string. Pages are parsed in full regardless of
    length or depth, and malformed markup is repaired rather than rejected. Ties between containers go to the earlier
    one. Each input row, including duplicates, produces one output row, and empty input returns an empty result.
    Existing columns with the same name as an output column are overwritten.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py().decode(errors="replace")) for page in html],
            pa.string(),
        )

    return pages.withColumn("text", extract(to_utf8_bytes("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_page_text(html: str) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_html(html)
    blocks = _remove_boilerplate(elements, blocks)
    if not blocks:
        return ""
    _accumulate_char_counts(elements, blocks)
    best = _find_best_container(elements, blocks)
    article_elements = {best}
    for element in elements[1:]:
        if element.parent in article_elements:
            if (
                element.link_density <= MENU_LINK_DENSITY
                or element.tag in PARAGRAPH_TAGS
            ):
                article_elements.add(element)
        elif element.parent is best.parent and _is_article_continuation(element, best):
            article_elements.add(element)
    return " ".join(block.text for block in blocks if block.owner in article_elements)


def _accumulate_char_counts(elements: list[Element], blocks: list[Block]) -> None:
    """Recompute the total and link character counts of each element's subtree."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Filter out blocks in boilerplate regions. Within an article's own header, keep only the headings."""
    _accumulate_char_counts(elements, blocks)
    root = elements[0]
    headline_ancestors = set()
    for element in reversed(elements[1:]):
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)

    for container, first_block in {
        block.owner.container: block for block in reversed(blocks)
    }.items():
        is_comment_heading = first_block.owner.is_heading and COMMENT_HEADING.fullmatch(
            first_block.text
        )
        if (
            is_comment_heading
            and container.kind is ElementKind.PLAIN
            and container not in headline_ancestors
        ):
            container.kind = ElementKind.FURNITURE

    regions = {root: ElementKind.PLAIN}
    for element in elements[1:]:
        # A form or a class such as 'sidebar-left' may wrap the whole page, including the headline.
        if element.kind is ElementKind.SUSPECT and element in headline_ancestors:
            if element.tag in ("article", "main") or element.prose > root.prose / 2:
                element.kind = ElementKind.PLAIN
        parent_region = regions[element.parent]
        if parent_region is ElementKind.FURNITURE or element.kind in (
            ElementKind.FURNITURE,
            ElementKind.SUSPECT,
        ):
            regions[element] = ElementKind.FURNITURE
        elif (
            parent_region is ElementKind.PLAIN
            and element.kind is ElementKind.HEADER
            and not element.is_heading
        ):
            regions[element] = ElementKind.FURNITURE
        else:
            regions[element] = (
                parent_region
                if parent_region is ElementKind.HEADER
                or element.kind is ElementKind.PLAIN
                else element.kind
            )

    def is_content(owner: Element) -> bool:
        return (
            owner.is_heading
            if regions[owner] is ElementKind.HEADER
            else regions[owner] is not ElementKind.FURNITURE
        )

    return [block for block in blocks if is_content(block.owner)]


def _find_best_container(elements: list[Element], blocks: list[Block]) -> Element:
    """Score all elements and return the top candidate, expanded to its enclosing article or wrapper."""
    for block in blocks:
        length = len(block.text)
        score = (
            min(length / FULL_PARAGRAPH_CHARS, 1)
            + min(length // 100, 3)
            + sum(map(block.text.count, COMMAS))
        )
        ancestor = block.owner.container
        ancestor.own_points += score
        for weight in ANCESTOR_SCORE_WEIGHTS:
            ancestor.score += score * weight
            if not (ancestor := ancestor.parent):
                break
    headline_containers = {
        block.owner.container for block in blocks if block.owner.tag == "h1"
    }
    for element in elements:
        if element.score and element.kind is ElementKind.CONTENT:
            element.score += CONTENT_BONUS
        if element in headline_containers:
            element.score += HEADLINE_BONUS * max(
                element.own_points - SMALL_PRINT_POINTS, 0
            )
        if element.tag == "article":
            element.score *= 2
        element.score *= 1 - element.link_density

    best = enclosing = max(elements, key=lambda element: element.score)
    own_points = best.own_points or best.score
    while enclosing.parent and enclosing.tag != "article":
        enclosing = enclosing.parent
    if enclosing.tag == "article":
        best = enclosing
    while best.tag != "article" and best.parent and best.parent.chars == best.chars:
        best = best.parent
    best.own_points = own_points
    return best


def _is_article_continuation(sibling: Element, best: Element) -> bool:
    """Return whether a sibling of the best container belongs to the same article.

    Only the sibling's direct paragraphs count towards its score, because comments and teasers are nested in their own
    containers.
    """
    if sibling.link_density > PROSE_LINK_DENSITY:
        return False
    exceeds_threshold = sibling.own_points > max(
        SIBLING_SCORE_RATIO * best.own_points, SMALL_PRINT_POINTS
    )
    if best.tag == "article":
        return (
            sibling.tag == "h1"
            or exceeds_threshold
            and sibling.kind is ElementKind.CONTENT
        )
    same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes) and (
        best.classes or best.tag == "section"
    )
    return bool(same_markup) or sibling.container is not sibling or exceeds_threshold
