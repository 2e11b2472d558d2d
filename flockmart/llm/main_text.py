"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Blocks with the same root-to-leaf tag path play the same role in a page. For each path, the totals
and per-block means of text length and punctuation count are combined into one score. Scores are
then smoothed over the DOM tree, so headings, lists and short lines inherit part of the score of the
surrounding prose. Blocks whose smoothed score meets a threshold form the article.

Boilerplate is removed first. All other blocks are scored; ``article`` and ``main`` only weight them.
"""

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmart.llm.arrays import struct_array
from flockmart.llm.frames import with_struct_fields
from flockmart.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_page
from flockmart.llm.texts import decode_utf8, apply_text_udf

# Weight of a block's own path score; the remainder comes from its smoothed context score.
_OWN_SHARE = 0.25
# Multiplier applied when a score propagates out of a layout-only element.
_DECAY = 0.25
# Multipliers for text outside article markup, and additionally when only the article has a title.
_UNMARKED_WEIGHT = 0.5
_UNTITLED_WEIGHT = 0.1
_LAYOUT_TAGS = {"div", "td", "center"}
_GRID_TAGS = {"", "html", "body", "tr"}
_MAX_LINK_DENSITY = 0.7
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،؟।]")


def extract_main_text(pages: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Add the article ``text`` extracted from each full ``html`` page, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty or textless HTML gives an empty string. Tied paths
    are all kept, rows are processed independently, and empty input gives empty output. Existing
    output columns are overwritten; all others pass through. No shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [
            extract_article(html or "", threshold)
            for html in decode_utf8(html_batch).to_pylist()
        ]
        return struct_array(text=pa.array(texts, pa.string()))

    extracted = with_struct_fields(
        pages, apply_text_udf(extract_batch, "html", "text string")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article(html: str, threshold: float = 0.55) -> str:
    """Extract one page's article text. ``threshold`` is a fraction of the page's highest score."""
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks)
    element_scores = _weight_by_markup(elements, blocks, score_tag_paths(blocks))
    context_scores = _smooth_scores(elements, blocks, element_scores)

    # Keep headings that precede selected text and drop subheadings that precede links. A marked-up
    # article without a title uses the nearest preceding one.
    selected = []
    next_is_content = False
    next_is_links = False
    has_title = False
    for block in reversed(blocks):
        own_score = element_scores[block.element]
        tag = block.element.tag
        is_links = own_score == 0 and block.linked_chars > 0
        score = (
            _OWN_SHARE * own_score + (1 - _OWN_SHARE) * context_scores[block.element]
        )
        is_content = score >= threshold and not is_links
        if tag in HEADING_TAGS:
            is_content = (
                next_is_content or is_content and (tag == "h1" or not next_is_links)
            )
        if tag == "h1" and not has_title:
            is_content = has_title = (
                is_content or bool(selected) and selected[-1].element.in_article
            )
        if is_content:
            selected.append(block)
        next_is_content = is_content and tag != "h1"
        next_is_links = is_links
    return "\n".join(block.text for block in reversed(selected))


def score_tag_paths(blocks: list[TextBlock]) -> dict[int, float]:
    """Return each tag path's score relative to the maximum; paths with high link density get 0."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)

    def score_path(group: list[TextBlock]) -> float:
        total_chars = sum(len(b.text) for b in group)
        linked_chars = sum(b.linked_chars for b in group)
        if linked_chars > _MAX_LINK_DENSITY * total_chars:
            return 0.0
        length = total_chars - linked_chars
        punct_count = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in group)
        length_ratio = length / len(group)
        punct_ratio = punct_count / len(group)
        return (length * length_ratio * punct_count * punct_ratio) ** 0.25

    scores = {path: score_path(group) for path, group in blocks_by_path.items()}
    max_score = max(scores.values(), default=0) or 1
    return {path: score / max_score for path, score in scores.items()}


def _remove_boilerplate(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Drop blocks inside elements that the markup identifies as boilerplate.

    An element is exempt, regardless of its name, if it contains the main element, a titled
    article or, in the absence of such an article, a title and most of the page's paragraph text.
    """
    paragraph_chars = Counter()
    for block in blocks:
        paragraph_chars[block.element] += len(block.text) * (block.element.tag == "p")
    for element in reversed(elements):
        paragraph_chars[element.parent] += paragraph_chars[element]
    titled = _with_ancestors(
        elements, {element for element in elements if element.tag == "h1"}
    )
    titled_articles = {element for element in titled if element.tag == "article"}
    content_roots = {
        element
        for element in titled
        if 2 * paragraph_chars[element] > paragraph_chars[None] and not titled_articles
    }
    content_roots |= titled_articles | {
        element for element in elements if element.tag == "main"
    }

    boilerplate = {element for element in elements if element.is_furniture}
    excluded = _with_descendants(
        elements, boilerplate - _with_ancestors(elements, content_roots)
    )
    return [block for block in blocks if block.element not in excluded]


def _weight_by_markup(
    elements: list[Element], blocks: list[TextBlock], path_scores: dict[int, float]
) -> dict[Element, float]:
    """Weight each text element's path score by its semantic markup and normalize by the maximum.

    Articles that share a path are treated as list cards, not content markers. A page's only titled
    article is the strongest signal, but text under its own title avoids the untitled penalty.
    """
    text_elements = {block.element for block in blocks}
    text_containers = _with_ancestors(
        elements, {e for e in text_elements if e.tag not in HEADING_TAGS}
    )
    articles_per_path = Counter(
        element.path for element in text_containers if element.is_article
    )
    content_roots = {
        e for e in text_containers if e.is_article and articles_per_path[e.path] == 1
    }
    titles = {element for element in text_elements if element.tag == "h1"}
    titled_articles = {
        e
        for e in _with_ancestors(elements, titles) & text_containers
        if e.tag == "article"
    }

    scores = {element: path_scores[element.path] for element in text_elements}
    if len(titled_articles) == 1:
        content_roots |= titled_articles
        other_titled = {title.parent for title in titles} - _with_ancestors(
            elements, titled_articles
        )
        for element in text_elements - _with_descendants(
            elements, titled_articles | other_titled
        ):
            scores[element] *= _UNTITLED_WEIGHT
    for element in text_elements - _with_descendants(elements, content_roots):
        scores[element] *= _UNMARKED_WEIGHT
    max_score = max(scores.values(), default=0) or 1
    return {element: score / max_score for element, score in scores.items()}


def _with_ancestors(elements: list[Element], subset: set[Element]) -> set[Element]:
    expanded = set(subset)
    for element in reversed(elements[1:]):
        if element in expanded:
            expanded.add(element.parent)
    return expanded


def _with_descendants(elements: list[Element], subset: set[Element]) -> set[Element]:
    expanded = set(subset)
    for element in elements:
        if element.parent in expanded:
            expanded.add(element)
    return expanded


def _smooth_scores(
    elements: list[Element],
    blocks: list[TextBlock],
    element_scores: dict[Element, float],
) -> dict[Element, float]:
    """Return the highest normalized subtree score among each element and its ancestors.

    A path's score is split across its blocks by text length and propagated up the tree. It decays
    on leaving an article or a layout element that forms a separate page section. As a result, all
    blocks within an article share its score, while the article's siblings receive little of it.
    """
    path_chars = Counter()
    block_counts = Counter()
    subtree_scores = defaultdict(float)
    for block in blocks:
        path_chars[block.element.path] += len(block.text)
    for block in blocks:
        path = block.element.path
        subtree_scores[block.element] += (
            element_scores[block.element] * len(block.text) / path_chars[path]
        )
        block_counts[block.element] += 1

    article_elements = _with_descendants(
        elements, {e for e in elements if e.tag == "article"}
    )
    for element in reversed(elements[1:]):
        in_grid = element.parent.tag in _GRID_TAGS and element.tag in _LAYOUT_TAGS | {
            "section"
        }
        is_group = element.tag in _LAYOUT_TAGS and block_counts[element] > 1
        is_section = element.is_article or in_grid or is_group
        should_decay = is_section and element.parent not in article_elements
        subtree_scores[element.parent] += subtree_scores[element] * (
            _DECAY if should_decay else 1
        )
        block_counts[element.parent] += block_counts[element]

    max_score = max(subtree_scores.values(), default=0) or 1
    context_scores = {None: 0.0}
    for element in elements:
        context_scores[element] = max(
            subtree_scores[element] / max_score, context_scores[element.parent]
        )
    return context_scores
