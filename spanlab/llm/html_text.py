"""Extract main text from web pages with two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop word density.
The second labels undecided blocks from their nearest classified neighbours. Unambiguous markup is
also used: blocks in menus, footers, ads or comments are labelled bad up front, and the boundaries
of a marked-up article count as good neighbours. A class or id that only hints at boilerplate, such
as ``related-work``, takes effect only if it contains no body text.
"""

import re
from collections.abc import Iterable, Set
from enum import Enum
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from spanlab.llm.frames import prepare_for_udf, apply_text_udf, with_struct_fields
from spanlab.llm.html_blocks import (
    BOILERPLATE,
    HEADER,
    HEADINGS,
    NAMED_ARTICLE,
    SUSPECT,
    Block,
    Element,
    Page,
    detect_thread_signals,
)
from spanlab.llm.words import STOP_WORDS

Label = Enum("Label", "BAD OPEN NEAR_GOOD GOOD")
_RUNNING_TEXT = (Label.GOOD, Label.NEAR_GOOD)
_EXCLUDED_FLAGS = BOILERPLATE | SUSPECT | HEADER
# Tags that make up body text, and tags for the tables embedded in it.
_TEXT_TAGS = frozenset("blockquote dd dt figcaption li p pre".split())
_CELL_TAGS = frozenset("caption td th".split())
_COPYRIGHT = re.compile("©|^copyright |all rights reserved", re.IGNORECASE)


class BlockRules(NamedTuple):
    """Block classification thresholds.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    good_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    stop_words: Set[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text`` (the space-joined good blocks of the full ``html``) and ``n_blocks``.

    Character references are decoded and whitespace is collapsed. Malformed markup is parsed on a
    best-effort basis. Null or empty pages, and pages without main text, produce an empty string.
    Each row is processed independently in time linear in its HTML length, so duplicate rows and
    null ids need no special handling. Empty input returns an empty DataFrame. Existing ``text`` and
    ``n_blocks`` columns are replaced.
    """

    def extract_batch(htmls: pa.Array) -> tuple[list[str], list[int]]:
        blocks_per_page = [
            extract_main_blocks(html or "", rules) for html in htmls.to_pylist()
        ]
        return list(map(" ".join, blocks_per_page)), list(map(len, blocks_per_page))

    return with_struct_fields(
        prepare_for_udf(pages),
        apply_text_udf("html", extract_batch, "text string, n_blocks long"),
    )


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each block labelled ``GOOD``, in document order."""
    page = Page(html)
    _apply_boilerplate_hints(page.blocks, rules)
    if article_blocks := _find_article_blocks(page, rules):
        blocks = [
            block for block in article_blocks if not block.marks & _EXCLUDED_FLAGS
        ]
        labels = [classify_block(block, rules, in_article=True) for block in blocks]
    else:
        labels = [classify_block(block, rules) for block in page.blocks]
        blocks, labels = _drop_embedded_boilerplate(
            *_narrow_to_title_container(page, labels)
        )
    boundary_label = Label.GOOD if article_blocks else Label.BAD
    for undecided_label in (Label.NEAR_GOOD, Label.OPEN):
        labels = _propagate_labels(blocks, labels, undecided_label, boundary_label)
    return [block.text for block, label in zip(blocks, labels) if label is Label.GOOD]


def classify_block(block: Block, rules: BlockRules, in_article: bool = False) -> Label:
    """Classify a block independently of its neighbours (first pass).

    A paragraph without stop words stays ``OPEN``, since it may be code or in another language.
    The stop word list covers few languages, so sentences without them are classified by length.
    """
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.marks & _EXCLUDED_FLAGS or (
        block.link_density > max_link_density and block.element.tag != "h1"
    ):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.OPEN
    is_standalone = not in_article and block.element.tag not in _TEXT_TAGS
    if (
        is_standalone
        and len(block.text) < rules.good_length
        and _COPYRIGHT.search(block.text)
    ):
        return Label.BAD
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density < rules.high_stop_density and block.is_sentence:
        stop_density = 1
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.good_length:
        return Label.GOOD
    if stop_density >= rules.low_stop_density:
        return Label.NEAR_GOOD
    return (
        Label.OPEN
        if in_article or block.element.tag in ("p", "pre", "h1")
        else Label.BAD
    )


def _apply_boilerplate_hints(blocks: list[Block], rules: BlockRules) -> None:
    """Flag blocks that share a hint as boilerplate, unless any of them is body text."""
    hinted_blocks = [block for block in blocks if block.element.hint]
    ignored_hints = {
        block.element.hint
        for block in hinted_blocks
        if classify_block(block, rules) in _RUNNING_TEXT
    }
    for block in hinted_blocks:
        if block.element.hint not in ignored_hints and block.element.tag != "h1":
            block.marks |= BOILERPLATE


def _propagate_labels(
    blocks: list[Block],
    labels: list[Label],
    undecided_label: Label,
    boundary_label: Label,
) -> list[Label]:
    """Resolve ``undecided_label`` blocks from their nearest classified neighbours (second pass)."""
    if undecided_label not in labels:
        return labels

    def find_neighbours(indices: Iterable[int]) -> list[tuple[Label, Block | None]]:
        nearest, last = [], (boundary_label, None)
        for i in indices:
            nearest.append(last)
            if labels[i] in (Label.GOOD, Label.BAD):
                last = labels[i], blocks[i]
        return nearest

    indices = range(len(blocks))
    resolved_labels = list(labels)
    neighbours = zip(find_neighbours(indices), find_neighbours(reversed(indices))[::-1])
    for i, (before, after) in enumerate(neighbours):
        if labels[i] is not undecided_label:
            continue
        good_neighbours = [
            block for label, block in (before, after) if label is Label.GOOD
        ]
        if len(good_neighbours) != 1 or undecided_label is Label.NEAR_GOOD:
            is_good = bool(good_neighbours)
        elif blocks[i].element.tag in HEADINGS:
            is_good = after[0] is Label.GOOD or good_neighbours[0] is None
        else:
            is_good = boundary_label is Label.GOOD or _are_related_blocks(
                blocks[i], good_neighbours[0]
            )
        resolved_labels[i] = Label.GOOD if is_good else Label.BAD
    return resolved_labels


def _are_related_blocks(left: Block, right: Block) -> bool:
    """Return whether two blocks are body text in one container, or siblings with the same tag."""
    left, right = left.element, right.element
    tags = {left.tag, right.tag} - _CELL_TAGS
    if tags and tags <= _TEXT_TAGS and left.container.tag != "body":
        return left.container is right.container
    return left.tag == right.tag != "div" and left.outer_block is right.outer_block


def _find_article_blocks(page: Page, rules: BlockRules) -> list[Block]:
    """Return the blocks of the ``article`` with the title, else of all articles, else of ``main``.

    Elements without the title must contain at least a quarter of the page's candidate text, which
    rules out teasers. An element with only an article-like class or id must contain both the title
    and most of that text. Blocks that precede the title in ``main`` are excluded.
    """

    def is_candidate(block: Block) -> bool:
        return (
            not block.marks & _EXCLUDED_FLAGS
            and block.link_density <= rules.max_article_link_density
        )

    offsets = [
        0,
        *accumulate(len(block.text) * is_candidate(block) for block in page.blocks),
    ]
    title_ancestors = set(page.title_path)
    for elements in (page.articles, page.mains):
        if title_container := next(
            (element for element in elements if element in title_ancestors), None
        ):
            start_element = (
                title_container
                if title_container.tag == "article"
                else page.title_path[0]
            )
            return page.blocks[start_element.start : title_container.end]
        blocks, n_chars, prev_end = [], 0, 0
        for element in elements:
            if element.start >= prev_end:
                blocks += page.blocks[element.start : element.end]
                n_chars = n_chars + offsets[element.end] - offsets[element.start]
                prev_end = element.end
        if 4 * n_chars >= offsets[-1] > 0:
            return blocks
    for element in page.title_path[1:]:
        n_chars = offsets[element.end] - offsets[element.start]
        if element.marks & NAMED_ARTICLE and 2 * n_chars > offsets[-1]:
            return page.blocks[element.start : element.end]
    return []


def _narrow_to_title_container(
    page: Page, labels: list[Label]
) -> tuple[list[Block], list[Label]]:
    """Narrow a page without article markup to the smallest element with the title and full text.

    An element qualifies if it contains most of the good text, or has several paragraphs and is
    followed only by text under another heading. Blocks before the title are dropped unless they
    make up most of the text. If the first pass found no good block, the first paragraph after the
    title (or the longest, if there is no title) is labelled ``GOOD`` to seed label propagation.
    """
    candidates = [
        i
        for i in range(page.title_path[0].end if page.title_path else 0, len(labels))
        if labels[i] is Label.NEAR_GOOD
        or (labels[i] is Label.OPEN and page.blocks[i].element.tag == "p")
    ]
    if candidates and Label.GOOD not in labels:
        longest = max(candidates, key=lambda i: len(page.blocks[i].text))
        labels[candidates[0] if page.title_path else longest] = Label.GOOD
    good_lengths = (
        len(block.text) * (label is Label.GOOD)
        for block, label in zip(page.blocks, labels)
    )
    offsets = [0, *accumulate(good_lengths)]
    prev_n_chars = None
    for element in page.title_path:
        if (n_chars := offsets[element.end] - offsets[element.start]) in (
            0,
            prev_n_chars,
        ):
            continue
        if _contains_full_article(
            element,
            page.blocks,
            labels,
            has_most=2 * (prev_n_chars := n_chars) > offsets[-1],
        ):
            start = page.title_path[0].start
            start = (
                start
                if 2 * (offsets[element.end] - offsets[start]) > n_chars
                else element.start
            )
            return page.blocks[start : element.end], labels[start : element.end]
    return page.blocks, labels


def _contains_full_article(
    element: Element, blocks: list[Block], labels: list[Label], has_most: bool
) -> bool:
    """Return whether the article ends in ``element``, so the next good block is not part of it."""
    following = range(element.end, len(blocks))
    next_good_index = next(
        (i for i in following if labels[i] is Label.GOOD), element.end
    )
    heading_indices = (
        i
        for i in range(element.end, next_good_index)
        if blocks[i].element.tag in HEADINGS
    )
    if (heading_index := next(heading_indices, None)) is None:
        return has_most
    container = blocks[heading_index].element.container
    if container.tag == element.tag and (
        container.tag == "section" or container.name == element.name != ""
    ):
        return False
    paragraphs = (
        i for i in range(element.start, element.end) if labels[i] in _RUNNING_TEXT
    )
    has_multiple_paragraphs = (
        element.tag != "header" and len(list(islice(paragraphs, 2))) == 2
    )
    return (
        has_most
        or has_multiple_paragraphs
        or all(detect_thread_signals(blocks[heading_index : container.end]))
    )


def _drop_embedded_boilerplate(
    blocks: list[Block], labels: list[Label]
) -> tuple[list[Block], list[Label]]:
    """Drop flagged boilerplate (e.g. ads) between good blocks so label propagation ignores it."""
    good_indices = [i for i, label in enumerate(labels) if label is Label.GOOD]
    content_range = range(good_indices[0], good_indices[-1]) if good_indices else ()
    keep_indices = [
        i
        for i, block in enumerate(blocks)
        if not (block.marks & _EXCLUDED_FLAGS and i in content_range)
    ]
    return [blocks[i] for i in keep_indices], [labels[i] for i in keep_indices]
