"""Extract the main text of web pages by labelling blocks as content or boilerplate with a minimum cut.

A classifier computes each block's log-odds of being content from its text shape and its context in the page.
The log-odds become the block's edge capacity from the source or to the sink. Blocks that are adjacent, or close
in the element tree, are connected by smoothness edges. The minimum cut gives the labelling that best agrees with
the classifier while separating few neighbours: it keeps a short line in the middle of an article, and drops a
sentence in the middle of a list of links.

Pages are independent, so extraction runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.corpus import coalesce_empty
from tillstar.llm.mincut import find_min_cut_source_side
from tillstar.llm.page_blocks import TEXT_TAGS, Block, Element, Page, parse_page

LANDMARK_TAGS = ("article", "main")
NUM_LENGTH_BUCKETS = 8
MAX_TREE_DISTANCE = 8

# Scale log-odds to integer hundredths so that the max-flow computation is exact.
CAPACITY_SCALE = 100

# Prior used before fitting: longer blocks are more likely to be content, especially if they end like a sentence.
PRIOR_SHAPE_LOG_ODDS = tuple(
    0.5 * (length_bucket + ends_sentence - 4)
    for length_bucket in range(NUM_LENGTH_BUCKETS)
    for ends_sentence in (0, 1)
)
PRIOR_PSEUDO_COUNT = 50
MAX_SHAPE_LOG_ODDS = 2.0


class BlockContext(NamedTuple):
    """Structural features of a block.

    *Furniture* means boilerplate. The page's *body* is the element that contains most of its running text.
    """

    in_furniture: bool
    in_landmark: bool
    in_body: bool
    beside_landmark: bool


@dataclass(frozen=True)
class BlockModel:
    """Additive log-odds weights for a block being content, and penalties for labelling neighbours differently."""

    shape_odds: tuple[float, ...] = PRIOR_SHAPE_LOG_ODDS
    all_links: float = -7.0
    title: float = 3.0
    in_furniture: float = -20.0
    in_landmark: float = 1.0
    in_body: float = 5.0
    outside_body: float = -1.5
    beside_landmark: float = -3.0
    adjacency: float = 2.0
    kinship: float = 0.5

    def log_odds(self, block: Block, context: BlockContext) -> float:
        return (
            self.shape_odds[_get_shape_feature(block)]
            + self.all_links * block.link_share**2
            + self.title * (block.element.tag == "h1")
            + self.in_furniture * context.in_furniture
            + self.in_landmark * context.in_landmark
            + (self.in_body if context.in_body else self.outside_body)
            + self.beside_landmark * context.beside_landmark
        )

    def ties(self, blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
        """Yield smoothness edges as ``(index, index, weight)``.

        Each block connects to the next block, with a weight that decreases with tree distance, and to its next
        sibling if other blocks lie between them.
        """
        for index, (block_a, block_b) in enumerate(pairwise(blocks)):
            yield index, index + 1, self.adjacency / max(
                _compute_tree_distance(block_a.element, block_b.element) - 1, 1
            )
        last_child_index = {}
        for index, block in enumerate(blocks):
            if (
                sibling_index := last_child_index.get(block.element.parent, index)
            ) < index - 1:
                yield sibling_index, index, self.kinship
            last_child_index[block.element.parent] = index

    def main_text(self, page: Page) -> str:
        terminal_capacities = [
            round(CAPACITY_SCALE * self.log_odds(*block_and_context))
            for block_and_context in zip(page.blocks, places(page))
        ]
        edges = (
            (u, v, round(CAPACITY_SCALE * weight))
            for u, v, weight in self.ties(page.blocks)
        )
        return "\n".join(
            block.text
            for block, is_content in zip(
                page.blocks, find_min_cut_source_side(terminal_capacities, edges)
            )
            if is_content
        )


def fit_block_model(pages_df: DataFrame, *, sample_pages: int = 2000) -> BlockModel:
    """Fit the text shape log-odds on about ``sample_pages`` pages, sampled by a hash of their id and URL.

    Labels come from the pages' own markup: blocks in an article or main element are positive, and blocks in
    boilerplate are negative. The fitted weights drive classification on pages without such markup.
    """

    @F.arrow_udf("array<int>")
    def extract_labelled_shapes(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_get_labelled_shapes(parse_page(html.as_py())) for html in html_batch],
            pa.list_(pa.int32()),
        )

    sample_df = pages_df.filter(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(pages_df.count() or 1))
        < sample_pages
    )
    prior = np.array(PRIOR_SHAPE_LOG_ODDS)
    counts = PRIOR_PSEUDO_COUNT / (1 + np.exp([prior, -prior]))
    for flat_index, block_count in (
        sample_df.select(F.explode(extract_labelled_shapes(coalesce_empty("html"))))
        .groupBy("col")
        .count()
        .collect()
    ):
        counts.flat[flat_index] += block_count
    boilerplate_log_probs, content_log_probs = np.log(
        counts / counts.sum(axis=1, keepdims=True)
    )
    return BlockModel(
        tuple(
            np.clip(
                content_log_probs - boilerplate_log_probs,
                -MAX_SHAPE_LOG_ODDS,
                MAX_SHAPE_LOG_ODDS,
            ).tolist()
        )
    )


def extract_main_text(
    pages_df: DataFrame, model: BlockModel = BlockModel()
) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. A null or empty page, or one without content, gives an empty string. Each row is processed independently,
    regardless of its other columns. Empty input gives an empty result.
    """

    @F.arrow_udf("string")
    def extract_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [model.main_text(parse_page(html.as_py())) for html in html_batch],
            pa.string(),
        )

    return pages_df.withColumn("text", extract_text(coalesce_empty("html")))


def places(page: Page) -> list[BlockContext]:
    """Return the ``BlockContext`` of each block in the page."""
    root = page.elements[0]
    descendants = page.elements[1:]
    roles = _resolve_element_roles(page)
    landmarks = {root: None}
    boilerplate_roles = {root: None}
    for element in descendants:
        parent = element.parent.block
        role = roles[element]
        landmarks[element] = element if role in LANDMARK_TAGS else landmarks[parent]
        starts_boilerplate = role not in (None, *LANDMARK_TAGS) and boilerplate_roles[
            parent
        ] in (None, "header")
        boilerplate_roles[element] = (
            role if starts_boilerplate else boilerplate_roles[parent]
        )

    def is_boilerplate(element: Element) -> bool:
        is_article_title = (
            element.tag == "h1"
            and boilerplate_roles[element] == "header"
            and landmarks[element]
        )
        return boilerplate_roles[element] is not None and not is_article_title

    body = _find_body_element(
        page, [block for block in page.blocks if not is_boilerplate(block.element)]
    )
    if landmarks[body] and landmarks[body].purpose == "article":
        body = landmarks[body]
    in_body = {root: root is body}
    for element in descendants:
        in_body[element] = element is body or in_body[element.parent.block]
    return [
        BlockContext(
            is_boilerplate(node),
            bool(landmarks[node]),
            in_body[node],
            bool(landmarks[body]) and not landmarks[node],
        )
        for node in (block.element for block in page.blocks)
    ]


def _resolve_element_roles(page: Page) -> dict[Element, str | None]:
    """Map each element to its role, clearing the boilerplate role of any element that wraps the article."""
    char_counts = Counter()
    descendant_labels = defaultdict(set)
    for block in page.blocks:
        char_counts[block.element] += _count_non_link_chars(block)
    for element in reversed(page.elements[1:]):
        char_counts[element.parent.block] += char_counts[element]
        descendant_labels[element.parent.block].update(
            descendant_labels[element], (element.tag, element.purpose)
        )

    def wraps_article(element: Element) -> bool:
        text_ratio = char_counts[element] / (char_counts[page.elements[0]] or 1)
        labels = descendant_labels[element]
        is_article_wrapper = (
            "article" in labels and element.purpose != "comments" and text_ratio > 1 / 2
        )
        is_title_wrapper = (
            "h1" in labels and element.purpose != "header" and text_ratio > 1 / 3
        )
        return "main" in labels or is_article_wrapper or is_title_wrapper

    return {
        element: (
            element.purpose
            if element.purpose in (None, *LANDMARK_TAGS) or not wraps_article(element)
            else None
        )
        for element in page.elements
    }


def _find_body_element(page: Page, blocks: list[Block]) -> Element:
    """Return the element with the most paragraph text, counting its children's paragraphs at half weight."""
    containers = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent.block] if element.tag in TEXT_TAGS else element
        )
    scores = Counter()
    for block in blocks:
        container = containers[block.element]
        scores[container] += _count_non_link_chars(block)
        if container.parent:
            # A div that directly contains text acts as a paragraph of its parent.
            scores[container.parent.block] += _count_non_link_chars(block) * (
                0.9 if container is block.element else 0.5
            )
    return max(scores, key=scores.get, default=page.elements[0])


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _get_shape_feature(block: Block) -> int:
    length_bucket = min((len(block.text) // 8).bit_length(), NUM_LENGTH_BUCKETS - 1)
    return 2 * length_bucket + block.text.endswith((".", "!", "?", "…", "。", '"', "”"))


def _get_labelled_shapes(page: Page) -> list[int]:
    return [
        _get_shape_feature(block)
        + len(PRIOR_SHAPE_LOG_ODDS) * (not context.in_furniture)
        for block, context in zip(page.blocks, places(page))
        if context.in_furniture or context.in_landmark
    ]


def _compute_tree_distance(node_a: Element, node_b: Element) -> int:
    distance = 0
    while node_a is not node_b and distance < MAX_TREE_DISTANCE:
        node_a, node_b = (
            (node_a.parent, node_b)
            if node_a.depth > node_b.depth
            else (node_a, node_b.parent)
        )
        distance += 1
    return distance
