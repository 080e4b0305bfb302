"""Extract the main text of web pages by tag-path ratios (after Wu et al., "Web News Extraction via Path Ratios").

An article's paragraphs share a tag path with high text and punctuation counts, both in total and per block.
Both ratios are smoothed over neighbouring paths, which boosts the headings, lists and tables between the
paragraphs. They are then combined into one score, and paths scoring close enough to the maximum count as content.
Each path's ratios are weighted using hints from the page layout.
"""

import math
import re
from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import make_text_udf, utf8, with_struct_fields
from skytally.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    TagPath,
    parse_blocks,
)
from skytally.llm.page_layout import in_article, compute_path_weights

# The weight of neighbouring paths in a smoothed ratio, and the decay factor per ancestor level.
PROSE_SMOOTHING, CONTAINER_SMOOTHING = 0.5, 0.15
LEVEL_DECAY = 0.1

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؛؟।]")


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = 0.25
) -> DataFrame:
    """Return `pages` with a ``text`` column containing the article's blocks in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed. A tag path counts as content if its
    score is at least `threshold` times the page's highest, so ties are all kept. Elements marked as menus, headers,
    footers, sidebars, notices, adverts, forms or comments are always excluded, as is a separate list of posts with
    bylines after the article. The headline is included.

    Null or empty HTML, or a page without an article, yields an empty string. Each page is parsed independently and
    in full, without a shuffle, so nulls in other columns and duplicate rows do not affect the result.
    """
    extract_udf = make_text_udf(
        partial(_extract_text_batch, threshold=threshold), "string"
    )
    return with_struct_fields(
        pages, F.struct(extract_udf(utf8(html_col)).alias("text"))
    )


def extract_page_text(html: str, threshold: float = 0.25) -> str:
    """Extract the article text from a single page; see `extract_main_text`."""
    paths, blocks = parse_blocks(html)
    weights = compute_path_weights(paths, blocks)
    blocks = [block for block in blocks if weights[block.path]]
    scores = _score_paths(paths, blocks, weights)
    min_score = threshold * max(scores.values(), default=0)
    content = [
        block
        for block in blocks
        if scores[block.path] >= min_score and scores[block.path] > 0
    ]
    return "\n".join(
        block.text for block in _find_missing_headline(blocks, content) + content
    )


def _find_missing_headline(blocks: list[Block], content: list[Block]) -> list[Block]:
    """If `content` has no ``h1``, return the last one before it, unless that looks like the site name."""
    if not content or any(block.path.tag == "h1" for block in content):
        return []
    nearest_h1 = [
        block for block in blocks[: blocks.index(content[0])] if block.path.tag == "h1"
    ][-1:]
    lacks_heading = content[0].path.tag not in HEADING_TAGS
    return [
        block
        for block in nearest_h1
        if in_article(block.path) or lacks_heading and not block.link_chars
    ]


def _extract_text_batch(pages: pa.Array, threshold: float) -> list[str]:
    return [
        extract_page_text(page.decode(errors="replace"), threshold)
        for page in pages.to_pylist()
    ]


def _score_paths(
    paths: list[TagPath], blocks: list[Block], weights: dict[TagPath, float]
) -> dict[TagPath, float]:
    block_counts = Counter()
    total_chars = Counter()
    non_link_chars = Counter()
    punct_counts = Counter()
    for path, text, link_chars in blocks:
        block_counts[path] += 1
        total_chars[path] += len(text)
        non_link_chars[path] += len(text) - link_chars
        punct_counts[path] += len(_PUNCTUATION.findall(text))

    def compute_ratio(total: float, path: TagPath) -> float:
        """Return the geometric mean of a path's total and its per-block average, scaled by the path's weight."""
        return weights[path] * total / math.sqrt(block_counts[path])

    non_link_fractions = {
        path: non_link_chars[path] / total_chars[path] for path in block_counts
    }
    text_ratios = _smooth_ratios(
        paths,
        {path: compute_ratio(non_link_chars[path], path) for path in block_counts},
    )
    punct_ratios = _smooth_ratios(
        paths,
        {
            path: compute_ratio(1 + punct_counts[path] * non_link_fractions[path], path)
            for path in block_counts
        },
    )
    return {
        path: math.sqrt(text_ratios[path] * punct_ratios[path])
        * non_link_fractions[path]
        for path in block_counts
    }


def _smooth_ratios(
    paths: list[TagPath], ratios: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Blend each path's ratio with the highest nearby ratio. Siblings count fully; ratios decay per level upward."""
    neighbour_max = dict.fromkeys([None, *paths], 0.0)
    for path in reversed(paths):
        neighbour_max[path.parent] = max(
            neighbour_max[path.parent],
            ratios.get(path, 0.0),
            LEVEL_DECAY * neighbour_max[path],
        )
    for path in paths:
        neighbour_max[path] = max(neighbour_max[path], neighbour_max[path.parent])
    smoothing = {
        path: (
            PROSE_SMOOTHING
            if _should_smooth_with_neighbours(path)
            else CONTAINER_SMOOTHING
        )
        for path in ratios
    }
    return {
        path: (1 - smoothing[path]) * ratio + smoothing[path] * neighbour_max[path]
        for path, ratio in ratios.items()
    }


def _should_smooth_with_neighbours(path: TagPath) -> bool:
    """Return whether `path` is prose or a container that occurs once per repeated parent, such as a step label."""
    return (
        path.tag in PROSE_TAGS
        or path.elements > 1
        and path.elements == path.parent.elements
    )
