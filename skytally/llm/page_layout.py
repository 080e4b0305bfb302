"""Derive weights for the text ratios of a page's tag paths from its markup and layout."""

import re
from collections import Counter

from skytally.llm.html_blocks import HEADING_TAGS, Block, TagPath

# Tags, and tokens in an element's names, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adslot advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header hidden "
    "masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo recommended related "
    "replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar trending "
    "widget".split()
)
# Tags and name tokens that indicate article content.
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_NAMES = frozenset(("article", "entry", "post", "story"))

ARTICLE_WEIGHT = 4.0
HEADLINE_WEIGHT = 4.0
# Blocks of at least this length are body text; shorter ones are labels, such as an author and a date.
MIN_BODY_TEXT_CHARS = 60

_POST_TAGS = frozenset(("article", "div", "li", "section"))
# Classes such as "has-sidebar", "category-social" and "comments-open" do not identify the element's own role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:(?:has|with|without|no|tag|category|topic)[-_]\S+|comments?[-_](?:open|closed|enabled|disabled))"
)


def compute_path_weights(
    paths: list[TagPath], blocks: list[Block]
) -> dict[TagPath, float]:
    """Return the weight of each tag path's text, defaulting to 1.

    Boilerplate and reader comments get weight 0. Paths inside an article element are scaled by `ARTICLE_WEIGHT`,
    and paths inside the headline's container by `HEADLINE_WEIGHT`.
    """
    weights = _compute_markup_weights(paths, blocks)
    posts = _get_subtree_paths(paths, _find_labelled_posts(paths, blocks))
    body_blocks = [
        block
        for block in blocks
        if weights[block.path] and _is_body_text(block) and block.path not in posts
    ]
    for path in _get_subtree_paths(
        paths, _find_headline_container(paths, body_blocks, weights)
    ):
        weights[path] *= HEADLINE_WEIGHT
    return weights | dict.fromkeys(
        _find_comment_paths(paths, blocks, posts, body_blocks, weights), 0.0
    )


def in_article(path: TagPath | None) -> bool:
    while path and path.tag not in ARTICLE_TAGS:
        path = path.parent
    return path is not None


def _compute_markup_weights(
    paths: list[TagPath], blocks: list[Block]
) -> dict[TagPath, float]:
    """Assign weight 0 to paths inside boilerplate, `ARTICLE_WEIGHT` to paths inside an article, and 1 otherwise.

    An element that contains a headline or the main element, plus most of the text, is treated as a page wrapper
    regardless of its tag or names.
    """
    char_counts = Counter()
    for block in blocks:
        char_counts[block.path] += len(block.text)
    subtree_chars = _sum_subtrees(paths, char_counts)
    landmark_counts = _count_headline_and_main_paths(paths)

    weights = {None: 1.0}
    for path in paths:
        weight = weights[path.parent]
        name_tokens = _tokenize_names(path.names)
        is_wrapper = (
            path.tag in ("html", "body")
            or landmark_counts[path]
            and 2 * subtree_chars[path] > subtree_chars[None]
        )
        is_article_header = landmark_counts[path] and (
            weight == ARTICLE_WEIGHT or name_tokens & ARTICLE_NAMES
        )
        if _is_boilerplate(path.tag, name_tokens) and not (
            is_wrapper or is_article_header
        ):
            weight = 0.0
        weights[path] = (
            ARTICLE_WEIGHT if weight and path.tag in ARTICLE_TAGS else weight
        )
    return weights


def _find_headline_container(
    paths: list[TagPath], body_blocks: list[Block], weights: dict[TagPath, float]
) -> set[TagPath]:
    """Find the innermost element, if any, that contains a headline and multiple blocks of body text.

    One block is not enough, as it may only be the article's introduction. An article element is never subdivided.
    """
    block_counts = _sum_subtrees(paths, Counter(block.path for block in body_blocks))
    containers, depths = {None: None}, {None: 0}
    for path in paths:
        ancestor = containers[path.parent]
        inside_article = ancestor is not None and ancestor.tag == "article"
        containers[path] = (
            path
            if not inside_article and (block_counts[path] > 1 or path.tag == "article")
            else ancestor
        )
        depths[path] = depths[path.parent] + 1
    candidates = [
        containers[path]
        for path in paths
        if path.tag == "h1" and weights[path] and containers[path]
    ]
    return (
        {max(candidates, key=lambda node: (depths[node], block_counts[node]))}
        if candidates
        else set()
    )


def _find_labelled_posts(paths: list[TagPath], blocks: list[Block]) -> set[TagPath]:
    """Find paths of repeated elements that each contain a label (not a section heading) and additional text."""
    block_counts, char_counts = Counter(), Counter()
    for block in blocks:
        block_counts[block.path] += 1
        char_counts[block.path] += len(block.text)
    subtree_blocks = _sum_subtrees(paths, block_counts)
    landmark_counts = _count_headline_and_main_paths(paths)

    labelled = set()
    for path in reversed(paths):
        is_label = (
            path.tag not in ("h1", "h2", "h3")
            and char_counts[path] < MIN_BODY_TEXT_CHARS * block_counts[path]
        )
        if path.elements > 1 and (
            path in labelled or is_label and block_counts[path] == path.elements
        ):
            labelled.add(path)
            if path.parent.elements == path.elements:
                labelled.add(path.parent)
    return {
        p
        for p in labelled
        if p.tag in _POST_TAGS
        and subtree_blocks[p] >= 2 * p.elements
        and not landmark_counts[p]
    }


def _find_comment_paths(
    paths: list[TagPath],
    blocks: list[Block],
    posts: set[TagPath],
    body_blocks: list[Block],
    weights: dict[TagPath, float],
) -> set[TagPath]:
    """Return the `posts` that follow the main body text and are outside its container or in their own article element.

    Other posts are part of the article, such as the steps of a guide.
    """
    if not (posts and body_blocks):
        return set()
    weighted_chars = Counter()
    for block in body_blocks:
        weighted_chars[block.path] += weights[block.path] * len(block.text)
    main_path = max(weighted_chars, key=weighted_chars.get)

    articles = {None: None}
    for path in paths:
        articles[path] = path if path.tag == "article" else articles[path.parent]
    body_paths = _get_subtree_paths(
        paths, {articles[main_path] or main_path.parent or main_path}
    )
    path_order = {
        path: index
        for index, path in enumerate(dict.fromkeys(block.path for block in blocks))
    }
    later_posts = (
        path for path in posts if path_order.get(path, 0) > path_order[main_path]
    )
    return {
        path
        for path in later_posts
        if path not in body_paths or articles[path] is not articles[main_path]
    }


def _is_boilerplate(tag: str, names: set[str]) -> bool:
    """Return whether an element's tag or names mark it as boilerplate.

    Headings count only if hidden, since names such as "section-header" or "related-work" describe their style or topic.
    """
    return (
        "hidden" in names
        if tag in HEADING_TAGS
        else tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(names)
    )


def _is_body_text(block: Block) -> bool:
    return (
        block.path.tag != "h1"
        and len(block.text) - block.link_chars >= MIN_BODY_TEXT_CHARS
    )


def _count_headline_and_main_paths(paths: list[TagPath]) -> Counter:
    """Count the content landmarks (``h1`` and ``main`` paths) in each path's subtree."""
    return _sum_subtrees(
        paths, Counter(path for path in paths if path.tag in ("h1", "main"))
    )


def _sum_subtrees(paths: list[TagPath], counts: Counter) -> Counter:
    sums = counts.copy()
    for path in reversed(paths):
        sums[path.parent] += sums[path]
    return sums


def _get_subtree_paths(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _tokenize_names(names: str) -> set[str]:
    return set(re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", names)))
