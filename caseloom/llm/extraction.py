"""Extract the main text of web pages using text-to-tag ratios.

Prose has a high text-to-tag ratio and menus have a low one. Per-line ratios are Gaussian-smoothed,
which raises short lines surrounded by prose and lowers sentences surrounded by links. A threshold
splits the ratios into two clusters, and runs of lines in the upper cluster are the content regions
(Weninger, Hsu and Han, "CETR: content extraction via tag ratios", 2010).

The article is the highest-weighted region plus the regions that continue it. Headings, lists and
tables naturally have low ratios, so they are included from the element containing those regions.
A boilerplate-like class name only lowers a ratio, and class names never remove text within a line.
"""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.blocks import make_text_udf
from caseloom.llm.page_lines import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    ROOT_TAGS,
    Element,
    Line,
    HTMLLineParser,
)

TEXT_BLOCK_TAGS = PARAGRAPH_TAGS | {"article", "td", "th"}
# Weight multiplier for text inside an element whose name suggests boilerplate.
BOILERPLATE_HINT_WEIGHT = 1 / 20
# Characters per tag at which text always counts as prose, even on a page with uniform ratios.
PROSE_TAG_RATIO = 20
# Lines with fewer characters per tag than this are layout noise.
NOISE_TAG_RATIO = 1
# A line with at least this link density is a link; MIN_MENU_LINKS consecutive links form a menu.
LINK_DENSITY_THRESHOLD = 0.8
MIN_MENU_LINKS = 4
# Elements that contain the title, or start within this many lines of it, get a TITLE_WEIGHT boost.
MAX_TITLE_DISTANCE = 3
TITLE_WEIGHT = 10
# Text after the article, nested this many levels deeper under short bylines, is a comment thread.
THREAD_DEPTH = 2
MAX_BYLINE_CHARS = 50
# Text separated by a menu is dropped if it weighs less than this fraction of the largest segment.
MAX_FRAGMENT_FRACTION = 1 / 3


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add the main ``text`` of each page's ``html`` and its length in code points, ``n_chars``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles, markup and reader comments. Character references are decoded, and whitespace
    within and between blocks is collapsed to single spaces. ``sigma`` is the standard deviation of
    the smoothing kernel, in lines.

    Each row is parsed in full and independently, even if its markup is malformed. A null or empty
    page, or one with no article, yields an empty string. Empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", sigma) for html in html_batch.to_pylist()],
            pa.string(),
        )

    extracted_df = pages.withColumn(
        "text", make_text_udf(extract_batch, "string")("html")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = HTMLLineParser().read(html)
    regions = find_content_regions(lines, sigma)
    return (
        " ".join(line.text for line in _select_article_lines(regions, lines))
        if regions
        else ""
    )


def tag_ratio(line: Line) -> float:
    """Return a line's weighted count of non-link characters per tag."""
    return _content_weight(line) / max(line.tags, 1)


def find_content_regions(lines: list[Line], sigma: float) -> list[list[Line]]:
    """Return the runs of lines whose smoothed log tag ratios fall in the upper cluster.

    Container boundaries are padded with an empty gap wide enough that smoothing cannot cross them.
    """
    ratios = np.log1p([tag_ratio(line) for line in lines])
    if not ratios.any():
        return []
    gaps = [prev.block.zone is not curr.block.zone for prev, curr in pairwise(lines)]
    positions = np.append(
        0, np.cumsum(1 + (_kernel_radius(sigma) + 1) * np.array(gaps, int))
    )
    signal, is_line = np.zeros((2, positions[-1] + 1))
    signal[positions], is_line[positions] = ratios, 1
    signal[positions] = (
        gaussian_smooth(signal, sigma)[positions]
        / gaussian_smooth(is_line, sigma)[positions]
    )

    # Count all zero-ratio lines as one sample so that a long menu cannot lower the threshold.
    threshold = two_means_threshold(np.append(signal[positions[ratios > 0]], 0))
    is_dense = signal >= min(threshold, np.log1p(PROSE_TAG_RATIO))
    run_ids = np.where(is_dense, np.cumsum(~is_dense), -1)[positions].tolist()
    return [
        list(run)
        for run_id, run in groupby(lines, lambda line: run_ids[line.number])
        if run_id >= 0
    ]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalised at the array edges."""
    radius = _kernel_radius(sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(sigma, 1e-9)) ** 2)
    crop = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[crop]
        / np.convolve(np.ones(len(values)), kernel)[crop]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    lower_counts = np.arange(1, len(sorted_values))
    cumulative_deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        np.argmax(cumulative_deviation**2 / (lower_counts * lower_counts[::-1])) + 1
    ]


def _kernel_radius(sigma: float) -> int:
    return int(np.ceil(3 * sigma))


def _content_weight(line: Line) -> float:
    return (
        0
        if line.block.furniture
        else line.plain * (BOILERPLATE_HINT_WEIGHT if line.block.hint else 1)
    )


def _select_article_lines(regions: list[list[Line]], lines: list[Line]) -> list[Line]:
    """Select the lines of the article's content regions and the low-ratio lines belonging to it."""
    elements = _find_article_elements(regions, lines)
    menu_lines = _find_menu_lines(lines)
    elements.append(article_root := _expand_to_heading(elements[0], lines, menu_lines))
    spanned_lines = lines[
        min(element.first for element in elements) : max(
            element.last for element in elements
        )
    ]

    def is_candidate(line: Line) -> bool:
        hint = line.block.hint
        return not (
            line.block.furniture
            or line in menu_lines
            or hint
            and not hint.encloses(article_root)
        )

    candidates, dense_lines = list(filter(is_candidate, spanned_lines)), {
        line for region in regions for line in region
    }
    if not (
        prose_lines := [line for line in candidates if line in dense_lines]
        or candidates
    ):
        return []
    # The element may also contain notices and a comment thread before or after its prose.
    first_body_line = next(
        (line for line in prose_lines if line.block.tag not in HEADING_TAGS),
        prose_lines[-1],
    )
    comment_depth = first_body_line.block.depth + THREAD_DEPTH
    comment_lines = {
        line
        for line in candidates
        if line.block.depth >= comment_depth and _has_byline(line, lines)
    }
    body_end = max(line.number for line in prose_lines if line not in comment_lines)
    candidates = [
        line
        for line in candidates
        if line.number <= body_end or line not in comment_lines
    ]
    body_lines = set(lines[prose_lines[0].number : body_end + 1])
    selected = {
        line for region in regions if body_lines.intersection(region) for line in region
    } - menu_lines

    if article_root.tag in ROOT_TAGS and selected:
        selected = _drop_isolated_fragments(selected, lines, menu_lines)
        candidates = _expand_to_adjacent_lines(selected, candidates)
    prose_signatures = {(line.block.tag, line.block.kind) for line in prose_lines}
    selected.update(
        line
        for line in candidates
        if line.block.tag in TEXT_BLOCK_TAGS
        or (line.block.tag, line.block.kind) in prose_signatures
    )
    article_lines = sorted(selected, key=lambda line: line.number)
    return _find_title(article_lines[0], article_root, lines) + article_lines


def _has_byline(line: Line, lines: list[Line]) -> bool:
    """Check whether a line's container starts with short non-prose text, such as an author name."""
    container = line.block.container
    container = (
        container.parent.container
        if container.last - container.first < 2
        else container
    )
    first_line = lines[container.first]
    return (
        first_line.block.tag not in TEXT_BLOCK_TAGS
        and len(first_line.text) <= MAX_BYLINE_CHARS
    )


def _drop_isolated_fragments(
    selected: set[Line], lines: list[Line], menu_lines: set[Line]
) -> set[Line]:
    """Return ``selected`` without small fragments that a menu separates from the main content."""
    segments = [
        selected.intersection(run) for _, run in groupby(lines, menu_lines.__contains__)
    ]
    weights = [sum(map(_content_weight, segment)) for segment in segments]
    min_weight = MAX_FRAGMENT_FRACTION * max(weights)
    return set().union(
        *(segment for segment, weight in zip(segments, weights) if weight >= min_weight)
    )


def _expand_to_adjacent_lines(
    selected: set[Line], candidates: list[Line]
) -> list[Line]:
    """Extend an article with no enclosing element in both directions, up to the first noise line."""
    text_line_numbers = {
        line.number for line in candidates if tag_ratio(line) >= NOISE_TAG_RATIO
    }
    first, last = (agg(line.number for line in selected) for agg in (min, max))
    while first - 1 in text_line_numbers:
        first -= 1
    while last + 1 in text_line_numbers:
        last += 1
    return [line for line in candidates if first <= line.number <= last]


def _find_article_elements(
    regions: list[list[Line]], lines: list[Line]
) -> list[Element]:
    """Return the highest-scoring element, followed by similar siblings that continue its text."""
    titles = [line for line in lines if line.block.tag == "h1" and line.plain]
    title_containers = {
        _find_container(line) for line in titles if line.block.container.parent
    }
    # In a container with a title, even text too short to form a region counts towards the score.
    title_container_lines = (
        line for line in lines if _find_container(line) in title_containers
    )
    weights = Counter()
    for line in dict.fromkeys(
        [*(line for region in regions for line in region), *title_container_lines]
    ):
        weights[_find_container(line)] += _content_weight(line)

    def score_element(element: Element) -> float:
        preceding_lines = lines[
            max(element.first - MAX_TITLE_DISTANCE, 0) : element.first
        ]
        has_title = element in title_containers or any(
            line.block.tag == "h1"
            and _content_weight(line)
            and _find_container(line).encloses(element)
            for line in preceding_lines
        )
        is_boosted = has_title and element.tag not in ROOT_TAGS
        return weights[element] * (TITLE_WEIGHT if is_boosted else 1)

    best = max(weights, key=score_element)
    while best.article and best.article.parent.article:
        best = best.article.parent.article
    include_siblings = not best.article and (best.kind or best.tag == "section")
    sibling_key = (best.parent, best.tag, best.kind)
    return [
        best,
        *(
            e
            for e in weights
            if include_siblings and (e.parent, e.tag, e.kind) == sibling_key
        ),
    ]


def _expand_to_heading(
    element: Element, lines: list[Line], menu_lines: set[Line]
) -> Element:
    """Expand a section or untitled element to the ancestor that starts with its heading, if any."""

    def starts_with_heading(candidate: Element) -> bool:
        first_block = lines[candidate.first].block
        return first_block.tag in HEADING_TAGS and not first_block.furniture

    if (
        element.article
        or "h1" in element.holds
        or starts_with_heading(element)
        and element.tag != "section"
    ):
        return element
    prev_menu_number = max(
        (line.number for line in menu_lines if line.number < element.first), default=-1
    )
    ancestor = element.parent and element.parent.container
    while (
        ancestor and ancestor.tag not in ROOT_TAGS and ancestor.first > prev_menu_number
    ):
        if ancestor.first < element.first and starts_with_heading(ancestor):
            return ancestor
        ancestor = ancestor.parent.container
    return element


def _find_container(line: Line) -> Element:
    """Return the line's <article>, or else its nearest container that spans multiple lines."""
    container = line.block.article or line.block.container
    while (
        not container.article
        and container.parent
        and container.last - container.first < 2
    ):
        container = container.parent.container
    return container


def _find_menu_lines(lines: list[Line]) -> set[Line]:
    """Return the link lines that are part of a long run of links or are not in a text block."""

    def get_link_zone(line: Line) -> Element | None:
        is_link = line.plain <= (1 - LINK_DENSITY_THRESHOLD) * len(line.text)
        return (
            line.block.zone if is_link and line.block.tag not in HEADING_TAGS else None
        )

    link_runs = [list(run) for zone, run in groupby(lines, get_link_zone) if zone]
    return {
        line
        for run in link_runs
        for line in run
        if len(run) >= MIN_MENU_LINKS or line.block.tag not in TEXT_BLOCK_TAGS
    }


def _find_title(first: Line, article_root: Element, lines: list[Line]) -> list[Line]:
    """Return the heading just above the article's first line, unless it is a page-level heading."""
    if first.block.tag == "h1":
        return []
    return [
        line
        for line in lines[max(first.number - MAX_TITLE_DISTANCE, 0) : first.number]
        if line.block.tag == "h1"
        or line.block.tag in HEADING_TAGS
        and article_root.encloses(line.block)
        if _content_weight(line)
        or article_root.tag not in ROOT_TAGS
        and article_root.encloses(line.block)
    ][-1:]
