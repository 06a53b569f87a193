"""Extract the main text of web pages using the text-to-tag ratio (based on Weninger, Hsu and Han, 2010).

1. Parse the page into lines, each with a count of the tags since the previous line.
2. Compute each line's characters per tag, treating link text as markup. Tags are weighted more heavily where an
   element's name or a heading suggests a menu, an ad or user comments. This lowers the ratio, so only
   sufficiently dense text is retained there.
3. Smooth the ratios with a Gaussian kernel and use two-means clustering to find the threshold between
   content and boilerplate.
4. Expand the content region to the element that contains most of it, and back to its title. This includes short
   article lines, such as headings, and excludes dense text elsewhere on the page.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import limit_arrow_batch_size, clean_text
from hourlake.llm.html_lines import (
    CERTAIN,
    DOUBTFUL,
    HEADING_TAGS,
    Element,
    Line,
    LineParser,
)

# Elements that can contain a whole article, as opposed to a paragraph, list or quotation within one.
_CONTAINER_TAGS = frozenset(
    ["", "article", "body", "center", "div", "form", "html", "main", "section", "td"]
)
# The article root is the innermost element with at least this fraction of the content.
_REGION_CONTENT_RATIO = 0.7
# Lower threshold for an element containing the title, since unmarked comments can outweigh a short article.
_TITLED_CONTENT_RATIO = 0.25
# Comment section headings in four languages.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|responses|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
# A count or a mention of readers confirms a comments heading. "Replies" and "responses" alone are common in articles.
_STRONG_COMMENTS_CUE = re.compile(r"\d|reader", re.IGNORECASE)
_AMBIGUOUS_COMMENTS_HEADING = re.compile(r"replies|responses", re.IGNORECASE)
# Outside an explicit article element, lines with at least this link density are treated as navigation.
_LINK_DENSITY_THRESHOLD = 0.7
# Minimum characters per weighted tag for a boilerplate line to count as text.
_DENSE_RATIO = 12
# On pages without a container, lines with these tags are kept within the content region regardless of length.
_TEXT_TAGS = HEADING_TAGS | {"blockquote", "dd", "dt", "li", "p", "pre", "td", "th"}


def extract_text(
    pages_df: DataFrame,
    html_column: str = "html",
    output: str = "text",
    sigma: float = 1.0,
) -> DataFrame:
    """Add each page's main text as column `output`, replacing it if it exists. Requires no shuffle.

    Blocks are emitted one per line in document order, with character references decoded and whitespace collapsed.
    Null or empty pages, and pages without content, yield an empty string. Pages are never truncated. All rows are
    preserved, including duplicates, and empty input gives empty output. `sigma` is the smoothing width in lines.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, sigma) for html in batch.to_pylist()], pa.string()
        )

    return limit_arrow_batch_size(pages_df).withColumn(
        output, extract(clean_text(html_column))
    )


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    parser = LineParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    lines, elements = parser.lines, parser.elements
    text_chars = np.array([max(len(line.text) - line.link_chars, 0) for line in lines])
    if not text_chars.any():
        return ""
    weights, boilerplate_ids = _markup_weights(lines, elements)
    ratios = text_to_tag_ratios(
        text_chars, weights * [max(line.tags, 1) for line in lines]
    )
    is_text = (text_chars > 0) & (
        (boilerplate_ids == 0) | (ratios >= np.log1p(_DENSE_RATIO))
    )
    if not is_text.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    is_content = is_text & (
        smoothed >= min(two_means_threshold(smoothed), smoothed[is_text].max())
    )
    # One dense line retains its entire boilerplate region, including headings.
    retained = np.flatnonzero(
        np.isin(boilerplate_ids, [0, *set(boilerplate_ids[is_text])])
    ).tolist()
    return "\n".join(
        lines[i].text
        for i in _select_article_lines(
            lines, elements, retained, text_chars * is_content
        )
    )


def text_to_tag_ratios(char_counts: np.ndarray, tag_counts: np.ndarray) -> np.ndarray:
    """Return characters per tag, log-scaled so that one long paragraph does not form its own cluster."""
    return np.log1p(char_counts / tag_counts)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the optimal two-means centroids, after adding a zero to represent pure markup."""
    sums = np.sort(np.append(values, 0)).cumsum()
    lower_counts = np.arange(1, len(sums))
    upper_counts = len(sums) - lower_counts
    lower_means = sums[:-1] / lower_counts
    upper_means = (sums[-1] - sums[:-1]) / upper_counts
    best_split = np.argmax(
        lower_counts * upper_counts * (upper_means - lower_means) ** 2
    )
    return (lower_means[best_split] + upper_means[best_split]) / 2


def _flag_boilerplate_and_comments(
    lines: list[Line], elements: list[Element], is_boilerplate: list[bool]
) -> list[bool]:
    """Return the `is_boilerplate` mask with lines in comment sections also flagged.

    A comment section must follow a title and some text. It extends from its heading to the next heading of the
    same or higher rank, or to the end of the enclosing element. Within the title's element, a heading without a
    strong cue is treated as part of the article if it is ambiguous or the article continues after its section.
    """
    tags = [elements[line.element].tag for line in lines]
    headings = [
        i for i, tag in enumerate(tags) if tag in HEADING_TAGS and not is_boilerplate[i]
    ]
    comment_headings = {
        i for i in headings if _COMMENTS_HEADING.fullmatch(lines[i].text)
    }
    if not comment_headings:
        return is_boilerplate
    ends = [0] * len(elements)
    for i, line in enumerate(lines):
        ends[line.element] = i + 1
    for idx in range(len(elements) - 1, 0, -1):
        ends[elements[idx].parent] = max(ends[elements[idx].parent], ends[idx])
    section_ends = {}
    next_heading = dict.fromkeys(HEADING_TAGS, len(lines))
    for i in reversed(headings):
        section_ends[i] = min(
            start for tag, start in next_heading.items() if tag <= tags[i]
        )
        next_heading[tags[i]] = i

    def find_common_ancestor_end(first: int, last: int) -> int:
        """Return the exclusive end line of the innermost element containing both lines."""
        idx = lines[first].element
        while idx and ends[idx] <= last:
            idx = elements[idx].parent
        return ends[idx]

    is_boilerplate, title, body_end = list(is_boilerplate), None, None
    for i, line in enumerate(lines):
        if is_boilerplate[i]:
            continue
        if i in comment_headings and body_end:
            in_article = i < body_end and (
                section_ends[i] < body_end
                or _AMBIGUOUS_COMMENTS_HEADING.match(line.text)
            )
            if _STRONG_COMMENTS_CUE.search(line.text) or not in_article:
                end = min(section_ends[i], find_common_ancestor_end(i, i + 1))
                is_boilerplate[i:end] = [True] * (end - i)
        elif tags[i] == "h1" and not _is_mostly_links(line):
            title, body_end = i, None
        elif (
            title is not None
            and not body_end
            and tags[i] not in HEADING_TAGS
            and not _is_mostly_links(line)
        ):
            body_end = find_common_ancestor_end(title, i)
    return is_boilerplate


def _subtree_sums(
    lines: list[Line], elements: list[Element], values: list[int]
) -> list[int]:
    """Sum per-line values over each element's subtree."""
    sums = [0] * len(elements)
    for line, value in zip(lines, values, strict=True):
        sums[line.element] += value
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums


def _markup_weights(
    lines: list[Line], elements: list[Element]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's tag weight and boilerplate region id (0 if none).

    Boilerplate hints are ignored on wrappers containing the title and most of the text, such as a page-wide form,
    and on headings in the article's header. If one of three or more articles has the title, the rest are teasers.
    """
    tags = [elements[line.element].tag for line in lines]
    is_title = [tag == "h1" for tag in tags]
    has_h1 = "h1" in tags
    if not has_h1 and (heading_tags := HEADING_TAGS.intersection(tags)):
        is_title[tags.index(min(heading_tags))] = True
    char_counts = _subtree_sums(lines, elements, [len(line.text) for line in lines])
    title_counts = _subtree_sums(lines, elements, is_title)
    articles = [idx for idx, element in enumerate(elements) if element.tag == "article"]
    has_teasers = (
        has_h1
        and sum(title_counts[idx] > 0 for idx in articles) == 1
        and len(articles) > 2
    )

    weights = [1] * len(elements)
    region_ids = [0] * len(elements)
    in_article = [False] * len(elements)
    in_article_header = [False] * len(elements)
    for idx, element in enumerate(elements[1:], 1):
        parent, weight = element.parent, element.markup
        if (
            title_counts[idx]
            and element.tag in _CONTAINER_TAGS
            and 2 * char_counts[idx] > char_counts[0]
        ):
            weight = 1
        elif (
            has_teasers
            and element.tag == "article"
            and not (title_counts[idx] or in_article[parent])
        ):
            weight = CERTAIN
        in_article[idx] = in_article[parent] or element.is_article
        is_title_div = has_h1 and title_counts[idx] > 0 and element.tag == "div"
        is_article_header = (
            element.tag == "header" or is_title_div
        ) and not region_ids[parent]
        is_article_header &= in_article[idx] or elements[parent].tag == "main"
        in_article_header[idx] = is_article_header or (
            in_article_header[parent] and weight < DOUBTFUL
        )
        if not (element.tag in HEADING_TAGS and in_article_header[idx]):
            weights[idx] = max(weight, weights[parent])
            region_ids[idx] = idx if weight >= DOUBTFUL else region_ids[parent]

    line_elements = [line.element for line in lines]
    weights = np.take(weights, line_elements)
    region_ids = np.take(region_ids, line_elements)
    is_comment = np.array(
        _flag_boilerplate_and_comments(lines, elements, (region_ids > 0).tolist())
    ) & (region_ids == 0)
    return np.where(is_comment, CERTAIN, weights), np.where(
        is_comment, len(elements), region_ids
    )


def _select_article_lines(
    lines: list[Line],
    elements: list[Element],
    retained: list[int],
    content_chars: np.ndarray,
) -> list[int]:
    """Return the `retained` line indices that form the article, given each line's content character count."""
    subtree_chars = _subtree_sums(lines, elements, content_chars.tolist())
    tags = [elements[line.element].tag for line in lines]
    # Find each element's nearest container and outermost explicit article, either of which may be itself.
    containers = [0] * len(elements)
    article_roots = [0] * len(elements)
    for idx, element in enumerate(elements[1:], 1):
        containers[idx] = (
            idx if element.tag in _CONTAINER_TAGS else containers[element.parent]
        )
        article_roots[idx] = article_roots[element.parent] or idx * element.is_article

    def get_candidate_lines(root: int) -> list[int]:
        """Return lines under `root` that can bound the region, skipping likely menus outside explicit articles."""
        in_subtree = [False] * len(elements)
        for idx in range(root, len(elements)):
            in_subtree[idx] = idx == root or in_subtree[elements[idx].parent]
        indices = (i for i in retained if in_subtree[lines[i].element])
        return [
            i
            for i in indices
            if tags[i] in HEADING_TAGS
            or article_roots[lines[i].element]
            or not _is_mostly_links(lines[i])
        ]

    def find_container(idx: int, min_chars: float) -> int:
        while (
            elements[idx].tag not in _CONTAINER_TAGS or subtree_chars[idx] < min_chars
        ):
            idx = elements[idx].parent
        return article_roots[idx] or idx

    # Elements with over half the content form a single ancestor chain; start from the innermost.
    threshold = _REGION_CONTENT_RATIO * subtree_chars[0]
    root = find_container(
        max(idx for idx, count in enumerate(subtree_chars) if count >= threshold),
        threshold,
    )
    selected, remaining_chars = (
        get_candidate_lines(root),
        content_chars[::-1].cumsum()[::-1],
    )
    titles = [
        i for i in retained if tags[i] == "h1" and remaining_chars[i] >= threshold
    ]
    if titles and not (article_roots[root] and any(tags[i] == "h1" for i in selected)):
        # The article spans from its title to the end of the title's container, or of the dense element inside it.
        # An element with less content than some container holds directly is treated as just the lead.
        max_direct_chars = np.bincount(
            [containers[line.element] for line in lines], content_chars
        ).max()
        title_root = find_container(
            lines[titles[-1]].element,
            max(max_direct_chars, _TITLED_CONTENT_RATIO * subtree_chars[0]),
        )
        candidates = get_candidate_lines(title_root)
        start = candidates[0] if article_roots[title_root] else titles[-1]
        end = (
            selected[-1]
            if selected and selected[-1] in candidates and root > title_root
            else candidates[-1]
        )
        # If the article starts with its own heading, the h1 above it is the site name rather than the title.
        if not (
            article_roots[root]
            and tags[selected[0]] in HEADING_TAGS
            and root > title_root
        ):
            root, selected = max(root, title_root), [
                i for i in candidates if start <= i <= end
            ]
    if elements[root].tag in ("", "html", "body"):
        # With no article container, fall back to the lines above the threshold and the paragraphs among them.
        core_lines = [
            i
            for i in selected
            if content_chars[i] or tags[i] in HEADING_TAGS or tags[i] == "p"
        ]
        span_lines = (
            i for i in selected if core_lines and core_lines[0] <= i <= core_lines[-1]
        )
        return [i for i in span_lines if content_chars[i] or tags[i] in _TEXT_TAGS]
    return [i for i in retained if selected and selected[0] <= i <= selected[-1]]


def _is_mostly_links(line: Line) -> bool:
    return line.link_chars >= _LINK_DENSITY_THRESHOLD * len(line.text)
