"""Tests for main-content extraction from HTML. The pages defined here are synthetic."""

import html
import math
import random
import re

import numpy as np
import pytest

from hourlake.llm import extraction, queries
from hourlake.llm.extraction import (
    extract_text,
    extract_main_text,
    gaussian_smooth,
    two_means_threshold,
)
from hourlake.session import create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_tuples

ONE, TWO, OTHER = (
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in ((1, 120), (2, 90), (3, 25))
)
BODY = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>Short.</p><ul><li>First<li>Second</ul><p>{TWO}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{ONE}\nPart\nShort.\nFirst\nSecond\n{TWO}\nEnd."
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main>"
    f"<article>{BODY}<footer>{OTHER}</footer></article>"
    f"<section id=comments><article><p>{ONE}{ONE}{TWO}</p></article></section></main><aside>{TWO}</aside>",
    "classes": f'<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar"><div class="post">{BODY}'
    f'<div class="adSlot">{OTHER}</div></div><div class="sidebar">{OTHER}</div></div>',
    "bare divs": f"<div>{MENU}</div><div><div>{BODY}</div><div><div>{OTHER}</div>{MENU}</div></div><div>{OTHER}</div>",
    "unmarked comments": f"<div><div>{BODY}</div><div>{f'<div><b>Ada</b><p>{ONE}</p></div>' * 4}</div></div>",
    "announced comments": f"<article>{BODY}<h3>2 Comments</h3><p>{ONE}</p><p>{TWO}</p></article>",
    "teasers": f"<article>{BODY}</article><div>{f'<article><h2>More</h2><p>{ONE}</p></article>' * 9}</div>",
    "sections": "<div>"
    + BODY.replace("</h1>", "</h1><div>").replace("<h2>", "</div><div><h2>")
    + "</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{OTHER}{MENU}</table>",
    "flat": f"<div>Welcome</div>{MENU}{BODY}{MENU}<div>Imprint</div>",
    "form around all": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "title in header": "<article><header>"
    + BODY.replace("</h1>", "</h1><p>By Ada</p></header>")
    + "</article>",
    "title outside": f"<div>{MENU}</div>"
    + BODY.replace("</h1>", "</h1><div>")
    + "</div>",
    "unseen": f"<title>{OTHER}</title><script>'<p>{ONE}'</script><article>{BODY}<p hidden>{OTHER}</p><!-- {TWO} -->"
    "<form><label>Name</label><input></form><style>p{}</style><![bogus]></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    assert (
        extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("lead", [OTHER, TWO], ids=["short", "long"])
@pytest.mark.parametrize(
    "body", ["<div>{}</div>", '<div itemprop="articleBody">{}</div>']
)
def test_extracts_both_titled_lead_and_sibling_body(lead, body):
    page = f"<div>{MENU}</div><div><article><h1>Title</h1><p>{lead}</p></article>{body}</div>"
    assert (
        extract_main_text(page.format(f"<p>{ONE}</p><p>{TWO}</p>"))
        == f"Title\n{lead}\n{ONE}\n{TWO}"
    )


def test_excludes_titled_teaser_after_body():
    page = f"<div><p>{ONE}</p><p>{TWO}</p></div><article><h1>Next</h1><p>{OTHER}</p></article>"
    assert extract_main_text(page) == f"{ONE}\n{TWO}"


@pytest.mark.parametrize("heading", ["Responses", "Comments"])
@pytest.mark.parametrize("section", ["{}", "<section>{}</section>"])
def test_article_section_is_not_misclassified_as_comments(heading, section):
    section_html = section.format(f"<h2>{heading}</h2><p>{OTHER}</p>")
    page = f"<article>{BODY}{section_html}<h2>Outlook</h2><p>{ONE}</p></article>"
    assert (
        extract_main_text(page)
        == f"{EXPECTED_TEXT}\n{heading}\n{OTHER}\nOutlook\n{ONE}"
    )


def test_keeps_trailing_responses_section_of_article():
    assert (
        extract_main_text(f"<article>{BODY}<h2>Responses</h2><p>{ONE}</p></article>")
        == f"{EXPECTED_TEXT}\nResponses\n{ONE}"
    )


@pytest.mark.parametrize(
    "before",
    [
        f"<header><h1>Site</h1></header><aside><h3>Comments</h3><p>{OTHER}</p></aside>",
        f"<div><h1>Site</h1><p>Welcome</p></div><div><h3>Comments</h3><p>{OTHER}</p></div>",
    ],
    ids=["marked", "unmarked"],
)
def test_extracts_article_after_sidebar_comments(before):
    assert extract_main_text(f"{before}<article>{BODY}</article>") == EXPECTED_TEXT


def test_drops_only_comments_section():
    comments = f"<h2>2 Responses</h2><p>{ONE}</p><h3>Ada</h3><p>{TWO}</p>"
    assert (
        extract_main_text(
            f"<article>{BODY}{comments}<h2>Update</h2><p>{OTHER}</p></article>"
        )
        == f"{EXPECTED_TEXT}\nUpdate\n{OTHER}"
    )
    assert (
        extract_main_text(
            f"<article>{BODY}<div>{comments}</div><p>{OTHER}</p></article>"
        )
        == f"{EXPECTED_TEXT}\n{OTHER}"
    )
    assert (
        extract_main_text(
            f"<div>{BODY}</div><div><h2>Responses</h2><p>{ONE}</p><p>{ONE}</p><p>{TWO}</p></div>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("text", [ONE, "A few words."], ids=["long", "short"])
@pytest.mark.parametrize(
    "page",
    [
        '<article class="post category-social"><h2>Title</h2><p>{}</p></article>',
        '<h1>Title</h1><div class="content no-sidebar"><p>{}</p></div>',
        '<article><h1>Title</h1><section id="side-effects"><p>{}</p></section></article>',
        '<article><h1>Title</h1><section id="related-work"><p>{}</p></section></article>',
        '<article><h1>Title</h1><p><span class="search-term">{}</span></p></article>',
        "<article><h1>Title</h1><ul><li><a href=x>{}</a></li></ul></article>",
        '<article><div class="post-header"><h1>Title</h1></div><p>{}</p><div class="video-ad">Buy</div></article>',
        "<article><p>Title</p><p>{}</p><aside><h3>Related</h3></aside></article>",
        "<div><h1>Site</h1></div><article><h2>Title</h2><p>{}</p></article>",
    ],
)
def test_keeps_article_text_despite_boilerplate_keywords_or_links(page, text):
    assert (
        extract_main_text(
            f"<nav>{MENU}</nav>{page.format(text)}<footer>{OTHER}</footer>"
        )
        == f"Title\n{text}"
    )


def test_keeps_links_between_paragraphs_without_article_markup():
    page = f"<div>{MENU}<h1>Title</h1><p>{ONE}</p><ul><li><a href=x>Source</a></ul><p>{TWO}</p>{MENU}</div>"
    assert extract_main_text(page) == f"Title\n{ONE}\nSource\n{TWO}"


def test_ambiguous_class_or_id_drops_only_low_density_text():
    page = f'<article>{BODY}<section id="sharing"><h2>Sharing</h2><p>{{}}</p></section></article>'
    assert extract_main_text(page.format(ONE)) == f"{EXPECTED_TEXT}\nSharing\n{ONE}"
    assert extract_main_text(page.format("Tell your friends.")) == EXPECTED_TEXT
    assert (
        extract_main_text(
            f'<div>{MENU}</div><div class="widget"><p>{ONE}</p><p>End.</p></div>'
        )
        == f"{ONE}\nEnd."
    )


@pytest.mark.parametrize(
    ("page", "blurred"),
    [("<div>{}</div><div>{}</div>", ""), ("{}{}", "Share 299 up 1.5%\n")],
)
def test_relies_on_text_to_tag_ratios_without_markup_hints(page, blurred, monkeypatch):
    # If no element encloses the article, smoothing also selects the adjacent boilerplate line.
    stock_quotes = "".join(
        f"<div><b><i>Share</i> <i>{n}</i> <i>up</i> <i>1.5%</i></b></div>"
        for n in range(300)
    )
    page = page.format(stock_quotes, f"<div>{ONE}</div><div>{TWO}</div>")
    assert extract_main_text(page) == f"{blurred}{ONE}\n{TWO}"
    monkeypatch.setattr(
        extraction,
        "text_to_tag_ratios",
        lambda char_counts, tag_counts: np.ones(len(tag_counts)),
    )
    assert "Share 100" in extract_main_text(page)


def reference_extract_content(lines: list[tuple[str, int]]) -> list[str]:
    """Select content lines from (text, tag count) pairs using only smoothed text-to-tag ratios."""
    ratios = [math.log1p(len(text) / tag_count) for text, tag_count in lines]
    kernel = {offset: math.exp(-offset * offset / 2) for offset in range(-2, 3)}
    indices = range(len(lines))
    weighted_neighbors = (
        [
            weight * ratios[i + offset]
            for offset, weight in kernel.items()
            if i + offset in indices
        ]
        for i in indices
    )
    smoothed = [sum(terms) / sum(kernel.values()) for terms in weighted_neighbors]
    sorted_ratios = sorted([0, *smoothed])
    splits = [
        (sorted_ratios[:i], sorted_ratios[i:]) for i in range(1, len(sorted_ratios))
    ]
    clusters = min(
        splits,
        key=lambda split: sum(np.var(cluster) * len(cluster) for cluster in split),
    )
    return [
        text
        for (text, _), value in zip(lines, smoothed)
        if value >= sum(map(np.mean, clusters)) / 2
    ]


@pytest.mark.parametrize("seed", range(10))
def test_flat_page_without_hints_matches_reference(seed):
    rng, lines = random.Random(seed), []
    for max_words, max_tags in [(3, 6), (60, 2)] * 4:
        texts = (
            " ".join(generate_text(rng.random(), rng.randint(1, max_words)).split())
            for _ in range(rng.randint(2, 7))
        )
        lines += [(text, rng.randint(1, max_tags)) for text in texts]
    page = "".join(
        f"<div>{'<img>' * (tag_count - 1)}{text}</div>" for text, tag_count in lines
    )
    assert extract_main_text(page).split("\n") == reference_extract_content(lines)


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<article><p> a&amp;b\n &#233;&nbsp;<b>bo</b>ld <a href="x">link</a><br>c<br> <br>d<p><i>e</i></article>'
    assert extract_main_text(page) == "a&b é bold link c\nd\ne"


def test_smoothing_keeps_short_line_between_long_lines():
    smoothed = gaussian_smooth(
        np.array([0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 3, 0, 0]), sigma=1
    )
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "plain": "plain",
        "</p></b><<p>x": "<\nx",
    }
    expected |= {
        "<div><b>" * 20_000 + "deep": "deep",
        f"<p>{ONE}" * 3_000: "\n".join([ONE] * 3_000),
    }
    rows = [*enumerate(expected), (3, "plain"), (None, "plain")]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, html string"), "text"
    )
    assert collect_tuples(extract_text(pages_df), "page_id", "text") == sorted(
        ((i, expected[page]) for i, page in rows), key=repr
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_tuples(
        queries.read_table(spark, sample_dir, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(queries.page_texts(spark, sample_dir)) == sorted(
        expected, key=repr
    )
