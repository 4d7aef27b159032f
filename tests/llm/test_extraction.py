import html
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.common.literal import create_local_df
from caseloom.llm import extraction
from caseloom.llm.extraction import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    two_means_threshold,
)
from caseloom.llm.page_lines import HTMLLineParser
from caseloom.llm.queries import page_texts
from caseloom.sources.tables import read_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows

# Synthetic HTML pages.
ONE, TWO, NOISE = (
    generate_text(seed, num_words) for seed, num_words in enumerate((60, 40, 25))
)
LINKS_HTML = "".join(f"<li><a href='/{n}'>Link {n}</a>" for n in range(8))
BODY_HTML = f"<p>{ONE}</p><p>Short.</p><h2>Part</h2><p>{TWO}"
ARTICLE_TEXT = f"Title {ONE} Short. Part {TWO}"
MENU_HTML = f"<ul>{LINKS_HTML}</ul>"
HTML_PAGES = {
    "semantic tags": f"""
        <header><h1>Site</h1><p>{NOISE}</header><nav>{MENU_HTML}</nav>
        <main><article><header><h1>Title</h1></header>{BODY_HTML}
        <aside>{NOISE}</aside><footer>{NOISE}</footer></article>
        <section id=comments><article><p>{NOISE * 9}</article></section></main>
        <footer>{NOISE}</footer>""",
    "named divs": f"""
        <div class='cookie-notice'>{NOISE}</div><div class='page with-sidebar'>
        <div id=story><h1>Title</h1>{BODY_HTML}<div class=adSlot>{NOISE}</div></div>
        <div class=sidebar><p>{NOISE * 9}</div></div>""",
    "unnamed divs": f"""
        <div>{MENU_HTML}</div><div><p>{NOISE}</p><a href=/>More</a></div><div><h1>Title</h1>{BODY_HTML}</div>
        <div><div><b>Ann</b><p>{NOISE}</p></div><div><b>Bo</b><p>{NOISE}</div></div>""",
    "long unnamed comments": f"""
        <div>{MENU_HTML}</div><div><h1>Title</h1>{BODY_HTML}</div><div>{f"<p>{NOISE * 2}</p>" * 5}</div>""",
    "title in a header": f"""
        <div id=top><h1><a href=/>Site</a></h1>{MENU_HTML}</div>
        <div><div class=post-header><h1>Title</h1>By Ann</div>{BODY_HTML}</div>""",
    "title outside": f"""
        {MENU_HTML}<div><h1>Title</h1><div>{BODY_HTML}</div></div><div><a href=/>Top</a></div>""",
    "divs as paragraphs": f"""
        <div>{MENU_HTML}</div><div><h1>Title</h1><div>{ONE}</div><div>Short.</div>
        <h2>Part</h2><div>{TWO}</div></div><div>Imprint</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{BODY_HTML}<tr><td>Imprint</table>",
    "unseen parts": f"""
        <head><title>Other</title><style>p{{}}</style><script>a='</p>'+'{NOISE}'</script></head>
        <article><h1>Title</h1><!-- {NOISE} --><form><p>{NOISE}<input></form>
        <p hidden>{NOISE}</p>{BODY_HTML}{MENU_HTML}</article><div class=""",
    "a misleading class": f"""
        {MENU_HTML}<article class='post category-social-media'><h2>Title</h2>{BODY_HTML}</article>""",
    "all in a form": f"""
        <header><h1>Site</h1></header><form><div>{MENU_HTML}</div><div><h2>Title</h2>{BODY_HTML}</form>""",
    "a lead above the body": f"""
        {MENU_HTML}<div><h2>Title</h2><div class=lead><p>{ONE}</p><p>Short.</p></div>
        <div><div><h2>Part</h2><p>{TWO}</div></div></div><div>Imprint</div>""",
    "a misleading wrapper": f"""
        <h1>Title</h1><div class='content has-sidebar'><article>{BODY_HTML}</article></div>""",
    "a hinted story": f"{MENU_HTML}<div class=widget><h2>Title</h2>{BODY_HTML}</div><div>Top</div>",
    "comments in the article": f"""
        <article><h1>Title</h1>{BODY_HTML}<div id=kommentare><p>{NOISE * 9}</p></div></article>""",
    "an unnamed thread in the story": f"""
        <div><h1>Title</h1>{BODY_HTML}<div>{f"<div><b>Ann</b><p>{NOISE}</p></div>" * 3}</div></div>""",
    "unnamed scraps": f"""
        {MENU_HTML}<div><h1>Title</h1><div>3 <b>min</b> <i>read</i></div><p>{ONE}</p><p>Short.</p>
        <div><img><b>Advert</b></div><h2>Part</h2><p>{TWO}</p><div><i>Print</i></div></div>""",
    "no container": f"""
        {MENU_HTML}<p>{NOISE}</p>{MENU_HTML}<h1>Title</h1>{BODY_HTML}</p>{MENU_HTML}<p>{NOISE}</p>{MENU_HTML}""",
}
HTML_TAGS = "p div a li td html svg article nav script h1 b".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in HTML_TAGS for slash in ("", "/")]
HTML_FRAGMENTS += ["<a href=x>", "<!", "<!--", "<", ">", "&", "&#", "x", " y"]


@pytest.mark.parametrize("layout", HTML_PAGES)
def test_extracts_only_article_text(layout):
    assert extract_page_text(HTML_PAGES[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>The <span class=share-price>price of 12</span> fell.</p>",
            "The price of 12 fell.",
        ),
        (
            "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        (
            f"<section id=related-work><h2>Others</h2><p>{NOISE}</p></section>",
            f"Others {NOISE}",
        ),
        ("<ul><li>One<li><a href=/2>Two</a></ul>", "One Two"),
        ("<table><tr><th>a<th>b<tr><td>1<td><a href=/2>2</a></table>", "a b 1 2"),
        (f"<ol>{'<li>x' * 30}</ol>", " ".join("x" * 30)),
        (f"<div>{NOISE * 2}</div>", NOISE * 2),
        (f"<div><div><div><p>{NOISE}</p></div></div></div>", NOISE),
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_all_article_content(markup, text, tag):
    page = f"{MENU_HTML}<{tag}><h1>Title</h1>{BODY_HTML}</p>{markup}<p>{ONE}</p>{markup}</{tag}>{MENU_HTML}"
    assert extract_page_text(page) == f"{ARTICLE_TEXT} {text} {ONE} {text}"


def test_keeps_dense_prose_despite_boilerplate_class_name():
    page = f"{MENU_HTML}<div><h1>Title</h1>{BODY_HTML}<div class=notice>{ONE * 9}</div><p>{TWO}</div>"
    assert extract_page_text(page) == f"{ARTICLE_TEXT} {ONE * 9} {TWO}"


def test_smoothing_drops_sentence_surrounded_by_boilerplate_on_flat_page():
    boilerplate = "<p><b>1</b><img></p>" * 3
    page = f"<p>{ONE}<p>{ONE}<p>{ONE}</p>{boilerplate}<p>{NOISE}</p>{boilerplate}"
    assert extract_page_text(
        page
    ) == f"{ONE} {ONE} {ONE}" and NOISE in extract_page_text(page, sigma=0)


@pytest.mark.parametrize("layout", ["unnamed scraps", "unnamed divs"])
def test_zero_threshold_retains_boilerplate(monkeypatch, layout):
    monkeypatch.setattr(extraction, "two_means_threshold", lambda values: 0)
    assert len(extract_page_text(HTML_PAGES[layout])) > len(ARTICLE_TEXT)


@pytest.mark.parametrize("seed", range(10))
def test_content_regions_match_brute_force_reference(seed):
    rng = np.random.default_rng(seed)
    line_sizes = [
        (int(2 ** rng.uniform(0, 8)), int(rng.integers(9))) for _ in range(40)
    ]
    page = "".join(
        f"<p>{'x' * num_chars}{'<img>' * num_images}"
        for num_chars, num_images in line_sizes
    )
    ratios = [
        math.log1p(num_chars / (num_images + 1)) for num_chars, num_images in line_sizes
    ]
    smoothed = []
    for i in range(40):
        weights = {
            j: math.exp(-((i - j) ** 2) / 2) for j in range(40) if abs(i - j) <= 3
        }
        smoothed.append(
            sum(ratios[j] * w for j, w in weights.items()) / sum(weights.values())
        )

    def within_cluster_sse(threshold):
        values = np.array([0, *smoothed])
        clusters = values[values < threshold], values[values >= threshold]
        return sum(len(cluster) * cluster.var() for cluster in clusters)

    threshold = min(
        min(smoothed, key=within_cluster_sse), math.log1p(extraction.PROSE_TAG_RATIO)
    )
    regions = extraction.find_content_regions(HTMLLineParser().read(page), sigma=1)
    actual = [line.number for region in regions for line in region]
    assert actual == [
        line_number for line_number, value in enumerate(smoothed) if value >= threshold
    ]


def test_prefers_very_short_article_over_long_comment_or_notice():
    notice, comment = (
        f"<div id={element_id}><p>{ONE * 9}</p></div>"
        for element_id in ("notice", "comments")
    )
    assert (
        extract_page_text(f"<article>{notice}<h1>Title</h1><p>Yes.{comment}</article>")
        == "Title Yes."
    )


def test_prefers_short_article_over_longer_adjacent_column():
    page = f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1><p>{NOISE}<td><p>{ONE}<tr><td>{TWO}</table>"
    assert extract_page_text(page) == f"Title {NOISE}"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\t b&amp;c &lt;p&gt; &#233;&#x1F600;<br>d<b>e</b> <a href=/>f</a>",
            "a b&c <p> é😀 de f",
        ),
        ("bare text & 1 < 2", "bare text & 1 < 2"),
        (f"<p>a &#{'9' * 5000}; <![odd]> b", "a � b"),
        (f"<nav>{LINKS_HTML}</nav><footer>{NOISE}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["references", "no markup", "broken", "no article", "deep"],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_gaussian_smooth_and_two_means_threshold():
    assert gaussian_smooth(np.full(2, 3.0), sigma=2) == pytest.approx([3, 3])
    assert gaussian_smooth(np.array([9.0, 0, 9]), sigma=1)[1] > 4
    assert two_means_threshold(np.array([9, 1, 2, 8, 1.5])) == 8


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 600_000)
    rows = [
        (1, None),
        (1, ""),
        (None, "<p>é😀"),
        (None, "<p>é😀"),
        (2, f"<p>{long_text}</p>"),
    ]
    pages_df = create_local_df(
        spark,
        (row + ("old",) for row in rows),
        "page_id long, html string, text string",
    )
    expected = [
        (1, "", 0),
        (1, "", 0),
        (None, "é😀", 2),
        (None, "é😀", 2),
        (2, long_text, len(long_text)),
    ]
    result_df = extract_main_text(with_conflicting_columns(pages_df))
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == sort_rows(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, sample_dir, "pages").collect()
    }
    assert (
        dict(page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
