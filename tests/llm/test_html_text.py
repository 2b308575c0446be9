"""Tests for HTML text extraction. All pages and reader comments here are synthetic."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest

from clickloom.llm import jobs
from clickloom.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    smooth,
)
from tests.llm.corpora import generate_text, with_conflicting_columns

ONE = generate_text(1, 70)
TWO = generate_text(2, 50)
OTHER = generate_text(3, 200)
LINKS = "".join(
    f"<li><a href='/{word}'>{word}</a>" for word in generate_text(4, 12).split()
)
STORY = (
    f"<h1>A title</h1><p>{ONE}</p><p>Yes.</p><h2>More</h2><p>{TWO}</p><p>The end.</p>"
)
STORY_TEXT = f"A title {ONE} Yes. More {TWO} The end."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}</article><aside><p>{OTHER}</p>"
    "</aside></main><footer>Imprint</footer>",
    "named": f"<div id='siteHeader'>Site</div><div class='cookie-bar'>{TWO}</div><div class='post has-sidebar'>{STORY}"
    f"</div><div id='comments'><p>{OTHER}</p></div>",
    "other languages": f"<div class='werbung'><p>{OTHER}</p></div><article>{STORY}<p class='publicidad'>Buy</p>"
    f"<div id='commentaires'><p>{OTHER}</p></div></article>",
    "unnamed": f"<div><div><b>Site</b> <i>since 1999</i></div><ul>{LINKS}</ul></div><div>{STORY}</div>"
    f"<div><h3>See also</h3><ul>{LINKS}</ul><p>All rights reserved.</p></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td><b>Buy</b> now</table>",
    "flat": f"<ul>{LINKS}</ul>{STORY}<ul>{LINKS}</ul><div><span>Made</span> <span>by us</span></div>",
    "furniture inside": f"<article><header><h1>A title</h1></header><p>{ONE}<span class='ad'>Buy</span><p>Yes."
    f"<div class='advert'>{OTHER}</div><h2>More</h2><p hidden>No</p><p>{TWO}<p>The end.<form>Mail <input></form>"
    f"<section class='comments'><article><p>{OTHER}</p></article></section></article>",
    "long unnamed comments": f"<article>{STORY}</article><div><p>{OTHER}</p><p>{OTHER}</p></div>",
    "teasers": f"<div><article>{STORY}</article><article><h3>Also</h3><p>{generate_text(6, 20)}</p></article></div>",
    "inside a form": f"<form><div class='menu'>Home</div><div>{STORY}</div><div class='footer'>Imprint</div></form>",
    "unclosed menu": f"<div class='menu'><ul>{LINKS}</ul><article>{STORY}</article><footer>Imprint</footer>",
    "wrapped paragraphs": "<div><div class='k1'>Welcome back</div><h1>A title</h1>"
    + "".join(
        f"<div class='k2'><p>{part}</p></div>"
        for part in (ONE, "Yes.", "More", TWO, "The end.")
    )
    + "<div class='k3'>All rights reserved.</div></div>",
    "meaningless names": f"<div class='k1'>We use cookies. <button>OK</button></div><div class='k2'><h1>A title</h1>"
    f"<p>{ONE}<p>Yes.<div class='k3'>Buy now</div><h2>More</h2><p>{TWO}<p>The end.</div><div class='k4'>"
    + f"<div class='k5'><div><a href='/u'>Reader</a> wrote</div><p>{OTHER}</p></div>"
    * 5,
    "split": f"<div><h1>A title</h1><div class='part'><p>{ONE}</p><p>Yes.</p></div><div class='promo'>Buy</div>"
    f"<div class='part'><h2>More</h2><p>{TWO}</p><p>The end.</p></div><ul>{LINKS}</ul></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Site</title><style>p{}</style><script>let end = '</p>'</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == STORY_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain \n words", "plain words"),
        (
            "<p>a&amp;b &#x41;&eacute;&nbsp;\t&lt;p&gt; &amp;amp;</p>",
            "a&b Aé <p> &amp;",
        ),
        (
            "<article><p>un<b>bro</b>ken<br>line <a href=x>link</a><p>next</article>",
            "unbroken line link next",
        ),
        ("<p>open <b>tags<![if odd]><!-- note --></i></div> go on", "open tags go on"),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["no markup", "references", "inline", "broken", "no article", "deep"],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract_page_text(page) == text


def test_extraction_handles_malformed_html():
    # The markup is intentionally malformed.
    tags = "p div article main h1 b svg li td body html script title".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "<div class=ad>",
        "<a href=x>",
        "<p hidden>",
    ]
    fragments += [
        "<br/>",
        "<![",
        "<!--",
        "-->",
        "</>",
        "<?x",
        "<",
        "&#x",
        "&#xD800;",
        f"&#{'9' * 5000};",
        "\0",
        "a ",
        ONE,
    ]
    rng = random.Random(0)
    for _ in range(5000):
        text = extract_page_text("".join(rng.choices(fragments, k=rng.randint(0, 25))))
        assert text.encode() == " ".join(text.split()).encode()


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    assert smooth(np.full(2, 3.0), sigma=2) == pytest.approx([3, 3])
    assert smooth(np.eye(13)[6], sigma=1)[5:8] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([1, 9, 2, 0, 11, 1.5])) == 9


def test_sample_page_text_matches_article_element(spark, samples):
    data_dir = str(samples / "sf0.01")
    pages = {
        page.page_id: page.html
        for page in jobs.read_table(spark, data_dir, "pages").collect()
    }
    for page in jobs.page_texts(spark, data_dir).collect():
        article = re.search(
            "<article>(.*)</article>", pages.pop(page.page_id), re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (page.text, page.n_chars) == (expected, len(expected))
    assert not pages


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_text(5, 100_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>a</p>"),
        (2, "<p>a</p>"),
        (3, f"<p>{long_text.replace(' ', '&#32;')}"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    assert [page.text for page in extract_main_text(pages).collect()] == [
        "",
        "",
        "a",
        "a",
        long_text,
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
