"""Tests for main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formulary.llm.main_text import PruningRules, extract_main_text
from formulary.llm.page_tree import PageParser
from formulary.schemas import LONG, TEXT, make_schema
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe, records, read_records

PAGES = make_schema(page_id=LONG, url=TEXT, html=TEXT)
ARTICLE_TEXT = generate_text("story", 80)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain  text &amp; 1 < 2": "plain text & 1 < 2",
    "<nav><a href=/>Home</a></nav><footer>Imprint</footer>": "",
    "<title>No</title><P>One<b>two<br>three<p>&lt;four&gt;&#x20AC;</b> five": "Onetwo three\n\n<four>€ five",
    "<p title='a > b'>A<script>x = '</p>'</script><!-- <p>no -->B<style>p{}</style><span hidden>no</span>": "AB",
    f"<p>&#{'9' * 5000};&#xD800;": "\ufffd\ufffd",
    "<p>Kept</p><!-- cut off": "Kept",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>Lead<ul><li>A<li><a href=x>B</a></ul>"
    "End<div class='adSlot'>Buy</div><form><label>Mail</label></form></article><aside>More</aside><p>Notice": (
        "Title\n\nLead\n\nA\n\nB\n\nEnd"
    ),
    f"<article><p>Short</p></article><div id=comments><article><p>{ARTICLE_TEXT}</p></article></div>": "Short",
    f"<form><div class='sidebar-layout'><h1>Title</h1><p>{ARTICLE_TEXT}<div class=cookie>Agree</div>": f"Title\n\n{ARTICLE_TEXT}",
    f"<div><a href=a>One</a> | <a href=b>Two more</a></div><div><p>{ARTICLE_TEXT}</div><div>By someone</div>": ARTICLE_TEXT,
    "<div>" * 5000 + ARTICLE_TEXT * 300: ARTICLE_TEXT * 300,
}


def pages(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, PAGES, [dict(zip(PAGES.names, row)) for row in rows])
    )


def make_site_pages(
    host: str, n_pages: int, inline_boilerplate: str | None
) -> list[tuple[str, str, str]]:
    """Build (url, html, expected text) tuples with no semantic markup and a template longer than the articles."""
    site_pages = []
    for page_no in range(n_pages):
        title, first, last = (
            generate_text((host, page_no, part), length)
            for part, length in enumerate([4, 30, 20])
        )
        inline_text = inline_boilerplate or (
            "Sign up today" if page_no == 0 else generate_text((page_no, "box"), 9)
        )
        markup = (
            f"<div>{generate_text(host, 150)}</div><div><h2>{title}</h2><p>{first}</p><div class=k{page_no}>{inline_text}</div>"
            f"<p>{last}</p><p>Thanks for reading.</p></div><div>Served in {page_no} ms</div>"
        )
        blocks = [
            title,
            first,
            *([] if inline_boilerplate else [inline_text]),
            last,
            "Thanks for reading.",
        ]
        site_pages.append((f"https://{host}/{page_no}", markup, "\n\n".join(blocks)))
    return site_pages


def test_learns_template_per_site(spark, as_if_huge):
    site_pages = make_site_pages("big.example", 40, "Sign up today") + make_site_pages(
        "small.example", 4, None
    )
    actual = extract_main_text(
        pages(spark, [(1, url, markup) for url, markup, _ in site_pages])
    )
    assert_same_rows(actual, [(1, url, text) for url, _, text in site_pages])


def test_handles_standalone_malformed_and_duplicate_pages(spark):
    rows = [
        (page_id, None, markup) for page_id, markup in enumerate(SINGLE_PAGE_CASES)
    ] * 3
    expected = [
        (page_id, None, SINGLE_PAGE_CASES[markup]) for page_id, _, markup in rows
    ]
    duplicates = [
        (None, f"http://copies.example/{page_no}", f"<p>{ARTICLE_TEXT}")
        for page_no in range(5)
    ]
    duplicates += [
        (
            None,
            "http://mirror.example/",
            f"<article><div><p>{ARTICLE_TEXT}</article>Ad {n}",
        )
        for n in range(5)
    ]
    expected += [(None, url, ARTICLE_TEXT) for _, url, _ in duplicates]
    assert_same_rows(extract_main_text(pages(spark, rows + duplicates)), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" a&",
                *"<p> </p> <li> <td> <tr> <b> </b> <svg> </div> <div> <!--".split(),
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    for _, text in PageParser().parse("".join(fragments)).blocks:
        assert text and text == " ".join(text.split())


@pytest.mark.parametrize("use_markup, least_share", [(True, 1.0), (False, 0.9)])
def test_extracts_article_element_from_sample_pages(
    spark, data_dir, use_markup, least_share
):
    sample_pages = read_records(data_dir, "pages")
    articles = {}
    for page in sample_pages:
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<br>", " ")
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        articles[page["page_id"]] = "\n\n".join(
            " ".join(block) for block in blocks if block
        )
    actual = records(
        extract_main_text(
            create_dataframe(spark, PAGES, sample_pages),
            PruningRules(use_markup=use_markup),
        )
    )
    assert sum(
        row["text"] == articles[row["page_id"]] for row in actual
    ) >= least_share * len(sample_pages)
