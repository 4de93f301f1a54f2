"""The HTML pages in these tests are synthetic, including the malformed ones."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pytest

from tests.builders import physical_plan, rows_of
from tests.llm.corpus import table
from tillhouse.llm import plans
from tillhouse.llm.main_text import (
    BlockLabel,
    classify_block,
    extract_main_text,
    main_text,
)
from tillhouse.llm.markup import parse_page

SENTENCE = "The soup of the day is made from what the market had to offer in the early morning."
LONG_PARAGRAPH = " ".join([SENTENCE] * 3)
KEYWORDS = "soup recipes cheap dinner quick lunch best broth healthy noodles kitchen tools shop"
LINKS = '<div><a href="/">Home</a> | <a href="/more">More stories</a></div>'


def test_first_pass_block_classification():
    page = parse_page(
        f"<p>{LONG_PARAGRAPH}<p>{SENTENCE}<p>Yes.<p>{KEYWORDS}{LINKS}<p>© {LONG_PARAGRAPH}"
    )
    labels = [classify_block(block) for block in page.blocks]
    assert labels == [
        BlockLabel.GOOD,
        BlockLabel.NEARLY_GOOD,
        BlockLabel.DOUBTFUL,
        *[BlockLabel.BAD] * 3,
    ]


def test_word_and_stop_word_counts_ignore_punctuation():
    page = parse_page(f"<p>{LONG_PARAGRAPH.replace(' ', '! ')}<p>{'* ' * 100}")
    assert [classify_block(block) for block in page.blocks] == [
        BlockLabel.GOOD,
        BlockLabel.BAD,
    ]


def test_classifies_short_blocks_by_neighbors_without_semantic_markup():
    page = f"""<div>Log in</div>{LINKS}<div>Weather</div>{LINKS}<h2>Soup</h2>
        <div><p>{LONG_PARAGRAPH}</p><p>Really.</p><p>{LONG_PARAGRAPH}</p><p>Enjoy.</p></div>
        <div>Share this</div>{LINKS}<p>{SENTENCE}</p><p>{KEYWORDS}</p>"""
    assert main_text(page).split("\n\n") == [
        "Soup",
        LONG_PARAGRAPH,
        "Really.",
        LONG_PARAGRAPH,
        "Enjoy.",
    ]


def test_removes_boilerplate_around_and_inside_article():
    page = f"""<title>Tab</title><body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookie-notice">{LONG_PARAGRAPH}</div><nav>{LINKS}</nav>
        <article><header><h1><a href="/soup">Soup</a></h1></header><p>{KEYWORDS}
          <div class="ad">{LONG_PARAGRAPH}</div><p>Stir<button>Like</button> well.<p hidden>{LONG_PARAGRAPH}</p>{LINKS}
          <form><label>{LONG_PARAGRAPH}</label></form><script>a = "</p><p>{LONG_PARAGRAPH}"</script>
          <section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section>
        </article><aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}</footer>"""
    assert main_text(page.replace("<p>Stir", f"<p>{LONG_PARAGRAPH}<p>Stir")).split(
        "\n\n"
    ) == [
        "Soup",
        KEYWORDS,
        LONG_PARAGRAPH,
        "Stir well.",
    ]


@pytest.mark.parametrize(
    "wrapper", ["<form>", '<div class="layout sidebar-left">', "<nav>"]
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_extracts_text_from_page_wrapped_in_boilerplate_element(wrapper, tag):
    page = f"""{wrapper}{LINKS}<{tag}><h1>Soup</h1><p>{LONG_PARAGRAPH}</p>
        <div class="userComments"><p>{LONG_PARAGRAPH}</p></div></{tag}><aside>{LONG_PARAGRAPH}</aside>"""
    assert main_text(page) == f"Soup\n\n{LONG_PARAGRAPH}"


def test_boilerplate_only_page_returns_empty_text():
    page = f"""<header><h1>Site</h1><p>{LONG_PARAGRAPH}</p></header><div class="cookieNotice">{LONG_PARAGRAPH}</div>
        <section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section>"""
    assert main_text(page) == ""


def test_keeps_paragraphs_without_stop_words_next_to_good_siblings():
    paragraphs = [KEYWORDS, LONG_PARAGRAPH, "© The cook", LONG_PARAGRAPH, KEYWORDS]
    article = "".join(f"<p>{text}</p>" for text in paragraphs)
    page = f'<div>{article}<p><a href="/">{SENTENCE}</a></p><p>© Site</p></div><p>{KEYWORDS}</p>'
    assert main_text(page).split("\n\n") == paragraphs


def test_handles_character_references_whitespace_and_inline_markup():
    page = """<MAIN><P title="a > b">  Fish&nbsp;&amp;\n<B>chi</b>ps &lt;b&gt; &#x1F600; 1 < 2
        <!-- <p>no</p> --><br>same<br> <br>next<ul><li>one<li>two</ul></i><svg/>last"""
    assert (
        main_text(page)
        == "Fish & chips <b> 😀 1 < 2 same\n\nnext\n\none\n\ntwo\n\nlast"
    )


@pytest.mark.parametrize(
    "junk",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<div>", "</b>", "&#", "<form><h1>"],
)
def test_parses_repeated_malformed_markup_in_linear_time(junk):
    assert main_text(f"<p>{LONG_PARAGRAPH}</p>{junk * 100_000}").startswith(
        LONG_PARAGRAPH
    )


def test_oversized_character_reference_decodes_to_replacement_character():
    assert main_text(f"<main>a &#{'9' * 5000}; &#{'0' * 5000}66;") == "a � B"


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<main>x"),
        *[(4, "<main>é")] * 2,
        (5, f"<p>{LONG_PARAGRAPH}" * 5000),
    ]
    extracted = extract_main_text(
        table(spark, rows, "page_id bigint, html string, text int")
    )
    assert rows_of(extracted, "page_id", "text", "row") == [
        (1, "", "row"),
        (2, "", "row"),
        *[(4, "é", "row")] * 2,
        (5, "\n\n".join([LONG_PARAGRAPH] * 5000), "row"),
        (None, "x", "row"),
    ]
    assert "Exchange" not in physical_plan(extracted)
    assert extract_main_text(table(spark, [], "html string")).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<br?>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = rows_of(plans.read_table(spark, sample_dir, "pages"), "page_id", "html")
    extracted = rows_of(
        plans.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert extracted == [
        (n, extract_article(html), len(extract_article(html))) for n, html in pages
    ]


def test_heuristics_extract_articles_without_semantic_markup(spark, sample_dir):
    expected, actual = Counter(), Counter()
    for page_id, html in rows_of(
        plans.read_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        stripped_html = re.sub(
            r"<(/?)(?:article|div|footer|nav)\b[^>]*>", r"<\1div>", html
        )
        expected.update((page_id, word) for word in main_text(html).split())
        actual.update((page_id, word) for word in main_text(stripped_html).split())
    assert (expected & actual).total() > 0.95 * expected.total()
    assert (expected & actual).total() > 0.99 * actual.total()
