"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlab.execution import create_local_df
from spanlab.llm import queries
from spanlab.llm.html_blocks import Page
from spanlab.llm.html_text import (
    BlockRules,
    Label,
    classify_block,
    extract_main_text,
    extract_main_blocks,
)
from tests.llm.corpora import PAGE_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

RNG = random.Random(19)
LONG, OTHER, NOISE = (generate_text(RNG, 80) for _ in range(3))
ARTICLE_BLOCKS = ["A title", LONG, "Short.", "A heading", OTHER, "The end."]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><p>{}<p>{}".format(*ARTICLE_BLOCKS)
UNTITLED_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
KEYWORD_SPAM = "cheap flights hotels cars " * 9
HTML_FRAGMENTS = [
    LONG,
    "x",
    "<",
    "&#",
    "&#" + "9" * 5000,
    "<![x",
    "<!--",
    "<a href>",
    "<p hidden>",
    "<p/>",
]
TAGS = [
    f"<{end}{tag}>"
    for end in ("", "/")
    for tag in "p a h1 li article main body svg".split()
]


def wrap_article_tail(after: str, start_tags: str) -> str:
    """Return the article HTML with the content following `after` nested in `start_tags`."""
    return f"<article>{ARTICLE_HTML.replace(after, after + start_tags)}</article>"


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{NOISE}</aside><footer>By someone</footer></article><section><p>{NOISE}</section>
        </main><form><p>{NOISE}</p></form><footer>{NOISE}</footer>""",
    "named": f"""<div id='siteHeader'>{NOISE}</div><div class='cookie-notice'>{NOISE}</div>
        <div class='page has-sidebar'>{ARTICLE_HTML}<div class='ad'>{NOISE}</div>
        <div id='comments'><article><p>{NOISE}</article></div></div>
        <div role='contentinfo'>Bye</div>""",
    "unnamed": f"""<div>{MENU_HTML}</div><div>Sign in</div><div>{ARTICLE_HTML}</div><div>{KEYWORD_SPAM}</div>
        <div><h3>Readers say</h3><p>{NOISE}</p></div><div>&copy; Someone</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{KEYWORD_SPAM}<tr><td>Imprint</table>",
    "wrapped in a form": f"<form><div class='sidebar-layout'>{MENU_HTML}<div>{ARTICLE_HTML}</div></div></form>",
    "teasers": f"<div>{ARTICLE_HTML}</div>"
    + "<article><a href='/x'>More</a><p>Read on</article>" * 3,
    "cut off": f"<head><title>T</title><script>a = '</p><p>{NOISE}'</script>{MENU_HTML}<article>{ARTICLE_HTML}",
    "comments in the article": f"<article>{ARTICLE_HTML}<section><h2>Comments (2)</h2><p>{NOISE}</section>",
    "comments as inner articles": f"<article>{ARTICLE_HTML}<div>{f'<article><p>{NOISE}</article>' * 2}",
    "comments beside the text": f"<div>{ARTICLE_HTML}<h3>3 Kommentare</h3><div><b>Someone</b><p>{NOISE}",
    "mostly comments": f"<div>{ARTICLE_HTML}</div><div><div><h3>Comments</h3></div>{f'<p>{NOISE}' * 9}",
    "a title in the sidebar": f"<div class='sidebar'><h1>About</h1><p>{NOISE}</div><div>{ARTICLE_HTML}",
    "a notice in main": f"<main><div>We use cookies.</div>{ARTICLE_HTML}<p aria-hidden='true'>{NOISE}",
    "adverts between paragraphs": "<div>{}</div>".format(
        ARTICLE_HTML.replace(
            "<p>Short.", "<div class='ad'>Buy</div><p>Short.<div class='ad'>Buy</div>"
        )
    ),
    "a header in a post": "<div class='post'><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header>"),
    "no h1, in a form": f"<form>{MENU_HTML}<div>{UNTITLED_ARTICLE_HTML}</div><div class='sidebar'>{NOISE}</form>",
    "no h1, topics as classes": f"{MENU_HTML}<article class='category-social tag-ads'>{UNTITLED_ARTICLE_HTML}",
    "a heading with an anchor": ARTICLE_HTML.replace("<h2>", "<h2 id='related-work'>"),
    "a body that can be shared": wrap_article_tail(
        "</h1>", "<div class='article-body share-enabled'>"
    ),
    "a body in a widget": wrap_article_tail(
        "</h1>", "<div class='elementor-widget-container'>"
    ),
    "a widget for each block": "<article>"
    + "".join(
        f"<div class='elementor-widget-container'><p>{text}</div>"
        for text in ARTICLE_BLOCKS
    ),
    "a section on related work": wrap_article_tail(
        "Short.", "<section id='related-work'>"
    ),
    "a section on social impact": wrap_article_tail(
        "Short.", "<section id='social-impact'>"
    ),
    "hinted short lines": f"<article>{ARTICLE_HTML}<div class='share-this'><h3>Share</h3>By mail</div>",
    "a body as inner article": wrap_article_tail(
        "</h1>", "<header>By Someone</header><article>"
    ),
    "an unclosed header": f"<header>{MENU_HTML}<div>{ARTICLE_HTML}</div><footer>{NOISE}",
    "an unclosed header in the article": f"<article><header>{ARTICLE_HTML}</article>",
    "a discussion": f"<article>{ARTICLE_HTML}<h2>Discussion</h2>{f'<div><b>Sam</b><p>{NOISE}</div>' * 2}",
    "a discussion without names": f"<div>{ARTICLE_HTML}<h3>Discussion</h3>{f'<p>{NOISE}' * 2}</div>",
    "unmarked notices": f"<div>{NOISE}</div>{ARTICLE_HTML}<div>{NOISE[:70]}. All rights reserved.</div>",
    "a notice of several names": f"<main>{ARTICLE_HTML}<div class='eu-cookie-consent'><p>{NOISE}</div>",
    "a body that is free of adverts": wrap_article_tail(
        "</h1>", "<div class='comments-enabled ad-free'>"
    ),
    "an unclosed menu": f"<nav>{MENU_HTML}<article>{ARTICLE_HTML}</article>",
    "two sections": "<section>"
    + ARTICLE_HTML.replace("<h2>", "</section><section><h2>"),
    "two rows": "<div class='row'>"
    + ARTICLE_HTML.replace("<h2>", "</div><div class='row'><h2>"),
    "a discussion as a list": f"<article>{ARTICLE_HTML}<h2>Discussion</h2><ul>{f'<li><p>{NOISE}' * 2}",
    "long letters": f"<div>{ARTICLE_HTML}</div><div><h3>From our mailbag</h3>{f'<p>{NOISE}' * 9}</div>",
    "readers say more": f"<div>{ARTICLE_HTML}</div><div><h3>Readers say</h3>{f'<p>{NOISE}' * 9}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_blocks(LAYOUTS[layout]) == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>Hello.</p>", ["Hello."]),
        (
            f"{MENU_HTML}<div><h1>Hi</h1><p>One.<p>Two.</div><p>Imprint",
            ["Hi", "One.", "Two."],
        ),
        (
            "<div id='post'><h1>Hi</h1><div>One.</div><li>Two.</div>Top",
            ["Hi", "One.", "Two."],
        ),
    ],
)
def test_extracts_articles_with_only_short_blocks(page, expected):
    assert extract_main_blocks(page) == expected


@pytest.mark.parametrize(
    "part",
    [
        f"<div class='sidebar'><h2>About</h2><p>{NOISE}</div>",
        f"<form><h2>Sign up</h2><p>{NOISE}</form>",
        f"<div><h2>Comments</h2><p>{NOISE}</div>",
    ],
    ids=["sidebar", "form", "comments"],
)
def test_boilerplate_only_page_returns_no_blocks(part):
    assert extract_main_blocks(MENU_HTML + part) == []


def test_extraction_resumes_after_mid_article_comments():
    page = f"<article><p>{LONG}<h2>Comments</h2><h3>Someone</h3><p>{NOISE}<h2>More</h2><p>{OTHER}"
    assert extract_main_blocks(page) == [LONG, "More", OTHER]


def test_keeps_trailing_list_quote_and_code_in_unmarked_article():
    code = "<pre>x = 1 <span class='comment'># one</span></pre>"
    page = f"<div><p>{LONG}<ul><li>An item</ul><blockquote>Said.</blockquote>{code}</div><p>Imprint"
    assert extract_main_blocks(page) == [LONG, "An item", "Said.", "x = 1 # one"]


def test_classifies_non_latin_text_without_stop_words_by_sentences():
    text = "Это длинное предложение для проверки. " * 9
    keywords = "дешёвые билеты отели " * 15
    assert extract_main_blocks(
        f"{MENU_HTML}<div>{text}</div><div>{keywords}</div>"
    ) == [text.strip()]


@pytest.mark.parametrize("tag", ["div", "td"])
def test_keeps_latin_text_without_known_stop_words(tag):
    text = (
        "Dzieci bawią się dzisiaj po południu przed domem, ponieważ świeci słońce. " * 4
    )
    assert extract_main_blocks(
        f"{MENU_HTML}<{tag}>{text}</{tag}><{tag}>{KEYWORD_SPAM}"
    ) == [text.strip()]


def test_treats_nested_article_after_title_and_byline_as_body():
    page = (
        f"<article><h1>Hi</h1><p>By Sam.<article><p>{LONG}</article><article><p>{NOISE}"
    )
    assert extract_main_blocks(page) == ["Hi", "By Sam.", LONG]


def test_keeps_inline_link_with_boilerplate_like_class():
    page = "<p>See <a class='related-link'>the report</a> now."
    assert extract_main_blocks(page) == ["See the report now."]


@pytest.mark.parametrize(
    "sections",
    [
        {"Names": LONG, "Comments": NOISE, "Loops": OTHER},
        {"Names": LONG, "Comments": f"{NOISE}<pre># so</pre>"},
        {"Results": LONG, "Discussion": OTHER},
    ],
    ids=["amid a manual", "with code", "of a paper"],
)
@pytest.mark.parametrize(
    "layout", ["<h2>{}</h2><p>{}", "<section><h2>{}</h2><p>{}</section>"]
)
def test_keeps_content_sections_titled_comments_or_discussion(sections, layout):
    page = "<article>" + "".join(
        layout.format(*section) for section in sections.items()
    )
    assert " ".join(extract_main_blocks(page)) == " ".join(
        re.sub("<[^>]*>", " ", page).split()
    )


def test_keeps_trailing_table_in_unmarked_article():
    table = "<table><tr class='header'><th>Year<th>Fare<tr><td>2020<td>3</table>"
    page = f"<div><p>{LONG}{table}</div><p>Imprint"
    assert extract_main_blocks(page) == [LONG, "Year", "Fare", "2020", "3"]


@pytest.mark.parametrize("title", ["Navigation", "Ad hoc networks"])
def test_keeps_section_whose_id_matches_its_heading(title):
    section = (
        f"<section id='{title.lower().replace(' ', '-')}'><h2>{title}</h2><p>{OTHER}"
    )
    assert extract_main_blocks(f"<article><p>{LONG}{section}") == [LONG, title, OTHER]


def test_drops_long_comment_thread_beside_single_paragraph():
    thread = f"<h3>Your thoughts</h3>{f'<div><b>Sam</b><p>{NOISE}</div>' * 3}"
    assert extract_main_blocks(
        f"<div><h1>Hi</h1><p>{LONG}</div><div>{thread}</div>"
    ) == ["Hi", LONG]


@settings(max_examples=300, deadline=None)
@given(st.text("gnob", max_size=12))
def test_two_pass_classification_matches_reference_without_markup_hints(kinds):
    medium_text = "It is the case that this line of the page is long and has a lot of the small words"
    text_by_kind = {
        "g": LONG,
        "n": medium_text,
        "o": "short",
        "b": KEYWORD_SPAM.strip(),
    }
    labels = f"b{(kinds := kinds + 'g')}b"
    # Of the nearest good/bad neighbours, near-good blocks need one to be good; short blocks need both.
    labels = re.sub(
        "(?<=g)[no]+|[no]+(?=g)", lambda match: match[0].replace("n", "g"), labels
    )
    labels = re.sub("(?<=g)o+(?=g)", lambda match: "g" * len(match[0]), labels)
    blocks = [f"{i} {text_by_kind[kind]}" for i, kind in enumerate(kinds)]
    expected = [block for block, label in zip(blocks, labels[1:]) if label == "g"]
    assert (
        extract_main_blocks("".join(f"<div>{block}</div>" for block in blocks))
        == expected
    )


def test_extracts_sample_pages_without_article_tags_or_classes(medium):
    for page in (row["html"] for row in medium["pages"]):
        unmarked_page = re.sub(' class="[^"]*"', "", page).replace("article>", "div>")
        assert extract_main_blocks(unmarked_page) == extract_main_blocks(page)


def test_classify_block_assigns_first_pass_labels():
    medium_text = "It is the case that this line of the page is long and has a lot of the small words."
    texts = [LONG, medium_text, "Short.", KEYWORD_SPAM, f"<a href='/'>{LONG}</a>"]
    blocks = Page("".join(f"<div>{text}</div>" for text in texts)).blocks
    labels = [classify_block(block, BlockRules()) for block in blocks]
    assert labels == [Label.GOOD, Label.NEAR_GOOD, Label.OPEN, Label.BAD, Label.BAD]


def test_short_blocks_inherit_labels_from_nearest_classified_neighbours():
    texts = [
        KEYWORD_SPAM,
        "one",
        KEYWORD_SPAM,
        "two",
        LONG,
        "three",
        "four",
        OTHER,
        "five",
        KEYWORD_SPAM,
    ]
    page = "".join(f"<div>{text}</div>" for text in texts)
    assert extract_main_blocks(page) == [LONG, "three", "four", OTHER]


def test_preserves_text_apart_from_entity_decoding_and_whitespace():
    page = """<article><header><h1><a href='/'>Caf&eacute;</a></h1><p>Monday</p></header>
        <p> un<b>broken</b>&nbsp;&amp;lt; &#x1F600;<br>next\n\tline <!-- no --><style>p {}</style>
        <span class='ad'>Buy!</span>and <a href='/'>a link</a><i hidden>unseen</i></p>
        1 < 2</article>"""
    paragraph = "unbroken &lt; \N{GRINNING FACE} next line and a link"
    assert extract_main_blocks(page) == ["Café", paragraph, "1 < 2"]


def test_drops_only_link_list_and_its_heading_within_article():
    page = f"<article><p>{LONG}<ul><li>An item</ul><h3>See also</h3>{MENU_HTML}<p>Last.</article>"
    assert extract_main_blocks(page) == [LONG, "An item", "Last."]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS + TAGS)))
def test_malformed_html_yields_normalized_non_empty_blocks(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "scrap",
    [
        "<a ",
        "<a b='",
        '<a b= "c',
        "<!--",
        "<!",
        "</",
        "<script>",
        "&a",
        "<ul>x",
        "<h1>x",
    ],
)
def test_parses_repeated_unterminated_markup_within_time_limit(scrap):
    start_time = time.process_time()
    assert (
        extract_main_blocks(f"<article>{ARTICLE_HTML}</article>" + scrap * 50_000)
        == ARTICLE_BLOCKS
    )
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "markup",
    [
        "<img alt='a > b' title=\"it's > 1\">",
        "<!-- <p>a > b</p> --!><!--><?xml x?><![CDATA[x]]></>",
        "<SCRIPT>if (a <b) c = '</scripts><!--'</ScRiPt\n>",
        "<script src='x'/><svg/><i CLASS = ad>Buy</i>",
        "<textarea><!--</textarea><a hidden href=/x/>unseen</a>",
    ],
)
def test_strips_edge_case_markup(markup):
    assert extract_main_blocks(f"<p>before {markup} after") == ["before after"]


def test_extract_main_text_handles_edge_case_pages(spark):
    long_page = f"<p>{LONG}" * 4000
    nested_page = "<div>" * 50_000 + LONG
    text_by_page = {
        None: "",
        "": "",
        MENU_HTML: "",
        long_page: " ".join([LONG] * 4000),
        nested_page: LONG,
    }
    rows = [(n or None, None, page) for n, page in enumerate(text_by_page)] * 2
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "1 text")
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [*pages_df.columns, "n_blocks"]
    assert_same_rows(
        extracted_df.select("page_id", "text"),
        [(n, text_by_page[page]) for n, _, page in rows],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_main_texts_query_returns_article_tag_content(spark, medium):
    expected = []
    for page in medium["pages"]:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.main_texts(spark, medium.folder).drop("n_blocks"), expected
    )
