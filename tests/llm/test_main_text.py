"""Main text of page layouts made up for the tests."""

import time

import pytest

from heatwise.llm.main_text import main_text

BLOCKS = ["A title", *(f"Paragraph {i} of the article has some words to read." for i in range(5))]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{b}</p>" for b in BLOCKS[1:])
COMMENTS = "<div class='comments'>" + "<p>A reader's long comment goes on and on.</p>" * 20 + "</div>"


@pytest.mark.parametrize("layout", [
    '<div class="content-sidebar-wrap">%s</div>', '<div class="post has-sidebar">%s</div>', '<div class="no-banner">%s</div>',
    '<div class="post category-social">%s</div>', "<form>%s</form>", "<span><div>%s</div></span>", "<main><article>%s</article></main>",
])
def test_names_of_layouts_hide_no_article(layout):
    page = f"<body><div class='menu'>Menu</div><div class='cookie-notice'>We use cookies</div>{layout % ARTICLE}{COMMENTS}<footer>End</footer></body>"
    assert main_text(page) == "\n\n".join(BLOCKS)


def test_an_advert_longer_than_the_article_is_left_out():
    page = f"<body><div class='ad'>{'Buy this now. ' * 20}</div><article><h1>News</h1><p>Short.</article></body>"
    assert main_text(page) == "News\n\nShort."


def test_short_first_and_last_paragraphs_stay():
    page = f"<body><div class=page><div><p>First.</p></div><div>{ARTICLE}</div><div><p>Last.</p></div></div><footer>End</footer></body>"
    assert main_text(page) == "\n\n".join(["First.", *BLOCKS, "Last."])


def test_broken_pages_take_time_in_proportion():
    began = time.process_time()
    main_text("<div>" * 3000 + "x</b></section>" * 16_000)
    assert time.process_time() - began < 5


@pytest.mark.parametrize("page", [None, "", "<", "<p", "</p></p>", "<span></span>", "<b><div></div></b>"])
def test_odd_pages_have_no_text(page):
    assert main_text(page).strip("<") == ""
