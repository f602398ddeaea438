"""Which parts of a page are its main text, where names and wrappers mislead."""

from __future__ import annotations

import time

import pytest

from leakguard.llm import html_text

TEXT = " ".join(["word"] * 40)


@pytest.mark.parametrize("page", [
    '<form id="page"><nav><a>Home</a></nav><main><p>{}</p></main></form>',
    '<form id="page"><article><p>{}</p></article><footer>Contact</footer></form>',
    '<div class="layout has-sidebar"><p>{}</p></div>',
    '<article><section id="related-work"><p>{}</p></section></article>',
    '<article><section id="menu"><p>{}</p></section></article>',
    '<article><p class="market-share">{}</p></article>',
    '<article><p>{}</p><div id="comments"><p>I like it</p></div></article>',
    '<article><p>{}</p><form><p>Subscribe to our letter</p></form></article>',
    '<article><p>{}</p></article><div class="related-posts"><p>Another article of many words</p></div>',
])
def test_text_is_kept_and_asides_go(page):
    assert html_text.main_text(f"<html><body>{page.format(TEXT)}</body></html>", html_text.default_tree()) == TEXT


def test_headings_may_be_named_like_asides():
    page = f'<article><h2 id="social-impact">Impact</h2><p>{TEXT}</p></article>'
    assert html_text.main_text(page, html_text.default_tree()) == f"Impact\n{TEXT}"


@pytest.mark.parametrize("page", ["<div>x ", "<p><button><div>x ", "<p><b>x</i> "])
def test_time_grows_in_proportion_to_open_elements(page):
    def seconds(count):
        start = time.process_time()
        html_text.page_blocks(page * count)
        return time.process_time() - start

    assert min(seconds(40_000) for _ in range(2)) < 30 * max(seconds(4_000), 0.01)
