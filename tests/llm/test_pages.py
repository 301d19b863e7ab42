"""Article text of pages written by hand (all made up)."""

import time

import pytest

from parcelstar.llm import page_layouts, page_text


@pytest.fixture(scope="module")
def model():
    return page_text.learn(page_layouts.labelled_pages(2000))


LONG = "This is what the whole article is about, told in a sentence or two that are long enough to be read."


@pytest.mark.parametrize("inner,expected", [
    ("<ul><li>two onions</li><li>Some salt and pepper, as you like it best.</li></ul>",
     ["two onions", "Some salt and pepper, as you like it best."]),
    ("<ol><li>Cut the onions.<li>Cook them for a while.</ol>", ["Cut the onions.", "Cook them for a while."]),
    ("<table><tr><td>Time</td><td>20 minutes</td></tr></table>", ["Time", "20 minutes"]),
    ("<p>one<br>two &amp; <b>th</b>ree</p>", ["one two & three"]),
])
def test_lists_and_tables_of_an_article_are_kept(model, inner, expected):
    html = (f"<html><head><title>x</title></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>"
            f"<article><h1>A soup</h1><p>{LONG}</p>{inner}<p>{LONG}</p></article><footer><p>All rights reserved</p></footer></body></html>")
    assert page_text.main_texts([html], model) == ["\n\n".join(["A soup", LONG, *expected, LONG])]


@pytest.mark.parametrize("piece", ["<script ", "<a ", "<a>x", "<div>x", "</p><div>", "<!-- ", "<p '>", "<li><span>", "<p class=\"", "<"])
def test_broken_markup_takes_time_in_proportion_to_its_length(model, piece):
    start = time.monotonic()
    page_text.main_texts([piece * (500_000 // len(piece))], model)
    assert time.monotonic() - start < 20
