"""Parsing of damaged pages: the time must not grow with the square of their length."""

from __future__ import annotations

import time

import pytest

from wordcast.llm import dom

MEGABYTE = 1_000_000
# Made-up damage: tags and quotes without an end, stray end tags, deep nesting.
DAMAGED = {
    "open tags": "<a " * (MEGABYTE // 3), "declarations": "<!" * (MEGABYTE // 2),
    "stray ends": "<div>" * 8000 + "</p>" * (MEGABYTE // 4), "quotes": '<b ">"' * (MEGABYTE // 6),
    "lists": "<li><ul>" + "<center>" * 8000 + "<li></li>" * (MEGABYTE // 9),
    "less than": "<" * MEGABYTE + ">", "scripts": "<script>" * (MEGABYTE // 8)}


@pytest.mark.parametrize("kind", DAMAGED)
def test_damaged_pages_take_linear_time(kind):
    start = time.process_time()
    dom.parse(DAMAGED[kind])
    assert time.process_time() - start < 5


def test_markup_and_text_are_told_apart():
    page = ("<p title='a > b'>one < two</p><!-- <p>gone --><script>x < y</script>"
            "<DIV CLASS=menu>three<br>four</div>five <b")
    assert [node.text() for node in dom.parse(page) if node.text()] == [
        "one < two", "three four", "five <b"]
    assert [node.text() for node in dom.parse("a <b <!-- c")] == ["", "a <b"]
    assert len(dom.parse(None)) == 1
