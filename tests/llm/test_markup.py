"""Blocks of text in pages with odd or broken markup, made up for the test."""

from __future__ import annotations

import time

import pytest

from citystreams.llm.main_text import blocks_of


@pytest.mark.parametrize("page, texts", [
    ("<p title=don't>Hello it's fine here.</p><p>More</p>", ["Hello it's fine here.", "More"]),
    ("""<p a = 'x>y' b=c/d title="1 > 0">Quoted</p>""", ["Quoted"]),
    ("""<p title="open>Kept</p><p>and more</p>""", ["Kept", "and more"]),
    ("<div><p>One</div>Two</p>Three <a hre", ["One", "Two", "Three"]),
    ("1 < 2 <!-- <p>no</p> --> and 3 &gt; 2", ["1 < 2 and 3 > 2"]),
    ("", []),
])
def test_quotes_count_only_at_the_start_of_a_value(page, texts):
    assert [block.text for block in blocks_of(page)] == texts


def test_closed_elements_no_longer_mark_a_block():
    inner, outer = blocks_of("<main><div class=menu><div class=menu>a</div>b</div></p>c</main>d")[1::2]
    assert {"menu", "<main"} <= inner.features
    assert not {"menu", "<main", "<div"} & outer.features


@pytest.mark.parametrize("part", ["<a x ", "<a x='", "<!", "<div>x", "<div></p>", '<a x="b=\'', "<"])
def test_broken_pages_of_a_megabyte_take_seconds(part):
    start = time.monotonic()
    blocks_of(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20
