"""The element tree of a page: plain markup and whatever else comes after it."""

import gc
import weakref
from html.parser import HTMLParser

import pytest

from tenderlake.functions.html_dom import Document, _Builder

PLAIN = "<!DOCTYPE html><title>A &amp; B</title><script>if (a) b()</script><table class=form><tr id='r'><td>x</td><td ID=\"d\" hidden>y &lt; z<br/></td></tr></table>"


def shape(nodes):
    return [(n.tag, n.attrs, n.parent, n.text()) for n in nodes]


# Made-up markup, much of it deliberately broken.
@pytest.mark.parametrize("html", [
    PLAIN, PLAIN + "<a href='?a=1&amp;b=2'>go</a>", "<p>a < b</p><b x = 1>c</b>", "<td a=5/>x</td>", "<script>a<b</script><i>c</i>", "<p", "<!-- a > b --><p>c</p>",
    "<input value=''><input value>", "<td a=1 a=2>x", "</p><div><p>a</div>b</p>", "x &amp", "<textarea> <b>c</b> </textarea>d", "<td id='a'>b</td>"])
def test_same_tree_as_the_tokenizer(html):
    whole = _Builder()
    whole.feed(html)
    whole.close()
    got = Document(html)
    assert shape(got.nodes) == shape(whole.nodes) and got.root.text() == whole.root.text()


def test_plain_markup_does_not_need_the_tokenizer(monkeypatch):
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda *_: pytest.fail("slow path"))
    page = Document(PLAIN)
    assert page.by_id("td", "d").text() == "y < z" and page.next_sibling(page.find("td"), "td") is page.by_id("td", "d")


def test_a_page_is_freed_without_the_collector_of_cycles():
    class Held(dict):
        pass

    gc.disable()
    try:
        page = Document(PLAIN)
        held = Held()
        seen = weakref.ref(held)
        page.nodes[0].attrs = held
        del page, held
        assert seen() is None
    finally:
        gc.enable()
