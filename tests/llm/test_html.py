"""Main text extraction."""

import pytest
from helpers import folder_with

from lexiforge.llm.html_extraction import extract_main_texts, main_text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a &amp; b&nbsp;c\n d", "a & b c d"),
    ("<title>t</title><nav><a>x</a></nav><article><h1>H</h1><p><b>One<br><p>two</article><footer>f</footer>", "H\nOne\ntwo"),
    ("<div class='cookie-notice'>n</div><div>body<script>var t='</p>'</script></div><!-- c --><form>q</form>", "body"),
    ("<article><header><h1>H</h1></header>t<section class=comments>no</section></article><aside>s</aside>", "H\nt"),
    ("<ul><li>a<li>b</ul>1 < 2", "a\nb\n1 < 2"), ("<p>cut off <b", "cut off"),
    ('<p title="a > b">text</p><p title=it\'s>more</p>', "text\nmore"), ("<article class=share-price>up<h1 class=post-header>H</h1></article>", "up\nH"),
    ("<div class='site-footer'>f</div><div class='page header'>h</div><div class=share-price>up</div>", "up"),
])
def test_blocks_of_one_page(html, text):
    assert main_text(html, {}) == text


def test_template_of_a_host_is_left_out(spark):
    page = lambda i: f"<div><div><a href=/>Home</a></div><ul><li><a>m{i}</a><li><a>n{i}</a></ul></div><div>Welcome to our site</div><div><p>story {i}</p><p>more {i}</p></div>"
    rows = [(i, f"http://h.org/{i}", page(i)) for i in range(8)] + [(20, "http://other.org/", "<div>Welcome to our site</div>"), (21, None, None), (21, None, None)]
    out = extract_main_texts(spark, folder_with(pages=spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    texts = {r.page_id: r.text for r in out}
    assert len(out) == len(rows) and all(r.n_chars == len(r.text) for r in out)
    assert all(texts[i] == f"story {i}\nmore {i}" for i in range(8))
    assert texts[20] == "Welcome to our site" and texts[21] == ""


def test_repeated_texts_stay_unless_their_element_comes_and_goes_with_them(spark):
    # Both sentences stand on the same six of eight pages; only the notice has an element of its own.
    page = lambda i: (f"<body><p>story {i}</p>" + ("<p>It rained.</p>" if i < 6 else "<p>It was dry.</p>") + ("<div id=x9>Moved.</div>" if i < 6 else "") + "<i>Fixed</i></body>")
    rows = [(i, f"http://h.org/{i}", page(i)) for i in range(8)]
    out = extract_main_texts(spark, folder_with(pages=spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    assert {r.page_id: r.text for r in out} == {i: f"story {i}\nIt {'rained' if i < 6 else 'was dry'}." for i in range(8)}
