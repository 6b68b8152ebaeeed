"""Column functions and per-page helpers on small hand-built rows."""

from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiforge.functions import urls
from lexiforge.functions.html import extract_links, extract_pairs
from lexiforge.functions.jsonlists import parse_body
from lexiforge.functions.similarity import distance_from_matched, matched_chars
from lexiforge.functions.text import round_significant, tokens

HOST = "lists.example.org"

# The scheme, then exactly the host, then a slash; whatever follows is not looked at.
URL_CASES = [
    (f"https://{HOST}/", True),
    (f"http://{HOST}//a b?c=http://other.example#d", True),
    (f"https://{HOST}", False),
    (f"https://{HOST}:443/list", False),
    (f"https://{HOST}.other.example/list", False),
    (f"https://www.{HOST}/list", False),
    (f"https://{HOST.upper()}/list", False),
    (f"HTTPS://{HOST}/list", False),
    (f" https://{HOST}/list", False),
    (f"ftp://{HOST}/list", False),
    (f"https://other.example/{HOST}/", False),
    (f"https://{HOST.replace('.', 'x')}/list", False),
    ("/list", False),
    ("", False),
    (None, False),
]


def test_allow_list(spark):
    df = spark.createDataFrame(URL_CASES, "scrap_url string, expected boolean")
    got = df.select("expected", urls.allowed_url("scrap_url", HOST).alias("got")).collect()
    assert all(r["expected"] == r["got"] for r in got)


SEGMENT_CASES = [
    ("https://h.example/mots-allemand-pdf", "mots-allemand-pdf", "mots_allemand"),
    ("https://h.example/verbes-pdf-action", "verbes-pdf-action", "verbes_action"),
    ("https://h.example/a/b-pdf/", "b-pdf", "b"),
    ("https://h.example/x;p=1?q=1#f", "x", "x"),
    ("https://h.example/a b", "a b", "a b"),
    ("https://h.example/caf%C3%A9", "caf%C3%A9", "caf%C3%A9"),
    ("https://h.example/", "", ""),
    ("https://h.example", "", ""),
    ("s0001/liste-x-pdf-complet", "liste-x-pdf-complet", "liste_x_complet"),
    ("", "", ""),
]


def test_segment_and_category(spark):
    df = spark.createDataFrame(SEGMENT_CASES, "url string, segment string, category string")
    rows = df.select("segment", "category", urls.last_path_segment("url").alias("s"),
                     urls.category_slug("url").alias("c"), urls.has_category(urls.category_slug("url")).alias("h"))
    for r in rows.collect():
        assert (r["s"], r["c"], r["h"]) == (r["segment"], r["category"], r["category"] != "")


def test_null_url(spark):
    df = spark.createDataFrame([(None,)], "url string")
    r = df.select(urls.last_path_segment("url").alias("s"), urls.has_category(urls.category_slug("url")).alias("h")).first()
    assert r["s"] is None and r["h"] is False


DISTANCE_CASES = [
    ("neu", "nouveau", 3, 0.4), ("geheimnisvoll", "mystérieux", 1, 0.913043), ("Taxi", "Taxi", 4, 0.0),
    ("Taxi", "taxi", 3, 0.25), ("der Garten", "le jardin", 5, 0.473684), ("die Straße", "la rue", 1, 0.875),
    ("tide", "diet", 1, 0.75), ("diet", "tide", 2, 0.5), ("", "", 0, 0.0),
]


def test_distance_cases(spark):
    df = spark.createDataFrame([c[:2] for c in DISTANCE_CASES], "word string, translation string")
    df = df.withColumn("m", matched_chars("word", "translation"))
    df = df.withColumn("d", distance_from_matched(F.col("m"), F.col("word"), F.col("translation")))
    got = {(r["word"], r["translation"]): (r["m"], r["d"]) for r in df.collect()}
    for word, translation, m, d in DISTANCE_CASES:
        assert got[(word, translation)][0] == m
        assert got[(word, translation)][1] == pytest.approx(d, abs=1e-6)


def brute_matched(a: str, b: str) -> int:
    """Ratcliff/Obershelp matched count by direct search (short strings, no heuristic)."""
    if not a or not b:
        return 0
    best = (0, 0, 0)
    for i in range(len(a)):
        for j in range(len(b)):
            k = 0
            while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k]:
                k += 1
            if k > best[2]:
                best = (i, j, k)
    i, j, k = best
    if k == 0:
        return 0
    return k + brute_matched(a[:i], b[:j]) + brute_matched(a[i + k:], b[j + k:])


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdeé ß", max_size=12), st.text(alphabet="abcdeé ß", max_size=12))
def test_matched_equals_brute_force(a, b):
    blocks = SequenceMatcher(None, a, b).get_matching_blocks()
    assert sum(x.size for x in blocks) == brute_matched(a, b)


def test_tokens_and_rounding(spark):
    df = spark.createDataFrame([("Der Garten",), ("Straße 12ab",), ("éte",), ("",)], "w string")
    got = [r[0] for r in df.select(tokens("w")).collect()]
    assert got == [["der", "garten"], ["strasse", "ab"], ["e", "te"], []]
    nums = spark.createDataFrame([(9.97e-5 + 1e-9,), (0.0001,), (123456.0,), (0.03,)], "x double")
    rounded = [r[0] for r in nums.select(round_significant("x")).collect()]
    assert rounded == [9.97e-5, 0.0001, 123000.0, 0.03]


def test_links():
    html = """<ul><li><a href="/nav">nav</a></li></ul>
<ol><li><a href="/a">A</a> <a href="/x">X</a></li>
    <li><a href="/b?p=1&amp;q=2">B</a><ul><li><a href="/c">C</a></li></ul></li>
    <li>no link</li><!-- <li><a href="/hidden">h</a></li> -->
    <LI><ul><li><A HREF="/d">D</a></li></ul></LI></ol>
<ol><li><a href="/later">later</a></li></ol>"""
    links, missing = extract_links(html)
    assert links == ["/a", "/b?p=1&q=2", "/c", "/d", "/d"]
    assert missing == 1
    assert extract_links("<ul><li><a href='/x'>x</a></li></ul>") == ([], 0)
    assert extract_links("<ul><li><a href='/x'>x</a></li></ul>", "ul")[0] == ["/x"]


def test_pairs():
    html = """<script>var t = "<table><tr><td align='LEFT'>fake</td><td>x</td></tr></table>";</script>
<table>
<tr><td align="CENTER">Français</td><td>Allemand</td></tr>
<tr><td align="LEFT">le <b>jardin</b></td><td>der Garten</td><td>extra</td></tr>
<tr><TD ALIGN="LEFT">l&#39;arbre</TD><TD>der Baum </TD></tr>
<tr><td align="left">maison</td><td>Haus</td></tr>
<tr><th>only header</th></tr>
<tr><td>no align</td><td>x</td></tr>
<tr><td align="LEFT">one cell</td></tr>
<tr><td align="LEFT">a&nbsp;b<br>c</td><td>line
two
</table>
<table><tr><td align="LEFT">second</td><td>table</td></tr></table>"""
    pairs, skipped = extract_pairs(html)
    assert pairs == [("le jardin", "der Garten"), ("l'arbre", "der Baum "), ("a\xa0bc", "line\ntwo\n")]
    assert skipped == ["no_align", "no_align", "no_td", "no_align", "one_cell"]
    assert extract_pairs("<p>no table</p>") == ([], [])


def test_url_list_bodies():
    # Bodies are made up for the test, including truncated and single-quoted ones.
    assert parse_body('[{"scrap_url": "a"}, {"x": 1}, {"scrap_url": 3}, "s", {"scrap_url": "a", "k": 2}]') == (
        False, [{"pos": 0, "scrap_url": "a"}, {"pos": 4, "scrap_url": "a"}])
    assert parse_body("[{'scrap_url': 'b'}]") == (False, [{"pos": 0, "scrap_url": "b"}])
    assert parse_body('[{"scrap_url": "\\u00e9"}]') == (False, [{"pos": 0, "scrap_url": "é"}])
    assert parse_body("[]") == (False, [])
    for bad in (None, "", '[{"scrap_url": "a"', '{"scrap_url": "a"}'):
        assert parse_body(bad) == (True, [])


def test_item_without_end_tag_keeps_its_own_link():
    html = "<ol><li>none<li><a href=b>b</a><ul><li><a href=c>c</a></ul><li>none<li><a href=d>d</a></ol>"
    assert extract_links(html) == (["b", "c", "d"], 2)
