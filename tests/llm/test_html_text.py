"""Main text of pages made up for these tests."""

import time

import pytest

from reviewlake.llm.html_text import extract_main_text, main_text

PROSE = "The river rose in the night, and by morning it stood at the door. Nobody had slept."


def test_article_without_what_surrounds_it():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body>
    <header><h2>Site, news, views.</h2></header><nav><ul><li><a>Home</a></li></ul></nav>
    <div class="cookie-notice">We use cookies, as all do. Agree, please.</div>
    <article><h1>Flood</h1><p>{PROSE}<p>Wet.<p>Two<br>lines &amp; more</p>
    <aside>Read also: drought.</aside><form>Your mail</form>
    <section id="comments"><p>{PROSE}</p></section></article>
    <script>var x = "</p><p>no";</script><!-- <p>no</p> --><footer>&copy; 2020</footer></body>"""
    assert main_text(page) == f"Flood\n{PROSE}\nWet.\nTwo lines & more"


def test_prose_is_found_without_semantic_markup():
    page = f"""<div><span>Menu</span></div><div class=x><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div>
    <table><tr><td>12</td><td>13</td></tr></table>"""
    assert main_text(page) == f"{PROSE}\nShort.\n{PROSE}"


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><p>{}</p></div>",
    "<div class='elementor-widget-container'><p>{}</p></div>",
    "<article class='post comments-open'><p>{}</p></article>",
    "<div class='widget'><article><p>{}</p><div class='comments'><article>No, never.</article></div></article></div>",
    "<form id=page><div class=sidebar><p>{}</p></div><div class='site-footer'>All rights, reserved.</div></form>",
])
def test_wrappers_named_like_boilerplate(page):
    assert main_text(page.format(PROSE)) == PROSE


@pytest.mark.parametrize("page", [None, "", " ", "<p>", "<script>x", "<!-- x", "<div class='", "<nav>a</nav>"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_cut_and_long_pages():
    assert main_text(f"<article><p>{PROSE}</p><p>End</p><foo") == f"{PROSE}\nEnd"
    assert main_text("a < b and <b>c</b> > d") == "a < b and c > d"
    assert len(main_text("<b><p>word " * 20_000)) == 5 * 20_000 - 1


def test_rows(spark):
    rows = [(1, "u", f"<p>{PROSE}"), (1, "u", f"<p>{PROSE}"), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")
    found = sorted(tuple(r) for r in extract_main_text(pages).collect())
    assert found == [(1, "u", PROSE, len(PROSE))] * 2 + [(2, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_scores_decide_inside_and_outside_the_article():
    links = "".join(f"<li><a href=/{k}>Another story, number {k}.</a></li>" for k in range(5))
    page = f"""<div class=lead><p>{PROSE}</p></div><article><p>{PROSE}</p><ul>{links}</ul><h2>After</h2>
    <table><tr><td>12</td></tr></table></article><div><b>Top</b></div>"""
    assert main_text(page) == f"{PROSE}\n{PROSE}\nAfter\n12"


def test_inside_lines():
    page = f"""<p>{PROSE} super<wbr>cali<img src=x>fragil <span class="advert">Buy <span>now</span>!</span>istic
    <span class=ad>never closed<p>{PROSE}"""
    assert main_text(page) == f"{PROSE} supercalifragil istic\n{PROSE}"


@pytest.mark.parametrize("damage", ["<a ", "<p title=\" ", "<div>a", "<center>", "<div class=ad>x", "<a \">\" ", "</x><i>"])
def test_damaged_pages_take_linear_time(damage):
    began = time.process_time()
    main_text(damage * (1_000_000 // len(damage)) + "'")
    assert time.process_time() - began < 20
