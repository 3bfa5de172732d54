import tracemalloc
from time import perf_counter

import pytest

from signalyard.llm.html_text import main_blocks, page_texts

CASES = [  # invented pages
    ("<article><h1>A &amp; B</h1><p>one\n <b>two</b>three<br>four<p>five</article><footer>f</footer>", ["A & B", "one twothree four", "five"]),
    ("<nav>menu</nav><div class='ad'>buy</div><p>text<script>x='</p>'</script> on</p><!-- <p>no</p> -->", ["text on"]),
    ("<main><header><h1>T</h1></header><p title='a>b'>x</p><aside>s</aside><div id=comments><p>c</p></div><form>f</form></main><p>after", ["T", "x", "after"]),
    ("<header>h</header><div role=banner>b</div><div hidden>q</div><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
    ("<article>x<article class=comment>no</article><span class=share>no</span> y</article>", ["x", "y"]),
    ("a < b &lt;p&gt; &#233;&nbsp;z", ["a < b <p> é z"]),
    ("<p>open <a href='x", ["open <a href='x"]), ("", []), ("<style>p{}", []), ("<div class=cookie-notice><p>ok?</div><p>t</p></div></p>", ["t"]),
    ("<div class='layout has-sidebar'><article>a</article></div>", ["a"]), ("<div class=sidebar>b<article>long</article></div><p>c", ["long", "c"]),
    ("<form><div><p>whole page</p><label>l</label></div></form>", ["whole page"]), ("<main><form>f<p>a</p></form></main>", ["a"]),
    ("<article><section id=social-effects>a</section><h2 id='related-work'>b</h2><h2 id=related>c</h2></article>", ["a", "b", "c"]),
    ("<div><p>the story</p></div><aside><article>card</article></aside><div id=comments><article>a long answer</article></div>", ["the story"]),
    ("<article>a</article><div class=related-posts><article>another story</article></div>", ["a"]),
]


@pytest.mark.parametrize("html, texts", CASES)
def test_blocks(html, texts):
    assert [b.text for b in main_blocks(html)] == texts


BROKEN = {
    "unended tags": "<a " * 60_000,
    "open quotes": "<a \"" * 60_000,
    "ends within quotes": "<a \">\"" * 60_000,
    "unended scripts": "<script>" + "</script " * 60_000,
    "deep nesting": "<div class=layer>" * 60_000 + "deep" + "</b>" * 60_000,
}


@pytest.mark.parametrize("html", BROKEN.values(), ids=BROKEN)
def test_broken_pages_take_linear_time_and_memory(html):
    tracemalloc.start()
    try:
        start = perf_counter()
        found = main_blocks("<p>first</p>" + html)
        assert perf_counter() - start < 10
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
    assert found[0].text == "first"


def test_what_a_site_repeats_is_removed(spark):
    page = lambda i: f"<body><div class=x>Same words everywhere</div><div class=y><p>Story {i}</p>{'<p>more</p>' * (i % 4)}</div></body>"
    rows = [(i, f"http://A.example/{i}", page(i)) for i in range(12)]
    rows += [(100 + i, f"http://b.example/{i}", page(1)) for i in range(12)]  # copies of one page
    rows += [(200, "https://u@a.example:80?x", page(3)), (201, None, page(3)), (202, "http://a.example/", None), (203, "", "")]
    df = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page.page_id: r.text for r in page_texts(df).collect()}
    story = lambda i: "\n\n".join([f"Story {i}", *["more"] * (i % 4)])
    assert len(found) == len(rows)
    assert [found[i] for i in range(12)] == [story(i) for i in range(12)] and found[200] == story(3)
    assert found[105] == "Same words everywhere\n\n" + story(1) and found[201] == "Same words everywhere\n\n" + story(3)
    assert found[202] == found[203] == ""
    assert page_texts(df.limit(0)).count() == 0


def test_article_text_stays_though_pages_share_it(spark):
    rows = [(i, "http://a.example/", f"<article><p>shared</p></article><p>own {i}</p><div>everywhere</div>") for i in range(20)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in page_texts(df).collect()} == {f"shared\n\nown {i}" for i in range(20)}


def test_a_story_outside_the_articles_of_a_page_stays(spark):
    page = lambda i: f"<div class=tagline>News for all of the town, every day</div><div class=story><h1>Day {i}</h1><p>Report number {i} of the town</p></div>"
    rows = [(i, "http://a.example/", page(i) + f"<article>Card {i}</article>") for i in range(20)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page.page_id: r.text for r in page_texts(df).collect()} == {
        i: f"Day {i}\n\nReport number {i} of the town\n\nCard {i}" for i in range(20)
    }
