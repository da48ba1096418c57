import time

import pytest

from tillcast.llm.page_text import extract, main_text


def page(body, menu="Home"):
    return (f'<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><nav><ul><li>{menu}</li></ul></nav>'
            f'<div class="top ad">Buy</div>{body}<footer>&copy; we</footer></body></html>')


def test_article_without_its_frame():
    body = ('<article><h1>A &amp; b</h1><p>One <b>tw</b>o\n three<br>four<p>five<form>Mail</form><aside>x</aside>'
            '<section id="comments"><p>First!</p></section><!-- <p>no</p> --><p>end &lt;i&gt;</p></article>')
    assert main_text(page(body)) == "A & b One two three four five end <i>"
    assert main_text(page("<article><p>cut off <b>here").replace("</body></html>", "")) == "cut off here"
    assert main_text(None) == main_text("") == main_text("<nav>only</nav>") == ""
    assert main_text("plain < text &eacute;") == "plain < text é"


def test_elements_inside_an_article_do_not_end_it():
    wrapped = '<div id="wrap"><article><p>one<div class="figure-7">two</div><p>three</p></article><p>after</p></div>'
    assert main_text(page(wrapped), frozenset(("<div wrap>", "</div>"))) == main_text(page(wrapped)) == "one two three"
    stray = '<div id="wrap"><p>before<article>one</div></p><i>two<b>thr</i>ee</b></span> four</article><p>after</p></div>'
    assert main_text(page(stray)) == "one twothree four"
    assert main_text(page('<div id="wrap"><main>one<p>two</div><p>after</p>')) == "one two"


def test_elements_around_the_article_are_no_frames():
    for around in ('div class="content has-sidebar"', 'div class="widget"', 'form id="search"', 'aside'):
        body = f'<{around}><article>Long story<p class="notice-text">noted</p></article><div class="site-footer">x</div></{around.split()[0]}>'
        assert main_text(page(body + '<div class="related-posts"><article>Other</article></div>')) == "Long story noted"
        assert main_text(page(body.replace("article>", "main>"))) == "Long story noted"


def test_template_texts_are_dropped_where_no_article_is_marked(spark):
    rows = [(i, f"https://a.example/{i}", page(f"<div>Read our magazine</div><div><p>Story {i} begins</p></div>")) for i in range(8)]
    rows += [(8, None, None), (9, "https://b.example/", page("<p>Lone page</p>")), (9, "https://b.example/", page("<p>Lone page</p>"))]
    pages = spark.createDataFrame([(*row, 1) for row in rows], "page_id int, url string, html string, host int")
    got = sorted((r.page_id, r.text) for r in extract(pages).collect())
    assert got == [*((i, f"Story {i} begins") for i in range(8)), (8, ""), (9, "Lone page"), (9, "Lone page")]
    assert extract(pages.limit(0)).count() == 0


def test_words_between_links_are_no_template(spark):
    body = "<p><a>Story {0}</a> and <a>its end {0}</a></p>"
    pages = spark.createDataFrame([(i, "//a.example/", page(body.format(i))) for i in range(4)], "page_id int, url string, html string")
    assert sorted(r.text for r in extract(pages).collect()) == [f"Story {i} and its end {i}" for i in range(4)]


def test_near_copies_do_not_make_their_story_a_template(spark):
    story = "<p>The old mill by the river burned down last night.</p><p>Nobody was hurt, and the owner wants to build it again.</p>"
    told = "The old mill by the river burned down last night. Nobody was hurt, and the owner wants to build it again."
    rows = [(i, f"//{name}.example/", page(f"<div>Our magazine</div>{story}<p>Offer {i}</p>"))
            for name, count in (("few", 3), ("mixed", 3), ("many", 12)) for i in range(count)]
    rows += [(20 + i, f"//{name}.example/", page(f"<div>Our magazine</div><p>Another day, another story: number {i} of them.</p>"))
             for name, count in (("mixed", 1), ("many", 5)) for i in range(count)]
    got = extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert len(got) == len(rows)
    assert all(told in r.text for r in got if r.page_id < 20)
    assert all(("Our magazine" in r.text) == ("many" not in r.url) for r in got)


STORY = "The harbour opened again after the storm and the first boats went out before noon. " * 3


@pytest.mark.parametrize("page", [
    f"<div><p>{STORY}</p></div><section class=comments><article>Nice story, thanks a lot!</article></section>",
    f"<div><p>{STORY}</p></div><article>Nice story, thanks a lot!</article>",
    *(f"<article><p>{STORY}</p></article><div class='{name}'><article>{STORY * 2}</article></div>" for name in ("reader-comments", "user-comments", "comment-thread")),
    f"<article><p>{STORY}</p><div class='ad-slot'>Buy now</div><div id=google_ads_1>Buy more</div></article>",
    f"<main><article><p>{STORY}</p></article><article><h3>Another story</h3>Read on</article></main>",
    f"<article class='comment'>{STORY * 2}</article><article>{STORY}</article>",
])
def test_only_the_story_is_kept(page):
    assert main_text(page) == STORY.strip()


@pytest.mark.parametrize("part", ["<a ", "<", "<a href='", '<a "x', "<!", "<i>", "<b><i></b>", "<p><b>", "<li>x</div>"])
def test_long_broken_pages_are_read_in_linear_time(part):
    pages = [f"<article>{STORY}</article>" + part * (size // len(part)) for size in (125_000, 1_000_000)]
    took = []
    for page in pages:
        start = time.process_time()
        assert main_text(page).startswith(STORY.strip()) or part in ("<", "<li>x</div>")
        took.append(time.process_time() - start)
    assert took[1] < 30 * max(took[0], 0.05)


def test_misnested_inline_tags_are_read_in_linear_time():
    start = time.process_time()
    main_text("<i>" * 50_000 + "<b>" * 50_000 + "</i>" * 50_000 + "<div></div>" * 50_000)
    assert time.process_time() - start < 20
