"""Main texts of pages that the tests build from known articles. All markup is made up."""

import random

from shelfcast.llm import main_text as m


def _page(article, i, menu=5):
    links = "".join(f'<li><a href="/{i}{j}">Link {i + j}</a>' for j in range(menu))
    body = "".join(f"<p>{text}</p>" for text in article[1:])
    return (f"<!DOCTYPE html><html><head><title>{article[0]}</title><script>var t='</p><article>';</script></head>"
            f"<body class='has-sidebar'><header><h1>Daily</h1></header><nav><ul>{links}</ul></nav><!-- <p>old</p> -->"
            f'<div class="cookie-notice">We use cookies {i}</div><div class=ad>Buy {i}</div>'
            f"<article><header><h1>{article[0]}</h1></header>{body}<p>Thanks.</p>"
            f'<section id="comments"><p>First {i}!</p></section></article>'
            f"<aside>See also {i}</aside><form>Your name</form><footer>&copy; {i}</footer></body></html>")


def _articles(n):
    rng = random.Random(1)
    return [[f"Title {i}", *(" ".join(f"w{rng.randrange(999)}" for _ in range(12)) for _ in range(rng.randint(1, 5)))]
            for i in range(n)]


def test_articles_without_what_surrounds_them(spark):
    articles = _articles(40)
    pages = [(i, f"https://Host.example/{i}", _page(article, i)) for i, article in enumerate(articles)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as part")
    found = m.main_texts(frame.repartition(4)).collect()
    assert {r.page_id: r.text for r in found} == {
        i: "\n".join([*article, "Thanks."]) for i, article in enumerate(articles)}
    assert all(r.n_chars == len(r.text) for r in found)


def test_single_pages_and_odd_rows(spark):
    pages = [(1, "http://a.example/", "<article><p>One &amp; <b>two\n  &#233;<br>three<p>Four</article>"), (2, "http://b.example", None),
             (3, None, "no markup at all, 1 < 2"), (None, None, ""), (5, "x", "<nav>menu</nav>"), (6, "y", "<p title='a>b'>Text <i class=\"x"),
             (1, "http://a.example/", "<article><p>One &amp; <b>two\n  &#233;<br>three<p>Four</article>")]
    found = m.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    first = (1, "One & two é three\nFour")
    assert sorted(((r.page_id, r.text) for r in found), key=str) == sorted(
        [first, first, (2, ""), (3, "no markup at all, 1 < 2"), (None, ""), (5, ""), (6, "Text")], key=str)


def test_pages_without_an_article_element():
    pages = [m.read_blocks(f"<div id=top><a href=/>Home</a></div><div>Terms apply</div><div class=post><h2>Head {i}</h2>"
                           f"<div>Body {i} {'long ' * i}</div></div>") for i in range(12)]
    template = m.Template.of(m.infer_wrapper(pages))
    assert template.main_text(pages[3]) == "Head 3\nBody 3 long long long"


def test_mismatches_become_slots_optional_and_repeated_parts():
    pages = [[("h1", "First title"), ("p", "x"), ("p", "y"), ("i", "same")], [("h1", "Other title"), ("p", "x"), ("q", "z"), ("i", "same")]]
    wrapper = m.infer_wrapper([[m.Block(path, text, 0, 1) for path, text in page] for page in pages])
    assert [(p.key, p.text, p.optional, p.repeated) for p in wrapper] == [
        ("h1", None, False, False), ("p", None, False, True), ("q", "z", True, False), ("i", "same", False, False)]
    terms = [m.Part(key) for key in ["dt", "dd", "dt", "dd", "dd", "dt", "dd", "hr"]]
    folded = m.fold_repeats(terms)
    assert [part.repeated for part in folded] == [True, False] and [p.key for p in folded[0].run] == ["dt", "dd"]


def test_a_split_host_and_an_empty_table(spark, monkeypatch):
    monkeypatch.setattr(m, "PART_BYTES", 10_000)
    articles = _articles(60)
    pages = [(i, "http://h.example/", _page(article, i)) for i, article in enumerate(articles)]
    found = m.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert all("\n".join(articles[r.page_id]) in r.text for r in found) and len(found) == 60
    assert m.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
