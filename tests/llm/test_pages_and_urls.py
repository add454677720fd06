import re

from kiln.llm.pages import blocks, extract
from kiln.llm.urls import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/e", "block"), ("net", "/es/a/", "allow")]


def test_urls_match_a_search_through_all_rules(spark):
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "xexample.com", "example-x.com", "com", "x.net", "net", "example.org", "", "b.c.net:80"]
    paths = ["", "/", "/en/", "/en/a?b#c", "/en", "/es/", "/es/a/b", "/e", "/ü/\U0010ffff", "?q=/en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "x://y://example.com/en/", "https://"]
    rows = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, key string")
    found = {r["page_id"]: r for r in judge_urls(rows, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [r for r in RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[1]), len(r[0])), default=None)
        expected = (host, path, best and best[0] + best[1], best[2] if best else "allow")
        assert tuple(found[i][c] for c in ("host", "path", "rule", "verdict")) == expected


ODD_PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="home page">
<header><h1>Site</h1></header><div id='cookie-notice'>We use cookies</div><ul class="main menu"><li>Home<li>News</ul>
<main><h2>Caf&eacute; &amp; bar</h2><p>First <b>bold</b>&nbsp;line<br>goes  on<p>Second 1 &lt; 2<script>if (a < b) "</p>";</script>
<form action=x><input name=q> Search</form><table><tr><td>one<td>two</table>
<div class="ad-slot">Buy <p>now</p></div><div class="adventure">Kept</div></main>
<section id=comments><p>Nice article!</p></section><footer>&copy; Site</footer></body></html>"""


def test_only_the_article_remains(spark):
    rows = [(1, "http://a.org/1", ODD_PAGE, "x"), (2, None, None, None), (3, "http://a.org/2", "", "x"), (4, "nowhere", "plain < text &amp; more", "x"), (1, "http://a.org/1", ODD_PAGE, "x"), (5, "http://a.org/3", '<p class="a>broken', "x")]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string, nodes string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    assert texts[1] == "Café & bar\n\nFirst bold line goes on\n\nSecond 1 < 2\n\none\n\ntwo\n\nKept"
    assert texts[2] == texts[3] == "" and texts[4] == "plain < text & more"


def test_an_article_is_not_lost_by_a_name_around_it():
    story, menu = "A long story about the town and its river.", "<div class='sidebar'>Other news</div>"
    for start, end in [("<div class='content with-sidebar'><article>", "</article>"), ("<div id=search-results><div><main>", "</main></div>"), ("<div class=with-sidebar>", ""), ("<form action=x>", "</form>")]:
        assert [text for _, text in blocks(f"<body>{menu}{start}<p>{story}</p>{menu}{end}</div></body>")] == [story]
    comments = f"<section id=comments><p>{story * 9}</p></section>"
    assert [text for _, text in blocks(f"<main><p>{story}</p>{comments}</main>{comments}<nav>Home</nav>")] == [story]
    assert not list(blocks("<nav>Home</nav>"))


def test_text_repeated_over_a_site_is_its_template(spark):
    page = "<body><div class=x1>Offer {offer} of the day</div><div class=x2><p>Story {n} of the town</p></div></body>"
    rows = [(n, f"http://{'big' if n % 4 else f'small{n % 8}'}.org/{n}", page.format(offer=n % 3, n=n)) for n in range(200)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {n: f"Story {n} of the town" for n in range(200)}
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def site(page, n=40, host="a.org"):
    """Made-up pages that differ in their number alone."""
    return [(i, f"http://{host}/{i}", page.format(n=i)) for i in range(n)]


def extracted(spark, rows):
    return {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_words_that_every_article_has_stay_in_it(spark):
    for start, own in [("<article>By our staff", "By our staff"), ("<div class=post>Posted in News", "Posted in News"), ("<article><h2>What happened</h2>", "What happened"), ("<div class=post><h2>What happened</h2>", "What happened")]:
        found = extracted(spark, site(f"<body>{start}<p>Event {{n}} in the town</p></div></article></body>"))
        assert found == {i: f"{own}\n\nEvent {i} in the town" for i in range(40)}


def test_templates_go_on_hosts_of_any_size_and_whatever_their_length(spark):
    notice = "This long notice is the same on every page and longer than any of the stories. " * 3
    page = f"<body><div class=x1>{notice}</div><div class=x2><p>Story {{n}}</p></div></body>"
    for n in (2, 3, 29, 30, 60):
        assert extracted(spark, site(page, n)) == {i: f"Story {i}" for i in range(n)}


def test_copies_of_an_article_are_no_template(spark):
    page = "<body><div class=x1>Our motto</div><div class=x2><p>{n}</p></div></body>"
    stories = ["The one story that many pages copy"] * 50 + [f"Story {i}" for i in range(10)]
    rows = [(i, f"http://a.org/{i}", page.format(n=s)) for i, s in enumerate(stories)]
    assert extracted(spark, rows) == dict(enumerate(stories))
