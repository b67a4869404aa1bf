import pytest

from starloom.llm.main_text import extract, main_text

BODY = "Rivers carry sand, silt and clay to the sea, where they settle in layers over many thousands of years."

#: Pages that the tests make up, each with the text of its article.
PAGES = {
    "plain text &amp; more": "plain text & more",
    f"<nav><a href=/>Home</a></nav><article><h1>A &lt;title&gt;</h1><p>{BODY}<p>Two\n  lines&nbsp;<b>here</b>.</article><footer>Contact</footer>":
        f"A <title>\n{BODY}\nTwo lines here.",
    # No article element: the container is found by its points, its title is a sibling.
    f"<body><div class=top><a href=/>Home</a> <a href=/b>B</a> <a href=/c>C</a></div><h1>Sand</h1><div><p>{BODY}</p><ul><li>One, two<li>Three</ul></div>"
    "<div id='page-sidebar'><p>Most read, this week, in all of our sections, by far</p></div></body>": f"Sand\n{BODY}\nOne, two\nThree",
    # Reader comments, forms, notices and adverts within the article.
    f"<article class='post has-comments'><header><h1>Sand</h1><p>By A. Writer</p></header><div class=adSlot>Buy, buy, buy</div><p>{BODY}</p>"
    f"<form><label>Mail</label></form><div class=cookie-notice>We use cookies</div><section id=comments><article><p>{BODY} I agree!</p></article></section></article>":
        f"Sand\n{BODY}",
    # Scripts and comments that hold tags, quotes that hold brackets, and a tag that never ends.
    f"<script>var t='</p><p>no';</script><!-- <p>no</p> --><p title=\"a > b\">{BODY}</p><style>p{{}}</style><p>end <a href=\"x": f"{BODY}\nend",
    # A page that is one form.
    f"<form id=aspnet><div><p>{BODY}</p></div></form>": BODY,
    "<table><tr><td>a</div><td>b</table>1 < 2 &#x1F600; &bogus;": "a\nb\n1 < 2 😀 &bogus;",
    "<ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul>": "",
    "": "",
    "<![broken <p": "",
    "</p></div>": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_articles_of_made_up_pages(html):
    assert main_text(html) == PAGES[html]


def test_long_and_deep_pages_lose_nothing():
    paragraphs = [f"{BODY} {i}" for i in range(5000)]
    assert main_text("<div>" + "".join(f"<p>{p}" for p in paragraphs)) == "\n".join(paragraphs)
    assert main_text("<div>" * 50_000 + BODY + "</div></p>" * 50_000) == BODY
    assert main_text("<b>" * 50_000 + BODY + "</i>" * 50_000 + '<a x="' * 20_000) == BODY


def test_every_page_has_a_row(spark):
    rows = [(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (None, None, None, None), (3, "v", "", "x")]
    df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING, text STRING")
    assert sorted(map(tuple, extract(df).collect()), key=repr) == sorted([(1, "u", "a", 1)] * 2 + [(None, None, "", 0), (3, "v", "", 0)], key=repr)
    assert extract(df.where("false")).count() == 0
