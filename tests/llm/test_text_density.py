"""Main text of invented pages."""

import time

import pytest

from eventide.llm.text_density import extract_text, main_text

PROSE = "Running text of an article that is long enough to count as such, with a comma or two, and no links."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(12)) + "</ul>"

PAGES = {
    "article": (f"<body><nav>{MENU}</nav><article><h1>Title &amp; more</h1><p>{PROSE}</p><p>Short.</p></article><footer>&copy; us</footer></body>", f"Title & more\n{PROSE}\nShort."),
    "plain divisions": (f"<body><div>{MENU}</div><div><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div><div>{MENU}</div></body>", f"Title\n{PROSE}\n{PROSE}\n{PROSE}"),
    "sections": (f"<body><div class=menu>{MENU}</div><div id='content'><div><p>{PROSE}</p><p>{PROSE}</p></div><div><p>{PROSE}</p></div></div></body>", "\n".join([PROSE] * 3)),
    "named noise": (
        f'<article><p>{PROSE}</p><div class="ad-box">Buy</div><form>Mail <input></form><aside>See also</aside><p>End</p><section id="comments"><p>{PROSE} I disagree.</p></section></article>',
        f"{PROSE}\nEnd",
    ),
    "scripts": ('<body><script>var t="</p><p>no";</script><style>p{}</style><main><p>Yes<!-- no --> sir</p><script>x<y</script></main>', "Yes sir"),
    "unclosed": ("<article><p><b>One  two<br><p>three\n four<li>five<li>six &lt;tag&gt; a < b", "One two\nthree four\nfive\nsix <tag> a < b"),
    "quotes": ('<article><p title="a > b">In</p><img alt="x>y"><p>line</article>', "In\nline"),
    "header": ("<body><header>Site</header><article><header><h1>Own</h1></header><p>Text here</p></article></body>", "Own\nText here"),
    "named after its neighbour": (f'<body><div class="content has-sidebar"><article><p>{PROSE}</p></article></div><div class="sidebar"><p>Aside</p></div></body>', PROSE),
    "named, without an article": (f'<body><div class="page with-menu"><p>{PROSE}</p><p>{PROSE}</p></div><div class="menu">{MENU}</div></body>', f"{PROSE}\n{PROSE}"),
    "teasers": (f'<body><article><p>{PROSE}</p><p>{PROSE}</p></article><div class="related"><article><p>Read on</p></article></div></body>', f"{PROSE}\n{PROSE}"),
    "link targets": (
        f'<article><p>{PROSE}</p><h2 id="search-results">Results</h2><p>{PROSE}</p><section id="related-work"><h2>Related work</h2><p>Some.</p></section></article>',
        f"{PROSE}\nResults\n{PROSE}\nRelated work\nSome.",
    ),
    "empty drawings": ('<article><p>One <svg class="icon"/>two <math/>three</p><svg><text>no</text></svg><p>Four</p></article>', "One two three\nFour"),
    "stray quotes": (f"<article><p don't>{PROSE}</p><p class=\"a\"\">It's</p><p title='x' \"y>here</p></article>", f"{PROSE}\nIt's\nhere"),
    "a menu in the article": (f"<main>{MENU}<p>{PROSE}</p><p>{PROSE}</p><ul><li>{PROSE}</li><li><a href=x>One link</a></li></ul></main>", f"{PROSE}\n{PROSE}\n{PROSE}\nOne link"),
    "nothing but links": (f"<article>{MENU}</article>", "\n".join(f"Entry {i}" for i in range(12))),
    "a tag that never ends": ("<article><p>One</p><p>two <a href=x", "One\ntwo"),
    "blocks in inline elements": ("<article><b>One<div>two<i>three</b> four</i></div>five</article>", "One\ntwothree four\nfive"),
    "no markup": ("just  text", "just text"),
    "empty": ("", ""),
    "nothing but a menu": (f"<nav>{MENU}</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    assert main_text(PAGES[name][0]) == PAGES[name][1]


@pytest.mark.parametrize("part", ["<a ", "<div>", "<b>", "<pre>", "</i><div>", "<a b='", "<!", '<a ="><a =\''])
def test_time_grows_with_the_page_only(part):
    took = []
    for count in (10_000, 80_000):
        start = time.process_time()
        main_text("<article><p>Text</p>" + part * count)
        took.append(time.process_time() - start)
    assert took[1] < 30 * took[0] + 0.5


def test_pages_as_a_table(spark):
    rows = [(i, "u", html, "x") for i, (html, _) in enumerate(PAGES.values())] + [(50, None, None, None), (None, "u", "<p>a", "x")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(2)).collect()
    assert {r.id: r.text for r in found} == dict(enumerate(t for _, t in PAGES.values())) | {50: "", None: "a"}
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
