"""Tests for main-text extraction. All pages and hosts are synthetic."""

import pytest

from tallyhouse.llm.markup import parse_page
from tallyhouse.llm.templates import extract_main_text, extract_host, main_text
from tallyhouse.runtime import local_frame
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("bare  text &amp; 1 < 2", "bare text & 1 < 2"),
        (
            "<P>one <b>wo</b>rd<p>two\n&nbsp; &#x41;&lt;p&gt;<br>three",
            "one word\ntwo A<p>\nthree",
        ),
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c --><p title='a>b'>kept",
            "kept",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>kept</p><aside>s</aside><form>f</form><footer>e",
            "kept",
        ),
        (
            "<p>kept</p><div class='cookie-notice'>c</div><div id=readerComments><div>a</div>b</div>",
            "kept",
        ),
        (
            "x<article><header><h1>Title</h1>by me</header><ul><li>a<li><a>b</a></ul></article>",
            "Title\na\nb",
        ),
        (
            "<div class='has-sidebar shadow'><p>a <span class=ad>x<span>y</span>z</span>b<i hidden>h</i></div>",
            "a b",
        ),
        (
            "<form><h1>Title</h1><p>the whole page</p><div class=ad>x</div></form>",
            "Title\nthe whole page",
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><p>see <a>this</a></p></div></span>",
            "see this",
        ),
        (
            "<main><p>kept</p><section class=comments><article>reader</article></section></main>",
            "kept",
        ),
        (
            "<p>a<svg/>b<![if x]>&#" + "9" * 5000 + ";<p class='never closed",
            "ab\N{REPLACEMENT CHARACTER}",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(13),
)
def test_extracts_main_text_without_a_template(html, text):
    assert main_text(html, set(), set()) == (text, 0)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<div class=sidebar-right><h2>Title</h2><p>the story</p><div class=sidebar>x</div></div>",
            "Title\nthe story",
        ),
        (
            "<form><nav>m</nav><article><h2>Title</h2><p>the story</article><footer>f</form>",
            "Title\nthe story",
        ),
        (
            "<article class='post comments-open'><h2>Title</h2><p>the story</article>",
            "Title\nthe story",
        ),
        (
            "<h2 id=related-work>Related work</h2><p>a <i class=related-term>term</i>",
            "Related work\na term",
        ),
        (
            "<pre><span class=comment># add</span> a + b</pre><span class=share>Pass it on</span>",
            "# add a + b",
        ),
    ],
    ids=[
        "layout class",
        "page in a form",
        "state class",
        "names of content",
        "listing",
    ],
)
def test_keeps_article_text_in_boilerplate_like_elements(html, text):
    assert main_text(html, set(), set()) == (text, 0)


@pytest.mark.parametrize(
    "html",
    [
        "<nav>m</nav><div class=cookie-notice><h2>Cookies</h2><p>We use a great many of them.</div>",
        "<div class=comments><h2>Comments</h2><div class=comment>a long one</div><div class=comment>and more</div>",
        "<footer><h2>About</h2><p>All rights are reserved.</p><nav>m</nav></footer>",
    ],
    ids=["notice", "comments", "footer"],
)
def test_boilerplate_only_page_returns_empty_text(html):
    assert main_text(html, set(), set()) == ("", 0)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><h1>T</h1><p>story<section><h3>One answer</h3><article>a reader</article></section>",
            "T\nstory",
        ),
        (
            "<main><article><h1>T</h1><p>story</article><article><h3>Next</h3><p>a teaser</article></main>",
            "T\nstory",
        ),
        (
            "<article><header><h1>Live</h1>by me</header><article>one</article><article>two</article>",
            "Live\none\ntwo",
        ),
        (
            "<article><h2>A</h2><p>one</article><article><h2>B</h2><p>two</article>",
            "A\none\nB\ntwo",
        ),
    ],
    ids=["readers' posts", "teaser", "live report", "equal articles"],
)
def test_removes_secondary_articles_only_if_main_article_has_title_and_body(html, text):
    assert main_text(html, set(), set()) == (text, 0)


def test_removes_unmarked_comments_under_site_wide_heading():
    def make_page(page_id):
        article = f"<h1>Title {page_id}</h1><p>{generate_text(page_id, 40)}</p><div><h2>Method</h2><p>step {page_id}</p></div>"
        return f"<div>{article}</div><div><h3>Have your say</h3><p>reader {page_id}</p></div>"

    shared_hashes = set.intersection(
        *(
            {subtree.hash for subtree in parse_page(make_page(page_id)).subtrees}
            for page_id in (1, 2)
        )
    )
    assert main_text(make_page(3), shared_hashes, shared_hashes) == (
        f"Title 3\n{generate_text(3, 40)}\nstep 3",
        3,
    )


def test_subtree_hash_depends_on_structure_and_text():
    def hash_root(html):
        return parse_page(html).subtrees[-1].hash

    assert hash_root("<ul class=a><li>x<li>y</ul>") == hash_root(
        "<UL><li class=on> x </li><li>y</li></UL>"
    )
    assert (
        len(
            {
                hash_root(html)
                for html in ("<ul><li>x<li>y", "<ol><li>x<li>y", "<ul><li>y<li>x")
            }
        )
        == 3
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_removes_unmarked_boilerplate_only_on_hosts_where_it_repeats(
    spark, broadcast_bytes
):
    def make_page(page_id, *paragraphs):
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        return f"<div>Welcome</div><div>Offer {page_id % 3}</div><div>{body}<p>Thanks for reading</p></div>"

    def make_row(url, html, *expected_blocks):
        return url, html, "\n".join(expected_blocks)

    texts = [generate_text(seed, 30) for seed in range(24)]
    rows = [
        make_row(f"https://Big.example:8{n}/{n}", make_page(n, texts[n]), texts[n])
        for n in range(16)
    ]
    rows += [
        make_row(
            "http://big.example/q",
            make_page(n, texts[n], "A saying"),
            texts[n],
            "A saying",
        )
        for n in range(16, 20)
    ]
    rows += [
        make_row("http://big.example/copy", make_page(0, texts[20]), texts[20])
    ] * 4
    rows += [
        make_row(
            "http://mirror.example/",
            f"<div>Menu</div><article><p>{texts[21]}</article>",
            texts[21],
        )
    ] * 6
    all_blocks = "Welcome", "Offer 0", texts[22], "Thanks for reading"
    rows += [
        make_row(url, make_page(0, texts[22]), *all_blocks)
        for url in ("//a.test", None)
    ]
    rows += [make_row("http://big.example/", None), make_row("not a url", "")]
    pages = with_conflicting_columns(
        local_frame(spark, rows, "url string, html string, expected string"),
        "text host match count",
    )
    results = extract_main_text(
        pages.repartition(3), broadcast_bytes=broadcast_bytes
    ).collect()
    assert len(results) == len(rows)
    assert [row.text for row in results] == [row.expected for row in results]


def test_extracts_hosts_and_handles_empty_input(spark):
    urls = [
        ("HTTP://me@A.example:80/x", "a.example"),
        ("b.example?q=//c", "b.example"),
        ("/path", None),
        (None, None),
    ]
    assert_same_rows(
        local_frame(spark, urls, "url string, host string").select(
            "url", extract_host()
        ),
        urls,
    )
    empty_df = local_frame(spark, [], "url string, html string")
    assert (
        extract_main_text(empty_df).collect()
        == extract_main_text(empty_df, broadcast_bytes=-1).collect()
        == []
    )
