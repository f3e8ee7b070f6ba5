"""Tests for HTML text extraction. All pages and hosts are synthetic."""

from collections import Counter

import pytest

from arrears.llm.dom import parse_blocks
from arrears.llm.html_extraction import extract_text, build_style_tree
from tests.frames import make_df, collect_rows
from tests.llm.made_up import generate_text, with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows).repartition(2)
    )


def make_templated_page(page_id):
    """Return a page's HTML and article text. Nothing in the markup distinguishes the article from the boilerplate."""
    article = [
        generate_text(page_id * 10 + i, 8 + 20 * i) for i in range(2 + page_id % 3)
    ]
    html = (
        "<div><div>Home World Sport Weather</div>"
        f"<div><h1>{article[0]}</h1>{''.join(f'<p>{paragraph}' for paragraph in article[1:])}"
        "<div>Tell a friend about it</div></div>"
        f"<div>Printed by the Example Gazette, all rights reserved, page {page_id}</div></div>"
    )
    return html, " ".join(article)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c&amp;d&#233;<br>e<P>f", ["ab c&dé", "e", "f"]),
        (
            "<script>var t='</p>'</script><style>p{}</style><!-- <p>no --><title>no</title>yes",
            ["yes"],
        ),
        (
            '<div title="a>b">1 < 2 &lt;p&gt;</div></span></div>after<a href="cut',
            ["1 < 2 <p>", "after"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=["inline", "unseen", "broken", "unclosed", "deep"],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [" ".join(block.words) for block in parse_blocks(html, 0)[1]] == blocks


@pytest.mark.parametrize("large", [False, True])
def test_removes_templates_by_entropy_and_boilerplate_by_markup(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    semantic_html = (
        "<body class='has-sidebar'><header>h</header><nav>n</nav><div class='top-ad'>a</div>"
        "<div id=cookie-notice>c</div>"
        "<article><header><h1>Title</h1></header><p>One <a href=x>link</a><button>b</button> on<p hidden>x</p>"
        "<section class=comments><article>r</article></section></article><aside>s</aside><form>f</form><footer>f"
    )
    cases = [
        (
            n,
            f"https://{'Gazette' if n % 2 else 'gazette'}.example:80/{n}",
            *make_templated_page(n),
        )
        for n in range(30)
    ]
    cases += [
        (
            100,
            "http://copies.example/",
            "<div>Same on every page</div>",
            "Same on every page",
        )
    ] * 8
    cases += [
        (
            101,
            "http://other.example/",
            "<div><div>Home World Sport Weather</div>Own",
            "Home World Sport Weather Own",
        ),
        (102, "http://single.example/", semantic_html, "Title One link on"),
        (
            103,
            None,
            "<div><a>Home</a> | <a>News</a></div><p>" + generate_text(1, 100_000),
            generate_text(1, 100_000),
        ),
        (None, "no host", "", ""),
        (105, "https://gazette.example/", None, ""),
        (106, "http://deep.example/", "<div>" * 500 + "deep", "deep"),
    ]
    actual = collect_rows(
        extract_text(make_pages_df(spark, [case[:3] for case in cases]))
    )
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


@pytest.mark.parametrize("large", [False, True])
def test_removes_template_specific_to_small_section_of_large_host(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    template = "<div class=chess><div>Openings Endgames Puzzles</div><div><p>{}</div><div>Run by the club</div></div>"
    texts = {n: generate_text(n, 30) for n in range(5_000)}
    rows = [
        (n, f"//site.example/{n}", (template if n < 8 else "<p>{}").format(text))
        for n, text in texts.items()
    ]
    assert sorted(
        collect_rows(extract_text(make_pages_df(spark, rows)), "page_id", "text")
    ) == list(texts.items())


def test_importance_reflects_word_and_layout_entropy(spark):
    pages = [f"<h1>Same</h1><p>{'<b>' * (n % 2)}own{n}" for n in range(4)]
    tree_df = build_style_tree(
        make_pages_df(
            spark, [(n, "//site.example", html) for n, html in enumerate(pages)]
        )
    )
    # With four pages, a feature scores 1/4 if it appears on all of them, 5/8 on two, and 1 on a single page.
    expected = [(4, 0.25, 0.25, 0.25), (4, 0.25, None, 0.925), (4, 0.625, 1, 0.9625)]
    actual = collect_rows(
        tree_df.orderBy("importance"), "pages", "presentation", "content", "importance"
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_empty_input_returns_no_texts(spark):
    assert collect_rows(extract_text(make_pages_df(spark, []))) == []
