"""All pages in this module, including reader comments, are synthetic test data."""

import re
from html import unescape
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendframe.llm.html_lines import read_page
from lendframe.llm.page_differencing import find_lcs_indices, extract_main_text
from lendframe.llm.queries import run_main_text
from tests.llm.corpus import generate_text
from tests.support.tables import multiset, make_df, read_rows

SCHEMA = (
    "page_id long, url string, html string, text string, host string, digest string"
)
LINES = st.lists(st.integers(0, 5), max_size=40)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for line in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if line == candidate else max(prev_row[i + 1], row[-1])
            )
    return row[-1]


def generate_story_lines(seed):
    return [" ".join(generate_text(12, (seed, n)).split()) for n in range(3)]


def make_unmarked_page(section, lines, stamp=""):
    """Build a page whose boilerplate cannot be identified from its markup alone."""
    blocks = [
        f"Welcome to {section}",
        "Quay Press",
        *lines,
        stamp,
        f"All of {section} is ours",
    ]
    return f"<title>{lines[0]}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(LINES, LINES)
def test_alignment_is_longest_common_subsequence(left, right):
    common = [left[i] for i in sorted(find_lcs_indices(left, right))]
    assert len(common) == lcs_length(common, right) == lcs_length(left, right)


@pytest.mark.parametrize(
    "html, expected",
    [
        ("plain &amp; simple, 1 < 2", ["plain & simple, 1 < 2"]),
        (
            "<P>a <B>b</B>c\n\t d<p>&lt;p&gt; &#233;&#x1F4D8;<br>e",
            ["a bc d", "<p> é📘", "e"],
        ),
        (
            "<p title='a > b'>x<script>t='</p>y'</script><!-- <p>z --><style>p{}</style>",
            ["x"],
        ),
        (
            "<header>Site</header><nav>Menu</nav><p>x<aside>More</aside><footer>End",
            ["x"],
        ),
        (
            "<div class='cookie-notice'>Accept</div><p>x<form>Search</form><p hidden>y",
            ["x"],
        ),
        (
            "<ul><li><a href=/a>Home</a><li><a href=/b>Up</a></ul><p>see <a href=c>x</a>",
            ["see x"],
        ),
        (
            "Out<article><header><h1>T</h1></header><p>x<button>Like</button></article>",
            ["T", "x"],
        ),
        (
            "<article><p>x<div id=comments><article><p>Nice</article></div><p>y",
            ["x", "y"],
        ),
        (
            "<article><p>x<div class=ad>Buy</div><ul><li>y<li><a href=z>z</a></ul>",
            ["x", "y", "z"],
        ),
        (
            "<form><div class=with-sidebar><article><p>Text</article></div></form>",
            ["Text"],
        ),
        (
            "</div></p>x<div>" + "<b>" * 20_000 + "y" + "</i>" * 20_000 + "<a href='",
            ["x", "y"],
        ),
        (
            "<div class='page has-sidebar'><div class=post-header>T</div><p>x",
            ["T", "x"],
        ),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<nav>Only a menu</nav><script>never closed", []),
        (
            "<div class=sidebar-left><h2 id=cookies>Cookies</h2><p>x</div>",
            ["Cookies", "x"],
        ),
        ("<form><p>One<p>Two</form>Wait", ["One", "Two", "Wait"]),
    ],
    ids=range(16),
)
def test_parses_html_into_lines(html, expected):
    assert [line.text for line in read_page(html).lines] == expected


def test_removes_lines_shared_with_nearest_pages(strained):
    cases = [
        (
            f"https://big.example/{section}/{n}",
            make_unmarked_page(section, lines),
            lines,
        )
        for section in ("news", "shop")
        for n in range(60)
        for lines in [generate_story_lines((section, n))]
    ]
    huge_page_lines = [f"line {n}" for n in range(20_000)]
    unpaired_lines = [
        "Welcome to x",
        "Quay Press",
        *generate_story_lines(0),
        "All of x is ours",
    ]
    cases += [
        cases[0],
        ("http://BIG.example:80/news/0?feed#top", *cases[0][1:]),
        (
            "https://big.example/news/huge",
            make_unmarked_page("news", huge_page_lines),
            huge_page_lines,
        ),
        (
            "https://alone.example/",
            make_unmarked_page("x", generate_story_lines(0)),
            unpaired_lines,
        ),
        (None, make_unmarked_page("x", generate_story_lines(0)), unpaired_lines),
        ("https://big.example/news/null", None, []),
        ("https://big.example/news/empty", "", []),
    ]
    for n in range(2):
        stamped_lines = [*unpaired_lines[:-1], f"Seen {n}", unpaired_lines[-1]]
        cases.append(
            (
                "https://twice.example/",
                make_unmarked_page("x", generate_story_lines(0), f"Seen {n}"),
                stamped_lines,
            )
        )
        quote_html = f"<article><h1>{generate_story_lines(n)[0]}</h1><p>Quoted</p><div>Print this</div></article>"
        cases.append(
            (
                f"https://quotes.example/{n}",
                quote_html,
                [generate_story_lines(n)[0], "Quoted"],
            )
        )

    pages_df = make_df(
        strained, SCHEMA, [(None, url, html, "a", "b", "c") for url, html, _ in cases]
    )
    result_df = extract_main_text(pages_df).select("url", "text", "host", "digest")
    assert multiset(result_df) == multiset(
        (url, "\n".join(lines), "b", "c") for url, _, lines in cases
    )


def test_extracts_exact_article_from_common_layouts(spark):
    article_template = "<h1>{0}</h1><p>{1}</p><p>{2}</p>"
    layouts = [
        f"<form><div>Quay Press</div>{article_template}<label>Search {{3}}</label></form>",
        f"<div class='content-sidebar-wrap'>{article_template}<div class='sidebar'>{{3}}</div></div>",
        f"<div class='sidebar-right'>{article_template}</div><div id='comment-list'><p>{{3}}</div>",
        f"<article class='post comments-enabled'>{article_template}</article>",
        "<article><h1>{0}</h1><p>{1}<section id='side-effects'><p>{2}</section></article>",
        f"<main>{article_template}</main><article><p>{{3}}</article>",
        f"<main>{article_template}<article><h2>{{3}}</h2></article></main>",
        f"<article>{article_template}<p>Subscribe to our newsletter for more stories like this.</article>",
        "<article><div><h1>{0}</h1><p>{1}</div><p>{2}<article>{3}</article></article><article>{3}",
        "<header><h1>{0}</h1><p>{3}</header><article><p>{1}<p>{2}</article>",
        f"<h1>Quay Press</h1><table><tr><td>Since 1901<td>{article_template}</table>",
    ]
    rows = [
        (
            n,
            f"//{host}.example/{n}",
            layout.format(*generate_story_lines(n), f"Aside {n}"),
        )
        for host, layout in enumerate(layouts)
        for n in range(3 * host, 3 * host + 3)
    ]
    result_df = extract_main_text(make_df(spark, SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert multiset(result_df) == multiset(
        (n, "\n".join(generate_story_lines(n))) for n, *_ in rows
    )


def test_keeps_short_lines_not_shared_with_neighbours(spark):
    layout = (
        "<div><h1>{}</h1><p>{}<p>{}</div><ul><li>{}<li>{}</ul><div>Quay Press</div>"
    )
    lines = [[*generate_story_lines(n), f"{n} eggs", str(n) * 39] for n in range(3)]
    rows = [(n, f"//a.example/{n}", layout.format(*lines[n])) for n in range(3)]
    result_df = extract_main_text(make_df(spark, SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert multiset(result_df) == multiset(enumerate(map("\n".join, lines)))


def test_keeps_widely_quoted_paragraph_shared_by_three_neighbours(spark):
    lines = [
        generate_story_lines(n) + ["To be or not to be."] * (n < 3 or n % 4 == 0)
        for n in range(30)
    ]
    rows = [
        (n, f"//a.example/{n:02}", "<article><p>" + "<p>".join(lines[n]))
        for n in range(30)
    ]
    result_df = extract_main_text(make_df(spark, SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert multiset(result_df) == multiset(enumerate(map("\n".join, lines)))


def test_page_pairing_matches_reference_implementation(strained):
    rng, pages = Random(0), []
    for n in range(200):
        folders = rng.choices("abc", k=rng.randrange(4))
        lines = [f"Page {n}", *(f"Box {box}" for box in range(8) if rng.random() < 0.7)]
        pages.append(
            (rng.choice("xxxyz"), "/".join([*folders, str(n)]), folders, lines)
        )
    pages.sort()

    def reference_text(i):
        host, _, folders, lines = pages[i]
        neighbours = [
            n
            for n in (i - 1, i + 1, i - 2, i + 2)
            if 0 <= n < 200 and pages[n][0] == host
        ]
        depths = {n: len(commonprefix([folders, pages[n][2]])) for n in neighbours}
        paired_pages = [
            pages[n][3] for n in neighbours if depths[n] == max(depths.values())
        ][:2]
        return "\n".join(
            line for line in lines if not all(line in other for other in paired_pages)
        )

    rows = [
        (i, f"//{host}.example/{path}", "<br>".join(lines))
        for i, (host, path, _, lines) in enumerate(pages)
    ]
    result_df = extract_main_text(make_df(strained, SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert multiset(result_df) == multiset((i, reference_text(i)) for i in range(200))


def test_keeps_both_sections_of_split_article(spark):
    layouts = [
        ("<main><section>{0}</section><section><p>{1}<p>{2}</section></main>", "Salt"),
        ("<main><div>{0}</div><ul><li>{1}<li>{2}</ul></main>", "Salt"),
        ("<section>{0}</section><section><p>{1}<p>{2}</section>", "Salt"),
        (
            "<div><div>{0}</div><div><p>{1}<p>{2}</div></div><aside>More</aside>",
            "It ends well.",
        ),
        ("<div>{0}</div><div>{1}<br>{2}</div>", "and so on " * 5 + "without a stop"),
    ]
    first_section = "<h1>{}</h1><p>{}<p>{}".format(*generate_story_lines(0))
    rows = [
        (n, f"//{n}.example/", layout.format(first_section, line, "Fin"))
        for n, (layout, line) in enumerate(layouts)
    ]
    result_df = extract_main_text(make_df(spark, SCHEMA, rows)).select(
        "page_id", "text"
    )
    expected = (
        "\n".join([*generate_story_lines(0), line, "Fin"]) for _, line in layouts
    )
    assert multiset(result_df) == multiset(enumerate(expected))


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, SCHEMA, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        lines = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    assert multiset(run_main_text(spark, sample_dir)) == multiset(
        (
            page["page_id"],
            page["url"],
            extract_article(page["html"]),
            len(extract_article(page["html"])),
        )
        for page in read_rows(sample_dir, "pages")
    )
