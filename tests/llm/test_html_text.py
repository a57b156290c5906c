"""Test main-text extraction on synthetic sites."""

import time
from collections import Counter

import pytest

from hostpulse.llm.html_blocks import PLAIN, extract_blocks
from hostpulse.llm.html_text import _assign_cohorts, extract_main_text
from tests.llm.corpus import pages, generate_text


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&lt;f&gt; &amp;amp; &#233;&nbsp;g",
            ["a bc d e", "<f> &amp; é g"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<div title="a>b">kept</div><nav><ul><li>x<li>y</nav>after',
            ["kept", "after"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar head">a<div id="topAd">b</div>c</div>',
            ["a", "c"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header>text<form>f</form>",
            ["title", "text"],
        ),
        (
            "<form><main><p>text</main>search</form><p hidden>no</p><p><a href=x>only a link</a>",
            ["text"],
        ),
        (
            "<div><p>text<h3>2 Comments</h3><p>first!</div></div></p><p>more <script>never closed",
            ["text", "more"],
        ),
        (
            "<article><h1>title</h1><article>comment</article>text</article><article>teaser",
            ["title", "text"],
        ),
        (
            '<div class="site-header">site</div><nav>unclosed<article><h1>title</h1>text',
            ["title", "text"],
        ),
    ],
)
def test_extracts_non_boilerplate_blocks(html, expected):
    assert [
        block.text for block in extract_blocks(html) if block.zone >= PLAIN
    ] == expected


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<div>x", "<script ", "<!--", "<div></p>"]
)
def test_malformed_pages_take_linear_time(unit):
    start = time.process_time()
    extract_blocks(unit * 50_000)
    assert time.process_time() - start < 5


def article(seed):
    return [
        generate_text(f"title {seed}", 5),
        generate_text(f"first {seed}", 40),
        generate_text(f"second {seed}", 25, "south"),
    ]


def make_non_semantic_page(site, blocks, notice=""):
    """Build a page in which no tag or class name distinguishes the template from the article."""
    body = "".join(f"<p>{text}</p>" for text in blocks)
    return f"<div>{generate_text(site, 9)}</div><div>Menu</div><div>{body}</div>{notice}<div>© {generate_text(site + '!', 12)}</div>"


@pytest.mark.parametrize("cohort_pages", [1_000, 16])
def test_removes_host_template_by_block_frequency_alone(spark, cohort_pages):
    rows, expected = [], []

    def add_page(page_id, url, html, blocks):
        rows.append((page_id, url, html))
        expected.append((page_id, url, "\n\n".join(blocks)))

    at_threshold = generate_text("on 30 pages", 10)
    below_threshold = generate_text("on 29 pages", 10)
    for n in range(100):
        blocks = article(min(n, 60)) + [below_threshold] * (30 <= n < 59)
        html = make_non_semantic_page(
            "big", blocks, f"<div>{at_threshold}</div>" * (n < 30)
        )
        add_page(
            n, f"https://{'BIG' if n % 2 else 'big'}.example:8080/{n}", html, blocks
        )
    for n, blocks in [
        (100, article(100)),
        (101, [generate_text("long", 60_000)]),
        (None, [generate_text("big", 9)]),
        (103, []),
    ]:
        add_page(
            n, "http://small.example/", make_non_semantic_page("small", blocks), blocks
        )
    for _ in range(2):
        add_page(
            104,
            "http://small.example/",
            make_non_semantic_page("small", article(104)),
            article(104),
        )
    for n in range(200, 210):
        blocks = article(n) + [generate_text("quoted", 20)] * (n % 2)
        html = f"<article>{make_non_semantic_page('marked', blocks)}</article><div>{generate_text(n, 9)}</div>"
        add_page(n, f"//user@marked.example/{n}", html, blocks)
        add_page(
            n + 100,
            "http://mirror.example/",
            f"<p>{below_threshold}",
            [below_threshold],
        )
        add_page(
            n + 200,
            [None, "no url"][n % 2],
            f"<p>{below_threshold}<p>{n}",
            [below_threshold, str(n)],
        )
    add_page(500, "http://empty.example/", None, [])
    add_page(501, "http://empty.example/", "<br>", [])
    add_page(None, None, "", [])
    result = extract_main_text(pages(spark, rows), cohort_pages=cohort_pages).collect()
    assert Counter(map(tuple, result)) == Counter(expected)


@pytest.mark.parametrize("cohort_pages", [1_000, 16])
def test_removes_section_template_regardless_of_host_size(spark, cohort_pages):
    rows, expected = [], {}

    def add_page(path, blocks, notice=""):
        expected[len(rows)] = "\n\n".join(blocks)
        rows.append(
            (
                len(rows),
                f"https://hot.example/{path}",
                make_non_semantic_page("hot", [*blocks, notice]),
            )
        )

    sections = {
        "en/news/{}": 40,
        "en/sport/2020/{}/story": 10,
        "de/story-{}/index.html": 12,
        "fr/{}/?to=/a/b": 20,
    }
    for path, num_pages in sections.items():
        for n in range(num_pages):
            add_page(path.format(n), article(len(rows)), generate_text(path, 14))
    for n in range(150):
        add_page(
            f"en/blog/{n}",
            article(len(rows)) + [generate_text("en/news/{}", 14)] * (n == 0),
        )
    for n in range(100):
        add_page(
            f"en/news/copy-{n}", article("reposted"), generate_text("en/news/{}", 14)
        )
    result = extract_main_text(pages(spark, rows), cohort_pages=cohort_pages).collect()
    assert (
        len(result) == len(rows)
        and sum(row.text != expected[row.page_id] for row in result) == 0
    )


def test_infers_untagged_article_from_element_enclosing_title(spark):
    quote = generate_text("quoted by two", 20)
    rows = []
    expected = {}
    for n in range(4):
        title, first, second = article(n)
        last = quote if n < 2 else generate_text(f"last {n}", 6)
        article_html = f'<div class="c2"><h1>{title}</h1><p>{first}<ul><li>{second}</ul><p>{last}<p>{generate_text("plug", 9)}</div>'
        siblings = (
            f'<div class="c1">{generate_text(f"advert {n}", 8)}</div>',
            f'<div class="c3"><p>{generate_text(f"reply {n}", 30)}',
        )
        rows.append((n, f"http://soup.example/{n}", article_html.join(siblings)))
        expected[n] = "\n\n".join([title, first, second, last])
    assert {
        row.page_id: row.text for row in extract_main_text(pages(spark, rows)).collect()
    } == expected


def test_distributes_duplicate_rows_across_cohorts(spark):
    rows = [(1, "http://hot.example/", "<p>again")] * 600 + [(None, None, None)] * 600
    sizes = [
        row["count"]
        for row in _assign_cohorts(pages(spark, rows), 20)
        .groupBy("host", "cohort")
        .count()
        .collect()
    ]
    assert sum(sizes) == 1_200 and max(sizes) <= 40


def test_no_pages(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
