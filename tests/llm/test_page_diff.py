import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import queries
from changeflow.llm.html_lines import Zone, parse_page
from changeflow.llm.page_diff import longest_common_subsequence, extract_main_text
from tests.llm.corpora import make_df, make_random_text, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
MARKUP_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<p",
    "<p>",
    "</p>",
    "<li>",
    "<b>",
    "<!--",
    "<script>",
    '="',
    "&#x",
    "a ",
]


def make_article(article_id):
    return f"Story {article_id}\n{make_random_text(30, article_id)}\n{make_random_text(12, article_id + 500)}"


def make_non_semantic_page(article_id, site="Gazette"):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    lines = [
        f"The {site}",
        "Home News Sport",
        *make_article(article_id).split("\n"),
        f"Write to the {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_page_texts(spark, rows):
    return collect_sorted_rows(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).select("page_id", "text")
    )


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(first, second):
    @cache
    def lcs_length(i, j):
        if i == len(first) or j == len(second):
            return 0
        length_with_match = 1 + lcs_length(i + 1, j + 1) if first[i] == second[j] else 0
        return max(length_with_match, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(first, second)
    second_iter = iter(second)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(first[index] in second_iter for index in indices)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_parse_page_tolerates_malformed_html(page):
    assert all(
        line.text == " ".join(line.text.split()) != "" for line in parse_page(page)[1]
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;\n <b>b</b>c&#33;<p><i>d<br>e &lt;p&gt; 1 < 2",
            "a & bc!|d|e <p> 1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c -->text',
            "text",
        ),
        (
            '<p title="a>b">kept<span class="ad">buy</span></p><div hidden>no</div>',
            "kept",
        ),
        (
            "<header>site</header><article><header><h1>h</h1></header>p</article>rest",
            "h|p",
        ),
        (
            '<div class="has-sidebar">p<aside>s</aside><form>f</form><div id=comments>c',
            "p",
        ),
        ('<main><p>p<div class="cookie-notice"><p>n</div><p>q</main>', "p|q"),
        (
            '<ul><li class="ad">x<li>y<li><a href="/">link</a></ul><p>see <a>this</a>',
            "y|see this",
        ),
    ],
)
def test_parse_page_extracts_content_lines(page, expected):
    lines = [line.text for line in parse_page(page)[1] if line.zone != Zone.FURNITURE]
    assert "|".join(lines) == expected


def test_diffing_removes_section_boilerplate_without_semantic_markup(spark):
    sections = ["https://a.test/news", "http://A.test:80/blog", "https://b.test/news"]
    rows = [
        (n, f"{sections[n % 3]}/{n}#top", make_non_semantic_page(n, f"S{n % 3}"))
        for n in range(45)
    ]
    assert extract_page_texts(spark, rows) == collect_sorted_rows(
        (n, make_article(n)) for n in range(45)
    )


def test_preserves_text_of_duplicate_pages_and_edge_case_rows(spark):
    urls = [
        "https://a.test/1",
        "https://a.test/1/?utm_source=x",
        "https://a.test/1-print",
    ]
    rows = [(1, url, make_non_semantic_page(1)) for url in [*urls, urls[0]]]
    rows += [
        (None, "https://a.test/0", make_non_semantic_page(0)),
        (2, "https://a.test/2", make_non_semantic_page(2)),
    ]
    rows += [
        (3, "https://a.test/3", None),
        (4, None, "<nav>menu</nav>no url"),
        (5, "alone", "<p>"),
    ]
    long_page_lines = [f"line {n}" for n in range(40_000)]
    rows += [
        (
            6,
            "https://a.test/6",
            f"<div>The Gazette</div><p>{'<p>'.join(long_page_lines)}",
        )
    ]
    expected = [(1, make_article(1))] * 4 + [
        (None, make_article(0)),
        (2, make_article(2)),
    ]
    expected += [(3, ""), (4, "no url"), (5, ""), (6, "\n".join(long_page_lines))]
    assert extract_page_texts(spark, rows) == collect_sorted_rows(expected)


def test_removes_shared_widgets_but_keeps_shared_sentences_in_articles(spark):
    page_template = (
        "<article><p>{}</p><p>Nobody was hurt.</p><div>Tell a friend</div></article>"
    )
    rows = [
        (n, f"https://a.test/{n}", page_template.format(make_random_text(20, n)))
        for n in range(3)
    ]
    assert extract_page_texts(spark, rows) == [
        (n, f"{make_random_text(20, n)}\nNobody was hurt.") for n in range(3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, []) == []


def test_query_returns_exact_article_text_for_each_page(spark, data_dir, corpus_sql):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", page.split("<article>")[1].split("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = corpus_sql(data_dir, "SELECT page_id, url, html FROM pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    result_df = queries.extract_page_text(spark, data_dir).drop("n_template_lines")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)
