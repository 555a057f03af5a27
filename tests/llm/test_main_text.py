import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from larder.llm import queries
from larder.llm.main_text import extract_article_text, count_subtrees, extract_main_text
from larder.llm.page_tree import Page
from larder.sources.tables import create_small_df
from tests.llm.support import collect_by_id, generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
LONG_TEXT = generate_text(1, 60)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a &amp;\n <b>b</b>c&#233;&nbsp;d<p>e<br>f", "a & bcé d\ne\nf"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        (
            "<nav>n</nav><header><h1>Site</h1></header><article><p>a</article><footer>f",
            "a",
        ),
        (
            "<article><header><h1>T</h1><p>b</header><p>a<aside>s</aside><form>f</form>",
            "T\nb\na",
        ),
        (
            f"<article><h1>T</h1><p>a</article><div id=userComments><article><p>{LONG_TEXT}",
            "T\na",
        ),
        (
            f"<form><div class='with-sidebar'><h1>T</h1><p>{LONG_TEXT}</div></form>",
            f"T\n{LONG_TEXT}",
        ),
        (
            "<article><p>a<span class=ad>buy</span> b<p hidden>h<p style='display: none'>i",
            "a b",
        ),
        (
            "<article><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            f"<main><section><h1>T</h1><p>{LONG_TEXT}</section><section><p>b</section></main>",
            f"T\n{LONG_TEXT}\nb",
        ),
        ("<b><p>a</b> b</p></div></span><![bad[ x ]]>", "a b"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
        (
            f"<article class=has-comments><h1>T</h1><p>a</article><div><p>{LONG_TEXT}",
            "T\na",
        ),
        (
            f"<div class=c1><h1>T</h1><p>{LONG_TEXT}</div><div class=c2><p>{LONG_TEXT}!</div>",
            f"T\n{LONG_TEXT}",
        ),
        (
            "<P title='a>b' CLASS=x>1 < 2 <svg/><script src=s />&#" + "9" * 5000,
            "1 < 2 \ufffd",
        ),
        ("<p>a" + "<a b='<!-- <script " * 50_000, "a"),
    ],
    ids=range(16),
)
def test_extracts_article_text_from_markup(markup, expected):
    assert extract_article_text(Page(markup)) == expected


def test_removes_unmarked_boilerplate_by_per_host_frequency(spark):
    notice = generate_text(100, 40)
    motto = "Our own motto."

    def make_page(n):
        motto_html = f"<p>{motto}" * (n < 3)
        teaser = f"<div><div>{generate_text(200 + n % 2, 9)}</div></div>"
        article = f"<h1>Title {n}</h1><p>{generate_text(n, 30)}<p>{notice}</p>{motto_html}</p>"
        return f"<div>{article}{teaser}</div>"

    rows = [(n, f"https://Site.example/{n}", make_page(n)) for n in range(10)]
    rows += [(20, "http://other.example:80/", make_page(20))]
    rows += [(30 + n, f"http://copies.example/{n}", make_page(30)) for n in range(9)]
    actual = collect_by_id(
        extract_main_text(create_small_df(spark, rows, SCHEMA)), "page_id"
    )
    assert actual[0].text == f"Title 0\n{generate_text(0, 30)}\n{motto}"
    assert actual[9].text == f"Title 9\n{generate_text(9, 30)}"
    assert notice in actual[20].text and notice in actual[35].text


def make_edge_case_article(n):
    markup = (
        f"<header><h1>Title {n}</h1><p>Lead {n}</header><p>{generate_text(n, 30)}"
        f'<p>closed at <span class="share-price">41.{n}</span> <x-day>today</x-day> too'
        f'<h2 id="social-policy">Policy {n}</h2><h2 id="comments">Comments {n}</h2>'
        f'<div class="menu-costs">Costs {n}</div><div class="share-buttons">Share {n}</div>'
        f'<section id="related-work"><h2>Work {n}</h2><p>Others {n}</section>'
    )
    lines = [
        f"Title {n}",
        f"Lead {n}",
        generate_text(n, 30),
        f"closed at 41.{n} today too",
    ]
    lines += [
        f"{name} {n}" for name in ("Policy", "Comments", "Costs", "Work", "Others")
    ]
    return f"<article>{markup}</article>", "\n".join(lines)


def test_partial_class_or_id_match_does_not_remove_article_text(spark):
    rows = [
        (n, "//one.example" if n else None, make_edge_case_article(n)[0])
        for n in range(9)
    ]
    actual = collect_by_id(
        extract_main_text(create_small_df(spark, rows, SCHEMA)), "page_id"
    )
    assert [actual[n].text for n in range(9)] == [
        make_edge_case_article(n)[1] for n in range(9)
    ]


def make_unique_page(n, wrapper="body"):
    """Build a page with unique text and no tags, classes or IDs that identify boilerplate."""
    links = "".join(
        f"<li><a href=/>{generate_text(n * 9 + k, 2)}</a>" for k in range(3 + n % 4)
    )
    text = f"<h1>Title {n}</h1><p>{generate_text(n, 60)}</p><ul>{links}</ul><ol><li>Step {n}</ol>"
    if wrapper == "article":
        return f"<article>{text}</article>"
    return f"<body><ul><li>Menu {n}<li>Item {n}</ul><div>Buy {n}</div>{text}<div>Imprint {n}</div>"


@pytest.mark.parametrize("wrapper", ["body", "article"])
def test_removes_unmarked_boilerplate_with_varying_text_by_structure(spark, wrapper):
    rows = [
        (n, f"//{'many' if n else 'lone'}.example", make_unique_page(n, wrapper))
        for n in range(9)
    ]
    actual = collect_by_id(
        extract_main_text(create_small_df(spark, rows, SCHEMA)), "page_id"
    )
    is_clean = [
        actual[n].text == f"Title {n}\n{generate_text(n, 60)}\nStep {n}"
        for n in range(9)
    ]
    assert is_clean == [False] + [True] * 8


def test_subtree_counts_match_brute_force(spark):
    def make_markup(n):
        return (
            make_edge_case_article(n)[0]
            if n % 5 == 0
            else make_unique_page(n) + f"<p>Notice {n % 3}"
        )

    rows = [(n, f"//h{n % 7 // 3}", make_markup(n % 40)) for n in range(120)]
    expected = Counter()
    for url, page in {(url, html) for _, url, html in rows}:
        parsed = Page(page)
        hashes = {node.digest for node in [*parsed.blocks, *parsed.elements]}
        expected.update(
            (url[2:], h) for h in {-1, *hashes, *(e.shape for e in parsed.elements)}
        )
    counts = count_subtrees(create_small_df(spark, rows, SCHEMA)).collect()
    assert {(row.host, row.subtree): row["count"] for row in counts} == expected


def test_sample_without_semantic_markup_requires_template_detection(spark, sample):
    pages = spark.read.parquet(f"{sample}/pages.parquet")
    stripped_html_expr = "regexp_replace(html, '</?article>| class=.ad.', '')"
    unmarked = pages.selectExpr(
        "page_id",
        "'//one' AS url",
        f"regexp_replace({stripped_html_expr}, '(</?)(nav|footer)>', '$1div>') AS html",
    )
    articles = extract_main_text(pages).select("page_id", "text")

    def compute_accuracy(min_pages):
        matched = extract_main_text(unmarked, min_pages).join(
            articles, ["page_id", "text"]
        )
        return matched.count() / pages.count()

    assert (
        compute_accuracy(min_pages=3) > 0.98
        and compute_accuracy(min_pages=10**9) < 0.02
    )


def test_near_duplicate_articles_are_not_treated_as_boilerplate(spark):
    rows = [
        (n, "http://a.example/", f"<article><h1>T</h1><p>{LONG_TEXT}<p>visit {n}")
        for n in range(8)
    ]
    actual = collect_by_id(
        extract_main_text(create_small_df(spark, rows, SCHEMA)), "page_id"
    )
    assert actual[3].text == f"T\n{LONG_TEXT}\nvisit 3"


def test_sample_extraction_matches_article_text(spark, sample):
    actual = collect_by_id(queries.page_articles(spark, sample), "page_id")
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("<b>|<br>", "", article))
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert (actual[page["page_id"]].text, actual[page["page_id"]].n_chars) == (
            expected,
            len(expected),
        )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(2, 200_000)
    rows = [
        (1, None, "<p>\U0001f600"),
        (2, "no url", None),
        (None, "//h", ""),
        *[(4, "//h", long_text)] * 2,
    ]
    pages = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "text", "recurring"
    )
    result = extract_main_text(pages)
    assert result.columns[-3:] == ["recurring", "text", "n_chars"]
    assert sorted((r.n_chars, r.host) for r in result.collect()) == [
        (n, "own") for n in (0, 0, 1, *[len(long_text)] * 2)
    ]
    assert extract_main_text(create_small_df(spark, [], SCHEMA)).count() == 0
