"""Main-text extraction on sites whose articles are known. All pages are made up for the tests."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from pagemill.llm.boilerplate import extract_main_texts, build_suffix_array
from pagemill.llm.html_blocks import parse_blocks
from pagemill.llm.queries import page_main_texts
from pagemill.session import sql_settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, read_rows, with_conflicting_columns


def page_table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_texts(spark, pages, **options):
    """Return the main text of each (host, html) pair, in input order."""
    pages_df = page_table(
        spark, [(i, f"http://{host}/{i}", page) for i, (host, page) in enumerate(pages)]
    )
    return [
        text
        for *_, text in sorted(collect_rows(extract_main_texts(pages_df, **options)))
    ]


def make_html_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(-1, 1), max_size=40), st.integers(1, 50))
def test_suffix_array_matches_naive_sort(tokens, depth):
    order, differs_from_previous = build_suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tokens[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert differs_from_previous.tolist() == [
        prefix != prev for prefix, prev in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<P>a\n <b>b</b>c<br>d<p>&lt;e&gt; &amp;amp; &#x1F600;&nbsp;&copy</P>",
            ["a bc d", "<e> &amp; 😀 ©"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a > b" data-x=it\'s>a < b, 1<2</p></div></span>c',
            ["a < b, 1<2", "c"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            '<p hidden>a</p><p style="display: none">b</p><svg/>c<select><option>d</select>',
            ["c"],
        ),
        ('<p>a <span class="ad">b</span> c<p>d <a href="', ["a c", "d"]),
        ("a<script>never closed <p>b", ["a"]),
        (f"&#{'9' * 5000};" + "<div>" * 50_000 + "deep", ["\ufffd", "deep"]),
    ],
    ids=range(8),
)
def test_html_parsing_matches_browser_behavior(page, texts):
    assert parse_blocks(page).texts == texts


@pytest.mark.parametrize("part_bytes", [1, 1 << 30])
def test_detects_template_by_repetition_regardless_of_partitioning(spark, part_bytes):
    """The markup does not distinguish articles from boilerplate. The offer appears on exactly 20% of the pages."""
    rng, pages, expected = random.Random(1), [], []
    for host, num_pages in [("large.example", 400), ("small.example", 20)]:
        menu, legal, offer, quote, promo = (generate_text(rng, 12) for _ in range(5))
        for i in range(num_pages):
            article = [f"{i} {generate_text(rng, 30)} {i}" for _ in range(3)]
            article[1:1] = [quote] * (1 <= i < num_pages // 5)
            body = [f"{article[0]} {promo}", *article[1:]]
            pages.append(
                (
                    host,
                    make_html_paragraphs(
                        *menu.split(), *[offer] * (i % 5 == 0), *body, f"{legal} {i}"
                    ),
                )
            )
            expected.append("\n\n".join(article))
    pages.append(("other.example", make_html_paragraphs(legal, menu)))
    assert extract_texts(spark, pages, part_bytes=part_bytes) == [
        *expected,
        f"{legal}\n\n{menu}",
    ]


@pytest.mark.parametrize("has_ids", [True, False])
def test_skewed_host_is_split_across_partitions_without_broadcast(spark, has_ids):
    pages_df = page_table(
        spark,
        [
            (n if has_ids else None, "http://hot.example/", f"<p>{n}")
            for n in range(2000)
        ],
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, conf):
        row_counts = collect_rows(
            extract_main_texts(pages_df, part_bytes=1)
            .groupBy(spark_partition_id())
            .count()
        )
    assert max(count for _, count in row_counts) < 1000


def test_keeps_duplicated_articles_and_removes_template(spark):
    rng = random.Random(2)
    banner = generate_text(rng, 15)
    duplicate = generate_text(rng, 60)
    unique = [generate_text(rng, 60) for _ in range(3)]
    plain = [
        ("bare.example", make_html_paragraphs(text, banner))
        for text in [duplicate, duplicate, *unique]
    ]
    tagged = [
        ("marked.example", f"<article>{make_html_paragraphs(banner, text)}</article>")
        for text in [duplicate, duplicate, *unique]
    ]
    mirror = [("mirror.example", make_html_paragraphs(duplicate))] * 6
    assert (
        extract_texts(spark, plain + tagged + mirror)
        == [duplicate, duplicate, *unique] * 2 + [duplicate] * 6
    )


def test_detects_non_repeating_boilerplate_by_markup(spark):
    rng = random.Random(3)
    paragraphs = [generate_text(rng, 40) for _ in range(3)]
    body = make_html_paragraphs(*paragraphs)
    layouts = [
        f"<header>~</header><nav>~</nav><article><header><h1>Title</h1>~</header>{body}<aside>~</aside>"
        "<div class='share-bar'>~</div><footer>~</footer></article><p>~</p><form><label>~</label></form>",
        f"<div id=cookie-notice>~</div><div class='page has-sidebar'><main><h1>Title</h1>{body}</main></div>"
        "<section id=comments><article><p>~</p><p>~</p></article></section><div role=contentinfo>~</div>",
        f"<div class=a><a href=/>~</a> | <a href=/b>~</a></div><h1>Title</h1><div class=b>{body}</div>"
        "<div class=c><p>~</p></div>",
        f"<div class=a><div class=post-header></div><h1>Title</h1>{body}</div>"
        + "<div class=c><p>~</p></div>" * 20,
        f"<div class=site-header>~</div><div class=post-header><h1>Title</h1></div><div>{body}</div>",
        f"<form><div>~</div><article><h1>Title</h1>{body}</article></form>",
    ]
    pages = [
        (f"{n}.example", re.sub("~", lambda _: generate_text(rng, 9), layout))
        for n, layout in enumerate(layouts)
    ]
    assert extract_texts(spark, pages) == ["\n\n".join(["Title", *paragraphs])] * len(
        layouts
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    long_text = generate_text(random.Random(4), 400_000)
    rows = [(1, None, "<p>a"), (1, None, "<p>a"), (None, "", None), (2, "x", "")]
    rows += [(3, "x://y", "<nav>b"), (4, "z", long_text)]
    df = with_conflicting_columns(
        page_table(spark, rows), "host", "part", "key", "text", "lines"
    )
    assert_same_rows(
        extract_main_texts(df),
        [
            (*row[:2], text)
            for row, text in zip(rows, ["a", "a", "", "", "", long_text])
        ],
    )
    assert extract_main_texts(df.limit(0)).collect() == []
    duplicate_rows = [(5, "x://y", long_text[:400].strip())] * 100
    assert_same_rows(
        extract_main_texts(page_table(spark, duplicate_rows), part_bytes=1),
        duplicate_rows,
    )


def test_query_extracts_articles_and_parses_each_page_once(spark, datasets, capsys):
    def extract_article(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_rows(datasets["sample"], "pages")
    ]
    result_df = page_main_texts(spark, datasets["sample"])
    assert_same_rows(result_df, [(*row, len(row[2])) for row in expected])
    result_df.explain()
    assert (
        capsys.readouterr().out.partition("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )
