"""Tests for HTML main-text extraction. All pages, hosts and user comments are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.html_extraction import extract_main_text, extract_host
from matinee.llm.kernels.markup import extract_candidate_blocks
from matinee.llm.kernels.suffix_array import find_repeated_suffixes
from tests.builders import make_df, rows_of
from tests.llm.corpora import sort_rows, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
FULLY_KEPT_BLOCKS = ["all this", "is", "kept"]


def article(seed):
    return [
        prose((seed, "title"), 5),
        prose((seed, "first"), 60),
        prose((seed, "short"), 4),
        prose((seed, "last"), 40),
    ]


def paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


def make_non_semantic_page(blocks, seed):
    """Build a page of plain divs, with no semantic markup to distinguish content from boilerplate."""
    ad_text = prose(("advert", seed % 3), 12)
    legal_text = prose("legal", 80)
    parts = [
        "Home",
        "Latest news",
        ad_text,
        *blocks[:2],
        "Advertisement",
        *blocks[2:],
        f"{legal_text} page {seed}",
    ]
    return "".join(f"<div>{part}</div>" for part in parts)


def extract_texts(spark, pages, **options):
    rows = [
        (page_id, f"https://site.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    return [
        text
        for _, text in rows_of(
            extract_main_text(make_df(spark, PAGES_SCHEMA, rows), **options),
            "page_id",
            "text",
        )
    ]


@pytest.mark.parametrize("depth", [2, 5, 8])
def test_suffix_array_contains_exactly_the_repeated_ngrams_in_sorted_order(depth):
    token_ids = random.Random(depth).choices(range(3), k=2000)
    ngrams = {
        i: tuple(token_ids[i : i + depth]) for i in range(len(token_ids) - depth + 1)
    }
    ngram_counts = Counter(ngrams.values())
    suffixes, bounds = find_repeated_suffixes(np.array(token_ids), depth)
    assert list(suffixes) == sorted(
        (i for i in ngrams if ngram_counts[ngrams[i]] > 1), key=ngrams.get
    )
    assert list(np.diff(bounds)) == [
        count for _, count in sorted(ngram_counts.items()) if count > 1
    ]


@pytest.mark.parametrize("group_pages", [50, 500])
def test_detects_template_from_repetition_with_or_without_host_split(
    spark, group_pages
):
    actual = extract_texts(
        spark,
        [make_non_semantic_page(article(n), n) for n in range(200)],
        group_pages=group_pages,
    )
    assert actual == ["\n\n".join(article(n)) for n in range(200)]


def test_split_host_computes_frequencies_over_all_distinct_pages(spark):
    # Each passage appears on 7 to 13 of the 1,000 distinct pages, straddling the 1% threshold of 10 pages.
    passage_frequencies = [n_pages for n_pages in range(7, 14) for _ in range(n_pages)]
    extra_blocks = [
        [prose(("passage", n_pages), 12)] for n_pages in passage_frequencies
    ] + [[]] * (1000 - len(passage_frequencies))
    pages = [
        make_non_semantic_page([*article(n), *extra], n)
        for n, extra in enumerate(extra_blocks)
    ]
    n_below_threshold = sum(n_pages < 10 for n_pages in passage_frequencies)
    expected = [
        "\n\n".join([*article(n), *extra * (n < n_below_threshold)])
        for n, extra in enumerate(extra_blocks)
    ]
    for group_pages in (400, 2000):
        assert (
            extract_texts(spark, pages + pages[:1] * 500, group_pages=group_pages)
            == expected + expected[:1] * 500
        )


@pytest.mark.parametrize(
    ("copied", "text"), [(None, ""), ("<p>Page not found", "Page not found")]
)
def test_heavily_duplicated_page_does_not_affect_other_pages(spark, copied, text):
    pages = [
        paragraphs([*article(n), prose(("advert", n // 2), 12)]) for n in range(40)
    ]
    baseline = extract_texts(spark, pages)
    assert baseline == ["\n\n".join(article(n)) for n in range(40)]
    assert extract_texts(spark, pages + [copied] * 5000) == baseline + [text] * 5000


def test_result_is_independent_of_group_size(spark):
    rng = random.Random(0)
    passages = [prose(("passage", n), rng.randint(1, 20)) for n in range(200)]
    pages = [
        paragraphs([rng.choice(passages), *article(n), rng.choice(passages)])
        for n in range(450)
    ]
    baseline = extract_texts(spark, pages)
    for group_pages in (2, 60, 250):
        assert extract_texts(spark, pages, group_pages=group_pages) == baseline


def test_removes_template_from_every_page_when_host_exceeds_one_suffix_array(spark):
    unique_texts = [" ".join(f"{n}x{i:0100}" for i in range(9000)) for n in range(11)]
    actual = extract_texts(
        spark,
        [
            f"<article>{paragraphs([text, 'Please support our work'])}</article>"
            for text in unique_texts
        ],
    )
    assert [len(text) for text in actual] == [len(text) for text in unique_texts]


def test_split_host_is_parsed_once_and_handles_empty_groups_and_pages(spark):
    rows = [
        (n, "https://site.example/", page)
        for n, page in enumerate([None, "", "<p>a", "<p>a", "<p>b"] * 2)
    ]
    texts_df = extract_main_text(make_df(spark, PAGES_SCHEMA, rows), group_pages=1)
    assert [row.text for row in sorted(texts_df.collect())] == [
        "",
        "",
        "a",
        "a",
        "b",
    ] * 2
    final_plan = (
        texts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("replace_html_by_blocks") <= 2


def test_duplicate_articles_are_not_removed_as_boilerplate(spark):
    seeds = [0, 0, 0, *range(1, 10)]
    pages = [make_non_semantic_page(article(seed), i) for i, seed in enumerate(seeds)]
    assert extract_texts(spark, [*pages, *[pages[-1]] * 30]) == [
        "\n\n".join(article(seed)) for seed in [*seeds, *[9] * 30]
    ]


def test_keeps_near_duplicate_articles_without_semantic_markup(spark):
    page_blocks = [[*article(0), f"views {count}"] for count in range(4)]
    assert extract_texts(spark, map(paragraphs, page_blocks)) == [
        "\n\n".join(blocks) for blocks in page_blocks
    ]


def test_unsplit_host_matches_brute_force_ngram_counts(spark):
    rng = random.Random(3)
    passages = [[f"p{passage}w{word}" for word in range(30)] for passage in range(4)]

    def make_block(prefix):
        shared_words = rng.choice(passages)[rng.randrange(10) : rng.randrange(20, 31)]
        return (
            [f"{prefix}a{word}" for word in range(rng.randrange(4, 14))]
            + shared_words
            + [f"{prefix}z"]
        )

    pages = [
        [
            [f"own{n}w{word}" for word in range(200)],
            *(make_block(f"{n}b{i}") for i in range(4)),
        ]
        for n in range(25)
    ]
    ngrams = [
        [[tuple(words[i : i + 8]) for i in range(len(words) - 7)] for words in page]
        for page in pages
    ]
    page_counts = Counter(ngram for page in ngrams for ngram in set(sum(page, [])))

    def should_keep(words, block_ngrams):
        covered_words = {
            word
            for ngram in block_ngrams
            if page_counts[ngram] >= 0.6 * len(pages)
            for word in ngram
        }
        return 2 * len(covered_words) <= len(words)

    expected_blocks = [
        [
            " ".join(words)
            for words, block_ngrams in zip(*page)
            if should_keep(words, block_ngrams)
        ]
        for page in zip(pages, ngrams)
    ]
    assert 35 < sum(map(len, expected_blocks)) < 115
    html_pages = [
        f"<article>{paragraphs(map(' '.join, page))}</article>" for page in pages
    ]
    assert extract_texts(spark, html_pages) == [
        "\n\n".join(blocks) for blocks in expected_blocks
    ]


def test_removes_blocks_inside_article_tag_only_if_shared_by_most_pages(spark):
    quotation = prose("quotation", 20)
    boilerplate = "Please support our work"
    page_blocks = [[*article(n), *[quotation] * (n < 4)] for n in range(10)]
    actual = extract_texts(
        spark,
        [
            f"<article>{paragraphs([*blocks, boilerplate])}</article>"
            for blocks in page_blocks
        ],
    )
    assert actual == ["\n\n".join(blocks) for blocks in page_blocks]


def test_keeps_text_repeated_only_across_hosts(spark):
    rows = [
        (n, f"https://site{n}.example/", paragraphs([*article(n), prose("shared", 20)]))
        for n in range(6)
    ]
    assert (
        rows_of(
            extract_main_text(make_df(spark, PAGES_SCHEMA, rows)), "n_blocks_removed"
        )
        == [(0,)] * 6
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;p&gt;\n\t c<br>d<b>e</b>f 1 < 2",
            ["a & b é😀 <p> c def 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            ["kept"],
        ),
        (
            "<ul><li>1<li>2</ul><table><tr><td>3<td>4</table></div>5",
            ["1", "2", "3", "4", "5"],
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>kept<aside>s</aside><form>f</form><footer>c",
            ["kept"],
        ),
        (
            '<div class="cookie-notice">n</div><p class=ad>a<p>kept<div id="userComments">c',
            ["kept"],
        ),
        ("<p>kept <button>x</button>too", ["kept too"]),
        (
            '<p hidden>h</p><p style="display: none">h</p><div role="navigation">m</div><p class="shadow">kept',
            ["kept"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Contact</a></div><p>see <a>this</a> page',
            ["see this page"],
        ),
        (
            "<p>out</p><article><header><h1>T</h1>by me</header>kept<article>reply</article></article>",
            ["T", "kept"],
        ),
        (
            '<form><div class="with-sidebar"><article><h1>Title</h1>kept</article><article>teaser',
            ["Title", "kept"],
        ),
        (
            '<div class="has-sidebar"><h1>Title</h1>kept text<div class="sidebar">s</div></div>',
            ["Title", "kept text"],
        ),
        ('<div class="ad">never closed<main>kept</main>', ["kept"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;",
            ["\N{REPLACEMENT CHARACTER}A"],
            id="endless numbers",
        ),
        (
            '<article><h1>T</h1><div class="article-body no-ads"><p>kept</div></article>',
            ["T", "kept"],
        ),
        (
            '<article><h1>T</h1>lead<div class="entry-content has-share-buttons">kept',
            ["T", "lead", "kept"],
        ),
        (
            '<article><h1>T</h1><div class="share-wrapper">kept text<div class="ad">a',
            ["T", "kept text"],
        ),
        (
            '<article class="post category-social"><h2>T</h2><p>kept</article>',
            ["T", "kept"],
        ),
        (
            '<article class="sponsored"><h2>T</h2><p>kept</article><article class="promo">x</article>',
            ["T", "kept"],
        ),
        (
            '<article><p>all this<section id="discussion">is</section><section id="related-work">kept',
            FULLY_KEPT_BLOCKS,
        ),
        (
            '<article><p>all this<section id="market-share">is</section><div class="notice">kept',
            FULLY_KEPT_BLOCKS,
        ),
        (
            '<article><p>kept<div class="related"><a href="/">More</a></div><div id="comments">much longer',
            ["kept"],
        ),
        (
            '<p>See <a class="related-link">the report</a> today.<p><span class="ad">Buy',
            ["See the report today."],
        ),
        ('<div class="ad">only an advert</div><article></article>', []),
        ("<p>kept<script>never closed", ["kept"]),
        ('<p>kept<a href="cut', ["kept"]),
    ],
)
def test_filters_candidate_blocks_by_markup(page, blocks):
    assert extract_candidate_blocks(page)[0] == blocks


def test_removes_unmarked_comments_outside_headline_container(spark):
    title, *body = article(1)
    comments = paragraphs(["First!", prose(2, 20)])
    page = f"<div><div><h1>{title}</h1><div>{paragraphs(body)}</div></div><div>{comments}</div>"
    assert extract_texts(spark, [page]) == ["\n\n".join(article(1))]


def test_handles_edge_case_pages(spark):
    long_text = prose("long", 200_000)
    cases = [
        (1, "https://a.example/", None, ""),
        (2, "https://a.example/", "", ""),
        (3, "https://b.example/", "<html><body> </body>", ""),
        (None, None, "plain 😀", "plain 😀"),
        (4, "no url", f"{'<div><b>' * 20_000}{long_text}{'</i>' * 20_000}", long_text),
        *[(5, "https://a.example/", "<p>said twice", "said twice")] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    ).selectExpr("*", "0 AS text")
    actual = rows_of(extract_main_text(pages_df), "page_id", "url", "text", "n_chars")
    assert actual == sort_rows(
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).count() == 0


def test_extracts_host_from_url(spark):
    urls = [
        "HTTP://me@WWW.Site.example:80/a b",
        "//site.example?q",
        "http://[::1]:8/",
        "/relative",
        None,
    ]
    hosts_df = make_df(spark, "url string", [(url,) for url in urls]).select(
        extract_host()
    )
    assert rows_of(hosts_df) == [
        (None,),
        (None,),
        ("[::1]",),
        ("site.example",),
        ("www.site.example",),
    ]


def test_query_returns_article_text_of_each_page(spark, data_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = rows_of(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "html")
    actual = rows_of(queries.main_texts(spark, data_dir), "page_id", "text")
    assert actual == [(page_id, extract_article_text(page)) for page_id, page in pages]
