"""Tests for main-text extraction on synthetic websites."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcart.llm import queries
from starcart.llm.extraction import extract_main_text
from starcart.llm.html_blocks import extract_blocks
from starcart.llm.suffix_array import sharing_pages, build_suffix_array
from tests.llm.support import prose, table, write_corpus
from tests.support import assert_rows

COOKIE_NOTICE = "By reading on you agree to the terms of this made-up site and to all of its cookies"


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1), st.integers(1, 5)
)
def test_suffix_array_finds_all_shared_substrings(pages, length):
    tokens = [
        token for page_id, page in enumerate(pages) for token in [*page, 3 + page_id]
    ]
    page_ids = [
        page_id for page_id, page in enumerate(pages) for _ in range(len(page) + 1)
    ]
    windows = [tuple(tokens[start : start + length]) for start in range(len(tokens))]
    pages_by_window = defaultdict(set)
    for window, page_id in zip(windows, page_ids):
        pages_by_window[window].add(page_id)

    actual = sharing_pages(np.array(tokens), np.array(page_ids), length)

    expected_suffix_array = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens)).tolist() == expected_suffix_array
    for position, page_count in enumerate(actual):
        covering_windows = windows[max(position - length + 1, 0) : position + 1]
        assert page_count == max(
            len(pages_by_window[window]) for window in covering_windows
        )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a\n\t<b>b</b>c<br>d<p>&amp;lt; &#233;&#xE9;&eacute; &copy",
            ["a bc d", "&lt; ééé ©"],
        ),
        (
            '<TITLE>t</TITLE><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        (
            '</div>1 < 2 <a title="a>b">and</a> 3 > 2<span hidden>x</span><p',
            ["1 < 2 and 3 > 2"],
        ),
        (
            '<p>a <button>Like</button> b<pre><span class="comment"># c</span>',
            ["a b", "# c"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<!-- open", ["deep"]),
    ],
    ids=["inline", "raw", "implied ends", "broken", "controls", "deep"],
)
def test_splits_html_into_text_blocks(page, expected):
    assert [block.text for block in extract_blocks(page)] == expected


def make_non_semantic_page(rng: random.Random, blocks: list[str]) -> str:
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    advert = rng.choice(
        ["Buy our fine hats today", "Visit the sunny coast", "Win a bicycle now"]
    )
    article = "".join(f"<p>{block}</p>" for block in blocks)
    return (
        f'<div class="a"><div>Home</div><div>News</div></div><div class="b">{advert}</div>'
        f'<div class="c">{article}<p>Tell your friends</p></div><div class="d">{COOKIE_NOTICE}</div>'
    )


@pytest.mark.parametrize("shard_pages", [30, 256])
def test_removes_repeated_boilerplate_but_keeps_duplicate_articles_and_quotes(
    spark, shard_pages
):
    rng = random.Random(0)
    quotation = prose(rng, 60)
    articles = [[prose(rng, 40), prose(rng, rng.randint(1, 80))] for _ in range(100)]
    articles += [[*article, quotation] for article in articles[:15]] + [
        articles[0]
    ] * 20
    pages = [make_non_semantic_page(rng, article) for article in articles]
    rows = [
        (page_id, f"https://Site.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]

    actual = extract_main_text(table(spark, "pages", rows), shard_pages=shard_pages)

    texts = ["\n\n".join(article) for article in articles]
    expected = [(page_id, text, len(text), 0) for page_id, text in enumerate(texts)]
    assert_rows(actual["page_id", "text", "n_chars", "furniture_words"], expected)


@pytest.mark.parametrize("shard_pages", [10, 256, 1000])
def test_removes_infrequent_notices_at_any_shard_size(spark, shard_pages):
    rng = random.Random(0)
    notices = [prose(rng, 15) for _ in range(300)]
    texts = [prose(rng, 60) for _ in range(600)]
    rows = [
        (
            n,
            f"http://one.example/{n}",
            f'<div class="a">{notices[n % 300]}</div><p>{text}',
        )
        for n, text in enumerate(texts)
    ]

    actual = extract_main_text(table(spark, "pages", rows), shard_pages=shard_pages)

    assert_rows(actual["page_id", "text"], list(enumerate(texts)))


def test_sharding_preserves_results_for_duplicate_and_edge_case_pages(spark):
    rng = random.Random(0)
    articles = [
        [f"{COOKIE_NOTICE} {prose(rng, 40)}", prose(rng, 30)] for _ in range(20)
    ]
    pages = [
        make_non_semantic_page(rng, article) for article in articles + articles[:3] * 20
    ]
    pages += [f'<div class="e">{prose(rng, 20)}</div>'] * 3 + [
        None,
        "",
        "<nav>x",
        "é👍",
    ]
    rows = [(n, "http://one.example", page) for n, page in enumerate(pages)]
    pages_df = table(
        spark, "pages", [*rows, *[(None, None, page) for page in pages[-9:]]]
    )

    expected = extract_main_text(pages_df).collect()

    assert_rows(extract_main_text(pages_df, shard_pages=1), expected)
    assert_rows(extract_main_text(pages_df, shard_bytes=50), expected)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_large_host_shuffle_size_is_below_html_size(spark):
    rng = random.Random(0)
    texts = [prose(rng, 600) for _ in range(600)]
    rows = [
        (n, "http://one.example", make_non_semantic_page(rng, [text]))
        for n, text in enumerate(texts)
    ]
    existing_files = list_shuffle_files(spark)

    actual = extract_main_text(table(spark, "pages", rows))

    assert_rows(actual["page_id", "text"], list(enumerate(texts)))
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files(spark) - existing_files
    )
    assert 0 < shuffle_bytes < sum(len(html) for _, _, html in rows)


def test_preserves_rows_for_large_host_with_null_html(spark):
    rows = [(n, "http://one.example", None) for n in range(10)]

    actual = extract_main_text(table(spark, "pages", rows), shard_pages=3)

    assert_rows(actual["page_id", "text"], [(n, "") for n in range(10)])


def test_removes_repeated_substring_from_blocks_only_within_same_host(spark):
    rng = random.Random(0)
    texts = [prose(rng, 50) for _ in range(8)]
    rows = [
        (n, f"http://user@one.example:80/{n}", f"{COOKIE_NOTICE} {t}")
        for n, t in enumerate(texts)
    ]

    actual = extract_main_text(
        table(spark, "pages", [*rows, (9, "two.example/9", COOKIE_NOTICE)])
    )

    assert_rows(actual["page_id", "text"], [*enumerate(texts), (9, COOKIE_NOTICE)])


def test_preserves_near_duplicate_articles_on_same_host(spark):
    rng = random.Random(0)
    body = [prose(rng, 50), prose(rng, 50)]
    articles = [[body[0], f"{body[1]} edit{n}"] for n in range(10)]
    rows = [
        (
            n,
            "http://one.example",
            f"<div>{COOKIE_NOTICE}</div><article><p>{'<p>'.join(article)}</article>",
        )
        for n, article in enumerate(articles)
    ]

    actual = extract_main_text(table(spark, "pages", rows))

    assert_rows(
        actual.select("text"), [("\n\n".join(article),) for article in articles]
    )


def test_removes_boilerplate_by_markup_on_single_page_hosts(spark):
    page = """<body class="has-sidebar"><form><header><h1>Site</h1></header><nav>Menu</nav>
        <div id="cookieNotice">Cookies</div><div>Weather</div>
        <article class="post comments-open"><header><h1>Title</h1>By someone</header>
        <p>First <a href=/x/>link</a>.<div class="ad-slot">Advert</div>
        <h2 id="related-work">Next</h2>
        <form><p>Subscribe</p></form><ul><li>Point<li><a href="/y">Other story</a></ul>
        <section id="comments"><article><p>A comment</p></article></section><footer>Tags</footer>
        </article><aside><article>Teaser</article></aside><footer>Legal</footer></form>"""
    class_based_page = '<div id="header"><h1>Site</h1></div><div class="post-header"><h1>A</h1></div><p>B'
    rows = [
        (1, "http://one.example", page),
        (2, "http://two.example", class_based_page),
    ]

    actual = extract_main_text(table(spark, "pages", rows))

    assert_rows(
        actual.select("text"), [("Title\n\nFirst link.\n\nNext\n\nPoint",), ("A\n\nB",)]
    )


def test_returns_one_row_per_edge_case_page(spark, tmp_path):
    long_text = prose(random.Random(0), 200_000)
    duplicate = (3, "http://one.example", "<p>é👍</p>")
    rows = [
        (None,) * 3,
        (1, "", ""),
        (2, "http://[", "<nav>x"),
        duplicate,
        duplicate,
        (4, None, long_text),
    ]

    actual = queries.page_texts(spark, write_corpus(tmp_path / "odd", pages=rows))

    texts = ["", "", "", "é👍", "é👍", long_text]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_rows(actual["page_id", "url", "text", "n_chars"], expected)
    assert queries.page_texts(spark, write_corpus(tmp_path / "none")).collect() == []
