import html
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from dayloom.llm import reports
from dayloom.llm.html_extraction import BoilerplateRules, extract_main_text
from dayloom.llm.html_tokens import tokenize
from tests.llm.corpus import random_text, table, with_conflicting_columns
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    collect_sorted_rows,
    sample_dir,
    sample_rows,
    override_settings,
)


def extract_texts(spark, rows, column="text", **options):
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    return collect_sorted_rows(
        extract_main_text(with_conflicting_columns(pages_df), **options),
        "page_id",
        column,
    )


def unmarked_page(page_id, paragraphs, n_notices=6):
    """Build a synthetic HTML page with no semantic markup."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div>{random_text(1001, 12)}</div><div>{random_text(2000 + page_id % n_notices, 15)}</div>"
        f"<div>{body}<p>{random_text(1002, 14)}</div><div>{random_text(1003, 20)} visitor {page_id}</div>"
    )


def article_blocks(page):
    article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(text).split())
        for text in re.split("<[^>]*>", article_html)
    )
    return list(filter(None, blocks))


def test_extracts_exact_article_from_every_sample_page(spark):
    texts_df = reports.page_texts(spark, sample_dir("sf0.1")).drop("n_repeated")
    assert collect_sorted_rows(texts_df) == sorted(
        (page["page_id"], page["url"], article, len(article))
        for page in sample_rows("sf0.1", "pages")
        for article in [" ".join(article_blocks(page))]
    )


def test_repetition_detection_extracts_sample_articles_without_semantic_markup(spark):
    def strip_semantic_markup(page):
        plain_html = re.sub(
            "<(/?)(?:article|aside|footer|header|main|nav)>", r"<\1div>", page["html"]
        )
        return page["page_id"], page["url"], re.sub(' class="[^"]*"', "", plain_html)

    def compute_accuracy(rules):
        return len(
            articles
            & set(extract_texts(spark, map(strip_semantic_markup, pages), rules=rules))
        ) / len(pages)

    pages = sample_rows("sf0.1", "pages")
    articles = {(page["page_id"], " ".join(article_blocks(page))) for page in pages}
    assert compute_accuracy(BoilerplateRules()) > 0.8
    assert compute_accuracy(BoilerplateRules(repeat_pages=10**6)) == 0


@pytest.mark.parametrize(("pages_per_part", "repeat_pages"), [(500, 2), (7, 2), (7, 4)])
def test_repeated_ngram_counts_match_brute_force(spark, pages_per_part, repeat_pages):
    rng = random.Random(1)
    ngrams_by_page = []
    pages_by_ngram = defaultdict(set)
    fragments = ["a "] * 5 + ["b "] * 3 + ["<p>", "c "]
    pages = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(90)]
    for page_id, (tokens, _) in enumerate(map(tokenize, pages)):
        ngrams_by_page.append(
            [
                (page_id % 2, *tokens[start : start + 8])
                for start in range(len(tokens) - 7)
            ]
        )
        for ngram in ngrams_by_page[-1]:
            pages_by_ngram[ngram].add(page_id)
    rows = [
        (page_id, f"//{page_id % 2}.example", page)
        for page_id, page in enumerate(pages)
    ]
    rules = BoilerplateRules(repeat_pages=repeat_pages)
    assert extract_texts(
        spark, rows, "n_repeated", rules=rules, pages_per_part=pages_per_part
    ) == [
        (page_id, sum(len(pages_by_ngram[ngram]) >= repeat_pages for ngram in ngrams))
        for page_id, ngrams in enumerate(ngrams_by_page)
    ]


def test_removes_repeated_notice_from_main_content_regardless_of_host_size(spark):
    def build_page(n):
        return f"<div><p>{random_text(n, 60)}" + f"<p>{random_text(1001, 14)}" * (
            n % 1000 < 100
        )

    page_ids = [*range(100), *range(2000, 2150)]
    rows = [(n, f"https://{n // 1000}.example", build_page(n)) for n in page_ids]
    assert extract_texts(spark, rows) == [(n, random_text(n, 60)) for n in page_ids]


def test_boilerplate_class_and_id_hints_do_not_remove_main_content(spark):
    body = random_text(1, 40)
    extra_text = random_text(2, 30)
    cases = {
        f'<p>Site<article class="post comments-open"><p>{body}</article>': body,
        f'<p>Site<div class="content-sidebar-wrap"><article>{body}</article></div>': body,
        f'<div class="menu-closed"><p>{body}</div>': body,
        f'<div class="sidebar-wrap"><p>{body}<div class="sidebar">{extra_text}</div></div>': body,
        '<article><section id="social-history">a</section><section id="related-work">b': "a b",
        f"<article>{body}<div id=social>{extra_text}</div><div class=share>x</div>": f"{body} {extra_text}",
        f"<main><p>{body}</p><article>teaser</article></main>": f"{body} teaser",
        f"<article>a</article><div id=comments>{body}</div><div class=sidebar>{extra_text}</div>": "a",
    }
    rows = [(n, f"http://{n}.example", page) for n, page in enumerate(cases)]
    assert extract_texts(spark, rows) == list(enumerate(cases.values()))


def test_selects_first_container_as_main_content_on_tie(spark):
    first_text = random_text(1, 30)
    second_text = random_text(2, 30)
    page = f"<div class=menu>{first_text}</div><div class=sidebar>{second_text}</div>"
    assert extract_texts(spark, [(1, None, page)]) == [(1, first_text)]


@pytest.mark.parametrize("pages_per_part", [500, 4])
def test_detects_template_by_repetition_regardless_of_host_partitioning(
    spark, pages_per_part
):
    articles = [[random_text(n, 40), random_text(100 + n, 30)] for n in range(24)]
    rows = [
        (n, f"https://a.example/{n}", unmarked_page(n, a))
        for n, a in enumerate(articles)
    ]
    rows.append((99, "https://b.example/", f"<p>{random_text(1001, 12)}"))
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = extract_texts(spark, rows, pages_per_part=pages_per_part)
    assert actual == [*enumerate(map(" ".join, articles)), (99, random_text(1001, 12))]


@pytest.mark.parametrize(
    ("pages", "notices", "pages_per_part"),
    [(6000, 60, 500), (300, 150, 20), (300, 150, 500)],
)
def test_removes_rotating_notices_regardless_of_host_size(
    spark, pages, notices, pages_per_part
):
    articles = [random_text(10_000 + n, 70) for n in range(pages)]
    rows = [
        (n, f"https://a.example/{n}", unmarked_page(n, [article], notices))
        for n, article in enumerate(articles)
    ]
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = extract_texts(spark, rows, pages_per_part=pages_per_part)
    n_mismatches = sum(
        row != expected
        for row, expected in zip(actual, enumerate(articles), strict=True)
    )
    assert n_mismatches == 0


@pytest.mark.parametrize("pages_per_part", [500, 20])
def test_keeps_title_and_removes_rotating_notice_from_duplicate_articles(
    spark, pages_per_part
):
    articles = [
        (random_text(n // 2, 9), random_text(10_000 + n // 2, 70)) for n in range(300)
    ]
    rows = [
        (n, f"https://a.example/{n}", f"<h1>{title}</h1>{unmarked_page(n, [body], 60)}")
        for n, (title, body) in enumerate(articles)
    ]
    actual = extract_texts(spark, rows, pages_per_part=pages_per_part)
    assert actual == list(enumerate(map(" ".join, articles)))


def test_handles_host_partitions_without_ngrams(spark):
    texts = ["", "a", "b c", random_text(1, 30), random_text(1, 30)]
    rows = [(n, "https://a.example", text or None) for n, text in enumerate(texts)]
    assert extract_texts(spark, rows, pages_per_part=1) == list(enumerate(texts))


def test_keeps_body_and_removes_template_from_duplicate_articles(spark):
    articles = [[random_text(max(n, 7), 90)] for n in range(24)]
    rows = [
        (n, f"https://a.example/{n}", unmarked_page(0, a))
        for n, a in enumerate(articles)
    ]
    assert extract_texts(spark, rows) == list(enumerate(map(" ".join, articles)))


def test_article_without_semantic_markup_continues_past_ads_and_excludes_comments(
    spark,
):
    def build_page(n):
        return (
            f"<h1>{random_text(n, 5)}</h1><div class=a>{random_text(100 + n, 60)}</div>"
            f"<div class=b>{random_text(1001, 12)}</div><div class=a>{random_text(200 + n, 20)}</div>"
            f"<h3>{random_text(1002, 8)}</h3><div class=c>{random_text(300 + n, 30)}</div>"
        )

    assert extract_texts(
        spark, [(n, "https://a.example", build_page(n)) for n in range(6)]
    ) == [
        (
            n,
            f"{random_text(n, 5)} {random_text(100 + n, 60)} {random_text(200 + n, 20)}",
        )
        for n in range(6)
    ]


def test_parses_html_leniently_and_respects_semantic_markup(spark):
    cases = {
        "<header>Site</header><article><header><h1>Title</h1></header>Body</article>": "Title Body",
        "<main><p>a &lt;b&gt; &amp;amp; caf&eacute;&#33;&nbsp;x</main><p>b": "a <b> &amp; café! x",
        "<p>un<b>broken</b>\n word<br>next<p>1 < 2": "unbroken word next 1 < 2",
        "<P title='a > b'>x<SCRIPT>if (a<b) '</p>'</script><!-- <p>no -->y<style>z": "xy",
        "<article>a<aside>b</aside><div id=comments><p>c</div><article>d</article>e": "a e",
        "<div class='has-sidebar'>a <span class=ad>b</span> c<form>d</form><p hidden>e": "a c",
        "<ul><li><a href=/>Home</a><li><a>News</a></ul><p>See <a>this</a> too<div": "See this too",
        "<form><nav>menu</nav><div>the whole page</div></form>": "the whole page",
        "<div class=content-sidebar-wrap><main><p>a<aside>b</aside></main>c</div>": "a",
        "<div class=menu-closed>a<div role=main><article>b</article>c</div></div>": "b",
        "<nav>only a menu</nav>": "",
    }
    rows = [(n, f"http://{n}.example", page) for n, page in enumerate(cases)]
    assert extract_texts(spark, rows) == list(enumerate(cases.values()))


def test_handles_nulls_duplicate_rows_and_long_page(spark):
    long_text = random_text(1, 200_000)
    short_text = random_text(2, 30)
    rows = [
        (None, None, "a"),
        (1, "no url", None),
        (2, "", ""),
        (3, None, "<div>" * 5000 + long_text),
    ]
    actual = extract_texts(spark, rows + [(4, "http://a.example", short_text)] * 9)
    assert actual == [
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, long_text),
        *[(4, short_text)] * 9,
    ]


def test_empty_input_returns_no_texts(spark):
    assert extract_texts(spark, []) == []
