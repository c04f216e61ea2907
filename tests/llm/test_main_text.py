"""Test main-text extraction on synthetic page layouts, and the maximum-subarray scan against brute force."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkbook.llm import main_text, queries
from rinkbook.llm.__main__ import main
from rinkbook.llm.main_text import (
    TokenWeights,
    best_region,
    extract_main_text,
    fit_token_weights,
)
from tests.llm.support import make_corpus, prose
from tests.support import assert_same_rows, collect_rows, stored_rows

PAGES = "page_id long, html string"
TITLE = prose(1, 5)
FIRST = prose(2, 50)
LAST = prose(3, 12)
OTHER = prose(4, 90)
STORY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{LAST}</p>"
LINKS = "".join(f"<li><a href='/{word}'>{word}</a>" for word in prose(5, 12).split())
LAYOUTS = {
    "elements": f"""<header><p>{OTHER}</header><nav>{LINKS}</nav><main><article><header><h1>{TITLE}</h1>
        </header><p>{FIRST}<aside><p>{OTHER}</aside><form><label>{LAST}</label><input></form><p>{LAST}
        <footer>{OTHER}</footer><section id=comments><article>{OTHER}</article></section></article></main>""",
    "class names": f"""<body class=sidebar><div class="cookieNotice">{OTHER}</div>
        <div class="page has-sidebar"><h1>{TITLE}</h1><p>{FIRST}<p class=ad>{OTHER}
        <ul class=share-bar>{LINKS}</ul><p>{LAST}</div><div class="comment-list"><div class=content>
        <p>{OTHER}</div></div><div role=contentinfo>{LAST}</div>""",
    "roles": f"""<div class=nav-offset>{LINKS}<div role=main><div class=entry-header><h1>{TITLE}</h1></div>
        <p>{FIRST}<p>{LAST}</div><div role=complementary>{OTHER}</div></div>""",
    "no names": f"""<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td><div><div>{prose(6, 6)}</div></div>
        <tr><td><a href=/>{LAST}</a></table>""",
    "within a form": f"<form><nav>{LINKS}</nav><article>{STORY}</article><p>{OTHER}</form>",
    "code": f"""<title>{OTHER}</title><script>a="</p><p>{OTHER}"</script><!-- <p>{OTHER} -->{STORY}
        <STYLE>{OTHER}</STYLE><p hidden>{OTHER}</p><svg/><script>{OTHER}""",
}
CELLS = prose(7, 30).split()
TABLE = "".join(
    f"<tr><td>{'</td><td>'.join(CELLS[i : i + 3])}</td></tr>" for i in range(0, 30, 3)
)
# Articles that are easily truncated or misclassified as boilerplate, with the blocks expected after STORY.
ARTICLES = {
    "wrap": (
        f"<div class=content-sidebar-wrap><article>{STORY}</article><p class=sidebar>{OTHER}</div>",
        [],
    ),
    "state": (
        f'<article class="post comments-open">{STORY}<div id=comments>{OTHER}</div></article>',
        [],
    ),
    "heading id": (
        f"<article>{STORY}<section id=related-work><p>{OTHER}</section></article>",
        [OTHER],
    ),
    "table": (
        f"<article>{STORY}<table>{TABLE}</table><p>{TITLE}</article>",
        [*CELLS, TITLE],
    ),
    "last list": (
        f"<article>{STORY}<ul><li>a</li><li><a href=b>b</a></li></ul></article>",
        ["a", "b"],
    ),
    "only comments are articles": (
        f"{STORY}<div id=comments><article><p>{OTHER}</article></div>",
        [],
    ),
}


@pytest.fixture(scope="module")
def training_pages(spark, sample_tables):
    return queries.read_corpus_table(spark, sample_tables, "pages").filter(
        "page_id % 2 = 0"
    )


@pytest.fixture(scope="module")
def learned(training_pages):
    return fit_token_weights(training_pages)


@settings(max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_best_region_finds_maximum_subarray(scores):
    start, end = best_region(scores)
    offsets = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[i:j]) for i in offsets for j in offsets
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    assert TokenWeights().main_text(LAYOUTS[layout]) == f"{TITLE}\n{FIRST}\n{LAST}"


@pytest.mark.parametrize("case", ARTICLES)
def test_extracts_complete_articles(learned, case):
    article, extra_blocks = ARTICLES[case]
    for weights in (learned, TokenWeights()):
        text = weights.main_text(f"<nav>{LINKS}</nav>{article}<footer>{LAST}</footer>")
        assert text.split("\n") == [TITLE, FIRST, LAST, *extra_blocks]


def test_decodes_entities_and_normalises_whitespace_without_truncating():
    page = f"<article><p> <a href=x>Link</a>ed\n &lt;b&gt;&amp;amp; <b>1 < 2</b>&#33; {FIRST}"
    page += " <i>x</i><br>y<p> <p>z"
    assert TokenWeights().main_text(page) == f"Linked <b>&amp; 1 < 2! {FIRST} x\ny\nz"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/&"= a', *"<p> </p> <li> <a> </div> <article> <!-- <td>".split()]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in TokenWeights().main_text("".join(fragments))


def test_learned_weights_generalise_to_unlabelled_pages(spark):
    def make_page(tag: str, seed: int) -> str:
        boilerplate = f"<p>{prose(seed, 80)}</p>" * 3
        return f"<{tag} class=one>{STORY}<ul><li>a<li>b</ul></{tag}><div class=two>{boilerplate}</div>"

    expected = f"{TITLE}\n{FIRST}\n{LAST}\na\nb"
    unlabelled = make_page("div", 0)
    labelled = make_corpus(
        spark, [(seed, make_page("article", seed)) for seed in range(200)], PAGES
    )
    weights = fit_token_weights(labelled, sample_pages=50)
    assert (
        weights.main_text(unlabelled)
        == expected
        != TokenWeights().main_text(unlabelled)
    )
    tokens = weights.read(unlabelled)
    assert all(
        score < 0 if token.tag else score > 0
        for token, score in zip(tokens, weights.scores(tokens))
    )


def test_handles_edge_case_pages(spark):
    long_text = "\n".join(prose(seed, 30) for seed in range(3000))
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{OTHER}": "",
        "no markup": "no markup",
        "<article>one</article><article>two</article>": "one",
        "<div>" * 20_000 + "deep" + "</b>" * 20_000: "deep",
        "<article><p>" + long_text.replace("\n", "<p>"): long_text,
    }
    pages = make_corpus(spark, [(None, page) for page in expected] * 2, PAGES)
    result = extract_main_text(pages, fit_token_weights(pages))
    assert_same_rows(result, [(None, text) for text in expected.values()] * 2)


def test_cli_writes_query_output(spark, small_tables, tmp_path):
    main(["page_texts", f"--tables={small_tables}", f"--output={tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").count() == len(
        stored_rows(small_tables, "pages")
    )


def test_handles_empty_input(spark):
    pages = make_corpus(spark, [], PAGES)
    assert collect_rows(extract_main_text(pages, fit_token_weights(pages))) == []


def test_extracts_sample_articles_using_only_best_region_and_learned_weights(
    spark, sample_tables, training_pages, learned, monkeypatch
):
    pages = stored_rows(sample_tables, "pages")
    expected = []
    for page in pages:
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(words) for part in parts if (words := html.unescape(part).split())
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_tables), expected)

    without_priors = fit_token_weights(training_pages, priors={})
    held_out = [
        (page["html"], text)
        for page, (page_id, _, text, _) in zip(pages, expected)
        if page_id % 2
    ]
    for page, text in held_out:
        unlabelled = page.replace("article>", "div>")
        assert (
            learned.main_text(unlabelled)
            == without_priors.main_text(unlabelled)
            == text
        )

    monkeypatch.setattr(main_text, "best_region", lambda scores: (0, len(scores)))
    assert not any(learned.main_text(page) == text for page, text in held_out)
