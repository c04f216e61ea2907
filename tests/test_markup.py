"""Tests for parsing links and tables from malformed HTML. All malformed markup here is synthetic."""

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rinkbook.sources import markup
from rinkbook.sources.markup import page_links, page_tables, read_links, read_tables
from tests.by_hand import Page
from tests.support import assert_same_rows, make_df


def grid(body: str):
    ((_, cells, _),) = read_tables(f"<table id=scoring>{body}")
    return cells


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "<tr><th colspan=2>A</th></tr><tr><td>b</td></tr></table>",
            [["A", "A"], ["b", None]],
        ),
        ("<TR><TD>a<TD>b<TR><Th>c", [["a", "b"], ["c", None]]),
        (
            "<caption>x</caption><thead><tr><th>a</thead>stray<tbody><td>b</table><td>c",
            [["a"], ["b"]],
        ),
        (
            "<tr><td> <b>A</b><!-- <td>x -->&amp;&#66;\n</td> between <td></td>",
            [["A&B", ""]],
        ),
        ("<tr><td>&nbsp;a&#32;<td>1 < 2<td>&lt;b&gt;", [["\xa0a", "1 < 2", "<b>"]]),
        ("<tr><td rowspan=9>a<td>b<tr><td>c", [["a", "b"], ["a", "c"]]),
        (
            "<tr><td>a<td>b<td rowspan='2'>c<tr><td>d",
            [["a", "b", "c"], ["d", None, "c"]],
        ),
        ("<tr><td colspan=0>a<td colspan=x>b<td data-colspan=3>c", [["a", "b", "c"]]),
        ('<tr><td><a title="x > <td>">a</a><track>b<td>c</t', [["ab", "c"]]),
        ("<tr><td>a<table><tr><td>inner</td></tr></table><td>b</table>", [["a", "b"]]),
        ("<tr></tr><tr><td>a", [[None], ["a"]]),
    ],
)
def test_parses_table_cells(body, expected):
    assert grid(body) == expected


def test_large_spans_are_fully_expanded():
    assert grid("<tr><td colspan=1200>a<td>b") == [["a"] * 1200 + ["b"]]
    assert grid(f"<tr><td rowspan={'9' * 5000}>a" + "<tr>" * 70_000) == [["a"]] * 70_001


@pytest.mark.parametrize(
    "body",
    [f"<td colspan={'9' * 5000}>a", "<td colspan=100000>a" + "<tr>" * 100_000],
    ids=len,
)
def test_oversized_table_returns_error_instead_of_truncating(body):
    assert read_tables(f"<table id=scoring>{body}") == [
        ("scoring", [], "table too large to hold")
    ]


def test_out_of_range_entity_does_not_affect_decoding_of_other_entities():
    assert grid(f"<td>&amp;&#{'1' * 5000};&#{'0' * 5000}66;&lt;") == [["&\ufffdB<"]]


def test_invalid_utf8_and_out_of_range_entities_do_not_fail_job(spark):
    pages = [
        b"<table id=scoring><td>a\xff",
        b"<table id=scoring><td>&#" + b"1" * 5000 + b";",
        None,
    ]
    html_df = make_df(spark, "content binary", zip(pages)).select(
        F.col("content").cast("string").alias("html")
    )
    first_cell = F.get(page_tables(F.col("html")), 0)["grid"][0][0]
    assert_same_rows(
        html_df.select(F.left(first_cell, F.lit(2))), zip(["a\ufffd", "\ufffd", None])
    )


def test_extracts_only_matching_ids_outside_comments_and_scripts():
    matching_ids = [
        "scoring",
        "penalty",
        "AAA_skaters",
        "AAA_goalies",
        "AAA_adv",
        "AAA_adv_ALLSH",
    ]
    ignored_ids = [
        "all_scoring",
        "div_penalty",
        "scoring_link",
        "AAA_skaters_sh",
        "menu",
        "SCORING",
    ]
    html = "".join(
        f'<p id="{element_id}">' for element_id in matching_ids + ignored_ids
    )
    html += "<!-- <p id=BBB_adv> --><SCRIPT>'<p id=CCC_adv>'</SCRIPT ><p data-id=DDD_adv title='id=EEE_adv'>"
    assert [element_id for element_id, _, _ in read_tables(html)] == matching_ids


def test_duplicate_id_uses_first_element():
    html = "<div id=scoring></div><table id=scoring><tr><td>a</table><table id=penalty></table>"
    assert read_tables(html) == [
        ("scoring", [], "not a table"),
        ("penalty", [], "table has no rows"),
    ]


def test_id_on_script_tag_is_matched():
    assert read_tables("<script id=scoring><table id=penalty></script>") == [
        ("scoring", [], "not a table")
    ]


def test_extracts_distinct_anchor_links():
    html = """<A HREF='/a?x=1&amp;y=2'><a class=go href=/b/c.html><a name=top><a title="<!--" href="/d">
        <a href="/d"><link href="/e"><!-- <a href="/f"> --><a href="/cut"""
    assert read_links(html) == ["/a?x=1&y=2", "/b/c.html", "/d"]


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<td ",
        "<",
        "<!--",
        '<a b="',
        "<script>",
        "<td>",
        "<a=",
        "</td",
        '<td a="b"',
    ],
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start_time = time.perf_counter()
    read_tables("<table id=scoring><tr><td>" + piece * 200_000)
    assert time.perf_counter() - start_time < 5


HTML_FRAGMENTS = [
    *(
        "<tr>",
        "</tr>",
        "<TR class='a'>",
        "<td>",
        "</td>",
        "<th>",
        "</TH>",
        "</td >",
        "<thead>",
        "</tbody>",
    ),
    *(
        '<td colspan="2">',
        "<td ROWSPAN=2>",
        "<th rowspan=3 colspan='2'>",
        "<caption>",
        "</caption>",
    ),
    *(
        "<td>plain</td>",
        '<td class="left" data-stat="x"> plain',
        '<th title="a > b">',
        "</tr>\n<tr>",
    ),
    *(
        "text",
        " ",
        "\n",
        "é",
        "&amp;",
        "&#248;",
        "1 < 2 ",
        "<b>",
        "</b>",
        "<br>",
        "<a title='a > b' href=/x>",
    ),
    *(
        "<!-- <td id=penalty> -->",
        "<script>'</table>'</script>",
        "<span id=penalty>",
        "</table><table id=A_adv>",
    ),
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
@settings(max_examples=1500, deadline=None, database=None)
def test_matches_stdlib_parser(fragments):
    html = "<table id=scoring>" + "".join(fragments)
    page = Page(html)
    assert {
        element_id: cells for element_id, cells, _ in read_tables(html)
    } == page.grids
    assert set(read_links(html)) == set(page.links)


@pytest.mark.parametrize("length", [1, 50_000])
def test_large_input_batch_yields_bounded_output_batches(length):
    hrefs = [str(i).rjust(length, "x") for i in range(450)]
    pages = pa.array([*(f"<a href={href}>" for href in hrefs), None])
    batches = list(markup.parse_in_batches(read_links, [pages], pa.list_(pa.string())))
    assert max(map(len, batches)) <= markup.BATCH_PAGES
    assert max(batch.nbytes for batch in batches) < markup.BATCH_BYTES + length
    assert pa.concat_arrays(batches).to_pylist() == [*([href] for href in hrefs), []]


def test_links_and_tables_stay_aligned_with_input_rows_across_batches(spark):
    html = F.format_string("<a href=%d><table id=scoring><td>%d", "id", "id")
    first_cell = F.get(page_tables(html), 0)["grid"][0][0]
    result_df = spark.range(450, numPartitions=1).select(
        "id", page_links(html)[0], first_cell
    )
    assert_same_rows(result_df, [(i, str(i), str(i)) for i in range(450)])
