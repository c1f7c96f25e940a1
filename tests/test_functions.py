"""Edge cases for the cell parsing, text and scoring functions."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from tests import by_hand
from zonecast.extraction.markup import ROOT, Page, extract_visible_text
from zonecast.functions import cells, formula, numbers, text

CASES = {
    cells.text_cell: {"NA": None, "": None, None: None, " NA": " NA", "none": "none"},
    cells.number_cell: {
        " 7400\t\n": 7400.0,
        "+3.": 3.0,
        "-.5E+1": -5.0,
        **dict.fromkeys(
            ("1d", "12,400", "3.6%", "4.1.2", "0x1p3", "1e999", "inf", ".", "1e", "٣")
        ),
        "\N{NO-BREAK SPACE}1": None,
        **dict.fromkeys(
            ("\x011", "1\x01", "1 1", "1d1", "1_000", "9f", ":1", "1e+", "1٣1")
        ),
        "1.e2": 100.0,
    },
    cells.loose_number: {
        "₹5,690": 5690.0,
        "Rs. 500": 0.5,
        "5-": None,
        "1.2.3": None,
        "-": None,
    },
    cells.date_cell: {
        "2025-03-02": date(2025, 3, 2),
        "2/3/2025": date(2025, 3, 2),
        "29-02-96": date(2096, 2, 29),
        **dict.fromkeys(
            ("29/2/25", "2025-3-2", "2/3-2025", "2/3/202", "2025-03-02\n", "1/1/0000")
        ),
    },
    text.clean_text: {
        "\f a\N{NO-BREAK SPACE}b \r\n c  d\N{EM SPACE}": "a b c d",
        " ": "",
    },
    text.title_case: {
        "annexe2b o'NEIL v.x": "Annexe2B O'Neil V.X",
        "%20āB": "%20Āb",
        "": "",
    },
    text.url_file_name: {
        "https://a.example/b/c d.pdf?via=x/y#z/w": "c d.pdf",
        "https://a.example": "",
        "https://a.example/b/": "",
        "plain": "plain",
    },
    numbers.two_decimals: {0.125: 0.12, 0.375: 0.38, -0.125: -0.12, 2.675: 2.68},
    formula.tier: {
        -1.0: None,
        -0.99: "Monitor",
        33.0: "Monitor",
        33.01: "Emerging",
        66.0: "Emerging",
        66.01: "High-Growth",
        100.0: "High-Growth",
        100.01: None,
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, function):
    input_df = spark.range(1).select(explode(lit(list(CASES[function]))).alias("value"))
    argument = "value" if function.__name__.endswith("_cell") else col("value")
    assert (
        dict(input_df.select("value", function(argument)).collect()) == CASES[function]
    )


HTML_FRAGMENTS = (
    *"<div> </div> <DIV> <td> </td> </TD> <tr> </tr>".split(),
    *"<template> </template> <td/> <br> </br>".split(),
    "<a href='x>y'>",
    '<A title=t HREF = "a&amp;b"/>',
    "<a href=/p/>",
    "</a >",
    "<!-- <td> -->",
    "<script>'</td>'</script>",
    "<STYLE a='b'>p>q{}</style>",
    "word",
    " 1 < 2 ",
    "&nbsp;",
    "&lt;td&gt;",
)


@hypothesis_settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_page_parser_matches_reference_tree(html):
    page = Page(html)
    tree = by_hand.parse_html(html)
    tags = ("div", "td", "tr", "a")
    assert extract_visible_text(html) == page.text(ROOT) == tree.text
    assert [
        (
            page.names[element],
            page.names[page.parents[element]],
            page.attribute(element, "href"),
            page.text(element),
            len(list(page.find(element, tags))),
        )
        for element in page.find(ROOT, tags)
    ] == [
        (
            n.name,
            n.parent.name,
            n.attributes.get("href", ""),
            n.text,
            len(list(n.below(*tags))),
        )
        for n in tree.below(*tags)
    ]
