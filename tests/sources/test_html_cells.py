from pyspark.sql import functions as F

from dayloom.sources import html_cells
from tests.support import collect_sorted_rows


def test_div_depth_is_tracked_only_for_nested_or_unclosed_divs(spark, monkeypatch):
    monkeypatch.setattr(html_cells, "_until_closed", lambda html: F.lit("counted"))
    fragments = [
        "a<br>\n<divide></divide></DIV >",
        "</div>",
        "b<div>c</div></div>",
        "d</p>",
    ]
    html = "".join(f'<div class="cell">{fragment}' for fragment in fragments)
    cells_df = html_cells.read_cells(
        spark.createDataFrame([(html,)], "html string"), "html", "cell"
    )
    assert collect_sorted_rows(cells_df) == [
        *enumerate(["a<br>\n<divide></divide>", "", "counted", "counted"], 1)
    ]


def test_markup_is_parsed_before_entities_are_decoded(spark):
    expected_by_html = {
        "": ("", "", []),
        "&lt;b&gt; 1 < 2": ("<b> 1 < 2", "<b> 1 < 2", []),
        "x <A\nHREF='?a&amp;b' id='>'><i>y</i></A >z": ("x yz", "z", [("?a&b", "y")]),
        '<a name="n">m</a><a href="">open\n': ("mopen\n", "open\n", [("", "open\n")]),
        '<a\xa0href="u">v</a>': ("v", "", []),
    }
    cells_df = spark.createDataFrame(
        list(enumerate(expected_by_html)), "place int, cell string"
    )
    parsed_df = (
        html_cells.parse_cell_html(cells_df, "cell").orderBy("place").drop("place")
    )
    assert parsed_df.collect() == list(expected_by_html.values())
