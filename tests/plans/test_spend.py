import html
import io
import re
import zipfile
from datetime import date

from dayloom.functions.text import normalize_name
from dayloom.plans.spend import audits, reports
from tests.builders import with_sequential_ids, spend_line, workbook
from tests.support import land, collect_sorted_rows

NUMERIC_COLUMNS = ("transaction_id", "amount")


def test_upsert_audit_and_change_history_follow_export_number_order(spark, landing):
    lines = [
        spend_line(1, 1.004, export_no=5),
        spend_line(2, export_no=5),
        spend_line(1, 9.0),
        spend_line(1, 1.0),
        spend_line(2),
        spend_line(1, 1.0, export_no=3, outlet=""),
    ]
    land(landing, "spend_rows", with_sequential_ids("row_id", lines))
    assert collect_sorted_rows(
        audits.spend_upsert_audit(spark, str(landing)).drop("subject_id")
    ) == [
        (1, 3, 0, 1, 2, 0, 0),
        (3, 1, 1, 0, 0, 0, 0),
        (5, 2, 0, 0, 0, 0, 2),
    ]
    history_df = audits.spend_change_history(spark, str(landing))
    assert collect_sorted_rows(history_df, *history_df.columns[1:6]) == [
        (1, 1, 1, 3, "changed"),
        (1, 2, 3, 5, "changed"),
        (1, 3, 5, None, None),
        (2, 1, 1, 3, "deleted"),
        (2, 2, 5, None, None),
    ]


def parse_sheet_with_regex(content):
    """Parse the spending sheet with regexes, yielding (row number, {column: value}) pairs."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)", xml)))

    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    ]
    for rel_id in re.findall(
        r'name="Spending Data"[^>]*:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        target = re.search(
            rf'"{rel_id}"[^>]*Target="(.+?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
        for row_number, row_xml in re.findall(
            r'(?s)<row r="(\d+)">(.*?)</row>', parts[f"xl/{target}"]
        ):
            cells = {}
            for column, attrs, cell_xml in re.findall(
                r'(?s)<c r="([A-Z]+)\d+"(.*?)>(.*?)</c>', row_xml
            ):
                if "inlineStr" in attrs:
                    cells[column] = extract_text(cell_xml)
                elif 't="e"' not in attrs:
                    raw_value = float(re.search("<v>(.*)</v>", cell_xml)[1])
                    cells[column] = (
                        shared_strings[int(raw_value)]
                        if 't="s"' in attrs
                        else raw_value
                    )
            yield int(row_number), {
                column: value for column, value in cells.items() if value != ""
            }


def test_finds_frequent_outlets_when_cardinality_exceeds_sketch_capacity(spark):
    outlet_expr = (
        "CASE WHEN id % 3 = 0 THEN IF(id % 2 = 0, ' Big', 'BIG ') WHEN id % 600 IN (1, 2, 4)"
        " THEN 'just' WHEN id % 600 IN (5, 7) THEN 'below' ELSE string(id) END AS outlet"
    )
    actual = collect_sorted_rows(
        reports.frequent_outlets(spark.range(600_000).selectExpr(outlet_expr))
    )
    assert [(name, total) for name, _, total in actual] == [
        ("big", 600_000),
        ("just", 600_000),
    ]
    assert all(
        abs(row[1] - exact_count) <= 600
        for row, exact_count in zip(actual, (200_000, 3000))
    )
