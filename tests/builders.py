"""Test data builders for landing rows and documents. All data is synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

from dayloom.plans.video.history import CELL_CLASS
from tests.support import at

WATCH = "Wrist Watch"
PHONE = "Pocket Phone"
RING = "Ring & Band"
LANDED_AT = at("2024-07-01")

SHEET_HEADER = [
    "Transaction ID",
    "Category A",
    "Category B",
    "Outlet",
    "Description",
    "Amount",
    "Date",
    "Period",
]


def with_sequential_ids(
    id_column: str, rows: Sequence[dict], first: int = 1
) -> list[dict]:
    """Add sequential IDs to the rows, defaulting ``subject_id`` to 1."""
    return [{id_column: n, "subject_id": 1, **row} for n, row in enumerate(rows, first)]


def sensor_time(day_and_time: str | None) -> str | None:
    return day_and_time and f"2024-{day_and_time}:00 +0100"


def sample(
    metric, value, start, end=None, created=None, source=WATCH, **others
) -> dict:
    """Build a health record. Times use the format ``06-01 10:05``, in summer time (UTC+1)."""
    return {
        "landed_at": LANDED_AT,
        "record_type": f"HKQuantityTypeIdentifier{metric}",
        "source_name": source,
        "creation_date": sensor_time(created or end or start),
        "start_date": sensor_time(start),
        "end_date": sensor_time(end or start),
        "value_text": str(value),
        **others,
    }


def workout_body(**fields) -> str:
    """Build a JSON workout document that meets the minimum leaf field count."""
    return json.dumps({**{f"extra{n}": n for n in range(20)}, **fields})


def response(activity_id, body=None, http_status=200, **others) -> dict:
    return {
        "activity_id": str(activity_id),
        "attempt": 1,
        "http_status": http_status,
        "fetched_at": LANDED_AT,
        "body": body,
        **others,
    }


def page(feed, page_no, content, http_status=200, sync_no=1, **others) -> dict:
    return {
        "feed": feed,
        "sync_no": sync_no,
        "page_no": page_no,
        "attempt": 1,
        "http_status": http_status,
        "fetched_at": LANDED_AT,
        "body": content if isinstance(content, str) else json.dumps(content),
        **others,
    }


def id_page(page_no, ids, **others) -> dict:
    return page(
        "activities", page_no, [{"id": activity_id} for activity_id in ids], **others
    )


def feed_item(published_at, title, description, **snippet) -> dict:
    snippet = {
        "publishedAt": published_at,
        "title": title,
        "description": description,
        **snippet,
    }
    return {"kind": "item", "id": "i", "etag": "e", "snippet": snippet}


def history(*cells: str) -> dict:
    divs = "".join(f'<div class="{CELL_CLASS}">{cell}</div>' for cell in cells)
    return {"exported_at": LANDED_AT, "html_text": f"<html><body>{divs}</body></html>"}


def entry(full_date, time_text, mood, activities=None, **others) -> dict:
    fields = {
        "full_date": full_date,
        "time_text": time_text,
        "mood": mood,
        "activities": activities,
    }
    return {"date_text": "1 June", "weekday": "Saturday", **fields, **others}


def spend_line(transaction_id, amount=1.0, export_no=1, **others) -> dict:
    return {
        "export_no": export_no,
        "exported_at": LANDED_AT,
        "transaction_id": transaction_id,
        "category_a": "Food",
        "category_b": "Bread",
        "outlet": "Bakery",
        "description": "loaf",
        "amount": amount,
        "date_text": "2024-06-01",
        "period_label": "Jun-24",
        **others,
    }


def upload(file_name: str, content: bytes, landed_at: str = "2024-07-01") -> dict:
    return {"file_name": file_name, "file_bytes": content, "landed_at": at(landed_at)}


def sheet_rows(*rows: Sequence) -> str:
    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)


def workbook(
    rows_xml: str, strings_xml: str = "", sheet: str = "Spending Data"
) -> bytes:
    parts = {
        "xl/workbook.xml": (
            '<workbook xmlns="urn:sheet" xmlns:r="urn:links"><sheets>'
            f'<sheet name="Other" r:id="a"/><sheet name="{sheet}" r:id="b"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="a" Target="worksheets/sheet2.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/sheet1.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="urn:sheet">{strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="urn:sheet"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
        "xl/worksheets/sheet2.xml": "<worksheet/>",
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def health_export(exported_at, *steps, whole=True):
    """Build a health export for 1 June with one record per ``(hour, steps)`` pair."""
    records = "".join(
        f'<Record type="StepCount" sourceName="{WATCH}" value="{count}"'
        f' creationDate="{timestamp}" startDate="{timestamp}"/>'
        for hour, count in steps
        for timestamp in [sensor_time(f"06-01 {hour}:00")]
    )
    return {
        "exported_at": at(exported_at),
        "xml_text": f"<HealthData>{records}" + "</HealthData>" * whole,
    }


def sheet(landed_at, *amounts):
    text_fields = "Food", "Bread", "Bakery", "loaf"
    lines = [(n, *text_fields, amount, "2024-06-01", "Jun-24") for n, amount in amounts]
    return upload("spend.xlsm", workbook(sheet_rows(SHEET_HEADER, *lines)), landed_at)


def journal(landed_at, *moods):
    lines = (
        f"2024-06-01,1 June,Saturday,{n}:00 pm,{mood},walk"
        for n, mood in enumerate(moods, 1)
    )
    text = "\n".join(["full_date,date,weekday,time,mood,activities", *lines])
    return upload("journal.csv", text.encode(), landed_at)
