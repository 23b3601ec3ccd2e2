"""Tests for landing export files from disk and directly parsing XML that is too large to land."""

import os

import pytest

from dayloom.cli import main
from dayloom.plans.health import exports
from dayloom.plans.health.tables import STEPS
from dayloom.sources.inbox import land_files
from dayloom.sources.landing import Landing
from tests.builders import LANDED_AT, with_sequential_ids
from tests.support import (
    at,
    land,
    collect_sorted_rows,
    sample_dir,
    sample_rows,
    override_settings,
)


def write_inbox_file(inbox, path, content, modified_at):
    file = inbox / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    os.utime(file, (modified_at.timestamp(),) * 2)


@pytest.fixture
def sample_inbox(tmp_path):
    for export in sample_rows("sf0.01", "health_exports"):
        path = f"{export['subject_id']}/export {export['export_id']}.xml"
        write_inbox_file(
            tmp_path / "inbox", path, export["xml_text"].encode(), export["exported_at"]
        )
    return str(tmp_path / "inbox")


def test_new_landing_zone_ingests_each_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    zone = Landing(spark, str(tmp_path / "zone"))
    main(["init", "--data", zone.folder, "--sources", "Watch", "Phone"])
    assert collect_sorted_rows(zone.table("source_ranks")) == [
        ("Phone", 2),
        ("Watch", 1),
    ]
    expected_catalogue_df = Landing(spark, sample_dir("sf0.001")).table(
        "metric_catalogue"
    )
    assert collect_sorted_rows(zone.table("metric_catalogue")) == collect_sorted_rows(
        expected_catalogue_df
    )

    for path in (
        "7/export.xml",
        "7/moods.csv",
        "8/budget.xlsx",
        "7/123.json",
        "nobody/a.csv",
    ):
        write_inbox_file(inbox, path, path.encode(), at("2024-06-02"))
    main(["land", "--inbox", str(inbox), "--data", zone.folder])
    write_inbox_file(inbox, "8/older.csv", b"late", at("2024-06-01"))
    assert sum(land_files(str(inbox), zone).values()) == 1

    assert collect_sorted_rows(zone.table("sheet_files")) == [
        (1, 7, "journal.csv", at("2024-06-02"), b"7/moods.csv"),
        (2, 8, "spend.xlsm", at("2024-06-02"), b"8/budget.xlsx"),
        (3, 8, "journal.csv", at("2024-06-01"), b"late"),
    ]
    assert collect_sorted_rows(zone.table("health_exports")) == [
        (1, 7, at("2024-06-02"), "7/export.xml")
    ]
    responses_df = zone.table("workout_responses")
    assert collect_sorted_rows(responses_df, "activity_id", "body") == [
        ("123", "7/123.json")
    ]


def test_split_parsing_matches_whole_document_parsing(spark, sample_inbox, lake):
    tags = (exports.RECORD, exports.SUMMARY)
    zone = Landing(spark, sample_dir("sf0.01"))
    unsplit_df = exports.parse_exports(zone, lake, *tags)
    quarantine = lake.quarantine("health_exports")
    malformed = collect_sorted_rows(quarantine.read(), "subject_id", "exported_at")
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        split_df = exports.parse_export_files(sample_inbox, lake, *tags)
    assert collect_sorted_rows(split_df, *unsplit_df.columns) == collect_sorted_rows(
        unsplit_df
    )
    assert malformed
    assert (
        collect_sorted_rows(quarantine.read(), "subject_id", "exported_at") == malformed
    )


def test_health_tables_load_directly_from_files(spark, sample_inbox, lake):
    data_dir = sample_dir("sf0.01")
    main(
        [
            "load-exports",
            "--inbox",
            sample_inbox,
            "--data",
            data_dir,
            "--lake",
            lake.root,
        ]
    )
    expected_df = exports.health_export_load(spark, data_dir).filter(
        "column_name = 'step_count'"
    )
    assert collect_sorted_rows(lake.table(STEPS).read()) == collect_sorted_rows(
        expected_df, *STEPS.key_names, "value"
    )


def test_files_with_same_mtime_are_deduplicated_by_content(spark, tmp_path):
    inbox = tmp_path / "inbox"
    zone = Landing(spark, str(tmp_path / "zone"))
    for files in ({"a.xml": b"first"}, {"b.xml": b"other", "copy.xml": b"first"}):
        for name, content in files.items():
            write_inbox_file(inbox, f"7/{name}", content, LANDED_AT)
        assert land_files(str(inbox), zone)["health_exports"] == 1
    assert collect_sorted_rows(zone.table("health_exports"), "xml_text") == [
        ("first",),
        ("other",),
    ]


@pytest.fixture
def read_both_ways(spark, landing, tmp_path, lake):
    """Return a function that parses XML in tiny splits and checks it matches an unsplit parse."""

    def parse_and_compare(documents):
        rows = [{"exported_at": LANDED_AT, "xml_text": xml} for xml in documents]
        land(landing, "health_exports", with_sequential_ids("export_id", rows))
        for export_id, xml in enumerate(documents, 1):
            write_inbox_file(
                tmp_path / "inbox", f"1/{export_id}.xml", xml.encode(), LANDED_AT
            )
        unsplit_df = exports.parse_exports(
            Landing(spark, str(landing)), lake, exports.RECORD
        )
        with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
            split_df = exports.parse_export_files(
                str(tmp_path / "inbox"), lake, exports.RECORD
            )
        assert collect_sorted_rows(
            split_df, *unsplit_df.columns
        ) == collect_sorted_rows(unsplit_df)
        return split_df

    return parse_and_compare


def test_comments_and_unmatched_tags_are_tracked_across_splits(read_both_ways, lake):
    # The malformed documents are synthetic test data.
    records = "".join(
        f'<Record type="t" value="{n} &amp; >"><Note/></Record>\n' for n in range(20)
    )
    documents = [
        f"<?xml version='1.0'?><!DOCTYPE a [<!ELEMENT a ANY>]><a><!-- {records} ]]> -->{records}</a>",
        f"<a>{records}<![CDATA[{records}<!--]]>{records}<?note {records}?><Record value=''/></a><!-- end -->",
        f"<a><b>{records}</c>{records}</a>",
        f"<a><b>{records}</a></b>",
        f"<a>{records}</a><a>{records}</a>",
        f"<a>{records}<!-- </a>",
        f"<a>{records}</a> text",
        f"text <a>{records}</a>",
        f"<a>{records}<Record value='1' value='2'/></a>",
        f"<a>{records}<Record value='a & b'/></a>",
        " ",
        "",
    ]
    expected_counts = [(1, 20), (2, 41)]
    assert (
        collect_sorted_rows(read_both_ways(documents).groupBy("export_id").count())
        == expected_counts
    )
    assert lake.quarantine("health_exports").read().count() == len(documents) - 2


def test_declared_entities_resolve_consistently_across_splits(read_both_ways, lake):
    # The malformed documents are synthetic test data.
    padding = "".join(f"<!ELEMENT e{n} ANY>" for n in range(40))
    plain_records = '<Record value="plain"/>' * 30
    prolog = (
        f'<?xml version="1.0"?><!DOCTYPE a [<!ENTITY w "Watch">{padding}<!ENTITY w "ignored">'
        '<!-- <!ENTITY c "commented"> --><!ENTITY both "&w; &#38;#38; &#34;Ring&#34;">'
        "<!ENTITY row \"<Record value='&w;'><b/></Record>\"><!ENTITY loop '&loop;'>]>"
    )
    bodies = [
        f'{plain_records}<Record sourceName="&w;" value="&both;">&w;</Record>',
        f'<Record value="&w;"/>&row;{plain_records}<b></b>&row;<!-- &c; -->&row;<![CDATA[<&c;]]>&row;',
        plain_records,
        f'{plain_records}<Record value="&c;"/>',
        f'{plain_records}<Other value="&row;"/>',
        f"{plain_records}&loop;",
    ]
    documents = [f"{prolog}<a>{body}</a>" for body in bodies]
    documents += [
        '<a><Record value="&w;"/></a>',
        f"<!DOCTYPE a [<!ENTITY w>]><a>{plain_records}</a>",
    ]
    resolved_df = read_both_ways(documents).filter("value_text <> 'plain'")
    assert collect_sorted_rows(
        resolved_df, "export_id", "element_no", "source_name", "value_text"
    ) == [
        (1, 31, "Watch", 'Watch & "Ring"'),
        *((2, element_no, None, "Watch") for element_no in (1, 2, 33, 34, 35)),
    ]
    assert lake.quarantine("health_exports").read().count() == 5
