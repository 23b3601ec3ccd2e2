from collections import Counter
from datetime import date
from xml.etree import ElementTree

import pytest

from dayloom.jobs import sql_for
from dayloom.plans.health import exports
from tests.builders import WATCH, with_sequential_ids
from tests.support import (
    at,
    expected_rows,
    land,
    collect_sorted_rows,
    sample_dir,
    sample_rows,
)

SCALE = "sf0.01"
RECORD_ATTRIBUTES = [
    "sourceName",
    "unit",
    "creationDate",
    "startDate",
    "endDate",
    "value",
]


@pytest.fixture(scope="module")
def trees():
    """Return an (export row, parsed XML tree) pair for each well-formed sample export."""
    parsed = []
    for export_row in sample_rows(SCALE, "health_exports"):
        try:
            parsed.append((export_row, ElementTree.fromstring(export_row["xml_text"])))
        except ElementTree.ParseError:
            continue
    return parsed


def export(body, exported_at="2024-07-01", prolog=""):
    return {
        "exported_at": at(exported_at),
        "xml_text": f"{prolog}<HealthData>{body}</HealthData>",
    }


def record(metric, value):
    timestamp = "2024-06-01 10:00:00 +0100"
    return (
        f'<Record value="{value}" type="XIdentifier{metric}" sourceName="{WATCH}"'
        f' creationDate="{timestamp}" startDate="{timestamp}"/>'
    )


def test_extracted_records_match_elementtree_reference(spark, trees):
    metrics = {row["metric"] for row in sample_rows(SCALE, "metric_catalogue")}
    expected = [
        (
            export_row["export_id"],
            record_no,
            export_row["subject_id"],
            metric,
            *map(element.get, RECORD_ATTRIBUTES),
        )
        for export_row, tree in trees
        for record_no, element in enumerate(tree.iter("Record"), 1)
        if len(element.attrib) >= 4
        and (metric := element.get("type", "").split("Identifier")[-1]) in metrics
    ]
    assert collect_sorted_rows(
        exports.health_export_extract(spark, sample_dir(SCALE))
    ) == sorted(expected)


def test_load_matches_upserting_independent_rollups_of_each_export(
    spark, trees, landing
):
    def extract_rows(tag, id_column, placeholder_columns):
        rows = [
            {
                column: element.get(name)
                for column, name in exports.ATTRIBUTES[tag].items()
            }
            | dict.fromkeys(placeholder_columns, "filled")
            | {"subject_id": export_row["export_id"]}
            for export_row, tree in trees
            for element in tree.iter(tag)
            if len(element.attrib) >= 4
        ]
        return with_sequential_ids(id_column, rows)

    goal_columns = [
        "active_energy_burned_goal",
        "apple_exercise_time_goal",
        "apple_stand_hours_goal",
    ]
    land(landing, "health_records", extract_rows("Record", "record_id", ["device"]))
    land(
        landing,
        "activity_summaries",
        extract_rows("ActivitySummary", "summary_id", goal_columns),
    )
    measures = expected_rows(sql_for("health_measures"), str(landing)).to_pylist()

    latest_measures = {}
    for export_row, _ in sorted(
        trees, key=lambda pair: (pair[0]["exported_at"], pair[0]["export_id"])
    ):
        export_measures = {}
        for row in (
            row for row in measures if row["subject_id"] == export_row["export_id"]
        ):
            key = export_row["subject_id"], row["table_group"], row["date"], row["hour"]
            export_measures.setdefault(key, []).append(
                (row["column_name"], row["loaded"], export_row["export_id"])
            )
        latest_measures.update(export_measures)
    expected = [
        key + cell
        for key, row in latest_measures.items()
        for cell in row
        if cell[1] is not None
    ]
    assert collect_sorted_rows(
        exports.health_export_load(spark, sample_dir(SCALE))
    ) == sorted(expected)


def test_late_arriving_older_export_does_not_modify_row_from_latest_export(
    spark, landing, lake
):
    newer = export(record("RestingHeartRate", 60), "2024-07-02")
    older = export(record("RestingHeartRate", 70) + record("VO2Max", 40))
    expected = [(1, "fitness_metrics", date(2024, 6, 1), -1, "avg_resting_hr", 60, 1)]
    for export_id, export_row in enumerate([newer, older], 1):
        land(
            landing,
            "health_exports",
            with_sequential_ids("export_id", [export_row], export_id),
        )
        assert (
            collect_sorted_rows(
                exports.health_export_load(spark, str(landing), lake.root)
            )
            == expected
        )


def test_truncated_export_is_quarantined_entirely(spark, landing, lake):
    step_record = record("StepCount", "")
    doctype = '<!DOCTYPE HealthData [<!ATTLIST Record unit CDATA "default">]>'
    body = f'<!-- {step_record} --><Record type="StepCount"/><Correlation>{step_record}</Correlation>'
    # The second export is deliberately truncated.
    export_rows = [export(body, prolog=doctype), export(step_record + "<Record")]
    land(landing, "health_exports", with_sequential_ids("export_id", export_rows))
    extracted_df = exports.health_export_extract(spark, str(landing), lake.root)
    assert collect_sorted_rows(
        extracted_df, "export_id", "record_no", "unit", "value_text"
    ) == [(1, 2, None, "")]
    quarantined_df = lake.quarantine("health_exports").read()
    ((export_id, reason),) = collect_sorted_rows(quarantined_df, "export_id", "reason")
    assert export_id == 2 and reason.startswith("malformed XML")


def test_summaries_are_cast_but_not_deduplicated(spark, landing):
    def make_summary(day, energy):
        return (
            f'<ActivitySummary dateComponents="{day}" activeEnergyBurned="{energy}"'
            ' appleStandHours="" other=""/>'
        )

    body = '<ActivitySummary a="1"/>' + make_summary("2024-06-01", " 1.5e2 ") * 2
    body += make_summary("2024-02-30", "NaN")
    land(landing, "health_exports", with_sequential_ids("export_id", [export(body)]))
    assert collect_sorted_rows(
        exports.health_export_summaries(spark, str(landing))
    ) == [
        (1, 2, 1, date(2024, 6, 1), 150.0, None, None),
        (1, 3, 1, date(2024, 6, 1), 150.0, None, None),
        (1, 4, 1, None, None, None, None),
    ]


def test_workout_uses_last_of_repeated_child_elements(spark, landing):
    file_references = '<FileReference path="/1"/><FileReference path="/2"/>'
    route = f'<WorkoutRoute by="a&amp;b">{file_references}</WorkoutRoute>'
    body = (
        f'<Workout duration="5"><WorkoutNote>old</WorkoutNote><WorkoutNote> a &lt; b </WorkoutNote>'
        f"{route} </Workout>"
        f"<Group><Workout><WorkoutNote>old</WorkoutNote><WorkoutNote/>{route}<WorkoutRoute/>"
        "</Workout></Group>"
    )
    land(landing, "health_exports", with_sequential_ids("export_id", [export(body)]))
    workouts_df = exports.health_workout_elements(spark, str(landing))
    columns = ["workout_no", "duration", "workout_note", "route_path", "route_xml"]
    first, second = collect_sorted_rows(workouts_df, *columns)
    assert first[:4] == (1, "5", " a < b ", "/2")
    assert ElementTree.canonicalize(first[4]) == ElementTree.canonicalize(route)
    assert second == (2, None, None, None, None)


def test_structure_profile_matches_elementtree_reference(spark, trees):
    def walk(element, parent_path=""):
        yield parent_path + element.tag, element
        for child in element:
            yield from walk(child, f"{parent_path}{element.tag}/")

    nodes = [
        (export_row["export_id"], *node)
        for export_row, tree in trees
        for node in walk(tree)
    ]
    expected = [
        (
            path,
            path.split("/")[-1],
            sorted(
                {
                    name
                    for _, node_path, e in nodes
                    if node_path == path
                    for name in e.attrib
                }
            ),
            sorted(
                {
                    child.tag
                    for _, node_path, e in nodes
                    if node_path == path
                    for child in e
                }
            ),
            count,
            len({export_id for export_id, node_path, _ in nodes if node_path == path}),
        )
        for path, count in Counter(path for _, path, _ in nodes).items()
    ]
    assert collect_sorted_rows(
        exports.xml_structure_profile(spark, sample_dir(SCALE))
    ) == sorted(expected)
