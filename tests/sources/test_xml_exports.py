import pytest

from dayloom.sources.documents import get_unreadable_documents, readable
from dayloom.sources.xml_exports import read_elements, read_elements_with_children
from tests.support import collect_sorted_rows

COUNT = 30_000
NOTE = "café " * 12


@pytest.fixture(scope="module")
def long_exports(spark):
    """Return a synthetic multi-megabyte export and a copy truncated by one character."""
    elements = (
        f'<Workout n="{n}"><Note>{NOTE}{n}</Note></Workout>'
        for n in range(1, COUNT + 1)
    )
    xml = f"<HealthData>{''.join(elements)}</HealthData>"
    return spark.createDataFrame([(1, xml), (2, xml[:-1])], "export_id int, xml string")


def test_large_export_is_fully_parsed_or_rejected(long_exports):
    elements_df = read_elements(long_exports, "xml", ["Workout"], {"n": "n"})
    assert collect_sorted_rows(
        readable(elements_df), "export_id", "element_no", "n"
    ) == [(1, n, str(n)) for n in range(1, COUNT + 1)]
    assert collect_sorted_rows(
        get_unreadable_documents(elements_df, ["export_id"]), "export_id"
    ) == [(2,)]


def test_child_elements_are_preserved_in_large_export(long_exports):
    elements_df = readable(read_elements_with_children(long_exports, "xml", "Workout"))
    notes_df = elements_df.selectExpr(
        "export_id", "element_no", "attributes.n", "children[0].text AS note"
    )
    assert collect_sorted_rows(notes_df) == [
        (1, n, str(n), f"{NOTE}{n}") for n in range(1, COUNT + 1)
    ]
